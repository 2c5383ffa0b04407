"""Command-line runner for the batch and streaming jobs.

    python -m orderpulse.jobs load          --base IN --out OUT
    python -m orderpulse.jobs leaderboards  --base IN --out OUT
    python -m orderpulse.jobs process       --base IN --out OUT [--tables TABLES]
    python -m orderpulse.jobs stream        --source EVENTS --out OUT [--trigger "30 seconds"]

``load`` delivers the records that no earlier run has seen to the stored tables;
those whose customer or order is missing wait for a later run.  ``leaderboards``
writes the keyed leaderboard snapshot (both measures) and the quarantine of
unusable messages.  ``process`` runs order processing and writes the order, payment
and shipment requests, the order documents and the five events per order, grouped by
topic; with ``--tables`` it also loads the requests.  Both need a new folder for each
run.  ``stream`` runs the continuous leaderboard job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderpulse.plans import checkout, deliveries, leaderboards, recording


def run_load(spark: SparkSession, base: str, out: str) -> None:
    store = deliveries.Store(spark, out)
    deliveries.deliver(store, deliveries.raw_records(spark, base), deliveries.next_number(store))


def run_leaderboards(spark: SparkSession, base: str, out: str) -> None:
    board = leaderboards.product_leaderboards(spark, base)
    board.write.parquet(f"{out}/leaderboard")
    leaderboards.event_quarantine(spark, base).write.parquet(f"{out}/quarantine")


def run_process(spark: SparkSession, base: str, out: str, tables: str | None = None) -> None:
    requests = recording.write_requests(spark, base, out)
    docs = spark.read.parquet(f"{out}/documents")
    checkout.fan_out(docs).write.partitionBy("topic").parquet(f"{out}/events")
    if tables is not None:
        store = deliveries.Store(spark, tables)
        deliveries.deliver(store, requests, deliveries.next_number(store))


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="orderpulse.jobs")
    ap.add_argument("command", choices=["load", "leaderboards", "process", "stream"])
    ap.add_argument("--base")
    ap.add_argument("--source")
    ap.add_argument("--out", required=True)
    ap.add_argument("--tables", help="process: also load the written requests into the tables that load stored here")
    ap.add_argument("--trigger", default=None)
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    builder = SparkSession.builder.appName(f"orderpulse-{args.command}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    if args.command == "load":
        run_load(spark, args.base, args.out)
    elif args.command == "leaderboards":
        run_leaderboards(spark, args.base, args.out)
    elif args.command == "process":
        run_process(spark, args.base, args.out, args.tables)
    else:
        from orderpulse.streaming.leaderboard_stream import start
        q = start(spark, args.source, f"{args.out}/checkpoint", f"{args.out}/snapshots",
                  available_now=args.trigger is None, processing_time=args.trigger)
        q.awaitTermination()


if __name__ == "__main__":
    main()
