"""The product leaderboards as a continuous Structured Streaming job.

Source: the keyed event table read as a stream (a broker topic subscription
has the same columns).  Each of the five kinds is parsed with its fixed schema
and given a 30-minute event-time watermark.  Confirmed orders are joined with
paid payments, delivered shipments and customer events within ±15 minutes of
the order event, and with inventory events within ±60 minutes, by chained
stream-stream interval joins; with watermarks on both sides and a time range
in every join condition, Spark evicts join state once the watermark passes.

Each micro-batch of fulfilled lines goes to ``foreachBatch``, which sums the
batch per (country, product, material) and stores these sums under the batch id;
the leaderboard is the sum of what all batches added (``sources/totals.py``).  A
replayed batch replaces its own sums, so it cannot count twice.  An empty batch
writes nothing, so the stored leaderboard and its timestamp stay untouched.
Offsets and join state live in the query's checkpoint, so a stopped job
resumes where it left off.
"""

from __future__ import annotations

import math
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.events import CONFIRMED, DELIVERED, PAID, item_amount, parse_kind
from orderpulse.operators.leaderboard import PRODUCT_KEY, rank_both, totals
from orderpulse.schemas import EVENT_ENVELOPE
from orderpulse.session import scratch_path
from orderpulse.sources.tables import read_table, table_path
from orderpulse.sources.totals import RunningTotals
from orderpulse.streaming.progress import ProgressLog, reports, totals as report_totals

WATERMARK = "30 minutes"
BAND_SECONDS = 15 * 60
INVENTORY_BAND_SECONDS = 60 * 60


def _kind(raw: DataFrame, kind: str, cols: list, keep=None, prefix: str = "") -> DataFrame:
    e = parse_kind(raw, kind)
    if keep is not None:
        e = e.where(keep)
    e = e.select(F.col("e.orderId").alias(f"{prefix}oid"), F.col("e.eventTime").alias(f"{prefix}t"), *cols)
    return (e.where(F.col(f"{prefix}oid").isNotNull() & F.col(f"{prefix}t").isNotNull())
            .withWatermark(f"{prefix}t", WATERMARK))


def fulfilled_stream(raw: DataFrame | dict[str, DataFrame], band_seconds: int = BAND_SECONDS,
                     inventory_band_seconds: int | None = INVENTORY_BAND_SECONDS) -> DataFrame:
    """Fulfilled order lines of a (streaming) event DataFrame: one row per line.

    ``raw`` is one envelope stream holding all kinds, or a mapping from kind
    to its own stream (one reader per topic), so that no kind's branch reads
    the other kinds' messages."""
    def src(kind):
        return raw[kind] if isinstance(raw, dict) else raw
    o = _kind(src("order"), "order", [], F.col("e.orderStatus") == CONFIRMED, "o_")
    p = _kind(src("payment"), "payment", [], F.col("e.paymentStatus") == PAID, "p_")
    s = _kind(src("shipment"), "shipment", [], F.col("e.shippingStatus") == DELIVERED, "s_")
    c = _kind(src("customer"), "customer", [F.col("e.address").alias("country")], None, "c_")
    i = _kind(src("inventory"), "inventory", [F.col("e.itemsOrdered").alias("items")], None, "i_")

    def band(t, secs):
        return F.col(t).between(F.col("o_t") - F.expr(f"INTERVAL {secs} SECONDS"),
                                F.col("o_t") + F.expr(f"INTERVAL {secs} SECONDS"))

    j = o.join(p, (F.col("o_oid") == F.col("p_oid")) & band("p_t", band_seconds)).drop("p_oid", "p_t")
    j = j.join(s, (F.col("o_oid") == F.col("s_oid")) & band("s_t", band_seconds)).drop("s_oid", "s_t")
    j = j.join(c, (F.col("o_oid") == F.col("c_oid")) & band("c_t", band_seconds)).drop("c_oid", "c_t")
    inv_cond = F.col("o_oid") == F.col("i_oid")
    if inventory_band_seconds is not None:
        inv_cond = inv_cond & band("i_t", inventory_band_seconds)
    j = j.join(i, inv_cond).drop("i_oid", "i_t")
    lines = j.select(F.col("o_oid").alias("order_id"), F.col("o_t").alias("order_time"), "country",
                     F.explode("items").alias("it"))
    return lines.select("order_id", "order_time", "country",
                        F.col("it.product").alias("product"), F.col("it.material").alias("material"),
                        F.col("it.quantity").alias("quantity"), item_amount(F.col("it")).alias("amount"),
                        F.lit(1).cast("bigint").alias("lines"))


def ranked_snapshot(stored: DataFrame) -> DataFrame:
    out = rank_both(stored, ["country"], ["product", "material"])
    return out.select(*PRODUCT_KEY, "total_quantity", "total_amount", "quantity_rank",
                      "revenue_rank", "timestamp")


DAY_KEY = ("day", *PRODUCT_KEY)


def batch_writer(snapshot_root: str, daily_root: str | None = None):
    """The ``foreachBatch`` function: add a batch to the stored totals.

    With ``daily_root`` the job also keeps totals per UTC order day, from
    which windowed leaderboards of any size and slide are derived on read
    (``windowed_from_daily``)."""
    opened: dict[str, RunningTotals] = {}

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            stamp = F.current_timestamp()
            opened.setdefault(snapshot_root, RunningTotals(spark, snapshot_root, PRODUCT_KEY)) \
                .add(totals(batch).withColumn("timestamp", stamp), batch_id)
            if daily_root is not None:
                days = batch.withColumn("day", F.date_from_unix_date(
                    F.floor(F.unix_micros("order_time") / 86_400_000_000).cast("int")))
                opened.setdefault(daily_root, RunningTotals(spark, daily_root, DAY_KEY)) \
                    .add(totals(days, DAY_KEY).withColumn("timestamp", stamp), batch_id)
        finally:
            batch.unpersist()
    return update


def windowed_from_daily(daily: DataFrame, days: int = 7, slide_days: int = 1) -> DataFrame:
    """Windowed leaderboards (windows of ``days`` days starting every
    ``slide_days`` days at UTC midnight) from stored per-day totals."""
    start = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86_400)
    w = (daily.withColumn("day_start", start)
         .groupBy(F.window("day_start", f"{days} days", f"{slide_days} days").alias("w"), *PRODUCT_KEY)
         .agg(F.sum("total_quantity").cast("bigint").alias("total_quantity"),
              F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")))
    w = w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 *PRODUCT_KEY, "total_quantity", "total_amount")
    return rank_both(w, ["window_start", "country"], ["product", "material"])


ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


@contextmanager
def state_partitions(spark: SparkSession, number: int | None):
    """Queries started inside keep their state in at most ``number`` partitions.

    Every join writes several small state files per partition and micro-batch, however
    few rows they hold.  A query takes the number when it starts, and keeps it in its checkpoint."""
    if number is None:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(number, int(before))))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def start(spark: SparkSession, source: str | DataFrame | dict[str, DataFrame], checkpoint: str,
          snapshot_root: str,
          files_per_trigger: int | None = None, available_now: bool = True,
          processing_time: str | None = None, rocksdb_state: bool = False,
          daily_root: str | None = None, log: ProgressLog | None = None):
    """Start the job over the event files under ``source``, over a streaming
    envelope DataFrame such as ``broker.read_event_stream(...)``, or over a
    mapping from kind to its own stream (``broker.read_kind_streams(...)``).

    ``rocksdb_state`` keeps join state in RocksDB on local disk instead of
    executor memory, for state larger than memory; it must be chosen before
    the first run of a checkpoint.  ``log`` saves the report of every
    micro-batch, under the name that it was given."""
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if isinstance(source, (DataFrame, dict)):
        raw = source
    else:
        reader = spark.readStream.schema(EVENT_ENVELOPE)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        raw = reader.parquet(source)
    def envelope(df):
        return df.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                         "partition", "offset", "timestamp")
    raw = {k: envelope(v) for k, v in raw.items()} if isinstance(raw, dict) else envelope(raw)
    writer = (fulfilled_stream(raw).writeStream.foreachBatch(batch_writer(snapshot_root, daily_root))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if log is not None:
        spark.streams.addListener(log)
        writer = writer.queryName(log.name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(spark: SparkSession, source: str, workdir: str, files_per_trigger: int | None = None,
               keep_days: bool = False, partitions: int | None = None) -> DataFrame:
    """Consume everything available, then return the ranked leaderboard.  The joins
    keep their state in at most ``partitions`` partitions, if given.

    The report of every micro-batch is kept in the ``progress`` folder next to
    the snapshots, across restarts, and their totals in ``stream_stats``."""
    checkpoint = os.path.join(workdir, "checkpoint")
    root = os.path.join(workdir, "snapshots")
    daily_root = os.path.join(workdir, "daily") if keep_days else None
    log = ProgressLog(spark, f"leaderboard-{uuid.uuid4().hex}", os.path.join(workdir, "progress"))
    with state_partitions(spark, partitions):
        q = start(spark, source, checkpoint, root, files_per_trigger=files_per_trigger,
                  daily_root=daily_root, log=log)
    q.awaitTermination()
    if not log.ended.wait(timeout=300):  # the last reports come a little after the end
        raise TimeoutError("the reports of the last micro-batches did not arrive")
    report_totals(reports(spark, log.root)).coalesce(1).write.mode("overwrite") \
        .json(os.path.join(workdir, "stream_stats"))
    stored = RunningTotals(spark, root, PRODUCT_KEY).read()
    if stored is None:
        schema = ("country string, product string, material string, total_quantity bigint, "
                  "total_amount decimal(28,2), timestamp timestamp")
        stored = spark.createDataFrame([], schema)
    return ranked_snapshot(stored)


def product_leaderboards_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the streaming job over the event table and return its leaderboard."""
    workdir = scratch_path(spark, "leaderboard-stream")
    return run_to_end(spark, stream_source_path(table_path(base, "order_events")), workdir)


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a table: a folder is used as
    is; a single-file table is matched by a glob so its folder is the base."""
    return path if path.endswith("/") or "*" in path else path + "*"


#: The joins of ``fulfilled_stream`` by the events that they add to an order, in
#: the order in which Spark reports them: the last join comes first.
JOINS = ["inventory", "customer", "shipment", "payment"]


def late_rows(reports: DataFrame) -> DataFrame:
    """Rows that came behind the watermark, per micro-batch and join.

    An event that is dropped counts at the join that first meets it: orders at
    the one with payments, any other kind at its own."""
    joins = F.array(*map(F.lit, JOINS))
    return (reports.select(F.col("batchId").alias("batch_id"), F.col("timestamp").alias("started_at"),
                           F.col("eventTime.watermark").alias("watermark"), "numInputRows",
                           F.posexplode("stateOperators").alias("at", "op"))
            .select("batch_id", "started_at", "watermark", F.col("numInputRows").alias("input_rows"),
                    F.element_at(joins, F.col("at") + 1).alias("join"),
                    F.col("op.numRowsDroppedByWatermark").alias("rows_dropped")))


#: Events in a file of a replay, about as many as one task should read.
EVENTS_PER_FILE = 50_000


def replay_files(events: DataFrame, folder: str, parts: int, files: int | None = None) -> int:
    """Store events in ``parts`` groups of equally many files that cover equal spans of
    broker time and follow each other, so that a stream that takes one group of files at
    a time meets the events as they came.

    Returns the number of files in a group; without ``files`` it grows with the events."""
    first, last, count = events.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp")),
                                    F.count(F.lit(1))).first()
    if first is None:
        events.coalesce(1).write.parquet(f"{folder}/part=0")
        return 1
    files = files or math.ceil(count / parts / EVENTS_PER_FILE)
    span = (last - first) // parts + 1
    for part in range(parts):  # one after the other: a stream takes files in the order of their times
        start_at, path = first + part * span, f"{folder}/part={part}"
        group = events.where(F.unix_micros("timestamp").between(start_at, start_at + span - 1))
        (group.coalesce(1) if files == 1 else group.repartition(files)).write.parquet(path)
        # A group of very few events leaves files out; empty ones keep the next group out of its micro-batch.
        for _ in range(files - len(events.sparkSession.read.schema(events.schema).parquet(path).inputFiles())):
            events.limit(0).coalesce(1).write.mode("append").parquet(path)
    return files


def stream_late_rows(spark: SparkSession, base: str, parts: int = 6, files: int | None = None) -> DataFrame:
    """Replay the event table in broker order and report what each watermark dropped.

    Each of the ``parts`` micro-batches has ``files`` files, or as many as its events need."""
    workdir = scratch_path(spark, "late-rows")
    files = replay_files(read_table(spark, base, "order_events"), f"{workdir}/events", parts, files)
    run_to_end(spark, f"{workdir}/events/*", workdir, files_per_trigger=files,
               partitions=2 * spark.sparkContext.defaultParallelism)
    return late_rows(reports(spark, f"{workdir}/progress"))
