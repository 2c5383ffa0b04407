"""A table of all orders, kept up to date from the event stream.

Of each order and event kind the newest event counts, by its own time and not by
its arrival, so late events update their order whenever they come and never replace
a newer one.  Every micro-batch stores the newest events that it holds under its
batch id; the table is what all batches stored, merged in the same way.  Copies,
replays and other splits of the stream therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.money import parse_money
from orderpulse.operators.events import any_kind_fields, decode_envelope, quarantine, unusable_reason
from orderpulse.schemas import EVENT_ENVELOPE, EVENT_KINDS
from orderpulse.session import scratch_path
from orderpulse.sources import snapshots
from orderpulse.sources.tables import table_path
from orderpulse.sources.totals import Additions
from orderpulse.streaming.leaderboard_stream import stream_source_path

#: What of two events of one kind decides which is newer.
NEWNESS = ["event_time", "partition", "offset", "topic"]
#: Columns of the order table by the kind of event that reports them.
REPORTED = {"customer": ["customer_id", "country"], "inventory": ["items"], "order": ["order_status", "grand_total"],
            "payment": ["payment_status"], "shipment": ["shipping_status"]}
COLUMNS = [c for columns in REPORTED.values() for c in columns]


def newest(events: DataFrame) -> DataFrame:
    """The newest event per order and kind."""
    rest = F.struct(*NEWNESS, *COLUMNS)
    return events.groupBy("order_id", "kind").agg(F.max_by(rest, F.struct(*NEWNESS)).alias("e")).select("order_id", "kind", "e.*")


def reported_events(raw: DataFrame) -> DataFrame:
    """Usable messages with what they report of their order."""
    p = any_kind_fields(raw.where(unusable_reason().isNull()))
    return p.select(
        "order_id", F.col("key").alias("kind"), *NEWNESS, F.col("_customer.customerId").try_cast("bigint").alias("customer_id"),
        F.col("_customer.address").alias("country"),
        F.when(F.col("_inventory.itemsOrdered").isNotNull(), F.size("_inventory.itemsOrdered")).alias("items"),
        F.col("_order.orderStatus").alias("order_status"), parse_money(F.col("_order.orderSummary.grandTotal")).alias("grand_total"),
        F.col("_payment.paymentStatus").alias("payment_status"), F.col("_shipment.shippingStatus").alias("shipping_status"))


def order_table(stored: DataFrame) -> DataFrame:
    """One row per order from the newest events of each kind."""
    reported = [F.max(F.when(F.col("kind") == kind, F.col(c))).alias(c) for kind, columns in REPORTED.items() for c in columns]
    return stored.groupBy("order_id").agg(*reported, F.count(F.lit(1)).cast("int").alias("event_kinds"),
                                          F.max("event_time").alias("last_event_time"))


def keep_orders(spark: SparkSession, source: str | DataFrame, workdir: str, files_per_trigger: int | None = None,
                processing_time: str | None = None):
    """Start the job over event files or a streaming envelope; it resumes from the
    checkpoint in ``workdir``.  Unusable messages go to ``unusable`` with their reason."""
    if isinstance(source, str):
        reader = spark.readStream.schema(EVENT_ENVELOPE)
        source = (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(source)
    orders = Additions(spark, f"{workdir}/orders", newest)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        orders.add(newest(reported_events(batch)), batch_id)
        snapshots.write_snapshot(quarantine(batch), f"{workdir}/unusable", batch_id)
        batch.unpersist()
    writer = decode_envelope(source).writeStream.foreachBatch(update).option("checkpointLocation", f"{workdir}/checkpoint")
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def stored_orders(spark: SparkSession, workdir: str) -> DataFrame:
    """The order table as of the last micro-batch."""
    stored = Additions(spark, f"{workdir}/orders", newest).read()
    if stored is None:
        stored = newest(reported_events(spark.createDataFrame([], EVENT_ENVELOPE)))
    return order_table(stored)


def orders_from_stream(spark: SparkSession, base: str) -> DataFrame:
    """Consume the event table as a stream and return the table of all orders."""
    workdir = scratch_path(spark, "order-table")
    keep_orders(spark, stream_source_path(table_path(base, "order_events")), workdir).awaitTermination()
    return stored_orders(spark, workdir)
