"""Payment loads: name tables for type, method and status, and the payment
fact table.  A payment loads when its order is loaded and no earlier loaded
record has the same non-null (transaction id, order id); records without a
transaction id never clash, so both attempts of a pay-on-delivery order load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.money import parse_money
from orderpulse.operators import events as ev
from orderpulse.operators.first_wins import mark_first
from orderpulse.plans import orders as ords
from orderpulse.plans import profiles as prof
from orderpulse.sources.tables import read_table

ARRIVAL = ["createdAt", "request_id"]
REQUIRED = ["request_id", "createdAt", "orderId", "paymentType", "amount", "paymentStatus",
            "processedAt"]
LIMITS = {"transactionId": 255, "paymentType": 20, "paymentMethod": 15, "paymentStatus": 10}
DIMENSIONS = {"payment_type": "paymentType", "payment_method": "paymentMethod",
              "payment_status": "paymentStatus"}


def payment_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payment_records")


def with_reason(records: DataFrame) -> DataFrame:
    nulls = F.greatest(*[F.col(c).isNull() for c in REQUIRED])
    too_long = F.greatest(*[F.coalesce(F.length(c) > n, F.lit(False)) for c, n in LIMITS.items()])
    reason = (F.when(nulls, "null_field")
              .when(parse_money(F.col("amount"), 10).isNull(), "bad_amount")
              .when(too_long, "too_long"))
    return records.withColumn("reason", reason)


def payment_outcomes(records: DataFrame, orders: DataFrame) -> DataFrame:
    r = with_reason(records)
    valid = r.where(F.col("reason").isNull()).drop("reason")
    known = orders.select(F.col("order_id").alias("orderId")).withColumn("_known", F.lit(True))
    v = valid.join(known, "orderId", "left")
    unknown = v.where(F.col("_known").isNull()).select("request_id", F.lit("unknown_order").alias("outcome"))
    k = v.where(F.col("_known").isNotNull()).drop("_known")
    with_txn = mark_first(k.where(F.col("transactionId").isNotNull()), ["transactionId", "orderId"],
                          ARRIVAL, "request_id")
    clash = with_txn.select("request_id", F.when(F.col("is_first"), "loaded").otherwise("repeat")
                            .alias("outcome"))
    no_txn = k.where(F.col("transactionId").isNull()).select("request_id", F.lit("loaded").alias("outcome"))
    invalid = r.where(F.col("reason").isNotNull()).select("request_id", F.lit("invalid").alias("outcome"))
    return clash.unionByName(no_txn).unionByName(unknown).unionByName(invalid)


def payment_rejects(records: DataFrame, orders: DataFrame) -> DataFrame:
    o = payment_outcomes(records, orders).where(F.col("outcome") != "loaded")
    r = with_reason(records).select("request_id", "reason")
    return o.join(r, "request_id").select(
        "request_id", F.coalesce("reason", "outcome").alias("reason"))


def payment_dimensions(records: DataFrame) -> DataFrame:
    valid = with_reason(records).where(F.col("reason").isNull())
    long = valid.select("createdAt", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("name")) for d, c in DIMENSIONS.items()
    ])).alias("d")).select("d.*", "createdAt").where(F.col("name").isNotNull())
    return long.groupBy("dimension", "name").agg(F.min("createdAt").alias("created_at"))


def payment_transactions(records: DataFrame, orders: DataFrame) -> DataFrame:
    loaded = payment_outcomes(records, orders).where(F.col("outcome") == "loaded")
    return transaction_rows(records.join(loaded.select("request_id"), "request_id", "left_semi"))


def transaction_rows(loaded: DataFrame) -> DataFrame:
    """Loaded payment records as rows of the transaction table."""
    return loaded.select("request_id", F.col("transactionId").alias("transaction_id"),
                    F.col("orderId").alias("order_id"), F.col("paymentType").alias("payment_type"),
                    F.col("paymentMethod").alias("payment_method"),
                    parse_money(F.col("amount"), 10).alias("amount"),
                    F.col("paymentStatus").alias("payment_status"),
                    F.col("processedAt").alias("processed_at"), F.col("createdAt").alias("created_at"))


def loaded_order_table(spark: SparkSession, base: str, profiles: DataFrame | None = None) -> DataFrame:
    if profiles is None:
        profiles = prof.profile_records(spark, base)
    return ords.loaded_orders(ords.order_records(spark, base), profiles)


def ingest_payments(spark: SparkSession, base: str) -> DataFrame:
    """Per-record outcome of loading payments."""
    return payment_outcomes(payment_records(spark, base), loaded_order_table(spark, base))


def load_payment_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Payment type, method and status name tables."""
    return payment_dimensions(payment_records(spark, base))


def load_payment_transaction(spark: SparkSession, base: str) -> DataFrame:
    """Loaded payment records with parsed amounts."""
    return payment_transactions(payment_records(spark, base), loaded_order_table(spark, base))


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose final payment in the event stream disagrees with the
    loaded payment records, or that have no loaded payment."""
    raw = ev.decode_envelope(read_table(spark, base, "order_events"))
    pe = ev.parse_kind(raw, "payment").where(F.col("e.orderId").isNotNull())
    last = pe.groupBy(F.col("e.orderId").alias("order_id")).agg(
        F.max_by(F.col("e.paymentStatus"), F.struct("offset", "partition")).alias("event_status"))
    loaded = load_payment_transaction(spark, base).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("recorded_payments"),
        F.max((F.col("payment_status") == "paid").cast("int")).alias("_paid"))
    j = last.join(loaded, "order_id", "left")
    recorded_paid = F.coalesce(F.col("_paid") == 1, F.lit(False))
    paid = F.coalesce(F.col("event_status") == "paid", F.lit(False))
    out = j.select("order_id", "event_status",
                   F.coalesce("recorded_payments", F.lit(0)).cast("bigint").alias("recorded_payments"),
                   recorded_paid.alias("recorded_paid"))
    return out.where((paid & ~F.col("recorded_paid")) | (~paid & F.col("recorded_paid"))
                     | (F.col("recorded_payments") == 0))


def load_payments(records: DataFrame, orders: DataFrame, stored: DataFrame | None = None) -> dict[str, DataFrame]:
    """All payment tables for one delivery.  A payment whose transaction id and
    order are in ``stored``, the transactions of earlier deliveries, is left out."""
    transactions = payment_transactions(records, orders)
    if stored is not None:  # a null transaction id equals none, so it never clashes
        transactions = transactions.join(stored.select("transaction_id", "order_id"), ["transaction_id", "order_id"],
                                         "left_anti").select(transactions.columns)
    return {
        "payment_dimensions": payment_dimensions(records),
        "payment_transaction": transactions,
        "rejects": payment_rejects(records, orders),
    }


TABLE_KEYS = {"payment_dimensions": ["dimension", "name"], "payment_transaction": ["request_id"],
              "rejects": ["request_id"]}
