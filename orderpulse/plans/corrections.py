"""Correcting the stored leaderboards for sales whose events came late.

The streamed leaderboard misses lines with an event behind the watermark.  Each of
them is found here together with the day on which its last event arrived, and every
such day adds one correction to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.money import parse_money
from orderpulse.operators.events import CONFIRMED, DELIVERED, PAID, any_kind_fields
from orderpulse.operators.fulfilment import DEFAULT_TOLERANCE_SECONDS, fulfilled_line_groups
from orderpulse.operators.leaderboard import PRODUCT_KEY, amount_sum, quantity_sum, rank_both
from orderpulse.plans.insights import STREAM_DELAY_SECONDS, STREAM_INVENTORY_SECONDS
from orderpulse.plans.leaderboards import events
from orderpulse.session import scratch_path
from orderpulse.sources.totals import RunningTotals

SECOND = 1_000_000


def _dated_events(raw: DataFrame) -> DataFrame:
    """Events that can be part of a fulfilled line, equal ones counted in ``w``, with
    the day on which each arrived and whether that was too late for the stream."""
    p, k = any_kind_fields(raw), F.col("key")
    keep = (F.when(k == "order", F.col("_order.orderStatus") == CONFIRMED)
            .when(k == "payment", F.col("_payment.paymentStatus") == PAID)
            .when(k == "shipment", F.col("_shipment.shippingStatus") == DELIVERED).otherwise(F.lit(True)))
    t, arrived = F.unix_micros("event_time"), F.unix_micros("timestamp")
    items = F.transform("_inventory.itemsOrdered", lambda x: F.struct(
        x["product"].alias("product"), x["material"].alias("material"), x["quantity"].alias("quantity"),
        parse_money(x["totalPrice"]).alias("amount")))
    return (p.where(F.coalesce(keep, F.lit(False)) & F.col("order_id").isNotNull() & ((k == "inventory") | t.isNotNull()))
            .groupBy(k.alias("kind"), "order_id", t.alias("t"), F.floor(arrived / (86_400 * SECOND)).alias("day"),
                     F.coalesce(arrived - t > STREAM_DELAY_SECONDS * SECOND, F.lit(True)).alias("late"),
                     F.when(k == "customer", F.col("_customer.address")).alias("country"),
                     F.when(k == "inventory", items).alias("items"))
            .agg(F.count(F.lit(1)).alias("w")))


def late_lines_by_day(raw: DataFrame) -> DataFrame:
    """Late fulfilled lines summed per product group and day of their last event's
    arrival: correction_date, the group, late_lines, late_quantity and late_amount."""
    ev, kind, far = _dated_events(raw), F.col("kind"), STREAM_INVENTORY_SECONDS * SECOND

    def bound(aggregate, wanted: str) -> Column:
        return aggregate(F.when(kind == wanted, F.col("t")))
    # Only few orders have a late event, or items and order far apart; the others are left out early.
    suspect = ev.groupBy("order_id").agg(
        F.max("late").alias("late"), (bound(F.max, "inventory") - bound(F.min, "order")).alias("after"),
        (bound(F.max, "order") - bound(F.min, "inventory")).alias("before")) \
        .where((F.col("late")) | (F.col("after") > far) | (F.col("before") > far)).select("order_id")
    ev = ev.join(suspect, "order_id", "left_semi")

    lines = ev.where(kind == "order").select("order_id", F.col("t").alias("t_o"), "day", "late", "w",
                                             F.lit(None).cast("string").alias("country"))
    band = DEFAULT_TOLERANCE_SECONDS * SECOND
    for partner in ("payment", "shipment", "customer"):
        # What is still to be joined depends on the order event, the day and the lateness alone.
        other = ev.where(kind == partner).select("order_id", "t", F.col("day").alias("day2"), F.col("late").alias("late2"),
                                                 F.col("w").alias("w2"), F.col("country").alias("country2"))
        lines = lines.join(other, "order_id").where(F.abs(F.col("t") - F.col("t_o")) <= band).groupBy(
            "order_id", "t_o", F.greatest("day", "day2").alias("day"), (F.col("late") | F.col("late2")).alias("late"),
            F.coalesce("country2", "country").alias("country")).agg(F.sum(F.col("w") * F.col("w2")).alias("w"))
    items = ev.where(kind == "inventory").select("order_id", "t", F.col("day").alias("day2"), F.col("late").alias("late2"),
                                                 F.col("w").alias("w2"), F.inline("items"))
    late = F.col("late") | F.col("late2") | (F.abs(F.col("t") - F.col("t_o")) > far)
    return lines.join(items, "order_id").where(late).withColumn("lines", F.col("w") * F.col("w2")).groupBy(
        F.date_from_unix_date(F.greatest("day", "day2").cast("int")).alias("correction_date"), *PRODUCT_KEY).agg(
        F.sum("lines").alias("late_lines"), quantity_sum().alias("late_quantity"), amount_sum().alias("late_amount"))


def punctual_totals(raw: DataFrame, late: DataFrame) -> DataFrame:
    """Totals of all fulfilled lines but the late ones; groups that hold only late lines are absent."""
    every = fulfilled_line_groups(raw).groupBy(*PRODUCT_KEY).agg(
        F.sum("lines").alias("n"), quantity_sum().alias("total_quantity"), amount_sum().alias("total_amount"))
    less = late.select(*PRODUCT_KEY, (-F.col("late_lines")).alias("n"), (-F.col("late_quantity")).alias("total_quantity"),
                       (-F.col("late_amount")).cast("decimal(28,2)").alias("total_amount"))
    return every.unionByName(less).groupBy(*PRODUCT_KEY).agg(
        F.sum("n").alias("n"), F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")).where("n > 0").drop("n")


def correction_steps(start: DataFrame, late: DataFrame) -> DataFrame:
    """What each day's correction adds to each group, and the group's totals and ranks
    in its country after all of that day's correction.

    Works on one row per group and day, which the catalog and the calendar bound."""
    zero = F.lit(0).cast("bigint")
    changes = start.select(
        F.lit(None).cast("date").alias("correction_date"), *PRODUCT_KEY, zero.alias("late_lines"),
        F.col("total_quantity").alias("late_quantity"), F.col("total_amount").alias("late_amount")).unionByName(late)
    days = late.groupBy("country").agg(F.collect_set("correction_date").alias("days"))
    groups = changes.select(*PRODUCT_KEY).distinct()
    same = groups["country"].eqNullSafe(days["country"])
    standing = groups.join(days, same).select(*[groups[c] for c in PRODUCT_KEY], F.explode("days").alias("correction_date")) \
        .select("correction_date", *PRODUCT_KEY, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("late_lines", "bigint"), ("late_quantity", "bigint"), ("late_amount", "decimal(28,2)"))])
    so_far = Window.partitionBy(*PRODUCT_KEY).orderBy(F.col("correction_date").asc_nulls_first())
    totals = changes.unionByName(standing).groupBy("correction_date", *PRODUCT_KEY).agg(
        *[F.sum(c).alias(c) for c in ("late_lines", "late_quantity", "late_amount")]).select(
        "*", F.sum("late_quantity").over(so_far).alias("total_quantity"),
        F.sum("late_amount").over(so_far).cast("decimal(28,2)").alias("total_amount"))
    # A group without any line so far has no totals yet and no rank.
    ranked = rank_both(totals.where("correction_date is not null and total_quantity is not null"),
                       ["correction_date", "country"], ["product", "material"])
    return ranked.where("late_lines > 0").select(
        "correction_date", *PRODUCT_KEY, "late_quantity", F.col("late_amount").cast("decimal(28,2)").alias("late_amount"),
        "total_quantity", "total_amount", "quantity_rank", "revenue_rank")


def correct_leaderboard(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the leaderboard without late lines below ``root``, then one correction per
    day under the day's own number.  Returns the totals without late lines, the late lines and the corrected totals."""
    spark, now = raw.sparkSession, F.current_timestamp().alias("timestamp")
    late_lines_by_day(raw).write.parquet(f"{root}/late")
    late = spark.read.parquet(f"{root}/late")
    store = RunningTotals(spark, f"{root}/totals", PRODUCT_KEY, every=100)
    punctual_totals(raw, late).write.parquet(f"{root}/punctual")
    start = spark.read.parquet(f"{root}/punctual")
    store.add(start.select("*", now), 0)
    for day, in late.select("correction_date").distinct().orderBy("correction_date").collect():
        added = late.where(F.col("correction_date") == day).select(
            *PRODUCT_KEY, F.col("late_quantity").alias("total_quantity"), F.col("late_amount").alias("total_amount"), now)
        store.add(added, day.toordinal())
    return start, late, store.read()


def leaderboard_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Correct the stored leaderboards day by day and return what each correction changed."""
    root, raw = scratch_path(spark, "corrections"), events(spark, base)
    start, late, corrected = correct_leaderboard(raw, root)
    rank_both(corrected, ["country"], ["product", "material"]).write.parquet(f"{root}/leaderboard")
    return correction_steps(start, late)
