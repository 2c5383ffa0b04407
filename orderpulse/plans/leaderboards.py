"""Product leaderboards and the reports built on fulfilled order lines.

All of these read the event table ``order_events`` and share one definition
of a fulfilled line (``orderpulse.operators.fulfilment``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.money import parse_money
from orderpulse.operators import events as ev
from orderpulse.operators.fulfilment import expand_lines, fulfilled_line_groups
from orderpulse.operators.leaderboard import (
    PRODUCT_KEY, amount_sum, quantity_sum, rank_both, rank_distributed, top_n, totals)
from orderpulse.session import checkpoint_dir
from orderpulse.sources.tables import read_table

LEADERBOARD_COLUMNS = ["country", "product", "material", "total_quantity", "total_amount",
                       "quantity_rank", "revenue_rank", "timestamp"]


def events(spark: SparkSession, base: str) -> DataFrame:
    return ev.decode_envelope(read_table(spark, base, "order_events"))


def leaderboard_from_lines(lines: DataFrame, many_products: bool = False) -> DataFrame:
    """Both measures per (country, product, material), ranked within country,
    stamped with one processing time."""
    ranked = rank_both(totals(lines), ["country"], ["product", "material"], many_products)
    return ranked.withColumn("timestamp", F.current_timestamp()).select(*LEADERBOARD_COLUMNS)


def product_leaderboards_from_events(raw: DataFrame, dedupe_messages: bool = False,
                                     many_products: bool = False) -> DataFrame:
    """Both leaderboards from an event DataFrame.  ``many_products`` ranks each
    country in many tasks, for catalogs that grow with the number of orders."""
    return leaderboard_from_lines(fulfilled_line_groups(raw, dedupe_messages=dedupe_messages), many_products)


def product_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    """Batch flagship: per-country product leaderboards by units and revenue."""
    return product_leaderboards_from_events(events(spark, base))


def deduplicated_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """The flagship with producer retries (same key, same value) counted once."""
    return product_leaderboards_from_events(events(spark, base), dedupe_messages=True)


def quantity_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    b = product_leaderboards(spark, base)
    return b.select("country", "product", "material", "total_quantity",
                    F.col("quantity_rank").alias("rank"), "timestamp")


def revenue_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    b = product_leaderboards(spark, base)
    return b.select("country", "product", "material", "total_amount",
                    F.col("revenue_rank").alias("rank"), "timestamp")


def top_n_leaderboard(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top ``n`` rows per country of each leaderboard, cut from the full ranking."""
    b = product_leaderboards(spark, base)
    q = top_n(b.select(F.lit("quantity").alias("measure"), "country", "product", "material",
                       F.col("total_quantity").cast("decimal(28,2)").alias("total"),
                       F.col("quantity_rank").alias("rank")), n)
    r = top_n(b.select(F.lit("revenue").alias("measure"), "country", "product", "material",
                       F.col("total_amount").alias("total"), F.col("revenue_rank").alias("rank")), n)
    return q.unionByName(r)


def fulfilled_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every fulfilled order line, one row per line (rows may repeat)."""
    g = fulfilled_line_groups(events(spark, base))
    return expand_lines(g).select(
        "order_id", "country", "product", "material", "sold_by", "quantity", "amount",
        "order_time")


def _utc_date(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def windowed_leaderboard(spark: SparkSession, base: str, days: int = 7, slide_days: int = 1) -> DataFrame:
    """Leaderboards over sliding event-time windows of ``days`` days starting at
    every UTC midnight.  Lines are first summed per day, then each day's sums
    are assigned to the windows that contain it."""
    g = fulfilled_line_groups(events(spark, base))
    daily = (g.withColumn("day_start", F.timestamp_seconds(
                F.unix_date(_utc_date("order_time")).cast("bigint") * 86_400))
             .groupBy("day_start", *PRODUCT_KEY)
             .agg(quantity_sum().alias("q"), amount_sum().alias("a")))
    win = F.window("day_start", f"{days} days", f"{slide_days} days")
    w = (daily.groupBy(win.alias("w"), *PRODUCT_KEY)
         .agg(F.sum("q").cast("bigint").alias("total_quantity"),
              F.sum("a").cast("decimal(28,2)").alias("total_amount")))
    w = w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 *PRODUCT_KEY, "total_quantity", "total_amount")
    return rank_both(w, ["window_start", "country"], ["product", "material"])


def daily_leaderboard_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """One cumulative leaderboard per UTC day from the first to the last sale
    day.  Each group's running totals are the previous day's plus that day's
    lines; a group's row is repeated for the days until its next sale (or the
    last day), so every snapshot lists every group seen so far."""
    g = fulfilled_line_groups(events(spark, base)).withColumn("day", _utc_date("order_time"))
    checkpoint_dir(spark)
    daily = (g.groupBy(*PRODUCT_KEY, "day")
             .agg(quantity_sum().alias("q"), amount_sum().alias("a"))).checkpoint(eager=True)
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        last_day = "1970-01-01"
    by_group = Window.partitionBy(*PRODUCT_KEY).orderBy("day")
    running = by_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        *PRODUCT_KEY, "day",
        F.sum("q").over(running).cast("bigint").alias("total_quantity"),
        F.sum("a").over(running).cast("decimal(28,2)").alias("total_amount"),
        F.lead("day").over(by_group).alias("next_day"))
    until = F.coalesce(F.date_sub("next_day", 1), F.lit(last_day).cast("date"))
    snaps = cum.select(F.explode(F.sequence("day", until)).alias("snapshot_date"), *PRODUCT_KEY,
                       "total_quantity", "total_amount")
    return rank_both(snaps, ["snapshot_date", "country"], ["product", "material"])


def seller_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Per-country seller ranking by units and revenue."""
    g = fulfilled_line_groups(events(spark, base))
    t = totals(g, ["country", "sold_by"])
    return rank_both(t, ["country"], ["sold_by"])


def customer_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Units, orders and line revenue per customer account and country."""
    g = fulfilled_line_groups(events(spark, base))
    t = g.groupBy("customer_id", "country").agg(
        F.countDistinct("order_id").alias("orders"),
        quantity_sum().alias("total_quantity"), amount_sum().alias("total_amount"))
    # Customers per country grow with the data, so the ranking is spread over
    # range partitions instead of one window partition per country.
    return rank_distributed(t, ["country"], "total_amount", ["customer_id"], "rank")


def daily_country_sales(spark: SparkSession, base: str) -> DataFrame:
    """Daily fulfilled units, orders and revenue per country."""
    g = fulfilled_line_groups(events(spark, base)).withColumn("sale_date", _utc_date("order_time"))
    return g.groupBy("sale_date", "country").agg(
        F.countDistinct("order_id").alias("orders"),
        quantity_sum().alias("total_quantity"), amount_sum().alias("total_amount"))


def distinct_buyers_approx(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct buyers per product group, from mergeable HLL
    sketches (exact for small groups), plus the exact number of lines."""
    g = fulfilled_line_groups(events(spark, base))
    return g.groupBy(*PRODUCT_KEY).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)), F.lit(0))
        .cast("bigint").alias("buyers"),
        F.sum("lines").cast("bigint").alias("lines"))


def customer_countries(spark: SparkSession, base: str) -> DataFrame:
    """Customer events reduced to order id, country and time."""
    return ev.customer_countries(events(spark, base))


def event_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Inventory events exploded to one row per item."""
    return ev.event_order_lines(events(spark, base))


def confirmed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order events whose status is exactly Confirmed."""
    return ev.confirmed_orders(events(spark, base))


def paid_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payment events whose status is exactly paid."""
    return ev.paid_payments(events(spark, base))


def delivered_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Shipment events whose status is exactly Delivered."""
    return ev.delivered_shipments(events(spark, base))


def late_events(spark: SparkSession, base: str) -> DataFrame:
    """Messages that reached the broker over 30 minutes after their event time."""
    return ev.late_events(events(spark, base))


def event_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Messages no leaderboard can use, with the first failing reason."""
    return ev.quarantine(events(spark, base))


def parse_money_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Payment amounts as sent and as parsed money."""
    p = read_table(spark, base, "payment_records")
    return p.select("request_id", F.col("amount").alias("amount_text"),
                    parse_money(F.col("amount")).alias("amount"))
