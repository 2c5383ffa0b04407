"""Reports that combine the loaded order lines with catalog and customers:
basket values, products bought together, stock, and sales that came late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.operators.first_wins import first_per_key
from orderpulse.operators.fulfilment import fulfilled_line_groups
from orderpulse.operators.leaderboard import PRODUCT_KEY, amount_sum, quantity_sum
from orderpulse.plans import catalog as cat
from orderpulse.plans import orders as ords
from orderpulse.plans import profiles as prof
from orderpulse.plans.leaderboards import events
from orderpulse.session import checkpoint_dir
from orderpulse.sources.tables import read_table

# What the stream waits for: its watermark, and its band around the order event
# for inventory events.
STREAM_DELAY_SECONDS = 30 * 60
STREAM_INVENTORY_SECONDS = 60 * 60


def value_distribution(baskets: DataFrame, keys: list[str]) -> DataFrame:
    """Number, median and 90th percentile of ``value`` per key, where a
    percentile is the smallest value that at least that share is not above.

    Equal values are counted first.  Running counts are then taken over ranges
    of 100 currency units and inside each range, so that no task orders more
    rows than there are different amounts, however many baskets a key has."""
    values = (baskets.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.col("value") / 100)))
    per_key = Window.partitionBy(*keys)
    before = per_key.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(*keys, "range").agg(F.sum("n").alias("n")).select(
        *keys, "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(per_key).alias("baskets"))
    inside = Window.partitionBy(*keys, "range").orderBy("value")
    reached = values.join(ranges, [*keys, "range"]).withColumn("reached", F.col("before") + F.sum("n").over(inside))
    return reached.groupBy(*keys).agg(
        F.max("baskets").alias("baskets"),
        F.min(F.when(F.col("reached") * 2 >= F.col("baskets"), F.col("value"))).alias("p50"),
        F.min(F.when(F.col("reached") * 10 >= F.col("baskets") * 9, F.col("value"))).alias("p90"))


def basket_value_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Number, median and 90th percentile of basket values per country, in the
    country's own currency."""
    orders, profiles, catalog = ords.inputs(spark, base)
    baskets = ords.baskets(orders)
    totals = ords.summarize(ords.priced_basket_items(baskets, catalog)).select("order_id", F.col("grand_total").alias("value"))
    accepted = prof.accepted_records(profiles).select("customer_id", "country", *prof.ARRIVAL)
    homes = prof.currency_of(first_per_key(accepted, ["customer_id"], prof.ARRIVAL)) \
        .where("currency IS NOT NULL").select("customer_id", "country", "currency")
    priced = totals.join(baskets.select("order_id", "customer_id"), "order_id").join(homes, "customer_id")
    return value_distribution(priced, ["country", "currency"])


def product_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, from (order_id, product) rows:
    how many orders hold each and both, and how much more often they meet than
    by chance (lift).  Pairs are made inside one order's own product list."""
    held = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product")).alias("products"))
    checkpoint_dir(lines.sparkSession)
    held = held.checkpoint()
    first = held.select("products", F.posexplode("products").alias("at", "product_a"))
    together = first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products")))
                            .alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    single = held.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    orders = held.agg(F.count(F.lit(1))).scalar()
    return (together.join(single.toDF("product_a", "orders_a"), "product_a")
            .join(single.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_a", "orders_b", "orders_together",
                    (F.col("orders_together").cast("double") * orders
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products bought in the same order, as a basis for recommendations."""
    orders, profiles, catalog = ords.inputs(spark, base)
    lines = ords.order_products(ords.loaded_orders(orders, profiles), catalog)
    names = cat.terms_by_offer_id(catalog).select("offer_id", F.col("product_name").alias("product"))
    return product_pairs(lines.join(names, "offer_id").select("order_id", "product"))


def stock_after(offers: DataFrame, lines: DataFrame, opening: int = cat.OPENING_STOCK) -> DataFrame:
    """Stock of each offer after ``lines`` (offer_id, order_id, created_at,
    quantity) were taken in order of time, and when it ran out.

    Running sums are taken over days and inside each day, so that an offer in
    very many orders is not summed by one task."""
    lines = lines.withColumn("day", F.floor(F.unix_micros("created_at") / 86_400_000_000))
    earlier = Window.partitionBy("offer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("offer_id", "day").agg(F.sum("quantity").alias("taken")) \
        .select("offer_id", "day", F.coalesce(F.sum("taken").over(earlier), F.lit(0)).alias("taken_before"))
    inside = Window.partitionBy("offer_id", "day").orderBy("created_at", "order_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lines.join(days, ["offer_id", "day"]) \
        .withColumn("taken", F.col("taken_before") + F.sum("quantity").over(inside))
    sold = running.groupBy("offer_id").agg(
        F.sum("quantity").alias("units"), F.min(F.when(F.col("taken") >= opening, F.col("created_at"))).alias("ran_out_at"),
        F.count_if(F.col("quantity") > opening - F.col("taken") + F.col("quantity")).alias("short"))
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return offers.join(sold, "offer_id", "left").select(
        "offer_id", units.alias("units_ordered"), (opening - units).alias("units_left"), "ran_out_at",
        F.coalesce("short", F.lit(0)).alias("orders_short"))


def stock_runout(spark: SparkSession, base: str) -> DataFrame:
    """Stock left of each offer after all confirmed orders."""
    orders, profiles, catalog = ords.inputs(spark, base)
    loaded = ords.loaded_orders(orders, profiles)
    confirmed = ords.latest_status(ords.status_history(read_table(spark, base, "status_records"), loaded)) \
        .where("order_status = 'Confirmed'").select("order_id")
    lines = ords.order_products(loaded, catalog).join(confirmed, "order_id", "left_semi")
    return stock_after(ords.known_offer_ids(catalog), lines.select("offer_id", "order_id", "created_at", "quantity"))


def late_sales(raw: DataFrame) -> DataFrame:
    """Fulfilled lines that the streamed leaderboard may miss, per product group.

    Late is what all lines hold beyond those whose five events all came in time,
    so both are summed together, the latter with a negative weight."""
    lines = fulfilled_line_groups(raw)
    prompt = fulfilled_line_groups(raw, max_delay_seconds=STREAM_DELAY_SECONDS,
                                   inventory_tolerance_seconds=STREAM_INVENTORY_SECONDS)
    measured = [*PRODUCT_KEY, "quantity", "amount"]
    both = lines.select(*measured, "lines", F.col("lines").alias("late")).unionByName(
        prompt.select(*measured, F.lit(0).cast("bigint").alias("lines"), (-F.col("lines")).alias("late")))
    return both.groupBy(*PRODUCT_KEY).agg(
        F.sum("late").cast("bigint").alias("late_lines"), quantity_sum("late").alias("late_quantity"),
        amount_sum("late").alias("late_amount"), quantity_sum().alias("total_quantity"),
        amount_sum().alias("total_amount")).where("late_lines > 0")


def late_order_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue per country, product and material that came too late
    for the streamed leaderboard."""
    return late_sales(events(spark, base))
