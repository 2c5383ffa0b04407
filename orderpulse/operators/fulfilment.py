"""Fulfilled order lines: the five-way join behind every leaderboard.

An order event at time t that is ``Confirmed`` combines with every ``paid``
payment, ``Delivered`` shipment and customer event of the same order id whose
event time lies within t ± 15 minutes (both ends inclusive), and with every
inventory event of that order id at any time.  Each item of each combination
is one fulfilled line, so repeated events multiply lines.

Plan.  The event table is scanned once; all five kinds are parsed in that
scan and projected to a narrow row.  Identical events (producer retries) are
collapsed into one row with a copy count by an aggregate that combines
partially before its shuffle, so a message repeated many times costs one row,
not a product of rows.  The collapsed rows are shuffled by order id, and
everything per order runs inside that partitioning:

* the number of payments and shipments inside each order event's band comes
  from a range window over the order's events, not from a pairwise join;
* the order, customer and item branches are selected after those windows,
  so they share the one scan and the collapsing shuffle (each branch's
  per-order shuffle carries only the columns it needs), and events that
  cannot match are dropped before the joins;
* the remaining order x customer band join and the join with the order's
  items meet partners that are already partitioned by order id.

The result keeps one row per distinct (order event, customer country and id,
item) with ``lines``, the number of identical fulfilled lines it stands for.
Sums over lines are sums of ``value * lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.money import parse_money
from orderpulse.operators.events import CONFIRMED, DELIVERED, PAID, any_kind_fields

# Half-width of the matching band around an order event, in microseconds.
DEFAULT_TOLERANCE_SECONDS = 15 * 60

LINE_COLUMNS = ["order_id", "order_time", "country", "customer_id", "product", "material",
                "sold_by", "quantity", "amount", "lines"]


def narrow_events(raw: DataFrame, keep_value: bool = False, max_delay_seconds: int | None = None) -> DataFrame:
    """Parse all kinds in one scan and keep only what fulfilment needs.

    Rows: kind, order_id, t (event time in microseconds; null for inventory,
    whose time does not matter), country and customer_id (customer events),
    items (inventory events).  Orders, payments and shipments that cannot be
    fulfilled (wrong status or no event time) are dropped here, before the
    shuffle.  With ``max_delay_seconds``, so are events that reached the broker
    later than that, and inventory events are timed like all others.
    """
    p = any_kind_fields(raw)
    k = F.col("key")
    keep = (F.when(k == "order", F.col("_order.orderStatus") == CONFIRMED)
            .when(k == "payment", F.col("_payment.paymentStatus") == PAID)
            .when(k == "shipment", F.col("_shipment.shippingStatus") == DELIVERED)
            .otherwise(F.lit(True)))
    untimed = (k == "inventory") if max_delay_seconds is None else F.lit(False)
    timed = untimed | F.col("event_time").isNotNull()
    if max_delay_seconds is not None:
        timed &= F.unix_micros("timestamp") - F.unix_micros("event_time") <= max_delay_seconds * 1_000_000
    items = F.transform(
        F.col("_inventory.itemsOrdered"),
        lambda x: F.struct(x["product"].alias("product"), x["material"].alias("material"),
                           x["soldBy"].alias("sold_by"), x["quantity"].alias("quantity"),
                           parse_money(x["totalPrice"]).alias("amount")))
    cols = [
        k.alias("kind"), "order_id",
        F.when(~untimed, F.unix_micros("event_time")).alias("t"),
        F.col("_customer.address").alias("country"),
        F.col("_customer.customerId").try_cast("bigint").alias("customer_id"),
        F.when(k == "inventory", items).alias("items"),
    ]
    if keep_value:
        cols.append("value")
    return (p.where(F.coalesce(keep, F.lit(False)) & F.col("order_id").isNotNull() & timed)
            .select(*cols))


def weighted_events(raw: DataFrame, dedupe_messages: bool = False,
                    max_delay_seconds: int | None = None) -> DataFrame:
    """Narrow events with identical ones collapsed into one row with a copy
    count ``w``.  The collapse is an aggregate that combines partially before
    its shuffle, so even a message repeated very many times leaves each map
    task as one row.  With ``dedupe_messages`` a message repeated with the
    same key and byte-identical value counts once."""
    ev = narrow_events(raw, dedupe_messages, max_delay_seconds)
    keys = ["kind", "order_id", "t", "country", "customer_id", "items"]
    if dedupe_messages:
        ev = ev.groupBy(*keys, "value").agg(F.lit(1).alias("_one")).drop("value", "_one")
    return ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("w"))


def fulfilled_line_groups(raw: DataFrame, tolerance_seconds: int = DEFAULT_TOLERANCE_SECONDS,
                          dedupe_messages: bool = False, max_delay_seconds: int | None = None,
                          inventory_tolerance_seconds: int | None = None) -> DataFrame:
    """Weighted fulfilled lines (see module docstring); columns LINE_COLUMNS.

    With ``max_delay_seconds`` only events that reached the broker within that
    time count, and ``inventory_tolerance_seconds`` then bounds how far an
    inventory event may lie from the order event."""
    tol = tolerance_seconds * 1_000_000
    ev = weighted_events(raw, dedupe_messages, max_delay_seconds)
    kind = F.col("kind")

    # Windows over every event of the order: payments and shipments in each
    # order event's band give the order event's weight v; summing v over
    # each customer event's band, and over the whole order, tells which
    # customer events and which inventory events can take part at all.  The
    # three branches below are selected after these windows, so they share
    # one scan and one shuffle, and partners that cannot match are dropped
    # before the joins.
    band = Window.partitionBy("order_id").orderBy("t").rangeBetween(-tol, tol)
    whole = Window.partitionBy("order_id")
    ev = (ev.withColumn("pay", F.sum(F.when(kind == "payment", F.col("w")).otherwise(0)).over(band))
          .withColumn("ship", F.sum(F.when(kind == "shipment", F.col("w")).otherwise(0)).over(band)))
    ev = ev.withColumn("v", F.when(kind == "order", F.col("w") * F.col("pay") * F.col("ship"))
                       .otherwise(0))
    ev = (ev.withColumn("v_near", F.sum("v").over(band))
          .withColumn("v_order", F.sum("v").over(whole)))
    orders = (ev.where((kind == "order") & (F.col("v") > 0))
              .select("order_id", F.col("t").alias("t_o"), "v"))

    customers = (ev.where((kind == "customer") & (F.col("v_near") > 0))
                 .select(F.col("order_id").alias("c_order_id"), F.col("t").alias("t_c"),
                         "country", "customer_id", F.col("w").alias("w_c")))
    matched = orders.join(
        customers,
        (orders["order_id"] == customers["c_order_id"])
        & customers["t_c"].between(orders["t_o"] - tol, orders["t_o"] + tol))
    per_order = (matched.groupBy("order_id", "t_o", "country", "customer_id")
                 .agg(F.sum(F.col("v") * F.col("w_c")).alias("mult")))

    items = (ev.where((kind == "inventory") & (F.col("v_order") > 0))
             .select("order_id", F.col("t").alias("t_i"), "w", F.explode("items").alias("it"))
             .groupBy("order_id", "t_i", F.col("it.product").alias("product"),
                      F.col("it.material").alias("material"), F.col("it.sold_by").alias("sold_by"),
                      F.col("it.quantity").alias("quantity"), F.col("it.amount").alias("amount"))
             .agg(F.sum("w").alias("wi")))

    lines = per_order.join(items, "order_id")
    if inventory_tolerance_seconds is not None:
        lines = lines.where(F.abs(F.col("t_i") - F.col("t_o")) <= inventory_tolerance_seconds * 1_000_000)
    return lines.select(
        "order_id", F.timestamp_micros("t_o").alias("order_time"), "country", "customer_id",
        "product", "material", "sold_by", "quantity", "amount",
        (F.col("mult") * F.col("wi")).alias("lines"))


def expand_lines(groups: DataFrame, block: int = 1024) -> DataFrame:
    """One output row per fulfilled line (the multiset form).  A much repeated
    line is first split into blocks, so no row ever holds a large array."""
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("lines") - 1) / block))
    rest = F.least(F.lit(block), F.col("lines") - F.col("_block") * block).cast("int")
    return (groups.where("lines > 0").withColumn("_block", F.explode(blocks))
            .withColumn("_n", F.explode(F.array_repeat(F.lit(1), rest))).drop("_n", "_block", "lines"))
