"""Order loads, pricing and order totals.

Order records: the first valid record of each order id in arrival order
(created_at, then request_id) counts; client retries change nothing.  Orders
load only for customers accepted by the profile load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.money import format_money, parse_money
from orderpulse.operators.first_wins import first_per_key, mark_first
from orderpulse.plans import catalog as cat
from orderpulse.plans import profiles as prof
from orderpulse.sources.tables import read_table

ARRIVAL = ["created_at", "request_id"]
SUMMARY_FIELDS = ["itemsSubtotal", "tax", "discount", "grandTotal"]
STATUS_LIMIT = 100


def order_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_records")


def with_reason(records: DataFrame) -> DataFrame:
    nulls = F.greatest(*[F.col(c).isNull() for c in ["order_id", "customer_id", "items", "created_at"]],
                       *[F.col(f"order_summary.{f}").isNull() for f in SUMMARY_FIELDS])
    reason = (F.when(nulls, F.lit("null_field"))
              .when(F.length("order_id") > 255, F.lit("order_id_too_long")))
    return records.withColumn("reason", reason)


def marked_orders(records: DataFrame) -> DataFrame:
    """Valid records with ``is_first`` marking the first record of each order."""
    valid = with_reason(records).where(F.col("reason").isNull()).drop("reason")
    return mark_first(valid, ["order_id"], ARRIVAL, "request_id")


def baskets(records: DataFrame, columns: Sequence[Column | str] | None = None) -> DataFrame:
    """The counting record of each order id (customer known or not).  With
    ``columns``, only these, the order id and the arrival are shuffled and returned."""
    valid = with_reason(records).where(F.col("reason").isNull()).drop("reason")
    return first_per_key(valid if columns is None else valid.select("order_id", *ARRIVAL, *columns), ["order_id"], ARRIVAL)


def order_customers(records: DataFrame, customers: DataFrame) -> DataFrame:
    """``customers`` (rows with a customer_id) by the orders that they placed.  Joined to
    an order's items or document by order id, they spare moving those by customer."""
    return baskets(records, ["customer_id"]).select("order_id", "customer_id") \
        .join(customers, "customer_id").drop("customer_id")


def known_customers(profiles: DataFrame) -> DataFrame:
    """Ids of accepted customers, which may repeat: only without an aggregate can
    adaptive execution split a join with the orders of one very busy customer."""
    return prof.accepted_records(profiles).select("customer_id")


def order_outcomes(records: DataFrame, profiles: DataFrame) -> DataFrame:
    r = with_reason(records)
    m = marked_orders(records)
    known, first = known_customers(profiles), m.where("is_first")

    def rows(df, outcome):
        return df.select("request_id", "order_id", F.lit(outcome).alias("outcome"))
    valid = (rows(m.where("not is_first"), "repeat")
             .unionByName(rows(first.join(known, "customer_id", "left_semi"), "loaded"))
             .unionByName(rows(first.join(known, "customer_id", "left_anti"), "unknown_customer")))
    invalid = r.where(F.col("reason").isNotNull()).select("request_id", "order_id",
                                                          F.lit("invalid").alias("outcome"))
    return valid.unionByName(invalid)


def loaded_orders(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Counting records of orders whose customer is known."""
    return baskets(records).join(known_customers(profiles), "customer_id", "left_semi")


def customer_orders(loaded: DataFrame) -> DataFrame:
    return loaded.select("order_id", "customer_id", "created_at")


def basket_items(orders: DataFrame) -> DataFrame:
    """One row per basket item with its position (from 0)."""
    return orders.select("order_id", "created_at", "customer_id",
                         F.posexplode("items").alias("position", "it"))


def known_offer_ids(catalog_records: DataFrame) -> DataFrame:
    return cat.valid_records(catalog_records).select("offer_id").distinct()


def order_products(loaded: DataFrame, catalog_records: DataFrame) -> DataFrame:
    items = basket_items(loaded).select(
        "order_id", "position", "created_at", F.col("it.id").alias("offer_id"),
        F.col("it.quantity").alias("quantity"),
        parse_money(F.col("it.totalPrice"), 10).alias("total_price"))
    kept = (items.where(F.col("quantity").isNotNull() & F.col("total_price").isNotNull())
            .join(known_offer_ids(catalog_records), "offer_id", "left_semi"))
    first = first_per_key(kept, ["order_id", "offer_id"], ["position"])
    return first.select("order_id", "offer_id", "quantity", "total_price", "position", "created_at")


def order_summaries(loaded: DataFrame) -> DataFrame:
    s = loaded.select("order_id", "created_at",
                      parse_money(F.col("order_summary.itemsSubtotal"), 10).alias("items_subtotal"),
                      parse_money(F.col("order_summary.tax"), 10).alias("tax"),
                      parse_money(F.col("order_summary.discount"), 10).alias("discount"),
                      parse_money(F.col("order_summary.grandTotal"), 10).alias("grand_total"))
    ok = F.col("items_subtotal").isNotNull() & F.col("tax").isNotNull() & \
        F.col("discount").isNotNull() & F.col("grand_total").isNotNull()
    return s.where(ok).select("order_id", "items_subtotal", "tax", "discount", "grand_total",
                              "created_at")


def collect_order_items(products: DataFrame) -> DataFrame:
    """Lines gathered back into one array per order, by position."""
    g = products.groupBy("order_id").agg(F.array_sort(F.collect_list(
        F.struct("position", "offer_id", "quantity", "total_price"))).alias("_items"))
    items = F.transform("_items", lambda x: F.struct(x["offer_id"].alias("offer_id"),
                                                      x["quantity"].alias("quantity"),
                                                      x["total_price"].alias("total_price")))
    return g.select("order_id", items.alias("items"), F.size("_items").alias("item_count"))


# Status history ---------------------------------------------------------------

def status_history(status_records: DataFrame, orders: DataFrame) -> DataFrame:
    counting = (status_records
                .where(F.col("order_status").isNotNull()
                       & (F.length("order_status") <= STATUS_LIMIT)
                       & F.col("updated_at").isNotNull())
                .join(orders.select("order_id"), "order_id", "left_semi"))
    first = first_per_key(counting.select("order_id", "updated_at", "order_status", "request_id"),
                          ["order_id", "updated_at"], ["request_id"])
    return first.select("order_id", "updated_at", "order_status")


def with_status_reason(status_records: DataFrame) -> DataFrame:
    return status_records.withColumn("reason", F.when(F.col("order_status").isNull(), "null_status")
                                     .when(F.length("order_status") > STATUS_LIMIT, "status_too_long")
                                     .when(F.col("updated_at").isNull(), "null_field"))


def status_rejects(status_records: DataFrame, orders: DataFrame) -> DataFrame:
    known = orders.select("order_id").withColumn("_known", F.lit(True))
    s = status_records.join(known, "order_id", "left")
    reason = (F.when(F.col("order_status").isNull(), "null_status")
              .when(F.length("order_status") > STATUS_LIMIT, "status_too_long")
              .when(F.col("_known").isNull(), "unknown_order"))
    return s.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_status(history: DataFrame) -> DataFrame:
    return history.groupBy("order_id").agg(
        F.max_by("order_status", "updated_at").alias("order_status"),
        F.max("updated_at").alias("updated_at"), F.count(F.lit(1)).alias("updates"))


# Pricing ------------------------------------------------------------------------

def priced_basket_items(basket_rows: DataFrame, catalog_records: DataFrame) -> DataFrame:
    """Every basket item with its terms when priced (terms null otherwise)."""
    terms = cat.terms_by_offer_id(catalog_records).select(
        F.col("offer_id").alias("_tid"), "price", "tax_rate", "discount_rate",
        F.col("product_name").alias("product"), F.col("material_name").alias("material"),
        F.col("seller_name").alias("sold_by"))
    items = basket_items(basket_rows).select(
        "order_id", "customer_id", "position", F.col("it.id").alias("offer_id"),
        F.col("it.quantity").alias("quantity"))
    j = items.join(terms, items["offer_id"] == terms["_tid"], "left").drop("_tid")
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    line_total = (F.col("quantity") * F.col("price")).cast("decimal(18,2)")
    return j.select(
        "*", priced.alias("priced"),
        F.when(priced, line_total).alias("line_total"),
        F.when(priced, (line_total * F.col("tax_rate")).cast("decimal(22,4)")).alias("line_tax"),
        F.when(priced, (line_total * F.col("discount_rate")).cast("decimal(22,4)")).alias("line_discount"))


def price_lines_from(basket_rows: DataFrame, catalog_records: DataFrame) -> DataFrame:
    p = priced_basket_items(basket_rows, catalog_records).where("priced")
    return p.select("order_id", "position", "offer_id", "quantity", "price", "line_total",
                    "line_tax", "line_discount")


def summarize(items: DataFrame, rounding: str = "line") -> DataFrame:
    """Order totals from priced basket items.

    ``rounding="line"`` rounds each line's tax and discount to cents before
    summing; ``"order"`` sums unrounded values and rounds each total once.
    Both round half up on exact decimals.
    """
    priced = F.col("priced")
    if rounding == "line":
        tax = F.sum(F.when(priced, F.round("line_tax", 2)))
        disc = F.sum(F.when(priced, F.round("line_discount", 2)))
    else:
        tax = F.sum(F.when(priced, F.col("line_tax")))
        disc = F.sum(F.when(priced, F.col("line_discount")))
    g = items.groupBy("order_id").agg(
        F.sum(F.when(priced, F.col("line_total"))).alias("items_subtotal"),
        tax.alias("_tax"), disc.alias("_disc"),
        F.sum(F.when(priced, 1).otherwise(0)).cast("int").alias("_priced"),
        F.sum(F.when(priced, 0).otherwise(1)).cast("int").alias("unpriced_items"))
    g = g.where(F.col("_priced") > 0)
    grand = F.col("items_subtotal") + F.col("_tax") - F.col("_disc")
    if rounding != "line":
        grand = F.round(grand, 2)
    return g.select(
        "order_id", F.col("items_subtotal").cast("decimal(18,2)").alias("items_subtotal"),
        F.round("_tax", 2).cast("decimal(18,2)").alias("tax"),
        F.round("_disc", 2).cast("decimal(18,2)").alias("discount"),
        grand.cast("decimal(18,2)").alias("grand_total"), "unpriced_items")


def summary_audit(loaded: DataFrame, catalog_records: DataFrame) -> DataFrame:
    stored = order_summaries(loaded)
    items = priced_basket_items(loaded, catalog_records)
    computed = summarize(items, "line").select("order_id", F.col("grand_total").alias("computed"),
                                               "unpriced_items")
    basket_size = loaded.select("order_id", F.size("items").cast("int").alias("_n"))
    j = stored.join(computed, "order_id", "left").join(basket_size, "order_id", "left")
    unpriced = F.coalesce("unpriced_items", "_n").cast("int")
    out = j.select("order_id", F.col("grand_total").cast("decimal(18,2)").alias("stored_grand_total"),
                   F.col("computed").alias("computed_grand_total"),
                   (F.col("grand_total") - F.col("computed")).cast("decimal(18,2)").alias("difference"),
                   unpriced.alias("unpriced_items"))
    return out.where(F.col("computed_grand_total").isNull() | (F.col("difference") != 0)
                     | (F.col("unpriced_items") > 0))


def built_orders(records: DataFrame, profiles: DataFrame, catalog_records: DataFrame) -> DataFrame:
    """Priced order documents for customers with a currency: item names,
    locale-formatted line and summary money, per-line rounding."""
    b = baskets(records)
    items = priced_basket_items(b, catalog_records)
    summary = summarize(items, "line")
    currency = prof.currency_of(prof.directory_from_records(profiles)) \
        .where(F.col("currency").isNotNull()).select("customer_id", "country", "currency")
    per_item = items.where("priced").join(order_customers(records, currency), "order_id")
    def fm(c):
        return format_money(c, F.col("country"))
    # Formatted before the aggregate, which would evaluate the same expressions uncompiled.
    line = F.struct(F.col("position"), F.col("offer_id").alias("id"), "product", "material", "sold_by",
                    "quantity", fm(F.col("line_total")).alias("total_price"),
                    fm(F.round("line_tax", 2)).alias("tax"),
                    fm(F.round("line_discount", 2)).alias("discount"))
    lines = per_item.select("order_id", "customer_id", "country", "currency", line.alias("_line")) \
        .groupBy("order_id", "customer_id", "country", "currency") \
        .agg(F.array_sort(F.collect_list("_line")).alias("_items"))
    j = lines.join(summary, "order_id")
    items_col = F.transform("_items", lambda x: x.dropFields("position"))
    return j.select(
        "order_id", "customer_id", "country", "currency", items_col.alias("items"),
        F.struct(fm(F.col("items_subtotal")).alias("itemsSubtotal"), fm(F.col("tax")).alias("tax"),
                 fm(F.col("discount")).alias("discount"),
                 fm(F.col("grand_total")).alias("grandTotal")).alias("order_summary"))


def inputs(spark: SparkSession, base: str):
    return (order_records(spark, base), prof.profile_records(spark, base),
            cat.catalog_records(spark, base))


# Jobs -------------------------------------------------------------------------------

def ingest_orders(spark: SparkSession, base: str) -> DataFrame:
    """Per-record outcome of loading orders: invalid, repeat, unknown_customer or loaded."""
    o, p, _ = inputs(spark, base)
    return order_outcomes(o, p)


def load_customer_order(spark: SparkSession, base: str) -> DataFrame:
    """Order headers of known customers."""
    o, p, _ = inputs(spark, base)
    return customer_orders(loaded_orders(o, p))


def load_order_products(spark: SparkSession, base: str) -> DataFrame:
    """Order lines: one per order and known offer, first occurrence kept."""
    o, p, c = inputs(spark, base)
    return order_products(loaded_orders(o, p), c)


def load_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """The sent order totals, parsed but not recomputed."""
    o, p, _ = inputs(spark, base)
    return order_summaries(loaded_orders(o, p))


def collect_items(spark: SparkSession, base: str) -> DataFrame:
    """Loaded order lines gathered back into one array per order."""
    o, p, c = inputs(spark, base)
    return collect_order_items(order_products(loaded_orders(o, p), c))


def ingest_order_status(spark: SparkSession, base: str) -> DataFrame:
    """Appended status history of known orders."""
    o, p, _ = inputs(spark, base)
    return status_history(read_table(spark, base, "status_records"), loaded_orders(o, p))


def current_order_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest status of every order with a history."""
    return latest_status(ingest_order_status(spark, base))


def price_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every priced basket line with its unrounded tax and discount."""
    o, _, c = inputs(spark, base)
    return price_lines_from(baskets(o), c)


def order_summary_by_line(spark: SparkSession, base: str) -> DataFrame:
    """Order totals with per-line rounding."""
    o, _, c = inputs(spark, base)
    return summarize(priced_basket_items(baskets(o), c), "line")


def order_summary_by_order(spark: SparkSession, base: str) -> DataFrame:
    """Order totals rounded once per order."""
    o, _, c = inputs(spark, base)
    return summarize(priced_basket_items(baskets(o), c), "order")


def order_summary_audit(spark: SparkSession, base: str) -> DataFrame:
    """Loaded orders whose sent total disagrees with the recomputation."""
    o, p, c = inputs(spark, base)
    return summary_audit(loaded_orders(o, p), c)


def build_orders(spark: SparkSession, base: str) -> DataFrame:
    """Priced order documents with locale money text."""
    o, p, c = inputs(spark, base)
    return built_orders(o, p, c)


def format_order_money(spark: SparkSession, base: str) -> DataFrame:
    """Order totals (per-line rounding) as locale money text."""
    o, p, c = inputs(spark, base)
    b = baskets(o)
    s = summarize(priced_basket_items(b, c), "line")
    currency = prof.currency_of(prof.directory_from_records(p)) \
        .where(F.col("currency").isNotNull()).select("customer_id", "country")
    j = s.join(b.select("order_id", "customer_id"), "order_id").join(currency, "customer_id")
    def fm(c_):
        return format_money(F.col(c_), F.col("country"))
    return j.select("order_id", "country", fm("items_subtotal").alias("items_subtotal"),
                    fm("tax").alias("tax"), fm("discount").alias("discount"),
                    fm("grand_total").alias("grand_total"))


def order_requests(spark: SparkSession, base: str) -> DataFrame:
    """Built orders narrowed to the order service's request shape."""
    o, p, c = inputs(spark, base)
    built = built_orders(o, p, c)
    created = baskets(o, []).select("order_id", "created_at")
    items = F.transform("items", lambda x: F.struct(x["id"].alias("id"), x["quantity"].alias("quantity"),
                                                     x["total_price"].alias("totalPrice")))
    return built.join(created, "order_id").select("order_id", "customer_id", items.alias("items"),
                                                  "order_summary", "created_at")


def order_rejects(records: DataFrame, profiles: DataFrame, catalog_records: DataFrame) -> DataFrame:
    """Refused order records and dropped lines, each with a reason."""
    o = order_outcomes(records, profiles).where(F.col("outcome") != "loaded")
    r = with_reason(records).select("request_id", "reason")
    refused = o.join(r, "request_id").select(
        "request_id", F.lit(None).cast("int").alias("position"),
        F.coalesce("reason", "outcome").alias("reason"))
    loaded = loaded_orders(records, profiles)
    items = loaded.select("request_id", "order_id", F.posexplode("items").alias("position", "it"))
    offers = known_offer_ids(catalog_records).withColumn("_known", F.lit(True))
    j = items.join(offers, items["it.id"] == offers["offer_id"], "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_offer")
              .when(F.col("it.quantity").isNull(), "null_quantity")
              .when(parse_money(F.col("it.totalPrice"), 10).isNull(), "bad_price"))
    dropped = j.select("request_id", F.col("position").cast("int"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    kept = order_products(loaded, catalog_records).select("order_id", "position")
    repeated = (items.select("request_id", "order_id", "position")
                .join(j.where(F.col("_known").isNotNull() & F.col("it.quantity").isNotNull()
                              & parse_money(F.col("it.totalPrice"), 10).isNotNull())
                      .select("request_id", "position"), ["request_id", "position"], "left_semi")
                .join(kept, ["order_id", "position"], "left_anti")
                .select("request_id", F.col("position").cast("int"), F.lit("repeated_offer").alias("reason")))
    return refused.unionByName(dropped).unionByName(repeated)


def load_orders(records: DataFrame, profiles: DataFrame, catalog_records: DataFrame,
                status_records: DataFrame) -> dict[str, DataFrame]:
    loaded = loaded_orders(records, profiles)
    return {
        "customer_order": customer_orders(loaded),
        "order_products": order_products(loaded, catalog_records),
        "order_summary": order_summaries(loaded),
        "order_status": status_history(status_records, loaded),
        "rejects": order_rejects(records, profiles, catalog_records),
        "status_rejects": status_rejects(status_records, loaded),
    }


TABLE_KEYS = {"customer_order": ["order_id"], "order_products": ["order_id", "offer_id"],
              "order_summary": ["order_id"], "order_status": ["order_id", "updated_at"],
              "rejects": ["request_id", "position"], "status_rejects": ["request_id"]}


def status_timeline(history: DataFrame) -> DataFrame:
    """Each status an order went through, when it entered and left it, and
    the hours spent in it (null while it is the current status)."""
    w = Window.partitionBy("order_id").orderBy("updated_at")
    left = F.lead("updated_at").over(w)
    return history.select(
        "order_id", "order_status", F.col("updated_at").alias("entered_at"), left.alias("left_at"),
        F.row_number().over(w).alias("step")).select(
        "order_id", "step", "order_status", "entered_at", "left_at",
        ((F.unix_micros("left_at") - F.unix_micros("entered_at")) / 3_600_000_000)
        .cast("double").alias("hours_in_status"))


def order_status_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each order status with entry and exit times."""
    return status_timeline(ingest_order_status(spark, base))
