"""Requested deletions and key changes of stored rows: what each would touch,
what stands in its way, and the tables once the possible ones are made.

A change reaches the named row and all rows that refer to it, level by level.
Each stored row is counted once under every key that reaches it; one aggregate
then answers all requests, however many rows a key has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.iterative import accept_first_on_both
from orderpulse.plans.catalog import offer_stock
from orderpulse.plans.constraints import loaded_tables
from orderpulse.plans.profiles import LEVELS
from orderpulse.session import scratch_path
from orderpulse.sources.tables import read_table

ENTITIES = ["customer", "country", "product", "material", "category", "seller", "order", "shipment", "tracker"]
#: Entities whose keys never change.
FIXED_KEYS = ["order", "shipment"]
#: An offer has one row each in the price, tax, discount and stock tables.
OFFER_TABLES = 4
#: Where the key of each entity stands: (entity, column) per table.
OFFER_NAMES = [(e, f"{e}_name") for e in ("product", "material", "seller")]
PLACES = {
    "customer_bio": [("customer", "customer_id")],
    "address": [("customer", "customer_id"), ("country", "country")],
    **{level: [("country", "country")] for level in LEVELS},
    "offer_terms": OFFER_NAMES,
    "product_category": [("product", "product_name"), ("category", "category_name")],
    "customer_order": [("order", "order_id")],
    "shipment_order": [("order", "order_id"), ("shipment", "order_id")],
    "shipment_tracker": [("order", "order_id"), ("shipment", "order_id"), ("tracker", "tracker_id")],
    "shipment_status": [("tracker", "tracker_id")],
}
#: Tables whose rows keep their order in place.
ORDER_PARTS = ["order_products", "order_summary", "order_status", "payment_transaction"]


def reached_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (entity, key): named (rows with that key), below (rows that refer to
    them), blocks (rows that forbid any change) and keeps (rows that forbid a
    deletion only)."""
    def reached(entity: str | Column, key: str, **counts: int | Column) -> Column:
        return F.struct(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key"),
                        *[F.lit(counts.get(c, 0)).cast("bigint").alias(c) for c in ("named", "below", "blocks", "keeps")])

    def rows(table: DataFrame, *entries: Column) -> DataFrame:
        """Every row under each key that reaches it, from one pass over the table."""
        return table.select(F.inline(F.array(*entries)))

    t = tables
    history = t["shipment_status"].join(t["shipment_tracker"].select("tracker_id", "order_id"), "tracker_id")
    sold = t["order_products"].select("offer_id").distinct().withColumn("_sold", F.lit(1))
    offers = t["offer_terms"].join(sold, "offer_id", "left").withColumn("_sold", F.coalesce("_sold", F.lit(0)))
    parts = [
        rows(t["customer_bio"], reached("customer", "customer_id", named=1)),
        rows(t["address"], reached("customer", "customer_id", below=1), reached("country", "country", below=1)),
        rows(t["country"], reached("country", "country", named=1)),
        *[rows(t[level], reached("country", "country", below=1)) for level in LEVELS[1:]],
        rows(t["catalog_names"], reached(F.col("dimension"), "name", named=1)),
        rows(offers, *[reached(entity, column, below=OFFER_TABLES, keeps=F.col("_sold")) for entity, column in OFFER_NAMES]),
        rows(t["product_category"], *[reached(e, f"{e}_name", below=1) for e in ("product", "category")]),
        rows(t["customer_order"], reached("customer", "customer_id", blocks=1), reached("order", "order_id", named=1)),
        *[rows(t[name], reached("order", "order_id", blocks=1)) for name in ORDER_PARTS],
        rows(t["shipment_order"], reached("shipment", "order_id", named=1), reached("order", "order_id", below=1)),
        rows(t["shipment_tracker"], reached("tracker", "tracker_id", named=1),
             *[reached(e, "order_id", below=1) for e in FIXED_KEYS]),
        rows(history, *[reached(e, "order_id", below=1) for e in FIXED_KEYS]),
        rows(t["shipment_status"], reached("tracker", "tracker_id", below=1)),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("entity", "key").agg(
        *[F.sum(c).alias(c) for c in ("named", "below", "blocks", "keeps")])


def with_outcomes(requests: DataFrame, reached: DataFrame) -> DataFrame:
    """The requests with key and new_key as text for every entity, the outcome of
    each, judged alone: invalid, absent, taken (the new key exists), blocked or
    applied, and the rows that an applied one affects."""
    customer = F.col("entity") == "customer"
    asked = requests.withColumns({
        "key": F.when(customer, F.col("customer_id").cast("string")).otherwise(F.col("key")),
        "new_key": F.when(customer, F.col("new_customer_id").cast("string")).otherwise(F.col("new_key"))})
    taken = reached.where("named > 0").select("entity", F.col("key").alias("new_key"), F.lit(True).alias("taken"))
    found = asked.join(reached, ["entity", "key"], "left").join(taken, ["entity", "new_key"], "left")
    renamed = F.col("new_key").isNotNull()
    valid = F.col("entity").isin(ENTITIES) & F.col("key").isNotNull() & ~(F.col("entity").isin(FIXED_KEYS) & renamed)
    outcome = (F.when(~F.coalesce(valid, F.lit(False)), "invalid")
               .when(F.coalesce("named", F.lit(0)) == 0, "absent").when(F.col("taken"), "taken")
               .when((F.col("blocks") > 0) | (~renamed & (F.col("keeps") > 0)), "blocked").otherwise("applied"))
    return found.withColumn("outcome", outcome).select(
        *asked.columns, "outcome",
        F.when(F.col("outcome") == "applied", F.col("named") + F.col("below")).otherwise(0).alias("affected_rows"))


def judge_changes(requests: DataFrame, reached: DataFrame) -> DataFrame:
    """(request_id, outcome, affected_rows) per request; see ``with_outcomes``."""
    return with_outcomes(requests, reached).select("request_id", "outcome", "affected_rows")


def changes_to_make(judged: DataFrame) -> DataFrame:
    """(entity, key, new_key) of the applied requests that can be made together;
    a null new_key deletes.

    Requests are judged alone, so two may want the same row, or the same new key.
    The earlier one is made then, as if they were made one after the other."""
    changes = judged.where("outcome = 'applied'").groupBy("entity", "key", "new_key") \
        .agg(F.min(F.struct("created_at", "request_id")).alias("asked"))
    deleted = F.when(F.col("new_key").isNull(), F.col("key"))
    claims = changes.select(F.struct("entity", "key", "new_key").alias("change"), F.struct("entity", "key").alias("old"),
                            F.struct("entity", "new_key", deleted.alias("deleted")).alias("new"), "asked")
    return accept_first_on_both(claims, "change", "old", "new", ["asked"]).select("change.*")


def changed_tables(tables: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """All tables with the changes made: rows of deleted keys are gone, with all
    that refers to them, and new keys stand in place of the old ones."""
    def changed(table: DataFrame, entity: str | Column, column: str) -> DataFrame:
        found = changes.select(F.col("entity").alias("_entity"), F.col("key").alias("_key"), F.col("new_key").alias("_new"))
        if isinstance(entity, str):
            found, same = found.where(F.col("_entity") == entity), F.lit(True)
        else:
            same = entity == F.col("_entity")
        new = F.coalesce(F.col("_new").cast(table.schema[column].dataType), F.col(column))
        return table.join(found, same & (F.col(column).cast("string") == F.col("_key")), "left") \
            .where("_key is null or _new is not null") \
            .select(*[new.alias(c) if c == column else F.col(c) for c in table.columns])

    out = dict(tables)
    # The status rows of a tracker go with its order or shipment.
    orders = changes.where(F.col("entity").isin(FIXED_KEYS)).select(F.col("key").alias("order_id"))
    gone = tables["shipment_tracker"].join(orders, "order_id", "left_semi").select("tracker_id")
    out["shipment_status"] = tables["shipment_status"].join(gone, "tracker_id", "left_anti").select(
        *tables["shipment_status"].columns)
    for name, places in PLACES.items():
        for entity, column in places:
            out[name] = changed(out[name], entity, column)
    out["catalog_names"] = changed(tables["catalog_names"], F.col("dimension"), "name")
    return out | {"product_quantity": offer_stock(out["offer_terms"])}


def blocking_rows(tables: dict[str, DataFrame], blocked: DataFrame) -> DataFrame:
    """(entity, key, table, row) for every stored row, as JSON, that keeps one of
    the ``blocked`` (entity, key) pairs in place."""
    keys = blocked.select("entity", "key").distinct()

    def rows(name: str, entity: str, column: str, table: DataFrame) -> DataFrame:
        found = table.select(F.col(column).cast("string").alias("key"),
                             F.to_json(F.struct(*[F.col(c) for c in tables[name].columns])).alias("row"))
        return found.join(keys.where(F.col("entity") == entity), "key").select("entity", "key", F.lit(name).alias("table"), "row")

    lines = tables["order_products"]
    offers = lambda column: tables["offer_terms"].select(F.col(column).alias("_name"), "offer_id").distinct()
    return reduce(DataFrame.unionByName, [
        rows("customer_order", "customer", "customer_id", tables["customer_order"]),
        *[rows(name, "order", "order_id", tables[name]) for name in ORDER_PARTS],
        *[rows("order_products", entity, "_name", lines.join(offers(column), "offer_id")) for entity, column in OFFER_NAMES]])


def write_changes(tables: dict[str, DataFrame], judged: DataFrame, path: str) -> None:
    """Write every table with the applied changes made to ``path/<table>``, and
    what blocks the blocked requests: ``path/blocked_requests`` (request_id,
    entity, key) and ``path/blocking_rows`` (entity, key, table, row).

    Requests for one key share its blocking rows.  They are stored once, since
    many requests may name a material that very many order lines have."""
    spark = judged.sparkSession
    changes = changes_to_make(judged)
    changes.write.parquet(f"{path}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{path}/changes")
    blocked = judged.where("outcome = 'blocked'").select("request_id", "entity", "key")
    for name, table in (changed_tables(tables, changes) | {
            "blocked_requests": blocked, "blocking_rows": blocking_rows(tables, blocked)}).items():
        table.write.parquet(f"{path}/{name}")


def cascade_changes(spark: SparkSession, base: str) -> DataFrame:
    """What becomes of each requested deletion or key change.  The changed tables
    and the blocking rows are written to the shared checkpoint folder."""
    tables, path = loaded_tables(spark, base), scratch_path(spark, "changed-tables")
    judged = with_outcomes(read_table(spark, base, "change_requests"), reached_rows(tables))
    judged.write.parquet(f"{path}/requests")
    judged = spark.read.schema(judged.schema).parquet(f"{path}/requests")
    write_changes(tables, judged, path)
    return judged.select("request_id", "outcome", "affected_rows")
