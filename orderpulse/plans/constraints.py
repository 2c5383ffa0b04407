"""Declared constraints of the loaded tables, and a check that reports violations.

The declarations follow the operational schema: NOT NULL columns, text lengths,
decimal(10,2) ranges, unique keys and foreign keys.  Columns are checked while the
tables are written, by metrics that the write itself collects.  All keys are checked
together by one grouped count of where each key value stands.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderpulse.plans import catalog as cat
from orderpulse.plans import orders as ords
from orderpulse.plans import payments as pay
from orderpulse.plans import profiles as prof
from orderpulse.plans import shipments as shp
from orderpulse.plans.keys import entity_keys, key_collisions
from orderpulse.sources.sinks import written
from orderpulse.sources.tables import read_table

DECIMAL_10_2_LIMIT = 10 ** 8  # decimal(10,2) holds absolute values below this


@dataclass
class TableSpec:
    not_null: list[str]
    lengths: dict[str, int] = field(default_factory=dict)
    decimals: list[str] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    # (columns or constants, parent table, parent columns)
    foreign: list[tuple[list[str], str, list[str]]] = field(default_factory=list)


GEO = prof.LEVELS
#: The name tables are one table with the kind of name as a column.
NAMED = {kind: ([f"'{kind}'", column], "catalog_names", ["dimension", "name"]) for kind, column in cat.NAME_COLUMNS.items()}

SPECS: dict[str, TableSpec] = {
    "customer_bio": TableSpec(prof.BIO_COLUMNS, {"customer_name": 50, "mobile_number": 50,
                                                 "email_id": 50, "gender": 15},
                              unique=[["mobile_number"], ["email_id"]]),
    "country": TableSpec(["country", "created_at"], {"country": 15}, unique=[["country"]]),
    "state": TableSpec(GEO[:2] + ["created_at"], {"state": 50}, unique=[GEO[:2]],
                       foreign=[(GEO[:1], "country", GEO[:1])]),
    "city": TableSpec(GEO[:3] + ["created_at"], {"city": 50}, unique=[GEO[:3]],
                      foreign=[(GEO[:2], "state", GEO[:2])]),
    "postalcode": TableSpec(GEO[:4] + ["created_at"], {"postalcode": 30}, unique=[GEO[:4]],
                            foreign=[(GEO[:3], "city", GEO[:3])]),
    "street": TableSpec(GEO + ["created_at"], {"street": 50}, unique=[GEO],
                        foreign=[(GEO[:4], "postalcode", GEO[:4])]),
    "address": TableSpec(["customer_id", "mobile_number"] + GEO, unique=[["mobile_number"] + GEO],
                         foreign=[(["mobile_number", "email_id"], "customer_bio", ["mobile_number", "email_id"]),
                                  (GEO, "street", GEO)]),
    "catalog_names": TableSpec(["dimension", "name", "created_at"], {"name": 30},
                               unique=[["dimension", "name"]]),
    "product_category": TableSpec(["product_name", "category_name"], unique=[["product_name"]],
                                  foreign=[NAMED["product"], NAMED["category"]]),
    "offer_terms": TableSpec(cat.OFFER_KEY + ["offer_id", "price", "tax_rate", "discount_rate"],
                             decimals=["price", "tax_rate", "discount_rate"],
                             unique=[cat.OFFER_KEY],
                             foreign=[NAMED["product"], NAMED["material"], NAMED["seller"]]),
    "product_quantity": TableSpec(cat.OFFER_KEY + ["quantity"], unique=[cat.OFFER_KEY],
                                  foreign=[(cat.OFFER_KEY, "offer_terms", cat.OFFER_KEY)]),
    "customer_order": TableSpec(["order_id", "customer_id", "created_at"], {"order_id": 255},
                                unique=[["order_id"]],
                                foreign=[(["customer_id"], "customer_bio", ["customer_id"])]),
    "order_products": TableSpec(["order_id", "offer_id", "quantity", "total_price"],
                                decimals=["total_price"], unique=[["order_id", "offer_id"]],
                                foreign=[(["order_id"], "customer_order", ["order_id"]),
                                         (["offer_id"], "offer_terms", ["offer_id"])]),
    "order_status": TableSpec(["order_id", "updated_at", "order_status"], {"order_status": 100},
                              unique=[["order_id", "updated_at"]],
                              foreign=[(["order_id"], "customer_order", ["order_id"])]),
    "order_summary": TableSpec(["order_id", "items_subtotal", "tax", "discount", "grand_total"],
                               decimals=["items_subtotal", "tax", "discount", "grand_total"],
                               unique=[["order_id"]],
                               foreign=[(["order_id"], "customer_order", ["order_id"])]),
    "payment_transaction": TableSpec(["order_id", "payment_type", "amount", "payment_status",
                                      "processed_at"],
                                     {"transaction_id": 255, "payment_type": 20,
                                      "payment_method": 15, "payment_status": 10},
                                     decimals=["amount"], unique=[["transaction_id", "order_id"]],
                                     foreign=[(["order_id"], "customer_order", ["order_id"]),
                                              *[([f"'{kind}'", kind], "payment_dimensions", ["dimension", "name"])
                                                for kind in pay.DIMENSIONS]]),
    "payment_dimensions": TableSpec(["dimension", "name", "created_at"], {"name": 20}, unique=[["dimension", "name"]]),
    "shipment_order": TableSpec(["order_id", "delivery_to"], {"delivery_to": 255},
                                unique=[["order_id"]],
                                foreign=[(["order_id"], "customer_order", ["order_id"])]),
    "shipment_tracker": TableSpec(["tracker_id", "order_id"], {"tracker_id": 255},
                                  unique=[["tracker_id"]],
                                  foreign=[(["order_id"], "shipment_order", ["order_id"])]),
    "shipment_status": TableSpec(["tracker_id", "updated_at", "status"], {"status": 20},
                                 unique=[["tracker_id", "updated_at"]],
                                 foreign=[(["tracker_id"], "shipment_tracker", ["tracker_id"])]),
}

REPORT_SCHEMA = "table string, check string, columns string, violations bigint, example string"


def _key(columns: list[str]) -> Column:
    """A key's values as JSON text; null if any of them is null, since such a key refers to nothing."""
    values = [F.expr(c).cast("string") for c in columns]
    return F.when(reduce(Column.__and__, [v.isNotNull() for v in values]), F.to_json(F.array(*values)))


def column_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(check, column, condition of a violation) for everything that a row shows by itself."""
    return ([("not_null", c, F.col(c).isNull()) for c in spec.not_null]
            + [(f"max_length_{n}", c, F.length(c) > n) for c, n in spec.lengths.items()]
            + [("decimal_10_2", c, F.abs(F.col(c)) >= DECIMAL_10_2_LIMIT) for c in spec.decimals])


def write_checked(table: DataFrame, name: str, spec: TableSpec) -> tuple[DataFrame, list[tuple]]:
    """The table, written, and the report rows of its column checks, which the write collects."""
    checks, seen = column_checks(spec), Observation(f"checks of {name}")
    example = F.to_json(F.struct(*(spec.unique[0] if spec.unique else spec.not_null[:1])), {"ignoreNullFields": "false"})
    metrics = [m for i, (_, _, bad) in enumerate(checks) for m in (
        F.count_if(bad).alias(f"n{i}"), F.min(F.when(bad, example)).alias(f"e{i}"))]
    stored = written(table.observe(seen, *metrics), name)
    found = seen.get
    return stored, [(name, check, column, found[f"n{i}"], found[f"e{i}"]) for i, (check, column, _) in enumerate(checks)]


def key_violations(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Violations of all unique and foreign keys, from one grouped count.

    Every row says for each key that it takes part in whether it holds the key value
    (a parent, or the table of a unique key) or refers to it.  Equal entries are
    counted before the shuffle, so a value that very many rows share is one entry per task."""
    entries: dict[str, list[Column]] = {name: [] for name in tables}
    names = []

    def entry(table: str, number: int, columns: list[str], holds: int) -> None:
        entries[table].append(F.struct(F.lit(number).alias("number"), _key(columns).alias("key"),
                                       F.lit(holds).alias("holds"), F.lit(1 - holds).alias("refers")))
    for name, spec in specs.items():
        for columns in spec.unique if name in tables else []:
            entry(name, len(names), columns, 1)
            names.append((name, "unique", ",".join(columns)))
        for columns, parent, parent_columns in spec.foreign if name in tables else []:
            if parent in tables:
                entry(name, len(names), columns, 0)
                entry(parent, len(names), parent_columns, 1)
                names.append((name, f"foreign_key:{parent}", ",".join(columns)))
    rows = reduce(DataFrame.unionByName, [df.select(F.inline(F.array(*entries[t]))) for t, df in tables.items() if entries[t]])
    unique = F.array(*[F.lit(check == "unique") for _, check, _ in names])
    standing = rows.where("key is not null").groupBy("number", "key").agg(F.sum("holds").alias("holds"), F.sum("refers").alias("refers"))
    bad = F.when(F.get(unique, F.col("number")), (F.col("holds") > 1).cast("int")).when(F.col("holds") == 0, F.col("refers"))
    found = standing.withColumn("n", F.coalesce(bad, F.lit(0))).groupBy("number").agg(
        F.sum("n").alias("violations"), F.min(F.when(F.col("n") > 0, F.col("key"))).alias("example"))
    declared = rows.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(names)],
                                                 "number int, table string, check string, columns string")
    return declared.join(found, "number", "left").select(
        "table", "check", "columns", F.coalesce("violations", F.lit(0)).alias("violations"), "example")


def check_tables(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """One row per declared check: the number of violating rows (for unique keys, of
    repeated values) and one example.  A clean load reports zero everywhere.  Tables
    that are missing are left out, with the foreign keys that refer to them."""
    stored, report = {}, []
    for name, spec in specs.items():
        if name in tables:
            stored[name], rows = write_checked(tables[name], name, spec)
            report += rows
    columns = next(iter(stored.values())).sparkSession.createDataFrame(report, REPORT_SCHEMA)
    return columns.unionByName(key_violations(stored, specs))


def loads(spark: SparkSession, base: str, profiles: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables of every load, by name."""
    if profiles is None:
        profiles = prof.profile_records(spark, base)
    catalog = cat.catalog_records(spark, base)
    o_rec = ords.order_records(spark, base)
    # Many tables are made from the accepted customers and the loaded orders.
    acc = written(prof.accepted_records(profiles), "accepted-customers")
    valid = cat.valid_records(catalog)
    terms = cat.offer_terms(valid)
    loaded = written(ords.loaded_orders(o_rec, profiles), "loaded-orders")
    s_rec = shp.shipment_records(spark, base)
    trackers = shp.trackers(s_rec, loaded)
    t = {
        "customer_bio": prof.customer_bio(acc), "address": prof.addresses(acc),
        "catalog_names": cat.catalog_names(valid), "product_category": cat.product_categories(valid),
        "offer_terms": terms, "customer_order": ords.customer_orders(loaded),
        "order_products": ords.order_products(loaded, catalog),
        "order_status": ords.status_history(read_table(spark, base, "status_records"), loaded),
        "order_summary": ords.order_summaries(loaded),
        "payment_transaction": pay.payment_transactions(pay.payment_records(spark, base), loaded),
        "shipment_order": shp.shipment_orders(s_rec, loaded), "shipment_tracker": trackers,
        "shipment_status": shp.tracker_history(s_rec, trackers),
    }
    for level in prof.LEVELS:
        t[level] = prof.geography_level(acc, level)
    return t


def loaded_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Run every load once and keep its tables in the shared checkpoint folder."""
    return {name: written(table, name) for name, table in loads(spark, base).items()}


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Constraint report over all loaded tables, plus surrogate key collisions."""
    profiles = prof.profile_records(spark, base)
    tables = loads(spark, base, profiles)
    tables |= {"product_quantity": cat.offer_stock(tables["offer_terms"]),
               "payment_dimensions": pay.payment_dimensions(pay.payment_records(spark, base))}
    keys = key_collisions(entity_keys(profiles, cat.catalog_records(spark, base)))
    collisions = keys.agg(F.count(F.lit(1)).alias("violations"),
                          F.min(F.concat_ws("|", "entity", F.col("id").cast("string"))).alias("example")) \
        .select(F.lit("surrogate_keys").alias("table"), F.lit("unique_id").alias("check"),
                F.lit("entity,id").alias("columns"), "violations", "example")
    return check_tables(tables).unionByName(collisions)
