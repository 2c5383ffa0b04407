"""Catalog loads: offer submissions into name tables, category links, offer
terms and opening stock, first valid submission winning.

An offer is (product, material, seller).  Names compare exactly.  Arrival order
is created_at, then request_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.keys import sample_order
from orderpulse.operators.first_wins import first_per_key, insert_if_absent, mark_first
from orderpulse.sources.tables import read_table

NAME_LIMIT = 30
NAME_COLUMNS = {"product": "product_name", "material": "material_name",
                "category": "category_name", "seller": "seller_name"}
OFFER_KEY = ["product_name", "material_name", "seller_name"]
ARRIVAL = ["created_at", "request_id"]
OPENING_STOCK = 100
RECORD_COLUMNS = ["request_id", "offer_id", "product_name", "material_name", "category_name",
                  "seller_name", "price", "tax_rate", "discount_rate", "created_at"]


def catalog_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_records")


def rejection_reason(records: DataFrame) -> DataFrame:
    """Each record with ``reason`` null when valid."""
    nulls = F.greatest(*[F.col(c).isNull() for c in RECORD_COLUMNS])
    long_name = F.greatest(*[F.length(c) > NAME_LIMIT for c in NAME_COLUMNS.values()])
    reason = F.when(nulls, F.lit("null_field")).when(long_name, F.lit("name_too_long"))
    return records.withColumn("reason", reason)


def valid_records(records: DataFrame) -> DataFrame:
    return rejection_reason(records).where(F.col("reason").isNull()).drop("reason")


def catalog_rejects(records: DataFrame) -> DataFrame:
    return (rejection_reason(records).where(F.col("reason").isNotNull())
            .select("request_id", "reason"))


def catalog_outcomes(records: DataFrame) -> DataFrame:
    """Per record: invalid, new_offer (first valid record of its offer) or
    known_offer."""
    r = rejection_reason(records)
    marked = mark_first(r.where(F.col("reason").isNull()), OFFER_KEY, ARRIVAL, "request_id")
    valid = marked.select("request_id", F.when(F.col("is_first"), "new_offer")
                          .otherwise("known_offer").alias("outcome"))
    invalid = r.where(F.col("reason").isNotNull()).select("request_id", F.lit("invalid").alias("outcome"))
    return valid.unionByName(invalid)


def catalog_names(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(dimension, name, created_at) for the four name tables."""
    long = valid.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("name"), F.col("created_at"))
        for d, c in NAME_COLUMNS.items()])).alias("n")).select("n.*")
    names = long.groupBy("dimension", "name").agg(F.min("created_at").alias("created_at"))
    return insert_if_absent(names, existing, ["dimension", "name"])


def product_categories(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    first = first_per_key(valid.select("product_name", "category_name", *ARRIVAL),
                          ["product_name"], ARRIVAL)
    return insert_if_absent(first.select("product_name", "category_name", "created_at"),
                            existing, ["product_name"])


def offer_terms(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    first = first_per_key(valid.select(*OFFER_KEY, "offer_id", "price", "tax_rate",
                                       "discount_rate", *ARRIVAL), OFFER_KEY, ARRIVAL)
    return insert_if_absent(
        first.select(*OFFER_KEY, "offer_id", "price", "tax_rate", "discount_rate", "created_at"),
        existing, OFFER_KEY)


def offer_stock(terms: DataFrame) -> DataFrame:
    return terms.select(*OFFER_KEY, F.lit(OPENING_STOCK).cast("int").alias("quantity"),
                        "created_at")


def offer_catalog_view(terms: DataFrame, categories: DataFrame) -> DataFrame:
    """Read-back view: one row per offer, joined on the offer's names."""
    j = terms.join(categories.select("product_name", "category_name"), "product_name")
    return j.select("offer_id", F.col("product_name").alias("product"),
                    F.col("material_name").alias("material"),
                    F.col("category_name").alias("category"),
                    F.col("seller_name").alias("sold_by"), F.col("price"),
                    F.col("tax_rate").alias("tax"), F.col("discount_rate").alias("discount"))


def load_catalog(records: DataFrame, existing: dict | None = None) -> dict[str, DataFrame]:
    """All catalog tables from one batch of records (plus what is stored)."""
    existing = existing or {}
    valid = valid_records(records)
    terms = offer_terms(valid, existing.get("offer_terms"))
    return {
        "names": catalog_names(valid, existing.get("names")),
        "product_category": product_categories(valid, existing.get("product_category")),
        "offer_terms": terms,
        "product_quantity": offer_stock(terms),
        "rejects": catalog_rejects(records),
    }


TABLE_KEYS = {"names": ["dimension", "name"], "product_category": ["product_name"],
              "offer_terms": OFFER_KEY, "product_quantity": OFFER_KEY, "rejects": ["request_id"]}


def offer_catalog_from_records(records: DataFrame) -> DataFrame:
    valid = valid_records(records)
    return offer_catalog_view(offer_terms(valid), product_categories(valid))


def terms_by_offer_id(records: DataFrame) -> DataFrame:
    """Pricing terms and names of each offer id: the earliest valid record
    carrying that offer id."""
    valid = valid_records(records)
    first = first_per_key(valid.select("offer_id", "product_name", "material_name",
                                       "seller_name", "price", "tax_rate", "discount_rate",
                                       *ARRIVAL), ["offer_id"], ARRIVAL)
    return first


# Jobs over the record table -------------------------------------------------

def ingest_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Per-record outcome of loading catalog submissions: invalid, new_offer or known_offer."""
    return catalog_outcomes(catalog_records(spark, base))


def load_catalog_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct product, material, category and seller names of valid submissions."""
    return catalog_names(valid_records(catalog_records(spark, base)))


def load_product_category(spark: SparkSession, base: str) -> DataFrame:
    """One category per product, from its first valid submission."""
    return product_categories(valid_records(catalog_records(spark, base)))


def load_offer_terms(spark: SparkSession, base: str) -> DataFrame:
    """Price, tax and discount rates per offer, as first submitted."""
    return offer_terms(valid_records(catalog_records(spark, base)))


def load_product_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Opening stock of 100 units per offer."""
    return offer_stock(offer_terms(valid_records(catalog_records(spark, base))))


def offer_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Read-back view: one row per offer with category, price and rates."""
    return offer_catalog_from_records(catalog_records(spark, base))


def sample_offers(spark: SparkSession, base: str, n: int = 10, seed: str = "42") -> DataFrame:
    """A reproducible random basket: the n offers with the smallest
    md5(seed:offer_id)."""
    cat = offer_catalog(spark, base)
    return (cat.withColumn("_o", sample_order(seed, F.col("offer_id")))
            .orderBy("_o").limit(n).drop("_o"))


def offers_by_first_record(records: DataFrame, order: list[str]) -> DataFrame:
    """One row per offer with the category, price and rates of its first
    record by ``order``, and a stable offer id from the offer's names.
    Length limits are not applied; every record counts."""
    from orderpulse.functions.keys import surrogate_key
    first = first_per_key(records.select(*OFFER_KEY, "category_name", "price", "tax_rate",
                                         "discount_rate", *order), OFFER_KEY, order)
    return first.select(
        surrogate_key("offer", *[F.col(c) for c in OFFER_KEY]).alias("offer_id"),
        F.col("product_name").alias("product"), F.col("material_name").alias("material"),
        F.col("category_name").alias("category"), F.col("seller_name").alias("sold_by"),
        "price", F.col("tax_rate").alias("tax"), F.col("discount_rate").alias("discount"))


def catalog_changes_ignored(records: DataFrame) -> DataFrame:
    """Later valid submissions of a stored offer whose price, rates or
    category differ from what the first submission stored: the changes that
    first-write-wins loading leaves out, for review."""
    valid = valid_records(records)
    first = first_per_key(valid.select(*OFFER_KEY, "request_id", "price", "tax_rate",
                                       "discount_rate", "created_at"), OFFER_KEY, ARRIVAL)
    stored = first.select(*[F.col(c).alias(f"stored_{c}") for c in first.columns])
    cats = product_categories(valid).select(F.col("product_name").alias("_p"),
                                            F.col("category_name").alias("stored_category"))
    cond = [valid[c] == stored[f"stored_{c}"] for c in OFFER_KEY]
    j = valid.join(stored, cond).where(F.col("request_id") != F.col("stored_request_id"))
    j = j.join(cats, j["product_name"] == cats["_p"])
    changed = F.array_compact(F.array(
        F.when(F.col("price") != F.col("stored_price"), F.lit("price")),
        F.when(F.col("tax_rate") != F.col("stored_tax_rate"), F.lit("tax_rate")),
        F.when(F.col("discount_rate") != F.col("stored_discount_rate"), F.lit("discount_rate")),
        F.when(F.col("category_name") != F.col("stored_category"), F.lit("category"))))
    return j.select("request_id", *OFFER_KEY, "created_at", F.col("stored_request_id"),
                    "price", "stored_price", "tax_rate", "stored_tax_rate", "discount_rate",
                    "stored_discount_rate", "category_name", "stored_category",
                    changed.alias("changed")).where(F.size("changed") > 0)


def ignored_catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    """Later submissions whose changes first-write-wins left out."""
    return catalog_changes_ignored(catalog_records(spark, base))
