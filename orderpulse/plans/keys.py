"""Stable surrogate keys for loaded entities.

Ids are 64-bit hashes of the entity name and its natural key, so equal keys
get equal ids in every run and in any split of the input, without a shared
counter.  ``key_collisions`` reports any two natural keys of one entity that
share an id (the check is part of the constraint report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.keys import natural_key_text, surrogate_key
from orderpulse.plans import catalog as cat
from orderpulse.plans import profiles as prof


def keyed(df: DataFrame, entity: str, parts: list[str]) -> DataFrame:
    cols = [F.col(c) for c in parts]
    return df.select(F.lit(entity).alias("entity"), natural_key_text(*cols).alias("natural_key"),
                     surrogate_key(entity, *cols).alias("id"))


def entity_keys(profiles: DataFrame, catalog_records: DataFrame) -> DataFrame:
    bio = prof.customer_bio(prof.accepted_records(profiles))
    valid = cat.valid_records(catalog_records)
    names = cat.catalog_names(valid)
    out = keyed(bio, "customer", ["mobile_number"])
    for dim in cat.NAME_COLUMNS:
        out = out.unionByName(keyed(names.where(F.col("dimension") == dim), dim, ["name"]))
    out = out.unionByName(keyed(cat.offer_terms(valid), "offer", cat.OFFER_KEY))
    return out.distinct()


def key_collisions(keys: DataFrame) -> DataFrame:
    """(entity, id, natural keys) for ids shared by several natural keys."""
    g = keys.groupBy("entity", "id").agg(F.count_distinct("natural_key").alias("n"),
                                        F.min("natural_key").alias("example"))
    return g.where(F.col("n") > 1)


def assign_keys(spark: SparkSession, base: str) -> DataFrame:
    return entity_keys(prof.profile_records(spark, base), cat.catalog_records(spark, base))
