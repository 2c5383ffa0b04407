"""Customer sign-up loads: customers unique on mobile number and on email,
five geography levels identified by their whole name path, and addresses.

Text compares exactly.  Arrival order is created_at, then request_id.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.keys import sample_order, surrogate_key
from orderpulse.functions.money import currency_map
from orderpulse.functions.phone import normalize_phone as normalize_phone_expr
from orderpulse.operators.first_wins import insert_if_absent
from orderpulse.operators.iterative import accept_first_on_both, connected_components
from orderpulse.sources.tables import read_table

ARRIVAL = ["created_at", "request_id"]
LEVELS = ["country", "state", "city", "postalcode", "street"]
LENGTH_LIMITS = {"customer_name": 50, "mobile_number": 50, "email_id": 50, "state": 50,
                 "city": 50, "street": 50, "gender": 15, "country": 15, "postalcode": 30}
RECORD_COLUMNS = ["request_id", "customer_id", "customer_name", "mobile_number", "email_id",
                  "dob", "gender", "country", "state", "city", "postalcode", "street",
                  "created_at"]
BIO_COLUMNS = ["customer_id", "customer_name", "mobile_number", "email_id", "dob", "gender",
               "created_at"]


def profile_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_records")


def with_reason(records: DataFrame) -> DataFrame:
    nulls = F.greatest(*[F.col(c).isNull() for c in RECORD_COLUMNS])
    too_long = F.greatest(*[F.length(c) > n for c, n in LENGTH_LIMITS.items()])
    return records.withColumn(
        "reason", F.when(nulls, F.lit("null_field")).when(too_long, F.lit("too_long")))


def profile_outcomes(records: DataFrame, existing_customers: DataFrame | None = None) -> DataFrame:
    """Per record: request_id, customer_id, outcome (invalid, conflict,
    accepted).  Customers already stored claim their mobile and email first."""
    r = with_reason(records)
    valid = r.where(F.col("reason").isNull())
    if existing_customers is not None:
        taken = valid.join(existing_customers.select("mobile_number"), "mobile_number", "left_semi") \
            .unionByName(valid.join(existing_customers.select("email_id"), "email_id", "left_semi"))
        valid = valid.join(taken.select("request_id"), "request_id", "left_anti")
    acc = accept_first_on_both(valid, "request_id", "mobile_number", "email_id", ARRIVAL)
    acc = acc.withColumn("_acc", F.lit(True))
    out = r.join(acc, "request_id", "left")
    outcome = (F.when(F.col("reason").isNotNull(), "invalid")
               .when(F.col("_acc"), "accepted").otherwise("conflict"))
    return out.select("request_id", "customer_id", outcome.alias("outcome"))


_ACCEPTED: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()


def accepted_records(records: DataFrame, existing_customers: DataFrame | None = None) -> DataFrame:
    """Accepted sign-ups.  The acceptance rounds run once per input DataFrame;
    later calls with the same DataFrame reuse their checkpointed result."""
    if existing_customers is None and records in _ACCEPTED:
        return _ACCEPTED[records]
    o = profile_outcomes(records, existing_customers).where(F.col("outcome") == "accepted")
    acc = records.join(o.select("request_id"), "request_id", "left_semi")
    if existing_customers is None:
        _ACCEPTED[records] = acc
    return acc


def customer_bio(accepted: DataFrame) -> DataFrame:
    return accepted.select(*BIO_COLUMNS)


def geography_level(accepted: DataFrame, level: str, existing: DataFrame | None = None) -> DataFrame:
    """Distinct name paths down to ``level`` with their first arrival time."""
    path = LEVELS[: LEVELS.index(level) + 1]
    rows = accepted.groupBy(*path).agg(F.min("created_at").alias("created_at"))
    return insert_if_absent(rows, existing, path)


def level_ids(df: DataFrame) -> DataFrame:
    """Adds country_id .. street_id: each a key of the record's name path down
    to that level, so equal paths and only equal paths share an id."""
    cols = []
    for i, level in enumerate(LEVELS):
        cols.append(surrogate_key(level, *[F.col(c) for c in LEVELS[: i + 1]]).alias(f"{level}_id"))
    return df.select("*", *cols)


def addresses(accepted: DataFrame) -> DataFrame:
    return accepted.select("customer_id", "mobile_number", "email_id", *LEVELS, "created_at")


def load_profiles(records: DataFrame, existing: dict | None = None) -> dict[str, DataFrame]:
    """All profile tables for one batch of records."""
    existing = existing or {}
    outcomes = profile_outcomes(records, existing.get("customer_bio"))
    acc = records.join(outcomes.where(F.col("outcome") == "accepted").select("request_id"),
                       "request_id", "left_semi")
    refused = outcomes.where(F.col("outcome") != "accepted").join(
        with_reason(records).select("request_id", "reason"), "request_id")
    tables = {"customer_bio": customer_bio(acc), "address": addresses(acc),
              "rejects": refused.select("request_id", F.coalesce("reason", F.lit("conflict"))
                                        .alias("reason"))}
    for level in LEVELS:
        tables[level] = geography_level(acc, level, existing.get(level))
    return tables


TABLE_KEYS = {"customer_bio": ["mobile_number"], "address": ["mobile_number"],
              "rejects": ["request_id"], **{lv: LEVELS[: i + 1] for i, lv in enumerate(LEVELS)}}


def directory(accepted: DataFrame) -> DataFrame:
    """Customers joined back with their address and all five levels.

    The joins go through the level ids, the way the stored tables link."""
    bio = customer_bio(accepted)
    addr = level_ids(addresses(accepted)).select("customer_id", "mobile_number", "email_id",
                                                 "street_id")
    street = level_ids(geography_level(accepted, "street")).select(*LEVELS, "street_id")
    j = (bio.join(addr, ["customer_id", "mobile_number", "email_id"])
         .join(street, "street_id"))
    return j.select("customer_id", "customer_name", "mobile_number", "email_id", "street", "city",
                    "state", "postalcode", "country",
                    F.concat_ws(", ", "street", "city", "state", "postalcode", "country")
                    .alias("full_address"))


def directory_from_records(records: DataFrame) -> DataFrame:
    return directory(accepted_records(records))


# Jobs over the record table -------------------------------------------------

def ingest_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per-record outcome of loading sign-ups: invalid, conflict or accepted."""
    return profile_outcomes(profile_records(spark, base))


def load_customer_bio(spark: SparkSession, base: str) -> DataFrame:
    """Accepted customers, unique on mobile number and on email."""
    return customer_bio(accepted_records(profile_records(spark, base)))


def _level_job(level):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return geography_level(accepted_records(profile_records(spark, base)), level)
    job.__name__ = f"load_{level}"
    job.__doc__ = f"Distinct {level} name paths of accepted sign-ups."
    return job


load_country = _level_job("country")
load_state = _level_job("state")
load_city = _level_job("city")
load_postalcode = _level_job("postalcode")
load_street = _level_job("street")


def load_address(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted customer linked to its street path."""
    return addresses(accepted_records(profile_records(spark, base)))


def customer_directory(spark: SparkSession, base: str) -> DataFrame:
    """Customers joined back with all geography levels and a full address line."""
    return directory_from_records(profile_records(spark, base))


def customer_documents(spark: SparkSession, base: str) -> DataFrame:
    """Customers with their contact fields and the address nested under address."""
    return customer_directory(spark, base).select(
        F.col("customer_id").alias("id"), F.col("customer_name").alias("name"),
        F.col("mobile_number").alias("mobileNumber"), F.col("email_id").alias("emailId"),
        F.struct("street", "city", "state", F.col("postalcode").alias("postalCode"), "country",
                 F.col("full_address").alias("fullAddress")).alias("address"))


def resolve_geography(spark: SparkSession, base: str) -> DataFrame:
    """Stable ids of each accepted sign-up's five name-path levels."""
    acc = accepted_records(profile_records(spark, base))
    return level_ids(acc).select("request_id", *[f"{lv}_id" for lv in LEVELS])


def normalize_phone(spark: SparkSession, base: str) -> DataFrame:
    """Mobile numbers in international form by country."""
    p = profile_records(spark, base)
    return p.select("request_id", "country", "mobile_number",
                    normalize_phone_expr(F.col("mobile_number"), F.col("country")).alias("normalized"))


def sample_customers(spark: SparkSession, base: str, n: int = 5, seed: str = "42") -> DataFrame:
    d = customer_directory(spark, base)
    return (d.withColumn("_o", sample_order(seed, F.col("customer_id"))).orderBy("_o").limit(n)
            .select("customer_id", "customer_name", "mobile_number", "email_id", "full_address",
                    "country"))


def currency_of(directory_rows: DataFrame) -> DataFrame:
    """Directory rows with locale and currency; unknown countries give null."""
    cur = currency_map()[F.col("country")]
    return directory_rows.withColumn("locale", cur["locale"]).withColumn("currency", cur["currency"])


def with_currency(spark: SparkSession, base: str) -> DataFrame:
    """Locale and currency of each customer with a known country."""
    d = currency_of(customer_directory(spark, base))
    return d.where(F.col("currency").isNotNull()).select("customer_id", "country", "locale", "currency")


def currency_rejects(accepted: DataFrame) -> DataFrame:
    """Customers whose country has no known currency."""
    return currency_of(accepted).where(F.col("currency").isNull()).select(
        "customer_id", "mobile_number", "country", F.lit("unknown_country").alias("reason"))


def shared_contact_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Sign-ups linked directly or transitively by an equal mobile number or
    email, as connected components."""
    p = profile_records(spark, base)
    links = (p.select("request_id", F.explode(F.array(
        F.when(F.col("mobile_number").isNotNull(), F.concat(F.lit("m:"), "mobile_number")),
        F.when(F.col("email_id").isNotNull(), F.concat(F.lit("e:"), "email_id")),
        F.concat(F.lit("r:"), F.col("request_id").cast("string")))).alias("contact"))
        .where(F.col("contact").isNotNull()))
    comp = connected_components(links, "request_id", "contact")
    j = p.select("request_id", "customer_id").join(comp, "request_id")
    stats = j.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"),
                                      F.countDistinct("customer_id").alias("accounts"))
    return j.join(stats, "component").select(
        "request_id", "customer_id", F.col("component").alias("cluster_id"), "cluster_size",
        "accounts")
