"""Helpers that several corpus operators use: written intermediate tables,
decisions applied to documents, and word boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.session import scratch_path

#: Characters that separate words, as a character class body: space, tab to carriage return.
SEPARATORS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so
    that later steps neither recompute it nor depend on any one executor."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_version(text: Column) -> Column:
    """A hash that tells texts with one id, or without an id, apart."""
    return F.xxhash64(text)


def _identity(doc_id: Column, version: Column) -> Column:
    """Id and text version as one value; within a struct null equals null."""
    return F.struct(doc_id.cast("long").alias("doc_id"), version.alias("version"))


def keep_documents(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text version are in ``kept`` (doc_id,
    version).  With ``once``, one of the rows with equal id and text stays."""
    key = free_name(docs, "identity")
    named = docs.withColumn(key, _identity(F.col("doc_id"), text_version(F.col("text")))) \
        .join(kept.select(_identity(F.col("doc_id"), F.col("version")).alias(key)), key, "left_semi")
    return (named.dropDuplicates([key]) if once else named).select(*docs.columns)


def keep_one_each(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row of ``docs`` for every group in ``candidates`` (group, doc_id, version:
    the rows that may stay, all of a group with one doc_id).

    Where several texts share the id, the one with the smallest version stays.
    Only rows that repeat both id and text are shuffled to drop their repeats.
    """
    rows = candidates.groupBy("group", "doc_id", "version").agg(F.count(F.lit(1)).alias("n"))
    chosen = written(rows.groupBy("group", "doc_id").agg(F.min("version").alias("version"),
                                                         F.min_by("n", "version").alias("n")), "kept-documents")
    kept, repeated = keep_documents(docs, chosen.where("n = 1")), chosen.where("n > 1")
    return kept if repeated.isEmpty() else kept.unionByName(keep_documents(docs, repeated, once=True))


def one_spaced(text: Column) -> Column:
    """Text with every run of separators replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SEPARATORS}]+", " ")
