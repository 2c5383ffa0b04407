"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, documents, folder of the raw tables) and returns a
DataFrame; all but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.llm.exact_dedup import drop_exact_duplicates
from orderpulse.llm.packing import pack_documents
from orderpulse.llm.quality import keep_good_documents
from orderpulse.llm.shared import read_table, written
from orderpulse.llm.simhash import drop_near_duplicates
from orderpulse.llm.substring_dedup import drop_repeated_passages


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, base, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one of the documents whose texts are equal."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages out that several places share."""
    return drop_repeated_passages(docs)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("exact copies", exact_copies), ("near copies", near_copies),
          ("repeated text", repeated_text), ("packing", packed)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the
    one before it."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
