"""Exact deduplication of documents through recipes of content-defined pieces.

A document is cut where its own text says so, and its recipe is the ordered
list of the names of its pieces.  Piece names are verified by content once per
distinct piece (`pieces.twins`); after that, documents are compared by their
recipes alone and their texts are not moved again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.pieces import piece_name, twins
from orderpulse.llm.shared import keep_one_each, one_spaced, read_table, text_version, written

#: A piece has 256 to 2048 characters.  It ends behind the first run of three
#: letters, one from each range, that is followed by a space; failing that, at
#: the largest length.  The last piece takes what is left.
PIECE = r"(?s).{252,2044}?[a-h][i-r][a-t] |.{1,2048}"


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     name_bits: int = 64) -> DataFrame:
    """Group documents whose texts are equal after every run of white space is
    replaced by one space.

    Returns one row per input row: doc_id, keep_id (smallest id of the group),
    group_size, kept (doc_id is keep_id), text_sha256 of the normalized text and
    version (a hash of the text as it is).
    A null text counts as empty, and empty texts form a group like any other.
    Rows that share an id and a text stand or fall together; a null id is kept
    only in a group without other ids.  An empty table gives an empty result.
    ``name_bits`` shortens the piece names, which costs time but no accuracy.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), one_spaced(F.col(text_col)).alias("text"),
                        text_version(F.col(text_col)).alias("version"))
    recipes = written(texts.select(
        "doc_id", F.transform(_pieces(F.col("text")), lambda p: piece_name(p, name_bits)).alias("recipe"),
        F.sha2(F.col("text"), 256).alias("text_sha256"), "version"), "recipes")
    pieces = texts.select(F.explode(_pieces(F.col("text"))).alias("piece")) \
        .select(piece_name(F.col("piece"), name_bits).alias("name"), "piece")
    ambiguous = twins(pieces)
    if ambiguous is not None:
        recipes = _with_twins(texts, recipes, ambiguous, name_bits)
    # Written, so that the join can split the rows of a large group over many tasks.
    groups = written(recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "copies")
    return recipes.join(groups, "recipe", "left") \
        .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256", "version") \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256", "version")


def _with_twins(texts: DataFrame, recipes: DataFrame, ambiguous: DataFrame, name_bits: int) -> DataFrame:
    """Recipes with the twin numbers of ambiguous names appended.  They are
    found per distinct text, so rows need no identity of their own."""
    placed = texts.select(F.sha2("text", 256).alias("text_sha256"), "text").distinct() \
        .select("text_sha256", F.posexplode(_pieces(F.col("text"))).alias("at", "piece")) \
        .withColumn("name", piece_name(F.col("piece"), name_bits))
    numbers = placed.join(ambiguous, ["name", "piece"]).groupBy("text_sha256") \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "twin"))), lambda x: x["twin"].cast("long"))
             .alias("twin_list"))
    return recipes.join(numbers, "text_sha256", "left").select(
        "doc_id", F.concat("recipe", F.coalesce("twin_list", F.array().cast("array<bigint>"))).alias("recipe"),
        "text_sha256", "version")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One of the documents whose texts are equal, also where ids repeat or are
    null: the one with the smallest id."""
    return keep_one_each(docs, exact_duplicates(docs).where("kept")
                         .select(F.col("text_sha256").alias("group"), "doc_id", "version"))


def documents_exact_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicate groups over the whole documents table."""
    return exact_duplicates(read_table(spark, base, "documents")).drop("version")
