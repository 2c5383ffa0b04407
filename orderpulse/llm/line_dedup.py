"""Removal of repeated multi-line chunks of text.

A text's lines are grouped into chunks that end where a rolling hash over two
neighbouring lines is lower than just before and just after, every third line or
so.  Inserting or deleting lines moves only the nearest boundaries, so a passage that
documents share falls into the same chunks in each.  A chunk has at least two lines,
unless the text itself has only one; so every line of a longer text is compared.  Chunks are named by hashes, and the names
are verified by comparing the chunks themselves once per distinct chunk.

Where a shared passage begins or ends inside a chunk, that chunk differs.  So a
repeated chunk is extended: the lines next to it go too, as far as they equal the
lines next to its first copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.pieces import piece_name, twins
from orderpulse.llm.shared import read_table, written


def chunked(docs: DataFrame, id_col: str, text_col: str, name_bits: int) -> DataFrame:
    """(doc_id, version, n_lines, sizes, pieces, names) per row: for each chunk in
    order its number of lines, its text and its name; version tells texts with one
    id apart.

    The arrays are built in steps, and each step uses the one before it more than
    once; so Spark computes every array once per row and not once per element.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("version"),
                       F.split(text, "\n").alias("lines"))
    rows = rows.select("doc_id", "version", "lines", F.transform("lines", lambda line: F.xxhash64(line)).alias("names"))
    rows = rows.select("doc_id", "version", "lines", F.transform(
        "names", lambda name, i: F.xxhash64(F.get("names", i - 1), name)).alias("rolling"))
    last = F.size("lines") - 1
    here = lambda i: F.get("rolling", i)
    # Two neighbours cannot both be lowest, and no end leaves a single last line.
    rows = rows.select("doc_id", "version", "lines", F.filter(
        F.sequence(F.lit(0), last),
        lambda i: (i == last) | ((i > 0) & (i < last - 1) & (here(i) < here(i - 1)) & (here(i) < here(i + 1)))).alias("stops"))
    before = lambda k: F.coalesce(F.get("stops", k - 1), F.lit(-1))
    rows = rows.select("doc_id", "version", F.size("lines").cast("long").alias("n_lines"),
                       F.transform("stops", lambda stop, k: stop - before(k)).alias("sizes"),
                       F.transform("stops", lambda stop, k: F.array_join(
                           F.slice("lines", before(k) + 2, stop - before(k)), "\n")).alias("pieces"))
    return rows.select("*", F.transform("pieces", lambda piece: piece_name(piece, name_bits)).alias("names"))


def line_names(pieces: Column) -> Column:
    """The hashes of every piece's lines."""
    return F.transform(pieces, lambda piece: F.transform(F.split(piece, "\n"), lambda line: F.xxhash64(line)))


def _alike(lines: Column, others: Column) -> Column:
    """How many lines two lists begin with alike; 0 if one of them is null."""
    differs = F.array_position(F.zip_with(lines, others, lambda a, b: a.eqNullSafe(b)), False)
    return F.coalesce(F.when(differs == 0, F.size(lines)).otherwise(differs - 1), F.lit(0)).cast("int")


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    name_bits: int = 64) -> DataFrame:
    """Remove every chunk of two or more lines that repeats an earlier one, with the
    lines around it that repeat there too.

    Earlier means a smaller doc_id, or the same document further up.  Returns one
    row per input row: doc_id, n_lines, n_removed and text (the lines that stay).
    Lines are what line feeds separate and are compared unchanged; a null text is
    one empty line.  Rows that share id and text lose the same chunks.
    ``name_bits`` shortens the chunk names, which costs time but no accuracy.
    """
    texts = written(chunked(docs, id_col, text_col, name_bits), "line-chunks")
    # Texts of one line always stay, so only the others' chunks are compared.
    lined = texts.where("n_lines > 1").withColumn("lines", line_names(F.col("pieces")))
    # The lines next to a chunk, the nearest first.
    lined = lined.withColumn("befores", F.concat(F.array(F.lit(None).cast("array<bigint>")), F.transform("lines", F.reverse))) \
        .withColumn("afters", F.slice("lines", 2, F.size("lines")))
    several = lambda *columns: lined.select("doc_id", "version", F.posexplode(F.arrays_zip("sizes", *columns))) \
        .where("col.sizes > 1").select("doc_id", "version", F.col("pos").alias("at"),
                                       *[F.col(f"col.{c}").alias(c[:-1]) for c in columns])
    ambiguous = twins(several("names", "pieces"))
    if ambiguous is None:
        placed = several("names", "befores", "afters").withColumn("twin", F.lit(0))
    else:
        placed = several("names", "befores", "afters", "pieces").join(ambiguous, ["name", "piece"], "left") \
            .withColumn("twin", F.coalesce("twin", F.lit(0)))
    places = written(placed.select("doc_id", "version", "at", "name", "twin", "before", "after"), "chunk-places")
    place = F.struct("doc_id", "version", "at")
    first = places.groupBy("name", "twin").agg(
        F.min(F.struct(place.alias("place"), "before", "after")).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    around = lambda side: _alike(F.col(side), F.col(f"first.{side}")).alias(side)
    gone = places.join(first, ["name", "twin"]).where(place != F.col("first.place")) \
        .select("doc_id", "version", "at", around("before"), around("after")) \
        .groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_set(F.struct("at", F.struct("before", "after")))).alias("gone"))
    other = gone.toDF("gone_id", "gone_version", "gone")
    joined = texts.join(other, texts["doc_id"].eqNullSafe(other["gone_id"]) & (texts["version"] == other["gone_version"]), "left")
    # How many lines each piece loses at its head and at its tail.
    lost = lambda i, side: F.coalesce(F.try_element_at("gone", i)[side], F.lit(0))
    cuts = F.transform("sizes", lambda n, i: F.when(F.map_contains_key("gone", i), F.struct(n.alias("head"), F.lit(0).alias("tail")))
                       .otherwise(F.struct(lost(i - 1, "after").alias("head"), lost(i + 1, "before").alias("tail"))))
    cut = joined.withColumn("cuts", F.when(F.col("gone").isNotNull(), cuts))
    left = F.transform(F.arrays_zip("pieces", "sizes", "cuts"), lambda p: F.when(
        p["cuts"]["head"] + p["cuts"]["tail"] == 0, p["pieces"]).when(
        p["cuts"]["head"] + p["cuts"]["tail"] < p["sizes"], F.array_join(F.slice(
            F.split(p["pieces"], "\n"), p["cuts"]["head"] + 1, p["sizes"] - p["cuts"]["head"] - p["cuts"]["tail"]), "\n")))
    removed = F.aggregate(F.arrays_zip("sizes", "cuts"), F.lit(0).cast("long"),
                          lambda n, p: n + F.least(p["sizes"], p["cuts"]["head"] + p["cuts"]["tail"]))
    return cut.select("doc_id", "n_lines", F.when(F.col("cuts").isNull(), 0).otherwise(removed).alias("n_removed"),
                      F.array_join(F.when(F.col("cuts").isNull(), F.col("pieces")).otherwise(F.array_compact(left)), "\n").alias("text"))


def documents_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The documents table without repeated multi-line chunks."""
    return repeated_chunks(read_table(spark, base, "documents"))
