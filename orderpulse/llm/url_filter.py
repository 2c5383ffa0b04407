"""Allow and block lists for page addresses.

Listed addresses are a host and the beginning of a path.  All addresses that a
page's own address lies under are looked up in a blocked Bloom filter, whose
size has a fixed bound.  Only possible hits go to an exact join with the list,
which removes the filter's false positives.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shared import free_name, read_table

#: The list used for the pages table: host, beginning of the path, verdict.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: A block has eight 32-bit words; a key sets one bit in each.
WORDS = 8
#: Odd multipliers that spread a key's low half over the eight words.
SALTS = [0x9E3779B1 + 2 * i * 0x2545F491 for i in range(WORDS)]
#: Blocks at most (4 MB); a longer list only has more false positives.
MOST_BLOCKS = 1 << 17


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for a null or
    for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def _bits(key: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key, and the bit it has in each of the block's words."""
    key = key.astype(np.int64).view(np.uint64)
    block = ((key >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    spread = (key & np.uint64(0xFFFFFFFF))[:, None] * np.array(SALTS, np.uint64)
    return block.astype(np.int64), ((spread & np.uint64(0xFFFFFFFF)) >> np.uint64(27)).astype(np.uint32)


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of a one-column frame of 64-bit keys: one row of
    eight 32-bit words per block.  Partial filters are combined word by word in
    Spark, and the driver receives no more than the bounded result."""
    keys = keys.toDF("key")
    blocks = int(min(MOST_BLOCKS, max(1, keys.count() // 16)))

    def words(batches):
        for pdf in batches:
            block, bit = _bits(pdf["key"].to_numpy(), blocks)
            yield pd.DataFrame({"word": (block[:, None] * WORDS + np.arange(WORDS)).ravel(),
                                "bits": (np.int64(1) << bit.astype(np.int64)).ravel()})

    out = np.zeros(blocks * WORDS, np.uint32)
    for row in keys.mapInPandas(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits")).toLocalIterator():
        out[row[0]] = row[1]
    return out.reshape(blocks, WORDS)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Judge every row's address by the longest listed address that it lies under.

    ``rules`` has the columns host, path and verdict.  A rule holds for its host
    and all subdomains, where the path begins with the rule's.  The longest rule
    wins, among equally long ones that with the longer host; if one address is
    listed with both verdicts, block wins.  Returns page_id, host, path, rule
    (null where none holds) and verdict (then ``otherwise``).  Rows with null or
    odd addresses have an empty host and no rule.  Each distinct address is
    looked up once, however many rows have it.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL") \
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    key = lambda host, path: F.xxhash64(host, path)
    bits = bloom_filter(rules.select(key(F.col("host"), F.col("path"))))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]

    @F.pandas_udf("boolean")
    def maybe_listed(keys: pd.Series) -> pd.Series:
        block, bit = _bits(keys.to_numpy(), len(bits))
        return pd.Series(((bits[block] >> bit) & 1).all(axis=1))

    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    above = parsed.select("host", "path").distinct() \
        .withColumn("above_host", F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))) \
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))) \
        .where(F.length("path") >= F.col("length")) \
        .withColumn("above_path", F.substring(F.col("path"), F.lit(1), F.col("length")))
    hits = above.where(maybe_listed(key(F.col("above_host"), F.col("above_path"))))
    listed = rules.select(F.col("host").alias("above_host"), F.col("path").alias("above_path"), "verdict")
    rank = F.struct(F.length("above_host") + F.length("above_path"), F.length("above_host"))
    found = hits.join(listed, ["above_host", "above_path"]).groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("above_host", "above_path").alias("rule"), "verdict"), rank).alias("best"))
    return parsed.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def pages_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts of the built-in list on every row of the pages table."""
    return judge_urls(read_table(spark, base, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
