"""Importance resampling: draws the documents that look most like a target set.

Documents are compared by their words and short word runs, hashed into a fixed
number of buckets by CRC-32.  A bucket that the target uses more often than the
corpus speaks for a document, one that it uses less often against it.  Random
noise of the Gumbel distribution turns the highest scores into a sample without
replacement in proportion to the documents' weights.

A word run is never hashed by itself.  The words of a text, each behind one
space, are scanned once, and the running CRC is stored behind every word.  The
CRC of any run follows from two of these: the earlier one, shifted by the run's
length over GF(2), cancels out of the later one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shared import read_table, written
from orderpulse.operators.leaderboard import rank_distributed

BUCKETS = 10_000
#: The longest word run that is a feature.
RUN = 3
#: Bytes of one text that are worked on at a time, and eight times the words of several.
BLOCK = 1 << 18

#: Lower-cases A-Z and turns every other byte below 128 that is neither letter nor digit into a space.
NORMAL = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _crc_steps() -> np.ndarray:
    """What one more byte does to each value of a CRC's lowest byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


STEPS = _crc_steps()


def _zero_bytes(n: int) -> np.ndarray:
    """For 0 to n - 1 zero bytes: what they do to a CRC, per place and value of its bytes."""
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(n - 1):
        tables.append(STEPS[tables[-1] & 255] ^ tables[-1] >> 8)
    return np.stack(tables)


SHORT = _zero_bytes(65)


def _apply(tables: np.ndarray, crc: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    return (tables[which, 0, crc & 255] ^ tables[which, 1, crc >> 8 & 255]
            ^ tables[which, 2, crc >> 16 & 255] ^ tables[which, 3, crc >> 24])


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as it counts in the CRC of a text that goes on for ``lengths`` more bytes."""
    out = _apply(SHORT, crc, lengths & 63)
    table, left = SHORT[64:], lengths >> 6
    while left.any():
        odd = np.flatnonzero(left & 1)
        out[odd] = _apply(table, out[odd])
        table, left = _apply(table, table[0])[None], left >> 1
    return out


def _parts(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes], int]]:
    """Texts as (number of the text, words, how many of them begin a run here).
    A long text comes in several parts; the last words of each are repeated in the next."""
    for number, text in enumerate(texts):
        data, at, words = (text or b"").translate(NORMAL), 0, []
        while at >= 0:
            end = data.find(b" ", at + BLOCK)
            words = words[1 - RUN:] + data[at:end if end >= 0 else len(data)].split()
            yield number, words, len(words) if end < 0 else max(0, len(words) - RUN + 1)
            at = end


def runs(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All features of the texts, in blocks: for every run of 1 to 3 words the
    number of its text, its bucket, and how many words it has."""
    group: list[tuple[int, list[bytes], int]] = []
    size = 0
    for part in _parts(texts):
        group.append(part)
        size += len(part[1])
        if size >= BLOCK // 8:
            yield _runs(group)
            group, size = [], 0
    yield _runs(group)


def _runs(group: list[tuple[int, list[bytes], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = [w for _, part, _ in group for w in part]
    counts = [len(part) for _, part, _ in group]
    n = len(words)
    part = np.repeat(np.arange(len(group)), counts)
    text = np.repeat(np.array([number for number, _, _ in group], np.int64), counts)
    starts_run = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts) \
        < np.repeat(np.array([first for _, _, first in group], np.int64), counts)
    behind = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0),
                         np.uint32, n + 1)
    before = ~behind[:-1]  # the CRC in front of a word, with the space
    before = ~(STEPS[(before ^ 32) & 255] ^ before >> 8)
    lengths = np.fromiter(map(len, words), np.int64, n)
    ends = np.cumsum(lengths + 1)
    found = []
    for size in range(1, RUN + 1):
        first = np.flatnonzero(starts_run[:n + 1 - size] & (part[:n + 1 - size] == part[size - 1:]))
        last = first + size - 1
        crc = behind[last + 1] ^ shifted(before[first], ends[last] - ends[first] + lengths[first])
        found.append((text[first], (crc % BUCKETS).astype(np.int64), np.full(len(first), size)))
    return tuple(map(np.concatenate, zip(*found)))


def bucket_counts(docs: DataFrame, text_col: str = "text") -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in runs(batch.column(0).to_pylist()):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select(F.col(text_col).cast("string").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = [0] * BUCKETS
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        out[row.bucket] = row.n
    return out


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths:
    the log of how much more often the target uses it, each bucket counted once more."""
    s, t = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, target)], float)


def noise(id_col: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256),
                                1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those
    most like the texts of ``target`` being the likeliest.

    Returns one row per input row: doc_id, n_words, n_features, weight, score and
    rank, which is 1 for the highest score and null where the document is not
    drawn.  Equal scores rank by id, a null id first.  A null text has no words,
    weight 0 and is never drawn.  Rows that repeat are scored and drawn each for
    itself.  Without target texts all documents are still scored, against an
    even use of the buckets; an empty documents table gives an empty result.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            words, features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
            for text, buckets, size in runs(batch.column(1).to_pylist()):
                words += np.bincount(text[size == 1], minlength=n)
                features += np.bincount(text, minlength=n)
                weight += np.bincount(text, gain[buckets], n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, features, weight.astype(np.int64)))],
                ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary")) \
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = written(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ranked = rank_distributed(scored.withColumn("able_score", F.when(able, F.col("score"))), [], "able_score",
                              ["doc_id"], "rank", "long")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("able_score").isNotNull() & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Weights of all documents towards the benchmark texts, and the five percent drawn."""
    return resampled(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")) \
        .select("doc_id", "n_features", "weight", "score", "rank")
