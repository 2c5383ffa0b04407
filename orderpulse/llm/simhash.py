"""Near-duplicate documents by SimHash fingerprints, linked at a small Hamming
distance that is searched with the pigeonring principle.

Cut a 64-bit fingerprint into segments that lie on a ring.  If two fingerprints
differ in at most d bits, then from some segment on, every chain of consecutive
segments stays within its proportional share of d.  While that share is below
one, the chain must agree exactly, so those leading segments serve as a join
key; the shares of the longer chains and the full distance are checked on the
joined pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.components import components
from orderpulse.llm.shared import keep_one_each, read_table, text_version, written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text in UTF-8: a bit is set where more than half of the
    shingles' hashes set it.  A-Z are lower-cased; a text with fewer words than
    a shingle is one shingle, and one without words has fingerprint 0."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    stops = ends[-n:]
    total = np.zeros(64, np.int64)
    for at in range(0, n, 65536):  # bounds the unpacked bits of very long texts
        spans = zip(starts[at:min(n, at + 65536)].tolist(), stops[at:at + 65536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, version, print) for every row; version is a hash of the text, and
    print holds the 64 bits as a signed long."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints)], ["doc_id", "version", "print"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_version(F.col(text_col)).alias("version"),
                         F.col(text_col).cast("binary").alias("text"))
    return chosen.mapInArrow(each, "doc_id long, version long, print long")


def _ring(value: Column, start: int, segments: int) -> Column:
    """The fingerprint turned so that segment ``start`` comes first."""
    turn = start * (64 // segments)
    return value if turn == 0 else F.shiftleft(value, turn).bitwiseOR(F.shiftrightunsigned(value, 64 - turn))


def _chains_fit(difference: Column, max_bits: int, segments: int) -> Column:
    """Whether every chain from the first segment on stays within its share."""
    width = 64 // segments
    return reduce(Column.__and__, [
        F.bit_count(F.shiftrightunsigned(difference, 64 - width * n)) <= n * max_bits // segments
        for n in range(1, segments) if n * max_bits // segments < (n + 1) * max_bits // segments
    ] + [F.bit_count(difference) <= max_bits])


def _keyed(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Every fingerprint once per ring position, with its turned bits and the
    leading bits that a close fingerprint must share at one position."""
    exact = (segments - 1) // max_bits if max_bits else segments
    turned = F.array(*[F.struct(F.lit(i).alias("start"), _ring(F.col("print"), i, segments).alias("turned"))
                       for i in range(segments)])
    return prints.select("*", F.explode(turned).alias("t")).select(
        *prints.columns, F.col("t.start"), F.col("t.turned"),
        F.shiftrightunsigned("t.turned", 64 - exact * (64 // segments)).alias("lead"))


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """(print, component) for every distinct fingerprint within ``max_bits`` of
    another, directly or through others; component is the smallest as a signed
    number.

    Dense groups are not expanded into pairs.  First, each fingerprint is
    compared with a few representatives of its key group, which joins most of a
    dense group at once.  Then every remaining pair of a key group is compared,
    and only pairs whose ends are still apart yield a row.
    """
    distinct = written(prints.select("print").distinct(), "prints")
    keyed = _keyed(distinct, max_bits, segments)
    near = lambda a, b: _chains_fit(a.bitwiseXOR(b), max_bits, segments)
    orders = {"r0": F.col("turned"), "r1": F.xxhash64("turned"), "r2": F.xxhash64("turned", F.lit(1)),
              "r3": -F.xxhash64("turned", F.lit(2))}
    # Written, so that the join can split a large key group over many tasks.
    representatives = written(keyed.groupBy("start", "lead").agg(
        F.count(F.lit(1)).alias("size"), *[F.min_by("turned", by).alias(r) for r, by in orders.items()]) \
        .where("size > 1").select("start", "lead", F.explode(F.array_distinct(F.array(*orders))).alias("other")),
        "representatives")
    # Turning back by the rest of the ring restores the representative's bits.
    back = F.element_at(F.array(*[_ring(F.col("other"), (segments - i) % segments, segments)
                                  for i in range(segments)]), F.col("start") + 1)
    stars = keyed.join(representatives, ["start", "lead"]) \
        .where((F.col("turned") != F.col("other")) & near(F.col("turned"), F.col("other"))) \
        .select("print", back.alias("other"))
    joined = written(components(stars), "print-components")

    placed = distinct.join(joined.withColumnRenamed("node", "print"), "print", "left") \
        .select("print", F.coalesce("component", "print").alias("component"))
    keyed = _keyed(written(placed, "placed-prints"), max_bits, segments)
    left, right = keyed.alias("a"), keyed.alias("b")
    apart = left.join(right, (F.col("a.start") == F.col("b.start")) & (F.col("a.lead") == F.col("b.lead"))
                      & (F.col("a.component") < F.col("b.component"))
                      & near(F.col("a.turned"), F.col("b.turned"))) \
        .select(F.col("a.component").alias("x"), F.col("b.component").alias("y"))
    merged = components(apart).toDF("component", "final")
    return joined.select("node", "component").unionByName(
        merged.select(F.col("component").alias("node"), "component")).distinct() \
        .join(merged, "component", "left") \
        .select(F.col("node").alias("print"), F.coalesce("final", "component").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate groups: (doc_id, fingerprint as 16 hex digits,
    component_id, component, version), where component_id is the smallest doc_id
    reachable through fingerprints that differ in at most ``max_bits`` bits,
    component numbers the group, and version is a hash of the text.

    Every row gets a result.  Null texts count as empty; texts without words
    have fingerprint 0 and are linked like any other.  Equal fingerprints are
    one node, so groups of copies cost one row.  Rows with a null id keep it and
    take part; component_id is null only if a whole group has no id.
    """
    prints = written(fingerprints(docs, id_col, text_col, words), "fingerprints")
    linked = written(linked_prints(prints, max_bits), "linked-prints")
    placed = prints.join(linked, "print", "left") \
        .select("doc_id", "version", "print", F.coalesce("component", "print").alias("component"))
    lowest = written(placed.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n")).where("n > 1"), "lowest-ids")
    return placed.join(lowest, "component", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"), "component", "version")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, also where ids repeat or are
    null: the one with the smallest id."""
    return keep_one_each(docs, near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                         .select(F.col("component").alias("group"), "doc_id", "version"))


def documents_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(read_table(spark, base, "documents")).drop("component", "version")
