"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are sorted by the grid cells that their leading principal
coordinates fall in, and cut into blocks that follow this order.  Two blocks can
only hold close vectors if their bounding boxes are close, so most pairs of
blocks are skipped; the rest are halved recursively, skipping distant halves,
and compared by matrix products.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.components import components
from orderpulse.llm.shared import read_table, written

SIMILARITY = 0.98
#: Principal coordinates in the bounding boxes, and those that sort the grid.
LEADING, SORTED = 16, 4
#: Vectors that the principal axes are fitted on, at most.  The axes decide how
#: much is skipped, never what is found.
SAMPLE = 4096
BLOCK, LEAF = 1024, 128

BLOCKS = "block long, label string, dims int, first int, last int, low array<double>, high array<double>, " \
         "ids binary, copies binary, vectors binary"


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """The leading principal axes of unit vectors, as columns."""
    _, axes = np.linalg.eigh(vectors.T @ vectors - len(vectors) * np.outer(vectors.mean(0), vectors.mean(0)))
    return axes[:, ::-1][:, :LEADING]


def linked_vectors(a: tuple, b: tuple, same: bool, similarity: float) -> tuple[np.ndarray, np.ndarray, list]:
    """Compare two blocks (ids, copies, vectors, coordinates): how many vectors
    each row of the one and of the other is linked to, and links that connect
    what is connected, no more than there are rows in a leaf."""
    reach = np.sqrt(2 - 2 * similarity) + 1e-9
    counts, links = (np.zeros(len(a[0]), np.int64), np.zeros(len(b[0]), np.int64)), []
    todo = [(0, len(a[0]), 0, len(b[0]))]
    while todo:
        i, j, k, m = todo.pop()
        if i >= j or k >= m or same and i >= m:  # below the diagonal: seen from the other side
            continue
        x, y = a[3][i:j], b[3][k:m]
        gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if gap @ gap > reach * reach:
            continue
        if max(j - i, m - k) > LEAF:
            half_a, half_b = (i + j) // 2 if j - i > LEAF else j, (k + m) // 2 if m - k > LEAF else m
            todo += [(p, q, r, s) for p, q in ((i, half_a), (half_a, j)) for r, s in ((k, half_b), (half_b, m))]
            continue
        near = a[2][i:j] @ b[2][k:m].T >= similarity
        if same:
            near &= np.arange(i, j)[:, None] < np.arange(k, m)
        if not near.any():
            continue
        counts[0][i:j] += near @ b[1][k:m]
        counts[1][k:m] += near.T @ a[1][i:j]
        mark = np.arange(j - i)  # the first row that a row is connected to within the leaf
        while True:
            across = np.where(near, mark[:, None], j - i).min(0)
            lower = np.minimum(mark, np.where(near, across, j - i).min(1))
            if (lower == mark).all():
                break
            mark = lower
        links += [(a[0][i + p], a[0][i + q]) for p, q in enumerate(mark) if p != q]
        links += [(b[0][k + p], a[0][i + q]) for p, q in enumerate(across) if q < j - i]
    return *counts, links


def _unpacked(ids: bytes, copies: bytes, vectors: bytes, axes: np.ndarray) -> tuple[np.ndarray, ...]:
    ids = np.frombuffer(ids, np.int64)
    x = np.frombuffer(vectors, np.float32).reshape(len(ids), -1).astype(np.float64)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return ids, np.frombuffer(copies, np.int64), x, _coordinates(x, axes)


def _coordinates(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return x @ axes if x.shape[1] == len(axes) else np.zeros((len(x), LEADING))


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    ``vectors`` has the columns vec_id, embedding and label.  Returns one row per
    input row: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (vec_id is component_id).
    Vectors without a label, and vectors that are null, empty, zero or hold null
    or non-finite components, are linked with nothing, nor are vectors of
    different length.  Equal vectors are compared once and count as often as they
    occur.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<float>").alias("embedding")) \
        .withColumn("size", size).withColumn("usable", F.coalesce(
            F.col("label").isNotNull() & (F.col("size") > 0) & (F.col("size") < float("inf")), F.lit(False)))
    groups = written(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    sample = groups.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE).select("embedding").collect()
    most = Counter(len(r[0]) for r in sample).most_common(1)
    fitted = np.array([r[0] for r in sample if len(r[0]) == most[0][0]], np.float64) if most else np.eye(LEADING)
    axes = principal_axes(fitted / np.linalg.norm(fitted, axis=1, keepdims=True))
    if axes.shape[1] < LEADING:
        axes = np.pad(axes, ((0, 0), (0, LEADING - axes.shape[1])))
    cell_size = np.sqrt(2 - 2 * similarity) or 1e-6

    @F.pandas_udf("array<int>")
    def cells(embeddings):
        def cell(v):
            x = np.asarray(v, np.float64)[None]
            return np.floor(_coordinates(x / np.linalg.norm(x), axes)[0, :SORTED] / cell_size).astype(np.int32)
        return embeddings.map(cell)

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["label", "dims", "cell", "first_id"]
    in_order = groups.withColumn("dims", F.size("embedding")).withColumn("cell", cells("embedding")) \
        .repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = in_order.withColumn("place", F.monotonically_increasing_id())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("dims").to_pylist()))
            at = 0
            while at < len(keys):
                end = at + 1
                while end < len(keys) and end - at < BLOCK and keys[end] == keys[at]:
                    end += 1
                part = batch.slice(at, end - at)
                packed = [part.column(c).to_numpy().astype(np.int64).tobytes() for c in ("first_id", "copies")]
                flat = part.column("embedding").flatten().to_numpy().astype(np.float32).tobytes()
                spots = _unpacked(*packed, flat, axes)[3]
                low, high = spots.min(0), spots.max(0)
                row = [part.column("place")[0].as_py(), *keys[at], int(low[0] // cell_size), int(high[0] // cell_size),
                       low.tolist(), high.tolist(), *packed, flat]
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row))], kinds)
                at = end

    kinds = pa.schema([("block", pa.int64()), ("label", pa.string()), ("dims", pa.int32()), ("first", pa.int32()),
                       ("last", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                       ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary())])
    packed = written(numbered.select("label", "dims", "embedding", "first_id", "copies", "place")
                     .mapInArrow(blocks, BLOCKS), "vector-blocks")

    # Blocks meet in the cells of the first coordinate that both reach, widened by one.
    spans = packed.select("block", "label", "dims", "first", "low", "high",
                          F.explode(F.sequence("first", F.col("last") + 1)).alias("cell"))
    a, b = spans.alias("a"), spans.alias("b")
    gaps = [F.greatest(F.col("a.low")[i] - F.col("b.high")[i], F.col("b.low")[i] - F.col("a.high")[i], F.lit(0.0))
            for i in range(LEADING)]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= 2 - 2 * similarity + 1e-6
    pairs = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("label", "dims", "cell")]) \
        .where((F.col("a.block") <= F.col("b.block")) & (F.col("a.cell") == F.greatest("a.first", "b.first")) & near) \
        .select(F.col("a.block").alias("block"), F.col("b.block").alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x = _unpacked(row["ids"], row["copies"], row["vectors"], axes)
                y = _unpacked(row["ids2"], row["copies2"], row["vectors2"], axes)
                left, right, links = linked_vectors(x, y, row["block"] == row["other"], similarity)
                found = [(i, n, None) for ids, counts in ((x[0], left), (y[0], right))
                         for i, n in zip(ids.tolist(), counts.tolist()) if n]
                found += [(int(p), 0, int(q)) for p, q in links]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                     ["first_id", "n", "linked"])

    data = packed.select("block", "ids", "copies", "vectors")
    found = written(pairs.join(data, "block").join(data.toDF("other", "ids2", "copies2", "vectors2"), "other")
                    .mapInArrow(compare, "first_id long, n long, linked long"), "vector-links")
    counts = found.groupBy("first_id").agg(F.sum("n").alias("n"))
    joined = components(found.where("linked IS NOT NULL").select("first_id", "linked")).toDF("first_id", "component")
    answers = groups.join(counts, "first_id", "left").join(joined, "first_id", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    linked = rows.where("usable").join(answers, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embeddings_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups over the whole embeddings table."""
    return near_vectors(read_table(spark, base, "embeddings"))
