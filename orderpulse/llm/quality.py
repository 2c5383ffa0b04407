"""A quality classifier for documents: random-indexing word vectors, pooled per
document, and a two-layer network with temperature-calibrated probabilities.

Random indexing gives every word a fixed random index vector; a word's vector is
the sum of the index vectors around it.  Words are hashed into a fixed number of
rows, so the model's size does not depend on the corpus.  The model is fitted on
a bounded sample of labelled documents and then scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shared import free_name, keep_documents, read_table, text_version, written

ROWS, DIMS, REACH = 8192, 48, 2
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 6000
#: A document with at least this probability of good quality is kept.
THRESHOLD = 0.3
WORDS = re.compile(r"\w+|[^\w\s]+").findall
#: Rows of events that are no words: a word that repeats the one before it, and
#: a word in capitals.
REPEAT, CAPITALS = ROWS, ROWS + 1


class Words(dict):
    """The row of each word, remembered for frequent ones."""

    def __missing__(self, word: str) -> int:
        row = zlib.crc32(word.lower().encode("utf-8", "replace")) % ROWS
        row = row + (1 << 16) if len(word) > 1 and word.isupper() else row
        if len(self) < 500_000:
            self[word] = row
        return row

    def rows(self, text: str | None) -> np.ndarray:
        """The rows of a text's words in order, then those of its events."""
        words = WORDS(text or "")
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        capitals, rows = int((rows >> 16).sum()), rows & 0xFFFF
        repeats = int((rows[1:] == rows[:-1]).sum())
        return np.concatenate((rows, np.full(repeats, REPEAT), np.full(capitals, CAPITALS)))


def index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each row."""
    rng = np.random.default_rng(1)
    return rng.choice(np.array([-1, 0, 0, 0, 0, 1], np.float32), (ROWS + 2, DIMS))


def context_sums(texts: list[str | None]) -> np.ndarray:
    """For each row the sum of the index vectors around its occurrences."""
    words, gap = Words(), np.full(REACH, -1)
    rows = np.concatenate([part for text in texts for part in (words.rows(text), gap)] or [gap])
    pairs = [(rows[:-g], rows[g:]) for g in range(1, REACH + 1)]
    here, near = (np.concatenate([np.concatenate(p) for p in order]) for order in (pairs, [q[::-1] for q in pairs]))
    inside = (here >= 0) & (near >= 0)
    here, near = here[inside], near[inside]
    return np.stack([np.bincount(here, column[near], ROWS + 2) for column in index_vectors().T], axis=1)


def pooled(texts: list[str | None], vectors: np.ndarray, words: Words) -> np.ndarray:
    """Mean and spread of each text's word vectors; zeros for a text without words."""
    out = np.zeros((len(texts), 2 * DIMS), np.float32)
    for i, text in enumerate(texts):
        rows = words.rows(text)
        if len(rows):
            found, counts = np.unique(rows, return_counts=True)
            share = (counts / len(rows)).astype(np.float32)
            out[i, :DIMS] = share @ vectors[found]
            out[i, DIMS:] = np.sqrt(share @ np.square(vectors[found]))
    return out


class Network:
    """Two layers with a temperature on the output, trained by Adam."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 2):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        order = rng.permutation(len(x))
        held, used = order[:len(x) // 5], order[len(x) // 5:]
        z = (x - self.mean) / self.scale
        self.layers = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden),
                       rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        first, second, step = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers], 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
                w, b, v, _c = self.layers
                h = np.maximum(z[batch] @ w + b, 0)
                error = (_sigmoid(h @ v + _c) - y[batch]) / max(1, len(batch))
                back = np.outer(error, v) * (h > 0)
                gradients = [z[batch].T @ back + 1e-4 * w, back.sum(0), h.T @ error + 1e-4 * v, error.sum(keepdims=True)]
                step += 1
                for p, g, m, s in zip(self.layers, gradients, first, second):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        self.temperature = 1.0
        if len(held):  # the temperature with the least log loss on rows that were not trained on
            out, truth = self.logits(x[held]), y[held]
            loss = lambda t: np.logaddexp(0, np.where(truth == 1, -out, out) / t).mean()
            self.temperature = float(min(np.geomspace(0.25, 16, 49), key=loss))

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.maximum((x - self.mean) / self.scale @ w + b, 0) @ v + c

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, Network | None]:
    """Word vectors and network from at most ``sample`` labelled documents that
    are not held out, taken in the order of a hash of their ids.  The network is
    None if no such document has a label."""
    chosen = labels.where(~held_out() & F.col("quality").isin(0, 1)) \
        .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min("quality").alias("label")) \
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")) \
        .select("doc_id", "text", "label").dropDuplicates(["doc_id"])
    # Each task sends the driver one table of sums, so the number of tasks is fixed.
    texts = written(texts, "labelled-texts").coalesce(8)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((context_sums(b.column(1).to_pylist()) for b in batches), np.zeros((ROWS + 2, DIMS)))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    total = sum(np.frombuffer(r.sums, np.float32).reshape(-1, DIMS).astype(np.float64)
                for r in texts.mapInArrow(sums, "sums binary").collect())
    vectors = index_vectors() * 0.5 + total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    vectors = vectors.astype(np.float32)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for b in batches:
            rows = [r.tobytes() for r in pooled(b.column(1).to_pylist(), vectors, words)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows, pa.binary()), b.column(2)],
                                             ["doc_id", "x", "label"])

    rows = texts.select("doc_id", "text", F.col("label").cast("int")) \
        .mapInArrow(features, "doc_id long, x binary, label int").orderBy("doc_id").collect()
    if not rows:
        return vectors, None
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows]).astype(np.float64)
    return vectors, Network(x, np.array([r.label for r in rows], np.float64))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: doc_id, held_out, score (probability of good
    quality), predicted (1 from ``threshold`` on) and version (a hash of the text).

    Only the text is scored; ids, languages and sources are no inputs.  Null and
    empty texts get the score of a text without words.  Rows with a null id
    count as held out.  Without any label every document scores 0.5.
    """
    vectors, network = fit(docs, labels, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for b in batches:
            x = pooled(b.column(2).to_pylist(), vectors, words)
            p = network.probability(x) if network else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(p, pa.float64()), pa.array(p >= threshold).cast(pa.int32()), b.column(3)],
                ["doc_id", "held_out", "score", "predicted", "version"])

    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"),
                       text_version(F.col("text")).alias("version")) \
        .mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int, version long")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject."""
    return keep_documents(docs, quality_scores(docs, labels).where("predicted = 1").select("doc_id", "version").distinct())


def documents_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of the whole documents table, learned from its labels."""
    return quality_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels")).drop("version")
