"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split into pre-tokens.  A pre-token that is itself in the vocabulary
is found through a minimal perfect hash; any other is merged from its bytes, the
pair of lowest rank first, with a heap over linked segments.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.parts import PartEncoder
from orderpulse.llm.shared import read_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MASK = (1 << 64) - 1


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank per line), by id."""
    lines = [line.split() for line in open(path, "rb") if line.strip()] if os.path.exists(path) else \
        [row.value.encode().split() for row in spark.read.text(path).where("value != ''").collect()]
    tokens = [b""] * len(lines)
    for token, rank in lines:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """A minimal perfect hash of distinct byte strings: each has its own slot
    among as many slots as there are strings."""

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.shifts = [0] * max(1, self.size // 3)
        buckets: list[list[int]] = [[] for _ in self.shifts]
        hashes = [xxhash.xxh64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.slots = [-1] * self.size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in (b for b in order if len(buckets[b]) > 1):
            shift = 1
            while True:
                places = {self._slot(hashes[i], shift) for i in buckets[b]}
                if len(places) == len(buckets[b]) and all(self.slots[p] < 0 for p in places):
                    break
                shift += 1
            self.shifts[b] = shift
            for i in buckets[b]:
                self.slots[self._slot(hashes[i], shift)] = i
        # A bucket with one key names a free slot directly, as a negative shift.
        free = (s for s, i in enumerate(self.slots) if i < 0)
        for b in (b for b in order if len(buckets[b]) == 1):
            slot = next(free)
            self.shifts[b] = -slot - 1
            self.slots[slot] = buckets[b][0]

    def _slot(self, h: int, shift: int) -> int:
        h = ((h ^ shift * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9) & MASK
        return ((h ^ h >> 29) & 0xFFFFFFFF) * self.size >> 32

    def index(self, key: bytes) -> int:
        """The index of the only key that ``key`` can be; the caller compares."""
        h = xxhash.xxh64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        return self.slots[-shift - 1 if shift < 0 else self._slot(h, shift)]


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as its tokens by id."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens, self.pattern, self.hash = tokens, pattern, PerfectHash(tokens)
        self.ready()

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("tokens", "pattern", "hash")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.ready()

    def ready(self) -> None:
        """Build what is not sent to the executors."""
        self.ranks = {t: i for i, t in enumerate(self.tokens)}
        self.split = regex.compile(self.pattern).findall
        self.encode = PartEncoder(self._encode_part)

    def merge(self, word: bytes) -> list[int]:
        """Ids of a pre-token that is not in the vocabulary."""
        rank, n = self.ranks.get, len(word)
        # By a segment's first byte: where it ends, and where the one before it begins.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        after[n] = 0
        # A pair's rank, first byte and end in one number; the lowest comes first.
        heap = [r << 64 | i << 32 | i + 2 for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            a, end = pair >> 32 & 0xFFFFFFFF, pair & 0xFFFFFFFF
            b = after[a]
            if after[b] != end:
                continue  # one of the two segments has been merged since
            after[a], after[b] = end, -1
            if end < n:
                before[end] = a
                if (r := rank(word[a:after[end]])) is not None:
                    heappush(heap, r << 64 | a << 32 | after[end])
            if a and (r := rank(word[before[a]:end])) is not None:
                heappush(heap, r << 64 | before[a] << 32 | end)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[word[at:after[at]]])
            at = after[at]
        return ids

    def _encode_part(self, part: str) -> bytes:
        ids: list[int] = []
        one = part[1:].isalpha() and (part[0] == " " or part[0].isalpha())  # letters are one pre-token
        for token in (part,) if one else self.split(part):
            word = token.encode("utf-8")
            found = self.hash.index(word)
            if self.tokens[found] == word:
                ids.append(found)
            else:
                ids += self.merge(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, ids (little-endian
    unsigned 32-bit numbers) and decoded (bytes).

    Returns one row per input row.  A null text counts as empty and has no ids.
    ``tokens`` must hold all single bytes, as byte-level vocabularies do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokens))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):  # ids and bytes of a few texts at a time
                some = batch.slice(at, 256)
                ids = [bpe.encode(t.as_py() or "") for t in some.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(bpe.decode, ids), pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(each, "doc_id long, n_tokens long, ids binary, decoded binary")


def documents_byte_bpe(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every
    document.  ``ranks`` is the rank file's path, by default the multilingual
    one in the folder that TOKENIZER_DIR names."""
    tokens = read_ranks(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encoded(read_table(spark, base, "documents"), tokens).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
