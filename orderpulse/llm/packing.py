"""Packing of tokenized documents into fixed-length training sequences with
minimum slack.

Documents are cut into whole windows and one rest.  How the rests share windows
is planned on their length histogram alone, which is as small for a huge corpus
as for a tiny one: a bitset subset-sum picks the lengths that fill a window
closest to capacity, and the pattern is used as often as the counts allow.
Documents then find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.byte_bpe import PATTERN
from orderpulse.llm.parts import PartEncoder
from orderpulse.llm.shared import read_table, written

CAPACITY = 2048
#: Ends every document.
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long"


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths, with the largest one among them, whose
    sum is closest to ``capacity`` without exceeding it: {length: how often}."""
    largest = max(counts)
    room, reached, steps = capacity - largest, 1, []
    full = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, size = counts[length] - (length == largest), 1
        while left > 0 and length <= room:  # counts in binary shares: 1, 2, 4, ... and the rest
            share = min(size, left)
            steps.append((length, share, reached))
            reached |= reached << length * share & full
            left, size = left - share, size * 2
            if length * size > room:
                break
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {largest: 1}
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + share
            total -= length * share
    return chosen


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, by length and rank among the pieces of that length: rows
    (length, first rank, pieces per sequence, first sequence, offset), in order."""
    counts = {length: n for length, n in counts.items() if n > 0}
    used, sequence, rows = dict.fromkeys(counts, 0), 0, []
    while counts:
        chosen = fill_window(counts, capacity)
        times, offset = min(counts[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if counts[length] == 0:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def byte_characters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as one character: printable Latin-1
    characters stand for themselves, the other bytes for those from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return dict(zip((b for b in range(256) if b not in printable), range(256, 512)))


@lru_cache(maxsize=1)
def part_encoder(definition: str) -> PartEncoder:
    """The encoder of the tokenizer with this definition.  A Python worker keeps it,
    and the parts it remembers, from one task to the next."""
    return PartEncoder(part_ids(definition))


def part_ids(definition: str) -> Callable[[str], bytes]:
    """A function from a part of a text to its ids, for the tokenizer with this
    definition.  Pre-tokens go straight to its merges, which is several times
    faster than its general entry for parts as short as a word."""
    from tokenizers import Tokenizer

    merge, split, characters = Tokenizer.from_str(definition).model.tokenize, regex.compile(PATTERN).findall, byte_characters()

    def encode(part: str) -> bytes:
        letters = part[1:].isalpha() and (part[0] == " " or part[0].isalpha())  # one pre-token
        ids = [token.id for word in ((part,) if letters else split(part))
               for token in merge((word if word.isascii() else word.encode().decode("latin-1")).translate(characters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                     id_col: str, text_col: str) -> DataFrame:
    """The pieces of every document, numbered per task among those of equal length."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = part_encoder(tokenizer)
        end, task, seen = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for start in range(0, len(ids) // 4, capacity):
                    piece = ids[start * 4:(start + capacity) * 4]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), len(ids) // 4, task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 7, PIECES.replace(" long", "").split(", "))

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(each, PIECES)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the definition of a byte-level BPE tokenizer as JSON text;
    names of its special tokens in a text are ordinary text.  A document's ids
    are followed by ``end_id``.  Returns one row per piece: doc_id, start (ids of
    its document before it), length, ids_crc32, doc_tokens, sequence_id and
    offset in the sequence.  A sequence has no gaps; only its end may be short.
    A null or empty text is the end id alone.  Repeated rows are packed like
    different documents, and an empty table gives no sequences.
    """
    pieces = written(tokenized_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    by_task = written(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    layout = plan({r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = pieces.join(by_task.select("task", "length", before.alias("before")), ["task", "length"]) \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = layout[:, 0] << 48 | layout[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, per, sequence, offset = layout[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + (rank - first) // per),
                 pa.array(offset + (rank - first) % per * length)], [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack documents with the tokenizer file at ``tokenizer_path``, by default the
    byte-level one in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        return pack(docs, f.read())


def documents_packed(spark: SparkSession, base: str) -> DataFrame:
    """The whole documents table packed into training sequences."""
    return pack_documents(read_table(spark, base, "documents"))
