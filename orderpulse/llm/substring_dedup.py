"""Removal of long word passages that occur more than once, found by
recompression.

Recompression names runs of one symbol and pairs of symbols, round after round,
by rules that look only at the symbols themselves.  Equal passages therefore
get equal symbols inside, wherever they stand, and differ only near their ends.
Each symbol remembers how much of the surrounding text its naming looked at.
A symbol whose surroundings lie within a window of words must turn up again
wherever the window does; so a window that holds a symbol which is unique in
the corpus is unique itself.

Spark first counts one such symbol per window, and then compares only the
windows whose symbol is shared.  Documents are dealt into blocks.  A block asks
about each of its names once, however often it holds it, so frequent passages
load no task more than rare ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.llm.names import U64, mixed, span_names, word_names
from orderpulse.llm.shared import read_table, text_version

#: A passage of this many words that starts anywhere else too is removed.
WINDOW = 35
ROUNDS = 3
#: Words that are named together, at least.
GROUP = 1 << 15

ASKED = "block long, part long, names binary, checks binary, often binary"
SHARED = "block long, part long, names binary"


def compressed(names: np.ndarray, doc: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """The symbols after some rounds over the words of several documents, and
    the word range [low, high) that the naming of each symbol looked at.  A look
    beyond a document's end counts as a word of its own."""
    symbol, low, high = names, np.arange(len(names)), np.arange(1, len(names) + 1)
    for turn in range(rounds):
        if len(symbol) == 0:
            break
        # Runs: a maximal run of one symbol becomes one symbol.
        new = np.ones(len(symbol), bool)
        new[1:] = (symbol[1:] != symbol[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(symbol)) - 1
        length = (last - at + 1).astype(U64)
        before, after = np.maximum(at - 1, 0), np.minimum(last + 1, len(symbol) - 1)
        first = (at == 0) | (doc[before] != doc[at])
        final = (last == len(symbol) - 1) | (doc[after] != doc[last])
        low, high = np.where(first, low[at] - 1, low[before]), np.where(final, high[last] + 1, high[after])
        symbol, doc = np.where(length > 1, mixed(symbol[at] + length * U64(0x9E3779B97F4A7C15)), symbol[at]), doc[at]
        # Pairs: every symbol is a left or a right one in this round; a left one
        # before a right one joins it.
        right = (mixed(symbol ^ U64(turn + 1)) >> U64(63)).astype(bool)
        same = np.append(doc[1:] == doc[:-1], False)
        joins = ~right & np.append(right[1:], False) & same
        head = np.ones(len(symbol), bool)
        head[1:] = ~joins[:-1]
        follower = np.minimum(np.arange(len(symbol)) + 1, len(symbol) - 1)
        leader = np.maximum(np.arange(len(symbol)) - 1, 0)
        # A single left symbol has looked at the next one, a single right symbol
        # at the one before.
        wide_high = np.where(right, high, np.where(same, high[follower], high + 1))
        opens = np.append(True, ~same[:-1])
        wide_low = np.where(right & ~joins, np.where(opens, low - 1, low[leader]), low)
        paired = mixed(mixed(symbol) * U64(3) + symbol[follower])
        symbol = np.where(joins, paired, symbol)[head]
        low, high, doc = wide_low[head], wide_high[head], doc[head]
    return symbol, low, high


def window_symbols(symbol: np.ndarray, low: np.ndarray, high: np.ndarray, starts: np.ndarray,
                   window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window start the smallest symbol name among those whose range
    lies within the window, and whether there is one."""
    if len(symbol) == 0:
        return np.zeros(len(starts), U64), np.zeros(len(starts), bool)
    # Ranges of later symbols neither start nor end earlier once made monotone.
    low, high = np.minimum.accumulate(low[::-1])[::-1], np.maximum.accumulate(high)
    first, last = np.searchsorted(low, starts), np.searchsorted(high, starts + window, "right")
    count = last - first
    found = count > 0
    out = np.zeros(len(starts), U64)
    level, width = symbol, 1
    while True:
        mine = found & (count >= width) & (count < 2 * width)
        a, b = first[mine], last[mine] - width
        out[mine] = np.minimum(level[a], level[b])
        if not (count >= 2 * width).any():
            return out, found
        level = np.minimum(level[:-width], level[width:])
        width *= 2


class Block:
    """The words of a block of documents, and the windows in it."""

    def __init__(self, texts: list[bytes], window: int):
        self.window = window
        self.names, self.bounds = word_names(texts)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        ends = self.bounds[1:][self.doc]
        at = np.arange(len(self.names))
        self.starts = at[at + window <= ends]

    def groups(self) -> Iterator[tuple[slice, np.ndarray]]:
        """The words of a few documents at a time, and the windows among them.
        Documents do not affect each other, and small arrays bound the memory."""
        groups = np.unique(np.searchsorted(self.bounds, np.arange(0, len(self.names) + GROUP, GROUP)))
        cuts = self.bounds[np.minimum(groups, len(self.bounds) - 1)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield slice(a, b), self.starts[slice(*np.searchsorted(self.starts, (a, b)))] - a

    def symbols(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All symbols, and the symbol of each window with whether it has one."""
        out = []
        for words, starts in self.groups():
            symbol, low, high = compressed(self.names[words], self.doc[words])
            out.append((symbol, *window_symbols(symbol, low, high, starts, self.window)))
        return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, U64), np.zeros(0, U64), np.zeros(0, bool))

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """A name for each window, and a second one that checks it."""
        names, checks, at = np.zeros(len(self.starts), U64), np.zeros(len(self.starts), U64), 0
        for words, starts in self.groups():
            part, values, ends = slice(at, at + len(starts)), self.names[words], starts + self.window
            names[part], checks[part] = span_names(values, starts, ends), span_names(mixed(values + U64(7)), starts, ends)
            at += len(starts)
        return names, checks


def _questions(block: int, names: np.ndarray, checks: np.ndarray, often: np.ndarray, parts: int) -> pa.Table:
    """One row for each part of the name space that the sorted names fall in."""
    part = ((names >> U64(32)) * U64(parts)) >> U64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=U64))
    rows = [(block, p, names[a:b].tobytes(), checks[a:b].tobytes(), often[a:b].tobytes())
            for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    columns = list(zip(*rows)) or [[]] * 5
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["block", "part", "names", "checks", "often"])


def _distinct(names: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (name, check) pairs in order, with whether each occurs twice."""
    order = np.lexsort((checks, names)) if len(checks) else np.argsort(names)
    names = names[order]
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    if len(checks):
        checks = checks[order]
        new[1:] |= checks[1:] != checks[:-1]
    at = np.flatnonzero(new)
    return names[at], checks[at] if len(checks) else checks, np.diff(np.append(at, len(names))) > 1


def _answer(asked: pa.Table) -> pa.Table:
    """For one part of the name space: to each block those of its names that
    occur more than once in the corpus."""
    joined = lambda column, kind: np.frombuffer(b"".join(asked[column].to_pylist()), kind)
    names, checks, often = joined("names", U64), joined("checks", U64), joined("often", bool)
    sizes = [len(x) // 8 for x in asked["names"].to_pylist()]
    order = np.lexsort((checks, names)) if len(checks) else np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    if len(checks):
        same &= checks[order][1:] == checks[order][:-1]
    shared = often.copy()
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    answers = [n[s].tobytes() for n, s in zip(np.split(names, np.cumsum(sizes)[:-1]),
                                              np.split(shared, np.cumsum(sizes)[:-1]))]
    return pa.table([asked["block"], asked["part"], pa.array(answers, pa.binary())], names=["block", "part", "names"])


def _known(answers: pa.Table) -> np.ndarray:
    """The names in a block's answers, in order."""
    return np.sort(np.frombuffer(b"".join(answers["names"].to_pylist()), U64))


def _among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    if len(known) == 0:
        return np.zeros(len(names), bool)
    return known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names


def _judged(docs: DataFrame, id_col: str, text_col: str, row: Column, report: Callable, columns: str, window: int,
            blocks: int | None) -> DataFrame:
    """Judge every text of ``docs`` and return, for each row, ``row`` and the ``columns``
    that ``report(texts, bounds, stays)`` gives for the texts of a block: ``stays`` tells
    which of their words stay, and ``bounds`` where each text begins among them.

    ``row`` travels with the text, so nothing is joined to the documents afterwards.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks or 2 * parts

    def ask_symbols(key: tuple, table: pa.Table) -> pa.Table:
        symbol, chosen, found = Block(_texts(table), window).symbols()
        names, none, often = _distinct(symbol, np.zeros(0, U64))
        used = _among(names, np.unique(chosen[found]))
        return _questions(key[0].as_py(), names[used], none, often[used], parts)

    def ask_passages(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(_texts(table), window)
        _, chosen, found = block.symbols()
        open_ = ~found | _among(chosen, _known(answers))
        names, checks = block.passages()
        return _questions(int(key[0].as_py()), *_distinct(names[open_], checks[open_]), parts)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(_texts(table), window)
        hit = block.starts[_among(block.passages()[0], _known(answers))]
        cover = np.zeros(len(block.names) + 1, np.int32)
        np.add.at(cover, hit, 1)
        np.add.at(cover, hit + window, -1)
        found = report(table["text"].to_pylist(), block.bounds, np.cumsum(cover[:-1]) == 0)
        return pa.table([table["row"], *found], names=["row", *[c.split()[0] for c in columns.split(", ")]])

    dealt = docs.select(F.pmod(F.xxhash64(F.col(id_col), text_version(F.col(text_col))), F.lit(blocks)).alias("block"),
                        row.alias("row"), F.col(text_col).cast("binary").alias("text"))
    by_block = lambda df: df.groupBy("block")
    symbols = by_block(dealt).applyInArrow(ask_symbols, ASKED).groupBy("part").applyInArrow(_answer, SHARED)
    passages = by_block(dealt).cogroup(by_block(symbols)).applyInArrow(ask_passages, ASKED) \
        .groupBy("part").applyInArrow(_answer, SHARED)
    result = StructType([dealt.schema["row"], *StructType.fromDDL(columns)])
    return by_block(dealt).cogroup(by_block(passages)).applyInArrow(cut, result)


def _texts(table: pa.Table) -> list[bytes]:
    return [text or b"" for text in table["text"].to_pylist()]


def _removed(bounds: np.ndarray, stays: np.ndarray) -> np.ndarray:
    """How many words each text loses."""
    return np.diff(np.concatenate(([0], np.cumsum(~stays)))[bounds])


def _kept(text: bytes | None, stays: np.ndarray) -> bytes:
    """The words of a text that stay, joined by one space."""
    words = (text or b"").split()
    return b" ".join(words if stays.all() else compress(words, stays.tolist()))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = WINDOW, blocks: int | None = None) -> DataFrame:
    """Remove every word that is covered by a window of ``window`` words whose
    word sequence also starts anywhere else, in the same document or another.

    Returns one row per input row: doc_id, version (a hash that tells texts with
    one id apart), n_words, n_removed, kept_sha256 and kept_text (the words that
    stay, joined by one space).  All copies of a
    passage go; windows are judged on the input, not on what is left.  Words are
    what lies between separators (space, tab to carriage return), compared
    unchanged.  A null text has no words; a text shorter than the window loses
    nothing; repeated rows are copies of each other.

    ``blocks`` is the number of groups that documents are dealt into, by default
    twice the number of shuffle partitions: each group must fit into a task.
    """
    def report(texts: list[bytes | None], bounds: np.ndarray, stays: np.ndarray) -> list[pa.Array]:
        kept = [_kept(text, stays[a:b]) for text, a, b in zip(texts, bounds[:-1], bounds[1:])]
        return [pa.array(np.diff(bounds)), pa.array(_removed(bounds, stays)),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())]

    row = F.struct(F.col(id_col).cast("long").alias("doc_id"), text_version(F.col(text_col)).alias("version"))
    return _judged(docs, id_col, text_col, row, report, "n_words long, n_removed long, kept_sha256 string, kept_text binary",
                   window, blocks).select("row.*", "n_words", "n_removed", "kept_sha256",
                                          F.col("kept_text").cast("string").alias("kept_text"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents with repeated passages cut out of their texts, and n_chars set
    to the new length.  Texts without a repeated passage stay as they are;
    documents of which nothing is left are dropped."""
    def report(texts: list[bytes | None], bounds: np.ndarray, stays: np.ndarray) -> list[pa.Array]:
        cut = _removed(bounds, stays) > 0
        kept = [_kept(text, stays[a:b]) if c else text for text, a, b, c in zip(texts, bounds[:-1], bounds[1:], cut)]
        return [pa.array(cut), pa.array(kept, pa.binary())]

    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    done = _judged(docs, "doc_id", "text", others, report, "cut boolean, kept_text binary", WINDOW, None) \
        .withColumn("kept_text", F.col("kept_text").cast("string")).where("not cut or kept_text != ''")
    new = {"text": F.col("kept_text"),
           "n_chars": F.when(F.col("cut"), F.length("kept_text")).otherwise(F.col("row")["n_chars"])}
    return done.select(*[new.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def documents_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What each text of the documents table loses to repeated passages."""
    return repeated_passages(read_table(spark, base, "documents")).drop("version", "kept_text")
