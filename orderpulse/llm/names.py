"""64-bit names for words and for runs of names, computed for whole blocks of
text at once.

A name depends only on what it stands for, so every executor gives equal text
the same name without asking the others.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
U64 = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; long lists are not kept, as workers outlive their tasks."""
    return (_kept_powers if n <= 1 << 18 else _kept_powers.__wrapped__)(base, n)


@lru_cache(maxsize=8)
def _kept_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.cumprod(out, dtype=U64)


def _at_least(n: int) -> int:
    return 1 << max(16, (n - 1).bit_length())


def span_names(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The name of every span ``values[start:end]`` of 64-bit values: a
    polynomial over the values, so that overlapping spans cost one pass."""
    size = _at_least(len(values) + 1)
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _powers(BASE, size)[:len(values)], out=sums[1:], dtype=U64)
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts] + (ends - starts).astype(U64))


#: A scrambled value per byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=U64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a byte array that ends with a separator."""
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_names(texts: list[bytes], piece: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words of the texts, one after the other, and the number of
    words before each text (one entry more than texts).  Texts are worked on in
    groups of about ``piece`` bytes: small arrays stay in the caches and bound the
    memory."""
    names, counts, group, size = [], [], [], 0
    for i, text in enumerate(texts):
        group.append(text)
        size += len(text) + 1
        if size >= piece or i == len(texts) - 1:
            data = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
            starts, ends = word_spans(data)
            names.append(span_names(BYTE_VALUES[data], starts, ends))
            borders = np.cumsum([len(t) + 1 for t in group])
            counts.append(np.diff(np.searchsorted(starts, borders), prepend=0))
            group, size = [], 0
    if not names:
        return np.zeros(0, U64), np.zeros(1, np.int64)
    return np.concatenate(names), np.concatenate(([0], np.cumsum(np.concatenate(counts))))
