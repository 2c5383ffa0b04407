"""Encoding of texts by independent parts, so that equal parts are encoded once."""

from __future__ import annotations

import re
from collections.abc import Callable


class PartEncoder(dict):
    """Encodes texts for byte-level vocabularies whose pre-tokens hold white
    space only as one leading space or as a run of nothing else.

    In such a text a single space between two other characters always begins a
    pre-token.  Texts are cut there, and ``encode`` gets a part, with its leading
    space, when it is not remembered; it returns the part's ids as little-endian
    unsigned 32-bit numbers.  The memory starts anew after ``remembered`` parts.
    """

    def __init__(self, encode: Callable[[str], bytes], remembered: int = 600_000):
        super().__init__()
        self.encode, self.remembered = encode, remembered
        self.has_runs = re.compile(r"\s\s").search
        self.cut = re.compile(r"(?<=\S) (?=\S)").split

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.encode(" " + part)
        return ids

    def __call__(self, text: str) -> bytes:
        if len(self) > self.remembered:
            self.clear()
        first, *rest = self.cut(text) if self.has_runs(text) else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))
