"""Finds credentials in texts and source code.

Some secrets have a form of their own: values assigned to names such as
``password``, access keys with a known beginning, long hexadecimal numbers.
Others can only be told from names and words by their randomness.  For those,
every value behind a word that speaks of credentials is compressed together with
the code around it, by zstandard with a dictionary of the parts that names in the
corpus are built from.  A value that adds nearly as many bytes as it has characters
resembles neither, and is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shared import read_table

#: Kinds of findings, in the order in which equal starts are listed.
KINDS = ["assign", "access", "hex", "novel"]

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
NAMES = ["passw", "secret", "token", "api"]
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Words that speak of credentials, and the value that follows within a few characters of the same line.
SENSITIVE = re.compile(r"(?:key|auth|bearer|credential|passw|pwd|secret|token|private|signature)"
                       r"[^\n]{0,24}?(?<![A-Za-z0-9+/_.=-])([A-Za-z0-9+/_.=-]{16,})", re.IGNORECASE | re.ASCII)
HINTS = ["key", "auth", "bearer", "credential", "passw", "pwd", "secret", "token", "private", "signature"]
#: Characters of code on each side that a value is compressed with.
AROUND = 128
LEAD = 256
#: A value is new if it adds at least this many compressed bytes per character.
NOVEL = 0.75
#: Parts of names in the dictionary, at most.
PARTS = 2000


def name_parts(docs: DataFrame, text_col: str = "text", parts: int = PARTS) -> list[str]:
    """The letter runs that most long names of the corpus are built from.

    Each distinct name counts once, so that a secret gains nothing from being in
    many copies of a document.
    """
    names = docs.select(F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit("[A-Za-z0-9+/_.=-]{12,}"),
                                                       F.lit(0))).alias("name")).distinct()
    return [row.part for row in names
            .select(F.explode(F.array_distinct(F.regexp_extract_all("name", F.lit("[A-Za-z][a-z]{2,31}|[A-Z]{3,32}"),
                                                                    F.lit(0)))).alias("part"))
            .groupBy("part").count().where("count > 1").orderBy(F.desc("count"), "part").limit(parts).collect()]


class Novelty:
    """Measures what a value adds to the compressed size of the code around it,
    per character, where names built from common parts cost little."""

    def __init__(self, parts: list[str]):
        # What a dictionary ends with is the cheapest to refer to, so frequent parts come last.
        known = " ".join(reversed(parts)).rjust(LEAD)
        self.pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
        # zstandard leaves very short texts as they are; a lead that it knows makes it compress them.
        self.lead = known[-LEAD:]

    def size(self, code: str) -> int:
        return len(self.pack((self.lead + code).encode("utf-8", "replace")))

    def __call__(self, text: str, start: int, end: int) -> float:
        before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
        return (self.size(before + text[start:end] + after) - self.size(before + after)) / (end - start)


def spans(text: str | None, novelty: Novelty) -> list[tuple[int, int, int]]:
    """All findings of a text as (start, number of the kind, end), in order."""
    if not text:
        return []
    lower = text.lower()
    found = []
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(hint in lower for hint in HINTS):
        known = sorted(found)
        for m in SENSITIVE.finditer(text):
            start, end = m.span(1)
            value = m[1]
            mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            if mixed and not any(a < end and start < b for a, _, b in known) and novelty(text, start, end) >= NOVEL:
                found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int = PARTS) -> DataFrame:
    """Findings in every text: doc_id and spans, an array of (kind, start, end) in
    code points, the end exclusive, ordered by start and then by kind.

    Kinds are ``assign`` (a value of six or more characters assigned to a name
    such as password or token), ``access`` (access keys), ``hex`` (24 or more
    hexadecimal digits) and ``novel`` (an incompressible value of 16 or more
    characters, with letters and digits, behind a word that speaks of
    credentials, where no other kind fits).  Returns one row per input row; a null
    or empty text has an empty array.  At most ``parts`` name parts, the most
    frequent of the whole corpus, are sent to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(name_parts(docs, text_col, parts))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(shared.value)
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(text.as_py(), novelty)]
                    for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")) \
        .mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def documents_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Findings in the whole documents table, counted by kind and listed as text."""
    base_only = F.filter("spans", lambda s: s["kind"] != "novel")
    return find_secrets(read_table(spark, base, "documents")).select(
        "doc_id", *map(_number, KINDS),
        F.sha2(_listed(base_only), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
