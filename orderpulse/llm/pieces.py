"""Verified names for pieces of text.

A piece is named by its 64-bit hash.  Before names stand in for text, the
distinct pieces are compared by content: each distinct piece is moved once,
however many documents hold it.  Where different pieces share a hash, they get
different twin numbers, so that (name, twin) is equal exactly for equal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.shared import written


def piece_name(piece: Column, bits: int = 64) -> Column:
    """The hash that names a piece, cut to its lowest ``bits`` bits."""
    name = F.xxhash64(piece)
    return name if bits == 64 else name.bitwiseAND(F.lit((1 << bits) - 1))


def twins(pieces: DataFrame) -> DataFrame | None:
    """The distinct (name, piece) pairs of every name that stands for more than
    one text, with a twin number from 0; None when every name is unambiguous.

    ``pieces`` has the columns name and piece.  Copies are combined before the
    shuffle, so a piece held by very many documents costs one row per task.
    """
    distinct = pieces.select("name", "piece").distinct()
    ambiguous = written(distinct.groupBy("name").count().where("count > 1").select("name"), "ambiguous-names")
    if ambiguous.isEmpty():
        return None
    numbered = distinct.join(ambiguous, "name", "left_semi")
    order = Window.partitionBy("name").orderBy("piece")
    return written(numbered.withColumn("twin", F.row_number().over(order) - 1), "twins")
