"""First-write-wins loading: the set-based form of "insert unless a row with
this unique key exists".

``first_per_key`` picks, per key, the earliest row in arrival order with a
``min_by`` aggregate.  It aggregates partially before the shuffle, so a key
that holds a large share of the rows costs no more than any other.
``insert_if_absent`` adds only keys not already stored; together they make a
load idempotent and independent of how the input is split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order`` (ascending; later columns break
    ties).  All columns of ``df`` are kept."""
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    picked = df.groupBy(*key).agg(
        F.min_by(F.struct(*rest), F.struct(*order)).alias("_first"))
    return picked.select(*key, *[F.col("_first")[c].alias(c) for c in rest])


def insert_if_absent(new_rows: DataFrame, existing: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows of ``new_rows`` whose key is not yet in ``existing``.

    Keys compare with null-safe equality, so a null key part is one value.
    """
    if existing is None:
        return new_rows
    stored = existing.select(*[F.col(k).alias(f"_stored_{i}") for i, k in enumerate(key)])
    cond = [new_rows[k].eqNullSafe(stored[f"_stored_{i}"]) for i, k in enumerate(key)]
    return new_rows.join(stored, cond, "left_anti")


def mark_first(rows: DataFrame, key: Sequence[str], order: Sequence[str], id_col: str,
               flag: str = "is_first", among: Column | None = None) -> DataFrame:
    """All rows, with ``flag`` true on the row that wins its key.  With ``among``,
    a condition that is never null, only rows that meet it can win or keep others from it.

    The winners are found by the aggregate and joined back on their own id, so
    that the rows of a key that very many share are spread over all tasks.
    """
    renamed = [F.col(k).alias(f"_key_{i}") for i, k in enumerate(key)]
    among = F.lit(True) if among is None else among
    winners = (rows.where(among).groupBy(*renamed)
               .agg(F.min_by(F.col(id_col), F.struct(*order)).alias("_winner")))
    cond = [rows[id_col] == winners["_winner"]]
    cond += [rows[k].eqNullSafe(winners[f"_key_{i}"]) for i, k in enumerate(key)]
    joined = rows.join(winners, cond, "left")
    return joined.select(*rows.columns, (among & F.col("_winner").isNotNull()).alias(flag))
