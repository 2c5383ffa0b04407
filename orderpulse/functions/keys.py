"""Stable surrogate keys and reproducible sampling orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(entity: str, *parts: Column) -> Column:
    """64-bit id from an entity name and its natural key parts.

    The id depends only on the key, so reruns and split loads agree without
    any shared counter.  Uniqueness is checked by ``key_collisions``.
    """
    return F.xxhash64(F.lit(entity), *parts)


def natural_key_text(*parts: Column) -> Column:
    """Natural key parts joined by a tab."""
    return F.concat_ws("\t", *parts)


def sample_order(seed: str, key: Column) -> Column:
    """Lower-case hex MD5 of ``seed:key``; sorting by it gives a reproducible
    uniform random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
