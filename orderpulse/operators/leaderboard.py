"""Leaderboard building blocks: totals over weighted lines, per-partition
ranking, merging stored totals with a new batch, and top-N cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT_KEY = ("country", "product", "material")


def quantity_sum(weight: str = "lines") -> Column:
    """Sum of quantity over weighted lines; null quantities are ignored and a
    null sum is 0."""
    return F.coalesce(F.sum(F.col("quantity") * F.col(weight)), F.lit(0)).cast("bigint")


def amount_sum(weight: str = "lines") -> Column:
    """Sum of line amounts over weighted lines as decimal(28,2); a null sum is 0."""
    return F.coalesce(F.sum(F.col("amount") * F.col(weight)),
                      F.lit(0)).cast("decimal(28,2)")


def totals(lines: DataFrame, keys: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Both measures per key; null keys form one group."""
    return lines.groupBy(*keys).agg(quantity_sum().alias("total_quantity"),
                                    amount_sum().alias("total_amount"))


def rank_within(df: DataFrame, partition: Sequence[str], measure: str, ties: Sequence[str],
                name: str) -> DataFrame:
    """Row number 1..n within ``partition`` by ``measure`` descending, ties
    broken by ``ties`` ascending with nulls first."""
    w = Window.partitionBy(*partition).orderBy(
        F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties])
    return df.withColumn(name, F.row_number().over(w))


def rank_both(df: DataFrame, partition: Sequence[str], ties: Sequence[str], spread: bool = False) -> DataFrame:
    """Ranks by units and by revenue.  ``spread`` is for catalogs that grow with the
    data: it ranks a partition in many tasks instead of one."""
    rank = rank_distributed if spread else rank_within
    df = rank(df, partition, "total_quantity", ties, "quantity_rank")
    return rank(df, partition, "total_amount", ties, "revenue_rank")


def merge_totals(stored: DataFrame | None, batch: DataFrame,
                 keys: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Stored running totals plus a batch's totals.

    Written as a union followed by a grouped sum rather than a full outer
    join: null keys then meet their own group, the partial aggregation runs
    before the shuffle, and a missing side simply contributes nothing.
    """
    cols = [*keys, "total_quantity", "total_amount"]
    both = batch.select(*cols) if stored is None else stored.select(*cols).unionByName(batch.select(*cols))
    return both.groupBy(*keys).agg(
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))


def top_n(ranked: DataFrame, n: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked at most ``n``; ``None`` keeps all."""
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)


def rank_distributed(df: DataFrame, partition: Sequence[str], measure: str,
                     ties: Sequence[str], name: str, number_type: str = "int") -> DataFrame:
    """The same row numbers as ``rank_within``, without putting a whole
    partition into one task.

    For rankings whose partitions grow with the data (for example every
    customer of a country), the rows are range-partitioned on the full sort
    order and cut to storage once, so the range boundaries are fixed.  Each
    range is numbered locally, and the count of earlier ranges of the same
    partition (a table with one row per range and partition key) is added as
    an offset.
    """
    from orderpulse.session import checkpoint_dir

    order = [F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]]
    keys = [F.col(c).asc_nulls_first() for c in partition]
    checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*keys, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_range", *partition).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy(*partition, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(partition)],
                            F.col("_range").alias("_r"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [numbered[c].eqNullSafe(offsets[f"_k{i}"]) for i, c in enumerate(partition)]
    cond.append(numbered["_range"] == offsets["_r"])
    j = numbered.join(offsets, cond)
    return j.select(*df.columns, (F.col("_local") + F.col("_offset")).cast(number_type).alias(name))
