"""Running results as small additions that are merged when they are read.

Each micro-batch or correction writes only what it adds, in a folder of its own id.
An id counts once, however often it is written.  From time to time all additions
are merged into one table, and reading starts from the newest of these.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.sources import snapshots


class Additions:
    """Additions below ``root``, merged into one table after every ``every`` of them.

    ``merge`` turns the rows of several additions into rows of the same columns; it
    must not matter how additions are grouped for it."""

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], every: int = 16):
        self.spark, self.merge, self.every = spark, merge, every
        self.additions, self.sums = f"{root.rstrip('/')}/additions", f"{root.rstrip('/')}/sums"
        self.made: list[tuple[int, str]] = []  # what this object wrote, and may remove

    def add(self, rows: DataFrame, number: int) -> None:
        """Add rows under ``number``; the same number again replaces its rows.
        Numbers only grow, but for repeats."""
        self._write(rows, self.additions, number)
        summed = max(snapshots.complete_batches(self.spark, self.sums), default=None)
        waiting = [n for n in snapshots.complete_batches(self.spark, self.additions) if summed is None or n > summed]
        if len(waiting) >= self.every:
            self._write(self.read(), self.sums, number)
            # Readers may still use the sum before this one and what was added to it.
            if summed is not None:
                self._remove(summed)

    def _write(self, rows: DataFrame, folder: str, number: int) -> None:
        snapshots.write_snapshot(rows, folder, number)
        self.made.append((number, snapshots.snapshot_path(folder, number)))

    def _remove(self, summed: int) -> None:
        """Remove additions up to the sum of number ``summed``, and older sums, as far as this run wrote them."""
        kept = snapshots.snapshot_path(self.sums, summed)
        gone = {path for number, path in self.made if number <= summed and path != kept}
        for path in gone:
            snapshots.remove(self.spark, path)
        self.made = [m for m in self.made if m[1] not in gone]

    def read(self) -> DataFrame | None:
        """The merged rows of all additions; None before the first."""
        summed = max(snapshots.complete_batches(self.spark, self.sums), default=None)
        numbers = [n for n in snapshots.complete_batches(self.spark, self.additions) if summed is None or n > summed]
        paths = [snapshots.snapshot_path(self.additions, n) for n in numbers]
        if summed is not None:
            paths.append(snapshots.snapshot_path(self.sums, summed))
        if not paths:
            return None
        return self.merge(self.spark.read.parquet(*paths))


class RunningTotals(Additions):
    """Sums of total_quantity and total_amount per ``keys``, with the newest timestamp."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], every: int = 16):
        super().__init__(spark, root, self.summed, every)
        self.keys = list(keys)

    def summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            F.sum("total_quantity").cast("bigint").alias("total_quantity"),
            F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"), F.max("timestamp").alias("timestamp"))
