"""A lasting record of what every micro-batch of a streaming query reported.

Spark itself keeps only the latest reports of a query in memory.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from orderpulse.sources import snapshots

#: The fields of a report that this package reads.
REPORT = ("batchId long, timestamp timestamp, numInputRows long, durationMs struct<triggerExecution: long>, "
          "eventTime struct<watermark: timestamp>, "
          "stateOperators array<struct<operatorName: string, numRowsTotal: long, numRowsDroppedByWatermark: long>>")


class ProgressLog(StreamingQueryListener):
    """Writes each report of the query called ``name`` below ``root``, one folder
    per micro-batch, so that a batch that runs again replaces its report."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root
        self.run_id, self.ended = None, threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        report = event.progress
        if report.name == self.name and "addBatch" in report.durationMs:  # without it no batch was run
            rows = self.spark.createDataFrame([(report.json,)], "report string").coalesce(1)
            snapshots.write_snapshot(rows, self.root, report.batchId)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.spark.streams.removeListener(self)
            self.ended.set()


def reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per micro-batch with the fields of its report."""
    if not snapshots.complete_batches(spark, root):
        return spark.createDataFrame([], REPORT)
    return spark.read.schema("report string").parquet(root) \
        .select(F.from_json("report", REPORT, {"timeZone": "UTC"}).alias("r")).select("r.*")


def totals(reports: DataFrame) -> DataFrame:
    """One row with the sums over a whole run: rows that watermarks dropped, input
    rows, rows per second, the largest number of rows kept as state, and batches."""
    def over_operators(field: str):
        return F.aggregate("stateOperators", F.lit(0).cast("long"), lambda n, op: n + F.coalesce(op[field], F.lit(0)))
    per_batch = reports.select("numInputRows", "durationMs.triggerExecution",
                               over_operators("numRowsDroppedByWatermark").alias("dropped"),
                               over_operators("numRowsTotal").alias("state"))
    return per_batch.agg(
        *[F.coalesce(c, F.lit(0)).cast("double").alias(name) for name, c in {
            "rows_dropped_by_watermark": F.sum("dropped"), "input_rows": F.sum("numInputRows"),
            "rows_per_second": F.try_divide(F.sum("numInputRows") * 1000, F.sum("triggerExecution")),
            "peak_state_rows": F.max("state"), "batches": F.count(F.lit(1))}.items()])
