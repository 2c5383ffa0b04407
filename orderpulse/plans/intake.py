"""Taking in the services' requests: from JSON text to the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.plans.deliveries import Store, deliver, next_number
from orderpulse.session import scratch_path
from orderpulse.sources.requests import judge_requests


def take_in(spark: SparkSession, requests: dict[str, DataFrame], out: str) -> DataFrame:
    """Check requests (kind -> rows with request_id and text) and load the accepted ones.

    Refused requests are written to ``refused`` below ``out``, with their text, the
    reason and the field at fault; accepted ones are delivered to the tables in
    ``tables``.  Returns source, request_id, outcome and field of every request.
    """
    scratch = scratch_path(spark, "judged-requests")
    for kind, texts in requests.items():
        judge_requests(texts, kind).write.parquet(f"{scratch}/{kind}")
    judged = {kind: spark.read.parquet(f"{scratch}/{kind}") for kind in requests}
    every = reduce(DataFrame.unionByName, [df.select(F.lit(kind).alias("source"), "request_id", "outcome", "field", "text")
                                           for kind, df in judged.items()])
    every.where("outcome != 'accepted'").write.mode("append").parquet(f"{out}/refused")
    store = Store(spark, f"{out}/tables")
    deliver(store, {kind: df.where("outcome = 'accepted'").select("record.*") for kind, df in judged.items()},
            next_number(store))
    return every.drop("text")
