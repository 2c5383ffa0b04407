"""The event stream on a message broker (Kafka), through Spark's connector.

The leaderboard job reads the five ``<kind>_created`` topics from the
earliest offset, optionally capped per micro-batch; order processing
publishes its five keyed events per order to the same topics.  Both need the
Kafka connector on the classpath; the file-based source and sink in this
package have the same columns and are used where no broker is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.schemas import EVENT_KINDS

TOPICS = [f"{k}_created" for k in EVENT_KINDS]


def read_event_stream(spark: SparkSession, servers: str, topics: list[str] | None = None,
                      starting: str = "earliest", max_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Streaming envelope (key, value, topic, partition, offset, timestamp)."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topics or TOPICS)).option("startingOffsets", starting))
    if max_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_per_trigger)
    if min_partitions:
        r = r.option("minPartitions", min_partitions)
    return r.load().select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                           "partition", "offset", "timestamp")


def read_kind_streams(spark: SparkSession, servers: str, **options) -> dict[str, DataFrame]:
    """One stream per event kind, each subscribed to its own topic."""
    return {k: read_event_stream(spark, servers, [f"{k}_created"], **options) for k in EVENT_KINDS}


def write_events(events: DataFrame, servers: str) -> None:
    """Publish (topic, key, value) rows; each row goes to its own topic."""
    (events.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def write_event_files(events: DataFrame, path: str) -> None:
    """The file form of the same sink: one folder per topic."""
    events.select("topic", "key", "value").write.mode("append").partitionBy("topic").parquet(path)
