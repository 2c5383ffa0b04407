"""Writing loaded tables.

Loads only ever append: ``append_new`` writes the rows whose key is not yet
stored, so rerunning a load, or loading the same records in several batches,
never duplicates or updates a stored row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators.first_wins import insert_if_absent
from orderpulse.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def append_new(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows of ``df`` whose key is not stored under ``path``."""
    stored = read_stored(df.sparkSession, path)
    insert_if_absent(df, stored, key).write.mode("append").parquet(path)


def save_tables(tables: dict[str, DataFrame], path: str, keys: dict[str, Sequence[str]]) -> None:
    """Append each table under ``path/<name>`` keyed by ``keys[name]``."""
    for name, df in tables.items():
        append_new(df, f"{path.rstrip('/')}/{name}", keys[name])


def written(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, for
    results that several branches of a plan use.  A filter on the columns of
    ``partition_by`` then reads only the folders that it needs."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
