"""Reading the raw record tables.

Every table is one Parquet dataset named after the table under a base folder.
Reads are declarative so that Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """An operational table over JDBC, split into ``partitions`` range reads
    on a numeric ``column`` when given, so the read is spread over tasks."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append rows to an operational table over JDBC (in batches per task)."""
    df.write.mode("append").jdbc(url, table, properties=properties)
