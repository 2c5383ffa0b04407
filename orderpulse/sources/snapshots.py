"""Keyed snapshot store for running totals.

Each micro-batch writes the complete running totals to its own folder
``<root>/batch_id=<n>``; a folder counts once Spark's success marker is in
it.  A retried batch overwrites only its own folder and always starts from
the newest complete snapshot with a *smaller* id, so replaying a batch can
never count it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "batch_id="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of complete snapshots under ``root``, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                ids.append(int(name[len(PREFIX):]))
    return sorted(ids)


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{batch_id}"


def latest_before(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame | None:
    """The newest complete snapshot with an id below ``batch_id`` (any id
    when ``batch_id`` is None), or None."""
    ids = [i for i in complete_batches(spark, root) if batch_id is None or i < batch_id]
    if not ids:
        return None
    return spark.read.parquet(snapshot_path(root, ids[-1]))


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(snapshot_path(root, batch_id))


def remove(spark: SparkSession, path: str) -> None:
    """Remove one folder that the caller wrote."""
    fs, folder, _ = _fs(spark, path)
    fs.delete(folder, True)
