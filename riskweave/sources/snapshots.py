"""A keyed table kept as numbered Parquet snapshots in one folder.

Spark's built-in file sources cannot update rows in place, so a table that is
merged into (upserted by key) is written as a new numbered snapshot for each
merge. Readers take the highest snapshot whose write finished (Spark writes a
_SUCCESS marker last). Writing snapshot N twice replaces it, which makes a
replayed streaming batch idempotent when N is derived from the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "snapshot="


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def committed_snapshots(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[int]:
    """Numbers of the finished snapshots under ``path``, ascending.

    A snapshot is finished when its ``marker`` file exists (by default the
    _SUCCESS file Spark writes last).
    """
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(_PREFIX)):
            continue
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)
        if fs.exists(done):
            out.append(int(name[len(_PREFIX) :]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> int | None:
    snaps = committed_snapshots(spark, path, marker)
    return snaps[-1] if snaps else None


def read_latest(spark: SparkSession, path: str, schema) -> DataFrame:
    """The latest finished snapshot, or an empty table of ``schema``."""
    n = latest_snapshot(spark, path)
    if n is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(path, n))


def snapshot_path(path: str, number: int) -> str:
    return f"{path}/{_PREFIX}{number:012d}"


def write_snapshot(df: DataFrame, path: str, number: int, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as snapshot ``number``.

    Only a partial write of the same number (a replay after a failure) is
    replaced; finished snapshots are never rewritten or removed.
    """
    target = snapshot_path(path, number)
    df.write.mode("overwrite").format(fmt).options(**options).save(target)
    return target


def write_next(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the next snapshot and withdraw earlier ones, so that a plain read of ``path`` sees only it.

    Earlier snapshots are kept under a hidden name, which Spark's readers skip.
    """
    earlier = committed_snapshots(spark, path)
    target = write_snapshot(df, path, earlier[-1] + 1 if earlier else 0, fmt, **options)
    for number in earlier:
        fs, old = file_system(spark, snapshot_path(path, number))
        hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old.getParent(), f"_withdrawn-{number:012d}")
        fs.rename(old, hidden)
    return target


def latest_path(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    n = latest_snapshot(spark, path, marker)
    return None if n is None else snapshot_path(path, n)
