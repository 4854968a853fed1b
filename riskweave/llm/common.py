"""Reading tables, cutting lineage and drawing the rows a classifier is fitted on."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.kernels import ship_by_value
from riskweave.session import shared_dir
from riskweave.sources import table_path

ship_by_value(__name__)

ROWS_AT_ONCE = 1_000
HEAVY_KEYS = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def small_batches(spark: SparkSession) -> None:
    """Lets the session hand Python at most a thousand rows at a time.

    Spark's default of ten thousand is meant for short rows; as many whole
    texts take a large part of an executor's memory, in the JVM and in Python.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS_AT_ONCE:
        spark.conf.set(name, ROWS_AT_ONCE)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, so a lost executor costs no recomputation of what led to it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def join_spread(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key`` and in ``count`` how many rows bear it.

    Keys that more than a thousandth of all rows bear are fewer than a
    thousand; every task gets their part of the table, so their rows stay where
    they are. Only the other rows are shuffled. Both inputs are read twice.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    heavy = F.col(count) > total / HEAVY_KEYS
    few = F.broadcast(table.where(heavy).drop(count))
    others = rows.join(few, key, "left_anti").join(table.where(~heavy).drop(count), key)
    return rows.join(few, key).unionByName(others)


def held_out(key: str) -> F.Column:
    """True for the fifth of all keys that no classifier learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def labelled_sample(labels: DataFrame, key: str, label: str, limit: int) -> DataFrame:
    """About ``limit`` labelled keys (key, label) outside the held-out fifth, or all if there are fewer.

    Keys are drawn by their hash, so every run on the same labels draws the
    same ones. Null keys and labels are left out; a repeated key counts once,
    with its largest label.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out(key))
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
    )
    share = min(1.0, limit / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))


def texts_of(batch: pa.Array) -> Iterator[list[str]]:
    """A column's texts, null ones as empty, a thousand at a time: a whole batch as Python strings is large."""
    for start in range(0, len(batch), ROWS_AT_ONCE):
        yield [text or "" for text in batch.slice(start, ROWS_AT_ONCE).to_pylist()]
