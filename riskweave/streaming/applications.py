"""Continuous evaluation of the application feed.

The feed is read as an append-only file stream with the declared schema.
Delivery is at least once, so a repeated delivery of an application_id is
dropped by a streaming de-duplication whose state lives in the checkpoint;
a repeat that arrives in a later batch, or after a restart, is still dropped.
Nothing is dropped for lateness: submission times only decide which day a
row counts in, never whether it counts.

Sinks are written per micro-batch through ``foreachBatch`` into folders named
after the batch id. Spark replays a batch whose commit did not finish with
the same id and the same rows, and a replay overwrites the same folder, so
results are neither lost nor repeated across restarts.

State grows with the number of distinct application ids (a few bytes each).
It is kept in Spark's RocksDB store, on the executors' disks instead of their
heap, and its changes go to the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskweave.operators.applications import evaluate
from riskweave.plans.applications import (
    REPORT_COLUMNS,
    daily_counts,
    latest_reports,
    merge_reports,
    stored_reports,
)
from riskweave.schema import APPLICATION_SCHEMA
from riskweave.session import job_dir
from riskweave.sources import snapshots, table_path


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The application feed at ``path``, one Parquet file or a folder of them, as a stream with the declared schema."""
    folder, pattern = path, "*.parquet"
    if snapshots.is_file(spark, path):  # a stream reads folders, so the file is picked out of its own
        folder, _, pattern = path.rpartition("/")
    reader = spark.readStream.schema(APPLICATION_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Runs a stream over all input that has arrived, with its state in RocksDB.

    The checkpoint remembers its state store, so one begun with another store
    goes on with that.
    """
    spark = SparkSession.getActiveSession()
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, STATE_STORE)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:  # a started query has its own copy of the settings
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)
    query.awaitTermination()


def _state_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return job_dir(spark, f"{name}/{tag}")


def run_evaluation_stream(stream: DataFrame, out_dir: str) -> None:
    """Evaluate every distinct application once; results and quarantine go below ``out_dir``."""
    distinct = stream.dropDuplicates(["application_id"])
    evaluated = evaluate(distinct, keep=tuple(f.name for f in APPLICATION_SCHEMA.fields))

    spark = stream.sparkSession

    def done(path: str) -> bool:
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def sink(batch: DataFrame, batch_id: int) -> None:
        results = f"{out_dir}/results/batch_id={batch_id}"
        quarantine = f"{out_dir}/quarantine/batch_id={batch_id}"
        if done(results) and done(quarantine):
            return  # committed before a restart
        # Only a partial write of this same batch (a failed attempt) is replaced.
        batch.persist()
        batch.select(*[c for c in evaluated.columns if c in (
            "application_id", "applicant_type", "reject_reason", "probability", "credit_score",
            "band", "marker", "gauge_band", "decision", "probability_text",
        )]).write.mode("overwrite").parquet(results)
        batch.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
        batch.unpersist()

    run_to_end(evaluated.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")


def stream_evaluate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the feed as a stream; the result table holds one row per application."""
    out = _state_dir(spark, "stream_evaluate_applications", data_dir)
    run_evaluation_stream(read_feed_stream(spark, table_path(data_dir, "loan_applications")), out)
    return spark.read.parquet(f"{out}/results").drop("batch_id")


DAILY_SCHEMA = "day date, n_applications bigint, n_rejected bigint, n_low_risk bigint, n_high_risk bigint"


def run_daily_counts_stream(stream: DataFrame, out_dir: str) -> None:
    """Keep per-day counts current; a late row updates its submission day's counts."""
    distinct = stream.dropDuplicates(["application_id"])
    counts = daily_counts(evaluate(distinct, keep=("submitted_at",)))
    spark = stream.sparkSession
    store = f"{out_dir}/counts"

    def sink(updated: DataFrame, batch_id: int) -> None:
        last = snapshots.latest_snapshot(spark, store)
        if last is not None and batch_id <= last:
            return  # this batch was already merged before a restart
        current = snapshots.read_latest(spark, store, DAILY_SCHEMA)
        merged = current.join(updated.select("day"), "day", "left_anti").unionByName(updated)
        snapshots.write_snapshot(merged, store, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoint")


def stream_daily_decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily decision counts kept current as the feed streams in."""
    out = _state_dir(spark, "stream_daily_decision_counts", data_dir)
    run_daily_counts_stream(read_feed_stream(spark, table_path(data_dir, "loan_applications")), out)
    return snapshots.read_latest(spark, f"{out}/counts", DAILY_SCHEMA)


def run_report_stream(stream: DataFrame, out_dir: str) -> None:
    """Merge each batch's accepted applications into the report store (latest submission wins)."""
    spark = stream.sparkSession
    store = f"{out_dir}/reports"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch finds its own reports in the store and adds none.
        generated_at = dt.datetime.now(dt.timezone.utc)
        merge_reports(spark, store, latest_reports(batch, generated_at))

    run_to_end(stream.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")


def stream_credit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit report store maintained from the application stream."""
    out = _state_dir(spark, "stream_credit_reports", data_dir)
    run_report_stream(read_feed_stream(spark, table_path(data_dir, "loan_applications")), out)
    return stored_reports(spark, f"{out}/reports").select(*REPORT_COLUMNS)
