"""Streaming jobs over a feed split into files: several batches, a restart, repeated deliveries."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskweave.operators.applications import evaluate
from riskweave.plans.applications import daily_counts, latest_per_name, report_records
from riskweave.sources import snapshots
from riskweave.streaming import applications as S


def _split_feed(src: str, parts: int) -> str:
    """Copies of the feed in ``parts`` files, in file order, with the last file repeating a slice."""
    table = pq.read_table(os.path.join(src, "loan_applications.parquet"))
    out = tempfile.mkdtemp(prefix="feed-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    pq.write_table(table.slice(0, 50), os.path.join(out, f"part-{parts:03d}.parquet"))  # redelivered rows
    return out


def test_streams_match_batch_after_restart(spark, small_dir):
    feed = _split_feed(small_dir, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    files = sorted(os.listdir(feed))

    def run(pattern_files):
        stream = S.read_feed_stream(spark, feed, files_per_batch=1)
        S.run_evaluation_stream(stream, f"{out}/eval")
        stream = S.read_feed_stream(spark, feed, files_per_batch=1)
        S.run_daily_counts_stream(stream, f"{out}/daily")
        stream = S.read_feed_stream(spark, feed, files_per_batch=1)
        S.run_report_stream(stream, f"{out}/reports")

    # First run sees only the first two files; the rest arrive before the restart.
    hidden = files[2:]
    for f in hidden:
        os.rename(os.path.join(feed, f), os.path.join(feed, f + ".later"))
    run(files[:2])
    for f in hidden:
        os.rename(os.path.join(feed, f + ".later"), os.path.join(feed, f))
    run(files)

    whole = spark.read.parquet(*[os.path.join(feed, f) for f in files]).dropDuplicates(["application_id"])
    want = evaluate(whole)
    got = spark.read.parquet(f"{out}/eval/results").drop("batch_id")
    assert got.count() == want.count() == whole.count()
    assert got.exceptAll(want).count() == 0

    counts = snapshots.read_latest(spark, f"{out}/daily/counts", S.DAILY_SCHEMA)
    expect = daily_counts(evaluate(whole, keep=("submitted_at",)))
    assert counts.exceptAll(expect).count() == 0 and expect.exceptAll(counts).count() == 0

    state = [name for _, _, names in os.walk(f"{out}/daily/checkpoint/state") for name in names]
    assert any(name.endswith((".zip", ".changelog")) for name in state)  # RocksDB's files

    reports = S.stored_reports(spark, f"{out}/reports/reports")
    expect = latest_per_name(report_records(whole, None)).drop("generated_at")
    assert reports.drop("generated_at").exceptAll(expect).count() == 0
    assert expect.exceptAll(reports.drop("generated_at")).count() == 0
    assert reports.where(F.col("generated_at").isNull()).count() == 0


def test_streams_read_a_feed_stored_as_a_folder(spark, small_dir):
    from riskweave.plans import applications as batch

    data_dir = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{small_dir}/loan_applications.parquet").repartition(3).write.parquet(f"{data_dir}/loan_applications.parquet")
    for stream, want in [
        (S.stream_evaluate_applications, batch.evaluate_applicants(spark, small_dir)),
        (S.stream_daily_decision_counts, batch.daily_decision_counts(spark, small_dir)),
        (S.stream_credit_reports, batch.write_credit_reports(spark, small_dir)),
    ]:
        got = stream(spark, data_dir)
        columns = [c for c in want.columns if c not in ("generated_at", "summary")]
        assert got.count() == want.count() > 0
        assert got.select(*columns).exceptAll(want.select(*columns)).count() == 0
