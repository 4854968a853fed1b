"""What stays and what is replaced when a job runs again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskweave.plans import applications, ensemble
from riskweave.session import source_dir
from riskweave.sources.tables import read_borrowers, read_borrowers_csv


def test_a_rerun_leaves_reports_as_they_are(spark, small_dir, tmp_path):
    store = f"file://{tmp_path}/reports"
    first = applications.write_credit_reports(spark, small_dir, dt.datetime(2027, 1, 1), store).collect()
    again = applications.write_credit_reports(spark, small_dir, dt.datetime(2027, 2, 2), store).collect()
    assert first and sorted(map(str, first)) == sorted(map(str, again))


def test_reports_are_those_of_the_latest_applications(spark, small_dir):
    feed = applications.load_feed(spark, small_dir)
    day = dt.datetime(2027, 1, 1)
    expect = applications.latest_per_name(applications.report_records(feed, day))
    got = applications.latest_reports(feed, day).select(*expect.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expect.collect()))


def test_a_merge_writes_only_what_changed(spark, small_dir, tmp_path):
    store = f"file://{tmp_path}/reports"
    feed = applications.load_feed(spark, small_dir)
    reports = applications.latest_per_name(applications.report_records(feed, dt.datetime(2027, 1, 1))).cache()
    applications.merge_reports(spark, store, reports)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "reports").glob("*.parquet")}
    one = reports.orderBy("report_name").limit(1)
    day = F.expr("INTERVAL 1 DAY")
    for later, application in ((day, 7), (-day, 8)):  # the second one arrives late
        changed = one.withColumns({"submitted_at": F.col("submitted_at") + later, "application_id": F.lit(application).cast("long")})
        after = applications.merge_reports(spark, store, changed)
    assert all(f.stat().st_mtime_ns == written for f, written in files.items())
    added = spark.read.parquet(*[str(f) for f in (tmp_path / "reports").glob("*.parquet") if f not in files])
    assert [r.application_id for r in added.collect()] == [7]
    assert after.count() == reports.count()
    assert after.join(one.select("report_name"), "report_name").first().application_id == 7


@pytest.mark.parametrize(
    "job, name, key, fmt",
    [
        (applications.evaluate_applicants, "evaluate_applicants", "application_id", "parquet"),
        (applications.ingest_applications, "ingest_applications/{}/accepted", "application_id", "parquet"),
        (ensemble.score_borrower_batch, "borrower_scores", "Id", "csv"),
    ],
)
def test_a_rerun_replaces_the_output(spark, small_dir, job, name, key, fmt):
    job(spark, small_dir)
    job(spark, small_dir)
    head, _, tail = name.partition("/{}")
    out = spark.read.format(fmt).option("header", True).load(source_dir(spark, head, small_dir) + tail)
    assert out.count() == out.select(key).distinct().count() > 0


def test_borrowers_from_csv_equal_the_table(spark, small_dir, tmp_path):
    from riskweave.sources.tables import BORROWER_CSV_HEADER

    want = read_borrowers(spark, f"{small_dir}/borrower_train.parquet")
    headers = {name: header for header, name in BORROWER_CSV_HEADER.items()}
    frame = want.toPandas().rename(columns=headers)
    frame["NumberOfDependents"] = frame["NumberOfDependents"].astype(float)  # whole numbers with gaps
    frame = frame[["id", *reversed([c for c in frame.columns if c != "id"])]].rename(columns={"id": ""})
    frame.to_csv(tmp_path / "train.csv", index=False, na_rep="NA")
    got = read_borrowers_csv(spark, f"file://{tmp_path}/train.csv")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    frame.drop(columns="DebtRatio").to_csv(tmp_path / "short.csv", index=False)
    with pytest.raises(ValueError, match="debt_ratio"):
        read_borrowers_csv(spark, f"file://{tmp_path}/short.csv")
