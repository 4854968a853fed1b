"""Jobs over the loan-application feed: ingest, evaluate, report, count.

Every job reads the feed with its declared schema and keeps one row per
application_id, since the feed delivers at least once and a repeated delivery
is an identical row. Scoring is a per-row projection, so the only shuffles
are the de-duplication (balanced: at most a few copies per id) and the final
aggregations, which Spark combines map-side before the shuffle; a hot key such
as a placeholder PAN shared by many people is therefore pre-aggregated in
every task and never gathered into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskweave.functions.scorecard import verdict_text
from riskweave.operators import applications as ops
from riskweave.operators.quantiles import grouped_quantiles
from riskweave.operators.validation import failed_fields, normalize_pan as pan_columns, with_validation
from riskweave.session import cut_lineage, source_dir
from riskweave.sources import snapshots
from riskweave.sources.tables import read_applications, read_if_written, table_path
from riskweave.schema import APPLICATION_SCHEMA, DETAILS_TYPE


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application feed, typed, one row per application_id."""
    return ops.deduplicate(read_applications(spark, table_path(data_dir, "loan_applications")))


def utc_day(ts) -> "F.Column":
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def normalize_pan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned PAN and its validity for every submitted application."""
    return pan_columns(load_feed(spark, data_dir))


def application_domain_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer of each application that is missing or out of bounds."""
    return load_feed(spark, data_dir).select("application_id", failed_fields().alias("failed_fields"))


def ingest(spark: SparkSession, applications: DataFrame, out_dir: str) -> DataFrame:
    """Validate de-duplicated applications and split them into two tables.

    Accepted rows keep all their fields in ``out_dir/accepted``; rejected rows
    go with their reject_reason to ``out_dir/quarantine``. Returns the
    validation outcome of every application, read back from those tables.
    """
    validated = with_validation(applications)
    fields = [f.name for f in APPLICATION_SCHEMA.fields]
    accepted_path = snapshots.write_next(
        spark, validated.where("accepted").select(*fields, "pan_clean"), f"{out_dir}/accepted"
    )
    quarantine_path = snapshots.write_next(
        spark, validated.where("NOT accepted").select(*fields, "pan_clean", "reject_reason"),
        f"{out_dir}/quarantine",
    )
    accepted = spark.read.parquet(accepted_path).select(
        "application_id", "submitted_at", "applicant_type", "pan_clean",
        F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reject_reason"),
    )
    rejected = spark.read.parquet(quarantine_path).select(
        "application_id", "submitted_at", "applicant_type", "pan_clean",
        F.lit(False).alias("accepted"), "reject_reason",
    )
    return accepted.unionByName(rejected)


def ingest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, de-duplicate and validate the feed; write accepted and quarantine tables."""
    return ingest(spark, load_feed(spark, data_dir), source_dir(spark, "ingest_applications", data_dir))


def evaluate_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation outcome and scorecard result of every application, as a table keyed by id."""
    evaluated = ops.evaluate(load_feed(spark, data_dir))
    out = snapshots.write_next(spark, evaluated, source_dir(spark, "evaluate_applicants", data_dir))
    return spark.read.parquet(out)


def _accepted_of_type(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    evaluated = ops.evaluate(load_feed(spark, data_dir))
    return evaluated.where(
        F.col("reject_reason").isNull() & (F.col("applicant_type") == kind)
    ).select("application_id", "probability")


def individual_risk_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard probability of each accepted individual applicant."""
    return _accepted_of_type(spark, data_dir, "Individual")


def msme_risk_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard probability of each accepted small-business applicant."""
    return _accepted_of_type(spark, data_dir, "MSME")


def application_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applications were accepted (null reason) or rejected for each reason."""
    counts = with_validation(load_feed(spark, data_dir)).groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    # At most one row per possible reason, so the total is a tiny single-partition window.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("reject_reason", "n", (F.col("n") / total).alias("share"))


def applications_per_pan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application history per valid, cleaned PAN."""
    validated = with_validation(load_feed(spark, data_dir)).where(F.col("pan_clean").isNotNull())
    latest = F.struct("submitted_at", "application_id")
    return validated.groupBy("pan_clean").agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count_if(F.col("accepted")).alias("n_accepted"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
        F.max_by("application_id", latest).alias("last_application_id"),
    )


def daily_counts(evaluated: DataFrame) -> DataFrame:
    """Per UTC submission day: arrivals, rejections, low- and high-risk decisions."""
    return (
        evaluated.withColumn("day", utc_day(F.col("submitted_at")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_applications"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected"),
            F.count_if(F.col("decision") == "Low Risk").alias("n_low_risk"),
            F.count_if(F.col("decision") == "High Risk").alias("n_high_risk"),
        )
    )


def daily_decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission day, how many applications arrived, were rejected, low or high risk."""
    return daily_counts(ops.evaluate(load_feed(spark, data_dir), keep=("submitted_at",)))


def decision_counts_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted applications by applicant type, reported band and decision."""
    evaluated = ops.evaluate(load_feed(spark, data_dir)).where(F.col("reject_reason").isNull())
    return evaluated.groupBy("applicant_type", "band", "decision").agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability")
    )


def _as_of_default(feed: DataFrame) -> dt.datetime:
    """The latest submission time of the feed, so a replay reproduces its reports."""
    (latest,) = feed.agg(F.max("submitted_at")).first()
    if latest is None:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if latest.tzinfo is None:
        latest = latest.astimezone()
    return latest.astimezone(dt.timezone.utc)


def credit_report_summary(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Summary block of each accepted applicant's credit report.

    ``as_of`` is the generation time printed in the report; it defaults to the
    feed's latest submission time.
    """
    feed = load_feed(spark, data_dir)
    stamp = as_of or _as_of_default(feed)
    return ops.report_summary(ops.evaluate(feed), stamp)


def credit_report_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, formatted applicant detail fields of each accepted applicant's report."""
    accepted = with_validation(load_feed(spark, data_dir)).where("accepted")
    return accepted.select("application_id", F.inline(ops.report_details())).select(
        "application_id", "pos", "field", "value"
    )


def applicant_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 proxy borrower features of each accepted application."""
    accepted = with_validation(load_feed(spark, data_dir)).where("accepted")
    return ops.proxy_features(accepted)


REPORT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("applicant_type", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("band", T.StringType()),
        T.StructField("probability_text", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("details", DETAILS_TYPE),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_STORE_SCHEMA.fields if f.name != "submitted_at"]


def report_records(applications: DataFrame, generated_at) -> DataFrame:
    """One report record per accepted application (not yet reduced per name)."""
    evaluated = ops.evaluate(
        applications,
        keep=("submitted_at", "pan", "name", "age", "monthly_income", "required_loan",
              "missed_payment", "existing_loan", "years_employment", "has_insurance",
              "business_age", "gst_registered", "monthly_revenue", "profit_margin_pct"),
    ).where(F.col("reject_reason").isNull())
    return evaluated.select(
        ops.report_name().alias("report_name"),
        "application_id",
        "applicant_type",
        "submitted_at",
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        "credit_score",
        "band",
        "probability_text",
        "decision",
        verdict_text(F.col("decision")).alias("result"),
        ops.report_details().alias("details"),
    )


def latest_reports(applications: DataFrame, generated_at) -> DataFrame:
    """The report record of each name's latest accepted application (ties: larger application_id).

    Applications are chosen before their reports are written out, which are several times as large.
    """
    accepted = with_validation(applications).where("accepted")
    answers = F.struct(*[c for c in applications.columns if c not in ("channel", "received_at")])
    latest = accepted.groupBy(ops.report_name()).agg(
        F.max_by(answers, F.struct("submitted_at", "application_id")).alias("latest")
    )
    # Stored, as planning takes 20 s if a merge has to see through the choice and the report's texts at once.
    return report_records(cut_lineage(latest.select("latest.*")), generated_at)


def latest_per_name(reports: DataFrame) -> DataFrame:
    """Keep the newest report per name: latest submitted_at, ties to the larger id, then to the one generated first.

    max_by is a partial aggregate, so a name shared by many applicants is
    reduced inside each task before the shuffle.
    """
    order = F.struct("submitted_at", "application_id", -F.unix_micros("generated_at"))
    row = F.struct(*[c for c in REPORT_STORE_SCHEMA.fieldNames() if c != "report_name"])
    return reports.groupBy("report_name").agg(F.max_by(row, order).alias("r")).select(
        "report_name", "r.*"
    )


def stored_reports(spark: SparkSession, store: str) -> DataFrame:
    """The present report of every name in the store at ``store``; none if nothing was merged yet."""
    return latest_per_name(read_if_written(spark, store, REPORT_STORE_SCHEMA))


def merge_reports(spark: SparkSession, store: str, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming``, one report per name, into the report store at ``store``.

    The store is a Parquet table that only grows: a merge appends the reports
    that are new or of a later submission (ties: larger application_id) than
    the stored one, and readers take the newest of each name. So a merge
    writes no more than what changed, merging the same input twice adds
    nothing, and an older submission that arrives late changes nothing.
    Returns the store's present reports.
    """
    age = F.struct("submitted_at", "application_id")
    known = read_if_written(spark, store, REPORT_STORE_SCHEMA).groupBy("report_name").agg(F.max(age).alias("known"))
    newer = incoming.join(known, "report_name", "left").where(F.col("known").isNull() | (age > F.col("known")))
    newer.select(*REPORT_STORE_SCHEMA.fieldNames()).write.mode("append").parquet(store)
    return stored_reports(spark, store)


def write_credit_reports(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, store: str | None = None
) -> DataFrame:
    """Merge the feed's latest report per name into the report store."""
    feed = load_feed(spark, data_dir)
    stamp = as_of or _as_of_default(feed)
    store = store or source_dir(spark, "credit_reports", data_dir)
    merged = merge_reports(spark, store, latest_reports(feed, stamp))
    return merged.select(*REPORT_COLUMNS)


def channel_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of the applications of each channel and month of submission, to find one that sends malformed forms."""
    month = F.trunc(utc_day(F.col("submitted_at")), "month")
    outcomes = (
        with_validation(load_feed(spark, data_dir))
        .groupBy("channel", month.alias("month"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("channel", "month"))  # over one row per reason
    return outcomes.withColumn("n_applications", total).withColumn("rate", F.col("n") / F.col("n_applications"))


def scorecard_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accepted applications would be decided at cut-offs from 0.05 to 0.95."""
    percents = range(5, 100, 5)
    p = F.col("probability")
    accepted = ops.evaluate(load_feed(spark, data_dir)).where("reject_reason IS NULL")
    low = F.array(*[F.count_if(p < percent / 100) for percent in percents])
    counts = accepted.agg(F.count(F.lit(1)).alias("total"), low.alias("low"))
    each = counts.select("total", F.posexplode("low").alias("i", "low")).select(
        (F.col("i") * 5 + 5).alias("cutoff_percent"), "total",
        F.explode(F.create_map(F.lit("Low Risk"), F.col("low"), F.lit("High Risk"), F.col("total") - F.col("low")))
        .alias("decision", "n"),
    )
    return each.select("cutoff_percent", "decision", "n", F.try_divide("n", "total").alias("share"))


def repeat_applicant_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the scorecard probability moved between the first and the last accepted application under one PAN."""
    accepted = ops.evaluate(load_feed(spark, data_dir), keep=("submitted_at", "pan_clean")).where("reject_reason IS NULL")
    row = F.struct("application_id", "probability")
    when = F.struct("submitted_at", "application_id")
    per_pan = accepted.groupBy("pan_clean").agg(
        F.count(F.lit(1)).alias("n_accepted"), F.min_by(row, when).alias("first"), F.max_by(row, when).alias("last")
    )
    return per_pan.where("n_accepted > 1").select(
        "pan_clean", "n_accepted", F.col("first.application_id").alias("first_application_id"),
        F.col("last.application_id").alias("last_application_id"),
        F.col("first.probability").alias("first_probability"), F.col("last.probability").alias("last_probability"),
        (F.col("last.probability") - F.col("first.probability")).alias("change"),
    )


def scorecard_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raised the probability of each applicant judged high risk, strongest factor first."""
    answers = tuple(dict.fromkeys(ops.INDIVIDUAL_ANSWERS + ops.MSME_ANSWERS))
    refused = ops.evaluate(load_feed(spark, data_dir), keep=answers).where("decision = 'High Risk'")
    reasons = refused.select("application_id", F.posexplode(ops.scorecard_reasons()).alias("place", "reason"))
    return reasons.select("application_id", (F.col("place") + 1).alias("rank"), "reason.factor", "reason.adjustment")


LATENESS_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many seconds after submission the feed receives applications, by channel.

    Tells how much lateness a stream over the feed has to tolerate. Clock skew
    makes some delays negative; they stay so.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1e6)
    group = F.coalesce(F.concat(F.lit("="), "channel"), F.lit(""))  # a missing channel is a group too
    delays = cut_lineage(load_feed(spark, data_dir).select("channel", group.alias("g"), delay.alias("v")))
    known = delays.where("v IS NOT NULL").select("g", "v")
    rows = [(g, *values) for g, values in grouped_quantiles(known, *LATENESS_QUANTILES.values()).items()]
    table = spark.createDataFrame(rows, "g string, " + ", ".join(f"{name} double" for name in LATENESS_QUANTILES))
    counts = delays.groupBy("g", "channel").agg(
        F.count(F.lit(1)).alias("n_applications"), F.count_if(F.col("v") < 0).alias("n_negative"),
        F.max("v").alias("max_delay"),
    )
    return counts.join(F.broadcast(table), "g", "left").select(
        "channel", "n_applications", "n_negative", *LATENESS_QUANTILES, "max_delay"
    )


DAY_MICROS = 86_400_000_000


def loan_stacking_exposure(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """How many loans, and how much money, each applicant asked for in the ``days`` days up to each application.

    The window is cut into whole days, which are summed per PAN and day first,
    and its two ends: the applications of the same day up to this one, and
    those of the first day from the same time of day on. So the rows of a PAN
    shared by many people are spread over as many tasks as it has days.
    """
    micros = F.unix_micros("submitted_at")
    accepted = cut_lineage(
        with_validation(load_feed(spark, data_dir)).where("accepted").select(
            "application_id", "pan_clean", "required_loan",
            ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("long").alias("day"),
            F.pmod(micros, F.lit(DAY_MICROS)).alias("time"),
        )
    )
    per_day = accepted.groupBy("pan_clean", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("required_loan").alias("money")
    )
    between = Window.partitionBy("pan_clean").orderBy("day").rangeBetween(1 - days, -1)
    whole_days = per_day.select(
        "pan_clean", "day", F.coalesce(F.sum("n").over(between), F.lit(0)).alias("n_between"),
        F.coalesce(F.sum("money").over(between), F.lit(0.0)).alias("money_between"),
    )
    ends = accepted.withColumn("age", F.explode(F.array(F.lit(0), F.lit(days)))).withColumn(
        "day", F.col("day") + F.col("age")
    )
    same_day = Window.partitionBy("pan_clean", "day")
    upto = same_day.orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = same_day.orderBy(F.col("time").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, first = F.col("age") == 0, F.col("age") == days

    def total(value) -> "F.Column":
        return F.sum(F.when(own, value).otherwise(0)).over(upto) + F.sum(F.when(first, value).otherwise(0)).over(since)

    counted = ends.withColumns({"n_ends": total(F.lit(1)), "money_ends": total(F.col("required_loan"))}).where(own)
    return counted.join(whole_days, ["pan_clean", "day"]).select(
        "application_id", "pan_clean", (F.col("n_ends") + F.col("n_between")).alias("n_recent"),
        (F.col("money_ends") + F.col("money_between")).alias("requested_recent"),
    )
