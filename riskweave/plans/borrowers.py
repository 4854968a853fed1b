"""Jobs over the borrower history and the unlabelled borrower batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.operators import borrowers as ops
from riskweave.operators.binning import MISSING_BIN, bin_pairs, tenth_edges
from riskweave.operators.quantiles import approximate_column_quantiles
from riskweave.schema import CAPPED_COLUMNS, RAW_BORROWER_FEATURES
from riskweave.sources.reuse import built_once
from riskweave.sources.tables import read_borrowers, table_path

PREPARATION_VERSION = 1  # raise it when the preparation steps change, so that stored tables are built anew


@dataclass
class Preparation:
    """The prepared training table with the caps it was clipped at and its counts."""

    table: DataFrame
    training_caps: dict
    raw_rows: int
    prepared_rows: int
    raw_labels: dict
    prepared_labels: dict


def load_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_borrowers(spark, table_path(data_dir, "borrower_train"))


def load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_borrowers(spark, table_path(data_dir, "borrower_batch"), labelled=False)


def _label_counts(df: DataFrame) -> dict:
    return {r["label"]: r["n"] for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def _write_prepared(spark: SparkSession, data_dir: str, folder: str) -> None:
    """The prepared rows, then a report of row counts, label counts and caps."""
    raw = load_training(spark, data_dir)
    prepared, caps = ops.prepare_training(raw)
    prepared.write.parquet(f"{folder}/rows")
    counts = {"raw": _label_counts(raw), "prepared": _label_counts(spark.read.parquet(f"{folder}/rows"))}
    report = [
        (stage, "label", None if label is None else str(label), float(n))
        for stage, labels in counts.items()
        for label, n in labels.items()
    ]
    report += [(stage, "rows", None, float(sum(labels.values()))) for stage, labels in counts.items()]
    report += [("prepared", "cap", column, cap) for column, cap in caps.items()]
    spark.createDataFrame(report, "stage string, measure string, item string, value double").coalesce(
        1
    ).write.parquet(f"{folder}/report")


def prepare(spark: SparkSession, data_dir: str) -> Preparation:
    """The cleaned borrower history with derived features, stored once for all jobs.

    The table and its report (row counts, label counts, caps) are written below
    the shared folder when the history is new or has changed; later jobs read
    them.
    """
    folder = built_once(
        spark, f"prepared_training/{PREPARATION_VERSION}", [table_path(data_dir, "borrower_train")], "report",
        lambda new: _write_prepared(spark, data_dir, new),
    )
    report = spark.read.parquet(f"{folder}/report").collect()

    def labels(stage: str) -> dict:
        return {
            None if r["item"] is None else int(r["item"]): int(r["value"])
            for r in report
            if (r["stage"], r["measure"]) == (stage, "label")
        }

    raw, kept = labels("raw"), labels("prepared")
    caps = {r["item"]: r["value"] for r in report if r["measure"] == "cap"}
    return Preparation(
        spark.read.parquet(f"{folder}/rows"), caps, sum(raw.values()), sum(kept.values()), raw, kept
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned borrower history with its 14 model features."""
    return prepare(spark, data_dir).table


def caps_frame(spark: SparkSession, caps: dict) -> DataFrame:
    return spark.createDataFrame(
        [(c, float(caps[c]) if caps.get(c) is not None else None) for c in CAPPED_COLUMNS],
        "column_name string, cap double",
    )


def training_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """99th-percentile caps fitted on complete borrower rows, minors included."""
    complete = ops.drop_incomplete(load_training(spark, data_dir))
    return caps_frame(spark, ops.fit_caps(complete))


def approx_training_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched 99th-percentile caps: one pass, bounded memory, rank error ~n/10,000."""
    complete = ops.drop_incomplete(load_training(spark, data_dir))
    return caps_frame(spark, approximate_column_quantiles(complete, CAPPED_COLUMNS, ops.CAP_QUANTILE))


def scoring_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The caps a scoring batch is clipped at."""
    return caps_frame(spark, ops.refit_caps(load_training(spark, data_dir)))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the training preparation drops or clips, step by step."""
    raw = load_training(spark, data_dir)
    caps = ops.fit_caps(ops.drop_incomplete(raw))
    return ops.cleaning_audit(raw, caps)


def borrower_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns before and after cleaning (the id is not a column)."""
    prep = prepare(spark, data_dir)
    return spark.createDataFrame(
        [("raw", prep.raw_rows, 11), ("prepared", prep.prepared_rows, 15)],
        "stage string, n_rows bigint, n_cols int",
    )


@dataclass
class BatchInputs:
    """Everything scoring needs from the training side and the batch itself."""

    caps: dict
    income_fill: float | None
    batch: DataFrame


def batch_inputs(spark: SparkSession, data_dir: str) -> BatchInputs:
    caps = ops.refit_caps(load_training(spark, data_dir))
    batch = load_batch(spark, data_dir)
    return BatchInputs(caps, ops.income_median(batch, caps), batch)


def batch_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values for missing income (batch median) and dependents (0), with fill counts."""
    inputs = batch_inputs(spark, data_dir)
    counts = inputs.batch.agg(
        F.count_if(F.col("monthly_income").isNull()).alias("n_income_filled"),
        F.count_if(F.col("dependents").isNull()).alias("n_dependents_filled"),
    )
    return counts.select(
        F.lit(inputs.income_fill).cast("double").alias("median_income"),
        F.lit(0).alias("dependents_fill"),
        F.col("n_income_filled").cast("long"),
        F.col("n_dependents_filled").cast("long"),
    )


def approx_batch_income_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median of the batch's clipped incomes, for very large batches."""
    caps = ops.refit_caps(load_training(spark, data_dir))
    median = ops.income_median(load_batch(spark, data_dir), caps, exact=False)
    return spark.range(1).select(F.lit(median).cast("double").alias("median_income"))


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each source feature between the borrower history and the batch.

    Bins are cut at the tenths of the history's values; missing values form
    a bin of their own. A share of 0 counts as 0.0001.
    """
    history, batch = load_training(spark, data_dir), load_batch(spark, data_dir)
    bins = bin_pairs(tenth_edges(history, RAW_BORROWER_FEATURES))

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.inline(bins)).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias(name))

    both = counts(history, "a").join(counts(batch, "b"), ["feature", "bin"], "full").fillna(0)
    whole = Window.partitionBy("feature")  # at most eleven bins
    shares = both.select("feature", "bin", *[F.try_divide(c, F.sum(c).over(whole)).alias(c) for c in ("a", "b")])
    a, b = (F.when(F.col(c) > 0, F.col(c)).otherwise(0.0001) for c in ("a", "b"))
    missing = F.col("bin") == MISSING_BIN
    return shares.groupBy("feature").agg(
        F.sum((b - a) * F.ln(b / a)).alias("psi"),
        F.sum(F.when(missing, F.col("a")).otherwise(0.0)).alias("missing_train"),
        F.sum(F.when(missing, F.col("b")).otherwise(0.0)).alias("missing_batch"),
    )
