"""Cleaning and feature steps for borrower tables.

Training preparation, in this order: drop rows missing income or dependents,
clip three heavy-tailed columns at their 99th percentile (fitted on the rows
that are left, minors included), drop minors, then derive four features from
the clipped values. Batch scoring derives first (from raw values), clips at
caps refitted on the prepared training table, and fills income with the
batch's own median and dependents with 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.features import derived_borrower_features
from riskweave.operators.quantiles import approximate_column_quantiles, column_quantiles
from riskweave.schema import CAPPED_COLUMNS, MODEL_FEATURES

CAP_QUANTILE = 0.99


def drop_incomplete(df: DataFrame, cols=("monthly_income", "dependents")) -> DataFrame:
    """Rows where every column of ``cols`` is present."""
    return df.dropna(subset=list(cols))


def fit_caps(df: DataFrame, cols=CAPPED_COLUMNS, q: float = CAP_QUANTILE, *, exact: bool = True) -> dict:
    """The q-quantile of each column: exact with linear interpolation, or sketched."""
    if exact:
        return column_quantiles(df, cols, q)
    return approximate_column_quantiles(df, cols, q)


def apply_caps(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Clip each capped column from above; missing values stay missing; absent columns are skipped."""
    return df.withColumns(
        {
            c: F.when(F.col(c) > F.lit(cap), F.lit(cap)).otherwise(F.col(c))
            for c, cap in caps.items()
            if c in df.columns and cap is not None
        }
    )


def filter_adults(df: DataFrame, min_age: int = 18) -> DataFrame:
    return df.where(F.col("age") >= min_age)


def add_derived(df: DataFrame) -> DataFrame:
    """Adds total_late, delinquency_score, debt_to_income and income_per_dependent."""
    return df.withColumns(derived_borrower_features())


def prepare_training(raw: DataFrame, caps: Mapping[str, float] | None = None) -> tuple[DataFrame, dict]:
    """The prepared training table (id, label, 14 features) and the caps it used."""
    complete = drop_incomplete(raw)
    caps = dict(caps) if caps is not None else fit_caps(complete)
    prepared = add_derived(filter_adults(apply_caps(complete, caps)))
    return prepared.select("id", "label", *MODEL_FEATURES), caps


def refit_caps(history: DataFrame) -> dict:
    """Caps for a scoring batch: refitted on the clipped adult rows of the borrower history.

    Reads only the five columns that decide them.
    """
    complete = drop_incomplete(history.select(*CAPPED_COLUMNS, "age", "dependents"))
    return fit_caps(filter_adults(apply_caps(complete, fit_caps(complete))))


def cleaning_audit(raw: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Rows each preparation step drops or clips, one row per step, in step order."""
    income, deps = F.col("monthly_income"), F.col("dependents")
    kept = income.isNotNull() & deps.isNotNull()
    counts = raw.agg(
        F.count_if(income.isNull()).alias("missing_income"),
        F.count_if(income.isNotNull() & deps.isNull()).alias("missing_dependents"),
        *[
            F.count_if(kept & (F.col(c) > F.lit(caps[c]))).alias(f"cap_{c}")
            for c in CAPPED_COLUMNS
        ],
        F.count_if(kept & (F.col("age") < 18)).alias("minor"),
    )
    steps = [
        ("missing_income", True), ("missing_dependents", True),
        *[(f"cap_{c}", False) for c in CAPPED_COLUMNS], ("minor", True),
    ]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("step"), F.col(s).cast("long").alias("n_rows"),
                        F.lit(d).alias("dropped"),
                    )
                    for s, d in steps
                ]
            )
        )
    )


def prepare_batch(
    batch: DataFrame,
    caps: Mapping[str, float],
    income_fill: float | None,
    *,
    derive_last: bool = False,
    dependents_fill: int = 0,
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Batch rows (columns ``keep`` + 14 features) ready to score; one row per input row.

    By default the derived features come from the raw values (a missing input
    leaves them missing); with ``derive_last`` they are computed after
    clipping and filling, so none stays missing.
    """
    missing = [c for c in MODEL_FEATURES[:10] if c not in batch.columns]
    if missing:
        raise ValueError(f"the batch lacks model feature columns: {missing}")
    df = batch if derive_last else add_derived(batch)
    df = apply_caps(df, caps)
    df = df.withColumns(
        {
            "monthly_income": F.coalesce(F.col("monthly_income"), F.lit(income_fill).cast("double")),
            "dependents": F.coalesce(F.col("dependents"), F.lit(dependents_fill).cast("int")),
        }
    )
    if derive_last:
        df = add_derived(df)
    return df.select(*keep, *MODEL_FEATURES)


def income_median(batch: DataFrame, caps: Mapping[str, float], *, exact: bool = True) -> float | None:
    """Median of the batch's present incomes after clipping at the scoring cap."""
    capped = apply_caps(batch.select("monthly_income"), {"monthly_income": caps["monthly_income"]})
    if exact:
        return column_quantiles(capped, ["monthly_income"], 0.5).get("monthly_income")
    return approximate_column_quantiles(capped, ["monthly_income"], 0.5)["monthly_income"]
