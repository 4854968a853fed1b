"""Real event rates for a model's scores: a rising step curve fitted to past outcomes."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 1_000_000


def fit_curve(scored: DataFrame, score: str, label: str = "label") -> DataFrame:
    """(score, rate): the never-falling curve with the least squared error from ``label``.

    It holds the first and last score of each step. Rows are reduced to
    distinct scores first; Spark then pools them per partition, so only steps
    reach the driver. Their number grows far slower than that of the rows.
    """
    per_score = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(
        F.col(score).alias("score")
    ).agg(F.avg(F.col(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n").fit(per_score)
    steps = zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist())
    return scored.sparkSession.createDataFrame(list(steps), "score double, rate double")


def apply_curve(rows: DataFrame, curve: DataFrame, score: str, name: str) -> DataFrame:
    """Adds column ``name``: the rate at the largest score of the curve that is not above the row's own.

    Rows below the whole curve get its first rate; rows without a score get null.
    """
    steps = sorted((r["score"], r["rate"]) for r in curve.limit(MAX_STEPS + 1).collect())
    if len(steps) > MAX_STEPS:
        raise ValueError(f"the curve has more than {MAX_STEPS} steps")
    if not steps:
        return rows.withColumn(name, F.lit(None).cast("double"))
    rate_at = dict(steps)
    starts = sorted(rate_at)
    placed = Bucketizer(
        splits=[float("-inf"), *starts, float("inf")], inputCol=score, outputCol="_step", handleInvalid="keep"
    ).transform(rows)
    rates = rows.sparkSession.createDataFrame(
        [(float(i), rate_at[s]) for i, s in enumerate([starts[0], *starts])], f"_step double, `{name}` double"
    )
    return placed.join(F.broadcast(rates), "_step", "left").drop("_step")
