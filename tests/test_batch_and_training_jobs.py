"""Scores, evaluations and counts of the batch and training jobs, computed again with pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.functions import scorecard
from riskweave.operators.trees import ensemble_margin
from riskweave.plans import borrowers, ensemble, training
from riskweave.schema import CAPPED_COLUMNS, MODEL_FEATURES
from riskweave.session import source_dir


def derive(b: pd.DataFrame) -> pd.DataFrame:
    return b.assign(
        total_late=b.late_30_59 + b.late_60_89 + b.late_90,
        delinquency_score=b.late_30_59 + 2 * b.late_60_89 + 3 * b.late_90,
        debt_to_income=b.debt_ratio / (b.monthly_income + 1),
        income_per_dependent=b.monthly_income / (b.dependents + 1),
    )


def prepared_batch(data_dir: str, derive_last: bool) -> pd.DataFrame:
    history = pd.read_parquet(f"{data_dir}/borrower_train.parquet").dropna(subset=["monthly_income", "dependents"])
    capped = list(CAPPED_COLUMNS)
    history[capped] = history[capped].clip(upper=history[capped].quantile(0.99), axis=1)
    caps = history[history.age >= 18][capped].quantile(0.99)
    batch = pd.read_parquet(f"{data_dir}/borrower_batch.parquet")
    batch = batch if derive_last else derive(batch)
    batch[capped] = batch[capped].clip(upper=caps, axis=1)
    batch["monthly_income"] = batch.monthly_income.fillna(batch.monthly_income.median())
    batch["dependents"] = batch.dependents.fillna(0)
    return (derive(batch) if derive_last else batch).set_index("id")


@pytest.mark.parametrize(
    "job, derive_last",
    [
        (ensemble.score_borrower_batch, False),
        (training.persist_and_reload_model, False),
        (ensemble.score_borrower_batch_derive_last, True),
    ],
)
def test_batch_scores(spark, small_dir, job, derive_last):
    rows = prepared_batch(small_dir, derive_last)
    arrays = ensemble.load_ensemble(spark, small_dir).node_arrays()
    want = 1 / (1 + np.exp(-ensemble_margin(arrays, rows[list(MODEL_FEATURES)].to_numpy(float))))
    got = job(spark, small_dir).toPandas().set_index("Id").Probability
    assert len(got) == len(rows)
    assert np.allclose(got.loc[rows.index], want, rtol=1e-9)


def test_holdout_evaluation_is_published(spark, small_dir):
    scores = training.evaluate_holdout(spark, small_dir).toPandas()
    out = source_dir(spark, "holdout_evaluation", small_dir)
    cells = spark.read.parquet(f"{out}/confusion").toPandas().set_index(["actual", "predicted"]).n
    assert cells[1, 1] == ((scores.label == 1) & (scores.prediction == 1)).sum()
    positive, negative = (scores.probability[scores.label == k].to_numpy() for k in (1, 0))
    pairs = np.sign(positive[:, None] - negative[None, :])
    assert spark.read.parquet(f"{out}/auc").first()["auc"] == pytest.approx((pairs.mean() + 1) / 2)
    assert spark.read.parquet(f"{out}/roc_points").agg(F.max("tpr")).first()[0] == 1


def test_sketched_values_are_near_the_exact_ones(spark, small_dir):
    exact = borrowers.training_caps(spark, small_dir).toPandas().set_index("column_name").cap
    history = pd.read_parquet(f"{small_dir}/borrower_train.parquet").dropna(subset=["monthly_income", "dependents"])
    for name, cap in borrowers.approx_training_caps(spark, small_dir).collect():
        rank = (history[name] <= cap).mean()
        assert abs(rank - (history[name] <= exact[name]).mean()) < 0.005
    median = borrowers.approx_batch_income_median(spark, small_dir).first()[0]
    incomes = pd.read_parquet(f"{small_dir}/borrower_batch.parquet").monthly_income.dropna()
    assert abs((incomes <= median).mean() - 0.5) < 0.01


def test_neighbour_votes_for_the_batch(spark, small_dir):
    history = borrowers.prepare_training_table(spark, small_dir).toPandas()
    x, batch = history[list(MODEL_FEATURES)], prepared_batch(small_dir, True)
    mean, deviation = x.mean(), x.std(ddof=0)
    x, q = ((t[list(MODEL_FEATURES)] - mean) / deviation for t in (x, batch))
    distance = np.sqrt(((q.to_numpy(float)[:, None, :] - x.to_numpy(float)[None, :, :]) ** 2).sum(axis=2))
    nearest = np.argsort(distance, axis=1, kind="stable")[:, :15]
    d, label = np.take_along_axis(distance, nearest, 1), history.label.to_numpy()[nearest]
    far = d.min(axis=1) > 1e-6
    want = (label / np.maximum(d, 1e-12)).sum(1) / (1 / np.maximum(d, 1e-12)).sum(1)
    got = training.knn_score_batch(spark, small_dir).toPandas().set_index("Id").Probability.loc[batch.index]
    assert np.allclose(got[far], want[far], atol=1e-9)
    near = training.knn_score_batch_approx(spark, small_dir).toPandas().set_index("Id").Probability
    assert len(near) == len(batch) and np.abs(near.loc[batch.index] - got).mean() < 0.03


def test_factors_that_raise_a_probability(spark):
    answers = spark.createDataFrame(
        [(22, 1000.0, 20_000.0, "Yes, once or twice", "Yes, manageable", 0, True)],  # made up for the test
        "age int, income double, loan double, missed string, existing string, years int, insured boolean",
    )
    factors = scorecard.individual_factors(*map(F.col, answers.columns))
    (found,) = answers.select(scorecard.raising_factors(factors)).first()
    assert [tuple(f) for f in found] == [
        ("loan_to_income", 0.2), ("years_employment", 0.15), ("missed_payment", 0.12), ("age", 0.1), ("existing_loan", 0.05)
    ]
