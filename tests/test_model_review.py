"""Calibration, fitted points, stress test and release of models, against direct computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.operators import points
from riskweave.operators.binning import bin_of
from riskweave.operators.calibration import apply_curve, fit_curve
from riskweave.operators.points import points_total
from riskweave.operators.trees import ensemble_margin
from riskweave.plans import borrowers, ensemble, model_review, training
from riskweave.schema import RAW_BORROWER_FEATURES


def pooled(labels, weights):
    """Least-squares rising fit of values in order: neighbours that fall are averaged until none do."""
    blocks = []
    for label, weight in zip(labels, weights):
        blocks.append([label * weight, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, weight, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + weight, blocks[-1][2] + size]
    return np.concatenate([[total / weight] * size for total, weight, size in blocks])


def test_curve_is_the_best_rising_fit(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(-20, 20, 600) / 4.0
    labels = (rng.random(600) < 1 / (1 + np.exp(-scores))).astype(int)
    rows = spark.createDataFrame(pd.DataFrame({"score": scores, "label": labels})).repartition(5)
    per_score = pd.DataFrame({"score": scores, "label": labels}).groupby("score").label.agg(["mean", "size"])
    want = dict(zip(per_score.index, pooled(per_score["mean"], per_score["size"])))
    asked = spark.createDataFrame([(-99.0,), (99.0,), (None,), *[(float(s),) for s in want], (0.1,)], "x double")
    got = apply_curve(asked, fit_curve(rows, "score"), "x", "rate").toPandas().set_index("x").rate
    assert got.loc[list(want)].to_numpy() == pytest.approx(list(want.values()))
    assert got[-99.0] == got.loc[min(want)] and got[99.0] == got.loc[max(want)] and got[0.1] == got[0.0]
    assert got[got.index.isna()].isna().all()


def test_no_history_gives_no_rate(spark):
    empty = spark.createDataFrame([], "score double, rate double")
    assert apply_curve(spark.createDataFrame([(1.0,)], "x double"), empty, "x", "rate").first().rate is None


def test_calibrated_batch(spark, small_dir):
    got = model_review.calibrate_batch_scores(spark, small_dir).toPandas()
    scores = ensemble.score_borrower_batch(spark, small_dir).toPandas().set_index("Id").Probability
    assert len(got) == len(scores)
    assert got.Probability.to_numpy() == pytest.approx(scores.loc[got.Id].to_numpy())
    assert got.sort_values("Probability").calibrated.is_monotonic_increasing and got.calibrated.between(0, 1).all()
    history = ensemble.ensemble_predictions(spark, small_dir)
    rates = apply_curve(history, model_review.calibration_curve(spark, small_dir), "margin", "rate").toPandas()
    assert rates.rate.mean() == pytest.approx(rates.label.mean())


def test_points_are_the_optimum(spark, small_dir):
    card = model_review.fit_points_scorecard(spark, small_dir)
    history = borrowers.load_training(spark, small_dir)
    rows = history.select("label", points_total(card).alias("log_odds"), *RAW_BORROWER_FEATURES).toPandas()
    table = card.toPandas()
    surplus = 1 / (1 + np.exp(-rows.log_odds)) - rows.label
    assert surplus.sum() == pytest.approx(0, abs=1e-3)
    for feature in RAW_BORROWER_FEATURES:
        own = table[table.feature == feature].set_index("bin")
        assert own.n_rows.sum() == len(rows) and own.n_delinquent.sum() == rows.label.sum()
        value = rows[feature].astype(float)
        place = np.where(value.isna(), -1, np.searchsorted(np.sort(own.upper.dropna()), value, side="left"))
        evidence = own.evidence.loc[place].to_numpy()
        weight = (own.points / own.evidence).median()
        assert weight == pytest.approx(-0.1 * (surplus * evidence).sum(), abs=1e-3)


def test_incomes_that_fall(spark, small_dir):
    got = model_review.income_stress_test(spark, small_dir).toPandas().set_index("income_fall")
    inputs = borrowers.batch_inputs(spark, small_dir)
    arrays = ensemble.load_ensemble(spark, small_dir).node_arrays()
    before = None
    for fall in (0, 10, 20, 30):
        b = inputs.batch.toPandas().astype({"dependents": float})
        paid = b.monthly_income > 0
        b.loc[paid, "monthly_income"] *= (100 - fall) / 100
        b.loc[paid, "debt_ratio"] *= 100 / (100 - fall)
        b["total_late"] = b.late_30_59 + b.late_60_89 + b.late_90
        b["delinquency_score"] = b.late_30_59 + 2 * b.late_60_89 + 3 * b.late_90
        b["debt_to_income"] = b.debt_ratio / (b.monthly_income + 1)
        b["income_per_dependent"] = b.monthly_income / (b.dependents + 1)
        for column, cap in inputs.caps.items():
            b[column] = b[column].clip(upper=cap)
        b = b.fillna({"monthly_income": inputs.income_fill, "dependents": 0})
        risk = 1 / (1 + np.exp(-ensemble_margin(arrays, b[training.FEATURES].to_numpy(float))))
        before = risk if before is None else before
        assert got.n_rows[fall] == len(b) and got.mean_probability[fall] == pytest.approx(risk.mean(), abs=1e-4)
        assert abs(got.n_high_risk[fall] - (risk >= 0.5).sum()) <= 1
        assert abs(got.n_newly_high_risk[fall] - ((risk >= 0.5) & (before < 0.5)).sum()) <= 1


def test_a_scorecard_works_out_each_bin_once(spark):
    value = points._value_of_bin(bin_of(F.col("age"), [20.0, 30.0, 40.0]), {-1: 0.5, 0: 1.0, 3: 2.0})
    assert str(value).count("40.0") == 1
    ages = spark.createDataFrame([(None,), (20.0,), (25.0,), (41.0,)], "age double")
    assert [r[0] for r in ages.select(value).collect()] == [0.5, 1.0, 0.0, 2.0]
