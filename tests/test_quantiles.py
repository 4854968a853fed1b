"""Exact quantiles against NumPy's linear interpolation, including the narrowing loop."""

import numpy as np
import pytest

from riskweave.operators import quantiles as Q


@pytest.mark.parametrize("bracket_rows", [Q.BRACKET_ROWS, 50])
def test_matches_numpy(spark, bracket_rows):
    rng = np.random.default_rng(3)
    a = np.round(rng.lognormal(0, 2, 3000), 3)  # heavy tail with repeated values
    b = np.concatenate([rng.integers(0, 5, 500).astype(float), [np.nan] * 20])
    rows = [(float(x), None) for x in a] + [(None, None if np.isnan(x) else float(x)) for x in b]
    df = spark.createDataFrame(rows, "a double, b double")
    for q in (0.0, 0.5, 0.99, 1.0):
        got = Q.column_quantiles(df, ["a", "b"], q, bracket_rows=bracket_rows)
        assert got["a"] == pytest.approx(np.quantile(a, q), rel=1e-12)
        assert got["b"] == pytest.approx(np.quantile(b[~np.isnan(b)], q), rel=1e-12)


def test_single_value_and_empty(spark):
    df = spark.createDataFrame([(1.5, None)], "a double, b double")
    got = Q.column_quantiles(df, ["a", "b"], 0.99)
    assert got == {"a": 1.5}


def test_values_tied_at_the_wanted_rank(spark):
    values = np.r_[np.full(9000, 7.0), np.arange(500) / 100, 8 + np.arange(500) / 100]
    df = spark.createDataFrame([(float(v),) for v in values], "a double")
    for q in (0.02, 0.05, 0.5, 0.95, 0.99):
        assert Q.column_quantiles(df, ["a"], q, bracket_rows=100)["a"] == pytest.approx(np.quantile(values, q), rel=1e-12)


@pytest.mark.parametrize("bracket_rows", [Q.BRACKET_ROWS, 40])
def test_many_ranks_of_many_groups_in_the_same_passes(spark, bracket_rows):
    rng = np.random.default_rng(4)
    groups = {"a": rng.normal(size=2000), "b": np.r_[np.zeros(900), rng.integers(-3, 3, 700)], "c": np.array([2.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    found = Q.ranked_values(df, lambda n: [0, n // 3, n // 2, n // 2 + 1, n - 1, n], grid=20, bracket_rows=bracket_rows)
    assert found.keys() == groups.keys()
    for g, (n, values) in found.items():
        assert n == len(groups[g])
        assert values == {k: np.sort(groups[g])[k] for k in {0, n // 3, n // 2, n // 2 + 1, n - 1} if k < n}
    both = Q.grouped_quantiles(df, 0.1, 0.9, bracket_rows=bracket_rows)
    assert all(both[g] == pytest.approx(np.quantile(vs, [0.1, 0.9]), rel=1e-12) for g, vs in groups.items())


def test_many_spans_need_no_longer_plan_than_one(spark, capsys):
    values = spark.range(1000).selectExpr("'a' AS g", "CAST(id AS double) AS v")
    spans = {i: ("a", 0, 0, float(2 * i), float(2 * i + 1)) for i in range(400)}
    found = Q._within(values, spans)
    assert {(r.g, r.v) for r in found.collect()} == {(i, 2.0 * i + 1) for i in range(400)}
    capsys.readouterr()
    found.explain()
    assert len(capsys.readouterr().out) < 2000
