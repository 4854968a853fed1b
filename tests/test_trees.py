"""Ensemble scoring and exact TreeSHAP against hand-computed and brute-force values."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import trees as T
from riskweave.schema import MODEL_FEATURES, MODEL_TREES_SCHEMA

# A hand-made two-tree ensemble: (tree, node, feature, threshold, left, right, value, cover, gain).
SMALL = [
    (0, 0, "late_90", 0.5, 1, 2, None, 100.0, 30.0),
    (0, 1, "utilization", 0.8, 3, 4, None, 90.0, 15.0),
    (0, 2, None, None, None, None, 1.0, 10.0, None),
    (0, 3, None, None, None, None, -1.5, 70.0, None),
    (0, 4, None, None, None, None, -0.5, 20.0, None),
    (1, 0, "debt_to_income", 0.0001, 1, 2, None, 100.0, 5.0),
    (1, 1, None, None, None, None, -0.25, 60.0, None),
    (1, 2, None, None, None, None, 0.25, 40.0, None),
]


def _row(**values):
    x = np.full(len(MODEL_FEATURES), np.nan)
    for k, v in values.items():
        x[MODEL_FEATURES.index(k)] = v
    return x


def test_small_ensemble(spark):
    nodes = spark.createDataFrame(SMALL, MODEL_TREES_SCHEMA)
    ens = T.TreeEnsemble.from_node_table(nodes)
    x = _row(late_90=0.0, utilization=0.9)
    assert T.ensemble_margin(ens.node_arrays(), x[None, :])[0] == pytest.approx(-0.25, abs=1e-15)
    phi = T.tree_shap(ens.shap_tables(), x[None, :])[0]
    expected = np.zeros(len(MODEL_FEATURES))
    expected[MODEL_FEATURES.index("late_90")] = -0.188889
    expected[MODEL_FEATURES.index("utilization")] = 0.738889
    expected[MODEL_FEATURES.index("debt_to_income")] = 0.3
    assert np.allclose(phi, expected, atol=1e-6)
    base = T.base_value(nodes).first()["base_value"]
    assert base == pytest.approx(-1.10, abs=1e-12)
    assert base + phi.sum() == pytest.approx(-0.25, abs=1e-12)
    imp = {r["feature"]: (r["importance"], r["rank"]) for r in T.feature_importance(nodes).collect()}
    assert imp["late_90"][0] == pytest.approx(0.6)
    assert imp["utilization"][0] == pytest.approx(0.3)
    assert imp["debt_to_income"][0] == pytest.approx(0.1)
    assert imp["late_90"][1] == 14 and imp["age"][1] == 1  # zeros first, ties by position
    # The same margin through Spark, with a missing value going right.
    df = spark.createDataFrame([(0.0, 0.9, None)], "late_90 double, utilization double, debt_to_income double")
    cols = {f: F.lit(None).cast("double") for f in MODEL_FEATURES}
    cols.update({c: F.col(c) for c in df.columns})
    got = df.select(ens.margin(cols).alias("m"), ens.margin_expression(cols).alias("e")).first()
    assert got["m"] == pytest.approx(-0.25) and got["e"] == pytest.approx(-0.25)


def _random_tree(rng, n_features, depth, t):
    """A random complete tree that may test one feature twice on a path."""
    rows, counter = [], [0]

    def build(level, cover):
        nid = counter[0]
        counter[0] += 1
        if level == depth or rng.random() < 0.2:
            rows.append((t, nid, None, None, None, None, float(rng.normal()), cover, None))
            return nid
        f = MODEL_FEATURES[rng.integers(0, n_features)]
        share = rng.uniform(0.1, 0.9)
        placeholder = len(rows)
        rows.append(None)
        left = build(level + 1, cover * share)
        right = build(level + 1, cover * (1 - share))
        rows[placeholder] = (t, nid, f, float(rng.normal()), left, right, None, cover, 1.0)
        return nid

    build(0, 100.0)
    return rows


def _brute_force(ens, x, n_features):
    feats = list(range(n_features))

    def expect(tree, nid, subset):
        nd = tree[nid]
        if nd.feature is None:
            return nd.value
        f = MODEL_FEATURES.index(nd.feature)
        if f in subset:
            v = x[f]
            nxt = nd.left if (not np.isnan(v) and v <= nd.threshold) else nd.right
            return expect(tree, nxt, subset)
        lc, rc = tree[nd.left].cover, tree[nd.right].cover
        return (lc * expect(tree, nd.left, subset) + rc * expect(tree, nd.right, subset)) / (lc + rc)

    def v(subset):
        return sum(expect(t, 0, subset) for t in ens.trees)

    n = len(MODEL_FEATURES)
    phi = np.zeros(n)
    for i in feats:
        others = [j for j in feats if j != i]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi, v(set())


def test_tree_shap_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n_features = 5
    rows = [r for t in range(4) for r in _random_tree(rng, n_features, 4, t)]
    ens = T.TreeEnsemble.from_node_table(spark.createDataFrame(rows, MODEL_TREES_SCHEMA))
    tables, arrays = ens.shap_tables(), ens.node_arrays()
    for _ in range(6):
        x = np.full(len(MODEL_FEATURES), np.nan)
        x[:n_features] = rng.normal(size=n_features)
        x[rng.integers(0, n_features)] = np.nan  # one missing value goes right
        phi = T.tree_shap(tables, x[None, :])[0]
        brute, base = _brute_force(ens, x, n_features)
        assert np.allclose(phi, brute, atol=1e-10)
        assert base + phi.sum() == pytest.approx(T.ensemble_margin(arrays, x[None, :])[0], abs=1e-10)


@pytest.mark.parametrize("tabulated", [1, 3])
def test_paths_beyond_the_tables_match_brute_force(spark, monkeypatch, tabulated):
    monkeypatch.setattr(T, "TABULATED_FEATURES", tabulated)
    test_tree_shap_matches_brute_force(spark)


def test_twenty_features_on_one_path():
    names = tuple(f"f{i}" for i in range(20))
    rng = np.random.default_rng(10)
    tree, cover = {}, 1000.0
    for i in range(20):  # each inner node has a leaf on its left and the next node on its right
        share = rng.uniform(0.05, 0.3)
        tree[2 * i] = T.Node(names[i], 0.0, 2 * i + 1, 2 * i + 2, None, cover)
        tree[2 * i + 1] = T.Node(None, None, None, None, float(rng.normal()), cover * share)
        cover *= 1 - share
    tree[40] = T.Node(None, None, None, None, 2.5, cover)
    ens = T.TreeEnsemble([tree], names)
    tables = ens.shap_tables()
    assert sum(a.nbytes for part in tables.values() if isinstance(part, dict) for a in part.values() if hasattr(a, "nbytes")) < 1e6

    members = (np.arange(2**20)[:, None] >> np.arange(20)) & 1 == 1  # every set of features
    size = members.sum(axis=1)
    weight = np.array([math.factorial(s) * math.factorial(19 - s) / math.factorial(20) for s in range(20)] + [0.0])
    for x in rng.normal(0.8, 1, size=(2, 20)):
        value, reach = np.zeros(2**20), np.ones(2**20)
        for i in range(20):
            left = tree[2 * i + 1].cover / tree[2 * i].cover
            goes_left = np.where(members[:, i], float(x[i] <= 0), left)
            value += reach * goes_left * tree[2 * i + 1].value
            reach = reach * (1 - goes_left)
        value += reach * 2.5
        sets = np.arange(2**20)
        expected = [
            (weight[size[without]] * (value[without | 1 << i] - value[without])).sum()
            for i in range(20) for without in [sets[~members[:, i]]]
        ]
        assert np.allclose(T.tree_shap(tables, x[None, :])[0], expected, atol=1e-10)


def test_parts_of_a_tree_are_looked_up_at_once():
    rng = np.random.default_rng(12)
    inner = {i: T.Node(f"f{rng.integers(5)}", float(rng.normal()), 2 * i + 1, 2 * i + 2, None, 1.0) for i in range(15)}
    leaves = {i: T.Node(None, None, None, None, float(rng.normal()), float(rng.integers(1, 9))) for i in range(15, 31)}
    tree = inner | leaves
    for i in reversed(range(15)):
        tree[i].cover = tree[2 * i + 1].cover + tree[2 * i + 2].cover
    ensemble = T.TreeEnsemble([tree], tuple(f"f{i}" for i in range(5)))
    x = rng.normal(size=(50, 5))
    margins = T.ensemble_margin(ensemble.node_arrays(), x)
    for row, margin in zip(x, margins):
        node = 0
        while node < 15:
            node = tree[node].left if row[int(tree[node].feature[1])] <= tree[node].threshold else tree[node].right
        assert margin == tree[node].value
    tables = ensemble.shap_tables()
    assert len(tables["part_tables"]) == 2  # for 16 leaves
    assert np.allclose(T.tree_shap(tables, x).sum(axis=1) + ensemble.expected_value(), margins)
