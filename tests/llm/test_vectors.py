import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import vector_copies, vector_search
from riskweave.llm.vectors import random_rotation, unit

SCHEMA = "vec_id long, embedding array<float>, label string, id int"


def _rows(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 0) for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors():
    """Made-up clusters of several sizes and widths, loose vectors, copies and unusable rows."""
    rng = np.random.default_rng(4)
    out = list(rng.standard_normal((1500, 32)))
    for size, width in [(2, 0.05), (5, 0.1), (40, 0.25), (90, 0.3), (700, 0.02)]:
        centre = rng.standard_normal(32)
        out += [centre + width * rng.standard_normal(32) for _ in range(size)]
    out += [out[3]] * 4 + [out[3] * 2]
    order = rng.permutation(len(out))
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 7]
    return [out[i] for i in order] + odd


def _usable(vectors):
    return [
        i for i, v in enumerate(vectors)
        if v is not None and len(v) == 32 and all(x is not None and np.isfinite(x) for x in v) and any(v)
    ]


def test_links_equal_brute_force(spark, vectors):
    got = {r.vec_id: r for r in vector_copies.link_near_copies(spark.createDataFrame(_rows(vectors), SCHEMA)).collect()}
    assert len(got) == len(vectors)
    use = _usable(vectors)
    x = unit(np.array([vectors[i] for i in use], np.float32).astype(float))
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(use))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(use)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    found = np.array([got[i].n_links for i in use])
    assert (found <= linked.sum(axis=1)).all()  # never a link below the threshold
    assert found.sum() >= 0.98 * linked.sum()
    assert np.mean([got[i].component_id == use[label[at]] for at, i in enumerate(use)]) > 0.995
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    for i in set(got) - set(use):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_pairs_at_the_threshold_are_linked(spark):
    rng = np.random.default_rng(8)
    x = unit(rng.standard_normal((2000, 64)))
    across = rng.standard_normal((2000, 64))
    across = unit(across - (across * x).sum(axis=1, keepdims=True) * x)
    pairs = np.concatenate([x, 0.901 * x + np.sqrt(1 - 0.901**2) * across])
    got = vector_copies.link_near_copies(spark.createDataFrame(_rows(pairs), SCHEMA)).collect()
    assert np.mean([r.component_id == r.vec_id % 2000 and r.n_links == 1 for r in got]) > 0.99


def test_links_that_codes_rule_out_are_counted_where_found(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "ERRORS", -0.5)  # rules out many true links
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.standard_normal((500, 64)), 4, axis=0)
    x = unit(centres + 0.3 * rng.standard_normal((2000, 64)))
    got = vector_copies.link_near_copies(spark.createDataFrame(_rows(x), SCHEMA)).collect()
    linked = x.astype(np.float32).astype(float)
    linked = unit(linked) @ unit(linked).T >= 0.9
    members = {}
    for r in got:
        assert r.n_links < linked[r.vec_id].sum()
        members.setdefault(r.component_id, []).append(r.n_links)
    assert sum(len(m) > 1 for m in members.values()) > 100
    assert all(min(m) > 0 for m in members.values() if len(m) > 1)


def test_code_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(0)
    x, y = unit(rng.standard_normal((3000, 64))), rng.standard_normal((3000, 64))
    y = unit(x * 0.8 + y * 0.1)
    true = (x * y).sum(axis=1)
    estimates, inside = [], []
    for seed in range(4):
        rotation = random_rotation(64, seed)
        bits, factor, _ = vector_copies.encode(x, rotation)
        _, _, small = vector_copies.encode(y, rotation)
        upper = np.array([vector_copies.upper_bounds(bits[i : i + 1], factor[i : i + 1], small[i : i + 1])[0, 0] for i in range(3000)])
        error = vector_copies.ERRORS * np.sqrt((1 - factor**2) / factor**2 / 63) + 0.01
        estimates.append(upper - error - true)
        inside.append(upper >= true)
    assert abs(np.mean(estimates)) < 0.005
    assert np.mean(inside) > 0.999


def test_search_finds_the_nearest(spark, vectors):
    df = spark.createDataFrame(_rows(vectors), SCHEMA)
    rows = vector_search.nearest_vectors(df.where(F.col("vec_id") % 5 == 0), df, 5).collect()
    use = _usable(vectors)
    x = unit(np.array([vectors[i] for i in use], np.float32).astype(float))
    hits = total = 0
    by_query = {}
    for r in rows:
        by_query.setdefault(r.query_id, []).append(r)
    queries = [at for at, i in enumerate(use) if i % 5 == 0]
    assert set(by_query) == {use[at] for at in queries}
    for at in queries:
        score = (x * x[at]).sum(axis=1)
        score[at] = -2
        best = np.lexsort((use, -score))[:5]
        got = sorted(by_query[use[at]], key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, len(got) + 1))
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        place = {i: p for p, i in enumerate(use)}
        assert all(abs(r.score - score[place[r.vec_id]]) < 1e-12 for r in got)
        hits += len({r.vec_id for r in got} & {use[b] for b in best})
        total += 5
    assert hits / total >= 0.9


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame(_rows([[1, 0], [1, 0.1], [0, 1]]), SCHEMA)
    got = vector_search.nearest_vectors(few, few, 5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)]
    assert {r.component_id for r in vector_copies.link_near_copies(few).collect()} == {0, 2}
    none = few.limit(0)
    assert vector_search.nearest_vectors(none, none, 5).count() == 0
    assert vector_copies.link_near_copies(none).count() == 0
