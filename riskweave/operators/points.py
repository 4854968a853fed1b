"""An additive scorecard: points per answer bin, fitted to past outcomes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.binning import MISSING_BIN, bin_of, bin_pairs, tenth_edges
from riskweave.operators.models import fit_logistic_regression
from riskweave.session import cut_lineage

BASE = "base"
CARD_SCHEMA = "feature string, bin int, upper double, n_rows bigint, n_delinquent bigint, evidence double, points double"


def fit_points(history: DataFrame, features: Sequence[str], label: str = "label", C: float = 0.1) -> DataFrame:
    """The fitted scorecard, one row per feature and bin that has rows, and one for the base points.

    A bin's evidence is the logarithm of its share of delinquent rows over its
    share of sound rows, half a row added to each. A logistic regression with
    an L2 penalty weighs the features. ``upper`` is a bin's inclusive upper
    edge, null for the last bin and for that of missing values.
    """
    spark = history.sparkSession
    edges = tenth_edges(history, features)
    bad = F.count_if(F.col(label) == 1)
    counted = history.select(label, F.inline(bin_pairs(edges))).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n_rows"), bad.alias("n_delinquent")
    )
    # At most eleven bins a feature.
    bins = {(r["feature"], r["bin"]): (r["n_rows"], r["n_delinquent"]) for r in counted.collect()}
    if not bins:
        return spark.createDataFrame([], CARD_SCHEMA)
    rows, delinquent = (sum(b[i] for (f, _), b in bins.items() if f == features[0]) for i in (0, 1))
    sound = rows - delinquent
    evidence = {
        place: math.log((d + 0.5) / (delinquent + 0.5) * (sound + 0.5) / (n - d + 0.5)) for place, (n, d) in bins.items()
    }
    names = [f"{f}_evidence" for f in features]
    known = history.select(label, *[
        _value_of_bin(bin_of(F.col(f), edges[f]), {b: e for (g, b), e in evidence.items() if g == f}).alias(name)
        for f, name in zip(features, names)
    ])
    model = fit_logistic_regression(cut_lineage(known), names, C=C, n_rows=rows, tol=1e-12)
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    card = [
        (f, b, edges[f][b] if 0 <= b < len(edges[f]) else None, n, d, evidence[f, b], weights[f] * evidence[f, b])
        for (f, b), (n, d) in bins.items()
    ]
    card = [(f, b, None if upper is None else float(upper), *rest) for f, b, upper, *rest in card]
    return spark.createDataFrame([*card, (BASE, 0, None, rows, delinquent, 0.0, float(model.intercept))], CARD_SCHEMA)


def _value_of_bin(place: Column, values: Mapping[int, float]) -> Column:
    """The value of a row's bin; 0 for a bin that had no rows.

    One lookup, so that the bin is worked out once for each row.
    """
    if not values:
        return F.lit(0.0)
    table = F.array(*[F.lit(float(values.get(b, 0.0))) for b in range(MISSING_BIN, max(values) + 1)])
    return F.coalesce(F.get(table, place - MISSING_BIN), F.lit(0.0))


def points_total(card: DataFrame) -> Column:
    """Log-odds of delinquency under a scorecard of ``fit_points``: its base and the points of each answer's bin.

    A missing answer that the history never lacked gets no points.
    """
    by_feature: dict = {}
    total = F.lit(0.0)
    for r in card.collect():
        if r["feature"] == BASE:
            total = total + F.lit(r["points"])
        else:
            by_feature.setdefault(r["feature"], []).append(r)
    for feature, rows in sorted(by_feature.items()):
        edges = sorted(r["upper"] for r in rows if r["upper"] is not None)
        total = total + _value_of_bin(bin_of(F.col(feature), edges), {r["bin"]: r["points"] for r in rows})
    return total
