"""Bins cut at the tenths of a feature's values, with a bin of their own for missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.quantiles import long_format, ranked_values

MISSING_BIN = -1


def tenth_edges(rows: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """The distinct values that end each tenth of a feature's non-missing values, ascending; at most nine each."""
    tenths = ranked_values(long_format(rows, features), lambda n: [-(-k * n // 10) - 1 for k in range(1, 10)])
    return {f: sorted(set(tenths[f][1].values())) if f in tenths else [] for f in features}


def bin_of(value: Column, edges: Sequence[float]) -> Column:
    """How many edges lie strictly below the value; -1 if it is missing."""
    below = sum((F.when(value > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    return F.when(value.isNull(), MISSING_BIN).otherwise(below)


def bin_pairs(edges: Mapping[str, Sequence[float]]) -> Column:
    """Array of (feature, bin), one element per feature of ``edges``."""
    return F.array(*[
        F.struct(F.lit(feature).alias("feature"), bin_of(F.col(feature), cuts).alias("bin"))
        for feature, cuts in edges.items()
    ])
