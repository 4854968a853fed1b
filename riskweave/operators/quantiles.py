"""Exact quantiles and ranked values of many columns, without gathering a column in one place.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, which does not survive a column of billions of rows. Here all wanted
ranks of all groups are found together, by narrowing:

1. one pass counts each group and sketches its values
   (``percentile_approx``, mergeable and of bounded size);
2. the sketch proposes edges close around every wanted rank, and a second pass
   counts the rows between them, which tells exactly where each rank lies;
3. the intervals that hold one are groups of their own from then on; those with
   too many rows are narrowed again, unless they hold a single value;
4. the rows left are counted per distinct value and ranked with a window.

Every pass is a map-side-combined aggregation or a filtered scan, however
many groups and ranks are wanted. Quantiles are interpolated linearly at
position q*(n-1) of the sorted values, counting from 0 (the common "linear"
definition), with repeated values counted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

GRID = 200
ACCURACY = 20_000
BRACKET_ROWS = 2_000_000


def long_format(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(g, v): one row per (column name, non-missing value) of ``columns``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("g"), F.col(c).cast("double").alias("v")) for c in columns]
    )
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull() & ~F.isnan("v"))


def ranked_values(
    values: DataFrame,
    ranks: Callable[[int], Iterable[int]],
    *,
    grid: int = GRID,
    accuracy: int = ACCURACY,
    bracket_rows: int = BRACKET_ROWS,
) -> dict:
    """{group: (rows, {rank: value})} of a long (g, v) table without missing values.

    ``ranks`` gives the wanted ranks, counted from 0, for a group's number of
    rows. The number of groups and ranks must be small (a handful of columns
    or features): the driver keeps an interval for each.
    """
    sizes = {r["g"]: r["n"] for r in values.groupBy("g").agg(F.count("v").alias("n")).collect() if r["n"]}
    wanted = {g: sorted({k for k in ranks(n) if 0 <= k < n}) for g, n in sizes.items()}
    names = {i: g for i, g in enumerate(g for g in wanted if wanted[g])}
    if not names:
        return {g: (n, {}) for g, n in sizes.items()}
    # (group, first rank, rows, lower bound, upper bound) of each open interval; a bound of None is open.
    spans = {i: (g, 0, sizes[g], None, None) for i, g in names.items()}
    while True:
        large = {i: span for i, span in spans.items() if span[2] > bracket_rows and not _single_value(*span[3:])}
        if not large:
            break
        sketches = _within(values, large).groupBy("g").agg(
            F.percentile_approx("v", [i / grid for i in range(grid + 1)], accuracy).alias("qs")
        )
        narrowed = {i: span for i, span in enumerate(spans[s] for s in spans.keys() - large.keys())}
        parts = {}
        for sketch in sketches.collect():
            g, first, n, lo, hi = spans[sketch["g"]]
            edges = set()
            for k in (k - first for k in wanted[g] if first <= k < first + n):
                below = math.floor(grid * (k / n - 1 / accuracy)) - 1
                above = math.ceil(grid * ((k + 1) / n + 1 / accuracy)) + 1
                edges |= {sketch["qs"][i] for i in (below, above) if 0 <= i <= grid}
                # An edge at a value and one just below it set tied rows apart from their neighbours.
                edges.add(math.nextafter(sketch["qs"][round(grid * k / n)], -math.inf))
                edges.add(sketch["qs"][round(grid * k / n)])
            cuts = [lo, *sorted(e for e in edges if (lo is None or e > lo) and (hi is None or e < hi)), hi]
            for low, high in zip(cuts, cuts[1:]):
                parts[len(parts)] = (g, sketch["g"], low, high)
        counts = _within(values, {i: (g, 0, 0, low, high) for i, (g, _, low, high) in parts.items()}).groupBy("g").count()
        rows = {r["g"]: r["count"] for r in counts.collect()}
        start: dict = {}
        for i, (g, parent, low, high) in parts.items():
            first = start.setdefault(parent, spans[parent][1])
            start[parent] = first + rows.get(i, 0)
            if any(first <= k < start[parent] for k in wanted[g]):
                narrowed[len(narrowed)] = (g, first, rows[i], low, high)
        spans = narrowed

    # However many rows tie, the window sees one row per distinct value.
    distinct = _within(values, spans).groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    ranked = distinct.withColumn("end", F.sum("n").over(Window.partitionBy("g").orderBy("v")))
    holds = F.lit(False)
    for i, (g, first, n, _, _) in spans.items():
        own = F.array(*[F.lit(k - first) for k in wanted[g] if first <= k < first + n])
        found = F.exists(own, lambda k: (F.col("end") - F.col("n") <= k) & (k < F.col("end")))
        holds = holds | ((F.col("g") == i) & found)
    out: dict = {g: (n, {}) for g, n in sizes.items()}
    for row in ranked.where(holds).collect():
        g, first, *_ = spans[row["g"]]
        for k in wanted[g]:
            if row["end"] - row["n"] <= k - first < row["end"]:
                out[g][1][k] = row["v"]
    return out


def _single_value(low: float | None, high: float | None) -> bool:
    """True if no two numbers lie above ``low`` and up to ``high``."""
    return None not in (low, high) and math.nextafter(low, math.inf) == high


def _within(values: DataFrame, spans: dict) -> DataFrame:
    """(g, v): the rows of each span, given as (group, first rank, rows, lower bound, upper bound), under its number.

    Spans of a group do not overlap. A value finds its own by binary search, so
    many spans cost hardly more than one.
    """
    bounds: dict = {}
    for g, _, _, low, high in spans.values():
        bounds.setdefault(g, set()).update({low, high} - {None})
    edges = [np.array(sorted(own)) for own in bounds.values()]
    numbers = [np.full(len(own) + 1, -1, np.int32) for own in edges]
    places = {g: i for i, g in enumerate(bounds)}
    for number, (g, _, _, _, high) in spans.items():
        own = places[g]
        numbers[own][-1 if high is None else np.searchsorted(edges[own], high)] = number

    place = F.lit(None).cast("int")
    for g, i in places.items():
        place = F.when(F.col("g") == F.lit(g), i).otherwise(place)
    placed = values.select(place.alias("g"), "v").where("g IS NOT NULL")
    if not any(map(len, edges)):
        only = F.array(*[F.lit(int(own[0])) for own in numbers])
        return placed.select(only[F.col("g")].alias("g"), "v")

    @F.pandas_udf("int")
    def span(groups: pd.Series, vs: pd.Series) -> pd.Series:
        group, v = groups.to_numpy(), vs.to_numpy()
        found = np.empty(len(v), np.int32)
        for i, (own, number) in enumerate(zip(edges, numbers)):
            rows = group == i
            found[rows] = number[np.searchsorted(own, v[rows])]
        return pd.Series(found)

    return placed.select(span("g", "v").alias("g"), "v").where("g >= 0")


def grouped_quantiles(values: DataFrame, *qs: float, **options) -> dict:
    """{group: value} of the exact q-quantile of ``v`` per group ``g``, or {group: (value, ...)} for several ``qs``.

    A group without values is absent. ``options`` are those of ``ranked_values``.
    """
    def ranks(n: int) -> list[int]:
        return [k for q in qs for k in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))]

    out = {}
    for g, (n, found) in ranked_values(values, ranks, **options).items():
        places = [q * (n - 1) for q in qs]
        cuts = tuple(_lerp(found[math.floor(p)], found[math.ceil(p)], p - math.floor(p)) for p in places)
        out[g] = cuts if len(qs) > 1 else cuts[0]
    return out


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation as NumPy's "linear" quantile computes it.

    From the nearer end, so the result is exact at t = 0 and t = 1.
    """
    if t == 0.0:
        return a
    d = b - a
    return b - d * (1.0 - t) if t >= 0.5 else a + d * t


def column_quantiles(df: DataFrame, columns: Sequence[str], q: float, **kw) -> dict[str, float]:
    """Exact q-quantile of each of ``columns`` (nulls and NaN ignored)."""
    return grouped_quantiles(long_format(df, columns), q, **kw)


def approximate_column_quantiles(
    df: DataFrame, columns: Sequence[str], q: float, accuracy: int = 10_000
) -> dict[str, float]:
    """One-pass approximate q-quantiles (rank error about n/accuracy), bounded memory."""
    row = df.agg(
        *[
            F.percentile_approx(F.when(~F.isnan(c), F.col(c)), q, accuracy).alias(c)
            for c in columns
        ]
    ).first()
    return {c: row[c] for c in columns}
