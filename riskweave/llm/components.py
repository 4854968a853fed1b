"""Connected components of a graph whose edges are rows.

Alternates two steps until nothing changes: every node hands its larger
neighbours the smallest node it knows, then its smaller ones. Both are a
minimum per node (combined before the shuffle) and a join, so a node with
very many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import cut_lineage


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that is not its component's smallest node."""
    a, b = F.col("a"), F.col("b")
    edges = cut_lineage(
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = (
            both.join(smallest, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        smallest = large.groupBy("node").agg(F.min("other").alias("least"))
        small = (
            large.join(smallest, "node")
            .where(F.col("other") != F.col("least"))
            .select("other", "least")
            .union(smallest)
        )
        edges = cut_lineage(small.toDF("high", "low").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
