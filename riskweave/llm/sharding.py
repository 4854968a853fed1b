"""Dealing documents into shards of near equal bytes, equal texts together.

Karmarkar-Karp differencing: every group starts as a partial partition with
itself in one part and nothing in the others. The two partial partitions with
the largest spread between their parts are combined, the largest part of one
with the smallest of the other, until one is left. Combining in any order
gives a partition, so tasks first difference their own groups, then a task
differences the results of up to a thousand others, until one is left.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.llm.common import cut_lineage, join_spread
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

GROUPS_PER_BUCKET = 50_000
BUCKETS_AT_ONCE = 1_000
ROWS_PER_CELL = 1_000_000


def difference(sizes: np.ndarray) -> np.ndarray:
    """The part (0 to k - 1) that each row's columns go to, for ``sizes`` (rows, k) of k separate portions each.

    No two portions of a row go to the same part. An indivisible group is a
    row with its size and k - 1 zeros.
    """
    n, k = sizes.shape
    following = np.full(n * k, -1).tolist()  # portions of one part, as linked lists
    heap = []
    for i, row in enumerate(sizes.tolist()):
        parts = sorted(((size, i * k + j, i * k + j) for j, size in enumerate(row)), reverse=True)
        heap.append((parts[-1][0] - parts[0][0], i, parts))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, i, b = heapq.heappop(heap)
        joined = []
        for (size, first, last), (other, then, end) in zip(a, reversed(b)):
            following[last] = then
            joined.append((size + other, first, end))
        joined.sort(reverse=True)
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], i, joined))
    part = np.zeros(n * k, np.int64)
    for _, _, parts in heap:
        for number, (_, at, _) in enumerate(parts):
            while at >= 0:
                part[at] = number
                at = following[at]
    return part.reshape(n, k)


def shard_of_buckets(parts: DataFrame, buckets: int, shards: int, at_once: int = BUCKETS_AT_ONCE) -> DataFrame:
    """(bucket, part, shard) from (bucket, part, size) of ``buckets`` partial partitions numbered from 0.

    Each pass joins up to ``at_once`` partial partitions in a task, so their
    number falls to one within a few passes, however many there are.
    """

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows.pivot(index="joined", columns="shard", values="size").reindex(columns=range(shards)).fillna(0)
        return pd.DataFrame({
            "joined": np.repeat(sizes.index.to_numpy(), shards), "shard": np.tile(np.arange(shards), len(sizes)),
            "into": difference(sizes.to_numpy(np.int64)).ravel(),
        })

    placed = parts.select("bucket", "part", "size", F.col("bucket").alias("joined"), F.col("part").alias("shard"))
    while buckets > 1:
        above = F.floor(F.col("joined") / at_once)
        moves = (
            placed.groupBy("joined", "shard").agg(F.sum("size").alias("size"))
            .groupBy(above.alias("above")).applyInPandas(combine, "joined long, shard long, into long")
        )
        placed = cut_lineage(placed.join(moves, ["joined", "shard"]).select(
            "bucket", "part", "size", above.alias("joined"), F.col("into").alias("shard")
        ))
        buckets = math.ceil(buckets / at_once)
    return placed.select("bucket", "part", "shard")


def shard_of_groups(groups: DataFrame, shards: int) -> DataFrame:
    """(group, n, shard) from (group, n, size), with the shards' total sizes as even as differencing makes them."""
    spark = groups.sparkSession
    # Enough buckets to occupy every task, and more where a bucket would grow too large for one.
    buckets = max(math.ceil(groups.count() / GROUPS_PER_BUCKET), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("group", ignore_index=True)
        portions = np.zeros((len(rows), shards), np.int64)
        portions[:, 0] = rows["size"]
        return rows.assign(part=difference(portions)[:, 0])

    dealt = cut_lineage(
        groups.select("group", "n", "size", F.pmod(F.xxhash64("group"), F.lit(buckets)).alias("bucket"))
        .groupBy("bucket")
        .applyInPandas(deal, "group binary, n long, size long, bucket long, part long")
    )
    parts = cut_lineage(dealt.groupBy("bucket", "part").agg(F.sum("size").alias("size")))  # shards rows a bucket
    return dealt.join(shard_of_buckets(parts, buckets, shards), ["bucket", "part"]).select("group", "n", "shard")


def with_slots(rows: DataFrame, key: str, shard: str = "shard") -> DataFrame:
    """Adds ``slot``: a number from 0 without gaps within each shard.

    Rows are numbered cell by cell, so a shard of any size is spread over many tasks.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = max(8 * tasks, math.ceil(rows.count() / ROWS_PER_CELL))
    placed = rows.withColumn("cell", F.pmod(F.xxhash64(key), F.lit(cells)))
    earlier = Window.partitionBy(shard).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("cell", shard).agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("cell", shard, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("cell", shard).orderBy(key)
    numbered = placed.repartition("cell").withColumn("place", F.row_number().over(within) - 1)
    return (
        numbered.join(first, ["cell", shard])
        .withColumn("slot", (F.col("first") + F.col("place")).cast("long"))
        .drop("cell", "first", "place")
    )


def shard_documents(
    docs: DataFrame, shards: int, *, key: str = "doc_id", text: str = "text", overhead: int = 8
) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row of ``docs``.

    A document's size is its text's UTF-8 bytes plus ``overhead``. Rows with
    equal texts (null counts as empty) share a shard, so one text with more
    than its shard's fair part of all bytes makes that shard larger. Other
    columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.col(key).alias("key"), (F.octet_length(body) + overhead).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"), F.unhex(F.sha2(body, 256)).alias("group"),
        )
    )
    groups = cut_lineage(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")))
    placed = cut_lineage(join_spread(rows, cut_lineage(shard_of_groups(groups, shards)), "group", "n").drop("group"))
    return with_slots(placed, "key").select(
        F.col("key").alias(key), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"
    )
