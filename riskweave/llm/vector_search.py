"""Nearest neighbours of embedding vectors by an inverted-file index with an adaptive scan of dimensions.

Vectors are listed under their nearest of a few hundred centres, and a query
looks through the lists whose centres are nearest to it. Within a list the
randomly rotated vectors lie in blocks of columns. After each block, what has
been added up of the squared distance is an estimate of the whole, as any
rotated dimensions are a random sample of all; candidates whose estimate is
beyond the query's bound by more than chance explains are given up. The few
that are left get their exact cosine.

A query's bound is the distance of its k-th nearest row in a small sample,
which no final neighbour exceeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.llm.common import cut_lineage
from riskweave.llm.vectors import cosines, matrix, random_rotation, unit, valid_vectors
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

COLUMNS = 8
CERTAINTY = 2.1  # standard errors by which an estimate must exceed the bound
ROWS_PER_CENTRE = 32
BOUND_ROWS = 1_024
QUERY_BLOCK = 1_024
LEAST_BLOCK = 256


def centres_of(sample: np.ndarray, lists: int, seed: int = 5, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``sample`` (unit rows) by k-means on the sphere."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        moved = np.abs(sums).sum(axis=1) > 1e-9
        centres[moved] = unit(sums[moved])
    return centres


def scan(query: np.ndarray, columns: np.ndarray, bound: float) -> np.ndarray:
    """Which of the candidates (one per column) may be within ``bound``, a squared distance, of the query."""
    d = len(query)
    left = np.arange(columns.shape[1])
    partial = np.zeros(len(left))
    for start in range(0, d, COLUMNS):
        block = columns[start : start + COLUMNS]
        gap = (block if len(left) == block.shape[1] else block[:, left]) - query[start : start + COLUMNS, None]
        partial += (gap * gap).sum(axis=0)
        seen = min(d, start + COLUMNS)
        slack = (1 + CERTAINTY / math.sqrt(seen)) ** 2 if seen < d else 1 + 1e-6
        keep = partial * (d / seen) <= bound * slack + 1e-9
        left, partial = left[keep], partial[keep]
        if not len(left):
            break
    return left


def nearest_vectors(
    queries: DataFrame, rows: DataFrame, k: int, *, key: str = "vec_id", vector: str = "embedding",
    lists: int = 256, probed: float = 0.7, sample: int = 8_192,
) -> DataFrame:
    """(query_id, rank, <key>, score): the ``k`` rows found nearest to each query by cosine, ties to the smaller key.

    A row with the query's own key is no candidate. Vectors without a
    direction (see ``valid_vectors``) take no part on either side. The index
    is fitted on about ``sample`` rows and holds every row. ``probed`` is the
    share of lists a query looks through: embeddings without clusters need
    most of them, clustered ones few.
    """
    spark = rows.sparkSession
    stored = cut_lineage(valid_vectors(rows, key, vector))
    n = stored.count()
    drawn = F.pmod(F.xxhash64("id", F.lit("index")), F.lit(1_000_000)) < int(1e6 * min(1.0, sample / max(1, n)))
    found = stored.where(drawn).toArrow().combine_chunks()
    schema = f"query_id {rows.schema[key].dataType.simpleString()}, id {rows.schema[key].dataType.simpleString()}, score double"
    if not len(found):
        return spark.createDataFrame([], schema).selectExpr("query_id", "0 AS rank", f"id AS `{key}`", "score")
    examples = unit(matrix(found.column("vector").combine_chunks()))
    centres = centres_of(examples, max(1, min(lists, len(examples) // ROWS_PER_CENTRE)))
    probes = math.ceil(probed * len(centres))
    known = min(BOUND_ROWS, len(examples) // 8)
    near, near_ids = examples[:known], found.column("id").to_numpy()[:known]
    rotation = random_rotation(examples.shape[1], seed=3)
    d = examples.shape[1]

    @F.arrow_udf("int")
    def list_of(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in vectors:
            x = unit(matrix(batch)) if len(batch) else np.zeros((0, d))
            yield pa.array((x @ centres.T).argmax(axis=1), pa.int32())

    @F.arrow_udf("struct<lists:array<int>,bound:double>")
    def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, vectors in batches:
            x = unit(matrix(vectors)) if len(vectors) else np.zeros((0, d))
            chosen = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :probes]
            close = np.where(ids.to_numpy(zero_copy_only=False)[:, None] == near_ids[None, :], -np.inf, x @ near.T)
            # The largest squared distance between unit vectors is 4.
            bound = 2 - 2 * np.sort(close, axis=1)[:, -k] if known > k else np.full(len(x), 4.0)
            yield pa.StructArray.from_arrays(
                [pa.array(chosen.tolist(), pa.list_(pa.int32())), pa.array(np.minimum(bound, 4.0))], ["lists", "bound"]
            )

    listed = cut_lineage(stored.withColumn("list", list_of("vector")))
    asked = valid_vectors(queries, key, vector).where(F.size("vector") == d)
    asked = cut_lineage(
        asked.withColumn("probe", probe("id", "vector")).select(
            "id", "vector", "probe.bound", F.explode("probe.lists").alias("list")
        )
    )
    # Both sides of a long list are cut into blocks; sizes is at most ``lists`` rows.
    block = max(LEAST_BLOCK, n // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    sizes = F.broadcast(
        listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("row_blocks")).join(
            asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("query_blocks")), "list"
        )
    )

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(sizes, "list").withColumns(
            {own: F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"),
             other: F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))}
        ).drop("row_blocks", "query_blocks")

    def search(questions: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [], [], []
        if len(questions) and len(candidates):
            x = unit(matrix(candidates.column("vector").combine_chunks()))
            q = unit(matrix(questions.column("vector").combine_chunks()))
            columns, turned = np.ascontiguousarray((x @ rotation).T), q @ rotation
            ids, names = candidates.column("id").to_numpy(), questions.column("id").to_numpy()
            for i, bound in enumerate(questions.column("bound").to_numpy()):
                left = scan(turned[i], columns, bound)
                left = left[ids[left] != names[i]]
                score = cosines(x[left], q[i][None, :])
                best = np.lexsort((ids[left], -score))[:k]
                for column, values in zip(out, (np.full(len(best), names[i]), ids[left][best], score[best])):
                    column.append(values)
        columns = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(out, kinds)]
        return pa.table(columns, ["query_id", "id", "score"])

    kinds = [found.schema.field("id").type] * 2 + [pa.float64()]
    cells = ["list", "row_block", "query_block"]
    pairs = (
        spread(asked, "query_block", "row_block").groupBy(*cells)
        .cogroup(spread(listed, "row_block", "query_block").groupBy(*cells))
        .applyInArrow(search, schema)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
