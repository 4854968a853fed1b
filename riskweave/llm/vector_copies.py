"""Near copies among embedding vectors, by binary codes of randomly rotated vectors.

A rotated unit vector x is stored as the signs of its components and one
correction factor, f = <signs, x> / sqrt(d). For any other unit vector y,
<signs, y> / (f sqrt(d)) estimates <x, y> without bias, and its error stays
within a few times sqrt((1 - f^2) / f^2 / (d - 1)). Pairs whose upper bound is
below the threshold are dropped by their codes alone; only rows with a pair
that might reach it bring their whole vectors for exact cosines.

Pairs are looked for among codes that agree in a sample of their bits, in as
many samples ("tables") as a pair at the threshold needs to be found. Equal
vectors are one node of the search. Crowded cells are cut into blocks that
meet pairwise in separate tasks, which return counts and joining links, never
pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import cut_lineage
from riskweave.llm.components import connected_components
from riskweave.llm.vectors import groups_in_order, matrix, random_rotation, unit, valid_vectors
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

MISSED = 0.001  # share of pairs exactly at the threshold that no table may bring together
ERRORS = 3.5  # width of the confidence bound, in standard errors
CELL_ROWS = 256  # expected rows of a cell; larger cells need fewer tables but more comparisons
BLOCK_ROWS = 512
CELL = ["table", "cell", "low", "high"]


def bit_samples(dimensions: int, rows: int, threshold: float) -> np.ndarray:
    """(tables, bits): the code bits that make up each table's cell number.

    Codes of a few bits say too little to sample; then all rows are one cell.
    """
    bits = min(dimensions // 2, max(4, math.ceil(math.log2(max(2, rows) / CELL_ROWS)))) if dimensions >= 16 else 0
    rng = np.random.default_rng(11)
    # The number of differing bits varies from pair to pair; average over it.
    apart = math.acos(threshold) / math.pi
    ways = np.array([math.comb(dimensions, n) * apart**n * (1 - apart) ** (dimensions - n) for n in range(dimensions + 1)])
    meet = np.array([math.comb(dimensions - n, bits) / math.comb(dimensions, bits) for n in range(dimensions + 1)])
    tables = 1
    while (ways * (1 - meet) ** tables).sum() > MISSED:
        tables += 1
    return np.stack([rng.permutation(dimensions)[:bits] for _ in range(tables)])


def encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits, correction factors, and the rotated vectors as 8-bit numbers, which only their direction matters of."""
    rotated = unit(vectors) @ rotation
    factor = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    small = np.rint(rotated * (127 / np.abs(rotated).max(axis=1, keepdims=True))).astype(np.int8)
    return rotated > 0, factor, small


def upper_bounds(bits: np.ndarray, factor: np.ndarray, others: np.ndarray) -> np.ndarray:
    """(rows, others): what the cosine of a coded row and another row's 8-bit vector may be at most."""
    d = bits.shape[1]
    direction = unit(others.astype(np.float32)).astype(np.float32)
    estimate = (np.where(bits, 1, -1).astype(np.float32) @ direction.T) / (factor[:, None] * math.sqrt(d))
    error = ERRORS * np.sqrt((1 - factor**2) / factor**2 / max(1, d - 1)) + 0.01
    return estimate + error[:, None]


def _in_blocks(cells: DataFrame) -> DataFrame:
    """Rows (table, cell, id, ...) with the pair of blocks each meets in, cells of one row left out."""
    sizes = cells.groupBy("table", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    return (
        cells.join(sizes, ["table", "cell"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("n", "other")
    )


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks that meet; one block meets itself."""
    block = group.column("block").to_numpy()
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    return np.flatnonzero(block == low), np.flatnonzero(block == high)


def _component_labels(linked: np.ndarray) -> np.ndarray:
    """The smallest row number reachable from each row of a symmetric matrix of links."""
    n = len(linked)
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def link_near_copies(
    rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``rows``.

    Rows are linked if the cosine of their vectors is at least ``threshold``
    (between 0 and 1). ``n_links`` counts the other rows linked directly;
    ``component_id`` is the smallest key reachable over links, the row's own
    included, and ``kept`` tells whether it is the row's own. Vectors without
    a direction (see ``valid_vectors``) link with nothing.
    """
    valid = valid_vectors(rows, key, vector)
    nodes = cut_lineage(
        valid.groupBy("vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    count = nodes.count()
    found = nodes.select(F.size("vector").alias("d")).first()
    d = found.d if found else 1
    rotation, samples = random_rotation(d, seed=7), bit_samples(d, count, threshold)
    weights = 1 << np.arange(samples.shape[1])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            bits, factor, small = encode(matrix(batch.column("vector")), rotation)
            cells = (bits[:, samples] @ weights).ravel()  # one per table and row
            n, tables = len(batch), len(samples)
            packed = np.packbits(bits, axis=1, bitorder="little")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column("id").to_numpy(), tables)),
                    pa.array(np.tile(np.arange(tables, dtype=np.int32), n)), pa.array(cells.astype(np.int64)),
                    pa.array([r.tobytes() for r in packed for _ in range(tables)], pa.binary()),
                    pa.array(np.repeat(factor, tables)),
                    pa.array([r.tobytes() for r in small for _ in range(tables)], pa.binary()),
                ],
                ["id", "table", "cell", "code", "factor", "small"],
            )

    def maybe_close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with a pair in their cell that may reach the threshold."""
        for group in groups_in_order(batches, CELL):
            left, right = _sides(group)
            codes = np.frombuffer(b"".join(group.column("code").to_pylist()), np.uint8).reshape(len(group), -1)
            bits = np.unpackbits(codes, axis=1, count=d, bitorder="little").astype(bool)
            small = np.frombuffer(b"".join(group.column("small").to_pylist()), np.int8).reshape(len(group), d)
            factor = group.column("factor").to_numpy()
            near = upper_bounds(bits[left], factor[left], small[right]) >= threshold
            near &= upper_bounds(bits[right], factor[right], small[left]).T >= threshold
            near &= left[:, None] != right[None, :]
            chosen = np.union1d(left[near.any(axis=1)], right[near.any(axis=0)])
            if len(chosen):
                yield from group.select([*CELL, "block", "id", "code", "factor", "small"]).take(chosen).combine_chunks().to_batches()

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, links, other, chance): exact links of each row counted in this cell, and a row of its component here.

        Links by chance, of pairs that the codes rule out and other partners brought here, come one by one.
        """
        for group in groups_in_order(batches, CELL):
            left, right = _sides(group)
            n = len(group)
            x = unit(matrix(group.column("vector").combine_chunks()))
            codes = np.frombuffer(b"".join(group.column("code").to_pylist()), np.uint8).reshape(n, -1)
            bits = np.unpackbits(codes, axis=1, count=d, bitorder="little").astype(bool)
            linked = np.zeros((n, n), bool)
            linked[np.ix_(left, right)] = x[left] @ x[right].T >= threshold
            linked |= linked.T
            np.fill_diagonal(linked, False)
            small = np.frombuffer(b"".join(group.column("small").to_pylist()), np.int8).reshape(n, d)
            near = upper_bounds(bits, group.column("factor").to_numpy(), small) >= threshold
            near &= near.T
            # A pair that met in an earlier table was counted there, if the codes let it through.
            table = group.column("table")[0].as_py()
            cells = bits[:, samples[:table]] @ weights if table else np.zeros((n, 0), np.int64)
            a, b = np.nonzero(linked & near)
            new = ~(cells[a] == cells[b]).any(axis=1)
            copies = group.column("copies").to_numpy()
            links = np.bincount(a[new], copies[b[new]], n).astype(np.int64)
            ids, label = group.column("id").to_numpy(), _component_labels(linked)
            told = np.flatnonzero((links > 0) | (label != np.arange(n)))
            a, b = np.nonzero(linked & ~near)
            if len(told) or len(a):
                columns = [(ids[told], ids[a]), (links[told], copies[b]), (ids[label[told]], ids[b])]
                columns.append((np.zeros(len(told), bool), np.ones(len(a), bool)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in columns], ["id", "links", "other", "chance"]
                )

    coded = nodes.mapInArrow(code, "id long, table int, cell long, code binary, factor double, small binary")
    candidates = (
        _in_blocks(coded).repartition(*CELL).sortWithinPartitions(*CELL)
        .mapInArrow(
            maybe_close,
            "table int, cell long, low int, high int, block int, id long, code binary, factor double, small binary",
        )
    )
    exact = cut_lineage(
        candidates.join(nodes.select("id", "vector", "copies"), "id").repartition(*CELL).sortWithinPartitions(*CELL)
        .mapInArrow(close, "id long, links long, other long, chance boolean")
    )
    counted = exact.where("not chance").union(exact.where("chance").distinct())
    links = counted.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(exact.select(F.col("id").alias("a"), F.col("other").alias("b")))
    rooted = (
        nodes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("root", F.coalesce("component", "id"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    told = rooted.join(smallest, "root").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    own = F.coalesce("component_id", "id")
    return (
        rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        .join(told, "vector", "left")
        .select(
            F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"),
            own.eqNullSafe(F.col("id")).alias("kept"),
        )
    )
