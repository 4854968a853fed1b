"""What searches over embedding vectors share: valid rows, rotations, and rows that arrive group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)


def valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector as array<double>) of the rows whose vector has a direction.

    Null and zero vectors and ones with null, NaN or infinite components are
    left out, as are vectors of another length than most.
    """
    v = F.col("vector")
    unusable = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        v.isNotNull() & ~unusable & F.exists(v, lambda x: x != 0)
    )
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (lengths.n if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column in which all lists have one length."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    """Each row divided by its length; scaled first, so that very large and very small numbers keep theirs."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of unit vectors ``a`` with the same row of ``b``; equal rows give equal results anywhere."""
    return (a * b).sum(axis=1)


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def groups_in_order(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys``, from batches sorted by them. Holds one group and one batch at a time."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        columns = [table.column(k).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        bounds = [0, *change.tolist(), len(table)]
        if held and any(held[-1].column(k)[0] != table.column(k)[0] for k in keys):
            yield pa.concat_tables(held)
            held = []
        for start, end in zip(bounds, bounds[1:]):
            held.append(table.slice(start, end - start))
            if end < len(table):
                yield pa.concat_tables(held)
                held = []
    if held:
        yield pa.concat_tables(held)
