"""Near copies of documents by 64-bit SimHash fingerprints and covering bit masks.

Two fingerprints within ``radius`` differing bits must agree wholly under one
of a few masks: give every bit position a non-zero vector of radius + 1 bits
and let mask v keep the positions whose vector has an odd product with v. The
at most ``radius`` differing positions span fewer dimensions than the vectors
have, so some v is orthogonal to all of them and its mask hides every
difference. Fingerprints that agree under a mask are compared directly; no
pair within the radius is missed.

Copies share a fingerprint and are one node of the search. Where very many
different fingerprints agree under a mask, they are not compared pair by pair
but meet at the points half way between them, which is exact as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import cut_lineage, small_batches
from riskweave.llm.components import connected_components
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

BITS = 64
SHINGLES_AT_ONCE = 65_536
PAIRED_UP_TO = 32


def text_fingerprint(text: str, words: int) -> int:
    """SimHash of the XXH64 (seed 42) of every run of ``words`` words, as a signed 64-bit number.

    A-Z are lower-cased and words are split at ASCII white space. A text of
    fewer words is one run; a text without words has fingerprint 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    runs = max(1, len(parts) - words + 1)
    starts = np.r_[0, ends[: runs - 1] + 1].tolist()
    ends = ends[-runs:].tolist()
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, runs, SHINGLES_AT_ONCE):
        spans = zip(starts[i : i + SHINGLES_AT_ONCE], ends[i : i + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > runs, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The fingerprint of a text column; null counts as an empty text."""

    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([text_fingerprint(t.as_py() or "", words) for t in batch], pa.int64())

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """2^(radius + 1) - 1 masks; any ``radius`` bit positions are all hidden by at least one."""
    n = 2 ** (radius + 1) - 1
    vectors = [1 + i % n for i in range(BITS)]
    return [
        _signed(sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)) for v in range(1, n + 1)
    ]


def _points_within(fingerprints: DataFrame, radius: int) -> DataFrame:
    """(fp, point, steps): every fingerprint with all points at most ``radius`` bits away."""
    flips = [(0, 0)] + [
        (_signed(sum(1 << i for i in at)), n) for n in range(1, radius + 1) for at in combinations(range(BITS), n)
    ]
    choices = F.explode(F.array(*[F.struct(F.lit(f).alias("flip"), F.lit(n).alias("steps")) for f, n in flips]))
    return fingerprints.select("fp", choices.alias("c")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("c.flip")).alias("point"), "c.steps"
    )


def close_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that join all distinct ``fp`` within ``radius`` bits of each other, directly or through others."""
    under_masks = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(radius)]))
    rows = fingerprints.select("fp", under_masks.alias("mask", "kept"))
    sizes = rows.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = cut_lineage(rows.join(sizes, ["mask", "kept"]))

    few = met.where(F.col("n") <= PAIRED_UP_TO).drop("n")
    pairs = (
        few.withColumnRenamed("fp", "a")
        .join(few.withColumnRenamed("fp", "b"), ["mask", "kept"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
        .select("a", "b")
    )
    # Two fingerprints are within the radius exactly if some point is at most
    # half the radius (rounded down) from one and half (rounded up) from the other.
    crowded = met.where(F.col("n") > PAIRED_UP_TO).select("fp").distinct()
    points = _points_within(crowded, (radius + 1) // 2)
    nearest = points.where(F.col("steps") <= radius // 2).groupBy("point").agg(F.min("fp").alias("b"))
    through_points = points.join(nearest, "point").where("fp != b").select(F.col("fp").alias("a"), "b")
    return pairs.union(through_points)


def _grouped(docs: DataFrame, key: str, text: str, words: int, max_bits: int) -> DataFrame:
    """(key, content, fp, root, component_id) of every row; ``root`` names its group, ``content`` its text."""
    small_batches(docs.sparkSession)
    marked = cut_lineage(
        docs.select(
            F.col(key).alias("key"), F.xxhash64(text).alias("content"), fingerprint(F.col(text), words).alias("fp")
        )
    )
    nodes = marked.groupBy("fp").agg(F.min("key").alias("first"))
    found = connected_components(close_fingerprints(nodes.select("fp"), max_bits))
    rooted = nodes.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def near_copy_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key that can be reached over links of at
    most ``max_bits`` differing bits, the row's own included; it is null only
    where every key of the group is null. Rows that repeat a key are treated
    one by one. Other columns are not read.
    """
    return _grouped(docs, key, text, words, max_bits).select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest key, null keys last."""
    rows = cut_lineage(_grouped(docs, key, text, words, max_bits).select("key", "content", "root"))
    row = F.struct(F.col("key").isNull().alias("unnamed"), "key", "content")
    first = rows.groupBy("root").agg(F.min(row).alias("first"))
    extra = rows.join(first, "root").where(~row.eqNullSafe(F.col("first"))).select("key", "content").distinct()
    same = docs[key].eqNullSafe(extra["key"]) & (F.xxhash64(docs[text]) == extra["content"])
    kept = docs.join(extra, same, "left_anti")
    repeated = rows.groupBy("key", "content").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates([key, text])
