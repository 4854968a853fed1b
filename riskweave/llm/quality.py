"""Quality of documents by a vote of their nearest labelled neighbours.

A document's terms are the shapes of its words (capitals, punctuation,
symbols) and how often a word repeats the one before it, which tell junk from
prose in any language. Weighted counts are reduced to a few latent dimensions
by a singular value decomposition of the labelled documents. Their vectors
are sent to every task, which computes all cosines of its documents with
them, block by block, and lets the nearest vote with their similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import labelled_sample, small_batches, texts_of
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

TERMS = 512
DIMENSIONS = 32
NEIGHBOURS = 15
ROWS_AT_ONCE = 256
SHAPES_KEPT = 200_000
# Capitals become A, digits 0, and small letters and every byte beyond ASCII a.
SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if 97 <= b <= 122 or b > 127 else b
    for b in range(256)
)
RUNS = re.compile(rb"(.)\1+", re.S)


class Terms:
    """Counts of a text's terms; each distinct word shape is simplified once."""

    def __init__(self) -> None:
        self.known: dict[bytes, bytes] = {}

    def count(self, text: str) -> Counter:
        data = text.encode()
        counts: Counter = Counter()
        if len(self.known) > SHAPES_KEPT:
            self.known.clear()
        for shape, n in Counter(data.translate(SHAPE).split()).items():
            term = self.known.get(shape)
            if term is None:
                term = self.known[shape] = RUNS.sub(rb"\1\1", shape)[:12]
            counts[term] += n
        words = data.split()
        repeats = sum(map(eq, words, islice(words, 1, None)))
        if repeats:
            counts[b"repeats the word before"] = repeats
        return counts


def _weights(counts: list[Counter], index: dict[bytes, int]) -> np.ndarray:
    """Shares of the known terms in each text, square-rooted so that rare ones show."""
    out = np.zeros((len(counts), len(index)), np.float32)
    for row, found in zip(out, counts):
        for term, n in found.items():
            at = index.get(term)
            if at is not None:
                row[at] = n
        total = row.sum()
        if total:
            np.sqrt(row / total, out=row)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def train(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
    sample: int = 8_000,
) -> dict:
    """Latent vectors and labels of about ``sample`` labelled documents outside the held-out fifth.

    The sample bounds what is gathered here and sent to every task.
    """
    small_batches(docs.sparkSession)
    chosen = F.broadcast(labelled_sample(labels, key, label, sample))

    @F.arrow_udf("map<binary,int>")
    def terms(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Terms()
        for batch in texts:
            found = [counter.count(t).most_common(TERMS) for some in texts_of(batch) for t in some]
            yield pa.array(found, pa.map_(pa.binary(), pa.int32()))

    examples = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    found = examples.select("label", terms("text").alias("terms")).toArrow()
    counts = [Counter(dict(t)) for t in found.column("terms").to_pylist()]
    known = np.array(found.column("label").to_pylist(), np.float32)
    spread = Counter(term for c in counts for term in c)
    index = {term: i for i, (term, _) in enumerate(sorted(spread.items(), key=lambda t: (-t[1], t[0]))[:TERMS])}
    if not index:
        return {"index": {}, "share": float(known.mean()) if len(known) else 0.5}
    rarity = np.log((1 + len(counts)) / (1 + np.array([spread[t] for t in index]))).astype(np.float32) + 1
    weighted = _unit(_weights(counts, index) * rarity)
    _, axes = np.linalg.eigh(weighted.T @ weighted)  # right singular vectors, the strongest last
    projection = rarity[:, None] * axes[:, ::-1][:, :DIMENSIONS]
    vectors = _unit(_weights(counts, index) @ projection).astype(np.float32)
    return {
        "index": index, "projection": projection.astype(np.float32), "vectors": vectors, "labels": known,
        "share": float(known.mean()),
    }


def vote(model: dict, counts: list[Counter]) -> np.ndarray:
    """Similarity-weighted share of label 1 among each document's nearest labelled vectors."""
    out = np.full(len(counts), model["share"])
    if not model["index"]:
        return out
    k = min(NEIGHBOURS, len(model["labels"]))
    for start in range(0, len(counts), ROWS_AT_ONCE):
        rows = _weights(counts[start : start + ROWS_AT_ONCE], model["index"]) @ model["projection"]
        told = np.flatnonzero(np.abs(rows).sum(axis=1) > 0)
        cosine = _unit(rows[told]).astype(np.float32) @ model["vectors"].T
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(np.float64)
        total = weight.sum(axis=1)
        share = (weight * model["labels"][nearest]).sum(axis=1) / np.maximum(total, 1e-12)
        out[start + told] = np.where(total > 0, share, model["share"])
    return np.clip(out, 0, 1)


def quality(spark: SparkSession, text: Column, model: dict) -> Column:
    """How likely a text has label 1, from 0 to 1. A null or empty text gets the labelled documents' mean."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Terms()
        for batch in texts:
            scores = [vote(shared.value, [counter.count(t) for t in some]) for some in texts_of(batch)]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text)
