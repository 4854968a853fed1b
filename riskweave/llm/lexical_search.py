"""The documents that best match the terms of each query item, from exact counts over all documents.

One pass counts the documents that hold each query term. The next ranks: for
every item, bitmaps of its terms give each document a mask of the terms it
has, documents are grouped by mask, and no document of a mask can score more
than the mask's terms at their largest impact. Masks are evaluated by falling
maximum until it lies below the item's last ranked score, so what is left out
cannot rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskweave.llm.common import small_batches
from riskweave.llm.words import in_blocks, word_lists, words_of
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

ITEM_BYTES = 250_000  # of item texts ranked for in one pass over the documents
CELLS_AT_ONCE = 4_000_000
LENGTH_PERCENT = 90  # of the damping of repeated terms that depends on the document's length


class QueryTerms:
    """The terms of a block of items (key, text), numbered; items with one key share their terms."""

    def __init__(self, items: list[tuple]):
        self.number: dict[bytes, int] = {}
        terms: dict = {}
        for key, text in items:
            terms.setdefault(key, set()).update(
                self.number.setdefault(word, len(self.number)) for word in words_of(text.encode())
            )
        self.keys = [key for key, found in terms.items() if found]
        self.terms = [np.array(sorted(terms[key]), np.int64) for key in self.keys]

    def counts(self, lists: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, words of each text, times each term occurs in each text) for some texts at a time."""
        step = max(1, CELLS_AT_ONCE // max(1, len(self.number)))
        find, unknown = self.number.get, len(self.number)
        for first in range(0, len(lists), step):
            some = lists[first : first + step]
            lengths = np.array([len(words) for words in some], np.int64)
            term = np.fromiter((find(w, unknown) for words in some for w in words), np.int64, int(lengths.sum()))
            cell = term * len(some) + np.repeat(np.arange(len(some)), lengths)
            cells = np.bincount(cell, minlength=(unknown + 1) * len(some))
            yield first, lengths, cells.reshape(unknown + 1, len(some))[:unknown]


def _count_documents(shared) -> callable:
    """(term, documents, words): documents with each term; without a term, all that have words, and their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = shared.value
        holding, documents, total = np.zeros(len(query.number), np.int64), 0, 0
        for batch in batches:
            for lists in word_lists(batch.column("text")):
                for _, lengths, times in query.counts(lists):
                    holding += (times > 0).sum(axis=1)
                    documents += int((lengths > 0).sum())
                    total += int(lengths.sum())
        known = np.flatnonzero(holding)
        columns = [
            pa.array([None, *known.tolist()], pa.int32()), pa.array([documents, *holding[known].tolist()], pa.int64()),
            pa.array([total] + [0] * len(known), pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["term", "documents", "words"])

    return run


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What each term adds to a text's score per unit of its weight; it grows ever slower with the term's count."""
    damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(1, words)
    out = np.zeros(times.shape, np.int64)
    term, text = np.nonzero(times)
    count = times[term, text]
    out[term, text] = 1_000_000_000 * count // (1_000 * count + 8 * damping[text])
    return out


class Ranking:
    """The best texts seen so far for one item, as sorted (-score, no key, key)."""

    def __init__(self, size: int):
        self.size, self.best = size, []

    @property
    def floor(self) -> int:
        """The least score that may still rank."""
        return -self.best[-1][0] if len(self.best) == self.size else 1

    def add(self, weights: np.ndarray, impact: np.ndarray, most: np.ndarray, keys: pa.Array) -> None:
        """Ranks texts by their impacts (terms x texts); ``most`` holds each term's largest one."""
        bits = np.packbits(impact > 0, axis=0)
        bits = np.pad(bits, ((0, -len(bits) % 8), (0, 0)))
        masks = np.ascontiguousarray(bits.T).view(np.uint64)
        if masks.shape[1] == 1:
            masks, group = np.unique(masks[:, 0], return_inverse=True)
        else:
            masks, group = np.unique(masks, axis=0, return_inverse=True)
        present = np.unpackbits(masks.reshape(len(masks), -1).view(np.uint8), axis=1, count=len(weights))
        bound = (present @ (weights * most))[group.ravel()]
        order = np.argsort(-bound, kind="stable")
        at, step = 0, 4 * self.size
        while at < len(order) and bound[order[at]] >= self.floor:
            some = order[at : at + step]
            scores = weights @ impact[:, some]
            chosen = np.flatnonzero(scores >= self.floor)
            if len(chosen) > self.size:
                chosen = chosen[scores[chosen] >= np.partition(scores[chosen], -self.size)[-self.size]]
            if len(chosen):
                found = zip(scores[chosen].tolist(), keys.take(pa.array(some[chosen])).to_pylist())
                self.best = sorted(self.best + [(-score, key is None, key) for score, key in found])[: self.size]
            at, step = at + step, 2 * step


def _rank(shared, key_type: pa.DataType, item_type: pa.DataType, size: int, names: list[str]) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, weights, documents, words = shared.value
        rankings = [Ranking(size) for _ in query.keys]
        for batch in batches:
            done = 0
            for lists in word_lists(batch.column("text")):
                for first, lengths, times in query.counts(lists):
                    impact = impacts(times, lengths, documents, words)
                    most = impact.max(axis=1)
                    keys = batch.column("key").slice(done + first, len(lengths))
                    for ranking, terms in zip(rankings, query.terms):
                        ranking.add(weights[terms], impact[terms], most[terms], keys)
                done += len(lists)
        found = [(item, key, -score) for item, r in zip(query.keys, rankings) for score, _, key in r.best]
        columns = list(zip(*found)) or [(), (), ()]
        types = [item_type, key_type, pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def rank_documents(
    docs: DataFrame, items: DataFrame, count: int = 10, *, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(item key, rank, document key, score): each item's ``count`` best documents with a score above 0.

    A document scores the sum, over the item's distinct terms, of the term's
    weight, which falls with the number of documents that hold it, times an
    impact that grows with the term's count in the document and falls with
    the document's length. Whole numbers make scores the same on every run.
    Equal scores rank by ascending key, null keys last.

    Null texts have no terms. Every row of ``docs`` is ranked, also if its key
    is null or repeats; items with one key count as one, and items without a
    match have no rows. Items are ranked in blocks, each in passes of its own.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type, item_type = docs.schema[key].dataType, items.schema[item_key].dataType
    schema = f"item {item_type.simpleString()}, key {key_type.simpleString()}, score long"
    parts = []
    for block in in_blocks(items, item_key, item_text, ITEM_BYTES):
        query = QueryTerms(block)
        counts = (
            rows.select("text")
            .mapInArrow(_count_documents(spark.sparkContext.broadcast(query)), "term int, documents long, words long")
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
        )
        # One row for each term of the block.
        counted = {r.term: r for r in counts.collect()}
        documents, words = (counted[None].documents, counted[None].words) if counted else (0, 0)
        weights = np.zeros(len(query.number), np.int64)
        for term, row in counted.items():
            if term is not None:
                weights[term] = math.floor(1_000 * math.log((2 * documents + 2) / (2 * row.documents + 1)))
        shared = spark.sparkContext.broadcast((query, weights, documents, words))
        ranked = _rank(shared, to_arrow_type(key_type), to_arrow_type(item_type), count, ["item", "key", "score"])
        parts.append(rows.mapInArrow(ranked, schema))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    best = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best_first))
    return best.where(F.col("rank") <= count).select(
        F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"
    )
