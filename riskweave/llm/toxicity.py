"""Toxicity of documents, learnt from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences and is toxic if
any of them is. A logistic model scores each sentence by its telling words
and word beginnings, and noisy-or joins the scores: a document is clean only
if every sentence is. The gradient of the documents' likelihood then moves
the weight of the sentences that explain a label, so the model learns which
sentences offend without ever being shown one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import cut_lineage, labelled_sample, small_batches, texts_of
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

FEATURES = 2_048
EVIDENCE = 14.0  # least log-likelihood ratio of a clue: by chance, about one in a million has it
STEPS = 400
WORDS_KEPT = 300_000
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+")
SENTENCES = "array<struct<start:int,end:int,score:double>>"


def clues(word: str) -> list[str]:
    """What a word is known by: itself and its first letters, which survive new endings."""
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n)]


class SentenceScorer:
    """Sentences of a text with known clues, and their scores. A sentence without any is no evidence."""

    def __init__(self, model: dict):
        self.index, self.weights, self.bias = model["index"], model["weights"], model["bias"]
        self.known: dict[str, tuple[int, ...]] = {}

    def _of(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= WORDS_KEPT:
                self.known.clear()
            found = self.known[word] = tuple(self.index[c] for c in clues(word) if c in self.index)
        return found

    def evidence(self, text: str) -> list[tuple[int, int, list[int]]]:
        """(start, end, clues) of each sentence that has any."""
        lowered = text.lower()
        telling = {w for w in set(WORD.findall(lowered)) if self._of(w)}
        if not telling:
            return []
        if len(lowered) != len(text):  # a few capitals have longer small letters, which would move the ends
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        out = []
        for m in SENTENCE.finditer(lowered):
            found = {i for w in WORD.findall(m[0]) if w in telling for i in self._of(w)}
            if found:
                out.append((m.start(), m.end(), sorted(found)))
        return out

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The document's score, and its sentences with theirs."""
        clean, sentences = 1.0, []
        for start, end, found in self.evidence(text):
            p = 1 / (1 + np.exp(-(self.bias + self.weights[found].sum())))
            clean *= 1 - p
            sentences.append({"start": start, "end": end, "score": float(p)})
        return float(1 - clean), sentences


def _count_clues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(clue, toxic, clean): documents of the batch with the clue."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update({c for w in set(WORD.findall((text or "").lower())) for c in clues(w)})
        names = list(counts[0].keys() | counts[1].keys())
        columns = [names, [counts[1][c] for c in names], [counts[0][c] for c in names]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["clue", "toxic", "clean"]
        )


def _telling_clues(examples: DataFrame) -> list[str]:
    """The clues that most set toxic documents apart, by the likelihood ratio of their counts."""
    n = {r.label: r.n for r in examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = n.get(1, 0) / max(1, sum(n.values()))
    if not 0 < share < 1:
        return []
    counts = examples.mapInArrow(_count_clues, "clue string, toxic long, clean long").groupBy("clue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean, total = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    ratio = toxic * F.log(toxic / (total * share)) + F.when(
        clean > 0, clean * F.log(clean / (total * (1 - share)))
    ).otherwise(0.0)
    telling = counts.where(toxic > total * share).select("clue", ratio.alias("ratio")).where(F.col("ratio") > EVIDENCE)
    return [r.clue for r in telling.orderBy(F.desc("ratio"), "clue").limit(FEATURES).collect()]


def fit_noisy_or(bags: list[list[list[int]]], labels: list[int], features: int) -> tuple[np.ndarray, float]:
    """Sentence weights and bias that best explain the labels of bags of sentences (lists of clue numbers)."""
    bag = np.array([b for b, sentences in enumerate(bags) for _ in sentences], np.int64)
    sentences = [s for found in bags for s in found]
    row = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    clue = np.array([c for s in sentences for c in s], np.int64)
    toxic = np.array(labels, bool)
    theta = np.r_[np.zeros(features), -1.0]
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        z = theta[-1] + np.bincount(row, theta[clue], len(sentences))
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(-np.bincount(bag, np.logaddexp(0, z), len(bags)))
        # d log-likelihood / dz: -p where the label is clean, p * clean / (1 - clean) where it is toxic.
        pull = np.where(toxic, clean / np.maximum(1 - clean, 1e-9), -1.0)[bag] * p
        gradient = np.r_[np.bincount(clue, pull[row], features), pull.sum()] / max(1, len(bags))
        gradient[:-1] -= 1e-4 * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
    sample: int = 10_000,
) -> dict:
    """A model from about ``sample`` labelled documents outside the held-out fifth.

    Without documents of both labels the model has no clues and calls everything clean.
    """
    small_batches(docs.sparkSession)
    chosen = F.broadcast(labelled_sample(labels, key, label, sample))  # at most about ``sample`` short rows
    examples = cut_lineage(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key").select("text", "label")
    )
    index = {clue: i for i, clue in enumerate(_telling_clues(examples))}
    model = {"index": index, "weights": np.zeros(len(index)), "bias": -1.0}
    if not index:
        return model
    shared = examples.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<array<int>>")
    def bag(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = SentenceScorer(shared.value)
        for batch in texts:
            found = [[s for _, _, s in scorer.evidence(t)] for some in texts_of(batch) for t in some]
            yield pa.array(found, pa.list_(pa.list_(pa.int32())))

    bags = examples.select("label", bag("text").alias("bag")).where(F.size("bag") > 0).toArrow()
    model["weights"], model["bias"] = fit_noisy_or(
        bags.column("bag").to_pylist(), bags.column("label").to_pylist(), len(index)
    )
    return model


def toxicity(spark: SparkSession, text: Column, model: dict) -> Column:
    """struct(score, sentences): how likely a text is toxic, and its sentences with clues and their scores.

    ``start`` and ``end`` are places in the text. A null or empty text, or
    one without clues, scores 0.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<score:double,sentences:{SENTENCES}>")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = SentenceScorer(shared.value)
        sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in texts:
            scored = [scorer.score(t) for some in texts_of(batch) for t in some]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in scored], pa.float64()), pa.array([s for _, s in scored], pa.list_(sentence))],
                ["score", "sentences"],
            )

    return of(text)


def offending_sentences(scored: Column, threshold: float = 0.5) -> Column:
    """The sentences of ``toxicity`` that score at least ``threshold``."""
    return F.filter(scored["sentences"], lambda s: s["score"] >= threshold)
