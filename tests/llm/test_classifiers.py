import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import quality, simhash, toxicity
from riskweave.llm.common import held_out, labelled_sample


def _held_out_accuracy(spark, folder, score, label, threshold):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (
        docs.select("doc_id", score(docs, labels).alias("score")).join(labels, "doc_id").where(held_out("doc_id"))
        .select("score", F.col(label).alias("label")).collect()
    )
    told = np.array([(r.score >= threshold, r.label) for r in rows])
    assert all(0 <= r.score <= 1 for r in rows)
    return [float(np.mean(told[told[:, 1] == v, 0] == v)) for v in (0, 1)]


def test_toxic_documents_are_told_apart(spark, data_root):
    def score(docs, labels):
        return toxicity.toxicity(spark, F.col("text"), toxicity.train(docs, labels))["score"]

    clean, toxic = _held_out_accuracy(spark, f"{data_root}/sf0.1", score, "toxic", 0.5)
    assert clean > 0.98 and toxic > 0.8


def test_junk_is_told_apart(spark, data_root):
    def score(docs, labels):
        return quality.quality(spark, F.col("text"), quality.train(docs, labels))

    junk, good = _held_out_accuracy(spark, f"{data_root}/sf0.1", score, "quality", 0.3)
    assert junk > 0.95 and good > 0.98


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up documents of which some have one sentence with an insult-like word."""
    rng = random.Random(0)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(6)]
        if i % 5 == 0:
            sentences[3] = "you Blargh" + rng.choice(["er", "ish", "s"]) + " " + sentences[3]
        rows.append((i, ". ".join(sentences) + ".", int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    return docs, spark.createDataFrame([(i, y, "x") for i, _, y in rows], "doc_id long, toxic int, text string")


def test_the_offending_sentence_is_found(spark, planted):
    docs, labels = planted
    model = toxicity.train(docs, labels)
    found = docs.select("doc_id", "text", toxicity.toxicity(spark, F.col("text"), model).alias("r"))
    rows = found.select("doc_id", "text", "r.score", toxicity.offending_sentences(F.col("r")).alias("s")).collect()
    for r in rows:
        assert (r.score >= 0.5) == (r.doc_id % 5 == 0)
        assert ["Blargh" in r.text[s.start : s.end] for s in r.s] == [True] * (r.doc_id % 5 == 0)


def test_odd_texts_and_missing_labels(spark, planted):
    docs, labels = planted
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "İ ßẞ. blarghs!"), (2, "x " * 100_000)], "doc_id long, text string")
    for labelled in (labels, labels.limit(0), labels.where("toxic = 0"), labels.withColumn("toxic", F.lit(None).cast("int"))):
        bad = odd.select(toxicity.toxicity(spark, F.col("text"), toxicity.train(docs, labelled))["score"].alias("s")).collect()
        assert len(bad) == 4 and bad[0].s == bad[1].s == 0
        good = odd.select(quality.quality(spark, F.col("text"), quality.train(docs, labelled, label="toxic")).alias("s")).collect()
        assert len(good) == 4 and all(0 <= r.s <= 1 for r in good)
    assert docs.limit(0).select(toxicity.toxicity(spark, F.col("text"), toxicity.train(docs.limit(0), labels))).count() == 0


def test_sample_is_bounded_and_leaves_the_held_out_fifth(spark):
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    drawn = labelled_sample(labels, "doc_id", "toxic", 1_000)
    assert 800 < drawn.count() < 1_200
    assert drawn.where(held_out("key")).count() == 0


def test_one_row_of_each_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [
        (5, base, "a"), (3, base, "b"), (3, base, "b"), (4, base.replace("w7 ", "w8 "), "c"), (None, base, "d"),
        (3, "something else entirely here", "e"), (None, "no key at all here", "f"), (None, "no key at all here", "g"), (9, None, "h"), (8, "", "i"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(False, 3, base), (False, 3, "something else entirely here"), (False, 8, ""), (True, 0, "no key at all here")]
    )
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0
