"""Turns raw documents into training sequences, stage by stage.

Every stage reads what the one before it kept. The first three pass documents
on with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import jobs, quality, simhash, toxicity
from riskweave.llm.common import read_table
from riskweave.session import job_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose labelled neighbours speak for their quality."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality(spark, F.col("text"), model) >= 0.3)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without an offending sentence."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, F.col("text"), model)["score"] < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, words=3, max_bits=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents goes in the training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near copies", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each stage's result is stored below the shared folder."""
    folder = job_dir(spark, "corpus", fresh=True)
    result = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, result, sf_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
