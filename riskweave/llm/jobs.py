"""The operators of this package applied to the tables of a data folder.

Every job is a function (spark, data_dir) over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import (
    archives, bpe, extraction, lexical_search, packing, passages, quality, sharding, simhash, toxicity, vector_copies,
    vector_search,
)
from riskweave.llm.common import held_out, read_table
from riskweave.session import job_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes the ids again, and gives digests of both."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(spark, F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, by SimHash over three-word runs."""
    return simhash.near_copy_groups(read_table(spark, data_dir, "documents"), words=3, max_bits=2)


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of ``docs`` went, with a checksum of its ids."""
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as definition:
        pieces = packing.pack_documents(docs, definition.read(), length=2_048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and its sentences that say so."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity(spark, F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        toxicity.offending_sentences(F.col("found")).alias("sentences"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality. Most labelled ones are, so a low score is enough to pass."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.quality(spark, F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives below the shared folder and reads back what each record holds."""
    path = job_dir(spark, "page-archives", fresh=True)
    archives.write_archives(read_table(spark, data_dir, "pages"), path)
    resolved = archives.resolve_revisits(archives.read_archives(spark, path))
    return resolved.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each embedding has, and the group they form."""
    return vector_copies.link_near_copies(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def deal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    dealt = sharding.shard_documents(read_table(spark, data_dir, "documents"), 24)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),  # only sharding by key says where a row goes next
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extraction.extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(rows.where(F.col("vec_id") % 50 == 0), rows, 5)


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the terms of each benchmark item."""
    return lexical_search.rank_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 10
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of ten words from benchmark items, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = passages.find_passages(docs, read_table(spark, data_dir, "benchmark"), words=10)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_sort(F.col("found.items").cast("array<string>"))
    return found.select(
        "doc_id", F.col("found.words").cast("long").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
