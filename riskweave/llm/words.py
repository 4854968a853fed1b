"""Words as runs of ASCII letters and digits and of everything beyond ASCII, with only A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskweave.llm.common import ROWS_AT_ONCE
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

BYTES_AT_ONCE = 8_000_000

# What each byte of a UTF-8 text counts as: itself, its small letter, or a space between words.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLDED).split()


def word_lists(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, null ones having none, for as many texts at a time as fit about 8 MB."""
    lists: list[list[bytes]] = []
    size = 0
    for start in range(0, len(texts), ROWS_AT_ONCE):
        for text in texts.slice(start, ROWS_AT_ONCE).cast(pa.large_binary()).to_pylist():
            lists.append(words_of(text or b""))
            size += len(text or b"")
            if size >= BYTES_AT_ONCE:
                yield lists
                lists, size = [], 0
    if lists:
        yield lists


def in_blocks(queries: DataFrame, key: str, text: str, block_bytes: int) -> Iterator[list[Row]]:
    """The distinct rows (key, text) of a table of queries, in blocks of about ``block_bytes`` of text.

    Every block passes through the driver by itself. Rows with one key are in
    the same block; null texts are left out. There is always a first block.
    """
    rows = queries.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for number in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == number).collect()
