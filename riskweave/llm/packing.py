"""Packing tokenised documents into training sequences of one length.

Vector bin packing: a sequence has room for so many tokens, segments and
loss-bearing tokens, and each open document asks for some of all three. The
document with the largest dot product of room and demand goes next, which
favours what uses the scarce dimensions in proportion. When nothing fits
whole, the best candidate is cut to fill the gap.

Every task packs the rows it reads, so nothing is shuffled. Only a task's
last sequences, or ones that ran out of segments, can be short; they are cut
into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import small_batches, texts_of
from riskweave.llm.word_tokens import WordTokenizer
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

DOCUMENTS_OPEN = 512
PIECES_AT_ONCE = 4_096


def pack(
    examples: Iterable[tuple], length: int, max_segments: int, max_loss: int
) -> Iterator[list[tuple]]:
    """Sequences, as lists of (example, start, tokens), from examples (example, tokens, loss-bearing tokens).

    The loss-bearing tokens of an example are its last ones, as an answer
    follows its prompt. Every token lies in exactly one piece, and every
    sequence is full or has a power of two of tokens.
    """
    if min(length, max_segments, max_loss) < 1:
        raise ValueError("every limit must be at least 1")
    limits = np.array([length, max_segments, max_loss], float)
    held: list = [None] * DOCUMENTS_OPEN
    sizes = np.zeros(DOCUMENTS_OPEN, np.int64)
    left = np.zeros((DOCUMENTS_OPEN, 3))  # tokens to place, one segment, loss-bearing tokens among them
    free = list(range(DOCUMENTS_OPEN))

    def fill() -> list[tuple]:
        room, pieces = limits.copy(), []
        while room[0] > 0 and room[1] > 0:
            tokens, _, loss = left.T
            # What there is room for of each document: its prompt, and as much of its answer as may bear loss.
            taken = np.minimum(np.minimum(tokens, room[0]), tokens - loss + room[2])
            score = (left / limits) @ (room / limits)
            whole = (taken == tokens) & (tokens > 0)
            alone = taken == length
            wanted = alone if alone.any() else whole if whole.any() else taken > 0
            if not wanted.any():
                break
            slot = int(np.where(wanted, score, -1.0).argmax())
            count = int(taken[slot])
            pieces.append((held[slot], int(sizes[slot] - tokens[slot]), count))
            room -= (count, 1, max(0.0, count - (tokens[slot] - loss[slot])))
            rest = tokens[slot] - count
            left[slot] = (rest, rest > 0, min(loss[slot], rest))
            if not rest:
                held[slot] = None
                free.append(slot)
        return pieces

    for example, tokens, loss in examples:
        if not tokens:
            continue
        slot = free.pop()
        held[slot], sizes[slot], left[slot] = example, tokens, (tokens, 1, min(loss, tokens))
        while not free:
            yield from _unpadded(fill(), length)
    while len(free) < DOCUMENTS_OPEN:
        yield from _unpadded(fill(), length)


def _unpadded(pieces: list[tuple], length: int) -> Iterator[list[tuple]]:
    """The sequence itself if it is full, else cut into powers of two, the largest first."""
    total = sum(count for _, _, count in pieces)
    while total:
        size = length if total == length else 1 << (total.bit_length() - 1)
        part, room = [], size
        while room:
            example, start, count = pieces.pop(0)
            part.append((example, start, min(count, room)))
            if count > room:
                pieces.insert(0, (example, start + room, count - room))
            room -= min(count, room)
        yield part
        total -= size


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    loss: str | None = None,
    end_id: int = 1,
    length: int = 2_048,
    max_segments: int = 64,
    max_loss: int = 2_048,
) -> DataFrame:
    """One row per piece: (key, start, length, ids, doc_tokens, sequence_id, offset).

    ``tokenizer`` is a tokenizer definition in JSON; ``end_id`` ends every
    document. ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    numbers, ``start`` its place in the document and ``offset`` that in the
    sequence. ``loss`` names a column with the number of loss-bearing tokens
    at a document's end (null: none; no column: all of them).

    A null text is empty and still has its end id. Rows are packed one by
    one, whether keys repeat or are null; other columns are not read.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    columns = [F.col(key).alias("key"), F.col(text).alias("text")]
    rows = docs.select(*columns, *([F.col(loss).cast("long").alias("loss")] if loss else []))
    schema = (
        f"`{key}` {docs.schema[key].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long"
    )
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(shared.value)

        def examples() -> Iterator[tuple]:
            for batch in batches:
                bearing = batch.column("loss").to_pylist() if loss else None
                encoded = (ids for some in texts_of(batch.column("text")) for ids in encoder.encode(some))
                for i, ids in enumerate(encoded):
                    tokens = len(ids) // 4 + 1
                    yield (batch.column("key")[i], ids + end), tokens, (bearing[i] or 0) if loss else tokens

        def pieces() -> Iterator[tuple]:
            # The task's own number range keeps sequences of different tasks apart.
            first = TaskContext.get().partitionId() << 33
            for number, sequence in enumerate(pack(examples(), length, max_segments, max_loss), first):
                offset = 0
                for (name, ids), start, count in sequence:
                    yield name.as_py(), start, count, ids[4 * start : 4 * (start + count)], len(ids) // 4, number, offset
                    offset += count

        names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        waiting: list[tuple] = []

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, k or key_type) for c, k in zip(zip(*found), kinds)]
            return pa.RecordBatch.from_arrays(columns, names)

        for piece in pieces():
            waiting.append(piece)
            if len(waiting) == PIECES_AT_ONCE:
                yield batch_of(waiting)
                waiting = []
        if waiting:
            yield batch_of(waiting)

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(docs.schema[key].dataType)
    return rows.mapInArrow(run, schema)
