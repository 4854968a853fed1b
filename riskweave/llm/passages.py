"""Finding passages of benchmark items in documents, by Wu-Manber multi-pattern search.

Every run of ten words of an item is a pattern. A table gives for each block
of bytes how far it lies before the end of the shortest pattern's length in
any pattern, so a search may skip that far. Where it may not skip, the block's
hash selects the patterns to compare, and a direct comparison confirms them.
A text is cut into stretches that are searched side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskweave.llm.common import cut_lineage, small_batches
from riskweave.llm.words import in_blocks, word_lists, words_of
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

ITEM_BYTES = 4_000_000  # of item texts searched for in one pass over the documents
SHORT_PATTERN = 16
STRETCHES = 4_096
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, from the golden ratio


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number; ``text`` ends in at least seven spare bytes."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def _low_bytes(count: np.ndarray | int) -> np.ndarray:
    """Masks for the first ``count`` bytes (1 to 8) of a number."""
    return np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * np.asarray(count, np.uint64))


class Patterns:
    """Shift table and hash buckets for patterns, given as places in ``text``."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, numbers: np.ndarray):
        self.text = text
        self.least = int(lengths.min())
        self.block = min(8, self.least // 2 + 1)
        ends = np.arange(self.block, self.least + 1)
        self.bits = min(22, (16 * len(starts) * len(ends)).bit_length())
        self.shift = np.full(1 << self.bits, len(ends), np.int32)
        blocks = _eights(text)
        for end in ends:
            place = self.place(blocks[starts + (end - self.block)])
            self.shift[place] = np.minimum(self.shift[place], self.least - end)
        order = np.argsort(place, kind="stable")
        self.places = place[order]
        self.starts, self.lengths, self.numbers = starts[order], lengths[order], numbers[order]

    def place(self, blocks: np.ndarray) -> np.ndarray:
        """Where the tables hold what they know of each block."""
        return (((blocks & _low_bytes(self.block)) * MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, pattern number) of every occurrence in the first ``size`` bytes of ``text``.

        The spare bytes after them must be zero and outnumber the longest pattern by eight.
        """
        blocks = _eights(text)
        stretch = size // STRETCHES + 64
        end = np.arange(self.least, size + 1, stretch)
        stop = np.minimum(end + stretch, size + 1)
        ends, places = [end[:0]], [end[:0]]
        while len(end):
            place = self.place(blocks[end - self.block])
            shift = self.shift[place]
            stay = shift == 0
            ends.append(end[stay])
            places.append(place[stay])
            end = end + np.maximum(shift, 1)
            inside = end < stop
            end, stop = end[inside], stop[inside]
        return self._confirmed(blocks, np.concatenate(ends) - self.least, np.concatenate(places))

    def _confirmed(self, blocks: np.ndarray, start: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.searchsorted(self.places, place, "left")
        count = np.searchsorted(self.places, place, "right") - first
        start = np.repeat(start, count)
        pattern = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(start))
        own, compared = _eights(self.text), 0
        done = [(start[:0], pattern[:0])]
        while len(start):
            left = self.lengths[pattern] - compared
            different = blocks[start + compared] ^ own[self.starts[pattern] + compared]
            same = different & _low_bytes(np.minimum(left, 8)) == 0
            done.append((start[same & (left <= 8)], pattern[same & (left <= 8)]))
            start, pattern = start[same & (left > 8)], pattern[same & (left > 8)]
            compared += 8
        start, pattern = map(np.concatenate, zip(*done))
        return start, self.numbers[pattern]


class PassageSearch:
    """Patterns of a block of items (key, text), and the items that hold each."""

    def __init__(self, items: list[tuple], words: int):
        self.keys: list = []
        number: dict = {}
        windows: dict[bytes, int] = {}
        held: set[tuple[int, int]] = set()
        for key, text in items:
            found = words_of(text.encode())
            if not found:
                continue
            item = number.setdefault(key, len(number))
            for at in range(max(1, len(found) - words + 1)):
                window = b" ".join([b"", *found[at : at + words], b""])
                held.add((windows.setdefault(window, len(windows)), item))
        self.keys = list(number)
        pairs = np.array(sorted(held), np.int64).reshape(-1, 2)
        self.item = pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1))
        lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.array([w.count(b" ") - 1 for w in windows], np.int64)
        self.longest = int(lengths.max(initial=0))
        text = np.frombuffer(b"".join(windows) + bytes(8), np.uint8)
        starts, numbers = np.cumsum(lengths) - lengths, np.arange(len(lengths))
        # The shortest pattern bounds every skip, so short patterns are searched for by themselves.
        short = lengths < SHORT_PATTERN
        self.patterns = [Patterns(text, starts[p], lengths[p], numbers[p]) for p in (short, ~short) if p.any()]

    def search(self, lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in texts given as lists of words: (first word, words), and distinct (text, item) pairs.

        Words are numbered through all texts, with one number left free after each text.
        """
        # One space before every word and after the last: the word's number is that of the space before it.
        joined = b"\n".join(b" ".join([b"", *words, b""]) for words in lists)
        text = np.frombuffer(joined + bytes(self.longest + 16), np.uint8)
        found = [p.find(text, len(joined)) for p in self.patterns]
        if not any(len(start) for start, _ in found):
            none = np.zeros(0, np.int64)
            return none, none, none, none
        start, pattern = map(np.concatenate, zip(*found))
        word = np.searchsorted(np.flatnonzero(text == 32), start)
        spaces = np.cumsum([len(words) + 1 for words in lists])
        owner = np.searchsorted(spaces, word, "right")
        pairs = np.unique(np.stack([owner, pattern]), axis=1)
        count = self.first_item[pairs[1] + 1] - self.first_item[pairs[1]]
        at = np.repeat(self.first_item[pairs[1]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs = np.unique(np.stack([np.repeat(pairs[0], count), self.item[at]]), axis=1)
        return word, self.words[pattern], pairs[0], pairs[1]


def _grouped(owner: np.ndarray, texts: int, values: pa.Array) -> pa.ListArray:
    """One list per text, from values in the order of their texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()), values)


def _mark(search: PassageSearch, keys: pa.Array, lists: list[list[bytes]], earlier: pa.StructArray | None) -> pa.Array:
    counts = np.array([len(words) for words in lists], np.int64)
    base = np.cumsum(counts + 1) - counts - 1
    first, words, owner, item = search.search(lists)
    last = first + words
    items = keys.take(pa.array(item))
    if earlier is not None:
        spans, known = earlier.field("spans"), earlier.field("items")
        shift = np.repeat(base, spans.value_lengths().to_numpy())
        first = np.r_[first, spans.flatten().field("start").to_numpy() + shift]
        last = np.r_[last, spans.flatten().field("end").to_numpy() + shift]
        owner = np.r_[owner, np.repeat(np.arange(len(lists)), known.value_lengths().to_numpy())]
        order = np.argsort(owner, kind="stable")
        owner, items = owner[order], pa.concat_arrays([items, known.flatten()]).take(pa.array(order))
    size = int(counts.sum()) + len(lists) + 1
    if len(first):
        inside = np.cumsum(np.bincount(first, minlength=size) - np.bincount(last, minlength=size)) > 0
        edges = np.flatnonzero(np.diff(np.r_[False, inside]))
    else:
        edges = np.zeros(0, np.int64)
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(base, start, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(v - base[text], pa.int32()) for v in (start, end)], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int32()), _grouped(text, len(lists), spans), _grouped(owner, len(lists), items)],
        ["words", "spans", "items"],
    )


def _passages(spark: SparkSession, block: list[tuple], key_type, words: int, *columns: Column) -> Column:
    """The struct of ``find_passages`` for one block of items, joined to what earlier blocks gave."""
    shared = spark.sparkContext.broadcast(PassageSearch(block, words))  # bounded by ITEM_BYTES
    arrow_type = to_arrow_type(key_type)

    def marked(texts: pa.Array, earlier: pa.StructArray | None) -> pa.Array:
        search, done, parts = shared.value, 0, []
        keys = pa.array(search.keys, arrow_type)
        for lists in word_lists(texts):
            before = earlier.slice(done, len(lists)) if earlier is not None else None
            parts.append(_mark(search, keys, lists, before))
            done += len(lists)
        return pa.concat_arrays(parts) if parts else _mark(search, keys, [], None)

    kind = f"struct<words:int,spans:array<struct<start:int,end:int>>,items:array<{key_type.simpleString()}>>"

    @F.arrow_udf(kind)
    def first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield marked(texts, None)

    @F.arrow_udf(kind)
    def later(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            yield marked(texts, earlier)

    return (later if len(columns) > 1 else first)(*columns)


def find_passages(
    docs: DataFrame, items: DataFrame, *, text: str = "text", item_key: str = "item_id", item_text: str = "text",
    words: int = 10, found: str = "found", block_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """``docs`` with a column ``found``: struct(words, spans, items).

    ``words`` counts the text's words, ``spans`` gives the runs of them
    (start, end) that lie in any occurrence of ``words`` consecutive words of an
    item, and ``items`` the keys of the items that have one. An item of fewer
    words counts as a whole; one without any never occurs.

    A null text has no words. Repeated rows of either table count one by one
    and once; items with one key count as one. Items are searched for in
    blocks, each in a pass of its own, whose result is stored for the next.
    """
    spark = docs.sparkSession
    small_batches(spark)
    key_type = items.schema[item_key].dataType
    for number, block in enumerate(in_blocks(items, item_key, item_text, block_bytes)):
        if number:
            docs = cut_lineage(docs)
        columns = [F.col(text), F.col(found)] if number else [F.col(text)]
        docs = docs.withColumn(found, _passages(spark, block, key_type, words, *columns))
    return docs
