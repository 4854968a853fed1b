"""Byte-level byte-pair encoding and decoding of whole texts.

A piece of text is merged with a segment tree over its byte positions. A leaf
holds the merge rank of the pair that starts there, an inner node the smaller
of its children, so the root names the leftmost pair of lowest rank. A merge
changes at most three leaves (the pair, the token it swallowed, the neighbour
before) and the nodes above them. Many short pieces are merged side by side,
one tree per row of an array; a long piece has a tree of its own.

Texts are cut at white space into chunks that encode alike wherever they
stand, and each distinct chunk is encoded once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import small_batches, texts_of
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

# How the vocabulary splits a text before merging; published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.iinfo(np.int32).max
LONG_PIECE = 512
CELLS_AT_ONCE = 131_072
CHARS_AT_ONCE = 4_000_000
CHUNKS_KEPT = 400_000
ENDS_OF_WORDS = frozenset(".,;:!?")
_BEFORE_SPACE_OR_END = re.compile(r" (?:\s|\Z)")


def merge_table(pairs: list[tuple[int, int, int, int]], first: list[int], last: list[int]) -> dict:
    """Arrays for merging, from pairs (left id, right id, rank, merged id).

    ``first`` gives the id of each byte value, ``last`` that of a byte which
    ends its piece. The largest id plus one stands for "no token".
    """
    left, right, rank, merged = np.array(pairs, np.int64).T
    size = int(max(merged.max(), max(first), max(last))) + 2
    keys = left * size + right
    order = np.argsort(keys)
    merged_by_rank = np.zeros(rank.max() + 1, np.int64)
    merged_by_rank[rank] = merged
    # Ranks times positions of a short piece fit 32 bits. The key after the last belongs to no pair.
    return {
        "size": size, "keys": np.r_[keys[order], size * size], "ranks": np.r_[rank[order], 0].astype(np.int32),
        "merged": merged_by_rank.astype(np.int32), "first": np.array(first, np.int32), "last": np.array(last, np.int32),
    }


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a rank file of base64 tokens."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_merges(ranks: dict[bytes, int]) -> dict:
    """The merge table of a rank vocabulary: any two tokens whose joined bytes are a token may merge."""
    pairs = [
        (ranks[token[:i]], ranks[token[i:]], rank, rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    single = [ranks[bytes([b])] for b in range(256)]
    return merge_table(pairs, single, single)


def _leaves(table: dict, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """rank * width + position where the pair may merge, else NO_PAIR; its minimum is the leftmost lowest rank."""
    wanted = left * np.int64(table["size"]) + right
    i = np.searchsorted(table["keys"], wanted)
    return np.where(table["keys"][i] == wanted, table["ranks"][i] * width + at, NO_PAIR)


def merge_rows(table: dict, ids: np.ndarray) -> np.ndarray:
    """Merges every row of ``ids`` (width a power of two); positions without a token hold the "no token" id."""
    n, width = ids.shape
    none = table["size"] - 1
    token = np.full((n, width + 1), none, np.int32)
    token[:, :width] = ids
    after = np.tile(np.arange(1, width + 2, dtype=np.int32), (n, 1))
    before = np.tile(np.arange(-1, width, dtype=np.int32), (n, 1))
    tree = np.full((n, 2 * width), NO_PAIR, np.int32)
    tree[:, width:] = _leaves(table, token[:, :-1], token[:, 1:], np.arange(width, dtype=np.int32), width)
    level = width // 2
    while level:
        tree[:, level : 2 * level] = np.minimum(
            tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2]
        )
        level //= 2
    row = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(row):
        rank, at = np.divmod(tree[row, 1], width)
        gone = after[row, at]
        right, left = after[row, gone], before[row, at]
        token[row, at] = table["merged"][rank]
        token[row, gone] = none
        after[row, at] = right
        before[row, right] = at
        own = _leaves(table, token[row, at], token[row, right], at, width)
        has_left = left >= 0
        left = np.where(has_left, left, at)
        tree[row, width + gone] = NO_PAIR
        tree[row, width + at] = own
        tree[row, width + left] = np.where(
            has_left, _leaves(table, token[row, left], token[row, at], left, width), own
        )
        node = width + np.stack([gone, at, left])
        level = width
        while level > 1:
            node >>= 1
            level >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        row = row[tree[row, 1] != NO_PAIR]
    return token[:, :width]


def merge_long(table: dict, ids: list[int]) -> list[int]:
    """Merges one long piece, with the same tree in plain lists."""
    width = 1 << (len(ids) - 1).bit_length()
    none = table["size"] - 1
    ranks = dict(zip(table["keys"].tolist(), table["ranks"].tolist()))
    merged, size, no_pair = table["merged"].tolist(), table["size"], len(table["merged"]) * width
    token = ids + [none] * (width + 1 - len(ids))
    after, before = list(range(1, width + 2)), list(range(-1, width))

    def leaf(at: int) -> int:
        rank = ranks.get(token[at] * size + token[after[at]])
        return no_pair if rank is None else rank * width + at

    tree = [no_pair] * width + [leaf(i) for i in range(width)]
    for i in range(width - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def put(at: int, value: int) -> None:
        i = width + at
        tree[i] = value
        while i > 1:
            i >>= 1
            tree[i] = min(tree[2 * i], tree[2 * i + 1])

    while tree[1] != no_pair:
        rank, at = divmod(tree[1], width)
        gone = after[at]
        token[at], token[gone] = merged[rank], none
        after[at] = after[gone]
        before[after[at]] = at
        put(gone, no_pair)
        put(at, leaf(at))
        if before[at] >= 0:
            put(before[at], leaf(before[at]))
    return [t for t in token if t != none]


def encode_pieces(table: dict, pieces: list[bytes]) -> list[bytes]:
    """The token ids of each non-empty piece, as little-endian unsigned 32-bit numbers."""
    out = [b""] * len(pieces)
    lengths = np.array([len(p) for p in pieces], np.int64)
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(pieces), np.uint8)
    width = 2
    while width <= LONG_PIECE:
        chosen = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
        step = max(1, CELLS_AT_ONCE // width)
        for block in (chosen[i : i + step] for i in range(0, len(chosen), step)):
            size = lengths[block, None]
            at = np.arange(width)
            byte = data[np.minimum(starts[block, None] + at, len(data) - 1)]
            ids = np.where(at < size - 1, table["first"][byte], table["last"][byte])
            tokens = merge_rows(table, np.where(at < size, ids, table["size"] - 1))
            kept = tokens != table["size"] - 1
            flat = tokens[kept].astype("<u4").tobytes()
            ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
            for i, begin, end in zip(block.tolist(), [0, *ends], ends):
                out[i] = flat[begin:end]
        width *= 2
    for i in np.flatnonzero(lengths > LONG_PIECE).tolist():
        ids = table["first"][np.frombuffer(pieces[i][:-1], np.uint8)].tolist() + [int(table["last"][pieces[i][-1]])]
        out[i] = np.array(merge_long(table, ids), "<u4").tobytes()
    return out


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks it has seen, up to a bounded number.

    ``chunks_of`` cuts a text where no merge can reach across; ``pieces_of``
    splits one chunk into the pieces that are merged separately, which are
    chunks too; ``text_of`` gives the text of such a piece. A chunk of letters
    only is one piece.
    """

    def __init__(
        self,
        table: dict,
        chunks_of: Callable[[str], list],
        pieces_of: Callable[..., list],
        text_of: Callable[..., str] = str,
    ):
        self.table, self.chunks_of, self.pieces_of, self.text_of = table, chunks_of, pieces_of, text_of
        self.known: dict = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        out, group, chars = [], [], 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars >= CHARS_AT_ONCE:
                out += self._encode(group)
                group, chars = [], 0
        return out + self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        rows = [self.chunks_of(text) for text in texts]
        seen = set().union(*rows)
        if len(self.known) + len(seen) > CHUNKS_KEPT:
            self.known = {chunk: self.known[chunk] for chunk in seen if chunk in self.known}
        known = self.known
        fresh = seen.difference(known)
        mixed = {chunk: self.pieces_of(chunk) for chunk in fresh if isinstance(chunk, tuple) or not chunk.isalpha()}
        fresh.difference_update(mixed)
        fresh.update(*mixed.values())
        pieces = list(fresh.difference(known))
        known.update(zip(pieces, encode_pieces(self.table, [self.text_of(piece).encode() for piece in pieces])))
        for chunk, found in mixed.items():
            known[chunk] = b"".join(map(known.__getitem__, found))
        return [b"".join(map(known.__getitem__, row)) for row in rows]


def spaced_chunks(text: str) -> list:
    """Cuts before every space that a word follows; the first chunk, which has no space before it, is in a tuple."""
    chunks = re.split(r" (?=\S)", text) if _BEFORE_SPACE_OR_END.search(text) else text.split(" ")
    chunks[0] = (chunks[0],)
    return chunks


def is_word_and_mark(chunk: str) -> bool:
    """Whether a chunk is letters and one punctuation mark, which are a piece each; spares the slower pattern."""
    return chunk[-1:] in ENDS_OF_WORDS and chunk[:-1].isalpha()


def spaced_text(chunk: str | tuple[str]) -> str:
    """The text that a chunk of ``spaced_chunks`` stands for."""
    return chunk[0] if isinstance(chunk, tuple) else " " + chunk


def id_lists(encoded: list[bytes]) -> pa.Array:
    """array<int> values from encoded ids."""
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids (array<int>) of a text column under a rank vocabulary; null counts as an empty text.

    The vocabulary is sent to the executors once; its size is fixed.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(rank_merges(ranks))

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = regex.compile(SPLIT_PATTERN).findall

        def pieces_of(chunk: str | tuple[str]) -> list:
            if isinstance(chunk, str) and is_word_and_mark(chunk):
                return [chunk[:-1], (chunk[-1],)]
            return [piece[1:] if piece[0] == " " else (piece,) for piece in split(spaced_text(chunk))]

        encoder = ChunkEncoder(shared.value, spaced_chunks, pieces_of, spaced_text)
        for batch in texts:
            yield id_lists([ids for some in texts_of(batch) for ids in encoder.encode(some)])

    return ids(text)


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes (binary) that a column of token ids stands for; null gives no bytes."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def text(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(shared.value, pa.large_binary())
        for batch in lists:
            # The tokens taken one after the other are the texts' bytes; only the places where a text ends are new.
            ids = batch.flatten()
            taken = known.take(ids)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(batch), 0).to_pylist()])
            places = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset :][ends]
            offsets = pa.py_buffer(places.astype(np.int32))
            yield pa.Array.from_buffers(pa.binary(), len(batch), [None, offsets, taken.buffers()[2]])

    return text(ids)
