"""Repairing the structure of conversations with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. A turn may be kept, given the role that is
due, or deleted, and an empty turn may be inserted; each has a cost.

What the rest of a conversation costs depends on the state it is entered in,
so the costs of all states form a vector. Only few vectors occur up to a
constant, and tables hold where each of them leads for every block of four
turns, so a conversation is costed from its end by one lookup a block. The
edits are then read from the start: the vectors inside a block are worked out
backward from the one behind it, and of equally cheap edits the one whose
letter comes first is taken, which gives the first such list of edits.

Each conversation is read twice from one sorted stream: first short facts
about all its turns, then their texts. So memory holds a few bytes a turn,
never the texts of a long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskweave.llm.common import ROWS_AT_ONCE, small_batches
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# States: nothing yet, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)  # whose turn it is next in each state
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# A turn's symbol: 2 x role + truncated, with roles system, user, assistant, other; or one of these two.
OTHER_ROLE = 3
MUST_GO, NO_TURN = 8, 9
SYMBOLS = 10
BLOCK = 4

SPACE = " \t\n\x0b\x0c\r"


def _after(state: int, symbol: int) -> int | None:
    """The state after keeping a turn, or None if its role is not due."""
    role = symbol // 2
    if role == 0:
        return SYSTEM if state == START else None
    return DUE[state] if role in (1, 2) and role + 1 == DUE[state] else None


def _choices(costs: tuple, state: int, symbol: int) -> Iterator[tuple[int, str, int]]:
    """(cost to the end, edit, next state) of each way to deal with a turn, given the costs behind it."""
    if symbol == NO_TURN:
        yield costs[state], "", state
        return
    yield DELETE_COST + costs[state], DELETE, state
    if symbol != MUST_GO:
        truncated = TRUNCATED_COST * (symbol % 2)
        if (kept := _after(state, symbol)) is not None:
            yield truncated + costs[kept], KEEP, kept
        yield REROLE_COST + truncated + costs[DUE[state]], REROLE, DUE[state]


def _with_inserts(costs: list[int]) -> tuple:
    for _ in range(3):  # no cheapest repair inserts more than a pair and one turn in one place
        costs = [min(cost, INSERT_COST + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _before(costs: tuple, symbol: int) -> tuple:
    """The cost vector before a turn, from the one behind it."""
    return _with_inserts([min(c for c, _, _ in _choices(costs, state, symbol)) for state in range(4)])


END = _with_inserts([0, 10**6, 10**6, 0])


class BlockTables:
    """Where every cost vector leads over every block of turns, and by how much costs rise."""

    def __init__(self) -> None:
        self.vectors = [END]
        number = {END: 0}
        leads, rises = [], []
        for costs in self.vectors:  # grows until no symbol leads to a new vector
            row = [_before(costs, symbol) for symbol in range(SYMBOLS)]
            rises.append([min(c) for c in row])
            row = [tuple(c - min(costs) for c in costs) for costs in row]
            for new in row:
                if new not in number:
                    number[new] = len(self.vectors)
                    self.vectors.append(new)
            leads.append([number[new] for new in row])
        one, rise = np.array(leads), np.array(rises)
        self.leads, self.rises = one, rise
        for _ in range(BLOCK - 1):  # one more turn in front: the new symbol leads on from where the block led
            ahead = self.leads
            self.leads = np.moveaxis(one[ahead], -1, 1).reshape(len(one), -1)
            self.rises = np.moveaxis(self.rises[..., None] + rise[ahead], -1, 1).reshape(len(one), -1)
        self.leads, self.rises = self.leads.tolist(), self.rises.tolist()

    @cached_property
    def trace(self):
        """(edits, next state) of a block entered in ``state``, with vector ``behind`` behind it."""

        @lru_cache(maxsize=100_000)
        def edits(behind: int, block: int, state: int) -> tuple[str, int]:
            symbols = [block // SYMBOLS ** (BLOCK - 1 - i) % SYMBOLS for i in range(BLOCK)]
            costs = [self.vectors[behind]]
            for symbol in reversed(symbols):
                costs.append(_before(costs[-1], symbol))
            out = ""
            for symbol, here, rest in zip(symbols, costs[::-1], costs[-2::-1]):
                while True:
                    ways = [*_choices(rest, state, symbol), (INSERT_COST + here[DUE[state]], INSERT, DUE[state])]
                    _, edit, state = min(w for w in ways if w[0] == here[state])
                    out += edit
                    if edit != INSERT:
                        break
            return out, state

        return edits

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """The least cost of repairing a conversation, and the first list of edits with that cost."""
        padded = np.r_[np.full(-len(symbols) % BLOCK, NO_TURN), symbols].reshape(-1, BLOCK)
        blocks = (padded @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
        vector, cost, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            cost += self.rises[vector][block]
            vector = self.leads[vector][block]
        cost += self.vectors[vector][START]
        state, edits = START, []
        for block in blocks:
            found, state = self.trace(behind.pop(), block, state)
            edits.append(found)
        while state not in (START, ASSISTANT):
            edits.append(INSERT)
            state = DUE[state]
        return cost, "".join(edits)


def examine(turns: np.ndarray, roles: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> tuple[dict, np.ndarray]:
    """Counts of a conversation's faults, and the symbols of its turns.

    ``turns`` are turn numbers (NaN: none), ``roles`` 0 to 3, ``ends`` how the
    text ends (0 complete, 1 truncated, 2 blank), ``texts`` two hashes of role
    and text for each turn.
    """
    order = np.lexsort((texts[:, 1], texts[:, 0]))  # stable, so the first of equal turns stays first
    again = np.zeros(len(turns), bool)
    again[order[1:]] = (texts[order[1:]] == texts[order[:-1]]).all(axis=1)
    blank, truncated = ends == 2, ends == 1
    numbers = np.unique(turns[~np.isnan(turns)])
    follows = np.array([[0, 1, 0, 0], [0, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0]], bool)
    counts = {
        "gaps": int(numbers[-1] - numbers[0]) + 1 - len(numbers) if len(numbers) else 0,
        "blank": int(blank.sum()),
        "duplicate": int((again & ~blank).sum()),
        "truncated": int((truncated & ~again).sum()),
        "illegal": int((~follows[roles[:-1], roles[1:]]).sum()),
    }
    return counts, np.where(blank | again, MUST_GO, 2 * roles + truncated)


def repaired_turns(edits: Iterator[str], turns: Iterator[tuple[str, bytes]], state: int) -> Iterator[tuple[str, bytes, int]]:
    """(role, text, state) of each turn that the edits leave or insert before the given turns run out."""
    for role, text in turns:
        while (edit := next(edits)) == INSERT:
            state = DUE[state]
            yield ROLE_NAMES[state], b"", state
        if edit == REROLE:
            state = DUE[state]
            yield ROLE_NAMES[state], text, state
        elif edit == KEEP:
            state = SYSTEM if role.startswith("s") else DUE[state]
            yield role, text, state


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    """(conversation, is it texts, rows): what a batch holds of each conversation's facts or texts."""
    for batch in batches:
        at = 0
        heads = zip(batch.column("key").to_pylist(), batch.column("is_text").to_pylist())
        for (key, is_text), same in groupby(heads):
            count = sum(1 for _ in same)
            yield key, is_text, batch.slice(at, count)
            at += count


def _repair(key_type: pa.DataType, names: list[str]) -> callable:
    types = [key_type, pa.int64(), pa.string(), pa.binary(), *[pa.int64()] * len(COUNTS), pa.string()]
    nothing = [None] * (len(COUNTS) + 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tables = BlockTables()
        for key, pieces in groupby(_pieces(batches), lambda piece: piece[0]):
            facts, edits, state, position = [], None, START, 0
            for _, is_text, piece in pieces:
                if not is_text:
                    facts.append([piece.column(c).to_numpy(zero_copy_only=False) for c in ("turn", "kind", "end", "h1", "h2")])
                    continue
                if edits is None:
                    turns, kinds, ends, *hashes = map(np.concatenate, zip(*facts))
                    counts, symbols = examine(turns.astype(float), kinds, ends, np.stack(hashes, axis=1))
                    counts["cost"], audit = tables.repair(symbols)
                    yield key, 0, None, None, *[counts[c] for c in COUNTS], audit
                    edits = iter(audit)
                own = zip(piece.column("role").to_pylist(), piece.column("text").to_pylist())
                for role, text, state in repaired_turns(edits, own, state):
                    position += 1
                    yield key, position, role, text, *nothing
            for _ in edits:  # what is left are turns to insert at the end
                state, position = DUE[state], position + 1
                yield key, position, ROLE_NAMES[state], b"", *nothing

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names)

        for row in rows(batches):
            waiting.append(row)
            if len(waiting) == ROWS_AT_ONCE:
                yield batch()
                waiting = []
        if waiting:
            yield batch()

    return run


def repair_conversations(
    turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(key, position, role, text, gaps, blank, duplicate, truncated, illegal, cost, audit).

    A conversation's first row, at position 0, reports on it; the turns of the
    repaired conversation follow in order, with null counts. ``text`` is
    binary UTF-8. Turns count by their first fault: blank, the same role and
    text as an earlier turn, or an end other than a full stop, exclamation or
    question mark. ``illegal`` counts neighbours whose roles may not follow
    each other, ``gaps`` the missing turn numbers. ``audit`` has a letter for
    each edit: K keep, R give the due role, D delete, I insert.

    Turns are read by turn number, null ones first, and those of one number by
    role and text (texts that begin alike in no set order). A null role or
    text counts as one space. Null keys are one conversation.
    """
    small_batches(turns.sparkSession)
    role_or_space, text_or_space = F.coalesce(role, F.lit(" ")), F.coalesce(text, F.lit(" "))
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), role_or_space.alias("role"),
        text_or_space.alias("text"), F.substring(text_or_space, 1, 40).alias("beginning"),
        F.xxhash64(role_or_space, text_or_space).alias("h1"),
        F.xxhash64(F.lit(1), role_or_space, text_or_space).alias("h2"),
    )
    ends = F.when(~F.col("text").rlike(f"[^{SPACE}]"), 2).when(F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), 0).otherwise(1)
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(OTHER_ROLE)
    both = rows.withColumns({"kind": kind, "end": ends}).withColumn("is_text", F.explode(F.array(F.lit(False), F.lit(True))))
    both = both.withColumn("text", F.when(F.col("is_text"), F.col("text").cast("binary")))
    together = both.repartition("key").sortWithinPartitions("key", "is_text", "turn", "role", "beginning", "h1", "h2")
    names = [key, "position", "role", "text", *COUNTS, "audit"]
    kinds = [turns.schema[key].dataType.simpleString(), "long", "string", "binary", *["long"] * len(COUNTS), "string"]
    return together.drop("beginning").mapInArrow(
        _repair(to_arrow_type(turns.schema[key].dataType), names), ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))
    )


def _digests(key_type: pa.DataType, names: list[str]) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, digest = None, None
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                key, position, role, text, *counts = row
                if position == 0:
                    if report:
                        done.append((*report, digest.hexdigest()))
                    report, digest = (key, *counts), hashlib.sha256()
                else:
                    digest.update(b"%b%b:%b" % (b"\n" if position > 1 else b"", role.encode(), text))
            if done:
                yield batch_of(done)
        if report:
            yield batch_of([(*report, digest.hexdigest())])

    types = [key_type, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def repair_reports(turns: DataFrame, *, key: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: its report from ``repair_conversations`` and ``repaired_sha256``.

    The digest is that of the repaired turns as ``role:text``, joined by line
    feeds. It reads the turns as they come from the repair, one at a time.
    """
    repaired = repair_conversations(turns, key=key, **columns)
    names = [key, *COUNTS, "audit", "repaired_sha256"]
    key_type = turns.schema[key].dataType
    kinds = [key_type.simpleString(), *["long"] * len(COUNTS), "string", "string"]
    return repaired.mapInArrow(
        _digests(to_arrow_type(key_type), names), ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))
    )
