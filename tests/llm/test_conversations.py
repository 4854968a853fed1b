import hashlib
import heapq
import re

import numpy as np
import pytest

from riskweave.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_edits(turns):
    """(cost, edits, repaired turns) by trying edits in order of cost, then of their letters."""
    waiting, seen = [(0, "", 0, ())], set()
    while waiting:
        cost, edits, at, kept = heapq.heappop(waiting)
        if at == len(turns) and SOUND.fullmatch("".join(r[0] for r, _ in kept)):
            return cost, edits, kept
        roles = "".join(r[0] if r else "" for r, _ in kept)
        if (at, roles) in seen or not re.fullmatch(r"(s?(ua)*u?)?", roles):
            continue
        seen.add((at, roles))
        due = "assistant" if roles.endswith("u") else "user"
        heapq.heappush(waiting, (cost + 2, edits + "I", at, (*kept, (due, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(waiting, (cost + 2 + extra, edits + "R", at + 1, (*kept, (due, text))))
                if role[:1] in ("s", "u", "a") and role[:1]:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, (*kept, (role, text))))


def expected_report(rows):
    rows = sorted((t is not None, t or 0, r or " ", x if x is not None else " ", t) for t, r, x in rows)
    seen, turns = set(), []
    for *_, role, text, _ in rows:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[-1] for r in rows} - {None}
    faults = [f for *_, f in turns]
    initials = [r[:1] for r, *_ in turns]
    cost, edits, kept = cheapest_edits(turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, edits, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest(),
    )


# Made-up turns: every role and fault, odd roles, nulls, one turn number several times.
@pytest.fixture(scope="module")
def talks():
    rng = np.random.default_rng(6)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "User", "", None]
    texts = ["Yes.", "No!", "Why?  \n", "cut off", "…", "", " \t\n", None, "Ünïcode.", "a\x0b.", ". tail", "\x85"]
    found = {}
    for key in range(300):
        n = int(rng.integers(1, 9))
        numbers = [None if rng.random() < 0.05 else int(t) for t in np.cumsum(rng.integers(0, 3, n))]
        found[key] = [
            (t, roles[rng.choice(9, p=[.1, .25, .25, .1, .1, .05, .05, .05, .05])], f"{i}{x}" if x and rng.random() < .7 else x)
            for i, (t, x) in enumerate(zip(numbers, rng.choice(np.array(texts, object), n)))
        ]
    found[None] = [(None, "user", "a."), (None, "user", "a."), (None, None, None)]
    found[1000] = [(0, "system", "Only this.")]
    return found


def test_reports_equal_trying_all_edits(spark, talks):
    rows = [(key, *turn, "x") for key, turns in talks.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_reports(df.repartition(4)).collect()}
    assert got.keys() == talks.keys()
    for key, turns in talks.items():
        assert got[key] == expected_report(turns), turns
    assert len({edit for r in got.values() for edit in r[-2]}) == 4


def test_repaired_turns_of_a_long_conversation(spark):
    rows = [("c", i, "user" if i % 2 else "assistant", f"{i}.") for i in range(5_000)]
    df = spark.createDataFrame(rows, "talk string, turn int, role string, text string")
    first, *rest = conversations.repair_conversations(df, key="talk").collect()
    assert (first.position, first.cost, first.audit) == (0, 4, "I" + "K" * 5_000 + "I")
    assert [r.position for r in rest] == list(range(1, 5_003))
    assert [bytes(r.text).decode() for r in rest] == ["", *(r[3] for r in rows), ""]
    assert {r.role for r in rest[::2]} == {"user"} and {r.role for r in rest[1::2]} == {"assistant"}


def test_no_conversations(spark):
    df = spark.createDataFrame([(1, 0, "user", "a.")], "conv_id long, turn long, role string, text string")
    assert conversations.repair_reports(df.limit(0)).count() == 0
