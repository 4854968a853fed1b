import re

import numpy as np
import pytest

from riskweave.llm import passages
from riskweave.llm.words import words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, n):
    out = []
    for text in docs:
        words, hit, keys = plain_words(text), set(), set()
        for key, item in items:
            own = plain_words(item)
            for at in range(max(1, len(own) - n + 1)) if own else ():
                window = own[at : at + n]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        keys.add(key)
        out.append((len(words), sorted(hit), sorted(keys)))
    return out


# Made-up texts around a few repeated words, so that passages overlap, touch and nearly match.
@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(4)
    vocabulary = np.array(["a", "bb", "Ccc", "dé", "été", "7", "longer-word", "x_y", "日本", "the", "Thé"])
    marks = np.array([" ", "  ", ", ", "\n", "\x1c", "|"])

    def text(n):
        return "".join(w + m for w, m in zip(rng.choice(vocabulary, n), rng.choice(marks, n)))

    items = [(i, text(n)) for i, n in enumerate([3, 4, 5, 5, 6, 9, 12, 1])]
    items += [(20, ""), (21, None), (22, "..."), (3, "bb bb bb bb bb"), (3, "bb bb bb bb bb"), (23, "w" * 90 + " one two three four")]
    docs = [text(n) for n in rng.integers(0, 400, 60)]
    docs += [None, "", " ", "a", "A", items[6][1], f"{items[6][1]} {items[5][1]}", "w" * 90 + " ONE two, three four five",
             "w" * 89 + " one two three four", "bb " * 9, "xbb bb bb bb bb", items[4][1] * 2000]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1_000_000, 150])
def test_equals_comparing_every_window(spark, tables, block_bytes):
    docs, items = tables
    rows = [(i, t, "x") for i, t in enumerate(docs[:-1])]
    found = passages.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string, items string"),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, words int"),
        words=5, block_bytes=block_bytes,
    ).collect()
    expected = brute_force(docs[:-1], [i for i in items if i[1]], 5)
    assert len(found) == len(rows)
    assert any(e[1] for e in expected) and any(not e[1] for e in expected)
    for row in found:
        hit = [w for s in row.found["spans"] for w in range(s.start, s.end)]
        assert (row.found.words, hit, sorted(row.found["items"])) == expected[row.doc_id], repr(docs[row.doc_id])[:80]


def test_long_text_is_searched_to_its_end(tables):
    docs, items = tables
    search = passages.PassageSearch([items[6]], 5)
    words = words_of(docs[-1].encode())
    tail = plain_words(items[6][1])[:5]
    first, count, text, item = search.search([[], words, [*words, *(w.encode() for w in tail)]])
    assert int(first.max()) == 1 + len(words) + 1 + len(words)
    assert 2 in text and set(item) == {0}


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, None), (None, "")], "item_id long, text string")
    rows = {r.doc_id: r.found for r in passages.find_passages(docs, items).collect()}
    assert {k: (v.words, v["spans"], v["items"]) for k, v in rows.items()} == {1: (2, [], []), 2: (0, [], [])}
    assert passages.find_passages(docs.limit(0), items).count() == 0
