import math
import re

import numpy as np
import pytest

from riskweave.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, count):
    texts = [(key, terms_of(text)) for key, text in docs]
    n_docs = sum(bool(t) for _, t in texts)
    n_terms = sum(len(t) for _, t in texts)
    out = []
    for item, text in items.items():
        weight = {}
        for term in set(terms_of(text)):
            holding = sum(term in t for _, t in texts)
            weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
        scored = []
        for key, own in texts:
            m = 100 - 90 + (90 * len(own) * n_docs) // n_terms
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t, w in weight.items() if t in own)
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, rank, key, -s) for rank, (s, _, key) in enumerate(sorted(scored)[:count], 1)]
    return sorted(out)


# Made-up texts over a small vocabulary: many share terms, repeat each other or tie.
@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"w{i}" for i in range(150)] + ["Été", "été", "THE", "the", "日本"])
    share = 1 / np.arange(1, len(vocabulary) + 1)

    def text(n):
        return " ".join(rng.choice(vocabulary, n, p=share / share.sum()))

    docs = [(i, text(n)) for i, n in enumerate(rng.integers(0, 60, 600))]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]
    docs += [(None, docs[7][1]), (3, docs[8][1]), (3, docs[8][1]), (2000, None), (2001, ""), (2002, "  .,"), (2003, text(30_000))]
    items = {i: text(n) for i, n in enumerate([1, 3, 10, 40, 400])}
    items |= {10: docs[7][1], 11: "nowhere", 12: "the THE, The", 13: "..."}
    return docs, items


@pytest.mark.parametrize(("block_bytes", "cells"), [(250_000, 4_000_000), (300, 1_000)])
def test_equals_scoring_every_document(spark, monkeypatch, tables, block_bytes, cells):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", cells)
    docs, items = tables
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([*items.items(), (14, None), (3, items[3])], "item_id long, text string"),
        10,
    )
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 10)


def test_no_documents_or_items(spark, tables):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(docs, items).collect()] == [(1, 1, 1)]
