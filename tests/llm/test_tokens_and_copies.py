import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskweave.llm import bpe, packing, simhash
from riskweave.llm.word_tokens import WordTokenizer

# Made-up texts: odd spacing, scripts, marks, long runs, special-token look-alikes.
TEXTS = [
    None, "", " ", "a", "  two  spaces \n and\tlines \r\n\r\n end ", "it's we'll 'S 12345 ½² x y\x1cz \x85 q",
    "ΣΑΣ ΟΔΟΣ İstanbul ǅ été ﬁ", "日本語 текст العربية 🙂🙂👩‍👩‍👧", "don't<|endoftext|>stop <|x", "a" * 3000,
    "word " * 2000, "!" * 700 + " ?", "​﻿ zero", " \x1c a  \n b", "tab\t\t tab", "1 2 3 4.5,6",
    "End. Here, there; ends? yes! a. . ,b",
]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    own = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    return TEXTS + own


def test_byte_pair_ids_and_round_trip(spark, texts, tokenizer_dir):
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    ids = df.withColumn("ids", bpe.encode(spark, F.col("text"), ranks))
    rows = ids.withColumn("back", bpe.decode(spark, F.col("ids"), ranks)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == public.encode_ordinary(row.text or ""), repr(row.text)[:80]
        assert bytes(row.back) == (row.text or "").encode()


def test_decoding_nothing_and_null(spark, tokenizer_dir):
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    df = spark.createDataFrame([(0, None), (1, []), (2, [ranks[b"a"], ranks[b" the"]]), (3, None)], "id int, ids array<int>")
    rows = df.coalesce(1).select("id", bpe.decode(spark, F.col("ids"), ranks).alias("text")).collect()
    assert {r.id: bytes(r.text) for r in rows} == {0: b"", 1: b"", 2: b"a the", 3: b""}


def test_long_and_short_pieces_merge_alike(tokenizer_dir):
    table = bpe.rank_merges(bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")))
    rng = np.random.default_rng(0)
    for n in [2, 3, 17, 64, 200]:
        piece = bytes(rng.choice(list(b"theonra"), n).tolist())
        ids = table["first"][np.frombuffer(piece, np.uint8)].tolist()
        assert np.frombuffer(bpe.encode_pieces(table, [piece])[0], "<u4").tolist() == bpe.merge_long(table, ids)


def test_word_ids_equal_the_library(texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    given = [t or "" for t in texts]
    with open(path, encoding="utf-8") as definition:
        found = WordTokenizer(definition.read()).encode(given)
    for text, ids in zip(given, found):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)[:80]


def test_pack_respects_every_limit():
    rng = np.random.default_rng(1)
    sizes = [0, 1, 1, 1, 5000, 128, *rng.integers(1, 300, 3000).tolist()]
    loss = [int(s * rng.random()) for s in sizes]
    seen = {i: [] for i in range(len(sizes))}
    for sequence in packing.pack(((i, s, b) for i, (s, b) in enumerate(zip(sizes, loss))), 128, 4, 60):
        total = sum(n for _, _, n in sequence)
        assert total <= 128 and total & (total - 1) == 0 and len(sequence) <= 4
        bearing = 0
        for i, start, n in sequence:
            seen[i].append((start, n))
            bearing += max(0, start + n - max(start, sizes[i] - loss[i]))
        assert bearing <= 60
    for i, pieces in seen.items():
        at = 0
        for start, n in sorted(pieces):
            assert start == at and n > 0
            at += n
        assert at == sizes[i]


def test_packed_documents(spark, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, ids string")
    with open(path, encoding="utf-8") as definition:
        rows = packing.pack_documents(df.repartition(3), definition.read(), length=256).collect()
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted(docs[i], key=lambda r: r.start))
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert all(r.doc_tokens == len(expected) for r in docs[i])
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack_documents(df.limit(0), open(path, encoding="utf-8").read()).count() == 0


def _components(fingerprints, radius):
    fps = sorted(set(fingerprints))
    root = {f: f for f in fps}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for i, a in enumerate(fps):
        for b in fps[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                root[find(a)] = find(b)
    return {f: find(f) for f in fps}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_covering_masks_hide_every_difference(radius):
    masks = [m % 2**64 for m in simhash.covering_masks(radius)]
    rng = np.random.default_rng(radius)
    for _ in range(500):
        change = sum(1 << int(i) for i in rng.choice(64, radius, replace=False))
        assert any(m & change == 0 for m in masks)


@pytest.mark.parametrize("paired", [0, 32])
def test_near_copies_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_UP_TO", paired)  # 0 sends every bucket through the half-way points
    rng = np.random.default_rng(3)
    rows = [(None, "one two"), (5, None), (4, ""), (3, "  \t"), (3, "  \t"), (90, "One  TWO"), (91, "é É"), (91, "x" * 50000)]
    for base in range(12):
        words = [f"w{v}" for v in rng.integers(0, 1000, 400)]
        for copy in range(6):
            changed = list(words)
            for at in rng.integers(0, 400, copy):
                changed[at] = "new"
            rows.append((100 + base * 10 + copy, " ".join(changed)))
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    got = simhash.near_copy_groups(df).collect()
    assert len(got) == len(rows)
    prints = [(i, simhash.text_fingerprint(t or "", 3)) for i, t in rows]
    group = _components([f for _, f in prints], 2)
    smallest = {}
    for i, f in prints:
        if i is not None:
            smallest[group[f]] = min(i, smallest.get(group[f], i))
    expected = sorted((i is None, i, f"{f % 2**64:016x}", smallest.get(group[f])) for i, f in prints)
    assert sorted((r.doc_id is None, *r) for r in got) == expected
    assert any(r.doc_id != r.component_id for r in got if r.doc_id and r.doc_id >= 100)
    assert simhash.near_copy_groups(df.limit(0)).count() == 0


def test_fingerprint_votes_over_spark_hashes(spark):
    text = "The quick  brown\nfox jumps over"
    words = text.lower().split()
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r.h % 2**64 for r in spark.createDataFrame([(r,) for r in runs], "r string").select(F.xxhash64("r").alias("h")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) % 2**64 == expected


def test_piece_checksum_is_of_little_endian_ids(spark):
    ids = np.array([1, 70000], "<u4").tobytes()
    df = spark.createDataFrame([(bytearray(ids),)], "ids binary")
    assert df.select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
