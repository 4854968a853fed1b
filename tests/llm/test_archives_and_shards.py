import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from riskweave.llm import archives, sharding
from riskweave.llm.common import join_spread


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads, one that looks like a record, odd addresses, nulls.
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\nbody\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "http://a.example/1", "<p>é</p>"), (7, "http://a.example/2", "<p>é</p>"), (3, "http://a\r\nX: y", "<p>é</p>"),
        (4, None, None), (9, "http://b.example", ""), (5, "http://c.example", tricky), (6, "u", tricky + " "),
        (None, "http://d.example", "only here"), (None, "http://e.example", "<p>é</p>"), (8, "v", "x" * 300_000),
    ]
    pages = spark.createDataFrame([(*r, "a", 1) for r in rows], "page_id long, url string, html string, digest string, key int")
    path = f"file://{tmp_path}/archive"
    archives.write_archives(pages.repartition(3), path)
    records = archives.read_archives(spark, path)
    bodies = {r.record_id: bytes(r.payload) for r in records.collect() if r.payload is not None}
    got = {(r.record_id, r.payload_digest): r for r in archives.resolve_revisits(records).collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        found = got[None if key is None else str(key), digest]
        same = [k for k, _, h in rows if (h or "") == (html or "") and k is not None]
        original = max(same, default=None)
        assert found.payload_bytes == len(data)
        if key == original:
            assert (found.record_type, found.refers_to) == ("response", None)
            assert bodies[found.record_id] == data
        else:
            assert (found.record_type, found.refers_to) == ("revisit", str(original))
    archives.write_archives(pages.limit(0), f"{path}-empty")
    assert archives.read_archives(spark, f"{path}-empty").count() == 0


def test_small_payloads_can_stay_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    archives.write_archives(pages, f"file://{tmp_path}/a", least_bytes=5)
    kinds = {r.record_id: r.record_type for r in archives.read_archives(spark, f"file://{tmp_path}/a").collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_differencing_balances_and_separates():
    rng = np.random.default_rng(0)
    sizes = np.zeros((400, 5), np.int64)
    sizes[:, 0] = rng.integers(1, 10_000, 400)
    part = sharding.difference(sizes)[:, 0]
    totals = np.bincount(part, sizes[:, 0], 5)
    assert totals.max() - totals.min() < 100
    portions = rng.integers(0, 1000, (50, 4))
    assert (np.sort(sharding.difference(portions), axis=1) == np.arange(4)).all()


def test_shards(spark):
    rng = np.random.default_rng(2)
    texts = ["é" * int(n) for n in rng.integers(0, 400, 600)] + ["same text"] * 300 + [None, "", ""]
    df = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    got = sharding.shard_documents(df, 6).collect()
    assert len(got) == len(texts)
    totals, slots, where = {}, {}, {}
    by_id = {r.doc_id or 0: r for r in got}
    for i, text in enumerate(texts):
        r = by_id[i]
        assert r["size"] == len((text or "").encode()) + 8
        where.setdefault(text or "", set()).add(r.shard)
        totals[r.shard] = totals.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(s) == 1 for s in where.values())
    assert set(totals) == set(range(6)) and max(totals.values()) - min(totals.values()) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(df.limit(0), 6).count() == 0
    one = sharding.shard_documents(df.where(F.col("text") == "same text"), 6)
    assert one.select("shard").distinct().count() == 1


def test_buckets_are_joined_in_several_passes(spark):
    rng = np.random.default_rng(7)
    sizes = {(bucket, part): int(rng.integers(1, 5_000)) for bucket in range(23) if bucket != 4 for part in range(5)}
    del sizes[2, 3]  # a bucket may lack a part
    parts = spark.createDataFrame([(*place, size) for place, size in sizes.items()], "bucket long, part long, size long")
    got = {(r.bucket, r.part): r.shard for r in sharding.shard_of_buckets(parts, 23, 5, at_once=3).collect()}
    assert got.keys() == sizes.keys()
    for bucket in range(23):
        own = [shard for (b, _), shard in got.items() if b == bucket]
        assert len(set(own)) == len(own)
    totals = [sum(size for place, size in sizes.items() if got[place] == shard) for shard in range(5)]
    assert max(totals) - min(totals) < 1_000


def test_four_groups_are_dealt_as_well_as_possible(spark):
    rng = np.random.default_rng(8)
    for _ in range(20):
        sizes = np.zeros((4, 2), np.int64)
        sizes[:, 0] = rng.integers(1, 100, 4)
        part = sharding.difference(sizes)[:, 0]
        spreads = [abs(sum(s if mask >> i & 1 else -s for i, s in enumerate(sizes[:, 0].tolist()))) for mask in range(16)]
        assert abs(int(sizes[part == 0, 0].sum() - sizes[part == 1, 0].sum())) == min(spreads)


def test_heavy_keys_are_joined_like_others(spark):
    keys = [1] * 5_000 + list(range(2, 3_000)) + [None, None, 9_999]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    table = rows.where("k < 9999").groupBy("k").agg(F.count("i").alias("n")).withColumn("twice", F.col("k") * 2)
    got = {r.i: r.twice for r in join_spread(rows, table, "k", "n").collect()}
    assert got == {i: 2 * k for i, k in enumerate(keys) if k and k < 9_999}
