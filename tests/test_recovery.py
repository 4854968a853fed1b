"""PAN corrections against a direct comparison of all pairs; laws of the loans offered."""

import random

from pyspark.sql import functions as F

from riskweave.functions.text import same_name_key
from riskweave.operators.pan_corrections import intact_halves, suggest_corrections


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_corrections_equal_all_pairs(spark):
    # Made-up tax ids and names.
    rng = random.Random(4)
    pans = ["".join(rng.choices("AB", k=5)) + "".join(rng.choices("12", k=4)) + rng.choice("AB") for _ in range(80)]
    names = ["asha rao", "li", None]
    known = [(rng.choice(names), pan) for pan in pans]
    typed = [None, "", "_", "AB_BA1212A", "AA_AA12_1A"]
    for pan in pans:
        at = rng.randrange(10)
        typed += [pan[:at] + pan[at + 1:], pan[:at] + "_" + pan[at:], pan[:at] + "ＡA_1"[at % 4] + pan[at + 1:]]
    rows = [(i, rng.choice(names), t) for i, t in enumerate(typed * 2) if t not in pans]
    got = suggest_corrections(
        spark.createDataFrame(rows, "application_id long, name_key string, typed_pan string"),
        spark.createDataFrame(known, "name_key string, pan string"),
    ).collect()
    assert len(got) == len(rows)
    found = {r.application_id: r for r in got}
    for i, name, text in rows:
        near = {pan for own, pan in known if name and own == name and text is not None and one_apart(text, pan)}
        assert found[i].n_candidates == len(near), (name, text)
        assert found[i].suggested_pan == (min(near) if len(near) == 1 else None)
    assert max(r.n_candidates for r in got) > 1


def test_names_that_count_as_the_same(spark):
    names = ["Asha  Rao", " asha\trao ", "ASHA RAO", " ", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(same_name_key(F.col("name")).alias("key"))
    assert [r.key for r in rows.collect()] == ["asha rao"] * 3 + [None] * 2


def test_mistyped_pans_keep_one_of_two_halves(spark):
    pan = "ABCDE1234F"  # made up, as are its misspellings
    typed = [pan[:i] + new + pan[i + cut:] for i in range(11) for new, cut in (("_", 0), ("_", 1), ("", 1)) if i + cut <= 10]
    rows = spark.createDataFrame([(t,) for t in (pan, *typed)], "pan string").select(intact_halves(F.col("pan")).alias("halves"))
    own, *others = (set(r.halves) for r in rows.collect())
    assert len(own) == 2 and all(own & other for other in others)
