"""Fingerprints against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from fleetmeter.llm import fingerprints as f


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_estimates_are_near_the_truth(spark):
    rng = random.Random(2)
    some = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows = [(0, None, ""), (1, "a b", "a  b\n"), (2, "a b", "a"), (3, " \t", "x")]
    for i in range(4, 60):
        whole = some(rng.randrange(5, 1500))
        cut = rng.randrange(len(whole))
        rows.append((i, " ".join(whole), " ".join(whole[:cut] + some(rng.randrange(1, 600)))))
    df = spark.createDataFrame(rows, "doc_id bigint, a string, b string")
    df = f.with_fingerprint(f.with_fingerprint(df, "a", "fa"), "b", "fb")
    whole = f.merged(F.col("fa"), F.col("fb"))
    got = df.select("doc_id", f.resemblance(F.col("fa"), F.col("fb")).alias("r"), f.containment(F.col("fa"), F.col("fb")).alias("c"),
                    f.distinct_shingles(whole).alias("n"), f.as_text(F.col("fa")).alias("t")).collect()
    for r in got:
        a, b = shingles(rows[r.doc_id][1]), shingles(rows[r.doc_id][2])
        assert r.r == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.16)
        assert r.c == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.35)
        assert r.n == pytest.approx(len(a | b), rel=0.35)
        assert len(r.t) == 16 * min(len(a), f.SIZE)


def test_equal_texts_and_merging(spark):
    df = spark.createDataFrame([("a b c d e f g " * 90,), ("a b c d e f g " * 90,)], "text string").withColumn("fingerprint", F.lit(1))
    rows = f.with_fingerprint(df).select("fingerprint", f.merged(F.col("fingerprint"), F.col("fingerprint")).alias("m")).collect()
    assert rows[0].fingerprint == rows[1].fingerprint == rows[0].m
    assert f.with_fingerprint(df.where("false")).count() == 0
