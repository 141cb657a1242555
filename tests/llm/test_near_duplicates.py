"""Near-duplicate classes against exact similarities of all pairs."""

import itertools
import random

import numpy as np
import pytest

from fleetmeter.llm import near_duplicates as n


def shingles(text):
    w = (text or "").split()
    out = {}
    for i in range(max(1, len(w) - 4) if w else 0):
        key = tuple(w[i:i + 5])
        out[key] = out.get(key, 0) + 1
    return out


def similarity(a, b):
    keys = a.keys() | b.keys()
    return sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / sum(max(a.get(k, 0), b.get(k, 0)) for k in keys)


def classes(texts, least):
    top = list(range(len(texts)))

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    sets = [shingles(t) for t in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        same = (texts[a] or "") == (texts[b] or "")
        if same or sets[a] and sets[b] and similarity(sets[a], sets[b]) >= least:
            x, y = find(a), find(b)
            top[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("block", [1000, 7])
def test_classes_of_edited_copies(spark, documents, monkeypatch, block):
    monkeypatch.setattr(n, "BLOCK", block)
    monkeypatch.setattr(n, "IDF_SHARE", 0)  # so that plain similarities decide
    rng = random.Random(9)
    some = lambda k: [f"w{rng.randrange(3000)}" for _ in range(k)]
    texts = [None, "", " ", "one two", "one two", "one  two", "a b c d e f", "a b c d e g", "x " * 300, "x " * 310]
    for size, copies in ((200, 40), (80, 12), (400, 6), (30, 9)):
        base = some(size)
        for _ in range(copies):
            w = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 7]) * size // 200):
                w[rng.randrange(size)] = some(1)[0]
            texts.append(" ".join(w))
    texts += [" ".join(some(rng.randrange(1, 90))) for _ in range(30)]
    got = {r.doc_id: r.class_id for r in n.duplicate_classes(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == classes(texts, 0.8)


def test_samples_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 32, (2, 300), np.uint32)
    one, two = np.concatenate([a, b[:100]]), np.concatenate([a[100:], b])
    w = lambda s: 1.0 + (s % 3)
    drawn = n.Sampler(4000).draw(np.concatenate([one, two]), w(np.concatenate([one, two])), np.array([0, len(one)]))
    order = lambda s: (np.sort(s), w(np.sort(s)))
    assert np.mean(drawn[0] == drawn[1]) == pytest.approx(n.weighted_jaccard(order(one), order(two)), abs=0.03)


def test_long_unrelated_texts_share_no_samples():
    size, texts = 100_000, 20
    shingles = np.random.default_rng(3).integers(0, 1 << 32, size * texts, np.uint32)
    drawn = n.Sampler(64).draw(shingles, np.ones(len(shingles)), np.arange(texts) * size)
    assert np.mean([len(np.unique(column)) for column in drawn.T]) > 0.99 * texts


def test_pairs_just_above_the_threshold_are_found(spark, documents):
    rng = random.Random(4)
    texts = []
    while len(texts) < 200:
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(400)]
        copy = list(base)
        for at in rng.sample(range(400), 8):
            copy[at] = "new"
        if 0.82 <= similarity(shingles(" ".join(base)), shingles(" ".join(copy))) < 0.85:
            texts += [" ".join(base), " ".join(copy)]
    got = {r.doc_id: r.class_id for r in n.duplicate_classes(documents(texts)).collect()}
    assert sum(got[i] == got[i + 1] == i for i in range(0, len(texts), 2)) >= 0.98 * len(texts) / 2


def test_one_of_each_class_stays(spark, documents):
    docs = documents(["a b c d e f g", "q", "a b c d e f g", None]).withColumnRenamed("source", "class_id")
    kept = n.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert n.duplicate_classes(docs.where("false")).count() == 0


def test_one_word_repeated_very_often(spark, documents):
    texts = ["x " * 100_000, "x " * 300_000, "x " * 290_000]
    assert {r.doc_id: r.class_id for r in n.duplicate_classes(documents(texts)).collect()} == {0: 0, 1: 1, 2: 1}
