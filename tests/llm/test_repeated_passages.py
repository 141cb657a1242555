"""Passage cuts against a brute-force search over all windows."""

import random
import re

import pytest

from fleetmeter.llm.repeated_passages import without_repeats


def brute(texts, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][s:s + length]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - length + 1):
            if first[tuple(w[s:s + length])] < i:
                gone.update(range(s, s + length))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("length,seed", [(50, 20), (8, 3), (8, 8)])
def test_matches_brute_force(spark, documents, length, seed):
    rng = random.Random(length)
    some = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    passages = [some(n) for n in (length - 1, length, length + 1, 2 * length, 300)]
    texts = [None, "", " \n", "one", "x " * 400, "x " * 90, "nbsp joined " * 60]
    for _ in range(90):
        parts = []
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            a = rng.randrange(3) * rng.randrange(len(p))
            parts += some(rng.randrange(40)) + p[a:a + rng.randrange(3 * length)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [texts[20], texts[20], texts[4]]
    ids = rng.sample(range(1000), len(texts))
    docs = documents(list(zip(ids, texts)), parts=5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeats(docs, length, seed, respace=True).collect()}
    assert got == brute(dict(zip(ids, texts)), length)


def test_untouched_texts_stay_and_the_first_holder_keeps_its_passage(spark, documents):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = documents([None, "a  b\n", f"x  {passage}", f"y\n{passage} z"]).withColumnRenamed("source", "anchors")
    rows = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert [rows[i].text for i in range(4)] == [None, "a  b\n", f"x  {passage}", "y z"]
    assert rows[3].anchors == "made" and rows[3].n_removed == 60
    assert without_repeats(docs.where("false")).count() == 0
