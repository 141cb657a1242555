"""Quoted benchmark items against a brute-force search over word lists."""

import random
import re
from array import array

import pytest

from fleetmeter.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    w, hit, found = words(text), set(), set()
    for name, item in items:
        i = words(item)
        n = min(window, len(i))
        for at in range(len(i) - n + 1) if i else ():
            for x in range(len(w) - n + 1):
                if w[x:x + n] == i[at:at + n]:
                    hit.update(range(x, x + n))
                    found.add(str(name))
    return len(w), len(hit), sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["ab", "Cd", "é1", "x", "7"]) for _ in range(n))
    return [None, "", " .,- ", "ab", *(some(rng.randrange(1, 90)) for _ in range(150)), some(20000)]


@pytest.mark.parametrize("shortest", [1, 3, 13])
@pytest.mark.parametrize("max_words", [d.MAX_WORDS, 40])
def test_matches_brute_force(spark, documents, texts, shortest, max_words):
    rng = random.Random(shortest)
    items = [(i, " ".join(rng.choice(["AB,", "cd", "É1", "é1", "X"]) for _ in range(rng.randrange(shortest, 24))))
             for i in range(9)]
    items += [(3, "ab cd " * 9), (90, None), (91, ""), (92, items[0][1])]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n, r["items"]) for r in d.quoted_items(documents(texts), bench, 8, max_words)
           .withColumn("n", d.n_hit()).collect()}
    want = {i: brute(t, items, 8) for i, t in enumerate(texts[:-1])}
    assert {k: v for k, v in got.items() if k in want} == want
    assert got[len(texts) - 1][0] == 20000


def test_only_documents_that_quote_enough_are_dropped(spark, documents):
    item = " ".join(f"q{i}" for i in range(13))
    filler = lambda n: " ".join(f"w{i}" for i in range(n))
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    docs = documents([None, "", item, f"{item} {filler(247)}", f"{item} {filler(248)}", filler(50)])
    for max_words in (d.MAX_WORDS, 5):
        kept = d.without_quoting_documents(docs, bench, max_words=max_words)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5]


@pytest.mark.parametrize("max_words", [d.MAX_WORDS, 5])
def test_quotes_are_cut_out_of_documents_that_stay(spark, documents, max_words):
    q = [f"q{i}" for i in range(13)]
    item, other = " ".join(q), " ".join(f"r{i}" for i in range(13))
    filler = " ".join(f"w{i}" for i in range(900))
    nested = f"{' '.join(q[:6])} {other} {' '.join(q[6:])}"
    bench = spark.createDataFrame([(1, item), (2, other)], "item_id bigint, text string")
    docs = documents([f"É: {item.upper()}. {filler}", f"{filler} {nested} end", f"{item} {filler}\n{other}", f"{filler}  x", None])
    kept = d.without_quoting_documents(docs, bench, max_words=max_words, length="n_chars")
    want = [f"É: . {filler}", f"{filler} end", f"{filler}\n", f"{filler}  x", None]
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {i: (t, t and len(t)) for i, t in enumerate(want)}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string, doc_id string")
    assert [tuple(r)[1:] for r in d.quoted_items(documents(["a b"]), none).collect()] == [(2, [], [])]
    assert d.quoted_items(documents(["a"]).where("false"), none).count() == 0


def test_an_automaton_takes_few_bytes_a_word():
    rng = random.Random(8)
    items = [(str(i), " ".join(f"w{int(rng.paretovariate(0.7)) % 50_000}" for _ in range(200))) for i in range(250)]
    matcher = d.Screen.of(items, 13).automaton
    size = sum(a.itemsize * len(a) for a in vars(matcher).values() if isinstance(a, array))
    assert size <= 64 * 50_000
