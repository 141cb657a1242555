"""Packed sequences: every token once, no gaps, hardly any waste."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetmeter.llm import sequence_packing as x
from fleetmeter.llm.wordwise import load_tokenizer

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, capacity):
    """All pieces of all documents lie side by side in sequences; returns the number of sequences."""
    tok, pieces, sequences = load_tokenizer(WORDS), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids = [*tok.encode(text or "", add_special_tokens=False).ids, 0]
        cut = [ids[a:a + capacity] for a in range(0, len(ids), capacity)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(pieces[i], key=lambda r: r.piece)] == [
            (k, k * capacity, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cut)]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("capacity", [16, 2048])
def test_documents(spark, documents, capacity):
    rng = random.Random(capacity)
    texts = [None, "", " ", "word " * 5000, *["same text of six tokens"] * 200, *["the " * rng.randrange(1, 40) for _ in range(300)]]
    rows = x.pack_documents(documents(texts, parts=4), WORDS, capacity=capacity).collect()
    n = check(rows, texts, capacity)
    if capacity == 2048:  # the short sequences can't be filled: two copies of seven tokens leave two free
        assert n == -(-sum(r.length for r in rows) // capacity)
    assert x.pack_documents(documents(["a"]).where("false"), WORDS).count() == 0


def fewest(items, capacity):
    """The fewest sequences by trying everything."""
    best = len(items)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= items[i]}.values():
            go(i + 1, [r - items[i] * (j == k) for j, r in enumerate(rooms)])
        go(i + 1, [*rooms, capacity - items[i]])

    go(0, [])
    return best


def test_small_packings_are_optimal(spark):
    rng = random.Random(4)
    for _ in range(12):
        supply = Counter(rng.randrange(15, 60) for _ in range(11))
        population = [x.best_fit(supply, 100, np.random.default_rng(k), k / 8) for k in range(8)]
        for turn in range(4):
            population = x.evolve(population, supply, 100, np.random.default_rng(turn))
            held = Counter()
            for times, pattern in population[0]:
                assert sum(pattern) <= 100
                held.update({n: k * times for n, k in Counter(pattern).items()})
            assert held == supply
        assert x.worth(population[0], 100)[0] == fewest(sorted(supply.elements(), reverse=True), 100)


def test_evolution_beats_best_fit(spark):
    rng = random.Random(5)
    supply = Counter(rng.randrange(300, 1100) for _ in range(8000))  # few small pieces to fill gaps with
    greedy = x.best_fit(supply, 2048, np.random.default_rng(0), 1.0)
    found = x.pack_lengths(spark, supply, 2048)
    assert x.worth(found, 2048)[0] < x.worth(greedy, 2048)[0]
