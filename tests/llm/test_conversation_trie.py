"""The conversation trie against one that is built from rebuilt texts."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from fleetmeter.llm import conversation_trie as x

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    turns = {c: [t[1:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
        ends[rebuilt].append(c)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    saved = {n: (len(cs) - 1) * len(n[-1][1].encode()) if n else 0 for n, cs in members.items()}
    return sorted(
        (cs[0], len(n), members[n[:-1]][0] if n else -1, len(cs), children[n], sum(not children[b] for b in below[n]),
         sum(saved[b] for b in below[n]), sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, cs in members.items())


def built(spark, rows):
    found = x.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in found)


def made_up(seed, n):
    """Invented turns with few texts, so that conversations share much."""
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        if rng.random() < 0.1:
            continue
        for t in range(rng.choice([1, 2, 5, 12])):
            rows.append((c, t, rng.choice(["user", "user", None]), rng.choice(["a", "a", "a", "bé", "", None])))
    return rows


@pytest.mark.parametrize("block", [2, 1024])
def test_same_trie_as_from_rebuilt_texts(spark, monkeypatch, block):
    monkeypatch.setattr(x, "BLOCK", block)
    rows = made_up(block, 80)
    rows += [(3, None, "user", "first"), (3, None, "user", "first"), (7, 0, "user", "tie"), (7, 0, "user", "tie"), (None, 1, "user", "lost")]
    rows += [(c, t, "user", "long") for c in (100, 103, 1000) for t in range(60)]
    assert built(spark, rows) == plain_trie(rows)


def test_colliding_fingerprints_are_drawn_anew(spark, monkeypatch):
    bases, drawn = x._bases, []

    def weak_first(attempt):
        drawn.append(attempt)
        return bases(attempt) if attempt else bases(0) ** 0 * 1  # turns then count the same wherever they stand

    monkeypatch.setattr(x, "_bases", weak_first)
    rows = [(c, t, "user", text) for c, texts in ((0, "ab"), (20, "ba"), (40, "ab")) for t, text in enumerate(texts)]
    rows += [(c, t, "user", "same") for c in (0, 20, 40) for t in range(2, 12)]
    assert built(spark, rows) == plain_trie(rows)
    assert drawn == [0, 1]


def test_one_conversation_over_many_tasks_and_batches(spark):
    rows = [(c, t, "user", f"turn {t}") for c in (5, 8) for t in range(300)] + made_up(1, 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        assert built(spark, rows) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    assert built(spark, []) == []
