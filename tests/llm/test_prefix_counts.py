"""Prefix token counts against encoding every prefix with the tokenizers library."""

import os
import random

from fleetmeter.llm.prefix_counts import count_prefixes, fit_into, measure_documents, pack, prefix_counter, unpack
from fleetmeter.llm.wordwise import load_tokenizer
from fleetmeter.sources.work import stored

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library(text):
    return len(load_tokenizer(BYTES).encode(text, add_special_tokens=False).ids)


def samples():
    rng = random.Random(3)
    parts = ["the", " of", " ", "  ", "\n", "\n\n", "'re", "'ll", "'", "!!", "aaaa", "aaaaaaa", "Über", " straße", "中文字", "123",
             "4", "====", " international", "ization", "\t", " ", "é", "🙂", "x\x1cy", "don't", "--------"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(250)]


def test_every_prefix():
    counter = prefix_counter(BYTES)
    for text in samples():
        assert counter.prefixes(text) == [library(text[:i]) for i in range(len(text) + 1)], text


def every(steps):
    counts, ends = unpack(steps)
    out = [0]
    for count, end in zip(counts.tolist(), ends.tolist()):
        out += [count] * (end + 1 - len(out))
    return out


def test_stored_counts_hold_every_prefix(spark, documents):
    texts = [None, "", *samples(), "!\x1c! \x1c\x1d b", "some  words\n\n and more\u00a0of them \n"]
    counted = stored(count_prefixes(documents(texts), BYTES), "counted")
    for r in counted.collect():
        t = texts[r.doc_id] or ""
        assert every(r.steps) == [library(t[:i]) for i in range(len(t) + 1)], t
    for limit in (1, 7):
        for r in fit_into(counted, limit).collect():
            t = texts[r.doc_id] or ""
            assert r.fit_chars == max(i for i in range(len(t) + 1) if library(t[:i]) <= limit)
    jumps = [0, 1, 1, 40, 3, *[3] * 50, 300, 0]
    assert every(pack(jumps)) == jumps


def test_documents(spark, documents):
    special = "a <|endoftext|> b<|endoftext|><|endoftext|>\n c"
    texts = [None, "", " ", special, "word " * 30000, "x" * 3000, *samples()]
    got = {r.doc_id: r for r in measure_documents(documents(texts), BYTES, 5).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        assert (got[i].n_bytes, got[i].n_tokens) == (len(t.encode()), library(t))
        fit = got[i].fit_chars
        if t != special:
            assert library(t[:fit]) <= 5 and all(library(t[:k]) > 5 for k in range(fit + 1, min(len(t), fit + 40) + 1))
    assert measure_documents(documents(["a"]).where("false"), BYTES, 5).count() == 0
