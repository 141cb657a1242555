"""Links between two tokenizers' tokens, against comparing all tokens of a text with one another."""

import os
import random
from collections import Counter
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pytest

from fleetmeter.llm import token_alignment as x
from fleetmeter.llm.token_bytes import byte_tokens, piece_tokens

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(A)
    a_model.encode_special_tokens = True
    return a_model, SentencePieceProcessor(model_file=B)


def spans_of(text):
    """(id, start, end) of each token by the libraries themselves; none if they don't give the text back."""
    if not text:
        return [], []
    a_model, b_model = libraries()
    out = []
    for ids, tokens in ((a_model.encode(" " + text, add_special_tokens=False).ids, byte_tokens(A)), (b_model.encode(text), piece_tokens(B))):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + int(tokens.lengths[i])))
            at = found[-1][2]
        if tokens.spell(np.array(ids, np.int64)).tobytes() != (" " + text).encode():
            return [], []
        out.append(found)
    return out


def expected(texts):
    tokens = [spans_of(t) for t in texts]
    links = [[(i, j) for i, a0, a1 in a for j, b0, b1 in b if a0 < b1 and b0 < a1] for a, b in tokens]
    count = Counter(p for ls in links for p in set(ls))
    highest = {}
    for (i, _), n in count.items():
        highest[i] = max(n, highest.get(i, 0))
    out = {}
    for k, ((a, b), ls) in enumerate(zip(tokens, links)):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)))
            start = cut
        out[k] = (len(a), len(b), len(groups), len(ls), sum(count[p] == highest[p[0]] for p in ls), sum(count[p] for p in ls),
                  sha256(";".join(groups).encode()).hexdigest() if a else "")
    return out


@pytest.mark.parametrize("slice_bytes", [60, 8 << 20])
def test_same_links_as_all_pairs(spark, documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(x, "SLICE_BYTES", slice_bytes)
    rng = random.Random(2)
    parts = ["the ", "of", " ", "  ", "\n", "\n\n", "don't ", "=====", "straße ", "中文字", "1234", "🙂", "ization ", "\t", "é", "<|endoftext|>", "</s>"]
    texts = [None, "", " ", "   ", "a ", "the end\n", "a▁b", "x\x00y", "z" * 300, "Zoé ", *["the cat sat on the mat"] * 3,
             *["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(60)]]
    found = {r.doc_id: tuple(r)[1:] for r in x.align_tokenizers(documents(texts), A, B).collect()}
    assert found == expected(texts)


def test_empty_table(spark, documents):
    assert x.align_tokenizers(documents(["a"]).where("false"), A, B).count() == 0


def test_products():
    a_lengths, b_lengths = np.array([2, 1, 4, 1, 1]), np.array([1, 2, 4, 2])
    found = x.align(np.arange(5), np.arange(4), a_lengths, b_lengths)
    assert (found.a_group.tolist(), found.b_group.tolist()) == ([0, 0, 1, 2, 2], [0, 0, 1, 2])
    assert x.covers(b_lengths).columns.tolist() == x.spans(b_lengths).transpose().columns.tolist()
    overlaps, together = found.overlaps(), found.same_group()
    assert (np.diff(overlaps.bounds).tolist(), overlaps.columns.tolist()) == ([2, 1, 1, 1, 1], [0, 1, 1, 2, 3, 3])
    assert overlaps.values.tolist() == [1, 1, 1, 4, 1, 1]
    assert (np.diff(together.bounds).tolist(), together.columns.tolist()) == ([2, 2, 1, 1, 1], [0, 1, 0, 1, 2, 3, 3])
    rng = np.random.default_rng(1)
    for left, right in [(rng.random((6, 5)) < 0.4, rng.random((5, 7)) < 0.4), (np.zeros((3, 2), bool), np.ones((2, 2), bool))]:
        made = [x.Matrix(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in (left, right)]
        product, dense = made[0].times(made[1]), np.zeros((len(left), right.shape[1]), int)
        rows = np.repeat(np.arange(len(left)), np.diff(product.bounds))
        dense[rows, product.columns] = product.values
        assert (dense == left.astype(int) @ right.astype(int)).all()
