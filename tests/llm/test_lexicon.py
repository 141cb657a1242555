"""Lexicon encoding and decoding against the tokenizers library."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from fleetmeter.llm import lexicon as x
from fleetmeter.llm.wordwise import load_tokenizer

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_automaton_numbers_exactly_its_words(tmp_path):
    rng = random.Random(1)
    some = lambda: bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 7)))
    words = sorted({some() for _ in range(200)})
    parts = x.compile_lexicon(words, lambda w: [len(w)] * len(w))
    assert len(parts["final"]) < sum(map(len, words)) / 2  # endings are shared
    x.Lexicon.save(parts, str(tmp_path / "lexicon.npy"))
    lexicon = x.Lexicon(str(tmp_path / "lexicon.npy"))
    tried = words + [some() + b"d" for _ in range(50)] + [some() for _ in range(300)]
    data = np.frombuffer(b"".join(tried), np.uint8)
    ends = np.cumsum([len(w) for w in tried])
    got = lexicon.find(data, ends - [len(w) for w in tried], ends)
    assert got.tolist() == [words.index(w) if w in words else -1 for w in tried]


@pytest.mark.parametrize("size", [0, 5, 1000])
def test_same_ids_and_text_as_the_library(spark, documents, size):
    texts = [None, "", " \n ", "It's THE end<|endoftext|>. <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "the cat sat\n" * 20000,
             "É é İ ΣΑΣ ß 中文 ½ ١ don't we'll 'RE x\x1cy a b 🙂🙂", "z" * 500, *["the of and to a " * 3 + f"w{i} É{i}!" for i in range(200)]]
    docs = documents(texts)
    words = x.frequent_words(docs, size) if size else []
    if size == 5:
        assert words == [b"the", b"cat", b"sat", b"a", b"and"]
    name = x.publish_lexicon(spark, words, WORDS)
    tokens = x.encode_documents(docs, WORDS, name)
    digests = {r.doc_id: r for r in x.round_trip_digests(docs, WORDS, name).collect()}
    tok = load_tokenizer(WORDS)
    rows = {r.doc_id: r for r in x.decode_documents(tokens, WORDS).collect()}
    for i, text in enumerate(texts):
        ids = tok.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].text == tok.decode(ids, skip_special_tokens=False)
        assert (digests[i].n_tokens, digests[i].ids_sha256, digests[i].decoded_sha256) == (
            len(ids), sha256(rows[i].ids).hexdigest(), sha256(rows[i].text.encode()).hexdigest())
    assert x.decode_documents(tokens.where("false"), WORDS).count() == 0
