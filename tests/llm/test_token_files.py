"""Token files: exact round trips, restarts inside a block, checksums, and ids as the library gives them."""

import os
import zlib

import numpy as np
import pytest

from fleetmeter.llm import token_files as t
from fleetmeter.llm.wordwise import encode_documents, load_tokenizer

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n,lanes,kinds", [(0, 1, 5), (1, 4, 5), (1000, 7, 1), (5000, 16, 300), (4096, 64, 40000)])
def test_blocks_decode_from_any_place(n, lanes, kinds):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), kinds) - 1
    counts = np.bincount(ids, minlength=kinds) + (np.arange(kinds) % 3 == 0)
    table = t.Frequencies.of(counts)
    coded = t.encode(ids, table, lanes, every=3)
    for first, after in ((0, None), (n // 2, n // 2 + 9), (n - 1, n), (n, n)):
        first = max(first, 0)
        got = t.decode(coded, n, table, table.owners(), first, after, every=3)
        assert got.tolist() == ids[first:after].tolist()


def test_file_round_trip(spark, documents, scratch_dir, monkeypatch):
    texts = [None, "", "Hello, it's  <|endoftext|> <|ENDOFTEXT|> Ünïcode x\x1cy", "the cat\n" * 30000, "a b", "a b"]
    texts += [f"row {i} é İ ΣΣ 中文" for i in range(300)]
    tokens = encode_documents(documents(list(zip(range(900, 0, -2), texts))), WORDS, end_id=1)
    t.write_token_file(tokens, f"{scratch_dir}/file", 49408, parts=3)
    rows = t.read_token_file(spark, f"{scratch_dir}/file", lambda x: zlib.crc32(x.astype("<u4").tobytes()), "crc bigint").collect()
    start = 0
    for r, (doc, text) in zip(sorted(rows), sorted(zip(range(900, 0, -2), texts)), strict=True):
        ids = [*load_tokenizer(WORDS).encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(r) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_damage_is_noticed(spark, documents, scratch_dir):
    tokens = encode_documents(documents(["a b c"]), WORDS)
    t.write_token_file(tokens, f"{scratch_dir}/good", 49408)
    blocks = spark.read.parquet(f"{scratch_dir}/good/blocks").selectExpr("* except (checksum)", "checksum + 1 as checksum")
    blocks.write.parquet(f"{scratch_dir}/bad/blocks")
    spark.read.parquet(f"{scratch_dir}/good/frequencies").write.parquet(f"{scratch_dir}/bad/frequencies")
    with pytest.raises(Exception, match="checksum"):
        t.read_token_file(spark, f"{scratch_dir}/bad").collect()


def test_empty_table(spark, documents, scratch_dir):
    t.write_token_file(encode_documents(documents(["a"]).where("false"), WORDS), f"{scratch_dir}/none", 49408)
    assert t.read_token_file(spark, f"{scratch_dir}/none").count() == 0
