"""Encoding with a public tokenizer, one distinct word at a time.

For tokenizers that split on white space and drop it, a text's ids are those of its
words in a row. Most words of a corpus are repeats: each slice of text is reduced to its
distinct words (told apart by 64-bit hashes). Plain ones are merged all at a time; the
library encodes the others, when a worker first meets them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmeter.llm.batches import map_batches, text_slices, texts
from fleetmeter.llm.bpe import load_tokenizer
from fleetmeter.llm.merging import many_words
from fleetmeter.llm.words import Words, hash_words

REMEMBERED = 700_000
SLICE_BYTES = 4 << 20  # longer slices repeat more of their words


@lru_cache(maxsize=2)
def _memory(path: str) -> dict[bytes, bytes]:
    return {}


def _encoded(words: list[bytes], path: str) -> list[bytes]:
    """Ids of distinct words, 32-bit little-endian."""
    known = _memory(path)
    out = [known.get(w) for w in words]
    new = [i for i, ids in enumerate(out) if ids is None]
    if new:
        if len(known) + len(new) > REMEMBERED:
            known.clear()
        coded = load_tokenizer(path).encode_batch_fast([words[i].decode() for i in new], add_special_tokens=False)
        for i, c in zip(new, coded):
            out[i] = known[words[i]] = b"".join([x.to_bytes(4, "little") for x in c.ids])
    return out


def flat_lists(pool: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists ``picks`` of a pool of lists (list i: ends[i] up to ends[i + 1]) in a row, and where each begins."""
    first, count = ends[picks], ends[picks + 1] - ends[picks]
    total = np.concatenate([[0], np.cumsum(count)])
    return pool[np.arange(total[-1]) + np.repeat(first - total[:-1], count)], total


def encode_distinct(data: np.ndarray, words: Words, picked: np.ndarray, path: str,
                    others: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the distinct ones of the ``picked`` words; ``others`` gives the ids of those that aren't plain.

    Returns a pool of lists of ids, where each begins, and which list each picked word has.
    """
    _, first, which = np.unique(words.hashes[picked], return_index=True, return_inverse=True)
    starts, ends = words.starts[picked[first]], words.ends[picked[first]]
    many = many_words(path)
    plain = many.plain(data, starts, ends)
    ids, sizes = many.encode(data, starts[plain], ends[plain])
    coded = others([data[a:b].tobytes() for a, b in zip(starts[~plain].tolist(), ends[~plain].tolist())])
    place = np.empty(len(first), np.int64)
    place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(first))
    pool = np.concatenate([ids, np.frombuffer(b"".join(coded), "<u4")])
    return pool, np.concatenate([[0], np.cumsum([*sizes, *(len(c) // 4 for c in coded)], dtype=np.int64)]), place[which]


def encode_texts(column: pa.LargeStringArray, path: str) -> Iterator[np.ndarray]:
    """The ids of each text, without added special tokens."""
    for _, _, data, offsets in text_slices(column, SLICE_BYTES):
        words = hash_words(data, offsets)
        pool, ends, picks = encode_distinct(data, words, np.arange(len(words.hashes)), path, lambda rest: _encoded(rest, path))
        ids, total = flat_lists(pool, ends, picks)
        borders = total[words.bounds].tolist()
        yield from (ids[a:b] for a, b in zip(borders, borders[1:]))


def encode_documents(docs: DataFrame, path: str, end_id: int | None = None, width: int = 4) -> DataFrame:
    """doc_id and ``ids`` (little-endian integers of ``width`` bytes) of each text; null counts as empty.

    ``path`` names the tokenizer's file, which every worker must be able to read.
    ``end_id`` is appended to each document. Two bytes do for ids below 65,536.
    """
    tail = np.array([] if end_id is None else [end_id], f"<u{width}").tobytes()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [x.astype(f"<u{width}").tobytes() + tail for x in encode_texts(texts(batch), path)]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, ids binary")
