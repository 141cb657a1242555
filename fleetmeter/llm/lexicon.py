"""BPE encoding through a lexicon automaton, and decoding.

Frequent words, with the ids they encode to, are compiled into a minimal acyclic
transducer: words share beginnings and endings, and the numbers on the path of a word
add up to its place in the table of ids. The automaton is a file that every worker
maps into memory, so the processes of a machine share one copy. numpy walks all words
of a slice of text through it at a time. Words that aren't in it are merged by the
tokenizer's rules, with the same result: the lexicon decides speed only.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.batches import map_batches, text_slices, texts
from fleetmeter.llm.bpe import MergeRules, merge_rules
from fleetmeter.llm.words import hash_words
from fleetmeter.llm.wordwise import encode_distinct, flat_lists

LEXICON_WORDS = 50_000
RAREST = 1_000_000  # a word in the lexicon makes up at least one part in so many of all text
REMEMBERED = 200_000
ROWS_AT_A_TIME = 1000


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS) -> list[bytes]:
    """The ``n`` most frequent white-space separated words of all texts; ties in byte order.

    Words that make up less than a millionth of the text are left out first, so what is
    sorted and sent to the driver has a bound that no corpus exceeds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for text in texts(batch):
                counts.update(text.as_buffer().to_pybytes().split())
                if len(counts) > REMEMBERED:
                    yield flush()
        yield flush()

    counted = docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    size = docs.agg(F.sum(F.octet_length("text") + 1).alias("n")).first()["n"] or 0
    weight = F.col("n") * (F.octet_length("word") + 1)  # with the space after it
    common = counted.where(weight * RAREST >= size)
    return [bytes(r.word) for r in common.orderBy(F.desc("n"), "word").limit(n).collect()]


class Encoder:
    """Exact encoding of single words by the tokenizer's own rules."""

    def __init__(self, rules: MergeRules) -> None:
        self.rules = rules
        self.known: dict[str, list[int]] = {}
        self.words: dict[bytes, bytes] = {}

    def remembered(self, word: bytes) -> bytes:
        """The ids of a word, 32-bit little-endian, worked out when it is first asked for."""
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            ids = self.words[word] = b"".join([i.to_bytes(4, "little") for i in self.encode(word.decode())])
        return ids

    def encode(self, word: str) -> list[int]:
        out: list[int] = []
        for part in self.rules.by_special(word):
            if part in self.rules.special:
                out.append(self.rules.special[part])
                continue
            for piece, _ in self.rules.pieces(part) if part else ():
                ids = self.known.get(piece)
                if ids is None:
                    if len(self.known) > REMEMBERED // 2:
                        self.known.clear()
                    ids = self.known[piece] = self.rules.merge(piece)
                out += ids
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(merge_rules(path))


def compile_lexicon(words: list[bytes], encode) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of ``words`` as arrays; ``encode`` gives a word's ids.

    ``move`` and ``skip`` have a row for each state and a column for each byte in use:
    the next state (0: none) and what to add to the word's number. State 1 is the start.
    """
    words = sorted(set(words))
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = [(False, ())]
    open_: list[tuple[bool, list]] = [(False, [])]  # the states along the last word

    def close(depth: int, word: bytes) -> None:
        """Fix the states below ``depth``; equal ones become one."""
        for level in range(len(word), depth, -1):
            final, moves = open_.pop()
            state = (final, tuple(moves))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            open_[-1][1].append((word[level - 1], known[state]))

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared, last)
        open_ += [(False, []) for _ in word[shared:]]
        open_[-1] = (True, open_[-1][1])
        last = word
    close(0, last)
    root = (open_[0][0], tuple(open_[0][1]))
    states.append(root)
    size = [0] * len(states)
    for s in range(1, len(states)):
        size[s] = states[s][0] + sum(size[t] for _, t in states[s][1])
    used = sorted({b for w in words for b in w})
    column = np.zeros(256, np.int32)  # column 0 leads nowhere: bytes that no word has
    column[used] = np.arange(1, len(used) + 1)
    move = np.zeros((len(states), len(used) + 1), np.int32)
    skip = np.zeros_like(move)
    for s, (final, moves) in enumerate(states):
        before = int(final)
        for b, t in moves:
            move[s, column[b]], skip[s, column[b]] = t, before
            before += size[t]
    ids = [encode(w.decode()) for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    return {"column": column, "move": move, "skip": skip, "final": np.array([f for f, _ in states]),
            "root": np.array([len(states) - 1]), "ends": ends.astype(np.int64),
            "ids": np.array([i for x in ids for i in x], np.uint32)}


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str) -> None:
        flat = np.load(path, mmap_mode="r")
        names = ("column", "move", "skip", "final", "root", "ends", "ids")
        at = 1 + 2 * len(names)
        for i, name in enumerate(names):
            rows, columns = int(flat[1 + 2 * i]), int(flat[2 + 2 * i])
            part = flat[at:at + rows * columns]
            setattr(self, name, part.reshape(rows, columns) if name in ("move", "skip") else part)
            at += rows * columns

    @staticmethod
    def save(parts: dict[str, np.ndarray], path: str) -> None:
        """One array of 32-bit integers: the shapes, then the parts."""
        shapes = [n for p in parts.values() for n in (p.shape if p.ndim == 2 else (len(p), 1))]
        np.save(path, np.concatenate([[len(parts)], shapes, *[p.ravel() for p in parts.values()]]).astype(np.uint32))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each word's number in the lexicon, or -1."""
        out = np.full(len(starts), -1, np.int64)
        todo = np.arange(len(starts))
        at, end = starts.copy(), ends
        state = np.full(len(starts), self.root[0], np.uint32)
        number = np.zeros(len(starts), np.int64)
        width = self.move.shape[1]
        move, skip = self.move.reshape(-1), self.skip.reshape(-1)
        columns = self.column[data]
        while len(todo):
            edge = state.astype(np.int64) * width + columns[at]
            state = move[edge]
            number = number + skip[edge]
            at = at + 1
            done = at == end
            over = done & (self.final[state] > 0)
            out[todo[over]] = number[over]
            go = np.flatnonzero(~done & (state > 0))
            todo, at, end, state, number = todo[go], at[go], end[go], state[go], number[go]
        return out


@lru_cache(maxsize=4)
def _mapped(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def publish_lexicon(spark: SparkSession, words: list[bytes], tokenizer: str) -> str:
    """Compile ``words`` and have Spark hand the file to every worker; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    Lexicon.save(compile_lexicon(words, encoder(tokenizer).encode), path)
    spark.sparkContext.addFile(path)
    return name


def _encode_slice(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon, path: str) -> list[bytes]:
    words = hash_words(data, offsets)
    numbers = lexicon.find(data, words.starts, words.ends)
    unseen = np.flatnonzero(numbers < 0)
    extra, places, picks = encode_distinct(data, words, unseen, path, lambda rest: [encoder(path).remembered(w) for w in rest])
    ends = np.concatenate([lexicon.ends[:-1].astype(np.int64), int(lexicon.ends[-1]) + places])
    pool = np.concatenate([lexicon.ids, extra])
    numbers[unseen] = picks + len(lexicon.ends) - 1
    ids, total = flat_lists(pool, ends, numbers)
    borders = total[words.bounds].tolist()
    return [ids[a:b].astype("<u4").tobytes() for a, b in zip(borders, borders[1:])]


def encode_documents(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """doc_id and ``ids`` (binary, 32-bit little-endian) as the tokenizers library gives them.

    ``tokenizer`` names a BPE file that every worker can read, of the kind that drops
    white space; ``lexicon`` is what :func:`publish_lexicon` returned for it. No special
    tokens are added; their strings inside a text give their ids. Null counts as empty.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: list[bytes] = []
        for _, _, data, offsets in text_slices(texts(batch)):
            out += _encode_slice(data, offsets, _mapped(lexicon), tokenizer)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(out, pa.binary())})

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, ids binary", ROWS_AT_A_TIME)


def _decoded(ids: np.ndarray, strings: dict[int, str]) -> str:
    numbers = ids.tolist()
    try:
        return " ".join([strings[i] for i in numbers])
    except KeyError:
        return " ".join([strings[i] for i in numbers if i in strings])


def decode_documents(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and ``text``: the tokens' strings, special ones included, joined by spaces.

    That is how the library decodes for a tokenizer file that names no decoder; ids
    outside the vocabulary are left out, as there.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        strings = merge_rules(tokenizer).strings
        none = np.zeros(0, "<u4")
        out = [_decoded(np.frombuffer(ids.as_buffer(), "<u4") if ids.is_valid else none, strings) for ids in batch.column("ids")]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "text": pa.array(out, pa.string())})

    return map_batches(tokens.select("doc_id", "ids"), run, "doc_id bigint, ids binary, text string", ROWS_AT_A_TIME)


def round_trip_digests(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of each document's ids and of the text they decode to.

    What :func:`encode_documents` and :func:`decode_documents` give, in one step for each
    slice of text: neither ids nor decoded texts leave the worker or pile up in it.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        strings = merge_rules(tokenizer).strings
        n, ids_digest, text_digest = [], [], []
        for _, _, data, offsets in text_slices(texts(batch)):
            for ids in _encode_slice(data, offsets, _mapped(lexicon), tokenizer):
                n.append(len(ids) // 4)
                ids_digest.append(sha256(ids).hexdigest())
                text_digest.append(sha256(_decoded(np.frombuffer(ids, "<u4"), strings).encode()).hexdigest())
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(n, pa.int64()),
                                "ids_sha256": pa.array(ids_digest, pa.string()), "decoded_sha256": pa.array(text_digest, pa.string())})

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                       ROWS_AT_A_TIME)
