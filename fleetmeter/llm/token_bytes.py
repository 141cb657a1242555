"""Token ids of two kinds of public tokenizers, with the bytes of text that each token stands for.

Texts are encoded one distinct word at a time, and words are remembered. Both tokenizers
start a new token at a space, so the ids of a text are those of its words in a row.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from fleetmeter.llm.batches import without_collector
from fleetmeter.llm.bpe import merge_rules
from fleetmeter.llm.prefix_counts import PIECES_AT_A_TIME, PLAIN, PLAIN_PIECES, WORDS
from fleetmeter.llm.prefix_tables import LONGEST, prefix_tables
from fleetmeter.llm.wordwise import flat_lists

REMEMBERED = 300_000


class _WordMemory:
    """Ids of words, 32-bit little-endian, worked out when they are first met."""

    words: re.Pattern

    def __init__(self, tokens: list[bytes]) -> None:
        self.known: dict[str, bytes] = {}
        self.spelling = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.lengths = np.diff(self.ends)

    def _learn(self, words: list[str]) -> None:
        raise NotImplementedError

    @without_collector
    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has. Each text begins with a space."""
        words = [self.words.findall(t) for t in texts]
        distinct = set().union(*words)
        new = distinct - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:  # go on with the words of these texts
            self.known = {w: self.known[w] for w in distinct - new}
        self._learn(list(new))
        known = self.known
        ids = [b"".join([known[w] for w in ws]) for ws in words]
        return np.frombuffer(b"".join(ids), "<u4"), np.array([len(i) // 4 for i in ids], np.int64)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        return flat_lists(self.spelling, self.ends, ids)[0]


class ByteTokens(_WordMemory):
    """A byte-level BPE file of the tokenizers library; special tokens' strings are ordinary text."""

    words = WORDS

    def __init__(self, path: str) -> None:
        self.rules, self.tables = merge_rules(path), prefix_tables(path)
        super().__init__(self.tables.bytes)
        self.pieces: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        cut = {w: PLAIN_PIECES.findall(w) if PLAIN.fullmatch(w) else None for w in words}
        if len(self.pieces) > REMEMBERED:
            self.pieces = {p: self.pieces[p] for parts in cut.values() for p in parts or () if p in self.pieces}
        short = list({p for parts in cut.values() for p in parts or () if p not in self.pieces and len(p.encode()) <= LONGEST})
        for a in range(0, len(short), PIECES_AT_A_TIME):
            some = short[a:a + PIECES_AT_A_TIME]
            ids, n = self.tables.ids(self.tables.solve([p.encode() for p in some]))
            raw, ends = ids.astype("<u4").tobytes(), (np.cumsum(n) * 4).tolist()
            self.pieces.update({p: raw[x:y] for p, x, y in zip(some, [0, *ends], ends)})
        for w, parts in cut.items():
            if parts and all(p in self.pieces for p in parts):
                self.known[w] = b"".join([self.pieces[p] for p in parts])
            else:
                ids = [i for piece, _ in self.rules.pieces(w) for i in self.rules.merge(piece)]
                self.known[w] = np.array(ids, "<u4").tobytes()


class PieceTokens(_WordMemory):
    """A BPE model of the sentencepiece library with byte fallback, which puts a space before each text."""

    words = re.compile(r" +[^ ]*")

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        super().__init__([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in zip(ids, pieces)])
        self.space = np.array([self.model.piece_to_id("▁")], "<u4").tobytes()
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)  # no token goes on over a space

    def _learn(self, words: list[str]) -> None:
        for w, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1)):
            self.known[w] = np.array(ids, "<u4").tobytes()
        self.known[" "] = self.space

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.by_word:
            return super().encode(texts)
        ids = self.model.encode([t[1:] for t in texts], num_threads=1)
        return np.array([i for x in ids for i in x], "<u4"), np.array([len(x) for x in ids], np.int64)


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> ByteTokens:
    return ByteTokens(path)


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> PieceTokens:
    return PieceTokens(path)
