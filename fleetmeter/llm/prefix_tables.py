"""Token counts and last tokens of all prefixes of many pieces at a time.

A piece is what a byte-level tokenizer merges within. The encoding of a prefix ends with
the one vocabulary token that stands at its end and keeps its border to the encoding of
what comes before it. Numpy finds that token for thousands of pieces side by side, from
the shortest prefix to the longest. Pieces are sorted first, and a prefix that several of
them begin with is worked out once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from fleetmeter.llm.bpe import MergeRules, merge_rules
from fleetmeter.llm.merging import ManyWords, byte_alphabet
from fleetmeter.llm.words import U, _powers

LONGEST = 64  # bytes; longer pieces are left to the caller
ROWS = 4096
TOKEN_SLOTS, BORDER_SLOTS = 20, 21  # powers of two
_BASE = 0xD1342543DE82EF95
_SPREAD = 0x9E3779B97F4A7C15


class ByteMerges(ManyWords):
    """Side-by-side merging under a tokenizer that leaves the text as it is."""

    def _agrees(self, path: str) -> bool:
        return False  # plain words of the other kind of tokenizer are not meant here


@dataclass(frozen=True)
class Prefixes:
    """Of each piece: its bytes (a row, padded), and in a column token count and last token of its first 0, 1, 2, ... bytes."""

    rows: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    last: np.ndarray


class PrefixTables:
    def __init__(self, rules: MergeRules, path: str) -> None:
        self.merges = ByteMerges(rules, path)
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        self.byte_of = np.zeros(512, np.uint8)
        self.byte_of[[ord(c) for c in byte_of]] = list(byte_of.values())
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in rules.ids.items() if t not in rules.special}
        self.bytes = [tokens.get(i, b"") for i in range(max(rules.ids.values()) + 1)]
        self.lengths = np.array([len(t) for t in self.bytes], np.int64)
        self.codes = (np.arange(1, 257, dtype=U) * U(_SPREAD)) ^ U(_BASE)
        self.up, self.down = _powers(_BASE, LONGEST + 1), _powers(pow(_BASE, -1, 1 << 64), LONGEST + 1)
        short = np.array([i for i, t in enumerate(self.bytes) if 0 < len(t) <= LONGEST], np.int32)
        rows, sizes = self._rows([self.bytes[i] for i in short])
        hashes = self._sums(rows)[sizes, np.arange(len(short))]
        self.reach = int(sizes.max())
        self.tables, left = [], np.arange(len(short))
        while len(left):  # tokens that lose their slot to another one go to the next table
            slot = hashes[left] >> U(64 - TOKEN_SLOTS)
            keys, ids, winner = np.zeros(1 << TOKEN_SLOTS, U), np.zeros(1 << TOKEN_SLOTS, np.int32), np.zeros(1 << TOKEN_SLOTS, np.int64)
            keys[slot], ids[slot], winner[slot] = hashes[left], short[left], left
            self.tables.append((keys, ids))
            left = left[winner[slot] != left]
            hashes = hashes * U(_SPREAD)  # another slot in each table
        self.borders = np.full(1 << BORDER_SLOTS, -1, np.int64)  # twice the pair, plus 1 if its border stays

    @staticmethod
    def _rows(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' bytes, one row each, padded with zeros; and their sizes."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        inside = np.arange(sizes.max()) < sizes[:, None]
        rows = np.zeros(inside.shape, np.uint8)
        rows[inside] = np.frombuffer(b"".join(pieces), np.uint8)
        return rows, sizes

    def _sums(self, rows: np.ndarray) -> np.ndarray:
        """Running hash sums along each row; the result has a column for each row."""
        out = np.zeros((rows.shape[1] + 1, len(rows)), U)
        np.cumsum(self.codes[rows.T] * self.up[:rows.shape[1], None], axis=0, out=out[1:])
        return out

    def _tokens(self, hashes: np.ndarray) -> np.ndarray:
        """The token with each hash, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        for keys, ids in self.tables:
            slot = hashes >> U(64 - TOKEN_SLOTS)
            np.copyto(out, ids[slot], where=keys[slot] == hashes)
            hashes = hashes * U(_SPREAD)
        return out

    def _stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the encoding of two tokens' text is these two tokens."""
        pairs = left.astype(np.int64) * len(self.bytes) + right
        slot = (pairs.view(U) * U(_SPREAD)) >> U(64 - BORDER_SLOTS)
        found = self.borders[slot]
        new = np.flatnonzero(found >> 1 != pairs)
        if len(new):
            distinct, place = np.unique(pairs[new], return_inverse=True)
            stays = self._merged_apart(distinct // len(self.bytes), distinct % len(self.bytes))
            found[new] = pairs[new] * 2 + stays[place]
            self.borders[slot[new]] = found[new]
        return (found & 1).astype(bool)

    def _merged_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = np.empty(len(left), bool)
        order = np.argsort(self.lengths[left] + self.lengths[right], kind="stable")
        for a in range(0, len(order), ROWS):
            some = order[a:a + ROWS]
            rows, sizes = self._rows([self.bytes[x] + self.bytes[y] for x, y in zip(left[some].tolist(), right[some].tolist())])
            symbols = np.where(np.arange(rows.shape[1]) < sizes[:, None], self.merges.inner[rows], -1)
            merged = self.merges._merge(symbols)
            out[some] = (merged[:, 0] == left[some]) & (merged[:, 1] == right[some])
        return out

    def solve(self, pieces: list[bytes]) -> Prefixes:
        """Prefixes of up to ``LONGEST`` bytes long pieces (not empty), in the given order."""
        given, sizes = self._rows(pieces)
        width = given.shape[1]
        order = np.argsort(given.view(f"S{width}").ravel(), kind="stable")
        rows, length = given[order], sizes[order]
        shared = np.zeros(len(rows), np.int64)  # bytes that a piece has in common with the one before
        shared[1:] = np.minimum(np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(1), np.minimum(length[1:], length[:-1]))
        sums = self._sums(rows)
        counts, last = np.zeros((width + 1, len(rows)), np.int16), np.zeros((width + 1, len(rows)), np.int32)
        each = np.arange(len(rows))
        for end in range(1, width + 1):
            new = (length >= end) & (shared < end)
            todo = np.flatnonzero(new)
            for start in range(max(0, end - self.reach), end):
                if not len(todo):
                    break
                token = self._tokens((sums[end, todo] - sums[start, todo]) * self.down[start])
                some = np.flatnonzero(token >= 0)
                if start and len(some):
                    some = some[self._stay(last[start, todo[some]], token[some])]
                if len(some):
                    rest = np.ones(len(todo), bool)
                    rest[some] = False
                    last[end, todo[some]], counts[end, todo[some]] = token[some], counts[start, todo[some]] + 1
                    todo = todo[rest]
            source = np.maximum.accumulate(np.where(shared < end, each, 0))
            last[end], counts[end] = last[end, source], counts[end, source]
        back = np.empty(len(order), np.int64)
        back[order] = each
        return Prefixes(given, sizes, counts[:, back], last[:, back])

    def ids(self, solved: Prefixes) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in a row, and how many each has."""
        n = solved.counts[solved.sizes, np.arange(len(solved.sizes))].astype(np.int64)
        place = np.cumsum(n) - 1
        out = np.empty(int(n.sum()), np.uint32)
        todo, at = np.arange(len(n)), solved.sizes.copy()
        while len(todo):
            token = solved.last[at, todo]
            out[place] = token
            at = at - self.lengths[token]
            go = at > 0
            todo, at, place = todo[go], at[go], place[go] - 1
        return out, n


@lru_cache(maxsize=2)
def prefix_tables(path: str) -> PrefixTables:
    return PrefixTables(merge_rules(path), path)
