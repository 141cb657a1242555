"""BPE merging of many words at a time.

Numpy merges the pieces of thousands of words side by side: a row for each piece, and in
each round every row joins its pair of lowest rank, the leftmost first. That is the
tokenizer's own rule, so the ids are the same. It covers plain words: ASCII and accented
Latin letters, digits and signs. Others are left to the caller.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from fleetmeter.llm.bpe import MergeRules, load_tokenizer, merge_rules

NEVER = np.int32((1 << 31) - 1)
LONGEST = 64  # bytes; longer words aren't plain
ROWS = 4096
SLOTS_LOG2 = 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_LATIN = 0xC3  # first byte of the letters from À to ÿ in UTF-8
_LETTER, _DIGIT, _SIGN = 0, 1, 2


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def _byte_classes() -> np.ndarray:
    out = np.full(256, _SIGN, np.uint8)
    out[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = _LETTER
    out[ord("0"):ord("9") + 1] = _DIGIT
    return out


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII and accented Latin letters of UTF-8 bytes."""
    out = data.copy()
    out[(data >= ord("A")) & (data <= ord("Z"))] += 32
    second = np.flatnonzero(data[:-1] == _LATIN) + 1
    out[second[(data[second] <= 0x9E) & (data[second] != 0x97)]] += 32
    return out


class ManyWords:
    """Encodes plain words under a tokenizer that lower-cases and splits letters, digits and signs."""

    def __init__(self, rules: MergeRules, path: str) -> None:
        alphabet = byte_alphabet()
        self.inner = np.array([rules.ids.get(c, 0) for c in alphabet], np.int32)
        self.last = np.array([rules.ids.get(c + rules.end, 0) for c in alphabet], np.int32)
        self.classes = _byte_classes()
        self.size = max(rules.ids.values()) + 1
        self.pairs = np.array([rules.ids[a] * self.size + rules.ids[b] for a, b in rules.rank], np.int64)  # by rank
        self.joined = np.array([rules.ids[a + b] for a, b in rules.rank], np.int32)
        self.slots, left = [], np.arange(len(self.pairs), dtype=np.int32)
        while len(left):  # pairs that lose their slot to another one go to the next table
            table = np.zeros(1 << SLOTS_LOG2, np.int32)
            slot = self._slot(self.pairs[left], len(self.slots))
            table[slot] = left
            self.slots.append(table)
            left = left[table[slot] != left]
        self.strange = np.zeros(256, bool)
        self.strange[[*range(0x21), ord("'"), ord("<"), 0x7F, *range(0xC4, 0x100), 0xC2]] = True
        self.fits = self._agrees(path)

    def _agrees(self, path: str) -> bool:
        """Whether the tokenizer treats plain words as assumed here, tried on every letter and sign."""
        words = [c + x for c in map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x100)]) for x in ("", "The", "12", "é!", ".a")]
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in raw])
        starts = ends - [len(w) for w in raw]
        data = np.frombuffer(b"".join(raw), np.uint8)
        plain = np.flatnonzero(self._plain(data, starts, ends))
        ids, _ = self.encode(data, starts[plain], ends[plain])
        text = " ".join(words[i] for i in plain)
        return ids.tolist() == load_tokenizer(path).encode(text, add_special_tokens=False).ids

    def _plain(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        strange = self.strange[data]
        strange[1:] |= (data[:-1] == _LATIN) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs × and ÷
        total = np.concatenate([[0], np.cumsum(strange)])
        return (total[ends] == total[starts]) & (ends - starts <= LONGEST)

    def plain(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which words :meth:`encode` can take."""
        return self._plain(data, starts, ends) if self.fits else np.zeros(len(starts), bool)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        text = lower(data)[np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)]
        kind = self.classes[text]
        begins = np.ones(len(text), bool)
        begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        begins[first] = True
        at = np.flatnonzero(begins)
        length = np.diff(at, append=len(text))
        symbols = self.inner[text]
        symbols[at + length - 1] = self.last[text[at + length - 1]]

        n_ids, merged = np.ones(len(at), np.int64), []
        order = np.argsort(length, kind="stable")
        for a in range(0, len(order), ROWS):
            pieces = order[a:a + ROWS]
            width = int(length[pieces[-1]])
            place = np.arange(width)
            inside = place < length[pieces][:, None]
            rows = np.where(inside, symbols[np.minimum(at[pieces][:, None] + place, len(text) - 1)], -1)
            rows = self._merge(rows) if width > 1 else rows
            n_ids[pieces] = (rows >= 0).sum(1)
            merged.append((pieces, rows))
        begin = np.cumsum(n_ids) - n_ids
        out = np.empty(int(n_ids.sum()), np.uint32)
        for pieces, rows in merged:
            row, column = np.nonzero(rows >= 0)
            out[begin[pieces[row]] + column] = rows[row, column]
        return out, np.add.reduceat(n_ids, np.searchsorted(at, first))

    @staticmethod
    def _slot(pairs: np.ndarray, table: int) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(_MULTIPLIER + 2 * table)) >> np.uint64(64 - SLOTS_LOG2)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; NEVER if it doesn't merge or one of them is missing (-1)."""
        pair = np.where((a >= 0) & (b >= 0), a.astype(np.int64) * self.size + b, -1)
        out = np.full(pair.shape, NEVER, np.int32)
        for n, table in enumerate(self.slots):
            rank = table[self._slot(pair, n)]
            np.copyto(out, rank, where=self.pairs[rank] == pair)
        return out

    def _merge(self, rows: np.ndarray) -> np.ndarray:
        """Merge each row of ids, padded with -1 at its end, until no pair is left."""
        out = rows.copy()
        todo = np.arange(len(rows))
        ranks = np.full(rows.shape, NEVER, np.int32)  # of the pair that begins at each place
        ranks[:, :-1] = self._rank(rows[:, :-1], rows[:, 1:])
        place = np.arange(rows.shape[1] - 1)
        while True:
            i = ranks.argmin(1)
            least = ranks[np.arange(len(todo)), i]
            go = least < NEVER
            if not go.all():
                out[todo[~go]] = rows[~go]
                todo, rows, ranks, i, least = todo[go], rows[go], ranks[go], i[go], least[go]
            if not len(todo):
                return out
            each = np.arange(len(todo))
            rows[:, :-1] = np.where(place > i[:, None], rows[:, 1:], rows[:, :-1])
            ranks[:, :-1] = np.where(place >= i[:, None], ranks[:, 1:], ranks[:, :-1])
            rows[:, -1], ranks[:, -1] = -1, NEVER
            rows[each, i] = self.joined[least]
            after = np.minimum(i + 1, rows.shape[1] - 1)
            ranks[each, i] = np.where(after > i, self._rank(rows[each, i], rows[each, after]), NEVER)
            inner = np.flatnonzero(i > 0)
            ranks[inner, i[inner] - 1] = self._rank(rows[inner, i[inner] - 1], rows[inner, i[inner]])


@lru_cache(maxsize=2)
def many_words(path: str) -> ManyWords:
    return ManyWords(merge_rules(path), path)
