"""Token counts of every prefix of a text, without encoding any prefix anew.

For each place in a piece there is exactly one vocabulary token with which the
encoding of the text up to there ends, and what stands before that token is the
encoding of the shorter prefix. So one pass from left to right finds the last token of
each prefix from the shorter ones, and the count is one more than theirs.

The counts of a text are kept as steps, a byte each: by how much the count changes (plus
8, high half) and for how many characters it then stays (low half). Steps of a text are
those of its words one after the other. Budget and truncation questions are then
lookups, for any limit, without the text or the tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetmeter.llm.batches import map_batches, text_slices, texts, without_collector
from fleetmeter.llm.bpe import NEVER, MergeRules, merge_rules
from fleetmeter.llm.prefix_tables import LONGEST, PrefixTables, prefix_tables

REMEMBERED = 500_000
PIECES_AT_A_TIME = 30_000
SLICE_BYTES = 4 << 20  # so many words are new at once that working on them side by side pays
# White space as tokenizers see it: four control characters that Python counts too are none.
_SPACES = re.compile(r"[^\S\x1c-\x1f]{2,}")
# Runs that are cut into pieces alike in any text: words with at most one space before them, a single other
# white space before a word, and longer runs of white space with the word after them.
WORDS = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f](?=[\S\x1c-\x1f])|[^\S\x1c-\x1f]+[\S\x1c-\x1f]*")
# Words of ASCII and accented Latin letters, digits and signs, without quotes that could begin a contraction.
PLAIN = re.compile(r" ?[!-&(-~À-ÖØ-öø-ÿ]+")
PLAIN_PIECES = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[!-/:-@[-`{-~]+")


def pack(counts: list[int]) -> bytes:
    """Steps of the token counts of all prefixes, which begin with that of the empty one."""
    out = bytearray()
    for before, count in pairwise(counts):
        change = count - before
        if not change and out and out[-1] & 15 < 15:
            out[-1] += 1
            continue
        while not -8 <= change <= 7:
            part = max(-8, min(7, change))
            out.append(part + 8 << 4)
            change -= part
        out.append(change + 8 << 4 | 1)
    return bytes(out)


def unpack(steps: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token counts in text order, and the length of the longest prefix up to which each holds."""
    s = np.frombuffer(steps, np.uint8)
    stays = s & 15
    counts, ends = np.cumsum((s >> 4).astype(np.int64) - 8), np.cumsum(stays, dtype=np.int64)
    return counts[stays > 0], ends[stays > 0]


class PrefixCounter:
    """Prefix token counts under a byte-level BPE tokenizer without text normalisation."""

    def __init__(self, rules: MergeRules, tables: PrefixTables) -> None:
        self.rules, self.tables = rules, tables
        self.right: dict[str, list[tuple[str, int]]] = {}
        self.left: dict[str, list[tuple[str, int]]] = {}
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        self.known: dict[str, bytes] = {}  # steps of words
        self.pieces: dict[str, bytes] = {}  # steps of pieces
        self.piece = lru_cache(maxsize=1 << 17)(self._piece)

    def _edge(self, token: str, side: int, known: dict) -> list[tuple[str, int]]:
        """The parts that stood at one end of a token while it was merged, and the rank that ended each."""
        if token not in known:
            parts, until = [], NEVER
            part = token
            while True:
                parts.append((part, until))
                if part not in self.rules.split:
                    break
                halves = self.rules.split[part]
                part, until = halves[side], halves[2]
            known[token] = parts
        return known[token]

    def _fits(self, a: str, b: str) -> bool:
        """Whether the encoding of ``a`` + ``b`` keeps both tokens: no merge crosses the border first."""
        rank_of, left = self.rules.rank.get, self.left.get(b) or self._edge(b, 0, self.left)
        for x, x_until in self.right.get(a) or self._edge(a, 1, self.right):
            for y, y_until in left:
                rank = rank_of((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _piece(self, piece: str) -> list[int]:
        """Token count of each prefix of a piece (in the byte alphabet), the empty one first."""
        ids, fits, longest = self.rules.ids, self.fits, self.rules.longest
        counts, last = [0], [""]
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - longest), end):
                token = piece[start:end]
                if token in ids and (not start or fits(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def prefixes(self, text: str) -> list[int]:
        """Token count of each prefix of ``text``, by code points, the empty one first.

        Each is the count that encoding the prefix by itself gives. A special token's
        string can't be cut: it counts as one token from its first character on.
        """
        out = [0]
        for part in self.rules.by_special(text):
            base, begun = out[-1], len(out) - 1
            if part in self.rules.special:
                out += [base + 1] * len(part)
                continue
            for piece, (a, b) in self.rules.pieces(part):
                so_far, counts, place = out[-1], self.piece(piece), 0
                if len(piece) == b - a:
                    out += [so_far + n for n in counts[1:]]
                else:
                    for c in part[a:b]:
                        place += len(c.encode())
                        out.append(so_far + counts[place])
                if piece[0] == "'" and b - a == 3 and piece[1:] in ("re", "ve", "ll"):
                    out[-2] = so_far + 2  # cut short, it is no contraction: the quote and the letter part
            # A cut inside white space leaves one run at the end, which is a piece of its own.
            for run in _SPACES.finditer(part):
                a, b = run.span()
                counts = self.piece("".join(p for p, _ in self.rules.pieces(run[0])))
                place = 0
                for i, c in enumerate(run[0], begun + a + 1):
                    place += len(c.encode())
                    out[i] = out[begun + a] + counts[place]
        return out

    def _learn(self, words: list[str]) -> None:
        """Work out the steps of new words: the pieces of plain ones all at a time, others one by one."""
        known, plain = self.known, PLAIN.fullmatch
        cut = {}
        for w in words:
            if plain(w):
                cut[w] = PLAIN_PIECES.findall(w)
            else:
                known[w] = pack(self.prefixes(w))
        pieces = self.pieces
        new = list({p for parts in cut.values() for p in parts if p not in pieces})
        for a in range(0, len(new), PIECES_AT_A_TIME):
            some = new[a:a + PIECES_AT_A_TIME]
            pieces.update(zip(some, self._packed(some)))
        for w, parts in cut.items():
            known[w] = b"".join([pieces[p] for p in parts])

    def _packed(self, pieces: list[str]) -> list[bytes]:
        """Steps of each piece."""
        raw = [p.encode() for p in pieces]
        out = {i: pack(self.prefixes(pieces[i])) for i, p in enumerate(raw) if len(p) > LONGEST}
        short = [i for i in range(len(raw)) if i not in out]
        if short:
            solved = self.tables.solve([raw[i] for i in short])
            rows, counts = solved.rows, solved.counts[1:].T
            ends = np.arange(rows.shape[1]) < solved.sizes[:, None]  # of characters, in bytes
            ends[:, :-1] &= (rows[:, 1:] & 0xC0) != 0x80
            piece = np.nonzero(ends)[0]
            count = counts[ends].astype(np.int64)
            first = np.diff(piece, prepend=-1) > 0
            change = np.where(first, count, np.diff(count, prepend=0))
            begin = np.flatnonzero(change)  # a piece's first character always adds a token
            stays = np.diff(begin, append=len(change))
            steps = ((change[begin] + 8) << 4 | stays).astype(np.uint8).tobytes()
            large = np.unique(piece[begin[(np.abs(change[begin] + 0.5) > 7.5) | (stays > 15)]])
            borders = np.searchsorted(piece[begin], np.arange(len(short) + 1)).tolist()
            for i, a, b in zip(short, borders, borders[1:]):
                out[i] = steps[a:b]
            for i in large.tolist():
                out[short[i]] = pack([0, *count[piece == i].tolist()])
        return [out[i] for i in range(len(raw))]

    @without_collector
    def steps(self, texts: list[str]) -> list[bytes]:
        """Steps of the token counts of all prefixes of each text."""
        words = [[] if any(s in t for s in self.rules.special) else WORDS.findall(t) for t in texts]
        distinct = set().union(*words)
        new = distinct - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:  # go on with the words of these texts
            self.known = {w: self.known[w] for w in distinct - new}
            self.pieces.clear()
        self._learn(list(new))
        known = self.known
        return [b"".join([known[w] for w in ws]) if ws else pack(self.prefixes(t)) for t, ws in zip(texts, words)]


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(merge_rules(path), prefix_tables(path))


def count_prefixes(docs: DataFrame, path: str) -> DataFrame:
    """Per document: n_bytes, and ``steps``, the token counts of all prefixes of its text.

    ``path`` names a byte-level BPE file that every worker can read. Counts are those
    of the tokenizers library without added special tokens; special strings inside a
    text count as one token. Null counts as empty. Other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = prefix_counter(path)
        column = texts(batch)
        steps: list[bytes] = []
        for a, b, _, _ in text_slices(column, SLICE_BYTES):
            steps += counter.steps(column.slice(a, b - a).to_pylist())
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pc.binary_length(column).cast(pa.int64()),
                                "steps": pa.array(steps, pa.binary())})

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, n_bytes bigint, steps binary")


def fit_into(counted: DataFrame, limit: int) -> DataFrame:
    """Per counted document: n_bytes, n_tokens, and ``fit_chars``, how much of the text fits into ``limit`` tokens."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, fit = [], []
        for steps in batch.column("steps"):
            counts, ends = unpack(steps.as_buffer())
            fitting = np.flatnonzero(counts <= limit)
            total.append(int(counts[-1]) if len(counts) else 0)
            fit.append(int(ends[fitting[-1]]) if len(fitting) else 0)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                "n_tokens": pa.array(total, pa.int64()), "fit_chars": pa.array(fit, pa.int64())})

    return map_batches(counted, run, "doc_id bigint, n_bytes bigint, n_tokens bigint, fit_chars bigint")


def measure_documents(docs: DataFrame, path: str, limit: int) -> DataFrame:
    """``fit_into`` for documents whose counts aren't stored."""
    return fit_into(count_prefixes(docs, path), limit)
