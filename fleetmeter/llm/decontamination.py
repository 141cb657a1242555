"""Benchmark decontamination: find test items quoted in training text, and take them out.

The normalised words of all test items are built into one generalised suffix
automaton. Training text is streamed through it, tracking the longest run of words
that also stands in some item; wherever a run is long enough, its words count as
quoted and the items that hold it are named. Hash tables over short word runs rule
out almost all text beforehand, so the automaton sees only stretches that can match.

The automaton goes to every task, in flat arrays of at most 64 bytes a word. Its size is
bounded: a benchmark of more than ``max_words`` words is dealt into several automata, one
scan of the documents each, and the hits of a document are merged.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.batches import map_batches, text_slices, texts
from fleetmeter.llm.words import hash_words, letters_and_digits, runs_within, sequence_hashes
from fleetmeter.sources.work import stored

WINDOW = 13
MAX_WORDS = 500_000  # up to 32 MB in each task, and some 500 MB on the driver while it is built
_SEED = 6  # longest run used to rule text out
_BITS = 22

HITS = "doc_id bigint, n_words bigint, spans array<struct<first:int,after:int>>, items array<string>"


@dataclass
class Automaton:
    """Generalised suffix automaton over word ids, as it is built."""

    move: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])

    def _state(self, length: int, move: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.move.append(move)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, p: int, q: int, word: int) -> int:
        """The state for the longest string of ``p`` followed by ``word``, taken out of ``q``."""
        if self.length[q] == self.length[p] + 1:
            return q
        part = self._state(self.length[p] + 1, dict(self.move[q]), self.link[q])
        self.link[q] = part
        while p >= 0 and self.move[p].get(word) == q:
            self.move[p][word] = part
            p = self.link[p]
        return part

    def _extend(self, last: int, word: int) -> int:
        known = self.move[last].get(word)
        if known is not None:
            return self._split(last, known, word)
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and word not in self.move[p]:
            self.move[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, self.move[p][word], word)
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for w in words:
            last = self._extend(last, w)


def _integers(values) -> array:
    return array("i", np.fromiter(values, np.int32).tobytes())


@dataclass
class Matcher:
    """A finished automaton in flat arrays, with the items that hold each window."""

    window: int
    link: array
    length: array
    first_move: array  # where a state's moves begin, in order of their words; the next state's begin behind them
    words: array
    targets: array
    first_item: array  # where the items of a state begin, likewise
    items: array
    names: list[str]
    short: dict[int, tuple[int, list[str]]]

    @classmethod
    def build(cls, sequences: list[tuple[str | None, list[int]]], window: int) -> Matcher:
        """``sequences``: (item id, word ids); an item without an id matches but isn't named."""
        built = Automaton()
        for _, words in sequences:
            built.add(words)
        n_moves = [len(m) for m in built.move]
        moves = [sorted(m.items()) for m in built.move]
        link, length = _integers(built.link), _integers(built.length)
        ends = lambda counts: _integers(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))
        out = cls(window, link, length, ends(n_moves), _integers(w for m in moves for w, _ in m),
                  _integers(t for m in moves for _, t in m), array("i"), array("i"), [], {})
        del built, moves
        seen, states, items = array("i", [-1]) * len(length), array("i"), array("i")
        for n, (name, words) in enumerate(sequences):
            out.names.append(name)
            state = 0
            for w in words:
                state = s = out.move(state, w)
                while s > 0 and seen[s] != n:
                    seen[s] = n
                    if name is not None and out._ends_window(s):
                        states.append(s)
                        items.append(n)
                    s = link[s]
            if 0 < len(words) < window:
                names = out.short.setdefault(state, (len(words), []))[1]
                names += [name] * (name is not None)
        holders = np.frombuffer(states, np.int32) if states else np.zeros(0, np.int32)
        out.first_item = ends(np.bincount(holders, minlength=len(length)))
        out.items = _integers(items[i] for i in np.argsort(holders, kind="stable").tolist())
        return out

    def move(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, or -1."""
        end = self.first_move[state + 1]
        at = bisect_left(self.words, word, self.first_move[state], end)
        return self.targets[at] if at < end and self.words[at] == word else -1

    def _ends_window(self, state: int) -> bool:
        """Whether one of the state's word runs is a window long."""
        return self.length[self.link[state]] < self.window <= self.length[state]

    def _holders(self, state: int) -> list[str]:
        return [self.names[i] for i in self.items[self.first_item[state]:self.first_item[state + 1]]]

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, word after the last, items) of each window and each shorter item found."""
        state = length = 0
        for i, w in enumerate(words):
            nxt = self.move(state, w)
            while state and nxt < 0:
                state = self.link[state]
                length = self.length[state]
                nxt = self.move(state, w)
            if nxt < 0:
                continue
            state, length = nxt, length + 1
            s = state
            while s > 0:
                if length >= self.window and self._ends_window(s):
                    yield i + 1 - self.window, i + 1, self._holders(s)
                if s in self.short and self.short[s][0] <= length:
                    yield i + 1 - self.short[s][0], i + 1, self.short[s][1]
                if not self.short and self.length[self.link[s]] < self.window:
                    break
                s = self.link[s]


@dataclass
class Screen:
    """Everything a task needs: the automaton, its words, and the table that rules text out."""

    automaton: Matcher
    vocabulary: np.ndarray  # sorted word hashes; a word's id is its place
    seed: int
    least: int
    table: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Screen | None:
        names = [a for a, _ in items]
        column = texts(pa.record_batch({"text": pa.array([b for _, b in items], pa.string())}))
        hashed = []
        for _, _, data, offsets in text_slices(column):
            w = hash_words(data, offsets, letters_and_digits())
            hashed += [w.hashes[a:b] for a, b in zip(w.bounds, w.bounds[1:])]
        filled = [(a, h) for a, h in zip(names, hashed) if len(h)]
        if not filled:
            return None
        vocabulary = np.unique(np.concatenate([h for _, h in filled]))
        least = min(window, *(len(h) for _, h in filled))
        seed = min(_SEED, least)
        table = np.zeros(1 << _BITS, bool)
        for _, h in filled:
            table[sequence_hashes(h, seed) >> np.uint64(64 - _BITS)] = True
        automaton = Matcher.build([(a, np.searchsorted(vocabulary, h).tolist()) for a, h in filled], window)
        return cls(automaton, vocabulary, seed, least, table)

    def stretches(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of words, within one text, whose short runs all may stand in some item."""
        open_ = self.table[sequence_hashes(hashes, self.seed) >> np.uint64(64 - _BITS)]
        open_ &= runs_within(bounds, self.seed)
        before, behind = np.concatenate([[False], open_[:-1]]), np.concatenate([open_[1:], [False]])
        borders = bounds[bounds < len(open_)]
        before[borders] = False
        behind[borders[borders > 0] - 1] = False
        first, after = np.flatnonzero(open_ & ~before), np.flatnonzero(open_ & ~behind) + 1
        long = after - first + self.seed - 1 >= self.least
        yield from zip(first[long].tolist(), (after[long] + self.seed - 1).tolist())

    def ids(self, hashes: np.ndarray) -> list[int]:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1).tolist()


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def scan(column: pa.LargeStringArray, screen: Screen | None) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
    """Per text: its number of words, the quoted word spans, and the items quoted."""
    for _, _, data, offsets in text_slices(column):
        words = hash_words(data, offsets, letters_and_digits())
        found: dict[int, tuple[list, set]] = {}
        for first, after in screen.stretches(words.hashes, words.bounds) if screen else ():
            text = int(np.searchsorted(words.bounds, first, "right")) - 1
            base = first - int(words.bounds[text])
            for a, b, names in screen.automaton.matches(screen.ids(words.hashes[first:after])):
                spans, items = found.setdefault(text, ([], set()))
                spans.append((a + base, b + base))
                items.update(names)
        for text, n in enumerate(np.diff(words.bounds).tolist()):
            spans, items = found.get(text, ((), ()))
            yield n, _merged(list(spans)), sorted(items)


def screens(benchmark: DataFrame, window: int = WINDOW, max_words: int = MAX_WORDS) -> list[Screen | None]:
    """The benchmark as automata of at most about ``max_words`` words each (never none)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // (2 * max_words) + 1  # a word and its separator take two characters at least
    return [
        Screen.of([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()], window)
        for part in range(parts)
    ]


def quoted_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_words: int = MAX_WORDS) -> DataFrame:
    """Per document: ``n_words``, quoted ``spans`` (word positions) and the ``items`` quoted.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Null and empty texts have no words. Items of fewer than ``window`` words
    must be quoted whole; items without words match nothing. Items that share an id
    count as one; an item without an id is found but not named. An empty benchmark
    gives documents without hits. Repeated document rows each give a row, unless the
    benchmark takes several scans: then doc_id must be unique.
    """
    parts = screens(benchmark, window, max_words)
    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def one(screen: Screen | None) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = list(scan(texts(batch), screen))
            return pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([n for n, _, _ in rows], pa.int64()),
                "spans": pa.array([[{"first": a, "after": b} for a, b in s] for _, s, _ in rows],
                                  pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
                "items": pa.array([i for _, _, i in rows], pa.list_(pa.string())),
            })

        return map_batches(source, run, HITS)

    out = one(parts[0])
    if len(parts) == 1:
        return out
    for part in parts[1:]:
        out = out.unionByName(one(part))
    merged = out.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.withColumn("spans", _joined_spans("spans"))


def _joined_spans(column: str):
    """Sorted spans with overlapping and touching ones joined."""
    empty = F.array().cast("array<struct<first:int,after:int>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["after"], span["after"]).alias("after"))
        return F.when((F.size(done) > 0) & (span["first"] <= F.try_element_at(done, F.lit(-1))["after"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(column, empty, add)


def n_hit(spans: str = "spans"):
    """Quoted words of a document."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + (s["after"] - s["first"]))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans (in order, apart); of two spaces around a cut one goes."""
    raw = text.encode()
    words = hash_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), letters_and_digits())
    out, at = [], 0
    for first, after in spans:
        start, end = int(words.starts[first]), int(words.ends[after - 1])
        out.append(raw[at:start])
        at = end + (raw[end:end + 1] == b" " and (not start or raw[start - 1:start].isspace()))
    return b"".join([*out, raw[at:]]).decode()


def _cut(quoting: dict[int, tuple[str, list[tuple[int, int]]]], screen: Screen | None) -> dict[int, str]:
    """Texts, given with their quoted spans, without quotes, those included that a cut brings together."""
    out: dict[int, str] = {}
    while quoting:
        cut = {i: without_spans(text, spans) for i, (text, spans) in quoting.items()}
        out |= cut
        found = scan(pa.array(cut.values(), pa.large_string()), screen)
        quoting = {i: (text, spans) for (i, text), (_, spans, _) in zip(cut.items(), found) if spans}
    return out


def _cut_by_parts(docs: DataFrame, found: DataFrame, benchmark: DataFrame, window: int, max_words: int) -> DataFrame:
    """doc_id and ``_cut``, the text without quotes, of the documents in ``found`` (doc_id, spans)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())
        cut = [without_spans(text, [(s["first"], s["after"]) for s in spans]) for text, spans in rows]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(cut, pa.string())})

    source, done = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), None
    while True:
        source = stored(map_batches(source.join(found, "doc_id"), run, "doc_id bigint, text string"), "cut-quotes")
        found = stored(quoted_items(source, benchmark, window, max_words).where(F.size("spans") > 0).select("doc_id", "spans"), "quotes")
        clean = source.join(found, "doc_id", "left_anti")
        done = clean if done is None else done.unionByName(clean)
        if found.isEmpty():
            return done.withColumnRenamed("text", "_cut")


def without_quoting_documents(docs: DataFrame, benchmark: DataFrame, one_in: int = 20, window: int = WINDOW,
                              max_words: int = MAX_WORDS, length: str | None = None) -> DataFrame:
    """Drop documents of which one word ``one_in`` or more is quoted from the benchmark; cut quotes out of the others.

    The share is judged on the text as given. What is left holds no quote, not even
    one whose parts stood on both sides of another. ``length`` names a column with the
    number of characters, which is set anew where a text is cut. Documents without any
    quoted word stay as they are, and all columns stay.
    """
    parts = screens(benchmark, window, max_words)
    if len(parts) > 1:
        quoted = quoted_items(docs, benchmark, window, max_words).where(F.size("spans") > 0)
        quoted = stored(quoted.withColumn("drop", n_hit() * one_in >= F.col("n_words")).select("doc_id", "spans", "drop"), "quotes")
        cut = _cut_by_parts(docs, quoted.where("not drop").select("doc_id", "spans"), benchmark, window, max_words)
        kept = docs.join(quoted.where("drop").select("doc_id"), "doc_id", "left_anti").join(cut, "doc_id", "left")
        new = {"text": F.coalesce("_cut", "text")}
        if length:
            new[length] = F.coalesce(F.char_length("_cut").cast(docs.schema[length].dataType), length)
        return kept.withColumns(new).select(docs.columns)
    screen = parts[0]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = texts(batch)
        found = [(n, spans, sum(b - a for a, b in spans)) for n, spans, _ in scan(column, screen)]
        keep = [h == 0 or h * one_in < n for n, _, h in found]
        cut = _cut({i: (column[i].as_py(), spans) for i, (_, spans, _) in enumerate(found) if spans and keep[i]}, screen)
        if cut:
            mask = pa.array([i in cut for i in range(batch.num_rows)])
            new = {"text": list(cut.values())} | ({length: [len(t) for t in cut.values()]} if length else {})
            for name, values in new.items():
                place, old = batch.schema.get_field_index(name), batch.column(name)
                batch = batch.set_column(place, batch.schema.field(place), pc.replace_with_mask(old, mask, pa.array(values, old.type)))
        return batch.filter(pa.array(keep))

    return map_batches(docs, run, docs.schema)
