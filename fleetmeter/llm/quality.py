"""Quality scores: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins and has a table with one value for each bin; some
pairs of features have a small table of their own. A score is the sum of the values
looked up, so it can be read off feature by feature. The tables are learned by cyclic
boosting: feature after feature, round after round, a tree of a few leaves fits what
is still unexplained and is added to that feature's table.

The model is fitted on a bounded sample of labelled documents, ``max_rows``; scoring
runs on every document where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.batches import map_batches, text_slices, texts
from fleetmeter.llm.words import hash_words

MAX_ROWS = 40_000
FEATURES = ("words", "word_length", "letters", "capitals", "digits", "stops", "symbols", "lone_symbols", "lines", "distinct",
            "distinct_pairs", "most_frequent")
_LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL, _LINE, _SPACE = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL)
    kinds[:0x21] = _SPACE
    kinds[ord("\n")] = _LINE
    kinds[ord("a"):ord("z") + 1] = kinds[128:] = _LETTER
    kinds[ord("A"):ord("Z") + 1] = _CAPITAL
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[[ord(c) for c in ".,;:?'-()\""]] = _STOP
    return kinds


_KINDS = _byte_kinds()


def text_features(column: pa.LargeStringArray) -> np.ndarray:
    """A row of FEATURES for each text; an empty text gives zeros."""
    out = np.zeros((len(column), len(FEATURES)))
    for start, end, data, offsets in text_slices(column):
        kinds = _KINDS[data]
        owner = np.repeat(np.arange(end - start), np.diff(offsets))
        count = np.bincount(owner * 7 + kinds, minlength=7 * (end - start)).reshape(-1, 7)
        words = hash_words(data, offsets)
        n = np.maximum(np.diff(words.bounds), 1)
        shown = np.maximum(count[:, :_LINE].sum(1), 1)
        single = np.flatnonzero(words.ends - words.starts == 1)
        lone = single[kinds[words.starts[single]] == _SYMBOL]
        per_word = np.searchsorted(words.bounds, lone, "right") - 1
        rows = out[start:end]
        rows[:, 0] = np.log1p(np.diff(words.bounds))
        rows[:, 1] = shown / n
        for place, kind in enumerate((_LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL), 2):
            rows[:, place] = count[:, kind] / shown
        rows[:, 7] = np.bincount(per_word, minlength=end - start) / n
        rows[:, 8] = count[:, _LINE] / n
        for i, (a, b) in enumerate(zip(words.bounds.tolist(), words.bounds[1:].tolist())):
            if b > a:
                h = np.sort(words.hashes[a:b])
                edges = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1], [True]]))
                pairs = np.sort(words.hashes[a:b - 1] * np.uint64(3) + words.hashes[a + 1:b])
                rows[i, 9] = (len(edges) - 1) / (b - a)
                rows[i, 10] = (1 + np.count_nonzero(pairs[1:] != pairs[:-1])) / (b - a)
                rows[i, 11] = np.diff(edges).max() / (b - a)
    return out


@dataclass
class Model:
    """Bin edges and tables of the features, and of the feature pairs."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]  # table over coarse bins
    coarse: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total = np.full(len(features), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, j], "right")]
        bins = [np.searchsorted(e, features[:, j], "right") for j, e in enumerate(self.coarse)]
        for a, b, table in self.pairs:
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _cut(gain: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """A tree over one feature's bins: split where it explains most, and give each leaf its step."""
    out = np.zeros(len(gain))
    spans = [(0, len(gain))]
    worth = lambda g, h: g * g / (h + 1)
    while len(spans) < leaves:
        best = (1e-9, None)
        for k, (a, b) in enumerate(spans):
            if b - a > 1:
                g, h = np.cumsum(gain[a:b]), np.cumsum(weight[a:b])
                better = worth(g[:-1], h[:-1]) + worth(g[-1] - g[:-1], h[-1] - h[:-1]) - worth(g[-1], h[-1])
                at = int(np.argmax(better))
                best = max(best, (better[at], (k, a + at + 1)), key=lambda x: x[0])
        if best[1] is None:
            break
        k, at = best[1]
        spans[k:k + 1] = [(spans[k][0], at), (at, spans[k][1])]
    for a, b in spans:
        out[a:b] = gain[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _quarter(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best pair of cuts through a feature pair's bins: what it explains, and the steps."""
    g, h = gain.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda c: (c[:-1, :-1], c[:-1, -1:] - c[:-1, :-1], c[-1:, :-1] - c[:-1, :-1], c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + c[:-1, :-1])
    worth = sum(x * x / (y + 1) for x, y in zip(parts(g), parts(h)))
    if not worth.size:
        return 0.0, np.zeros_like(gain)
    i, j = np.unravel_index(int(np.argmax(worth)), worth.shape)
    out = np.zeros_like(gain)
    for rows in (slice(None, i + 1), slice(i + 1, None)):
        for columns in (slice(None, j + 1), slice(j + 1, None)):
            out[rows, columns] = gain[rows, columns].sum() / (weight[rows, columns].sum() + 1)
    return float(worth[i, j]), out


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 200, pair_rounds: int = 60, pairs: int = 6, rate: float = 0.1,
        bins: int = 48, coarse: int = 10, leaves: int = 4) -> Model:
    """Learn the tables from labelled rows. Without rows, or with one label only, the score is constant."""
    labels = labels.astype(float)
    share = (labels.sum() + 1) / (len(labels) + 2)
    cuts = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) if len(c) else np.zeros(0) for c in features.T]
    model = Model(float(np.log(share / (1 - share))), cuts(bins), [], [], cuts(coarse))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    fine = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, features.T)]
    rough = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, features.T)]
    total = np.full(len(labels), model.base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            gain, weight = unexplained()
            step = rate * _cut(np.bincount(fine[j], gain, len(table)), np.bincount(fine[j], weight, len(table)), leaves)
            table += step
            total += step[fine[j]]

    def grid(a: int, b: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.coarse[a]) + 1, len(model.coarse[b]) + 1
        return np.bincount(rough[a] * shape[1] + rough[b], values, shape[0] * shape[1]).reshape(shape)

    gain, weight = unexplained()
    ranked = sorted(combinations(range(features.shape[1]), 2), key=lambda p: -_quarter(grid(*p, gain), grid(*p, weight))[0])
    model.pairs = [(a, b, np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1))) for a, b in ranked[:pairs]]
    for _ in range(pair_rounds):
        for a, b, table in model.pairs:
            gain, weight = unexplained()
            step = rate * _quarter(grid(a, b, gain), grid(a, b, weight))[1]
            table += step
            total += step[rough[a], rough[b]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit the model on labelled documents (``labels``: doc_id, quality 0 or 1).

    Of more than ``max_rows`` labels, those with the smallest hashes of their doc_id are
    used. Only the texts are looked at. Labels without a value or a document are ignored.
    """
    known = (labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_id"), "quality")
             .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select("quality", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = text_features(texts(batch))
        return pa.record_batch({"quality": batch.column("quality").cast(pa.int32()),
                                "features": pa.array(list(rows), pa.list_(pa.float64()))})

    rows = map_batches(chosen, run, "quality int, features array<double>").toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((rows["quality"].to_numpy(), *features.T))  # the same model whatever order the rows come in
    return fit(features[order], rows["quality"].to_numpy()[order])


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) of every document; null counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.score(text_features(texts(batch)))})

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, score double")


def without_poor_documents(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """Documents that score ``least`` or more, as they are, in all their columns; null text is judged as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(model.score(text_features(texts(batch))) >= least))

    return map_batches(docs, run, docs.schema)
