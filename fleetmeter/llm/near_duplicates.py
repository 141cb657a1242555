"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A shingle (five words) weighs as often as it occurs, a little less where it stands in
many documents. Improved consistent weighted sampling draws samples that agree between
two documents as often as their weights overlap; samples in bands make bucket keys.

Buckets are worked off without listing their pairs:

1. Of each bucket the document with the most companions becomes the pivot, and all
   others are verified against it. That settles almost all copies.
2. What isn't joined to its pivot is compared, in blocks of bounded size, with all others
   around the same pivot that are in another group; a block yields one link for each
   document and group at most.

So every pair of documents that meet in a bucket is in one class if it is similar
enough, or if a chain of such pairs joins it. Exact copies are one document from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.batches import map_batches, text_slices, texts
from fleetmeter.sources.work import stored
from fleetmeter.llm.words import hash_words, mix, runs_within, sequence_hashes
from fleetmeter.operators.components import connected_components

SIMILARITY = 0.8
SHINGLE = 5
BANDS, ROWS = 16, 4
IDF_SHARE = 0.1  # how much of its weight a shingle loses that stands in every document
BUCKETS_LOG2 = 20
_PARTS = 64
BLOCK = 1000
U = np.uint64


def _shingles(column: pa.LargeStringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text with words: its place, its distinct shingle hashes in order, and how often each occurs."""
    for start, end, data, offsets in text_slices(column):
        words = hash_words(data, offsets)
        runs = sequence_hashes(words.hashes, SHINGLE)
        for i, (a, b) in enumerate(zip(words.bounds.tolist(), words.bounds[1:].tolist()), start):
            if b > a:
                own = runs[a:b - SHINGLE + 1] if b - a >= SHINGLE else sequence_hashes(words.hashes[a:b], b - a)
                own = np.sort(own >> U(32))
                edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
                yield i, own[edges[:-1]].astype(np.uint32), np.diff(edges).astype(np.uint32)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The weight of a single occurrence, by the leading bits of a shingle's hash.

    Document frequencies are counted over all documents in a table of fixed size, less
    what shingles that share an entry add on average.
    """
    size = 1 << BUCKETS_LOG2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = np.zeros(size, np.uint32), 0
        for batch in batches:
            docs += batch.num_rows
            found, held = [], 0
            for _, shingles, _ in _shingles(texts(batch)):
                found.append(shingles >> np.uint32(32 - BUCKETS_LOG2))
                held += len(shingles)
                if held > size:
                    counts += np.bincount(np.concatenate(found), minlength=size).astype(np.uint32)
                    found, held = [], 0
            if found:
                counts += np.bincount(np.concatenate(found), minlength=size).astype(np.uint32)
        yield pa.record_batch({"part": pa.array(range(_PARTS), pa.int32()), "docs": pa.array([docs] * _PARTS, pa.int64()),
                               "counts": pa.array([p.tobytes() for p in counts.reshape(_PARTS, -1)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for part, docs, counts in zip(*(batch.column(i) for i in range(3))):
                total = sums.setdefault(part.as_py(), [0, np.zeros(size // _PARTS, np.int64)])
                total[0] += docs.as_py()
                total[1] += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.record_batch({"part": pa.array(sums, pa.int32()), "docs": pa.array([n for n, _ in sums.values()], pa.int64()),
                               "counts": pa.array([c.tobytes() for _, c in sums.values()], pa.binary())})

    kind = "part int, docs bigint, counts binary"
    rows = docs.select("text").mapInArrow(run, kind).repartition("part").mapInArrow(add, kind).collect()
    counts = np.zeros((_PARTS, size // _PARTS))
    for r in rows:
        counts[r.part] = np.frombuffer(r.counts, np.int64)
    n = max((r.docs for r in rows), default=0) + 1
    frequency = np.clip(counts.ravel() - counts.mean(), 1, n)
    return (1 - IDF_SHARE * (1 - np.log(n / frequency) / np.log(n + 1))).astype(np.float32)


def _weigh(shingles: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return times * weights[shingles >> np.uint32(32 - BUCKETS_LOG2)]


class Sampler:
    """Improved consistent weighted sampling. All random draws come from the whole hash of a shingle."""

    def __init__(self, samples: int) -> None:
        self.keys = mix(np.arange(1, samples + 1, dtype=U)) | U(1)

    def draw(self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For several texts, whose entries begin at ``starts``: a row of samples each."""
        out = np.empty((len(starts), len(self.keys)), np.uint32)
        log_w = np.log(weights).astype(np.float32)
        seeds = [mix(shingles.astype(U) + U(n << 32)) for n in range(1, 6)]
        for k, key in enumerate(self.keys):
            a, b, c, d, beta = (((s * key >> U(41)).astype(np.float32) + np.float32(0.5)) * np.float32(2 ** -23) for s in seeds)
            r, log_c = -np.log(a * b), np.log(-np.log(c * d))  # the sum of two exponential draws is gamma(2, 1)
            level = np.floor(log_w / r + beta)
            out[:, k] = np.minimum.reduceat(log_c - r * (level - beta + 1), starts).view(np.uint32)
        return out


def _signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, a digest of the text, and the bucket keys of its bands (none for blank texts)."""
    sampler = Sampler(BANDS * ROWS)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        column, bands = texts(batch), [None] * batch.num_rows
        held: list = []

        def draw() -> None:
            if held:
                sizes = [len(s) for _, s, _ in held]
                shingles = np.concatenate([s for _, s, _ in held])
                w = _weigh(shingles, np.concatenate([t for _, _, t in held]), weights)
                samples = sampler.draw(shingles, w, np.cumsum([0, *sizes[:-1]])).astype(U).reshape(len(held), BANDS, ROWS)
                key = np.arange(BANDS, dtype=U)[None, :].repeat(len(held), 0)
                for row in range(ROWS):
                    key = mix(key * U(0x9E3779B97F4A7C15) + samples[:, :, row])
                for (i, _, _), keys in zip(held, key.view(np.int64)):
                    bands[i] = keys
                held.clear()

        size = 0
        for entry in _shingles(column):
            held.append(entry)
            size += len(entry[1])
            if size > 100_000:
                draw()
                size = 0
        draw()
        digests = [hashlib.blake2b(t.as_buffer(), digest_size=16).digest() for t in column]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "digest": pa.array(digests, pa.binary()),
                                "bands": pa.array(bands, pa.list_(pa.int64()))})

    return map_batches(docs, run, "doc_id bigint, digest binary, bands array<bigint>")


def _vectors(docs: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, times = [b""] * batch.num_rows, [b""] * batch.num_rows
        for i, s, t in _shingles(texts(batch)):
            shingles[i], times[i] = s.tobytes(), t.tobytes()
        return pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": pa.array(shingles, pa.binary()),
                                "times": pa.array(times, pa.binary())})

    return map_batches(docs, run, "doc_id bigint, shingles binary, times binary")


def _read(shingles: bytes, times: bytes, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    s = np.frombuffer(shingles, np.uint32)
    return s, _weigh(s, np.frombuffer(times, np.uint32), weights)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Overlap of two weighted shingle sets (hashes in order, weights) in their union."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][i], b[1][j]).sum())
    return common / (float(a[1].sum()) + float(b[1].sum()) - common)


def _verified(pairs: DataFrame, vectors: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The pairs (columns a, b) that are similar enough."""
    side = lambda c: vectors.select(F.col("doc_id").alias(c), F.struct("shingles", "times").alias(f"v{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "va.*", F.col("vb.shingles").alias("s"), F.col("vb.times").alias("t"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch.column(c).to_pylist() for c in ("shingles", "times", "s", "t")))
        keep = [weighted_jaccard(_read(s, t, weights), _read(x, y, weights)) >= least for s, t, x, y in rows]
        return batch.select(["a", "b"]).filter(pa.array(keep))

    return map_batches(both, run, "a bigint, b bigint")


def _links_in_block(rows: pd.DataFrame, weights: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links from the block's open documents to others in another group, one for each such group at most."""
    open_ = rows[rows["open"]]
    read = [_read(s, t, weights) for s, t in zip(open_["shingles"], open_["times"])]
    ids, groups = open_["doc_id"].to_numpy(), open_["component"].to_numpy()
    sums = np.array([w.sum() for _, w in read])
    shingles, owner = np.concatenate([s for s, _ in read]), np.repeat(np.arange(len(read)), [len(s) for s, _ in read])
    order = np.argsort(shingles, kind="stable")
    shingles, owner, weight = shingles[order], owner[order], np.concatenate([w for _, w in read])[order]
    done: set[tuple[int, int]] = set()
    others = rows[~rows["open"]]
    for doc, group, s, t in zip(others["doc_id"], others["component"], others["shingles"], others["times"]):
        s, w = _read(s, t, weights)
        first, after = np.searchsorted(shingles, s), np.searchsorted(shingles, s, "right")
        n = after - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owner[at], np.minimum(np.repeat(w, n), weight[at]), len(ids))
        near = (common >= least * (sums + w.sum() - common)) & (groups != group)
        for i in np.flatnonzero(near).tolist():
            if (i, group) not in done:
                done.add((i, group))
                yield int(ids[i]), int(doc)


def _remaining(around: DataFrame, joined: DataFrame, vectors: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Links between groups that the pivots left apart. ``around``: doc_id and pivot; ``joined``: node, component."""
    group = joined.select(F.col("node").alias("doc_id"), "component")
    member = around.join(group, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    home = joined.select(F.col("node").alias("pivot"), F.col("component").alias("home"))
    member = member.join(home, "pivot", "left").withColumn("open", F.col("component") != F.coalesce("home", "pivot"))
    sizes = member.groupBy("pivot").agg(F.count_if("open").alias("n_open"), F.count(F.lit(1)).alias("n"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    some = lambda n: F.pmod(F.xxhash64("doc_id"), blocks(n)).cast("int")
    upto = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    rows = member.join(sizes.where("n_open > 0 and n > 2"), "pivot")
    left = rows.where("open").withColumn("x", some("n_open")).withColumn("y", F.explode(upto("n")))
    right = rows.withColumn("open", F.lit(False)).withColumn("y", some("n")).withColumn("x", F.explode(upto("n_open")))
    dealt = left.unionByName(right).select("pivot", "x", "y", "doc_id", "component", "open").join(vectors, "doc_id")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = list(_links_in_block(rows, weights, least)) if rows["open"].any() else []
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return dealt.groupBy("pivot", "x", "y").applyInPandas(run, "a bigint, b bigint")


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id and ``class_id`` of every document: the smallest doc_id among its near-duplicates.

    ``docs`` needs doc_id, which must be unique, and text; other columns are ignored. A
    document without near-duplicates is its own class. Texts of fewer than five words
    are one shingle. Blank texts, null counting as empty, are alike only if equal.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weights = shingle_weights(source)
    signatures = stored(_signatures(source, weights), "signatures")
    first = signatures.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(signatures.select("doc_id", "digest").join(first, "digest").select("doc_id", "first"), "copies")
    keys = (signatures.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
            .select("doc_id", F.explode("bands").alias("key")))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    member = stored(keys.join(shared, "key"), "buckets")
    company = member.groupBy("doc_id").agg(F.sum("n").alias("company"))
    pivots = member.join(company, "doc_id").groupBy("key").agg(
        F.max(F.struct("company", (-F.col("doc_id")).alias("doc"))).alias("best")).select("key", (-F.col("best.doc")).alias("pivot"))
    around = stored(member.join(pivots, "key").select("doc_id", "pivot").distinct(), "pivots")
    vectors = stored(_vectors(source.join(company.select("doc_id").hint("merge"), "doc_id", "left_semi")), "shingles")
    pairs = around.where("doc_id != pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    links = stored(_verified(pairs, vectors, weights, least), "links")
    more = stored(_remaining(around, connected_components(links), vectors, weights, least), "links")
    classes = connected_components(links.union(more)).select(F.col("node").alias("first"), "component")
    return copies.join(classes, "first", "left").select("doc_id", F.coalesce("component", "first").alias("class_id"))


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, as it is, in all its columns."""
    kept = duplicate_classes(docs, least).where("doc_id = class_id").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")
