"""Substring deduplication: cut passages that an earlier document already holds.

Seed and extend. Every run of ``length`` words holds at least one winnowed anchor: the
smallest hash among its short word runs. Documents are joined on anchors, and only
around anchors that several documents share are matches extended to the left and
right, word by word, as far as one earlier document goes along: each step is a window
of ``length`` words, looked up by its hash. Neighbouring windows join into maximal
repeats. Looking windows up, rather than comparing pairs of documents, keeps the work
in proportion to the text however many documents share a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmeter.llm.batches import map_batches, text_slices, texts
from fleetmeter.sources.work import stored
from fleetmeter.llm.words import Words, hash_words, runs_within, sequence_hashes

LENGTH = 50
SEED = 20


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = width - done
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def _windows(words: Words, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's first word, text and anchor."""
    inside = runs_within(words.bounds, length)
    at = np.flatnonzero(inside)
    if not len(at):
        return at, at, np.zeros(0, np.int64)
    anchors = _sliding_min(sequence_hashes(words.hashes, seed), length - seed + 1)[at]
    return at, np.searchsorted(words.bounds, at, "right") - 1, anchors.view(np.int64)


def _flat(parts: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts]).astype(kind)


def _anchors(docs: DataFrame, length: int, seed: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, found, owners = batch.column("doc_id").to_numpy(zero_copy_only=False), [], []
        for start, _, data, offsets in text_slices(texts(batch)):
            _, text, anchors = _windows(hash_words(data, offsets), length, seed)
            new = np.ones(len(text), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            found.append(anchors[new])
            owners.append(ids[start + text[new]])
        return pa.record_batch({"doc_id": _flat(owners, np.int64), "anchor": _flat(found, np.int64)})

    return map_batches(docs, run, "doc_id bigint, anchor bigint")


def _extensions(docs: DataFrame, length: int, seed: int) -> DataFrame:
    """The windows around each document's shared ``anchors``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, shared = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("anchors")
        owners, hashes, firsts = [], [], []
        for start, _, data, offsets in text_slices(texts(batch)):
            words = hash_words(data, offsets)
            at, text, anchors = _windows(words, length, seed)
            if not len(at):
                continue
            windows = sequence_hashes(words.hashes, length)
            edges = np.searchsorted(text, np.arange(len(offsets)))
            for i in np.unique(text).tolist():
                own = slice(edges[i], edges[i + 1])
                pick = np.isin(anchors[own], shared[start + i].values.to_numpy())
                places = at[own][pick]
                owners.append(np.full(len(places), ids[start + i]))
                hashes.append(windows[places].view(np.int64))
                firsts.append(places - words.bounds[i])
        return pa.record_batch({"doc_id": _flat(owners, np.int64), "window": _flat(hashes, np.int64),
                                "first": _flat(firsts, np.int32)})

    return map_batches(docs, run, "doc_id bigint, window bigint, first int")


def repeated_windows(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Per document with repeats: ``firsts``, where its windows begin that an earlier document holds.

    A window is ``length`` consecutive words of one document, words being what white
    space separates. Earlier means a smaller doc_id.
    """
    source = docs.select("doc_id", "text")
    anchors = stored(_anchors(source, length, seed), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    by_doc = (anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id")
              .agg(F.collect_set("anchor").alias("anchors")))
    # An outer join, so that the shuffle of the texts is the one _cut reads again.
    seeded = source.join(by_doc, "doc_id", "left").select(
        "doc_id", F.when(F.col("anchors").isNotNull(), F.col("text")).alias("text"), "anchors")
    windows = _extensions(seeded, length, seed)
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    return (windows.join(earliest, "window").where("earliest < doc_id")
            .groupBy("doc_id").agg(F.collect_list("first").alias("firsts")))


def without_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED, respace: bool = False) -> DataFrame:
    """Documents with repeated passages cut out; all columns stay, ``n_words`` and ``n_removed`` are added.

    A word goes if a window that covers it also begins in a document with a smaller
    doc_id; windows are judged on the texts as given, so the first holder of a passage
    keeps it. Cut texts have their kept words joined by single spaces; with ``respace``
    all texts have. Otherwise an untouched text stays as it is, null included. Texts
    of fewer than ``length`` words are never cut. doc_id must be unique. Columns named
    n_words or n_removed are replaced.
    """
    added = ("n_words", "n_removed")
    docs = docs.drop(*added)
    names = docs.columns
    found = repeated_windows(docs, length, seed).select(F.col("doc_id").alias("_doc"), "firsts")
    joined = docs.join(found, F.col("doc_id") == F.col("_doc"), "left").select(
        *[F.col(c) for c in names], F.col("firsts").alias("_firsts"))
    schema = T.StructType([*docs.schema.fields, *[T.StructField(c, T.LongType()) for c in added]])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, cuts = batch.column("text"), batch.column("_firsts")
        out, total, removed = [], [], []
        for value, cut in zip(text, cuts):
            raw = value.as_py()
            words = (raw or "").encode().split()
            total.append(len(words))
            gone = 0
            if cut.is_valid:
                depth = np.zeros(len(words) + 1, np.int32)
                firsts = cut.values.to_numpy()
                np.add.at(depth, firsts, 1)
                np.add.at(depth, np.minimum(firsts + length, len(words)), -1)
                keep = np.cumsum(depth[:-1]) == 0
                gone = len(words) - int(keep.sum())
                words = [w for w, k in zip(words, keep.tolist()) if k]
            out.append(b" ".join(words).decode() if respace or gone else raw)
            removed.append(gone)
        columns = {c: batch.column(c) for c in names} | {"text": pa.array(out, pa.string())}
        return pa.record_batch(columns | {"n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return map_batches(joined, run, schema)
