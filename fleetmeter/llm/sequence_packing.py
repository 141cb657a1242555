"""Packing token sequences of a fixed size with as little waste as possible.

Documents are cut into pieces no longer than a sequence. Which pieces share a sequence
depends on their lengths alone, so a packing is a list of patterns: the lengths in a
sequence and how many sequences are filled like that. It has at most a few thousand
patterns, however many documents there are.

A grouping genetic algorithm looks for the packing with the fewest sequences. A child takes
whole well-filled sequences from one parent, keeps those of the other that still find
their pieces, and best-fits what was displaced. Populations evolve on islands, each a Spark
task, and the best packing of each island moves on to the next one. It ends when no
packing can be better, or after a set number of rounds.

Pieces then find their places without meeting: the nth piece of a length takes the nth
place for that length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.llm.batches import texts
from fleetmeter.llm.wordwise import encode_texts
from fleetmeter.sources.work import stored

ISLANDS, POPULATION, GENERATIONS, ROUNDS = 6, 8, 12, 4
Packing = list[tuple[int, tuple[int, ...]]]  # how many sequences hold pieces of these lengths


def best_fit(supply: dict[int, int], capacity: int, rng: np.random.Generator, greed: float) -> Packing:
    """Pack all pieces: begin a sequence with a long one, then add the longest that still fits.

    ``supply`` says how many pieces there are of each length. With a low ``greed``, sequences begin
    with any length.
    """
    left = {n: times for n, times in supply.items() if times}
    lengths = sorted(left)
    out = []
    while lengths:
        first = -1 if rng.random() < greed else int(rng.integers(len(lengths)))
        pattern, room = Counter([lengths[first]]), capacity - lengths[first]
        at = len(lengths)
        while (at := bisect_right(lengths, room, hi=at)) > 0:
            n = lengths[at - 1]
            some = min(room // n, left[n] - pattern[n])
            if some > 0:
                pattern[n] += some
                room -= some * n
            at -= 1
        times = min(left[n] // k for n, k in pattern.items())
        out.append((times, tuple(sorted(pattern.elements()))))
        for n, k in pattern.items():
            left[n] -= times * k
            if not left[n]:
                del lengths[bisect_right(lengths, n) - 1]
    return out


def worth(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better (less); among equals, fuller ones beside emptier ones."""
    return sum(times for times, _ in packing), -sum(times * (sum(p) / capacity) ** 2 for times, p in packing)


def offspring(one: Packing, other: Packing, supply: dict[int, int], capacity: int, rng: np.random.Generator) -> Packing:
    """Sequences of ``one`` injected into ``other``."""
    left, child = dict(supply), []
    filling = [(capacity - sum(p), p, times) for times, p in one]
    injected = [x for x in filling if rng.random() < 0.5]
    kept = [(capacity - sum(p), p, times) for times, p in other]
    for waste, pattern, times in sorted(injected) + sorted(kept):
        if waste > capacity * 0.01 * rng.random():
            continue  # poorly filled ones are taken apart
        need = Counter(pattern)
        times = min(times, *(left[n] // k for n, k in need.items()))
        if times:
            child.append((times, pattern))
            for n, k in need.items():
                left[n] -= times * k
    return child + best_fit(left, capacity, rng, rng.random())


def evolve(population: list[Packing], supply: dict[int, int], capacity: int, rng: np.random.Generator) -> list[Packing]:
    """One island's population after some generations, the best first."""
    enough = -(-sum(n * times for n, times in supply.items()) // capacity)
    ranked = sorted(((worth(p, capacity), p) for p in population), key=lambda x: x[0])
    for _ in range(GENERATIONS):
        if ranked[0][0][0] <= enough:
            break
        one, other = (ranked[min(rng.integers(len(ranked), size=2))][1] for _ in range(2))
        child = offspring(one, other, supply, capacity, rng)
        ranked = sorted([*ranked, (worth(child, capacity), child)], key=lambda x: x[0])[:POPULATION]
    return [p for _, p in ranked]


def _islands(spark: SparkSession, supply: dict[int, int], capacity: int) -> DataFrame:
    """A population of packings for each island, best-fitted from different beginnings."""

    def begin(rows: pd.DataFrame) -> pd.DataFrame:
        island = int(rows["island"].iloc[0])
        rng = np.random.default_rng(island)
        greed = [1.0 if island == 0 else rng.random(), *rng.random(POPULATION - 1)]
        return pd.DataFrame({"island": island, "packing": [json.dumps(best_fit(supply, capacity, rng, g)) for g in greed]})

    numbers = spark.range(ISLANDS).select(F.col("id").cast("int").alias("island")).repartition(ISLANDS, "island")
    return numbers.groupBy("island").applyInPandas(begin, "island int, packing string")


def _life(supply: dict[int, int], capacity: int, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """What a round does to the population of an island."""

    def live(rows: pd.DataFrame) -> pd.DataFrame:
        island = int(rows["island"].iloc[0])
        packings = [[(times, tuple(p)) for times, p in json.loads(x)] for x in sorted(rows["packing"])]
        best = evolve(packings, supply, capacity, np.random.default_rng([island, turn]))
        return pd.DataFrame({"island": island, "place": range(len(best)), "sequences": [worth(p, capacity)[0] for p in best],
                             "packing": [json.dumps(p) for p in best]})

    return live


def pack_lengths(spark: SparkSession, supply: dict[int, int], capacity: int) -> Packing:
    """The best packing found for so many pieces of each length.

    Each round is written to the shared folder, so a lost executor costs one island's round.
    What the driver sees is the best packing.
    """
    if not supply:
        return []
    enough = -(-sum(n * times for n, times in supply.items()) // capacity)
    population = _islands(spark, supply, capacity)
    for turn in range(ROUNDS):
        evolved = population.repartition(ISLANDS, "island").groupBy("island").applyInPandas(
            _life(supply, capacity, turn), "island int, place int, sequences bigint, packing string")
        evolved = stored(evolved, "packings")
        best = evolved.orderBy("sequences", "place", "island").first()
        if best.sequences <= enough:
            break
        elite = evolved.where("place = 0").select(((F.col("island") + 1) % ISLANDS).alias("island"), "packing")
        population = evolved.select("island", "packing").union(elite)
    return [(times, tuple(p)) for times, p in json.loads(best.packing)]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of each document: where they start, their length and the checksum of their ids.

    ``task`` and ``nth`` number the pieces of each length: the nth that this task has made, from 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(texts(batch), tokenizer)):
                raw = np.append(ids, end_id).astype("<u4").tobytes()
                for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                    part = raw[at:at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((doc, piece, at // 4, n, zlib.crc32(part), task, made[n]))
                    made[n] += 1
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                  [pa.array([], f.type) for f in schema], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint")


def _place(pieces: DataFrame, packing: Packing) -> DataFrame:
    """Give the nth piece of each length the nth place for it."""
    places = []
    first = 0
    for times, pattern in packing:
        offset = 0
        for n in pattern:
            places.append((n, times, first, offset))
            offset += n
        first += times
    places.sort()
    length, times, sequence, offset = np.array(places, np.int64).reshape(-1, 4).T
    total = np.cumsum(times) - times
    begin = total - total[np.searchsorted(length, length)]  # the first nth that a place is for
    keys = length << 48 | begin

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | nth, "right") - 1
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(sequence[at] + nth - begin[at]), pa.array(offset[at])],
                                  [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return pieces.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Pack all documents' tokens, each document with ``end_id`` after it, into sequences of up to ``capacity`` tokens.

    A row for each piece: its document, number, start there, length, checksum of its ids (CRC-32 of 32-bit
    little-endian integers), and its sequence and offset. Only documents longer than a sequence are
    cut. Null counts as empty: such a document is its end id. Repeated rows are packed as documents of their
    own; an empty table gives no rows. ``tokenizer`` names a file that every worker can read.
    """
    pieces = stored(cut_documents(docs, tokenizer, end_id, capacity), "pieces")
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    supply = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before"))
    return _place(numbered, pack_lengths(docs.sparkSession, supply, capacity))
