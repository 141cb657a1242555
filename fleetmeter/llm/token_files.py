"""Token-id files: documents as entropy-coded blocks that decode independently.

One frequency table, counted over the whole corpus, serves every block (a static
range asymmetric numeral system). A block holds whole documents; its tokens are dealt
in turn to interleaved coder lanes that share one stream of 32-bit words, so numpy
codes and decodes all lanes at a time. Checkpoints store the lanes' states and the
place in the stream every so many steps: decoding can start at any of them. Each block
carries a checksum of its contents.

Blocks are rows of a Parquet table, ordered by document, which any file system that
Spark writes to can hold and which commits as a whole or not at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.batches import map_batches, text_slices

U = np.uint64
SCALE_BITS = 20
_FLOOR = U(1 << 31)
LANES = 1024
BLOCK_TOKENS = 1 << 18
CHECKPOINT_STEPS = 128

BLOCKS = ("part int, block int, before bigint, doc_ids binary, lengths binary, n_tokens bigint, lanes int, "
          "stream binary, states binary, checkpoints binary, checksum bigint")


@dataclass(frozen=True)
class Frequencies:
    """Share of each token id in 2**SCALE_BITS slots; ids that never occur have none."""

    share: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        """Scale counts so that they fill the slots and every id that occurs keeps one at least."""
        counts = counts.astype(np.float64)
        seen = counts > 0
        slots = 1 << SCALE_BITS
        share = np.zeros(len(counts), np.int64)
        if seen.any():
            spare = slots - int(seen.sum())
            share[seen] = 1 + np.floor(counts[seen] / counts.sum() * spare).astype(np.int64)
            share[int(np.argmax(share))] += slots - int(share.sum())
        return cls(share.astype(U), (np.cumsum(share) - share).astype(U))

    def owners(self) -> np.ndarray:
        """The id that owns each slot."""
        kind = np.uint16 if len(self.share) <= 1 << 16 else np.uint32
        return np.repeat(np.arange(len(self.share), dtype=kind), self.share.astype(np.int64))


@dataclass(frozen=True)
class Coded:
    stream: np.ndarray  # 32-bit words in the order in which decoding reads them
    states: np.ndarray  # of the lanes, where decoding starts
    checkpoints: np.ndarray  # a row each: place in the stream, then the lanes' states


def encode(ids: np.ndarray, table: Frequencies, lanes: int = LANES, every: int = CHECKPOINT_STEPS) -> Coded:
    """Code ``ids``; token i belongs to lane i modulo ``lanes``."""
    states = np.full(lanes, _FLOOR, U)
    share, start = table.share[ids], table.start[ids]
    most = share << U(63 - SCALE_BITS)
    words: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    written = 0
    for step in range(-(-len(ids) // lanes) - 1, -1, -1):
        a, b = step * lanes, min(len(ids), (step + 1) * lanes)
        x, f = states[:b - a], share[a:b]
        full = x >= most[a:b]
        out = x[full]
        if len(out):
            words.append((out & U(0xFFFFFFFF)).astype(np.uint32))
            written += len(out)
            x[full] = out >> U(32)
        turns = x // f
        x[:] = (turns << U(SCALE_BITS)) + (x - turns * f) + start[a:b]
        if step and step % every == 0:
            marks.append((written, states.copy()))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    rows = [np.concatenate([[U(written - at)], s]) for at, s in marks[::-1]]
    return Coded(stream, states, np.array(rows, U).reshape(len(rows), lanes + 1))


def decode(coded: Coded, n: int, table: Frequencies, owners: np.ndarray, first: int = 0, after: int | None = None,
           every: int = CHECKPOINT_STEPS) -> np.ndarray:
    """Tokens ``first`` up to ``after`` of a block of ``n``, starting at the last checkpoint before them."""
    lanes, after = len(coded.states), n if after is None else min(after, n)
    mark = first // lanes // every
    step, at, states = 0, 0, coded.states.copy()
    if mark:
        step, at, states = mark * every, int(coded.checkpoints[mark - 1][0]), coded.checkpoints[mark - 1][1:].copy()
    begun, out = step * lanes, np.empty(max(0, after - step * lanes + lanes), owners.dtype)
    while step * lanes < after:
        a, b = step * lanes, min(n, (step + 1) * lanes)
        x = states[:b - a]
        slot = x & U((1 << SCALE_BITS) - 1)
        ids = owners[slot]
        out[a - begun:b - begun] = ids
        x[:] = table.share[ids] * (x >> U(SCALE_BITS)) + slot - table.start[ids]
        low = np.flatnonzero(x < _FLOOR)
        x[low] = (x[low] << U(32)) | coded.stream[at:at + len(low)]
        at += len(low)
        step += 1
    return out[first - begun:max(first, after) - begun]


def _block(part: int, number: int, before: int, docs: list[int], ids: list[bytes], table: Frequencies, width: int) -> dict:
    tokens = np.frombuffer(b"".join(ids), f"<u{width}")
    lanes = int(min(LANES, max(1, len(tokens) // 64)))
    coded = encode(tokens, table, lanes)
    parts = {"doc_ids": np.array(docs, np.int64).tobytes(), "lengths": np.array([len(x) // width for x in ids], np.int64).tobytes(),
             "stream": coded.stream.tobytes(), "states": coded.states.tobytes(), "checkpoints": coded.checkpoints.tobytes()}
    return {"part": part, "block": number, "before": before, "n_tokens": len(tokens), "lanes": lanes, "checksum": _checksum(parts)} | parts


def _checksum(row: dict) -> int:
    total = 0
    for name in ("doc_ids", "lengths", "stream", "states", "checkpoints"):
        total = zlib.crc32(row[name], total)
    return total


_BLOCK_TYPES = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("n_tokens", pa.int64()),
    ("lanes", pa.int32()), ("stream", pa.binary()), ("states", pa.binary()), ("checkpoints", pa.binary()), ("checksum", pa.int64())])


def count_tokens(tokens: DataFrame, vocabulary: int, width: int = 4) -> np.ndarray:
    """How often each id below ``vocabulary`` occurs in ``tokens`` (column ids, as in :func:`write_token_file`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for _, _, data, _ in text_slices(batch.column("ids").cast(pa.large_binary())):
                counts += np.bincount(data.view(f"<u{width}"), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(seen, pa.int64()), "n": pa.array(counts[seen], pa.int64())})

    rows = tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(vocabulary, np.int64)
    for r in rows:  # one row for each token id at most
        counts[r.id] = r.n
    return counts


def write_token_file(tokens: DataFrame, path: str, vocabulary: int, width: int = 4,
                     parts: int | None = None) -> Frequencies:
    """Write documents' token ids to ``path`` in ascending doc_id order.

    ``tokens`` has doc_id and ids (binary, little-endian integers of ``width`` bytes;
    null counts as empty) and is read three times, so it should be a stored table. The frequency table is
    written beside the blocks, in ``path``/frequencies; the blocks are in
    ``path``/blocks. A document's ids lie in one block. Rows that share a doc_id stay
    apart and lie side by side.
    """
    spark = tokens.sparkSession
    tokens = tokens.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    counts = count_tokens(tokens, vocabulary, width)
    table = Frequencies.of(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list[int] = []
        ids: list[bytes] = []
        part, number, before, size = 0, 0, 0, 0
        for batch in batches:
            for p, doc, x in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "ids"))):
                part = p
                docs.append(doc)
                ids.append(x)
                size += len(x) // width
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([_block(part, number, before, docs, ids, table, width)], _BLOCK_TYPES)
                    docs, ids, number, before, size = [], [], number + 1, before + size, 0
        if docs:
            yield pa.RecordBatch.from_pylist([_block(part, number, before, docs, ids, table, width)], _BLOCK_TYPES)

    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "ids"))
    ordered.mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")
    (spark.createDataFrame([(counts.astype("<i8").tobytes(),)], "counts binary").coalesce(1)
     .write.parquet(f"{path}/frequencies"))
    return table


def read_token_file(spark: SparkSession, path: str, derive: Callable[[np.ndarray], object] | None = None,
                    derived: str = "ids binary") -> DataFrame:
    """Decode a token file: doc_id, ``start`` (tokens of all documents before it), n_tokens and the ids.

    ``derive`` turns a document's ids into the last column instead, ``derived`` names
    and types it. A block whose checksum doesn't fit raises an error.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    counts = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first()["counts"], "<i8")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # a row for each file
    parts, total = {}, 0
    for r in sizes:
        parts[r.part], total = total, total + r.n
    get = derive or (lambda ids: ids.astype("<u4").tobytes())
    ready: list = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not ready:
            table = Frequencies.of(counts)
            ready.extend([table, table.owners()])
        table, owners = ready
        docs, starts, lengths, values = [], [], [], []
        for row in batch.to_pylist():
            if _checksum(row) != row["checksum"]:
                raise ValueError(f"part {row['part']}, block {row['block']}: the contents don't fit their checksum")
            states = np.frombuffer(row["states"], U)
            coded = Coded(np.frombuffer(row["stream"], np.uint32), states,
                          np.frombuffer(row["checkpoints"], U).reshape(-1, len(states) + 1))
            ids = decode(coded, row["n_tokens"], table, owners)
            n = np.frombuffer(row["lengths"], np.int64)
            ends = np.cumsum(n)
            docs.append(np.frombuffer(row["doc_ids"], np.int64))
            starts.append(parts[row["part"]] + row["before"] + ends - n)
            lengths.append(n)
            values += [get(ids[a:b]) for a, b in zip((ends - n).tolist(), ends.tolist())]
        name = derived.split()[0]
        kind = pa.binary() if derived.endswith("binary") else None
        return pa.record_batch({"doc_id": np.concatenate(docs), "start": np.concatenate(starts),
                                "n_tokens": np.concatenate(lengths), name: pa.array(values, kind)})

    return map_batches(blocks, run, f"doc_id bigint, start bigint, n_tokens bigint, {derived}")
