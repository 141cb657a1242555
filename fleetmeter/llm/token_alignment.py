"""Which tokens of two tokenizers stand for the same part of a text.

Each tokenizer gives a sparse matrix with a row for each token and a column for each byte of
the text. The product of one with the other's transpose has an entry for each pair of tokens
that overlap: the number of bytes they share. Places where both tokenizers end a token
cut the tokens into groups; the matrices of tokens by group give the pairs within a group.

How many documents of the corpus link two ids is a question for all documents. Texts are
worked on in slices; what is counted and looked up over the corpus is each slice's
distinct pairs. A slice's links are kept as a matrix of documents by pairs, and what is
asked of them is its product with the counts that come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.batches import text_slices, texts
from fleetmeter.llm.token_bytes import ByteTokens, PieceTokens, byte_tokens, piece_tokens
from fleetmeter.sources.work import stored

SLICE_BYTES = 4 << 20  # longer slices repeat more of their pairs
BYTES_AT_A_TIME = 1 << 19
ID_BITS = 20  # a pair is the first id times 2**20, plus the second


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix by compressed rows: row i has ones, or ``values``, in columns[bounds[i]:bounds[i + 1]]."""

    bounds: np.ndarray
    columns: np.ndarray
    width: int
    values: np.ndarray | None = None

    def transpose(self) -> Matrix:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))[order]
        bounds = np.searchsorted(self.columns[order], np.arange(self.width + 1))
        return Matrix(bounds, rows, len(self.bounds) - 1, None if self.values is None else self.values[order])

    def times(self, other: Matrix) -> Matrix:
        """The product, row by row: each row collects the other's rows that its columns name. Both hold ones."""
        sizes = np.diff(other.bounds)[self.columns]
        ends = np.cumsum(sizes)
        columns = other.columns[np.arange(int(sizes.sum())) + np.repeat(other.bounds[self.columns] - ends + sizes, sizes)]
        rows = np.repeat(np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds)), sizes)
        place = rows * other.width + columns
        if len(place) and (place[1:] < place[:-1]).any():
            place.sort()
        first = np.flatnonzero(np.diff(place, prepend=-1))
        rows, columns = np.divmod(place[first], max(other.width, 1))
        return Matrix(np.searchsorted(rows, np.arange(len(self.bounds))), columns, other.width, np.diff(first, append=len(place)))


def spans(lengths: np.ndarray) -> Matrix:
    """Rows that cover so many columns each, one row after the other."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return Matrix(bounds, np.arange(bounds[-1]), int(bounds[-1]))


def covers(lengths: np.ndarray) -> Matrix:
    """The transpose of ``spans``: a row for each column there, with the one row that covers it."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return Matrix(np.arange(len(rows) + 1), rows, len(lengths))


@dataclass(frozen=True)
class Alignment:
    """Tokens of two tokenizers over the same bytes: ids, lengths in bytes, and each token's group."""

    a: np.ndarray
    b: np.ndarray
    a_lengths: np.ndarray
    b_lengths: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray

    def overlaps(self) -> Matrix:
        """Tokens of a by tokens of b: how many bytes they share."""
        return spans(self.a_lengths).times(covers(self.b_lengths))

    def same_group(self) -> Matrix:
        """Tokens of a by tokens of b: an entry for each pair in the same group."""
        tokens = [Matrix(np.arange(len(g) + 1), g, self.groups) for g in (self.a_group, self.b_group)]
        return tokens[0].times(tokens[1].transpose())

    @property
    def groups(self) -> int:
        return int(self.a_group[-1]) + 1 if len(self.a_group) else 0


def align(a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> Alignment:
    """Align ids whose tokens have these lengths; both cover the same bytes."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    ends = np.zeros((2, int(a_ends[-1]) + 1 if len(a_ends) else 1), bool)
    ends[0, a_ends], ends[1, b_ends] = True, True
    common = ends[0] & ends[1]
    return Alignment(a, b, a_lengths, b_lengths, *[np.cumsum(common[e]) - common[e] for e in (a_ends, b_ends)])


class GroupText:
    """Writes groups of ids as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.strings = np.array([b"%d%c" % (i, c) for c in b",|;" for i in range(size)], object)

    def write(self, found: Alignment) -> np.ndarray:
        """The strings of all tokens in order, each with the sign that follows."""
        a, b, groups = found.a, found.b, np.arange(found.groups)
        a_end, b_end = np.searchsorted(found.a_group, groups, "right"), np.searchsorted(found.b_group, groups, "right")
        at_a = np.arange(len(a)) + np.concatenate([[0], b_end])[found.a_group]
        at_b = np.arange(len(b)) + a_end[found.b_group]
        picks = np.empty(len(a) + len(b), np.int64)
        picks[at_a], picks[at_b] = a, b
        picks[at_a[a_end - 1]] += self.size
        picks[at_b[b_end - 1]] += 2 * self.size
        return self.strings[picks]


def _faithful(raw: list[bytes], data: np.ndarray, ids: np.ndarray, n: np.ndarray, tokens: ByteTokens | PieceTokens) -> np.ndarray:
    """Which texts their tokens spell byte for byte."""
    spelt = tokens.spell(ids)
    if len(spelt) == len(data) and (spelt == data).all():
        return np.ones(len(raw), bool)
    ends = np.concatenate([[0], np.cumsum(tokens.lengths[ids])])[np.concatenate([[0], np.cumsum(n)])].tolist()
    return np.array([spelt[a:b].tobytes() == r for a, b, r in zip(ends, ends[1:], raw)], bool)


def _only(ids: np.ndarray, n: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (ids, n) if kept.all() else (ids[np.repeat(kept, n)], np.where(kept, n, 0))


def _align_texts(raw: list[bytes], a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray,
                 a_tokens: ByteTokens, b_tokens: PieceTokens, writer: GroupText) -> dict[str, np.ndarray]:
    """What is returned of each text, and the linked pairs of ids of all texts in a row."""
    data = np.frombuffer(b"".join(raw), np.uint8)
    kept = _faithful(raw, data, a, n_a, a_tokens) & _faithful(raw, data, b, n_b, b_tokens)
    (a, n_a), (b, n_b) = _only(a, n_a, kept), _only(b, n_b, kept)
    found = align(a, b, a_tokens.lengths[a], b_tokens.lengths[b])

    a_ends, b_ends = np.cumsum(n_a), np.cumsum(n_b)
    groups = np.concatenate([[0], found.a_group + 1])[a_ends]  # of all texts up to each one
    strings = writer.write(found)
    borders = [0, *(a_ends + b_ends).tolist()]
    written = [sha256(b"".join(strings[x:y].tolist())[:-1]).hexdigest() if y > x else "" for x, y in zip(borders, borders[1:])]
    links = found.overlaps()
    pairs = a[np.repeat(np.arange(len(a)), np.diff(links.bounds))].astype(np.int64) << ID_BITS | b[links.columns]
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(links.bounds[a_ends], prepend=0),
            "groups_sha256": np.array(written, object), "pairs": pairs}


def _align_slice(given: list[str], a_tokens: ByteTokens, b_tokens: PieceTokens, writer: GroupText) -> dict[str, np.ndarray | list]:
    """Encode a slice's texts at once, and align them a few at a time."""
    raw = [t.encode() for t in given]
    encoded = [tokens.encode(given) for tokens in (a_tokens, b_tokens)]
    ends = [np.concatenate([[0], np.cumsum(n)]) for _, n in encoded]
    size = np.cumsum([len(r) for r in raw])
    borders = np.unique([0, *np.searchsorted(size, np.arange(BYTES_AT_A_TIME, size[-1], BYTES_AT_A_TIME), "right"), len(raw)]).tolist()
    parts = []
    for x, y in zip(borders, borders[1:]):
        some = [part for (ids, n), end in zip(encoded, ends) for part in (ids[end[x]:end[y]], n[x:y])]
        parts.append(_align_texts(raw[x:y], *some, a_tokens, b_tokens, writer))
    found = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    return found | _slice_matrix(found["n_links"], found.pop("pairs"))


def _slice_matrix(n_links: np.ndarray, pairs: np.ndarray) -> dict[str, list]:
    """The slice's distinct pairs, how many of its texts link each, and the texts' rows of the matrix of texts by pairs."""
    distinct, pair = np.unique(pairs, return_inverse=True)
    places = np.repeat(np.arange(len(n_links)), n_links) * max(len(distinct), 1) + pair
    places.sort()
    first = np.flatnonzero(np.diff(places, prepend=-1))
    document, pair = np.divmod(places[first], max(len(distinct), 1))
    bounds = np.searchsorted(document, np.arange(len(n_links) + 1)).tolist()
    times, others = np.diff(first, append=len(places)), [None] * (len(n_links) - 1)
    return {"links": [_pack(pair[x:y], times[x:y]) for x, y in zip(bounds, bounds[1:])],
            "pairs": [distinct, *others], "docs": [np.bincount(pair, minlength=len(distinct)), *others]}


def _pack(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """A row of the matrix of documents by pairs, its mostly empty high bytes apart so that they compress."""
    steps = np.diff(pairs, prepend=0)
    return np.stack([steps, times]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(row: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, times = np.frombuffer(row, np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(2, -1).astype(np.int64)
    return np.cumsum(steps), times


def linked_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document its numbers of tokens, groups and links, the digest of its groups, and its links by slice.

    ``a_path`` names a byte-level file of the tokenizers library, ``b_path`` a model of the sentencepiece
    library; every worker must be able to read both. The first row of a slice lists its distinct pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_tokens, b_tokens = byte_tokens(a_path), piece_tokens(b_path)
        writer = GroupText(max(len(a_tokens.lengths), len(b_tokens.lengths)))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = texts(batch)
            for start, end, _, _ in text_slices(column, SLICE_BYTES):
                given = [" " + t if t else "" for t in column.slice(start, end - start).to_pylist()]
                found = _align_slice(given, a_tokens, b_tokens, writer)
                found |= {"doc_id": batch.column("doc_id").slice(start, end - start), "slice": np.full(end - start, number)}
                yield pa.record_batch([pa.array(found[f.name], f.type) for f in schema], schema=schema)
                number += 1

    whole, listed = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema([("doc_id", whole), ("slice", whole), ("n_a", whole), ("n_b", whole), ("n_groups", whole), ("n_links", whole),
                        ("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", listed), ("docs", listed)])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, slice bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
             "groups_sha256 string, links binary, pairs array<bigint>, docs array<bigint>")


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document how two tokenizers' tokens of its text are linked, and how common those links are.

    Tokens are those of a space and the text. Links are pairs of tokens that share bytes; groups lie between
    the places where both tokenizers end a token. The count of a pair of ids is the number of documents that
    link them. ``count_sum`` adds the counts of a document's links; ``n_best`` says how many of them have the
    highest count that their first id has anywhere. Null and empty texts, and those that a tokenizer
    doesn't give back byte for byte, have no tokens. Repeated rows count as documents of their own.
    """
    linked = stored(linked_documents(docs, a_path, b_path), "links")
    pairs = linked.where("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "docs")))
    pairs = pairs.select("slice", "pos", F.col("col.pairs").alias("pair"), F.col("col.docs").alias("docs"))
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pair", ID_BITS))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # as many rows as the vocabulary at most
    counts = counts.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    found = pairs.join(counts, "pair").select(F.col("slice").alias("in_slice"), "pos", "n", "best")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        n, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        place = known.column("pos").to_numpy()
        n[place], best[place] = known.column("n").to_numpy(), known.column("best").to_numpy()
        links = [_unpack(x) for x in rows.column("links").to_pylist()]
        sums = {"n_best": [int(best[p] @ times) for p, times in links], "count_sum": [int(n[p] @ times) for p, times in links]}
        return pa.table({c: pa.array(sums[c], pa.int64()) if c in sums else rows.column(c) for c in columns})

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'bigint'}" for c in columns)
    return linked.drop("pairs", "docs").groupBy("slice").cogroup(found.groupBy("in_slice")).applyInArrow(add_up, schema)
