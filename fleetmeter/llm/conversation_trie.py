"""The prefix trie of conversations that continue from shared openings.

A rebuilt conversation takes its first turns from another one, its base, and goes on with
its own. Its prefixes are told apart by fingerprints that can be joined: a run of turns has
a hash product, and the product of two runs in a row follows from theirs and the first
one's length. So the fingerprint of every rebuilt prefix comes from products over stored
turns, taken apart and put together, and no rebuilt text is ever written out.

Equal fingerprints are checked, not trusted: all conversations at a node must agree on the
digest of the stored turn that ends there and on the node above. By induction, those that
share a node then share every turn. If a node fails, all products are drawn anew.

Subtree sums need no walk through the tree. Each node belongs to the conversation with the
smallest id in it, so the nodes of one conversation are a run of its own prefixes, and a
subtree is made up of such runs, one for each conversation in its top node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.llm.words import U
from fleetmeter.sources.work import stored

BASES = 0xD1342543DE82EF95, 0xAF251AF3B0F025B5
FAMILY = 5  # conversations up to the next multiple of this id share a base
HEADS = 9  # a conversation takes fewer turns than this from its base
BLOCK = 1024  # depths, or ids, that are summed up or joined to texts together
LANES = ("f1", "f2", "p1", "p2")
NODE = ("depth", "f1", "f2")


def _bases(attempt: int) -> np.ndarray:
    """Two odd multipliers, others for each attempt."""
    return np.array([b + 2 * attempt * 0x9E3779B97F4A7C15 & (1 << 64) - 1 for b in BASES], U)


def _power(base: np.ndarray, n: np.ndarray) -> np.ndarray:
    """base ** n modulo 2**64, a column for each base; below zero, powers of its inverse."""
    inverse = np.array([pow(int(b), -1, 1 << 64) for b in base], U)
    factor, n = np.where(n[:, None] < 0, inverse, base), np.abs(n)
    out = np.ones_like(factor)
    while n.any():
        out = np.where((n & 1)[:, None] > 0, out * factor, out)
        factor, n = factor * factor, n >> 1
    return out


def _columns(batch: pa.RecordBatch, *names: str) -> np.ndarray:
    return np.stack([batch.column(n).to_numpy(zero_copy_only=False).view(U) for n in names], axis=1)


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Per turn its place, its length in bytes and a digest of role and text; null role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("bigint").alias("bytes"),
        F.monotonically_increasing_id().alias("row"))
    return stored(turns, "turns")


def _products(turns: DataFrame, bases: np.ndarray) -> DataFrame:
    """Per turn its position in the conversation, from 1, and the products up to it (f) and to the one before (p).

    Turns are sorted over all tasks, so a conversation of any length is spread over many.
    ``part`` tells the tasks apart; position and products begin anew in each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        open_conv, open_n, open_product = None, 0, np.zeros(2, U)
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column("conv_id").to_numpy()
            digest = np.frombuffer(b"".join(batch.column("digest").to_pylist()), "<u8").reshape(-1, 4)
            row = np.arange(len(conv))
            begins = np.diff(conv, prepend=conv[0]) != 0
            begins[0] = conv[0] != open_conv
            start = np.maximum.accumulate(np.where(begins, row, 0))
            going_on = np.maximum.accumulate(begins) == 0
            position = row - start + 1 + np.where(going_on, open_n, 0)
            term = digest[:, :2] * _power(bases, position - 1)
            total = np.cumsum(term, axis=0, dtype=U)
            upto = total - (total - term)[start] + np.where(going_on[:, None], open_product, U(0))
            open_conv, open_n, open_product = conv[-1], position[-1], upto[-1]
            numbers = np.concatenate([upto, upto - term, digest[:, 2:]], axis=1).view(np.int64)
            yield pa.record_batch([batch.column("conv_id"), pa.array(np.full(len(conv), part, np.int32)), pa.array(position, pa.int64()),
                                   *map(pa.array, numbers.T.copy()), batch.column("bytes")], names)

    keys = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "row"]
    names = ["conv_id", "part", "position", *LANES, "r1", "r2", "bytes"]
    schema = "conv_id bigint, part int, position bigint, f1 bigint, f2 bigint, p1 bigint, p2 bigint, r1 bigint, r2 bigint, bytes bigint"
    return turns.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _joined(df: DataFrame, bases: np.ndarray) -> DataFrame:
    """Put the products of ``df`` behind another run of turns.

    ``skip1``/``skip2`` is the product of the turns to take off their front, ``head1``/``head2`` that
    of the run to put there, and ``shift`` how many more turns that one has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            power = _power(bases, batch.column("shift").to_numpy(zero_copy_only=False).astype(np.int64))
            head, skip = _columns(batch, "head1", "head2"), _columns(batch, "skip1", "skip2")
            moved = [head + power * (_columns(batch, *LANES[i:i + 2]) - skip) for i in (0, 2)]
            numbers = dict(zip(LANES, np.concatenate(moved, axis=1).view(np.int64).T.copy()))
            yield pa.record_batch([pa.array(numbers[n]) if n in numbers else batch.column(n) for n in kept], kept)

    extra = {"head1", "head2", "skip1", "skip2", "shift"}
    kept = [c for c in df.columns if c not in extra]
    return df.mapInArrow(run, df.select(kept).schema)


def _carried(local: DataFrame, bases: np.ndarray) -> DataFrame:
    """Positions and products over whole conversations, from those that begin anew in each task.

    Only the first conversation of a task can go on from the task before, so what is
    sent through the driver is one row for each task.
    """
    ends = local.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "position", "f1", "f2")).alias("last"))
    carried, conv, n, product = [], None, 0, np.zeros((1, 2), U)
    for part, first, last in sorted(ends.collect()):
        here = np.array([[last.f1, last.f2]], np.int64).view(U)
        if first == conv:
            carried.append((part, conv, n, *product.view(np.int64)[0].tolist()))
        if first == conv == last.conv_id:
            n, product = n + last.position, product + _power(bases, np.array([n])) * here
        else:
            conv, n, product = last.conv_id, last.position, here
    before = local.sparkSession.createDataFrame(carried, "part int, conv_id bigint, shift bigint, head1 bigint, head2 bigint")
    zero = F.lit(0).cast("bigint")
    joined = local.join(F.broadcast(before), ["part", "conv_id"], "left").drop("part").fillna(0, ["shift", "head1", "head2"])
    joined = joined.withColumn("position", F.col("position") + F.col("shift"))
    return _joined(joined.withColumns({"skip1": zero, "skip2": zero}), bases)


def _rebuilt(turns: DataFrame, bases: np.ndarray) -> DataFrame:
    """A row for each prefix of each rebuilt conversation, the empty one included.

    ``f`` is its fingerprint, ``p`` that of the prefix before, ``r`` tells its last turn, ``ends`` whether it is whole.
    """
    own = _carried(stored(_products(turns, bases), "products"), bases)
    taken = F.crc32(F.col("conv_id").cast("string")) % HEADS
    opening = F.struct("position", "f1", "f2", "p1", "p2", "r1", "r2", "bytes")
    plain = own.groupBy("conv_id").agg(
        F.max("position").alias("n"),
        F.max(F.when(F.col("position") == taken, F.struct("f1", "f2"))).alias("skip"),
        F.sort_array(F.collect_list(F.when((F.col("position") < HEADS) & (F.col("conv_id") % FAMILY == 0), opening))).alias("opening"))
    base = plain.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("base"), F.col("opening").alias("head"))
    plain = plain.drop("opening").withColumn("base", F.col("conv_id") - F.col("conv_id") % FAMILY).join(base, "base", "left")
    plain = plain.withColumn("taken", taken).withColumn("head", F.slice(F.coalesce("head", F.array().cast(base.schema["head"].dataType)), 1, F.col("taken").cast("int")))
    plain = stored(plain.withColumn("depth", F.size("head") + F.greatest(F.col("n") - F.col("taken"), F.lit(0))), "openings")

    columns = ["conv_id", "depth", *LANES, "r1", "r2", "bytes", "ends"]
    zero = F.lit(0).cast("bigint")
    root = plain.select("conv_id", *[zero.alias(c) for c in columns[1:-1]], (F.col("depth") == 0).alias("ends"))
    heads = plain.select("conv_id", F.col("depth").alias("whole"), F.inline("head"))
    heads = heads.withColumnRenamed("position", "depth").withColumn("ends", F.col("depth") == F.col("whole"))
    last = F.try_element_at("head", F.lit(-1))
    joints = plain.where("n > taken").select(
        "conv_id", F.col("depth").alias("whole"), "taken", (F.size("head") - F.col("taken")).alias("shift"),
        *[F.coalesce(last[f"f{i}"], zero).alias(f"head{i}") for i in (1, 2)],
        *[F.coalesce(F.col("skip")[f"f{i}"], zero).alias(f"skip{i}") for i in (1, 2)])
    tails = own.where(F.col("position") > taken).join(joints, "conv_id")
    tails = tails.withColumn("depth", F.col("position") + F.col("shift")).withColumn("ends", F.col("depth") == F.col("whole"))
    tails = _joined(tails.drop("position", "whole", "taken"), bases)
    return reduce(DataFrame.union, [part.select(columns) for part in (root, heads, tails)])


def _verified_nodes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All prefixes of rebuilt conversations, and the nodes that they share."""
    for attempt in count():
        prefixes = stored(_rebuilt(turns, _bases(attempt)), "prefixes")
        same = ["r1", "r2", "p1", "p2"]
        nodes = prefixes.groupBy(*NODE).agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("bytes").alias("bytes"),
            *[F.min(c).alias(c) for c in same], *[F.max(c).alias(f"{c}_too") for c in same])
        nodes = nodes.withColumn("mixed", reduce(lambda a, b: a | b, [F.col(c) != F.col(f"{c}_too") for c in same]))
        nodes = stored(nodes.drop("r1", "r2", *[f"{c}_too" for c in same]), "nodes")
        if nodes.where("mixed").isEmpty():
            return prefixes, nodes.drop("mixed")


def _id_digests(prefixes: DataFrame) -> DataFrame:
    """Per node with conversations that end there: SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in blocks first; the blocks of a node then pass through its digest one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, digest.hexdigest())))], schema)

    schema = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])
    block = F.floor(F.col("conv_id") / BLOCK).alias("block")
    blocks = prefixes.where("ends").groupBy(*NODE, block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return ordered.mapInArrow(run, "depth bigint, f1 bigint, f2 bigint, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all rebuilt conversations, a row for each node.

    Turns are ordered by ``turn``, null first; equal ones by role, then by digest, so repeated rows
    stay repeated turns. Conversation c begins with the first turns of conversation
    c - c % 5 (none if there is none), as many as the CRC-32 of its id modulo 9, and goes on
    with its own turns after as many. Rows without conv_id are left out; other columns
    than conv_id, turn, role and text are ignored; an empty table has no nodes.

    conv_id is the smallest conversation of a node; n_leaves and saved_tokens are sums over its
    subtree, the latter of bytes that need no second encoding when prefixes are shared.
    """
    prefixes, nodes = _verified_nodes(stored_turns(conversations))
    above = [F.col("depth") - 1, F.col("p1"), F.col("p2")]
    up = [x.alias(f"up_{c}") for x, c in zip(above, NODE)]
    children = nodes.where("depth > 0").groupBy(*[x.alias(c) for x, c in zip(above, NODE)]).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(f"up_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.select("*", *up).join(parents, [f"up_{c}" for c in NODE], "left").join(children, list(NODE), "left")
    nodes = nodes.fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = stored(nodes.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "saved"), "linked-nodes")

    runs = nodes.groupBy("conv_id").agg(F.sum("saved").alias("run_saved"), F.sum((F.col("n_children") == 0).cast("bigint")).alias("run_leaves"))
    sums = prefixes.select("conv_id", *NODE).join(runs, "conv_id").groupBy(*NODE).agg(
        F.sum("run_saved").alias("all_saved"), F.sum("run_leaves").alias("n_leaves"))
    # The run of a node's own conversation counts from the node on: take off what lies before, block by block.
    block = F.floor(F.col("depth") / BLOCK).alias("block")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = nodes.where("n_convs > 1").groupBy("conv_id", block).agg(F.sum("saved").alias("saved"))
    blocks = blocks.select("conv_id", "block", F.sum("saved").over(earlier).alias("blocks_before"))
    before = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    shared = nodes.where("n_convs > 1").select(*NODE, "conv_id", "saved", block).join(blocks, ["conv_id", "block"])
    shared = shared.select(*NODE, (F.coalesce(F.sum("saved").over(before), F.lit(0)) + F.coalesce("blocks_before", F.lit(0))).alias("before"))
    return (nodes.join(sums, list(NODE)).join(shared, list(NODE), "left").join(_id_digests(prefixes), list(NODE), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.when(F.col("n_convs") > 1, F.col("all_saved") - F.col("before")).otherwise(0).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
