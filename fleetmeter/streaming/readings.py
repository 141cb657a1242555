"""Streamed ingest: a table of readings that is kept deduplicated and trimmed as rows land.

The table holds one row for each group of equal readings, with the group's first arrival.
Its rows lie in folders by the month of the reading. Equal readings have equal times, so a
batch is compared only with the stored rows of its own months, however late a repeat
arrives; other history is not read.

New rows go into a further folder of their month. Ten folders of a kind are merged into a
larger one, so a row is rewritten a few times at most. Where a batch brings an earlier
arrival of a stored row, its month is written anew.

Each batch ends with one log file, named by its number, that lists the folders of every
month. The batch takes effect with that file: one that fails half-way leaves the table as
it was, and one that is replayed after it took effect changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from fleetmeter.functions import finite_or_null, strip_ws
from fleetmeter.operators.ingest import TEXT_COLUMNS
from fleetmeter.schema import READING, READING_COLUMNS, READING_VALUE_COLUMNS
from fleetmeter.sources.sinks import add_to_log, new_version, read_log

KEY, MONTH, LOG = "_key", "_month", "_batches"
STORED = StructType([*READING.fields]).add(KEY, BinaryType())
MERGED = 10  # folders of one level that become one of the next
Folders = dict[int, list[tuple[str, int]]]  # per month its folders and their levels, highest first


def _key() -> Column:
    """A digest of the six reading values before they are trimmed; nulls are left out, names tell the others apart."""
    text = {"reading_ts": F.col("reading_ts").cast("string"), "smu": (F.col("smu") + F.lit(0.0)).cast("string")}  # -0.0 is 0.0
    return F.unhex(F.sha2(F.to_json(F.struct(*[text.get(c, F.col(c)).alias(c) for c in READING_VALUE_COLUMNS])), 256))


def _month() -> Column:
    return F.coalesce(F.year("reading_ts") * 12 + F.month("reading_ts"), F.lit(0))


def _first_arrivals(rows: DataFrame) -> DataFrame:
    same = [c for c in STORED.fieldNames() if c != "ingest_seq"]
    return rows.groupBy(*same).agg(F.min("ingest_seq").alias("ingest_seq")).select(*STORED.fieldNames())


def _keyed(batch: DataFrame) -> DataFrame:
    """The batch's groups of equal readings, trimmed, with their keys."""
    rows = batch.withColumn("smu", finite_or_null("smu")).withColumn(KEY, _key())
    return _first_arrivals(rows.withColumns({c: strip_ws(c) for c in TEXT_COLUMNS}))


def _folders(spark: SparkSession, root: str, batch_id: int) -> Folders | None:
    """The table's folders after a batch, or None if that batch has not taken effect."""
    log = read_log(spark, root, f"{LOG}/{batch_id:012}.parquet")
    if log is None:
        return None
    found: Folders = {}
    for r in sorted(log.collect(), key=lambda r: (-r.level, r.folder)):
        found.setdefault(r.month, []).append((r.folder, r.level))
    return found


def _rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(STORED).parquet(*folders) if folders else spark.createDataFrame([], STORED)


def add_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add the readings of a stream's batch to the table at ``root``. A table belongs to one stream checkpoint."""
    spark = batch.sparkSession
    if _folders(spark, root, batch_id) is not None:
        return
    folders = _folders(spark, root, batch_id - 1) if batch_id else {}
    if folders is None:
        raise RuntimeError(f"batch {batch_id - 1} is not in {root}: the stream's checkpoint belongs to another table")
    groups = _keyed(batch).persist()
    touched = [r[0] for r in groups.select(_month()).distinct().collect()]
    seen = _rows(spark, [f for m in touched for f, _ in folders.get(m, [])]).select(KEY, F.col("ingest_seq").alias("_seen"))
    fresh = groups.join(seen, KEY, "left").where("_seen is null or ingest_seq < _seen").persist()
    months = fresh.groupBy(_month().alias("month")).agg(F.count("_seen").alias("earlier")).collect()

    target, absorbed = new_version(root), []
    for month, earlier in months:
        kept, level = list(folders.get(month, [])), 0
        if earlier:
            level = max(l for _, l in kept)
            absorbed += [f for f, _ in kept]
            kept = []
        while sum(l == level for _, l in kept) >= MERGED - 1:
            absorbed += [f for f, l in kept if l == level]
            kept = [(f, l) for f, l in kept if l != level]
            level += 1
        folders[month] = [*kept, (f"{target}/{MONTH}={month}", level)]
    if months:
        new = _first_arrivals(_rows(spark, absorbed).union(fresh.select(*STORED.fieldNames()))) if absorbed else fresh.drop("_seen")
        new.withColumn(MONTH, _month()).write.partitionBy(MONTH).parquet(target)
    log = [(m, f, l) for m, listed in folders.items() for f, l in listed]
    add_to_log(spark, spark.createDataFrame(log, "month int, folder string, level int"), f"{root}/{LOG}", f"{batch_id:012}.parquet")
    fresh.unpersist()
    groups.unpersist()


def ingest_handler(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that keeps the table of readings at ``root``."""
    return lambda batch, batch_id: add_batch(batch, batch_id, root)


def _last_batch(spark: SparkSession, root: str) -> int:
    """The newest batch in effect, -1 if none. Batches are numbered without gaps, so halving finds it."""
    there = lambda n: read_log(spark, root, f"{LOG}/{n:012}.parquet") is not None
    last, step = -1, 1
    while there(last + step):
        last, step = last + step, step * 2
    while step > 1:
        step //= 2
        if there(last + step):
            last += step
    return last


def ingested_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as the newest batch left it: one row per group of equal readings, text trimmed."""
    folders = _folders(spark, root, _last_batch(spark, root)) or {}
    return _rows(spark, [f for listed in folders.values() for f, _ in listed]).select(*READING_COLUMNS)
