"""Deduplication and conflict resolution of readings.

Every operator here is an aggregation or a top-1-per-group, both of which
Spark runs with a partial (map-side) step, so a key that holds a large share
of the rows is reduced in many tasks before the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.schema import READING_COLUMNS


def first_per_group(df: DataFrame, keys: list[str], order: list[Column], extra: list[Column] | None = None) -> DataFrame:
    """Keep one whole row per ``keys``: the smallest by ``order``.

    ``order`` must make rows unique within a group (end it with a unique
    column such as ingest_seq). Implemented as ``min`` of a struct whose
    leading fields are the order, which aggregates partially on the map side.
    ``extra`` aggregates over the whole group are added as further columns.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    extra = extra or []
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_row"), *extra)
    extra_names = [c for c in agg.columns if c not in keys and c != "_row"]
    return agg.select(*[F.col(k) if k in keys else F.col(f"_row.{k}").alias(k) for k in cols], *extra_names)


def dedupe_readings(ingested: DataFrame) -> DataFrame:
    """First arrival per (serial, reading_ts, smu), null serials included."""
    return first_per_group(ingested, ["serial", "reading_ts", "smu"], [F.col("ingest_seq")])


def _priority_rank(source: Column, priority: tuple[str, ...]) -> Column:
    rank = F.lit(len(priority))
    for i, s in reversed(list(enumerate(priority))):
        rank = F.when(source == F.lit(s), F.lit(i)).otherwise(rank)
    return rank


def resolve_by_priority(ingested: DataFrame, priority: tuple[str, ...] = ("Bd", "W", "So"),
                        key: str = "dbs_serial") -> DataFrame:
    """One row per (key, reading_ts): the largest smu, ties by source priority.

    A null smu ranks below every number; remaining ties go to the smallest
    ingest_seq. An empty ``priority`` gives the plain highest-per-timestamp.
    """
    df = ingested.where(F.col(key).isNotNull())
    order = [
        F.when(F.col("smu").isNull(), F.lit(1)).otherwise(F.lit(0)),
        -F.coalesce(F.col("smu"), F.lit(0.0)),
        _priority_rank(F.col("source"), priority),
        F.col("ingest_seq"),
    ]
    return first_per_group(df, [key, "reading_ts"], order).select(*READING_COLUMNS)


def highest_per_timestamp(ingested: DataFrame, key: str = "dbs_serial") -> DataFrame:
    """One row per (key, reading_ts): the largest smu, ties to the first arrival."""
    return resolve_by_priority(ingested, (), key)


def latest_per_meter_value(ingested: DataFrame, key: str = "dbs_serial") -> DataFrame:
    """One row per (key, smu): the newest reading_ts, ties to the first arrival."""
    df = ingested.where(F.col(key).isNotNull() & F.col("smu").isNotNull())
    order = [F.lit(0) - F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("reading_ts")),
             F.col("ingest_seq")]
    return first_per_group(df, [key, "smu"], order).select(*READING_COLUMNS)
