"""Ingest: the first transformation every reading job applies to the staged table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import finite_or_null, strip_ws
from fleetmeter.schema import READING_COLUMNS, READING_VALUE_COLUMNS

TEXT_COLUMNS = ("serial", "dbs_serial", "smu_unit", "source")


def ingest_readings(raw: DataFrame, order_cols: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """Collapse exact repeat rows, null non-finite readings and trim text.

    Rows equal in the six reading columns as stored (before trimming, case
    sensitive, null equal to null) become one row carrying the group's first
    arrival. Trimming comes after the collapse, so rows that differ only in
    padding both survive. ``order_cols`` defines arrival order; with more than
    one column (for example a feed rank, then ingest_seq) the first arrival's
    values of all of them are kept.

    The collapse is an aggregation with map-side partial combine, so a large
    group of copies is reduced before it is shuffled.
    """
    cleaned = raw.withColumn("smu", finite_or_null("smu"))
    if len(order_cols) == 1:
        # A plain min keeps the aggregation on the fixed-width hash path.
        grouped = cleaned.groupBy(*READING_VALUE_COLUMNS).agg(F.min(order_cols[0]).alias(order_cols[0]))
        firsts = [F.col(order_cols[0])]
    else:
        grouped = cleaned.groupBy(*READING_VALUE_COLUMNS).agg(F.min(F.struct(*order_cols)).alias("_first"))
        firsts = [F.col(f"_first.{c}").alias(c) for c in order_cols]
    out = grouped.select(
        *firsts,
        *[strip_ws(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in READING_VALUE_COLUMNS],
    )
    extra = [c for c in order_cols if c not in READING_COLUMNS]
    return out.select(*extra, *READING_COLUMNS)


def count_stages(raw: DataFrame) -> DataFrame:
    """Rows read, ingested and left after deduplication, and machines among them, in one pass.

    Each grouping carries the row counts of the ones below it: copies into ingested rows, these
    into first arrivals per machine, instant and meter value, and those into machines.
    """
    cleaned = raw.withColumn("smu", finite_or_null("smu"))
    ingested = cleaned.groupBy(*READING_VALUE_COLUMNS).agg(F.count("*").alias("read"))
    deduplicated = ingested.groupBy(strip_ws("serial").alias("serial"), "reading_ts", "smu").agg(
        F.sum("read").alias("read"), F.count("*").alias("ingested"))
    machines = deduplicated.groupBy("serial").agg(F.sum("read").alias("read"), F.sum("ingested").alias("ingested"), F.count("*").alias("deduplicated"))
    stages = ("read", "ingested", "deduplicated", "assets_analysed")
    total = machines.withColumn("assets_analysed", F.col("serial").isNotNull().cast("bigint")).agg(
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in stages])
    return total.select(F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in stages])))
