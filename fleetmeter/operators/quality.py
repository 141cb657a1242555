"""Data-quality views over readings: quarantine, repeats, conflicts, coverage.

Each is one or two aggregations with map-side partial combine, so hot keys
are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import strip_ws
from fleetmeter.functions.timecols import micros_between
from fleetmeter.schema import READING_COLUMNS
from fleetmeter.settings import DEFAULT_SETTINGS, UsageSettings


def quarantine_reason(settings: UsageSettings = DEFAULT_SETTINGS):
    lo, hi = settings.smu_range
    return (
        F.when(F.col("serial").isNull() | (F.col("serial") == ""), F.lit("null_serial"))
        .when(F.col("smu").isNull(), F.lit("null_reading"))
        .when((F.col("smu") < lo) | (F.col("smu") > hi), F.lit("out_of_range"))
    )


def split_quarantine(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with reason); together they are the input."""
    labelled = ingested.withColumn("reason", quarantine_reason(settings))
    usable = labelled.where(F.col("reason").isNull()).select(*READING_COLUMNS)
    held = labelled.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
    return usable, held


def double_loaded_rows(raw_daily: DataFrame) -> DataFrame:
    """ingest_seq values delivered more than once, with copy count and whether copies are identical."""
    others = [c for c in raw_daily.columns if c != "ingest_seq"]
    return raw_daily.groupBy("ingest_seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*others)).alias("_variants"),
    ).where(F.col("copies") > 1).select("ingest_seq", "copies", (F.col("_variants") == 1).alias("identical"))


def serial_crosswalk(ingested: DataFrame) -> DataFrame:
    """Distinct (serial, dbs_serial) pairs with counts and partner counts per side."""
    df = ingested.where(F.col("serial").isNotNull() & (F.col("serial") != "")
                        & F.col("dbs_serial").isNotNull() & (F.col("dbs_serial") != ""))
    pairs = df.groupBy("serial", "dbs_serial").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
    )
    sp = pairs.groupBy("serial").agg(F.count(F.lit(1)).alias("serial_partners"))
    dp = pairs.groupBy("dbs_serial").agg(F.count(F.lit(1)).alias("dbs_partners"))
    return pairs.join(sp, "serial").join(dp, "dbs_serial").select(
        "serial", "dbs_serial", "readings", "first_ts", "last_ts", "serial_partners", "dbs_partners"
    )


def source_conflicts(deduped: DataFrame) -> DataFrame:
    """Instants where a machine has two or more distinct readings."""
    df = deduped.where(F.col("serial").isNotNull() & F.col("smu").isNotNull())
    return df.groupBy("serial", "reading_ts").agg(
        F.count_distinct("smu").alias("values"),
        F.count_distinct("source").alias("sources"),
        F.min("smu").alias("min_smu"),
        F.max("smu").alias("max_smu"),
    ).where(F.col("values") >= 2).select(
        "serial", "reading_ts", "values", "sources", "min_smu", "max_smu",
        (F.col("max_smu") - F.col("min_smu")).alias("spread"),
    )


def last_seen_by_source(ingested: DataFrame) -> DataFrame:
    """Per (serial, source): newest reading time, the largest reading then, row count."""
    df = ingested.where(F.col("serial").isNotNull())
    return df.groupBy("serial", "source").agg(
        F.max(F.struct("reading_ts", "smu")).alias("_last"),
        F.count(F.lit(1)).alias("readings"),
    ).select("serial", "source", F.col("_last.reading_ts").alias("last_ts"), F.col("_last.smu").alias("last_smu"),
             "readings")


def feed_latency_quantiles(raw: DataFrame, late_hours: float = 480.0, accuracy: int = 10000) -> DataFrame:
    """Load delay per source: exact counts and approximate 50th and 95th percentiles.

    ``percentile_approx`` returns actual values whose rank error is at most
    1/accuracy of the group's rows; its sketches merge across partitions.
    """
    delay = micros_between("reading_ts", "loaded_at") / F.lit(3_600_000_000.0)
    df = raw.select(F.coalesce(strip_ws("source"), F.lit("unknown")).alias("source"), delay.alias("delay_hours"))
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay_hours", [0.5, 0.95], accuracy).alias("_q"),
        F.count_if(F.col("delay_hours") > late_hours).alias("late_rows"),
    ).select("source", "rows", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"), "late_rows")


def approx_active_machines(ingested: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct machines and exact readings per (month, source)."""
    df = ingested.where(F.col("serial").isNotNull() & (F.col("serial") != ""))
    month = F.trunc(F.to_date("reading_ts"), "month")
    return df.groupBy(month.alias("month"), "source").agg(
        F.approx_count_distinct("serial", rsd).alias("machines"),
        F.count(F.lit(1)).alias("readings"),
    )
