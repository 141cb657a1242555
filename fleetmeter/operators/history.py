"""Views over each machine's reading series: intervals, rollbacks, gaps, silence.

All start from the credited series of ``series.reading_series`` and reduce it
with per-machine aggregations (partial on the map side).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import days_before, fractional_days, ts_lit
from fleetmeter.operators.usage import ANNUAL_DAYS, summarize_series
from fleetmeter.settings import DEFAULT_SETTINGS, UsageSettings

FLAGGED_COLUMNS = ("serial", "dbs_serial", "smu", "reading_ts", "source", "smu_diff", "time_diff", "is_suspicious")


def flagged_view(series: DataFrame, key: str = "serial", partner: str = "dbs_serial") -> DataFrame:
    return series.select(key, partner, "smu", "reading_ts", "source", "smu_diff", "time_diff", "is_suspicious")


def capped_intervals(series: DataFrame, key: str = "serial") -> DataFrame:
    """Every interval between consecutive non-rollback readings, with its credit."""
    ok = series.where(~F.col("is_suspicious") & F.col("start_ts").isNotNull())
    return ok.select(
        key,
        "start_ts",
        F.col("reading_ts").alias("end_ts"),
        "start_smu",
        F.col("smu").alias("end_smu"),
        "days",
        "credit",
    )


def overcap_intervals(intervals: DataFrame, cap_hours_per_day: float = 24.0) -> DataFrame:
    """Intervals whose meter rise exceeds the cap per elapsed day."""
    rise = F.col("end_smu") - F.col("start_smu")
    df = intervals.where(F.col("start_smu").isNotNull() & F.col("end_smu").isNotNull()
                         & (rise > F.lit(cap_hours_per_day) * F.col("days")))
    return df.withColumn("excess", rise - F.col("credit"))


def monthly_credited_hours(intervals: DataFrame) -> DataFrame:
    """Credited hours and interval count per machine and calendar month of the interval end."""
    month = F.trunc(F.to_date("end_ts"), "month")
    return intervals.groupBy("serial", month.alias("month")).agg(
        F.sum("credit").alias("hours"), F.count(F.lit(1)).alias("intervals")
    )


def rollback_summary(series: DataFrame) -> DataFrame:
    """Per machine with rollbacks: readings, rollbacks, largest drop, newest rollback time."""
    sus = F.col("is_suspicious")
    return series.groupBy("serial").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(sus).alias("rollbacks"),
        F.max(F.when(sus, -F.col("smu_diff"))).alias("largest_drop"),
        F.max(F.when(sus, F.col("reading_ts"))).alias("last_rollback_ts"),
    ).where(F.col("rollbacks") > 0)


def longest_reading_gap(series: DataFrame) -> DataFrame:
    """Per machine with two or more readings: the longest gap between consecutive readings.

    Ties go to the earliest gap.
    """
    gap = F.when(F.col("prev_reading_ts").isNotNull(),
                 F.struct((-F.col("time_diff")).alias("o"), F.col("prev_reading_ts").alias("gap_start"),
                          F.col("reading_ts").alias("gap_end"), F.col("time_diff").alias("gap_days")))
    return series.groupBy("serial").agg(
        F.min(gap).alias("_g"), F.count(F.lit(1)).alias("readings")
    ).where(F.col("readings") >= 2).select(
        "serial", F.col("_g.gap_start"), F.col("_g.gap_end"), F.col("_g.gap_days"), "readings"
    )


def unscored_machines(series: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Machines the usage summary leaves out: too few readings in the year, or idle."""
    keep_all = UsageSettings(**{**settings.__dict__, "drop_unscored": False})
    summary = summarize_series(series, keep_all)
    start = ts_lit(days_before(settings.as_of, ANNUAL_DAYS))
    in_year = (~F.col("is_suspicious") & (F.col("reading_ts") >= start) & (F.col("reading_ts") <= ts_lit(settings.as_of)))
    counts = series.groupBy("serial").agg(F.count_if(in_year).alias("readings_in_year"))
    return summary.where(F.col("weighted_avg_usage").isNull()).join(counts, "serial").select(
        "serial",
        F.when(F.col("readings_in_year") < 2, F.lit("few_readings")).otherwise(F.lit("idle")).alias("reason"),
        "readings_in_year",
    )


def silent_machines(ingested: DataFrame, as_of: datetime, quiet_days: int = 30) -> DataFrame:
    """Machines whose newest reading at or before as_of is older than quiet_days."""
    t = ts_lit(as_of)
    df = ingested.where(F.col("serial").isNotNull() & (F.col("reading_ts") <= t))
    pick = F.struct(
        F.col("reading_ts"),
        F.when(F.col("source").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        F.col("ingest_seq"),
    )
    agg = df.groupBy("serial").agg(F.max_by(F.struct("reading_ts", "source"), pick).alias("_l"))
    return agg.select(
        "serial",
        F.col("_l.reading_ts").alias("last_ts"),
        fractional_days(F.col("_l.reading_ts"), t).alias("days_silent"),
        F.col("_l.source").alias("last_source"),
    ).where(F.col("last_ts") < ts_lit(days_before(as_of, quiet_days)))
