"""Per-machine usage figures: latest reading, trailing windows, weighted score.

All windows are computed in one aggregation over the series built by
``series.reading_series``: every non-rollback reading carries the credited
hours of the interval that ends at it, and a window total is a conditional sum
of those credits. The aggregation is partial on the map side, so a machine
with a very large series is reduced in many tasks before the final merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import days_before, ts_lit
from fleetmeter.operators.series import reading_series
from fleetmeter.settings import DEFAULT_SETTINGS, UsageSettings

ANNUAL_DAYS = 365


def avg_col(n: int) -> str:
    return f"avg_daily_{n}d"


def newest_non_null(c: str, order: str = "reading_ts") -> Column:
    """Value of ``c`` at the newest ``order`` where ``c`` is not null."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def window_total(n: int, as_of_col: Column, settings: UsageSettings, start_lit: Column | None = None) -> Column:
    """Sum of credits of intervals lying inside [as_of - n days, as_of]."""
    start = start_lit if start_lit is not None else as_of_col - F.make_dt_interval(F.lit(n))
    inside = (~F.col("is_suspicious") & (F.col("start_ts") >= start) & (F.col("reading_ts") <= as_of_col))
    return F.coalesce(F.sum(F.when(inside, F.col("credit"))), F.lit(0.0))


def weighted_score(weights: tuple[tuple[int, float], ...]) -> Column:
    """Weighted mean of the positive window averages; null when none is positive.

    Terms are added left to right in the order of ``weights``.
    """
    num = reduce(lambda a, b: a + b, [
        F.when(F.col(avg_col(n)) > 0, F.col(avg_col(n)) * F.lit(w)).otherwise(F.lit(0.0)) for n, w in weights
    ])
    den = reduce(lambda a, b: a + b, [
        F.when(F.col(avg_col(n)) > 0, F.lit(w)).otherwise(F.lit(0.0)) for n, w in weights
    ])
    return F.when(den > 0, num / den)


def summarize_series(series: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS, key: str = "serial",
                     partner: str = "dbs_serial", as_of_col: Column | None = None,
                     group_extra: list[str] | None = None) -> DataFrame:
    """Usage summary rows from a credited series (see ``reading_series``).

    ``as_of_col`` may be a column (for several anchors at once, with the
    anchor in ``group_extra``); by default the settings' anchor is used.
    """
    group_extra = group_extra or []
    fixed = as_of_col is None
    as_of = ts_lit(settings.as_of) if fixed else as_of_col
    windows = list(settings.windows)
    spans = sorted(set(windows) | {ANNUAL_DAYS})

    def start(n: int) -> Column | None:
        return ts_lit(days_before(settings.as_of, n)) if fixed else None

    totals = [window_total(n, as_of, settings, start(n)).alias(f"_total_{n}") for n in spans]
    agg = series.groupBy(*group_extra, key).agg(
        newest_non_null(partner).alias(partner),
        newest_non_null("smu").alias("smu"),
        F.max("reading_ts").alias("reading_ts"),
        newest_non_null("source").alias("source"),
        *totals,
    )
    cap = F.lit(float(settings.max_daily_hours))
    avgs = [F.least(F.col(f"_total_{n}") / F.lit(float(n)), cap).alias(avg_col(n)) for n in windows]
    out = agg.select(
        *group_extra, key, partner, "smu", "reading_ts", "source", *avgs,
        F.col(f"_total_{ANNUAL_DAYS}").alias("annual_usage"),
    )
    out = out.withColumn("weighted_avg_usage", weighted_score(settings.weights))
    if settings.drop_unscored:
        out = out.where(F.col("weighted_avg_usage").isNotNull())
    return out


def usage_summary(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS, key: str = "serial",
                  partner: str = "dbs_serial") -> DataFrame:
    """Per machine: latest reading, capped daily averages per window, annual hours, score.

    Latest columns use every reading, also those after as_of. Window totals
    sum the capped credits of intervals between consecutive non-rollback
    readings whose both ends lie in [as_of - N days, as_of]. Machines without
    a positive weighted score are dropped (unless settings say otherwise).
    """
    series = reading_series(ingested, key, partner, settings.bucket_seconds, settings.interval_cap_hours)
    return summarize_series(series, settings, key, partner)


def capped_window_usage(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per (serial, window): readings in window, credited hours, capped average.

    Covers every non-null serial, idle ones included.
    """
    series = reading_series(ingested, "serial", None, settings.bucket_seconds, settings.interval_cap_hours)
    as_of = ts_lit(settings.as_of)
    cols = []
    for n in settings.windows:
        start = ts_lit(days_before(settings.as_of, n))
        in_range = ~F.col("is_suspicious") & (F.col("reading_ts") >= start) & (F.col("reading_ts") <= as_of)
        cols.append(F.count_if(in_range).alias(f"_n_{n}"))
        cols.append(window_total(n, as_of, settings, start).alias(f"_t_{n}"))
    agg = series.groupBy("serial").agg(*cols)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("window_days"), F.col(f"_n_{n}").alias("readings_in_window"),
                 F.col(f"_t_{n}").alias("total_hours"))
        for n in settings.windows
    ])).alias("_w")
    cap = F.lit(float(settings.max_daily_hours))
    return agg.select("serial", stacked).select(
        "serial", "_w.window_days", "_w.readings_in_window", "_w.total_hours",
        F.least(F.col("_w.total_hours") / F.col("_w.window_days").cast("double"), cap).alias("avg_daily"),
    )


def latest_reading(deduped: DataFrame, key: str = "serial", partner: str = "dbs_serial") -> DataFrame:
    """Last known reading per machine, rollbacks and readings after any anchor included.

    reading_ts is the newest; smu is the largest non-null value at the newest
    instant that has one; partner and source are each the non-null value at
    the newest instant where they are non-null, ties to the latest arrival.
    """
    df = deduped.where(F.col(key).isNotNull())
    smu_order = F.when(F.col("smu").isNotNull(), F.struct(F.col("reading_ts"), F.col("smu")))

    def newest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("reading_ts", "ingest_seq"))).alias(c)

    return df.groupBy(key).agg(
        newest(partner),
        F.max_by(F.col("smu"), smu_order).alias("smu"),
        F.max("reading_ts").alias("reading_ts"),
        newest("source"),
    ).select(key, partner, "smu", "reading_ts", "source")
