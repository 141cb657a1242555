"""Usage reports over cleaned readings, per (serial, dbs_serial) pair.

The windows end at the newest cleaned reading of the whole table (a single
global maximum, computed as a one-row aggregate and attached to every row).
Every window value, the latest columns and the yearly figure come from one
aggregation per pair; values are rounded to one decimal, halves of the
scaled value to even.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import floor_days, round_half_even_1dp
from fleetmeter.functions.render import render_timestamp
from fleetmeter.operators.dedupe import first_per_group
from fleetmeter.operators.usage import avg_col, newest_non_null
from fleetmeter.settings import DEFAULT_SETTINGS, UsageSettings

PAIR = ["serial", "dbs_serial"]
REPORT_COLUMNS = ("serial", "dbs_serial", "avg_daily_10d", "avg_daily_30d", "avg_daily_90d", "avg_daily_180d",
                  "avg_daily_365d", "smu", "reading_ts", "source", "avg_yearly_usage", "weighted_avg_usage", "hash")


def _with_anchor(clean: DataFrame) -> DataFrame:
    """Attach E, the newest reading_ts of the table, to every row.

    E is one value; it is taken with a global aggregate and joined as a
    one-row broadcast, so no window spans the whole table.
    """
    anchor = clean.agg(F.max("reading_ts").alias("_E")).withColumn("_one", F.lit(1))
    return clean.withColumn("_one", F.lit(1)).join(F.broadcast(anchor), "_one").drop("_one")


def _in_window(n: int) -> Column:
    return (F.col("reading_ts") >= F.col("_E") - F.make_dt_interval(F.lit(n))) & (F.col("reading_ts") <= F.col("_E"))


def span_rate(n: int) -> list[Column]:
    """Aggregates for the meter span per observed whole day in window n."""
    inside = _in_window(n)
    return [
        F.max(F.when(inside, F.col("smu"))).alias(f"_max_{n}"),
        F.min(F.when(inside, F.col("smu"))).alias(f"_min_{n}"),
        F.max(F.when(inside, F.col("reading_ts"))).alias(f"_last_{n}"),
        F.min(F.when(inside, F.col("reading_ts"))).alias(f"_first_{n}"),
    ]


def span_value(n: int, cap: float) -> Column:
    days = floor_days(F.col(f"_first_{n}"), F.col(f"_last_{n}"))
    v = (F.col(f"_max_{n}") - F.col(f"_min_{n}")) / days.cast("double")
    v = F.when(days != 0, v)
    return F.when(v <= F.lit(cap), v)


def ratio_rate(n: int) -> list[Column]:
    inside = _in_window(n)
    return [
        F.sum(F.when(inside, F.col("smu_diff"))).alias(f"_sd_{n}"),
        F.sum(F.when(inside, F.col("days_diff"))).alias(f"_dd_{n}"),
    ]


def ratio_value(n: int, cap: float) -> Column:
    return F.when(F.col(f"_dd_{n}") != 0, F.col(f"_sd_{n}") / F.col(f"_dd_{n}").cast("double"))


def fixed_weighted(weights: tuple[tuple[int, float], ...]) -> Column:
    """Sum of weight x rounded window value, left to right, missing values adding nothing."""
    terms = [F.coalesce(F.col(avg_col(n)) * F.lit(w), F.lit(0.0)) for n, w in weights]
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def _digest_text(name: str, kind: str) -> Column:
    """Text of a report value for the row digest: numbers with six decimals."""
    if kind == "double":
        return F.when(F.col(name).isNull(), F.lit("nan")).otherwise(F.format_string("%.6f", F.col(name)))
    return render_timestamp(name) if kind.startswith("timestamp") else F.coalesce(name, F.lit("None"))


def _report(clean: DataFrame, settings: UsageSettings, kind: str, nullable_score: bool) -> DataFrame:
    windows = list(settings.windows)
    longest = max(windows)
    df = _with_anchor(clean.where(F.col("serial").isNotNull()))
    window_aggs = [a for n in windows for a in (span_rate(n) if kind == "span" else ratio_rate(n))]
    agg = df.groupBy(*PAIR).agg(
        *window_aggs,
        F.count_if(_in_window(longest)).alias("_rows_longest"),
        newest_non_null("smu").alias("smu"),
        F.max("reading_ts").alias("reading_ts"),
        newest_non_null("source").alias("source"),
        F.sum("smu_diff").alias("_sum_diff"),
        F.min("first_seen_ts").alias("_first_seen"),
    ).where(F.col("_rows_longest") > 0)
    value = span_value if kind == "span" else ratio_value
    cap = settings.rate_range[1]
    avgs = [round_half_even_1dp(value(n, cap)).alias(avg_col(n)) for n in windows]
    years_days = floor_days(F.col("_first_seen"), F.col("reading_ts"))
    yearly = F.when(years_days != 0, F.col("_sum_diff") / years_days.cast("double") * F.lit(365.25))
    out = agg.select(*PAIR, *avgs, "smu", "reading_ts", "source", round_half_even_1dp(yearly).alias("avg_yearly_usage"))
    score = round_half_even_1dp(fixed_weighted(settings.weights))
    if nullable_score:
        any_value = reduce(lambda a, b: a | b, [F.col(avg_col(n)).isNotNull() for n, _ in settings.weights])
        score = F.when(any_value, score)
    out = out.withColumn("weighted_avg_usage", score)
    hashed = [c for c in out.columns if c not in PAIR]
    return out.withColumn("hash", F.sha2(F.concat(*[_digest_text(c, dict(out.dtypes)[c]) for c in hashed]), 256))


def period_report(clean: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS, nullable_score: bool = False) -> DataFrame:
    """Meter span per observed day in each window ending at the newest reading.

    A window value is (max - min reading) / whole days between the first and
    last reading in the window; null with no rows, zero days, or above the
    plausible daily rate. Pairs without a row in the longest window are left out.
    """
    return _report(clean, settings, "span", nullable_score)


def ratio_report(clean: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS, nullable_score: bool = False) -> DataFrame:
    """Summed meter change over summed elapsed days per window, uncapped."""
    return _report(clean, settings, "ratio", nullable_score)


def one_row_per_dbs_serial(report: DataFrame) -> DataFrame:
    """Per dbs_serial the report row with the largest smu (null lowest), ties to the smallest serial."""
    order = [F.when(F.col("smu").isNull(), F.lit(1)).otherwise(F.lit(0)), -F.coalesce(F.col("smu"), F.lit(0.0)),
             F.col("serial")]
    return first_per_group(report, ["dbs_serial"], order).select(*report.columns)
