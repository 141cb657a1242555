"""Cleaning of readings per dealer-system serial: whole-day deltas and daily rates.

These operators back the report jobs. The series steps reuse the bucketed
predecessor lookup of ``series``; the first-seen date rides on its per-slice
table. Quartiles come from counts in ranges and are joined back on the key,
which adaptive execution broadcasts when small and splits when a key is
skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions import floor_days
from fleetmeter.operators.dedupe import first_per_group, _priority_rank
from fleetmeter.operators.series import BUCKET, previous_in_series, with_slices
from fleetmeter.schema import READING_COLUMNS
from fleetmeter.settings import DEFAULT_SETTINGS, UsageSettings

DELTA_COLUMNS = ("smu_diff", "days_diff", "daily_smu")
RATE_RANGES = 4096


def plausible(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS, key: str = "dbs_serial") -> DataFrame:
    lo, hi = settings.smu_range
    return ingested.where(F.col(key).isNotNull() & F.col("smu").between(lo, hi))


def first_seen(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Earliest plausible reading per dealer-system serial, with the row count."""
    return plausible(ingested, settings).groupBy("dbs_serial").agg(
        F.min("reading_ts").alias("first_seen_ts"), F.count(F.lit(1)).alias("readings")
    )


def daily_rate(smu_diff: Column, days_diff: Column) -> Column:
    """Meter change per whole day; the raw change when the gap is 0 days."""
    return F.when(days_diff != 0, smu_diff / days_diff.cast("double")).otherwise(smu_diff)


def add_whole_day_deltas(df: DataFrame, key: str, order: list[str], bucket: Column | None,
                         first_seen_of: str | None = None) -> DataFrame:
    """smu_diff, days_diff (floored) and daily_smu against the previous row of the series.

    ``bucket`` gives the series slice of each row; None when ``df`` already
    carries the bucket column (and is partitioned by key and bucket). With
    ``first_seen_of``, first_seen_ts is the minimum of that column over the
    serial (dropped from the output).
    """
    with_b = df if bucket is None else df.withColumn(BUCKET, bucket)
    key_min = {"first_seen_ts": first_seen_of} if first_seen_of else None
    prev = previous_in_series(with_b, [key], order, ["reading_ts", "smu"], key_min=key_min)
    smu_diff = F.col("smu") - F.col("prev_smu")
    days = floor_days("prev_reading_ts", "reading_ts")
    return prev.select(
        *[c for c in df.columns if c not in (BUCKET, first_seen_of)],
        *(["first_seen_ts"] if first_seen_of else []),
        smu_diff.alias("smu_diff"),
        days.alias("days_diff"),
        daily_rate(smu_diff, days).alias("daily_smu"),
    )


def _newest_first() -> Column:
    """Order key that puts the newest reading_ts first."""
    return F.lit(0) - F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("reading_ts"))


def newest_per_meter_value(df: DataFrame, tie_break: list[Column] | None = None) -> DataFrame:
    """Per (dbs_serial, smu) the newest row; ``_min_ts`` keeps the group's earliest reading_ts.

    Carrying the earliest time lets the first-seen date travel with the rows
    instead of needing a second pass over the input.
    """
    order = [_newest_first(), *(tie_break or []), F.col("ingest_seq")]
    return first_per_group(df, ["dbs_serial", "smu"], order, [F.min("reading_ts").alias("_min_ts")])


def _whole_day_deltas(ingested: DataFrame, settings: UsageSettings, with_seen: bool) -> DataFrame:
    newest = newest_per_meter_value(plausible(ingested, settings))
    newest = with_slices(newest, "dbs_serial", settings.bucket_seconds).repartition("dbs_serial", BUCKET)
    best = first_per_group(newest, ["dbs_serial", BUCKET, "reading_ts"], [
        -F.col("smu"), _priority_rank(F.col("source"), settings.source_priority), F.col("ingest_seq"),
    ], [F.min("_min_ts").alias("_seen")]).select(*READING_COLUMNS, BUCKET, "_seen")
    if not with_seen:
        best = best.drop("_seen")
    return add_whole_day_deltas(best, "dbs_serial", ["reading_ts"], None, "_seen" if with_seen else None)


def whole_day_deltas(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One reading per meter value and instant per dealer serial, with deltas and rates.

    Per (dbs_serial, smu) the newest reading is kept; then per (dbs_serial,
    reading_ts) the largest smu, ties by source priority then first arrival.
    Deltas are taken in time order; the first row of a serial has nulls.
    """
    return _whole_day_deltas(ingested, settings, with_seen=False)


def keep_plausible_rates(df: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    lo, hi = settings.rate_range
    return df.where(F.col("daily_smu").between(lo, hi))


def clean_readings(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Whole-day deltas with plausible rates, plus each serial's first-seen date."""
    out = keep_plausible_rates(_whole_day_deltas(ingested, settings, with_seen=True), settings)
    return out.select(*READING_COLUMNS, *DELTA_COLUMNS, "first_seen_ts")


def clean_readings_by_meter(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS,
                            meter_bucket_hours: float = 100.0) -> DataFrame:
    """Cleaning variant that orders each serial's readings by meter value.

    After keeping the newest row per (dbs_serial, smu), each instant gets
    m = its lowest remaining smu and keeps its largest smu; rows are then
    ordered by m, so elapsed days between neighbours may be negative.
    """
    newest = newest_per_meter_value(plausible(ingested, settings))
    per_instant = newest.groupBy("dbs_serial", "reading_ts").agg(
        F.min("smu").alias("_m"),
        F.min("_min_ts").alias("_seen"),
        F.min(F.struct((-F.col("smu")).alias("_o"), F.col("ingest_seq"), *[F.col(c) for c in READING_COLUMNS
                                                                         if c not in ("dbs_serial", "reading_ts", "ingest_seq")])).alias("_r"),
    ).select("dbs_serial", "reading_ts", "_m", "_seen", "_r.*").drop("_o")
    bucket = F.floor(F.col("_m") / F.lit(float(meter_bucket_hours))).cast("long")
    deltas = add_whole_day_deltas(per_instant.select(*READING_COLUMNS, "_m", "_seen"), "dbs_serial",
                                  ["_m", "reading_ts"], bucket, "_seen")
    kept = keep_plausible_rates(deltas, settings)
    return kept.select(*READING_COLUMNS, *DELTA_COLUMNS, "first_seen_ts")


def quartiles(values: DataFrame, key: str, value: str, span: tuple[float, float], ranges: int = RATE_RANGES) -> DataFrame:
    """Exact first and third quartile of ``value`` per key (``q1``, ``q3``), without holding a key's values anywhere.

    Values, none null and all within ``span``, are counted in equal ranges. The counts tell which ranges hold
    the order statistics at p x (n - 1); only the distinct values of those ranges are put in order.
    """
    lo, hi = span
    place = F.floor((F.col(value) - F.lit(lo)) / F.lit((hi - lo) / ranges)).alias("range")
    distinct = values.groupBy(key, value, place).agg(F.count("*").alias("n"))
    by_range = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = distinct.groupBy(key, "range").agg(F.sum("n").alias("in_range")).select(
        key, "range", "in_range", F.coalesce(F.sum("in_range").over(by_range), F.lit(0)).alias("before"),
        F.sum("in_range").over(Window.partitionBy(key)).alias("total"))
    positions = [p * (F.col("total") - 1) for p in (0.25, 0.75)]
    wanted = [f(p).cast("bigint") for p in positions for f in (F.floor, F.ceil)]
    holds = reduce(lambda a, b: a | b, [(w >= F.col("before")) & (w < F.col("before") + F.col("in_range")) for w in wanted])
    inside = Window.partitionBy(key, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.join(counts.where(holds), [key, "range"]).withColumn(
        "first", F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
    found = ranked.groupBy(key, "total").agg(*[
        F.max(F.when((w >= F.col("first")) & (w < F.col("first") + F.col("n")), F.col(value))).alias(f"v{i}")
        for i, w in enumerate(wanted)])

    def between(p: Column, low: str, high: str) -> Column:
        return F.when(F.col(low) == F.col(high), F.col(low)).otherwise(
            F.col(low) * (F.ceil(p) - p) + F.col(high) * (p - F.floor(p)))

    return found.select(key, between(positions[0], "v0", "v1").alias("q1"), between(positions[1], "v2", "v3").alias("q3"))


def mask_iqr_outliers(deltas: DataFrame, fence: float = 0.95, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Null daily rates outside the plausible range, then those beyond the IQR fences.

    Quartiles are exact (linear interpolation between order statistics) over
    each serial's remaining rates. The per-serial quartiles are one row per
    serial and are joined back on the key.
    """
    lo, hi = settings.rate_range
    rate = F.when(F.col("daily_smu").between(lo, hi), F.col("daily_smu"))
    base = deltas.select("ingest_seq", "dbs_serial", "reading_ts", "smu", rate.alias("daily_smu"))
    q = quartiles(base.where(F.col("daily_smu").isNotNull()).select("dbs_serial", "daily_smu"), "dbs_serial", "daily_smu", (lo, hi))
    joined = base.join(q, "dbs_serial", "left")
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("daily_smu") > F.col("q3") + F.lit(fence) * iqr) | (F.col("daily_smu") < F.col("q1") - F.lit(fence) * iqr)
    return joined.select(
        "ingest_seq", "dbs_serial", "reading_ts", "smu",
        F.when(F.coalesce(outside, F.lit(False)), F.lit(None).cast("double")).otherwise(F.col("daily_smu")).alias("daily_smu"),
    )


def interpolate_rate(masked: DataFrame, limit: int = 10, bucket_seconds: int | None = None) -> DataFrame:
    """Fill null daily rates linearly by row position, forward only, at most ``limit`` in a row.

    Positions count rows in (reading_ts, ingest_seq) order per serial. The
    series is processed in time buckets: within a bucket the nearest non-null
    neighbours come from running windows; across buckets from a small
    per-bucket table of row counts and edge values.
    """
    key = "dbs_serial"
    df = with_slices(masked, key, bucket_seconds)
    part = [key, BUCKET]
    w = Window.partitionBy(*part).orderBy("reading_ts", "ingest_seq")
    w_rev = Window.partitionBy(*part).orderBy(F.desc("reading_ts"), F.desc("ingest_seq"))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    upto_rev = w_rev.rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("daily_smu").isNotNull(), F.struct(F.col("_rn").alias("p"), F.col("daily_smu").alias("v")))
    inner = (df.withColumn("_rn", F.row_number().over(w))
               .withColumn("_before", F.last(known, ignorenulls=True).over(upto))
               .withColumn("_after", F.last(known, ignorenulls=True).over(upto_rev)))
    edges = inner.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(known, F.when(known.isNotNull(), F.col("_rn"))).alias("_last_known"),
        F.min_by(known, F.when(known.isNotNull(), F.col("_rn"))).alias("_first_known"),
    )
    ws = Window.partitionBy(key).orderBy(BUCKET)
    ws_rev = Window.partitionBy(key).orderBy(F.desc(BUCKET))
    offset = F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edges = edges.withColumn("_off", offset)
    glob_last = F.when(F.col("_last_known").isNotNull(),
                       F.struct((F.col("_off") + F.col("_last_known.p")).alias("p"), F.col("_last_known.v").alias("v")))
    glob_first = F.when(F.col("_first_known").isNotNull(),
                        F.struct((F.col("_off") + F.col("_first_known.p")).alias("p"), F.col("_first_known.v").alias("v")))
    carry = edges.select(
        *part, "_off",
        F.last(glob_last, ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_before"),
        F.last(glob_first, ignorenulls=True).over(ws_rev.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_after"),
    )
    j = inner.join(carry, part, "left")
    pos = F.col("_off") + F.col("_rn")
    before = F.coalesce(
        F.when(F.col("_before").isNotNull(), F.struct((F.col("_off") + F.col("_before.p")).alias("p"), F.col("_before.v").alias("v"))),
        F.col("_carry_before"),
    )
    after = F.coalesce(
        F.when(F.col("_after").isNotNull(), F.struct((F.col("_off") + F.col("_after.p")).alias("p"), F.col("_after.v").alias("v"))),
        F.col("_carry_after"),
    )
    j = j.withColumn("_b", before).withColumn("_a", after).withColumn("_pos", pos)
    gap = F.col("_pos") - F.col("_b.p")
    filled = F.when(
        F.col("_b").isNotNull() & (gap <= F.lit(limit)),
        F.when(F.col("_a").isNotNull(),
               F.col("_b.v") + (F.col("_a.v") - F.col("_b.v")) * gap.cast("double") / (F.col("_a.p") - F.col("_b.p")).cast("double"))
         .otherwise(F.col("_b.v")),
    )
    return j.select("ingest_seq", key, "reading_ts", "smu",
                    F.coalesce(F.col("daily_smu"), filled).alias("daily_smu"))
