"""Per-machine reading series: collapse, predecessor lookup, rollback flags, intervals.

A machine's readings form a time series, and most usage rules compare a
reading with the one before it. A plain ``Window.partitionBy(machine)`` would
put all rows of a machine in one task, and one telematics unit can send a
large share of all rows. So the series of busy machines are cut into time buckets, as
many as their row counts ask for; other machines have one. The predecessor inside a bucket comes from a window
over (machine, bucket), and the first row of each bucket takes the last row of
the machine's previous non-empty bucket from a small per-bucket table. Work per
task is then bounded by one bucket of one machine, not by the machine.

The whole chain (first arrivals, per-instant collapse, both predecessor
lookups) runs on one hash partitioning by (machine, bucket); only the small
per-bucket tables are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions import fractional_days

BUCKET = "_bucket"
LEAST_ROWS, SHARE = 1000, 10_000
HOUR = 3600


def bucket_of(ts: Column | str, bucket_seconds: int | Column) -> Column:
    """Index of the ``bucket_seconds``-wide time slice holding ``ts`` (increasing with time)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(seconds / (bucket_seconds if isinstance(bucket_seconds, Column) else F.lit(bucket_seconds))).cast("long")


def with_bucket(df: DataFrame, ts: str = "reading_ts", bucket_seconds: int | None = None) -> DataFrame:
    """Add the bucket column: slices of ``bucket_seconds``, an hour by default."""
    return df.withColumn(BUCKET, bucket_of(ts, bucket_seconds or HOUR))


def with_slices(df: DataFrame, key: str, bucket_seconds: int | None = None, arrival: str = "ingest_seq") -> DataFrame:
    """Add the bucket column: slices of ``bucket_seconds``, or as wide as each machine's row count allows.

    A slice is meant to hold a ten-thousandth of all rows (1,000 at least), so at most 10,000
    machines have more than one, and their widths are broadcast. Counting arrivals, not
    rows, lets this branch share the scan and the shuffle below with the main one.
    """
    if bucket_seconds:
        return with_bucket(df, "reading_ts", bucket_seconds)
    counts = df.groupBy(key).agg(F.count(arrival).alias("_n"), F.min("reading_ts").alias("_from"), F.max("reading_ts").alias("_to"))
    enough = F.greatest(F.lit(LEAST_ROWS), F.ceil(counts.agg(F.sum("_n")).scalar() / SHARE))
    busy = counts.withColumn("_enough", enough).where(F.col("_n") > F.col("_enough"))
    width = F.ceil((F.timestamp_diff("SECOND", F.col("_from"), F.col("_to")) + 1) / F.ceil(F.col("_n") / F.col("_enough")))
    sliced = df.join(F.broadcast(busy.select(key, width.alias("_width"))), key, "left")
    return sliced.withColumn(BUCKET, F.coalesce(bucket_of("reading_ts", F.col("_width")), F.lit(0))).select(*df.columns, BUCKET)


def previous_in_series(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                       prefix: str = "prev_", key_min: dict[str, str] | None = None) -> DataFrame:
    """Add ``prefix + c`` holding column c of the previous row of the series.

    The series is ``keys`` ordered by ``order`` (which must be unique within
    ``keys``); ``df`` must carry the bucket column, and ``order`` must never
    decrease across buckets. The first row of a series gets nulls.
    """
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    ordering = F.struct(*[F.col(o) for o in order])
    inner = df.select(
        "*",
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols],
        (F.row_number().over(w) == 1).alias("_first_in_bucket"),
    )
    # The last row keeps every column, so this branch needs exactly the columns
    # of the main branch and the plan below both is shared (one scan, one
    # shuffle) instead of being pruned into a second, different copy.
    key_min = key_min or {}
    last = df.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c) for c in df.columns if c not in part]), ordering).alias("_all"),
        *[F.min(c).alias(f"_min_{name}") for name, c in key_min.items()],
    ).select(*part, F.struct(*[F.col(f"_all.{c}").alias(c) for c in cols]).alias("_last"),
             *[f"_min_{name}" for name in key_min])
    carry = last.select(
        *part, F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"),
        *[F.min(f"_min_{name}").over(Window.partitionBy(*keys)).alias(name) for name in key_min],
    )
    joined = inner.join(carry, part, "left")
    return joined.select(
        *df.columns,
        *list(key_min),
        *[F.when(F.col("_first_in_bucket"), F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}")).alias(prefix + c)
          for c in cols],
    )


def collapse_instants(ingested: DataFrame, key: str = "serial", partner: str | None = "dbs_serial",
                      bucket_seconds: int | None = None) -> DataFrame:
    """One reading per (key, reading_ts), after dropping re-sent readings.

    First the earliest arrival per (key, reading_ts, smu) is kept; then per
    instant smu is the largest non-null value, and partner and source are
    each the non-null value of the latest arrival, independently. ``readings``
    counts the rows merged. Rows with a null key are ignored. The result
    carries the bucket column and is hash-partitioned by (key, bucket).

    With ``partner`` None the result has no partner and source. Jobs that use neither should ask
    for that: all branches of their plan then read the same columns, and share their shuffles.
    """
    df = ingested.where(F.col(key).isNotNull())
    if partner is None:
        df = with_slices(df.select(key, "reading_ts", "smu"), key, bucket_seconds, arrival="reading_ts")
        first = df.repartition(key, BUCKET).distinct()
        latest = []
    else:
        df = with_slices(df, key, bucket_seconds).repartition(key, BUCKET)
        first = df.groupBy(key, BUCKET, "reading_ts", "smu").agg(
            F.min(F.struct("ingest_seq", partner, "source")).alias("_f")
        )
        first = first.select(key, BUCKET, "reading_ts", "smu", "_f.*")
        latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ingest_seq"))).alias(c) for c in (partner, "source")]

    return first.groupBy(key, BUCKET, "reading_ts").agg(
        F.max("smu").alias("smu"),
        *latest,
        F.count(F.lit(1)).alias("readings"),
    )


def flag_and_credit(collapsed: DataFrame, key: str = "serial", cap_hours_per_day: float = 24.0) -> DataFrame:
    """Rollback flags and interval credits in one pass over each series slice.

    Adds prev_reading_ts, prev_smu, smu_diff, time_diff (fractional days) and
    is_suspicious (the reading is below its immediate predecessor; false when
    either is null). For non-rollback readings also start_ts, start_smu, days
    and credit: the interval from the previous non-rollback reading, credited
    with the meter rise clipped to [0, cap x days] (0 when either reading is
    null).

    One window over (key, slice) gives each row its predecessor inside the
    slice and the latest earlier non-rollback row among the slice's later
    rows. Whether a slice's first row is a rollback depends on the previous
    slice, so a per-slice table (first row, last row, last non-rollback row)
    is chained over slices with a window on the key and joined back once.
    """
    part = [key, BUCKET]
    w = Window.partitionBy(*part).orderBy("reading_ts")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    point = F.struct(F.col("reading_ts").alias("t"), F.col("smu").alias("v"))
    rn = F.row_number().over(w)
    inner = collapsed.select(
        "*",
        rn.alias("_rn"),
        F.lag(point).over(w).alias("_in_prev"),
    )
    sus_in = F.coalesce(F.col("smu") < F.col("_in_prev.v"), F.lit(False))
    inner = inner.withColumn("_sus_in", F.when(F.col("_rn") > 1, sus_in))
    ok_later = F.when((F.col("_rn") > 1) & ~F.col("_sus_in"), point)
    inner = inner.withColumn("_ok_in", F.last(ok_later, ignorenulls=True).over(before))

    # Per slice: first row, last row, last non-rollback row after the first.
    # Every column is carried into the aggregate so this branch shares the
    # plan (and the shuffle) below it with the main branch.
    rest = [c for c in inner.columns if c not in part]
    slices = inner.groupBy(*part).agg(
        F.min_by(F.struct(*rest), F.col("reading_ts")).alias("_first_row"),
        F.max_by(point, F.col("reading_ts")).alias("_last"),
        F.max_by(ok_later, F.when(ok_later.isNotNull(), F.col("reading_ts"))).alias("_l1"),
    ).select(*part, F.struct(F.col("_first_row.reading_ts").alias("t"), F.col("_first_row.smu").alias("v")).alias("_first"),
             "_last", "_l1")
    ws = Window.partitionBy(key).orderBy(BUCKET)
    carried = slices.withColumn("_carry", F.lag("_last").over(ws))
    carried = carried.withColumn("_fsus", F.coalesce(F.col("_first.v") < F.col("_carry.v"), F.lit(False)))
    last_ok = F.coalesce(F.col("_l1"), F.when(~F.col("_fsus"), F.col("_first")))
    carried = carried.withColumn("_carry_ok", F.last(last_ok, ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1)))
    carried = carried.select(*part, "_first", "_carry", "_fsus", "_carry_ok")

    j = inner.join(carried, part, "left")
    first = F.col("_rn") == 1
    prev = F.when(first, F.col("_carry")).otherwise(F.col("_in_prev"))
    sus = F.when(first, F.col("_fsus")).otherwise(F.col("_sus_in"))
    prev_ok = F.when(first, F.col("_carry_ok")).otherwise(
        F.coalesce(F.col("_ok_in"), F.when(~F.col("_fsus"), F.col("_first")), F.col("_carry_ok")))
    j = j.withColumn("_prev", prev).withColumn("is_suspicious", sus).withColumn("_pok", prev_ok)

    smu_diff = F.col("smu") - F.col("_prev.v")
    days = fractional_days(F.col("_pok.t"), F.col("reading_ts"))
    rise = F.col("smu") - F.col("_pok.v")
    credit = F.when(
        F.col("smu").isNotNull() & F.col("_pok.v").isNotNull(),
        F.least(F.greatest(rise, F.lit(0.0)), F.lit(float(cap_hours_per_day)) * days),
    ).otherwise(F.lit(0.0))
    ok = ~F.col("is_suspicious") & F.col("_pok.t").isNotNull()
    return j.select(
        *collapsed.columns,
        F.col("_prev.t").alias("prev_reading_ts"),
        F.col("_prev.v").alias("prev_smu"),
        smu_diff.alias("smu_diff"),
        fractional_days(F.col("_prev.t"), F.col("reading_ts")).alias("time_diff"),
        "is_suspicious",
        F.when(ok, F.col("_pok.t")).alias("start_ts"),
        F.when(ok, F.col("_pok.v")).alias("start_smu"),
        F.when(ok, days).alias("days"),
        F.when(ok, credit).alias("credit"),
    )


def flag_rollbacks(collapsed: DataFrame, key: str = "serial") -> DataFrame:
    """The collapsed series with smu_diff, time_diff and is_suspicious."""
    out = flag_and_credit(collapsed, key)
    return out.drop("start_ts", "start_smu", "days", "credit")


def reading_series(ingested: DataFrame, key: str = "serial", partner: str | None = "dbs_serial",
                   bucket_seconds: int | None = None, cap_hours_per_day: float = 24.0) -> DataFrame:
    """Collapsed, flagged series with interval credits: the basis of the usage jobs."""
    collapsed = collapse_instants(ingested, key, partner, bucket_seconds)
    return flag_and_credit(collapsed, key, cap_hours_per_day)


def asof_latest(probes: DataFrame, candidates: DataFrame, key: str, ts: str, value: str,
                bucket_seconds: int | None = None) -> DataFrame:
    """For each probe row, the candidate of the same key with the newest ts <= the probe's ts.

    Ties at that ts go to the largest value, which may be of any type that can
    be ordered. Adds ``asof_ts`` and ``asof_value`` to the probe rows (null without a candidate). Probes and
    candidates are merged in (key, time bucket) slices; the newest candidate
    before a slice comes from a small per-slice table.
    """
    p = probes.select("*", F.lit(1).alias("_kind"), F.lit(None).cast(candidates.schema[value].dataType).alias("_cv"))
    c = candidates.select(F.col(key), F.col(ts), F.lit(0).alias("_kind"), F.col(value).alias("_cv"))
    for name, dtype in probes.dtypes:
        if name not in (key, ts):
            c = c.withColumn(name, F.lit(None).cast(dtype))
    merged = with_bucket(p.unionByName(c), ts, bucket_seconds)
    part = [key, BUCKET]
    w = Window.partitionBy(*part).orderBy(F.col(ts), F.col("_kind"), F.col("_cv")).rowsBetween(Window.unboundedPreceding, 0)
    cand = F.when(F.col("_kind") == 0, F.struct(F.col(ts).alias("t"), F.col("_cv").alias("v")))
    inner = merged.withColumn("_in", F.last(cand, ignorenulls=True).over(w))
    # newest candidate of each slice (null for slices holding only probes), and
    # for each slice the newest candidate of the slices before it
    slices = merged.groupBy(*part).agg(F.max(cand).alias("_l")).withColumn(
        "_before", F.last("_l", ignorenulls=True).over(
            Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
    ).select(*part, "_before")
    out = inner.where(F.col("_kind") == 1).join(slices, part, "left")
    best = F.coalesce(F.col("_in"), F.col("_before"))
    return out.select(*probes.columns, best["t"].alias("asof_ts"), best["v"].alias("asof_value"))
