"""Usage jobs over the staged meter-reading table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions import days_before, one_year_before, ts_lit
from fleetmeter.operators import history, robust, usage
from fleetmeter.operators.dedupe import dedupe_readings
from fleetmeter.operators.ingest import count_stages
from fleetmeter.operators.ingest import ingest_readings as ingest
from fleetmeter.operators.series import collapse_instants, reading_series
from fleetmeter.operators.usage import ANNUAL_DAYS, avg_col, newest_non_null, weighted_score, window_total
from fleetmeter.operators.weights import fit_weights
from fleetmeter.plans.common import ingested, output_root, settings_for, table
from fleetmeter.schema import USAGE_SUMMARY
from fleetmeter.sources.database import Database, replace_tables
from fleetmeter.sources.sinks import last_commit, new_version, publish, read_current, read_partitions, replace_partitions
from fleetmeter.sources.work import stored


def _series(spark: SparkSession, base: str, as_of=None, key: str = "serial", partner: str | None = "dbs_serial"):
    s = settings_for(as_of)
    return reading_series(ingested(spark, base), key, partner, s.bucket_seconds, s.interval_cap_hours), s


def read_readings(spark: SparkSession, base: str) -> DataFrame:
    """The staged reading table, schema-checked, every row as stored."""
    return table(spark, base, "meter_readings")


def ingest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Staged readings with exact repeats collapsed, non-finite meters nulled, text trimmed."""
    return ingested(spark, base)


def trailing_year(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Ingested readings within one calendar year before as_of, both ends inclusive."""
    s = settings_for(as_of)
    df = ingested(spark, base)
    return df.where(F.col("reading_ts").between(ts_lit(one_year_before(s.as_of)), ts_lit(s.as_of)))


def dedupe(spark: SparkSession, base: str) -> DataFrame:
    """First arrival per (serial, reading_ts, smu)."""
    return dedupe_readings(ingested(spark, base))


def collapse_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """One reading per machine and instant: highest value, latest dealer serial and source."""
    s = settings_for()
    c = collapse_instants(ingested(spark, base), "serial", "dbs_serial", s.bucket_seconds)
    return c.select("serial", "reading_ts", "smu", "dbs_serial", "source", "readings")


def flag_rollbacks(spark: SparkSession, base: str) -> DataFrame:
    """Collapsed series with meter change, fractional days and rollback flag."""
    series, _ = _series(spark, base)
    return history.flagged_view(series)


def capped_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Intervals between consecutive non-rollback readings with their credited hours."""
    series, _ = _series(spark, base, partner=None)
    return history.capped_intervals(series)


def usage_summary(spark: SparkSession, base: str | Database, as_of: datetime | None = None) -> DataFrame:
    """Per machine: latest reading, capped daily averages, annual hours, weighted score."""
    series, s = _series(spark, base, as_of)
    return usage.summarize_series(series, s)


def usage_summary_as_loaded(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """The usage summary from only the readings loaded by as_of."""
    s = settings_for(as_of)
    raw = table(spark, base, "meter_readings").where(F.col("loaded_at") <= ts_lit(s.as_of))
    series = reading_series(ingest(raw), "serial", "dbs_serial", s.bucket_seconds, s.interval_cap_hours)
    return usage.summarize_series(series, s)


def usage_summary_by_dbs_serial(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """The usage summary keyed by dealer-system serial."""
    series, s = _series(spark, base, as_of, key="dbs_serial", partner="serial")
    out = usage.summarize_series(series, s, key="dbs_serial", partner="serial")
    return out.select("dbs_serial", "serial", *[c for c in out.columns if c not in ("dbs_serial", "serial")])


def capped_window_usage(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Per machine and window: readings in window, credited hours, capped average."""
    return usage.capped_window_usage(ingested(spark, base), settings_for(as_of))


def latest_reading(spark: SparkSession, base: str) -> DataFrame:
    """Last known reading per machine, rollbacks and late readings included."""
    return usage.latest_reading(dedupe_readings(ingested(spark, base)))


def monthly_credited_hours(spark: SparkSession, base: str) -> DataFrame:
    series, _ = _series(spark, base, partner=None)
    return history.monthly_credited_hours(history.capped_intervals(series))


def overcap_intervals(spark: SparkSession, base: str) -> DataFrame:
    series, s = _series(spark, base, partner=None)
    return history.overcap_intervals(history.capped_intervals(series), s.interval_cap_hours)


def rollback_summary(spark: SparkSession, base: str) -> DataFrame:
    series, _ = _series(spark, base, partner=None)
    return history.rollback_summary(series)


def longest_reading_gap(spark: SparkSession, base: str) -> DataFrame:
    series, _ = _series(spark, base, partner=None)
    return history.longest_reading_gap(series)


def unscored_machines(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    series, s = _series(spark, base, as_of)
    return history.unscored_machines(series, s)


def silent_machines(spark: SparkSession, base: str, as_of: datetime | None = None, quiet_days: int = 30) -> DataFrame:
    return history.silent_machines(ingested(spark, base), settings_for(as_of).as_of, quiet_days)


def last_known_smu_robust(spark: SparkSession, base: str) -> DataFrame:
    """Per machine the newest reading that its neighbours in time support, beside the plain newest one."""
    return robust.last_known_robust(ingested(spark, base))


def usage_quantiles(spark: SparkSession, base: str, as_of: datetime | None = None,
                    quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the 30-day average over scored machines."""
    summary = usage_summary(spark, base, as_of)
    agg = summary.agg(
        F.percentile_approx("avg_daily_30d", list(quantiles), 10000).alias("_v"),
        F.count(F.lit(1)).alias("machines"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("_v").alias("value"))
    return agg.select(F.explode(pairs).alias("_p"), "machines").select(
        F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), "machines"
    )


def usage_backfill(spark: SparkSession, base: str, anchors: list[datetime] | None = None,
                   out: str | None = None) -> DataFrame:
    """The usage summary as of each month start of the past year, one partition per anchor.

    All anchors come from one pass: each anchor and window is a conditional
    sum in the same per-machine aggregation, so rows are not multiplied.
    """
    s0 = settings_for()
    if anchors is None:
        anchors = [datetime(2025 + (m + 3) // 12, (m + 3) % 12 + 1, 1) for m in range(12)]
    series, _ = _series(spark, base)
    spans = sorted(set(s0.windows) | {ANNUAL_DAYS})
    totals = []
    for i, a in enumerate(anchors):
        for n in spans:
            totals.append(window_total(n, ts_lit(a), s0, ts_lit(days_before(a, n))).alias(f"_t{i}_{n}"))
    agg = series.groupBy("serial").agg(
        newest_non_null("dbs_serial").alias("dbs_serial"),
        newest_non_null("smu").alias("smu"),
        F.max("reading_ts").alias("reading_ts"),
        newest_non_null("source").alias("source"),
        *totals,
    )
    cap = F.lit(float(s0.max_daily_hours))
    rows = F.array(*[
        F.struct(ts_lit(a).alias("as_of"),
                 *[F.least(F.col(f"_t{i}_{n}") / F.lit(float(n)), cap).alias(avg_col(n)) for n in s0.windows],
                 F.col(f"_t{i}_{ANNUAL_DAYS}").alias("annual_usage"))
        for i, a in enumerate(anchors)
    ])
    out_df = agg.select("serial", "dbs_serial", "smu", "reading_ts", "source", F.explode(rows).alias("_a"))
    out_df = out_df.select("_a.as_of", "serial", "dbs_serial", "smu", "reading_ts", "source",
                           *[F.col(f"_a.{avg_col(n)}") for n in s0.windows], "_a.annual_usage")
    out_df = out_df.withColumn("weighted_avg_usage", weighted_score(s0.weights)).where(
        F.col("weighted_avg_usage").isNotNull())
    root = output_root(spark, "usage_backfill", out, base)
    rows = out_df.select("as_of", *USAGE_SUMMARY.fieldNames())
    replace_partitions(rows, root, "as_of", anchors)
    return read_partitions(spark, root, rows.schema, anchors)


def run_audit(spark: SparkSession, base: str, as_of: datetime | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Row counts at each stage of the production run; ``summary`` is its result, if it is there already."""
    summary = usage_summary(spark, base, as_of) if summary is None else summary
    counted = count_stages(table(spark, base, "meter_readings"))
    return counted.unionByName(summary.agg(F.lit("assets_kept").alias("stage"), F.count("*").alias("rows")))


def refresh_usage_table(spark: SparkSession, base: str | Database, as_of: datetime | None = None,
                        out: str | Database | None = None) -> DataFrame:
    """Production run: compute the usage summary and replace the target table as one unit.

    ``out`` is a folder or a database. The summary and the stage counts of the run
    (``usage_summary`` and ``run_audit``) become current together, when both are complete.
    Any failure raises and leaves the previous version of both current. So does a run that has
    replaced the folder's table since this one began.
    """
    summary = usage_summary(spark, base, as_of).select(*USAGE_SUMMARY.fieldNames())
    if isinstance(out, Database):
        summary = stored(summary, "usage-summary")
        replace_tables(out, {"usage_summary": summary, "run_audit": run_audit(spark, base, as_of, summary)})
        return out.read(spark, "usage_summary")
    root = output_root(spark, "refresh_usage_table", out, base)
    version, before = new_version(root), last_commit(spark, root)
    summary.write.parquet(f"{version}/usage_summary")
    written = spark.read.parquet(f"{version}/usage_summary")
    run_audit(spark, base, as_of, written).coalesce(1).write.parquet(f"{version}/run_audit")
    publish(spark, root, version, after=before)
    return read_current(spark, root, "usage_summary")


def learn_usage_weights(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Window weights of the usage score that best predict the next 30 days' usage."""
    s = settings_for(as_of)
    cutoff = days_before(s.as_of, 30)
    series, _ = _series(spark, base, as_of, partner=None)
    feats = [10, 30, 180, 365]
    cap = F.lit(float(s.max_daily_hours))
    aggs = [F.least(usage.window_total(n, ts_lit(cutoff), s, ts_lit(days_before(cutoff, n))) / F.lit(float(n)), cap)
            .alias(f"f{n}") for n in feats]
    aggs.append((usage.window_total(30, ts_lit(s.as_of), s, ts_lit(days_before(s.as_of, 30))) / F.lit(30.0)).alias("y"))
    per = series.groupBy("serial").agg(*aggs).where(F.col("f365") > 0)
    w, mse, n = fit_weights(per, [f"f{k}" for k in feats], "y")
    rows = [(k, float(w[i]), mse, n) for i, k in enumerate(feats)]
    return spark.createDataFrame(rows, "window_days int, weight double, mse double, training_rows bigint")
