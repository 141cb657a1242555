"""Jobs over the four raw source feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.operators import usage
from fleetmeter.operators.cleaning import add_whole_day_deltas, keep_plausible_rates, newest_per_meter_value
from fleetmeter.operators.dedupe import first_per_group
from fleetmeter.operators.fingerprint import add_digest
from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.operators.reports import one_row_per_dbs_serial, ratio_report
from fleetmeter.operators.series import BUCKET, reading_series, with_slices
from fleetmeter.plans.common import output_root, settings_for, table
from fleetmeter.schema import READING_COLUMNS, USAGE_SUMMARY
from fleetmeter.sources import feeds as fd
from fleetmeter.sources.sinks import read_current, replace_table


def _feed(spark: SparkSession, base: str, name: str, as_of: datetime | None) -> DataFrame:
    feed = fd.FEEDS[name]()
    return fd.extract(table(spark, base, feed.table), feed, settings_for(as_of).as_of)


def feed_pm(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """PM meter log in the reading shape: junk serials, placeholders, excluded codes and non-hour units dropped."""
    return _feed(spark, base, "pm", as_of)


def feed_samples(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Engine oil samples in hours, text meters converted, exact repeats removed."""
    return _feed(spark, base, "samples", as_of)


def feed_inspections(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Inspection records in hours, with the dealer-system serial derived for the main maker."""
    return _feed(spark, base, "inspections", as_of)


def feed_daily(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Telematics daily reports in hours, dealer serial derived, exact repeats removed."""
    return _feed(spark, base, "daily", as_of)


def staged_readings(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Bag union of the four extracted feeds, with the feed name."""
    return fd.stage_union({name: _feed(spark, base, name, as_of) for name in fd.FEED_ORDER})


def stage_readings(spark: SparkSession, base: str, as_of: datetime | None = None, out: str | None = None) -> DataFrame:
    """Extract the trailing year of all feeds and write it as the staging table (replacing it)."""
    root = output_root(spark, "stage_readings", out, base)
    replace_table(staged_readings(spark, base, as_of), root)
    return read_current(spark, root)


def usage_summary_from_feeds(spark: SparkSession, base: str, as_of: datetime | None = None,
                             out: str | None = None) -> DataFrame:
    """Stage the feeds, ingest them and compute the usage summary; write both tables.

    Arrival order across feeds is (feed position, ingest_seq), carried as a
    struct so that 'first' and 'last' arrival follow it.
    """
    s = settings_for(as_of)
    root = output_root(spark, "usage_summary_from_feeds", out, base)
    replace_table(staged_readings(spark, base, as_of), f"{root}/staged")
    staged = read_current(spark, f"{root}/staged")
    ranked = staged.withColumn("feed_rank", fd.feed_rank("feed"))
    ing = ingest_readings(ranked, order_cols=("feed_rank", "ingest_seq"))
    arrival = ing.withColumn("ingest_seq", F.struct("feed_rank", "ingest_seq")).drop("feed_rank")
    series = reading_series(arrival, "serial", "dbs_serial", s.bucket_seconds, s.interval_cap_hours)
    summary = usage.summarize_series(series, s).select(*USAGE_SUMMARY.fieldNames())
    replace_table(summary, f"{root}/usage_summary")
    return read_current(spark, f"{root}/usage_summary")


def feed_rejections(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Per feed and rule, how many raw rows the rule rejects first, and how many are kept."""
    s = settings_for(as_of)
    parts = []
    for name in fd.FEED_ORDER:
        feed = fd.FEEDS[name]()
        parts.append(fd.rejections(table(spark, base, feed.table), feed, s.as_of))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def meter_text_rejects(spark: SparkSession, base: str, as_of: datetime | None = None, out: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Oil-sample rows passing every rule whose typed meter reading is not a number.

    They are written to a quarantine table. With ``strict`` the extraction
    fails instead when any such row exists.
    """
    rejects = fd.rejected_meter_text(table(spark, base, "sos_samples"), settings_for(as_of).as_of)
    if strict:
        bad = rejects.limit(1).count()
        if bad:
            raise ValueError("sample meter readings that are not numbers; see the quarantine table")
    root = output_root(spark, "meter_text_rejects", out, base)
    replace_table(rejects, root)
    return read_current(spark, root)


# Feed order of the day-grain cleaning job (its tie-break order).
DAILY_CLEANING_ORDER = ("samples", "inspections", "pm", "daily")


def clean_readings_daily(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Day-grain cleaning from the four feeds, with daily rates and a row digest."""
    s = settings_for(as_of)
    lo, hi = s.smu_range
    parts = []
    for rank, name in enumerate(DAILY_CLEANING_ORDER):
        feed = {"pm": fd.pm_feed(exclude_codes=()), "samples": fd.samples_feed(scale=None)}.get(name) or fd.FEEDS[name]()
        raw = table(spark, base, feed.table)
        mapped = raw.where(fd._passes(feed, s.as_of)).select(*feed.mapping())
        day = mapped.withColumn("reading_ts", F.to_date("reading_ts").cast("timestamp_ntz"))
        collapsed = fd.trimmed(fd.collapse_repeats(day))
        parts.append(collapsed.select(F.lit(name).alias("feed"), F.lit(rank).alias("_rank"), *READING_COLUMNS))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    df = df.where(F.col("smu").between(lo, hi) & F.col("dbs_serial").isNotNull())
    newest = newest_per_meter_value(df, tie_break=[F.col("_rank")])
    newest = with_slices(newest, "dbs_serial", s.bucket_seconds).repartition("dbs_serial", BUCKET)
    best = first_per_group(newest, ["dbs_serial", BUCKET, "reading_ts"], [
        -F.col("smu"), F.col("_rank"), F.col("ingest_seq"),
    ], [F.min("_min_ts").alias("_seen")]).select("feed", *READING_COLUMNS, BUCKET, "_seen")
    deltas = keep_plausible_rates(add_whole_day_deltas(best, "dbs_serial", ["reading_ts"], None, "_seen"), s)
    out = deltas.select("feed", *READING_COLUMNS, "smu_diff", "days_diff", "daily_smu", "first_seen_ts")
    return add_digest(out, out.columns, "hash")


def ratio_report_one_per_dbs_serial(spark: SparkSession, base: str, as_of: datetime | None = None,
                                    out: str | None = None) -> DataFrame:
    """Ratio report over the day-grain cleaning, one row per dealer serial, written as a whole."""
    s = settings_for(as_of)
    clean = clean_readings_daily(spark, base, as_of)
    report = one_row_per_dbs_serial(ratio_report(clean, s))
    root = output_root(spark, "ratio_report_one_per_dbs_serial", out, base)
    replace_table(report, root)
    return read_current(spark, root)
