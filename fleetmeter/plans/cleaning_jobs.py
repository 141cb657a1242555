"""Cleaning and report jobs keyed by dealer-system serial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators import cleaning, dedupe, reports
from fleetmeter.plans.common import ingested, output_root, settings_for
from fleetmeter.sources.sinks import read_current, replace_table
from fleetmeter.sources.work import stored


def whole_day_deltas(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.whole_day_deltas(ingested(spark, base), settings_for())


def clean_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cleaned readings with plausible daily rates and first-seen dates, written as a table."""
    clean = cleaning.clean_readings(ingested(spark, base), settings_for())
    root = output_root(spark, "clean_readings", out, base)
    replace_table(clean, root)
    return read_current(spark, root)


def first_seen(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.first_seen(ingested(spark, base), settings_for())


def latest_per_meter_value(spark: SparkSession, base: str) -> DataFrame:
    return dedupe.latest_per_meter_value(ingested(spark, base))


def resolve_by_priority(spark: SparkSession, base: str) -> DataFrame:
    return dedupe.resolve_by_priority(ingested(spark, base), settings_for().source_priority)


def highest_per_timestamp(spark: SparkSession, base: str) -> DataFrame:
    return dedupe.highest_per_timestamp(ingested(spark, base))


def mask_iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Deltas with implausible rates blanked; they are stored first, as quartiles and result both need them."""
    return cleaning.mask_iqr_outliers(stored(whole_day_deltas(spark, base), "deltas"))


def interpolate_rate(spark: SparkSession, base: str) -> DataFrame:
    masked = stored(mask_iqr_outliers(spark, base), "masked-rates")
    return cleaning.interpolate_rate(masked, bucket_seconds=settings_for().bucket_seconds)


def clean_readings_by_meter(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_readings_by_meter(ingested(spark, base), settings_for())


def period_report(spark: SparkSession, base: str, out: str | None = None, nullable_score: bool = False) -> DataFrame:
    """Report generation: run the cleaning, read its table back, write the report table."""
    root = output_root(spark, "period_report" if not nullable_score else "weighted_usage_nullable", out, base)
    clean = clean_readings(spark, base, out=f"{root}/clean_readings")
    report = reports.period_report(clean, settings_for(), nullable_score=nullable_score)
    replace_table(report, f"{root}/report")
    return read_current(spark, f"{root}/report")


def weighted_usage_nullable(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return period_report(spark, base, out, nullable_score=True)


def ratio_report(spark: SparkSession, base: str) -> DataFrame:
    clean = stored(clean_readings_by_meter(spark, base), "cleaned-by-meter")  # for the anchor and the report
    return reports.ratio_report(clean, settings_for())
