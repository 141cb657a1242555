"""Data-quality, identity and digest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.operators import fingerprint, identity, quality
from fleetmeter.plans.common import ingested, output_root, settings_for, table
from fleetmeter.sources import layout
from fleetmeter.sources.sinks import read_current, replace_table


def quarantine_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Split ingested readings into usable and quarantined tables; return the quarantined rows."""
    usable, held = quality.split_quarantine(ingested(spark, base), settings_for())
    root = output_root(spark, "quarantine_readings", out, base)
    replace_table(usable, f"{root}/readings")
    replace_table(held, f"{root}/quarantine")
    return read_current(spark, f"{root}/quarantine")


def double_loaded_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.double_loaded_rows(table(spark, base, "daily_reports"))


def serial_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    return quality.serial_crosswalk(ingested(spark, base))


def source_conflicts(spark: SparkSession, base: str) -> DataFrame:
    from fleetmeter.operators.dedupe import dedupe_readings

    return quality.source_conflicts(dedupe_readings(ingested(spark, base)))


def last_seen_by_source(spark: SparkSession, base: str) -> DataFrame:
    return quality.last_seen_by_source(ingested(spark, base))


def feed_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return quality.feed_latency_quantiles(table(spark, base, "meter_readings"))


def approx_active_machines(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_active_machines(ingested(spark, base))


def asset_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    return identity.identity_groups(ingested(spark, base))


def serial_variant_matching(spark: SparkSession, base: str) -> DataFrame:
    """Every serial spelling in the five tables mapped to a canonical serial."""
    cols = {
        "meter_readings": table(spark, base, "meter_readings").select("serial"),
        "pm_usage": table(spark, base, "pm_usage").select("eqmfsn"),
        "sos_samples": table(spark, base, "sos_samples").select("serialnumber"),
        "inspections": table(spark, base, "inspections").select("serialnumber"),
        "daily_reports": table(spark, base, "daily_reports").select("serial_number"),
    }
    return identity.serial_variants(cols)


def fingerprint_rows(spark: SparkSession, base: str) -> DataFrame:
    return fingerprint.fingerprint_rows(ingested(spark, base), "sha256")


def fingerprint_rows_md5(spark: SparkSession, base: str) -> DataFrame:
    return fingerprint.fingerprint_rows(ingested(spark, base), "md5")


def sort_series(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Readings laid out by serial (nulls last), then time, with their global position.

    The written copy has an index of its files; ``sources.layout.read_series`` reads single machines from it.
    """
    root = output_root(spark, "sort_series", out, base)
    layout.write_series(ingested(spark, base), root)
    return layout.read_series(spark, root)
