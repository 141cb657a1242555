"""Streaming jobs over the staged reading table, run to completion on what has landed.

Each job streams ``meter_readings.parquet`` of the input folder with an
available-now trigger, keeps its state in the shared checkpoint folder, and
returns the maintained table. Rerunning resumes from the checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators.dedupe import dedupe_readings
from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.operators.series import reading_series
from fleetmeter.operators.usage import latest_reading, summarize_series
from fleetmeter.plans.common import output_root, settings_for
from fleetmeter.schema import USAGE_SUMMARY
from fleetmeter.sources.sinks import read_current
from fleetmeter.sources.tables import table_location
from fleetmeter.streaming import landing, readings


def _stream(spark: SparkSession, base: str):
    # Streams take a plain path for a folder; a pattern that fits only this name finds a single file too.
    path = table_location(base, "meter_readings")
    return landing.reading_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stream_ingest_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Streamed ingest: exact repeats suppressed across batches, text trimmed."""
    root = output_root(spark, "stream_ingest_readings", out, base)
    q = landing.run_stream(_stream(spark, base), readings.ingest_handler(f"{root}/readings"), f"{root}/_checkpoint")
    q.awaitTermination()
    return readings.ingested_table(spark, f"{root}/readings")


def stream_latest_reading(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each machine's last known reading, maintained as readings land."""
    root = output_root(spark, "stream_latest_reading", out, base)

    def compute(rows: DataFrame) -> DataFrame:
        return latest_reading(dedupe_readings(ingest_readings(rows)))

    handler = landing.refresh_handler(f"{root}/landed", f"{root}/latest", compute)
    landing.run_stream(_stream(spark, base), handler, f"{root}/_checkpoint").awaitTermination()
    return read_current(spark, f"{root}/latest")


def incremental_usage_refresh(spark: SparkSession, base: str, as_of: datetime | None = None,
                              out: str | None = None) -> DataFrame:
    """The usage summary kept current as readings land, recomputing touched machines only.

    Each ``as_of`` has a table and stream state of its own, so a run never continues
    figures of another date.
    """
    s = settings_for(as_of)
    root = f"{output_root(spark, 'incremental_usage_refresh', out, base)}/{s.as_of:%Y%m%dT%H%M%S}"

    def compute(rows: DataFrame) -> DataFrame:
        series = reading_series(ingest_readings(rows), "serial", "dbs_serial", s.bucket_seconds, s.interval_cap_hours)
        return summarize_series(series, s).select(*USAGE_SUMMARY.fieldNames())

    handler = landing.refresh_handler(f"{root}/landed", f"{root}/summary", compute)
    landing.run_stream(_stream(spark, base), handler, f"{root}/_checkpoint").awaitTermination()
    return read_current(spark, f"{root}/summary")


def stream_rollback_alerts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Alerts on landed readings lower than the machine's latest earlier-arrived reading."""
    root = output_root(spark, "stream_rollback_alerts", out, base)
    handler = landing.alert_handler(f"{root}/landed", f"{root}/alerts", settings_for().bucket_seconds)
    landing.run_stream(_stream(spark, base), handler, f"{root}/_checkpoint").awaitTermination()
    return landing.alerts_table(spark, f"{root}/alerts")
