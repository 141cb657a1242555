"""Jobs that answer a fleet manager's questions from several tables or runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions import strip_ws
from fleetmeter.functions.timecols import parse_timestamps, wall_clock
from fleetmeter.operators import comparison, robust, samples, utilisation
from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.plans import usage_jobs
from fleetmeter.plans.common import ingested, output_root, settings_for, table
from fleetmeter.plans.feed_jobs import feed_pm, staged_readings
from fleetmeter.sources.sinks import replace_table


def service_due_forecast(spark: SparkSession, base: str, as_of: datetime | None = None, service_hours: float = 250.0) -> DataFrame:
    """When each machine reaches its next preventive service."""
    services = feed_pm(spark, base, as_of).where(F.col("source") == "Pm").withColumn("serial", strip_ws("serial"))
    return utilisation.service_forecast(services, usage_jobs.capped_intervals(spark, base), usage_jobs.usage_summary(spark, base, as_of),
                                        settings_for(as_of).as_of, service_hours)


def fleet_daily_utilisation(spark: SparkSession, base: str) -> DataFrame:
    """How busy the fleet was on each calendar day."""
    return utilisation.fleet_daily_utilisation(usage_jobs.capped_intervals(spark, base))


def complete_sample_hours(spark: SparkSession, base: str) -> DataFrame:
    """Engine hours of every oil sample, estimated where none were typed."""
    return samples.complete_sample_hours(table(spark, base, "sos_samples"), usage_jobs.capped_intervals(spark, base), settings_for())


def consolidation_gain(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """How much more recent each machine's last reading is with all four feeds combined."""
    return comparison.consolidation_gain(staged_readings(spark, base, as_of))


def usage_restatements(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Machines whose published usage figures changed because readings landed after the run."""
    return comparison.usage_restatements(
        usage_jobs.usage_summary_as_loaded(spark, base, as_of), usage_jobs.usage_summary(spark, base, as_of),
        table(spark, base, "meter_readings"), settings_for(as_of).as_of)


def load_differences(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Machines and months whose readings differ between two loads of the reading table."""
    return comparison.load_differences(earlier, later)


def source_reliability(spark: SparkSession, base: str) -> DataFrame:
    """How often each source's readings contradict the machine's others."""
    return robust.source_reliability(ingested(spark, base))


def import_text_readings(export: DataFrame, quarantine: str | None = None, strict: bool = False) -> DataFrame:
    """Readings from an export that has ``reading_ts`` as text, ingested like staged ones.

    Rows without a valid date are written, with their text, to the table ``quarantine``
    (by default one in the shared work folder, for this export's files). With ``strict`` such a row fails the job.
    """
    if strict:
        return ingest_readings(parse_timestamps(export, "reading_ts"))
    root = output_root(export.sparkSession, "import_text_readings", quarantine, "\n".join(sorted(export.inputFiles())))
    replace_table(export.where(wall_clock("reading_ts").isNull()), root)
    return ingest_readings(parse_timestamps(export, "reading_ts", strict=False))
