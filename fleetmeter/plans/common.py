"""Shared plumbing of the jobs: input tables, settings and output folders."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.session import ensure_checkpoint_dir
from fleetmeter.settings import DEFAULT_SETTINGS, UsageSettings
from fleetmeter.sources.database import Database
from fleetmeter.sources.tables import read_input


def settings_for(as_of: datetime | str | None = None, base: UsageSettings = DEFAULT_SETTINGS) -> UsageSettings:
    return base if as_of is None else base.with_as_of(as_of)


def table(spark: SparkSession, base: str | Database, name: str) -> DataFrame:
    """Input table ``name`` from a folder or a database, checked against its declared schema."""
    return read_input(spark, base, name)


def ingested(spark: SparkSession, base: str | Database) -> DataFrame:
    return ingest_readings(table(spark, base, "meter_readings"))


def output_root(spark: SparkSession, job: str, out: str | None = None, base: str | Database | None = None) -> str:
    """Where a job writes: the caller's folder, else one under the shared checkpoint folder.

    The default folder is named by the job and its input folder, so a rerun
    on the same input continues the same tables (and stream checkpoints),
    while runs on different inputs never share state.
    """
    if out:
        return out
    tag = hashlib.sha1((base.url if isinstance(base, Database) else base or "").encode()).hexdigest()[:12]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/fleetmeter-tables/{job}/{tag}"
