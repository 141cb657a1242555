"""Declared schemas of the input tables and of the common reading shape.

Every job validates its inputs against these declarations before any row is
read: a missing column or a column of another type fails the job at plan
time, not half-way through a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Unified staging table of meter readings (one row per delivered reading).
METER_READINGS = _schema(
    ("ingest_seq", L),
    ("serial", S),
    ("dbs_serial", S),
    ("reading_ts", TS),
    ("smu", D),
    ("smu_unit", S),
    ("source", S),
    ("loaded_at", TS),
)
METER_READINGS_OPTIONAL = ("loaded_at",)

# Preventive-maintenance meter log.
PM_USAGE = _schema(
    ("ingest_seq", L),
    ("eqmfcd", S),
    ("eqmfsn", S),
    ("usgda8", TS),
    ("cursmu", D),
    ("ltdsmu", D),
    ("usgcde", S),
    ("insccd", S),
)

# Oil-sample lab records.
SOS_SAMPLES = _schema(
    ("ingest_seq", L),
    ("serialnumber", S),
    ("dbsserialnumber", S),
    ("sampleddate", TS),
    ("meterreading", S),
    ("sample_meter_units", S),
    ("testlist", S),
    ("description", S),
)

# Field inspection records.
INSPECTIONS = _schema(
    ("ingest_seq", L),
    ("serialnumber", S),
    ("manufacturer", S),
    ("dateopened", TS),
    ("smu", D),
    ("smutype", S),
)

# Telematics daily reports.
DAILY_REPORTS = _schema(
    ("ingest_seq", L),
    ("serial_number", S),
    ("make", S),
    ("smu_reported_time", TS),
    ("smu_value", D),
    ("smu_unit", S),
)

TABLES: dict[str, T.StructType] = {
    "meter_readings": METER_READINGS,
    "pm_usage": PM_USAGE,
    "sos_samples": SOS_SAMPLES,
    "inspections": INSPECTIONS,
    "daily_reports": DAILY_REPORTS,
}

OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {"meter_readings": METER_READINGS_OPTIONAL}

# The common reading shape every feed is mapped to, and that ingest returns.
READING_COLUMNS = ("ingest_seq", "serial", "dbs_serial", "reading_ts", "smu", "smu_unit", "source")
READING_VALUE_COLUMNS = ("serial", "dbs_serial", "reading_ts", "smu", "smu_unit", "source")
READING = _schema(*[(f.name, f.dataType) for f in METER_READINGS.fields if f.name in READING_COLUMNS])

USAGE_SUMMARY = _schema(
    ("serial", S),
    ("dbs_serial", S),
    ("smu", D),
    ("reading_ts", TS),
    ("source", S),
    ("avg_daily_10d", D),
    ("avg_daily_30d", D),
    ("avg_daily_90d", D),
    ("avg_daily_180d", D),
    ("avg_daily_365d", D),
    ("annual_usage", D),
    ("weighted_avg_usage", D),
)


class SchemaMismatch(ValueError):
    """A table lacks a required column or holds one of another type."""


def validate(df: DataFrame, declared: T.StructType, optional: tuple[str, ...] = (), name: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` and return it projected to that order.

    Only the schema is inspected; no row is read. Column names compare
    case-insensitively, as Spark resolves them. Optional columns that are
    absent are added as typed nulls.
    """
    from pyspark.sql import functions as F

    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    cols = []
    for f in declared.fields:
        got = actual.get(f.name.lower())
        if got is None:
            if f.name in optional:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
            continue
        if got.dataType != f.dataType:
            problems.append(
                f"column {f.name} is {got.dataType.simpleString()}, expected {f.dataType.simpleString()}"
            )
            continue
        cols.append(F.col(got.name).alias(f.name))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)
