"""Reading the input tables from Parquet folders or database tables.

A location is either a path (a Parquet file or folder) or a mapping of JDBC
options (``url``, ``dbtable`` and any of Spark's JDBC options such as
``partitionColumn``, ``numPartitions`` and ``fetchsize``). Both go through the
same schema check before any row is read.
"""

from __future__ import annotations

import os
from typing import Mapping, Union

from pyspark.sql import DataFrame, SparkSession

from fleetmeter import schema as sch
from fleetmeter.sources.database import Database

TableLocation = Union[str, Mapping[str, str]]


def table_location(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(base, f"{name}.parquet")


def _load(spark: SparkSession, location: TableLocation) -> DataFrame:
    if isinstance(location, str):
        return spark.read.parquet(location)
    opts = dict(location)
    opts.setdefault("preferTimestampNTZ", "true")
    opts.setdefault("fetchsize", "10000")
    return spark.read.format("jdbc").options(**opts).load()


def read_table(spark: SparkSession, location: TableLocation, name: str) -> DataFrame:
    """Read table ``name`` (one of ``schema.TABLES``) with its declared schema.

    Fails with ``SchemaMismatch`` when a required column is missing or typed
    differently; only the table's metadata is read for that check.
    """
    return _checked(_load(spark, location), name)


def _checked(df: DataFrame, name: str) -> DataFrame:
    return sch.validate(df, sch.TABLES[name], sch.OPTIONAL_COLUMNS.get(name, ()), name)


def read_input(spark: SparkSession, base: str | Database, name: str) -> DataFrame:
    """Table ``name`` of a folder of tables or of a database, with its declared schema."""
    return _checked(base.scan(spark, name), name) if isinstance(base, Database) else read_table(spark, table_location(base, name), name)


def read_readings(spark: SparkSession, location: TableLocation) -> DataFrame:
    """The staged meter-reading table, every row once, values as stored."""
    return read_table(spark, location, "meter_readings")
