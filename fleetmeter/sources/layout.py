"""Readings laid out by machine and time, with an index of what lies where.

Rows are range-partitioned by serial, then time, so each file holds a contiguous piece of
the whole order and a busy machine's series runs over several files. The index has one row
per file: its first and last serial, its rows, and how many rows lie before it. A reader
finds the files of some machines in the index and opens no others; a row's position follows
from the index and the row's place in its file, without sorting anything again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.schema import READING_COLUMNS
from fleetmeter.sources.sinks import current_version, new_version, publish

ROWS, INDEX = "rows", "index"


def write_series(readings: DataFrame, root: str) -> None:
    """Write readings in order of serial (nulls last), reading_ts and ingest_seq as the table's new version."""
    spark, version = readings.sparkSession, new_version(root)
    order = [F.col("serial").asc_nulls_last(), F.col("reading_ts").asc(), F.col("ingest_seq").asc()]
    rows = readings.select(*READING_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.parquet(f"{version}/{ROWS}")
    start = F.struct(F.col("serial").isNull().alias("none"), "serial", "reading_ts", "ingest_seq")
    files = spark.read.schema(rows.schema).parquet(f"{version}/{ROWS}").groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("serial").alias("first_serial"), F.max("serial").alias("last_serial"), F.count(F.lit(1)).alias("n_rows"), F.min(start).alias("start"))
    before = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files.select("file", "first_serial", "last_serial", "n_rows", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("rows_before")).write.parquet(
        f"{version}/{INDEX}")
    publish(spark, root, version)


def read_series(spark: SparkSession, root: str, serials: list[str] | None = None) -> DataFrame:
    """Readings of some machines, or all, with their ``position`` (from 1) in the order of the whole table.

    Only files that may hold one of ``serials`` are opened.
    """
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    index = spark.read.parquet(f"{version}/{INDEX}")
    rows = spark.read.parquet(f"{version}/{ROWS}")
    if serials is not None:
        inside = F.exists(F.array(*map(F.lit, serials)).cast("array<string>"), lambda s: s.between(F.col("first_serial"), F.col("last_serial")))
        files = [f"{version}/{ROWS}/{r.file}" for r in index.where(inside).select("file").collect()]
        rows = (spark.read.schema(rows.schema).parquet(*files) if files else rows.where("false")).where(F.col("serial").isin(serials))
    placed = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("_row"))
    return placed.join(index.select("file", "rows_before"), "file").select(
        (F.col("rows_before") + F.col("_row") + 1).alias("position"), *READING_COLUMNS)
