"""Streaming jobs over landed meter readings with exactly-once table updates.

Every job here reads the reading table as a file stream with the declared
schema and handles each micro-batch in ``foreachBatch``:

- the batch's raw rows are appended to a *landed* table, in a partition named
  by the batch id, so a batch replayed after a failure overwrites its own
  partition instead of adding rows twice;
- derived tables (latest reading, usage summary) are then brought up to date by
  recomputing only the machines that received rows and publishing a new table
  version.

Progress is kept in the query checkpoint, so a stopped job resumes where it
left off. Results do not depend on how rows are cut into batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.functions import strip_ws
from fleetmeter.schema import METER_READINGS
from fleetmeter.sources.sinks import current_version, read_current, replace_table

SERIAL_BUCKETS = 64


def reading_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The reading table at ``path``, a folder or a pattern of files and folders, as a stream."""
    reader = spark.readStream.schema(METER_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _serial_bucket(c: str = "serial"):
    return F.pmod(F.xxhash64(strip_ws(c)), F.lit(SERIAL_BUCKETS)).cast("int")


def land_batch(batch: DataFrame, batch_id: int, landed_root: str) -> None:
    """Write a micro-batch's raw rows to its own partition of the landed table."""
    (batch.withColumn("batch_id", F.lit(batch_id)).withColumn("serial_bucket", _serial_bucket())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "serial_bucket").parquet(landed_root))


def landed_rows(spark: SparkSession, landed_root: str, upto_batch: int | None = None) -> DataFrame:
    df = spark.read.parquet(landed_root)
    if upto_batch is not None:
        df = df.where(F.col("batch_id") <= upto_batch)
    return df


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_partitions_exist(spark: SparkSession, root: str) -> bool:
    try:
        spark.read.parquet(root).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise


# ------------------------------------------------------- per-machine refresh

def refresh_handler(landed_root: str, table_root: str,
                    compute: Callable[[DataFrame], DataFrame], key: str = "serial") -> Callable[[DataFrame, int], None]:
    """foreachBatch handler recomputing the machines that received rows.

    The batch lands first. Machines with rows in the batch are recomputed by
    ``compute`` over all their landed rows (machines are located through the
    landed table's serial-bucket partitions); the result replaces their rows
    in the table, whose new version becomes current in one step. Machines
    that ``compute`` no longer returns are removed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        land_batch(batch, batch_id, landed_root)
        touched = (batch.select(strip_ws("serial").alias("serial")).where(F.col("serial").isNotNull())
                   .distinct().withColumn("serial_bucket", _serial_bucket()))
        landed = landed_rows(spark, landed_root, batch_id)
        rows = landed.join(F.broadcast(touched.select("serial_bucket").distinct()), "serial_bucket", "left_semi")
        rows = rows.join(touched.select(F.col("serial").alias("_t")), strip_ws("serial") == F.col("_t"), "left_semi")
        fresh = compute(rows.select(*METER_READINGS.fieldNames()))
        if current_version(spark, table_root) is not None:
            previous = read_current(spark, table_root)
            kept = previous.join(touched.select(F.col("serial").alias(key)), key, "left_anti")
            fresh = kept.unionByName(fresh)
        replace_table(fresh, table_root)
    return handle


# ------------------------------------------------------------------ alerts

def alert_handler(landed_root: str, alerts_root: str, bucket_seconds: int | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler writing rollback alerts for the batch, then landing it.

    Alerts go to the batch's own partition of the alert table; a replayed
    batch rewrites the same alerts. Earlier batches are read from the landed
    table, restricted to the serial buckets present in the batch.
    """
    from fleetmeter.operators.alerts import rollback_alerts

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = None
        if current_partitions_exist(spark, landed_root):
            buckets = batch.select(_serial_bucket().alias("serial_bucket")).distinct()
            earlier = (spark.read.parquet(landed_root).where(F.col("batch_id") < batch_id)
                       .join(F.broadcast(buckets), "serial_bucket", "left_semi")
                       .select(*METER_READINGS.fieldNames()))
        alerts = rollback_alerts(batch, earlier, bucket_seconds)
        (alerts.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(alerts_root))
        land_batch(batch, batch_id, landed_root)
    return handle


def alerts_table(spark: SparkSession, alerts_root: str) -> DataFrame:
    from fleetmeter.operators.alerts import ALERT_COLUMNS

    return spark.read.parquet(alerts_root).select(*ALERT_COLUMNS)
