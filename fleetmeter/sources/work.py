"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.session import ensure_checkpoint_dir


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job``, under ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a new work folder and read it back.

    What is built on the result starts from these files, so a lost executor costs
    a reread, not a recomputation.
    """
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
