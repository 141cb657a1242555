"""Spark session set-up for local runs and tests, and checkpoint handling.

On a cluster the session comes from the platform; jobs only read settings
from it. ``spark.checkpoint.dir`` names the shared folder for checkpoints and
stream state; it is set here only when the session has none (local runs).
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "fleetmeter",
                  scratch: str | None = None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, scratch)
    return spark


def scratch_folder(master: str, scratch: str | None = None) -> str:
    """Where a session without a checkpoint folder keeps its files: locally, if it runs on one machine.

    On a cluster every executor would write to its own disk, so there it is an error.
    """
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs on {master} need a folder that all executors share")
    return scratch or tempfile.mkdtemp(prefix="fleetmeter-ckpt-")


def ensure_checkpoint_dir(spark: SparkSession, scratch: str | None = None) -> str:
    """Return the session's checkpoint folder, choosing a scratch one for a local session if unset."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = scratch_folder(spark.sparkContext.master, scratch)
        spark.conf.set(CHECKPOINT_CONF, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current

