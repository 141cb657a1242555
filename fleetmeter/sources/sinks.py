"""Writing result tables.

``replace_table`` gives readers an all-or-nothing switch between versions of
a Parquet table: each run writes a complete new version folder, and only after
that write has committed does it append one row to the table's version log.
``read_current`` reads the newest logged version. Versions are numbered, and a number can be
taken only once: of two runs that want the same one, the second goes on to the next, or fails if
it was to replace exactly the version that it had started from. A run that fails part-way
leaves no log row, so readers keep seeing the previous version. Old versions
are left in place for readers still using them; removing them is a retention
task for the table's owner.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_LOG, PARTITION_LOG, PART = "_versions", "_partitions", "_part"
PARTITION_ROW = "commit bigint, value string, folder string"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    Returns the version folder written. Any failure raises before the version
    is logged, leaving the previous version current.
    """
    target = new_version(root)
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    publish(df.sparkSession, root, target)
    return target


def new_version(root: str) -> str:
    """A folder for a version that nobody reads until it is published."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return _join(root, f"v{stamp}-{uuid.uuid4().hex[:8]}")


def read_log(spark: SparkSession, root: str, name: str = VERSION_LOG) -> DataFrame | None:
    try:
        return spark.read.parquet(_join(root, name))
    except Exception as exc:  # the log folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


class ConcurrentRun(RuntimeError):
    """Another run has published a version of the table since this one began."""


def last_commit(spark: SparkSession, root: str) -> int:
    """Number of the table's current version; 0 if there is none."""
    log = read_log(spark, root)
    return 0 if log is None else log.agg(F.max("commit")).first()[0] or 0


def publish(spark: SparkSession, root: str, target: str, after: int | None = None) -> None:
    """Make the written version folder ``target`` current. Versions count up by commit, not by clock.

    With ``after``, the new version must follow that one directly; otherwise it raises ``ConcurrentRun``.
    """
    commit = last_commit(spark, root) if after is None else after
    while True:
        commit += 1
        row = (commit, target.rsplit("/", 1)[-1], datetime.now(timezone.utc).replace(tzinfo=None))
        if add_to_log(spark, spark.createDataFrame([row], "commit bigint, version string, committed_at timestamp_ntz"),
                       _join(root, VERSION_LOG), f"{commit:012}.parquet"):
            return
        if after is not None:
            raise ConcurrentRun(f"version {commit} of {root} was published by another run")


def add_to_log(spark: SparkSession, rows: DataFrame, log: str, name: str) -> bool:
    """Write ``rows`` as the file ``name`` of a log folder, in one step; False if there is such a file.

    The file is written elsewhere and then renamed, which fails where the name is taken.
    """
    jvm = spark.sparkContext._jvm
    own = f"{log}-{uuid.uuid4().hex}"
    rows.coalesce(1).write.parquet(own)
    path = jvm.org.apache.hadoop.fs.Path
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(log).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    written = path(next(iter(spark.read.parquet(own).inputFiles())))
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.mkdir(path(log), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
        files.rename(written, path(f"{log}/{name}"), options)
        return True
    except Exception as exc:
        if "FileAlreadyExistsException" in str(exc):
            return False
        raise
    finally:
        files.delete(path(own), True)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Last committed version folder of the table at ``root``, or None."""
    log = read_log(spark, root)
    row = None if log is None else log.agg(F.max(F.struct("commit", "version")).alias("last")).first()
    return None if row is None or row["last"] is None else _join(root, row["last"]["version"])


def read_current(spark: SparkSession, root: str, part: str | None = None) -> DataFrame:
    """Read the current version of a table, or ``part`` of a version that holds several tables."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(_join(path, part) if part else path)


def replace_partitions(df: DataFrame, root: str, by: str, values: list) -> None:
    """Replace the rows that have these values of column ``by``, each value in a folder of its own.

    Rows of other values are neither read nor written. The new folders become current together; a
    value without rows any more is cleared.
    """
    spark = df.sparkSession
    target = new_version(root)
    numbered = df.withColumn(PART, F.array_position(F.array(*map(F.lit, values)), F.col(by)).cast("int"))
    numbered.where(F.col(PART) > 0).write.partitionBy(PART).parquet(target)
    filled = {r[0] for r in spark.read.schema(numbered.schema).parquet(target).select(PART).distinct().collect()}
    rows = [(str(v), f"{target}/{PART}={n}" if n in filled else None) for n, v in enumerate(values, 1)]
    log = _join(root, PARTITION_LOG)
    while True:
        commit = 1 + max([n for n, _ in _current_folders(spark, root).values()], default=0)
        if add_to_log(spark, spark.createDataFrame([(commit, *r) for r in rows], PARTITION_ROW), log, f"{commit:012}.parquet"):
            return


def _current_folders(spark: SparkSession, root: str) -> dict[str, tuple[int, str | None]]:
    """Per value the commit that wrote it last and its folder, if it has rows."""
    log = read_log(spark, root, PARTITION_LOG)
    if log is None:
        return {}
    newest = log.groupBy("value").agg(F.max(F.struct("commit", "folder")).alias("last")).select("value", "last.*")
    return {r["value"]: (r["commit"], r["folder"]) for r in newest.collect()}


def read_partitions(spark: SparkSession, root: str, schema: StructType, values: list | None = None) -> DataFrame:
    """The current rows of a table written by ``replace_partitions``, all or those of some values."""
    wanted = None if values is None else {str(v) for v in values}
    folders = [f for v, (_, f) in sorted(_current_folders(spark, root).items()) if f and (wanted is None or v in wanted)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
