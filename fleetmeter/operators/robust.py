"""A last known meter reading that single bad entries and disagreeing sources can't move.

A meter only rises, and by no more hours than pass. Two readings of a machine agree if
they can both be right by that rule. Each reading is judged by its nearest neighbours in
time, before and after it and from any source: its support is the share of them that it
agrees with. Of two neighbours that contradict each other the one with more support
stands, and the earlier one if they are even.

Series are worked on in chunks of equal length that overlap by as many rows as a
judgement looks at, so one very busy machine spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions import fractional_days
from fleetmeter.operators.series import BUCKET, with_bucket
from fleetmeter.settings import DEFAULT_SETTINGS, UsageSettings

NEIGHBOURS = 5  # on each side
CHUNK = 5000


def _in_chunks(readings: DataFrame, overlap: int, chunk: int, bucket_seconds: int | None) -> DataFrame:
    """Number each machine's readings (``pos``) and deal them into overlapping chunks; ``home`` marks a row's own one."""
    df = with_bucket(readings, "reading_ts", bucket_seconds)
    part = ["serial", BUCKET]
    before = Window.partitionBy("serial").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(*part).orderBy("reading_ts", "ingest_seq"))
    df = df.withColumn("_rank", rank).join(offsets, part).withColumn("pos", F.col("_offset") + F.col("_rank") - 1)
    reach = [F.floor((F.col("pos") + d) / chunk) for d in (-overlap, 0, overlap)]
    return (df.withColumn("chunk", F.explode(F.array_distinct(F.array(*reach))))
            .withColumn("home", F.col("chunk") == reach[1]).drop(BUCKET, "_rank", "_offset"))


def judged_readings(readings: DataFrame, cap_hours_per_day: float = 24.0, slack_hours: float = 1.0,
                    neighbours: int = NEIGHBOURS, chunk: int = CHUNK, bucket_seconds: int | None = None) -> DataFrame:
    """``readings`` (serial, reading_ts, smu, source, ingest_seq, none null but source) with ``trusted``."""
    df = _in_chunks(readings, 2 * neighbours, chunk, bucket_seconds)
    df = df.withColumn("day", fractional_days(F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col("reading_ts")))
    around = Window.partitionBy("serial", "chunk").orderBy("pos").rowsBetween(-neighbours, neighbours)

    def agrees(other: Column) -> Column:
        later = other["pos"] > F.col("pos")
        rise = F.when(later, other["smu"] - F.col("smu")).otherwise(F.col("smu") - other["smu"])
        most = F.abs(other["day"] - F.col("day")) * cap_hours_per_day + slack_hours
        return (rise >= -slack_hours) & (rise <= most)

    df = df.withColumn("near", F.collect_list(F.struct("pos", "day", "smu")).over(around))
    others = F.size("near") - 1  # the reading itself is among them, and agrees
    support = F.when(others > 0, (F.size(F.filter("near", agrees)) - 1) / others).otherwise(F.lit(1.0))
    df = df.withColumn("support", support).drop("near")
    df = df.withColumn("near", F.collect_list(F.struct("pos", "day", "smu", "support")).over(around))

    def overrules(other: Column) -> Column:
        stronger = (other["support"] > F.col("support")) | ((other["support"] == F.col("support")) & (other["pos"] < F.col("pos")))
        return stronger & ~agrees(other)

    return df.withColumn("trusted", ~F.exists("near", overrules)).where("home").select(*readings.columns, "trusted")


def judgeable_readings(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Readings with a machine and a value inside the meter range, each as it first arrived."""
    lo, hi = settings.smu_range
    return (ingested.where(F.col("serial").isNotNull() & F.col("smu").between(lo, hi)).groupBy("serial", "reading_ts", "smu")
            .agg(F.min(F.struct("ingest_seq", "source")).alias("_f")).select("serial", "reading_ts", "smu", "_f.*"))


def source_reliability(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS, chunk: int = CHUNK) -> DataFrame:
    """Per source, how many of its readings the machine's other readings overrule, and on how many machines.

    A machine's readings at its first instant have nothing earlier to contradict, so they
    never count. Readings without a source are a group of their own.
    """
    judged = judged_readings(judgeable_readings(ingested, settings), settings.interval_cap_hours, chunk=chunk,
                             bucket_seconds=settings.bucket_seconds)
    instant = judged.groupBy("serial", "source", "reading_ts").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("trusted")).alias("bad"))
    machine = instant.groupBy("serial", "source").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.min(F.struct("reading_ts", "bad")).alias("first"))
    start = F.min("first.reading_ts").over(Window.partitionBy("serial"))  # a row for each source of the machine
    bad = F.col("bad") - F.when(F.col("first.reading_ts") == F.col("start"), F.col("first.bad")).otherwise(0)
    return machine.withColumn("start", start).withColumn("bad", bad).groupBy("source").agg(
        F.sum("n").alias("readings"), F.sum("bad").alias("implausible"),
        (F.sum("bad") / F.sum("n")).alias("share"), F.count_if(F.col("bad") > 0).alias("machines"))


def last_known_robust(ingested: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS, chunk: int = CHUNK) -> DataFrame:
    """Per machine the newest trusted reading, the plain newest one, and how many readings were not trusted.

    Only readings inside the meter range are judged; one sent again counts once. Machines
    without such a reading keep their row, with nulls.
    """
    rows = ingested.where(F.col("serial").isNotNull())
    naive = rows.groupBy("serial").agg(F.max(F.struct("reading_ts", "smu")).alias("_n"))
    judged = judged_readings(judgeable_readings(ingested, settings), settings.interval_cap_hours, chunk=chunk, bucket_seconds=settings.bucket_seconds)
    newest = F.when(F.col("trusted"), F.struct("reading_ts", "ingest_seq", "smu", "source"))
    robust = judged.groupBy("serial").agg(F.max(newest).alias("_r"), F.count_if(~F.col("trusted")).alias("rejected"))
    return naive.join(robust, "serial", "left").select(
        "serial",
        F.col("_r.smu").alias("smu"),
        F.col("_r.reading_ts").alias("reading_ts"),
        F.col("_r.source").alias("source"),
        F.col("_n.smu").alias("naive_smu"),
        F.col("_n.reading_ts").alias("naive_reading_ts"),
        F.coalesce("rejected", F.lit(0)).alias("rejected_readings"),
    )
