"""Engine hours of oil samples, typed or estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import plain_number, strip_ws, text_is
from fleetmeter.functions.timecols import micros_between
from fleetmeter.operators.series import asof_latest
from fleetmeter.settings import DEFAULT_SETTINGS, UsageSettings


def complete_sample_hours(samples: DataFrame, intervals: DataFrame, settings: UsageSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each sample with its engine hours (``smu``) and their ``origin``: typed, estimated or unknown.

    A usable typed reading stands. Otherwise the value lies on the straight line between
    the machine's meter readings around the sampling time, unless one of them is missing
    or the meter ran backwards or faster than time between them.
    """
    typed = plain_number("meterreading")
    usable = text_is("sample_meter_units", "H") & typed.between(*settings.smu_range)
    rows = samples.select("ingest_seq", strip_ws("serialnumber").alias("serial"), "sampleddate", F.when(usable, typed).alias("smu"))
    open_ = F.col("smu").isNull() & F.col("serial").isNotNull() & F.col("sampleddate").isNotNull()
    settled = rows.where(~open_).withColumn("origin", F.when(F.col("smu").isNotNull(), "typed").otherwise("unknown"))

    around = intervals.select("serial", F.col("start_ts").alias("sampleddate"),
                              F.struct("end_ts", "start_smu", "end_smu", "days").alias("interval"))
    found = asof_latest(rows.where(open_).drop("smu"), around, "serial", "sampleddate", "interval", settings.bucket_seconds)
    low, high, end = (F.col(f"asof_value.{c}") for c in ("start_smu", "end_smu", "end_ts"))
    rise = high - low
    fits = (F.col("sampleddate") < end) & rise.between(0, settings.interval_cap_hours * F.col("asof_value.days"))
    share = micros_between("asof_ts", "sampleddate") / micros_between(F.col("asof_ts"), end)
    estimated = found.select("ingest_seq", "serial", "sampleddate", F.when(fits, F.least(low + rise * share, high)).alias("smu"))
    return settled.unionByName(estimated.withColumn("origin", F.when(F.col("smu").isNotNull(), "estimated").otherwise("unknown")))
