"""Hours worked in a stretch of time, from intervals that may reach beyond it.

An interval's credited hours are spread evenly over its time, so a day, or the time since
a service, gets the part that matches its share of the interval.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import ts_lit
from fleetmeter.functions.timecols import MICROS_PER_DAY, micros_between

MICROS_PER_HOUR = MICROS_PER_DAY / 24


def overlap_micros(start: Column, end: Column) -> Column:
    """Microseconds that the row's interval shares with the time from start to end."""
    shared = micros_between(F.greatest(F.col("start_ts"), start), F.least(F.col("end_ts"), end))
    return F.greatest(shared, F.lit(0))


def fleet_daily_utilisation(intervals: DataFrame) -> DataFrame:
    """Per calendar day: machines with interval time, machines that worked, hours, and their share of that time.

    A machine's intervals don't overlap, so one that fills a day is the machine's only one on it. Such
    days are added up over all machines before they are shuffled; only days filled in part are grouped by machine.
    """
    last_day = F.to_date(F.col("end_ts") - F.expr("INTERVAL '0.000001' SECOND"))  # midnight belongs to the day before
    days = intervals.withColumn("day", F.explode(F.sequence(F.to_date("start_ts"), last_day)))
    begin, end = (F.date_add("day", n).cast("timestamp_ntz") for n in (0, 1))
    days = days.withColumn("micros", overlap_micros(begin, end))
    hours = F.col("credit") * F.col("micros") / micros_between("start_ts", "end_ts")
    whole = F.col("micros") == F.lit(MICROS_PER_DAY)
    parts = days.groupBy("day", whole.alias("whole"), F.when(~whole, F.col("serial")).alias("serial")).agg(
        F.sum(hours).alias("hours"), F.sum("micros").alias("micros"),
        F.count(F.lit(1)).alias("intervals"), F.count_if(hours > 0).alias("worked"))
    used = F.sum("hours") / (F.sum("micros") / F.lit(MICROS_PER_HOUR))
    return parts.groupBy("day").agg(
        F.sum(F.when(F.col("whole"), F.col("intervals")).otherwise(F.lit(1))).alias("machines"),
        F.sum(F.when(F.col("whole"), F.col("worked")).otherwise((F.col("hours") > 0).cast("bigint"))).alias("working"),
        F.sum("hours").alias("hours"),
        F.least(used, F.lit(1.0)).alias("utilisation"),
    )


def service_forecast(services: DataFrame, intervals: DataFrame, summary: DataFrame, as_of: datetime,
                     service_hours: float = 250.0) -> DataFrame:
    """When each scored machine with a service is due for the next one, in days from ``as_of``.

    ``services`` has serial and reading_ts. Hours since the last service come from the
    machine's intervals; time outside of all its intervals counts at its usual daily hours.
    """
    now = ts_lit(as_of)
    last = services.groupBy("serial").agg(F.max("reading_ts").alias("last_service_ts"))
    due = last.join(summary.select("serial", F.col("weighted_avg_usage").alias("daily_hours")), "serial")
    credited = F.col("credit") * overlap_micros(F.col("last_service_ts"), now) / micros_between("start_ts", "end_ts")
    worked = intervals.join(last, "serial").groupBy("serial").agg(
        F.sum(credited).alias("worked"), F.min("start_ts").alias("first_ts"), F.max("end_ts").alias("last_ts"))
    before = micros_between(F.col("last_service_ts"), F.least(now, F.col("first_ts")))
    after = micros_between(F.greatest(F.col("last_service_ts"), F.col("last_ts")), now)
    uncovered = (F.greatest(before, F.lit(0)) + F.greatest(after, F.lit(0))) / F.lit(float(MICROS_PER_DAY))
    return due.join(worked, "serial").select(
        "serial", "last_service_ts", (F.col("worked") + uncovered * F.col("daily_hours")).alias("hours_since"), "daily_hours",
    ).withColumn("days_left", (F.lit(float(service_hours)) - F.col("hours_since")) / F.col("daily_hours"))
