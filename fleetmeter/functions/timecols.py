"""Zone-less timestamp helpers.

All reading timestamps are ``timestamp_ntz``. Literals are built from text so
that no session or process time zone takes part.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ts_text(dt: datetime) -> str:
    return dt.strftime("%Y-%m-%d %H:%M:%S.%f")


def ts_lit(dt: datetime | str) -> Column:
    """A constant ``timestamp_ntz`` column."""
    if isinstance(dt, datetime):
        dt = ts_text(dt)
    return F.lit(dt).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """(end - start) in days as a double: microseconds / 86,400,000,000."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days, rounded down (so -1.5 days gives -2)."""
    m = micros_between(start, end)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def one_year_before(dt: datetime) -> datetime:
    """Same calendar date and time one year earlier; 29 February maps to 28 February."""
    try:
        return dt.replace(year=dt.year - 1)
    except ValueError:
        return dt.replace(year=dt.year - 1, day=28)


def days_before(dt: datetime, days: int) -> datetime:
    return dt - timedelta(days=days)


# Month first, as exports from spreadsheets write dates: 3/31/2026.
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
DATE_AND_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,6})?)?)?$"


def wall_clock(text: Column | str) -> Column:
    """Read text as a zone-less time; null for what is no valid date.

    Accepts ISO dates, dates with the month first, and an optional time after a space or
    ``T``; missing parts are zero. No time zone takes part.
    """
    iso = F.regexp_replace(F.trim(text), MONTH_FIRST, "$3-$1-$2")
    return F.when(iso.rlike(DATE_AND_TIME), iso.try_cast("timestamp_ntz"))


def parse_timestamps(df, column: str, strict: bool = True):
    """Turn a text timestamp column into ``timestamp_ntz``.

    Strict parsing fails the job on the first value that is no valid date, null included;
    otherwise rows with such values are dropped.
    """
    parsed = wall_clock(column)
    if strict:
        reason = F.concat(F.lit("not a valid date: "), F.coalesce(F.col(column).cast("string"), F.lit("null")))
        return df.withColumn(column, F.coalesce(parsed, F.raise_error(reason).cast("timestamp_ntz")))
    return df.withColumn(column, parsed).where(F.col(column).isNotNull())
