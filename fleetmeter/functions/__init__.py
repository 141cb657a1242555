"""Column expressions used across the jobs. All are built-in Spark functions."""

from fleetmeter.functions.text import (
    WHITESPACE_CLASS,
    strip_ws,
    text_is,
    text_in,
    text_starts_with,
    text_ends_with,
    is_blank,
    plain_number,
)
from fleetmeter.functions.numeric import finite_or_null, round_half_even_1dp
from fleetmeter.functions.timecols import (
    ts_lit,
    ts_text,
    fractional_days,
    floor_days,
    one_year_before,
    days_before,
)

__all__ = [
    "WHITESPACE_CLASS",
    "strip_ws",
    "text_is",
    "text_in",
    "text_starts_with",
    "text_ends_with",
    "is_blank",
    "plain_number",
    "finite_or_null",
    "round_half_even_1dp",
    "ts_lit",
    "ts_text",
    "fractional_days",
    "floor_days",
    "one_year_before",
    "days_before",
]
