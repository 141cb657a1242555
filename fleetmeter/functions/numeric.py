"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column | str) -> Column:
    """NaN and both infinities become null; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_even_1dp(c: Column | str) -> Column:
    """Round to one decimal, ties of the scaled value going to even.

    ``rint(x * 10) / 10`` rounds the binary value of ``x * 10`` to the nearest
    integer with ties to even, which is what NumPy-style rounding does; Spark's
    ``round``/``bround`` work on the decimal expansion and can differ.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * F.lit(10.0)) / F.lit(10.0)
