"""Rounding and number formatting used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, decimals: int) -> Column:
    """Round to ``decimals`` places with ties to even, as NumPy does.

    ``rint(x * 10**d) / 10**d``: 1 null in 32 rows is 3.125 %, shown as 3.12.
    """
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in that order; NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def two_decimals(x: Column) -> Column:
    """Text with exactly two decimals, halves away from zero; NULL stays NULL.

    ``format_string`` writes 1.005 as ``1.01``, -0.001 as ``-0.00`` and
    infinities as ``Infinity`` / ``-Infinity``. It must not see NULL, which it
    would print as text.
    """
    return F.when(x.isNotNull(), F.format_string("%.2f", x))


def null_if_nan(x: Column) -> Column:
    """NULL in place of NaN for a double expression."""
    return F.when(~F.isnan(x), x)


def is_infinite(x: Column) -> Column:
    """True for positive or negative infinity."""
    return (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
