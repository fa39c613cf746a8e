"""Missing-value rules.

A cell is missing when it is SQL NULL, or NaN in a floating column. Text
read from CSV files also treats a fixed set of tokens as missing, matched
exactly and case-sensitively with nothing trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 strings that CSV ingest reads as a missing value (exact match).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_token(c: Column) -> Column:
    """True when the string equals one of the missing-value tokens."""
    return c.isin(*MISSING_TOKENS)


def token_to_null(c: Column) -> Column:
    """The string itself, or NULL when it is a missing-value token."""
    return F.when(~is_token(c), c)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_missing(c: Column, dt: T.DataType) -> Column:
    """True when the cell is NULL, or NaN for a floating type."""
    if is_floating(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column, dt: T.DataType) -> Column:
    """NULL in place of NaN for floating columns; other types unchanged."""
    if is_floating(dt):
        return F.when(~F.isnan(c), c)
    return c
