"""Reshaping statistics for display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprof.functions.numbers import two_decimals

#: Row labels of the summary table, in display order, with the statistic each shows.
SUMMARY_ROWS = (
    ("count", "count"),
    ("mean", "mean"),
    ("std", "std"),
    ("min", "min"),
    ("25%", "p25"),
    ("50%", "p50"),
    ("75%", "p75"),
    ("max", "max"),
)


def summary_table(stats: DataFrame, names: Sequence[str]) -> DataFrame:
    """Transpose summary statistics into one row per statistic.

    ``stats`` has ``column_name`` and the eight statistic columns. Each cell
    becomes text with two decimals (halves away from zero), ``-`` for NULL.
    The pivot values are the known column names, so Spark plans the pivot
    without first collecting the distinct names.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(order).alias("row_order"),
                F.lit(label).alias("statistic"),
                F.coalesce(two_decimals(F.col(col).cast("double")), F.lit("-")).alias("text"),
            )
            for order, (label, col) in enumerate(SUMMARY_ROWS)
        ]
    )
    long = stats.select("column_name", F.inline(cells))
    wide = long.groupBy("row_order", "statistic").pivot("column_name", list(names)).agg(
        F.first("text")
    )
    return wide.orderBy("row_order").select(
        "statistic", *[F.coalesce(F.col(f"`{n}`"), F.lit("-")).alias(n) for n in names]
    )
