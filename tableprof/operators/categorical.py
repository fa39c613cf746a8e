"""Frequencies of categorical values on the long form.

Input is a long form ``G..., value`` of text cells where NULL marks a
missing cell. Values compare exactly (case, spaces and Unicode forms
matter); ties in frequency are broken by the value in code-point order,
which is Spark's binary string order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _counts(long: DataFrame, G: Sequence[str]) -> DataFrame:
    """``G, value, frequency`` with nulls as a value of their own.

    Summaries and top values both start with exactly this step, so that a report
    with both reads and shuffles the values once.
    """
    return long.groupBy(*G, "value").agg(F.count(F.lit(1)).alias("frequency"))


def value_counts(long: DataFrame, G: Sequence[str]) -> DataFrame:
    """``G, value, frequency`` for every distinct non-null value.

    Partial aggregation combines hot values before the shuffle, so a value
    holding a large share of the rows does not overload one task.
    """
    G = list(G)
    return (
        long.where(F.col("value").isNotNull())
        .groupBy(*G, "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def top_values(long: DataFrame, G: Sequence[str], k: int = 10) -> DataFrame:
    """``G, rank, value, frequency``: the ``k`` most frequent values per group.

    ``row_number() <= k`` over a window partitioned by group lets Spark keep
    only ``k`` rows per group in each task before the window's shuffle.
    """
    return rank_counts(_counts(long, G), G, k)


def rank_counts(counts: DataFrame, G: Sequence[str], k: int) -> DataFrame:
    """Rank the values of a ``G, value, frequency`` table and keep ranks ``1..k``; nulls have none."""
    G = list(G)
    w = Window.partitionBy(*G).orderBy(F.isnull("value"), F.desc("frequency"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where((F.col("rank") <= k) & F.col("value").isNotNull())
        .select(*G, "rank", "value", "frequency")
    )


def categorical_summary(long: DataFrame, G: Sequence[str]) -> DataFrame:
    """``G, unique_count, missing_count`` per group, with no cardinality cut-off.

    Distinct values are counted exactly in two aggregation steps: first by
    group and value (with nulls kept as their own value), then by group.
    """
    G = list(G)
    return _counts(long, G).groupBy(*G).agg(
        F.count("value").alias("unique_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("frequency"))), F.lit(0))
        .cast("long")
        .alias("missing_count"),
    )
