"""Approximate statistics for tables too large for exact ones.

* quartiles from Spark's mergeable quantile sketch (``percentile_approx``),
  with a rank error of at most ``n / accuracy``;
* distinct counts from HyperLogLog++ (``approx_count_distinct``);
* most frequent values from frequent-items summaries whose count
  error is bounded by ``epsilon * n`` (see :func:`approx_top_values`).

Each is a single pass with partial aggregation, and no group's values are
ever gathered in one place.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprof.checkpoint import small_side
from tableprof.functions.numbers import null_if_nan
from tableprof.operators.categorical import rank_counts

# Task-side functions of this module travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sketch accuracy: quantile ranks are off by at most ``n / accuracy``.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.01
#: Frequency error bound of the top-values summary, as a share of rows.
FREQUENCY_EPSILON = 0.001
#: Rows, and bytes of different values, that a task counts before it drops the rare ones.
SUMMARY_ROWS = 1_000_000
SUMMARY_BYTES = 64 * 1024 * 1024

QUARTILES = (0.25, 0.5, 0.75)


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def approx_quantiles(
    long: DataFrame, G: Sequence[str], probs: Sequence[float] = QUARTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``G, prob, value``: sketch quantiles; NULL for a group without values."""
    G = list(G)
    probs = [float(p) for p in probs]
    q = long.groupBy(*_cols(G)).agg(F.percentile_approx("value", probs, accuracy).alias("q"))
    return q.select(
        *_cols(G),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).alias("prob"), F.col("q")[j].alias("value"))
                    for j, p in enumerate(probs)
                ]
            )
        ),
    )


def approx_summary_statistics(long: DataFrame, G: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count, mean, std, min and max with sketch quartiles, in one aggregate."""
    G = list(G)
    v = F.col("value")
    agg = long.groupBy(*_cols(G)).agg(
        F.count(v).alias("count"),
        null_if_nan(F.avg(v)).alias("mean"),
        null_if_nan(F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
        F.percentile_approx(v, list(QUARTILES), accuracy).alias("q"),
        F.max(v).alias("max"),
    )
    return agg.select(
        *_cols(G), "count", "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        "max",
    )


def approx_fences(long: DataFrame, G: Sequence[str], k: float = 1.5, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``G, q1, q3, iqr, lower_bound, upper_bound`` from sketch quartiles."""
    G = list(G)
    q = long.groupBy(*_cols(G)).agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    iqr = q3 - q1
    return q.select(
        *_cols(G), q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
        (q1 - F.lit(k) * iqr).alias("lower_bound"), (q3 + F.lit(k) * iqr).alias("upper_bound"),
    )


def approx_outlier_summary(long: DataFrame, G: Sequence[str], k: float = 1.5) -> DataFrame:
    """Exact outlier counts for fences from sketch quartiles (two passes)."""
    G = list(G)
    b = small_side(approx_fences(long, G, k), G)
    v = F.col("value")
    outside = F.coalesce((v < F.col("lower_bound")) | (v > F.col("upper_bound")), F.lit(False))
    counts = long.join(b, G).groupBy(*_cols(G)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(outside).alias("outlier_count")
    )
    return counts.join(b, G).select(
        *_cols(G), "q1", "q3", "lower_bound", "upper_bound", "outlier_count",
        (F.col("outlier_count") / F.col("n_rows") * F.lit(100.0)).alias("outlier_pct"),
    )


def approx_distinct_counts(long: DataFrame, G: Sequence[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """``G, approx_unique_count, missing_count``: HyperLogLog++ estimate, exact nulls."""
    v = F.col("value")
    return long.groupBy(*_cols(G)).agg(
        F.approx_count_distinct(v, rsd).alias("approx_unique_count"),
        F.count_if(v.isNull()).alias("missing_count"),
    )


def _frequent_items(group_names: list[str], epsilon: float):
    def kept(counted: list[pa.Table], totals: list[pa.Table]) -> pa.Table:
        counts = pa.concat_tables(counted).group_by([*group_names, "value"]).aggregate([("count_all", "sum")])
        total = pa.concat_tables(totals)
        if group_names:
            total = total.group_by(group_names).aggregate([("count_all", "sum")])
            joined = counts.join(total.rename_columns([*group_names, "_total"]), group_names)
        else:
            joined = counts.append_column(
                "_total", pa.array([pc.sum(total["count_all"]).as_py()] * counts.num_rows, pa.int64())
            )
        keep = pc.greater(
            pc.cast(joined["count_all_sum"], pa.float64()),
            pc.multiply(pc.cast(joined["_total"], pa.float64()), epsilon),
        )
        frequent = joined.filter(keep)
        return pa.table(
            [frequent[g] for g in group_names] + [frequent["value"], pc.cast(frequent["count_all_sum"], pa.int64())],
            names=[*group_names, "value", "cnt"],
        )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, totals, rows, size = [], [], 0, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if group_names:
                totals.append(table.group_by(group_names).aggregate([([], "count_all")]))
            else:
                totals.append(pa.table({"count_all": [table.num_rows]}))
            present = table.filter(pc.is_valid(table["value"]))
            counted.append(present.group_by([*group_names, "value"]).aggregate([([], "count_all")]))
            rows, size = rows + batch.num_rows, size + counted[-1].nbytes
            if rows >= SUMMARY_ROWS or size >= SUMMARY_BYTES:
                yield from kept(counted, totals).to_batches()
                counted, totals, rows, size = [], [], 0, 0
        if counted:
            yield from kept(counted, totals).to_batches()

    return summarize


def approx_top_values(
    long: DataFrame, G: Sequence[str], k: int = 10, epsilon: float = FREQUENCY_EPSILON
) -> DataFrame:
    """``G, rank, value, frequency``: the most frequent values, counts within ``epsilon * n``.

    Each task counts its rows in stretches of bounded size and keeps only the
    values whose count there exceeds ``epsilon`` times the stretch's row count;
    the kept counts are then summed. A value loses at most ``epsilon`` times
    the rows of each stretch, so every estimate lies within ``epsilon * n``
    below the true count, which keeps any clearly frequent value in the top
    ``k`` and any clearly rare one out. Only the kept summaries are shuffled.
    """
    G = list(G)
    in_schema = long.select(*_cols(G), F.col("value").cast("string").alias("value"))
    out_schema = T.StructType(
        [f for f in in_schema.schema.fields if f.name in G]
        + [T.StructField("value", T.StringType(), True), T.StructField("cnt", T.LongType(), True)]
    )
    summaries = in_schema.mapInArrow(_frequent_items(G, epsilon), out_schema)
    estimates = summaries.groupBy(*_cols(G), "value").agg(F.sum("cnt").cast("long").alias("frequency"))
    return rank_counts(estimates, G, k)
