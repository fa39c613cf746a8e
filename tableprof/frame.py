"""Profiling calls on any DataFrame.

Each function takes a DataFrame and returns a DataFrame, composed from the
operators in :mod:`tableprof.operators`. Numeric results come one row per
column (``column_name`` first), in table order.

>>> from tableprof import frame
>>> frame.summary_statistics(df).show()
>>> frame.quantiles(df, probs=(0.1, 0.9)).show()
>>> frame.profile_report(df, order_by=["id"]).printSchema()
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprof.functions.types import numeric_fields, shown_name
from tableprof.operators import approx, categorical, charts, columns, drift, inference, numeric, overview, reshape
from tableprof.plans import report

G = ["position", "column_name"]


def _any_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``operator`` for tables whose column names repeat or differ by case only."""

    @functools.wraps(operator)
    def call(df: DataFrame, *args, **options) -> DataFrame:
        return columns.with_shown_names(operator(columns.addressable(df), *args, **options))

    return call


select_numeric = _any_names(columns.select_numeric)
select_categorical = _any_names(columns.select_categorical)
null_mask = _any_names(columns.null_mask)
dataset_shape = _any_names(overview.dataset_shape)
column_dtypes = _any_names(overview.column_dtypes)
memory_usage = _any_names(overview.memory_usage)
null_profile = _any_names(overview.null_profile)
dataset_overview = _any_names(overview.dataset_overview)
dtype_distribution = _any_names(overview.dtype_distribution)
column_overview = _any_names(overview.column_overview)
duplicate_summary = _any_names(overview.duplicate_summary)
correlation_matrix = _any_names(charts.correlation_matrix)
correlation_heatmap = _any_names(charts.correlation_heatmap)
normalize_missing = _any_names(inference.normalize_missing)
infer_column_types = _any_names(inference.infer_column_types)
column_types = _any_names(inference.column_types)


def _numeric(df: DataFrame, keys: Sequence[str] = (), max_columns: int | None = None) -> DataFrame:
    positions = [i for i, _ in numeric_fields(df.schema)]
    if max_columns is not None:
        positions = positions[:max_columns]
    return columns.numeric_long(df, keys=keys, positions=positions)


def _in_order(result: DataFrame, *extra: str) -> DataFrame:
    return result.orderBy("position", *extra).drop("position")


@_any_names
def summary_statistics(df: DataFrame) -> DataFrame:
    """``column_name, count, mean, std, min, p25, p50, p75, max`` per numeric column."""
    return _in_order(numeric.summary_statistics(_numeric(df), G))


@_any_names
def quantiles(
    df: DataFrame, probs: Sequence[float] = numeric.DEFAULT_PROBS, method: str = "exact"
) -> DataFrame:
    """``column_name, prob, value``: interpolated quantiles (``exact``) or sketch ones (``approx``)."""
    long = _numeric(df)
    if method == "exact":
        q, groups = numeric.quantiles_and_moments(long, G, probs)
    elif method == "approx":
        q = approx.approx_quantiles(long, G, probs)
        groups = q.select(*G).distinct()
    else:
        raise ValueError(f"unknown method {method!r}; use 'exact' or 'approx'")
    grid = groups.select(
        *G, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob")
    )
    return _in_order(grid.join(q, G + ["prob"], "left").select(*G, "prob", "value"), "prob")


@_any_names
def iqr_bounds(df: DataFrame, k: float = 1.5) -> DataFrame:
    """``column_name, q1, q3, iqr, lower_bound, upper_bound``."""
    return _in_order(numeric.fences(_numeric(df), G, k))


@_any_names
def outlier_summary(df: DataFrame, k: float = 1.5) -> DataFrame:
    """``column_name, outlier_count, outlier_pct, lower_bound, upper_bound``."""
    return _in_order(numeric.outlier_summary(_numeric(df), G, k))


@_any_names
def outlier_rows(df: DataFrame, keys: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """``keys..., column_name, value, side`` for every value outside its column's fences."""
    cells = numeric.outlier_cells(_numeric(df, keys=keys), G, keep=keys, k=k)
    return cells.select(*keys, "column_name", "value", "side")


@_any_names
def boxplot_stats(df: DataFrame, k: float = 1.5, max_columns: int = 6) -> DataFrame:
    """``column_name, q1, median, q3, whisker_lo, whisker_hi, n_fliers``."""
    return _in_order(numeric.boxplot_stats(_numeric(df, max_columns=max_columns), G, k))


@_any_names
def histogram(df: DataFrame, bins: int = 30, max_columns: int | None = 6) -> DataFrame:
    """``column_name, bin, bin_lo, bin_hi, frequency``, empty bins included."""
    return _in_order(charts.histogram(_numeric(df, max_columns=max_columns), G, bins), "bin")


@_any_names
def numeric_column_profile(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Statistics, fences, outlier figures and whiskers, one row per numeric column."""
    return _in_order(numeric.column_profile(_numeric(df), G, k))


@_any_names
def summary_table(df: DataFrame) -> DataFrame:
    """The summary statistics as display text, one row per statistic."""
    names = [shown_name(f) for _, f in numeric_fields(df.schema)]
    return reshape.summary_table(numeric.summary_statistics(_numeric(df), G), names)


@_any_names
def value_counts(df: DataFrame) -> DataFrame:
    """``column_name, value, frequency`` for every categorical value."""
    return categorical.value_counts(columns.categorical_long(df), G).drop("position")


@_any_names
def top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """``column_name, rank, value, frequency``: the ``k`` most frequent values per column."""
    return _in_order(categorical.top_values(columns.categorical_long(df), G, k), "rank")


@_any_names
def categorical_summary(df: DataFrame) -> DataFrame:
    """``column_name, unique_count, missing_count`` per categorical column."""
    return _in_order(categorical.categorical_summary(columns.categorical_long(df), G))


@_any_names
def missingness_grid(df: DataFrame, order_by: Sequence[str], bands: int = 100) -> DataFrame:
    """``band, column_name, n_rows, null_count, null_fraction`` in ``order_by`` order."""
    return charts.missingness_grid(df, list(order_by), bands).drop("position")


@_any_names
def distribution_drift(df: DataFrame, is_new: Column) -> DataFrame:
    """``column_name, old_null_pct, new_null_pct, drift``: rows where ``is_new`` holds against the others."""
    return _in_order(drift.distribution_drift(df, is_new))


@_any_names
def profile_report(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """The full report as one nested row: ``analysis`` and ``visualizations``."""
    inputs = report.table_inputs(df, order_by)
    return report.build_reports(inputs).drop(*inputs.keys)
