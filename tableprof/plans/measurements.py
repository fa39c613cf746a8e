"""Profiling jobs over the sensor ``measurements`` export.

Each job takes a Spark session and the folder that holds the tables and
returns a lazy DataFrame. The table is profiled as it is stored: resent
copies of a reading count like any other row, NaN counts as missing, and
infinities are values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.functions.types import numeric_fields
from tableprof.operators import approx, categorical, charts, columns, drift, numeric, overview, reshape, wide
from tableprof.plans import report
from tableprof.sources.tables import read_table

TABLE = "measurements"
KEY = "reading_id"
GROUP = ["position", "column_name"]
CHARTED_COLUMNS = 6
TOP_K = 10


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _numeric(spark, data_dir, limit=None, keys=()):
    df = load(spark, data_dir)
    positions = [i for i, _ in numeric_fields(df.schema)]
    if limit is not None:
        positions = positions[:limit]
    return columns.numeric_long(df, keys=keys, positions=positions)


def _categorical(spark, data_dir):
    return columns.categorical_long(load(spark, data_dir))


def _ordered(frame: DataFrame, *cols: str) -> DataFrame:
    return frame.orderBy(*cols)


# ------------------------------------------------------------ projections


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer and floating columns, values unchanged."""
    return columns.select_numeric(load(spark, data_dir))


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, timestamp and null-holding boolean columns, as text."""
    return columns.select_categorical(load(spark, data_dir))


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing-cell flag for every column, keyed by reading id."""
    return columns.null_mask(load(spark, data_dir), keys=[KEY])


# ------------------------------------------------------------ basic facts


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dataset_shape(load(spark, data_dir))


def column_dtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.column_dtypes(load(spark, data_dir))


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.memory_usage(load(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.null_profile(load(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dataset_overview(load(spark, data_dir))


def dtype_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dtype_distribution(load(spark, data_dir))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.column_overview(load(spark, data_dir))


# ------------------------------------------------------------ categories


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _categorical(spark, data_dir)
    return _ordered(categorical.categorical_summary(long, GROUP), "position").drop("position")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _categorical(spark, data_dir)
    return categorical.value_counts(long, GROUP).drop("position")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _categorical(spark, data_dir)
    return _ordered(categorical.top_values(long, GROUP, TOP_K), "position", "rank").drop(
        "position"
    )


# ------------------------------------------------------------ numeric statistics


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _numeric(spark, data_dir)
    return _ordered(numeric.summary_statistics(long, GROUP), "position").drop("position")


def quantiles(spark: SparkSession, data_dir: str, probs=numeric.DEFAULT_PROBS) -> DataFrame:
    """Exact interpolated quantiles of every numeric column at ``probs``."""
    long = _numeric(spark, data_dir)
    q, groups = numeric.quantiles_and_moments(long, GROUP, probs)
    grid = groups.select(*GROUP, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
    return _ordered(
        grid.join(q, GROUP + ["prob"], "left").select(*GROUP, "prob", "value"),
        "position",
        "prob",
    ).drop("position")


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _numeric(spark, data_dir)
    return _ordered(numeric.fences(long, GROUP), "position").drop("position")


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _numeric(spark, data_dir)
    return _ordered(numeric.outlier_summary(long, GROUP), "position").drop("position")


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outlying cell with its reading id and side (the box plots' fliers)."""
    long = _numeric(spark, data_dir, keys=[KEY])
    return numeric.outlier_cells(long, GROUP, keep=[KEY]).select(
        KEY, "column_name", "value", "side"
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _numeric(spark, data_dir, limit=CHARTED_COLUMNS)
    return _ordered(numeric.boxplot_stats(long, GROUP), "position").drop("position")


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _numeric(spark, data_dir)
    return _ordered(numeric.column_profile(long, GROUP), "position").drop("position")


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics as the report page's table of two-decimal text."""
    df = load(spark, data_dir)
    long = _numeric(spark, data_dir)
    names = [f.name for _, f in numeric_fields(df.schema)]
    return reshape.summary_table(numeric.summary_statistics(long, GROUP), names)


# ------------------------------------------------------------ chart data


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.correlation_matrix(load(spark, data_dir)).drop("x_pos", "y_pos")


def correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.correlation_heatmap(load(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _numeric(spark, data_dir, limit=CHARTED_COLUMNS)
    return _ordered(charts.histogram(long, GROUP), "position", "bin").drop("position")


def histogram_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _numeric(spark, data_dir)
    return _ordered(charts.histogram(long, GROUP), "position", "bin").drop("position")


def missingness_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per column in 100 bands of rows ordered by reading id."""
    return charts.missingness_grid(load(spark, data_dir), [KEY]).drop("position")


def missingness_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per column in 100 bands of rows ordered by recording time."""
    return charts.missingness_grid(load(spark, data_dir), ["recorded_at", KEY]).drop("position")


# ------------------------------------------------------------ full report


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full profile report of the table as one nested row.

    Missing-value bands follow reading id order.
    """
    inputs = report.table_inputs(load(spark, data_dir), order_by=[KEY])
    return report.build_reports(inputs).drop(*inputs.keys)


# ------------------------------------------------------------ per station


def null_profile_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells of every other column per station, to find failing sensors."""
    return overview.null_profile_by(load(spark, data_dir), "station")


def outlier_rows_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells outside their own station's 1.5-IQR fences, to spot faulty sensors.

    Fences come from each station's exact quartiles of each numeric column.
    """
    long = _numeric(spark, data_dir, keys=["station", KEY])
    cells = numeric.outlier_cells(long, ["station"] + GROUP, keep=[KEY])
    return cells.select("station", KEY, "column_name", "value", "side")


def station_correlations(spark: SparkSession, data_dir: str, min_days: int = 10) -> DataFrame:
    """How the daily temperatures of every two stations go together, to find failing or redundant sensors.

    A station's value for a day is the median of its finite readings, the lower of
    the two middle ones if their number is even.
    """
    value = F.col("temperature_c")
    readings = load(spark, data_dir).where(F.col("recorded_at").isNotNull() & (F.abs(value) < float("inf")))
    daily = readings.groupBy(F.to_date("recorded_at").alias("row"), F.col("station").alias("name")).agg(
        F.expr("percentile_disc(0.5) within group (order by temperature_c)").alias("value")
    )
    return wide.series_correlations(daily, min_days).toDF("station_x", "station_y", "n_days", "r")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows are exact copies of another row (all columns equal)."""
    return overview.duplicate_summary(load(spark, data_dir))


def summary_statistics_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _numeric(spark, data_dir, keys=["station"])
    return numeric.summary_statistics(long, ["station"] + GROUP).drop("position")


# ------------------------------------------------------------ drift


def dataset_drift(spark: SparkSession, data_dir: str, since: str = "2026-06-01 00:00:00") -> DataFrame:
    """How far each column of the readings received from ``since`` on has moved from the earlier ones."""
    is_new = F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    return drift.distribution_drift(load(spark, data_dir), is_new).orderBy("position").drop("position")


# ------------------------------------------------------------ approximate


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles within a small rank error, from a mergeable sketch."""
    q = approx.approx_quantiles(_numeric(spark, data_dir), GROUP)
    return q.orderBy("position", "prob").drop("position")


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact moments and sketch quartiles in a single pass."""
    s = approx.approx_summary_statistics(_numeric(spark, data_dir), GROUP)
    return s.orderBy("position").drop("position")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = approx.approx_distinct_counts(_categorical(spark, data_dir), GROUP)
    return d.orderBy("position").drop("position")


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = approx.approx_top_values(_categorical(spark, data_dir), GROUP, TOP_K)
    return t.orderBy("position", "rank").drop("position")


def approx_summary_statistics_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station statistics with exact moments and sketch quartiles, one pass."""
    long = _numeric(spark, data_dir, keys=["station"])
    return approx.approx_summary_statistics(long, ["station"] + GROUP).drop("position")


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    b = approx.approx_fences(_numeric(spark, data_dir), GROUP)
    return b.orderBy("position").drop("position")


def approx_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    o = approx.approx_outlier_summary(_numeric(spark, data_dir), GROUP)
    return o.orderBy("position").drop("position")
