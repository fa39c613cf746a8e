"""Full profile reports: every section and chart of a dataset in one row.

A report is built for each value of the dataset keys ``K`` at once (one
key value for a single table, ``upload_id`` for a batch of files), from
four long-form inputs. Each section is a grouped aggregate over ``K`` that
collects a bounded list (one entry per column, or per column and top value,
bin or band), sorted by position, so no list grows with the row count.

Quartiles are computed once and shared by the statistics, outlier and box
plot sections.

Report shape::

    K..., analysis struct<basic_info, summary_statistics, categorical_analysis,
                          correlation_analysis, outlier_detection>,
          visualizations struct<missing_values_heatmap, correlation_heatmap,
                                histograms, boxplots, dtypes_distribution>

A section that does not apply is an empty list; a chart that does not apply
is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize
from tableprof.functions.numbers import percent, round_half_even, two_decimals
from tableprof.operators import categorical, charts, numeric, overview
from tableprof.sources.reports import CHART_FIELDS, VISUALIZATIONS_TYPE

NUMERIC_LABELS = ("int64", "uint64", "float64")
CHARTED_COLUMNS = 6
TOP_K = 10


@dataclass
class ProfileInputs:
    """Long-form inputs of a report, all keyed by ``keys``.

    * ``facts``: ``K, position, column_name, dtype, n_rows, null_count, n_bytes``
    * ``numeric``: ``K, position, column_name, value`` (double, NULL if missing)
    * ``text``: ``K, position, column_name, value`` for ``object`` columns
    * ``correlations``: ``K, x_pos, y_pos, column_x, column_y, r``
    * ``missingness``: ``K, band, position, column_name, n_rows, null_count,
      null_fraction``, only for datasets with a missing cell
    """

    keys: list[str]
    facts: DataFrame
    numeric: DataFrame
    text: DataFrame
    correlations: DataFrame
    missingness: DataFrame


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _listed(frame: DataFrame, keys: list[str], order: Sequence[str], fields: Sequence[str], name: str) -> DataFrame:
    """``K, name``: each key's rows as a list of structs sorted by ``order``."""
    item = F.struct(*[F.col(c) for c in list(order) + [f for f in fields if f not in order]])
    return frame.groupBy(*_cols(keys)).agg(F.sort_array(F.collect_list(item)).alias(name))


def build_reports(inp: ProfileInputs) -> DataFrame:
    """One row per dataset key with the nested ``analysis`` and ``visualizations``."""
    K = list(inp.keys)
    G = K + ["position", "column_name"]
    facts = inp.facts

    # basic facts, one row per dataset
    basic = facts.groupBy(*_cols(K)).agg(
        F.max("n_rows").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_columns"),
        F.sum("n_bytes").cast("long").alias("memory_usage"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "position",
                    "column_name",
                    "dtype",
                    "null_count",
                    round_half_even(percent(F.col("null_count"), F.col("n_rows")), 2).alias("null_pct"),
                )
            )
        ).alias("columns"),
    )

    # numeric sections share one set of quartiles and fences
    long = inp.numeric
    moments, fences = numeric.statistics_and_fences(long, G)
    figures = materialize(numeric.outlier_figures(long, fences.drop("median"), G))  # two sections read them
    stats = moments.join(fences.select(*G, "q1", "median", "q3"), G, "left").select(
        *G,
        "count",
        "mean",
        "std",
        "min",
        F.col("q1").alias("p25"),
        F.col("median").alias("p50"),
        F.col("q3").alias("p75"),
        "max",
    )
    summary = _listed(stats, K, ["position"], ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"], "summary_statistics")
    outliers = _listed(
        figures, K, ["position"],
        ["column_name", "outlier_count", "outlier_pct", "lower_bound", "upper_bound"],
        "outlier_detection",
    )

    charted = materialize(
        facts.where(F.col("dtype").isin(*NUMERIC_LABELS))
        .withColumn("_n", F.row_number().over(Window.partitionBy(*_cols(K)).orderBy("position")))
        .where(F.col("_n") <= CHARTED_COLUMNS)
        .select(*_cols(K), "position")
    )
    box = (
        figures.join(fences.select(*G, "median"), G)
        .join(charted, K + ["position"], "left_semi")
        .select(*G, "q1", "median", "q3", "whisker_lo", "whisker_hi", F.col("outlier_count").alias("n_fliers"))
    )
    boxplots = _listed(box, K, ["position"], ["column_name", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_fliers"], "boxplots")
    extremes = materialize(moments.join(charted, K + ["position"], "left_semi"))
    hist = charts.histogram(long, G, extremes=extremes)  # only values of columns with extremes are counted
    histograms = _listed(hist, K, ["position", "bin"], ["column_name", "bin_lo", "bin_hi", "frequency"], "histograms")

    # categories
    text = inp.text
    cat = categorical.categorical_summary(text, G)
    top = categorical.top_values(text, G, TOP_K)
    top_lists = top.groupBy(*_cols(G)).agg(
        F.sort_array(F.collect_list(F.struct("rank", "value", "frequency"))).alias("top_values")
    )
    # a join would read only one side without null keys, and the values would be counted twice
    both = cat.unionByName(top_lists, allowMissingColumns=True).groupBy(*_cols(G)).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("unique_count", "missing_count", "top_values")]
    )
    cats = _listed(
        both, K, ["position"],
        ["column_name", "unique_count", "missing_count", "top_values"], "categorical_analysis",
    )

    # correlations and their heatmap cells
    corr = inp.correlations
    corr_list = _listed(corr, K, ["x_pos", "y_pos"], ["column_x", "column_y", "r"], "correlation_analysis")
    heat = _listed(
        corr.withColumn("label", two_decimals(F.col("r"))), K, ["x_pos", "y_pos"],
        ["column_x", "column_y", "r", "label"], "correlation_heatmap",
    )

    # type labels and missingness
    dtypes = overview.distribution_of_labels(
        facts.withColumn("_width", F.count(F.lit(1)).over(Window.partitionBy(*_cols(K)))), K, F.col("_width")
    )
    dtype_list = _listed(dtypes, K, ["dtype"], ["n_columns", "pct"], "dtypes_distribution")
    miss = _listed(
        inp.missingness, K, ["band", "position"],
        ["column_name", "n_rows", "null_count", "null_fraction"], "missing_values_heatmap",
    )

    # Sections are stacked and folded into one row per key: one grouping, no
    # joins (a single table's key is a constant, which would turn joins into
    # cross joins).
    parts = [basic, summary, outliers, boxplots, histograms, cats, corr_list, heat, dtype_list, miss]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    fields = [c for part in parts for c in part.columns if c not in K]
    joined = stacked.groupBy(*_cols(K)).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in fields]
    )

    def section(name: str) -> Column:
        return F.coalesce(F.col(name), F.array())

    n_numeric = F.coalesce(F.size(F.col("summary_statistics")), F.lit(0))
    analysis = F.struct(
        F.struct("n_rows", "n_columns", "memory_usage", "columns").alias("basic_info"),
        section("summary_statistics").alias("summary_statistics"),
        section("categorical_analysis").alias("categorical_analysis"),
        F.when(n_numeric >= 2, section("correlation_analysis")).otherwise(F.array()).alias("correlation_analysis"),
        section("outlier_detection").alias("outlier_detection"),
    )
    visualizations = F.struct(
        F.col("missing_values_heatmap").alias("missing_values_heatmap"),
        F.when(n_numeric >= 2, F.col("correlation_heatmap")).alias("correlation_heatmap"),
        F.col("histograms").alias("histograms"),
        F.col("boxplots").alias("boxplots"),
        F.col("dtypes_distribution").alias("dtypes_distribution"),
    )
    return joined.select(*_cols(K), analysis.alias("analysis"), visualizations.alias("visualizations"))


def as_stored(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reports in the store's text form: analysis as JSON, each chart as JSON or NULL."""
    options = {"ignoreNullFields": "false"}
    charts_text = F.struct(
        *[
            F.when(F.col(f"visualizations.{n}").isNotNull(), F.to_json(F.col(f"visualizations.{n}"), options)).alias(n)
            for n in CHART_FIELDS
        ]
    ).cast(VISUALIZATIONS_TYPE)
    return reports.select(
        *_cols(keys), F.to_json(F.col("analysis"), options).alias("analysis"), charts_text.alias("visualizations")
    )


def column_figures(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each dataset and column with the main figures of its report.

    ``K, position, column_name, dtype, n_rows, null_count, null_pct, unique_count,
    mean, std, min, max, outlier_count`` from :func:`build_reports`' rows; figures
    of another type of column are null.
    """

    def by_position(section: str) -> Column:
        return F.map_from_entries(F.transform(f"analysis.{section}", lambda c: F.struct(c["position"], c)))

    basic = F.col("analysis.basic_info")
    listed = reports.select(
        *_cols(keys),
        basic["n_rows"].alias("n_rows"),
        by_position("summary_statistics").alias("statistics"),
        by_position("categorical_analysis").alias("categories"),
        by_position("outlier_detection").alias("outliers"),
        F.inline(basic["columns"]),
    )

    def figure(section: str, name: str) -> Column:
        return F.try_element_at(F.col(section), F.col("position"))[name].alias(name)

    return listed.select(
        *_cols(keys),
        "position",
        "column_name",
        "dtype",
        "n_rows",
        "null_count",
        "null_pct",
        figure("categories", "unique_count"),
        *[figure("statistics", name) for name in ("mean", "std", "min", "max")],
        figure("outliers", "outlier_count"),
    )


def table_inputs(df: DataFrame, order_by: Sequence[str] = ()) -> ProfileInputs:
    """Report inputs for one table; ``order_by`` orders rows for the missingness bands.

    Without ``order_by`` the bands follow the order the table is stored in.
    """
    from tableprof.operators.columns import addressable, categorical_long, numeric_long

    df = addressable(df)
    key = F.lit(0).cast("long").alias("dataset")
    facts = overview.column_facts(df)
    categories = set(_object_columns(df))  # reads the table if it has booleans
    object_positions = [i for i, f in enumerate(df.schema.fields) if f.name in categories]
    return ProfileInputs(
        keys=["dataset"],
        facts=facts.select(key, "*"),
        numeric=numeric_long(df).select(key, "*"),
        text=categorical_long(df, positions=object_positions).select(key, "*"),
        correlations=charts.correlation_matrix(df).select(key, "*"),
        missingness=charts.missingness_grid(df, order_by).select(key, "*"),
    )


def _object_columns(df: DataFrame) -> list[str]:
    """Columns reported as categories: text and timestamps, and booleans with a null."""
    from tableprof.operators.columns import categorical_positions

    return [df.schema.fields[i].name for i in categorical_positions(df)]
