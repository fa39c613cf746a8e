"""Profiling every kept upload at once.

Each readable kept file becomes rows of a shared long form keyed by
``upload_id`` and column ``position``, so one set of grouped aggregates
profiles all files together instead of one job per file:

    blobs -> records -> cells -> tokens to NULL -> per-column types -> typed cells

Every statistic below is then the single-table operator grouped by
``upload_id, position, column_name``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize
from tableprof.functions.missing import token_to_null
from tableprof.functions.numbers import percent, round_half_even
from tableprof.operators import categorical, charts, inference, numeric, overview
from tableprof.sources import uploads as up
from tableprof.sources.tables import read_table

FILE = ["upload_id"]
GROUP = ["upload_id", "position", "column_name"]
NUMERIC_LABELS = ("int64", "uint64", "float64")
CHARTED_COLUMNS = 6
TOP_K = 10
BANDS = 100


@dataclass
class ParsedUploads:
    """The stages of parsing a set of uploaded files, shared by the jobs."""

    validation: DataFrame  # upload_id, n_rows, n_overlong_rows, n_bad_utf8_lines, status, n_columns
    names: DataFrame  # upload_id, position, raw_name, column_name (ok files)
    types: DataFrame  # upload_id, position, column_name, dtype, spark_type
    typed: DataFrame  # upload_id, record, position, column_name, dtype, text, num, missing


def parse(blobs: DataFrame) -> ParsedUploads:
    """Validate, parse and type every file of ``blobs`` (``upload_id, content``).

    Files are read and split into records once, and the parsed records are
    materialized once, since every later aggregate reads them and
    regular-expression parsing is the costly step.
    """
    files = materialize(up.parsed_files(blobs))
    rows = materialize(up.record_rows(files))
    validation = materialize(up.validation_of(files, rows))
    ok = validation.where(F.col("status") == "ok").select("upload_id")
    names = up.header_names(rows).join(ok, "upload_id", "left_semi")
    raw = up.cells(rows, ok).withColumn("value", token_to_null(F.col("value")))

    ev = inference.evidence(F.col("value"))
    evidence = raw.groupBy("upload_id", "position").agg(*ev)
    dtype, spark_type = inference.label_from_evidence(
        *[F.col(c) for c in inference.EVIDENCE_COLUMNS]
    )
    types = evidence.join(names, ["upload_id", "position"]).select(
        "upload_id", "position", "column_name", dtype.alias("dtype"), spark_type.alias("spark_type")
    )
    v = F.col("value")
    numeric_label = F.col("dtype").isin(*NUMERIC_LABELS)
    text = (
        F.when(
            F.col("spark_type") == "boolean",
            F.when(v.isNotNull(), F.when(F.lower(F.trim(v)) == "true", F.lit("True")).otherwise(F.lit("False"))),
        )
        .otherwise(v)
    )
    typed = raw.join(types, ["upload_id", "position"]).select(
        "upload_id",
        "record",
        "position",
        "column_name",
        "dtype",
        F.when(F.col("dtype") == "object", text).alias("text"),
        F.when(numeric_label, F.trim(v).try_cast("double")).alias("num"),
        v.isNull().alias("missing"),
    )
    # Every statistic reads the typed cells; store them once.
    typed = materialize(typed)
    types = materialize(types)
    return ParsedUploads(validation, names, types, typed)


def load(spark: SparkSession, data_dir: str) -> ParsedUploads:
    return parse(read_table(spark, data_dir, "upload_blobs"))


def _numeric_long(p: ParsedUploads, charted_only: bool = False) -> DataFrame:
    cells = p.typed.where(F.col("dtype").isin(*NUMERIC_LABELS))
    if charted_only:
        w = Window.partitionBy("upload_id").orderBy("position")
        cols = p.types.where(F.col("dtype").isin(*NUMERIC_LABELS)).withColumn("_n", F.row_number().over(w))
        charted = cols.where(F.col("_n") <= CHARTED_COLUMNS).select("upload_id", "position")
        cells = cells.join(charted, ["upload_id", "position"], "left_semi")
    return cells.select("upload_id", "record", "position", "column_name", F.col("num").alias("value"))


def _text_long(p: ParsedUploads) -> DataFrame:
    return p.typed.where(F.col("dtype") == "object").select(
        "upload_id", "record", "position", "column_name", F.col("text").alias("value")
    )


# ------------------------------------------------------------------ files


def upload_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each logged upload by name suffix and size."""
    return up.screen(read_table(spark, data_dir, "uploads"))


def upload_screening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.screening_summary(read_table(spark, data_dir, "uploads"))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept file as ok, empty or unreadable, with the counts behind it."""
    return up.validate(read_table(spark, data_dir, "upload_blobs")).drop("n_columns")


def upload_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired column names of every readable file."""
    files = up.parsed_files(read_table(spark, data_dir, "upload_blobs"))
    return up.header_names(up.record_rows(files))


def upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text cell per record and column of every ok file."""
    files = up.parsed_files(read_table(spark, data_dir, "upload_blobs"))
    rows = up.record_rows(files)
    ok = up.validation_of(files, rows).where(F.col("status") == "ok")
    return up.cells(rows, ok)


def upload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    v = up.validate(read_table(spark, data_dir, "upload_blobs"))
    return v.where(F.col("status") == "ok").select("upload_id", "n_rows", "n_columns")


def upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).types


# ------------------------------------------------------------------ profiles


def upload_null_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load(spark, data_dir)
    counts = p.typed.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("missing").alias("_nulls")
    )
    return counts.select(
        *GROUP,
        "n_rows",
        F.col("_nulls").alias("null_count"),
        round_half_even(percent(F.col("_nulls"), F.col("n_rows")), 2).alias("null_pct"),
    )


def upload_dtype_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load(spark, data_dir)
    width = F.count(F.lit(1)).over(Window.partitionBy("upload_id"))
    labels = p.types.withColumn("_width", width)
    return overview.distribution_of_labels(labels, FILE, F.col("_width"))


def upload_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.summary_statistics(_numeric_long(load(spark, data_dir)), GROUP)


def upload_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.outlier_summary(_numeric_long(load(spark, data_dir)), GROUP)


def upload_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric cell outside its column's 1.5-IQR fences, file by file.

    ``upload_id, record, position, column_name, value, side``: the records a
    user would inspect after seeing a file's outlier counts.
    """
    long = _numeric_long(load(spark, data_dir))
    cells = numeric.outlier_cells(long, GROUP, keep=["record"])
    return cells.select("upload_id", "record", "position", "column_name", "value", "side")


def upload_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.boxplot_stats(_numeric_long(load(spark, data_dir), charted_only=True), GROUP)


def upload_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.histogram(_numeric_long(load(spark, data_dir), charted_only=True), GROUP)


def upload_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix per file with at least two numeric columns."""
    p = load(spark, data_dir)
    wide = (
        p.types.where(F.col("dtype").isin(*NUMERIC_LABELS))
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") >= 2)
    )
    long = _numeric_long(p).join(wide.select("upload_id"), "upload_id", "left_semi")
    corr = charts.correlation_long(long, FILE)
    return corr.select("upload_id", "x_pos", "y_pos", "column_x", "column_y", "r")


def upload_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical.categorical_summary(_text_long(load(spark, data_dir)).drop("record"), GROUP)


def upload_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical.top_values(_text_long(load(spark, data_dir)).drop("record"), GROUP, TOP_K)


def upload_missingness_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per column in 100 bands of records, file by file."""
    return missingness_by_file(load(spark, data_dir))


# ------------------------------------------------------------------ reports


def missingness_by_file(p: ParsedUploads, bands: int = BANDS) -> DataFrame:
    """Missing share per file, band of records (file order) and column."""
    shapes = p.validation.where(F.col("status") == "ok").select("upload_id", F.col("n_rows").alias("_n"))
    cells = p.typed.join(shapes, "upload_id").select(
        *GROUP, (F.col("record") - 1).alias("ordinal"), "_n", "missing"
    )
    m = F.least(F.lit(bands).cast("long"), F.col("_n"))
    band = F.floor(F.col("ordinal") * m / F.col("_n")).cast("long")
    grid = cells.groupBy("upload_id", band.alias("band"), "position", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("missing").alias("null_count")
    )
    total = F.sum("null_count").over(Window.partitionBy("upload_id"))
    return (
        grid.withColumn("_total", total)
        .where(F.col("_total") > 0)
        .select(
            "upload_id", "band", "position", "column_name", "n_rows", "null_count",
            (F.col("null_count") / F.col("n_rows")).alias("null_fraction"),
        )
    )


def upload_inputs(p: ParsedUploads):
    """Report inputs for every ok file, keyed by ``upload_id``."""
    from tableprof.plans.report import ProfileInputs

    text_bytes = F.lit(8) + F.coalesce(F.octet_length(F.col("text")), F.lit(0))
    cell_bytes = (
        F.when(F.col("spark_type") == "boolean", F.lit(1))
        .when(F.col("spark_type") == "string", text_bytes)
        .otherwise(F.lit(8))
    )
    facts = (
        p.typed.join(p.types.select("upload_id", "position", "spark_type"), ["upload_id", "position"])
        .groupBy(*GROUP, "dtype")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if("missing").alias("null_count"),
            F.sum(cell_bytes).cast("long").alias("n_bytes"),
        )
    )
    numeric_cols = (
        p.types.where(F.col("dtype").isin(*NUMERIC_LABELS)).groupBy("upload_id").agg(F.count(F.lit(1)).alias("_k"))
    )
    long = _numeric_long(p)
    corr_long = long.join(numeric_cols.where(F.col("_k") >= 2).select("upload_id"), "upload_id", "left_semi")
    return ProfileInputs(
        keys=list(FILE),
        facts=materialize(facts),
        numeric=long.drop("record"),
        text=_text_long(p).drop("record"),
        correlations=materialize(charts.correlation_long(corr_long, FILE)),
        missingness=missingness_by_file(p),
    )
