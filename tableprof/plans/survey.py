"""Jobs over ``survey_raw``: an uploaded survey CSV as scanned, every field text.

The survey is read the way the upload route reads a CSV: missing-value
tokens become NULL, each column's type is inferred from all of its rows,
and the typed table is then profiled like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.operators import categorical, columns, inference, numeric, overview
from tableprof.sources.tables import read_table

TABLE = "survey_raw"
GROUP = ["position", "column_name"]
TOP_K = 10


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey with its missing-value tokens turned into NULL."""
    return inference.normalize_missing(load(spark, data_dir))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred label and Spark type of every survey column."""
    return inference.column_types(load(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey cast to its inferred types, one typed row per input row."""
    return inference.infer_column_types(load(spark, data_dir))


def survey_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share per column once tokens read as missing."""
    return overview.null_profile(inference.normalize_missing(load(spark, data_dir)))


def _typed(spark, data_dir):
    return inference.infer_column_types(load(spark, data_dir))


def survey_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    long = columns.numeric_long(_typed(spark, data_dir))
    return numeric.summary_statistics(long, GROUP).orderBy("position").drop("position")


def survey_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir)
    long = columns.categorical_long(typed, positions=_object_positions(typed))
    return categorical.categorical_summary(long, GROUP).orderBy("position").drop("position")


def survey_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir)
    long = columns.categorical_long(typed, positions=_object_positions(typed))
    return (
        categorical.top_values(long, GROUP, TOP_K)
        .orderBy("position", "rank")
        .drop("position")
    )


def survey_dtype_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir)
    labels = inference.column_types(df)
    return overview.distribution_of_labels(labels, [], F.lit(len(df.columns)))


def _object_positions(typed: DataFrame) -> list[int]:
    """Columns labelled ``object``: text, and booleans that hold a null."""
    from tableprof.functions.types import LABEL_METADATA_KEY

    return [
        i
        for i, f in enumerate(typed.schema.fields)
        if (f.metadata or {}).get(LABEL_METADATA_KEY) == "object"
    ]
