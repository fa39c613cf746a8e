"""Basic facts about a table: shape, type labels, sizes and missing cells.

Everything here comes from one wide aggregate over the table (one pass,
a single-row result), reshaped into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprof.functions.missing import is_missing
from tableprof.functions.numbers import percent, round_half_even
from tableprof.functions.types import is_boolean, is_textual, label_expr, numeric_fields, shown_name
from tableprof.operators.columns import categorical_long, column

_FIXED_WIDTH = 8


def cell_bytes(c: Column, dt: T.DataType) -> Column:
    """Logical size of one cell in bytes.

    Booleans count 1 and other fixed-width values 8, NULL included. Strings
    and binary count 8 plus their byte length; nested values 8 plus the byte
    length of their compact JSON text; NULL counts 8.
    """
    if is_boolean(dt):
        return F.lit(1).cast("long")
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.lit(_FIXED_WIDTH) + F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        text = F.to_json(c)
        return F.lit(_FIXED_WIDTH) + F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return F.lit(_FIXED_WIDTH).cast("long")


def column_facts(df: DataFrame) -> DataFrame:
    """``position, column_name, dtype, n_rows, null_count, n_bytes`` per column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = column(df, i)
        aggs.append(F.count_if(is_missing(c, f.dataType)).alias(f"n{i}"))
        aggs.append(F.sum(cell_bytes(c, f.dataType)).alias(f"b{i}"))
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("long").alias("position"),
                F.lit(shown_name(f)).alias("column_name"),
                label_expr(f, F.col(f"n{i}") > 0).alias("dtype"),
                F.col("n_rows"),
                F.col(f"n{i}").alias("null_count"),
                F.coalesce(F.col(f"b{i}"), F.lit(0)).cast("long").alias("n_bytes"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return totals.select(F.inline(rows))


def dataset_shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("long").alias("n_columns"),
    )


def column_dtypes(df: DataFrame) -> DataFrame:
    """``position, column_name, dtype`` in table order."""
    return column_facts(df).select("position", "column_name", "dtype")


def memory_usage(df: DataFrame) -> DataFrame:
    """``column_name, n_bytes``: logical size of each column."""
    return column_facts(df).select("column_name", "n_bytes")


def null_profile(df: DataFrame) -> DataFrame:
    """``column_name, null_count, null_pct`` (percent of all rows, 2 decimals)."""
    facts = column_facts(df)
    return facts.select(
        "column_name",
        "null_count",
        round_half_even(percent(F.col("null_count"), F.col("n_rows")), 2).alias("null_pct"),
    )


def dataset_overview(df: DataFrame) -> DataFrame:
    """Headline figures: size, numeric columns, memory and missing cells."""
    facts = column_facts(df)
    n_numeric = len(numeric_fields(df.schema))
    memory = F.sum("n_bytes").cast("long")
    nulls = F.sum("null_count").cast("long")
    return facts.agg(
        F.coalesce(F.max("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(len(df.columns)).cast("long").alias("n_columns"),
        F.lit(n_numeric).cast("long").alias("n_numeric"),
        F.coalesce(memory, F.lit(0)).alias("memory_bytes"),
        F.round(F.coalesce(memory, F.lit(0)) / F.lit(1048576.0), 2).alias("memory_mb"),
        F.coalesce(nulls, F.lit(0)).alias("total_nulls"),
        (F.coalesce(nulls, F.lit(0)) > 0).alias("has_missing"),
    )


def dtype_distribution(df: DataFrame) -> DataFrame:
    """``dtype, n_columns, pct``: columns per type label, share to 1 decimal."""
    n_columns = len(df.columns)
    return distribution_of_labels(column_dtypes(df), [], F.lit(n_columns))


def distribution_of_labels(labels: DataFrame, keys: Sequence[str], total: Column) -> DataFrame:
    """Count labels per ``keys`` and give each label's share of ``total``."""
    counted = labels.groupBy(*keys, "dtype").agg(
        F.count(F.lit(1)).alias("n_columns"), F.first(total).alias("_total")
    )
    return counted.select(
        *keys,
        "dtype",
        "n_columns",
        round_half_even(percent(F.col("n_columns"), F.col("_total")), 1).alias("pct"),
    )


def column_overview(df: DataFrame) -> DataFrame:
    """One line per column: label, missing count and share, size, distinct count.

    ``unique_count`` is the exact number of distinct non-null values for
    columns labelled ``object`` and NULL for the others.
    """
    facts = column_facts(df)
    fields = df.schema.fields
    text_positions = [
        i for i, f in enumerate(fields) if is_boolean(f.dataType) or is_textual(f.dataType)
    ]
    distinct = (
        categorical_long(df, positions=text_positions)
        .where(F.col("value").isNotNull())
        .select("position", "value")
        .distinct()
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return (
        facts.join(distinct, "position", "left")
        .select(
            "position",
            "column_name",
            "dtype",
            "null_count",
            round_half_even(percent(F.col("null_count"), F.col("n_rows")), 2).alias("null_pct"),
            "n_bytes",
            F.when(
                F.col("dtype") == "object", F.coalesce(F.col("n_distinct"), F.lit(0))
            ).cast("long").alias("unique_count"),
        )
    )


def null_profile_by(df: DataFrame, key: str) -> DataFrame:
    """``key, column_name, n_rows, null_count, null_pct`` per key value and column.

    One grouped aggregate with a missing-cell count per column; map-side
    partial aggregation keeps a hot key value cheap to shuffle.
    """
    fields = df.schema.fields
    others = [(i, f) for i, f in enumerate(fields) if f.name != key]
    k = F.col(f"`{key}`")
    per_key = df.groupBy(k.alias("_key")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(column(df, i), f.dataType)).alias(f"n{i}") for i, f in others],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i).cast("long").alias("position"),
                F.lit(shown_name(f)).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
            )
            for i, f in others
        ]
    )
    return per_key.select(F.col("_key").alias(key), "n_rows", F.inline(cells)).select(
        key,
        "column_name",
        "n_rows",
        "null_count",
        round_half_even(percent(F.col("null_count"), F.col("n_rows")), 2).alias("null_pct"),
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """``n_rows, n_distinct_rows, n_duplicate_rows``: rows that repeat an earlier one.

    Rows are equal when every column is equal, NULL matching NULL (and NaN
    matching NaN). One grouping over all columns; partial aggregation merges
    copies of a hot row before the shuffle.
    """
    groups = df.groupBy(*[column(df, i) for i in range(len(df.columns))]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("n_duplicate_rows"),
    )
