"""Missing-value tokens and column type inference for text read from CSV.

A column's type is decided from all of its non-missing values (never a
sample or the first rows), with surrounding spaces ignored, trying in turn:

* integers (optional sign, digits; ``007`` is 7): ``int64`` when nothing is
  missing and every value fits 64 bits, ``uint64`` when some value reaches
  2^63 and all are non-negative below 2^64, otherwise ``object``; integers
  with missing values are ``float64``;
* decimals, exponents and ``inf`` / ``infinity`` in any case: ``float64``;
* only ``true`` / ``false`` in any case: ``bool``, or ``object`` (still
  held as booleans) when something is missing;
* a column with no values at all: ``float64``;
* anything else: ``object`` text.

The decision is one aggregate per column (or per file and column for the
long form), so it costs a single pass however many columns there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprof.functions.missing import token_to_null
from tableprof.functions.types import LABEL_METADATA_KEY, label_for, name_metadata, shown_name

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"
FLOAT_PATTERN = (
    r"^ *[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?"
    r"|(?i:inf|infinity)) *$"
)
BOOLEAN_PATTERN = r"^ *(?i:true|false) *$"

_INT64_MIN = str(-(2**63))
_INT64_MAX = str(2**63 - 1)
_UINT64_LIMIT = str(2**64)


#: Names of the aggregates returned by :func:`evidence`, in order.
EVIDENCE_COLUMNS = (
    "n_values",
    "n_missing",
    "all_int",
    "fits_int64",
    "fits_uint64",
    "any_big",
    "all_float",
    "all_bool",
)


def _big(text: str) -> Column:
    return F.lit(text).cast("decimal(38,0)")


def normalize_missing(df: DataFrame) -> DataFrame:
    """Missing-value tokens in string columns, and NaN in floating ones, become NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name.replace('`', '``')}`")
        if isinstance(f.dataType, T.StringType):
            c = token_to_null(c)
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name, metadata=name_metadata(f)))
    return df.select(*out)


def evidence(v: Column) -> list[Column]:
    """Aggregates that decide the type of one text column ``v`` (tokens already NULL).

    Returns, in order: values, missing, all_int, fits_int64, fits_uint64,
    any_big, all_float, all_bool.
    """
    t = F.trim(v)
    is_int = v.rlike(INTEGER_PATTERN)
    dec = t.try_cast("decimal(38,0)")
    present = v.isNotNull()

    def every(cond: Column) -> Column:
        return F.coalesce(F.bool_and(~present | cond), F.lit(True))

    return [
        F.count(v).alias("n_values"),
        F.count_if(~present).alias("n_missing"),
        every(is_int).alias("all_int"),
        every(
            ~is_int | (dec.isNotNull() & (dec >= _big(_INT64_MIN)) & (dec <= _big(_INT64_MAX)))
        ).alias("fits_int64"),
        every(
            ~is_int | (dec.isNotNull() & (dec >= 0) & (dec < _big(_UINT64_LIMIT)))
        ).alias("fits_uint64"),
        F.coalesce(
            F.bool_or(present & is_int & (dec > _big(_INT64_MAX))), F.lit(False)
        ).alias("any_big"),
        every(is_int | v.rlike(FLOAT_PATTERN)).alias("all_float"),
        every(v.rlike(BOOLEAN_PATTERN)).alias("all_bool"),
    ]


def label_from_evidence(
    n_values: Column,
    n_missing: Column,
    all_int: Column,
    fits_int64: Column,
    fits_uint64: Column,
    any_big: Column,
    all_float: Column,
    all_bool: Column,
) -> tuple[Column, Column]:
    """``(dtype, spark_type)`` label expressions from :func:`evidence`."""
    complete = n_missing == 0
    dtype = (
        F.when(n_values == 0, F.lit("float64"))
        .when(all_int & complete & fits_int64, F.lit("int64"))
        .when(all_int & complete & fits_uint64 & any_big, F.lit("uint64"))
        .when(all_int & complete, F.lit("object"))
        .when(all_int | all_float, F.lit("float64"))
        .when(all_bool & complete, F.lit("bool"))
        .otherwise(F.lit("object"))
    )
    spark_type = (
        F.when(dtype == "int64", F.lit("bigint"))
        .when(dtype == "uint64", F.lit("decimal(20,0)"))
        .when(dtype == "float64", F.lit("double"))
        .when(dtype == "bool", F.lit("boolean"))
        .when(all_bool & (n_values > 0), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return dtype, spark_type


def typed_value(v: Column, spark_type: str) -> Column:
    """Cast one text cell (tokens already NULL) to the column's inferred type."""
    t = F.trim(v)
    if spark_type == "bigint":
        return t.try_cast("bigint")
    if spark_type == "decimal(20,0)":
        return t.try_cast("decimal(20,0)")
    if spark_type == "double":
        return t.try_cast("double")
    if spark_type == "boolean":
        return F.when(v.isNotNull(), F.lower(t) == F.lit("true"))
    return v


def column_types(df: DataFrame) -> DataFrame:
    """``position, column_name, dtype, spark_type`` for every column of ``df``.

    String columns are inferred from their values after missing-value tokens
    become NULL: they are unpivoted into one long column and a single grouped
    aggregate gathers the evidence of all of them. Typed columns keep their
    type, labelled as usual.
    """
    from tableprof.operators.columns import categorical_long

    clean = normalize_missing(df)
    fields = df.schema.fields
    text = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    typed = [i for i, f in enumerate(fields) if not isinstance(f.dataType, T.StringType)]
    parts = []
    if text:
        evidence_rows = (
            categorical_long(clean, positions=text)
            .groupBy("position", "column_name")
            .agg(*evidence(F.col("value")))
        )
        dtype, spark_type = label_from_evidence(*[F.col(c) for c in EVIDENCE_COLUMNS])
        parts.append(
            evidence_rows.select("position", "column_name", dtype.alias("dtype"), spark_type.alias("spark_type"))
        )
    if typed:
        nulls = clean.agg(
            *[F.count_if(F.col(f"`{fields[i].name.replace('`', '``')}`").isNull()).alias(f"n{i}") for i in typed]
        )
        rows = []
        for i in typed:
            f = fields[i]
            has_null = F.col(f"n{i}") > 0
            to_double = label_for(f, True) == "float64" and label_for(f, False) == "int64"
            rows.append(
                F.struct(
                    F.lit(i).cast("long").alias("position"),
                    F.lit(shown_name(f)).alias("column_name"),
                    F.when(has_null, F.lit(label_for(f, True))).otherwise(F.lit(label_for(f, False))).alias("dtype"),
                    F.when(has_null & F.lit(to_double), F.lit("double"))
                    .otherwise(F.lit(f.dataType.simpleString()))
                    .alias("spark_type"),
                )
            )
        parts.append(nulls.select(F.inline(F.array(*rows))))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.orderBy("position")


def infer_column_types(df: DataFrame, types: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """``df`` with tokens made NULL and each column cast to its inferred type.

    One typed row per input row. Each field carries its label in metadata so
    later profiling reports ``uint64`` and ``object`` booleans faithfully.
    ``types`` may pass precomputed ``(dtype, spark_type)`` pairs by position.
    """
    if types is None:
        types = [
            (r["dtype"], r["spark_type"])
            for r in column_types(df).orderBy("position").collect()
        ]
    clean = normalize_missing(df)
    out = []
    for f, (dtype, spark_type) in zip(df.schema.fields, types):
        c = F.col(f"`{f.name.replace('`', '``')}`")
        if isinstance(f.dataType, T.StringType):
            c = typed_value(c, spark_type)
        elif spark_type == "double" and not isinstance(f.dataType, T.DoubleType):
            c = c.cast("double")
        out.append(c.alias(f.name, metadata={LABEL_METADATA_KEY: dtype, **name_metadata(f)}))
    return clean.select(*out)
