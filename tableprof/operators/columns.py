"""Column selection and long-form (unpivoted) views of a table.

Most statistics are computed on a long form with one row per cell:
``keys..., position, column_name, value``. A single ``groupBy`` over
``position`` (plus any grouping keys) then covers every column at once, so
the number of scans does not grow with the number of columns, and Spark's
partial aggregation combines rows before they are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprof.functions.missing import is_missing, nan_to_null
from tableprof.functions.types import (
    NAME_METADATA_KEY,
    as_text,
    categorical_candidate,
    is_boolean,
    name_metadata,
    numeric_fields,
    shown_name,
)


def _col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def column(df: DataFrame, position: int) -> Column:
    """A column of ``df`` by position, safe for names with dots or backticks."""
    return _col(df.schema.fields[position].name)


def addressable(df: DataFrame) -> DataFrame:
    """``df`` with names that Spark can tell apart.

    Columns whose names are equal, or differ only by case, get names by position
    and are still reported by their own, which :func:`with_shown_names` restores.
    """
    fields = df.schema.fields
    uses = Counter(f.name.lower() for f in fields)
    if max(uses.values(), default=0) < 2:
        return df
    free = "_column"
    while any(name.startswith(free) for name in uses):
        free = "_" + free
    names = [f"{free}{i}" if uses[f.name.lower()] > 1 else f.name for i, f in enumerate(fields)]
    metadata = [{**(f.metadata or {}), **({NAME_METADATA_KEY: shown_name(f)} if n != f.name else {})} for n, f in zip(names, fields)]
    return df.toDF(*names).select(*[_col(n).alias(n, metadata=m) for n, m in zip(names, metadata)])


def with_shown_names(df: DataFrame) -> DataFrame:
    """``df`` with each column called what it's reported by; names may then repeat."""
    names = [shown_name(f) for f in df.schema.fields]
    return df if names == df.columns else df.toDF(*names)


def select_numeric(df: DataFrame, limit: int | None = None) -> DataFrame:
    """The numeric columns of ``df`` in table order, booleans excluded.

    ``limit`` keeps only the first columns, as the charts do with six.
    Values are unchanged: NaN and infinities stay.
    """
    chosen = numeric_fields(df.schema)
    if limit is not None:
        chosen = chosen[:limit]
    return df.select(*[column(df, i) for i, _ in chosen])


def boolean_null_flags(df: DataFrame) -> dict[int, bool]:
    """Whether each boolean column holds a null (one small aggregate)."""
    positions = [i for i, f in enumerate(df.schema.fields) if is_boolean(f.dataType)]
    if not positions:
        return {}
    row = df.agg(
        *[F.max(column(df, i).isNull()).alias(f"b{i}") for i in positions]
    ).first()
    return {i: bool(row[f"b{i}"]) for i in positions}


def categorical_positions(df: DataFrame) -> list[int]:
    """Positions of categorical columns: text always, booleans with a null."""
    flags = boolean_null_flags(df)
    out = []
    for i, f in enumerate(df.schema.fields):
        if not categorical_candidate(f):
            continue
        if is_boolean(f.dataType) and not flags.get(i, False):
            continue
        out.append(i)
    return out


def select_categorical(df: DataFrame) -> DataFrame:
    """The categorical columns of ``df`` as text, in table order."""
    fields = df.schema.fields
    return df.select(
        *[
            as_text(column(df, i), fields[i].dataType).alias(fields[i].name, metadata=name_metadata(fields[i]))
            for i in categorical_positions(df)
        ]
    )


def null_mask(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Key columns copied, every other column a flag for a missing cell."""
    key_set = set(keys)
    out = [_col(k) for k in keys]
    for i, f in enumerate(df.schema.fields):
        if f.name in key_set:
            continue
        out.append(is_missing(column(df, i), f.dataType).alias(f.name, metadata=name_metadata(f)))
    return df.select(*out)


def _cells(
    df: DataFrame,
    keys: Sequence[str],
    positions: Sequence[int],
    value_of,
) -> DataFrame:
    """Unpivot: one row per input row and column in ``positions``.

    Values are computed in a plain projection first; the generator then only
    moves columns, which keeps the unpivot inside generated code.
    """
    fields = df.schema.fields
    projected = df.select(
        *[_col(k) for k in keys],
        *[value_of(column(df, i), fields[i].dataType).alias(f"_v{i}") for i in positions],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i).cast("long").alias("position"),
                F.lit(shown_name(fields[i])).alias("column_name"),
                F.col(f"_v{i}").alias("value"),
            )
            for i in positions
        ]
    )
    return projected.select(*[_col(k) for k in keys], F.inline(cells))


def numeric_long(
    df: DataFrame,
    keys: Sequence[str] = (),
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """``keys..., position, column_name, value double`` for numeric columns.

    NaN becomes NULL; infinities are kept as values.
    """
    if positions is None:
        positions = [i for i, _ in numeric_fields(df.schema)]
    schema = long_schema(df.schema, keys, positions, T.DoubleType())
    if not positions:
        return df.sparkSession.createDataFrame([], schema)
    return _cells(
        df, keys, positions, lambda c, dt: nan_to_null(c.cast("double"), T.DoubleType())
    )


def categorical_long(
    df: DataFrame,
    keys: Sequence[str] = (),
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """``keys..., position, column_name, value string`` for categorical columns."""
    if positions is None:
        positions = categorical_positions(df)
    if not positions:
        return df.sparkSession.createDataFrame(
            [], long_schema(df.schema, keys, positions, T.StringType())
        )
    return _cells(df, keys, positions, lambda c, dt: as_text(c, dt))


def long_schema(
    schema: T.StructType, keys: Sequence[str], positions, value_type: T.DataType
) -> T.StructType:
    """Schema of a long form, used for typed empty results."""
    by_name = {f.name: f for f in schema.fields}
    return T.StructType(
        [T.StructField(k, by_name[k].dataType, True) for k in keys]
        + [
            T.StructField("position", T.LongType(), True),
            T.StructField("column_name", T.StringType(), True),
            T.StructField("value", value_type, True),
        ]
    )
