"""Column classes and type labels.

Every column falls into one of three classes that decide which analyses
see it:

* numeric: integer, floating and decimal columns (booleans excluded);
* categorical: strings, dates and timestamps, and booleans that hold a null;
* neither: booleans without nulls, nested and binary columns.

The type label mirrors what a pandas reader reports for the same data:
integers become ``float64`` once they hold a null, booleans become
``object`` once they hold a null, and nested types are ``other``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Field metadata key under which a column may carry an explicit label,
#: e.g. ``uint64`` for unsigned integers held as ``decimal(20,0)``.
LABEL_METADATA_KEY = "dtype_label"
#: Field metadata key with the name a column is reported by, where Spark needs another one.
NAME_METADATA_KEY = "column_name"


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_TEXTUAL = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)


def shown_name(field: T.StructField) -> str:
    """The name that results report a column by."""
    return (field.metadata or {}).get(NAME_METADATA_KEY, field.name)


def name_metadata(field: T.StructField) -> dict[str, str]:
    """Metadata for a column made from ``field`` that keeps the name it's reported by."""
    return {NAME_METADATA_KEY: shown_name(field)} if shown_name(field) != field.name else {}


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, _INTEGRAL + _FRACTIONAL)


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, _INTEGRAL)


def is_textual(dt: T.DataType) -> bool:
    return isinstance(dt, _TEXTUAL)


def is_boolean(dt: T.DataType) -> bool:
    return isinstance(dt, T.BooleanType)


def numeric_fields(schema: T.StructType) -> list[tuple[int, T.StructField]]:
    """Numeric fields with their 0-based position, in schema order."""
    return [(i, f) for i, f in enumerate(schema.fields) if is_numeric(f.dataType)]


def label_for(field: T.StructField, has_null: bool) -> str:
    """Type label of one field given whether its data holds a null."""
    explicit = (field.metadata or {}).get(LABEL_METADATA_KEY)
    if explicit:
        return explicit
    dt = field.dataType
    if is_integral(dt):
        return "float64" if has_null else "int64"
    if isinstance(dt, _FRACTIONAL):
        return "float64"
    if is_boolean(dt):
        return "object" if has_null else "bool"
    if is_textual(dt):
        return "object"
    return "other"


def label_expr(field: T.StructField, has_null: Column) -> Column:
    """Type label as a column expression of a boolean ``has_null`` column."""
    explicit = (field.metadata or {}).get(LABEL_METADATA_KEY)
    if explicit:
        return F.lit(explicit)
    dt = field.dataType
    if is_integral(dt):
        return F.when(has_null, F.lit("float64")).otherwise(F.lit("int64"))
    if is_boolean(dt):
        return F.when(has_null, F.lit("object")).otherwise(F.lit("bool"))
    return F.lit(label_for(field, False))


def categorical_candidate(field: T.StructField) -> bool:
    """Textual columns are always categorical; booleans only with nulls."""
    return is_textual(field.dataType) or is_boolean(field.dataType)


def as_text(c: Column, dt: T.DataType) -> Column:
    """Render a categorical cell as the text that is counted and compared.

    Timestamps use six fraction digits, dates ``yyyy-MM-dd`` and booleans
    ``True`` / ``False``; strings are unchanged.
    """
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        # the plain text of a time without zone never passes through the session's zone
        text = c.cast("string")
        fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise("")
        return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0"))
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if is_boolean(dt):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")
