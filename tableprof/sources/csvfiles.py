"""CSV files by path: scan, validate and profile them as the upload route does.

``csv_scan`` uses Spark's own CSV reader, so a large file without quoted line
breaks (``multiline=False``) is split across tasks. Validation reads the
files' bytes (``binaryFile``) and applies the same checks as for uploads kept
in a table, so both paths agree on what is readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprof.functions.csvtext import BYTE_ORDER_MARK, repair_names
from tableprof.sources import uploads as up


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``upload_id, path, length, content`` for the files under ``path``.

    ``upload_id`` numbers the files by path. Spark's file listing skips
    zero-byte files and names starting with ``_`` or ``.``.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", "content")
    return files.withColumn("upload_id", F.xxhash64("path")).select("upload_id", "path", "length", "content")


def validate_dataset(spark: SparkSession, path: str) -> DataFrame:
    """``path, n_rows, n_overlong_rows, n_bad_utf8_lines, status`` per file.

    A path that lists no file at all gives one ``unreadable`` row.
    """
    files = read_files(spark, path)
    checked = up.validate(files.select("upload_id", "content")).join(
        files.select("upload_id", "path"), "upload_id"
    )
    out = checked.select("path", "n_rows", "n_overlong_rows", "n_bad_utf8_lines", "status")
    if out.limit(1).count() == 0:
        return spark.range(1).select(
            F.lit(path).alias("path"),
            F.lit(None).cast("long").alias("n_rows"),
            F.lit(None).cast("long").alias("n_overlong_rows"),
            F.lit(0).cast("long").alias("n_bad_utf8_lines"),
            F.lit("unreadable").alias("status"),
        )
    return out


def csv_scan(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """All-string table of a CSV file (or folder of files with one header).

    Fields may be quoted with ``""`` for a quote; with ``multiline`` a quoted
    field may hold line breaks (such files are read one task per file).
    Blank lines are skipped and short records padded with NULL. Column names
    are the header's, repaired: blank names become ``Unnamed: i`` and repeats
    get ``.1``, ``.2``.
    """
    reader = (
        spark.read.option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )
    first = reader.option("header", False).csv(path).first()
    if first is None:
        return spark.createDataFrame([], T.StructType([]))
    raw = ["" if v is None else v for v in first]
    if raw and raw[0].startswith(BYTE_ORDER_MARK):
        raw[0] = raw[0][len(BYTE_ORDER_MARK):]
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(raw))])
    table = reader.option("header", True).schema(schema).csv(path)
    return table.toDF(*repair_names(raw))


def profile_csv(
    spark: SparkSession,
    path: str,
    store: str,
    max_bytes: int | None = None,
    report_id: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """The upload route for one CSV file, or files with one header: check, parse, profile and store.

    Returns ``path, status, n_rows, n_columns, report_id``; ``status`` is
    ``rejected`` (name or size), ``unreadable``, ``empty`` or ``ok``, and a
    report is appended to ``store`` only when it is ``ok``.
    """
    from tableprof.operators.columns import addressable
    from tableprof.operators.inference import infer_column_types
    from tableprof.plans import report
    from tableprof.sources import reports as store_io

    files = read_files(spark, path)
    listed = files.select("path", "length").first()
    name = listed["path"] if listed else path
    accepted = name.lower().endswith(".csv") and (max_bytes is None or (listed and listed["length"] <= max_bytes))
    status, n_rows, n_columns, rid = "rejected", None, None, None
    if accepted:
        check = validate_dataset(spark, path).agg(F.max("status").alias("status"), F.sum("n_rows").alias("n_rows")).first()
        status = check["status"]  # the last of ``empty``, ``ok`` and ``unreadable`` among all files
        if status == "ok":
            typed = infer_column_types(addressable(csv_scan(spark, path)))
            n_rows, n_columns = check["n_rows"], len(typed.columns)
            built = report.build_reports(report.table_inputs(typed))
            content = report.as_stored(built, ["dataset"]).select(
                F.lit(name.rsplit("/", 1)[-1]).alias("filename"), "analysis", "visualizations"
            )
            rid = store_io.save_report(content, store, report_id, at)
    return spark.range(1).select(
        F.lit(name).alias("path"),
        F.lit(status).alias("status"),
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(n_columns).cast("long").alias("n_columns"),
        F.lit(rid).cast("string").alias("report_id"),
    )
