"""A dataset delivered as a folder of CSV files with one header, as tools export large tables.

Every file is parsed once, by position, into a stored table of text columns; each
record keeps the file it came from. File checks, type inference and profiling all
read that table. No file is held as one value: Spark's reader goes through it
record by record, and encoding is checked line by line.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize, shared_folder
from tableprof.functions import csvtext
from tableprof.functions.types import NAME_METADATA_KEY
from tableprof.operators.inference import infer_column_types
from tableprof.plans import report
from tableprof.sources import reports as store_io

#: Files whose first records are sent to every task; those of more are joined by a shuffle.
BROADCAST_FILES = 1_000_000


@dataclass(frozen=True)
class CsvFolder:
    """``files`` has a row for each file, and ``records`` the data records of all of them."""

    files: DataFrame
    records: DataFrame

    def readable(self) -> bool:
        """Whether there is a file, and every file passed its checks."""
        return self.files.count() > 0 and self.files.where("status = 'unreadable'").isEmpty()


def _parsed(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """All records as ``file, at, n_fields, cells``, headers included, and the first header's width."""
    reader = spark.read.options(header=False, multiLine=True, escape='"', mode="PERMISSIVE", maxCharsPerColumn=-1)
    width = len(reader.csv(path).columns)
    names = [f"c{i}" for i in range(width)]
    schema = ", ".join([f"{name} string" for name in names] + ["broken string"])
    table = reader.option("columnNameOfCorruptRecord", "broken").schema(schema).csv(path)
    return (
        table.select(
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("at"),  # a file's records stay in order in one task
            F.size(csvtext.fields(F.col("broken"))).alias("n_fields"),  # null when it's as wide as the header
            F.array(*names).alias("cells"),
        ),
        width,
    )


def read_folder(spark: SparkSession, path: str) -> CsvFolder:
    """Parse and check the CSV files under ``path``.

    ``files``: ``path, n_rows, n_overlong_rows, n_bad_utf8_lines, status``. A file
    is ``unreadable`` if its header differs from that of the first file, a record
    has more fields than the header or a line isn't valid UTF-8; else ``empty``
    without records; else ``ok``. ``records`` holds text columns ``c0``, ``c1``,
    ... that are reported by the header's names, repaired where blank or repeated,
    and ``source_file``. Short records end in nulls. Files of zero bytes are left out.
    """
    parsed, width = _parsed(spark, path)
    if not width:
        none = spark.createDataFrame([], "path string, n_rows long, n_overlong_rows long, n_bad_utf8_lines long, status string")
        return CsvFolder(none, spark.createDataFrame([], "source_file string"))
    stored = shared_folder(spark, "csv-folder")
    parsed.write.parquet(stored)
    parsed = spark.read.parquet(stored)
    heads = parsed.groupBy("file").agg(
        F.min("at").alias("at"),
        F.min_by("cells", "at").alias("header"),
        (F.count("*") - 1).alias("n_rows"),
        F.count_if(F.col("n_fields") > width).alias("n_overlong_rows"),
    )
    header = F.transform("header", lambda name, i: F.when(i == 0, F.ltrim(name, F.lit(csvtext.BYTE_ORDER_MARK))).otherwise(name))
    heads = materialize(heads.withColumn("header", F.transform(header, lambda name: F.coalesce(name, F.lit("")))))
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    encoding = lines.groupBy("file").agg(F.count_if(~F.is_valid_utf8("value")).alias("n_bad_utf8_lines"))
    names = heads.orderBy("file").first()["header"]
    broken = (F.col("n_overlong_rows") > 0) | (F.col("n_bad_utf8_lines") > 0) | (F.col("header") != F.lit(names))
    files = materialize(
        heads.join(encoding, "file").select(
            F.col("file").alias("path"),
            "n_rows",
            "n_overlong_rows",
            "n_bad_utf8_lines",
            F.when(broken, "unreadable").when(F.col("n_rows") == 0, "empty").otherwise("ok").alias("status"),
        )
    )
    first = heads.select("at")
    first = F.broadcast(first) if heads.count() <= BROADCAST_FILES else first
    columns = [
        F.get("cells", F.lit(i)).alias(f"c{i}", metadata={NAME_METADATA_KEY: name})
        for i, name in enumerate(csvtext.repair_names(names))
    ]
    records = parsed.join(first, "at", "left_anti").select(*columns, F.col("file").alias("source_file"))
    return CsvFolder(files, records)


def profile_csv_folder(
    spark: SparkSession, path: str, store: str, report_id: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Profile the CSV files under ``path`` as one dataset and append one report to ``store``.

    Returns :func:`report.column_figures` of the dataset. Types are inferred from
    the values of all files. If any file is unreadable nothing is stored and no
    rows are returned; :func:`read_folder` tells which file it is.
    """
    folder = read_folder(spark, path)
    typed = infer_column_types(folder.records.drop("source_file"))
    if not folder.readable():
        none = report.build_reports(report.table_inputs(typed.limit(0)))
        return report.column_figures(none, []).limit(0)
    built = materialize(report.build_reports(report.table_inputs(typed)))
    name = path.rstrip("/").rsplit("/", 1)[-1]
    content = report.as_stored(built, []).select(F.lit(name).alias("filename"), "analysis", "visualizations")
    store_io.save_report(content, store, report_id, at)
    return report.column_figures(built, [])
