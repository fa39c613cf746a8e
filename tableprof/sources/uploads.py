"""Uploaded files: screening, validation and CSV parsing.

Uploads are logged in a table (``upload_id, path, length, ...``) and the
kept files' bytes sit in another (``upload_id, content``). Everything here
works on those tables directly, one file per row, so thousands of files are
checked and parsed in parallel in a handful of stages:

1. :func:`screen` decides from name and size alone, before any parsing;
2. :func:`validate` checks bytes (UTF-8 per line, before any decoding) and
   record widths, and classifies each file ``ok``, ``empty`` or
   ``unreadable``;
3. :func:`record_rows` fans each readable file out into one row per CSV
   record; :func:`header_names` and :func:`cells` build on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprof.functions import csvtext

#: Largest accepted upload, in bytes (50 MiB).
MAX_UPLOAD_BYTES = 52_428_800


def suffix_ok(path) -> F.Column:
    """Name ends in ``.csv`` in any letter case; nothing is trimmed."""
    return F.endswith(F.lower(path), F.lit(".csv"))


def screen(uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """``upload_id, path, length, accepted, reason`` for every logged upload.

    ``reason`` is ``suffix`` for a name that does not end in ``.csv``, else
    ``size`` when longer than ``max_bytes``, else NULL (accepted).
    """
    reason = F.when(~F.coalesce(suffix_ok(F.col("path")), F.lit(False)), F.lit("suffix")).when(
        F.col("length") > F.lit(max_bytes), F.lit("size")
    )
    return uploads.select(
        "upload_id", "path", "length", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def screening_summary(uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """``outcome, n_files, n_bytes`` per outcome: ``accepted``, ``suffix`` or ``size``."""
    screened = screen(uploads, max_bytes)
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return screened.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def spread_files(blobs: DataFrame) -> DataFrame:
    """Spread files over tasks by ``upload_id``.

    Parsing is CPU-bound and happens one file per row; however many parts a
    stored table is read in, all its rows may lie in one of them.
    """
    return blobs.repartition(int(blobs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "upload_id")


def parsed_files(blobs: DataFrame) -> DataFrame:
    """Per file: byte checks plus its CSV records when the bytes are readable.

    ``upload_id, n_bytes, n_bad_utf8_lines, records`` where ``records`` is
    NULL for empty or invalid content and otherwise the non-blank records,
    the first being the header.
    """
    blobs = spread_files(blobs)
    content = F.col("content")
    bad = csvtext.bad_utf8_lines(content)
    readable = (F.octet_length(content) > 0) & (F.col("n_bad_utf8_lines") == 0)
    return blobs.select(
        "upload_id",
        F.octet_length(content).cast("long").alias("n_bytes"),
        bad.cast("long").alias("n_bad_utf8_lines"),
        content,
    ).select(
        "upload_id",
        "n_bytes",
        "n_bad_utf8_lines",
        F.when(readable, csvtext.records(csvtext.decoded_text(content))).alias("records"),
    )


def record_rows(files: DataFrame) -> DataFrame:
    """One row per record of each readable file.

    ``upload_id, record, fields, n_fields, n_columns``: ``record`` 0 is the
    header, data records count from 1; ``n_columns`` is the header's width.
    """
    with_width = files.where(F.col("records").isNotNull()).select(
        "upload_id",
        F.when(F.size("records") > 0, F.size(csvtext.fields(F.col("records")[0])))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("n_columns"),
        "records",
    )
    rows = with_width.select(
        "upload_id", "n_columns", F.posexplode("records").alias("record", "text")
    )
    return rows.select(
        "upload_id",
        F.col("record").cast("long").alias("record"),
        csvtext.fields(F.col("text")).alias("fields"),
        "n_columns",
    ).withColumn("n_fields", F.size("fields").cast("long"))


def validate(blobs: DataFrame) -> DataFrame:
    """``upload_id, n_rows, n_overlong_rows, n_bad_utf8_lines, status`` per file.

    ``unreadable`` for zero bytes, any line with invalid UTF-8 or any record
    wider than the header; else ``empty`` without data records; else ``ok``.
    Short records are fine. Record counts are NULL when the bytes could not
    be read.
    """
    files = parsed_files(blobs)
    return validation_of(files, record_rows(files))


def validation_of(files: DataFrame, rows: DataFrame) -> DataFrame:
    data = F.col("record") > 0
    counts = rows.groupBy("upload_id").agg(
        F.count_if(data).alias("n_rows"),
        F.count_if(data & (F.col("n_fields") > F.col("n_columns"))).alias("n_overlong_rows"),
        F.first("n_columns").alias("n_columns"),
    )
    readable = F.col("records").isNotNull()
    joined = files.join(counts, "upload_id", "left")
    n_rows = F.when(readable, F.coalesce(F.col("n_rows"), F.lit(0))).cast("long")
    n_over = F.when(readable, F.coalesce(F.col("n_overlong_rows"), F.lit(0))).cast("long")
    status = (
        F.when(~readable | (n_over > 0), F.lit("unreadable"))
        .when(n_rows == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "upload_id",
        n_rows.alias("n_rows"),
        n_over.alias("n_overlong_rows"),
        "n_bad_utf8_lines",
        status.alias("status"),
        F.when(readable, F.coalesce(F.col("n_columns"), F.lit(0))).cast("long").alias("n_columns"),
    )


def header_names(rows: DataFrame) -> DataFrame:
    """``upload_id, position, raw_name, column_name`` from each header record.

    Blank and repeated names are repaired as :func:`csvtext.repaired_names` says.
    """
    header = rows.where(F.col("record") == 0)
    both = F.transform(
        csvtext.repaired_names(F.col("fields")),
        lambda name, i: F.struct(F.get("fields", i).alias("raw_name"), name.alias("column_name")),
    )
    named = header.select("upload_id", F.posexplode(both).alias("position", "names"))
    return named.select("upload_id", F.col("position").cast("long").alias("position"), "names.raw_name", "names.column_name")


def cells(rows: DataFrame, ok_files: DataFrame) -> DataFrame:
    """``upload_id, record, position, value`` for every data cell of ok files.

    ``ok_files`` holds the ``upload_id`` of files whose status is ``ok``.
    Short records get NULL for their missing positions.
    """
    data = rows.where(F.col("record") > 0).join(ok_files.select("upload_id"), "upload_id", "left_semi")
    exploded = data.select(
        "upload_id",
        "record",
        "fields",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_columns") - 1)).alias("position"),
    )
    return exploded.select(
        "upload_id",
        "record",
        "position",
        F.try_element_at(F.col("fields"), (F.col("position") + 1).cast("int")).alias("value"),
    )
