"""The upload route as batch and streaming jobs: screen, validate, parse,
profile and store a report for every readable CSV file.

Outcome of each file: ``rejected`` when its name does not end in ``.csv``
(any case), else its validation status (``unreadable``, ``empty`` or
``ok``); only ``ok`` files are profiled and get a stored report. Outcome
rows are ``upload_id, filename, status, n_rows, n_columns``.

Batch and stream jobs are restartable: report ids are derived from the
upload id, reports are written before outcomes, and a rerun skips files that
already have an outcome and never re-adds a report that is already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprof.checkpoint import materialize, partitioning_kept, shared_folder
from tableprof.plans import report
from tableprof.plans.uploads import parse, upload_inputs
from tableprof.sources import reports as store
from tableprof.sources.files import write_files
from tableprof.sources.tables import read_table
from tableprof.sources.uploads import suffix_ok

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("filename", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("n_columns", T.LongType(), True),
    ]
)


def derived_report_id(upload_id: F.Column) -> F.Column:
    """A UUID-formatted id fixed by the upload id, so a rerun writes the same id."""
    h = F.md5(F.concat(F.lit("tableprof-upload:"), upload_id.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def profile_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes and stored-form reports for ``files`` (``upload_id, path, content``).

    All cells of a file stay in the partition that parsed it, so its whole report
    is made there without a further shuffle.
    """
    with partitioning_kept(files.sparkSession):
        return _profile_files(files)


def _profile_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = files.where(F.coalesce(suffix_ok(F.col("path")), F.lit(False)))
    parsed = parse(accepted.select("upload_id", "content"))
    files = materialize(files.select("upload_id", "path"))  # without the contents, which are read only once
    status = F.when(~F.coalesce(suffix_ok(F.col("path")), F.lit(False)), F.lit("rejected")).otherwise(
        F.col("status")
    )
    ok = F.col("status") == "ok"
    outcomes = (
        files.select("upload_id", "path")
        .join(parsed.validation, "upload_id", "left")
        .withColumn("status", status)
        .select(
            "upload_id",
            F.col("path").alias("filename"),
            "status",
            F.when(ok, F.col("n_rows")).cast("long").alias("n_rows"),
            F.when(ok, F.col("n_columns")).cast("long").alias("n_columns"),
        )
    )
    built = materialize(report.build_reports(upload_inputs(parsed)))
    stored = report.as_stored(built, ["upload_id"]).join(
        files.select("upload_id", F.col("path").alias("filename")), "upload_id"
    )
    return outcomes, stored


def _kept_files(spark: SparkSession, data_dir: str) -> DataFrame:
    blobs = read_table(spark, data_dir, "upload_blobs")
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", "path")
    return blobs.join(uploads, "upload_id", "left")


def profile_csv_file(
    spark: SparkSession,
    data_dir: str,
    upload_id: int | None = None,
    store_dir: str | None = None,
    report_id: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Profile one kept upload and append its report (new id, UTC time) when ok.

    Without ``upload_id`` the smallest kept upload id is used; without
    ``store_dir`` reports go to a new shared folder.
    """
    files = _kept_files(spark, data_dir)
    if upload_id is None:
        upload_id = files.agg(F.min("upload_id")).first()[0]
    one = files.where(F.col("upload_id") == F.lit(upload_id))
    outcomes, stored = profile_files(one)
    target = store_dir or shared_folder(spark, "report-store")
    content = stored.select("filename", "analysis", "visualizations")
    if content.limit(1).count() > 0:
        store.save_report(content, target, report_id, at)
    return outcomes


def stage_files(kept: DataFrame, folder: str) -> DataFrame:
    """Write each upload's exact bytes as the file ``<upload_id>.csv`` and read the files back.

    Writing an upload again replaces its file. Returns ``upload_id, staged`` with
    the bytes as read from storage.
    """
    write_files(kept.select(F.concat("upload_id", F.lit(".csv")).alias("name"), "content"), folder)
    files = kept.sparkSession.read.format("binaryFile").load(folder)
    number = F.regexp_extract("path", r"(-?\d+)\.csv$", 1).cast("long")
    return files.select(number.alias("upload_id"), F.col("content").alias("staged"))


def _store_batch(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Profile ``files`` and append their reports, then their outcomes."""
    reports_dir, outcomes_dir = f"{root}/reports", f"{root}/outcomes"
    outcomes, stored = profile_files(files)
    if _exists(spark, outcomes_dir):
        done = spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_dir).select("upload_id")
        outcomes = outcomes.join(done, "upload_id", "left_anti")
    new_reports = stored.select(
        derived_report_id(F.col("upload_id")).alias("id"),
        "filename",
        store.time_literal(store.utc_now()).alias("timestamp"),
        "analysis",
        "visualizations",
    )
    if _exists(spark, reports_dir):
        have = store.read_store(spark, reports_dir).select("id")
        new_reports = new_reports.join(have, "id", "left_anti")
    store.append(new_reports, reports_dir)
    outcomes.write.mode("append").parquet(outcomes_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def profile_upload_batch(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile every kept upload; rerunning with the same ``store_dir`` resumes.

    Steps: write each pending upload's bytes as one file under
    ``store_dir/files``, read the files back, screen, validate, parse and
    profile them, append one report per ok file to ``store_dir/reports`` and
    one outcome row per file to ``store_dir/outcomes``. Returns all outcomes.
    """
    root = (store_dir or shared_folder(spark, "upload-batch")).rstrip("/")
    files_dir, outcomes_dir = f"{root}/files", f"{root}/outcomes"
    kept = _kept_files(spark, data_dir)
    if _exists(spark, outcomes_dir):
        done = spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_dir).select("upload_id")
        kept = kept.join(done, "upload_id", "left_anti")

    staged = stage_files(kept, files_dir)
    # Spark's file listing leaves out zero-byte files: those read as empty.
    files = kept.select("upload_id", "path").join(staged, "upload_id", "left").select(
        "upload_id", "path", F.coalesce(F.col("staged"), F.lit(b"")).alias("content")
    )
    _store_batch(spark, files, root)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_dir)
