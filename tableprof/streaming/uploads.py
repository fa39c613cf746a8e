"""Profiling uploads as they arrive, read as a stream.

Kept uploads are read from the ``upload_blobs`` table folder as a file
stream. Every micro-batch is joined to the upload log for file names and
handed to the same profiling as the batch job, inside ``foreachBatch``.
Writes are idempotent per upload (derived report ids, outcomes skipped when
already recorded), and the stream's checkpoint records which input files
are done, so a restart neither repeats nor skips a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.checkpoint import shared_folder
from tableprof.plans.ingest import OUTCOME_SCHEMA, _store_batch
from tableprof.sources.tables import read_table
from tableprof.streaming.profiles import table_stream


def stream_upload_reports(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Drain the stream of kept uploads; return every file's outcome row.

    ``state_dir`` holds the stream checkpoint, the report store
    (``reports``) and the outcome table (``outcomes``); pass the same folder
    again to resume.
    """
    root = (state_dir or shared_folder(spark, "upload-stream")).rstrip("/")
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", "path")

    def handle(batch: DataFrame, epoch: int) -> None:
        files = batch.select("upload_id", "content").join(uploads, "upload_id", "left")
        _store_batch(batch.sparkSession, files, root)

    query = (
        table_stream(spark, data_dir, "upload_blobs")
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{root}/outcomes")
