"""Profiles kept up to date while rows stream in.

Each job reads a table folder as a file stream, keeps a streaming
aggregation whose state lives in the checkpoint folder, and writes the
complete current result on every micro-batch with ``foreachBatch``
(overwriting the previous snapshot, so replaying a batch after a failure
writes the same thing). A restart with the same ``state_dir`` resumes from
the checkpoint: no file is read twice and none is skipped. The result is
then read back from the latest snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.checkpoint import shared_folder
from tableprof.functions.missing import is_missing
from tableprof.functions.numbers import null_if_nan, percent, round_half_even
from tableprof.functions.types import as_text, numeric_fields
from tableprof.operators.categorical import rank_counts
from tableprof.operators.columns import column, numeric_long
from tableprof.sources.tables import read_table, table_path

TABLE = "measurements"
#: Categorical columns whose frequencies are tracked while streaming.
TRACKED_COLUMNS = ("station", "firmware", "status", "local_date", "is_heated")
TOP_K = 10


def table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """The Parquet files of one table in ``data_dir`` as a stream.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from ``data_dir`` with a file-name
    filter. ``files_per_batch`` bounds each micro-batch; without
    it a batch takes all files there are.
    """
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def drain(aggregated: DataFrame, state_dir: str) -> DataFrame:
    """Run a streaming aggregation over everything available; return its result.

    ``state_dir`` holds the checkpoint (progress and aggregation state) and the
    latest snapshot of the result.
    """
    spark = aggregated.sparkSession
    snapshot = f"{state_dir.rstrip('/')}/snapshot"

    def write_snapshot(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot)

    query = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(snapshot)


def _state(spark: SparkSession, state_dir: str | None, purpose: str) -> str:
    return state_dir or shared_folder(spark, purpose)


def streaming_null_profile(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """``column_name, n_rows, null_count, null_pct`` for every column, streamed."""
    stream = table_stream(spark, data_dir, TABLE, files_per_batch)
    fields = stream.schema.fields
    totals = stream.groupBy().agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(column(stream, i), f.dataType)).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    result = drain(totals, _state(spark, state_dir, "stream-nulls"))
    cells = F.array(
        *[
            F.struct(F.lit(i).cast("long").alias("position"), F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, f in enumerate(fields)
        ]
    )
    return (
        result.select("n_rows", F.inline(cells))
        .orderBy("position")
        .select(
            "column_name",
            "n_rows",
            "null_count",
            round_half_even(percent(F.col("null_count"), F.col("n_rows")), 2).alias("null_pct"),
        )
    )


def streaming_moments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """``column_name, count, mean, std, min, max`` per numeric column, streamed."""
    stream = table_stream(spark, data_dir, TABLE, files_per_batch)
    positions = [i for i, _ in numeric_fields(stream.schema)]
    long = numeric_long(stream, positions=positions)
    v = F.col("value")
    moments = long.groupBy("position", "column_name").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    result = drain(moments, _state(spark, state_dir, "stream-moments"))
    return result.orderBy("position").select(
        "column_name", "count", null_if_nan(F.col("mean")).alias("mean"),
        null_if_nan(F.col("std")).alias("std"), "min", "max",
    )


def _tracked_counts(stream: DataFrame, tracked: Sequence[str]) -> DataFrame:
    fields = {f.name: (i, f) for i, f in enumerate(stream.schema.fields)}
    chosen = [(k, name) for k, name in enumerate(tracked) if name in fields]
    texts = stream.select(
        *[as_text(column(stream, fields[name][0]), fields[name][1].dataType).alias(f"t{k}") for k, name in chosen]
    )
    cells = F.array(
        *[
            F.struct(F.lit(k).cast("long").alias("slot"), F.lit(name).alias("column_name"), F.col(f"t{k}").alias("value"))
            for k, name in chosen
        ]
    )
    long = texts.select(F.inline(cells)).where(F.col("value").isNotNull())
    return long.groupBy("slot", "column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))


def streaming_value_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None,
    tracked: Sequence[str] = TRACKED_COLUMNS, files_per_batch: int | None = None,
) -> DataFrame:
    """``column_name, value, frequency`` for the tracked columns, streamed."""
    stream = table_stream(spark, data_dir, TABLE, files_per_batch)
    result = drain(_tracked_counts(stream, tracked), _state(spark, state_dir, "stream-counts"))
    return result.select("column_name", "value", "frequency")


def streaming_top_values(
    spark: SparkSession, data_dir: str, state_dir: str | None = None,
    tracked: Sequence[str] = TRACKED_COLUMNS, k: int = TOP_K, files_per_batch: int | None = None,
) -> DataFrame:
    """``column_name, rank, value, frequency``: the tracked columns' top values, streamed."""
    stream = table_stream(spark, data_dir, TABLE, files_per_batch)
    counts = drain(_tracked_counts(stream, tracked), _state(spark, state_dir, "stream-top"))
    return rank_counts(counts, ["slot", "column_name"], k).orderBy("slot", "rank").drop("slot")
