"""The report store: an append-only Parquet table of saved profile reports.

Schema: ``id string, filename string, timestamp timestamp_ntz,
analysis string (JSON), visualizations struct<five chart fields: string>``.
Saving only ever appends files; existing rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHART_FIELDS = (
    "missing_values_heatmap",
    "correlation_heatmap",
    "histograms",
    "boxplots",
    "dtypes_distribution",
)

VISUALIZATIONS_TYPE = T.StructType([T.StructField(n, T.StringType(), True) for n in CHART_FIELDS])

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("filename", T.StringType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("analysis", T.StringType(), True),
        T.StructField("visualizations", VISUALIZATIONS_TYPE, True),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All stored reports (an empty store reads as no rows)."""
    return spark.read.schema(REPORT_SCHEMA).parquet(store)


def exists(spark: SparkSession, store: str) -> bool:
    """Whether there is a folder at ``store``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def append(reports: DataFrame, store: str) -> None:
    """Append report rows to the store without touching existing files."""
    reports.select(*REPORT_COLUMNS).write.mode("append").parquet(store)


def new_report_id() -> str:
    """A fresh random report id, made on the driver for each save.

    A literal rather than Spark's ``uuid()``, which would give a different id
    each time the same DataFrame is recomputed.
    """
    return str(uuid.uuid4())


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def time_literal(when: dt.datetime) -> F.Column:
    """A UTC wall-clock time as a ``timestamp_ntz`` literal, free of time zones."""
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def stamp(
    content: DataFrame, report_id: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Give report content (``filename, analysis, visualizations``) an id and time."""
    rid = report_id or new_report_id()
    when = at or utc_now()
    return content.select(
        F.lit(rid).alias("id"),
        "filename",
        time_literal(when).alias("timestamp"),
        "analysis",
        F.col("visualizations").cast(VISUALIZATIONS_TYPE).alias("visualizations"),
    )


def save_report(
    content: DataFrame,
    store: str,
    report_id: str | None = None,
    at: dt.datetime | None = None,
) -> str:
    """Append one report with a fresh id (or ``report_id``) and save time; return the id.

    Saving the same content twice gives two reports with different ids.
    """
    rid = report_id or new_report_id()
    append(stamp(content.limit(1), rid, at), store)
    return rid
