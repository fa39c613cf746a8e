"""Queries over the history of saved reports.

All of these are aggregations rather than windows over a file name, so a
file name saved very many times does not put all its reports in one task.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprof.functions.types import as_text
from tableprof.sources.reports import CHART_FIELDS, REPORT_COLUMNS

LIST_LIMIT = 100

# Task-side functions of this module travel with the job, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_reports(reports: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """The ``limit`` newest reports, newest first (ties by id), with ``position`` 1..

    Spark plans the sort and limit as a top-k per task, so only ``limit``
    rows per task reach the final ordering.
    """
    newest = reports.orderBy(F.desc("timestamp"), F.asc("id")).limit(limit)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("timestamp"), F.asc("id"))
    return newest.select(F.row_number().over(w).cast("long").alias("position"), *REPORT_COLUMNS)


def get_report(reports: DataFrame, report_id: str) -> DataFrame:
    """The stored row with exactly this id, or no row; the filter reaches the scan."""
    return reports.where(F.col("id") == F.lit(report_id))


def _newest_first_key() -> F.Column:
    """Orders reports newest first, then by id, under ``min``."""
    text = as_text(F.col("timestamp"), T.TimestampNTZType())
    backwards = F.translate(text, "0123456789", "9876543210")  # text of a fixed width, so later times sort first
    return F.struct(backwards.alias("k"), F.col("id").alias("id"), F.col("timestamp").alias("timestamp"))


def latest_report_per_file(reports: DataFrame) -> DataFrame:
    """``filename, id, timestamp, n_reports``: each file name's newest report."""
    grouped = reports.groupBy("filename").agg(
        F.min(_newest_first_key()).alias("_first"), F.count(F.lit(1)).alias("n_reports")
    )
    return grouped.select(
        "filename",
        F.col("_first.id").alias("id"),
        F.col("_first.timestamp").alias("timestamp"),
        "n_reports",
    )


def content_key(reports: DataFrame) -> F.Column:
    """A digest per content field (filename, analysis, each chart); NULL stays NULL.

    Grouping by fixed-size digests instead of the long chart texts keeps
    the shuffle small.
    """
    parts = [F.sha2(F.col("filename"), 256), F.sha2(F.col("analysis"), 256)]
    parts += [F.sha2(F.col(f"visualizations.{n}"), 256) for n in CHART_FIELDS]
    parts.append(F.col("visualizations").isNull())
    return F.struct(*parts)


def repeated_reports(reports: DataFrame) -> DataFrame:
    """Groups of two or more reports with identical content.

    ``first_id, filename, n_reports, first_timestamp, last_timestamp``;
    the first report is the earliest, ties by smallest id.
    """
    grouped = reports.groupBy(content_key(reports).alias("_key")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min(F.struct("timestamp", "id", "filename")).alias("_first"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return grouped.where(F.col("n_reports") >= 2).select(
        F.col("_first.id").alias("first_id"),
        F.col("_first.filename").alias("filename"),
        "n_reports",
        F.col("_first.timestamp").alias("first_timestamp"),
        "last_timestamp",
    )


FLAT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("path", T.ArrayType(T.StringType(), True), True),
        T.StructField("value_num", T.DoubleType(), True),
        T.StructField("value_text", T.StringType(), True),
        T.StructField("value_bool", T.BooleanType(), True),
    ]
)


def _leaves(node, path, out):
    if isinstance(node, dict):
        for key, value in node.items():
            _leaves(value, path + [key], out)
    elif isinstance(node, list):
        for index, value in enumerate(node):
            _leaves(value, path + [str(index)], out)
    elif isinstance(node, bool):
        out.append((path, None, None, node))
    elif isinstance(node, (int, float)):
        out.append((path, float(node), None, None))
    elif isinstance(node, str):
        out.append((path, None, node, None))
    else:
        out.append((path, None, None, None))


def _flatten_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for rid, doc in zip(batch["id"], batch["analysis"]):
            if doc is None:
                continue
            leaves: list = []
            _leaves(json.loads(doc), [], leaves)
            rows.extend((rid, p, num, text, flag) for p, num, text, flag in leaves)
        yield pd.DataFrame(rows, columns=[f.name for f in FLAT_SCHEMA.fields])


def analysis_leaves(reports: DataFrame) -> DataFrame:
    """One row per report and leaf of its ``analysis`` JSON document.

    ``path`` lists the keys from the root (array indexes as text). A number
    leaf fills ``value_num``, a string ``value_text``, a boolean
    ``value_bool``; a null leaf leaves all three NULL. Empty objects and
    arrays give no row, and a key repeated within an object keeps its last
    value. Documents are parsed in Arrow batches inside the tasks that
    read them; Spark has no built-in way to walk JSON of unknown shape.
    """
    return reports.select("id", "analysis").mapInPandas(_flatten_batches, FLAT_SCHEMA)


def report_changes(reports: DataFrame) -> DataFrame:
    """Figures that differ between each file name's newest and previous report.

    ``filename, path, previous_id, latest_id, previous_text, latest_text,
    previous_num, latest_num``: one row per leaf path whose value changed,
    appeared or disappeared. The two reports are picked with aggregations
    (newest first, ties by id), so a file name saved very often does not
    gather its reports in one task; only the two chosen documents are
    flattened.
    """
    latest = reports.groupBy("filename").agg(F.min(_newest_first_key()).alias("_k")).select(
        "filename", F.col("_k.id").alias("latest_id")
    )
    rest = reports.join(latest.withColumnRenamed("latest_id", "id"), ["filename", "id"], "left_anti")
    previous = rest.groupBy("filename").agg(F.min(_newest_first_key()).alias("_k")).select(
        "filename", F.col("_k.id").alias("previous_id")
    )
    pairs = latest.join(previous, "filename")
    chosen = reports.join(
        pairs.select(F.col("latest_id").alias("id")).unionByName(pairs.select(F.col("previous_id").alias("id"))),
        "id",
        "left_semi",
    )
    text = F.coalesce(
        F.col("value_text"), F.col("value_num").cast("string"), F.col("value_bool").cast("string")
    )
    leaves = analysis_leaves(chosen).select("id", "path", text.alias("text"), F.col("value_num").alias("num"))
    new = leaves.join(pairs, leaves["id"] == pairs["latest_id"]).select(
        "filename", "path", F.col("text").alias("latest_text"), F.col("num").alias("latest_num")
    )
    old = leaves.join(pairs, leaves["id"] == pairs["previous_id"]).select(
        "filename", "path", F.col("text").alias("previous_text"), F.col("num").alias("previous_num")
    )
    # A leaf that exists on one side only also counts as a change.
    present = F.struct(F.col("latest_text"), F.col("latest_num").isNotNull())
    before = F.struct(F.col("previous_text"), F.col("previous_num").isNotNull())
    changed = new.join(old, ["filename", "path"], "full_outer").where(~present.eqNullSafe(before))
    return changed.join(pairs, "filename").select(
        "filename", "path", "previous_id", "latest_id",
        "previous_text", "latest_text", "previous_num", "latest_num",
    )
