"""Profiles of all tables of a database in one run.

Tables of different columns share one long form keyed by table, so that each
section of the report is computed once for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize, shared_folder
from tableprof.plans import report
from tableprof.sources import reports as store
from tableprof.sources.tables import read_table

TABLES = (
    "region nation customer supplier part orders lineitem events documents embeddings pages benchmark labels"
    " conversations measurements survey_raw uploads upload_blobs reports"
).split()
KEY = "table_name"


def database_inputs(tables: dict[str, DataFrame]) -> report.ProfileInputs:
    """The report inputs of several tables, keyed by ``table_name``."""
    inputs = {name: report.table_inputs(df) for name, df in tables.items()}

    def stacked(part: str) -> DataFrame:
        parts = [getattr(own, part).drop(*own.keys).select(F.lit(name).alias(KEY), "*") for name, own in inputs.items()]
        return reduce(DataFrame.unionByName, parts)

    facts, correlations, bands = (materialize(stacked(part)) for part in ("facts", "correlations", "missingness"))
    return report.ProfileInputs([KEY], facts, stacked("numeric"), stacked("text"), correlations, bands)


def profile_tables(tables: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Append one report for each table to the store; returns :func:`report.column_figures` keyed by ``table_name``."""
    built = materialize(report.build_reports(database_inputs(tables)))
    run, now = store.new_report_id(), store.utc_now()
    ids = F.md5(F.concat(F.lit(run), F.col(KEY)))  # fixed for this run, so a repeated task gives the same ids
    stored = report.as_stored(built, [KEY]).select(
        F.regexp_replace(ids, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5").alias("id"),
        F.col(KEY).alias("filename"),
        store.time_literal(now).alias("timestamp"),
        "analysis",
        "visualizations",
    )
    store.append(stored, store_dir)
    return report.column_figures(built, [KEY])


def profile_all_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, tables: Sequence[str] = TABLES
) -> DataFrame:
    """Profile every table of the folder; reports go to ``store_dir`` or a new shared folder."""
    frames = {name: read_table(spark, data_dir, name) for name in tables}
    return profile_tables(frames, store_dir or shared_folder(spark, "report-store"))
