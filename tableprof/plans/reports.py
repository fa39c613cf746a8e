"""Jobs over the store of saved profile reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.checkpoint import shared_folder
from tableprof.operators import history, pages
from tableprof.sources import reports as store
from tableprof.sources.files import write_files
from tableprof.sources.tables import read_table

TABLE = "reports"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def list_reports(spark: SparkSession, data_dir: str, limit: int = history.LIST_LIMIT) -> DataFrame:
    """The history page: newest reports first."""
    return history.list_reports(load(spark, data_dir), limit)


def get_report(spark: SparkSession, data_dir: str, report_id: str | None = None) -> DataFrame:
    """One report by id. Without an id, the smallest stored id is fetched."""
    reports = load(spark, data_dir)
    if report_id is None:
        first = reports.agg(F.min("id").alias("id")).first()
        report_id = first["id"] if first else None
    return history.get_report(reports, report_id or "")


def latest_report_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_report_per_file(load(spark, data_dir))


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.repeated_reports(load(spark, data_dir))


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between each file's newest and previous stored report."""
    return history.report_changes(load(spark, data_dir))


def report_analysis_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.analysis_leaves(load(spark, data_dir))


def export_report_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every stored report as a web page, written to ``folder`` as ``<id>.html``.

    The pages are also returned, with their headline figures. Without ``folder``
    they go to a new shared folder; a rerun replaces the pages of the same ids.
    """
    written = pages.report_pages(load(spark, data_dir))
    names = written.select(F.concat(F.url_encode("id"), F.lit(".html")).alias("name"), F.col("page").alias("content"))
    write_files(names, folder or shared_folder(spark, "report-pages"))
    return written


def save_report(
    spark: SparkSession,
    data_dir: str,
    source_id: str | None = None,
    report_id: str | None = None,
    at: dt.datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Save a copy of a stored report's content as a new report; read the store back.

    A new store (a shared folder of its own by default) starts as a copy of the
    existing reports; a store that is there already just gets the new report.
    Without ``source_id`` the newest report is copied; without ``report_id``
    and ``at`` a random id and the current UTC time are used.
    """
    reports = load(spark, data_dir)
    target = store_dir or shared_folder(spark, "report-store")
    if store_dir is None or not store.exists(spark, target):
        store.append(reports, target)
    if source_id is None:
        newest = history.list_reports(reports, 1).select("id").first()
        source_id = newest["id"] if newest else None
    content = reports.where(F.col("id") == F.lit(source_id))
    store.save_report(content, target, report_id, at)
    return store.read_store(spark, target)
