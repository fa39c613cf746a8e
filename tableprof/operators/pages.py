"""Stored reports as self-contained web pages.

A stored analysis is a JSON document whose columns are only known when it is
read, so pages are written by Python inside tasks, one report at a time.
"""

from __future__ import annotations

import html
import json
import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprof.sources.reports import CHART_FIELDS

PAGE_SCHEMA = """
    id string, filename string, n_rows long, n_columns long, n_numeric long,
    memory_mb double, total_missing long, n_charts long, page string
"""
STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
#: Figures that reports saved by this library call differently.
OTHER_NAMES = {
    "25%": "p25",
    "50%": "p50",
    "75%": "p75",
    "count": "outlier_count",
    "percentage": "outlier_pct",
}
STYLE = (
    "body{font-family:sans-serif;margin:2em}table{border-collapse:collapse}td,th{border:1px solid #bbb;padding:.2em .6em}"
    "td{text-align:right}h1,th,pre{white-space:pre-wrap;text-align:left}img{max-width:100%}"
)


def shown(text: object) -> str:
    """``text`` as it reads, never as markup."""
    return html.escape(str(text)).replace("\r", "&#13;")


def number(value: object, decimals: int) -> str:
    if value is None or isinstance(value, float) and math.isnan(value):
        return "-"
    return f"{value:.{decimals}f}" if isinstance(value, (int, float)) else shown(value)


def _table(head: list[str], rows: list[tuple[str, list[str]]]) -> str:
    lines = ["".join(f"<th>{shown(h)}</th>" for h in head)]
    lines += [f"<th>{shown(name)}</th>" + "".join(f"<td>{cell}</td>" for cell in cells) for name, cells in rows]
    return "<table>" + "".join(f"<tr>{line}</tr>\n" for line in lines) + "</table>"


def _figures(section: dict | list | None) -> list[tuple[str, dict]]:
    """A section's columns with their figures, from a JSON object by name or a list."""
    if isinstance(section, dict):
        return list(section.items())
    return [(row["column_name"], row) for row in section or []]


def _figure(figures: dict, name: str) -> object:
    return figures.get(name, figures.get(OTHER_NAMES.get(name, name)))


def _columns(basic: dict) -> list[tuple[str, str, int, float | None]]:
    """Name, type, missing cells and their percentage of each column."""
    listed = basic.get("columns") or []
    if listed and isinstance(listed[0], dict):
        return [(c["column_name"], c["dtype"], c["null_count"], c["null_pct"]) for c in listed]
    types, counts, shares = (basic.get(k) or {} for k in ("dtypes", "null_counts", "null_percentages"))
    return [(name, types.get(name) or "-", counts.get(name) or 0, shares.get(name)) for name in listed]


def report_page(filename: str, analysis: str, charts: dict[str, str | None]) -> tuple:
    """``n_rows, n_columns, n_numeric, memory_mb, total_missing, n_charts, page`` of one report."""
    document = json.loads(analysis)
    basic = document.get("basic_info") or {}
    columns = _columns(basic)
    n_rows, n_columns = basic.get("shape") or (basic.get("n_rows"), basic.get("n_columns"))
    memory = (Decimal(basic.get("memory_usage") or 0) / 1048576).quantize(Decimal("0.01"), ROUND_HALF_UP)
    statistics, outliers = (_figures(document.get(k)) for k in ("summary_statistics", "outlier_detection"))
    missing = sum(n for _, _, n, _ in columns)
    drawn = {name: chart for name, chart in charts.items() if chart is not None}
    facts = {
        "Rows": n_rows,
        "Columns": n_columns,
        "Numeric columns": len(statistics),
        "Memory (MB)": memory,
        "Missing cells": missing,
    }
    parts = [f"<h1>{shown(filename)}</h1>", _table([], [(name, [shown(value)]) for name, value in facts.items()])]
    if columns:
        rows = [(name, [shown(kind), number(share, 2)]) for name, kind, _, share in columns]
        parts += ["<h2>Columns</h2>", _table(["Column", "Type", "Missing (%)"], rows)]
    if statistics:
        rows = [(name, [number(_figure(of, s), 2) for s in STATISTICS]) for name, of in statistics]
        parts += ["<h2>Summary statistics</h2>", _table(["Column", *STATISTICS], rows)]
    if outliers:
        rows = [
            (
                name,
                [
                    number(_figure(of, "count"), 0),
                    number(_figure(of, "percentage"), 1),
                    number(of.get("lower_bound"), 2),
                    number(of.get("upper_bound"), 2),
                ],
            )
            for name, of in outliers
        ]
        parts += ["<h2>Outliers</h2>", _table(["Column", "Outliers", "Share (%)", "Lower bound", "Upper bound"], rows)]
    for name, chart in drawn.items():
        image = chart.startswith("data:image/")
        parts.append(f"<h2>{shown(name)}</h2>" + (f'<img alt="{name}" src="{shown(chart)}">' if image else f"<pre>{shown(chart)}</pre>"))
    head = f'<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>{shown(filename)}</title><style>{STYLE}</style></head>'
    page = f"{head}<body>\n" + "\n".join(parts) + "\n</body></html>\n"
    return n_rows, n_columns, len(statistics), float(memory), missing, len(drawn), page


def report_pages(reports: DataFrame) -> DataFrame:
    """``id, filename``, headline figures and ``page``, an HTML document, for every stored report.

    Sections keep the order of the stored columns and are left out when they have
    none. Names appear exactly as stored. A page needs no other file.
    """

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in PAGE_SCHEMA.split(",")]
        for batch in batches:
            rows = [
                (r.id, r.filename, *report_page(r.filename, r.analysis, {c: getattr(r, c) for c in CHART_FIELDS}))
                for r in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(rows, columns=names)

    charts = [F.col("visualizations")[name].alias(name) for name in CHART_FIELDS]
    return reports.select("id", "filename", "analysis", *charts).mapInPandas(pages, PAGE_SCHEMA)
