"""Report pages: figures against the stored documents, names as text, files as returned."""

from __future__ import annotations

import json
import os
from html.parser import HTMLParser

from tableprof import frame
from tableprof.operators import pages
from tableprof.plans import report, reports
from tableprof.sources.files import write_files


class Read(HTMLParser):
    """Collects the tags and, for each table row and heading, its texts."""

    def __init__(self, page):
        super().__init__()
        self.tags, self.rows, self.images, self.headings = [], [], [], []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.tags.append(tag)
        if tag == "tr":
            self.rows.append([])
        if tag in ("td", "th"):
            self.rows[-1].append("")
        if tag in ("h1", "h2"):
            self.headings.append("")
        if tag == "img":
            self.images.append(dict(attrs)["src"])

    def handle_endtag(self, tag):
        self.tags.append("/" + tag)

    def handle_data(self, data):
        if self.tags and self.tags[-1] in ("td", "th"):
            self.rows[-1][-1] += data
        if self.tags and self.tags[-1] in ("h1", "h2"):
            self.headings[-1] += data


def test_names_and_values_read_as_stored():
    name = '<script>alert("x")</script> &amp; a\r\n  b'  # made-up hostile column name
    figures = {"count": 3.0, "mean": 1.005, "std": None, "min": -0.001, "25%": 1, "50%": 2, "75%": 3, "max": float("inf")}
    document = {
        "basic_info": {
            "shape": [3, 2],
            "columns": [name, "b"],
            "dtypes": {name: "float64", "b": "object"},
            "memory_usage": 1048576 * 2 + 5243,  # 2.005 MB and a little
            "null_counts": {name: 1, "b": 2},
            "null_percentages": {name: 33.33, "b": 66.67},
        },
        "summary_statistics": {name: figures},
        "outlier_detection": {name: {"count": 2, "percentage": 66.666, "lower_bound": None, "upper_bound": 9}},
    }
    charts = {"histograms": "data:image/png;base64,AA==", "boxplots": None}  # made up
    *facts, page = pages.report_page(name, json.dumps(document), charts)
    assert facts == [3, 2, 1, 2.01, 3, 1]
    read = Read(page)
    assert "script" not in read.tags and read.headings[0] == name and read.images == ["data:image/png;base64,AA=="]
    assert [name, "float64", "33.33"] in read.rows and [name, "2", "66.7", "-", "9.00"] in read.rows
    assert [name, "3.00", f"{1.005:.2f}", "-", "-0.00", "1.00", "2.00", "3.00", "inf"] in read.rows
    assert "Categories" not in page and read.headings.count("histograms") == 1


def test_empty_sections_are_left_out():
    *facts, page = pages.report_page("a.csv", json.dumps({"basic_info": {"shape": [0, 0]}}), {})
    assert facts == [0, 0, 0, 0.0, 0, 0] and Read(page).headings == ["a.csv"]


def test_every_stored_report_has_its_file(spark, odd, scratch):
    rows = reports.export_report_pages(spark, odd, scratch).collect()
    stored = spark.read.parquet(f"{odd}/reports.parquet").collect()
    assert {r.id for r in rows} == {r.id for r in stored} and len(rows) == len(stored)
    for r in rows:
        with open(os.path.join(scratch, f"{r.id}.html"), encoding="utf-8", newline="") as file:
            assert file.read() == r.page
    reports.export_report_pages(spark, odd, scratch)
    assert sorted(name for name in os.listdir(scratch) if not name.startswith(".")) == sorted(f"{r.id}.html" for r in rows)


def test_reports_saved_by_this_library_have_pages_too(spark):
    df = spark.createDataFrame([(1, 2.0, "x"), (2, None, "y")], "a int, b double, c string")
    built = report.as_stored(report.build_reports(report.table_inputs(df)), ["dataset"]).first()
    *facts, page = pages.report_page("t", built.analysis, built.visualizations.asDict())
    read = Read(page)
    assert facts[:3] == [2, 3, 2] and facts[4] == 1 and ["b", "float64", "50.00"] in read.rows
    wanted = frame.summary_statistics(df).where("column_name = 'a'").first()
    assert ["a", *[f"{v:.2f}" for v in wanted[1:]]] in read.rows


def test_written_files_hold_exact_bytes(spark, scratch):
    files = [("a.bin", b"\x00\xff\n"), ("b c.txt", b""), ("empty", None)]
    frame_of_files = spark.createDataFrame(files, "name string, content binary").repartition(3)
    assert write_files(frame_of_files, f"file:{scratch}/new") == 3
    for name, content in files:
        with open(os.path.join(scratch, "new", name), "rb") as file:
            assert file.read() == (content or b"")
