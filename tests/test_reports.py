"""Report history, saving, and report building on data built here."""

from __future__ import annotations

import datetime as dt
import json
import os

from tableprof.operators import history
from tableprof.plans import report
from tableprof.sources import reports as store


def _history(spark, n=105):
    base = dt.datetime(2026, 1, 1)
    # made-up report rows; the analysis documents are small invented examples
    rows = [
        (f"r{i:03d}", "mixed.csv", base + dt.timedelta(minutes=i), json.dumps({"i": i}), (None, None, None, None, None))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, store.REPORT_SCHEMA)


def test_list_and_get(spark):
    reports = _history(spark)
    listed = history.list_reports(reports).collect()
    assert len(listed) == 100
    assert listed[0]["id"] == "r104" and listed[-1]["id"] == "r005" and listed[0]["position"] == 1
    assert history.get_report(reports, "r000").count() == 1
    assert history.get_report(reports, "nope").count() == 0


def test_latest_and_repeated(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        ("b", "f.csv", t, "{}", (None, None, None, None, None)),
        ("a", "f.csv", t, "{}", (None, None, None, None, None)),
        ("c", "g.csv", t, "{}", ("x", None, None, None, None)),
        ("d", "g.csv", t - dt.timedelta(days=1), "{}", ("x", None, None, None, None)),
        ("e", "g.csv", t, "{}", ("y", None, None, None, None)),
    ]
    reports = spark.createDataFrame(rows, store.REPORT_SCHEMA)
    latest = {r["filename"]: (r["id"], r["n_reports"]) for r in history.latest_report_per_file(reports).collect()}
    assert latest == {"f.csv": ("a", 2), "g.csv": ("c", 3)}
    repeated = {r["first_id"]: r["n_reports"] for r in history.repeated_reports(reports).collect()}
    assert repeated == {"a": 2, "d": 2}


def test_save_twice_gives_two_reports(spark, scratch):
    content = _history(spark, 1).select("filename", "analysis", "visualizations")
    target = os.path.join(scratch, "store")
    first = store.save_report(content, target)
    second = store.save_report(content, target)
    saved = store.read_store(spark, target).collect()
    assert first != second and {r["id"] for r in saved} == {first, second}


def test_analysis_leaves(spark):
    doc = {"a": {"b": [1, "x", None, True]}, "e": {}, "k.1": 2.5}
    reports = spark.createDataFrame([("r1", json.dumps(doc))], "id string, analysis string")
    leaves = {tuple(r["path"]): (r["value_num"], r["value_text"], r["value_bool"]) for r in history.analysis_leaves(reports).collect()}
    assert leaves == {
        ("a", "b", "0"): (1.0, None, None),
        ("a", "b", "1"): (None, "x", None),
        ("a", "b", "2"): (None, None, None),
        ("a", "b", "3"): (None, None, True),
        ("k.1",): (2.5, None, None),
    }
    dup = spark.createDataFrame([("r2", '{"a": 1, "a": 2}')], "id string, analysis string")
    assert [r["value_num"] for r in history.analysis_leaves(dup).collect()] == [2.0]


def test_table_report_sections(spark):
    df = spark.createDataFrame(
        [(1, 20.0, "Oslo"), (2, None, "Lima"), (3, 24.0, None), (4, 100.0, "Oslo")],
        "id long, age double, city string",
    )
    row = report.build_reports(report.table_inputs(df, ["id"])).first()
    a, v = row["analysis"], row["visualizations"]
    assert a["basic_info"]["n_rows"] == 4 and a["basic_info"]["n_columns"] == 3
    assert [s["column_name"] for s in a["summary_statistics"]] == ["id", "age"]
    assert a["categorical_analysis"][0]["top_values"][0]["value"] == "Oslo"
    assert len(a["correlation_analysis"]) == 4
    assert v["missing_values_heatmap"] is not None and len(v["histograms"]) == 60
    stored = report.as_stored(report.build_reports(report.table_inputs(df, ["id"])), ["dataset"]).first()
    assert json.loads(stored["analysis"])["basic_info"]["n_rows"] == 4


def test_save_uses_given_id_and_time(spark, scratch):
    content = _history(spark, 1).select("filename", "analysis", "visualizations")
    target = os.path.join(scratch, "fixed")
    at = dt.datetime(2026, 5, 4, 3, 2, 1, 123456)
    store.save_report(content, target, "fixed-id", at)
    row = store.read_store(spark, target).first()
    assert (row["id"], row["timestamp"]) == ("fixed-id", at)


def test_report_changes(spark):
    t = dt.datetime(2026, 1, 1)
    empty = (None, None, None, None, None)
    # made-up analysis documents of three saves of one file and one of another
    rows = [
        ("a", "f.csv", t, json.dumps({"n": 1, "s": "x", "gone": 1}), empty),
        ("b", "f.csv", t + dt.timedelta(days=1), json.dumps({"n": 1, "s": "x", "gone": 1}), empty),
        ("c", "f.csv", t + dt.timedelta(days=2), json.dumps({"n": 2, "s": "x", "new": True}), empty),
        ("d", "g.csv", t, json.dumps({"n": 5}), empty),
    ]
    reports = spark.createDataFrame(rows, store.REPORT_SCHEMA)
    got = {tuple(r["path"]): (r["previous_id"], r["latest_id"], r["previous_text"], r["latest_text"]) for r in history.report_changes(reports).collect()}
    assert got == {
        ("n",): ("b", "c", "1.0", "2.0"),
        ("gone",): ("b", "c", "1.0", None),
        ("new",): ("b", "c", None, "true"),
    }
