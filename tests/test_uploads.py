"""Upload screening, byte checks and CSV parsing on files built here."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tableprof.checkpoint import partitioning_kept
from tableprof.operators import charts, numeric
from tableprof.plans import ingest, report
from tableprof.plans.uploads import parse, upload_inputs
from tableprof.sources import reports as store
from tableprof.sources import uploads as up
from tableprof.streaming.uploads import stream_upload_reports


def _blobs(spark, files):
    return spark.createDataFrame(list(enumerate(files, start=1)), "upload_id long, content binary")


def _status(spark, files):
    rows = up.validate(_blobs(spark, files)).orderBy("upload_id").collect()
    return [(r["status"], r["n_rows"], r["n_overlong_rows"], r["n_bad_utf8_lines"]) for r in rows]


def test_screening(spark):
    # made-up upload log entries
    uploads = spark.createDataFrame(
        [(1, "A.CSV", 10), (2, "b.txt", 10), (3, "c.csv.gz", 10), (4, "d.csv", 52428800),
         (5, "e.csv", 52428801), (6, "f.csv ", 1), (7, None, 1)],
        "upload_id long, path string, length long",
    )
    got = {r["upload_id"]: r["reason"] for r in up.screen(uploads).collect()}
    assert got == {1: None, 2: "suffix", 3: "suffix", 4: None, 5: "size", 6: "suffix", 7: "suffix"}
    summary = {r["outcome"]: (r["n_files"], r["n_bytes"]) for r in up.screening_summary(uploads).collect()}
    assert summary["accepted"] == (2, 52428810)


def test_validation_statuses(spark):
    # made-up files, some deliberately broken (short and long rows, invalid UTF-8, empty)
    files = [
        b"a,b,c\n1,2,3\n\n4,5\n",
        b"a,b,c\n1,2,3\n6,7,8,9\n1,2,3,,5\n",
        b"a,b\n\xff,1\n",
        b"a,b\n",
        b"",
        b'\xef\xbb\xbfa,b\r\n"x, ""q""",1\r\n"l1\nl2",2',
    ]
    assert _status(spark, files) == [
        ("ok", 2, 0, 0),
        ("unreadable", 3, 2, 0),
        ("unreadable", None, None, 1),
        ("empty", 0, 0, 0),
        ("unreadable", None, None, 0),
        ("ok", 2, 0, 0),
    ]


def test_cells_and_header_names(spark):
    # made-up files with quoted fields, repeated and blank names and a byte-order mark
    files = [
        b'a,b\n"x ""q"", y",1\n"l1\nl2",2\n',
        b"a,a,,A,x.y\n1,2,3,4,5\n",
        b"\xef\xbb\xbfa,b,c\r\n1,2\r\n",
    ]
    blobs = _blobs(spark, files)
    parsed = up.parsed_files(blobs)
    rows = up.record_rows(parsed)
    ok = up.validation_of(parsed, rows).where("status = 'ok'")
    cells = {(r["upload_id"], r["record"], r["position"]): r["value"] for r in up.cells(rows, ok).collect()}
    assert cells[(1, 1, 0)] == 'x "q", y' and cells[(1, 2, 0)] == "l1\nl2"
    assert cells[(3, 1, 1)] == "2" and cells[(3, 1, 2)] is None
    names = {(r["upload_id"], r["position"]): r["column_name"] for r in up.header_names(rows).collect()}
    assert [names[(2, i)] for i in range(5)] == ["a", "a.1", "Unnamed: 2", "A", "x.y"]
    assert names[(3, 0)] == "a"


def test_parsed_types_per_file(spark):
    # made-up upload: tokens, a big integer, booleans with a gap and text
    files = [b"id,v,flag,big,word\n1,NA,true,18446744073709551615,x\n2,-nan,,1,y\n"]
    p = parse(_blobs(spark, files))
    types = {r["column_name"]: r["dtype"] for r in p.types.collect()}
    assert types == {"id": "int64", "v": "float64", "flag": "object", "big": "uint64", "word": "object"}
    flags = sorted((r["record"], r["text"]) for r in p.typed.where("column_name = 'flag'").collect())
    assert flags == [(1, "True"), (2, None)]


def test_cells_of_a_file_are_not_shuffled_again(spark):
    files = [b"a,b\n1,2\n3,5\n", b"a,b\n4,4\n5,4\n"]  # made-up uploads
    with partitioning_kept(spark):
        inputs = upload_inputs(parse(_blobs(spark, files)))
        group = ["upload_id", "position", "column_name"]
        steps = [numeric.moments(inputs.numeric, group), charts.histogram(inputs.numeric, group), inputs.facts.groupBy("upload_id").count()]
        plans = [step._jdf.queryExecution().executedPlan().toString() for step in steps]
    assert not [plan for plan in plans if "Exchange hashpartitioning" in plan]


def test_reports_of_odd_files_do_not_depend_on_partitioning(spark):
    # made-up uploads: constant and empty columns, short rows, text only, no rows, broken, empty; two ids come twice
    files = [b"a,b,c\n1,2,\n1,5\n1,NA,x\n", b"t\nx\ny\nx\n", b"a,b\n", b"a\n1,2\n", b"", b"a,b\n1,inf\n2,3\n"]
    blobs = _blobs(spark, files).unionByName(_blobs(spark, files[:2]))

    def reports():
        rows = report.as_stored(report.build_reports(upload_inputs(parse(blobs))), ["upload_id"]).collect()
        return sorted(re.sub(r"\d+\.\d+", lambda figure: f"{float(figure[0]):.9g}", repr(row)) for row in rows)

    with partitioning_kept(spark):
        kept = reports()
    assert len(kept) == 3 and kept == reports()


def test_correlations_hold_both_orders_of_a_pair(spark):
    rows = [(1, r, p, f"c{p}", float(v)) for r in range(3) for p, v in enumerate((r, -r, 7))]
    long = spark.createDataFrame(rows, "upload_id long, record long, position long, column_name string, value double")
    found = {(r["column_x"], r["column_y"]): r["r"] for r in charts.correlation_long(long, ["upload_id"]).collect()}
    assert len(found) == 9 and found["c0", "c1"] == found["c1", "c0"] == pytest.approx(-1)
    assert found["c2", "c2"] is None and found["c0", "c2"] is None and found["c2", "c0"] is None


def _python_records(content: bytes):
    import csv
    import io

    text = content.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row != []]


def test_parser_agrees_with_python_csv_on_kept_uploads(spark, data_root):
    import pyarrow.parquet as pq

    for folder in ("sf0.01", "odd"):
        path = str(data_root / folder / "upload_blobs.parquet")
        rows = up.record_rows(up.parsed_files(spark.read.parquet(path))).collect()
        got: dict = {}
        for r in rows:
            got.setdefault(r["upload_id"], {})[r["record"]] = list(r["fields"])
        for blob in pq.read_table(path).to_pylist():
            try:
                want = _python_records(blob["content"])
            except UnicodeDecodeError:
                continue
            if not blob["content"]:
                continue
            records = got.get(blob["upload_id"], {})
            assert [records[i] for i in sorted(records)] == want, blob["upload_id"]


def _folder_of_one_large_number(spark, folder):
    """A table folder with one made-up upload whose column holds a single large number, and a broken one."""
    _blobs(spark, [b"n\n100000000000000000\n", b"a\n1,2\n"]).write.parquet(f"{folder}/upload_blobs.parquet")
    names = spark.createDataFrame([(1, "a.csv"), (2, "b.csv")], "upload_id long, path string")
    names.write.parquet(f"{folder}/uploads.parquet")
    return [(1, "a.csv", "ok", 1, 1), (2, "b.csv", "unreadable", None, None)]


def test_batch_profiles_a_single_large_number(spark, scratch):
    outcomes = _folder_of_one_large_number(spark, scratch)
    assert sorted(map(tuple, ingest.profile_upload_batch(spark, scratch, f"{scratch}/kept").collect())) == outcomes
    assert store.read_store(spark, f"{scratch}/kept/reports").count() == 1


def test_files_of_one_part_are_spread_over_tasks(spark, scratch):
    _blobs(spark, [b"a\n1\n"] * 64).coalesce(1).write.parquet(f"{scratch}/one")  # made-up uploads in one row group
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")  # read in many parts, all but one without rows
    try:
        spread = up.parsed_files(spark.read.parquet(f"{scratch}/one")).groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert spread > 4


def test_stream_profiles_a_single_large_number(spark, scratch):
    outcomes = _folder_of_one_large_number(spark, scratch)
    assert sorted(map(tuple, stream_upload_reports(spark, scratch, f"{scratch}/kept").collect())) == outcomes
    assert store.read_store(spark, f"{scratch}/kept/reports").count() == 1


def test_stream_leaves_cells_in_the_partition_of_their_file(spark, scratch, monkeypatch):
    plans = []

    def seen(parsed):
        inputs = upload_inputs(parsed)
        counts = inputs.numeric.groupBy("upload_id", "position").count()
        plans.append(counts._jdf.queryExecution().executedPlan().toString())
        return inputs

    monkeypatch.setattr(ingest, "upload_inputs", seen)
    _folder_of_one_large_number(spark, scratch)
    stream_upload_reports(spark, scratch, f"{scratch}/kept")
    assert plans and not [plan for plan in plans if "Exchange" in plan]
