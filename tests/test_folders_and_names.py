"""CSV folders, databases of several tables, and columns whose names Spark takes for equal."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableprof import frame
from tableprof.functions.csvtext import repair_names, repaired_names
from tableprof.operators.charts import missingness_grid
from tableprof.plans.database import profile_tables
from tableprof.plans.ingest import stage_files
from tableprof.sources import csvfiles
from tableprof.sources.csvfolder import profile_csv_folder, read_folder
from tableprof.sources.reports import read_store


def write(folder, files):
    os.makedirs(folder)
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content if isinstance(content, bytes) else content.encode())


# made-up survey answers: a repeated and a blank name, quoted line breaks, a short record, missing-value tokens
HEADER = ",code,Code,note,code\n"
FILES = {
    "a.csv": "﻿" + HEADER + '1,7,x,"two\r\nlines ""q""",1\n2, 8 ,X,NA,2\n',
    "b.csv": HEADER + "3,9,x\n\n4,n/a,,  ,4.5",
    "c.csv": HEADER,
}


def test_folder_is_one_dataset(spark, scratch):
    folder, store = f"{scratch}/answers", f"{scratch}/store"
    write(folder, FILES)
    found = {r.column_name: r for r in profile_csv_folder(spark, folder, store).collect()}
    assert list(found) == ["Unnamed: 0", "code", "Code", "note", "code.1"]
    assert [found[c].dtype for c in found] == ["int64", "float64", "object", "object", "float64"]
    assert [found[c].null_count for c in found] == [0, 1, 1, 2, 1]
    assert found["code"].mean == 8 and found["code.1"].max == 4.5 and found["Code"].unique_count == 2
    assert found["note"].unique_count == 2 and found["Unnamed: 0"].n_rows == 4
    assert [r.filename for r in read_store(spark, store).collect()] == ["answers"]
    read = read_folder(spark, folder)
    assert {os.path.basename(r.path): r.status for r in read.files.collect()} == {"a.csv": "ok", "b.csv": "ok", "c.csv": "empty"}
    assert {r.c3 for r in read.records.collect()} == {'two\r\nlines "q"', "NA", None, "  "}


@pytest.mark.parametrize("broken", [HEADER + "1,2,3,4,5,6\n", b",code,Code,note,code\n1,\xff,3\n", ",code,code,note,Code\n1,2\n"])
def test_one_unreadable_file_stores_nothing(spark, scratch, broken):
    folder, store = f"{scratch}/answers", f"{scratch}/store"
    write(folder, FILES | {"d.csv": broken})
    result = profile_csv_folder(spark, folder, store)
    assert result.count() == 0 and "dtype" in result.columns and not os.path.exists(store)
    assert [os.path.basename(r.path) for r in read_folder(spark, folder).files.where("status = 'unreadable'").collect()] == ["d.csv"]


def test_single_file_route_checks_every_file(spark, scratch):
    write(f"{scratch}/f.csv", {"a.csv": "a,b\n1,2\n", "b.csv": "a,b\n1,2,3\n"})
    assert csvfiles.profile_csv(spark, f"{scratch}/f.csv", f"{scratch}/store").first().status == "unreadable"


def test_header_names_are_unique(spark):
    headers = [["a", "a.1", "a"], ["a", "a", "a.1", "a"], ["", "Unnamed: 0", None, ""], ["x", "X", "x"], []]
    wanted = [repair_names([n or "" for n in h]) for h in headers]
    assert wanted[:2] == [["a", "a.1", "a.2"], ["a", "a.2", "a.1", "a.3"]] and all(len(set(w)) == len(w) for w in wanted)
    rows = spark.createDataFrame(list(enumerate(headers)), "k int, h array<string>").select("k", repaired_names(F.col("h")).alias("n"))
    assert [r.n for r in rows.orderBy("k").collect()] == wanted


def test_names_that_differ_by_case(spark):
    df = spark.createDataFrame([(1, 2.0, "x"), (3, None, "y"), (5, 7.0, "y")], "Name long, name double, NAME string")
    assert frame.select_numeric(df).columns == ["Name", "name"]
    assert frame.null_mask(df).columns == frame.normalize_missing(df).columns == df.columns
    assert {r.column_name: r["mean"] for r in frame.summary_statistics(df).collect()} == {"Name": 3.0, "name": 4.5}
    assert {(r.column_x, r.column_y) for r in frame.correlation_matrix(df).collect()} == {
        (x, y) for x in ("Name", "name") for y in ("Name", "name")
    }
    assert [r.value for r in frame.top_values(df, k=1).collect()] == ["y"]
    basic = frame.profile_report(df).first().analysis.basic_info
    assert [(c.column_name, c.null_count) for c in basic.columns] == [("Name", 0), ("name", 1), ("NAME", 0)]


def test_bands_follow_the_stored_order(spark, scratch):
    rng = np.random.default_rng(3)
    table = pd.DataFrame({"a": np.where(rng.random(5003) < np.arange(5003) / 5003, np.nan, 1.0), "b": 1})
    for k, part in enumerate(np.array_split(np.arange(5003), (1000, 1010, 4000))):
        folder = f"{scratch}/t.parquet"
        os.makedirs(folder, exist_ok=True)
        table.iloc[part].to_parquet(f"{folder}/part-{k}.parquet", row_group_size=300, index=False)
    grid = missingness_grid(spark.read.parquet(f"{scratch}/t.parquet"))
    assert "rangepartitioning" not in grid._jdf.queryExecution().toString()
    found = {(r.band, r.column_name): (r.n_rows, r.null_count) for r in grid.collect()}
    bands = table.isna().groupby(np.arange(5003) * 100 // 5003)
    assert found == {(k, c): (len(rows), int(rows[c].sum())) for k, rows in bands for c in table}


def test_tables_of_one_database(spark, odd, scratch):
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("region", "uploads", "labels", "embeddings")}
    found = profile_tables(tables, f"{scratch}/store").toPandas().set_index(["table_name", "column_name"])
    assert sorted(r.filename for r in read_store(spark, f"{scratch}/store").collect()) == sorted(tables)
    for name, table in tables.items():
        data = table.toPandas()
        assert [c for t, c in found.index if t == name] == list(data.columns)
        for column in data:
            own, values = found.loc[name, column], data[column].dropna()
            assert (own.n_rows, own.null_count) == (len(data), data[column].isna().sum())
            if own["dtype"] == "object":
                assert own.unique_count == values.nunique()
            elif own["dtype"] in ("int64", "float64") and len(values):
                q1, q3 = np.percentile(values.astype(float), [25, 75])
                outside = (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))
                assert own["mean"] == pytest.approx(values.mean()) and own.outlier_count == outside.sum()


def test_staged_uploads_keep_their_bytes(spark, scratch):
    uploads = [(1, b"a,b\n1,2"), (2, b"a\xff\r\n\n"), (3, b"x\n")]
    staged = stage_files(spark.createDataFrame(uploads, "upload_id long, content binary"), f"{scratch}/files")
    assert sorted((r.upload_id, bytes(r.staged)) for r in staged.collect()) == uploads
    with open(f"{scratch}/files/2.csv", "rb") as file:
        assert file.read() == uploads[1][1]
