"""CSV files by path: scan, validation and the upload route."""

from __future__ import annotations

import os

from tableprof.operators import inference, overview
from tableprof.sources import csvfiles
from tableprof.sources import reports as store

# A small made-up file reaching every report section.
MIXED = (
    "id,age,score,const,city,active,joined\n"
    "1,20,1.0,5,Oslo,True,2024-01-01\n"
    "2,22,2.0,5,Lima,False,2024-01-02\n"
    "3,NA,3.0,5,Oslo,true,2024-01-02\n"
    "4,26,4.0,5,,FALSE,2024-01-03\n"
    "5,28,,5,oslo,True,2024-01-04\n"
    "6,30,6.0,5,Lima,False,2024-01-05\n"
    "7,32,7.0,5,Oslo,True,2024-01-06\n"
    "8,34,100.0,5,None,True,2024-01-07\n"
)


def _write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_scan_repairs_names_and_reads_quotes(spark, scratch):
    # made-up files: repeated and blank names, quotes, a byte-order mark
    p = _write(scratch, "a.csv", b'a,a,,A,x.y\n1,2,3,4,5\n"q ""x"", y",2,3,4,5\n')
    df = csvfiles.csv_scan(spark, p)
    assert df.columns == ["a", "a.1", "Unnamed: 2", "A", "x.y"]
    assert [r[0] for r in df.collect()] == ["1", 'q "x", y']
    bom = _write(scratch, "b.csv", b"\xef\xbb\xbfa,b\n1,2\n")
    assert csvfiles.csv_scan(spark, bom).columns == ["a", "b"]


def test_mixed_file_types_and_nulls(spark, scratch):
    p = _write(scratch, "mixed.csv", MIXED.encode())
    typed = inference.infer_column_types(csvfiles.csv_scan(spark, p))
    labels = [r["dtype"] for r in overview.column_dtypes(typed).orderBy("position").collect()]
    assert labels == ["int64", "float64", "float64", "int64", "object", "bool", "object"]
    nulls = {r["column_name"]: r["null_count"] for r in overview.null_profile(typed).collect()}
    assert nulls["age"] == 1 and nulls["score"] == 1 and nulls["city"] == 2


def test_validate_and_profile_route(spark, scratch):
    good = _write(scratch, "mixed.csv", MIXED.encode())
    # deliberately corrupted bytes, made up for the test
    bad = _write(scratch, "bad.csv", b"a,b\n\xff,1\n")
    assert csvfiles.validate_dataset(spark, bad).first()["status"] == "unreadable"
    target = os.path.join(scratch, "store")
    row = csvfiles.profile_csv(spark, good, target).first()
    assert (row["status"], row["n_rows"], row["n_columns"]) == ("ok", 8, 7)
    saved = store.read_store(spark, target).collect()
    assert len(saved) == 1 and saved[0]["id"] == row["report_id"] and saved[0]["filename"] == "mixed.csv"
    txt = _write(scratch, "notes.txt", MIXED.encode())
    assert csvfiles.profile_csv(spark, txt, target).first()["status"] == "rejected"
