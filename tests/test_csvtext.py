"""CSV records and fields against Python's own reader, and figures that must not depend on layout."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprof.functions.csvtext import fields, records
from tableprof.functions.types import as_text
from tableprof.operators.charts import correlation_matrix
from tableprof.plans import reports


def test_records_match_csv_reader(spark):
    random.seed(11)
    texts = [",a,b\n0,1,2\n,5,6", '5",a\n6",b', '"abc"def,1', '"a""b","x\ny",\n', ',\n,,\n""']
    while len(texts) < 3000:
        text = "".join(random.choices(',",\nab ', k=random.randrange(1, 12)))
        try:
            list(csv.reader(io.StringIO(text, newline=""), strict=False))
        except csv.Error:
            continue
        quotes_closed = not any("\n" in f or f.count('"') % 2 for r in csv.reader(io.StringIO(text + '\n"'), strict=False) for f in r)
        if quotes_closed:
            texts.append(text)
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", F.transform(records(F.col("text")), fields).alias("rows")).collect()
    for row in found:
        assert row["rows"] == [r for r in csv.reader(io.StringIO(row["text"], newline="")) if r], repr(row["text"])


def test_constant_columns_have_no_correlation(spark):
    rows = [(float(k), 0.1, k * 1e-90) for k in range(500)]
    table = spark.createDataFrame(rows, "a double, constant double, tiny double")
    for parts in (1, 7, 16, 64):
        r = {(x.column_x, x.column_y): x.r for x in correlation_matrix(table.repartition(parts)).collect()}
        assert r["a", "constant"] is None and r["constant", "constant"] is None
        assert abs(r["a", "tiny"] - 1) < 1e-9


def test_times_keep_their_text_in_zones_with_summer_time(spark):
    at = dt.datetime(2026, 3, 8, 2, 30)  # skipped by clocks in New York
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = spark.createDataFrame([(at,)], "at timestamp_ntz")
        assert table.select(as_text(F.col("at"), T.TimestampNTZType())).first()[0] == "2026-03-08 02:30:00.000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_second_save_adds_one_report(spark, sf001, scratch):
    store = f"{scratch}/store"
    first = reports.save_report(spark, sf001, store_dir=store).count()
    assert reports.save_report(spark, sf001, store_dir=store).count() == first + 1
