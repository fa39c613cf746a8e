"""Basic facts, categories and type inference on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from tableprof.operators import categorical, charts, columns, inference, overview, reshape
from tableprof.plans import report

G = ["position", "column_name"]


def test_null_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None,)] + [(1.0,)] * 31, "v double")
    row = overview.null_profile(df).first()
    assert row["null_count"] == 1 and row["null_pct"] == 3.12


def test_labels_depend_on_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2, True, None, "a", [1]), (2, None, False, True, None, None)],
        "a long, b long, c boolean, d boolean, e string, f array<int>",
    )
    labels = [r["dtype"] for r in overview.column_dtypes(df).orderBy("position").collect()]
    assert labels == ["int64", "float64", "bool", "object", "object", "other"]
    dist = {r["dtype"]: (r["n_columns"], r["pct"]) for r in overview.dtype_distribution(df).collect()}
    assert dist["object"] == (2, 33.3)


def test_memory_usage_counts_logical_bytes(spark):
    df = spark.createDataFrame(
        [(True, 1.0, "é", ["a", "b"]), (None, None, None, None)],
        "b boolean, d double, s string, t array<string>",
    )
    sizes = {r["column_name"]: r["n_bytes"] for r in overview.memory_usage(df).collect()}
    assert sizes == {"b": 2, "d": 16, "s": 8 + 2 + 8, "t": 8 + len('["a","b"]') + 8}


def test_overview_and_shape(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a long, s string")
    row = overview.dataset_overview(df).first()
    assert (row["n_rows"], row["n_columns"], row["n_numeric"], row["total_nulls"], row["has_missing"]) == (2, 2, 1, 1, True)


def test_top_values_break_ties_by_value(spark):
    values = ["z"] * 3 + [chr(c) for c in range(ord("a"), ord("k") + 1)]
    df = spark.createDataFrame([(v,) for v in values], "s string").repartition(5)
    long = columns.categorical_long(df)
    top = [r["value"] for r in categorical.top_values(long, G, 10).orderBy("rank").collect()]
    assert top == ["z"] + [chr(c) for c in range(ord("a"), ord("i") + 1)]
    summary = categorical.categorical_summary(long, G).first()
    assert summary["unique_count"] == 12 and summary["missing_count"] == 0


def test_categorical_columns_and_text(spark):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 6)
    df = spark.createDataFrame(
        [(ts, True, False, " OK"), (None, None, True, "OK")],
        "t timestamp_ntz, b boolean, c boolean, s string",
    )
    picked = columns.select_categorical(df)
    assert picked.columns == ["t", "b", "s"]
    first = picked.first()
    assert first["t"] == "2024-01-02 03:04:05.000006" and first["b"] == "True"
    counts = categorical.value_counts(columns.categorical_long(df), G).collect()
    assert {(r["column_name"], r["value"]) for r in counts if r["column_name"] == "s"} == {("s", " OK"), ("s", "OK")}


def test_missingness_bands_follow_order(spark):
    # made-up rows: ids out of order, one copy of id 3, nulls in the later half
    rows = [(5, None), (1, "a"), (3, "b"), (2, "c"), (4, None), (3, "b")]
    df = spark.createDataFrame(rows, "id long, s string").repartition(3)
    grid = charts.missingness_grid(df, ["id"], bands=3).where("column_name = 's'").orderBy("band").collect()
    assert [(r["band"], r["n_rows"], r["null_count"]) for r in grid] == [(0, 2, 0), (1, 2, 0), (2, 2, 2)]
    none = spark.createDataFrame([(1, "a")], "id long, s string")
    assert charts.missingness_grid(none, ["id"]).count() == 0


def test_type_inference_rules(spark):
    # made-up survey answers covering each inference branch
    rows = [
        ("007", "1e3", "1d", "yes", "9223372036854775808", "18446744073709551616", "TRUE", "true", "NA", " 4 "),
        ("8", "-inf", "2", "no", "1", "2", "false", None, "n/a", "5"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(10)))
    types = [(r["dtype"], r["spark_type"]) for r in inference.column_types(df).orderBy("position").collect()]
    assert types == [
        ("int64", "bigint"),
        ("float64", "double"),
        ("object", "string"),
        ("object", "string"),
        ("uint64", "decimal(20,0)"),
        ("object", "string"),
        ("bool", "boolean"),
        ("object", "boolean"),
        ("float64", "double"),
        ("int64", "bigint"),
    ]
    typed = inference.infer_column_types(df).orderBy("c0").collect()
    assert typed[0]["c0"] == 7 and typed[0]["c1"] == 1000.0 and typed[1]["c1"] == float("-inf")
    assert typed[0]["c7"] is True and typed[1]["c7"] is None and typed[0]["c8"] is None


def test_normalize_missing_is_exact(spark):
    # made-up cells: tokens must match exactly
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("",), (None,)], "s string")
    assert [r["s"] for r in inference.normalize_missing(df).collect()] == [None, " NA", "na", None, None]


def test_null_mask_matches_pandas(spark):
    rows = [(1, 1.5, "a", True), (2, float("nan"), "", None), (3, None, None, False), (3, float("inf"), "NA", True)]
    df = spark.createDataFrame(rows, "id long, x double, s string, b boolean")
    found = [tuple(r) for r in columns.null_mask(df, keys=["id"]).collect()]
    missing = pd.DataFrame(rows, columns=df.columns).isna()
    assert found == [(row[0], *map(bool, gone[1:])) for row, gone in zip(rows, missing.to_numpy(), strict=True)]


def test_summary_table_matches_pandas(spark):
    values = pd.DataFrame({"a": [1.0, 2.0, 4.0, 8.5], "b": [10.0, None, 30.0, 20.0]})
    described = values.describe()
    stats = described.T.reset_index()
    names = [name for _, name in reshape.SUMMARY_ROWS]  # in the order of describe()
    stats.columns = ["column_name", *names]
    table = reshape.summary_table(spark.createDataFrame(stats), ["a", "b"]).collect()

    def shown(x):  # 5.125, a quartile of these values, shows as 5.13
        return str(Decimal(float(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert [(r["a"], r["b"]) for r in table] == [(shown(a), shown(b)) for a, b in described.to_numpy()]


def test_nulls_of_booleans_are_looked_up_once_for_all_columns(spark, monkeypatch):
    lookups = []
    found = columns.boolean_null_flags
    monkeypatch.setattr(columns, "boolean_null_flags", lambda df: lookups.append(df) or found(df))
    table = spark.createDataFrame([(True, None, "x"), (False, True, None)], "a boolean, b boolean, c string")
    text = report.table_inputs(table).text
    assert len(lookups) == 1
    assert {(r["column_name"], r["value"]) for r in text.collect()} == {("b", None), ("b", "True"), ("c", "x"), ("c", None)}
