"""Statistics on small tables built here, checked by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableprof.operators import charts, columns, numeric

G = ["position", "column_name"]


def _long(spark, values, name="v"):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")
    return columns.numeric_long(df)


def _one(frame):
    rows = frame.collect()
    assert len(rows) == 1
    return rows[0].asDict()


@pytest.mark.parametrize(
    "values,q1,q3,lo,hi,outliers,whiskers",
    [
        ([1, 2, 3, 4], 1.75, 3.25, -0.5, 5.5, 0, (1, 4)),
        ([1, 2, 3, 4, 7], 2, 4, -1, 7, 0, (1, 7)),
        ([1, 2, 3, 4, 7.5], 2, 4, -1, 7, 1, (1, 4)),
        ([5, 5, 5, 5, 9], 5, 5, 5, 5, 1, (5, 5)),
        ([0, 0, 0, 100], 0, 25, -37.5, 62.5, 1, (0, 25)),
    ],
)
def test_fences_and_whiskers(spark, values, q1, q3, lo, hi, outliers, whiskers):
    long = _long(spark, values)
    box = _one(numeric.boxplot_stats(long, G))
    assert (box["q1"], box["q3"]) == (q1, q3)
    assert (box["whisker_lo"], box["whisker_hi"]) == whiskers
    assert box["n_fliers"] == outliers
    summary = _one(numeric.outlier_summary(long, G))
    assert (summary["lower_bound"], summary["upper_bound"]) == (lo, hi)
    assert summary["outlier_count"] == outliers


def test_missing_values_count_in_outlier_share_not_in_statistics(spark):
    # made-up readings: one outlier, one null and one NaN among eight rows
    long = _long(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None, float("nan")])
    s = _one(numeric.outlier_summary(long, G))
    assert s["outlier_count"] == 1 and s["outlier_pct"] == 12.5
    stats = _one(numeric.summary_statistics(long, G))
    assert stats["count"] == 6 and stats["max"] == 100.0


def test_all_missing_column_has_null_statistics(spark):
    long = _long(spark, [None, float("nan")])
    stats = _one(numeric.summary_statistics(long, G))
    assert stats["count"] == 0
    assert all(stats[k] is None for k in ("mean", "std", "min", "p25", "p50", "p75", "max"))
    s = _one(numeric.outlier_summary(long, G))
    assert s["outlier_count"] == 0 and s["lower_bound"] is None


def test_single_value_has_no_std_and_infinities_are_values(spark):
    one = _one(numeric.summary_statistics(_long(spark, [3.0]), G))
    assert one["std"] is None and one["p50"] == 3.0
    mixed = _one(numeric.summary_statistics(_long(spark, [float("-inf"), 1.0, float("inf")]), G))
    assert mixed["mean"] is None and mixed["std"] is None
    assert mixed["min"] == float("-inf") and mixed["max"] == float("inf") and mixed["p50"] == 1.0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False), st.none()),
        min_size=1,
        max_size=60,
    ),
    st.lists(st.floats(0, 1), min_size=1, max_size=4, unique=True),
)
def test_exact_quantiles_match_numpy(spark, values, probs):
    long = _long(spark, values)
    got = {r["prob"]: r["value"] for r in numeric.exact_quantiles(long, G, probs).collect()}
    present = np.array([v for v in values if v is not None], dtype=float)
    if len(present) == 0:
        assert got == {}
        return
    for p in probs:
        want = float(np.quantile(present, p))
        assert math.isclose(got[p], want, rel_tol=1e-9, abs_tol=1e-9), (p, got[p], want)


def test_quantiles_survive_a_sketch_that_misses(spark):
    # A coarse sketch cannot bracket the ranks; the exact fallback must take over.
    values = [float(v) for v in range(1, 201)] + [1000.0] * 50
    long = _long(spark, values)
    got = {r["prob"]: r["value"] for r in numeric.exact_quantiles(long, G, (0.1, 0.5, 0.9), accuracy=1).collect()}
    for p, v in got.items():
        assert math.isclose(v, float(np.quantile(values, p)))


def test_histogram_bin_edges(spark):
    values = [round(0.01 * i, 2) for i in range(11)]
    hist = charts.histogram(_long(spark, values), G).orderBy("bin").collect()
    filled = [r["bin"] for r in hist if r["frequency"] > 0]
    assert filled == [0, 3, 6, 8, 12, 15, 17, 21, 24, 26, 29]
    assert len(hist) == 30


def test_histogram_constant_infinite_and_empty(spark):
    const = charts.histogram(_long(spark, [5.0, 5.0, 5.0]), G).orderBy("bin").collect()
    assert const[0]["bin_lo"] == 4.5 and const[-1]["bin_hi"] == 5.5
    assert [r["bin"] for r in const if r["frequency"]] == [15]
    large = charts.histogram(_long(spark, [1e17, 1e17]), G).orderBy("bin").collect()
    assert [r["frequency"] for r in large] == [0] * 29 + [2] and large[0]["bin_lo"] == 1e17
    inf = charts.histogram(_long(spark, [1.0, 2.0, float("inf")]), G).collect()
    assert sum(r["frequency"] for r in inf) == 2
    empty = charts.histogram(_long(spark, [None]), G).orderBy("bin").collect()
    assert len(empty) == 30 and empty[0]["bin_lo"] == 0.0 and sum(r["frequency"] for r in empty) == 0


def test_correlation_pairwise_complete_and_degenerate(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (None, 1.0, 5.0), (7.0, 6.0, 5.0)],
        "x double, y double, c double",
    )
    cells = {(r["column_x"], r["column_y"]): r["r"] for r in charts.correlation_matrix(df).collect()}
    assert len(cells) == 9
    assert math.isclose(cells[("x", "y")], 0.891042, abs_tol=1e-6)
    assert cells[("x", "y")] == cells[("y", "x")]
    assert cells[("x", "c")] is None and cells[("c", "c")] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert all(r["r"] is None for r in charts.correlation_matrix(one).collect())
    assert charts.correlation_matrix(spark.createDataFrame([(1.0,)], "x double")).count() == 0


def test_heatmap_labels(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.5)], "a double, b double")
    labels = {(r["x_pos"], r["y_pos"]): r["label"] for r in charts.correlation_heatmap(df).collect()}
    assert labels[(0, 0)] == "1.00" and labels[(0, 1)] == labels[(1, 0)]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.one_of(st.integers(-30, 30).map(float), st.floats(-1e3, 1e3, allow_nan=False)), min_size=5, max_size=400),
)
def test_narrowed_brackets_stay_exact(spark, values):
    # a tiny bracket bound forces the narrowing rounds used for very large groups
    long = _long(spark, values)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = {r["prob"]: r["value"] for r in numeric.exact_quantiles(long, G, probs, accuracy=50, max_bracket=3).collect()}
    for p in probs:
        assert math.isclose(got[p], float(np.quantile(values, p)), rel_tol=1e-9, abs_tol=1e-9)


def test_narrowing_per_group(spark):
    rows = [("a", float(i % 97)) for i in range(3000)] + [("b", float(-i)) for i in range(500)] + [("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    long = columns.numeric_long(df, keys=["k"])
    got = {(r["k"], r["prob"]): r["value"] for r in numeric.exact_quantiles(long, ["k"] + G, (0.25, 0.5, 0.75), accuracy=100, max_bracket=10).collect()}
    for key in ("a", "b"):
        xs = [v for k, v in rows if k == key]
        for p in (0.25, 0.5, 0.75):
            assert math.isclose(got[(key, p)], float(np.quantile(xs, p)))
    assert ("c", 0.5) not in got


def test_narrowing_stops_on_repeated_values(spark):
    # one value repeated many times cannot be narrowed; ranking still works
    values = [7.0] * 2000 + [1.0, 2.0, 3.0]
    got = {r["prob"]: r["value"] for r in numeric.exact_quantiles(_long(spark, values), G, (0.25, 0.5), accuracy=20, max_bracket=2).collect()}
    assert got == {0.25: 7.0, 0.5: 7.0}


@pytest.mark.parametrize("max_bracket", [5_000_000, 5])
def test_wrong_brackets_fall_back_to_exact(spark, monkeypatch, max_bracket):
    # brackets deliberately placed away from the target ranks
    from pyspark.sql import functions as F

    original = numeric._targets

    def misplaced(sketch, G_, probs, bracketed):
        t = original(sketch, G_, probs, bracketed)
        if bracketed:
            return t.withColumn("lo", F.lit(1e9)).withColumn("hi", F.lit(2e9))
        return t

    monkeypatch.setattr(numeric, "_targets", misplaced)
    values = [float(v % 37) for v in range(500)] + [None, 1e6]
    got = {r["prob"]: r["value"] for r in numeric.exact_quantiles(_long(spark, values), G, (0.1, 0.5, 0.9), max_bracket=max_bracket).collect()}
    present = [v for v in values if v is not None]
    for p, v in got.items():
        assert math.isclose(v, float(np.quantile(present, p)))
    assert len(got) == 3
