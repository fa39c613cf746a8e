"""DataFrame-level calls on a small table built here."""

from __future__ import annotations

import pytest

from tableprof import frame


@pytest.fixture()
def table(spark):
    # made-up readings with a null, a NaN and a repeated row
    rows = [(1, 1.0, "a"), (2, 2.0, "b"), (3, None, "a"), (4, float("nan"), None), (5, 100.0, "a"), (5, 100.0, "a")]
    return spark.createDataFrame(rows, "id long, x double, s string")


def test_statistics_calls(table):
    stats = {r["column_name"]: r for r in frame.summary_statistics(table).collect()}
    assert stats["x"]["count"] == 4 and stats["x"]["p50"] == 51.0
    q = frame.quantiles(table, probs=(0.5,)).collect()
    assert [(r["column_name"], r["value"]) for r in q] == [("id", 3.5), ("x", 51.0)]
    approx = frame.quantiles(table, probs=(0.5,), method="approx").collect()
    assert len(approx) == 2
    with pytest.raises(ValueError):
        frame.quantiles(table, method="fast")
    assert frame.outlier_rows(table, keys=["id"]).count() == 0
    assert frame.histogram(table).count() == 60
    assert frame.boxplot_stats(table, max_columns=1).count() == 1


def test_category_and_report_calls(table):
    assert [r["value"] for r in frame.top_values(table, k=1).collect()] == ["a"]
    assert frame.categorical_summary(table).first()["missing_count"] == 1
    assert frame.duplicate_summary(table).first()["n_duplicate_rows"] == 1
    row = frame.profile_report(table, order_by=["id"]).first()
    assert row["analysis"]["basic_info"]["n_rows"] == 6
    assert frame.missingness_grid(table, ["id"], bands=2).count() == 6
