"""Correlations of wide tables with gaps against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tableprof.operators import wide
from tableprof.plans import measurements


def compare(found, table: pd.DataFrame, min_rows: int = 1):
    names = {name: k for k, name in enumerate(table.columns)}
    wanted, there = table.corr(min_periods=1).to_numpy(), table.notna().to_numpy().astype(int)
    counts = there.T @ there
    assert {(names[r[0]], names[r[1]]) for r in found} == set(zip(*np.nonzero(np.triu(counts >= min_rows, 1)), strict=True))
    for a, b, n, r in found:
        assert n == counts[names[a], names[b]]
        if r is None or n < 4:
            assert (r is None) == (table[[a, b]].dropna().nunique() == 1).any(), (a, b)
        if r is not None:
            assert abs(r - wanted[names[a], names[b]]) < 1e-8, (a, b)


def test_five_hundred_columns_with_gaps(spark, monkeypatch):
    monkeypatch.setattr(wide, "ROWS_TOGETHER", 40)
    rng = np.random.default_rng(12)
    common = rng.normal(size=(120, 1))
    values = common * rng.normal(size=500) + rng.normal(size=(120, 500)) + 1e6 * rng.normal(size=500)
    values[:, 7] = 0.1
    values[:, 8] = np.round(values[:, 8])
    table = pd.DataFrame(np.where(rng.random(values.shape) < 0.5, np.nan, values), columns=[f"c{k:03d}" for k in range(500)])
    compare(wide.wide_correlations(spark.createDataFrame(table)).collect(), table)


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, 2.0, "x"), (2, float("inf"), "y"), (None, 3.0, "z")], "A long, a double, t string")
    assert [tuple(r) for r in wide.wide_correlations(df).collect()] == [("A", "a", 2, None)]
    assert wide.wide_correlations(df.select("t")).count() == wide.wide_correlations(df.limit(0)).count() == 0


def test_stations(spark, odd):
    table = spark.read.parquet(f"{odd}/measurements.parquet").toPandas()
    table = table[table.recorded_at.notna() & np.isfinite(table.temperature_c.astype(float))]
    daily = table.groupby([table.recorded_at.dt.date, "station"]).temperature_c.quantile(0.5, interpolation="lower").unstack()
    daily = daily[sorted(daily.columns)]
    compare([tuple(r) for r in measurements.station_correlations(spark, odd, min_days=3).collect()], daily, min_rows=3)
