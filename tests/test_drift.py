"""Drift figures against NumPy, on built rows with ties, infinities, large ids and empty sides."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableprof.operators import drift
from tableprof.plans import measurements


def expected(old, new, numeric: bool):
    old, new = ([v for v in side if v is not None and v == v] for side in (old, new))
    if not old or not new:
        return None
    if numeric:
        return max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in {*old, *new})
    return sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in {*old, *new}) / 2


def rows_of(rng, n):
    reals = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5, 2.5, 1e300]
    for k in range(n):
        yield (
            bool(rng.integers(2)),
            reals[rng.integers(len(reals))],
            2**60 + int(rng.integers(5)),  # closer together than doubles can tell apart
            ["a", "A", "a ", "é", "é", None][rng.integers(6)],
            [True, False, None][rng.integers(3)],
            [k],
        )


SCHEMA = "new boolean, real double, id long, word string, flag boolean, items array<int>"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_drift_matches_numpy(spark, seed):
    rows = list(rows_of(np.random.default_rng(seed), 90))
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.column_name: r for r in drift.distribution_drift(df, F.col("new")).collect()}
    for k, name in enumerate(["new", "real", "id", "word", "flag", "items"]):
        old, new = ([row[k] for row in rows if row[0] == side] for side in (False, True))
        want = None if name == "items" else expected(old, new, name in ("real", "id"))
        assert found[name].drift == pytest.approx(want, abs=1e-12), name
        for side, values in (("old", old), ("new", new)):
            missing = sum(v is None or v != v for v in values)
            assert found[name][f"{side}_null_pct"] == np.round(missing / len(values) * 100, 2)


def test_sides_without_rows_or_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, "x")], "a double, b string")
    one_side = {r.column_name: tuple(r)[2:] for r in drift.distribution_drift(df, F.lit(True)).collect()}
    assert one_side == {"a": (None, 0.0, None), "b": (None, 50.0, None)}
    no_values = {r.column_name: tuple(r)[2:] for r in drift.distribution_drift(df, F.col("a") == 1).collect()}
    assert no_values == {"a": (0.0, 0.0, 1.0), "b": (0.0, 100.0, None)}
    assert [tuple(r)[2:] for r in drift.distribution_drift(df.limit(0), F.lit(True)).collect()] == [(None, None, None)] * 2


def test_values_spread_over_many_ranges(spark):
    rng = np.random.default_rng(5)
    sides = rng.normal(0, 1, 3000), rng.normal(0.3, 1, 2000)
    values = np.concatenate(sides)
    frame = pd.DataFrame({"position": 0, "value": values, "old": 0, "new": 0})
    frame.loc[:2999, "old"] = 1
    frame.loc[3000:, "new"] = 1
    found = drift.largest_share_gap(spark.createDataFrame(frame), partitions=17).first().drift
    shares = [np.searchsorted(np.sort(side), np.sort(values), "right") / len(side) for side in sides]
    assert found == pytest.approx(np.abs(shares[0] - shares[1]).max())


def test_job_on_tables(spark, odd):
    found = measurements.dataset_drift(spark, odd)
    assert found.columns == ["column_name", "old_null_pct", "new_null_pct", "drift"]
    rows = found.collect()
    table = spark.read.parquet(f"{odd}/measurements.parquet").toPandas()
    is_new = table.received_at >= pd.Timestamp("2026-06-01")
    assert [r.column_name for r in rows] == list(table.columns)
    for r in rows:
        if r.column_name in ("temperature_c", "battery_pct", "station", "status"):
            old, new = (table[r.column_name][side].astype(object).tolist() for side in (~is_new, is_new))
            want = expected(old, new, r.column_name in ("temperature_c", "battery_pct"))
            assert r.drift == (None if want is None else pytest.approx(want, abs=1e-12)), r.column_name
