"""Profiles from stored summaries against pandas over all rows so far."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableprof.operators.growing import delivery_summaries, running_profiles
from tableprof.plans import deliveries


def check(found, values: pd.Series):
    """One row of a profile against the values it describes."""
    missing = values.isna()
    assert (found.n_rows, found.null_count) == (len(values), missing.sum())
    present = values[~missing]
    if not pd.api.types.is_numeric_dtype(values) or pd.api.types.is_bool_dtype(values):
        distinct = present.astype(str).nunique()
        assert abs(found.approx_unique_count - distinct) <= 0.1 * distinct and found.p50 is None
        return
    ordered = np.sort(present.astype(float).to_numpy())
    with np.errstate(invalid="ignore"):
        mean = ordered.mean() if len(ordered) else math.nan
        std = ordered.std(ddof=1) if len(ordered) > 1 else math.nan
    assert found["mean"] == (None if math.isnan(mean) else pytest.approx(mean, rel=1e-9))
    assert found["std"] == (None if math.isnan(std) else pytest.approx(std, rel=1e-9, abs=1e-9))
    assert (found["min"], found["max"]) == ((ordered[0], ordered[-1]) if len(ordered) else (None, None))
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        if len(ordered):
            first, last = np.searchsorted(ordered, found[name], "left") + 1, np.searchsorted(ordered, found[name], "right")
            assert first <= last and first - 1 - 0.01 * len(ordered) <= p * len(ordered) <= last + 1 + 0.01 * len(ordered)


def test_running_profiles_match_all_rows_so_far(spark):
    rng = np.random.default_rng(8)
    n = 9000
    table = pd.DataFrame(
        {
            "day": rng.integers(0, 12, n),
            "large": 1e7 + rng.normal(0, 1, n),
            "constant": 0.1,
            "odd": rng.choice([1.5, 2.5, np.nan], n),
            "word": rng.choice([f"w{k}" for k in range(700)], n),
            "flag": rng.choice([True, False], n),
        }
    )
    table.loc[(table.day == 5) & (rng.random(n) < 0.1), "odd"] = np.inf
    table.loc[(table.day == 9) & (rng.random(n) < 0.1), "odd"] = -np.inf
    found = running_profiles(delivery_summaries(spark.createDataFrame(table), F.col("day"))).collect()
    assert len(found) == 12 * 6
    for row in found:
        values = table.loc[table.day <= row.delivery, row.column_name]
        check(row, values)
        if row.column_name == "constant":
            assert row["std"] < 1e-12


def test_each_day_is_read_once(spark, odd, scratch):
    readings = spark.read.parquet(f"{odd}/measurements.parquet")
    folder = f"{scratch}/summaries"
    days = [r[0] for r in readings.select(F.to_date("received_at")).distinct().orderBy(F.to_date("received_at")).collect()]
    deliveries.add_deliveries(readings, folder, until=days[len(days) // 2])
    # days that are done may change or vanish without any effect
    later = readings.where(F.to_date("received_at") >= F.lit(days[len(days) // 2]))
    deliveries.add_deliveries(later, folder)
    deliveries.add_deliveries(readings, folder)
    stored = spark.read.parquet(folder)
    assert sorted(r.delivery for r in stored.select("delivery").collect()) == days
    found = deliveries.profile_deliveries(spark, odd, folder).where(F.col("delivered_on") == F.lit(days[-1])).collect()
    table = readings.toPandas()
    assert [r.column_name for r in found] == list(table.columns)
    for row in found:
        if row.column_name not in ("tags", "recorded_at", "received_at"):
            check(row, table[row.column_name])


def test_days_become_ranges():
    days = [dt.date(2026, 1, d) for d in (3, 1, 2, 7)]
    text = str(deliveries.not_on(days))
    assert text.count(">=") == 2 and "2026-01-04" in text and "2026-01-08" in text
