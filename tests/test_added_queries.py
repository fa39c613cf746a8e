"""Per-station outliers and duplicate rows, checked by brute force with pandas."""

from __future__ import annotations

import numpy as np

from tableprof.plans import measurements

NUMERIC = ["reading_id", "temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms",
           "rain_mm", "battery_pct", "sample_count", "calibration"]


def test_outlier_rows_by_station(spark, odd):
    pdf = measurements.load(spark, odd).toPandas()
    want = []
    for station, part in pdf.groupby("station"):
        for c in NUMERIC:
            x = part[c].astype("float64")
            v = x[~np.isnan(x)]
            if len(v) == 0:
                continue
            q1, q3 = np.quantile(v, 0.25), np.quantile(v, 0.75)
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            for rid, val in zip(part["reading_id"], x):
                if not np.isnan(val) and (val < lo or val > hi):
                    want.append((station, int(rid), c, float(val), "low" if val < lo else "high"))
    got = measurements.outlier_rows_by_station(spark, odd).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_duplicate_rows(spark, odd):
    pdf = measurements.load(spark, odd).toPandas()
    keyed = pdf.assign(tags=pdf["tags"].map(lambda t: None if t is None else tuple(t)))
    expected = int(keyed.astype(str).duplicated().sum())
    row = measurements.duplicate_rows(spark, odd).first()
    assert row["n_rows"] == len(pdf)
    assert row["n_duplicate_rows"] == expected
    assert row["n_distinct_rows"] == len(pdf) - expected


def _pandas_bands(pdf, order, bands=100):
    ordered = pdf.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    n = len(ordered)
    band = (np.arange(n) * min(bands, n)) // n
    out = {}
    for c in pdf.columns:
        miss = ordered[c].isna()
        counts = miss.groupby(band).sum()
        sizes = miss.groupby(band).size()
        for b in counts.index:
            out[(int(b), c)] = (int(sizes[b]), int(counts[b]))
    return out


def test_missingness_bands_match_pandas(spark, odd):
    pdf = measurements.load(spark, odd).toPandas()
    for job, order in (
        (measurements.missingness_grid, ["reading_id"]),
        (measurements.missingness_over_time, ["recorded_at", "reading_id"]),
    ):
        want = _pandas_bands(pdf, order)
        got = {(r["band"], r["column_name"]): (r["n_rows"], r["null_count"]) for r in job(spark, odd).collect()}
        assert got == want


def test_upload_outlier_rows_match_counts(spark, sf001):
    from tableprof.plans import uploads

    rows = uploads.upload_outlier_rows(spark, sf001).collect()
    per_column = {}
    for r in rows:
        per_column[(r["upload_id"], r["position"])] = per_column.get((r["upload_id"], r["position"]), 0) + 1
    summary = {(r["upload_id"], r["position"]): r["outlier_count"] for r in uploads.upload_outlier_summary(spark, sf001).collect()}
    assert per_column == {k: v for k, v in summary.items() if v > 0}
    assert all(r["side"] in ("low", "high") and r["record"] >= 1 for r in rows)


def test_approx_statistics_by_station_within_bounds(spark, odd):
    pdf = measurements.load(spark, odd).toPandas()
    got = measurements.approx_summary_statistics_by_station(spark, odd).collect()
    assert len(got) == pdf["station"].nunique() * len(NUMERIC)
    for r in got:
        x = pdf.loc[pdf["station"] == r["station"], r["column_name"]].astype("float64").to_numpy()
        x = np.sort(x[~np.isnan(x)])
        assert r["count"] == len(x)
        if len(x) == 0:
            assert r["p50"] is None
            continue
        assert r["min"] == x[0] and r["max"] == x[-1]
        for p, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            positions = np.nonzero(x == r[key])[0] + 1
            assert np.min(np.abs(positions - p * len(x))) <= 0.001 * len(x) + 1
