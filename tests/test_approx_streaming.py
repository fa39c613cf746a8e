"""Approximate statistics within their bounds, and streamed profiles."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tableprof.operators import approx, columns
from tableprof.plans import ingest, measurements
from tableprof.streaming import profiles

G = ["position", "column_name"]


def test_approx_quantiles_within_rank_window(spark, sf001):
    long = measurements._numeric(spark, sf001)
    got = approx.approx_quantiles(long, G).collect()
    pdf = measurements.load(spark, sf001).toPandas()
    for r in got:
        x = np.sort(pdf[r["column_name"]].astype("float64").to_numpy())
        x = x[~np.isnan(x)]
        n = len(x)
        positions = np.nonzero(x == r["value"])[0] + 1
        assert np.min(np.abs(positions - r["prob"] * n)) <= 0.001 * n + 1


def test_approx_top_values_within_bounds(spark):
    rng = np.random.default_rng(7)
    values = [f"v{int(k)}" for k in rng.zipf(1.6, 5000) % 300] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "s string").repartition(7)
    long = columns.categorical_long(df)
    got = approx.approx_top_values(long, G, 10).collect()
    n = len(values)
    true = {}
    for v in values:
        if v is not None:
            true[v] = true.get(v, 0) + 1
    tenth = sorted(true.values(), reverse=True)[9]
    reported = {r["value"]: r["frequency"] for r in got}
    for v, f in reported.items():
        assert abs(f - true[v]) <= 0.001 * n
    for v, f in true.items():
        if f > tenth + 0.002 * n:
            assert v in reported
        if f < tenth - 0.002 * n:
            assert v not in reported


def test_frequent_items_are_summed_up_on_the_way():
    read = []

    def batches():
        for k in range(30):
            read.append(k)
            own = [str(100_000 * k + i) for i in range(99_000)]  # made-up values, all different
            yield pa.RecordBatch.from_pydict({"value": own + ["often"] * 1_000})

    found = []
    for part in approx._frequent_items([], 0.001)(batches()):
        found.append((len(read), part.to_pydict()))
    assert found[0][0] < 30
    assert all(part["value"] == ["often"] for _, part in found)
    assert sum(part["cnt"][0] for _, part in found) == 30_000


def test_approx_distinct_counts_close(spark, sf001):
    long = measurements._categorical(spark, sf001)
    exact = {r["column_name"]: r["unique_count"] for r in measurements.categorical_summary(spark, sf001).collect()}
    for r in approx.approx_distinct_counts(long, G).collect():
        assert abs(r["approx_unique_count"] - exact[r["column_name"]]) <= 0.1 * exact[r["column_name"]]


def test_streamed_null_profile_matches_batch_and_resumes(spark, odd, scratch):
    state = os.path.join(scratch, "state")
    first = profiles.streaming_null_profile(spark, odd, state).collect()
    again = profiles.streaming_null_profile(spark, odd, state).collect()
    batch = measurements.null_profile(spark, odd).collect()
    assert [(r["column_name"], r["null_count"], r["null_pct"]) for r in first] == [
        (r["column_name"], r["null_count"], r["null_pct"]) for r in batch
    ]
    assert first == again


def test_streamed_moments_match_batch(spark, odd, scratch):
    streamed = {r["column_name"]: r for r in profiles.streaming_moments(spark, odd, os.path.join(scratch, "m")).collect()}
    batch = {r["column_name"]: r for r in measurements.summary_statistics(spark, odd).collect()}
    for name, r in streamed.items():
        assert r["count"] == batch[name]["count"] and r["min"] == batch[name]["min"]


def test_upload_batch_resumes_without_duplicates(spark, sf001, scratch):
    root = os.path.join(scratch, "batch")
    first = sorted(tuple(r) for r in ingest.profile_upload_batch(spark, sf001, root).collect())
    again = sorted(tuple(r) for r in ingest.profile_upload_batch(spark, sf001, root).collect())
    assert first == again
    reports = spark.read.parquet(os.path.join(root, "reports"))
    n_ok = sum(1 for r in first if r[2] == "ok")
    assert reports.count() == n_ok == reports.select("id").distinct().count()


def test_streamed_uploads_match_batch_and_resume(spark, sf001, scratch):
    from tableprof.streaming import uploads as upload_stream

    state = os.path.join(scratch, "stream")
    first = sorted(tuple(r) for r in upload_stream.stream_upload_reports(spark, sf001, state).collect())
    again = sorted(tuple(r) for r in upload_stream.stream_upload_reports(spark, sf001, state).collect())
    batch = sorted(tuple(r) for r in ingest.profile_upload_batch(spark, sf001, os.path.join(scratch, "b")).collect())
    assert first == again == batch
    stored = spark.read.parquet(os.path.join(state, "reports"))
    assert stored.count() == stored.select("id").distinct().count() == sum(1 for r in first if r[2] == "ok")


def test_single_upload_job(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from tableprof.plans import uploads
    from tableprof.sources import reports as store

    target = os.path.join(scratch, "one")
    validation = {r["upload_id"]: r for r in uploads.upload_validation(spark, sf001).collect()}
    row = ingest.profile_csv_file(spark, sf001, upload_id=None, store_dir=target).first()
    check = validation[row["upload_id"]]
    expected = "rejected" if not row["filename"].lower().endswith(".csv") else check["status"]
    assert row["status"] == expected
    n_saved = store.read_store(spark, target).count() if os.path.isdir(target) else 0
    assert n_saved == (1 if expected == "ok" else 0)
    if expected == "ok":
        saved = store.read_store(spark, target).select(F.get_json_object("analysis", "$.basic_info.n_rows")).first()[0]
        assert int(saved) == row["n_rows"]


def test_stream_over_a_folder_table_in_several_batches(spark, odd, scratch):
    # the table stored as a folder of four part files, streamed one file per batch
    folder = os.path.join(scratch, "tables")
    measurements.load(spark, odd).repartition(4).write.parquet(os.path.join(folder, "measurements.parquet"))
    streamed = profiles.streaming_value_counts(
        spark, folder, os.path.join(scratch, "vc"), files_per_batch=1
    ).collect()
    batch = profiles._tracked_counts(measurements.load(spark, odd), profiles.TRACKED_COLUMNS).collect()
    assert sorted((r["column_name"], r["value"], r["frequency"]) for r in streamed) == sorted(
        (r["column_name"], r["value"], r["frequency"]) for r in batch
    )
    progress = os.listdir(os.path.join(scratch, "vc", "checkpoint", "commits"))
    assert len([p for p in progress if not p.startswith(".")]) >= 4
