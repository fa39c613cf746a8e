"""Jobs against their expected results stated in SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from tableprof.plans import measurements, reports, survey, uploads
from tableprof.plans import expected_sql as sql

CASES = [
    ("dataset_shape", measurements.dataset_shape, sql.DATASET_SHAPE, ["n_rows"]),
    ("null_profile", measurements.null_profile, sql.NULL_PROFILE, ["column_name"]),
    ("null_profile_by_station", measurements.null_profile_by_station, sql.NULL_PROFILE_BY_STATION, ["station", "column_name"]),
    ("value_counts", measurements.value_counts, sql.VALUE_COUNTS, ["column_name", "value"]),
    ("top_values", measurements.top_values, sql.TOP_VALUES, ["column_name", "rank"]),
    ("categorical_summary", measurements.categorical_summary, sql.CATEGORICAL_SUMMARY, ["column_name"]),
    ("quantiles", measurements.quantiles, sql.QUANTILES, ["column_name", "prob"]),
    ("iqr_bounds", measurements.iqr_bounds, sql.IQR_BOUNDS, ["column_name"]),
    ("outlier_summary", measurements.outlier_summary, sql.OUTLIER_SUMMARY, ["column_name"]),
    ("outlier_rows", measurements.outlier_rows, sql.OUTLIER_ROWS, ["reading_id", "column_name", "value"]),
    ("histogram_all_numeric", measurements.histogram_all_numeric, sql.HISTOGRAM_ALL_NUMERIC, ["column_name", "bin"]),
    ("correlation_matrix", measurements.correlation_matrix, sql.CORRELATION_MATRIX, ["column_x", "column_y"]),
    ("select_numeric", measurements.select_numeric, sql.SELECT_NUMERIC, ["reading_id", "temperature_c", "humidity_pct"]),
    ("upload_screening", uploads.upload_screening, sql.UPLOAD_SCREENING, ["upload_id"]),
    ("upload_screening_summary", uploads.upload_screening_summary, sql.UPLOAD_SCREENING_SUMMARY, ["outcome"]),
    ("normalize_missing", survey.normalize_missing, sql.NORMALIZE_MISSING, ["line_no"]),
    ("survey_null_profile", survey.survey_null_profile, sql.SURVEY_NULL_PROFILE, ["column_name"]),
    ("latest_report_per_file", reports.latest_report_per_file, sql.LATEST_REPORT_PER_FILE, ["filename"]),
    ("repeated_reports", reports.repeated_reports, sql.REPEATED_REPORTS, ["first_id"]),
]


def _duck(folder: str, query: str):
    con = duckdb.connect()
    for name in ("measurements", "uploads", "survey_raw", "reports"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(query).df()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder_name, name, job, query, keys):
    folder = str(data_root / folder_name)
    got = job(spark, folder).toPandas()
    want = _duck(folder, query)
    want.columns = list(got.columns)
    assert_same_rows(got, want, keys, rel=1e-9)


def test_summary_statistics_counts_extremes_quartiles(spark, sf001):
    got = measurements.summary_statistics(spark, sf001).toPandas()
    want = _duck(sf001, sql.SUMMARY_COUNTS_AND_QUARTILES)
    got = got[["column_name", "count", "min", "p25", "p50", "p75", "max"]]
    want.columns = list(got.columns)
    assert_same_rows(got, want, ["column_name"])
