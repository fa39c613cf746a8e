"""Expected results in SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant states, in plain SQL over views named after the tables, what
the job of the same name returns; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from tableprof.functions.missing import MISSING_TOKENS

#: The numeric columns of the measurements table, in table order.
NUMERIC_COLUMNS = (
    "reading_id", "temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms",
    "rain_mm", "battery_pct", "sample_count", "calibration",
)
#: Its floating columns (NaN counts as missing there).
FLOAT_COLUMNS = (
    "temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms", "rain_mm", "calibration",
)
#: All columns in table order.
ALL_COLUMNS = (
    "reading_id", "station", "recorded_at", "received_at", "temperature_c", "humidity_pct",
    "pressure_hpa", "wind_speed_ms", "rain_mm", "battery_pct", "sample_count", "calibration",
    "firmware", "status", "is_heated", "local_date", "site_note", "tags",
)
#: Categorical columns as text (is_heated holds nulls in these tables).
CATEGORICAL_TEXT = (
    ("station", "station"),
    ("recorded_at", "strftime(recorded_at, '%Y-%m-%d %H:%M:%S.%f')"),
    ("received_at", "strftime(received_at, '%Y-%m-%d %H:%M:%S.%f')"),
    ("firmware", "firmware"),
    ("status", "status"),
    ("is_heated", "CASE WHEN is_heated THEN 'True' WHEN NOT is_heated THEN 'False' END"),
    ("local_date", "local_date"),
    ("site_note", "site_note"),
)


def _missing(col: str) -> str:
    if col in FLOAT_COLUMNS:
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


def _value(col: str) -> str:
    if col in FLOAT_COLUMNS:
        return f"CASE WHEN NOT isnan({col}) THEN {col} END"
    return f"CAST({col} AS DOUBLE)"


NUMERIC_LONG = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, reading_id, {_value(c)} AS value FROM measurements"
    for i, c in enumerate(NUMERIC_COLUMNS)
)
TEXT_LONG = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, {expr} AS value FROM measurements"
    for i, (c, expr) in enumerate(CATEGORICAL_TEXT)
)

DATASET_SHAPE = "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(18 AS BIGINT) AS n_columns FROM measurements"

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS null_count, "
    f"round_even(count(*) FILTER (WHERE {_missing(c)}) * 100.0 / count(*), 2) AS null_pct FROM measurements"
    for c in ALL_COLUMNS
)

NULL_PROFILE_BY_STATION = " UNION ALL ".join(
    f"SELECT station, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS null_count, "
    f"round_even(count(*) FILTER (WHERE {_missing(c)}) * 100.0 / count(*), 2) AS null_pct "
    f"FROM measurements GROUP BY station"
    for c in ALL_COLUMNS
    if c != "station"
)

SELECT_NUMERIC = "SELECT " + ", ".join(NUMERIC_COLUMNS) + " FROM measurements"

VALUE_COUNTS = (
    f"SELECT column_name, value, CAST(count(*) AS BIGINT) AS frequency FROM ({TEXT_LONG}) "
    "WHERE value IS NOT NULL GROUP BY column_name, value"
)

TOP_VALUES = (
    "SELECT column_name, rank, value, frequency FROM ("
    "SELECT column_name, value, frequency, CAST(row_number() OVER "
    "(PARTITION BY column_name ORDER BY frequency DESC, value) AS BIGINT) AS rank "
    f"FROM ({VALUE_COUNTS})) WHERE rank <= 10"
)

CATEGORICAL_SUMMARY = (
    "SELECT column_name, CAST(count(DISTINCT value) AS BIGINT) AS unique_count, "
    "CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS missing_count "
    f"FROM ({TEXT_LONG}) GROUP BY column_name"
)

_QUARTILES = (
    "quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, "
    "quantile_cont(value, 0.75) AS p75"
)

QUANTILES = " UNION ALL ".join(
    f"SELECT column_name, CAST({p} AS DOUBLE) AS prob, quantile_cont(value, {p}) AS value "
    f"FROM ({NUMERIC_LONG}) GROUP BY column_name"
    for p in ("0.25", "0.5", "0.75")
)

_FENCES = (
    "SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, "
    "q3 + 1.5 * (q3 - q1) AS upper_bound FROM (SELECT column_name, "
    "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 "
    f"FROM ({NUMERIC_LONG}) GROUP BY column_name)"
)

IQR_BOUNDS = _FENCES

OUTLIER_SUMMARY = (
    "SELECT l.column_name, CAST(count(*) FILTER (WHERE value < lower_bound OR value > upper_bound) AS BIGINT) "
    "AS outlier_count, count(*) FILTER (WHERE value < lower_bound OR value > upper_bound) * 100.0 / count(*) "
    "AS outlier_pct, any_value(lower_bound) AS lower_bound, any_value(upper_bound) AS upper_bound "
    f"FROM ({NUMERIC_LONG}) l JOIN ({_FENCES}) f ON l.column_name = f.column_name GROUP BY l.column_name"
)

OUTLIER_ROWS = (
    "SELECT reading_id, l.column_name, value, CASE WHEN value < lower_bound THEN 'low' ELSE 'high' END AS side "
    f"FROM ({NUMERIC_LONG}) l JOIN ({_FENCES}) f ON l.column_name = f.column_name "
    "WHERE value < lower_bound OR value > upper_bound"
)

SUMMARY_COUNTS_AND_QUARTILES = (
    f"SELECT column_name, CAST(count(value) AS BIGINT) AS count, min(value) AS min, {_QUARTILES}, "
    f"max(value) AS max FROM ({NUMERIC_LONG}) GROUP BY column_name"
)

_HIST_RANGE = (
    "SELECT column_name, CASE WHEN lo0 IS NULL THEN 0.0 WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
    "CASE WHEN hi0 IS NULL THEN 1.0 WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM ("
    "SELECT column_name, min(value) FILTER (WHERE isfinite(value)) AS lo0, "
    f"max(value) FILTER (WHERE isfinite(value)) AS hi0 FROM ({NUMERIC_LONG}) GROUP BY column_name)"
)

HISTOGRAM_ALL_NUMERIC = (
    "WITH r AS (" + _HIST_RANGE + "), "
    "g AS (SELECT l.column_name, value, lo, hi, LEAST(CAST(floor((value - lo) / (hi - lo) * 30) AS BIGINT), 29) AS g "
    f"FROM ({NUMERIC_LONG}) l JOIN r ON l.column_name = r.column_name WHERE isfinite(value)), "
    "b AS (SELECT column_name, CASE WHEN value < g * ((hi - lo) / 30) + lo THEN g - 1 "
    "WHEN g < 29 AND value >= (g + 1) * ((hi - lo) / 30) + lo THEN g + 1 ELSE g END AS bin FROM g), "
    "c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY column_name, bin) "
    "SELECT r.column_name, CAST(s.bin AS BIGINT) AS bin, s.bin * ((hi - lo) / 30) + lo AS bin_lo, "
    "(s.bin + 1) * ((hi - lo) / 30) + lo AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS frequency "
    "FROM r CROSS JOIN range(30) s(bin) LEFT JOIN c ON c.column_name = r.column_name AND c.bin = s.bin"
)

CORRELATION_MATRIX = " UNION ALL ".join(
    f"SELECT '{a}' AS column_x, '{b}' AS column_y, CASE WHEN count(*) >= 2 "
    "AND count(*) FILTER (WHERE NOT isfinite(x) OR NOT isfinite(y)) = 0 "
    "AND var_samp(x) FILTER (WHERE isfinite(x) AND isfinite(y)) > 0 "
    "AND var_samp(y) FILTER (WHERE isfinite(x) AND isfinite(y)) > 0 "
    "THEN greatest(-1.0, least(1.0, corr(y, x) FILTER (WHERE isfinite(x) AND isfinite(y)))) END AS r "
    f"FROM (SELECT {_value(a)} AS x, {_value(b)} AS y FROM measurements) WHERE x IS NOT NULL AND y IS NOT NULL"
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)

UPLOAD_SCREENING = (
    "SELECT upload_id, path, length, reason IS NULL AS accepted, reason FROM ("
    "SELECT upload_id, path, length, CASE WHEN NOT coalesce(suffix(lower(path), '.csv'), false) THEN 'suffix' "
    "WHEN length > 52428800 THEN 'size' END AS reason FROM uploads)"
)

UPLOAD_SCREENING_SUMMARY = (
    "SELECT coalesce(reason, 'accepted') AS outcome, CAST(count(*) AS BIGINT) AS n_files, "
    f"CAST(sum(length) AS BIGINT) AS n_bytes FROM ({UPLOAD_SCREENING}) GROUP BY 1"
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

#: The survey's text columns, in table order after ``line_no``.
SURVEY_TEXT_COLUMNS = (
    "respondent_id", "age", "income", "household_size", "member", "newsletter", "city",
    "signup_date", "account_no", "code", "rating", "ref_code", "comment", "legacy_flag",
)

NORMALIZE_MISSING = "SELECT line_no, " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in SURVEY_TEXT_COLUMNS
) + " FROM survey_raw"

SURVEY_NULL_PROFILE = " UNION ALL ".join(
    [
        "SELECT 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS null_count, "
        "round_even(count(*) FILTER (WHERE line_no IS NULL) * 100.0 / count(*), 2) AS null_pct FROM survey_raw"
    ]
    + [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS})) AS BIGINT) "
        f"AS null_count, round_even(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS})) * 100.0 / count(*), 2) "
        "AS null_pct FROM survey_raw"
        for c in SURVEY_TEXT_COLUMNS
    ]
)

LIST_REPORTS = (
    "SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id) AS BIGINT) AS position, id, filename, "
    "timestamp, analysis, visualizations FROM reports ORDER BY timestamp DESC, id LIMIT 100"
)

LATEST_REPORT_PER_FILE = (
    "SELECT filename, arg_min(id, (-epoch_us(timestamp), id)) AS id, max(timestamp) AS timestamp, "
    "CAST(count(*) AS BIGINT) AS n_reports FROM reports GROUP BY filename"
)

REPEATED_REPORTS = (
    "SELECT arg_min(id, (timestamp, id)) AS first_id, filename, CAST(count(*) AS BIGINT) AS n_reports, "
    "min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM reports "
    "GROUP BY filename, analysis, visualizations HAVING count(*) >= 2"
)
