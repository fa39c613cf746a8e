"""Physical plans: pushdown, pruning, per-task limits and no Python in the core."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tableprof.operators.numeric import outlier_figures
from tableprof.plans import measurements, reports
from tableprof.plans.database import database_inputs
from tableprof.plans.report import build_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_lookup_pushes_the_id_filter_to_the_scan(spark, sf001):
    plan = _plan(reports.get_report(spark, sf001, "some-id"))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,some-id)]" in plan


def test_projection_reads_only_numeric_columns(spark, sf001):
    plan = _plan(measurements.select_numeric(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "station" not in schema and "site_note" not in schema and "reading_id" in schema


def test_top_values_limit_rows_per_task_before_the_window(spark, sf001):
    plan = _plan(measurements.top_values(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job",
    [
        measurements.summary_statistics,
        measurements.outlier_summary,
        measurements.correlation_matrix,
        measurements.histogram,
        measurements.categorical_summary,
        measurements.null_profile,
        measurements.missingness_grid,
    ],
)
def test_core_operators_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_full_report_has_no_cross_joins(spark, sf001):
    df = measurements.profile_table(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_of_tables_counts_text_once_and_sends_fences_to_the_values(spark):
    rows = spark.range(40).selectExpr("id", "cast(id % 7 as string) as code", "if(id % 3 = 0, null, 'x') as mark")
    inputs = database_inputs({"one": rows, "two": rows.drop("mark")})
    built = build_reports(inputs)
    tops = {r.table_name: r.analysis.categorical_analysis for r in built.collect()}
    assert [(c.column_name, c.unique_count, c.missing_count) for c in tops["one"]] == [("code", 7, 0), ("mark", 1, 14)]
    assert [(v.value, v.frequency) for v in tops["one"][1].top_values] == [("x", 26)]
    final = built._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[[^\]]*value#", final)

    group = ["table_name", "position", "column_name"]
    bounds = inputs.numeric.groupBy(*group).agg(*[F.avg("value").alias(c) for c in ("q1", "q3", "lower_bound", "upper_bound")])
    figures = outlier_figures(inputs.numeric, bounds, group)
    assert "ResolvedHint" in figures._jdf.queryExecution().analyzed().toString()
