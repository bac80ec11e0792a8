"""Physical plans: date windows reach the Parquet scan, only needed columns are
read, no job runs Python code per row, and results are properties of the data
rather than of its partitioning."""

import pytest
from pyspark.sql import functions as F

from arrearlytics import jobs
from arrearlytics.plans import marts
from arrearlytics.sources.tables import load_source
from tests.conftest import table_dir

MART_FILTERS = {
    "s_class_all": "LessThanOrEqual(p_date,2026-04-20)",
    "m0_billing": "LessThanOrEqual(billing_date,2026-04-19)",
    "agency_daily": "LessThanOrEqual(date,2026-04-20)",
    "worktime_total": "GreaterThanOrEqual(p_date,2026-02-01)",
    "full_call": "GreaterThanOrEqual(dt,2026-01-10)",
    "connect_rate": "GreaterThanOrEqual(created_date,2025-12-21)",
    "precall_task": "GreaterThanOrEqual(call_create_date,2026-02-19)",
    "precall_afterkeep": "GreaterThanOrEqual(dt,20260219)",
    "case_stock": "EqualTo(area_type,collection_queue)",
}


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", sorted(MART_FILTERS))
def test_date_window_is_pushed_to_the_scan(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, table_dir("sf0.01")))
    assert "PushedFilters" in plan and MART_FILTERS[name] in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.s_class_all(spark, table_dir("sf0.01")))
    assert "ledger_id" not in plan and "team_id" not in plan


@pytest.mark.parametrize("name", [
    "s_class_all", "connect_rate", "stage_recovery_table", "agency_ranking", "kpi_report", "dialler_trend",
    "caseload_breakdown", "source_repeat_check", "stage_mart_checks",
])
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, table_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_results_do_not_depend_on_partitioning(spark):
    folder = table_dir("sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        small = jobs.full_call(spark, folder).collect()
        curve_small = jobs.agency_recovery_curve(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, small)) == sorted(map(tuple, jobs.full_call(spark, folder).collect()))
    assert sorted(map(tuple, curve_small)) == sorted(map(tuple, jobs.agency_recovery_curve(spark, folder).collect()))


def test_all_cases_split_into_new_and_old(spark):
    keys = ["p_month", "day", "case_type"]
    amounts = ["assigned_principal", "overdue_added_principal", "repaid_principal"]
    ledger = load_source(spark, "stage_ledger", table_dir("odd")).where("assign_type IS NOT NULL")
    total = marts.s_class_all(ledger)
    parts = marts.s_class_new(ledger).unionByName(marts.s_class_mtd(ledger)).groupBy(*keys).agg(
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in amounts])
    assert total.count() > 0
    assert total.exceptAll(parts).count() == 0 and parts.exceptAll(total).count() == 0
