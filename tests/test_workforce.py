"""Worked examples for caseload rollups and cumulative recovery curves."""

from decimal import Decimal

import pytest

from arrearlytics.plans import recovery, workforce
from arrearlytics.sources.tables import SCHEMAS

CASE_STOCK = ("mth string, case_group_type string, col_type string, case_stock_cnt bigint, num_dt bigint, "
              "avg_case_stock_cnt_daily double, avg_num_col_daily double, avg_case_stock_cnt_daily_percol double")


def test_rollup_divides_total_stock_by_mean_days(spark):
    rows = [("202604", "S1", "non_predictive", 100, 10, 10.0, 2.0, 5.0),
            ("202604", "S2", "non_predictive", 400, 20, 20.0, 3.0, 6.67)]
    got = {r["segment"]: r for r in workforce.caseload_rollup(spark.createDataFrame(rows, CASE_STOCK)).collect()}
    assert got["non_predictive"]["case_daily"] == pytest.approx(500 / 15)
    assert got["non_predictive"]["percol"] == pytest.approx(500 / 15 / 5)
    assert got["overall"]["case_daily"] == pytest.approx(500 / 15)
    # a staffing mode without rows keeps its row with nulls
    assert got["predictive"]["case_daily"] is None and got["predictive"]["percol"] is None


def test_breakdown_adds_group_values_and_drops_all_zero_groups(spark):
    rows = [("202604", "S1", "non_predictive", 100, 10, 10.0, 2.0, 5.0),
            ("202604", "S2", "non_predictive", 400, 20, 20.0, 3.0, 6.67),
            ("202603", "S3", "predictive", 0, 0, 0.0, 0.0, 0.0)]
    stock = spark.createDataFrame(rows, CASE_STOCK)
    out = workforce.caseload_breakdown(stock, workforce.caseload_rollup(stock), "2026-04-20").collect()
    got = {(r["mth"], r["col_type"], r["case_group_type"]): r for r in out}
    assert got[("202604", "non_predictive", "all")]["cases"] == pytest.approx(30.0)
    assert got[("202604", "non_predictive", "all")]["staff"] == pytest.approx(5.0)
    assert got[("202603", "non_predictive", "S1")]["cases"] == 0.0  # missing month filled with 0
    assert not any(k[1] == "predictive" and k[2] == "S3" for k in got)


def test_recovery_curve_accumulates_and_guards_empty_base(spark):
    d = Decimal
    daily = spark.createDataFrame(
        [("2026-04", 1, "S1", d(0), d(0), d(5)), ("2026-04", 2, "S1", d(100), d(0), d(15)),
         ("2026-04", 3, "S1", d(50), d(50), d(30)), ("2026-04", 4, "S1", None, None, None)],
        "p_month string, day int, case_type string, assigned_principal decimal(28,2), "
        "overdue_added_principal decimal(28,2), repaid_principal decimal(28,2)")
    got = [r["recovery_rate_pct"] for r in recovery.stage_recovery_curve(daily).orderBy("day").collect()]
    assert got == [0.0, pytest.approx(20.0), pytest.approx(25.0), pytest.approx(25.0)]


def test_scorecard_has_every_month_and_module(spark):
    none = {n: spark.createDataFrame([], SCHEMAS[n]) for n in (
        "stage_ledger", "case_stock_days", "collector_days", "call_productivity")}
    rows = workforce.stage_scorecard(*none.values(), "2026-01-01").collect()
    assert sorted((r["month"], r["case_type"]) for r in rows) == [
        (m, s) for m in ("2025-10", "2025-11", "2025-12") for s in ("S1", "S2", "S3")]
    assert all(tuple(r)[2:] == (0.0, None, None, None, None) for r in rows)
