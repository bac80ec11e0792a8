"""Quality rules: each one fed an input that breaks it, and one that passes."""

import datetime as dt
from decimal import Decimal

import pytest

from arrearlytics.plans import quality

STAGE = ("p_month string, day int, case_type string, assigned_principal decimal(28,2), "
         "overdue_added_principal decimal(28,2), repaid_principal decimal(28,2)")


def findings(df):
    return {(r["dataset"], r["rule"]): (r["severity"], r["passed"], r["violations"]) for r in df.collect()}


def test_stage_rules_flag_missing_types_extra_types_and_overpayment(spark):
    d = Decimal
    good = spark.createDataFrame([("2026-04", 1, t, d(100), d(0), d(10)) for t in ("S1", "S2", "S3")], STAGE)
    bad = spark.createDataFrame([("2026-04", 1, "S1", d(100), d(0), d(150)), ("2026-04", 1, None, d(1), d(0), d(0)),
                                 ("2026-04", 2, "s1", d(0), d(0), d(5))], STAGE)
    m2 = spark.createDataFrame([("2026-04", 1, "M2", d(1), d(0), d(0)), ("2026-04", 1, "M2", d(1), d(0), d(0))], STAGE)
    got = findings(quality.stage_mart_checks(good, bad, good, m2))
    assert got[("s_class_all", "rows_per_day")] == ("fail", True, 0)
    assert got[("s_class_all", "case_types")] == ("fail", True, 0)
    assert got[("s_class_new", "rows_per_day")] == ("fail", False, 2)
    # observed {S1, null, s1} against {S1, S2, S3}: null and s1 extra, S2 and S3 missing
    assert got[("s_class_new", "case_types")] == ("fail", False, 4)
    assert got[("s_class_new", "rate_over_100")] == ("warn", False, 1)
    assert ("s_class_mtd", "rate_over_100") not in got
    assert got[("m2_class_all", "unique_day")] == ("fail", False, 1)
    assert got[("m2_class_all", "columns")] == ("fail", True, 0)


def test_billing_gaps_and_rows_per_date(spark):
    rows = [(dt.date(2026, 4, 1),), (dt.date(2026, 4, 2),), (dt.date(2026, 4, 4),), (dt.date(2026, 4, 4),)]
    m0 = spark.createDataFrame(rows, "billing_date date")
    m1 = spark.createDataFrame([("2026-04", "new", Decimal(1), Decimal(2), 1)],
                               "assigned_month string, case_type string, assigned_principal decimal(18,2), "
                               "repaid_principal decimal(18,2), repaid_case_cnt bigint")
    empty = spark.createDataFrame([], "billing_date date")
    got = findings(quality.m1_billing_checks(m1, m0, empty))
    assert got[("m0_billing", "date_gaps")] == ("fail", False, 1)
    assert got[("m0_billing", "rows_per_date")] == ("fail", False, 1)
    assert got[("m0_billing_grouped", "not_empty")] == ("fail", False, 1)
    assert got[("m0_billing_grouped", "date_gaps")] == ("fail", True, 0)
    assert got[("m1_assignment_repayment", "min_months")] == ("fail", False, 2)
    assert got[("m1_assignment_repayment", "case_types")][2] == 1
    assert got[("m1_assignment_repayment", "rate_over_100")][2] == 1
    missing = quality.missing_dates(m0, "billing_date").collect()
    assert [r["missing_date"] for r in missing] == [dt.date(2026, 4, 3)]


def test_dialler_ranges_let_null_and_nan_pass(spark):
    task = spark.createDataFrame(
        [(dt.date(2026, 4, 1), "full_time", "RA", 0.1, 0.5, 10.0, 0.2),
         (dt.date(2026, 4, 2), "full_time", "RA", 0.1, 0.5, 10.01, 0.2),
         (dt.date(2026, 4, 3), "manual", "RB", None, float("nan"), None, 1.5),
         (dt.date(2026, 4, 3), "manual", "RB", 0.0, 0.0, 0.0, 0.0),
         (dt.date(2026, 4, 4), None, None, 0.0, 0.0, 0.0, 0.0)],
        "call_date date, pre_type string, stage string, conn_loss_ratio double, conn_ratio double, "
        "eff_duration_ratio double, vm_ratio_agent_conn double")
    keep = spark.createDataFrame(
        [("20260401", "full_time", "RA", 0.5, 2.0, 0.5), ("2026-04-02", "manual", "RB", 1.2, -1.0, None),
         ("0402", "other", "RC", None, None, 1.0)],
        "dt string, type string, stage string, keep_rate double, avg_callcnt_percase_afterkeep double, "
        "conn_rate_afterkeep double")
    got = findings(quality.precall_mart_checks(task, keep))
    assert got[("precall_task", "eff_duration_range")][2] == 1
    assert got[("precall_task", "ratio_range")][2] == 1
    assert got[("precall_task", "duplicate_key")][2] == 1
    assert got[("precall_task", "null_stage")][2] == 1
    assert got[("precall_task", "mode_domain")][2] == 1
    assert got[("precall_afterkeep", "date_shape")][2] == 1
    assert got[("precall_afterkeep", "rate_range")][2] == 1
    assert got[("precall_afterkeep", "negative_calls")][2] == 1
    assert got[("precall_afterkeep", "mode_domain")][2] == 1


def test_validation_status_levels(spark):
    f = spark.createDataFrame([("a", "r", "warn", False, 1), ("b", "r", "fail", True, 0)], quality.FINDING_SCHEMA)
    incomplete = {r["dataset"]: r["status"] for r in quality.validation_status(f, ["a", "b", "c"]).collect()}
    assert set(incomplete.values()) == {2}
    passing = quality.validation_status(f, ["a", "b"]).collect()
    assert {r["status"] for r in passing} == {0}
    failed = spark.createDataFrame([("a", "r", "fail", False, 3)], quality.FINDING_SCHEMA)
    assert {r["status"] for r in quality.validation_status(failed, ["a"]).collect()} == {1}


def test_repeat_profile_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "X")], "a int, b string")
    row = quality.repeat_profile("t", df).first()
    assert (row["rows"], row["distinct_rows"], row["repeated_rows"]) == (4, 3, 1)


def test_month_profile_reads_both_date_shapes(spark):
    df = spark.createDataFrame([("20260401",), ("2026-04-09",), ("bad",), (None,)], "dt string")
    got = {r["month"]: (r["rows"], r["first_date"], r["last_date"])
           for r in quality.month_profile("t", df, "dt").collect()}
    assert got == {"2026-04": (2, dt.date(2026, 4, 1), dt.date(2026, 4, 9)), None: (2, None, None)}


def test_as_of_resolution_fails_without_overdue(spark):
    billing = spark.createDataFrame([(dt.date(2026, 4, 1), Decimal(0)), (dt.date(2026, 4, 2), None)],
                                    "billing_date date, c_billing_principal_pastdue_1d decimal(18,2)")
    with pytest.raises(Exception, match="no billing date"):
        quality.resolve_as_of(billing).collect()
    ok = spark.createDataFrame([(dt.date(2026, 4, 1), Decimal(5)), (dt.date(2026, 4, 2), Decimal(0))],
                               "billing_date date, c_billing_principal_pastdue_1d decimal(18,2)")
    assert quality.resolve_as_of(ok).first()["as_of"] == dt.date(2026, 4, 2)


def test_completeness_missing_stops_and_extra_warns(spark):
    manifest = spark.createDataFrame([("a",), ("x",)], "dataset string")
    got = {r["dataset"]: (r["status"], r["severity"]) for r in
           quality.dataset_completeness(manifest, ["a", "b"]).collect()}
    assert got == {"a": ("present", None), "b": ("missing", "fail"), "x": ("extra", "warn")}
    with pytest.raises(quality.DatasetMissing):
        quality.require_complete(quality.dataset_completeness(manifest, ["a", "b"]))


def test_same_as_of_uses_each_datasets_latest_row(spark):
    t1, t2 = dt.datetime(2026, 4, 1, 9), dt.datetime(2026, 4, 2, 9)
    manifest = spark.createDataFrame(
        [("m0_billing", dt.date(2026, 4, 13), t1), ("m0_billing", dt.date(2026, 4, 20), t2),
         ("m0_billing_grouped", dt.date(2026, 4, 13), t1),
         ("worktime_total", dt.date(2026, 4, 20), t2), ("worktime_call", dt.date(2026, 4, 20), t2)],
        "dataset string, data_fetch_date date, query_time timestamp")
    groups = {"m0_billing": ("m0_billing", "m0_billing_grouped"), "worktime_total": ("worktime_total", "worktime_call")}
    got = findings(quality.same_as_of(manifest, groups))
    assert got[("m0_billing", "same_as_of")] == ("warn", False, 1)
    assert got[("worktime_total", "same_as_of")] == ("warn", True, 0)
