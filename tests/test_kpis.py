"""Headline KPIs on small hand-built inputs, including gaps, nulls and ties."""

import datetime as dt
from decimal import Decimal

import pytest

from arrearlytics.plans import kpis, recovery

AS_OF = dt.date(2026, 4, 20)


def as_map(df):
    return {r["kpi"]: (r["value"], r["period"], r["previous_period"]) for r in df.collect()}


def money(v):
    return None if v is None else Decimal(str(v))


def billing_row(day, principal, pd1, pd8=0, pd31=0, cnt=10, cnt1=1, pd2=0, pd4=0, pd16=0):
    m = money
    return (day, cnt, cnt1, m(principal), m(pd1), m(pd2), m(pd4), m(0), m(pd8), m(0), m(0), m(0), m(pd16), m(pd31))


BILLING_SCHEMA = (
    "billing_date date, billing_instalment_cnt bigint, c_billing_instalment_cnt_pastdue_1d bigint, "
    "billing_principal decimal(28,2), c_billing_principal_pastdue_1d decimal(28,2), "
    "c_billing_principal_pastdue_2d decimal(28,2), c_billing_principal_pastdue_4d decimal(28,2), "
    "c_billing_principal_pastdue_6d decimal(28,2), c_billing_principal_pastdue_8d decimal(28,2), "
    "c_billing_principal_pastdue_9d decimal(28,2), c_billing_principal_pastdue_11d decimal(28,2), "
    "c_billing_principal_pastdue_13d decimal(28,2), c_billing_principal_pastdue_16d decimal(28,2), "
    "c_billing_principal_pastdue_31d decimal(28,2)"
)


def test_overdue_compares_same_days_of_previous_month(spark):
    rows = [
        billing_row(dt.date(2026, 4, 1), 100, 10, cnt=10, cnt1=2),
        billing_row(dt.date(2026, 4, 5), 100, None, cnt=10, cnt1=0),  # null balance counts as 0
        billing_row(dt.date(2026, 3, 2), 200, 10, cnt=20, cnt1=1),
        billing_row(dt.date(2026, 3, 20), 999, 999, cnt=1, cnt1=1),  # after day 5: excluded
    ]
    got = as_map(kpis.kpi_overdue(spark.createDataFrame(rows, BILLING_SCHEMA)))
    assert got["rate_prin_od"] == (pytest.approx(5.0), "2026-04", None)
    assert got["rate_prin_od_dif"] == (pytest.approx(0.0), "2026-04", "2026-03")
    assert got["rate_cnt_od"][0] == pytest.approx(10.0)
    assert got["rate_cnt_od_dif"][0] == pytest.approx(5.0)


def test_overdue_of_empty_previous_month_is_zero(spark):
    rows = [billing_row(dt.date(2026, 4, 3), 100, 20)]
    got = as_map(kpis.kpi_overdue(spark.createDataFrame(rows, BILLING_SCHEMA)))
    assert got["rate_prin_od_dif"][0] == pytest.approx(20.0)


def test_overdue_without_rows_keeps_null_rows(spark):
    got = as_map(kpis.kpi_overdue(spark.createDataFrame([], BILLING_SCHEMA)))
    assert set(got) == {"rate_prin_od", "rate_prin_od_dif", "rate_cnt_od", "rate_cnt_od_dif"}
    assert all(v[0] is None for v in got.values())


def test_weekly_cure_takes_latest_two_mature_weeks(spark):
    # Sunday weeks 2026-03-29 and 2026-04-05 are mature for k=7 at T=2026-04-20
    # (04-05 + 6 + 8 = 04-19); the week of 04-12 is not.
    rows = [
        billing_row(dt.date(2026, 3, 30), 1000, 100, pd8=40, pd16=20),
        billing_row(dt.date(2026, 4, 6), 1000, 100, pd8=30, pd16=10),
        billing_row(dt.date(2026, 4, 13), 1000, 100, pd8=0, pd16=0),
    ]
    got = as_map(kpis.kpi_weekly_cure(spark.createDataFrame(rows, BILLING_SCHEMA), AS_OF))
    assert got["wk_colrate7d"] == (pytest.approx(70.0), "2026-04-05", None)
    assert got["wk_colrate7d_dif"] == (pytest.approx(10.0), "2026-04-05", "2026-03-29")
    # k=15 needs week_start + 22 <= T: only 2026-03-29 qualifies, so the change is 0
    assert got["wk_colrate15d"] == (pytest.approx(80.0), "2026-03-29", None)
    assert got["wk_colrate15d_dif"][0] == 0.0


def test_monthly_cure_skips_fully_cured_months_for_7d(spark):
    # March is fully cured (8-day balance 0): its 7-day rate exists but is not eligible.
    rows = [
        billing_row(dt.date(2026, 2, 10), 1000, 100, pd8=50, pd31=10),
        billing_row(dt.date(2026, 3, 10), 1000, 100, pd8=0, pd31=0),
    ]
    got = as_map(kpis.kpi_monthly_cure(spark.createDataFrame(rows, BILLING_SCHEMA), AS_OF))
    assert got["mth_colrate7d"] == (pytest.approx(50.0), "2026-02", None)
    assert got["mth_colrate7d_dif"] == (0.0, "2026-02", None)
    assert got["mth_colrate30d"][0] == pytest.approx(90.0)


def test_merged_share_with_one_month_compares_with_itself(spark):
    share = spark.createDataFrame([("2026-04", Decimal("60"), Decimal("40"), 40.0)],
                                  "month string, pd1_ind0 decimal(28,2), pd1_ind1 decimal(28,2), ind1_share_pct double")
    got = as_map(kpis.kpi_merged_share(share))
    assert got["mth_ind1_ratio"][0] == 40.0 and got["mth1_ind1_ratio"][0] == 40.0
    assert got["mth_ind1_ratio_dif"][0] == 0.0


M1_SCHEMA = ("assigned_month string, month_day int, case_type string, assigned_principal decimal(18,2), "
             "assigned_case_cnt bigint, repaid_principal decimal(18,2), repaid_case_cnt bigint")


def test_m1_curve_adds_segments_into_overall(spark):
    rows = [("2026-04", 3, "new", Decimal(100), 1, Decimal(10), 1), ("2026-04", 3, "old", Decimal(300), 1, Decimal(90), 1),
            ("2026-04", 4, "new", Decimal(100), 1, None, None)]  # unsettled: dropped
    curve = recovery.m1_recovery_curve(spark.createDataFrame(rows, M1_SCHEMA))
    got = {(r["month_day"], r["segment"]): r["recovery_rate_pct"] for r in curve.collect()}
    assert got == {(3, "new"): 10.0, (3, "old"): 30.0, (3, "overall"): 25.0}


def test_m1_previous_falls_back_to_last_day_of_previous_month(spark):
    curve = spark.createDataFrame(
        [("2026-04", 19, "overall", 40.0), ("2026-03", 18, "overall", 20.0), ("2026-03", 31, "overall", 35.0),
         ("2026-04", 19, "new", 50.0), ("2026-03", 19, "new", None), ("2026-03", 25, "new", 45.0),
         ("2026-04", 10, "old", 30.0)],
        "assigned_month string, month_day int, segment string, recovery_rate_pct double")
    got = as_map(kpis.kpi_m1_recovery(curve))
    assert got["mth_mtdcolrate_m1"] == (40.0, "2026-04", None)
    assert got["mth_mtdcolrate_m1_dif"] == (pytest.approx(5.0), "2026-04", "2026-03")
    # same day present but null: the month's last day is used
    assert got["mth_mtdcolrate_m1new_dif"][0] == pytest.approx(5.0)
    # no previous month: change 0
    assert got["mth_mtdcolrate_m1old_dif"] == (0.0, "2026-04", None)


STAGE_SCHEMA = ("p_month string, day int, case_type string, assigned_principal decimal(28,2), "
                "overdue_added_principal decimal(28,2), repaid_principal decimal(28,2)")


def test_m2_kpi_drops_unsettled_rows_before_accumulating(spark):
    d = Decimal
    rows = [("2026-03", 1, "M2", d(100), d(0), d(10)), ("2026-03", 2, "M2", d(100), d(0), d(30)),
            ("2026-04", 1, "M2", d(100), d(0), d(20)), ("2026-04", 2, "M2", d(500), d(0), None)]
    got = as_map(kpis.kpi_m2_recovery(spark.createDataFrame(rows, STAGE_SCHEMA)))
    assert got["mth_mtdcolrate_m2"] == (pytest.approx(20.0), "2026-04", None)
    assert got["mth_mtdcolrate_m2_dif"][0] == pytest.approx(10.0)


def test_directions_read_unrounded_changes(spark):
    rows = [("rate_prin_od_dif", -0.001), ("mth_colrate7d_dif", -0.001), ("wk_colrate7d_dif", 0.0),
            ("mth_colrate30d_dif", None), ("mm", 4.0)]
    got = {r["kpi"]: (r["direction"], r["favourable"])
           for r in kpis.kpi_directions(spark.createDataFrame(rows, "kpi string, value double")).collect()}
    assert got == {"rate_prin_od_dif": ("down", True), "mth_colrate7d_dif": ("down", False),
                   "wk_colrate7d_dif": ("up", True), "mth_colrate30d_dif": (None, None)}


def test_template_coverage_statuses(spark):
    computed = spark.createDataFrame([("mm", 4.0), ("DD", None), ("rate_cnt_od", 1.0)], "kpi string, value double")
    got = {r["kpi"]: (r["status"], r["severity"]) for r in
           kpis.kpi_template_coverage(computed, ["mm", "DD", "no_such_name"], strict=True).collect()}
    assert got["mm"] == ("ok", None)
    assert got["DD"] == ("uncomputed", "fail")
    assert got["no_such_name"] == ("unknown", "fail")
    assert got["rate_cnt_od"] == ("unused", "warn")


def test_report_has_every_catalogue_name(spark):
    rows = kpis.kpi_report(kpis.kpi_calendar(spark, AS_OF)).collect()
    assert len(rows) == 33 and len({r["kpi"] for r in rows}) == 33
    cal = {r["kpi"]: r["value"] for r in rows if r["unit"] in ("month", "day")}
    assert cal == {"mm": 4.0, "mm1": 3.0, "mm2": 2.0, "DD": 20.0, "DD1": 19.0}


def test_strict_template_coverage_stops_on_missing_names(spark):
    computed = spark.createDataFrame([("mm", 4.0)], "kpi string, value double")
    coverage = kpis.kpi_template_coverage(computed, ["mm", "DD"], strict=True)
    with pytest.raises(kpis.TemplateNotCovered, match="DD"):
        kpis.require_covered(coverage)
    relaxed = kpis.kpi_template_coverage(computed, ["mm", "DD"], strict=False)
    assert kpis.require_covered(relaxed).count() == 2
