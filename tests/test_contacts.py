"""Contact history per case and the checks of the 31-180 days mart, on small made-up tables."""

import datetime as dt

from arrearlytics.functions.calendar import parse_day
from arrearlytics.plans import marts, quality
from arrearlytics.sources.tables import SCHEMAS

DAY = dt.date(2026, 4, 1)


def call(number, day, case=1, connected="F", comment=None):
    return (number, DAY + dt.timedelta(days=day), case, "E", "u", comment, "16", "S", "T", connected, "F")


def test_contact_history(spark):
    rows = [call(1, 0), call(2, 1, connected="T", comment="PTP"), call(2, 1, connected="T", comment="PTP"),
            call(3, 1), call(4, 3), call(5, 3), call(6, 4, case=2), call(7, 90, case=3), call(8, 2, case=None)]
    calls = spark.createDataFrame(rows, SCHEMAS["call_log"])
    got = {r["case_id"]: r for r in marts.case_contact_history(calls, "2026-04-20").collect()}
    assert set(got) == {1, 2}
    assert (got[1]["calls"], got[1]["call_days"], got[1]["connected_calls"], got[1]["calls_since_connected"]) == (5, 3, 1, 2)
    assert got[1]["last_connected_date"] == DAY + dt.timedelta(days=1)
    assert (got[2]["last_connected_date"], got[2]["calls_since_connected"]) == (None, 1)


def test_empty_marts_fail_their_domain_checks(spark):
    empty = spark.createDataFrame([], "p_month string, day int, case_type string, assigned_principal decimal(18,2), "
                                      "overdue_added_principal decimal(18,2), repaid_principal decimal(18,2)")
    found = quality.stage_mart_checks(empty, empty, empty, empty).where("rule = 'case_types'").collect()
    assert {r["dataset"]: r["violations"] for r in found} == {
        "s_class_all": 3, "s_class_new": 3, "s_class_mtd": 3, "m2_class_all": 1}
    late = {r["rule"]: r["violations"] for r in quality.m6_mart_checks(empty).collect()}
    assert late == {"not_empty": 1, "columns": 0, "unique_day": 0, "no_case_type": 1}


def test_days_are_read_in_two_shapes_only(spark):
    days = spark.createDataFrame([("2026-04-19",), ("20260419",), ("2026-0419",), ("202604-19",)], "d string")
    assert [r[0] for r in days.select(parse_day(days["d"])).collect()] == [dt.date(2026, 4, 19)] * 2 + [None] * 2
