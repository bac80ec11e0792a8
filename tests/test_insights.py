"""Drivers, forecasts and call outcomes on small tables worked out by hand."""

import datetime as dt

import pytest

from arrearlytics import jobs
from arrearlytics.plans import insights
from arrearlytics.sources.tables import SCHEMAS
from tests.conftest import table_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_effects_add_up_to_the_headline_change(spark, folder):
    path = table_dir(folder)
    change = {r["kpi"]: r["value"] for r in jobs.kpi_overdue(spark, path).collect()}["rate_prin_od_dif"]
    rows = jobs.overdue_change_drivers(spark, path).collect()
    assert sum(r["mix_effect_pp"] + r["rate_effect_pp"] for r in rows) == pytest.approx(change)


def test_a_period_without_principal_has_no_effects(spark):
    segments = spark.createDataFrame([("A", 0, 100.0, 10.0, 0.0, 0.0), ("A", None, 0.0, 0.0, 0.0, 0.0)],
                                     "product_code string, c_billing_user_overdue_ind int, cur_billed double, "
                                     "cur_overdue double, prev_billed double, prev_overdue double")
    got = {r["c_billing_user_overdue_ind"]: tuple(r)[2:] for r in insights.overdue_change_drivers(segments).collect()}
    assert got == {0: (None, 100.0, None, 10.0, None, None), None: (None, 0.0, None, None, None, None)}


def test_forecast_uses_what_earlier_months_gained(spark):
    rates = spark.createDataFrame(
        [("S1", "2026-01", 10, 20.0), ("S1", "2026-01", 31, 50.0), ("S1", "2026-02", 12, 30.0), ("S1", "2026-02", 28, 40.0),
         ("S1", "2026-03", 9, 10.0), ("S1", "2026-03", 31, 30.0), ("S1", "2026-04", 11, 25.0), ("M2", "2026-04", 3, 5.0)],
        "bucket string, p_month string, day int, rate double")
    got = {r["bucket"]: tuple(r)[1:] for r in insights.recovery_forecast(rates).collect()}
    # Gains after day 11: 30, 40 (no day up to the 11th) and 20; errors |40 - 30| and |20 - 35|.
    assert got == {"S1": ("2026-04", 11, 25.0, 55.0, 45.0, 65.0, 12.5), "M2": ("2026-04", 3, 5.0, None, None, None, None)}


def test_days_in_vain_start_anew_after_a_contact(spark):
    def call(number, day, case, hit):
        return (number, dt.date(2026, 4, day), case, "E", "u", "PTP" if hit else None, "16", "S", "T", "T" if hit else "F", "F")

    rows = [call(1, 1, 1, False), call(2, 2, 1, False), call(3, 2, 1, True), call(4, 9, 1, False), call(5, 10, 1, False),
            call(5, 10, 1, False), call(6, 1, 2, True), call(7, 30, 2, True)]
    got = insights.contact_decay(spark.createDataFrame(rows, SCHEMAS["call_log"]), "2026-04-20").orderBy("vain_days").collect()
    assert [tuple(r) for r in got] == [(0, 3, 2, 3, 1, 1 / 3, 3.0), (1, 2, 1, 3, 1, 0.5, 3.0)]
