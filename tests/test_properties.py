"""Properties that hold whatever the data: marts add up, curves end at the
monthly totals, and the same-day comparison matches a brute-force reading."""

import datetime as dt
import random

from pyspark.sql import functions as F

from arrearlytics.plans import kpis, marts, recovery
from arrearlytics.sources.tables import load_source
from tests.conftest import table_dir

AS_OF = dt.date(2026, 4, 20)


def test_grouped_billing_adds_up_to_billing(spark):
    billing = load_source(spark, "billing_cohorts", table_dir("odd")).where(F.col("c_billing_user_overdue_ind").isin(0, 1))
    whole = marts.m0_billing(billing, AS_OF)
    grouped = marts.m0_billing_grouped(billing, AS_OF).groupBy("billing_date").agg(
        *[F.sum(c).cast(whole.schema[c].dataType).alias(c) for c in marts.BILLING_MEASURES])
    assert whole.count() > 0
    assert whole.exceptAll(grouped).count() == 0 and grouped.exceptAll(whole).count() == 0


def test_last_running_sum_equals_monthly_total(spark):
    daily = marts.s_class_all(load_source(spark, "stage_ledger", table_dir("odd")), AS_OF)
    curve = recovery.stage_recovery_curve(daily)
    last = curve.groupBy("case_type", "p_month").agg(
        F.max_by("cum_base", "day").alias("base"), F.max_by("cum_repaid", "day").alias("repaid"))
    totals = daily.groupBy("case_type", "p_month").agg(
        F.sum(F.coalesce("assigned_principal", F.lit(0)) + F.coalesce("overdue_added_principal", F.lit(0)))
        .cast("decimal(28,2)").alias("base"),
        F.sum(F.coalesce("repaid_principal", F.lit(0))).cast("decimal(28,2)").alias("repaid"))
    assert last.exceptAll(totals).count() == 0 and totals.exceptAll(last).count() == 0


def brute_same_day_previous(rows):
    """Per segment: latest month's last day value against the previous month
    on the same day, else that month's last day."""
    out = {}
    for seg in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == seg]
        months = sorted({r[1] for r in mine}, reverse=True)
        cur = [r for r in mine if r[1] == months[0]]
        anchor = max(r[2] for r in cur)
        value = next(r[3] for r in cur if r[2] == anchor)
        prev = None
        if len(months) > 1:
            earlier = [r for r in mine if r[1] == months[1]]
            same = [r[3] for r in earlier if r[2] == anchor and r[3] is not None]
            prev = same[0] if same else next(r[3] for r in earlier if r[2] == max(e[2] for e in earlier))
        out[seg] = (months[0], value, months[1] if len(months) > 1 else None, prev)
    return out


def test_same_day_previous_matches_brute_force(spark):
    rng = random.Random(7)
    for _ in range(8):
        rows = []
        for seg in ("a", "b", "c"):
            for month in rng.sample(["2026-01", "2026-02", "2026-03", "2026-04"], rng.randint(1, 3)):
                for day in rng.sample(range(1, 32), rng.randint(1, 6)):
                    rows.append((seg, month, day, None if rng.random() < 0.2 else round(rng.uniform(0, 100), 3)))
        df = spark.createDataFrame(rows, "segment string, month string, day int, rate double")
        got = {r["segment"]: (r["cur_period"], r["cur_value"], r["prev_period"], r["prev_value"])
               for r in kpis.same_day_previous(df, ["segment"], "month", "day", "rate").collect()}
        assert got == brute_same_day_previous(rows)
