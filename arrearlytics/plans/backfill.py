"""The marts of many as-of dates at once.

Each source is read once, over the days that any of the dates looks back on,
and summed by day.  Every daily row then goes to all dates whose window covers
it, and the marts are finished for all dates together, each with a column
``as_of``.  Marts that hold the same row for a day or month whatever the date
are built once and shared out in the same way.  Only the M1 snapshot has rows
of its own for every date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.functions import classify as cls
from arrearlytics.plans import marts

BY = ("as_of",)


def marts_of_dates(src: dict[str, DataFrame], dates: list[dt.date], keep=lambda df: df) -> dict[str, DataFrame]:
    """Every mart of a weekly extract and ``m6_class_all`` for all ``dates``.

    The rows of one date equal those of a run for that date.  ``keep`` is
    applied to aggregates that several marts share.
    """
    last, span = max(dates), (max(dates) - min(dates)).days

    stage = _shared(src["stage_ledger"], dates, marts.stage_window, F.col("case_type").isin(*C.S_MODULES, C.M2_BUCKET),
                    ["p_date", "p_month", "case_type", marts.case_scope().alias("scope")], _sums(marts.STAGE_AMOUNTS))
    out = marts.stage_marts_from(keep(stage.withColumn("day", F.dayofmonth("p_date"))), BY)

    aging = _shared(src["aging_ledger"], dates, marts.stage_window, F.col("installment_max_overdue_days").between(31, 180),
                    ["p_date", "p_month"], _sums(marts.STAGE_AMOUNTS))
    out["m6_class_all"] = aging.groupBy(*BY, "p_month", F.dayofmonth("p_date").alias("day")).agg(
        *[F.sum(c).cast(marts.AMOUNT_SUM).alias(c) for c in marts.STAGE_AMOUNTS])

    amounts = ("repaid_principal", "mtd_daily_assign_amt")
    agencies = _shared(src["agency_ledger"], dates, marts.agency_window, F.lit(True),
                       ["mth", "date", "case_type", "collector_ins"], _sums(amounts))
    out["agency_daily"] = agencies.groupBy(*BY, "mth", F.dayofmonth("date").alias("dt"), "case_type", "collector_ins").agg(
        *[F.sum(c).cast(marts.AMOUNT_SUM).alias(c) for c in amounts])

    minutes = marts.worktime_sums()
    days = _shared(src["collector_days"], dates, marts.worktime_window, cls.eligible_collector_day(C.MIN_WORK_MINUTES),
                   ["p_date", "area_type", "area_ranking_type"], minutes)
    measures = [c for c in days.columns if c[:2] in ("s_", "n_")]
    slots = keep(days.groupBy(*BY, *marts.worktime_slots()).agg(*_sums(measures)))
    out |= marts.worktime_marts_from(slots, F.col("as_of"), BY)

    effort = _shared(
        src["call_productivity"], dates, lambda t: marts.recent("dt", t, C.CALL_EFFORT_LOOKBACK_DAYS), marts.call_effort_scope(),
        ["dt", F.concat(F.col("case_type"), F.lit("-"), F.col("rank_type")).alias("case_type")],
        _sums(marts.CALL_EFFORT_SUMS + marts.CALL_EFFORT_HIDDEN_SUMS))
    out["full_call"] = marts.full_call_from(effort, BY)

    def called(t):
        return marts.recent("created_date", t, C.CALL_LOG_LOOKBACK_DAYS)

    calls = marts.daily_calls(src["call_log"].where(_any(called, dates)))
    out["connect_rate"] = marts.connect_rate_from(on_dates(calls, dates, called), BY)

    billing = marts.billing_marts(src["billing_cohorts"], last, C.BILLING_LOOKBACK_DAYS + span, keep=keep)
    for name, df in billing.items():
        out[name] = on_dates(df, dates, marts.billing_window)

    def stocked(t):
        first, latest = cal.month_bounds(t, C.STAGE_LOOKBACK_DAYS, compact=True)
        return F.col("mth").between(first, latest)

    out["case_stock"] = on_dates(marts.case_stock(src["case_stock_days"], last, C.STAGE_LOOKBACK_DAYS + span), dates, stocked)

    lookback = C.DIALLER_LOOKBACK_DAYS
    tasks = marts.precall_task(src["dial_batches"], src["dial_tasks"], last, lookback + span)
    out["precall_task"] = on_dates(tasks, dates, lambda t: marts.recent("call_date", t, lookback))
    kept = marts.precall_afterkeep(src["kept_case_calls"], src["holiday_calendar"], last, lookback + span)
    out["precall_afterkeep"] = on_dates(kept, dates, lambda t: F.col("dt").between(
        cal.day_text(cal.days_before(t, lookback)), cal.day_text(t)))

    snapshots = [marts.m1_assignment_repayment(src["m1_snapshot"], t).withColumn("as_of", F.lit(t)) for t in dates]
    out["m1_assignment_repayment"] = reduce(DataFrame.unionByName, snapshots)
    return out


def on_dates(df: DataFrame, dates: list[dt.date], window: Callable[[dt.date], Column]) -> DataFrame:
    """Each row of ``df`` once for every one of ``dates`` whose ``window`` covers it, in the column ``as_of``."""
    covering = F.array_compact(F.array(*[F.when(window(t), F.lit(t)) for t in dates]))
    return df.withColumn("as_of", F.explode(covering))


def _any(window: Callable[[dt.date], Column], dates: list[dt.date]) -> Column:
    return reduce(or_, map(window, dates))


def _shared(source: DataFrame, dates, window, scope: Column, keys: list, sums: list[Column]) -> DataFrame:
    """Daily sums of the rows in ``scope``, read once and given to each date whose window covers them."""
    return on_dates(source.where(_any(window, dates) & scope).groupBy(*keys).agg(*sums), dates, window)


def _sums(columns) -> list[Column]:
    return [F.sum(c).alias(c) for c in columns]
