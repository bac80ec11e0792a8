"""Workforce analytics: work-time comparison, caseload per collector, and result beside effort.

But for the scorecard, inputs are the monthly marts (``worktime_*`` and
``case_stock``), a few thousand rows at most.  Month x group grids are built by exploding the months
of the look-back window, which are known from the as-of date alone, and
semi-joining the months actually present: no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.functions.classify import eligible_collector_day, queue_label
from arrearlytics.operators.ratios import ratio
from arrearlytics.plans.marts import call_effort_scope, case_stock_scope


def worktime_comparison(worktime_rows: DataFrame, channel: str = "total") -> DataFrame:
    """Work time per S-module queue label, slot and month with each group's latest change.

    ``latest_diff`` is the month-on-month change of the latest month of that
    (queue label, slot), 0 when missing, repeated on each of its rows.
    """
    rows = worktime_rows.where(F.col("area_type").isin(*C.S_MODULES)).select(
        queue_label(F.col("area_type"), F.col("area_ranking_type")).alias("queue_label"),
        "scope_x", "p_month", "avg_eff_worktime", "diff_avg_eff_worktime",
    )
    group = Window.partitionBy("queue_label", "scope_x")
    latest = F.max_by("diff_avg_eff_worktime", "p_month").over(group)
    return rows.select(
        F.lit(channel).alias("channel"), "queue_label", "scope_x", "p_month", "avg_eff_worktime",
        F.coalesce(latest, F.lit(0.0)).alias("latest_diff"),
    )


STAFFING_SEGMENTS = ("non_predictive", "predictive", "overall")


def caseload_rollup(case_stock: DataFrame) -> DataFrame:
    """Monthly daily caseload, staff and caseload per collector per staffing mode and overall.

    ``case_daily = Σstock / mean(num_dt)``, ``num_col = Σ avg_num_col_daily`` and
    ``percol = case_daily / num_col``; null for an empty segment or a zero
    divisor.  Each row feeds its own mode and ``overall`` in one aggregation.
    """
    seg = F.explode(F.array(F.col("col_type"), F.lit("overall"))).alias("segment")
    sums = case_stock.select("mth", seg, "case_stock_cnt", "num_dt", "avg_num_col_daily").groupBy(
        "mth", "segment"
    ).agg(
        F.sum("case_stock_cnt").alias("stock"),
        F.avg("num_dt").alias("days"),
        F.sum("avg_num_col_daily").alias("num_col"),
    )
    grid = case_stock.select("mth").distinct().withColumn(
        "segment", F.explode(F.array(*[F.lit(s) for s in STAFFING_SEGMENTS]))
    )
    out = grid.join(sums, ["mth", "segment"], "left")
    case_daily = ratio("stock", "days")
    return out.select(
        "mth", "segment", case_daily.alias("case_daily"), F.col("num_col").cast("double").alias("num_col"),
        ratio(case_daily, "num_col").alias("percol"),
    )


def caseload_breakdown(case_stock: DataFrame, rollup: DataFrame, as_of=C.REPORT_DATE,
                       lookback_days: int = C.STAGE_LOOKBACK_DAYS) -> DataFrame:
    """Per case group and staffing mode: daily caseload, daily staff and caseload per
    collector for every month, plus an ``all`` row per mode and month.

    Missing cells are 0; a (mode, group) that is 0 in every month is dropped.
    The ``all`` row adds the group values and takes ``percol`` from the rollup.
    """
    first, last = cal.month_bounds(as_of, lookback_days, compact=True)
    window_months = cal.months_between(first, last)
    present = case_stock.select("mth").distinct()
    grid = case_stock.select("col_type", "case_group_type").distinct().withColumn(
        "mth", F.explode(F.array(*[F.lit(m) for m in window_months]))
    ).join(present, "mth", "left_semi")
    values = case_stock.select(
        "mth", "col_type", "case_group_type",
        F.col("avg_case_stock_cnt_daily").alias("cases"), F.col("avg_num_col_daily").alias("staff"),
        F.col("avg_case_stock_cnt_daily_percol").alias("percol"),
    )
    cells = grid.join(values, ["mth", "col_type", "case_group_type"], "left").select(
        "mth", "col_type", "case_group_type",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("cases", "staff", "percol")],
    )
    series = Window.partitionBy("col_type", "case_group_type")
    largest = F.max(F.greatest(F.abs("cases"), F.abs("staff"), F.abs("percol"))).over(series)
    groups = cells.withColumn("__largest", largest).where(F.col("__largest") > 0).drop("__largest")
    totals = cells.groupBy("mth", "col_type").agg(F.sum("cases").alias("cases"), F.sum("staff").alias("staff"))
    totals = totals.join(
        rollup.select("mth", F.col("segment").alias("col_type"), "percol"), ["mth", "col_type"], "left"
    ).select("mth", "col_type", F.lit("all").alias("case_group_type"), "cases", "staff", "percol")
    return groups.unionByName(totals)


def stage_scorecard(stage_ledger: DataFrame, case_stock_days: DataFrame, collector_days: DataFrame,
                    call_productivity: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """Result beside effort: recovery, caseload, work time and call effort per S module and month.

    Covers the month of ``T-1`` and the two before, with rows dated ``T`` or
    earlier, and has a row for every month and module.  Recovery goes by the
    ledger's own month and is 0 without a positive base; the effort columns go
    by each row's date and are null where no row is left.
    """
    t = cal.as_date(as_of)
    latest = cal.days_before(t, 1)
    first = cal.add_months(latest, -2)
    months = cal.months_between(cal.month_text(first), cal.month_text(latest))
    keys = ["month", "case_type"]

    def dated(day: str):
        return (F.col(day) >= F.lit(first)) & (F.col(day) <= F.lit(t))

    repaid, placed, added = (F.coalesce(F.sum(c), F.lit(0)) for c in (
        "repaid_principal", "assigned_principal", "overdue_added_principal"))
    recovery = stage_ledger.where(
        F.col("p_month").isin(*months) & (F.col("p_date") <= F.lit(t)) & F.col("case_type").isin(*C.S_MODULES)
    ).groupBy(F.col("p_month").alias("month"), "case_type").agg(
        F.when(placed + added > 0, 100 * repaid.cast("double") / (placed + added).cast("double")).alias("recovery_rate_pct"))

    stocked = case_stock_days.where((F.col("dt") >= cal.day_text(first)) & (F.col("dt") <= cal.day_text(t)) & case_stock_scope())
    working = F.when(F.col("iswork") == 1, F.col("collector_name"))
    caseload = stocked.groupBy(
        F.concat_ws("-", F.substring("dt", 1, 4), F.substring("dt", 5, 2)).alias("month"),
        F.substring("case_group_type", 1, 2).alias("case_type"),
    ).agg(F.sum("case_stock_cnt").alias("stock"), F.count_distinct("dt", working).alias("staff")).select(
        *keys, ratio("stock", "staff").alias("cases_per_collector"))

    worked = collector_days.where(dated("p_date") & eligible_collector_day())
    worktime = worked.groupBy(cal.month_of(F.col("p_date")).alias("month"), F.col("area_type").alias("case_type")).agg(
        F.avg((F.col("calling_minutes") + F.col("wa_minutes")).cast("double")).alias("avg_worktime"))

    effort = call_productivity.where(dated("dt") & call_effort_scope()).groupBy(
        cal.month_of(F.col("dt")).alias("month"), "case_type",
    ).agg(*[F.sum(c).alias(c) for c in ("call_cnt", "full_frequency_case_cnt", "call_case_cnt")]).select(
        *keys, ratio("call_cnt", "call_case_cnt").alias("calls_per_case"),
        ratio("full_frequency_case_cnt", "call_case_cnt").alias("full_rate"))

    out = stage_ledger.sparkSession.createDataFrame([(m, s) for m in months for s in C.S_MODULES], "month string, case_type string")
    for part in (recovery, caseload, worktime, effort):
        out = out.join(part, keys, "left")
    return out.withColumn("recovery_rate_pct", F.coalesce("recovery_rate_pct", F.lit(0.0)))
