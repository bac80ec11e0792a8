"""Outside-agency recovery: curves, month-on-month comparison and ranking.

Inputs are the daily agency mart (months x days x agencies), so every step
works on a few thousand rows per case type.  Grids are built by exploding the
day range of each agency and semi-joining the days actually observed, an
equi-join that never pairs unrelated rows.  Global anchors (the latest month,
its last day) are scalar subqueries evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrearlytics.operators.periods import latest_periods
from arrearlytics.operators.windows import running_sum

AMOUNT = T.DecimalType(28, 2)


def agency_recovery_curve(agency_daily: DataFrame) -> DataFrame:
    """Cumulative recovery per (month, case type, agency) by day, latest two months.

    Rows without a case type or agency are dropped and null amounts count as
    0.  Both months are cut at the last day seen in the latest month (over
    all case types).  Within each (month, case type) every observed day gets a
    row for every observed agency, missing cells 0.  The rate is
    ``100 * cum_repaid / cum_assign``, or 0 while nothing has been placed.
    """
    rows = agency_daily.where(F.col("case_type").isNotNull() & F.col("collector_ins").isNotNull())
    months = latest_periods(rows, ["mth"], 2, "month_rank")
    rows = rows.join(months, "mth")
    last_day = rows.where(F.col("month_rank") == 2).agg(F.max("dt")).scalar()
    rows = rows.where(F.col("dt") <= last_day).select(
        "mth", "case_type", "collector_ins", "dt",
        F.coalesce("repaid_principal", F.lit(0)).alias("repaid"),
        F.coalesce("mtd_daily_assign_amt", F.lit(0)).alias("assign"),
    )
    days = rows.select("mth", "case_type", "dt").distinct()
    grid = rows.select("mth", "case_type", "collector_ins").distinct().withColumn(
        "dt", F.explode(F.sequence(F.lit(1), F.lit(31)))
    ).join(days, ["mth", "case_type", "dt"], "left_semi")
    cells = grid.join(rows, ["mth", "case_type", "collector_ins", "dt"], "left")
    keys = ["mth", "case_type", "collector_ins"]
    curve = cells.select(
        *keys, "dt",
        running_sum(F.col("repaid"), keys, ["dt"], AMOUNT).alias("cum_repaid"),
        running_sum(F.col("assign"), keys, ["dt"], AMOUNT).alias("cum_assign"),
    )
    rate = F.when(F.col("cum_assign") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("cum_repaid").cast("double") / F.col("cum_assign").cast("double")
    )
    return curve.withColumn("recovery_rate_pct", rate)


def _comparison(curve: DataFrame) -> DataFrame:
    """Month comparison rows plus ``in_cur``: whether the agency has rows in
    the current month's curve.

    Each agency's curve collapses to two small maps (day -> rate, at most 31
    entries each) and each case type's observed days to two small arrays, so
    the aligned grid is produced by exploding a day array per agency: no
    self-join of the curve and no pairing of unrelated rows.
    """
    by_type = Window.partitionBy("case_type")
    rows = curve.select(
        "case_type", "collector_ins", "mth", "dt", "recovery_rate_pct",
        F.max("mth").over(by_type).alias("cur_mth"), F.min("mth").over(by_type).alias("prev_mth"),
    )
    in_prev, in_cur = F.col("mth") == F.col("prev_mth"), F.col("mth") == F.col("cur_mth")
    days = rows.groupBy("case_type").agg(
        F.array_sort(F.collect_set(F.when(in_prev, F.col("dt")))).alias("prev_days"),
        F.array_sort(F.collect_set(F.when(in_cur, F.col("dt")))).alias("cur_days"),
    )
    shared = F.array_intersect("prev_days", "cur_days")
    spine = F.when(F.size(shared) > 0, shared).otherwise(
        F.sequence(F.lit(1), F.array_max(F.array_union("prev_days", "cur_days")))
    )
    days = days.select("case_type", spine.alias("days"))

    def day_map(cond):
        return F.map_from_entries(F.collect_list(F.when(cond, F.struct("dt", "recovery_rate_pct"))))

    agencies = rows.groupBy("case_type", "collector_ins", "prev_mth", "cur_mth").agg(
        day_map(in_prev).alias("prev_map"), day_map(in_cur).alias("cur_map"),
        F.max(in_cur).alias("in_cur"),
    )
    cells = agencies.join(F.broadcast(days), "case_type").select(
        "*", F.explode("days").alias("dt")
    )

    def carried(m):
        # the rate of the latest day at or before dt; 0 before the first day
        last = F.array_max(F.filter(F.map_keys(m), lambda k: k <= F.col("dt")))
        return F.coalesce(F.element_at(m, last), F.lit(0.0))

    return cells.select(
        "case_type", "collector_ins", "dt", "prev_mth", "cur_mth",
        carried(F.col("prev_map")).alias("prev_rate_pct"), carried(F.col("cur_map")).alias("cur_rate_pct"),
        "in_cur",
    )


def agency_month_comparison(curve: DataFrame) -> DataFrame:
    """Previous versus current month recovery per case type, agency and day.

    Agencies are the union of both months (0 where absent); days are those
    present in both months.  Without a shared day, days run from 1 to the
    largest day of either month, each month's rate carried forward from its
    last earlier day and 0 before its first.
    """
    return _comparison(curve).drop("in_cur")


def ranking_entry(name, rate) -> F.Column:
    """``name（12.35%）``: rate with two decimals rounded half away from zero,
    in full-width brackets."""
    return F.concat(name, F.lit("（"), F.format_string("%.2f", F.round(rate, 2)), F.lit("%）"))


def agency_ranking(curve: DataFrame, show_all_up_to: int = 8, top: int = 5) -> DataFrame:
    """Rank each case type's current-month agencies on the last aligned day.

    Ties go by name.  The ranking line lists every agency when there are at
    most ``show_all_up_to``; otherwise the first ``top``, ``...`` and the last.
    Windows partitioned by case type do all the work, so the comparison is
    computed once.
    """
    cmp = _comparison(curve)
    by_type = Window.partitionBy("case_type")
    last = cmp.withColumn("__last", F.max("dt").over(by_type)).where(
        (F.col("dt") == F.col("__last")) & F.col("in_cur"))
    order = Window.partitionBy("case_type").orderBy(F.col("cur_rate_pct").desc(), F.col("collector_ins").asc())
    ranked = last.select(
        "case_type", "collector_ins", "cur_rate_pct",
        F.row_number().over(order).alias("rank"), F.count(F.lit(1)).over(by_type).alias("n"),
    )
    shown = (F.col("n") <= show_all_up_to) | (F.col("rank") <= top) | (F.col("rank") == F.col("n"))
    entry = F.struct("rank", ranking_entry(F.col("collector_ins"), F.col("cur_rate_pct")).alias("entry"))
    parts = F.array_sort(F.collect_list(F.when(shown, entry)).over(by_type))
    entries = F.transform(parts, lambda p: p["entry"])
    text = F.when(F.col("n") <= show_all_up_to, F.array_join(entries, " > ")).otherwise(
        F.array_join(F.concat(F.slice(entries, 1, top), F.array(F.lit("...")), F.slice(entries, -1, 1)), " > ")
    )
    return ranked.select(
        "case_type", "collector_ins", F.col("rank").cast("int").alias("rank"), "cur_rate_pct",
        text.alias("ranking_text"),
    )
