"""Headline KPIs: the values of the weekly report, one row per name.

Every KPI row is ``(kpi, value, period, previous_period)``: rates in percent,
changes (``_dif``) in percentage points taken before any rounding, and the
periods compared (``yyyy-MM`` months or a week's Sunday ``yyyy-MM-dd``; null
when unused).  A KPI that cannot be computed keeps its row with a null value,
so a missing number is visible instead of silently absent.

The inputs are the marts and derived series (a few hundred rows each), so the
windows below partition by segment or horizon and stay tiny.  Names come from
a fixed catalogue, turned into a one-column spine that the computed rows are
joined to, which guarantees one row per name.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.operators.ratios import pct_or_zero, sum0
from arrearlytics.plans import cohorts, recovery

# The 33 values of the weekly report: name, unit, whether a rise is good
# (None for values that are not changes), and what the value means.
CATALOGUE = (
    ("mm", "month", None, "Month number of the as-of date"),
    ("mm1", "month", None, "Month number of the month before the as-of date"),
    ("mm2", "month", None, "Month number two months before the as-of date"),
    ("DD", "day", None, "Day of month of the as-of date"),
    ("DD1", "day", None, "Day of month of the day before the as-of date"),
    ("rate_prin_od", "%", None, "One-day overdue rate by principal, latest billing month to date"),
    ("rate_prin_od_dif", "pp", False, "Change of the principal overdue rate against the previous month to the same day"),
    ("rate_cnt_od", "%", None, "One-day overdue rate by instalment count, latest billing month to date"),
    ("rate_cnt_od_dif", "pp", False, "Change of the count overdue rate against the previous month to the same day"),
    ("wk_colrate7d", "%", None, "7-day cure rate of the latest mature Sunday week"),
    ("wk_colrate7d_dif", "pp", True, "Change of the weekly 7-day cure rate from the mature week before"),
    ("wk_colrate15d", "%", None, "15-day cure rate of the latest mature Sunday week"),
    ("wk_colrate15d_dif", "pp", True, "Change of the weekly 15-day cure rate from the mature week before"),
    ("mth_colrate7d", "%", None, "7-day cure rate of the latest eligible month, same period to date"),
    ("mth_colrate7d_dif", "pp", True, "Change of the monthly 7-day cure rate from the previous eligible month"),
    ("mth_colrate30d", "%", None, "30-day cure rate of the latest eligible month, same period to date"),
    ("mth_colrate30d_dif", "pp", True, "Change of the monthly 30-day cure rate from the previous eligible month"),
    ("mth_colrate7d_ind0", "%", None, "Monthly 7-day cure rate of users without merged orders"),
    ("mth_colrate7d_ind0_dif", "pp", True, "Change of the 7-day cure rate of users without merged orders"),
    ("mth_colrate7d_ind1", "%", None, "Monthly 7-day cure rate of users with merged orders"),
    ("mth_colrate7d_ind1_dif", "pp", True, "Change of the 7-day cure rate of users with merged orders"),
    ("mth_ind1_ratio", "%", None, "Share of one-day overdue principal from merged-order users, latest month"),
    ("mth1_ind1_ratio", "%", None, "The same share in the month before"),
    ("mth_ind1_ratio_dif", "pp", True, "Change of the merged-order share"),
    ("mth_mtdcolrate_m1", "%", None, "M1 month-to-date recovery rate on the latest day, all cases"),
    ("mth_mtdcolrate_m1_dif", "pp", True, "Change of the M1 rate against the same day of the previous month"),
    ("mth_mtdcolrate_m1new", "%", None, "M1 month-to-date recovery rate on the latest day, new cases"),
    ("mth_mtdcolrate_m1new_dif", "pp", True, "Change of the new-case M1 rate against the previous month"),
    ("mth_mtdcolrate_m1old", "%", None, "M1 month-to-date recovery rate on the latest day, old cases"),
    ("mth_mtdcolrate_m1old_dif", "pp", True, "Change of the old-case M1 rate against the previous month"),
    ("mth_mtdcolrate_m2", "%", None, "M2 month-to-date cumulative recovery rate on the latest day"),
    ("mth_mtdcolrate_m2_dif", "pp", True, "Change of the M2 rate against the same day of the previous month"),
    ("mth_mtdcolrate_m2m6", "%", None, "Month-to-date recovery rate of cases 31-180 days overdue on the latest day"),
)
KPI_NAMES = tuple(row[0] for row in CATALOGUE)

# Where each KPI comes from, for the catalogue text of the report table.
KPI_SOURCES = {
    "rate_prin_od": "m0_billing", "rate_cnt_od": "m0_billing", "wk_colrate7d": "m0_billing",
    "wk_colrate15d": "m0_billing", "mth_colrate7d": "m0_billing", "mth_colrate30d": "m0_billing",
    "mth_colrate7d_ind0": "m0_billing_grouped", "mth_colrate7d_ind1": "m0_billing_grouped",
    "mth_ind1_ratio": "m0_billing_grouped", "mth1_ind1_ratio": "m0_billing_grouped",
    "mth_mtdcolrate_m1": "m1_assignment_repayment", "mth_mtdcolrate_m1new": "m1_assignment_repayment",
    "mth_mtdcolrate_m1old": "m1_assignment_repayment", "mth_mtdcolrate_m2": "m2_class_all",
    "mth_mtdcolrate_m2m6": "m6_class_all",
}


def _spine(spark: SparkSession, names) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "kpi string")


def _complete(spark: SparkSession, rows: DataFrame, names) -> DataFrame:
    """One row per name in ``names``; names without a computed row get nulls."""
    out = _spine(spark, names).join(rows, "kpi", "left")
    return out.select(
        "kpi", F.col("value").cast("double").alias("value"),
        F.col("period").cast("string").alias("period"),
        F.col("previous_period").cast("string").alias("previous_period"),
    )


def _kpi_rows(df: DataFrame, *specs: tuple) -> DataFrame:
    """Turn wide columns into KPI rows.

    Each spec is ``(name, value, period, previous_period)`` as columns of
    ``df``; the rows are produced by one ``explode`` per input row.
    """
    structs = [
        F.struct(F.lit(n).alias("kpi"), v.cast("double").alias("value"),
                 p.cast("string").alias("period"), q.cast("string").alias("previous_period"))
        for n, v, p, q in specs
    ]
    return df.select(F.explode(F.array(*structs)).alias("k")).select("k.*")


def _null() -> Column:
    return F.lit(None).cast("string")


def latest_two(df: DataFrame, keys, period: str, value: str) -> DataFrame:
    """The latest two periods with a non-null ``value`` per ``keys``.

    Returns ``keys, cur_period, cur_value, prev_period, prev_value``; the
    previous columns are null when only one eligible period exists.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(period).desc())
    ranked = df.where(F.col(value).isNotNull()).select(
        *keys, period, value, F.row_number().over(w).alias("__r")
    ).where(F.col("__r") <= 2)
    first, second = F.col("__r") == 1, F.col("__r") == 2
    return ranked.groupBy(*keys).agg(
        F.max(F.when(first, F.col(period))).alias("cur_period"),
        F.max(F.when(first, F.col(value))).alias("cur_value"),
        F.max(F.when(second, F.col(period))).alias("prev_period"),
        F.max(F.when(second, F.col(value))).alias("prev_value"),
    )


def _change() -> Column:
    """Latest minus previous; 0 when there is no previous period."""
    return F.when(F.col("prev_period").isNull(), F.when(F.col("cur_period").isNotNull(), F.lit(0.0))).otherwise(
        F.col("cur_value") - F.col("prev_value")
    )


def _value_and_change(name: str) -> list[tuple]:
    return [
        (name, F.col("cur_value"), F.col("cur_period"), _null()),
        (f"{name}_dif", _change(), F.col("cur_period"), F.col("prev_period")),
    ]


# ---- billing ---------------------------------------------------------------

def kpi_overdue(m0: DataFrame) -> DataFrame:
    """Overdue rates of the latest billing month to date against the previous
    calendar month to the same day.

    The anchor (latest billing date) is a scalar subquery, evaluated once and
    folded into the filter, so no value passes through the driver.
    """
    anchor = m0.agg(F.max("billing_date")).scalar()
    cur_month = F.trunc(anchor, "month")
    prev_month = F.add_months(cur_month, -1)
    month = F.trunc("billing_date", "month")
    rows = m0.where(F.dayofmonth("billing_date") <= F.dayofmonth(anchor))

    def sums(cond, tag):
        return [
            sum0(F.when(cond, F.col("c_billing_principal_pastdue_1d"))).alias(f"pd1_{tag}"),
            sum0(F.when(cond, F.col("billing_principal"))).alias(f"prin_{tag}"),
            sum0(F.when(cond, F.col("c_billing_instalment_cnt_pastdue_1d"))).alias(f"cnt1_{tag}"),
            sum0(F.when(cond, F.col("billing_instalment_cnt"))).alias(f"cnt_{tag}"),
        ]

    agg = rows.agg(*sums(month == cur_month, "cur"), *sums(month == prev_month, "prev"))
    rates = agg.select(
        F.date_format(cur_month, "yyyy-MM").alias("cur_period"),
        F.date_format(prev_month, "yyyy-MM").alias("prev_period"),
        pct_or_zero("pd1_cur", "prin_cur").alias("prin_cur"),
        pct_or_zero("pd1_prev", "prin_prev").alias("prin_prev"),
        pct_or_zero("cnt1_cur", "cnt_cur").alias("cnt_cur"),
        pct_or_zero("cnt1_prev", "cnt_prev").alias("cnt_prev"),
    ).where(F.col("cur_period").isNotNull())
    cur, prev = F.col("cur_period"), F.col("prev_period")
    out = _kpi_rows(
        rates,
        ("rate_prin_od", F.col("prin_cur"), cur, _null()),
        ("rate_prin_od_dif", F.col("prin_cur") - F.col("prin_prev"), cur, prev),
        ("rate_cnt_od", F.col("cnt_cur"), cur, _null()),
        ("rate_cnt_od_dif", F.col("cnt_cur") - F.col("cnt_prev"), cur, prev),
    )
    return _complete(m0.sparkSession, out, ("rate_prin_od", "rate_prin_od_dif", "rate_cnt_od", "rate_cnt_od_dif"))


def kpi_weekly_cure(m0: DataFrame, as_of=C.REPORT_DATE, horizons=(7, 15)) -> DataFrame:
    """Latest mature-week cure rates and their change from the mature week before.

    A week is eligible for horizon k when its one-day balance is positive and
    the whole week has aged k+1 days by ``T``; there is no twelve-week limit.
    """
    weekly = cohorts.weekly_cure(m0, as_of, None, horizons).withColumn(
        "week", F.date_format("week_start", "yyyy-MM-dd")
    )
    two = latest_two(weekly, ["horizon_days"], "week", "cure_rate_pct")
    parts = []
    for k in horizons:
        parts.append(_kpi_rows(two.where(F.col("horizon_days") == k), *_value_and_change(f"wk_colrate{k}d")))
    names = [n for k in horizons for n in (f"wk_colrate{k}d", f"wk_colrate{k}d_dif")]
    return _complete(m0.sparkSession, reduce(DataFrame.unionByName, parts), names)


def _eligible_monthly(sums: DataFrame) -> DataFrame:
    """Monthly cure rates with their KPI eligibility: a 7-day rate counts when
    the balance it is measured on is positive, a 30-day rate whenever it exists."""
    rates = cohorts.cure_rates(sums)
    return rates.select(
        "*",
        F.when(F.col("ab") > 0, F.col("cure_7d_pct")).alias("kpi_7d"),
        F.col("cure_30d_pct").alias("kpi_30d"),
    )


def kpi_monthly_cure(m0: DataFrame, as_of=C.REPORT_DATE, fallback: bool = True) -> DataFrame:
    """Latest eligible monthly 7- and 30-day cure rates and their changes."""
    rates = _eligible_monthly(cohorts.monthly_cure_sums(m0, as_of, (), fallback)).withColumn("__k", F.lit(1))
    seven = latest_two(rates, ["__k"], "month", "kpi_7d")
    thirty = latest_two(rates, ["__k"], "month", "kpi_30d")
    out = _kpi_rows(seven, *_value_and_change("mth_colrate7d")).unionByName(
        _kpi_rows(thirty, *_value_and_change("mth_colrate30d"))
    )
    names = ("mth_colrate7d", "mth_colrate7d_dif", "mth_colrate30d", "mth_colrate30d_dif")
    return _complete(m0.sparkSession, out, names)


def kpi_segment_cure(m0_grouped: DataFrame, as_of=C.REPORT_DATE, balance_day: int = 8,
                     fallback: bool = True) -> DataFrame:
    """Latest eligible 7-day monthly cure rate per merged-order indicator."""
    sums = cohorts.monthly_cure_sums(m0_grouped, as_of, ["c_billing_user_overdue_ind"], fallback, balance_day)
    two = latest_two(_eligible_monthly(sums), ["c_billing_user_overdue_ind"], "month", "kpi_7d")
    parts = [
        _kpi_rows(two.where(F.col("c_billing_user_overdue_ind") == ind),
                  *_value_and_change(f"mth_colrate7d_ind{ind}"))
        for ind in (0, 1)
    ]
    names = ("mth_colrate7d_ind0", "mth_colrate7d_ind0_dif", "mth_colrate7d_ind1", "mth_colrate7d_ind1_dif")
    return _complete(m0_grouped.sparkSession, parts[0].unionByName(parts[1]), names)


def kpi_merged_share(share: DataFrame) -> DataFrame:
    """Merged-order share of the latest month, the month before and the change.

    With a single month the previous month is the current one.
    """
    two = latest_two(share.withColumn("__k", F.lit(1)), ["__k"], "month", "ind1_share_pct")
    prev_value = F.coalesce(F.col("prev_value"), F.col("cur_value"))
    prev_period = F.coalesce(F.col("prev_period"), F.col("cur_period"))
    out = _kpi_rows(
        two,
        ("mth_ind1_ratio", F.col("cur_value"), F.col("cur_period"), _null()),
        ("mth1_ind1_ratio", prev_value, prev_period, _null()),
        ("mth_ind1_ratio_dif", F.col("cur_value") - prev_value, F.col("cur_period"), prev_period),
    )
    return _complete(share.sparkSession, out, ("mth_ind1_ratio", "mth1_ind1_ratio", "mth_ind1_ratio_dif"))


# ---- month-to-date recovery -------------------------------------------------

def same_day_previous(curve: DataFrame, keys, month: str, day: str, value: str) -> DataFrame:
    """Latest value of each series against the same day of the previous month.

    Per ``keys``: the anchor is the largest ``day`` of the latest ``month``;
    ``cur_value`` is the value there.  ``prev_value`` is the value on the
    anchor's day in the previous month present, or, when that day is missing
    or null, the value on that month's largest day (even a later one).

    One window pass ranks the months and spreads the anchor day over the
    series, and one aggregate picks the four values: the curve is read once.
    """
    keys = list(keys)
    series = Window.partitionBy(*keys)
    ranked = curve.select(
        *keys, month, day, value,
        F.dense_rank().over(series.orderBy(F.col(month).desc())).alias("__m"),
    ).where(F.col("__m") <= 2)
    anchor = F.max(F.when(F.col("__m") == 1, F.col(day))).over(series)
    rows = ranked.withColumn("__anchor", anchor)
    cur, prev = F.col("__m") == 1, F.col("__m") == 2
    out = rows.groupBy(*keys).agg(
        F.max(F.when(cur, F.col(month))).alias("cur_period"),
        F.max("__anchor").alias("anchor_day"),
        F.max_by(F.when(cur, F.col(value)), F.when(cur, F.col(day))).alias("cur_value"),
        F.max(F.when(prev, F.col(month))).alias("prev_period"),
        F.max(F.when(prev & (F.col(day) == F.col("__anchor")), F.col(value))).alias("__same_day"),
        F.max_by(F.when(prev, F.col(value)), F.when(prev, F.col(day))).alias("__last_value"),
    )
    return out.select(
        *keys, "cur_period", "anchor_day", "cur_value", "prev_period",
        F.coalesce("__same_day", "__last_value").alias("prev_value"),
    )


M1_KPI_NAMES = {"overall": "mth_mtdcolrate_m1", "new": "mth_mtdcolrate_m1new", "old": "mth_mtdcolrate_m1old"}


def kpi_m1_recovery(m1_curve: DataFrame) -> DataFrame:
    """M1 month-to-date recovery on each segment's latest day against the same
    day of the previous month."""
    cmp = same_day_previous(m1_curve, ["segment"], "assigned_month", "month_day", "recovery_rate_pct")
    parts = [
        _kpi_rows(cmp.where(F.col("segment") == seg), *_value_and_change(name))
        for seg, name in M1_KPI_NAMES.items()
    ]
    names = [n for name in M1_KPI_NAMES.values() for n in (name, f"{name}_dif")]
    return _complete(m1_curve.sparkSession, reduce(DataFrame.unionByName, parts), names)


def settled_recovery_curve(daily: DataFrame) -> DataFrame:
    """Month-to-date cumulative recovery per month over settled rows only:
    rows whose repayment is not yet loaded are dropped before accumulating."""
    return recovery.late_recovery_curve(daily.where(F.col("repaid_principal").isNotNull()))


def kpi_late_recovery(daily: DataFrame, name: str, with_change: bool = True) -> DataFrame:
    """Cumulative month-to-date recovery of a late bucket on its latest day,
    optionally with the change against the same day of the previous month."""
    curve = settled_recovery_curve(daily).withColumn("__k", F.lit(1))
    cmp = same_day_previous(curve, ["__k"], "p_month", "day", "recovery_rate_pct")
    specs = _value_and_change(name)
    if not with_change:
        specs = specs[:1]
    return _complete(daily.sparkSession, _kpi_rows(cmp, *specs), [s[0] for s in specs])


def kpi_m2_recovery(m2_daily: DataFrame) -> DataFrame:
    """M2 month-to-date cumulative recovery on the latest day and its change."""
    return kpi_late_recovery(m2_daily, "mth_mtdcolrate_m2")


def kpi_m2m6_recovery(m6_daily: DataFrame) -> DataFrame:
    """Month-to-date recovery of cases 31-180 days overdue on the latest day."""
    return kpi_late_recovery(m6_daily, "mth_mtdcolrate_m2m6", with_change=False)


# ---- calendar, directions, report -----------------------------------------

def kpi_calendar(spark: SparkSession, as_of=C.REPORT_DATE) -> DataFrame:
    """Month numbers of T and the two months before, days of month of T and T-1."""
    t = cal.as_date(as_of)
    y = t - _dt.timedelta(days=1)
    values = [
        ("mm", t.month, cal.month_text(t)),
        ("mm1", cal.add_months(t, -1).month, cal.month_text(cal.add_months(t, -1))),
        ("mm2", cal.add_months(t, -2).month, cal.month_text(cal.add_months(t, -2))),
        ("DD", t.day, t.isoformat()),
        ("DD1", y.day, y.isoformat()),
    ]
    rows = spark.createDataFrame(
        [(n, float(v), p, None) for n, v, p in values],
        "kpi string, value double, period string, previous_period string",
    )
    return rows


FAVOURABLE_WHEN_DOWN = ("rate_prin_od_dif", "rate_cnt_od_dif")


def with_direction(kpis: DataFrame) -> DataFrame:
    """Direction of each change from its unrounded value, and whether it is good.

    ``up`` for a change of at least 0, ``down`` below 0, null when unknown.
    A rise is favourable except for the overdue-rate changes.
    """
    v = F.col("value")
    direction = F.when(v >= 0, F.lit("up")).when(v < 0, F.lit("down"))
    down_is_good = F.col("kpi").isin(*FAVOURABLE_WHEN_DOWN)
    favourable = F.when(direction.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when(down_is_good, direction == "down").otherwise(direction == "up")
    )
    return kpis.withColumn("direction", direction).withColumn("favourable", favourable)


def kpi_directions(kpis: DataFrame) -> DataFrame:
    """Direction and favourability of every ``_dif`` KPI."""
    changes = kpis.where(F.col("kpi").endswith("_dif")).select("kpi", "value")
    return with_direction(changes)


def catalogue(spark: SparkSession) -> DataFrame:
    """The report catalogue: name, unit, description and source of each KPI."""
    rows = [(n, u, d, KPI_SOURCES.get(n.replace("_dif", ""), "calendar" if u in ("month", "day") else None))
            for n, u, _, d in CATALOGUE]
    return spark.createDataFrame(rows, "kpi string, unit string, description string, source string")


def kpi_report(kpis: DataFrame) -> DataFrame:
    """All report values with unit, periods, direction and catalogue text.

    ``kpis`` is the union of the KPI jobs; a catalogue name missing from it
    keeps a row with a null value.
    """
    spark = kpis.sparkSession
    cat = catalogue(spark)
    rows = F.broadcast(cat).join(kpis, "kpi", "left")
    rows = with_direction(rows)
    is_change = F.col("kpi").endswith("_dif")
    return rows.select(
        "kpi", F.col("value").cast("double").alias("value"), "unit", "period", "previous_period",
        F.when(is_change, F.col("direction")).alias("direction"),
        F.when(is_change, F.col("favourable")).alias("favourable"),
        "description", "source",
    )


class TemplateNotCovered(RuntimeError):
    """Raised in strict mode when a template asks for unknown or uncomputed KPIs."""


def require_covered(coverage: DataFrame) -> DataFrame:
    """Fail (strict mode) when any template name is unknown or uncomputed."""
    bad = [r["kpi"] for r in coverage.where(F.col("severity") == "fail").select("kpi").collect()]
    if bad:
        raise TemplateNotCovered(f"report template names not covered: {', '.join(sorted(bad))}")
    return coverage


def kpi_template_coverage(kpis: DataFrame, required, strict: bool = False) -> DataFrame:
    """Compare the names a report template asks for with the computed KPIs.

    ``unknown``: asked for but not in the catalogue; ``uncomputed``: asked for
    and catalogued but without a value; ``unused``: computed but not asked
    for; ``ok`` otherwise.  Unknown and uncomputed names are failures in
    ``strict`` mode and warnings otherwise; unused names always warn.
    """
    spark = kpis.sparkSession
    req = spark.createDataFrame([(n,) for n in dict.fromkeys(required)], "kpi string").withColumn("required", F.lit(True))
    known = catalogue(spark).select("kpi").withColumn("known", F.lit(True))
    computed = kpis.where(F.col("value").isNotNull()).select("kpi").distinct().withColumn("computed", F.lit(True))
    allk = req.join(known, "kpi", "full_outer").join(computed, "kpi", "full_outer")
    r, k, c = (F.coalesce(F.col(x), F.lit(False)) for x in ("required", "known", "computed"))
    status = (
        F.when(r & ~k, F.lit("unknown")).when(r & ~c, F.lit("uncomputed"))
        .when(~r & c, F.lit("unused")).when(r, F.lit("ok"))
    )
    fail_level = "fail" if strict else "warn"
    severity = (
        F.when(status.isin("unknown", "uncomputed"), F.lit(fail_level))
        .when(status == "unused", F.lit("warn"))
    )
    out = allk.select("kpi", status.alias("status"), severity.alias("severity")).where(F.col("status").isNotNull())
    return out.withColumn("passed", F.col("status") == "ok")
