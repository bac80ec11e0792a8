"""Billing-cohort analytics: overdue rates, cure rates and the merged-order share.

All inputs are the per-billing-date marts (``m0_billing``, ``m0_billing_grouped``),
so these jobs aggregate a few hundred daily rows.  Maturity is applied per row
for months (a row enters a k-day rate once ``T-(k+1)`` has passed its date) but
per bucket for weeks (the whole week must be mature).  Same-period comparisons
keep, in every month, only days of month up to a cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.operators.periods import keep_latest
from arrearlytics.operators.ratios import pct_or_zero, sum0

AMOUNT = T.DecimalType(28, 2)
PD1 = "c_billing_principal_pastdue_1d"

# Weekly cure horizons k and the balance age k+1 that measures them.
CURE_HORIZONS = (1, 3, 7, 15, 30)


def pastdue(n: int) -> str:
    return f"c_billing_principal_pastdue_{n}d"


def _amount_sum(c) -> Column:
    return sum0(c).cast(AMOUNT)


def same_period_to_date(m0: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """Billing dates up to ``T-1`` whose day of month is at most ``day(T-1)``."""
    y = cal.days_before(as_of, 1)
    return m0.where((F.col("billing_date") <= F.lit(y)) & (F.dayofmonth("billing_date") <= y.day))


def overdue_rate_monthly(m0: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """Monthly billing volume and one-day overdue rate, same period to date."""
    rows = same_period_to_date(m0, as_of)
    out = rows.groupBy(cal.month_of(F.col("billing_date")).alias("month")).agg(
        _amount_sum("billing_principal").alias("billing_principal"),
        sum0("billing_instalment_cnt").alias("billing_instalment_cnt"),
        _amount_sum(PD1).alias("pd1"),
        sum0("c_billing_instalment_cnt_pastdue_1d").alias("cnt_pd1"),
    )
    return out.withColumn("overdue_rate_prin_pct", pct_or_zero("pd1", "billing_principal")).withColumn(
        "overdue_rate_cnt_pct", pct_or_zero("cnt_pd1", "billing_instalment_cnt")
    )


def _weeks(m0: DataFrame, as_of, n_weeks: int | None) -> DataFrame:
    rows = m0.where(F.col("billing_date") <= F.lit(cal.days_before(as_of, 1))).withColumn(
        "week_start", cal.sunday_week(F.col("billing_date"))
    )
    return keep_latest(rows, ["week_start"], n_weeks) if n_weeks else rows


def overdue_rate_weekly(m0: DataFrame, as_of=C.REPORT_DATE, n_weeks: int = 12) -> DataFrame:
    """Principal and one-day overdue rate of the latest Sunday-start weeks; the
    newest week may be partial."""
    out = _weeks(m0, as_of, n_weeks).groupBy("week_start").agg(
        _amount_sum("billing_principal").alias("billing_principal"), _amount_sum(PD1).alias("pd1")
    )
    return out.withColumn("overdue_rate_pct", pct_or_zero("pd1", "billing_principal"))


def weekly_cure(m0: DataFrame, as_of=C.REPORT_DATE, n_weeks: int | None = 12, horizons=CURE_HORIZONS) -> DataFrame:
    """k-day cure rate per Sunday week and horizon.

    ``100 * (pd1 - pd(k+1)) / pd1`` when ``pd1 > 0`` and the whole week is
    mature (``week_start + 6 + k + 1 <= T``); otherwise null.
    """
    t = cal.as_date(as_of)
    ages = sorted({1, *[k + 1 for k in horizons]})
    weekly = _weeks(m0, as_of, n_weeks).groupBy("week_start").agg(
        *[_amount_sum(pastdue(a)).alias(f"pd{a}") for a in ages]
    )
    per_k = F.explode(F.array(*[
        F.struct(F.lit(k).alias("horizon_days"), F.col(f"pd{k + 1}").alias("pdj")) for k in horizons
    ])).alias("h")
    long = weekly.select("week_start", "pd1", per_k).select("week_start", "h.horizon_days", "pd1", "h.pdj")
    mature = F.date_add("week_start", F.lit(6) + F.col("horizon_days") + 1) <= F.lit(t)
    rate = F.when(
        (F.col("pd1") > 0) & mature,
        F.lit(100.0) * (F.col("pd1") - F.col("pdj")).cast("double") / F.col("pd1").cast("double"),
    )
    return long.select("week_start", "horizon_days", "pd1", rate.alias("cure_rate_pct"))


def cure_rate_weekly(m0: DataFrame, as_of=C.REPORT_DATE, n_weeks: int = 12) -> DataFrame:
    """k-day cure rates for k = 1, 3, 7, 15, 30 over the latest twelve weeks."""
    return weekly_cure(m0, as_of, n_weeks)


def monthly_cure_sums(
    m0: DataFrame, as_of=C.REPORT_DATE, keys=(), fallback: bool = True, balance_day: int = 8
) -> DataFrame:
    """Per billing month (and ``keys``): the sums behind the 7- and 30-day cure rates.

    Days of month are cut at the same-period cutoff.  ``a1``/``ab`` are the
    one-day and ``balance_day`` balances over rows dated up to ``T-8``;
    ``b1``/``b31`` the one-day and 31-day balances over rows up to ``T-31``.
    ``hidden`` marks the month of ``T`` when the early-month fallback hides it.
    """
    t = cal.as_date(as_of)
    cutoff, hide_current = cal.cutoff_context(t, fallback)
    mature7 = F.col("billing_date") <= F.lit(cal.days_before(t, 8))
    mature30 = F.col("billing_date") <= F.lit(cal.days_before(t, 31))
    rows = m0.where(
        (F.col("billing_date") <= F.lit(cal.days_before(t, 1))) & (F.dayofmonth("billing_date") <= cutoff)
    )
    out = rows.groupBy(cal.month_of(F.col("billing_date")).alias("month"), *keys).agg(
        _amount_sum(PD1).alias("pd1"),
        _amount_sum(F.when(mature7, F.col(PD1))).alias("a1"),
        _amount_sum(F.when(mature7, F.col(pastdue(balance_day)))).alias("ab"),
        _amount_sum(F.when(mature30, F.col(PD1))).alias("b1"),
        _amount_sum(F.when(mature30, F.col(pastdue(31)))).alias("b31"),
    )
    hidden = F.lit(hide_current) & (F.col("month") == cal.month_text(t))
    return out.withColumn("cutoff_day", F.lit(cutoff)).withColumn("hidden", hidden)


def cure_rates(sums: DataFrame) -> DataFrame:
    def rate(num_a, num_b, ok):
        return F.when(~F.col("hidden") & ok,
                      F.lit(100.0) * (F.col(num_a) - F.col(num_b)).cast("double") / F.col(num_a).cast("double"))

    return sums.withColumn("cure_7d_pct", rate("a1", "ab", F.col("a1") > 0)).withColumn(
        "cure_30d_pct", rate("b1", "b31", (F.col("b1") > 0) & (F.col("b31") > 0))
    )


def cure_rate_monthly(m0: DataFrame, as_of=C.REPORT_DATE, fallback: bool = True) -> DataFrame:
    """Monthly 7- and 30-day cure rates, same period to date, immaturity hidden.

    Each rate uses its own mature rows and its own one-day balance.  A fully
    cured month (31-day balance 0) gives a null 30-day rate.
    """
    out = cure_rates(monthly_cure_sums(m0, as_of, (), fallback))
    return out.select("month", "cutoff_day", "pd1", "cure_7d_pct", "cure_30d_pct")


def merged_order_share(m0_grouped: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """Share of monthly one-day-overdue principal held by merged-order users."""
    rows = same_period_to_date(m0_grouped, as_of)
    ind = F.col("c_billing_user_overdue_ind")
    out = rows.groupBy(cal.month_of(F.col("billing_date")).alias("month")).agg(
        _amount_sum(F.when(ind == 0, F.col(PD1))).alias("pd1_ind0"),
        _amount_sum(F.when(ind == 1, F.col(PD1))).alias("pd1_ind1"),
    )
    return out.withColumn("ind1_share_pct", pct_or_zero("pd1_ind1", F.col("pd1_ind0") + F.col("pd1_ind1")))


def cure_rate_by_segment(
    m0_grouped: DataFrame, as_of=C.REPORT_DATE, balance_day: int = 8, fallback: bool = True
) -> DataFrame:
    """``cure_rate_monthly`` per merged-order indicator (0 and 1).

    ``balance_day`` picks the balance that measures the 7-day rate; 6 gives
    the five-day figure some legacy reports show under the 7-day label.
    """
    sums = monthly_cure_sums(m0_grouped, as_of, ["c_billing_user_overdue_ind"], fallback, balance_day)
    out = cure_rates(sums)
    return out.select("month", "c_billing_user_overdue_ind", "cutoff_day", "pd1", "cure_7d_pct", "cure_30d_pct")
