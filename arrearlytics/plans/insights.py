"""What lies behind the headline figures: drivers of a change, the month's likely end, and when calling stops paying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.operators.ratios import sum0
from arrearlytics.plans import marts, recovery

SEGMENT = ("product_code", "c_billing_user_overdue_ind")


def overdue_segments(billing: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """Billed and one-day overdue principal per product and user indicator, in the two periods of the headline rate.

    These are the latest billing month to date, and the month before up to the same day.
    """
    rows = billing.where(marts.billing_window(as_of))
    anchor = rows.agg(F.max("billing_date")).scalar()
    month = F.trunc("billing_date", "month")
    current = month == F.trunc(anchor, "month")
    previous = month == F.add_months(F.trunc(anchor, "month"), -1)
    to_date = F.dayofmonth("billing_date") <= F.dayofmonth(anchor)
    return rows.where(to_date & (current | previous)).groupBy(*SEGMENT).agg(*[
        sum0(F.when(period, F.col(c))).cast("double").alias(f"{tag}_{name}")
        for tag, period in (("cur", current), ("prev", previous))
        for name, c in (("billed", "billing_principal"), ("overdue", "c_billing_principal_pastdue_1d"))])


def overdue_change_drivers(segments: DataFrame) -> DataFrame:
    """Splits the change of the overdue rate among segments (see ``overdue_segments``), in percentage points.

    The mix effect is what a segment adds by growing or shrinking at its
    earlier rate, the rate effect what it adds by paying worse or better.  All
    effects together are the change of the whole rate.  A segment without
    principal in one period has no rate there, and its other one is used.
    Without any principal in a period, its shares and all effects are null.
    """
    totals = {c: segments.agg(F.sum(c)).scalar() for c in ("cur_billed", "prev_billed", "prev_overdue")}

    def part(of: str, whole: Column | str) -> Column:
        whole = F.col(whole) if isinstance(whole, str) else whole
        return F.when(whole != 0, F.col(of) / whole)

    shares = segments.select(
        *SEGMENT, part("prev_billed", totals["prev_billed"]).alias("prev_share"),
        part("cur_billed", totals["cur_billed"]).alias("cur_share"),
        part("prev_overdue", "prev_billed").alias("prev_rate"), part("cur_overdue", "cur_billed").alias("cur_rate"),
        F.when(totals["prev_billed"] != 0, totals["prev_overdue"] / totals["prev_billed"]).alias("before"))
    then, now = F.coalesce("prev_rate", "cur_rate"), F.coalesce("cur_rate", "prev_rate")
    mix = (F.col("cur_share") - F.col("prev_share")) * (then - F.col("before"))
    rate = F.col("cur_share") * (now - then)

    def effect(points: Column) -> Column:
        comparable = F.col("cur_share").isNotNull() & F.col("prev_share").isNotNull()
        return F.when(comparable, F.when(then.isNull(), 0.0).otherwise(100 * points))

    return shares.select(
        *SEGMENT, *[(100 * F.col(c)).alias(f"{c}_pct") for c in ("prev_share", "cur_share", "prev_rate", "cur_rate")],
        effect(mix).alias("mix_effect_pp"), effect(rate).alias("rate_effect_pp"))


def bucket_rates(stage_ledger: DataFrame, aging_ledger: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """Month-to-date recovery rate of every bucket, month and settled day up to ``as_of``, however old."""
    stages = stage_ledger.where(F.col("case_type").isin(*C.S_MODULES, C.M2_BUCKET)).withColumn("bucket", F.col("case_type"))
    late = aging_ledger.where(F.col("installment_max_overdue_days").between(31, 180)).withColumn("bucket", F.lit("M2-M6"))
    columns = ("bucket", "p_month", "p_date", *marts.STAGE_AMOUNTS)
    rows = stages.select(*columns).unionByName(late.select(*columns)).where(
        (F.col("p_month") <= cal.month_bounds(as_of, 1)[1]) & (F.col("p_date") <= F.lit(cal.as_date(as_of))))
    daily = rows.groupBy("bucket", "p_month", F.dayofmonth("p_date").alias("day")).agg(
        *[F.sum(c).alias(c) for c in marts.STAGE_AMOUNTS])
    settled = daily.where(F.col("repaid_principal").isNotNull())
    return recovery.recovery_curve(settled, ["bucket", "p_month"]).select(
        "bucket", "p_month", "day", F.col("recovery_rate_pct").alias("rate"))


def recovery_forecast(rates: DataFrame) -> DataFrame:
    """Where each bucket's recovery rate will stand at month end, from ``bucket_rates``.

    Earlier months tell how much the rate gained after the same day: the mean
    gain gives the forecast, the least and largest give its range.
    ``error_pp`` is how far such forecasts of the earlier months were off on
    average, each made from the months before it.  Values that need more
    months than there are stay null.
    """
    latest = rates.groupBy("bucket").agg(F.max(F.struct("p_month", "day", "rate")).alias("latest")).select(
        "bucket", F.col("latest.p_month").alias("month"), F.col("latest.day").alias("today"),
        F.col("latest.rate").alias("current_pct"))
    by_then = F.col("day") <= F.col("today")
    gains = rates.join(latest, "bucket").where(F.col("p_month") < F.col("month")).groupBy("bucket", "p_month").agg(
        (F.max_by("rate", "day") - F.coalesce(F.max_by("rate", F.when(by_then, F.col("day"))), F.lit(0.0))).alias("gain"))
    before = Window.partitionBy("bucket").orderBy("p_month").rowsBetween(Window.unboundedPreceding, -1)
    past = gains.withColumn("error", F.abs(F.col("gain") - F.avg("gain").over(before))).groupBy("bucket").agg(
        F.avg("gain").alias("mean"), F.min("gain").alias("low"), F.max("gain").alias("high"), F.avg("error").alias("error_pp"))
    return latest.join(past, "bucket", "left").select(
        "bucket", "month", F.col("today").alias("day"), "current_pct", (F.col("current_pct") + F.col("mean")).alias("forecast_pct"),
        (F.col("current_pct") + F.col("low")).alias("low_pct"), (F.col("current_pct") + F.col("high")).alias("high_pct"), "error_pp")


def contact_decay(call_log: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """Success of calling a case by the number of its call days in vain before.

    A day succeeds if any of its calls reached someone, and the count starts
    anew after it.  Calls are summed by case and day first, so a very busy
    case has one row per day.
    """
    reached = F.col("connected") > 0
    earlier = Window.partitionBy("case_id").orderBy("created_date").rowsBetween(Window.unboundedPreceding, -1)
    days = marts.daily_case_calls(call_log, as_of).withColumn("contacts", F.coalesce(F.count_if(reached).over(earlier), F.lit(0)))
    since = Window.partitionBy("case_id", "contacts").orderBy("created_date")
    return days.withColumn("vain_days", F.row_number().over(since) - 1).groupBy("vain_days").agg(
        F.count(F.lit(1)).alias("call_days"), F.count_distinct("case_id").alias("cases"), F.sum("calls").alias("calls"),
        F.count_if(reached).alias("successes"),
    ).withColumn("success_rate", F.col("successes") / F.col("call_days")).withColumn(
        "calls_per_success", F.when(F.col("successes") > 0, F.col("calls") / F.col("successes")))
