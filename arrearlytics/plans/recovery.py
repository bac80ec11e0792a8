"""Recovery curves and day-by-month grids for the S modules, M2, 31-180 days and M1.

Curves are running sums over the days of one month, computed on the already
aggregated daily marts with windows partitioned by (case type, month).  Grids
are a fixed spine of day x month rank joined to the curve, so a missing day
stays visible as null instead of silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrearlytics import config as C
from arrearlytics.functions.calendar import last_day_of_month_text
from arrearlytics.operators.periods import latest_periods, spine
from arrearlytics.operators.ratios import pct_or_null, pct_or_zero
from arrearlytics.operators.windows import heat_score, minmax_scale, running_sum

AMOUNT = T.DecimalType(28, 2)
DAYS = list(range(1, 32))
RANKS = [1, 2, 3]


def recovery_curve(daily: DataFrame, keys) -> DataFrame:
    """Running placed-plus-added base and running repaid per series, by day.

    ``recovery_rate_pct = 100 * cum_repaid / cum_base``, or 0 when the base is
    not positive; values above 100 are kept.  Null amounts count as 0.
    """
    keys = list(keys)
    base = F.coalesce(F.col("assigned_principal"), F.lit(0)) + F.coalesce(F.col("overdue_added_principal"), F.lit(0))
    return daily.select(
        *keys, "day",
        running_sum(base, keys, ["day"], AMOUNT).alias("cum_base"),
        running_sum(F.col("repaid_principal"), keys, ["day"], AMOUNT).alias("cum_repaid"),
    ).withColumn("recovery_rate_pct", pct_or_zero("cum_repaid", "cum_base"))


def stage_recovery_curve(stage_daily: DataFrame, scope: str = "all") -> DataFrame:
    """Cumulative recovery per S-module case type and month (input: an S mart)."""
    curve = recovery_curve(stage_daily, ["case_type", "p_month"])
    return curve.select(
        F.lit(scope).alias("scope"), "case_type", "p_month", "day", "cum_base", "cum_repaid", "recovery_rate_pct"
    )


def month_grid(curve: DataFrame, month_col: str, extra_axes: dict) -> DataFrame:
    """Spine of ``extra_axes`` x day 1-31 x month rank 1-3 with the month of each rank.

    The months are the three latest distinct ``month_col`` values of the
    curve; rank 3 is the newest and missing ranks (the oldest) have a null
    month.
    """
    months = latest_periods(curve, [month_col], 3, "month_rank")
    grid = spine(curve.sparkSession, **extra_axes, day=DAYS, month_rank=RANKS)
    return grid.join(months, "month_rank", "left")


def stage_recovery_table(curve: DataFrame, scope: str = "all") -> DataFrame:
    """Day 1-31 x S1-S3 x latest three months of S-module recovery rates (279 rows).

    Missing cells stay null; months are chosen across all case types.
    """
    grid = month_grid(curve, "p_month", {"case_type": list(C.S_MODULES)})
    values = curve.select("case_type", "p_month", "day", "recovery_rate_pct")
    out = grid.join(values, ["case_type", "p_month", "day"], "left")
    return out.select(
        F.lit(scope).alias("scope"), "case_type", "day", "month_rank", "p_month", "recovery_rate_pct"
    )


def late_recovery_curve(daily: DataFrame) -> DataFrame:
    """Cumulative recovery per month alone (M2 or 31-180 days overdue)."""
    curve = recovery_curve(daily, ["p_month"])
    return curve.select("p_month", "day", "cum_base", "cum_repaid", "recovery_rate_pct")


def late_recovery_table(curve: DataFrame) -> DataFrame:
    """Day x latest three months of a late-bucket curve, with a heat score (93 rows).

    The heat range is the minimum and maximum non-null value of the grid.
    """
    grid = month_grid(curve, "p_month", {})
    cells = grid.join(curve.select("p_month", "day", "recovery_rate_pct"), ["p_month", "day"], "left")
    lo = cells.agg(F.min("recovery_rate_pct")).scalar()
    hi = cells.agg(F.max("recovery_rate_pct")).scalar()
    return cells.select(
        "day", "month_rank", "p_month", "recovery_rate_pct",
        heat_score(F.col("recovery_rate_pct"), lo, hi).alias("heat"),
    )


def m1_recovery_curve(m1_rows: DataFrame) -> DataFrame:
    """Daily month-to-date M1 recovery for new, old and overall.

    Rows with a null repayment (not yet settled) are dropped.  Each row feeds
    its own segment and ``overall`` in one aggregation (repeated keys add).
    The values are already month-to-date, so there is no running sum.
    """
    rows = m1_rows.where(F.col("repaid_principal").isNotNull())
    seg = F.explode(F.array(F.col("case_type"), F.lit("overall"))).alias("segment")
    per_seg = rows.select("assigned_month", "month_day", seg, "assigned_principal", "repaid_principal")
    out = per_seg.groupBy("assigned_month", "month_day", "segment").agg(
        F.sum("assigned_principal").cast(AMOUNT).alias("assigned_principal"),
        F.sum("repaid_principal").cast(AMOUNT).alias("repaid_principal"),
    )
    return out.withColumn("recovery_rate_pct", pct_or_null("repaid_principal", "assigned_principal"))


def m1_recovery_table(curve: DataFrame) -> DataFrame:
    """Day x latest three months per segment: placed volume, rate and heat score.

    Placed volume is 0 on a missing day within the month and null past the
    month's end; the heat range is per segment.
    """
    grid = month_grid(curve.withColumnRenamed("month_day", "day"), "assigned_month",
                      {"segment": ["new", "old", "overall"]})
    values = curve.select("segment", "assigned_month", F.col("month_day").alias("day"),
                          "assigned_principal", "recovery_rate_pct")
    cells = grid.join(values, ["segment", "assigned_month", "day"], "left")
    in_month = F.col("day") <= last_day_of_month_text(F.col("assigned_month"))
    cells = cells.withColumn(
        "assigned_principal",
        F.when(F.col("assigned_month").isNotNull() & in_month,
               F.coalesce(F.col("assigned_principal"), F.lit(0).cast(AMOUNT))),
    )
    cells = minmax_scale(cells, ["segment"], "recovery_rate_pct")
    return cells.select("segment", "day", "month_rank", "assigned_month", "assigned_principal",
                        "recovery_rate_pct", "heat")
