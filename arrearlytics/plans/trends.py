"""Call and dialler trends: recent weeks of call effort and call types, and daily
dialler metrics as long rows with chart key points.

Inputs are the weekly and daily marts.  Metrics are unpivoted to long rows so
one window specification per series serves every metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.operators.periods import latest_periods
from arrearlytics.operators.windows import key_points
from arrearlytics.plans.marts import AFTERKEEP_RATIOS, CALL_EFFORT_RATIOS

# Call-effort ratios shown in percent on the trend charts.
PERCENT_RATIOS = (
    "self_full_rate", "contact_full_rate", "total_full_rate",
    "eff_self_con_rate", "eff_cont_con_rate", "eff_con_rate",
)
PRECALL_METRICS = ("conn_loss_ratio", "conn_ratio", "eff_duration_ratio", "vm_ratio_agent_conn")


def call_productivity_trend(full_call: DataFrame, n_weeks: int = 5, recent_weeks: int = 3) -> DataFrame:
    """Last ``n_weeks`` of the twelve call-effort ratios per type active in the latest week.

    Changes come from the mart, so they were taken before the trim and jump
    over missing weeks; a missing change shows as 0.
    """
    weeks = latest_periods(full_call, ["year", "weeknum"], n_weeks, "week_rank")
    rows = full_call.join(weeks, ["year", "weeknum"])
    active = rows.where(F.col("week_rank") == n_weeks).select("case_type").distinct()
    rows = rows.join(active, "case_type", "left_semi")
    metrics = []
    for name in CALL_EFFORT_RATIOS:
        scale = 100.0 if name in PERCENT_RATIOS else 1.0
        metrics.append(F.struct(
            F.lit(name).alias("metric"),
            (F.col(name) * scale).alias("value"),
            F.coalesce(F.col(f"{name}_dif") * scale, F.lit(0.0)).alias("dif"),
        ))
    long = rows.select("year", "weeknum", "case_type", "week_rank", F.explode(F.array(*metrics)).alias("m"))
    return long.select(
        "year", "weeknum", "case_type", "m.metric", "m.value", "m.dif",
        (F.col("week_rank") > n_weeks - recent_weeks).alias("recent"),
    )


def call_type_trend(connect_rate: DataFrame, n_weeks: int = 12) -> DataFrame:
    """Connect rate, call count and share per call type over the latest weeks.

    Every call type seen in those weeks gets a row in each week: a missing
    count is 0 and a missing rate null.
    """
    weeks = latest_periods(connect_rate, ["year", "week_num"], n_weeks, "week_rank")
    rows = connect_rate.join(weeks, ["year", "week_num"])
    types = rows.select("call_type").distinct()
    grid = weeks.select("year", "week_num").withColumn(
        "call_type", F.explode(F.array(*[F.lit(t) for t in C.CALL_TYPE_ORDER]))
    ).join(types, "call_type", "left_semi")
    cells = grid.join(rows.select("year", "week_num", "call_type", "call_cnt", "connect_rate"),
                      ["year", "week_num", "call_type"], "left")
    cells = cells.select(
        "year", "week_num", "call_type",
        F.coalesce(F.col("call_cnt"), F.lit(0).cast("bigint")).alias("call_cnt"),
        (F.col("connect_rate") * 100.0).alias("connect_rate_pct"),
    )
    totals = cells.groupBy("year", "week_num").agg(F.sum("call_cnt").alias("week_calls"))
    out = cells.join(totals, ["year", "week_num"])
    share = F.when(F.col("week_calls") != 0, F.lit(100.0) * F.col("call_cnt") / F.col("week_calls"))
    return out.select("year", "week_num", "call_type", "call_cnt", "connect_rate_pct", "week_calls",
                      share.alias("share_pct"))


def metrics_long(df: DataFrame, ids, metrics) -> DataFrame:
    """Wide metrics to ``(ids..., metric, value)`` rows, dropping null values."""
    return df.unpivot(list(ids), list(metrics), "metric", "value").where(F.col("value").isNotNull())


def dialler_trend(precall_task: DataFrame, as_of=C.REPORT_DATE, days: int = 60) -> DataFrame:
    """Daily dialler ratios per mode and stage over the last ``days`` days, with key points."""
    t = cal.as_date(as_of)
    rows = precall_task.where(
        (F.col("call_date") >= F.lit(cal.days_before(t, days - 1))) & (F.col("call_date") <= F.lit(t))
    )
    long = metrics_long(rows, ["pre_type", "stage", "call_date"], PRECALL_METRICS)
    return key_points(long, ["pre_type", "stage", "metric"], "call_date").select(
        "pre_type", "stage", "call_date", "metric", "value", "is_latest", "is_weekly", "is_max", "is_min"
    )


def afterkeep_trend(precall_afterkeep: DataFrame, as_of=C.REPORT_DATE, days: int = 60) -> DataFrame:
    """Daily after-keep ratios per mode and stage over the last ``days`` days, with key points.

    The day text is read dashed or compact; rows whose day is not a valid
    date are skipped.
    """
    t = cal.as_date(as_of)
    rows = precall_afterkeep.withColumn("dt", cal.parse_day(F.col("dt"))).where(
        (F.col("dt") >= F.lit(cal.days_before(t, days - 1))) & (F.col("dt") <= F.lit(t))
    )
    long = metrics_long(rows, ["type", "stage", "dt"], AFTERKEEP_RATIOS)
    return key_points(long, ["type", "stage", "metric"], "dt").select(
        "type", "stage", "dt", "metric", "value", "is_latest", "is_weekly", "is_max", "is_min"
    )
