"""Reporting marts: the daily and weekly summaries every chart and KPI reads.

Each mart takes its source DataFrames and an as-of date ``as_of`` (``T``).
Window bounds are computed from ``T`` on the driver and applied to raw date
columns, so they reach the Parquet scan as pushed filters; the groupings run
as partial (map-side) plus final aggregates.  Marts are left unordered.

Repeated source rows count each time, sums skip nulls (null only when every
input is null), and category text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.functions import classify as cls
from arrearlytics.operators.ratios import ratio
from arrearlytics.sources.tables import PASTDUE_DAYS

STAGE_AMOUNTS = ("assigned_principal", "overdue_added_principal", "repaid_principal")


# --------------------------------------------------------------------------
# Stage ledger: S-module, M2 and aging marts
# --------------------------------------------------------------------------

def stage_window(as_of=C.REPORT_DATE, lookback_days: int = C.STAGE_LOOKBACK_DAYS) -> Column:
    """Ledger rows of the months ``ym(T-lookback_days)`` to ``ym(T-1)``, dated ``T`` or earlier."""
    first, last = cal.month_bounds(as_of, lookback_days)
    return ((F.col("p_month") >= first) & (F.col("p_month") <= last)
            & (F.col("p_date") <= F.lit(cal.as_date(as_of))))


def stage_daily(
    stage_ledger: DataFrame,
    as_of=C.REPORT_DATE,
    case_types=C.S_MODULES,
    scope: str = "all",
    lookback_days: int = C.STAGE_LOOKBACK_DAYS,
) -> DataFrame:
    """Daily placed, overdue-added and repaid principal per month, day and type.

    ``scope`` selects cases: ``all`` (any assign type, null included), ``new``
    (assign type present and not ``MTD``) or ``mtd`` (old cases, exactly
    ``MTD``).  Months run from ``ym(T-lookback_days)`` to ``ym(T-1)`` on the
    ledger's month text, and rows dated after ``T`` are excluded.
    """
    rows = stage_ledger.where(stage_window(as_of, lookback_days) & F.col("case_type").isin(*case_types))
    if scope == "new":
        rows = rows.where(F.col("assign_type") != C.OLD_CASE_ASSIGN_TYPE)
    elif scope == "mtd":
        rows = rows.where(F.col("assign_type") == C.OLD_CASE_ASSIGN_TYPE)
    elif scope != "all":
        raise ValueError(f"unknown scope {scope!r}")
    return rows.groupBy(
        "p_month", F.dayofmonth("p_date").alias("day"), "case_type"
    ).agg(*[F.sum(c).alias(c) for c in STAGE_AMOUNTS])


def s_class_all(stage_ledger: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """S1-S3, all cases."""
    return stage_daily(stage_ledger, as_of, C.S_MODULES, "all")


def s_class_new(stage_ledger: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """S1-S3, new cases (assign type present and not ``MTD``)."""
    return stage_daily(stage_ledger, as_of, C.S_MODULES, "new")


def s_class_mtd(stage_ledger: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """S1-S3, old cases; values are daily increments."""
    return stage_daily(stage_ledger, as_of, C.S_MODULES, "mtd")


def m2_class_all(stage_ledger: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """Bucket M2, all cases."""
    return stage_daily(stage_ledger, as_of, (C.M2_BUCKET,), "all")


AMOUNT_SUM = T.DecimalType(28, 2)


def stage_marts(
    stage_ledger: DataFrame, as_of=C.REPORT_DATE, lookback_days: int = C.STAGE_LOOKBACK_DAYS, keep=None,
) -> dict[str, DataFrame]:
    """The S-module (all, new, old) and M2 marts from one aggregate of the ledger.

    The ledger is grouped once by (month, day, case type, case scope); each
    mart re-adds the partial sums it needs.  A sum of partial sums keeps the
    null rule (null only when every input is null) and decimal sums are exact.
    ``keep`` (for example ``DataFrame.persist``) is applied to the shared
    aggregate so the marts built from it do not rescan the ledger.
    """
    base = stage_ledger.where(stage_window(as_of, lookback_days)).where(
        F.col("case_type").isin(*C.S_MODULES, C.M2_BUCKET)
    ).groupBy("p_month", F.dayofmonth("p_date").alias("day"), "case_type", case_scope().alias("scope")).agg(
        *[F.sum(c).alias(c) for c in STAGE_AMOUNTS]
    )
    return stage_marts_from(keep(base) if keep else base)


def case_scope() -> Column:
    """``mtd`` for old cases, ``new`` for others with an assign type, else null."""
    assign = F.col("assign_type")
    return F.when(assign == C.OLD_CASE_ASSIGN_TYPE, "mtd").when(assign.isNotNull(), "new")


def stage_marts_from(base: DataFrame, by=()) -> dict[str, DataFrame]:
    """The S-module and M2 marts from amounts by month, day, case type and scope, apart for each value of ``by``."""
    def mart(cond):
        return base.where(cond).groupBy(*by, "p_month", "day", "case_type").agg(
            *[F.sum(c).cast(AMOUNT_SUM).alias(c) for c in STAGE_AMOUNTS]
        )

    s_types = F.col("case_type").isin(*C.S_MODULES)
    return {
        "s_class_all": mart(s_types),
        "s_class_new": mart(s_types & (F.col("scope") == "new")),
        "s_class_mtd": mart(s_types & (F.col("scope") == "mtd")),
        "m2_class_all": mart(F.col("case_type") == C.M2_BUCKET),
    }


def m6_class_all(
    aging_ledger: DataFrame, as_of=C.REPORT_DATE, lo: int = 31, hi: int = 180,
    lookback_days: int = C.STAGE_LOOKBACK_DAYS,
) -> DataFrame:
    """Daily principal sums of cases ``lo`` to ``hi`` days overdue, by month and day.

    Reads an aging ledger (one row per day and maximum days overdue) with the
    stage ledger's amounts; same month window as the stage marts.
    """
    rows = aging_ledger.where(
        stage_window(as_of, lookback_days) & F.col("installment_max_overdue_days").between(lo, hi))
    return rows.groupBy("p_month", F.dayofmonth("p_date").alias("day")).agg(
        *[F.sum(c).alias(c) for c in STAGE_AMOUNTS]
    )


# --------------------------------------------------------------------------
# M1 snapshot
# --------------------------------------------------------------------------

def snapshot_at(df: DataFrame, as_of=C.REPORT_DATE, column: str = "dt") -> DataFrame:
    """Keep exactly the snapshot of ``T-1`` (``yyyyMMdd`` text); no fallback."""
    return df.where(F.col(column) == cal.day_text(cal.days_before(as_of, 1)))


def m1_assignment_repayment(
    m1_snapshot: DataFrame, as_of=C.REPORT_DATE, lookback_days: int = C.STAGE_LOOKBACK_DAYS
) -> DataFrame:
    """Month-to-date M1 placements and repayments from yesterday's snapshot.

    No aggregation: one row per kept snapshot row, null repayments kept.
    """
    first, last = cal.month_bounds(as_of, lookback_days)
    return snapshot_at(m1_snapshot, as_of).where(
        (F.col("assigned_month") >= first) & (F.col("assigned_month") <= last)
        & F.col("case_type").isin(*C.M1_SEGMENTS)
    ).select(
        "assigned_month", "month_day", "case_type", "assigned_principal", "assigned_case_cnt",
        "repaid_principal", "repaid_case_cnt",
    )


# --------------------------------------------------------------------------
# Billing cohorts (M0)
# --------------------------------------------------------------------------

BILLING_MEASURES = (
    "billing_instalment_cnt", "c_billing_instalment_cnt_pastdue_1d", "billing_principal",
    *[f"c_billing_principal_pastdue_{n}d" for n in PASTDUE_DAYS],
)


def billing_window(as_of=C.REPORT_DATE, lookback_days: int = C.BILLING_LOOKBACK_DAYS, floor=C.BILLING_FLOOR) -> Column:
    """Billing dates from the later of ``floor`` and ``T-lookback_days`` to ``T-1``."""
    t = cal.as_date(as_of)
    start = max(cal.as_date(floor), cal.days_before(t, lookback_days))
    return (F.col("billing_date") >= F.lit(start)) & (F.col("billing_date") <= F.lit(cal.days_before(t, 1)))


def m0_billing(
    billing_cohorts: DataFrame, as_of=C.REPORT_DATE,
    lookback_days: int = C.BILLING_LOOKBACK_DAYS, floor=C.BILLING_FLOOR,
) -> DataFrame:
    """Per billing date: instalments, principal and past-due balances at ten ages.

    Dates run from the later of ``floor`` and ``T-lookback_days`` to ``T-1``;
    bills not yet due are out.  Every user indicator counts.
    """
    rows = billing_cohorts.where(billing_window(as_of, lookback_days, floor))
    return rows.groupBy("billing_date").agg(*[F.sum(c).alias(c) for c in BILLING_MEASURES])


def m0_billing_grouped(
    billing_cohorts: DataFrame, as_of=C.REPORT_DATE,
    lookback_days: int = C.BILLING_LOOKBACK_DAYS, floor=C.BILLING_FLOOR,
) -> DataFrame:
    """``m0_billing`` split by the merged-order indicator (0 or 1 only)."""
    rows = billing_cohorts.where(billing_window(as_of, lookback_days, floor)).where(
        F.col("c_billing_user_overdue_ind").isin(0, 1)
    )
    return rows.groupBy("billing_date", "c_billing_user_overdue_ind").agg(
        *[F.sum(c).alias(c) for c in BILLING_MEASURES]
    )


def billing_marts(
    billing_cohorts: DataFrame, as_of=C.REPORT_DATE,
    lookback_days: int = C.BILLING_LOOKBACK_DAYS, floor=C.BILLING_FLOOR, keep=None,
) -> dict[str, DataFrame]:
    """Both billing marts from one aggregate by (billing date, indicator)."""
    base = billing_cohorts.where(billing_window(as_of, lookback_days, floor)).groupBy(
        "billing_date", "c_billing_user_overdue_ind"
    ).agg(*[F.sum(c).alias(c) for c in BILLING_MEASURES])
    base = keep(base) if keep else base
    types = {f.name: f.dataType for f in billing_cohorts.schema.fields}

    def total(c):
        dtype = T.DecimalType(28, 2) if isinstance(types[c], T.DecimalType) else T.LongType()
        return F.sum(c).cast(dtype).alias(c)

    return {
        "m0_billing": base.groupBy("billing_date").agg(*[total(c) for c in BILLING_MEASURES]),
        "m0_billing_grouped": base.where(F.col("c_billing_user_overdue_ind").isin(0, 1)).select(
            "billing_date", "c_billing_user_overdue_ind", *BILLING_MEASURES),
    }


# --------------------------------------------------------------------------
# Agencies
# --------------------------------------------------------------------------

def agency_months(as_of=C.REPORT_DATE, lookback_days: int | None = None) -> tuple[str, str]:
    """The two ``yyyyMM`` months an agency comparison reads.

    By default ``ym(T-1)`` and the month just before it.  ``lookback_days``
    replaces the earlier month by ``ym(T-lookback_days)``.
    """
    latest = cal.days_before(as_of, 1)
    if lookback_days is None:
        earlier = cal.add_months(latest, -1)
    else:
        earlier = cal.days_before(as_of, lookback_days)
    return cal.month_text(earlier, compact=True), cal.month_text(latest, compact=True)


def agency_window(as_of=C.REPORT_DATE, lookback_days: int | None = None) -> Column:
    """Agency rows of the two months compared, dated ``T`` or earlier."""
    return F.col("mth").isin(*agency_months(as_of, lookback_days)) & (F.col("date") <= F.lit(cal.as_date(as_of)))


def agency_daily(
    agency_ledger: DataFrame, as_of=C.REPORT_DATE, lookback_days: int | None = None
) -> DataFrame:
    """Daily repaid and placed amounts per case type and outside agency.

    Covers the previous and current month; null types and agencies form their
    own groups and names compare exactly.
    """
    return agency_ledger.where(agency_window(as_of, lookback_days)).groupBy(
        "mth", F.dayofmonth("date").alias("dt"), "case_type", "collector_ins"
    ).agg(F.sum("repaid_principal").alias("repaid_principal"),
          F.sum("mtd_daily_assign_amt").alias("mtd_daily_assign_amt"))


# --------------------------------------------------------------------------
# Collector work time
# --------------------------------------------------------------------------

WORKTIME_CHANNELS = {
    "total": lambda: F.col("calling_minutes") + F.col("wa_minutes"),
    "call": lambda: F.col("calling_minutes"),
    "wa": lambda: F.col("wa_minutes"),
}


def worktime_window(as_of=C.REPORT_DATE, lookback_days: int = C.WORKTIME_LOOKBACK_DAYS) -> Column:
    """Collector days from the start of the month of ``T-lookback_days`` to ``T``."""
    t = cal.as_date(as_of)
    start = cal.add_months(cal.days_before(t, lookback_days), 0)
    return (F.col("p_date") >= F.lit(start)) & (F.col("p_date") <= F.lit(t))


WORKTIME_KEYS = ("area_type", "area_ranking_type", "p_month", "scope_x")


def _with_previous_month(daily: DataFrame, as_of: Column, by) -> DataFrame:
    """Add the same slot's value in the previous month present, and the change
    for the month of ``T-1`` only."""
    current = cal.month_of(F.date_sub(as_of, 1))
    w = Window.partitionBy(*by, "area_type", "area_ranking_type", "scope_x").orderBy("p_month")
    last = F.lag("avg_eff_worktime").over(w)
    return daily.select(*by, *WORKTIME_KEYS, "avg_eff_worktime", last.alias("last_avg_eff_worktime")).withColumn(
        "diff_avg_eff_worktime",
        F.when(F.col("p_month") == current, F.col("avg_eff_worktime") - F.col("last_avg_eff_worktime")),
    )


def worktime_marts(
    collector_days: DataFrame, as_of=C.REPORT_DATE, channels=tuple(WORKTIME_CHANNELS),
    lookback_days: int = C.WORKTIME_LOOKBACK_DAYS, min_minutes: float = C.MIN_WORK_MINUTES, keep=None,
) -> dict[str, DataFrame]:
    """The work-time marts of several channels from one aggregate of the source.

    One grouping computes the sum and count of every channel's minutes, so
    the three marts share a single scan and shuffle of ``collector_days``.
    """
    rows = collector_days.where(worktime_window(as_of, lookback_days) & cls.eligible_collector_day(min_minutes))
    groups = rows.groupBy(*worktime_slots()).agg(*worktime_sums(channels))
    return worktime_marts_from(keep(groups) if keep else groups, F.lit(cal.as_date(as_of)), channels=channels)


def worktime_slots() -> list[Column]:
    """What a collector day is grouped by: area, queue, month and comparable day."""
    return [F.col("area_type"), F.col("area_ranking_type"), cal.month_of(F.col("p_date")).alias("p_month"),
            cal.comparable_day(F.col("p_date")).alias("scope_x")]


def worktime_sums(channels=tuple(WORKTIME_CHANNELS)) -> list[Column]:
    return [agg for ch in channels for agg in (
        F.sum(WORKTIME_CHANNELS[ch]()).alias(f"s_{ch}"), F.count(WORKTIME_CHANNELS[ch]()).alias(f"n_{ch}"))]


def worktime_marts_from(groups: DataFrame, as_of: Column, by=(), channels=tuple(WORKTIME_CHANNELS)) -> dict[str, DataFrame]:
    """The work-time marts from minutes by slot, apart for each value of ``by``."""
    return {
        f"worktime_{ch}": _with_previous_month(
            groups.select(*by, *WORKTIME_KEYS, ratio(f"s_{ch}", f"n_{ch}").alias("avg_eff_worktime")), as_of, by)
        for ch in channels
    }


def worktime(
    collector_days: DataFrame, as_of=C.REPORT_DATE, channel: str = "total",
    lookback_days: int = C.WORKTIME_LOOKBACK_DAYS, min_minutes: float = C.MIN_WORK_MINUTES,
) -> DataFrame:
    """Mean minutes per eligible collector-day by area, queue, month and slot.

    The slot (``scope_x``) is week-of-month and weekday, so a month is compared
    with the same slot of the nearest earlier month present.  Eligibility
    always uses call plus WA minutes; ``channel`` picks what is averaged.
    ``diff_avg_eff_worktime`` is shown only for the month of ``T-1``.
    """
    return worktime_marts(collector_days, as_of, (channel,), lookback_days, min_minutes)[f"worktime_{channel}"]


def worktime_total(collector_days: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    return worktime(collector_days, as_of, "total")


def worktime_call(collector_days: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    return worktime(collector_days, as_of, "call")


def worktime_wa(collector_days: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    return worktime(collector_days, as_of, "wa")


# --------------------------------------------------------------------------
# Caseload
# --------------------------------------------------------------------------

def case_stock_scope() -> Column:
    """Caseload rows that count: collection queues of S modules on working days, with a known staffing mode."""
    return ((F.col("area_type") == C.COLLECTION_QUEUE_AREA)
            & (F.col("is_red_day") == "0")
            & cls.contains_any(F.col("case_group_type"), C.S_MODULES)
            & (cls.staffing_mode(F.col("collector_type"), F.col("collector_name")) != "other"))


def case_stock(
    case_stock_days: DataFrame, as_of=C.REPORT_DATE, lookback_days: int = C.STAGE_LOOKBACK_DAYS
) -> DataFrame:
    """Monthly caseload per case group and staffing mode.

    Two-level aggregate: per day the stock sum and the distinct working
    collectors, then per month the totals, the number of days and the daily
    means.  Groups without positive stock are dropped.  Stock of non-working
    collectors still counts; a repeated row adds stock but not staff.
    """
    first, last = cal.month_bounds(as_of, lookback_days, compact=True)
    after_last = cal.month_text(cal.add_months(cal.as_date(last + "01"), 1), compact=True)
    mth = F.substring("dt", 1, 6)
    rows = case_stock_days.where(
        # the plain text bounds are implied by the month bounds and reach the scan
        (F.col("dt") >= first) & (F.col("dt") < after_last)
        & (mth >= first) & (mth <= last) & case_stock_scope()
    ).select(
        mth.alias("mth"), "dt", "case_group_type",
        cls.staffing_mode(F.col("collector_type"), F.col("collector_name")).alias("col_type"),
        "collector_name", "iswork", "case_stock_cnt",
    )
    daily = rows.groupBy("mth", "dt", "case_group_type", "col_type").agg(
        F.sum("case_stock_cnt").alias("stock"),
        F.count_distinct(F.when(F.col("iswork") == 1, F.col("collector_name"))).alias("staff"),
    )
    monthly = daily.groupBy("mth", "case_group_type", "col_type").agg(
        F.sum("stock").alias("case_stock_cnt"),
        F.count("dt").alias("num_dt"),
        F.sum("staff").alias("staff_days"),
    ).where(F.col("case_stock_cnt") > 0)
    per_day = ratio("case_stock_cnt", "num_dt")
    staff = ratio("staff_days", "num_dt")
    return monthly.select(
        "mth", "case_group_type", "col_type", "case_stock_cnt", "num_dt",
        per_day.alias("avg_case_stock_cnt_daily"),
        staff.alias("avg_num_col_daily"),
        ratio(per_day, staff).alias("avg_case_stock_cnt_daily_percol"),
    )


# --------------------------------------------------------------------------
# Call effort
# --------------------------------------------------------------------------

CALL_EFFORT_SUMS = (
    "self_full_frequency_case_cnt", "noself_full_frequency_case_cnt", "full_frequency_case_cnt",
    "call_cnt", "self_call_cnt", "noself_call_cnt", "call_case_cnt",
    "self_call_rengong_novm_connected_cnt", "self_nohusun_call_cnt",
    "case_call_rengong_novm_connected_cnt", "case_nohusun_call_cnt",
    "noself_call_rengong_novm_connected_cnt", "noself_nohusun_call_cnt",
)
CALL_EFFORT_HIDDEN_SUMS = (
    "connected_case_cnt", "self_call_connected_novm_duration",
    "noself_call_connected_novm_duration", "call_connected_novm_duration",
)

# Weekly call-effort ratios, in report order: name -> (numerator, denominator).
CALL_EFFORT_RATIOS = {
    "self_full_rate": ("self_full_frequency_case_cnt", "call_case_cnt"),
    "contact_full_rate": ("noself_full_frequency_case_cnt", "call_case_cnt"),
    "total_full_rate": ("full_frequency_case_cnt", "call_case_cnt"),
    "avg_self_call_cnt_per_case": ("self_call_cnt", "call_case_cnt"),
    "avg_noself_call_cnt_per_case": ("noself_call_cnt", "call_case_cnt"),
    "avg_call_cnt_per_case": ("call_cnt", "call_case_cnt"),
    "eff_self_con_rate": ("self_call_rengong_novm_connected_cnt", "self_nohusun_call_cnt"),
    "eff_cont_con_rate": ("noself_call_rengong_novm_connected_cnt", "noself_nohusun_call_cnt"),
    "eff_con_rate": ("case_call_rengong_novm_connected_cnt", "case_nohusun_call_cnt"),
    "avg_self_dur_per_case": ("self_call_connected_novm_duration", "connected_case_cnt"),
    "avg_noself_dur_per_case": ("noself_call_connected_novm_duration", "connected_case_cnt"),
    "avg_dur_per_case": ("call_connected_novm_duration", "connected_case_cnt"),
}


def full_call(
    call_productivity: DataFrame, as_of=C.REPORT_DATE, week_year: str = "iso",
    lookback_days: int = C.CALL_EFFORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Weekly call effort per case type and queue rank, with week-on-week changes.

    Thirteen counters and twelve ratios of sums; each ratio also gets the value
    of the previous week present for that type (``lag_``) and the change
    (``_dif``).  All 36 window columns share one window specification.
    """
    rows = call_productivity.where(recent("dt", as_of, lookback_days) & call_effort_scope())
    return full_call_from(rows.select(
        "dt", F.concat(F.col("case_type"), F.lit("-"), F.col("rank_type")).alias("case_type"),
        *CALL_EFFORT_SUMS, *CALL_EFFORT_HIDDEN_SUMS), week_year=week_year)


def recent(day: str, as_of, lookback_days: int) -> Column:
    """Days from ``T-lookback_days`` to ``T``."""
    t = cal.as_date(as_of)
    return (F.col(day) >= F.lit(cal.days_before(t, lookback_days))) & (F.col(day) <= F.lit(t))


def call_effort_scope() -> Column:
    """Call-effort rows that count: working days, ranked queues, own collectors and unsettled cases."""
    return ((F.col("is_red_day") == "0")
            & F.col("rank_type").isNotNull() & (F.col("rank_type") != "other")
            & F.col("collector_type").isin(*C.CALL_EFFORT_COLLECTOR_TYPES)
            & (F.col("is_completed_t0") == C.CALL_EFFORT_SETTLEMENT))


def full_call_from(rows: DataFrame, by=(), week_year: str = "iso") -> DataFrame:
    """``full_call`` from counters by day and ranked case type, apart for each value of ``by``."""
    weekly = rows.groupBy(
        *by, cal.week_year(F.col("dt"), week_year).alias("year"), cal.iso_week(F.col("dt")).alias("weeknum"), "case_type",
    ).agg(*[F.sum(c).alias(c) for c in CALL_EFFORT_SUMS + CALL_EFFORT_HIDDEN_SUMS])
    with_ratios = weekly.select(
        *by, "year", "weeknum", "case_type", *CALL_EFFORT_SUMS,
        *[ratio(n, d).alias(name) for name, (n, d) in CALL_EFFORT_RATIOS.items()],
    )
    w = Window.partitionBy(*by, "case_type").orderBy("year", "weeknum")
    cols = []
    for name in CALL_EFFORT_RATIOS:
        lag = F.lag(name).over(w)
        cols += [F.col(name), lag.alias(f"lag_{name}"), (F.col(name) - lag).alias(f"{name}_dif")]
    return with_ratios.select(*by, "year", "weeknum", "case_type", *CALL_EFFORT_SUMS, *cols)


# --------------------------------------------------------------------------
# Call log
# --------------------------------------------------------------------------

def _reached() -> Column:
    """Whether someone was reached: connected, not transferred, with an outcome other than voicemail."""
    comment = F.col("collector_comment")
    return (
        (F.col("connected_ind") == "T") & (F.col("transfer_ind") == "F")
        & comment.isNotNull() & ~comment.isin(*C.VOICEMAIL_CODES)
    )


def daily_case_calls(call_log: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """In-scope and connected calls by case and day up to ``as_of``; a call loaded twice counts once."""
    calls = call_log.where((F.col("created_date") <= F.lit(cal.as_date(as_of))) & (cls.call_scope() == "in_scope"))
    once = calls.select("policy_call_id", "case_id", "created_date", _reached().alias("reached")).dropDuplicates(
        ["policy_call_id"])
    return once.groupBy("case_id", "created_date").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("reached").alias("connected"))


def case_contact_history(call_log: DataFrame, as_of=C.REPORT_DATE) -> DataFrame:
    """How often and when each case was called, and when someone was last reached.

    Looks at all in-scope calls up to ``as_of``; a call loaded twice counts
    once.  Calls are summed by case and day first, so a very busy case reaches
    the last step as one row per day.  ``calls_since_connected`` counts calls
    on days after the last contact, or all calls of a case never reached.
    """
    daily = daily_case_calls(call_log, as_of)
    by_day = F.array_agg(F.struct("created_date", "calls"))
    cases = daily.groupBy("case_id").agg(
        F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("call_days"),
        F.min("created_date").alias("first_call_date"), F.max("created_date").alias("last_call_date"),
        F.sum("connected").alias("connected_calls"),
        F.max(F.when(F.col("connected") > 0, F.col("created_date"))).alias("last_connected_date"),
        by_day.alias("by_day"))
    since = F.aggregate("by_day", F.lit(0).cast("bigint"), lambda n, d: n + F.when(
        F.col("last_connected_date").isNull() | (d["created_date"] > F.col("last_connected_date")), d["calls"]
    ).otherwise(0))
    return cases.withColumn("calls_since_connected", since).drop("by_day")


def connect_rate(
    call_log: DataFrame, as_of=C.REPORT_DATE, lookback_days: int = C.CALL_LOG_LOOKBACK_DAYS, week_year: str = "iso",
) -> DataFrame:
    """Weekly call count and connect rate per call type over in-scope calls.

    A connect is a connected, untransferred call with an outcome comment other
    than voicemail.  Grouping is by ISO week and a five-value call type, so a
    very busy case does not skew any task: partial aggregation collapses it
    map-side.
    """
    return connect_rate_from(daily_calls(call_log.where(recent("created_date", as_of, lookback_days))), week_year=week_year)


def daily_calls(call_log: DataFrame) -> DataFrame:
    """In-scope and connected calls by day and call type."""
    return call_log.where(cls.call_scope() == "in_scope").groupBy(
        "created_date", cls.call_type(F.col("call_type_code")).alias("call_type")
    ).agg(
        F.count("policy_call_id").alias("call_cnt"),
        F.count(F.when(_reached(), F.col("policy_call_id"))).alias("connected_cnt"),
    )


def connect_rate_from(daily: DataFrame, by=(), week_year: str = "iso") -> DataFrame:
    """``connect_rate`` from calls by day and type, apart for each value of ``by``."""
    weekly = daily.groupBy(
        *by, cal.week_year(F.col("created_date"), week_year).alias("year"),
        cal.iso_week(F.col("created_date")).alias("week_num"), "call_type",
    ).agg(F.sum("call_cnt").alias("call_cnt"), F.sum("connected_cnt").alias("connected_cnt"))
    return weekly.select(
        *by, "year", "week_num", "call_type", ratio("connected_cnt", "call_cnt").alias("connect_rate"), "call_cnt"
    )


def call_scope_breakdown(
    call_log: DataFrame, as_of=C.REPORT_DATE, lookback_days: int = C.CALL_LOG_LOOKBACK_DAYS, week_year: str = "iso",
) -> DataFrame:
    """Weekly calls per quality-scope class: how many calls each anomaly rule
    removes from the connect-rate analysis."""
    rows = call_log.where(recent("created_date", as_of, lookback_days))
    return rows.groupBy(
        cal.week_year(F.col("created_date"), week_year).alias("year"),
        cal.iso_week(F.col("created_date")).alias("week_num"),
        cls.call_scope().alias("scope"),
    ).agg(F.count(F.lit(1)).alias("calls"))


# --------------------------------------------------------------------------
# Predictive dialler
# --------------------------------------------------------------------------

def dial_task_dimension(dial_tasks: DataFrame, deleted_flag: str = "T") -> DataFrame:
    """Distinct dialler task-days with queue count and mode.

    Keeps task rows whose ``deleted`` flag equals ``deleted_flag``; a task-day
    with two queue sets gives two rows.
    """
    return dial_tasks.where(F.col("deleted") == deleted_flag).select(
        "dt", F.col("id").alias("task_id"),
        cls.queue_count(F.col("incoming_config")).alias("num_ins"),
        "type", cls.task_mode(F.col("type")).alias("pre_type"),
    ).distinct()


def precall_ratios() -> dict:
    """Dialler ratios of sums: name -> (per-row numerator, per-row denominator)."""
    return {
        "conn_loss_ratio": (F.col("conn_cnt") - F.col("agent_conn_cnt"), F.col("conn_cnt")),
        "conn_ratio": (F.col("conn_cnt"), F.col("call_cnt")),
        "eff_duration_ratio": (F.col("avg_eff_duration"), F.col("batch_duration") / 1000),
        "vm_ratio_agent_conn": (F.col("agent_conn_vm_cnt"), F.col("agent_conn_cnt")),
    }


def precall_task(
    dial_batches: DataFrame, dial_tasks: DataFrame, as_of=C.REPORT_DATE,
    lookback_days: int = C.DIALLER_LOOKBACK_DAYS, excluded_tasks=C.EXCLUDED_DIAL_TASKS,
    deleted_flag: str = "T",
) -> DataFrame:
    """Daily predictive-dialler ratios per task mode and stage.

    Each batch joins the task rows of the same day (``dt`` is the batch date as
    ``yyyyMMdd``); a batch matching k distinct task rows counts k times.
    Batches are summed by day, task and stage before the join, so a busy task
    brings one row per stage and day to it, whatever the number of its batches.
    """
    t = cal.as_date(as_of)
    start = cal.days_before(t, lookback_days)
    batches = dial_batches.where(
        (F.col("call_create_date") >= F.lit(start)) & (F.col("call_create_date") <= F.lit(t))
        & F.col("stage").isNotNull() & ~F.col("task_id").isin(*excluded_tasks)
    ).withColumn("dt", F.date_format("call_create_date", "yyyyMMdd"))
    tasks = dial_task_dimension(
        dial_tasks.where((F.col("dt") >= cal.day_text(start)) & (F.col("dt") <= cal.day_text(t))),
        deleted_flag,
    ).where(F.col("pre_type").isNotNull()).select("dt", "task_id", "pre_type")
    ratios = precall_ratios()
    parts = {f"{side}_{name}": part for name, pair in ratios.items() for side, part in zip("nd", pair)}
    summed = batches.groupBy("call_create_date", "dt", "task_id", "stage").agg(
        *[F.sum(part).alias(name) for name, part in parts.items()])
    joined = summed.join(tasks, ["dt", "task_id"], "inner")
    daily = joined.groupBy(F.col("call_create_date").alias("call_date"), "pre_type", "stage").agg(
        *[F.sum(name).alias(name) for name in parts])
    return daily.select(
        "call_date", "pre_type", "stage",
        *[ratio(f"n_{n}", f"d_{n}").alias(n) for n in ratios],
    )


def working_days(df: DataFrame, holiday_calendar: DataFrame, day_col: str = "dt") -> DataFrame:
    """Drop rows on days the calendar flags as rest days.

    Days flagged 0, null or missing from the calendar stay, and repeated
    calendar rows count once.
    """
    rest = holiday_calendar.where(F.col("is_red_day") == 1).select(
        F.regexp_replace("date", "-", "").alias(day_col)
    ).distinct()
    return df.join(rest, day_col, "left_anti")


AFTERKEEP_RATIOS = {
    "keep_rate": ("reserve_case_cnt", "stock_case_cnt"),
    "avg_callcnt_percase_afterkeep": ("after_reserve_call_cnt", "reserve_case_cnt"),
    "conn_rate_afterkeep": ("after_reserve_connect_cnt", "after_reserve_call_cnt"),
}


def precall_afterkeep(
    kept_case_calls: DataFrame, holiday_calendar: DataFrame, as_of=C.REPORT_DATE,
    lookback_days: int = C.DIALLER_LOOKBACK_DAYS,
) -> DataFrame:
    """Daily keep rate, calls per kept case and connect rate after keeping, per
    dialler mode and stage, on working days."""
    t = cal.as_date(as_of)
    rows = kept_case_calls.where(
        F.col("stage").isNotNull()
        & (F.col("dt") >= cal.day_text(cal.days_before(t, lookback_days)))
        & (F.col("dt") <= cal.day_text(t))
    )
    rows = working_days(rows, holiday_calendar)
    aggs = []
    for name, (num, den) in AFTERKEEP_RATIOS.items():
        aggs += [F.sum(num).alias(f"n_{name}"), F.sum(den).alias(f"d_{name}")]
    daily = rows.groupBy("dt", cls.stage_mode(F.col("stage")).alias("type"), "stage").agg(*aggs)
    return daily.select(
        "dt", "type", "stage", *[ratio(f"n_{n}", f"d_{n}").alias(n) for n in AFTERKEEP_RATIOS]
    )
