"""Runnable jobs: each reads the source tables from a folder and returns one result.

Every job has the signature ``job(spark, folder, as_of=REPORT_DATE)`` and
returns a DataFrame.  Jobs that read a mart several times, and whole runs,
start Spark work when called.  ``folder`` holds one
``<table>.parquet`` per source (or is ``catalog:<database>``).

The jobs are thin: they bind sources to the functions in ``plans`` so the same
logic can be reused on DataFrames from any other origin.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.plans import agencies, cohorts, insights, intake, kpis, marts, quality, recovery, runs, trends, workforce
from arrearlytics.plans.finding_details import finding_details as details_of
from arrearlytics.sources import extracts, sinks
from arrearlytics.sources.tables import MAIN_DATES, REPORT_SOURCES, load_source, load_sources, read_raw, source_stamp


def _src(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_source(spark, name, folder)


def _aging(spark: SparkSession, folder: str, aging: DataFrame | None) -> DataFrame:
    """The aging ledger given, or the folder's own."""
    return _src(spark, folder, "aging_ledger") if aging is None else aging


def _kept(mart: DataFrame) -> DataFrame:
    """A mart that a derived job reads more than once, materialized so the
    sources are scanned once (see ``sinks.materialize``).  Jobs that read
    their mart once keep the plain lineage."""
    return sinks.materialize(mart)


# ---- marts ---------------------------------------------------------------

def s_class_all(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily placed, overdue-added and repaid principal for S1-S3, all cases."""
    return marts.s_class_all(_src(spark, folder, "stage_ledger"), as_of)


def s_class_new(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily S-module principal for new cases."""
    return marts.s_class_new(_src(spark, folder, "stage_ledger"), as_of)


def s_class_mtd(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily S-module principal for old cases."""
    return marts.s_class_mtd(_src(spark, folder, "stage_ledger"), as_of)


def m2_class_all(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily principal for bucket M2."""
    return marts.m2_class_all(_src(spark, folder, "stage_ledger"), as_of)


def m1_assignment_repayment(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Month-to-date M1 placements and repayments from yesterday's snapshot."""
    return marts.m1_assignment_repayment(_src(spark, folder, "m1_snapshot"), as_of)


def m0_billing(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Billing cohorts per billing date over the last 360 days."""
    return marts.m0_billing(_src(spark, folder, "billing_cohorts"), as_of)


def m0_billing_grouped(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Billing cohorts per billing date and merged-order indicator."""
    return marts.m0_billing_grouped(_src(spark, folder, "billing_cohorts"), as_of)


def agency_daily(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily agency repayments and placements for the previous and current month."""
    return marts.agency_daily(_src(spark, folder, "agency_ledger"), as_of)


def worktime_total(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Mean call plus WA minutes per eligible collector-day."""
    return marts.worktime_total(_src(spark, folder, "collector_days"), as_of)


def worktime_call(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Mean call minutes per eligible collector-day."""
    return marts.worktime_call(_src(spark, folder, "collector_days"), as_of)


def worktime_wa(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Mean WA minutes per eligible collector-day."""
    return marts.worktime_wa(_src(spark, folder, "collector_days"), as_of)


def case_stock(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Monthly caseload per case group and staffing mode."""
    return marts.case_stock(_src(spark, folder, "case_stock_days"), as_of)


def full_call(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Weekly call effort per case type and queue rank."""
    return marts.full_call(_src(spark, folder, "call_productivity"), as_of)


def connect_rate(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Weekly connect rate per call type over in-scope calls."""
    return marts.connect_rate(_src(spark, folder, "call_log"), as_of)


def case_contact_history(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Per case: how often and when it was called, and when someone was last reached."""
    return marts.case_contact_history(_src(spark, folder, "call_log"), as_of)


def call_scope_breakdown(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Weekly calls per quality-scope class."""
    return marts.call_scope_breakdown(_src(spark, folder, "call_log"), as_of)


def dial_task_dimension(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Distinct dialler task-days with queue count and mode."""
    return marts.dial_task_dimension(_src(spark, folder, "dial_tasks"))


def precall_task(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily predictive-dialler ratios per task mode and stage."""
    return marts.precall_task(_src(spark, folder, "dial_batches"), _src(spark, folder, "dial_tasks"), as_of)


def precall_afterkeep(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily after-keep ratios per dialler mode and stage on working days."""
    return marts.precall_afterkeep(
        _src(spark, folder, "kept_case_calls"), _src(spark, folder, "holiday_calendar"), as_of
    )


# ---- recovery curves and grids --------------------------------------------

def stage_recovery_curve(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, scope: str = "all") -> DataFrame:
    """Cumulative S-module recovery per case type and month, by day."""
    daily = marts.stage_daily(_src(spark, folder, "stage_ledger"), as_of, C.S_MODULES, scope)
    return recovery.stage_recovery_curve(daily, scope)


def stage_recovery_table(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, scope: str = "all") -> DataFrame:
    """Day x S-module x latest three months grid of recovery rates."""
    daily = _kept(marts.stage_daily(_src(spark, folder, "stage_ledger"), as_of, C.S_MODULES, scope))
    return recovery.stage_recovery_table(recovery.stage_recovery_curve(daily, scope), scope)


def m2_recovery_curve(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Cumulative M2 recovery per month, by day."""
    return recovery.late_recovery_curve(m2_class_all(spark, folder, as_of))


def m2_recovery_table(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Day x latest three months grid of M2 recovery with heat scores."""
    return recovery.late_recovery_table(recovery.late_recovery_curve(_kept(m2_class_all(spark, folder, as_of))))


def m1_recovery_curve(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily month-to-date M1 recovery for new, old and overall."""
    return recovery.m1_recovery_curve(m1_assignment_repayment(spark, folder, as_of))


def m1_recovery_table(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Day x latest three months M1 grid per segment: volume, rate and heat score."""
    return recovery.m1_recovery_table(recovery.m1_recovery_curve(_kept(m1_assignment_repayment(spark, folder, as_of))))


# ---- billing cohorts ------------------------------------------------------

def overdue_rate_monthly(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Monthly one-day overdue rates, same period to date."""
    return cohorts.overdue_rate_monthly(m0_billing(spark, folder, as_of), as_of)


def overdue_rate_weekly(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """One-day overdue rate of the latest twelve Sunday weeks."""
    return cohorts.overdue_rate_weekly(_kept(m0_billing(spark, folder, as_of)), as_of)


def cure_rate_weekly(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """k-day cure rates per Sunday week, latest twelve weeks."""
    return cohorts.cure_rate_weekly(_kept(m0_billing(spark, folder, as_of)), as_of)


def cure_rate_monthly(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Monthly 7- and 30-day cure rates, same period to date."""
    return cohorts.cure_rate_monthly(m0_billing(spark, folder, as_of), as_of)


def merged_order_share(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Share of one-day-overdue principal from merged-order users per month."""
    return cohorts.merged_order_share(m0_billing_grouped(spark, folder, as_of), as_of)


def cure_rate_by_segment(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Monthly cure rates per merged-order indicator."""
    return cohorts.cure_rate_by_segment(m0_billing_grouped(spark, folder, as_of), as_of)


# ---- agencies -------------------------------------------------------------

def agency_recovery_curve(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Cumulative recovery per agency and case type, latest two months."""
    return agencies.agency_recovery_curve(_kept(agency_daily(spark, folder, as_of)))


def agency_month_comparison(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Previous versus current month agency recovery on aligned days."""
    return agencies.agency_month_comparison(agency_recovery_curve(spark, folder, as_of))


def agency_ranking(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Current-month agency ranking per case type on the last aligned day."""
    return agencies.agency_ranking(agency_recovery_curve(spark, folder, as_of))


# ---- workforce ------------------------------------------------------------

def worktime_comparison(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, channel: str = "total") -> DataFrame:
    """Work time per S-module queue label, slot and month, with the latest change."""
    rows = marts.worktime(_src(spark, folder, "collector_days"), as_of, channel)
    return workforce.worktime_comparison(rows, channel)


def caseload_rollup(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Monthly caseload per staffing mode and overall."""
    return workforce.caseload_rollup(_kept(case_stock(spark, folder, as_of)))


def caseload_breakdown(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Monthly caseload per case group and staffing mode, with per-mode totals."""
    stock = _kept(case_stock(spark, folder, as_of))
    return workforce.caseload_breakdown(stock, workforce.caseload_rollup(stock), as_of)


def stage_scorecard(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Recovery, caseload, work time and call effort per S module over three months."""
    tables = ("stage_ledger", "case_stock_days", "collector_days", "call_productivity")
    return workforce.stage_scorecard(*[_src(spark, folder, n) for n in tables], as_of)


# ---- call and dialler trends ----------------------------------------------

def call_productivity_trend(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Last five weeks of call-effort ratios for types active in the latest week."""
    return trends.call_productivity_trend(_kept(full_call(spark, folder, as_of)))


def call_type_trend(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Last twelve weeks of connect rate, calls and share per call type."""
    return trends.call_type_trend(_kept(connect_rate(spark, folder, as_of)))


def dialler_trend(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily dialler ratios over sixty days as long rows with key points."""
    return trends.dialler_trend(_kept(precall_task(spark, folder, as_of)), as_of)


def afterkeep_trend(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily after-keep ratios over sixty days as long rows with key points."""
    return trends.afterkeep_trend(_kept(precall_afterkeep(spark, folder, as_of)), as_of)


# ---- headline KPIs --------------------------------------------------------

def kpi_overdue(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Overdue rates of the latest billing month to date against the previous month."""
    return kpis.kpi_overdue(_kept(m0_billing(spark, folder, as_of)))


def kpi_weekly_cure(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Latest mature-week 7- and 15-day cure rates and their changes."""
    return kpis.kpi_weekly_cure(m0_billing(spark, folder, as_of), as_of)


def kpi_monthly_cure(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Latest eligible monthly 7- and 30-day cure rates and their changes."""
    return kpis.kpi_monthly_cure(_kept(m0_billing(spark, folder, as_of)), as_of)


def kpi_segment_cure(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Latest eligible 7-day cure rate per merged-order indicator."""
    return kpis.kpi_segment_cure(m0_billing_grouped(spark, folder, as_of), as_of)


def kpi_merged_share(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Merged-order share of overdue principal: latest, previous and change."""
    return kpis.kpi_merged_share(cohorts.merged_order_share(m0_billing_grouped(spark, folder, as_of), as_of))


def kpi_m1_recovery(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """M1 month-to-date recovery per segment against the same day a month earlier."""
    return kpis.kpi_m1_recovery(recovery.m1_recovery_curve(m1_assignment_repayment(spark, folder, as_of)))


def kpi_m2_recovery(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """M2 month-to-date cumulative recovery on the latest day and its change."""
    return kpis.kpi_m2_recovery(m2_class_all(spark, folder, as_of))


def m6_class_all(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Daily principal of cases 31-180 days overdue, from the folder's aging ledger."""
    return marts.m6_class_all(_src(spark, folder, "aging_ledger"), as_of)


def m6_recovery_curve(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Cumulative recovery of cases 31-180 days overdue per month, by day."""
    return recovery.late_recovery_curve(m6_class_all(spark, folder, as_of))


def m6_recovery_table(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Day x latest three months grid of 31-180 days overdue recovery with heat scores."""
    return recovery.late_recovery_table(recovery.late_recovery_curve(_kept(m6_class_all(spark, folder, as_of))))


def kpi_m2m6_recovery(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Month-to-date recovery of cases 31-180 days overdue on the latest day."""
    return kpis.kpi_m2m6_recovery(m6_class_all(spark, folder, as_of))


def all_kpis(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, aging: DataFrame | None = None) -> DataFrame:
    """Every KPI row of the report, computed from the sources in ``folder``.

    Each mart the KPIs read is built once and materialized (both billing marts
    come from one materialized aggregate of the billing table).  The 31-180 days KPI reads
    the folder's aging ledger, or the one given as ``aging``.
    """
    billing = marts.billing_marts(_src(spark, folder, "billing_cohorts"), as_of, keep=sinks.materialize)
    m = {
        "m0_billing": billing["m0_billing"],
        "m0_billing_grouped": billing["m0_billing_grouped"],
        "m1_assignment_repayment": _kept(m1_assignment_repayment(spark, folder, as_of)),
        "m2_class_all": _kept(m2_class_all(spark, folder, as_of)),
    }
    m6 = _kept(marts.m6_class_all(_aging(spark, folder, aging), as_of))
    return runs.kpi_rows(spark, m, as_of, m6)


def kpi_directions(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, aging: DataFrame | None = None) -> DataFrame:
    """Direction and favourability of every headline change."""
    return kpis.kpi_directions(all_kpis(spark, folder, as_of, aging))


def kpi_report(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, aging: DataFrame | None = None) -> DataFrame:
    """The weekly headline table: every report value with unit, periods and direction."""
    return kpis.kpi_report(all_kpis(spark, folder, as_of, aging))


def kpi_template_coverage(spark: SparkSession, folder: str, as_of=C.REPORT_DATE,
                          required=kpis.KPI_NAMES, strict: bool = False, aging: DataFrame | None = None) -> DataFrame:
    """Names a report template asks for against the KPIs computed for ``as_of``;
    in ``strict`` mode an unknown or uncomputed name stops the run."""
    coverage = kpis.kpi_template_coverage(all_kpis(spark, folder, as_of, aging), required, strict)
    return kpis.require_covered(coverage) if strict else coverage


# ---- behind the headline figures ---------------------------------------------

def overdue_change_drivers(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Which products and user segments changed the overdue rate, by paying worse or by growing."""
    return insights.overdue_change_drivers(_kept(insights.overdue_segments(_src(spark, folder, "billing_cohorts"), as_of)))


def recovery_forecast(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, aging: DataFrame | None = None) -> DataFrame:
    """Each bucket's recovery rate expected at month end, with its range and past error."""
    rates = insights.bucket_rates(_src(spark, folder, "stage_ledger"), _aging(spark, folder, aging), as_of)
    return insights.recovery_forecast(_kept(rates))


def contact_decay(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """The chance of reaching someone after so many days of calling a case in vain."""
    return insights.contact_decay(_src(spark, folder, "call_log"), as_of)


# ---- quality checks -------------------------------------------------------

def stage_mart_checks(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Check findings of the S-module and M2 daily marts (one scan of the ledger)."""
    m = marts.stage_marts(_src(spark, folder, "stage_ledger"), as_of, keep=sinks.materialize)
    return quality.stage_mart_checks(m["s_class_all"], m["s_class_new"], m["s_class_mtd"], m["m2_class_all"])


def m6_mart_checks(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Check findings of the mart of cases 31-180 days overdue."""
    return quality.m6_mart_checks(_kept(m6_class_all(spark, folder, as_of)))


def m1_billing_checks(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Check findings of the M1 and billing marts (one scan of the billing table)."""
    billing = marts.billing_marts(_src(spark, folder, "billing_cohorts"), as_of, keep=sinks.materialize)
    return quality.m1_billing_checks(
        _kept(m1_assignment_repayment(spark, folder, as_of)), billing["m0_billing"], billing["m0_billing_grouped"],
    )


def agency_worktime_checks(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Check findings of the agency and work-time marts (one scan of the collector days)."""
    worktime = marts.worktime_marts(_src(spark, folder, "collector_days"), as_of, keep=sinks.materialize)
    return quality.agency_worktime_checks(_kept(agency_daily(spark, folder, as_of)), worktime)


def call_mart_checks(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Check findings of the caseload, call-effort and connect-rate marts."""
    return quality.call_mart_checks(
        _kept(case_stock(spark, folder, as_of)), _kept(full_call(spark, folder, as_of)), _kept(connect_rate(spark, folder, as_of))
    )


def precall_mart_checks(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Check findings of the two dialler marts."""
    return quality.precall_mart_checks(_kept(precall_task(spark, folder, as_of)), _kept(precall_afterkeep(spark, folder, as_of)))


def source_repeat_check(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Rows, distinct rows and repeated rows of every source table, whole."""
    parts = [quality.repeat_profile(n, read_raw(spark, n, folder)) for n in REPORT_SOURCES]
    return reduce(DataFrame.unionByName, parts)


def source_month_profile(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Rows and first and last date per source table and month of its main date."""
    parts = [quality.month_profile(n, read_raw(spark, n, folder), MAIN_DATES[n]) for n in REPORT_SOURCES]
    return reduce(DataFrame.unionByName, parts)


def source_label_profile(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Every stage, type, product and agency in the source tables with its rows, dates and usual spelling."""
    return intake.label_profile({n: read_raw(spark, n, folder) for n in REPORT_SOURCES})


def as_of_resolution(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """The as-of date implied by the billing data (fails when none can be inferred)."""
    return quality.resolve_as_of(_src(spark, folder, "billing_cohorts"))


def billing_date_gaps(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Billing dates missing from the billing mart between its first and last date."""
    return quality.missing_dates(_kept(m0_billing(spark, folder, as_of)), "billing_date")


def dial_task_key_check(spark: SparkSession, folder: str, as_of=C.REPORT_DATE) -> DataFrame:
    """Dialler task-days carried by more than one distinct task version."""
    return quality.multi_version_keys(dial_task_dimension(spark, folder, as_of), ["dt", "task_id"])


# ---- runs -------------------------------------------------------------------

def run_root(spark: SparkSession, folder: str, output: str | None = None) -> str:
    """Where the runs over ``folder`` write: ``output``, or a folder of their own
    under the shared checkpoint folder.

    Its name ends with a hash of the whole source path, so that sources with
    the same last name keep their outputs apart.
    """
    if output:
        return output
    source = folder.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", source.split("/")[-1] or "sources")
    return os.path.join(sinks.output_root(spark), f"{tag}-{hashlib.sha256(source.encode()).hexdigest()[:10]}")


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return load_sources(spark, folder)


def source_intake_run(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """Write a clean copy of every source table and return how many rows were mended, set aside and removed."""
    tables = {n: read_raw(spark, n, folder) for n in (*REPORT_SOURCES, "aging_ledger")}
    return intake.clean_sources(spark, tables, run_root(spark, folder, output), as_of)


def mart_extract_run(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """Build every mart of ``as_of``, write each as that date's partition, and
    return the manifest rows of the run."""
    root = run_root(spark, folder, output)
    return runs.extract_marts(spark, _sources(spark, folder), root, as_of, source_stamp=source_stamp(spark, folder))


def _extracted(spark: SparkSession, folder: str, as_of, output: str | None, again: bool = False):
    """Output folder, manifest rows and marts of ``as_of``.

    Takes the last finished run for that date if the source files have not
    changed since, unless told to extract ``again``.
    """
    root = run_root(spark, folder, output)
    stamp = source_stamp(spark, folder)
    done = sinks.finished_runs(spark, root).get(cal.as_date(as_of))
    if again or not stamp or not done or done[1] != stamp:
        manifest = runs.extract_marts(spark, _sources(spark, folder), root, as_of, source_stamp=stamp)
    else:
        manifest = sinks.read_manifest(spark, root).where(F.col("data_fetch_date") == F.lit(cal.as_date(as_of))).select(
            runs.MANIFEST_COLUMNS)
    return root, manifest, runs.read_marts(spark, root, as_of)


def dataset_completeness(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None,
                         expected=runs.MART_NAMES) -> DataFrame:
    """Datasets of the extract run of ``as_of`` against the expected list; stops
    the run (raises) when any expected dataset is missing.

    Reads the manifest as it stands, and extracts only if that date has none.
    """
    manifest = _manifest(spark, folder, as_of, output).where(F.col("data_fetch_date") == F.lit(cal.as_date(as_of)))
    if manifest.isEmpty():
        manifest = mart_extract_run(spark, folder, as_of, output)
    return quality.require_complete(quality.dataset_completeness(manifest, expected))


def same_as_of_check(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """Checks that datasets read together were last written for one as-of date.

    Reads the manifest as it stands, and extracts only if there is none.
    """
    return quality.same_as_of(_manifest(spark, folder, as_of, output), runs.RELATED_MARTS)


def _manifest(spark: SparkSession, folder: str, as_of, output: str | None) -> DataFrame:
    """Every manifest row of the runs over ``folder``, after a first run if there was none."""
    root = run_root(spark, folder, output)
    try:
        return sinks.read_manifest(spark, root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    mart_extract_run(spark, folder, as_of, output)
    return sinks.read_manifest(spark, root)


def mart_validation_run(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """Write the check findings of the extracted marts and return the gate status."""
    root, manifest, written = _extracted(spark, folder, as_of, output)
    return runs.validate(spark, written, root, as_of, present=manifest)


def finding_details(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """The rows, days and values behind every check of the extracted marts that did not pass."""
    _, _, written = _extracted(spark, folder, as_of, output)
    written["m6_class_all"] = _kept(m6_class_all(spark, folder, as_of))
    return details_of(runs.mart_findings(spark, written), written)


def chart_data_run(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """Compute and write every chart series from the extracted marts.

    The series are drafts: they go to ``draft_charts``, and only a refresh that
    passes its checks writes the published ``charts``.
    """
    root, _, written = _extracted(spark, folder, as_of, output)
    written["m6_class_all"] = _kept(m6_class_all(spark, folder, as_of))
    counts = runs.write_charts(written, root, as_of, "draft_charts")
    return runs.counts_frame(spark, "charts", counts, "chart")


def weekly_report_refresh(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None,
                          force_publish: bool = False, aging: DataFrame | None = None) -> DataFrame:
    """The whole weekly run: extract marts, check completeness, validate, and
    publish chart series and the KPI table only when validation passes.

    Returns one row per step and dataset.  When the gate blocks publishing a
    single ``publish`` row with status ``blocked`` records it.  ``aging``
    replaces the folder's aging ledger.
    """
    root, manifest, written = _extracted(spark, folder, as_of, output, again=True)
    quality.require_complete(quality.dataset_completeness(manifest, runs.MART_NAMES))
    written["m6_class_all"] = _kept(marts.m6_class_all(_aging(spark, folder, aging), as_of))
    names = [*runs.MART_NAMES, "m6_class_all"]
    status = runs.validate(spark, written, root, as_of, names=names)
    gate = status.agg(F.max("status")).first()[0]
    steps = [
        manifest.select(F.lit("extract").alias("step"), "dataset", "row_count",
                        F.lit("written").alias("status")),
        status.select(F.lit("validate").alias("step"), "dataset", F.col("failed").alias("row_count"),
                      F.when(F.col("failed") > 0, "failed").when(F.col("warned") > 0, "warned")
                      .otherwise("passed").alias("status")),
    ]
    if gate == 0 or force_publish:
        counts = runs.write_charts(written, root, as_of)
        counts["kpi_report"] = sinks.write_dataset(
            runs.report_kpis(spark, written, as_of, written["m6_class_all"]), sinks.dataset_path(root, "report", "kpi_report"), as_of)
        steps.append(runs.counts_frame(spark, "publish", counts, "x").select(
            "step", "dataset", "row_count", F.lit("written").alias("status")))
    else:
        steps.append(spark.createDataFrame(
            [("publish", None, None, "blocked")], "step string, dataset string, row_count bigint, status string"))
    return reduce(DataFrame.unionByName, steps)


def as_of_backfill(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None,
                   dates=None, aging: DataFrame | None = None) -> DataFrame:
    """Recompute marts and KPIs for past as-of dates, each as if run that day.

    By default the four weekly dates before ``as_of``.  Each source is read
    once for all dates.  Each date's marts and KPI table are written as that
    date's partitions, the KPIs apart from the published report; returns the
    KPI rows of every backfilled date.
    """
    t = cal.as_date(as_of)
    dates = sorted({cal.as_date(d) for d in dates}) if dates else [cal.days_before(t, 7 * k) for k in (4, 3, 2, 1)]
    root = run_root(spark, folder, output)
    path = sinks.dataset_path(root, "backfill", "kpi_report")
    runs.extract_dates(spark, _sources(spark, folder) | {"aging_ledger": _aging(spark, folder, aging)}, root, dates)
    runs.backfill_reports(spark, root, dates, path)
    return sinks.read_dataset(spark, path).where(F.col("as_of").isin(*dates))


# ---- extract envelopes --------------------------------------------------------

def _envelope_folder(spark: SparkSession, folder: str, as_of, output: str | None) -> str:
    return os.path.join(run_root(spark, folder, output), "extracts", cal.as_date(as_of).isoformat())


def extract_envelope_export(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None,
                            name: str = "m0_billing") -> DataFrame:
    """Export one billing mart as a header-plus-rows JSON envelope and return it as written."""
    mart = {"m0_billing": m0_billing, "m0_billing_grouped": m0_billing_grouped}[name](spark, folder, as_of)
    order = ["billing_date", "c_billing_user_overdue_ind"] if name == "m0_billing_grouped" else ["billing_date"]
    path = os.path.join(_envelope_folder(spark, folder, as_of, output), name)
    extracts.write_envelopes(extracts.envelope(mart, name, C.MART_SOURCES[name], as_of, order), path)
    return extracts.read_envelopes(spark, path).select("metadata", "header", "rowCount", "rows")


def extract_row_count_check(spark: SparkSession, folder: str, as_of=C.REPORT_DATE,
                            output: str | None = None) -> DataFrame:
    """Export the billing marts as envelopes, then check every file in the
    extract folder: declared row count against rows held, unreadable files failing."""
    for name in ("m0_billing", "m0_billing_grouped"):
        extract_envelope_export(spark, folder, as_of, output, name)
    archive = _envelope_folder(spark, folder, as_of, output)
    return extracts.row_count_check(extracts.read_envelopes(spark, archive))


def extract_reimport(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """Export the billing mart as an envelope and read it back into typed rows."""
    extract_envelope_export(spark, folder, as_of, output, "m0_billing")
    archive = os.path.join(_envelope_folder(spark, folder, as_of, output), "m0_billing")
    schema = m0_billing(spark, folder, as_of).schema
    return extracts.reimport(extracts.read_envelopes(spark, archive), schema, query_id="m0_billing")


def mart_archive_export(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """Export every mart of ``as_of`` to an archive of header-plus-rows files in report order.

    One row per mart: its name, fetch date, source, header and row count.  The
    files lie in ``archive/<mart>/as_of=<date>`` below the output folder.
    """
    root, manifest, written = _extracted(spark, folder, as_of, output)
    counts = {r["dataset"]: r["row_count"] for r in manifest.collect()}
    written["m6_class_all"] = _kept(m6_class_all(spark, folder, as_of))
    counts["m6_class_all"] = written["m6_class_all"].count()
    return runs.export_archive(written, counts, root, as_of)


def report_from_archive(spark: SparkSession, folder: str, as_of=C.REPORT_DATE, output: str | None = None) -> DataFrame:
    """Export the marts that the headline report needs, then build it from these files alone.

    Missing, unreadable and incomplete files are listed in
    ``quality/archive_problems``, and only the values that need them are null.
    """
    root = run_root(spark, folder, output)
    billing = marts.billing_marts(_src(spark, folder, "billing_cohorts"), as_of, keep=sinks.materialize)
    m = {n: _kept(df) for n, df in {
        **billing, "m1_assignment_repayment": m1_assignment_repayment(spark, folder, as_of),
        "m2_class_all": m2_class_all(spark, folder, as_of), "m6_class_all": m6_class_all(spark, folder, as_of)}.items()}
    runs.export_archive(m, {n: df.count() for n, df in m.items()}, root, as_of)
    return archived_report(spark, root, as_of)


def archived_report(spark: SparkSession, root: str, as_of) -> DataFrame:
    """The headline report from the archive files of ``as_of`` below ``root``; needs no source table."""
    envelopes = sinks.materialize(extracts.read_archive(
        spark, sinks.dataset_path(root, "archive", ""), runs.REPORT_MARTS, as_of))
    path = sinks.dataset_path(root, "quality", "archive_problems")
    sinks.write_dataset(runs.archive_problems(envelopes, runs.REPORT_MARTS), path, as_of)
    return runs.report_from_files(envelopes, sinks.read_dataset(spark, path, as_of))
