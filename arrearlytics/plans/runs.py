"""Whole reporting runs: extract marts, validate them, derive chart series and
KPIs, and backfill past dates.

A run reads each source once per group of marts that share it (the S-module
and M2 marts, the billing marts and the work-time marts are each built from
one persisted aggregate), writes every dataset as the partition of its as-of
date, records itself in the manifest once all are complete, and hands downstream steps the datasets read back from storage.  Reading
back cuts the lineage, so a lost executor late in the run never forces the
sources to be scanned again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearlytics import config as C
from arrearlytics.functions import calendar as cal
from arrearlytics.functions import ordering as order
from arrearlytics.functions.calendar import parse_day
from arrearlytics.plans import agencies, backfill, cohorts, kpis, marts, quality, recovery, trends, workforce
from arrearlytics.sources import extracts, sinks
from arrearlytics.sources.tables import SCHEMAS

MART_NAMES = tuple(C.MART_SOURCES)

# The marts the headline KPIs read.
KPI_MARTS = ("m0_billing", "m0_billing_grouped", "m1_assignment_repayment", "m2_class_all")

WORKTIME_MARTS = ("worktime_total", "worktime_call", "worktime_wa")

REPORT_MARTS = (*KPI_MARTS, "m6_class_all")

MANIFEST_COLUMNS = ["dataset", "data_fetch_date", "data_source", "row_count"]

# Datasets fetched together, which must share one as-of date.
RELATED_MARTS = {
    "m0_billing": ("m0_billing", "m0_billing_grouped"),
    "s_class_all": ("s_class_all", "s_class_new", "s_class_mtd", "m2_class_all"),
    "worktime_total": WORKTIME_MARTS,
    "precall_task": ("precall_task", "precall_afterkeep"),
}


class _Kept:
    """Persisted intermediates of one run, released when the run ends.

    ``fill`` computes them (concurrently, one job each) before the marts built
    on them are written; left to fill lazily, every concurrent write would
    compute the same intermediate again.
    """

    def __init__(self):
        self.frames: list[DataFrame] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.frames.append(df)
        return df

    def fill(self, parallel: int = 4):
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            list(pool.map(lambda df: df.count(), self.frames))

    def release(self):
        for df in self.frames:
            df.unpersist()
        self.frames.clear()


def build_marts(src: dict[str, DataFrame], as_of=C.REPORT_DATE, keep=None) -> dict[str, DataFrame]:
    """The sixteen marts of a weekly extract from their source DataFrames."""
    out = {}
    out.update(marts.stage_marts(src["stage_ledger"], as_of, keep=keep))
    out.update(marts.billing_marts(src["billing_cohorts"], as_of, keep=keep))
    out.update(marts.worktime_marts(src["collector_days"], as_of, keep=keep))
    out["m1_assignment_repayment"] = marts.m1_assignment_repayment(src["m1_snapshot"], as_of)
    out["agency_daily"] = marts.agency_daily(src["agency_ledger"], as_of)
    out["case_stock"] = marts.case_stock(src["case_stock_days"], as_of)
    out["full_call"] = marts.full_call(src["call_productivity"], as_of)
    out["connect_rate"] = marts.connect_rate(src["call_log"], as_of)
    out["precall_task"] = marts.precall_task(src["dial_batches"], src["dial_tasks"], as_of)
    out["precall_afterkeep"] = marts.precall_afterkeep(src["kept_case_calls"], src["holiday_calendar"], as_of)
    return {n: out[n] for n in MART_NAMES}


def extract_marts(spark: SparkSession, src: dict[str, DataFrame], root: str, as_of=C.REPORT_DATE,
                  parallel: int = 4, source_stamp: str | None = None) -> DataFrame:
    """Build and write every mart as the ``as_of`` partition of its dataset,
    then record the manifest.  Returns the manifest rows of this date.

    Until then readers of this date get the marts of its last finished run.
    """
    folder = sinks.free_folder(sinks.finished_runs(spark, root), as_of)
    kept = _Kept()
    try:
        built = build_marts(src, as_of, keep=kept)
        kept.fill(parallel)
        counts = sinks.write_all(built, root, folder, as_of, parallel)
    finally:
        kept.release()
    manifest = sinks.write_manifest(spark, root, as_of, counts, C.MART_SOURCES, folder, source_stamp)
    return manifest.select(MANIFEST_COLUMNS)


def extract_dates(spark: SparkSession, src: dict[str, DataFrame], root: str, dates: list, parallel: int = 4) -> None:
    """Build, write and record every mart for all ``dates``, reading each source once (see ``backfill``).

    ``src`` has the aging ledger too; its mart is written beside the others.
    """
    finished = sinks.finished_runs(spark, root)
    folders = {t: sinks.free_folder(finished, t) for t in dates}
    kept = _Kept()
    counts: dict = {t: {} for t in dates}
    try:
        built = backfill.marts_of_dates(src, dates, kept)
        kept.fill(parallel)

        def one(item: tuple[str, str]) -> tuple[str, dict]:
            folder, name = item
            own = [t for t in dates if folders[t] == folder]
            return name, sinks.write_dates(built[name], sinks.dataset_path(root, folder, name), own)

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for name, rows in pool.map(one, product(sorted(set(folders.values())), built)):
                for t, n in rows.items():
                    counts[t][name] = n
    finally:
        kept.release()
    for t in dates:
        sinks.write_manifest(spark, root, t, {n: counts[t][n] for n in MART_NAMES}, C.MART_SOURCES, folders[t])


def backfill_reports(spark: SparkSession, root: str, dates: list, path: str, parallel: int = 4) -> None:
    """Write the headline report of each of ``dates``, whose marts have been extracted together, to ``path``."""
    def one(t) -> None:
        m = read_marts(spark, root, t, REPORT_MARTS)
        sinks.write_dataset(report_kpis(spark, m, t, m["m6_class_all"]), path, t)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(one, dates))


def read_marts(spark: SparkSession, root: str, as_of, names=MART_NAMES) -> dict[str, DataFrame]:
    """The marts of the last finished run for ``as_of``, without the partition column."""
    finished = sinks.finished_runs(spark, root)
    if cal.as_date(as_of) not in finished:
        raise LookupError(f"no finished run for {cal.as_date(as_of)} under {root}")
    folder = finished[cal.as_date(as_of)][0]
    return {n: sinks.read_dataset(spark, sinks.dataset_path(root, folder, n), as_of).drop("as_of") for n in names}


def mart_schemas(spark: SparkSession) -> dict:
    """Each mart's columns and types, known without any source table."""
    none = {n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS}
    built = build_marts(none) | {"m6_class_all": marts.m6_class_all(none["aging_ledger"])}
    return {n: df.schema for n, df in built.items()}


# ---- archives of exported marts ---------------------------------------------

ARCHIVE_SOURCES = C.MART_SOURCES | {"m6_class_all": "aging_ledger"}


def report_order(name: str) -> list[Column]:
    """The order in which reports list a mart's rows."""
    if name.startswith("worktime_"):
        return [F.col("area_type"), F.col("area_ranking_type"), order.slot_key(F.col("scope_x")), F.col("p_month")]
    if name in ("s_class_all", "s_class_new", "s_class_mtd", "m2_class_all", "m6_class_all"):
        return [F.col("p_month"), F.col("day")]
    return {
        "m1_assignment_repayment": [F.col("assigned_month"), F.col("month_day"), F.col("case_type")],
        "m0_billing": [F.col("billing_date")],
        "m0_billing_grouped": [F.col("billing_date"), F.col("c_billing_user_overdue_ind")],
        "agency_daily": [F.col("mth"), F.col("dt"), F.col("case_type"), F.col("collector_ins")],
        "case_stock": [F.col("mth"), order.case_group_key(F.col("case_group_type")), F.col("col_type")],
        "full_call": [order.case_type_key(F.col("case_type")), F.col("year"), F.col("weeknum")],
        "connect_rate": [F.col("year"), F.col("week_num"), order.ordered_category(F.col("call_type"))],
        "precall_task": [F.col("call_date"), F.col("pre_type"), order.stage_key(F.col("stage"))],
        "precall_afterkeep": [F.col("dt"), F.col("type"), order.stage_key(F.col("stage"), fine=True)],
    }[name]


def export_archive(m: dict[str, DataFrame], counts: dict[str, int], root: str, as_of, parallel: int = 4,
                   file_rows: int = extracts.FILE_ROWS) -> DataFrame:
    """Write the marts in ``m``, which have so many rows, as the archive files of ``as_of``.

    Returns one row per mart: its name, fetch date, source, header and row count.
    """
    def one(name: str) -> None:
        extracts.write_archive(m[name], sinks.dataset_path(root, "archive", name), name, ARCHIVE_SOURCES[name], as_of,
                               report_order(name), counts[name], file_rows)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(one, m))
    rows = [(n, cal.as_date(as_of), ARCHIVE_SOURCES[n], df.columns, counts[n]) for n, df in m.items()]
    return next(iter(m.values())).sparkSession.createDataFrame(
        rows, "dataset string, data_fetch_date date, data_source string, header array<string>, row_count bigint")


def archive_problems(envelopes: DataFrame, names) -> DataFrame:
    """What keeps a dataset of an archive from being used: ``dataset``, ``file_path`` and ``problem``.

    A file can be unreadable or hold another number of rows than it says.  A
    dataset is ``missing`` if it has no file, and ``incomplete`` if its files
    hold fewer or more rows than they say all of them do.
    """
    spark = envelopes.sparkSession
    checked = envelopes.select("dataset", "file_path", extracts.complete_file().alias("whole"),
                               F.size("rows").alias("n"), F.col("metadata")["total_rows"].cast("bigint").alias("total"))
    files = checked.where(~F.col("whole")).select("dataset", "file_path", F.lit("unreadable").alias("problem"))
    wanted = spark.createDataFrame([(n,) for n in names], "dataset string")
    per = checked.groupBy("dataset").agg(
        F.every("whole").alias("whole"), F.sum("n").alias("n"), F.max("total").alias("total"))
    sets = wanted.join(per, "dataset", "left").select(
        "dataset", F.lit(None).cast("string").alias("file_path"),
        F.when(F.col("whole").isNull(), "missing").when(F.col("whole") & (F.col("n") != F.col("total")), "incomplete")
        .alias("problem"))
    return files.unionByName(sets.where("problem IS NOT NULL"))


NO_AS_OF = "no fetch date recorded with the billing mart, and none to be inferred from it"


def archived_as_of(envelopes: DataFrame, m0_billing: DataFrame):
    """The report date of an archive, and whether it was ``recorded`` or ``inferred``.

    It is the fetch date in the billing mart's metadata, or else the day after
    the last billing date with overdue principal.  Without either, fails.
    """
    said = envelopes.where(F.col("dataset") == "m0_billing").agg(F.max(parse_day(F.col("metadata")["data_fetch_date"]))).first()[0]
    if said:
        return said, "recorded"
    last = m0_billing.where("c_billing_principal_pastdue_1d > 0").agg(F.max("billing_date")).first()[0]
    if not last:
        raise LookupError(NO_AS_OF)
    return cal.days_before(last, -1), "inferred"


def report_from_files(envelopes: DataFrame, problems: DataFrame) -> DataFrame:
    """The headline report from an archive's files alone: ``kpi``, ``value``, ``as_of`` and ``as_of_source``.

    Values that need a dataset with ``problems`` are null; all others are
    computed.  Every report value has a row.
    """
    spark = envelopes.sparkSession
    broken = {r["dataset"] for r in problems.select("dataset").distinct().collect()}
    schemas = mart_schemas(spark)
    m = {n: sinks.materialize(extracts.reimport(envelopes.where(F.col("dataset") == n), schemas[n]).drop("file_name", "row_index"))
         for n in REPORT_MARTS if n not in broken}
    if "m0_billing" not in m:
        raise LookupError(NO_AS_OF)
    as_of, source = archived_as_of(envelopes, m["m0_billing"])
    return report_kpis(spark, m, as_of, m.get("m6_class_all")).select(
        "kpi", "value", F.lit(as_of).alias("as_of"), F.lit(source).alias("as_of_source"))


# Each check suite with the marts that it checks.
CHECK_SUITES = (
    (quality.stage_mart_checks, ("s_class_all", "s_class_new", "s_class_mtd", "m2_class_all")),
    (quality.m1_billing_checks, ("m1_assignment_repayment", "m0_billing", "m0_billing_grouped")),
    (lambda agency, *times: quality.agency_worktime_checks(agency, dict(zip(WORKTIME_MARTS, times, strict=True))),
     ("agency_daily", *WORKTIME_MARTS)),
    (quality.call_mart_checks, ("case_stock", "full_call", "connect_rate")),
    (quality.precall_mart_checks, ("precall_task", "precall_afterkeep")),
    (quality.m6_mart_checks, ("m6_class_all",)),
)


def mart_findings(spark: SparkSession, m: dict[str, DataFrame], parallel: int = 4) -> DataFrame:
    """Findings of the check suites of all marts in ``m``.

    Every mart's checks run by themselves.  If they can't run, because the mart
    can't be read or lacks what a rule needs, the mart gets the failed finding
    ``checks_ran`` and all others still report.
    """
    def one(item) -> list[tuple]:
        (suite, names), name = item
        try:
            # Of the suite's union, only this mart's part is computed.
            return [tuple(r) for r in suite(*[m[n] for n in names]).where(F.col("dataset") == name).collect()]
        except PySparkException:
            return alone(suite, names, name)

    def alone(suite, names, name: str) -> list[tuple]:
        """Once more with empty marts in place of the others, one of which may be the broken one."""
        schemas = mart_schemas(spark)
        others = [m[n] if n == name else spark.createDataFrame([], schemas[n]) for n in names]
        try:
            return [tuple(r) for r in suite(*others).where(F.col("dataset") == name).collect()]
        except PySparkException:
            return [(name, "checks_ran", quality.FAIL, False, 1)]

    items = [(suite, name) for suite in CHECK_SUITES if set(suite[1]) <= set(m) for name in suite[1]]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = [row for found in pool.map(one, items) for row in found]
    return spark.createDataFrame(rows, quality.FINDING_SCHEMA)


def validate(spark: SparkSession, m: dict[str, DataFrame], root: str, as_of, present: DataFrame | None = None,
             names=MART_NAMES) -> DataFrame:
    """Write the findings of ``as_of`` and return the per-mart gate status."""
    path = sinks.dataset_path(root, "quality", "findings")
    sinks.write_dataset(mart_findings(spark, m), path, as_of)
    findings = sinks.read_dataset(spark, path, as_of)
    return quality.validation_status(findings, names, present)


def chart_series(m: dict[str, DataFrame], as_of=C.REPORT_DATE) -> dict[str, DataFrame]:
    """Every chart's series computed from the marts; those for 31-180 days overdue need ``m6_class_all``."""
    def union(frames):
        return reduce(DataFrame.unionByName, frames)

    stage_curves = {
        "all": recovery.stage_recovery_curve(m["s_class_all"], "all"),
        "new": recovery.stage_recovery_curve(m["s_class_new"], "new"),
        "mtd": recovery.stage_recovery_curve(m["s_class_mtd"], "mtd"),
    }
    m2_curve = recovery.late_recovery_curve(m["m2_class_all"])
    m1_curve = recovery.m1_recovery_curve(m["m1_assignment_repayment"])
    agency_curve = agencies.agency_recovery_curve(m["agency_daily"])
    comparison = agencies.agency_month_comparison(agency_curve)
    late = {}
    if "m6_class_all" in m:
        m6_curve = recovery.late_recovery_curve(m["m6_class_all"])
        late = {"m6_recovery_curve": m6_curve, "m6_recovery_table": recovery.late_recovery_table(m6_curve)}
    return late | {
        "stage_recovery_curve": union(stage_curves.values()),
        "stage_recovery_table": union([recovery.stage_recovery_table(c, s) for s, c in stage_curves.items()]),
        "m2_recovery_curve": m2_curve,
        "m2_recovery_table": recovery.late_recovery_table(m2_curve),
        "m1_recovery_curve": m1_curve,
        "m1_recovery_table": recovery.m1_recovery_table(m1_curve),
        "overdue_rate_monthly": cohorts.overdue_rate_monthly(m["m0_billing"], as_of),
        "overdue_rate_weekly": cohorts.overdue_rate_weekly(m["m0_billing"], as_of),
        "cure_rate_weekly": cohorts.cure_rate_weekly(m["m0_billing"], as_of),
        "cure_rate_monthly": cohorts.cure_rate_monthly(m["m0_billing"], as_of),
        "merged_order_share": cohorts.merged_order_share(m["m0_billing_grouped"], as_of),
        "cure_rate_by_segment": cohorts.cure_rate_by_segment(m["m0_billing_grouped"], as_of),
        "agency_recovery_curve": agency_curve,
        "agency_month_comparison": comparison,
        "agency_ranking": agencies.agency_ranking(agency_curve),
        "worktime_comparison": union([
            workforce.worktime_comparison(m[f"worktime_{ch}"], ch) for ch in ("total", "call", "wa")
        ]),
        "caseload_rollup": workforce.caseload_rollup(m["case_stock"]),
        "caseload_breakdown": workforce.caseload_breakdown(
            m["case_stock"], workforce.caseload_rollup(m["case_stock"]), as_of),
        "call_productivity_trend": trends.call_productivity_trend(m["full_call"]),
        "call_type_trend": trends.call_type_trend(m["connect_rate"]),
        "dialler_trend": trends.dialler_trend(m["precall_task"], as_of),
        "afterkeep_trend": trends.afterkeep_trend(m["precall_afterkeep"], as_of),
    }


def kpi_rows(spark: SparkSession, m: dict[str, DataFrame], as_of=C.REPORT_DATE,
             m6_daily: DataFrame | None = None) -> DataFrame:
    """Every KPI row ``(kpi, value, period, previous_period)`` that the marts in ``m`` allow
    (the 31-180 days value needs ``m6_daily``)."""
    parts = [kpis.kpi_calendar(spark, as_of)]
    if "m0_billing" in m:
        parts += [kpis.kpi_overdue(m["m0_billing"]), kpis.kpi_weekly_cure(m["m0_billing"], as_of),
                  kpis.kpi_monthly_cure(m["m0_billing"], as_of)]
    if "m0_billing_grouped" in m:
        share = cohorts.merged_order_share(m["m0_billing_grouped"], as_of)
        parts += [kpis.kpi_segment_cure(m["m0_billing_grouped"], as_of), kpis.kpi_merged_share(share)]
    if "m1_assignment_repayment" in m:
        parts.append(kpis.kpi_m1_recovery(recovery.m1_recovery_curve(m["m1_assignment_repayment"])))
    if "m2_class_all" in m:
        parts.append(kpis.kpi_m2_recovery(m["m2_class_all"]))
    if m6_daily is not None:
        parts.append(kpis.kpi_m2m6_recovery(m6_daily))
    return reduce(DataFrame.unionByName, parts)


def report_kpis(spark: SparkSession, m: dict[str, DataFrame], as_of=C.REPORT_DATE,
                m6_daily: DataFrame | None = None) -> DataFrame:
    """The headline table from the marts."""
    return kpis.kpi_report(kpi_rows(spark, m, as_of, m6_daily))


def write_charts(m: dict[str, DataFrame], root: str, as_of, kind: str = "charts", parallel: int = 4) -> dict[str, int]:
    """Write every chart series as the ``as_of`` partition of its table below ``kind``."""
    return sinks.write_all(chart_series(m, as_of), root, kind, as_of, parallel)


def counts_frame(spark: SparkSession, step: str, counts: dict[str, int], kind: str) -> DataFrame:
    rows = [(step, kind, name, int(n)) for name, n in sorted(counts.items())]
    return spark.createDataFrame(rows, "step string, kind string, dataset string, row_count bigint")
