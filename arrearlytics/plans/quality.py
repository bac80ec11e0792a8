"""Data-quality checks on marts, sources and run outputs.

A check returns findings ``(dataset, rule, severity, passed, violations)``,
one row per rule, always present.  All row-level rules of one dataset are
evaluated in a single aggregate over it, and each rule that needs a grouping
(rows per key) adds one more; the marts are small, so a whole suite is a
handful of short jobs.  Schema rules (missing columns) are decided from the
DataFrame schema and need no job at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics.functions.calendar import parse_day

FINDING_SCHEMA = "dataset string, rule string, severity string, passed boolean, violations bigint"

FAIL, WARN = "fail", "warn"


def _findings(df: DataFrame, dataset: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate aggregate ``rules`` (name, severity, violations expression) in one pass."""
    aggs = [F.coalesce(expr.cast("bigint"), F.lit(0).cast("bigint")).alias(f"r{i}")
            for i, (_, _, expr) in enumerate(rules)]
    one = df.agg(*aggs)
    items = [
        F.struct(F.lit(dataset).alias("dataset"), F.lit(rule).alias("rule"), F.lit(sev).alias("severity"),
                 (F.col(f"r{i}") == 0).alias("passed"), F.col(f"r{i}").alias("violations"))
        for i, (rule, sev, _) in enumerate(rules)
    ]
    return one.select(F.explode(F.array(*items)).alias("f")).select("f.*")


def _fixed(df: DataFrame, dataset: str, rule: str, severity: str, violations: int) -> DataFrame:
    """A finding decided without reading data (for example from the schema)."""
    return df.sparkSession.createDataFrame(
        [(dataset, rule, severity, violations == 0, int(violations))], FINDING_SCHEMA
    )


def _union(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---- rule expressions ------------------------------------------------------

def empty() -> Column:
    """1 when the dataset has no rows."""
    return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)


def domain_mismatch(col: str, expected) -> Column:
    """Size of the symmetric difference between the observed values of ``col``
    (null counting as a value) and the ``expected`` set."""
    c = F.col(col)
    inside = c.isin(*expected)
    extra = F.count_distinct(F.when(~inside, c)) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))
    missing = F.lit(len(set(expected))) - F.count_distinct(F.when(inside, c))
    return extra + missing


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def outside(col: str, lo: float, hi: float) -> Column:
    """True when a value lies outside ``[lo, hi]``; null and NaN pass."""
    c = F.col(col).cast("double")
    return ~F.isnan(c) & ((c < lo) | (c > hi))


def date_gaps(col: str) -> Column:
    """Days between the first and last date that have no row."""
    d = F.col(col)
    return F.when(F.count(d) > 0, F.datediff(F.max(d), F.min(d)) + 1 - F.count_distinct(d)).otherwise(0)


def keys_not_n(df: DataFrame, keys, n: int | None, at_least: int | None = None) -> DataFrame:
    """One-row count of the key groups with a row count other than ``n``
    (or, with ``at_least``, of groups with at least that many rows)."""
    counts = df.groupBy(*keys).count()
    cond = (F.col("count") >= at_least) if at_least is not None else (F.col("count") != n)
    return counts.agg(count_if(cond).alias("v"))


def _group_finding(df: DataFrame, dataset: str, rule: str, severity: str, keys, n=None, at_least=None) -> DataFrame:
    v = keys_not_n(df, keys, n, at_least)
    return v.select(F.lit(dataset).alias("dataset"), F.lit(rule).alias("rule"), F.lit(severity).alias("severity"),
                    (F.col("v") == 0).alias("passed"), F.col("v").cast("bigint").alias("violations"))


def _missing_columns(df: DataFrame, dataset: str, required, severity: str = FAIL, rule: str = "columns") -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    return _fixed(df, dataset, rule, severity, len(missing))


# ---- mart suites -------------------------------------------------------------

STAGE_COLUMNS = ("p_month", "day", "case_type", "assigned_principal", "overdue_added_principal", "repaid_principal")


def row_rules(mart: str) -> list[tuple[str, str, Column]]:
    """The rules that judge each row of a mart by itself: name, severity and the condition that breaks it."""
    over_100 = (F.col("assigned_principal") > 0) & (F.col("repaid_principal") > F.col("assigned_principal"))

    def dialler(mode_col: str) -> list[tuple[str, str, Column]]:
        return [("null_stage", FAIL, F.col("stage").isNull()),
                ("mode_domain", FAIL, ~F.coalesce(F.col(mode_col).isin(*DIALLER_MODES), F.lit(False)))]

    if mart in ("s_class_all", "s_class_new"):
        return [("rate_over_100", WARN, over_100)]
    if mart == "m1_assignment_repayment":
        return [("rate_over_100", FAIL, over_100),
                ("null_repaid", WARN, F.col("repaid_principal").isNull() | F.col("repaid_case_cnt").isNull())]
    if mart == "agency_daily":
        return [("null_amounts", WARN, F.col("repaid_principal").isNull() | F.col("mtd_daily_assign_amt").isNull())]
    if mart.startswith("worktime_"):
        return [("null_avg", FAIL, F.col("avg_eff_worktime").isNull())]
    if mart == "precall_task":
        return [*dialler("pre_type"), ("eff_duration_range", FAIL, outside("eff_duration_ratio", 0, 10)),
                ("ratio_range", FAIL, reduce(lambda a, b: a | b, [outside(c, 0, 1) for c in PRECALL_UNIT_RATIOS]))]
    if mart == "precall_afterkeep":
        digits = F.regexp_replace(F.col("dt").cast("string"), "-", "").rlike(r"^[0-9]{8}$")
        return [*dialler("type"), ("date_shape", FAIL, ~F.coalesce(digits, F.lit(False))),
                ("rate_range", FAIL, outside("keep_rate", 0, 1) | outside("conn_rate_afterkeep", 0, 1)),
                ("negative_calls", FAIL, F.col("avg_callcnt_percase_afterkeep") < 0)]
    return []


def _row_counts(mart: str) -> list[tuple[str, str, Column]]:
    return [(rule, severity, count_if(broken)) for rule, severity, broken in row_rules(mart)]


def stage_mart_checks(s_all: DataFrame, s_new: DataFrame, s_mtd: DataFrame, m2: DataFrame,
                      modules=("S1", "S2", "S3"), m2_types=("M2",)) -> DataFrame:
    """S-module marts: three rows per day, the S1-S3 domain, rates over 100%;
    M2 mart: its columns, the M2 domain, one row per day."""
    parts = []
    for name, df in (("s_class_all", s_all), ("s_class_new", s_new), ("s_class_mtd", s_mtd)):
        rules = [("case_types", FAIL, domain_mismatch("case_type", modules))]
        rules += _row_counts(name)
        parts.append(_group_finding(df, name, "rows_per_day", FAIL, ["p_month", "day"], n=len(modules)))
        parts.append(_findings(df, name, rules))
    parts.append(_missing_columns(m2, "m2_class_all", STAGE_COLUMNS))
    if "case_type" in m2.columns:
        parts.append(_findings(m2, "m2_class_all", [("case_types", FAIL, domain_mismatch("case_type", m2_types))]))
    else:
        parts.append(_fixed(m2, "m2_class_all", "case_types", FAIL, len(m2_types)))
    parts.append(_group_finding(m2, "m2_class_all", "unique_day", FAIL, ["p_month", "day"], at_least=2))
    return _union(parts)


M6_COLUMNS = ("p_month", "day", "assigned_principal", "overdue_added_principal", "repaid_principal")


def m6_mart_checks(m6: DataFrame) -> DataFrame:
    """Mart of cases 31-180 days overdue: presence, columns, one row per day, and no case type."""
    name = "m6_class_all"
    keys = [c for c in ("p_month", "day") if c in m6.columns]
    unique = (_group_finding(m6, name, "unique_day", FAIL, keys, at_least=2) if len(keys) == 2
              else _fixed(m6, name, "unique_day", FAIL, 0))
    return _union([
        _findings(m6, name, [("not_empty", FAIL, empty())]), _missing_columns(m6, name, M6_COLUMNS), unique,
        _fixed(m6, name, "no_case_type", WARN, int("case_type" in m6.columns)),
    ])


def m1_billing_checks(m1: DataFrame, m0: DataFrame, m0_grouped: DataFrame, segments=("new", "old"),
                      min_months: int = 3) -> DataFrame:
    """M1 mart: months covered, segment domain, rates over 100%, null
    repayments; billing marts: presence, date gaps, rows per date."""
    parts = [_findings(m1, "m1_assignment_repayment", [
        ("min_months", FAIL, F.greatest(F.lit(0), F.lit(min_months) - F.count_distinct("assigned_month"))),
        ("case_types", FAIL, domain_mismatch("case_type", segments)),
        *_row_counts("m1_assignment_repayment"),
    ])]
    for name, df, n in (("m0_billing", m0, 1), ("m0_billing_grouped", m0_grouped, 2)):
        parts.append(_findings(df, name, [("not_empty", FAIL, empty()), ("date_gaps", FAIL, date_gaps("billing_date"))]))
        parts.append(_group_finding(df, name, "rows_per_date", FAIL, ["billing_date"], n=n))
    return _union(parts)


def agency_worktime_checks(agency: DataFrame, worktime: dict[str, DataFrame], min_months: int = 2) -> DataFrame:
    """Agency mart: months covered and null amounts; work-time marts: null
    averages and presence."""
    parts = [_findings(agency, "agency_daily", [
        ("min_months", FAIL, F.greatest(F.lit(0), F.lit(min_months) - F.count_distinct("mth"))),
        *_row_counts("agency_daily"),
    ])]
    for name, df in worktime.items():
        parts.append(_findings(df, name, [*_row_counts(name), ("not_empty", FAIL, empty())]))
    return _union(parts)


CALL_MART_COLUMNS = {
    "case_stock": ("mth", "case_group_type", "col_type"),
    "full_call": ("year", "weeknum", "case_type", "call_cnt"),
    "connect_rate": ("year", "week_num", "call_type", "connect_rate", "call_cnt"),
}


def call_mart_checks(case_stock: DataFrame, full_call: DataFrame, connect_rate: DataFrame,
                     min_rows: int = 20) -> DataFrame:
    """Caseload, call-effort and connect-rate marts: presence, key columns,
    an all-null call count and a suspiciously small call-effort result."""
    parts = []
    for name, df in (("case_stock", case_stock), ("full_call", full_call), ("connect_rate", connect_rate)):
        rules = [("not_empty", FAIL, empty())]
        if name == "full_call" and "call_cnt" in df.columns:
            rules += [
                ("call_cnt_all_null", FAIL, F.when((F.count(F.lit(1)) > 0) & (F.count("call_cnt") == 0), 1).otherwise(0)),
                ("min_rows", WARN, F.when(F.count(F.lit(1)) < min_rows, 1).otherwise(0)),
            ]
        parts.append(_findings(df, name, rules))
        parts.append(_missing_columns(df, name, CALL_MART_COLUMNS[name]))
    return _union(parts)


DIALLER_MODES = ("full_time", "manual")
PRECALL_UNIT_RATIOS = ("conn_loss_ratio", "conn_ratio", "vm_ratio_agent_conn")


def precall_mart_checks(precall_task: DataFrame, precall_afterkeep: DataFrame) -> DataFrame:
    """Dialler marts: presence, null stages, duplicate keys, mode domain, date
    shape and ratio ranges (null and NaN values pass range rules)."""
    return _union([
        _findings(precall_task, "precall_task", [("not_empty", FAIL, empty()), *_row_counts("precall_task")]),
        _group_finding(precall_task, "precall_task", "duplicate_key", FAIL, ["call_date", "pre_type", "stage"], at_least=2),
        _findings(precall_afterkeep, "precall_afterkeep", [("not_empty", FAIL, empty()), *_row_counts("precall_afterkeep")]),
        _group_finding(precall_afterkeep, "precall_afterkeep", "duplicate_key", FAIL, ["dt", "type", "stage"], at_least=2),
    ])


def validation_status(findings: DataFrame, marts, present: DataFrame | None = None) -> DataFrame:
    """Per mart: findings, failures and warnings, and the overall gate status.

    ``status`` is 0 when every mart has findings and none failed, 1 when any
    failed, and 2 otherwise (a mart without findings, or absent from
    ``present`` when given, is incomplete).  The same on every row.
    """
    spark = findings.sparkSession
    names = spark.createDataFrame([(m,) for m in marts], "dataset string")
    per = findings.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("checks"),
        count_if((F.col("severity") == FAIL) & ~F.col("passed")).alias("failed"),
        count_if((F.col("severity") == WARN) & ~F.col("passed")).alias("warned"),
    )
    out = names.join(per, "dataset", "left").select(
        "dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("checks", "failed", "warned")]
    )
    if present is not None:
        out = out.join(present.select("dataset").distinct().withColumn("__present", F.lit(True)), "dataset", "left")
    else:
        out = out.withColumn("__present", F.lit(True))
    incomplete = (F.col("checks") == 0) | F.col("__present").isNull()
    overall = out.agg(
        F.max(F.when(F.col("failed") > 0, 1).otherwise(0)).alias("any_failed"),
        F.max(F.when(incomplete, 1).otherwise(0)).alias("any_incomplete"),
    )
    status = F.when(F.col("any_failed") == 1, 1).when(F.col("any_incomplete") == 1, 2).otherwise(0).cast("int")
    return out.drop("__present").withColumn("status", overall.select(status).scalar())


# ---- source checks -----------------------------------------------------------

def repeat_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (every column compared, nulls equal) and repeats.

    Rows are told apart by 128 bits of hashes, so long texts are never shuffled.
    """
    # Hashes skip nulls, so which columns are null is hashed as well.
    parts = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    per_row = df.groupBy(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts[::-1]).alias("h2")).count()
    return per_row.agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def main_day(df: DataFrame, date_col: str) -> Column:
    """A date column as a date; text is read as ``yyyyMMdd`` or ``yyyy-MM-dd``, and null if unreadable."""
    c = F.col(date_col)
    return c if df.schema[date_col].dataType.typeName() == "date" else parse_day(c.cast("string"))


def month_profile(table_name: str, df: DataFrame, date_col: str) -> DataFrame:
    """Rows and first/last date per month of a table's main date.

    Text dates are read as ``yyyyMMdd`` or ``yyyy-MM-dd``; unreadable or null
    dates fall into month null.
    """
    rows = df.select(main_day(df, date_col).alias("d"))
    return rows.groupBy(F.date_format("d", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("d").alias("first_date"), F.max("d").alias("last_date")
    ).select(F.lit(table_name).alias("table_name"), "month", "rows", "first_date", "last_date")


def resolve_as_of(billing: DataFrame) -> DataFrame:
    """The as-of date implied by billing data: the day after the latest billing
    date whose one-day overdue principal sums above zero.

    Fails with an error when no date qualifies, instead of returning a row.
    """
    daily = billing.groupBy("billing_date").agg(F.sum("c_billing_principal_pastdue_1d").alias("pd1"))
    last = daily.where(F.col("pd1") > 0).agg(F.max("billing_date").alias("d"))
    return last.select(
        F.when(F.col("d").isNull(), F.raise_error(F.lit("no billing date with one-day overdue principal")))
        .otherwise(F.date_add("d", 1)).cast("date").alias("as_of")
    )


def missing_dates(df: DataFrame, col: str, out: str = "missing_date") -> DataFrame:
    """Dates between a column's first and last value that have no row.

    The calendar between the bounds is generated from one bounds row, so its
    size is the date span, independent of the row count.
    """
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias(out))
    present = df.select(F.col(col).alias(out)).distinct()
    return days.join(present, out, "left_anti")


def multi_version_keys(df: DataFrame, keys, out: str = "versions") -> DataFrame:
    """Keys carried by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


# ---- run checks ----------------------------------------------------------------

def dataset_completeness(manifest: DataFrame, expected) -> DataFrame:
    """Datasets of a run against the expected list: ``present``, ``missing``
    (fail) or ``extra`` (warn)."""
    spark = manifest.sparkSession
    exp = spark.createDataFrame([(n,) for n in dict.fromkeys(expected)], "dataset string").withColumn("e", F.lit(True))
    got = manifest.select("dataset").distinct().withColumn("g", F.lit(True))
    both = exp.join(got, "dataset", "full_outer")
    status = F.when(F.col("e") & F.col("g"), "present").when(F.col("e"), "missing").otherwise("extra")
    severity = F.when(status == "missing", FAIL).when(status == "extra", WARN)
    return both.select("dataset", status.alias("status"), severity.alias("severity"))


class DatasetMissing(RuntimeError):
    """Raised to stop a run when an expected dataset was not produced."""


def require_complete(findings: DataFrame) -> DataFrame:
    """Stop the run when any dataset is missing; otherwise return the findings."""
    missing = [r["dataset"] for r in findings.where(F.col("status") == "missing").select("dataset").collect()]
    if missing:
        raise DatasetMissing(f"datasets missing from the run: {', '.join(sorted(missing))}")
    return findings


def same_as_of(manifest: DataFrame, groups: dict[str, tuple]) -> DataFrame:
    """Per group of datasets read together: distinct fetch dates among each
    member's latest manifest row, minus one (a warning when above 0)."""
    spark = manifest.sparkSession
    members = spark.createDataFrame(
        [(g, d) for g, ds in groups.items() for d in ds], "grp string, dataset string"
    )
    recency = [c for c in ("query_time", "data_fetch_date") if c in manifest.columns]
    latest = manifest.groupBy("dataset").agg(
        F.max_by("data_fetch_date", F.struct(*recency)).alias("data_fetch_date")
    )
    per = members.join(latest, "dataset", "left").groupBy("grp").agg(
        F.count_distinct("data_fetch_date").alias("n")
    )
    v = F.greatest(F.col("n") - 1, F.lit(0)).cast("bigint")
    return members.select("grp").distinct().join(per, "grp", "left").select(
        F.col("grp").alias("dataset"), F.lit("same_as_of").alias("rule"), F.lit(WARN).alias("severity"),
        (F.coalesce(v, F.lit(0)) == 0).alias("passed"), F.coalesce(v, F.lit(0).cast("bigint")).alias("violations"),
    )

