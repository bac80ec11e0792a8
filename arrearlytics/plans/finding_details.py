"""The rows, days and values behind every check finding that did not pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics import config as C
from arrearlytics.plans import quality

DETAIL_SCHEMA = "dataset string, rule string, severity string, item array<string>, occurrences bigint"

_STAGE_KEY = ("p_month", "day", "case_type")
_WORKTIME_KEY = ("area_type", "area_ranking_type", "p_month", "scope_x")

# The columns that tell a mart's rows apart.
MART_KEYS = {
    "s_class_all": _STAGE_KEY, "s_class_new": _STAGE_KEY,
    "m1_assignment_repayment": ("assigned_month", "month_day", "case_type"),
    "agency_daily": ("mth", "dt", "case_type", "collector_ins"),
    "worktime_total": _WORKTIME_KEY, "worktime_call": _WORKTIME_KEY, "worktime_wa": _WORKTIME_KEY,
    "precall_task": ("call_date", "pre_type", "stage"), "precall_afterkeep": ("dt", "type", "stage"),
}

# Rules on how many rows share a key: the key, and the number of rows that is right.
ROWS_PER_KEY = {
    **{(m, "rows_per_day"): (("p_month", "day"), len(C.S_MODULES)) for m in ("s_class_all", "s_class_new", "s_class_mtd")},
    **{(m, "unique_day"): (("p_month", "day"), 1) for m in ("m2_class_all", "m6_class_all")},
    ("m0_billing", "rows_per_date"): (("billing_date",), 1),
    ("m0_billing_grouped", "rows_per_date"): (("billing_date",), 2),
    ("precall_task", "duplicate_key"): (MART_KEYS["precall_task"], 1),
    ("precall_afterkeep", "duplicate_key"): (MART_KEYS["precall_afterkeep"], 1),
}

CASE_TYPES = {
    "s_class_all": C.S_MODULES, "s_class_new": C.S_MODULES, "s_class_mtd": C.S_MODULES, "m2_class_all": (C.M2_BUCKET,),
    "m1_assignment_repayment": C.M1_SEGMENTS,
}

REQUIRED_COLUMNS = {"m2_class_all": quality.STAGE_COLUMNS, "m6_class_all": quality.M6_COLUMNS, **quality.CALL_MART_COLUMNS}


def _item(columns) -> Column:
    return F.array(*[F.col(c).cast("string") for c in columns])


def _rows(mart: str, df: DataFrame, rules: set[str]) -> DataFrame:
    """Keys of the rows that break ``rules``, all of them found in one pass."""
    broken = [F.when(cond, F.lit(rule)) for rule, _, cond in quality.row_rules(mart) if rule in rules]
    return (df.select(_item(MART_KEYS[mart]).alias("item"), F.explode(F.array_compact(F.array(*broken))).alias("rule"))
            .groupBy("rule", "item").agg(F.count(F.lit(1)).alias("occurrences")))


def _unexpected(df: DataFrame, expected) -> DataFrame:
    """Case types of a mart that are not ``expected``, null included, and expected ones that it lacks."""
    wanted = df.sparkSession.createDataFrame([(v,) for v in expected], "value string")
    if "case_type" not in df.columns:
        return wanted.select(_item(["value"]).alias("item"))
    found = df.select(F.col("case_type").alias("value")).distinct()
    odd = found.join(F.broadcast(wanted), "value", "left_anti").unionByName(wanted.join(found, "value", "left_anti"))
    return odd.select(_item(["value"]).alias("item"))


def _items(mart: str, rule: str, df: DataFrame) -> DataFrame | None:
    """What a rule counted once each; None if it judges the mart as a whole."""
    if (mart, rule) in ROWS_PER_KEY:
        key, right = ROWS_PER_KEY[mart, rule]
        return df.groupBy(*key).count().where(F.col("count") != right).select(_item(key).alias("item"))
    if rule == "case_types":
        return _unexpected(df, CASE_TYPES[mart])
    if rule == "date_gaps":
        return quality.missing_dates(df, "billing_date").select(_item(["missing_date"]).alias("item"))
    if rule == "columns":
        missing = [([c],) for c in REQUIRED_COLUMNS[mart] if c not in df.columns]
        return df.sparkSession.createDataFrame(missing, "item array<string>")
    return None


def finding_details(findings: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """One row per item that a failed rule counted, with how many of its violations fall on the item.

    An item is the key of a row, or the day, value or column name counted, as
    text.  Rules that judge a mart as a whole have one row with a null item.
    For each dataset and rule the occurrences add up to the finding's
    violations.  ``findings`` has a row per rule; ``marts`` are those checked.
    """
    failed = findings.where(~F.col("passed")).collect()
    parts = [findings.sparkSession.createDataFrame([], DETAIL_SCHEMA)]
    for mart in sorted({f["dataset"] for f in failed}):
        own = {f["rule"]: f for f in failed if f["dataset"] == mart}
        by_row = own.keys() & {rule for rule, _, _ in quality.row_rules(mart)}
        if by_row:
            severity = F.create_map(*[F.lit(x) for rule in sorted(by_row) for x in (rule, own[rule]["severity"])])
            parts.append(_rows(mart, marts[mart], by_row).select(
                F.lit(mart).alias("dataset"), "rule", severity[F.col("rule")].alias("severity"), "item", "occurrences"))
        for rule in sorted(own.keys() - by_row):
            items, times = _items(mart, rule, marts[mart]), 1
            if items is None:
                items, times = findings.sparkSession.createDataFrame([(None,)], "item array<string>"), own[rule]["violations"]
            parts.append(items.select(
                F.lit(mart).alias("dataset"), F.lit(rule).alias("rule"), F.lit(own[rule]["severity"]).alias("severity"),
                "item", F.lit(times).cast("bigint").alias("occurrences")))
    return reduce(DataFrame.unionByName, parts)
