"""Details of failed checks: each item named, and as many as the finding counts."""

from collections import Counter
from decimal import Decimal

from arrearlytics import config as C
from arrearlytics.plans import finding_details as details
from arrearlytics.plans import quality, runs
from arrearlytics.sources.tables import load_sources
from tests.conftest import table_dir

STAGE = ("p_month string, day int, case_type string, assigned_principal decimal(28,2), "
         "overdue_added_principal decimal(28,2), repaid_principal decimal(28,2)")


def items(df):
    return {(r["dataset"], r["rule"], None if r["item"] is None else tuple(r["item"])): r["occurrences"] for r in df.collect()}


def test_rows_days_values_and_columns_are_named(spark):
    d = Decimal
    bad = spark.createDataFrame(
        [("2026-04", 1, "S1", d(100), d(0), d(150)), ("2026-04", 1, "S1", d(100), d(0), d(170)), (None, 1, None, d(1), d(0), d(0)),
         ("2026-04", 2, "s1", d(0), d(0), d(5))], STAGE)
    good = spark.createDataFrame([("2026-04", 1, t, d(100), d(0), d(10)) for t in C.S_MODULES], STAGE)
    m2 = good.drop("case_type")
    found = quality.stage_mart_checks(bad, good, good, m2)
    got = details.finding_details(found, {"s_class_all": bad, "s_class_new": good, "s_class_mtd": good, "m2_class_all": m2})
    assert items(got) == {
        ("s_class_all", "rows_per_day", ("2026-04", "1")): 1, ("s_class_all", "rows_per_day", (None, "1")): 1,
        ("s_class_all", "rows_per_day", ("2026-04", "2")): 1,
        ("s_class_all", "case_types", (None,)): 1, ("s_class_all", "case_types", ("s1",)): 1,
        ("s_class_all", "case_types", ("S2",)): 1, ("s_class_all", "case_types", ("S3",)): 1,
        ("s_class_all", "rate_over_100", ("2026-04", "1", "S1")): 2,
        ("m2_class_all", "columns", ("case_type",)): 1, ("m2_class_all", "case_types", ("M2",)): 1,
        ("m2_class_all", "unique_day", ("2026-04", "1")): 1}


def adds_up(found, got):
    failed = {(f["dataset"], f["rule"], f["severity"]): f["violations"] for f in found.collect() if not f["passed"]}
    total = Counter()
    for r in got.collect():
        total[r["dataset"], r["rule"], r["severity"]] += r["occurrences"]
    assert total == failed
    return failed


def test_occurrences_add_up_to_the_violations_of_every_mart(spark):
    src = load_sources(spark, table_dir("sf0.01"))
    built = {n: df.persist() for n, df in runs.build_marts(src).items()}
    try:
        found = runs.mart_findings(spark, built)
        assert adds_up(found, details.finding_details(found, built))
    finally:
        for df in built.values():
            df.unpersist()


def test_empty_marts_fail_as_a_whole(spark):
    empty = {n: spark.createDataFrame([], s) for n, s in runs.mart_schemas(spark).items()}
    found = runs.mart_findings(spark, empty)
    got = details.finding_details(found, empty)
    adds_up(found, got)
    assert items(got)["m0_billing", "not_empty", None] == 1
    assert items(got)["m1_assignment_repayment", "min_months", None] == 3


def test_nothing_failed_gives_no_rows(spark):
    found = spark.createDataFrame([("m0_billing", "not_empty", "fail", True, 0)], quality.FINDING_SCHEMA)
    assert details.finding_details(found, {}).collect() == []
