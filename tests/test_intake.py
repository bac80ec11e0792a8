"""Intake of source tables: label spellings, rows set aside, repeats, and changed columns."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest

from arrearlytics import jobs
from arrearlytics.plans import intake
from arrearlytics.sources import sinks
from arrearlytics.sources.tables import MAIN_DATES, REPORT_SOURCES, SCHEMAS, read_raw
from tests.conftest import table_dir

T = dt.date(2026, 4, 20)


def day(value):
    if isinstance(value, str):
        for shape in ("%Y%m%d", "%Y-%m-%d"):
            try:
                return dt.datetime.strptime(value, shape).date()
            except ValueError:
                pass
        return None
    return value


def same(label):
    return unicodedata.normalize("NFKC", label).strip().lower()


def profile_by_hand(tables):
    """The label profile computed row by row."""
    days = defaultdict(list)
    for name, df in tables.items():
        labels = [f.name for f in SCHEMAS[name] if f.dataType.typeName() == "string" and (
            f.name in ("type", "stage", "call_type_code", "product_code", "collector_ins") or f.name.endswith("_type"))]
        for row in df.collect():
            for c in labels:
                days[name, c, row[c]].append(day(row[MAIN_DATES[name]]))
    usual = defaultdict(list)
    for (name, c, value), seen in days.items():
        if value is not None:
            usual[name, c, same(value)].append((-len(seen), value.encode(), value))
    return {
        (name, c, value, len(seen), min((d for d in seen if d), default=None), max((d for d in seen if d), default=None),
         None if value is None else min(usual[name, c, same(value)])[2])
        for (name, c, value), seen in days.items()}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_label_profile_equals_a_row_by_row_count(spark, folder):
    tables = {n: read_raw(spark, n, table_dir(folder)) for n in REPORT_SOURCES}
    got = [tuple(r) for r in jobs.source_label_profile(spark, table_dir(folder)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == profile_by_hand(tables)


def kept_calls(spark, rows):
    return spark.createDataFrame([(*r, 1, 1, 1, 1) for r in rows], SCHEMAS["kept_case_calls"])


def test_usual_spelling_has_most_rows_then_the_lowest_code_point(spark):
    stages = ["RA", "RA", "ra ", "ＲＡ", "rb", "RB", None, "", " "]
    calls = kept_calls(spark, [("20260401", 1, s) for s in stages] + [("2026-04-02", 1, "RA"), ("bad", 1, "S2")])
    got = {r["value"]: r for r in intake.label_profile({"kept_case_calls": calls}).collect()}
    assert {v: r["usual_value"] for v, r in got.items()} == {
        "RA": "RA", "ra ": "RA", "ＲＡ": "RA", "rb": "RB", "RB": "RB", None: None, "": "", " ": "", "S2": "S2"}
    assert (got["RA"]["rows"], got["RA"]["last_date"], got["S2"]["first_date"]) == (3, dt.date(2026, 4, 2), None)


@pytest.mark.parametrize("limit", [intake.MAX_BROADCAST_CHARS, 0])
def test_cleaning_mends_sets_aside_and_removes_repeats(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(intake, "MAX_BROADCAST_CHARS", limit)
    rows = [("20260401", 1, "RA"), ("20260401", 1, "RA"), ("20260401", 1, " ra"), ("20260401", None, None),
            ("20260401", None, None), (None, 1, "RA"), ("April", 1, "ra"), ("20260421", 2, "RA"), ("20260421", 2, "RA")]
    ledger = spark.createDataFrame(
        [(dt.date(2026, 4, 1), None, 40), (dt.date(2026, 4, 1), "2026-04", 40), (None, None, 40)],
        "p_date date, p_month string, installment_max_overdue_days int")
    tables = {"kept_case_calls": kept_calls(spark, rows), "aging_ledger": ledger,
              "holiday_calendar": spark.createDataFrame([("20270101", 1), ("x", 0)], SCHEMAS["holiday_calendar"]),
              "dial_tasks": spark.createDataFrame([], SCHEMAS["dial_tasks"])}
    counts = {r[0]: tuple(r)[1:] for r in intake.clean_sources(spark, tables, str(tmp_path), T).collect()}
    assert counts == {"kept_case_calls": (9, 2, 4, 3, 2), "aging_ledger": (3, 1, 1, 1, 1),
                      "holiday_calendar": (2, 0, 1, 0, 1), "dial_tasks": (0, 0, 0, 0, 0)}
    clean = intake.read_clean(spark, str(tmp_path), T, tables)
    assert Counter((r["dt"], r["team_id"], r["stage"]) for r in clean["kept_case_calls"].collect()) == {
        ("20260401", 1, "RA"): 1, ("20260401", None, None): 1}
    aside = sinks.read_dataset(spark, str(tmp_path / "quarantine" / "kept_case_calls"), T)
    assert Counter(r["reason"] for r in aside.collect()) == {
        "no date": 1, "unreadable date": 1, "after the as-of date": 2}
    report = sinks.read_dataset(spark, str(tmp_path / "quality" / "source_columns"), T).collect()
    assert {(r["table_name"], r["column_name"], r["problem"]) for r in report} == {
        ("aging_ledger", c, "missing") for c in ("assigned_principal", "overdue_added_principal", "repaid_principal")}


def test_renamed_columns_are_read_and_missing_dates_set_everything_aside(spark, tmp_path):
    tasks = spark.createDataFrame([("20260401", 7, "ivr")], "dt string, id bigint, pre_type string")
    calls = kept_calls(spark, [("20260401", 1, "RA")]).drop("dt")
    got = intake.clean_sources(spark, {"dial_tasks": tasks, "kept_case_calls": calls}, str(tmp_path), T)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {"dial_tasks": (1, 0, 0, 0, 1), "kept_case_calls": (1, 0, 1, 0, 0)}
    assert intake.read_clean(spark, str(tmp_path), T, ["dial_tasks"])["dial_tasks"].columns == ["dt", "id", "type"]
    report = sinks.read_dataset(spark, str(tmp_path / "quality" / "source_columns"), T)
    assert report.where("problem = 'renamed'").select("column_name", "stored_name").collect() == [("type", "pre_type")]
    assert ("kept_case_calls", "dt", None, "missing") in {tuple(r)[:4] for r in report.collect()}


def test_cleaning_clean_tables_changes_nothing_and_other_dates_stay(spark, tmp_path):
    first = jobs.source_intake_run(spark, table_dir("sf0.001"), T, str(tmp_path)).collect()
    assert all(r["rows_read"] == r["rows_quarantined"] + r["repeats_removed"] + r["rows_written"] for r in first)
    assert sum(r["rows_mended"] for r in first) and sum(r["repeats_removed"] for r in first)
    clean = intake.read_clean(spark, str(tmp_path), T, [r["table_name"] for r in first])
    raw = {n: read_raw(spark, n, table_dir("sf0.001")) for n in clean}
    assert {n: df.dtypes for n, df in clean.items()} == {n: df.dtypes for n, df in raw.items()}
    later = T + dt.timedelta(days=7)
    for r in intake.clean_sources(spark, clean, str(tmp_path), later).collect():
        assert (r["rows_mended"], r["rows_quarantined"], r["repeats_removed"]) == (0, 0, 0), r
    assert clean["call_log"].count() == {r["table_name"]: r["rows_written"] for r in first}["call_log"]
