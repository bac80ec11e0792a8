"""Backfills: every date's marts and report equal those of a run for that date alone."""

import datetime as dt

import pytest

from arrearlytics import jobs
from arrearlytics.plans import backfill, runs
from arrearlytics.sources import sinks
from arrearlytics.sources.tables import load_source, load_sources
from tests.compare import assert_same_frames
from tests.conftest import table_dir

#: Within a week, across months, at a month's start, and before any data.
DATES = [dt.date(2024, 12, 1), dt.date(2026, 2, 1), dt.date(2026, 4, 15), dt.date(2026, 4, 20)]


@pytest.mark.parametrize(("folder", "dates"), [("sf0.01", DATES[1:3]), ("odd", DATES)])
def test_marts_of_many_dates_equal_single_runs(spark, folder, dates):
    src = load_sources(spark, table_dir(folder)) | {"aging_ledger": load_source(spark, "aging_ledger", table_dir(folder))}
    together = {n: sinks.materialize(df) for n, df in backfill.marts_of_dates(src, dates).items()}
    assert set(together) == {*runs.MART_NAMES, "m6_class_all"}
    for t in dates:
        for name, df in together.items():
            alone = getattr(jobs, name)(spark, table_dir(folder), t)
            own = df.where(df["as_of"] == t).drop("as_of")
            assert own.dtypes == alone.dtypes, name
            assert_same_frames(own, alone, f"{name} of {t}")


def test_backfilled_reports_equal_single_ones(spark, tmp_path):
    path, root = table_dir("sf0.001"), str(tmp_path)
    jobs.mart_extract_run(spark, path, DATES[2], output=root)
    again = jobs.as_of_backfill(spark, path, output=root, dates=DATES[1:]).collect()
    for t in DATES[1:]:
        alone = {r["kpi"]: r["value"] for r in jobs.kpi_report(spark, path, t).collect()}
        assert {r["kpi"]: r["value"] for r in again if r["as_of"] == t} == alone
    finished = sinks.finished_runs(spark, root)
    assert {t: folder for t, (folder, _) in finished.items()} == {
        DATES[1]: "marts", DATES[2]: "marts_in_turn", DATES[3]: "marts"}


def test_a_date_without_rows_replaces_its_earlier_ones(spark, tmp_path):
    rows = spark.createDataFrame([(1, DATES[1]), (2, DATES[1]), (3, DATES[2])], "x int, as_of date")
    assert sinks.write_dates(rows, str(tmp_path), DATES[1:3]) == {DATES[1]: 2, DATES[2]: 1}
    assert sinks.write_dates(rows.where("x < 3"), str(tmp_path), DATES[1:3]) == {DATES[1]: 2, DATES[2]: 0}
    assert [sinks.read_dataset(spark, str(tmp_path), t).count() for t in DATES[1:3]] == [2, 0]
