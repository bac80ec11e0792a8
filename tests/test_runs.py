"""Runs, sinks and extract envelopes: shared-scan marts equal the single marts,
reruns replace only their own date, and envelopes round-trip exactly."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arrearlytics import jobs
from arrearlytics.plans import runs
from arrearlytics.sources import extracts, sinks
from arrearlytics.sources.tables import load_sources
from tests.conftest import table_dir

AS_OF = dt.date(2026, 4, 20)


def same(a, b):
    return a.schema == b.schema and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_scan_marts_equal_single_marts(spark, folder):
    path = table_dir(folder)
    built = runs.build_marts(load_sources(spark, path), AS_OF)
    for name in runs.MART_NAMES:
        assert same(built[name], getattr(jobs, name)(spark, path, AS_OF)), name


def test_rerun_replaces_only_its_date(spark, tmp_path):
    root = str(tmp_path / "out")
    path = table_dir("sf0.001")
    earlier = dt.date(2026, 4, 13)
    jobs.mart_extract_run(spark, path, earlier, output=root)
    first = jobs.mart_extract_run(spark, path, AS_OF, output=root).collect()
    again = jobs.mart_extract_run(spark, path, AS_OF, output=root).collect()
    assert sorted(first, key=lambda r: r["dataset"]) == sorted(again, key=lambda r: r["dataset"])
    written = sinks.read_dataset(spark, os.path.join(root, "marts", "s_class_all"))
    counts = {r["as_of"]: r["count"] for r in written.groupBy("as_of").count().collect()}
    assert set(counts) == {earlier, AS_OF}
    manifest = sinks.read_manifest(spark, root)
    assert manifest.count() == 2 * len(runs.MART_NAMES)
    rows = {r["dataset"]: r["row_count"] for r in first}
    assert rows["s_class_all"] == counts[AS_OF]


def test_envelope_round_trip_and_corrupt_file(spark, tmp_path):
    path = table_dir("odd")
    mart = jobs.m0_billing(spark, path, AS_OF)
    archive = tmp_path / "extracts"
    env = extracts.envelope(mart, "m0_billing", "billing_cohorts", AS_OF, ["billing_date"])
    extracts.write_envelopes(env, str(archive / "m0_billing"))
    # a made-up broken file and an ignored helper file, both invented for the test
    (archive / "broken.json").write_text('{"metadata": {"query_id": "x"}, "rows": [[')
    (archive / "_notes.json").write_text("ignored")
    envelopes = extracts.read_envelopes(spark, str(archive))
    checks = {r["dataset"]: (r["declared"], r["actual"], r["passed"])
              for r in extracts.row_count_check(envelopes).collect()}
    assert checks[None] == (None, None, False)
    assert checks["m0_billing"] == (mart.count(), mart.count(), True)
    assert len(checks) == 2
    back = extracts.reimport(envelopes, mart.schema, query_id="m0_billing").drop("file_name", "row_index")
    assert same(back, mart)


def test_reimport_accepts_renamed_columns_and_null_markers(spark, tmp_path):
    # a hand-written envelope with a renamed column, text null markers and a junk number
    doc = ('{"metadata": {"query_id": "q"}, "header": ["mm_dd", "pre_type", "conn_ratio"], "rowCount": 3, '
           '"rows": [["04-01", "full_time", "0.5"], ["04-02", "NULL", "abc"], ["04-03", "manual", null]]}')
    (tmp_path / "q.json").write_text(doc)
    env = extracts.read_envelopes(spark, str(tmp_path))
    schema = spark.createDataFrame([], "dt string, pre_type string, conn_ratio double").schema
    got = extracts.reimport(env, schema, aliases={"dt": ("mm_dd",)}).orderBy("row_index").collect()
    assert [(r["dt"], r["pre_type"], r["conn_ratio"]) for r in got] == [
        ("04-01", "full_time", 0.5), ("04-02", None, None), ("04-03", "manual", None)]


def test_refresh_blocks_publishing_when_checks_fail(spark, tmp_path):
    out = jobs.weekly_report_refresh(spark, table_dir("odd"), AS_OF, output=str(tmp_path / "r")).collect()
    publish = [r for r in out if r["step"] == "publish"]
    failed = [r for r in out if r["step"] == "validate" and r["status"] == "failed"]
    if failed:
        assert [r["status"] for r in publish] == ["blocked"]
        assert not os.path.exists(tmp_path / "r" / "charts")
    else:
        assert publish and all(r["status"] == "written" for r in publish)


def test_forced_refresh_publishes_the_report_that_the_job_returns(spark, tmp_path):
    out = jobs.weekly_report_refresh(spark, table_dir("sf0.001"), AS_OF, output=str(tmp_path), force_publish=True).collect()
    published = {r["dataset"]: (r["row_count"], r["status"]) for r in out if r["step"] == "publish"}
    assert published["kpi_report"] == (33, "written") and {status for _, status in published.values()} == {"written"}
    report = sinks.read_dataset(spark, str(tmp_path / "report" / "kpi_report"), AS_OF)
    wanted = jobs.kpi_report(spark, table_dir("sf0.001"), AS_OF)
    assert {r["kpi"]: r["value"] for r in report.collect()} == pytest.approx({r["kpi"]: r["value"] for r in wanted.collect()})
    curve = sinks.read_dataset(spark, str(tmp_path / "charts" / "m2_recovery_curve"), AS_OF)
    assert curve.count() == published["m2_recovery_curve"][0] == jobs.m2_recovery_curve(spark, table_dir("sf0.001"), AS_OF).count()


def test_reimport_resolves_year_less_dates_and_fallbacks(spark, tmp_path):
    # a hand-written envelope in the older layout: unnamed MM-dd date column, no queue on one row
    doc = ('{"metadata": {"query_id": "w"}, "header": ["", "area_type", "area_ranking_type"], "rowCount": 3, '
           '"rows": [["12-30", "S1", "S1RA"], ["04-19", "S2", null], ["02-30", "S3", "S3"]]}')
    (tmp_path / "w.json").write_text(doc)
    env = extracts.read_envelopes(spark, str(tmp_path))
    schema = spark.createDataFrame([], "p_date date, area_type string, area_ranking_type string").schema
    got = extracts.reimport(env, schema, aliases={"p_date": ("",)}, fallbacks={"area_ranking_type": "area_type"},
                            anchor=AS_OF).orderBy("row_index").collect()
    assert [(r["p_date"], r["area_ranking_type"]) for r in got] == [
        (dt.date(2025, 12, 30), "S1RA"), (dt.date(2026, 4, 19), "S2"), (None, "S3")]


def test_sources_with_the_same_last_name_keep_separate_outputs(spark):
    one, other = (jobs.run_root(spark, f"s3://x/{book}/sources") for book in ("a", "b"))
    assert one != other and one == jobs.run_root(spark, "s3://x/a/sources/")


def test_failed_rewrite_keeps_the_old_rows_and_an_empty_one_replaces_them(spark, tmp_path):
    path = str(tmp_path / "mart")
    good = spark.range(3)
    assert sinks.write_dataset(good, path, AS_OF) == 3
    broken = good.select(F.when(F.col("id") > 1, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        sinks.write_dataset(broken, path, AS_OF)
    assert sinks.read_dataset(spark, path, AS_OF).count() == 3
    assert sinks.write_dataset(good.limit(0), path, AS_OF) == 0
    assert sinks.read_dataset(spark, path, AS_OF).count() == 0


def test_split_mart_comes_back_whole_and_odd_files_are_reported(spark, tmp_path):
    mart = jobs.m0_billing_grouped(spark, table_dir("sf0.001"), AS_OF)
    split = extracts.envelope(mart, "g", "billing_cohorts", AS_OF, ["billing_date"], ["c_billing_user_overdue_ind"])
    extracts.write_envelopes(split.coalesce(1), str(tmp_path / "g"))
    # made-up files: one without content, one cut off, one with a row shorter than its header
    (tmp_path / "empty.json").write_text("")
    (tmp_path / "cut.json").write_text('{"metadata": {"query_id"')
    (tmp_path / "short.json").write_text('{"metadata": {"query_id": "s"}, "header": ["a", "b"], "rowCount": 2, '
                                         '"rows": [["1", "2"], ["3"]]}')
    envelopes = extracts.read_envelopes(spark, str(tmp_path))
    back = extracts.reimport(envelopes, mart.schema, query_id="g").drop("file_name", "row_index")
    assert same(back, mart)
    passed = {r["file_name"]: r["passed"] for r in extracts.row_count_check(envelopes).collect()}
    assert (passed["empty.json"], passed["cut.json"], passed["short.json"]) == (False, False, True)
    short = extracts.reimport(envelopes, spark.createDataFrame([], "a int, b int").schema, query_id="s")
    assert [(r["a"], r["b"]) for r in short.orderBy("row_index").collect()] == [(1, 2), (3, None)]


def test_related_marts_of_different_dates_are_noticed(spark, tmp_path):
    root, path = str(tmp_path / "out"), table_dir("sf0.001")
    assert all(r["passed"] for r in jobs.same_as_of_check(spark, path, AS_OF, output=root).collect())
    sinks.write_manifest(spark, root, AS_OF + dt.timedelta(days=1), {"m0_billing": 1}, {})
    failed = [r["dataset"] for r in jobs.same_as_of_check(spark, path, AS_OF, output=root).collect() if not r["passed"]]
    assert failed == ["m0_billing"]


def test_draft_charts_stay_out_of_the_published_folder(spark, tmp_path):
    out = jobs.chart_data_run(spark, table_dir("sf0.001"), AS_OF, output=str(tmp_path / "r"))
    assert {"m6_recovery_curve", "stage_recovery_curve"} <= {r["dataset"] for r in out.collect()}
    assert os.path.exists(tmp_path / "r" / "draft_charts") and not os.path.exists(tmp_path / "r" / "charts")


def test_a_broken_mart_fails_alone(spark, tmp_path):
    path, root = table_dir("sf0.01"), str(tmp_path)
    m = runs.build_marts(load_sources(spark, path), AS_OF)
    whole = {r["dataset"]: r for r in runs.validate(spark, m, root, AS_OF).collect()}
    # marts deliberately broken for the test: one fails when read, one lacks a column that its checks need
    m["full_call"] = m["full_call"].withColumn("call_cnt", F.raise_error(F.lit("broken")).cast("bigint"))
    m["worktime_wa"] = m["worktime_wa"].drop("avg_eff_worktime")
    found = {r["dataset"]: r for r in runs.validate(spark, m, root, AS_OF).collect()}
    for name in runs.MART_NAMES:
        if name in ("full_call", "worktime_wa"):
            assert (found[name]["checks"], found[name]["failed"], found[name]["status"]) == (1, 1, 1)
        else:
            assert tuple(found[name])[:4] == tuple(whole[name])[:4]
