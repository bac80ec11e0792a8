"""Archives of exported marts: order and round trip, the report from files alone, and damaged archives."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from arrearlytics import jobs
from arrearlytics.plans import runs
from arrearlytics.sources import extracts, sinks
from tests.conftest import table_dir

AS_OF = dt.date(2026, 4, 20)


def same(a, b):
    return a.dtypes == b.dtypes and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def values(report):
    return {r["kpi"]: r["value"] for r in report.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_mart_comes_back_exactly(spark, tmp_path, folder):
    exported = jobs.mart_archive_export(spark, table_dir(folder), AS_OF, output=str(tmp_path)).collect()
    assert {r["dataset"] for r in exported} == {*runs.MART_NAMES, "m6_class_all"}
    schemas = runs.mart_schemas(spark)
    for r in exported:
        files = extracts.read_archive(spark, str(tmp_path / "archive"), [r["dataset"]], AS_OF)
        back = extracts.reimport(files, schemas[r["dataset"]], null_markers=()).drop("file_name", "row_index")
        mart = getattr(jobs, r["dataset"])(spark, table_dir(folder), AS_OF)
        assert same(back, mart) and r["row_count"] == mart.count() and r["header"] == mart.columns, r["dataset"]
        assert all(c["passed"] for c in extracts.row_count_check(files).collect())


def test_many_files_hold_a_mart_in_report_order(spark, tmp_path):
    rows = [(m, g, c, 1, 1, 1.0, 1.0, 1.0) for m in ("202603", "202604") for c in ("NPRE", "PRE")
            for g in ("S2", "S1RB", "S1", "S3-X", "S1RA", "S1QA", "M2", None)]
    mart = spark.createDataFrame(rows, runs.mart_schemas(spark)["case_stock"]).repartition(4)
    path = tmp_path / "archive" / "case_stock"
    extracts.write_archive(mart, str(path), "case_stock", "case_stock_days", AS_OF, runs.report_order("case_stock"), len(rows), 5)
    files = sorted((path / f"as_of={AS_OF}").glob("*.json"))
    read = [json.loads(f.read_text()) for f in files]
    assert len(files) >= 7 and all(e["rowCount"] == len(e["rows"]) <= 5 for e in read)
    found = [row[:3] for e in read for row in e["rows"]]
    groups = ["S1", "S1RA", "S1RB", "S1QA", "S2", "S3-X"]
    assert [(m, g, c) for m, g, c in found if g in groups] == [
        (m, g, c) for m in ("202603", "202604") for g in groups for c in ("NPRE", "PRE")]
    assert len(found) == len(rows)


def test_other_dates_stay_and_an_empty_mart_has_a_file(spark, tmp_path):
    mart = jobs.m0_billing(spark, table_dir("sf0.001"), AS_OF)
    earlier = AS_OF - dt.timedelta(days=7)
    for day, rows in ((earlier, mart), (AS_OF, mart), (AS_OF, mart.limit(0))):
        extracts.write_archive(rows, str(tmp_path / "m0_billing"), "m0_billing", "b", day, ["billing_date"], rows.count())
    kept, none = (extracts.read_archive(spark, str(tmp_path), ["m0_billing"], day) for day in (earlier, AS_OF))
    assert same(extracts.reimport(kept, mart.schema).drop("file_name", "row_index"), mart)
    assert [(r["rowCount"], r["header"]) for r in none.collect()] == [(0, mart.columns)]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("archived")
    report = jobs.report_from_archive(spark, table_dir("sf0.01"), AS_OF, output=str(root))
    return root, sinks.materialize(report)


def test_report_from_a_complete_archive(spark, archived):
    assert values(archived[1]) == values(jobs.kpi_report(spark, table_dir("sf0.01"), AS_OF))
    assert {(r["as_of"], r["as_of_source"]) for r in archived[1].collect()} == {(AS_OF, "recorded")}


def rewritten(root, target, change):
    """A copy of the archive in which ``change`` has edited the text of each file, or dropped it."""
    for f in (root / "archive").rglob("*.json"):
        text = change(f.relative_to(root / "archive").parts[0], f.read_text())
        if text is not None:
            (target / f.relative_to(root)).parent.mkdir(parents=True, exist_ok=True)
            (target / f.relative_to(root)).write_text(text)


def test_damaged_files_cost_only_their_own_values(spark, archived, tmp_path):
    def damage(mart, text):  # deliberately corrupted for the test
        envelope = json.loads(text)
        if mart == "m1_assignment_repayment":
            return None
        if mart == "m2_class_all":
            return text[:len(text) // 2]
        if mart == "m6_class_all":
            return json.dumps(envelope | {"rows": envelope["rows"][1:], "rowCount": envelope["rowCount"] - 1})
        # columns in another order, and null written as text
        rows = [["NULL" if x is None else x for x in row[::-1]] for row in envelope["rows"]]
        return json.dumps(envelope | {"header": envelope["header"][::-1], "rows": rows})

    rewritten(archived[0], tmp_path, damage)
    found, whole = values(jobs.archived_report(spark, str(tmp_path), AS_OF)), values(archived[1])
    lost = {k for k in whole if k.startswith("mth_mtdcolrate_")}
    assert found == {k: None if k in lost else v for k, v in whole.items()} and len(lost) == 9
    problems = sinks.read_dataset(spark, str(tmp_path / "quality" / "archive_problems"), AS_OF).collect()
    assert {(r["dataset"], r["problem"]) for r in problems} == {
        ("m1_assignment_repayment", "missing"), ("m2_class_all", "unreadable"), ("m6_class_all", "incomplete")}


def test_date_is_inferred_where_none_is_recorded(spark, archived, tmp_path):
    def unnamed(mart, text):
        envelope = json.loads(text)
        envelope["metadata"].pop("data_fetch_date")
        return json.dumps(envelope)

    rewritten(archived[0], tmp_path, unnamed)
    rows = jobs.archived_report(spark, str(tmp_path), AS_OF).collect()
    expected = jobs.m0_billing(spark, table_dir("sf0.01"), AS_OF).where("c_billing_principal_pastdue_1d > 0").agg(
        F.date_add(F.max("billing_date"), 1)).first()[0]
    assert {(r["as_of"], r["as_of_source"]) for r in rows} == {(expected, "inferred")}
    with pytest.raises(LookupError, match="fetch date"):
        jobs.archived_report(spark, str(tmp_path / "nowhere"), AS_OF)


def test_a_stopped_run_leaves_the_earlier_one_whole(spark, tmp_path, monkeypatch):
    root, path = str(tmp_path), table_dir("sf0.001")
    jobs.mart_extract_run(spark, path, AS_OF, output=root)
    before = {n: df.collect() for n, df in runs.read_marts(spark, root, AS_OF).items()}
    write = sinks.write_dataset

    def stopping(df, at, as_of):
        if at.endswith("full_call"):
            raise RuntimeError("stopped for the test")
        return write(df.limit(1), at, as_of)

    monkeypatch.setattr(sinks, "write_dataset", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.mart_extract_run(spark, path, AS_OF, output=root)
    monkeypatch.undo()
    for name, df in runs.read_marts(spark, root, AS_OF).items():
        assert sorted(map(str, df.collect())) == sorted(map(str, before[name])), name
    with pytest.raises(LookupError, match="no finished run"):
        runs.read_marts(spark, root, AS_OF - dt.timedelta(days=1))


def test_a_finished_run_is_used_until_its_sources_change(spark, tmp_path):
    root, sources = str(tmp_path / "out"), tmp_path / "sources"
    for name, df in jobs._sources(spark, table_dir("sf0.001")).items():
        df.write.parquet(str(sources / f"{name}.parquet"))

    def runs_so_far():
        jobs.mart_validation_run(spark, str(sources), AS_OF, output=root)
        return spark.read.parquet(f"{root}/manifest").select("query_time").distinct().count()

    assert (runs_so_far(), runs_so_far()) == (1, 1)
    jobs._src(spark, table_dir("sf0.001"), "m1_snapshot").limit(3).write.mode("append").parquet(str(sources / "m1_snapshot.parquet"))
    assert runs_so_far() == 2
