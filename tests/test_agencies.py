"""Agency comparison and ranking on small hand-built curves."""

from decimal import Decimal

from arrearlytics.plans import agencies

CURVE = ("mth string, case_type string, collector_ins string, dt int, cum_repaid decimal(28,2), "
         "cum_assign decimal(28,2), recovery_rate_pct double")


def curve_rows(mth, case_type, agency, rates):
    return [(mth, case_type, agency, d, Decimal(0), Decimal(0), r) for d, r in rates.items()]


def test_comparison_uses_shared_days_and_zero_for_absent_agency(spark):
    rows = (curve_rows("202603", "S1", "A", {1: 1.0, 2: 2.0, 3: 3.0}) + curve_rows("202603", "S1", "B", {1: 5.0, 2: 6.0, 3: 7.0})
            + curve_rows("202604", "S1", "A", {1: 10.0, 3: 30.0}))
    out = agencies.agency_month_comparison(spark.createDataFrame(rows, CURVE)).collect()
    got = {(r["collector_ins"], r["dt"]): (r["prev_rate_pct"], r["cur_rate_pct"]) for r in out}
    assert got == {("A", 1): (1.0, 10.0), ("A", 3): (3.0, 30.0), ("B", 1): (5.0, 0.0), ("B", 3): (7.0, 0.0)}
    assert {(r["prev_mth"], r["cur_mth"]) for r in out} == {("202603", "202604")}


def test_comparison_without_shared_day_carries_values_forward(spark):
    rows = curve_rows("202603", "S2", "A", {2: 4.0, 4: 8.0}) + curve_rows("202604", "S2", "A", {1: 1.0, 3: 3.0})
    out = agencies.agency_month_comparison(spark.createDataFrame(rows, CURVE)).collect()
    got = {r["dt"]: (r["prev_rate_pct"], r["cur_rate_pct"]) for r in out}
    assert got == {1: (0.0, 1.0), 2: (4.0, 1.0), 3: (4.0, 3.0), 4: (8.0, 3.0)}


def test_single_month_type_is_compared_with_itself(spark):
    rows = curve_rows("202604", "S3", "A", {1: 2.0})
    out = agencies.agency_month_comparison(spark.createDataFrame(rows, CURVE)).collect()
    assert [(r["prev_mth"], r["cur_mth"], r["prev_rate_pct"], r["cur_rate_pct"]) for r in out] == [
        ("202604", "202604", 2.0, 2.0)]


def test_ranking_shortens_long_lines_and_breaks_ties_by_name(spark):
    names = ["a9", "a8", "a7", "a6", "a5", "a4", "a3", "a2", "a1"]
    rows = []
    for i, n in enumerate(names):
        rows += curve_rows("202604", "S1", n, {1: float(i)})
    rows += curve_rows("202604", "S1", "b0", {1: 8.0})  # ties with a1 on rate, loses on name
    rows += curve_rows("202603", "S1", "gone", {1: 99.0})  # only in the previous month: not ranked
    out = agencies.agency_ranking(spark.createDataFrame(rows, CURVE)).collect()
    ranks = {r["collector_ins"]: r["rank"] for r in out}
    assert "gone" not in ranks and len(ranks) == 10
    assert ranks["a1"] == 1 and ranks["b0"] == 2 and ranks["a9"] == 10
    text = out[0]["ranking_text"]
    assert text.startswith("a1（8.00%） > b0（8.00%） > a2（7.00%）")
    assert text.endswith(" > ... > a9（0.00%）")
    assert text.count(" > ") == 6
