"""Calendar, classifier, ordering and format expressions on literal rows."""

import datetime as dt

from pyspark.sql import functions as F

from arrearlytics.functions import calendar as cal
from arrearlytics.functions import classify as cls
from arrearlytics.functions import formatting as fmt
from arrearlytics.functions import ordering as order


def ordered(spark, values, key):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["v"] for r in df.orderBy(key(F.col("v"))).collect()]


def test_case_group_order(spark):
    got = ordered(spark, ["S2RA", "QA", "S1RB", "S1", "S1RA", "S1XX", "S3", "M2"], order.case_group_key)
    assert got == ["S1", "S1RA", "S1RB", "S1XX", "S2RA", "S3", "M2", "QA"]


def test_case_type_order_folds_full_width(spark):
    got = ordered(spark, ["M4+-RA", "M2-RB", "S1-RB", "Ｓ２-RA", "M2-RA", "S1-RA", "M4-RA", "S1"], order.case_type_key)
    assert got == ["S1-RA", "S1-RB", "S1", "Ｓ２-RA", "M2-RA", "M2-RB", "M4-RA", "M4+-RA"]


def test_stage_order_plain_and_fine(spark):
    stages = ["M5", "S1RA", "RB", "RA", "XX", "S2"]
    assert ordered(spark, stages, order.stage_key) == ["RA", "RB", "S2", "M5", "S1RA", "XX"]
    assert ordered(spark, stages, lambda c: order.stage_key(c, fine=True)) == ["RA", "S1RA", "RB", "S2", "M5", "XX"]


def test_slot_and_category_order(spark):
    assert ordered(spark, ["WK10-WD1", "WK2-WD7", "WK2-WD1"], order.slot_key) == ["WK2-WD1", "WK2-WD7", "WK10-WD1"]
    got = ordered(spark, ["other", "zeta", "ivr", "predictive", None], order.ordered_category)
    assert got == ["predictive", "ivr", "other", "zeta", None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 19),), (dt.date(2025, 12, 29),), (dt.date(2027, 1, 1),)], "d date")
    rows = df.select(cal.comparable_day(F.col("d")).alias("slot"), cal.iso_week_year(F.col("d")).alias("y"),
                     cal.iso_week(F.col("d")).alias("w"), cal.sunday_week(F.col("d")).alias("s")).collect()
    assert rows[0]["slot"] == "WK3-WD1" and rows[0]["s"] == dt.date(2026, 4, 19)
    assert (rows[1]["y"], rows[1]["w"]) == (2026, 1)
    assert (rows[2]["y"], rows[2]["w"]) == (2026, 53)
    assert cal.cutoff_context("2026-04-01") == (24, True)
    assert cal.cutoff_context("2026-04-08") == (31, True)
    assert cal.cutoff_context("2026-04-09") == (8, False)
    assert cal.cutoff_context("2026-04-20") == (19, False)


def test_month_day_resolution_and_day_parsing(spark):
    df = spark.createDataFrame([("12-31",), ("04-19",), ("02-29",), ("bad",)], "t string")
    got = [r[0] for r in df.select(cal.resolve_month_day(F.col("t"), "2026-04-20")).collect()]
    assert got == [dt.date(2025, 12, 31), dt.date(2026, 4, 19), None, None]
    days = spark.createDataFrame([("20260419",), ("2026-04-19",), ("2026041",), (None,)], "t string")
    assert [r[0] for r in days.select(cal.parse_day(F.col("t"))).collect()] == [
        dt.date(2026, 4, 19), dt.date(2026, 4, 19), None, None]


def test_queue_label_and_count(spark):
    df = spark.createDataFrame([("S1", "S1RA"), ("S3", "S3"), ("S3", None)], "a string, q string")
    assert [r[0] for r in df.select(cls.queue_label(F.col("a"), F.col("q"))).collect()] == ["S1-RA", "S3-", "S3-S3"]
    # made-up dialler task configurations for the test
    cfg = spark.createDataFrame([('{"queueIds": [1, 2, 3]}',), ('{"queueIds": []}',), ('{"other": 1}',), ("not json",)],
                                "c string")
    assert [r[0] for r in cfg.select(cls.queue_count(F.col("c"))).collect()] == [3, 1, None, None]


def test_lenient_numbers_and_metric_text(spark):
    df = spark.createDataFrame([("3.0",), ("NULL",), (" 12 ",), ("x",), ("NaN",)], "t string")
    assert [r[0] for r in df.select(cls.lenient_number(F.col("t"), 0.0)).collect()] == [3.0, 0.0, 12.0, 0.0, 0.0]
    texts = spark.createDataFrame([("1,234.5%",), ("−2.5",), ("abc",)], "t string")
    assert [r[0] for r in texts.select(cls.parse_metric(F.col("t"))).collect()] == [1234.5, -2.5, None]


def test_formats(spark):
    df = spark.createDataFrame([(12345678.0, 2.675, 1.2)], "m double, p double, d double")
    row = df.select(fmt.format_metric(F.col("m"), "millions").alias("a"), fmt.format_metric(F.col("p"), "percent").alias("b"),
                    fmt.format_metric(F.col("d"), "points").alias("c"), fmt.format_metric(F.col("m"), "count").alias("e"),
                    fmt.week_label(F.lit(2026), F.lit(7)).alias("f"),
                    fmt.week_label(F.lit(2026), F.lit(7), short=True).alias("g")).first()
    assert (row["a"], row["b"], row["c"], row["e"], row["f"], row["g"]) == (
        "12.35M", "2.68%", "+1.20pp", "12,345,678", "2026-W07", "26-W7")


def test_call_scope_rules_in_order(spark):
    rows = [
        ("I", None, None, None, None, None, None, None), ("A", 5, None, None, None, None, None, None),
        ("M", None, None, None, None, None, None, None), ("E", 1, "F", None, None, None, None, None),
        ("M", 1, "T", None, None, None, None, None), ("N", 1, "T", "u", "T", None, None, None),
        ("N", 1, "T", "u", "T", "PTP", None, None), ("E", 1, "T", "u", "F", "PTP", None, None),
        ("E", 1, "T", "u", "T", "x", "h", "Z"), ("E", 1, "T", "u", "T", "x", "h", None),
    ]
    df = spark.createDataFrame(rows, "call_type_code string, case_id bigint, calc_frequency string, call_uuid string, "
                                     "connected_ind string, collector_comment string, sip_hangup_cause string, "
                                     "contact_type string")
    got = [r[0] for r in df.select(cls.call_scope()).collect()]
    assert got == ["reminder_ivr", "collection_ivr", "no_case_id", "not_dialled", "no_call_uuid",
                   "connected_no_note", "connected_no_signal", "note_without_connect", "unexpected_contact",
                   "in_scope"]


def test_week_year_modes(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 29),), (dt.date(2027, 1, 1),)], "d date")
    iso = [(r[0], r[1]) for r in df.select(cal.week_year(F.col("d")), cal.iso_week(F.col("d"))).collect()]
    calendar = [r[0] for r in df.select(cal.week_year(F.col("d"), "calendar")).collect()]
    assert iso == [(2026, 1), (2026, 53)]
    assert calendar == [2025, 2027]


def test_period_delta_uses_previous_observed_period(spark):
    from arrearlytics.operators.windows import period_delta

    df = spark.createDataFrame([("a", 1, 10.0), ("a", 3, 13.0), ("a", 4, None), ("b", 2, 5.0)],
                               "k string, week int, m double")
    got = {(r["k"], r["week"]): (r["lag_m"], r["m_dif"]) for r in period_delta(df, ["k"], ["week"], ["m"]).collect()}
    # week 2 of series a is missing, so week 3 compares with week 1
    assert got == {("a", 1): (None, None), ("a", 3): (10.0, 3.0), ("a", 4): (13.0, None), ("b", 2): (None, None)}
