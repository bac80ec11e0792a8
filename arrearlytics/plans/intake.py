"""Intake of source tables: one spelling for each label, each row once, and unusable rows set aside.

A label is a category such as a stage, a case type or an agency.  Its spellings
differ in case, width or outer blanks; the usual one is the spelling that most
rows have.  Cleaning leaves a table with its columns and types, so everything
that reads the raw tables can read the clean ones.
"""

from __future__ import annotations

import unicodedata
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arrearlytics.functions.calendar import as_date
from arrearlytics.plans.quality import main_day
from arrearlytics.sources import sinks
from arrearlytics.sources.tables import MAIN_DATES, OTHER_NAMES, SCHEMAS

# Label columns besides those named type or stage, or ending in _type.
LABEL_COLUMNS = ("type", "stage", "call_type_code", "product_code", "collector_ins")

# Tables whose dates may lie after the as-of date: bills not yet due, and holidays to come.
DATED_AHEAD = ("billing_cohorts", "holiday_calendar")

# Odd spellings are sent to every executor up to this many characters; beyond it they are joined by shuffling.
MAX_BROADCAST_CHARS = 16_000_000

COUNTS_SCHEMA = ("table_name string, rows_read bigint, rows_mended bigint, rows_quarantined bigint, "
                 "repeats_removed bigint, rows_written bigint")
COLUMN_REPORT_SCHEMA = "table_name string, column_name string, stored_name string, problem string"


def label_columns(df: DataFrame) -> list[str]:
    """The text columns of a table that hold labels."""
    return [c for c, kind in df.dtypes if kind == "string" and (c in LABEL_COLUMNS or c.endswith("_type"))]


@F.pandas_udf(StringType())
def _same_label(values: pd.Series) -> pd.Series:
    """A text that all spellings of a label share; null stays null."""
    return values.map(lambda v: unicodedata.normalize("NFKC", v).strip().lower(), na_action="ignore")


def _label_counts(table_name: str, df: DataFrame, date_col: str) -> DataFrame:
    """Rows and first and last date of every value in every label column, in one pass over the table."""
    labels = label_columns(df)
    day = main_day(df, date_col) if date_col in df.columns else F.lit(None).cast("date")
    grouped = df.select(*labels, day.alias("main_day")).groupingSets([[c] for c in labels], *labels)
    counts = grouped.agg(
        F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in labels]).alias("column_name"),
        F.count(F.lit(1)).alias("rows"), F.min("main_day").alias("first_date"), F.max("main_day").alias("last_date"))
    # The columns that a row is not grouped by are null in it.
    return counts.select(F.lit(table_name).alias("table_name"), "column_name", F.coalesce(*labels, F.lit(None)).alias("value"),
                         "rows", "first_date", "last_date")


def label_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Every label of the tables with its rows, dates and usual spelling.

    Values compare exactly; null and empty text are values of their own.
    Spellings belong to one label if they are equal after NFKC normalisation,
    without outer white space and in lower case.  The usual one has the most
    rows, on a tie the first by code point; it is null for null.
    """
    counted = [_label_counts(n, df, MAIN_DATES[n]) for n, df in tables.items() if label_columns(df)]
    # Only distinct labels reach Python, not rows.
    labels = reduce(DataFrame.unionByName, counted).withColumn("label", _same_label("value"))
    spellings = Window.partitionBy("table_name", "column_name", "label").orderBy(F.desc("rows"), "value")
    return labels.withColumn("usual_value", F.first("value").over(spellings)).drop("label")


def known_columns(name: str, df: DataFrame, other_names: dict[str, tuple[str, ...]]) -> tuple[DataFrame, list[tuple]]:
    """The table with its declared column names, and a report of columns that are renamed, missing or of another type.

    ``other_names`` maps a declared column to further names that it may have.
    A missing column stays missing: it is not filled with nulls.
    """
    report = []
    for field in SCHEMAS[name]:
        stored = next((c for c in (field.name, *other_names.get(field.name, ())) if c in df.columns), None)
        if stored is None:
            report.append((name, field.name, None, "missing"))
            continue
        if stored != field.name:
            df = df.withColumnRenamed(stored, field.name)
            report.append((name, field.name, stored, "renamed"))
        if df.schema[field.name].dataType != field.dataType:
            report.append((name, field.name, stored, "other type"))
    return df, report


def _mended(df: DataFrame, odd: dict[str, DataFrame]) -> DataFrame:
    """``df`` with usual spellings and filled months, and a column ``is_mended``.

    ``odd`` has, for label columns with unusual spellings, a table from ``value`` to ``usual_value``.
    """
    columns, changed = df.columns, F.lit(False)
    for i, (c, spellings) in enumerate(odd.items()):
        usual = f"usual_{i}"
        df = df.join(spellings.select(F.col("value").alias(f"odd_{i}"), F.col("usual_value").alias(usual)),
                     F.col(c) == F.col(f"odd_{i}"), "left")
        changed = changed | F.col(usual).isNotNull()
    new = {c: F.coalesce(F.col(f"usual_{i}"), F.col(c)) for i, c in enumerate(odd)}
    if {"p_month", "p_date"} <= set(columns):
        month = F.date_format(main_day(df, "p_date"), "yyyy-MM")
        new["p_month"] = F.coalesce("p_month", month)
        changed = changed | (F.col("p_month").isNull() & month.isNotNull())
    return df.select(*[new.get(c, F.col(c)).alias(c) for c in columns], changed.alias("is_mended"))


def _unusable(df: DataFrame, date_col: str, latest) -> Column:
    """Why a row can't be used, or null; ``latest`` is the last date allowed, if any."""
    if date_col not in df.columns:
        return F.lit("the date column is missing")
    day = main_day(df, date_col)
    late = day > F.lit(latest) if latest else F.lit(False)
    return (F.when(F.col(date_col).isNull(), "no date").when(day.isNull(), "unreadable date")
            .when(late, "after the as-of date"))


def clean_sources(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of, other_names=None,
                  parallel: int = 4) -> DataFrame:
    """Write a clean copy of every source table for ``as_of`` and return a row of counts for each.

    In this order: labels get their usual spelling, and a null ``p_month`` the
    month of ``p_date``; rows whose main date is null, unreadable or after
    ``as_of`` are set aside; of rows that are equal in every column one stays.
    ``rows_read`` is always the sum of ``rows_quarantined``, ``repeats_removed``
    and ``rows_written``.  Cleaning clean tables changes nothing.

    Clean tables go to ``clean/<table>``, rows set aside to
    ``quarantine/<table>`` with a ``reason``, and missing or renamed columns
    are listed in ``quality/source_columns``.  Only this date's earlier copies
    are replaced.
    """
    t = as_date(as_of)
    names = OTHER_NAMES if other_names is None else other_names
    known = {n: known_columns(n, df, names.get(n, {})) for n, df in tables.items()}
    report = spark.createDataFrame([row for _, rows in known.values() for row in rows], COLUMN_REPORT_SCHEMA)
    sinks.write_dataset(report, sinks.dataset_path(root, "quality", "source_columns"), t)

    odd = None
    if any(label_columns(df) for df, _ in known.values()):
        odd = sinks.materialize(label_profile({n: df for n, (df, _) in known.items()})
                                .where(F.col("value") != F.col("usual_value")))
    # A row for each label column that has odd spellings.
    sizes = odd.groupBy("table_name", "column_name").agg(
        F.sum(F.length("value") + F.length("usual_value") + 16).alias("chars")).collect() if odd else []

    def spellings(name: str) -> dict[str, DataFrame]:
        found = {}
        for r in sizes:
            if r["table_name"] == name:
                own = odd.where((F.col("table_name") == name) & (F.col("column_name") == r["column_name"]))
                found[r["column_name"]] = F.broadcast(own) if r["chars"] <= MAX_BROADCAST_CHARS else own
        return found

    def clean(name: str) -> tuple:
        mended = _mended(known[name][0], spellings(name))
        reason = _unusable(mended, MAIN_DATES[name], None if name in DATED_AHEAD else t)
        seen = Observation()
        read = mended.withColumn("reason", reason).observe(
            seen, F.count(F.lit(1)).alias("read"), F.count_if("is_mended").alias("mended"))
        aside = sinks.write_dataset(read.where(F.col("reason").isNotNull()).drop("is_mended"),
                                    sinks.dataset_path(root, "quarantine", name), t)
        written = sinks.write_dataset(mended.where(reason.isNull()).drop("is_mended").distinct(),
                                      sinks.dataset_path(root, "clean", name), t)
        rows = int(seen.get["read"])
        return name, rows, int(seen.get["mended"]), aside, rows - aside - written, written

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return spark.createDataFrame(list(pool.map(clean, known)), COUNTS_SCHEMA)


def read_clean(spark: SparkSession, root: str, as_of, names) -> dict[str, DataFrame]:
    """The clean copies of source tables for ``as_of``, for use in place of the raw ones."""
    return {n: sinks.read_dataset(spark, sinks.dataset_path(root, "clean", n), as_of).drop("as_of") for n in names}
