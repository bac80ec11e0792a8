"""Header-plus-rows extract envelopes: export, row-count check and re-import.

An envelope is one JSON document ``{metadata, header, rowCount, rows}``: the
metadata map, the column names in order, and every row as an array of text
cells (null kept as null).  This is the shape report and chart steps exchange.

A single envelope gathers its rows in one task and suits marts that are small
whatever the sources hold.  An archive has files of a bounded number of rows:
a mart's rows are dealt to tasks by ranges of their sort order, and each task
writes its range as it streams by, so files in the order of their names hold
the mart in report order.

Re-import reads a whole archive in one scan, explodes the rows back into
typed columns looked up by header name, accepts renamed columns and textual
null markers, and reports files it cannot read instead of skipping them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrearlytics.functions.calendar import as_date, parse_day, resolve_month_day
from arrearlytics.sources.sinks import partition_path

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("rowCount", T.LongType()),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("_corrupt_record", T.StringType()),
])

NULL_MARKERS = ("NULL", "null", "None", "NaN", "")

#: Rows that a file of an archive holds at most.
FILE_ROWS = 10_000


def as_text(field: T.StructField) -> Column:
    """A cell as text: dates ``yyyy-MM-dd``, decimals with their scale, null kept."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def envelope(df: DataFrame, query_id: str, data_source: str, as_of, order_by, split_by=()) -> DataFrame:
    """One envelope row per ``split_by`` group (one in all without keys).

    Rows are ordered by ``order_by`` inside each envelope.
    """
    cells = F.array(*[as_text(f) for f in df.schema.fields])
    keyed = df.select(*split_by, F.struct(*[F.col(c) for c in order_by], cells.alias("cells")).alias("r"))
    grouped = keyed.groupBy(*split_by).agg(F.sort_array(F.collect_list("r")).alias("rs"))
    rows = F.transform("rs", lambda r: r["cells"])
    return grouped.select(*split_by, *_heading(df, query_id, data_source, as_of),
                          F.size("rs").cast("bigint").alias("rowCount"), rows.alias("rows"))


def _heading(df: DataFrame, query_id: str, data_source: str, as_of, **more) -> list[Column]:
    """The columns ``metadata`` and ``header`` of every envelope of ``df``."""
    said = {"data_fetch_date": as_date(as_of).isoformat(), "query_id": query_id, "data_source": data_source, **more}
    return [F.create_map(*[F.lit(str(x)) for pair in said.items() for x in pair]).alias("metadata"),
            F.array(*map(F.lit, df.columns)).alias("header")]


def write_envelopes(env: DataFrame, path: str) -> None:
    """Write each envelope as a JSON file of its own; an existing folder is replaced."""
    env.write.mode("overwrite").option("maxRecordsPerFile", 1).json(path)


def write_archive(df: DataFrame, path: str, query_id: str, data_source: str, as_of, order_by, rows: int,
                  file_rows: int = FILE_ROWS) -> None:
    """Write ``df``, which has so many ``rows``, as the ``as_of`` files of the archive folder at ``path``.

    Rows ascend by ``order_by``, then by all columns; see the module on how
    they are dealt to files.  Each file says in its metadata how many rows all
    of them hold (``total_rows``), so a reader notices a lost one.  The date's
    earlier files stay until the new ones are complete; other dates keep theirs.
    """
    order = [*order_by, *df.columns]
    cells = F.array(*[as_text(f) for f in df.schema.fields]).alias("cells")
    ranges = df.repartitionByRange(max(1, -(-rows // file_rows)), *order).sortWithinPartitions(*order)

    def in_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), file_rows):
                part = batch.slice(at, file_rows).column("cells")
                held = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)
                yield pa.RecordBatch.from_arrays([pa.array([len(part)], pa.int64()), held], ["rowCount", "rows"])

    files = ranges.select(cells).mapInArrow(in_files, "rowCount long, rows array<array<string>>")
    if not rows:
        files = df.sparkSession.createDataFrame([(0, [])], "rowCount long, rows array<array<string>>")
    day = as_date(as_of)
    (files.select(*_heading(df, query_id, data_source, day, total_rows=rows), "rowCount", "rows", F.lit(day).alias("as_of"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1)
     .partitionBy("as_of").json(path))


def read_archive(spark: SparkSession, root: str, names, as_of) -> DataFrame:
    """The envelopes of ``as_of`` in the archive folders of ``names`` below ``root``, with the folder's name as ``dataset``.

    A dataset without a folder for that date has no rows here.
    """
    parts = [partition_path(os.path.join(root, name), as_of) for name in names]
    found = []
    for name, path in zip(names, parts, strict=True):
        try:
            found.append(read_envelopes(spark, path).withColumn("dataset", F.lit(name)))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    if found:
        return reduce(DataFrame.unionByName, found)
    return spark.createDataFrame([], ENVELOPE_SCHEMA).withColumns({c: F.lit("") for c in ("file_path", "file_name", "dataset")})


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Envelopes under ``path`` (files or folders, globs allowed), one row per
    file, with the file's path and name.  Unreadable files keep a row with their text in
    ``_corrupt_record``, an empty one for files without any; names starting
    with ``_`` or ``.`` are skipped."""
    df = (spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", "true").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record").option("recursiveFileLookup", "true")
          .json(path))
    read = df.select("*", F.input_file_name().alias("file_path"))
    # JSON scans leave files without content out; the listing of the scan has them.
    listed = spark.createDataFrame([(f,) for f in df.inputFiles()], "file_path string")
    empty = listed.join(read.select("file_path"), "file_path", "left_anti").select(
        *[F.lit("" if f.name == "_corrupt_record" else None).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA],
        "file_path")
    last = F.substring_index("file_path", "/", -1)
    name = F.coalesce(F.try_url_decode(F.regexp_replace(last, r"\+", "%2B")), last)
    return read.unionByName(empty).withColumn("file_name", name)


def _readable() -> Column:
    return (F.col("_corrupt_record").isNull() & F.col("metadata").isNotNull()
            & F.col("rows").isNotNull() & F.col("rowCount").isNotNull())


def complete_file() -> Column:
    """Whether an envelope is readable, has all its parts, and holds as many rows as it says."""
    return F.coalesce(_readable() & (F.col("rowCount") == F.size("rows")), F.lit(False))


def row_count_check(envelopes: DataFrame) -> DataFrame:
    """Declared ``rowCount`` against the rows each envelope holds.

    A file that is unreadable, or lacks metadata, rows or rowCount, fails
    with null counts.
    """
    return envelopes.select(
        "file_name",
        F.when(F.col("_corrupt_record").isNull(), F.col("metadata")["query_id"]).alias("dataset"),
        F.when(_readable(), F.col("rowCount")).alias("declared"),
        F.when(_readable(), F.size("rows").cast("bigint")).alias("actual"), complete_file().alias("passed"),
    )


def _cell(cells: Column, header: Column, names, null_markers) -> Column:
    """The text cell of the first of ``names`` present in the header; null markers become null."""
    picks = [F.when(F.array_position(header, n) > 0, F.get(cells, F.array_position(header, n).cast("int") - 1))
             for n in names]
    text = F.coalesce(*picks) if len(picks) > 1 else picks[0]
    return F.when(~F.trim(text).isin(*null_markers), text) if null_markers else text


def _typed(text: Column, dtype: T.DataType, anchor=None) -> Column:
    if isinstance(dtype, T.DateType):
        trimmed = F.trim(text)
        full = parse_day(trimmed)
        if anchor is None:
            return full
        year_less = F.when(trimmed.rlike(r"^[0-9]{2}-[0-9]{2}$"), resolve_month_day(trimmed, anchor))
        return F.coalesce(full, year_less)
    if isinstance(dtype, T.IntegralType):
        number = F.trim(text).try_cast("decimal(38,6)")
        return F.when(number == F.floor(number), number).try_cast(dtype)
    return text if isinstance(dtype, T.StringType) else F.trim(text).try_cast(dtype)


def reimport(envelopes: DataFrame, schema: T.StructType, aliases: dict[str, tuple] | None = None,
             query_id: str | None = None, fallbacks: dict[str, str] | None = None, anchor=None,
             null_markers=NULL_MARKERS) -> DataFrame:
    """Typed rows from envelopes, columns looked up by header name.

    ``aliases`` maps a column to other header names it may carry (a renamed
    column; ``""`` names an unnamed column).  ``fallbacks`` maps a column to
    another one whose value it takes when missing (older extracts without a
    queue use the area).  Dates are read dashed or compact; with an
    ``anchor`` date a year-less ``MM-dd`` gets the anchor's year, or the year
    before when that would fall after the anchor.  Cells that do not parse as
    the declared type, or that a short row lacks, become null.  Each row keeps ``file_name`` and its
    position ``row_index`` in its envelope.  Unreadable envelopes contribute no
    rows (see ``row_count_check``).  ``null_markers`` are texts that stand for
    null; without any, only null itself does.
    """
    aliases = aliases or {}
    fallbacks = fallbacks or {}
    ok = envelopes.where(F.col("_corrupt_record").isNull() & F.col("rows").isNotNull())
    if query_id is not None:
        ok = ok.where(F.col("metadata")["query_id"] == query_id)
    exploded = ok.select("file_name", "header", F.posexplode("rows").alias("row_index", "cells"))
    cols = [
        _typed(_cell(F.col("cells"), F.col("header"), (f.name, *aliases.get(f.name, ())), null_markers), f.dataType, anchor).alias(f.name)
        for f in schema.fields
    ]
    typed = exploded.select("file_name", "row_index", *cols)
    for col, other in fallbacks.items():
        typed = typed.withColumn(col, F.coalesce(F.col(col), F.col(other)))
    return typed
