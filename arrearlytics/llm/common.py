"""Helpers that several operators share: word patterns, keys of rows, stored intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics.sources.sinks import shared_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters that are neither digits nor letters.
MARKS = "".join(map(chr, (*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))))
#: Blanks, tabs and line ends.
BLANKS = r"[\x20\x09-\x0D]+"

#: Rows of a few numbers each that may be broadcast; beyond it, joins shuffle.
BROADCAST_ROWS = 2_000_000


def alnum_words(text: Column) -> Column:
    """The runs of ASCII digits, ASCII letters and characters beyond ASCII, with A-Z in lower case.

    Null has no words.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + MARKS, UPPER.lower() + " " * len(MARKS))
    return F.array_remove(F.split(plain, " "), "")


def blank_words(text: Column) -> Column:
    """The runs of characters between blanks, tabs and line ends; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def text_key(text: Column) -> Column:
    """Tells the texts of rows that repeat an id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut.

    The folder is the one the session names in ``spark.checkpoint.dir``.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``limit`` rows.

    Give it narrow, stored rows: they are counted first.  A larger ``df``
    stays as it is and Spark shuffles the join.
    """
    return F.broadcast(df) if df.count() <= limit else df


def drop_rows(docs: DataFrame, flagged: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose id and text key (``doc_id``, ``text_key``) are in ``flagged``."""
    flagged = small(stored(flagged.select("doc_id", "text_key").distinct()))
    return docs.alias("docs").join(flagged.alias("found"), same_document(id_col, text_col), "left_anti")


def same_document(id_col: str, text_col: str) -> Column:
    """Joins documents, aliased ``docs``, with ``doc_id`` and ``text_key`` of ``found``, whatever columns they have."""
    return (of_docs(id_col).eqNullSafe(F.col("found.doc_id"))
            & (text_key(of_docs(text_col)) == F.col("found.text_key")))


def of_docs(column: str) -> Column:
    """A column of the table aliased ``docs``."""
    return F.col(f"docs.`{column}`")


def with_text(docs: DataFrame, joined: DataFrame, text_col: str, text: Column) -> DataFrame:
    """The columns of ``docs``, which is part of ``joined``, with ``text`` as the new text."""
    return joined.select(*[text.alias(c) if c == text_col else of_docs(c) for c in docs.columns])
