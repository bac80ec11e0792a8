"""Sort keys for report order, as column expressions.

Report tables list case groups, case types, dialler stages, call types and
week/weekday slots in a business order rather than alphabetically.  Each key
here is a ``struct`` that sorts in that order with a plain ``orderBy`` (or
serves as a window ordering), so ordering stays inside the JVM plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearlytics import config as C

QUEUE_SUFFIXES = ("RA", "RB", "RC", "RD")

# Full-width letters, digits and signs folded to ASCII before parsing a case type.
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_HALF_WIDTH = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))


def _position(col: Column, values) -> Column:
    """1-based position of ``col`` in ``values``; 0 when absent or null."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), col), F.lit(0))


def ordered_category(col: Column, order=C.CALL_TYPE_ORDER) -> Column:
    """Listed values first in their order, then the rest by name, nulls last."""
    pos = _position(col, order)
    return F.struct(F.when(pos > 0, pos).otherwise(len(order) + 1).alias("rank"),
                    col.isNull().alias("is_null"), F.when(pos == 0, col).alias("name"))


def case_group_key(col: Column, modules=C.S_MODULES) -> Column:
    """S1, S2, S3 in order; within each the bare group, then RA-RD, then other
    suffixes by name; groups of other modules last, by name."""
    text = F.trim(col)
    module = F.substring(text, 1, 2)
    suffix = F.regexp_replace(F.substring(text, 3, 1000), "^[-_ ]", "")
    m = _position(module, modules)
    s = _position(suffix, QUEUE_SUFFIXES)
    return F.struct(
        F.when(m > 0, m).otherwise(len(modules) + 1).alias("module"),
        F.when(m == 0, text).alias("unknown"),
        F.when(suffix == "", 0).when(s > 0, s).otherwise(len(QUEUE_SUFFIXES) + 1).alias("queue"),
        F.when((s == 0) & (suffix != ""), suffix).alias("other"),
    )


def case_type_key(col: Column) -> Column:
    """Order of ``type-rank`` labels: S1-S3, then M buckets by number (plain
    before ``+``), then other families by name; RA-RD within each, labels
    without one of those ranks last.  Full-width characters are folded first."""
    text = F.upper(F.trim(F.translate(col, _FULL_WIDTH, _HALF_WIDTH)))
    family = F.regexp_extract(text, r"^([A-Z]+)", 1)
    number = F.regexp_extract(text, r"^[A-Z]+(\d+)", 1)
    plus = F.regexp_extract(text, r"^[A-Z]+\d*(\+)", 1)
    rank = F.regexp_extract(text, r"-?(R[A-D])$", 1)
    fam = F.when(family == "S", 0).when(family == "M", 1).otherwise(2)
    r = _position(rank, QUEUE_SUFFIXES)
    return F.struct(
        fam.alias("family_rank"), F.when(fam == 2, family).alias("family"),
        F.coalesce(F.when(number != "", number.cast("int")), F.lit(0)).alias("number"),
        (plus != "").alias("plus"),
        F.when(r > 0, r).otherwise(len(QUEUE_SUFFIXES) + 1).alias("rank"), text.alias("text"),
    )


def stage_key(col: Column, fine: bool = False, order=C.STAGE_ORDER) -> Column:
    """Dialler stages in report order (RA, RB, RC, RD, S2, S3, M2, M4, M5), then
    the rest by name.  With ``fine``, module-prefixed queues (S1RA, S2RA ...)
    follow their bare queue."""
    text = F.trim(col)
    pos = _position(text, order)
    base = F.regexp_extract(text, r"(R[A-D])$", 1)
    prefixed = F.when(F.lit(fine) & (pos == 0) & (base != ""), _position(base, order)).otherwise(0)
    return F.struct(
        F.when(pos > 0, pos).when(prefixed > 0, prefixed).otherwise(len(order) + 1).alias("rank"),
        (prefixed > 0).alias("prefixed"), text.alias("name"),
    )


def slot_key(col: Column) -> Column:
    """Order ``WKn-WDm`` slots by week of month, then weekday."""
    return F.struct(
        F.regexp_extract(col, r"WK(\d+)", 1).try_cast("int").alias("week"),
        F.regexp_extract(col, r"WD(\d+)", 1).try_cast("int").alias("weekday"),
    )
