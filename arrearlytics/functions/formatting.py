"""Display formats of report values, as column expressions.

Numbers stay numeric in every table; these helpers render them for a report
cell or label when a text form is needed.  Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_metric(value: Column, unit: str, places: int = 2) -> Column:
    """Text of a value in a unit: ``millions`` (``12.35M``), ``percent``
    (``12.35%``), ``points`` (``+1.20pp``), ``count`` (``12,346``) or ``plain``."""
    v = value.cast("double")
    if unit == "millions":
        return F.concat(F.format_number(F.round(v / 1e6, places), places), F.lit("M"))
    if unit == "percent":
        return F.concat(F.format_string(f"%.{places}f", F.round(v, places)), F.lit("%"))
    if unit == "points":
        return F.concat(F.format_string(f"%+.{places}f", F.round(v, places)), F.lit("pp"))
    if unit == "count":
        return F.format_number(F.round(v, 0), 0)
    if unit == "plain":
        return F.format_string(f"%.{places}f", F.round(v, places))
    raise ValueError(f"unknown unit {unit!r}")


def week_label(year: Column, week: Column, short: bool = False) -> Column:
    """``2026-W07``, or ``26-W7`` with ``short``."""
    if short:
        return F.concat(F.lpad((year % 100).cast("string"), 2, "0"), F.lit("-W"), week.cast("string"))
    return F.concat(year.cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))
