"""Calendar helpers.

The as-of date is a Python value, so window bounds are folded into literals on
the driver and reach the Parquet scan as pushed filters.  Per-row calendar
parts are built-in column expressions.
"""

from __future__ import annotations

import datetime as dt
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Union[str, dt.date]


def as_date(value: DateLike) -> dt.date:
    """Accept ``yyyy-MM-dd``, ``yyyyMMdd`` or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip().replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))


def days_before(as_of: DateLike, days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def month_text(day: dt.date, compact: bool = False) -> str:
    """``yyyy-MM`` (or ``yyyyMM``) of a date."""
    return day.strftime("%Y%m" if compact else "%Y-%m")


def day_text(day: dt.date) -> str:
    """``yyyyMMdd`` of a date."""
    return day.strftime("%Y%m%d")


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_bounds(as_of: DateLike, lookback_days: int, compact: bool = False) -> tuple[str, str]:
    """Months from ``ym(T - lookback_days)`` to ``ym(T - 1)`` as text.

    The whole first month is included, so a 90-day look-back spans three or
    four calendar months.
    """
    t = as_date(as_of)
    return (
        month_text(t - dt.timedelta(days=lookback_days), compact),
        month_text(t - dt.timedelta(days=1), compact),
    )


def months_between(first: str, last: str) -> list[str]:
    """Every ``yyyy-MM`` (or ``yyyyMM``) month from ``first`` to ``last``."""
    compact = "-" not in first
    start = as_date(first.replace("-", "") + "01")
    end = as_date(last.replace("-", "") + "01")
    out, cur = [], start
    while cur <= end:
        out.append(month_text(cur, compact))
        cur = add_months(cur, 1)
    return out


def cutoff_context(as_of: DateLike, fallback: bool = True) -> tuple[int, bool]:
    """Day-of-month cutoff for same-period monthly rates.

    Early in a month (day of T at most 8) the current month is too young to
    compare, so with ``fallback`` the cutoff becomes the day of ``T-8`` and the
    current month's rates are hidden.  Otherwise the cutoff is the day of
    ``T-1``.  Returns ``(cutoff_day, current_month_hidden)``.
    """
    t = as_date(as_of)
    if fallback and t.day <= 8:
        return (t - dt.timedelta(days=8)).day, True
    return (t - dt.timedelta(days=1)).day, False


def month_of(col: Column) -> Column:
    """``yyyy-MM`` text of a date column."""
    return F.date_format(col, "yyyy-MM")


def iso_week_year(col: Column) -> Column:
    """ISO-8601 week-numbering year (the year of the week's Thursday)."""
    return F.extract(F.lit("YEAROFWEEK"), col).cast("int")


def iso_week(col: Column) -> Column:
    """ISO-8601 week number, weeks starting Monday."""
    return F.weekofyear(col).cast("int")


def week_year(col: Column, mode: str = "iso") -> Column:
    """Year paired with the ISO week: the ISO week-year, or the calendar year.

    ``mode="calendar"`` pairs the calendar year with the ISO week, which puts
    the last days of December into week 1 of the same year.
    """
    if mode == "calendar":
        return F.year(col).cast("int")
    if mode != "iso":
        raise ValueError(f"unknown week-year mode {mode!r}")
    return iso_week_year(col)


def sunday_week(col: Column) -> Column:
    """The Sunday on or before the date (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(col, F.dayofweek(col) - 1)


def comparable_day(col: Column) -> Column:
    """Week-of-month and weekday slot, ``WK{ceil(day/7)}-WD{weekday}``, Sunday = 1."""
    return F.concat(
        F.lit("WK"), F.ceil(F.dayofmonth(col) / 7).cast("string"),
        F.lit("-WD"), F.dayofweek(col).cast("string"),
    )


def parse_day(col: Column) -> Column:
    """Read ``yyyy-MM-dd`` or ``yyyyMMdd`` text as a date; anything else is null."""
    shaped = col.rlike(r"^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})$")
    return F.when(shaped, F.try_to_date(F.regexp_replace(col, "-", ""), "yyyyMMdd"))


def resolve_month_day(mmdd: Column, anchor: DateLike) -> Column:
    """Give a year-less ``MM-dd`` the anchor's year, or the year before when that
    date would fall after the anchor."""
    a = as_date(anchor)
    this_year = F.try_to_date(F.concat(F.lit(f"{a.year}-"), mmdd), "yyyy-MM-dd")
    last_year = F.try_to_date(F.concat(F.lit(f"{a.year - 1}-"), mmdd), "yyyy-MM-dd")
    return F.when(this_year > F.lit(a), last_year).otherwise(F.coalesce(this_year, last_year))


def last_day_of_month_text(month: Column) -> Column:
    """Day count of a ``yyyy-MM`` month."""
    return F.dayofmonth(F.last_day(F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")))

