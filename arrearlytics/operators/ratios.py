"""Ratios of sums with explicit zero-denominator rules.

A rate is always a ratio of sums, never a mean of per-row ratios.  Sums stay
decimal (exact); the division happens in double so results are not truncated
to the six places decimal division keeps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den``; null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_or_zero(num, den) -> Column:
    """``100 * num / den``, or 0 when the denominator is not positive."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d > 0, F.lit(100.0) * n / d).otherwise(F.lit(0.0))


def pct_or_null(num, den) -> Column:
    """``100 * num / den``, or null when the denominator is not positive."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d > 0, F.lit(100.0) * n / d)


def sum0(c) -> Column:
    """A sum in which nulls count as zero (so an all-null group sums to 0)."""
    return F.sum(F.coalesce(_col(c), F.lit(0)))

