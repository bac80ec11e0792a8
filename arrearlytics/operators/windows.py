"""Window operators over small, already-aggregated series.

Windows are always partitioned by the series keys (case type, month, agency,
stage ...), so each partition is one short curve and the work spreads across
tasks however many series there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def running(keys, order) -> Window:
    """Rows from the start of the series to the current row."""
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column, keys, order, dtype: T.DataType | None = None) -> Column:
    """Running sum of ``value`` within each series; nulls count as zero."""
    out = F.sum(F.coalesce(value, F.lit(0))).over(running(keys, order))
    return out.cast(dtype) if dtype is not None else out


def period_delta(df: DataFrame, keys, order, metrics) -> DataFrame:
    """Add ``lag_<m>`` (previous observed row of the series) and ``<m>_dif``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df
    for m in metrics:
        out = out.withColumn(f"lag_{m}", F.lag(m).over(w)).withColumn(f"{m}_dif", F.col(m) - F.col(f"lag_{m}"))
    return out


def key_points(df: DataFrame, keys, date_col: str, value_col: str = "value") -> DataFrame:
    """Flag chart key points among the non-null values of each series.

    ``is_latest`` marks the latest date, ``is_weekly`` dates a whole number of
    weeks before it, ``is_max`` and ``is_min`` the single highest and lowest
    value with the earliest date winning a tie.
    """
    series = Window.partitionBy(*keys)
    latest = F.max(date_col).over(series)
    gap = F.datediff(latest, F.col(date_col))
    by_max = Window.partitionBy(*keys).orderBy(F.col(value_col).desc(), F.col(date_col).asc())
    by_min = Window.partitionBy(*keys).orderBy(F.col(value_col).asc(), F.col(date_col).asc())
    return (
        df.withColumn("is_latest", F.col(date_col) == latest)
        .withColumn("is_weekly", (gap > 0) & (gap % 7 == 0))
        .withColumn("is_max", F.row_number().over(by_max) == 1)
        .withColumn("is_min", F.row_number().over(by_min) == 1)
    )


def heat_score(value: Column, lo: Column, hi: Column, min_range: float = 0.001, widen: float = 0.5) -> Column:
    """Position of a value in ``[lo, hi]``; a range narrower than ``min_range``
    is first widened by ``widen`` on each side.  Null values stay null."""
    narrow = (hi - lo) < F.lit(min_range)
    lo2 = F.when(narrow, lo - F.lit(widen)).otherwise(lo)
    hi2 = F.when(narrow, hi + F.lit(widen)).otherwise(hi)
    return F.when(value.isNotNull(), (value - lo2) / (hi2 - lo2))


def minmax_scale(df: DataFrame, keys, value_col: str, out: str = "heat") -> DataFrame:
    """Heat score of each value within its table (the rows sharing ``keys``)."""
    w = Window.partitionBy(*keys)
    return df.withColumn(
        out, heat_score(F.col(value_col), F.min(value_col).over(w), F.max(value_col).over(w))
    )

