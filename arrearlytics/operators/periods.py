"""Latest-period selection and fixed grids.

"Latest n periods" is a top-k over the distinct periods: Spark keeps the n
best per partition and merges them, so only n rows ever reach one task.  The
result is broadcast back, its size bounded by n.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_periods(df: DataFrame, period_cols, n: int, rank_col: str = "period_rank") -> DataFrame:
    """The ``n`` latest distinct periods, ranked ``n`` (newest) down to 1.

    When fewer than ``n`` periods exist, the missing ranks are the oldest ones.
    """
    cols = list(period_cols)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    top = df.select(*cols).where(present).distinct().orderBy(*[F.col(c).desc() for c in cols]).limit(n)
    newest_first = Window.orderBy(*[F.col(c).desc() for c in cols])
    return F.broadcast(top.withColumn(rank_col, F.lit(n + 1) - F.row_number().over(newest_first)))


def keep_latest(df: DataFrame, period_cols, n: int, rank_col: str | None = None) -> DataFrame:
    """Rows of ``df`` in its ``n`` latest periods, optionally with their rank."""
    ranked = latest_periods(df, period_cols, n, rank_col or "__period_rank")
    out = df.join(ranked, list(period_cols), "inner")
    return out if rank_col else out.drop("__period_rank")


def spine(spark, **axes) -> DataFrame:
    """A fixed grid: every combination of the given axis values.

    Built by exploding literal arrays from one row, so no join is involved.
    """
    df = spark.range(1).select()
    for name, values in axes.items():
        df = df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return df
