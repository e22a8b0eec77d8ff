"""Per-group ranking that stays balanced when one group holds a large share of all rows.

``top_k_per_group`` is for small k: Spark inserts a partial per-partition
limit before the shuffle, so a hot group sends at most k rows per map task.

``rank_repeated`` numbers every row of every group, of a table that holds equal
rows once with their number.  A user then has at most one row per film and stars,
however often they rated, and the copies get their ranks without being sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Up to ``k`` rows per group, numbered 1..k in ``order``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_repeated(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int | None = None, times: str = "n", rank_col: str = "rank"
) -> DataFrame:
    """Each row ``times`` times, numbered 1, 2, ... within its group in ``order``; only the first ``k`` if given."""
    if k is not None:
        df = top_k_per_group(df, group_cols, order, k).drop("rank")
    so_far = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_last", F.sum(times).over(so_far))
    first = F.col("_last") - F.col(times) + 1
    if k is not None:
        rows = rows.where(first <= k)
    last = F.col("_last") if k is None else F.least("_last", F.lit(k))
    ranks = F.sequence(first.cast("int"), last.cast("int"))
    return rows.withColumn(rank_col, F.explode(ranks)).drop("_last", times)
