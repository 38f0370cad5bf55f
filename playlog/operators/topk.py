"""Top-n selection, globally and per group, with a total order so that ties at
the cut are settled the same way on every run.

A global top n is planned by Spark as ``TakeOrderedAndProject``: each task
keeps its own n best rows and only those meet in one place, so the final
merge holds n times the number of tasks rows at most. A per-group top n uses
``row_number() <= n``, which Spark turns into a partial group limit before the
shuffle, so a hot group sends at most n rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_n(n: int) -> int:
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"n must be an int, not {type(n).__name__}")
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return n


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``; ``order`` must be total."""
    return df.orderBy(*order).limit(check_n(n))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    n: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of every group by ``order``, numbered 1, 2, ... in
    ``rank_col`` without gaps."""
    check_n(n)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))
