"""Ranking operators: dense top-N ranks, globally or per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def dense_rank_top(df: DataFrame, measure: str, n: int, rank_col: str = "rank",
                   partition_by: list[str] | None = None, ascending: bool = False) -> DataFrame:
    """Keep rows ranked ``n`` or better by ``measure``; ties share a rank and leave no gap.

    Ties can therefore return more than ``n`` rows; the result is never cut to
    ``n`` rows. Apply it to aggregated data: Spark inserts a window group limit
    that trims each partition to the top ranks before the exchange.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = F.col(measure).asc() if ascending else F.col(measure).desc()
    w = Window.partitionBy(*(partition_by or [])).orderBy(order)
    return (df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))
            .where(F.col(rank_col) <= F.lit(n)))


def first_per_group(df: DataFrame, keys: list[str], order: list, name: str = "_rn") -> DataFrame:
    """One row per key: the first by ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1).drop(name)
