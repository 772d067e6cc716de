"""Counting operators: global counts, counts per key and per calendar day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripmart.functions.dates import calendar


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_labelled(df: DataFrame, labels: dict[str, Column], name: str = "count") -> DataFrame:
    """A global count with constant label columns; always exactly one row."""
    return df.agg(*[c.alias(k) for k, c in labels.items()], F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: list[str | Column], name: str = "trip_count") -> DataFrame:
    """Rows per key; a NULL key is a group of its own. Runs as partial + final aggregate."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def daily_counts(df: DataFrame, date_col: Column, first: dt.date, last: dt.date,
                 day: str = "day", name: str = "trips") -> DataFrame:
    """Rows per calendar date for every date of ``[first, last]``, zero where none.

    The scan is restricted to the range, so Parquet skips row groups outside
    it; the calendar and the per-day counts are both bounded by the range
    length, so joining them is cheap.
    """
    counted = (df.select(date_col.alias(day))
               .where(F.col(day).between(F.lit(first), F.lit(last)))
               .groupBy(day).agg(F.count(F.lit(1)).alias(name)))
    days = calendar(df.sparkSession, first, last, day)
    return (days.join(counted, day, "left")
            .select(day, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))


def share_of_total(count_col: str, partition: list[str] | None = None) -> Column:
    """``count / sum(count)`` over a partition of an already aggregated table."""
    w = Window.partitionBy(*(partition or []))
    return F.col(count_col) / F.sum(count_col).over(w)
