"""Run dates, business days and calendars.

A scheduled run on run date R reports business day R - 1. Ranges of run dates
are inclusive. Calendars are small DataFrames with one row per day of a range,
so their size is bounded by the range, never by the data.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(value: str | dt.date | None, *, default_today: bool = False) -> dt.date:
    """A ``yyyy-MM-dd`` date; anything else raises ``ValueError`` before any data is read."""
    if value is None:
        if default_today:
            return dt.date.today()
        raise ValueError("a date is required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if not _DAY.match(text):
        raise ValueError(f"malformed date {text!r}; expected yyyy-MM-dd")
    return dt.datetime.strptime(text, "%Y-%m-%d").date()


def business_day(run_date: str | dt.date) -> dt.date:
    """The day a run reports on: the run date minus one day."""
    return parse_day(run_date) - dt.timedelta(days=1)


def day_range(first: str | dt.date, last: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validated inclusive range; a reversed range is an error."""
    lo, hi = parse_day(first), parse_day(last)
    if hi < lo:
        raise ValueError(f"reversed date range {lo} .. {hi}")
    return lo, hi


def calendar(spark: SparkSession, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """One row per date in ``[first, last]``."""
    first, last = day_range(first, last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(name))


def day_text(col: Column | str) -> Column:
    """A date or timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(col, "yyyy-MM-dd")


def month_text(col: Column | str) -> Column:
    """A date or timestamp as ``yyyy-MM`` text."""
    return F.date_format(col, "yyyy-MM")


def pickup_date(col: Column | str) -> Column:
    """Calendar date of a wall-clock or instant timestamp (NULL stays NULL)."""
    return F.to_date(col)
