"""Wall-clock timestamps, instants, durations and the audit clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import TimestampNTZType

# Text format of ``calculated_at`` and of trip times in the feed.
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def clock_text(clock: dt.datetime | None = None) -> Column:
    """The audit clock as ``yyyy-MM-dd HH:mm:ss`` text: the query start time unless pinned."""
    if clock is None:
        return F.date_format(F.current_timestamp(), CLOCK_FORMAT)
    return F.lit(clock.strftime("%Y-%m-%d %H:%M:%S"))


def wall_clock_to_instant(col: Column | str, time_zone: str = "UTC") -> Column:
    """Read a zone-less timestamp as the instant showing that wall clock in ``time_zone``.

    A wall clock skipped by a daylight-saving jump moves forward by the length of
    the jump; a repeated wall clock takes its earlier instant. The result does
    not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit(time_zone))


def convert_wall_clock_columns(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Turn every zone-less timestamp column into an instant; other columns are untouched."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not names:
        return df
    return df.withColumns({n: wall_clock_to_instant(n, time_zone) for n in names})


def hour_start(col: Column | str) -> Column:
    """A zone-less timestamp truncated to its hour, still zone-less."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with microsecond precision (NULL if either is NULL)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor(F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000)).cast("bigint")
