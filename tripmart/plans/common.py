"""Parameters shared by the scheduled jobs."""

from __future__ import annotations

import datetime as dt

from tripmart.functions.dates import parse_day

# Run date of the standard example run, and the default range of run dates
# covered by backfills and audits (the three loaded months plus one day).
STANDARD_RUN_DATE = "2024-01-16"
FIRST_RUN_DATE = "2024-01-01"
LAST_RUN_DATE = "2024-04-01"
# Inclusive range of pick-up dates for the calendar reports.
FIRST_DAY = "2024-01-01"
LAST_DAY = "2024-03-31"
# Half-open window of the loaded months.
WINDOW_START = "2024-01-01 00:00:00"
WINDOW_END = "2024-04-01 00:00:00"

# Result tables of the daily jobs.
CURATED_TABLE = "local_db.sample_hive_table"
DAILY_SERIES_TABLE = "local_db.daily_transaction"
LEADERBOARD_TABLE = "local_db.daily_topfive_taxi_zone"
BOROUGH_LEADERBOARD_TABLE = "local_db.borough_topfive_taxi_zone"
EXTRACT_TABLE = "local_db.test_from_spark_submit"
SNAPSHOT_TABLE = "local_db.sample_iceberg_table"


def run_clock(run_date: str | dt.date) -> dt.datetime:
    """A pinned clock for reproducible runs: midnight at the start of the run date."""
    d = parse_day(run_date)
    return dt.datetime(d.year, d.month, d.day)


def in_db(db: str, table: str) -> str:
    """``table`` moved into database ``db``."""
    return f"{db}.{table.rpartition('.')[2]}"
