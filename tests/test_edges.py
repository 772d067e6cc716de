"""Semantics on small rows: business days, midnight edges, NULLs and ties."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import edge_trips, tied_zones
from tripmart.functions.dates import parse_day
from tripmart.plans import backfill as B
from tripmart.plans import warehouse as W
from tripmart.sources.trips import curated_rows

CLOCK = dt.datetime(2024, 3, 1, 6, 30, 0)


def test_curated_rows_drop_other_and_null_vendors(spark):
    assert curated_rows(edge_trips(spark)).count() == 9


def test_daily_count_counts_leap_day_with_both_midnights(spark):
    row = W.daily_transaction_count(curated_rows(edge_trips(spark)), "2024-03-01", CLOCK).first()
    assert tuple(row) == ("2024-02-29", 2, "2024-03-01 06:30:00")


def test_daily_count_gives_a_zero_row_for_an_empty_day(spark):
    rows = W.daily_transaction_count(curated_rows(edge_trips(spark)), "2024-03-03").collect()
    assert [(r.transaction_date, r.total_transactions) for r in rows] == [("2024-03-02", 0)]


@pytest.mark.parametrize("bad", ["2024-02-30", "2024-3-1", "01/03/2024", ""])
def test_malformed_run_date_is_rejected_before_reading(bad):
    with pytest.raises(ValueError):
        parse_day(bad)


def test_leaderboard_excludes_business_day_and_ranks_null_zone(spark):
    rows = W.top_five_pickup_zones(curated_rows(edge_trips(spark)), "2024-03-01").collect()
    assert sorted((r.taxi_zone_id is None, r.taxi_zone_id, r.rank) for r in rows) == [
        (False, 10, 1), (True, None, 2)]


def test_leaderboard_is_empty_when_nothing_precedes_the_cut(spark):
    assert W.top_five_pickup_zones(curated_rows(edge_trips(spark)), "2024-01-01").count() == 0


def test_ties_share_ranks_and_are_never_cut_to_five_rows(spark):
    rows = W.top_five_pickup_zones(tied_zones(spark), "2024-01-04").collect()
    assert sorted(r.rank for r in rows) == [1, 1, 2, 3, 3, 4, 5, 5]


def test_backfill_equals_single_day_runs(spark):
    trips = curated_rows(edge_trips(spark))
    series = B.daily_count_series(trips, "2024-02-28", "2024-03-03", CLOCK).collect()
    assert [r.total_transactions for r in sorted(series)] == [1, 1, 2, 1, 0]
    for r in series:
        run = parse_day(r.transaction_date) + dt.timedelta(days=1)
        single = W.daily_transaction_count(trips, run, CLOCK).first()
        assert tuple(single) == tuple(r)


def test_reversed_range_is_an_error(spark):
    with pytest.raises(ValueError):
        B.daily_count_series(edge_trips(spark), "2024-03-03", "2024-02-28")


def test_history_days_equal_single_leaderboards(spark):
    trips = curated_rows(edge_trips(spark)).unionByName(tied_zones(spark))
    history = B.top_zones_history(trips, "2024-01-01", "2024-03-05").collect()
    for run in ["2024-01-01", "2024-01-03", "2024-01-04", "2024-02-29", "2024-03-01",
                "2024-03-05"]:
        day = (parse_day(run) - dt.timedelta(days=1)).isoformat()
        got = sorted((r.taxi_zone_id or -1, r.rank) for r in history
                     if r.transaction_date == day)
        want = sorted((r.taxi_zone_id or -1, r.rank)
                      for r in W.top_five_pickup_zones(trips, run).collect())
        assert got == want, run


def test_latest_dropoff_ignores_null_dropoffs_and_both_forms_agree(spark):
    trips = edge_trips(spark)
    api = W.latest_dropoff_pickup(trips).collect()
    sql = W.latest_dropoff_pickup_sql(trips).collect()
    assert len(api) == 1 and api[0].lpep_dropoff_datetime == dt.datetime(2024, 3, 10, 4, 0)
    assert api[0].lpep_pickup_datetime in (dt.datetime(2024, 3, 10, 2, 30),
                                           dt.datetime(2024, 3, 10, 3, 45))
    assert sql[0].lpep_dropoff_datetime == api[0].lpep_dropoff_datetime


def test_wall_clock_conversion_handles_daylight_saving(spark):
    from pyspark.sql import functions as F

    from tripmart.functions.timestamps import wall_clock_to_instant

    rows = (edge_trips(spark).where("trip_id in (10, 11)")
            .select("trip_id", F.unix_micros(wall_clock_to_instant(
                "lpep_pickup_datetime", "America/New_York")).alias("us"))
            .orderBy("trip_id").collect())
    # 02:30 does not exist on 2024-03-10 in New York: it moves forward by the hour.
    assert rows[0].us == int(dt.datetime(2024, 3, 10, 7, 30,
                                         tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert rows[1].us == int(dt.datetime(2024, 3, 10, 7, 45,
                                         tzinfo=dt.timezone.utc).timestamp() * 1e6)
