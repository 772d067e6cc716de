"""Physical plan shapes: pushed filters, pruned columns, top-k, no Python in batch jobs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from tripmart.plans import analytics as A
from tripmart.plans import warehouse as W
from tripmart.sources.trips import curated_rows, raw_trips


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_count_pushes_the_day_and_reads_two_columns(spark, sf_small):
    plan = _plan(W.daily_transaction_count(curated_rows(raw_trips(spark, sf_small)),
                                           "2024-01-16"))
    assert "PushedFilters" in plan and "lpep_pickup_datetime" in plan.split("PushedFilters")[1]
    read = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert read == "struct<VendorID:int,lpep_pickup_datetime:timestamp_ntz>"


def test_leaderboard_aggregates_before_ranking(spark, sf_small):
    plan = _plan(W.top_five_pickup_zones(curated_rows(raw_trips(spark, sf_small)),
                                         "2024-01-16"))
    assert "partial_count" in plan
    assert "WindowGroupLimit" in plan
    read = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "PULocationID" in read and "fare_amount" not in read


def test_latest_trips_is_a_top_k_not_a_full_sort(spark, sf_small):
    plan = _plan(W.latest_trips(raw_trips(spark, sf_small)))
    assert "TakeOrderedAndProject" in plan


def test_small_lookup_is_broadcast(spark, sf_small):
    from tripmart.sources.trips import taxi_zones

    plan = _plan(A.borough_daily_counts(raw_trips(spark, sf_small), taxi_zones(spark, sf_small)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_batch_reports_run_without_python_workers(spark, sf_small):
    raw = raw_trips(spark, sf_small)
    for df in (A.daily_revenue(raw), A.zone_rank_movement(raw), A.cumulative_trip_counts(raw),
               A.weekday_hour_profile(raw)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_heavy_hitters_scan_the_trips_once(spark, sf_small):
    from tripmart.plans.approximate import heavy_hitter_zones

    buf = io.StringIO()
    with redirect_stdout(buf):
        heavy_hitter_zones(raw_trips(spark, sf_small)).explain()
    # The total comes from the per-zone counts, not from a second read of the trips.
    assert buf.getvalue().count("FileScan parquet") == 1
