"""Peaks of trips under way, empty runs and trip versions on small made-up rows and the feed."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from tests.compare import data_root
from tests.feed_reference import classified, originals
from tests.fixtures import ts
from tripmart.plans import fleet as FL


def test_peaks_over_midnight_and_at_touching_trips(spark):
    trips = [("2024-01-01 23:00:00", "2024-01-02 01:00:00"), ("2024-01-01 23:30:00", "2024-01-02 00:00:00"),
             ("2024-01-02 01:00:00", "2024-01-02 02:00:00"), ("2024-01-04 05:00:00", "2024-01-05 05:00:01"),
             ("2024-01-04 05:00:00", "2024-01-05 05:00:00"), ("2024-01-04 06:00:00", "2024-01-04 06:00:00"),
             ("2023-12-31 22:00:00", "2024-01-01 00:10:00"), (None, "2024-01-03 00:00:00")]
    raw = spark.createDataFrame([(ts(p), ts(d)) for p, d in trips],
                                "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz")
    found = FL.peak_trips_under_way(raw, "2024-01-01", "2024-01-05").orderBy("trip_date").collect()
    assert [(r.trip_date.day, r.peak_trips, r.peak_at) for r in found] == [
        (1, 2, ts("2024-01-01 23:30:00")), (2, 1, ts("2024-01-02 00:00:00")), (3, 0, None),
        (4, 1, ts("2024-01-04 05:00:00")), (5, 1, ts("2024-01-05 00:00:00"))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_trip_follows_the_last_one_of_its_vehicle(spark, folder):
    feed = classified(pd.read_parquet(data_root() / folder / "trip_feed.parquet"))
    done = feed[feed.reason.isna() & (feed.event_type == "trip_completed")].sort_values("message_id")
    fields = pd.DataFrame([json.loads(p) for p in done.payload], index=done.index)
    trips = fields.assign(vehicle=done.vehicle_key).drop_duplicates("trip_uid").dropna(subset=["vehicle"])
    trips["pickup"] = pd.to_datetime(trips.lpep_pickup_datetime)
    trips["dropoff"] = pd.to_datetime(trips.lpep_dropoff_datetime)
    trips = trips.sort_values(["vehicle", "pickup", "dropoff", "trip_uid"], na_position="last")
    before = trips.groupby("vehicle")[["trip_uid", "dropoff", "DOLocationID"]].shift(1)
    want = {uid: (None if pd.isna(last) else last, None if pd.isna(gap) else int(gap), None if pd.isna(zone)
                  else int(zone)) for uid, last, gap, zone in zip(
        trips.trip_uid, before.trip_uid, (trips.pickup - before.dropoff).dt.total_seconds(),
        before.DOLocationID)}
    found = FL.run_vehicle_empty_runs(spark, str(data_root() / folder)).collect()
    assert {r.trip_uid: (r.previous_trip_uid, r.empty_seconds, r.from_zone) for r in found} == want
    assert len(found) == len(want) and any(r.empty_seconds for r in found)
    for r in found:
        assert r.changed_zone == (None if None in (r.from_zone, r.to_zone) else r.from_zone != r.to_zone)
