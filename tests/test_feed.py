"""The feed jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.compare import data_root
from tests.feed_reference import  originals
from tripmart.sources.feed import read_feed, with_reason


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request) -> str:
    return str(data_root() / request.param)


def _feed_pandas(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/trip_feed.parquet")


def test_a_merge_rewrites_only_the_dates_holding_its_trips(spark, scratch_dir):
    import datetime as dt
    import os

    from tripmart.operators.upsert import TRIP_FIELDS, CurrentTripsTable

    # Made-up typed messages: trips A and B first seen on different days.
    def message(mid, uid, received, fare):
        return (mid, received, "VH1", "trip_completed", 1, uid, 2,
                dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 9), 1, 2, 1, 1.0, fare,
                0.0, fare, 1, None)

    schema = ("message_id bigint, received_at timestamp_ntz, vehicle_key string, "
              "event_type string, schema_version int, trip_uid string, VendorID int, "
              "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
              "PULocationID int, DOLocationID int, passenger_count bigint, trip_distance double, "
              "fare_amount double, tip_amount double, total_amount double, payment_type bigint, "
              "cbd_congestion_fee double")
    table = CurrentTripsTable(spark, f"{scratch_dir}/table")
    first = spark.createDataFrame([message(1, "A", dt.datetime(2024, 1, 1, 10), 10.0),
                                   message(2, "B", dt.datetime(2024, 1, 5, 10), 20.0)], schema)
    table.merge(first)

    def files(day):
        folder = f"{scratch_dir}/table/first_seen={day}"
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    day_a, day_b = files("2024-01-01"), files("2024-01-05")
    # A later fare adjustment of trip B only: the folder of trip A must stay as it was.
    adjust = spark.createDataFrame([message(3, "B", dt.datetime(2024, 1, 6, 10), 25.0)], schema)
    table.merge(adjust)
    assert files("2024-01-01") == day_a
    assert files("2024-01-05") != day_b
    rows = {r.trip_uid: r for r in table.read().collect()}
    assert rows["A"].fare_amount == 10.0 and rows["A"].versions == 1
    assert rows["B"].fare_amount == 25.0 and rows["B"].versions == 2
    assert set(TRIP_FIELDS) <= set(rows["B"].asDict())


# Made-up payloads: each alters a good one in one way.
GOOD = ('{"trip_uid": "a1", "lpep_pickup_datetime": "2024-01-05 10:00:00", '
        '"passenger_count": 1.0, "fare_amount": FARE}')
PAYLOADS = [(GOOD.replace("FARE", fare), reason) for fare, reason in (
    ("12.5", None), ("null", None), ("1e2", None), ("true", "bad_value"), ("{}", "bad_value"),
    ("[1]", "bad_value"), ('"12,5"', "bad_value"), ('3, "note": {"fare_amount": "x"}', None))] + [
    (GOOD.replace("FARE", "1") + " and more", "not_json"),
    (GOOD.replace("FARE", "1") + "}", "not_json"), (GOOD.replace("FARE", "1") + "]", "not_json"),
    (GOOD.replace("FARE", "1").replace('"', "'"), "not_json"),
    ("[1]", "not_json"), ("7", "not_json"), ("", "not_json"), (None, "not_json")]


def test_only_whole_json_objects_with_numbers_are_good(spark):
    from tripmart.sources.feed import FEED_SCHEMA, parse_trip_feed, with_reason

    feed = spark.createDataFrame([(i, 0, None, "VH1", "trip_completed", 1, payload)
                                  for i, (payload, _) in enumerate(PAYLOADS)], FEED_SCHEMA)
    got = {r.message_id: r.reason for r in with_reason(feed).select("message_id", "reason").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(PAYLOADS)}
    assert {r.passenger_count for r in parse_trip_feed(feed).collect()} == {1}


def test_only_whole_objects_are_good_and_unknown_fields_may_repeat(spark):
    """Made-up payloads; the second one is followed by its own length."""
    good = '{"trip_uid": "a", "lpep_pickup_datetime": "2024-01-01 10:00:00"}'
    text = f"{good},{len(good) + 3}"
    assert text.endswith(f",{len(text)}")
    payloads = [good, text, good[:-1] + ', "note": 1, "note": "x"}', good + " ", good + "]"]
    feed = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "message_id bigint, payload string")
    reasons = [r.reason for r in with_reason(feed).orderBy("message_id").collect()]
    assert reasons == [None, "not_json", None, None, "not_json"]


def test_fields_are_read_in_one_pass_over_the_message(spark, sf_small):
    from tests.test_plans import _plan
    from tripmart.sources.feed import parse_trip_feed

    plan = _plan(parse_trip_feed(read_feed(spark, f"{sf_small}/trip_feed.parquet")))
    assert "$[0]," in plan and "$[0]." not in plan and "lambda" not in plan
