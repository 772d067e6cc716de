"""Plain-Python statements of the feed rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

import pandas as pd

NUMERIC = ("VendorID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
           "fare_amount", "tip_amount", "total_amount", "payment_type", "cbd_congestion_fee")


def reason(payload: str) -> str | None:
    try:
        obj = json.loads(payload)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if obj.get("trip_uid") is None or obj.get("lpep_pickup_datetime") is None:
        return "missing_field"
    for field in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
        value = obj.get(field)
        if value is None:
            continue
        if not isinstance(value, str) or not re.fullmatch(
                r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", value):
            return "bad_value"
        try:
            pd.Timestamp(value)
        except ValueError:
            return "bad_value"
    for field in NUMERIC:
        if isinstance(obj.get(field), (str, bool, list, dict)):
            return "bad_value"
    return None


def classified(feed: pd.DataFrame) -> pd.DataFrame:
    out = feed.copy()
    out["reason"] = out["payload"].map(reason)
    return out


def originals(feed: pd.DataFrame) -> pd.DataFrame:
    """Good messages that are not copies of a same-key good message from the day before."""
    good = classified(feed)
    good = good[good.reason.isna()].sort_values("message_id").copy()
    good["_vk"] = good.vehicle_key.fillna("\0")
    prev = good.groupby(["_vk", "event_type", "payload"]).received_at.shift(1)
    copy = prev.notna() & ((good.received_at - prev) <= pd.Timedelta(days=1))
    out = good[~copy].copy()
    out["trip_uid"] = out.payload.map(lambda p: json.loads(p)["trip_uid"])
    return out


def current_trips(feed: pd.DataFrame) -> pd.DataFrame:
    """Winning message per trip (latest arrival, then greatest id) and its version count."""
    orig = originals(feed).sort_values(["received_at", "message_id"])
    winners = orig.groupby("trip_uid").tail(1).set_index("trip_uid")
    winners["versions"] = orig.groupby("trip_uid").size()
    return winners
