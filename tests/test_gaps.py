"""Runs split by gaps: copy removal and vehicle sessions against brute-force statements.

All messages here are made up for the tests: arrival gaps are drawn from values
that sit on and next to the one-day and 30-minute limits, so chains cross
midnight and slot boundaries, and one key takes most of the messages.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd

from tripmart.sources.feed import originals
from tripmart.streaming import jobs as J

DAY = dt.timedelta(days=1)
COPY_GAPS = [dt.timedelta(0), dt.timedelta(seconds=1), dt.timedelta(hours=5),
             DAY - dt.timedelta(milliseconds=1), DAY, DAY + dt.timedelta(milliseconds=1),
             dt.timedelta(days=3)]
SESSION_GAPS = [dt.timedelta(0), dt.timedelta(minutes=7), dt.timedelta(minutes=29, seconds=59),
                dt.timedelta(minutes=30), dt.timedelta(minutes=30, milliseconds=1),
                dt.timedelta(hours=2)]


def _messages(gaps, keys, n, seed, hot_share=0.6):
    """Messages in arrival order; each key's arrivals step by gaps drawn from ``gaps``."""
    rng = random.Random(seed)
    last = {k: dt.datetime(2024, 1, 1, 23, 50) for k in keys}
    rows = []
    for _ in range(n):
        key = keys[0] if rng.random() < hot_share else rng.choice(keys)
        last[key] = last[key] + rng.choice(gaps)
        rows.append((key, last[key]))
    rows.sort(key=lambda r: r[1])  # ids grow with arrival
    return [(i + 1, key, at) for i, (key, at) in enumerate(rows)]


def _brute_originals(msgs):
    """A message is a copy when a same-key message with a smaller id came at most a day before."""
    keep = []
    for mid, key, at in msgs:
        if not any(k == key and m < mid and dt.timedelta(0) <= at - a <= DAY
                   for m, k, a in msgs):
            keep.append(mid)
    return sorted(keep)


def test_originals_match_the_rule(spark):
    keys = [("VH1", "trip_completed", '{"a":1}'), (None, "trip_completed", '{"a":1}'),
            ("VH1", "fare_adjusted", '{"a":1}'), ("VH2", "trip_completed", '{"b":2}')]
    msgs = _messages(COPY_GAPS, keys, 600, seed=3)
    good = spark.createDataFrame(
        [(mid, at, k[0], k[1], k[2]) for mid, k, at in msgs],
        "message_id bigint, received_at timestamp_ntz, vehicle_key string, event_type string, "
        "payload string")
    got = sorted(r.message_id for r in originals(good).select("message_id").collect())
    assert got == _brute_originals(msgs)


def _brute_sessions(msgs):
    out = []
    for key in {k for _, k, _ in msgs}:
        times = sorted(a for _, k, a in msgs if k == key)
        start, prev, n = times[0], times[0], 1
        for at in times[1:]:
            if at - prev > dt.timedelta(minutes=30):
                out.append((key, start, prev + dt.timedelta(minutes=30), n))
                start, n = at, 0
            prev, n = at, n + 1
        out.append((key, start, prev + dt.timedelta(minutes=30), n))
    return sorted(out)


def test_vehicle_sessions_across_restarts_match_the_rule(spark, scratch_dir):
    msgs = _messages(SESSION_GAPS, ["VH1", "VH2", "VH3"], 900, seed=5)
    frame = pd.DataFrame({
        "message_id": [m for m, _, _ in msgs], "feed_partition": 0,
        "received_at": [a for _, _, a in msgs], "vehicle_key": [k for _, k, _ in msgs],
        "event_type": "trip_completed", "schema_version": 1, "payload": "{}"})
    frame = frame.astype({"message_id": "int64", "feed_partition": "int32",
                          "schema_version": "int32", "received_at": "datetime64[us]"})
    src = f"{scratch_dir}/feed"
    os.makedirs(src)
    parts = [frame.iloc[:300], frame.iloc[300:650], frame.iloc[650:]]
    parts[0].to_parquet(f"{src}/trip_feed-0.parquet", index=False)
    J.vehicle_sessions_stream(spark, src, f"{scratch_dir}/out", 1)
    for i, part in enumerate(parts[1:], start=1):
        part.to_parquet(f"{src}/trip_feed-{i}.parquet", index=False)
    table = J.vehicle_sessions_stream(spark, src, f"{scratch_dir}/out", 1)
    got = sorted(tuple(r) for r in table.read().select(
        "vehicle_key", "session_start", "session_end", "message_count").collect())
    assert got == _brute_sessions(msgs)


def test_late_files_extend_and_join_sessions(spark, scratch_dir):
    """The messages are spread over files at random, so most of them come late."""
    msgs = _messages(SESSION_GAPS, ["VH1", "VH2", "VH3"], 500, seed=8)
    files, rng = [[], [], [], []], random.Random(2)
    for msg in msgs:
        rng.choice(files).append(msg)
    os.makedirs(f"{scratch_dir}/feed")
    for i, part in enumerate(files):
        frame = pd.DataFrame({
            "message_id": [m for m, _, _ in part], "received_at": [a for _, _, a in part],
            "vehicle_key": [k for _, k, _ in part]}).astype({"received_at": "datetime64[us]"})
        frame.to_parquet(f"{scratch_dir}/feed/trip_feed-{i}.parquet", index=False)
        table = J.vehicle_sessions_stream(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out", 1)
    got = sorted(tuple(r) for r in table.read().where("message_count > 0").select(
        "vehicle_key", "session_start", "session_end", "message_count").collect())
    assert got == _brute_sessions(msgs)
