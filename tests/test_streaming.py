"""Streaming jobs: stop after part of the feed, restart, and compare the final tables
with plain-Python statements of each job's rule."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import data_root
from tests.feed_reference import classified, current_trips, originals
from tripmart.sinks.committed import CommittedFolder
from tripmart.streaming import jobs as J

PARTS = 4


def _read(folder: str) -> pd.DataFrame:
    return pd.read_parquet(str(data_root() / folder / "trip_feed.parquet"))


@pytest.fixture(scope="module")
def feed():
    return _read("sf0.001")


@pytest.fixture(scope="module")
def odd_feed():
    return _read("odd")


def _split(feed: pd.DataFrame, folder: str) -> list[str]:
    """Write the feed as PARTS files in arrival order; return their paths."""
    os.makedirs(folder, exist_ok=True)
    ordered = feed.sort_values("message_id").reset_index(drop=True)
    paths = []
    bounds = np.linspace(0, len(ordered), PARTS + 1).astype(int)
    for i in range(PARTS):
        chunk = ordered.iloc[bounds[i]:bounds[i + 1]]
        path = f"{folder}/trip_feed-{i:04d}.parquet"
        chunk.to_parquet(path + ".tmp", index=False)
        paths.append(path)
    return paths


def _run_with_restart(spark, feed, scratch_dir, job):
    """Run ``job`` on the first half of the files, then again after the rest arrive."""
    src = f"{scratch_dir}/feed"
    paths = _split(feed, src)
    for p in paths[:2]:
        os.rename(p + ".tmp", p)
    job(spark, src, f"{scratch_dir}/out", 1)
    for p in paths[2:]:
        os.rename(p + ".tmp", p)
    return job(spark, src, f"{scratch_dir}/out", 1)


def _completed_first(feed: pd.DataFrame) -> pd.DataFrame:
    good = classified(feed)
    good = good[good.reason.isna() & (good.event_type == "trip_completed")].copy()
    good["trip_uid"] = good.payload.map(lambda p: json.loads(p)["trip_uid"])
    obj = good.payload.map(json.loads)
    good["pickup"] = pd.to_datetime(obj.map(lambda o: o["lpep_pickup_datetime"]))
    good["zone"] = obj.map(lambda o: o.get("PULocationID"))
    return good.sort_values("message_id").groupby("trip_uid").head(1)


@pytest.mark.parametrize("which", ["feed", "odd_feed"])
def test_ingest_restart_keeps_every_row_once(spark, which, request, scratch_dir):
    feed = request.getfixturevalue(which)
    curated = _run_with_restart(spark, feed, scratch_dir, J.ingest_trip_feed).read().toPandas()
    quarantine = spark.read.parquet(f"{scratch_dir}/out/quarantine").toPandas()
    assert sorted(curated.message_id) == sorted(originals(feed).message_id)
    expected = classified(feed)
    assert dict(zip(quarantine.message_id, quarantine.reason)) == dict(
        zip(expected[expected.reason.notna()].message_id,
            expected[expected.reason.notna()].reason))


def test_daily_folders_hold_each_trip_once(spark, feed, scratch_dir):
    back = _run_with_restart(spark, feed, scratch_dir, J.trips_to_daily_folders).read().toPandas()
    assert sorted(back.message_id) == sorted(originals(feed).message_id)
    assert (pd.to_datetime(back.pickup_date) == back.lpep_pickup_datetime.dt.normalize()).all()


@pytest.mark.parametrize("which", ["feed", "odd_feed"])
def test_upsert_restart_equals_the_plain_merge(spark, which, request, scratch_dir):
    feed = request.getfixturevalue(which)
    table = _run_with_restart(spark, feed, scratch_dir, J.upsert_current_trips)
    got = table.read().toPandas().set_index("trip_uid")
    want = current_trips(feed)
    assert set(got.index) == set(want.index)
    assert (got.loc[want.index, "message_id"] == want.message_id).all()
    assert (got.loc[want.index, "versions"] == want.versions).all()


def test_revenue_by_day_follows_the_winning_versions(spark, feed, scratch_dir):
    daily = _run_with_restart(spark, feed, scratch_dir, J.revenue_by_day_stream)
    got = daily.read().toPandas()
    got = got[got.trips > 0].set_index("pickup_date").sort_index()
    win = current_trips(feed)
    obj = win.payload.map(json.loads)
    frame = pd.DataFrame({
        "day": pd.to_datetime(obj.map(lambda o: o["lpep_pickup_datetime"])).dt.date,
        "total": obj.map(lambda o: o.get("total_amount")).astype(float),
        "tip": obj.map(lambda o: o.get("tip_amount")).astype(float)})
    want = frame.groupby("day").agg(trips=("total", "size"), revenue=("total", "sum"),
                                    tips=("tip", "sum"))
    assert list(got.index) == list(want.index)
    assert (got.trips.values == want.trips.values).all()
    assert np.allclose(got.revenue.values, want.revenue.values)
    assert np.allclose(got.tips.values, want.tips.values)


def test_daily_counts_match_first_completed_messages(spark, feed, scratch_dir):
    table = _run_with_restart(spark, feed, scratch_dir, J.daily_trip_counts_stream)
    got = table.read().toPandas().set_index("pickup_date").trip_count.sort_index()
    want = _completed_first(feed).pickup.dt.date.value_counts().sort_index()
    # Trips more than 7 days behind the newest earlier pick-up may be left out.
    assert set(got.index) <= set(want.index)
    assert (got <= want.loc[got.index]).all()
    assert got.sum() >= want.sum() * 0.99


def test_first_places_need_no_python_function_per_trip(spark, odd_dir):
    from tests.test_plans import _plan
    from tripmart.sources.feed import read_feed
    from tripmart.streaming.feed_stream import first_trip_places

    assert "Python" not in _plan(first_trip_places(read_feed(spark, f"{odd_dir}/trip_feed.parquet")))


@pytest.mark.parametrize("job", [J.hourly_zone_counts_stream, J.trips_to_daily_folders])
def test_written_rows_come_from_plans_that_adapt_to_their_size(spark, feed, scratch_dir, monkeypatch, job):
    """Cached rows keep the configured number of tasks, however few rows there are."""
    from tests.test_plans import _plan

    plans, add = [], CommittedFolder._add

    def seen(folder, rows, *args, **kwargs):
        plans.append(_plan(rows))
        add(folder, rows, *args, **kwargs)

    monkeypatch.setattr(CommittedFolder, "_add", seen)
    _run_with_restart(spark, feed, scratch_dir, job)
    assert plans and not any("InMemoryRelation" in plan for plan in plans)


def test_places_of_trips_are_forgotten_after_seven_days(spark, feed, scratch_dir):
    _run_with_restart(spark, feed, scratch_dir, J.daily_trip_counts_stream)
    places = CommittedFolder(spark, f"{scratch_dir}/out/_state/daily_trip_counts_places", J.TRIP_PLACES, "pickup_date")
    kept = places.read().toPandas()
    before_last = _completed_first(feed.sort_values("message_id").head(len(feed) * (PARTS - 1) // PARTS)).pickup.max()
    assert 0 < len(kept) < len(_completed_first(feed))
    assert kept.pickup_date.min() >= (before_last - pd.Timedelta(days=7)).date()


def test_published_windows_keep_their_trips(spark, feed, scratch_dir):
    """Made-up copies with smaller ids and another zone arrive after the windows of their trips are published."""
    first = _completed_first(feed)
    early = first[first.pickup < first.pickup.min() + pd.Timedelta(days=2)].head(20)
    moved = feed[feed.message_id.isin(early.message_id)].copy()
    moved["payload"] = [json.dumps(json.loads(p) | {"PULocationID": 263}) for p in moved.payload]
    moved["message_id"] = -1 - np.arange(len(moved))
    os.makedirs(f"{scratch_dir}/feed")
    results = []
    for i, part in enumerate([feed, moved]):
        part.to_parquet(f"{scratch_dir}/feed/trip_feed-{i}.parquet", index=False)
        table = J.hourly_zone_counts_stream(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out")
        results.append(sorted(map(str, table.read().collect())))
    assert results[0] and results[0] == results[1]


def _differing_copies(feed: pd.DataFrame) -> pd.DataFrame:
    """Made-up copies of completed messages with later ids and another zone."""
    good = classified(feed)
    copies = feed[good.reason.isna() & (good.event_type == "trip_completed")].head(60).copy()
    copies["payload"] = [json.dumps(json.loads(p) | {"PULocationID": 263}) for p in copies.payload]
    copies["message_id"] += int(feed.message_id.max())
    return pd.concat([feed, copies])


@pytest.mark.parametrize("turned", [False, True])
def test_trips_count_where_their_first_message_puts_them(spark, feed, scratch_dir, turned):
    """Also when the files with the first messages come last."""
    feed = _differing_copies(feed)
    if turned:
        os.makedirs(f"{scratch_dir}/feed")
        for i, part in enumerate(np.array_split(np.arange(len(feed)), 3)[::-1]):
            feed.iloc[part].to_parquet(f"{scratch_dir}/feed/trip_feed-{i}.parquet", index=False)
            J.zone_totals_stream(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out")
        table = J.zone_totals_stream(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out")
    else:
        table = _run_with_restart(spark, feed, scratch_dir, J.zone_totals_stream)
    want = _completed_first(feed).zone.value_counts(dropna=False)
    got = {r.PULocationID: r.trip_count for r in table.read().where("trip_count > 0").collect()}
    assert got == {None if pd.isna(zone) else int(zone): n for zone, n in want.items()}


def test_hourly_windows_are_published_once_and_never_change(spark, feed, scratch_dir):
    source = f"{scratch_dir}/feed"
    paths = _split(feed, source)
    published = []
    for path in paths:
        os.rename(path + ".tmp", path)
        table = J.hourly_zone_counts_stream(spark, source, f"{scratch_dir}/out", 1)
        published.append({(r.window_start, r.PULocationID): r.trip_count for r in table.read().collect()})
    rows = J.hourly_zone_counts_stream(spark, source, f"{scratch_dir}/out", 1, feed_ended=True).read().collect()
    last = {(r.window_start, r.PULocationID): r.trip_count for r in rows}
    assert len(rows) == len(last) and 0 < len(published[1]) < len(last)
    for before, after in zip(published, [*published[1:], last]):
        assert before.items() <= after.items()
    trips = _completed_first(feed)
    want = trips.groupby([trips.pickup.dt.floor("h"), "zone"], dropna=False).size()
    found = pd.Series({(start, float("nan") if zone is None else zone): n for (start, zone), n in last.items()})
    assert (found <= want.reindex(found.index)).all() and found.sum() >= 0.99 * want.sum()


def test_zone_leaderboard_counts_every_trip(spark, feed, scratch_dir):
    from tripmart.streaming.feed_stream import zone_leaderboard

    table = _run_with_restart(spark, feed, scratch_dir, J.zone_totals_stream)
    got = table.read().toPandas()
    want = _completed_first(feed).zone.value_counts(dropna=False)
    assert got.trip_count.sum() == want.sum()
    board = zone_leaderboard(table.read()).toPandas()
    ranks = want.rank(method="dense", ascending=False).astype(int)
    assert sorted(board.trip_count) == sorted(want[ranks <= 5])


def test_feed_health_by_hour(spark, feed, scratch_dir):
    table = _run_with_restart(spark, feed, scratch_dir, J.feed_health_stream)
    got = table.read().toPandas().set_index("window_start").sort_index()
    rows = classified(feed)
    rows["hour"] = rows.received_at.dt.floor("h")
    want = rows.groupby("hour").agg(message_count=("message_id", "size"),
                                    bad_count=("reason", lambda r: r.notna().sum()))
    assert list(got.index) == list(want.index)
    assert (got.message_count.values == want.message_count.values).all()
    assert (got.bad_count.values == want.bad_count.values).all()


def test_vehicle_sessions_split_on_gaps_over_thirty_minutes(spark, feed, scratch_dir):
    table = _run_with_restart(spark, feed, scratch_dir, J.vehicle_sessions_stream)
    got = table.read().toPandas()
    msgs = feed[feed.vehicle_key.notna()].sort_values(["vehicle_key", "received_at"])
    gap = msgs.groupby("vehicle_key").received_at.diff() > pd.Timedelta(minutes=30)
    msgs = msgs.assign(sid=gap.groupby(msgs.vehicle_key).cumsum())
    want = msgs.groupby(["vehicle_key", "sid"]).agg(
        session_start=("received_at", "min"), last=("received_at", "max"),
        message_count=("message_id", "size")).reset_index()
    assert len(got) == len(want)
    merged = want.merge(got, on=["vehicle_key", "session_start"], suffixes=("", "_got"))
    assert len(merged) == len(want)
    assert (merged.message_count == merged.message_count_got).all()
    assert (merged.session_end == merged["last"] + pd.Timedelta(minutes=30)).all()


def test_late_messages(spark, feed, scratch_dir):
    got = _run_with_restart(spark, feed, scratch_dir, J.flag_late_messages).read().toPandas()
    orig = originals(feed)
    orig = orig[orig.event_type == "trip_completed"].copy()
    drop = pd.to_datetime(orig.payload.map(lambda p: json.loads(p).get("lpep_dropoff_datetime")))
    late = orig[(drop.notna()) & (orig.received_at > drop + pd.Timedelta(hours=1))]
    assert sorted(got.message_id) == sorted(late.message_id)


@pytest.mark.parametrize("job", [
    J.ingest_trip_feed, J.trips_to_daily_folders, J.flag_late_messages, J.upsert_current_trips,
    J.revenue_by_day_stream, J.daily_trip_counts_stream, J.hourly_zone_counts_stream,
    J.zone_totals_stream, J.feed_health_stream, J.vehicle_sessions_stream])
def test_an_empty_feed_gives_empty_results(spark, feed, scratch_dir, job):
    os.makedirs(f"{scratch_dir}/feed")
    feed.head(0).to_parquet(f"{scratch_dir}/feed/trip_feed.parquet", index=False)
    assert job(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out").read().count() == 0


@pytest.mark.parametrize(("job", "stop"), [
    (J.trips_to_daily_folders, 4), (J.upsert_current_trips, 2), (J.upsert_current_trips, 4),
    (J.revenue_by_day_stream, 5), (J.vehicle_sessions_stream, 3)])
def test_a_stop_before_a_commit_loses_nothing(spark, feed, scratch_dir, monkeypatch, job, stop):
    """The files of a batch are written, but the stop comes before they count."""
    def rounded(table):
        # Sums of doubles depend on their order in the last digits.
        rows = table.read()
        return rows.select(*[F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes])

    whole = rounded(job(spark, str(data_root() / "sf0.001"), f"{scratch_dir}/whole"))
    source, commit, left = f"{scratch_dir}/feed", CommittedFolder._commit, [stop]
    for path in _split(feed, source):
        os.rename(path + ".tmp", path)

    def stopped(folder, state):
        left[0] -= 1
        if left[0] == 0:
            raise OSError("stopped")
        commit(folder, state)

    monkeypatch.setattr(CommittedFolder, "_commit", stopped)
    with pytest.raises(Exception, match="stopped"):
        job(spark, source, f"{scratch_dir}/out", 1)
    found = rounded(job(spark, source, f"{scratch_dir}/out", 1))
    assert found.exceptAll(whole).count() == whole.exceptAll(found).count() == 0
