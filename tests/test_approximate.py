"""Approximate statistics within their stated error, and reproducible sampling."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tripmart.plans import approximate as X


@pytest.fixture(scope="module")
def trips(odd_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{odd_dir}/taxi_trips.parquet")


def _rank_ok(values: pd.Series, got: float, q: float) -> bool:
    """``got`` occurs in ``values`` at an ascending rank within 1% of ceil(q * n)."""
    v = np.sort(values.to_numpy())
    n = len(v)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    lo, hi = np.searchsorted(v, got, "left") + 1, np.searchsorted(v, got, "right")
    return hi >= lo and lo <= target + slack and hi >= target - slack


def test_fare_percentiles_are_fares_near_the_exact_rank(spark, odd_dir, trips):
    got = X.run_approx_fare_percentiles(spark, odd_dir).toPandas()
    t = trips[trips.lpep_pickup_datetime.notna()]
    month = t.lpep_pickup_datetime.dt.strftime("%Y-%m")
    for row in got.itertuples(index=False):
        fares = t.fare_amount[month == row.pickup_month]
        assert row.trips == len(fares)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(fares, value, q), (row.pickup_month, q)


def test_duration_medians_are_near_the_exact_rank(spark, odd_dir, trips):
    got = X.run_approx_duration_median_by_zone(spark, odd_dir).toPandas()
    secs = (trips.lpep_dropoff_datetime - trips.lpep_pickup_datetime).dt.total_seconds()
    ok = trips[secs.between(0, 86400)].assign(m=secs / 60.0)
    for row in got.itertuples(index=False):
        m = ok.m[ok.PULocationID == row.PULocationID]
        assert row.trips == len(m)
        assert _rank_ok(m, row.median_minutes, 0.5)


def test_distinct_routes_within_five_percent(spark, odd_dir, trips):
    got = X.run_approx_distinct_routes_daily(spark, odd_dir).toPandas().set_index("pickup_date")
    t = trips.dropna(subset=["lpep_pickup_datetime", "PULocationID", "DOLocationID"])
    exact = t.groupby(t.lpep_pickup_datetime.dt.date).apply(
        lambda g: len(set(zip(g.PULocationID, g.DOLocationID))))
    assert set(got.index) == set(exact.index)
    for day, n in exact.items():
        assert abs(got.loc[day, "distinct_routes"] - n) <= 0.05 * n


def test_heavy_hitters_respect_the_band(spark, odd_dir, trips):
    got = dict(X.run_heavy_hitter_zones(spark, odd_dir).toPandas().itertuples(index=False))
    counts = trips.PULocationID.value_counts(dropna=False)
    n = len(trips)
    for zone, c in counts.items():
        if c >= 0.051 * n:
            assert zone in got
        if c < 0.049 * n:
            assert zone not in got
    for zone, est in got.items():
        assert abs(est - counts[zone]) <= 0.001 * n


def test_sample_is_reproducible_and_sized(spark, odd_dir, trips):
    a = X.run_sampled_trips(spark, odd_dir)
    b = X.run_sampled_trips(spark, odd_dir)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    n = len(trips)
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_sample_does_not_depend_on_file_splits(spark, sf_small):
    first = sorted(map(str, X.run_sampled_trips(spark, sf_small).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert sorted(map(str, X.run_sampled_trips(spark, sf_small).collect())) == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
