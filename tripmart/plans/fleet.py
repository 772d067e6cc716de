"""What the vehicles do between and during trips: peaks of trips under way, and empty runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.functions.dates import calendar, day_range
from tripmart.functions.timestamps import whole_seconds_between
from tripmart.operators.sequences import with_neighbours
from tripmart.plans.common import FIRST_DAY, LAST_DAY
from tripmart.sources.feed import parse_trip_feed, read_feed
from tripmart.sources.files import dataset_path
from tripmart.sources.trips import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, raw_trips

# Longer trips are taken for meters that were never stopped.
LONGEST_TRIP = dt.timedelta(hours=24)

PEAK_TRIPS_UNDER_WAY_SQL = """
WITH trips AS (
    SELECT lpep_pickup_datetime AS p, lpep_dropoff_datetime AS d FROM taxi_trips
    WHERE lpep_dropoff_datetime > lpep_pickup_datetime
      AND lpep_dropoff_datetime <= lpep_pickup_datetime + INTERVAL 24 HOUR),
instants AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY))
                AS TIMESTAMP) AS t
    UNION SELECT p FROM trips WHERE p >= '2024-01-01' AND p < '2024-04-01'),
levels AS (
    SELECT t, CAST(t AS DATE) AS trip_date, count(p) AS n
    FROM instants LEFT JOIN trips ON p <= t AND d > t GROUP BY t),
peaks AS (SELECT *, max(n) OVER (PARTITION BY trip_date) AS peak_trips FROM levels)
SELECT trip_date, peak_trips, min(CASE WHEN n > 0 THEN t END) AS peak_at
FROM peaks WHERE n = peak_trips GROUP BY trip_date, peak_trips
"""


def peak_trips_under_way(raw: DataFrame, first: str | dt.date = FIRST_DAY,
                         last: str | dt.date = LAST_DAY) -> DataFrame:
    """For each date of a range, the most trips under way at one instant and the first such instant.

    A trip is under way from its pick-up up to, but not at, its drop-off, past
    midnight too. A date without any has a peak of 0 and no instant.

    Starts and ends are first added up by instant, which leaves at most one
    row a second. A running sum then follows each date, on top of the trips
    that the dates before it left under way.
    """
    first, last = day_range(first, last)
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (first, last + dt.timedelta(days=1)))
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    trips = raw.where((dropoff > pickup) & (dropoff <= pickup + F.lit(LONGEST_TRIP)) & (dropoff > start)
                      & (pickup > start - F.lit(LONGEST_TRIP)) & (pickup < end))
    events = trips.select(F.explode(F.array(
        F.struct(F.greatest(pickup, start).alias("at"), F.lit(1).alias("step")),
        F.struct(dropoff.alias("at"), F.lit(-1).alias("step")))).alias("event")).select("event.*")
    midnights = calendar(raw.sparkSession, first, last).select(
        F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("step"))
    steps = (events.where(F.col("at") < end).unionByName(midnights)
             .groupBy("at").agg(F.sum("step").alias("step")).withColumn("trip_date", F.to_date("at")))
    # One row a date: what all dates before it left under way.
    earlier = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = (steps.groupBy("trip_date").agg(F.sum("step").alias("step")).select(
        "trip_date", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("carried")))
    so_far = F.sum("step").over(Window.partitionBy("trip_date").orderBy("at"))
    levels = steps.withColumn("level", so_far).join(carried, "trip_date").select(
        "trip_date", "at", (F.col("level") + F.col("carried")).alias("level"))
    peaks = levels.groupBy("trip_date").agg(F.max("level").alias("peak_trips"), F.min_by(
        "at", F.struct(-F.col("level"), "at")).alias("peak_at"))
    return peaks.withColumn("peak_at", F.when(F.col("peak_trips") > 0, F.col("peak_at")))


def completed_trips(feed: DataFrame) -> DataFrame:
    """One typed row per trip of the feed: its first ``trip_completed`` message by message id."""
    done = parse_trip_feed(feed).where(F.col("event_type") == "trip_completed")
    return (done.groupBy("trip_uid").agg(F.min_by(F.struct(*done.columns), "message_id").alias("trip"))
            .select("trip.*"))


def vehicle_empty_runs(feed: DataFrame) -> DataFrame:
    """Each trip with its vehicle's trip before it, the seconds between them and the way to the new fare.

    ``empty_seconds`` is negative where trips overlap. A vehicle's trips stand
    by pick-up, then drop-off (NULL last), then trip id. Trips without a
    vehicle are left out.
    """
    trips = completed_trips(feed).where(F.col("vehicle_key").isNotNull())
    dropoff = F.col(DROPOFF)
    linked = with_neighbours(trips, "vehicle_key", F.to_date(PICKUP),
                             [F.col(PICKUP), dropoff.isNull(), dropoff, F.col("trip_uid")],
                             ["trip_uid", DROPOFF, DROPOFF_ZONE])
    from_zone, to_zone = F.col(f"previous.{DROPOFF_ZONE}"), F.col(PICKUP_ZONE)
    return linked.select(
        "vehicle_key", "trip_uid", PICKUP, F.col("previous.trip_uid").alias("previous_trip_uid"),
        whole_seconds_between(f"previous.{DROPOFF}", PICKUP).alias("empty_seconds"),
        from_zone.alias("from_zone"), to_zone.alias("to_zone"), (from_zone != to_zone).alias("changed_zone"))


def run_peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_trips_under_way(raw_trips(spark, data_dir))


def run_vehicle_empty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_empty_runs(read_feed(spark, dataset_path(data_dir, "trip_feed")))
