"""Training data for demand forecasts: each zone's pick-ups per hour beside what was known before that hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.functions.dates import day_range
from tripmart.functions.timestamps import hour_start
from tripmart.plans.common import FIRST_DAY, LAST_DAY
from tripmart.sources.trips import PICKUP, PICKUP_ZONE, raw_trips, taxi_zones

WEEK_HOURS = 168

DEMAND_TRAINING_TABLE_SQL = """
WITH counts AS (
    SELECT PULocationID AS zone, date_trunc('hour', lpep_pickup_datetime) AS h, count(*) AS n
    FROM taxi_trips GROUP BY ALL),
hours AS (
    SELECT LocationID, unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00',
                                              INTERVAL 1 HOUR)) AS hour_start FROM taxi_zones),
weeks AS (
    SELECT LocationID, hour_start, sum(n) AS n FROM hours JOIN counts
    ON zone = LocationID AND h < hour_start AND h >= hour_start - INTERVAL 168 HOUR GROUP BY ALL)
SELECT LocationID, hour_start, coalesce(now.n, 0) AS trips, coalesce(hour.n, 0) AS previous_hour,
       coalesce(day.n, 0) AS previous_day, coalesce(week.n, 0) AS previous_week,
       coalesce(weeks.n, 0) / 168.0::DOUBLE AS week_mean
FROM hours LEFT JOIN weeks USING (LocationID, hour_start)
LEFT JOIN counts AS now ON now.zone = LocationID AND now.h = hour_start
LEFT JOIN counts AS hour ON hour.zone = LocationID AND hour.h = hour_start - INTERVAL 1 HOUR
LEFT JOIN counts AS day ON day.zone = LocationID AND day.h = hour_start - INTERVAL 24 HOUR
LEFT JOIN counts AS week ON week.zone = LocationID AND week.h = hour_start - INTERVAL 168 HOUR
"""


def demand_training_table(raw: DataFrame, zones: DataFrame, first: str | dt.date = FIRST_DAY,
                          last: str | dt.date = LAST_DAY) -> DataFrame:
    """One row per zone of the lookup and hour of the date range, also where nobody was picked up.

    ``trips`` is what a forecast should predict. All other columns look back from
    the hour's start only: the counts 1, 24 and 168 hours earlier and the mean of
    the 168 hours before. They count pick-ups before the range too.

    Trips are added up by zone and hour first, so the hours of a zone, which
    one task orders, are bounded by the length of the range.
    """
    first, last = day_range(first, last)
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (first, last + dt.timedelta(days=1)))
    hour, week = F.expr("INTERVAL 1 HOUR"), F.expr(f"INTERVAL {WEEK_HOURS} HOURS")
    counts = (raw.where((F.col(PICKUP) >= start - week) & (F.col(PICKUP) < end))
              .groupBy(F.col(PICKUP_ZONE).alias("LocationID"), hour_start(PICKUP).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("trips")))
    hours = zones.select("LocationID").distinct().select(
        "LocationID", F.explode(F.sequence(start - week, end - hour, hour)).alias("hour_start"))
    along = Window.partitionBy("LocationID").orderBy("hour_start")
    trips = F.col("trips")
    return (hours.join(counts, ["LocationID", "hour_start"], "left").fillna(0, ["trips"])
            .select("LocationID", "hour_start", "trips", F.lag(trips, 1).over(along).alias("previous_hour"),
                    F.lag(trips, 24).over(along).alias("previous_day"),
                    F.lag(trips, WEEK_HOURS).over(along).alias("previous_week"),
                    (F.sum(trips).over(along.rowsBetween(-WEEK_HOURS, -1)) / float(WEEK_HOURS)).alias("week_mean"))
            .where(F.col("hour_start") >= start))


def run_demand_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_training_table(raw_trips(spark, data_dir), taxi_zones(spark, data_dir))
