"""Reporting queries over raw trips: calendars, profiles, rankings and lookups.

Every query aggregates before it joins or ranks, so lookup joins and windows
only see aggregated rows. Lookup tables are broadcast only after a size check.
The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered under their own names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.functions.dates import calendar, day_range, month_text, parse_day
from tripmart.functions.timestamps import hour_start, seconds_between
from tripmart.operators.counting import count_by, daily_counts, share_of_total
from tripmart.operators.ranking import dense_rank_top, first_per_group
from tripmart.plans.common import FIRST_DAY, LAST_DAY, WINDOW_END, WINDOW_START
from tripmart.sources.trips import (CURATED_VENDOR, DROPOFF, DROPOFF_ZONE, PICKUP,
                                    PICKUP_ZONE, RAW_TRIP_COLUMNS, VENDOR, code_labels,
                                    raw_trips, taxi_zones, trip_codes)

ONE_DAY = dt.timedelta(days=1)


def _pickup_date() -> F.Column:
    return F.to_date(F.col(PICKUP))


def _in_window(start: str = WINDOW_START, end: str = WINDOW_END) -> F.Column:
    """Pick-up inside the half-open window of the loaded months."""
    return ((F.col(PICKUP) >= F.lit(start).cast("timestamp_ntz"))
            & (F.col(PICKUP) < F.lit(end).cast("timestamp_ntz")))


def _duration_seconds() -> F.Column:
    return seconds_between(PICKUP, DROPOFF)


def _plausible_duration() -> F.Column:
    """Both times present and 0 <= duration <= 24 hours."""
    d = _duration_seconds()
    return d.isNotNull() & (d >= 0) & (d <= 86400)


# ---------------------------------------------------------------------------
# Counts per date, hour, month and vendor

DAILY_COUNTS_BY_VENDOR_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, VendorID, count(*) AS trip_count
FROM taxi_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""


def daily_counts_by_vendor(raw: DataFrame) -> DataFrame:
    """Raw trips per pick-up date and vendor; NULL vendor is a group, strays included."""
    return count_by(raw.where(F.col(PICKUP).isNotNull()),
                    [_pickup_date().alias("pickup_date"), VENDOR], "trip_count")


HOURLY_TRIP_COUNTS_SQL = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS pickup_hour, count(*) AS trip_count
FROM taxi_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""


def hourly_trip_counts(raw: DataFrame) -> DataFrame:
    """Raw trips per clock hour of pick-up (zone-less); hours without trips have no row."""
    return count_by(raw.where(F.col(PICKUP).isNotNull()),
                    [hour_start(PICKUP).alias("pickup_hour")], "trip_count")


PICKUP_MONTH_COUNTS_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, VendorID, count(*) AS trip_count
FROM taxi_trips GROUP BY ALL
"""


def pickup_month_counts(raw: DataFrame) -> DataFrame:
    """Raw trips per pick-up month and vendor, NULL month and NULL vendor as groups."""
    return count_by(raw, [month_text(PICKUP).alias("pickup_month"), VENDOR], "trip_count")


DAILY_REVENUE_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total,
       sum(total_amount) AS revenue_total
FROM taxi_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""


def daily_revenue(raw: DataFrame) -> DataFrame:
    """Fares, tips and totals per pick-up date; negative amounts are summed as they are."""
    return (raw.where(F.col(PICKUP).isNotNull())
            .groupBy(_pickup_date().alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total"),
                 F.sum("tip_amount").alias("tip_total"),
                 F.sum("total_amount").alias("revenue_total")))


MONTHLY_SUMMARY_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, VendorID, count(*) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
       avg(passenger_count) AS avg_passengers
FROM taxi_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY ALL
"""


def monthly_summary(raw: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Per month and vendor: trips, revenue, average distance and average passengers."""
    return (raw.where(_in_window(start, end))
            .groupBy(month_text(PICKUP).alias("pickup_month"), VENDOR)
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg("passenger_count").alias("avg_passengers")))


WEEKDAY_HOUR_PROFILE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-03-31',
                                                     INTERVAL 1 DAY) AS t(d)),
per_weekday AS (SELECT isodow(day) AS weekday, count(*) AS n_days FROM days GROUP BY ALL),
grid AS (SELECT w AS weekday, h AS hour FROM range(1, 8) AS a(w), range(0, 24) AS b(h)),
counts AS (
  SELECT isodow(lpep_pickup_datetime) AS weekday, hour(lpep_pickup_datetime) AS hour,
         count(*) AS trips
  FROM taxi_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND lpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
  GROUP BY ALL)
SELECT CAST(g.weekday AS INTEGER) AS weekday, CAST(g.hour AS INTEGER) AS hour,
       coalesce(c.trips, 0) AS trips, coalesce(c.trips, 0) / p.n_days AS avg_trips_per_day
FROM grid g JOIN per_weekday p ON p.weekday = g.weekday
LEFT JOIN counts c ON c.weekday = g.weekday AND c.hour = g.hour
"""


def weekday_hour_profile(raw: DataFrame, start: str = WINDOW_START,
                         end: str = WINDOW_END) -> DataFrame:
    """Average trips per (weekday 1=Monday..7=Sunday, hour) over the window; all 168 cells."""
    spark = raw.sparkSession
    first = parse_day(start[:10])
    last = parse_day(end[:10]) - ONE_DAY
    counts = count_by(raw.where(_in_window(start, end)),
                      [(F.weekday(PICKUP) + 1).alias("weekday"),
                       F.hour(PICKUP).alias("hour")], "trips")
    days_per_weekday = (calendar(spark, first, last, "day")
                        .groupBy((F.weekday("day") + 1).alias("weekday"))
                        .agg(F.count(F.lit(1)).alias("n_days")))
    grid = spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    trips = F.coalesce(F.col("trips"), F.lit(0)).cast("bigint")
    return (grid.join(days_per_weekday, "weekday", "left")
            .join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour", trips.alias("trips"),
                    (trips / F.col("n_days")).alias("avg_trips_per_day")))


# ---------------------------------------------------------------------------
# Calendar series over a range of dates

ROLLING_SEVEN_DAY_COUNTS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS pickup_date FROM generate_series(DATE '2023-12-26',
                                                             DATE '2024-03-31',
                                                             INTERVAL 1 DAY) AS t(d)),
counts AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM taxi_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL),
filled AS (SELECT d.pickup_date, coalesce(c.trips, 0) AS trips
           FROM days d LEFT JOIN counts c USING (pickup_date))
SELECT pickup_date, trips,
       CAST(sum(trips) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS trips_7d
FROM filled QUALIFY pickup_date >= DATE '2024-01-01'
"""


def rolling_seven_day_counts(raw: DataFrame, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Daily trips and the trailing seven-day total, for every date of the range.

    The six days before the range are counted too, so the first totals are whole.
    """
    first, last = day_range(first, last)
    days = daily_counts(raw, _pickup_date(), first - 6 * ONE_DAY, last, "pickup_date", "trips")
    w = Window.orderBy("pickup_date").rowsBetween(-6, Window.currentRow)
    return (days.withColumn("trips_7d", F.sum("trips").over(w).cast("bigint"))
            .where(F.col("pickup_date") >= F.lit(first)))


CUMULATIVE_TRIP_COUNTS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS pickup_date FROM generate_series(DATE '2024-01-01',
                                                             DATE '2024-03-31',
                                                             INTERVAL 1 DAY) AS t(d)),
dated AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM taxi_trips
          WHERE lpep_pickup_datetime IS NOT NULL)
SELECT d.pickup_date,
       (SELECT count(*) FROM dated x WHERE x.pickup_date = d.pickup_date) AS trips,
       (SELECT count(*) FROM dated x WHERE x.pickup_date <= d.pickup_date) AS cumulative_trips
FROM days d
"""


def cumulative_trip_counts(raw: DataFrame, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Trips per date of the range and the running total since the first recorded pick-up.

    Pick-ups before the range are folded into one bucket on the day before it,
    so one aggregate and a running sum over the (range-bounded) calendar give
    every total; no trip is joined to more than one day.
    """
    first, last = day_range(first, last)
    before = first - ONE_DAY
    bucket = F.greatest(_pickup_date(), F.lit(before))
    counts = (raw.where(F.col(PICKUP).isNotNull() & (_pickup_date() <= F.lit(last)))
              .groupBy(bucket.alias("pickup_date")).agg(F.count(F.lit(1)).alias("n")))
    days = calendar(raw.sparkSession, before, last, "pickup_date")
    w = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (days.join(counts, "pickup_date", "left")
            .select("pickup_date", n.alias("trips"),
                    F.sum(n).over(w).cast("bigint").alias("cumulative_trips"))
            .where(F.col("pickup_date") >= F.lit(first)))


DAY_OVER_DAY_CHANGE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS pickup_date FROM generate_series(DATE '2023-12-31',
                                                             DATE '2024-03-31',
                                                             INTERVAL 1 DAY) AS t(d)),
counts AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM taxi_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL),
filled AS (SELECT d.pickup_date, coalesce(c.trips, 0) AS trips
           FROM days d LEFT JOIN counts c USING (pickup_date)),
lagged AS (SELECT pickup_date, trips, lag(trips) OVER (ORDER BY pickup_date) AS previous_trips
           FROM filled)
SELECT pickup_date, trips, previous_trips, trips - previous_trips AS change,
       CASE WHEN previous_trips = 0 THEN NULL
            ELSE (trips - previous_trips) / previous_trips END AS pct_change
FROM lagged WHERE pickup_date >= DATE '2024-01-01'
"""


def day_over_day_change(raw: DataFrame, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Each date's trips against the calendar day before (also when that lies before the range)."""
    first, last = day_range(first, last)
    days = daily_counts(raw, _pickup_date(), first - ONE_DAY, last, "pickup_date", "trips")
    prev = F.lag("trips").over(Window.orderBy("pickup_date"))
    change = F.col("trips") - F.col("previous_trips")
    return (days.withColumn("previous_trips", prev)
            .where(F.col("pickup_date") >= F.lit(first))
            .select("pickup_date", "trips", "previous_trips", change.alias("change"),
                    F.when(F.col("previous_trips") != 0,
                           change / F.col("previous_trips")).alias("pct_change")))


ANOMALOUS_DAYS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS pickup_date FROM generate_series(DATE '2024-01-01',
                                                             DATE '2024-03-31',
                                                             INTERVAL 1 DAY) AS t(d)),
counts AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM taxi_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL),
filled AS (SELECT d.pickup_date, coalesce(c.trips, 0) AS trips
           FROM days d LEFT JOIN counts c USING (pickup_date)),
scored AS (SELECT pickup_date, trips, avg(trips) OVER () AS m, stddev_pop(trips) OVER () AS s
           FROM filled)
SELECT pickup_date, trips, (trips - m) / s AS z_score
FROM scored WHERE s > 0 AND abs((trips - m) / s) > 2.5
"""


def anomalous_days(raw: DataFrame, first=FIRST_DAY, last=LAST_DAY,
                   threshold: float = 2.5) -> DataFrame:
    """Dates whose count is more than ``threshold`` population standard deviations from the mean."""
    first, last = day_range(first, last)
    days = daily_counts(raw, _pickup_date(), first, last, "pickup_date", "trips")
    everything = Window.partitionBy()
    scored = (days.withColumn("_mean", F.avg("trips").over(everything))
              .withColumn("_sd", F.stddev_pop("trips").over(everything)))
    z = (F.col("trips") - F.col("_mean")) / F.col("_sd")
    return (scored.where((F.col("_sd") > 0) & (F.abs(z) > F.lit(threshold)))
            .select("pickup_date", "trips", z.alias("z_score")))


ZONE_RANK_MOVEMENT_SQL = """
WITH counts AS (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips
  FROM taxi_trips
  WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY ALL),
ranked AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY pickup_date ORDER BY trips DESC)
                          AS INTEGER) AS rank FROM counts)
SELECT r.pickup_date, r.PULocationID, r.trips, r.rank, p.rank AS previous_rank,
       p.rank - r.rank AS movement
FROM ranked r LEFT JOIN ranked p
  ON p.PULocationID IS NOT DISTINCT FROM r.PULocationID
 AND p.pickup_date = r.pickup_date - INTERVAL 1 DAY
WHERE r.rank <= 10 AND r.pickup_date >= DATE '2024-01-02'
"""


def zone_rank_movement(raw: DataFrame, first="2024-01-02", last=LAST_DAY,
                       top: int = 10) -> DataFrame:
    """Daily dense ranks of pick-up zones, and how far each top zone moved since the day before."""
    first, last = day_range(first, last)
    d = _pickup_date()
    counts = count_by(raw.where(d.between(F.lit(first - ONE_DAY), F.lit(last))),
                      [d.alias("pickup_date"), PICKUP_ZONE], "trips")
    ranked = counts.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("pickup_date").orderBy(F.col("trips").desc())).cast("int"))
    w = Window.partitionBy(PICKUP_ZONE).orderBy("pickup_date")
    day_before = F.lag("pickup_date").over(w) == F.date_sub("pickup_date", 1)
    return (ranked.withColumn("previous_rank", F.when(day_before, F.lag("rank").over(w)))
            .withColumn("movement", F.col("previous_rank") - F.col("rank"))
            .where((F.col("rank") <= top) & (F.col("pickup_date") >= F.lit(first)))
            .select("pickup_date", PICKUP_ZONE, "trips", "rank", "previous_rank", "movement"))


# ---------------------------------------------------------------------------
# Zones

BUSIEST_HOUR_PER_ZONE_SQL = """
WITH c AS (SELECT PULocationID, CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour,
                  count(*) AS trips
           FROM taxi_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT PULocationID, hour, trips FROM c
QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour) = 1
"""


def busiest_hour_per_zone(raw: DataFrame) -> DataFrame:
    """Per pick-up zone, the hour of day with most pick-ups (smallest hour on a tie)."""
    counts = count_by(raw.where(F.col(PICKUP).isNotNull()),
                      [PICKUP_ZONE, F.hour(PICKUP).alias("hour")], "trips")
    return first_per_group(counts, [PICKUP_ZONE], [F.col("trips").desc(), F.col("hour")])


FIRST_LAST_TRIP_PER_ZONE_SQL = """
SELECT PULocationID, count(*) AS trips, min(lpep_pickup_datetime) AS first_pickup,
       max(lpep_pickup_datetime) AS last_pickup
FROM taxi_trips GROUP BY ALL
"""


def first_last_trip_per_zone(raw: DataFrame) -> DataFrame:
    return raw.groupBy(PICKUP_ZONE).agg(F.count(F.lit(1)).alias("trips"),
                                        F.min(PICKUP).alias("first_pickup"),
                                        F.max(PICKUP).alias("last_pickup"))


ZONE_PAIR_FLOWS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trip_count, avg(trip_distance) AS avg_distance
FROM taxi_trips GROUP BY ALL
"""


def zone_pair_flows(raw: DataFrame) -> DataFrame:
    """The origin-destination matrix: trips and mean distance per zone pair."""
    return raw.groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("trip_distance").alias("avg_distance"))


TRIP_DURATION_STATS_BY_ZONE_SQL = """
WITH d AS (SELECT PULocationID,
                  epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) AS us
           FROM taxi_trips)
SELECT PULocationID, count(*) AS trips, avg(us / 60e6) AS avg_minutes,
       min(us / 60e6) AS min_minutes, max(us / 60e6) AS max_minutes
FROM d WHERE us BETWEEN 0 AND 86400000000 GROUP BY ALL
"""


def trip_duration_stats_by_zone(raw: DataFrame) -> DataFrame:
    """Trip length in minutes per pick-up zone over trips lasting 0 to 24 hours."""
    minutes = _duration_seconds() / 60.0
    return (raw.where(_plausible_duration()).select(PICKUP_ZONE, minutes.alias("m"))
            .groupBy(PICKUP_ZONE).agg(F.count(F.lit(1)).alias("trips"),
                                      F.avg("m").alias("avg_minutes"),
                                      F.min("m").alias("min_minutes"),
                                      F.max("m").alias("max_minutes")))


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER () AS share
FROM taxi_trips GROUP BY ALL
"""


def passenger_count_distribution(raw: DataFrame) -> DataFrame:
    counts = count_by(raw, ["passenger_count"], "trip_count")
    return counts.withColumn("share", share_of_total("trip_count"))


TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM taxi_trips WHERE fare_amount > 0 GROUP BY ALL
"""


def tip_rate_by_payment_type(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("fare_amount") > 0).groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
                 (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate")))


# ---------------------------------------------------------------------------
# Lookups: zones and code labels


def _zones(zones: DataFrame) -> DataFrame:
    return zones.select("LocationID", "Borough", "Zone")


BOROUGH_DAILY_COUNTS_SQL = """
SELECT CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date, z.Borough AS borough,
       count(*) AS trip_count
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
WHERE t.lpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""


def borough_daily_counts(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pick-up date and pick-up borough; unknown zone ids fall in a NULL borough."""
    per_zone = count_by(raw.where(F.col(PICKUP).isNotNull()),
                        [_pickup_date().alias("pickup_date"), PICKUP_ZONE], "n")
    z = _zones(zones)
    return (per_zone.join(z, per_zone[PICKUP_ZONE] == z["LocationID"], "left")
            .groupBy("pickup_date", F.col("Borough").alias("borough"))
            .agg(F.sum("n").cast("bigint").alias("trip_count")))


TOP_ROUTES_PER_BOROUGH_SQL = """
WITH r AS (
  SELECT z.Borough AS borough, t.PULocationID, t.DOLocationID, count(*) AS trip_count
  FROM taxi_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY borough ORDER BY trip_count DESC) AS INTEGER)
          AS rank
FROM r QUALIFY rank <= 3
"""


def top_routes_per_borough(raw: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """Per pick-up borough, the routes in the top ``n`` dense ranks by trips."""
    routes = count_by(raw, [PICKUP_ZONE, DROPOFF_ZONE], "trip_count")
    z = _zones(zones)
    with_borough = (routes.join(z, routes[PICKUP_ZONE] == z["LocationID"], "left")
                    .select(F.col("Borough").alias("borough"), PICKUP_ZONE, DROPOFF_ZONE,
                            "trip_count"))
    return dense_rank_top(with_borough, "trip_count", n, partition_by=["borough"])


def trips_with_zone_names(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Every raw trip with borough and zone names of both ends; rows are never dropped."""
    z = _zones(zones)
    pu = z.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pickup_borough"),
                  F.col("Zone").alias("pickup_zone"))
    do = z.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("dropoff_borough"),
                  F.col("Zone").alias("dropoff_zone"))
    return (raw.join(pu, raw[PICKUP_ZONE] == pu["_pu"], "left")
            .join(do, raw[DROPOFF_ZONE] == do["_do"], "left")
            .select(*RAW_TRIP_COLUMNS, "pickup_borough", "pickup_zone", "dropoff_borough",
                    "dropoff_zone"))


TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT t.*, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM taxi_trips t
LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
"""

UNKNOWN_ZONE_TRIPS_SQL = """
WITH roles AS (
  SELECT 'pickup' AS role, PULocationID AS location_id FROM taxi_trips
  UNION ALL SELECT 'dropoff', DOLocationID FROM taxi_trips)
SELECT role, location_id, count(*) AS trip_count FROM roles
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY ALL
"""


def unknown_zone_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (role, zone id) whose id is NULL or missing from the zone lookup.

    Both roles are counted first, so only the per-id counts meet the lookup.
    """
    roles = raw.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col(PICKUP_ZONE).alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col(DROPOFF_ZONE).alias("location_id")),
    )).alias("r")).select("r.role", "r.location_id")
    counts = count_by(roles, ["role", "location_id"], "trip_count")
    known = _zones(zones).select("LocationID")
    return counts.join(known, counts["location_id"] == known["LocationID"], "left_anti")


TRIPS_PER_VENDOR_LABELLED_SQL = """
WITH labels AS (SELECT code, min(label) AS label FROM trip_codes
                WHERE code_set = 'VendorID' GROUP BY code)
SELECT t.VendorID, l.label AS vendor_label, count(*) AS trip_count,
       coalesce(t.VendorID = 2, false) AS curated
FROM taxi_trips t LEFT JOIN labels l ON l.code = t.VendorID GROUP BY ALL
"""


def trips_per_vendor_labelled(raw: DataFrame, codes: DataFrame,
                              vendor: int = CURATED_VENDOR) -> DataFrame:
    """Trips per meter vendor with its label; ``curated`` marks the vendor the warehouse keeps."""
    counts = count_by(raw, [VENDOR], "trip_count")
    labels = code_labels(codes, "VendorID")
    return (counts.join(labels, counts[VENDOR].cast("bigint") == labels["code"], "left")
            .select(VENDOR, F.col("label").alias("vendor_label"), "trip_count",
                    F.coalesce(F.col(VENDOR) == F.lit(vendor), F.lit(False)).alias("curated")))


PAYMENT_MIX_MONTHLY_SQL = """
WITH labels AS (SELECT code, min(label) AS label FROM trip_codes
                WHERE code_set = 'payment_type' GROUP BY code),
c AS (SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, payment_type,
             count(*) AS trip_count
      FROM taxi_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT c.pickup_month, c.payment_type, l.label AS payment_label, c.trip_count,
       c.trip_count / sum(c.trip_count) OVER (PARTITION BY c.pickup_month) AS share
FROM c LEFT JOIN labels l ON l.code = c.payment_type
"""


def payment_mix_monthly(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Share of trips per labelled payment type within each pick-up month."""
    counts = count_by(raw.where(F.col(PICKUP).isNotNull()),
                      [month_text(PICKUP).alias("pickup_month"), "payment_type"], "trip_count")
    labels = code_labels(codes, "payment_type")
    return (counts.join(labels, counts["payment_type"] == labels["code"], "left")
            .select("pickup_month", "payment_type", F.col("label").alias("payment_label"),
                    "trip_count", share_of_total("trip_count", ["pickup_month"]).alias("share")))


# ---------------------------------------------------------------------------
# Runs on a data folder


def run_daily_counts_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts_by_vendor(raw_trips(spark, data_dir))


def run_hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_trip_counts(raw_trips(spark, data_dir))


def run_pickup_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_month_counts(raw_trips(spark, data_dir))


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(raw_trips(spark, data_dir))


def run_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_summary(raw_trips(spark, data_dir))


def run_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_profile(raw_trips(spark, data_dir))


def run_rolling_seven_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_seven_day_counts(raw_trips(spark, data_dir))


def run_cumulative_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_trip_counts(raw_trips(spark, data_dir))


def run_day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_over_day_change(raw_trips(spark, data_dir))


def run_anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalous_days(raw_trips(spark, data_dir))


def run_zone_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_rank_movement(raw_trips(spark, data_dir))


def run_busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_hour_per_zone(raw_trips(spark, data_dir))


def run_first_last_trip_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_last_trip_per_zone(raw_trips(spark, data_dir))


def run_zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_flows(raw_trips(spark, data_dir))


def run_trip_duration_stats_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_stats_by_zone(raw_trips(spark, data_dir))


def run_passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_count_distribution(raw_trips(spark, data_dir))


def run_tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_payment_type(raw_trips(spark, data_dir))


def run_borough_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_daily_counts(raw_trips(spark, data_dir), taxi_zones(spark, data_dir))


def run_top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes_per_borough(raw_trips(spark, data_dir), taxi_zones(spark, data_dir))


def run_trips_with_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_with_zone_names(raw_trips(spark, data_dir), taxi_zones(spark, data_dir))


def run_unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_zone_trips(raw_trips(spark, data_dir), taxi_zones(spark, data_dir))


def run_trips_per_vendor_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_per_vendor_labelled(raw_trips(spark, data_dir), trip_codes(spark, data_dir))


def run_payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix_monthly(raw_trips(spark, data_dir), trip_codes(spark, data_dir))
