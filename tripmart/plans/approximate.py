"""Approximate statistics and sampling for quick exploration.

Sketches (quantile summaries, HyperLogLog++) run as partial aggregates, so a
hot group never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.functions.dates import month_text
from tripmart.functions.timestamps import seconds_between
from tripmart.operators.counting import count_by
from tripmart.sources.trips import (DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, raw_trips)

# Rank error of the quantile summaries is about 1 / QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_fare_percentiles(raw: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile fare per pick-up month; each is a fare of the group."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (raw.where(F.col(PICKUP).isNotNull())
            .groupBy(month_text(PICKUP).alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("pickup_month", "trips", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_routes_daily(raw: DataFrame) -> DataFrame:
    """Estimated distinct (pick-up zone, drop-off zone) routes per pick-up date."""
    routes = raw.where(F.col(PICKUP).isNotNull() & F.col(PICKUP_ZONE).isNotNull()
                       & F.col(DROPOFF_ZONE).isNotNull())
    return (routes.groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.approx_count_distinct(F.struct(PICKUP_ZONE, DROPOFF_ZONE), DISTINCT_RSD)
                 .alias("distinct_routes")))


HEAVY_HITTER_ZONES_SQL = """
SELECT PULocationID, count(*) AS est_trips FROM taxi_trips GROUP BY ALL
HAVING count(*) >= 0.05 * (SELECT count(*) FROM taxi_trips)
"""


def heavy_hitter_zones(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Pick-up zones holding at least ``share`` of all trips.

    Counts per zone are exact: the partial aggregate already reduces each task
    to one row per zone, so no sketch is needed. The total is the sum of the
    per-zone counts, so the trips are scanned once; the window over it sees
    one row per zone.
    """
    counts = count_by(raw, [PICKUP_ZONE], "est_trips")
    total = F.sum("est_trips").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("est_trips") >= F.lit(share) * F.col("_total"))
            .drop("_total"))


def sampled_trips(raw: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each row kept independently with probability ``fraction``; same seed and files, same rows.

    The draw depends on the row's place in its file, so it is the same however
    the files are split into tasks. ``raw`` is a scan of files.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return raw.where(F.pmod(draw, F.lit(10**9)) < F.lit(int(fraction * 10**9)))


def approx_duration_median_by_zone(raw: DataFrame) -> DataFrame:
    """Trips and approximate median duration in minutes per pick-up zone (0 to 24 hour trips)."""
    secs = seconds_between(PICKUP, DROPOFF)
    plausible = raw.where(secs.isNotNull() & (secs >= 0) & (secs <= 86400))
    return (plausible.select(PICKUP_ZONE, (secs / 60.0).alias("m"))
            .groupBy(PICKUP_ZONE)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx("m", 0.5, QUANTILE_ACCURACY).alias("median_minutes")))


def run_approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_fare_percentiles(raw_trips(spark, data_dir))


def run_approx_distinct_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_routes_daily(raw_trips(spark, data_dir))


def run_heavy_hitter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_zones(raw_trips(spark, data_dir))


def run_sampled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_trips(raw_trips(spark, data_dir))


def run_approx_duration_median_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_median_by_zone(raw_trips(spark, data_dir))
