"""Data quality jobs over raw deliveries: de-duplication, validation with a
quarantine, column profiles and physically implausible trips."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampType

from tripmart.functions.timestamps import seconds_between
from tripmart.operators.spread import spread_rows
from tripmart.plans.common import CURATED_TABLE, WINDOW_END, WINDOW_START, in_db
from tripmart.plans.warehouse import curate_trips
from tripmart.session import run_database
from tripmart.sinks import tables
from tripmart.sources.trips import (DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE,
                                    RAW_TRIP_COLUMNS, raw_trips, taxi_zones)

log = logging.getLogger(__name__)

# Grouping by whole records keeps those of a task in memory, some 250 bytes each.
RECORDS_PER_TASK = 250_000

DEDUPE_RAW_TRIPS_SQL = """
SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL
"""


def dedupe_raw_trips(raw: DataFrame) -> DataFrame:
    """One row per distinct record with the number of raw rows it stands for.

    NULL equals NULL and 0.0 equals -0.0 (Spark normalises floating grouping
    keys). Copies meet in one task, which holds one record for all of them.
    """
    return spread_rows(raw, RECORDS_PER_TASK, *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


# Validation rules, in the order they are checked.
QUARANTINE_REASONS = ("missing_pickup", "pickup_outside_window", "missing_dropoff",
                      "dropoff_before_pickup", "unknown_zone")

VALIDATE_TRIPS_SQL = """
SELECT t.*,
  CASE WHEN lpep_pickup_datetime IS NULL THEN 'missing_pickup'
       WHEN lpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
         OR lpep_pickup_datetime >= TIMESTAMP '2024-04-01 00:00:00' THEN 'pickup_outside_window'
       WHEN lpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
       WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'dropoff_before_pickup'
       WHEN PULocationID IS NULL OR DOLocationID IS NULL
         OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
         OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unknown_zone'
  END AS quarantine_reason
FROM taxi_trips t
"""


def validate_trips(raw: DataFrame, zones: DataFrame, start: str = WINDOW_START,
                   end: str = WINDOW_END) -> DataFrame:
    """Every raw row with ``quarantine_reason``: the first rule it breaks, or NULL.

    Amounts, vendors and distances are not judged.
    """
    ids = zones.select("LocationID")
    pu = ids.select(F.col("LocationID").alias("_pu_known"))
    do = ids.select(F.col("LocationID").alias("_do_known"))
    joined = (raw.join(pu, raw[PICKUP_ZONE] == pu["_pu_known"], "left")
              .join(do, raw[DROPOFF_ZONE] == do["_do_known"], "left"))
    p, d = F.col(PICKUP), F.col(DROPOFF)
    outside = ((p < F.lit(start).cast("timestamp_ntz")) | (p >= F.lit(end).cast("timestamp_ntz")))
    reason = (F.when(p.isNull(), "missing_pickup")
              .when(outside, "pickup_outside_window")
              .when(d.isNull(), "missing_dropoff")
              .when(d < p, "dropoff_before_pickup")
              .when(F.col("_pu_known").isNull() | F.col("_do_known").isNull(), "unknown_zone"))
    return joined.select(*raw.columns, reason.alias("quarantine_reason"))


def validate_and_route(raw: DataFrame, zones: DataFrame, curated_table: str,
                       quarantine_table: str) -> DataFrame:
    """Load rows that pass into the curated table, and the others, with their reason, into ``quarantine_table``.

    The curated table takes its vendor's rows, as in ``curate_trips``. Returns how
    many rows of this load have each reason (NULL = passed), of all vendors. They
    are counted while the curated rows are written.
    """
    checked, reason = validate_trips(raw, zones), F.col("quarantine_reason")
    seen = Observation()
    counted = checked.observe(seen, F.count_if(reason.isNull()).alias("passed"),
                              *[F.count_if(reason == name).alias(name) for name in QUARANTINE_REASONS])
    curate_trips(counted.where(reason.isNull()).drop("quarantine_reason"), curated_table)
    tables.append_table(checked.where(reason.isNotNull()), quarantine_table)
    rows = [(None if name == "passed" else name, n) for name, n in seen.get.items() if n]
    return raw.sparkSession.createDataFrame(rows, "quarantine_reason string, rows bigint")


def _normalised(df: DataFrame, name: str) -> F.Column:
    """Column value with -0.0 folded into 0.0 for floating types."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and exact distinct non-NULL values (0.0 and -0.0 are one).

    One aggregate per column, unioned: each branch reads only its own column
    from a columnar source, and its partial aggregate reduces every task to
    the column's distinct values before the shuffle. Putting all distinct
    counts in one aggregate would instead copy every row once per column.
    """
    parts = [df.select(_normalised(df, name).alias("v")).agg(
                 F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("v").isNull()).alias("null_count"),
                 F.count_distinct("v").alias("distinct_count"))
             for name in df.columns]
    return reduce(lambda a, b: a.unionByName(b), parts)


SPEED_OUTLIERS_SQL = """
WITH s AS (
  SELECT *, (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 3600e6 AS h
  FROM taxi_trips)
SELECT * EXCLUDE (h), CASE WHEN h > 0 THEN trip_distance / h END AS speed_mph
FROM s WHERE trip_distance > 500 OR (h > 0 AND trip_distance / h > 80)
"""


def speed_outliers(raw: DataFrame, max_distance: float = 500.0,
                   max_speed_mph: float = 80.0) -> DataFrame:
    """Trips longer than ``max_distance`` miles or faster than ``max_speed_mph`` on average."""
    hours = seconds_between(PICKUP, DROPOFF) / 3600.0
    speed = F.when(hours > 0, F.col("trip_distance") / hours)
    return (raw.withColumn("speed_mph", speed)
            .where((F.col("trip_distance") > max_distance)
                   | F.coalesce(F.col("speed_mph") > max_speed_mph, F.lit(False))))


# ---------------------------------------------------------------------------
# Runs on a data folder


def audit_copy(expected: DataFrame, stored: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Per date of ``ts``, how many records a stored copy lacks or has too often.

    Records are equal when all columns of ``expected`` are; NULL equals NULL and
    0.0 equals -0.0. Repeats count: a record expected twice and stored once is
    missing once. Instants are compared by their UTC wall clock. Rows without a
    date are one group.
    """
    def rows(df: DataFrame, n_expected: int, n_stored: int) -> DataFrame:
        instants = {f.name for f in df.schema.fields if f.dataType == TimestampType()}
        utc = F.lit("UTC")
        return df.select(*[F.convert_timezone(F.current_timezone(), utc, F.col(c).cast("timestamp_ntz"))
                           .alias(c) if c in instants else F.col(c) for c in expected.columns],
                         F.lit(n_expected).alias("_expected"), F.lit(n_stored).alias("_stored"))

    both = rows(expected, 1, 0).unionByName(rows(stored, 0, 1))
    counts = (spread_rows(both, RECORDS_PER_TASK, *expected.columns).groupBy(*expected.columns)
              .agg(F.sum("_expected").alias("_expected"), F.sum("_stored").alias("_stored")))
    more = F.col("_stored") - F.col("_expected")
    return counts.groupBy(F.to_date(ts).alias("pickup_date")).agg(
        F.sum("_expected").alias("expected_rows"), F.sum("_stored").alias("stored_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("surplus_rows"))


def run_dedupe_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_raw_trips(raw_trips(spark, data_dir))


def run_validate_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    db, raw, zones = run_database(spark), raw_trips(spark, data_dir), taxi_zones(spark, data_dir)
    counts = validate_and_route(raw, zones, in_db(db, CURATED_TABLE), in_db(db, "quarantined_trips"))
    log.info("rows by quarantine reason: %s", {r.quarantine_reason: r.rows for r in counts.collect()})
    return validate_trips(raw, zones)


def run_profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(raw_trips(spark, data_dir).select(*RAW_TRIP_COLUMNS))


def run_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_outliers(raw_trips(spark, data_dir))
