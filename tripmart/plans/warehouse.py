"""The warehouse's own jobs: load raw trips, count a business day, publish the
zone leaderboard, rebuild extracts, evolve tables and export reports."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.functions.dates import business_day, parse_day
from tripmart.functions.timestamps import (clock_text, convert_wall_clock_columns,
                                           wall_clock_to_instant)
from tripmart.operators.counting import count_by, count_rows
from tripmart.operators.ranking import dense_rank_top
from tripmart.plans.common import (BOROUGH_LEADERBOARD_TABLE, CURATED_TABLE, DAILY_SERIES_TABLE,
                                   EXTRACT_TABLE, LAST_RUN_DATE, LEADERBOARD_TABLE, SNAPSHOT_TABLE, STANDARD_RUN_DATE,
                                   in_db, run_clock)
from tripmart.session import run_database, run_folder
from tripmart.sinks import csv as csv_sink
from tripmart.sinks import tables
from tripmart.sources.files import preview, query_view, read_table_sql
from tripmart.sources.trips import (CURATED_VENDOR, DROPOFF, PICKUP, PICKUP_ZONE, VENDOR,
                                    curated_rows, raw_trips, taxi_zones, transaction_history)

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------
# Loading the curated table


def curated_table_rows(raw: DataFrame, vendor: int = CURATED_VENDOR,
                       time_zone: str = "UTC") -> DataFrame:
    """Rows of the curated table: one vendor, both trip times as instants, all columns kept.

    Nothing else is cleaned: repeats, bad times, unknown zones and negative
    amounts pass through, because the curated table is a faithful copy.
    """
    return curated_rows(raw, vendor).withColumns({
        PICKUP: wall_clock_to_instant(PICKUP, time_zone),
        DROPOFF: wall_clock_to_instant(DROPOFF, time_zone),
    })


def curate_trips(raw: DataFrame, table: str = CURATED_TABLE, vendor: int = CURATED_VENDOR,
                 time_zone: str = "UTC") -> None:
    """Append the curated rows of a raw delivery to ``table``, creating it if absent.

    A second run appends the same rows again; use ``curate_trips_by_day`` or
    the incremental load for reruns that must not duplicate.
    """
    tables.append_table(curated_table_rows(raw, vendor, time_zone), table)


def curate_trips_by_day(raw: DataFrame, table: str, vendor: int = CURATED_VENDOR,
                        time_zone: str = "UTC") -> None:
    """Load curated rows into a table partitioned by pick-up date.

    Reloading a delivery replaces the dates it holds; dates absent from the
    delivery are never rewritten.
    """
    rows = curated_rows(raw, vendor).withColumn("pickup_date", F.to_date(F.col(PICKUP)))
    rows = rows.withColumns({PICKUP: wall_clock_to_instant(PICKUP, time_zone),
                             DROPOFF: wall_clock_to_instant(DROPOFF, time_zone)})
    if tables.table_exists(raw.sparkSession, table):
        tables.overwrite_partitions(rows, table)
    else:
        tables.append_table(rows, table, partition_by=["pickup_date"])


COUNT_TABLE_ROWS_SQL = """
SELECT 'raw' AS dataset, count(*) AS row_count FROM taxi_trips
UNION ALL
SELECT 'curated', count(*) FROM taxi_trips WHERE VendorID = 2
"""


def count_table_rows(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Row counts of the raw data and of the curated table."""
    return (count_rows(raw).select(F.lit("raw").alias("dataset"), "row_count")
            .unionByName(count_rows(curated).select(F.lit("curated").alias("dataset"),
                                                    "row_count")))


# ---------------------------------------------------------------------------
# Daily count and leaderboard


# The standard run: run date 2024-01-16, clock pinned to its midnight.
DAILY_TRANSACTION_COUNT_SQL = """
SELECT '2024-01-15' AS transaction_date, count(*) AS total_transactions,
       '2024-01-16 00:00:00' AS calculated_at
FROM taxi_trips WHERE VendorID = 2 AND CAST(lpep_pickup_datetime AS DATE) = DATE '2024-01-15'
"""


def daily_transaction_count(trips: DataFrame, run_date: str | dt.date | None = None,
                            clock: dt.datetime | None = None, ts: str = PICKUP) -> DataFrame:
    """Trips picked up on the business day before ``run_date``, as one labelled row.

    Always exactly one row, with a zero count when nothing matches. The date is
    validated before any data is read.
    """
    day = business_day(parse_day(run_date, default_today=True))
    return (trips.where(F.to_date(F.col(ts)) == F.lit(day))
            .agg(F.lit(day.isoformat()).alias("transaction_date"),
                 F.count(F.lit(1)).alias("total_transactions"),
                 clock_text(clock).alias("calculated_at")))


def publish_daily_count(trips: DataFrame, table: str = DAILY_SERIES_TABLE,
                        run_date: str | dt.date | None = None,
                        clock: dt.datetime | None = None) -> None:
    """Append the business day's count to the daily series; a rerun appends a second row."""
    tables.append_table(daily_transaction_count(trips, run_date, clock), table,
                        tables.result_format(trips.sparkSession))


TOP_FIVE_PICKUP_ZONES_SQL = """
SELECT PULocationID AS taxi_zone_id,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank,
       '2024-01-16 00:00:00' AS calculated_at
FROM taxi_trips WHERE VendorID = 2 AND CAST(lpep_pickup_datetime AS DATE) < DATE '2024-01-15'
GROUP BY PULocationID QUALIFY rank <= 5
"""


def top_five_pickup_zones(trips: DataFrame, run_date: str | dt.date | None = None, n: int = 5,
                          clock: dt.datetime | None = None, ts: str = PICKUP,
                          key: str = PICKUP_ZONE) -> DataFrame:
    """Zones in the top ``n`` dense ranks by all trips picked up before the business day.

    Ties share a rank, so more than ``n`` rows can come back. The count is a
    partial + final aggregate; only the aggregated zones reach the ranking.
    """
    day = business_day(parse_day(run_date, default_today=True))
    counts = count_by(trips.where(F.to_date(F.col(ts)) < F.lit(day)), [key], "trip_count")
    return (dense_rank_top(counts, "trip_count", n)
            .select(F.col(key).alias("taxi_zone_id"), F.col("rank"),
                    clock_text(clock).alias("calculated_at")))


def publish_top_zones(trips: DataFrame, table: str = LEADERBOARD_TABLE,
                      run_date: str | dt.date | None = None, n: int = 5,
                      clock: dt.datetime | None = None) -> None:
    """Replace the leaderboard table; the previous one stays readable until the new one is written."""
    tables.replace_table(top_five_pickup_zones(trips, run_date, n, clock), table,
                         tables.result_format(trips.sparkSession))


# The run after the loaded months: run date 2024-04-01, clock pinned to its midnight.
ZONE_LEADERBOARD_BY_BOROUGH_SQL = """
SELECT Borough AS borough, PULocationID AS taxi_zone_id,
       CAST(dense_rank() OVER (PARTITION BY Borough ORDER BY count(*) DESC) AS INTEGER) AS rank,
       '2024-04-01 00:00:00' AS calculated_at
FROM taxi_trips LEFT JOIN taxi_zones ON LocationID = PULocationID
WHERE VendorID = 2 AND CAST(lpep_pickup_datetime AS DATE) < DATE '2024-03-31'
GROUP BY Borough, PULocationID QUALIFY rank <= 5
"""


def zone_leaderboard_by_borough(trips: DataFrame, zones: DataFrame,
                                run_date: str | dt.date | None = None, n: int = 5,
                                clock: dt.datetime | None = None) -> DataFrame:
    """Zones in the top ``n`` dense ranks of their borough by all trips before the business day.

    Zones without an entry in the lookup form one group. Ties share a rank, so
    a borough can have more than ``n`` rows.
    """
    day = business_day(parse_day(run_date, default_today=True))
    counts = count_by(trips.where(F.to_date(F.col(PICKUP)) < F.lit(day)), [PICKUP_ZONE], "trip_count")
    placed = counts.join(zones.select("LocationID", F.col("Borough").alias("borough")),
                         F.col(PICKUP_ZONE) == F.col("LocationID"), "left")
    return dense_rank_top(placed, "trip_count", n, partition_by=["borough"]).select(
        "borough", F.col(PICKUP_ZONE).alias("taxi_zone_id"), "rank",
        clock_text(clock).alias("calculated_at"))


def publish_borough_leaderboard(trips: DataFrame, zones: DataFrame, table: str = BOROUGH_LEADERBOARD_TABLE,
                                run_date: str | dt.date | None = None, n: int = 5,
                                clock: dt.datetime | None = None) -> None:
    """Replace the stored leaderboard by borough; the old one stays readable until then."""
    tables.replace_table(zone_leaderboard_by_borough(trips, zones, run_date, n, clock), table,
                         tables.result_format(trips.sparkSession))


ZONE_TRIP_COUNTS_SQL = """
SELECT PULocationID, count(*) AS trip_count FROM taxi_trips WHERE VendorID = 2 GROUP BY ALL
"""


def zone_trip_counts(trips: DataFrame) -> DataFrame:
    """Curated trips per pick-up zone over all time; NULL zone is its own group."""
    return count_by(trips, [PICKUP_ZONE], "trip_count")


# ---------------------------------------------------------------------------
# Extracts, snapshots and schema evolution


@dataclass
class ExtractResult:
    raw_rows: int
    ddl: str


def sample_extract_table(raw: DataFrame, table: str = EXTRACT_TABLE,
                         columns: tuple[str, ...] = (VENDOR, PICKUP, DROPOFF), n: int = 100,
                         provider: str = "parquet") -> ExtractResult:
    """Rebuild a small table of any ``n`` raw rows with the given columns.

    Reports the raw row count and the new table's definition.
    """
    spark = raw.sparkSession
    raw_rows = raw.count()
    log.info("raw rows: %d", raw_rows)
    tables.drop_table(spark, table, if_exists=True)
    tables.create_table_as(raw.select(*columns).limit(n), table, provider)
    return ExtractResult(raw_rows, tables.show_create_table(spark, table))


def snapshot_drop_column(raw: DataFrame, table: str = SNAPSHOT_TABLE, column: str = VENDOR,
                         provider: str = "parquet") -> tuple[str, str]:
    """Copy all raw rows into a new table, then drop ``column`` from it.

    Creation fails if the table exists. Returns the definition before and
    after the change.
    """
    spark = raw.sparkSession
    tables.create_table_as(raw, table, provider)
    before = tables.show_create_table(spark, table)
    tables.drop_column(spark, table, column, provider)
    return before, tables.show_create_table(spark, table)


# ---------------------------------------------------------------------------
# Reports


def latest_trips(raw: DataFrame, k: int = 10, vendor: int = CURATED_VENDOR) -> DataFrame:
    """The ``k`` trips of a vendor that ended last (NULL drop-offs last); a top-k, not a sort."""
    return curated_rows(raw, vendor).orderBy(F.col(DROPOFF).desc_nulls_last()).limit(k)


def latest_trips_report(raw: DataFrame, path: str, k: int = 10,
                        vendor: int = CURATED_VENDOR) -> None:
    csv_sink.export_csv(latest_trips(raw, k, vendor), path)


def daily_count_report(series: DataFrame, path: str) -> None:
    """Export the daily series in business-day order; every row is kept as stored."""
    csv_sink.export_csv_sorted(
        series.select("transaction_date", "total_transactions", "calculated_at"), path,
        ["transaction_date"])


def top_zones_report(leaderboard: DataFrame, path: str) -> None:
    """Export the leaderboard as exactly one CSV file (it is small by construction)."""
    csv_sink.export_csv_single(leaderboard, path)


# Answers "pick-up time of the vendor-2 trip that ended last" in SQL over a view.
LATEST_DROPOFF_SQL = """
SELECT lpep_pickup_datetime, lpep_dropoff_datetime
FROM IDENTIFIER(:view)
WHERE VendorID = :vendor AND lpep_dropoff_datetime IS NOT NULL
ORDER BY lpep_dropoff_datetime DESC
LIMIT 1
"""


def latest_dropoff_pickup(trips: DataFrame, vendor: int = CURATED_VENDOR) -> DataFrame:
    """Pick-up time of the vendor's trip with the greatest drop-off (DataFrame form)."""
    return (curated_rows(trips, vendor).where(F.col(DROPOFF).isNotNull())
            .orderBy(F.col(DROPOFF).desc()).limit(1).select(PICKUP, DROPOFF))


def latest_dropoff_pickup_sql(trips: DataFrame, view: str = "taxi_view",
                              vendor: int = CURATED_VENDOR) -> DataFrame:
    """The same question asked in SQL over a named view."""
    return query_view(trips, view, LATEST_DROPOFF_SQL, {"view": view, "vendor": vendor})


def latest_dropoff_pickup_both(trips: DataFrame, view: str = "taxi_view",
                               vendor: int = CURATED_VENDOR) -> DataFrame:
    """Ask through the DataFrame API and through SQL; both must give the same drop-off.

    Each form is a one-row top-k, so comparing them reads at most one row each.
    Returns the DataFrame form.
    """
    api = latest_dropoff_pickup(trips, vendor)
    sql = latest_dropoff_pickup_sql(trips, view, vendor)
    a, b = api.first(), sql.first()
    if (a is None) != (b is None) or (a is not None and a[DROPOFF] != b[DROPOFF]):
        raise AssertionError(f"DataFrame and SQL answers differ: {a} vs {b}")
    return api


# ---------------------------------------------------------------------------
# Runs on a data folder


def run_curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), CURATED_TABLE)
    curate_trips(raw_trips(spark, data_dir), table)
    return spark.table(table)


def run_curate_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), "curated_trips_by_day")
    raw = raw_trips(spark, data_dir)
    curate_trips_by_day(raw, table)
    curate_trips_by_day(raw, table)
    return spark.table(table)


def run_count_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), CURATED_TABLE)
    raw = raw_trips(spark, data_dir)
    curate_trips(raw, table)
    return count_table_rows(raw, spark.table(table))


def run_daily_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), DAILY_SERIES_TABLE)
    trips = curated_rows(raw_trips(spark, data_dir))
    publish_daily_count(trips, table, STANDARD_RUN_DATE, run_clock(STANDARD_RUN_DATE))
    return spark.table(table)


def run_top_five_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), LEADERBOARD_TABLE)
    trips = curated_rows(raw_trips(spark, data_dir))
    publish_top_zones(trips, table, STANDARD_RUN_DATE, 5, run_clock(STANDARD_RUN_DATE))
    return spark.table(table)


def run_zone_leaderboard_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), BOROUGH_LEADERBOARD_TABLE)
    publish_borough_leaderboard(curated_rows(raw_trips(spark, data_dir)), taxi_zones(spark, data_dir),
                                table, LAST_RUN_DATE, 5, run_clock(LAST_RUN_DATE))
    return spark.table(table)


def run_zone_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_trip_counts(curated_rows(raw_trips(spark, data_dir)))


def run_sample_extract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), EXTRACT_TABLE)
    sample_extract_table(raw_trips(spark, data_dir), table)
    return spark.table(table)


def run_snapshot_drop_vendor_column(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), SNAPSHOT_TABLE)
    snapshot_drop_column(raw_trips(spark, data_dir), table, VENDOR)
    return spark.table(table)


def run_show_table_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), SNAPSHOT_TABLE)
    before, after = snapshot_drop_column(raw_trips(spark, data_dir), table, VENDOR)
    return spark.createDataFrame([("before", before), ("after", after)],
                                 "stage string, createtab_stmt string")


def run_latest_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_trips(spark, data_dir)
    path = run_folder(spark, "latest_trips_report")
    latest_trips_report(raw, path)
    return csv_sink.read_csv(spark, path, raw.schema)


def run_daily_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), DAILY_SERIES_TABLE)
    tables.append_table(transaction_history(spark, data_dir), table, tables.result_format(spark))
    series = read_table_sql(spark, table)
    path = run_folder(spark, "daily_count_report")
    daily_count_report(series, path)
    return csv_sink.read_csv(spark, path, series.select(
        "transaction_date", "total_transactions", "calculated_at").schema)


def run_top_zones_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), LEADERBOARD_TABLE)
    publish_top_zones(curated_rows(raw_trips(spark, data_dir)), table, STANDARD_RUN_DATE, 5,
                      run_clock(STANDARD_RUN_DATE))
    board = read_table_sql(spark, table)
    path = run_folder(spark, "top_zones_report")
    top_zones_report(board, path)
    return csv_sink.read_csv(spark, path, board.schema)


def run_latest_dropoff_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_dropoff_pickup_both(raw_trips(spark, data_dir))


def run_export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = curated_table_rows(raw_trips(spark, data_dir))
    path = run_folder(spark, "export_trips_csv")
    csv_sink.export_csv(rows, path)
    return csv_sink.read_csv(spark, path, rows.schema)


def run_describe_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.describe_schema(raw_trips(spark, data_dir))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(raw_trips(spark, data_dir), 5)


def run_convert_wall_clock_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_wall_clock_columns(raw_trips(spark, data_dir), "UTC")
