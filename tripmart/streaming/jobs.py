"""Streaming jobs run to the end of the available feed, then read back.

Each ``run_*`` function streams the feed files of a data folder through one
job with a fresh checkpoint and output folder, processes everything that is
available, and returns the job's result table. Rerunning a job with the same
checkpoint resumes after its last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.operators.keyed import KeyedResultTable
from tripmart.operators.upsert import CurrentTripsTable
from tripmart.session import run_folder
from tripmart.sinks.committed import CommittedFolder
from tripmart.sources.feed import bad_messages, read_feed_stream
from tripmart.streaming.feed_stream import (
    PICKUP_LATENESS, TRIP_PLACES, append_batches, by_day, by_hour_and_zone, by_zone, copy_free_batches,
    feed_health_by_hour, final_windows, late_messages, merge_trip_batches, refresh_revenue_days,
    run_available, trip_count_batches, upsert_batches, vehicle_session_batches, zone_leaderboard)

FEED_FILES = "trip_feed*.parquet"
TRIP_MESSAGE_SCHEMA = """message_id bigint, received_at timestamp_ntz, vehicle_key string,
    event_type string, schema_version int, trip_uid string, VendorID int,
    lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int,
    DOLocationID int, passenger_count bigint, trip_distance double, fare_amount double,
    tip_amount double, total_amount double, payment_type bigint, cbd_congestion_fee double"""


def _feed(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return read_feed_stream(spark, folder, FEED_FILES, max_files)


def _checkpoint(root: str, name: str) -> str:
    """The checkpoint folder of a job, which also names its stream in commit logs."""
    return f"{root}/_checkpoints/{name}"


def _copy_free(spark: SparkSession, feed_folder: str, root: str, name: str,
               sink, max_files: int | None) -> None:
    """Stream the feed through copy removal into ``sink`` (a ``foreachBatch`` function)."""
    run_available(_feed(spark, feed_folder, max_files), _checkpoint(root, name),
                  batch_fn=copy_free_batches(spark, f"{root}/_state/{name}", sink))


def ingest_trip_feed(spark: SparkSession, feed_folder: str, root: str,
                     max_files: int | None = None) -> CommittedFolder:
    """Curated trip messages to ``root/curated``, bad messages to ``root/quarantine``."""
    curated = CommittedFolder(spark, f"{root}/curated", TRIP_MESSAGE_SCHEMA)
    _copy_free(spark, feed_folder, root, "curated",
               append_batches(curated, _checkpoint(root, "curated")), max_files)
    run_available(bad_messages(_feed(spark, feed_folder, max_files)),
                  _checkpoint(root, "quarantine"), path=f"{root}/quarantine")
    return curated


def trips_to_daily_folders(spark: SparkSession, feed_folder: str, root: str,
                           max_files: int | None = None) -> CommittedFolder:
    """Curated trip messages in a folder for each pick-up date under ``root/trips``."""
    trips = CommittedFolder(spark, f"{root}/trips", f"{TRIP_MESSAGE_SCHEMA}, pickup_date date",
                            "pickup_date")
    _copy_free(spark, feed_folder, root, "daily", append_batches(
        trips, _checkpoint(root, "daily"), lambda rows: rows.withColumn(
            "pickup_date", F.to_date("lpep_pickup_datetime"))), max_files)
    return trips


def flag_late_messages(spark: SparkSession, feed_folder: str, root: str,
                       max_files: int | None = None) -> CommittedFolder:
    late = CommittedFolder(spark, f"{root}/late", """message_id bigint, trip_uid string,
        lpep_dropoff_datetime timestamp_ntz, received_at timestamp_ntz, lateness_seconds bigint""")
    _copy_free(spark, feed_folder, root, "late",
               append_batches(late, _checkpoint(root, "late"), late_messages), max_files)
    return late


def upsert_current_trips(spark: SparkSession, feed_folder: str, root: str,
                         max_files: int | None = None) -> CurrentTripsTable:
    table = CurrentTripsTable(spark, f"{root}/current_trips")
    _copy_free(spark, feed_folder, root, "upsert",
               merge_trip_batches(table, _checkpoint(root, "upsert")), max_files)
    return table


def revenue_by_day_stream(spark: SparkSession, feed_folder: str, root: str,
                          max_files: int | None = None) -> KeyedResultTable:
    current = CurrentTripsTable(spark, f"{root}/current_trips")
    daily = KeyedResultTable(spark, f"{root}/revenue_by_day",
                             "pickup_date date, trips bigint, revenue double, tips double", ["pickup_date"])
    _copy_free(spark, feed_folder, root, "revenue", refresh_revenue_days(
        current, daily, f"{root}/_state/revenue_days", _checkpoint(root, "revenue")), max_files)
    return daily


def _upserted(table: KeyedResultTable, rows: DataFrame, checkpoint: str) -> KeyedResultTable:
    run_available(rows, checkpoint, output_mode="update", batch_fn=upsert_batches(table, checkpoint))
    return table


def _counted(spark, feed_folder, root, name, max_files, table: KeyedResultTable, by, lateness=PICKUP_LATENESS,
             **after) -> KeyedResultTable:
    """Count the feed's trips in ``table`` by the keys that ``by`` gives them."""
    checkpoint = _checkpoint(root, name)
    places = CommittedFolder(spark, f"{root}/_state/{name}_places", TRIP_PLACES, "pickup_date" if lateness else None)
    run_available(_feed(spark, feed_folder, max_files), checkpoint,
                  batch_fn=trip_count_batches(table, places, checkpoint, by, lateness, **after))
    return table


def daily_trip_counts_stream(spark, feed_folder, root, max_files=None) -> KeyedResultTable:
    table = KeyedResultTable(spark, f"{root}/daily_trip_counts", "pickup_date date, trip_count bigint",
                             ["pickup_date"])
    return _counted(spark, feed_folder, root, "daily_trip_counts", max_files, table, by_day)


def hourly_zone_counts_stream(spark, feed_folder, root, max_files=None,
                              feed_ended: bool = False) -> CommittedFolder:
    """Publish each window once, as soon as no message can change it; at the feed's end, the last ones too."""
    window = "window_start timestamp_ntz, window_end timestamp_ntz, PULocationID int, trip_count bigint"
    counts = KeyedResultTable(spark, f"{root}/_state/hourly_zone_counts", f"{window}, pickup_date date",
                              ["window_start", "PULocationID"], "pickup_date")
    published = CommittedFolder(spark, f"{root}/hourly_zone_counts", window)

    def publish(batch_id: int) -> None:
        published.append(final_windows(counts.read(), published.read()), "windows", batch_id)

    _counted(spark, feed_folder, root, "hourly_zone_counts", max_files, counts, by_hour_and_zone, after=publish)
    if feed_ended:
        published.append(final_windows(counts.read(), published.read(), feed_ended))
    return published


def zone_totals_stream(spark, feed_folder, root, max_files=None) -> KeyedResultTable:
    table = KeyedResultTable(spark, f"{root}/zone_trip_totals", "PULocationID int, trip_count bigint",
                             ["PULocationID"])
    return _counted(spark, feed_folder, root, "zone_trip_totals", max_files, table, by_zone, None)


def feed_health_stream(spark, feed_folder, root, max_files=None) -> KeyedResultTable:
    table = KeyedResultTable(
        spark, f"{root}/feed_health_by_hour", """window_start timestamp_ntz, message_count bigint,
        bad_count bigint, max_lag_seconds bigint, arrival_date date""", ["window_start"], "arrival_date")
    return _upserted(table, feed_health_by_hour(_feed(spark, feed_folder, max_files)),
                     _checkpoint(root, "feed_health_by_hour"))


def vehicle_sessions_stream(spark, feed_folder, root, max_files=None) -> KeyedResultTable:
    table = KeyedResultTable(
        spark, f"{root}/vehicle_sessions", """vehicle_key string, session_start timestamp_ntz,
        session_end timestamp_ntz, message_count bigint, session_date date""",
        ["vehicle_key", "session_start"], "session_date")
    checkpoint = _checkpoint(root, "vehicle_sessions")
    run_available(_feed(spark, feed_folder, max_files), checkpoint,
                  batch_fn=vehicle_session_batches(table, checkpoint))
    return table


# ---------------------------------------------------------------------------
# Runs on a data folder


def run_stream_ingest_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_trip_feed(spark, data_dir, run_folder(spark, "stream_ingest_trip_feed")).read()


def run_stream_trips_to_daily_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_trips_to_daily_folders")
    return trips_to_daily_folders(spark, data_dir, root).read()


def run_stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_late_messages(spark, data_dir, run_folder(spark, "stream_late_messages")).read()


def run_stream_upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_upsert_trips")
    return upsert_current_trips(spark, data_dir, root).read()


def run_stream_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_revenue_by_day")
    daily = revenue_by_day_stream(spark, data_dir, root)
    return daily.read().where(F.col("trips") > 0)


def run_stream_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_daily_trip_counts")
    return daily_trip_counts_stream(spark, data_dir, root).read().where("trip_count > 0")


def run_stream_hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_hourly_zone_counts")
    return hourly_zone_counts_stream(spark, data_dir, root, feed_ended=True).read()


def run_stream_zone_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_zone_leaderboard")
    return zone_leaderboard(zone_totals_stream(spark, data_dir, root).read().where("trip_count > 0"))


def run_stream_feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_feed_health_by_hour")
    return feed_health_stream(spark, data_dir, root).read().select(
        "window_start", "message_count", "bad_count", "max_lag_seconds")


def run_stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_vehicle_sessions")
    return vehicle_sessions_stream(spark, data_dir, root).read().where("message_count > 0").select(
        "vehicle_key", "session_start", "session_end", "message_count")
