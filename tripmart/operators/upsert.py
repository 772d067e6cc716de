"""Keyed upsert of trip messages into a current-trips table.

The current table holds one row per ``trip_uid``: the winning message (greatest
``received_at``, then greatest ``message_id``), the number of versions merged,
and ``merged_ids``, the ids of these messages. Merging a batch twice changes
nothing, batches can be merged in any order, and an older message never
overwrites a newer one.

The merge is a union plus one aggregate per trip (``max_by`` over a struct), so
a trip's messages collapse map-side to one of them and the list of their ids.

The table is Parquet partitioned by ``first_seen``, the arrival date of the
first batch merged for a trip. It never changes for a trip, and later
versions of a trip arrive minutes to days after the first, so a batch
rewrites only the few recent dates that hold its trips. Existing trips are
located through two narrow columns (``trip_uid``, ``first_seen``); only the
dates they live in are read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.sinks.committed import CommittedFolder

TRIP_FIELDS = ("message_id", "received_at", "event_type", "VendorID", "lpep_pickup_datetime",
               "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count",
               "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type",
               "cbd_congestion_fee")
CURRENT_TRIP_COLUMNS = ("trip_uid", *TRIP_FIELDS, "versions")
_SCHEMA = """trip_uid string, message_id bigint, received_at timestamp_ntz, event_type string,
    VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz,
    PULocationID int, DOLocationID int, passenger_count bigint, trip_distance double,
    fare_amount double, tip_amount double, total_amount double, payment_type bigint,
    cbd_congestion_fee double, versions bigint, merged_ids array<bigint>,
    first_received_at timestamp_ntz, first_seen date"""
_STORED = (*CURRENT_TRIP_COLUMNS, "merged_ids", "first_received_at")


def merge_trip_versions(before: DataFrame | None, applied: DataFrame | None,
                        messages: DataFrame) -> DataFrame:
    """Merge typed, de-duplicated messages into current-trip rows (only affected trips).

    ``before`` holds the stored rows of the trips the messages touch (or more),
    ``applied`` their ``(trip_uid, merged_ids)``.
    """
    fresh = messages.select("trip_uid", *TRIP_FIELDS)
    if applied is not None:
        fresh = (fresh.join(applied, "trip_uid", "left")
                 .where(~F.coalesce(F.array_contains("merged_ids", F.col("message_id")),
                                    F.lit(False)))
                 .drop("merged_ids"))
    candidates = fresh.select("trip_uid", *TRIP_FIELDS, F.lit(1).cast("bigint").alias("n"),
                              F.array("message_id").alias("merged_ids"),
                              F.lit(None).cast("timestamp_ntz").alias("first_received_at"))
    if before is not None:
        touched = candidates.select("trip_uid").distinct()
        candidates = candidates.unionByName(
            before.join(touched, "trip_uid", "left_semi")
            .select("trip_uid", *TRIP_FIELDS, F.col("versions").alias("n"), "merged_ids",
                    "first_received_at"))
    winner = F.max_by(F.struct(*TRIP_FIELDS), F.struct("received_at", "message_id"))
    merged = candidates.groupBy("trip_uid").agg(
        winner.alias("w"), F.sum("n").cast("bigint").alias("versions"),
        F.array_sort(F.flatten(F.collect_list("merged_ids"))).alias("merged_ids"),
        F.coalesce(F.min("first_received_at"), F.min("received_at")).alias("first_received_at"))
    return merged.select("trip_uid", *[F.col(f"w.{c}").alias(c) for c in TRIP_FIELDS],
                         "versions", "merged_ids", "first_received_at")


class CurrentTripsTable:
    """A current-trips table at ``path``, partitioned by ``first_seen`` date, with a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = CommittedFolder(spark, path, _SCHEMA, "first_seen")

    def read_stored(self) -> DataFrame:
        return self.folder.read()

    def read(self) -> DataFrame:
        """The table with its published columns."""
        return self.folder.read().select(*CURRENT_TRIP_COLUMNS)

    def merge(self, messages: DataFrame, stream: str = "", batch: int | None = None) -> None:
        """Merge a batch; rewrite only the ``first_seen`` dates that hold its trips.

        The new files take the place of the old ones in one commit, so an
        interrupted merge changes nothing and can be run again.
        """
        current = self.read_stored()
        if not self.folder.files():
            merged = merge_trip_versions(None, None, messages)
            self.folder.replace(merged.withColumn("first_seen", F.to_date("first_received_at")), stream, batch)
            return
        # Several actions read the batch, the located trips and the result: keep them.
        messages = messages.persist()
        # Locate the batch's trips through narrow columns, then read whole rows
        # only from the dates that hold them.
        uids = messages.select("trip_uid").distinct()
        hits = (current.select("trip_uid", "merged_ids", "first_seen")
                .join(uids, "trip_uid", "left_semi")).persist()
        dates = [r[0] for r in hits.select("first_seen").distinct().collect()]
        before = current.where(F.col("first_seen").isin(dates))
        merged = (merge_trip_versions(before, hits.select("trip_uid", "merged_ids"), messages)
                  .withColumn("first_seen", F.to_date("first_received_at"))
                  .select(*_STORED, "first_seen")).persist()
        # A date is rewritten whole: carry over its trips this batch did not touch.
        touched = [r[0] for r in merged.select("first_seen").distinct().collect()]
        untouched = (current.where(F.col("first_seen").isin(touched))
                     .join(merged.select("trip_uid"), "trip_uid", "left_anti"))
        self.folder.replace(merged.unionByName(untouched.select(*_STORED, "first_seen")), stream, batch)
        for df in (messages, hits, merged):
            df.unpersist()
