"""Structured Streaming jobs over the trip message feed.

The feed folder is read as a stream of new Parquet files with the declared
schema. Progress lives in each query's checkpoint folder, so a stopped job
restarts after its last committed micro-batch. Sinks are either the built-in
Parquet file sink or a ``foreachBatch`` function that writes to a folder with a
commit log. Both hide files of uncommitted batches. The log also holds the last
batch of each stream, so a replayed batch is not written twice.

Copy removal and vehicle sessions run JVM-side in ``foreachBatch`` over
chunk summaries per key (``operators.gaps``). Copy removal carries the state of
each key into the next batch in a snapshot; sessions start from the stored ones.
Trip counts join each batch with a folder of the places where trips count.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.timestamps import hour_start, whole_seconds_between
from tripmart.operators.gaps import mark_runs, slot_of
from tripmart.operators.keyed import KeyedResultTable
from tripmart.operators.ranking import dense_rank_top
from tripmart.operators.upsert import CurrentTripsTable
from tripmart.sinks.committed import CommittedFolder
from tripmart.paths import finished_batches, path_exists, remove_own_path
from tripmart.sources.feed import (COPY_WINDOW, TRIP_MESSAGE_COLUMNS, message_field,
                                   typed_trip_messages, with_reason)

# A completed trip counts for its pick-up date when at most this late.
PICKUP_LATENESS = "7 days"


# ---------------------------------------------------------------------------
# Copy removal: a good message is a copy when a good message with the same
# vehicle, event type and payload arrived at most one day before it.
#
# As in the batch job, a micro-batch is cut into (copy key, arrival day)
# chunks whose first message is an original unless the previous chunk of the
# key ended at most a day before. Earlier batches enter as one summary row
# per key holding its last arrival. These rows are a Parquet snapshot written
# once per batch id; a replayed batch reads the newest complete snapshot
# before its own id, so it recomputes the same originals. Keys idle for more
# than a day are pruned from the snapshot: message ids grow with arrival, so
# no later message can be a copy of them.

_COPY_KEY = ("vehicle_key", "event_type", "payload_hash")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them from there."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class BatchSnapshots:
    """State carried between micro-batches as one Parquet snapshot per batch id.

    Batch N reads the newest complete snapshot of a lower id and writes its
    own, so replaying batch N after a failure recomputes the same result.
    Snapshots this object wrote that no replay can need are deleted.
    """

    def __init__(self, spark: SparkSession, state_root: str,
                 lateness: dt.timedelta = dt.timedelta(minutes=10)):
        self.spark, self.state_root, self.lateness = spark, state_root.rstrip("/"), lateness
        self._written: list[int] = []

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.state_root}/batch-{batch_id}"

    def _latest_before(self, batch_id: int) -> str | None:
        """The newest complete snapshot of a batch id below ``batch_id``."""
        ids = [i for i in finished_batches(self.spark, self.state_root) if i < batch_id]
        return self._snapshot(ids[-1]) if ids else None

    def prior(self, batch_id: int) -> DataFrame | None:
        path = self._latest_before(batch_id)
        return self.spark.read.parquet(path) if path is not None else None

    def save(self, state: DataFrame, batch_id: int) -> None:
        state.write.mode("overwrite").parquet(self._snapshot(batch_id))
        if batch_id not in self._written:
            self._written.append(batch_id)
        for old in [i for i in self._written if i < batch_id - 1]:
            remove_own_path(self.spark, self._snapshot(old))
            self._written.remove(old)


class CopyFilter(BatchSnapshots):
    """Removes re-sent copies from micro-batches of good typed messages."""

    def originals(self, good: DataFrame, batch_id: int, staged: str) -> DataFrame:
        """Messages of ``good`` (which carries ``payload_hash``) that are not copies.

        Writes this batch's snapshot. ``good`` is read once, into the new folder
        ``staged``, which the result needs until it has been used.
        """
        first = F.min_by(F.struct(*TRIP_MESSAGE_COLUMNS), F.col("message_id"))
        rows = (good.groupBy(*_COPY_KEY, F.to_date("received_at").alias("_day"))
                .agg(first.alias("_first"), F.min("received_at").alias("_from"),
                     F.max("received_at").alias("_to")).drop("_day"))
        prior = self.prior(batch_id)
        if prior is not None:
            rows = rows.unionByName(prior.select(
                *_COPY_KEY, F.col("last_arrival").alias("_from"),
                F.col("last_arrival").alias("_to")), allowMissingColumns=True)
        rows = _stored(rows, staged)
        newest = rows.agg(F.max("_to")).first()[0]
        keep = (F.col("last_arrival") >= F.lit(newest - dt.timedelta(days=1) - self.lateness)
                if newest is not None else F.lit(True))
        self.save(rows.groupBy(*_COPY_KEY).agg(F.max("_to").alias("last_arrival")).where(keep),
                  batch_id)
        return (mark_runs(rows, list(_COPY_KEY), COPY_WINDOW)
                .where(F.col("_new") & F.col("_first").isNotNull()).select("_first.*"))


def copy_free_batches(spark: SparkSession, state_root: str,
                      sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: type and validate a feed batch, drop copies, call ``sink``."""
    copies = CopyFilter(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored and not cached, so that adaptive execution sizes the tasks.
        staged = f"{state_root}/staged/{uuid.uuid4().hex}"
        try:
            sink(_stored(copies.originals(good_typed(batch), batch_id, f"{staged}/chunks"), f"{staged}/trips"), batch_id)
        finally:
            remove_own_path(spark, staged)
    return apply


def good_typed(feed: DataFrame) -> DataFrame:
    """Typed good messages carrying the payload hash used by copy removal."""
    good = with_reason(feed).where(F.col("reason").isNull())
    return typed_trip_messages(good.withColumn("payload_hash", F.sha2(F.col("payload"), 256)),
                               keep=("payload_hash",))


# ---------------------------------------------------------------------------
# Trip counts: a trip counts once, where its completed message with the smallest
# message id puts it. Messages can arrive in another order, so a folder keeps the
# place of each trip, and a trip that moves is taken back from its old place. The
# changes are added up by key in tables that remember each batch. A batch adds
# only new places to the folder, after its counts are stored; so one that is
# replayed finds the places as they were before it.

_PLACE = "trip_uid string, message_id bigint, pickup timestamp_ntz, zone int"
TRIP_PLACES = f"{_PLACE}, pickup_date date"


def _first_places(rows: DataFrame) -> DataFrame:
    """``(trip_uid, message_id, pickup, zone)`` of each trip's message with the smallest id."""
    return rows.groupBy("trip_uid").agg(
        F.min("message_id").alias("message_id"), F.min_by("pickup", "message_id").alias("pickup"),
        F.min_by("zone", "message_id").alias("zone"))


def first_trip_places(feed: DataFrame, closed: str | None = None) -> DataFrame:
    """Where the completed messages of ``feed`` put its trips; messages of pick-ups before ``closed`` are left out."""
    done = good_typed(feed).where(F.col("event_type") == "trip_completed").select(
        "trip_uid", "message_id", F.col("lpep_pickup_datetime").alias("pickup"), F.col("PULocationID").alias("zone"))
    return _first_places(done if closed is None else done.where(F.col("pickup") >= F.lit(closed).cast("timestamp_ntz")))


def moved_trips(first: DataFrame, places: DataFrame, closed: str | None) -> DataFrame:
    """The rows of ``first`` whose trip is new or comes from another place, ``old``; NULL for new trips.

    A trip picked up before ``closed`` stays where it is.
    """
    known = _first_places(places.join(first.select("trip_uid"), "trip_uid", "left_semi")).select(
        "trip_uid", F.struct("message_id", "pickup", "zone").alias("old"))
    moves = F.col("message_id") < F.col("old.message_id")
    if closed is not None:
        moves = moves & (F.col("old.pickup") >= F.lit(closed).cast("timestamp_ntz"))
    return first.join(known, "trip_uid", "left").where(F.col("old").isNull() | moves)


def trip_count_changes(moved: DataFrame) -> DataFrame:
    """``(lpep_pickup_datetime, PULocationID, trip_count)``: 1 for a trip that is new there, -1 for one that left."""
    def at(place: str, change: int) -> list[F.Column]:
        return [F.col(f"{place}pickup").alias("lpep_pickup_datetime"), F.col(f"{place}zone").alias("PULocationID"),
                F.lit(change).cast("bigint").alias("trip_count")]
    return moved.select(*at("", 1)).unionByName(moved.where(F.col("old").isNotNull()).select(*at("old.", -1)))


# ---------------------------------------------------------------------------
# Vehicle sessions: a new session starts after a gap of more than 30 minutes.
#
# Files can arrive in any order, so a message may extend a stored session at
# either end or join several. The stored sessions are all the state there is:
# those that a micro-batch reaches are split into runs together with its own
# messages, which are first reduced to one row per (vehicle, 30-minute slot).

SESSION_GAP = "30 minutes"
_SESSION_SLOT_MINUTES = 30


def changed_sessions(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The sessions that messages of ``feed`` start, extend or join, beside the ``stored`` ones.

    A stored session that became part of an earlier one is among them, with no
    messages; so readers leave out sessions without messages.
    """
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    feed = feed.where(F.col("vehicle_key").isNotNull())
    first, last = feed.agg(F.min("received_at").cast("string"), F.max("received_at").cast("string")).first()
    near = ((F.col("session_end") >= F.lit(first).cast("timestamp_ntz"))
            & (F.col("session_start") <= F.lit(last).cast("timestamp_ntz") + gap)
            & (F.col("session_date") <= F.to_date(F.lit(last).cast("timestamp_ntz") + gap)))
    slots = (feed.groupBy("vehicle_key", slot_of("received_at", _SESSION_SLOT_MINUTES).alias("_slot"))
             .agg(F.min("received_at").alias("_from"), F.max("received_at").alias("_to"),
                  F.count(F.lit(1)).alias("_n"), F.lit(True).alias("_fresh")).drop("_slot"))
    known = (stored.where((F.col("message_count") > 0) & near)
             .join(slots.select("vehicle_key").distinct(), "vehicle_key", "left_semi")
             .select("vehicle_key", F.col("session_start").alias("_from"), (F.col("session_end") - gap).alias("_to"),
                     F.col("message_count").alias("_n"), F.lit(False).alias("_fresh")))
    start = F.min("_from")
    sessions = (mark_runs(slots.unionByName(known), ["vehicle_key"], SESSION_GAP)
                .groupBy("vehicle_key", "_run")
                .agg(start.alias("_start"), (F.max("_to") + gap).alias("session_end"), F.sum("_n").alias("_n"),
                     F.max("_fresh").alias("_fresh"),
                     F.collect_set(F.when(~F.col("_fresh"), F.col("_from"))).alias("_known"))
                .where(F.col("_fresh")))
    rows = sessions.withColumn("session_start", F.explode(F.array_union(F.array("_start"), F.col("_known"))))
    count = F.when(F.col("session_start") == F.col("_start"), F.col("_n")).otherwise(0)
    return rows.select("vehicle_key", "session_start", "session_end", count.cast("bigint").alias("message_count"),
                       F.to_date("session_start").alias("session_date"))


def vehicle_session_batches(table: KeyedResultTable, stream: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that brings the sessions that each feed batch reaches up to date."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if not table.folder.has(stream, batch_id):
            table.upsert(changed_sessions(batch, table.read()), stream, batch_id)
    return apply


# ---------------------------------------------------------------------------
# Counts by key


def by_day(changes: DataFrame) -> DataFrame:
    return changes.select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_count")


def by_hour_and_zone(changes: DataFrame) -> DataFrame:
    start = hour_start("lpep_pickup_datetime")
    return changes.select(start.alias("window_start"), (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                          "PULocationID", "trip_count", F.to_date("lpep_pickup_datetime").alias("pickup_date"))


def by_zone(changes: DataFrame) -> DataFrame:
    return changes.select("PULocationID", "trip_count")


def final_windows(counts: DataFrame, published: DataFrame, feed_ended: bool = False) -> DataFrame:
    """Windows not yet published that no message can change any more; at the end of a feed, all others."""
    new = counts.where(F.col("trip_count") > 0).join(
        published.select("window_start").distinct(), "window_start", "left_anti")
    if not feed_ended:
        newest = counts.agg(F.max("window_start").alias("newest"))
        new = new.join(newest, F.col("window_end") <= F.col("newest") - F.expr(f"INTERVAL {PICKUP_LATENESS}"))
    return new.select(*published.columns)


def feed_health_by_hour(feed: DataFrame) -> DataFrame:
    """Per arrival hour: messages, bad messages and the worst delivery lag in seconds.

    Every message counts, however late its file arrives: the state is one row per hour.
    """
    rows = with_reason(feed)
    dropoff = F.to_timestamp_ntz(message_field("lpep_dropoff_datetime", "string"),
                                 F.lit("yyyy-MM-dd HH:mm:ss"))
    lag = F.when(F.col("reason").isNull() & (F.col("event_type") == "trip_completed"),
                 whole_seconds_between(dropoff, F.col("received_at")))
    return (rows.groupBy(hour_start("received_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.count_if(F.col("reason").isNotNull()).alias("bad_count"),
                 F.max(lag).alias("max_lag_seconds"))
            .select("window_start", "message_count", "bad_count", "max_lag_seconds",
                    F.to_date("window_start").alias("arrival_date")))


def late_messages(trips: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Completed-trip messages received more than ``threshold_seconds`` after drop-off."""
    lateness = whole_seconds_between("lpep_dropoff_datetime", "received_at")
    late = F.col("received_at") > F.col("lpep_dropoff_datetime") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(threshold_seconds))
    return (trips.where((F.col("event_type") == "trip_completed")
                        & F.col("lpep_dropoff_datetime").isNotNull() & late)
            .select("message_id", "trip_uid", "lpep_dropoff_datetime", "received_at",
                    lateness.alias("lateness_seconds")))


# ---------------------------------------------------------------------------
# Running a stream


def run_available(df: DataFrame, checkpoint: str, *, path: str | None = None,
                  output_mode: str = "append", partition_by: list[str] | None = None,
                  batch_fn: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Process everything available now, commit, and stop; rerunning resumes."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.start()
    query.awaitTermination()
    return query


def append_batches(folder: CommittedFolder, stream: str,
                   change: Callable[[DataFrame], DataFrame] = lambda rows: rows
                   ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each changed micro-batch to a folder once.

    ``stream`` names the query in the folder's log; its checkpoint folder is a good name.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        folder.append(change(batch), stream, batch_id)
    return apply


def trip_count_batches(table: KeyedResultTable, places: CommittedFolder, stream: str,
                       by: Callable[[DataFrame], DataFrame], lateness: str | None,
                       after: Callable[[int], None] = lambda batch_id: None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each feed batch's count changes to a table, then calls ``after``.

    ``places`` keeps where trips count. With ``lateness`` it is partitioned by
    pick-up date, and trips whose pick-up is that far behind the newest one of
    earlier batches are left out and forgotten, which bounds it.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        if places.has(stream, batch_id):
            return
        known, closed = places.read(), None
        if lateness:
            closed = known.agg((F.max("pickup") - F.expr(f"INTERVAL {lateness}")).cast("string")).first()[0]
        # Stored and not cached: messages are parsed once, and adaptive execution sizes the tasks.
        staged = f"{places.path}_staged/{uuid.uuid4().hex}"
        first = _stored(first_trip_places(batch, closed), f"{staged}/first")
        moved = _stored(moved_trips(first, known, closed), f"{staged}/moved")
        table.add(by(trip_count_changes(moved)), "trip_count", stream, batch_id)
        after(batch_id)
        places.append(moved.withColumn("pickup_date", F.to_date("pickup")), stream, batch_id)
        remove_own_path(batch.sparkSession, staged)
        if closed is not None:
            places.drop_before(closed[:10])
    return apply


def upsert_batches(table: KeyedResultTable, stream: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch's updated keys."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, stream, batch_id)
    return apply


def merge_trip_batches(table: CurrentTripsTable, stream: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each micro-batch into the current-trips table."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, stream, batch_id)
    return apply


def zone_leaderboard(totals: DataFrame, n: int = 5) -> DataFrame:
    """Dense top-``n`` ranks over per-zone totals (ties share a rank)."""
    return dense_rank_top(totals, "trip_count", n).select("PULocationID", "trip_count", "rank")


def revenue_by_day(current: DataFrame) -> DataFrame:
    """Trips, revenue and tips per pick-up date of the current version of each trip."""
    return (current.where(F.col("lpep_pickup_datetime").isNotNull())
            .groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
                 F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tips")))


def refresh_revenue_days(current: CurrentTripsTable, daily: KeyedResultTable,
                         state_root: str, stream: str) -> Callable[[DataFrame, int], None]:
    """After a merge, recompute revenue only for pick-up dates the batch touched.

    Touched dates are those of the batch's trips in their current version and
    in their previous one (the previous dates are captured before the merge).
    """
    def before(batch: DataFrame) -> DataFrame:
        uids = batch.select("trip_uid").distinct()
        day = F.to_date("lpep_pickup_datetime").alias("pickup_date")
        dates = batch.select(day).unionByName(
            current.read_stored().join(uids, "trip_uid", "left_semi").select(day))
        return dates.where(F.col("pickup_date").isNotNull()).distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched_path = f"{state_root}/{batch_id}"
        # After a stop the merge may be done, and the dates before it are known from here only.
        if not path_exists(spark, f"{touched_path}/_SUCCESS"):
            before(batch).write.mode("overwrite").parquet(touched_path)
        current.merge(batch, stream, batch_id)
        touched = spark.read.parquet(touched_path)
        fresh = revenue_by_day(current.read().join(
            touched, F.to_date("lpep_pickup_datetime") == touched["pickup_date"], "left_semi"))
        gone = touched.join(fresh, "pickup_date", "left_anti").select(
            "pickup_date", F.lit(0).cast("bigint").alias("trips"),
            F.lit(0.0).alias("revenue"), F.lit(0.0).alias("tips"))
        daily.upsert(fresh.unionByName(gone), stream, batch_id)
        remove_own_path(spark, touched_path)
    return apply
