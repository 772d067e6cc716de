"""Ranges of scheduled runs as single set-based Spark jobs.

A scheduler would launch one application per run date; here a whole range is
one job that reads the trips once: backfill, catch up missing days, republish
chosen days, the leaderboard history, and audits of the stored series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.functions.dates import calendar, day_range, day_text, parse_day
from tripmart.functions.timestamps import clock_text
from tripmart.operators.counting import daily_counts
from tripmart.operators.ranking import dense_rank_top
from tripmart.plans.common import (DAILY_SERIES_TABLE, FIRST_RUN_DATE, LAST_RUN_DATE,
                                   in_db, run_clock)
from tripmart.session import run_database, run_folder
from tripmart.sinks import tables
from tripmart.sources.trips import (PICKUP, PICKUP_ZONE, curated_rows, raw_trips,
                                    transaction_history)

SERIES_COLUMNS = ("transaction_date", "total_transactions", "calculated_at")
ONE_DAY = dt.timedelta(days=1)


def _business_days(first_run, last_run) -> tuple[dt.date, dt.date]:
    r0, r1 = day_range(first_run, last_run)
    return r0 - ONE_DAY, r1 - ONE_DAY


# Run dates 2024-01-01 .. 2024-04-01 with the clock pinned to the last run date.
DAILY_COUNT_BACKFILL_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS transaction_date,
       count(t.VendorID) AS total_transactions, '2024-04-01 00:00:00' AS calculated_at
FROM generate_series(DATE '2023-12-31', DATE '2024-03-31', INTERVAL 1 DAY) AS days(d)
LEFT JOIN taxi_trips t ON t.VendorID = 2 AND CAST(t.lpep_pickup_datetime AS DATE) = CAST(d AS DATE)
GROUP BY d
"""


def daily_count_series(trips: DataFrame, first_run, last_run, clock: dt.datetime | None = None,
                       ts: str = PICKUP) -> DataFrame:
    """The daily count of every run date in an inclusive range, zero for empty days.

    Each row equals the single-day count for its run date; the trips are
    scanned once, restricted to the range of business days.
    """
    b0, b1 = _business_days(first_run, last_run)
    counts = daily_counts(trips, F.to_date(F.col(ts)), b0, b1, "day", "total_transactions")
    return counts.select(day_text("day").alias("transaction_date"), "total_transactions",
                         clock_text(clock).alias("calculated_at"))


def daily_count_backfill(trips: DataFrame, table: str, first_run, last_run,
                         clock: dt.datetime | None = None) -> None:
    """Append the whole range to the daily series in one write."""
    tables.append_table(daily_count_series(trips, first_run, last_run, clock), table,
                        tables.result_format(trips.sparkSession))


def missing_business_days(series: DataFrame, first_run, last_run) -> DataFrame:
    """Business days of the range with no row in the series (exact text match)."""
    b0, b1 = _business_days(first_run, last_run)
    days = calendar(series.sparkSession, b0, b1, "day").withColumn("transaction_date",
                                                                  day_text("day"))
    present = series.select("transaction_date").distinct()
    return days.join(present, "transaction_date", "left_anti")


DAILY_COUNT_CATCH_UP_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS transaction_date,
       count(t.VendorID) AS total_transactions, '2024-04-01 00:00:00' AS calculated_at
FROM generate_series(DATE '2023-12-31', DATE '2024-03-31', INTERVAL 1 DAY) AS days(d)
LEFT JOIN taxi_trips t ON t.VendorID = 2 AND CAST(t.lpep_pickup_datetime AS DATE) = CAST(d AS DATE)
WHERE strftime(d, '%Y-%m-%d') NOT IN (SELECT transaction_date FROM transaction_history)
GROUP BY d
"""


def catch_up_rows(trips: DataFrame, series: DataFrame, first_run, last_run,
                  clock: dt.datetime | None = None, ts: str = PICKUP) -> DataFrame:
    """Daily counts for the missing business days only.

    Trips are aggregated per day within the range first, so only per-day
    counts meet the (range-bounded) list of missing days.
    """
    b0, b1 = _business_days(first_run, last_run)
    counts = (trips.select(F.to_date(F.col(ts)).alias("day"))
              .where(F.col("day").between(F.lit(b0), F.lit(b1)))
              .groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    return (missing_business_days(series, first_run, last_run).join(counts, "day", "left")
            .select("transaction_date",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
                    clock_text(clock).alias("calculated_at")))


def daily_count_catch_up(trips: DataFrame, table: str, first_run, last_run, staging_path: str,
                         clock: dt.datetime | None = None) -> DataFrame:
    """Append counts for the missing days of ``table`` and return the appended rows.

    The rows are staged before the append because they are defined relative
    to the table they are appended to; a rerun appends nothing.
    """
    spark = trips.sparkSession
    rows = catch_up_rows(trips, spark.table(table), first_run, last_run, clock)
    rows.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    tables.append_table(staged, table)
    return staged


DAILY_COUNT_REPUBLISH_SQL = """
SELECT transaction_date, total_transactions, calculated_at FROM transaction_history
WHERE transaction_date NOT IN ('2024-01-15', '2024-02-19')
UNION ALL
SELECT strftime(d, '%Y-%m-%d'), count(t.VendorID), '2024-04-01 00:00:00'
FROM (VALUES (DATE '2024-01-15'), (DATE '2024-02-19')) AS days(d)
LEFT JOIN taxi_trips t ON t.VendorID = 2 AND CAST(t.lpep_pickup_datetime AS DATE) = d
GROUP BY d
"""


def republish_rows(trips: DataFrame, days: list, clock: dt.datetime | None = None,
                   ts: str = PICKUP) -> DataFrame:
    """Fresh counts for the chosen business days, one row per day even when zero."""
    chosen = sorted({parse_day(d) for d in days})
    if not chosen:
        raise ValueError("no business days given")
    spark = trips.sparkSession
    wanted = spark.createDataFrame([(d,) for d in chosen], "day date")
    counts = (trips.select(F.to_date(F.col(ts)).alias("day"))
              .where(F.col("day").isin(chosen))
              .groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    return (F.broadcast(wanted).join(counts, "day", "left")
            .select(day_text("day").alias("transaction_date"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
                    clock_text(clock).alias("calculated_at")))


def daily_count_republish(trips: DataFrame, table: str, days: list,
                          clock: dt.datetime | None = None) -> None:
    """Replace the rows of the chosen days in a series partitioned by ``transaction_date``.

    Only those partitions are rewritten; all other days keep their rows,
    duplicates included. Running it twice gives the same table.
    """
    tables.overwrite_partitions(republish_rows(trips, days, clock), table)


TOP_ZONES_HISTORY_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS transaction_date, t.PULocationID AS taxi_zone_id,
       CAST(dense_rank() OVER (PARTITION BY d ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM generate_series(DATE '2023-12-31', DATE '2024-03-31', INTERVAL 1 DAY) AS days(d)
JOIN taxi_trips t ON t.VendorID = 2 AND CAST(t.lpep_pickup_datetime AS DATE) < CAST(d AS DATE)
GROUP BY d, t.PULocationID QUALIFY rank <= 5
"""


def top_zones_history(trips: DataFrame, first_run, last_run, n: int = 5, ts: str = PICKUP,
                      key: str = PICKUP_ZONE) -> DataFrame:
    """The cumulative top-``n`` zone leaderboard of every run date in a range.

    Business day B ranks trips picked up strictly before B. Instead of joining
    the trips to every day, trips are counted once per (first business day
    they count for, zone); a running sum per zone gives each zone's total at
    the days it changes, and each total is repeated until the zone's next
    change. The expansion is at most zones x days, and only the per-day
    ranking sees it.
    """
    b0, b1 = _business_days(first_run, last_run)
    added = (trips.select(F.to_date(F.col(ts)).alias("d"), F.col(key).alias("zone"))
             .where(F.col("d") < F.lit(b1))
             .select(F.greatest(F.date_add("d", 1), F.lit(b0)).alias("day"), "zone")
             .groupBy("day", "zone").agg(F.count(F.lit(1)).alias("added")))
    w = Window.partitionBy("zone").orderBy("day")
    totals = (added
              .withColumn("total", F.sum("added").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(w), 1),
                                               F.lit(b1))))
    daily = totals.select("zone", "total", F.explode(
        F.sequence("day", "until", F.expr("INTERVAL 1 DAY"))).alias("day"))
    ranked = dense_rank_top(daily, "total", n, partition_by=["day"])
    return ranked.select(day_text("day").alias("transaction_date"),
                         F.col("zone").alias("taxi_zone_id"), "rank")


def publish_top_zones_history(trips: DataFrame, table: str, first_run, last_run,
                              n: int = 5) -> None:
    """Store the history keyed by business day, replacing the days it covers.

    Days that no trip precedes have no leaderboard, and lose one stored before.
    """
    rows = top_zones_history(trips, first_run, last_run, n)
    if tables.table_exists(trips.sparkSession, table):
        tables.overwrite_partitions(rows, table)
        day, last = _business_days(first_run, last_run)
        first_pickup = trips.agg(F.min(F.to_date(PICKUP))).first()[0]
        empty = []
        while day <= last and (first_pickup is None or day <= first_pickup):
            empty.append(day.isoformat())
            day += dt.timedelta(days=1)
        tables.drop_partitions(trips.sparkSession, table, "transaction_date", empty)
    else:
        tables.append_table(rows, table, partition_by=["transaction_date"])


HISTORY_GAPS_AND_RERUNS_SQL = """
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS transaction_date
              FROM generate_series(DATE '2023-12-31', DATE '2024-03-31', INTERVAL 1 DAY) AS t(d)),
s AS (SELECT transaction_date, count(*) AS runs,
             count(DISTINCT total_transactions) AS distinct_counts
      FROM transaction_history GROUP BY ALL)
SELECT days.transaction_date, coalesce(runs, 0) AS runs,
       CASE WHEN coalesce(runs, 0) = 0 THEN 'missing' WHEN runs = 1 THEN 'once'
            ELSE 'rerun' END AS status,
       coalesce(distinct_counts, 0) AS distinct_counts
FROM days LEFT JOIN s USING (transaction_date)
"""


def history_gaps_and_reruns(series: DataFrame, first_run, last_run) -> DataFrame:
    """For each business day of the range: how often it was counted, and how many counts differ."""
    b0, b1 = _business_days(first_run, last_run)
    days = calendar(series.sparkSession, b0, b1, "day").select(
        day_text("day").alias("transaction_date"))
    stats = series.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("total_transactions").alias("distinct_counts"))
    runs = F.coalesce(F.col("runs"), F.lit(0)).cast("bigint")
    return (days.join(stats, "transaction_date", "left")
            .select("transaction_date", runs.alias("runs"),
                    F.when(runs == 0, "missing").when(runs == 1, "once")
                    .otherwise("rerun").alias("status"),
                    F.coalesce(F.col("distinct_counts"), F.lit(0)).cast("bigint")
                    .alias("distinct_counts")))


def history_latest_per_day(series: DataFrame) -> DataFrame:
    """The latest run of each business day (the text clock orders like time) and its run count."""
    return series.groupBy("transaction_date").agg(
        F.max_by("total_transactions", "calculated_at").alias("total_transactions"),
        F.max("calculated_at").alias("calculated_at"),
        F.count(F.lit(1)).alias("runs"))


# The latest stored run of each business day against a recount of the curated trips.
STALE_DAILY_COUNTS_SQL = """
WITH latest AS (
  SELECT transaction_date, arg_max(total_transactions, calculated_at) AS stored_total,
         max(calculated_at) AS calculated_at
  FROM transaction_history GROUP BY transaction_date),
fresh AS (
  SELECT strftime(CAST(lpep_pickup_datetime AS DATE), '%Y-%m-%d') AS transaction_date,
         count(*) AS n
  FROM taxi_trips WHERE VendorID = 2 AND lpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT l.transaction_date, l.stored_total, coalesce(f.n, 0) AS fresh_total,
       coalesce(f.n, 0) - l.stored_total AS difference, l.calculated_at,
       coalesce(f.n, 0) <> l.stored_total AS stale
FROM latest l LEFT JOIN fresh f USING (transaction_date)
"""


def stale_daily_counts(trips: DataFrame, series: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Each business day of the stored series: its latest stored count against a recount.

    The daily job never revisits a day, so rows delivered after a day was
    counted leave its stored count short; ``stale`` marks days whose count
    differs from a recount of ``trips`` now. The series is reduced to one row
    per day first, and the trips are aggregated per day before they meet it;
    only days of the series are recounted (their range bounds the scan).
    """
    latest = history_latest_per_day(series).select(
        "transaction_date", F.col("total_transactions").alias("stored_total"), "calculated_at")
    bounds = series.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    day = F.to_date(F.col(ts))
    counted = trips.where(day.isNotNull())
    if bounds[0] is not None:
        counted = counted.where(day.between(F.lit(parse_day(bounds[0])),
                                            F.lit(parse_day(bounds[1]))))
    fresh = (counted.groupBy(day_text(day).alias("transaction_date"))
             .agg(F.count(F.lit(1)).alias("n")))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (latest.join(fresh, "transaction_date", "left")
            .select("transaction_date", "stored_total", n.alias("fresh_total"),
                    (n - F.col("stored_total")).alias("difference"), "calculated_at",
                    (n != F.col("stored_total")).alias("stale")))


# The stored series after replacing exactly the stale days with fresh counts.
REPUBLISH_STALE_DAYS_SQL = """
WITH latest AS (
  SELECT transaction_date, arg_max(total_transactions, calculated_at) AS stored_total
  FROM transaction_history GROUP BY transaction_date),
fresh AS (
  SELECT strftime(CAST(lpep_pickup_datetime AS DATE), '%Y-%m-%d') AS transaction_date,
         count(*) AS n
  FROM taxi_trips WHERE VendorID = 2 AND lpep_pickup_datetime IS NOT NULL GROUP BY ALL),
stale AS (
  SELECT l.transaction_date, coalesce(f.n, 0) AS n
  FROM latest l LEFT JOIN fresh f USING (transaction_date)
  WHERE coalesce(f.n, 0) <> l.stored_total)
SELECT transaction_date, total_transactions, calculated_at FROM transaction_history
WHERE transaction_date NOT IN (SELECT transaction_date FROM stale)
UNION ALL
SELECT transaction_date, n, '2024-04-01 00:00:00' FROM stale
"""


def republish_stale_days(trips: DataFrame, table: str,
                         clock: dt.datetime | None = None) -> list[str]:
    """Recount and replace the days of a stored series whose latest count is stale.

    The series must be partitioned by ``transaction_date``. Only stale days
    are rewritten (one fresh row each); every other day keeps its rows,
    duplicates included. Returns the days replaced; a second run finds none.
    """
    series = trips.sparkSession.table(table)
    stale = stale_daily_counts(trips, series).where(F.col("stale"))
    # One row per stale business day: bounded by the length of the series.
    days = sorted(r[0] for r in stale.select("transaction_date").collect())
    if days:
        daily_count_republish(trips, table, days, clock)
    return days


# ---------------------------------------------------------------------------
# Runs on a data folder

# Days recounted by the example republish run.
REPUBLISH_DAYS = ("2024-01-15", "2024-02-19")


def run_daily_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), DAILY_SERIES_TABLE)
    trips = curated_rows(raw_trips(spark, data_dir))
    daily_count_backfill(trips, table, FIRST_RUN_DATE, LAST_RUN_DATE, run_clock(LAST_RUN_DATE))
    return spark.table(table)


def run_daily_count_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), DAILY_SERIES_TABLE)
    tables.append_table(transaction_history(spark, data_dir), table)
    trips = curated_rows(raw_trips(spark, data_dir))
    return daily_count_catch_up(trips, table, FIRST_RUN_DATE, LAST_RUN_DATE,
                                run_folder(spark, "catch_up"), run_clock(LAST_RUN_DATE))


def run_daily_count_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), DAILY_SERIES_TABLE)
    tables.append_table(transaction_history(spark, data_dir), table,
                        partition_by=["transaction_date"])
    trips = curated_rows(raw_trips(spark, data_dir))
    daily_count_republish(trips, table, list(REPUBLISH_DAYS), run_clock(LAST_RUN_DATE))
    return spark.table(table).select(*SERIES_COLUMNS)


def run_top_zones_history(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), "daily_topfive_taxi_zone_history")
    trips = curated_rows(raw_trips(spark, data_dir))
    publish_top_zones_history(trips, table, FIRST_RUN_DATE, LAST_RUN_DATE)
    return spark.table(table).select("transaction_date", "taxi_zone_id", "rank")


def run_history_gaps_and_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_gaps_and_reruns(transaction_history(spark, data_dir), FIRST_RUN_DATE,
                                   LAST_RUN_DATE)


def run_history_latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_latest_per_day(transaction_history(spark, data_dir))


def run_stale_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_daily_counts(curated_rows(raw_trips(spark, data_dir)),
                              transaction_history(spark, data_dir))


def run_republish_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    table = in_db(run_database(spark), DAILY_SERIES_TABLE)
    tables.append_table(transaction_history(spark, data_dir), table,
                        partition_by=["transaction_date"])
    trips = curated_rows(raw_trips(spark, data_dir))
    republish_stale_days(trips, table, run_clock(LAST_RUN_DATE))
    return spark.table(table).select(*SERIES_COLUMNS)
