"""Sinks and table management, each in a fresh database and folder."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_trips
from tripmart.plans import backfill as B
from tripmart.plans import warehouse as W
from tripmart.sinks import csv as csv_sink
from tripmart.sinks import tables
from tripmart.sources.trips import curated_rows

CLOCK = dt.datetime(2024, 3, 1, 0, 0, 0)


@pytest.fixture()
def db(spark, scratch_dir):
    name = f"test_db_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, name, f"{scratch_dir}/{name}")
    return name


def test_curated_append_twice_doubles_every_row(spark, db):
    raw = edge_trips(spark)
    W.curate_trips(raw, f"{db}.curated")
    W.curate_trips(raw, f"{db}.curated")
    table = spark.table(f"{db}.curated")
    assert table.count() == 18
    types = dict(table.dtypes)
    assert types["lpep_pickup_datetime"] == types["lpep_dropoff_datetime"] == "timestamp"


def test_daily_count_rerun_appends_a_second_row(spark, db):
    trips = curated_rows(edge_trips(spark))
    for _ in range(2):
        W.publish_daily_count(trips, f"{db}.daily", "2024-03-01", CLOCK)
    rows = spark.table(f"{db}.daily").collect()
    assert [(r.transaction_date, r.total_transactions) for r in rows] == [("2024-02-29", 2)] * 2


def test_republish_replaces_only_the_chosen_day(spark, db):
    days = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(30)]
    series = spark.createDataFrame(
        [(d.isoformat(), 100 + i, "2024-03-02 00:00:00") for i, d in enumerate(days)],
        "transaction_date string, total_transactions bigint, calculated_at string")
    table = f"{db}.series"
    tables.append_table(series, table, partition_by=["transaction_date"])
    trips = curated_rows(edge_trips(spark))
    for _ in range(2):
        B.daily_count_republish(trips, table, ["2024-02-29"], CLOCK)
    after = {r.transaction_date: (r.total_transactions, r.calculated_at)
             for r in spark.table(table).collect()}
    assert len(after) == 30 and spark.table(table).count() == 30
    assert after["2024-02-29"] == (2, "2024-03-01 00:00:00")
    for i, d in enumerate(days):
        if d != dt.date(2024, 2, 29):
            assert after[d.isoformat()] == (100 + i, "2024-03-02 00:00:00")


def test_republish_refuses_an_unpartitioned_table(spark, db):
    tables.append_table(spark.createDataFrame(
        [("2024-02-29", 1, "x")], "transaction_date string, total_transactions bigint, "
        "calculated_at string"), f"{db}.flat")
    with pytest.raises(ValueError):
        B.daily_count_republish(curated_rows(edge_trips(spark)), f"{db}.flat", ["2024-02-29"])


def test_catch_up_twice_adds_nothing_the_second_time(spark, db, scratch_dir):
    table = f"{db}.series"
    tables.append_table(spark.createDataFrame(
        [("2024-02-28", 7, "old"), ("2024-02-28", 8, "older")],
        "transaction_date string, total_transactions bigint, calculated_at string"), table)
    trips = curated_rows(edge_trips(spark))
    first = B.daily_count_catch_up(trips, table, "2024-02-28", "2024-03-03",
                                   f"{scratch_dir}/a", CLOCK).collect()
    assert sorted((r.transaction_date, r.total_transactions) for r in first) == [
        ("2024-02-27", 1), ("2024-02-29", 2), ("2024-03-01", 1), ("2024-03-02", 0)]
    second = B.daily_count_catch_up(trips, table, "2024-02-28", "2024-03-03",
                                    f"{scratch_dir}/b", CLOCK)
    assert second.count() == 0
    assert spark.table(table).count() == 6


def test_create_twice_fails_and_keeps_the_first_table(spark, db):
    raw = edge_trips(spark)
    tables.create_table_as(raw, f"{db}.snap")
    with pytest.raises(Exception):
        tables.create_table_as(raw.limit(1), f"{db}.snap")
    assert spark.table(f"{db}.snap").count() == 11


def test_drop_column_keeps_rows_and_order(spark, db):
    raw = edge_trips(spark)
    before, after = W.snapshot_drop_column(raw, f"{db}.snap", "VendorID")
    table = spark.table(f"{db}.snap")
    assert table.count() == 11
    assert table.columns == [c for c in raw.columns if c != "VendorID"]
    assert "VendorID" in before and "VendorID" not in after


def test_drop_unknown_column_fails_and_changes_nothing(spark, db):
    tables.create_table_as(edge_trips(spark), f"{db}.snap")
    with pytest.raises(ValueError):
        tables.drop_column(spark, f"{db}.snap", "no_such_column")
    assert spark.table(f"{db}.snap").columns == edge_trips(spark).columns


def test_failed_replace_leaves_the_previous_table(spark, db):
    table = f"{db}.board"
    tables.replace_table(spark.createDataFrame([(1, 1)], "zone int, rank int"), table)
    broken = spark.range(3).select(
        F.col("id").cast("int").alias("zone"),
        F.raise_error(F.lit("boom")).cast("int").alias("rank"))
    with pytest.raises(Exception):
        tables.replace_table(broken, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 1)]


def test_sample_extract_rebuilds_a_small_table(spark, db):
    result = W.sample_extract_table(edge_trips(spark), f"{db}.extract", n=4)
    assert result.raw_rows == 11
    W.sample_extract_table(edge_trips(spark), f"{db}.extract", n=4)
    assert spark.table(f"{db}.extract").count() == 4


def test_export_twice_keeps_only_the_second(spark, scratch_dir):
    path = f"{scratch_dir}/export"
    raw = edge_trips(spark)
    csv_sink.export_csv(raw, path)
    csv_sink.export_csv(raw.where("trip_id = 1"), path)
    assert csv_sink.read_csv(spark, path, raw.schema).count() == 1


def test_export_round_trip_keeps_microseconds_text_and_nulls(spark, scratch_dir):
    path = f"{scratch_dir}/export"
    rows = W.curated_table_rows(edge_trips(spark).withColumn(
        # made-up text with spaces and accents, plus a negative zero amount
        "note", F.when(F.col("trip_id") == 1, F.lit("  Café ")).otherwise(F.lit(None)))
        .withColumn("amount", F.lit(-0.0)))
    csv_sink.export_csv(rows, path)
    back = csv_sink.read_csv(spark, path, rows.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()),
                                                                 key=str)


def test_single_file_report(spark, scratch_dir):
    path = f"{scratch_dir}/board"
    board = W.top_five_pickup_zones(curated_rows(edge_trips(spark)), "2024-03-01", 5, CLOCK)
    W.top_zones_report(board, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert csv_sink.read_csv(spark, path, board.schema).count() == 2


def test_sorted_report_files_follow_the_date_order(spark, scratch_dir):
    path = f"{scratch_dir}/series"
    series = spark.createDataFrame(
        [(f"2024-01-{d:02d}", d, "c") for d in range(28, 0, -1)],
        "transaction_date string, total_transactions bigint, calculated_at string"
    ).repartition(4)
    W.daily_count_report(series, path)
    lines = []
    for part in sorted(f for f in os.listdir(path) if f.startswith("part-")):
        with open(f"{path}/{part}", encoding="utf-8") as fh:
            lines += [ln.split(",")[0] for ln in fh.read().splitlines()[1:]]
    assert lines == sorted(lines) and len(lines) == 28


def test_curate_by_day_reload_is_idempotent_and_keeps_absent_days(spark, db):
    table = f"{db}.by_day"
    raw = edge_trips(spark)
    W.curate_trips_by_day(raw, table)
    W.curate_trips_by_day(raw, table)
    assert spark.table(table).count() == 9
    W.curate_trips_by_day(raw.where("trip_id = 2"), table)
    by_day = spark.table(table)
    assert by_day.count() == 8
    assert by_day.where("pickup_date = DATE'2024-02-29'").count() == 1
    assert by_day.where("pickup_date IS NULL").count() == 1


def test_republishing_stale_days_twice_finds_none_the_second_time(spark, db, sf_small):
    from tripmart.sources.trips import curated_rows, raw_trips, transaction_history

    table = f"{db}.daily_transaction"
    tables.append_table(transaction_history(spark, sf_small), table, partition_by=["transaction_date"])
    trips = curated_rows(raw_trips(spark, sf_small))
    first = B.republish_stale_days(trips, table, dt.datetime(2024, 4, 1))
    once = sorted(tuple(r) for r in spark.table(table).collect())
    assert first and B.republish_stale_days(trips, table, dt.datetime(2024, 4, 1)) == []
    assert sorted(tuple(r) for r in spark.table(table).collect()) == once


def test_export_round_trip_keeps_empty_texts_and_line_breaks(spark, scratch_dir):
    rows = [(1, ""), (2, None), (3, "two\nlines"), (4, " spaces "), (None, 'a "quote", and comma')]
    df = spark.createDataFrame(rows, "id bigint, note string")
    csv_sink.export_csv(df, f"{scratch_dir}/texts")
    assert set(map(tuple, csv_sink.read_csv(spark, f"{scratch_dir}/texts", df.schema).collect())) == set(rows)


def test_history_days_that_lost_their_trips_are_dropped(spark):
    from tests.fixtures import ts
    from tripmart.plans.backfill import publish_top_zones_history
    from tripmart.session import run_database

    def trips(*days):
        return spark.createDataFrame([(ts(f"{day} 10:00:00"), 7) for day in days],
                                     "lpep_pickup_datetime timestamp_ntz, PULocationID int")

    table = f"{run_database(spark)}.zones_history"
    publish_top_zones_history(trips("2024-01-01", "2024-01-03"), table, "2024-01-03", "2024-01-06")
    assert spark.table(table).count() == 4
    publish_top_zones_history(trips("2024-01-03"), table, "2024-01-03", "2024-01-06")
    assert {r.transaction_date for r in spark.table(table).collect()} == {"2024-01-04", "2024-01-05"}


def test_validation_counts_the_rows_of_one_load(spark, odd_dir):
    from tripmart.plans.quality import validate_and_route, validate_trips
    from tripmart.session import run_database
    from tripmart.sources.trips import raw_trips, taxi_zones

    db, raw = run_database(spark), raw_trips(spark, odd_dir)
    for _ in range(2):
        counts = validate_and_route(raw, taxi_zones(spark, odd_dir), f"{db}.good", f"{db}.bad")
        assert sum(r["rows"] for r in counts.collect()) == raw.count()
    judged = validate_trips(raw, taxi_zones(spark, odd_dir))
    assert {(r.quarantine_reason, r.rows) for r in counts.collect()} == {
        (r.quarantine_reason, r["count"]) for r in judged.groupBy("quarantine_reason").count().collect()}
    assert spark.table(f"{db}.good").count() == 2 * judged.where("quarantine_reason IS NULL AND VendorID = 2").count()
    assert spark.table(f"{db}.good").schema["lpep_pickup_datetime"].dataType.simpleString() == "timestamp"
    assert spark.table(f"{db}.bad").count() == 2 * judged.where("quarantine_reason IS NOT NULL").count()


def test_csv_files_hold_a_limited_number_of_rows(spark, scratch_dir):
    rows = spark.range(25).coalesce(1)
    csv_sink.export_csv(rows, f"{scratch_dir}/parts", rows_per_file=10)
    csv_sink.export_csv_single(rows, f"{scratch_dir}/single")
    parts, single = (csv_sink.read_csv(spark, f"{scratch_dir}/{name}", rows.schema) for name in ("parts", "single"))
    assert (len(parts.inputFiles()), len(single.inputFiles())) == (3, 1)
    assert sorted(r.id for r in parts.collect()) == sorted(r.id for r in single.collect()) == list(range(25))
