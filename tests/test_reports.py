"""Values of the small reports: latest trips, schema description, preview and reads by SQL."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.compare import data_root
from tripmart.plans import warehouse as W
from tripmart.plans.backfill import run_history_latest_per_day
from tripmart.plans.quality import run_profile_trip_columns
from tripmart.session import run_database
from tripmart.sinks.tables import append_table
from tripmart.sources.files import read_table_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_trips_are_those_that_ended_last(spark, folder):
    raw = pd.read_parquet(data_root() / folder / "taxi_trips.parquet")
    want = raw[raw.VendorID == 2].lpep_dropoff_datetime.nlargest(10)
    found = W.run_latest_trips_report(spark, str(data_root() / folder)).toPandas()
    assert (found.VendorID == 2).all() and list(found.columns) == list(raw.columns)
    assert sorted(found.lpep_dropoff_datetime) == sorted(want)


def test_schema_description_and_preview(spark, sf_small):
    rows = W.run_describe_table_schema(spark, sf_small).orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in rows[:2]] == [
        ("VendorID", "int"), ("lpep_pickup_datetime", "timestamp_ntz")]
    assert [r.position for r in rows] == list(range(1, 21))
    shown, raw = W.run_preview_rows(spark, sf_small), W.raw_trips(spark, sf_small)
    assert shown.count() == 5 and shown.exceptAll(raw).count() == 0


def test_a_stored_table_reads_the_same_by_sql(spark):
    table = f"{run_database(spark)}.numbers"
    append_table(spark.range(5), table)
    assert sorted(r.id for r in read_table_sql(spark, table).collect()) == list(range(5))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_column_profile_counts_rows_nulls_and_values(spark, folder):
    raw = pd.read_parquet(data_root() / folder / "taxi_trips.parquet")
    found = {r.column_name: (r.row_count, r.null_count, r.distinct_count)
             for r in run_profile_trip_columns(spark, str(data_root() / folder)).collect()}
    assert found == {c: (len(raw), raw[c].isna().sum(), raw[c].nunique()) for c in raw.columns}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_count_of_each_business_day(spark, folder):
    series = pd.read_parquet(data_root() / folder / "transaction_history.parquet")
    latest = series.groupby("transaction_date").calculated_at.max().to_dict()
    found = run_history_latest_per_day(spark, str(data_root() / folder)).collect()
    assert {r.transaction_date: r.calculated_at for r in found} == latest and len(found) == len(latest)
    stored = set(series.itertuples(index=False, name=None))
    assert all((r.transaction_date, r.total_transactions, r.calculated_at) in stored for r in found)
