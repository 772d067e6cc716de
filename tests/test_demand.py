"""The training table of demand forecasts against reference SQL and by its own laws."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import data_root, duckdb_frame
from tests.fixtures import ts
from tripmart.plans import demand as D


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_table_matches_reference_sql(spark, folder):
    data_dir = str(data_root() / folder)
    found = D.run_demand_training_table(spark, data_dir).toPandas()
    want = duckdb_frame(data_dir, D.DEMAND_TRAINING_TABLE_SQL)
    assert len(found) == len(want) == found.LocationID.nunique() * 91 * 24 and found.trips.sum() > 0
    rounded = "SELECT * REPLACE (round(week_mean, 9) AS week_mean) FROM"
    assert duckdb.sql(f"{rounded} found EXCEPT {rounded} want").fetchall() == []


def test_only_earlier_pickups_are_known(spark):
    trips = [("2024-01-08 09:59:59", 1), ("2024-01-08 10:00:00", 1), ("2024-01-01 10:30:00", 1),
             ("2024-01-01 09:30:00", 1), ("2024-01-08 10:05:00", 9), (None, 1)]
    raw = spark.createDataFrame([(ts(at), zone) for at, zone in trips],
                                "lpep_pickup_datetime timestamp_ntz, PULocationID int")
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    rows = D.demand_training_table(raw, zones, "2024-01-08", "2024-01-08").collect()
    found = {(r.LocationID, r.hour_start.hour): tuple(r)[2:] for r in rows}
    assert len(rows) == len(found) == 48
    assert found[1, 10] == (1, 1, 0, 1, pytest.approx(2 / 168))
    assert found[2, 10] == (0, 0, 0, 0, 0.0)
