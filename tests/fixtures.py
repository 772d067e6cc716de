"""Small trip tables built by the tests, with the awkward rows the jobs must handle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TRIP_SCHEMA = ("trip_id bigint, VendorID int, lpep_pickup_datetime timestamp_ntz, "
               "lpep_dropoff_datetime timestamp_ntz, PULocationID int")


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


# Made-up trips: leap day, both midnight edges, NULL vendor, NULL pick-up, NULL
# drop-off, NULL zone, a stray year, and a tie on the latest drop-off.
EDGE_ROWS = [
    (1, 2, "2024-02-28 23:59:59.999999", "2024-02-29 00:10:00", 10),
    (2, 2, "2024-02-29 00:00:00", "2024-02-29 00:20:00", 20),
    (3, 2, "2024-02-29 23:59:59.999999", "2024-03-01 00:15:00", 20),
    (4, 2, "2024-03-01 00:00:00", "2024-03-01 00:30:00", 20),
    (5, 1, "2024-02-29 12:00:00", "2024-03-11 00:00:00", 30),
    (6, None, "2024-02-29 12:00:00", "2024-02-29 12:30:00", 30),
    (7, 2, None, "2024-02-29 13:00:00", 10),
    (8, 2, "2024-02-27 08:00:00", None, None),
    (9, 2, "2023-12-31 23:50:00", "2024-01-01 00:05:00", 10),
    (10, 2, "2024-03-10 02:30:00", "2024-03-10 04:00:00", 40),
    (11, 2, "2024-03-10 03:45:00", "2024-03-10 04:00:00", 40),
]


def edge_trips(spark: SparkSession) -> DataFrame:
    rows = [(i, v, ts(p), ts(d), z) for i, v, p, d, z in EDGE_ROWS]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def tied_zones(spark: SparkSession) -> DataFrame:
    """Zones 1..9 with 9, 9, 7, 5, 5, 3, 2, 2 and 1 trips, all on 2024-01-02."""
    counts = [9, 9, 7, 5, 5, 3, 2, 2, 1]
    rows, trip = [], 0
    for zone, n in enumerate(counts, start=1):
        for _ in range(n):
            trip += 1
            rows.append((trip, 2, ts("2024-01-02 10:00:00"), ts("2024-01-02 10:30:00"), zone))
    return spark.createDataFrame(rows, TRIP_SCHEMA)
