"""The raw trip delivery and the tables that describe it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.sources.files import read_dataset, read_parquet

# Columns of a raw trip delivery, in file order.
RAW_TRIP_COLUMNS = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
)

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
VENDOR = "VendorID"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"

# Meter vendor whose trips make up the curated table.
CURATED_VENDOR = 2


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file of a raw trip folder (or one file), schema as stored."""
    return read_parquet(spark, path)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "taxi_trips")


def curated_rows(raw: DataFrame, vendor: int = CURATED_VENDOR) -> DataFrame:
    """Raw rows of the curated vendor; NULL and other vendors are dropped."""
    return raw.where(F.col(VENDOR) == F.lit(vendor))


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "taxi_zones")


def trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trip_codes")


def code_labels(codes: DataFrame, code_set: str) -> DataFrame:
    """``(code, label)`` of one code set, one row per code.

    The code list may repeat a row; those are copies, so one label per code is kept.
    """
    return (codes.where(F.col("code_set") == code_set)
            .groupBy("code").agg(F.min("label").alias("label")))


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "transaction_history")
