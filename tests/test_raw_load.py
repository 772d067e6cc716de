"""Incremental raw load: every delivered file is loaded exactly once across reruns."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pandas as pd

from tests.compare import data_root
from tripmart.session import run_database
from tripmart.streaming.raw_load import incremental_raw_load

KEY = ("lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
       "fare_amount", "total_amount")


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v.item() if hasattr(v, "item") else v


def _multiset(frame: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row)
                   for row in frame[list(KEY)].astype(object).itertuples(index=False))


def test_reruns_load_each_delivery_once(spark, scratch_dir):
    raw = pd.read_parquet(str(data_root() / "odd" / "taxi_trips.parquet"))
    src, table, checkpoint = f"{scratch_dir}/raw", f"{scratch_dir}/curated", f"{scratch_dir}/ck"
    os.makedirs(src)
    parts = np.array_split(np.arange(len(raw)), 3)
    raw.iloc[parts[0]].to_parquet(f"{src}/taxi_trips-0.parquet", index=False)
    incremental_raw_load(spark, src, table, checkpoint, "taxi_trips*.parquet")
    for i in (1, 2):
        raw.iloc[parts[i]].to_parquet(f"{src}/taxi_trips-{i}.parquet", index=False)
    incremental_raw_load(spark, src, table, checkpoint, "taxi_trips*.parquet", max_files=1)
    loaded = spark.read.parquet(table).toPandas()
    # A run with no new file adds nothing.
    incremental_raw_load(spark, src, table, checkpoint, "taxi_trips*.parquet")
    again = spark.read.parquet(table).toPandas()
    want = raw[raw.VendorID == 2]
    assert len(loaded) == len(want) == len(again)
    assert _multiset(loaded) == _multiset(want) == _multiset(again)


def test_a_table_may_be_a_folder_of_part_files(spark, scratch_dir):
    raw = pd.read_parquet(str(data_root() / "odd" / "taxi_trips.parquet"))
    os.makedirs(f"{scratch_dir}/raw/taxi_trips.parquet")
    for i, rows in enumerate(np.array_split(np.arange(len(raw)), 2)):
        raw.iloc[rows].to_parquet(f"{scratch_dir}/raw/taxi_trips.parquet/part-{i}.parquet", index=False)
    incremental_raw_load(spark, f"{scratch_dir}/raw", f"{scratch_dir}/curated", f"{scratch_dir}/ck",
                         "taxi_trips*.parquet")
    loaded = spark.read.parquet(f"{scratch_dir}/curated").toPandas()
    assert _multiset(loaded) == _multiset(raw[raw.VendorID == 2])


def test_the_catalog_table_shows_later_deliveries(spark, scratch_dir):
    raw = pd.read_parquet(str(data_root() / "odd" / "taxi_trips.parquet"))
    table = f"{run_database(spark)}.curated"
    os.makedirs(f"{scratch_dir}/raw")
    for i, rows in enumerate(np.array_split(np.arange(len(raw)), 2)):
        raw.iloc[rows].to_parquet(f"{scratch_dir}/raw/taxi_trips-{i}.parquet", index=False)
        incremental_raw_load(spark, f"{scratch_dir}/raw", f"{scratch_dir}/curated", f"{scratch_dir}/ck",
                             "taxi_trips*.parquet", table=table)
        loaded = raw.iloc[:rows[-1] + 1]
        assert _multiset(spark.table(table).toPandas()) == _multiset(loaded[loaded.VendorID == 2])
