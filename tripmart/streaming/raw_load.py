"""Incremental load of raw trip files into the curated table.

The raw folder is read as a stream of files: the stream's source log records
which files were taken and the Parquet file sink's commit log records which
output files belong to the table, both committed per micro-batch. A rerun
therefore loads only files not committed before, a stopped run leaves no
visible partial output, and a run with no new file adds nothing. The catalog
table over that output reads through the same log, so only this load may add
rows to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.common import CURATED_TABLE, in_db
from tripmart.plans.warehouse import curated_table_rows
from tripmart.session import run_database, run_folder
from tripmart.sources.trips import CURATED_VENDOR, RAW_TRIP_COLUMNS
from tripmart.streaming.feed_stream import run_available

RAW_FILES = "taxi_trips*.parquet"


def incremental_raw_load(spark: SparkSession, raw_folder: str, table_path: str,
                         checkpoint: str, file_glob: str = "*.parquet",
                         vendor: int = CURATED_VENDOR, max_files: int | None = None,
                         table: str | None = None) -> None:
    """Load the raw files not loaded before into the curated table at ``table_path``.

    ``file_glob`` names the entries of ``raw_folder`` to load: files, or folders of part files.
    ``table`` is the catalog name of the curated table, if it is to have one.
    """
    raw_files = f"{raw_folder.rstrip('/')}/{file_glob}"
    reader = spark.readStream.schema(spark.read.parquet(raw_files).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    rows = curated_table_rows(reader.parquet(raw_files), vendor)
    run_available(rows, checkpoint, path=table_path)
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{table_path}'")
        spark.catalog.refreshTable(table)


def run_incremental_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "incremental_raw_load")
    table = in_db(run_database(spark), CURATED_TABLE)
    for _ in range(2):
        incremental_raw_load(spark, data_dir, f"{root}/curated", f"{root}/_checkpoint",
                             RAW_FILES, table=table)
    return spark.table(table).select(*RAW_TRIP_COLUMNS)
