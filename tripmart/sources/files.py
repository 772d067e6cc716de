"""Generic scans: Parquet paths, catalog tables, SQL over tables and views."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.paths import hadoop_path


def dataset_path(data_dir: str, name: str) -> str:
    """Path of the Parquet dataset ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet file at ``path`` (a file, folder or any Hadoop URI) as one table.

    The schema is the one the files carry; nothing is declared or cast.
    """
    return spark.read.parquet(path)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, dataset_path(data_dir, name))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """All Parquet files or folders in ``folder`` as one table, though their columns changed over time.

    Columns match by name, in any position or case. Where types differ, the
    column takes the wider one, and a column that a delivery lacks is NULL in
    its rows. The delivery that comes first by name gives the order and spelling
    of columns; new ones follow. Deliveries with equal columns are read together.
    """
    root, fs = hadoop_path(spark, folder)
    paths = sorted(status.getPath().toString() for status in fs.listStatus(root)
                   if not status.getPath().getName().startswith(("_", ".")))
    alike: dict[str, list[str]] = {}
    for path in paths:
        alike.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    tables = [spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*group)
              for schema, group in alike.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table by its qualified name."""
    return spark.table(table)


def read_table_sql(spark: SparkSession, table: str) -> DataFrame:
    """``SELECT *`` from a catalog table, with the name bound as an identifier."""
    return spark.sql("SELECT * FROM IDENTIFIER(:table)", args={"table": table})


def query_view(df: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=args or {})


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a dataset; only a bounded number of rows is read."""
    if n <= 0:
        raise ValueError("n must be positive")
    return df.limit(n)
