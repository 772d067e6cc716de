"""Catalog tables: create, append, replace, drop, evolve and describe.

Tables default to Parquet, which every session supports. Where a session has
an evolvable table format installed (for example Iceberg), pass it as
``provider``. Replacing a table never drops the old one before the new data
is written, so a failed run leaves the previous table readable.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F


def split_name(table: str) -> tuple[str | None, str]:
    db, _, name = table.rpartition(".")
    return (db or None), name


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create a namespace unless it exists, optionally at an explicit location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")


def table_exists(spark: SparkSession, table: str) -> bool:
    """True if the catalog holds a table (not a temporary view) of that name."""
    return spark.catalog.tableExists(table)


def drop_table(spark: SparkSession, table: str, if_exists: bool = True) -> None:
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{table}")


def show_create_table(spark: SparkSession, table: str) -> str:
    """The table's creation statement."""
    return spark.sql(f"SHOW CREATE TABLE {table}").first()["createtab_stmt"]


def describe_schema(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, nullable)`` of a dataset, in column order."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


def result_format(spark: SparkSession) -> str:
    """Format of small result tables: Hive text where the session uses the Hive
    catalog, so any Hive client can read them; Parquet otherwise."""
    impl = spark.conf.get("spark.sql.catalogImplementation", "in-memory")
    return "hive" if impl == "hive" else "parquet"


def table_provider(spark: SparkSession, table: str) -> str:
    """The storage format of an existing table (``parquet``, ``hive``, ...)."""
    rows = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
            .where(F.col("col_name") == "Provider").collect())
    return rows[0]["data_type"].lower() if rows else "parquet"


def append_table(df: DataFrame, table: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Append to a table, creating it in ``fmt`` if absent. Rerunning appends the rows again.

    An existing table keeps its own format, whatever ``fmt`` says.
    """
    if table_exists(df.sparkSession, table):
        fmt = table_provider(df.sparkSession, table)
    if partition_by:
        # Size write tasks per partition value, so each folder gets few files.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def create_table_as(df: DataFrame, table: str, provider: str = "parquet") -> None:
    """Create a table from a query; fails if it exists, leaving that table intact."""
    df.writeTo(table).using(provider).create()


def _staging_name(table: str, tag: str) -> str:
    db, name = split_name(table)
    staged = f"{name}__{tag}_{uuid.uuid4().hex[:8]}"
    return f"{db}.{staged}" if db else staged


def _rename_target(table: str) -> str:
    # ALTER TABLE ... RENAME TO keeps the database of the source table.
    db, name = split_name(table)
    return f"{db}.{name}" if db else name


def replace_table(df: DataFrame, table: str, provider: str = "parquet",
                  partition_by: list[str] | None = None) -> None:
    """Replace ``table`` with ``df``; the old table stays readable until the new data is written.

    The rows go to a staging table first, then the names are swapped and the
    old table is dropped. ``df`` may read ``table`` itself.
    """
    spark = df.sparkSession
    staged = _staging_name(table, "new")
    writer = df.write.format(provider).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staged)
    if not table_exists(spark, table):
        spark.sql(f"ALTER TABLE {staged} RENAME TO {_rename_target(table)}")
        return
    retired = _staging_name(table, "old")
    spark.sql(f"ALTER TABLE {table} RENAME TO {retired}")
    try:
        spark.sql(f"ALTER TABLE {staged} RENAME TO {_rename_target(table)}")
    except Exception:
        spark.sql(f"ALTER TABLE {retired} RENAME TO {_rename_target(table)}")
        raise
    spark.sql(f"DROP TABLE {retired}")


def recreate_table(df: DataFrame, table: str, provider: str = "parquet") -> None:
    """Drop-then-create semantics without the window in which no table exists."""
    replace_table(df, table, provider)


def drop_column(spark: SparkSession, table: str, column: str, provider: str = "parquet") -> None:
    """Remove a column from a stored table and keep every row.

    Formats with in-place schema evolution drop it with ``ALTER TABLE``; others
    are rewritten without the column and swapped in. An unknown column is an
    error and leaves the table unchanged.
    """
    current = spark.table(table)
    if column not in current.columns:
        raise ValueError(f"column {column!r} is not in {table}")
    if provider.lower() not in ("parquet", "csv", "json", "orc", "hive", "text"):
        spark.sql(f"ALTER TABLE {table} DROP COLUMN `{column}`")
        return
    replace_table(current.drop(column), table, provider)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block and restore it afterwards."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` holds rows for.

    Columns are matched to the table's order by name; other partitions are
    never rewritten. The new files are staged and moved in at commit, so a
    failed run leaves the old partitions in place.
    """
    spark = df.sparkSession
    target = spark.table(table)
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if not parts:
        raise ValueError(f"{table} is not partitioned; refusing a partition overwrite")
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        (df.select(*target.columns).hint("rebalance", *parts).write
         .insertInto(table, overwrite=True))


def drop_partitions(spark: SparkSession, table: str, column: str, values: list[str]) -> None:
    """Drop the partitions of ``table`` with these values of ``column``, where there are any."""
    if values:
        parts = ", ".join(f"PARTITION ({column} = '{value}')" for value in values)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")
