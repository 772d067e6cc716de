"""CSV reports that read back to exactly the values written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Microsecond patterns: the CSV default keeps only milliseconds. Instants carry
# their offset so that a reader in another session time zone gets the same value.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# The writer trims spaces by default; text must keep its spaces.
_WRITE_ONLY = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Texts may hold line breaks, so a file is read by one task: about 100 MB of trips.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the folder at ``path`` with CSV part files that have a header row.

    No file holds more than ``rows_per_file`` rows; 0 sets no limit.
    """
    (df.write.options(**CSV_OPTIONS, **_WRITE_ONLY).option("maxRecordsPerFile", rows_per_file)
     .mode("overwrite").csv(path))


def export_csv_single(df: DataFrame, path: str) -> None:
    """The same as one part file; only for results of bounded size."""
    export_csv(df.coalesce(1), path, rows_per_file=0)


def export_csv_sorted(df: DataFrame, path: str, keys: list[str]) -> None:
    """The same in global key order: part files follow each other in key order."""
    export_csv(df.orderBy(*keys), path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with its declared schema (no inference).

    Texts may hold line breaks. A missing value is told from an empty text by a
    null marker that no text contains.
    """
    return (spark.read.options(**CSV_OPTIONS, multiLine="true", nullValue="\x00null\x00")
            .schema(schema).csv(path))
