"""What the corpus operators share: the tables they read, word counts, and saved results."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from tripmart.session import run_folder
from tripmart.sources.files import read_dataset


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the cluster's shared folder and read back.

    It cuts the lineage, is compressed, and outlives any executor. Use it for
    what several later steps read.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Runs of characters other than space and the ASCII controls 9 to 13; 0 without a text."""
    return pa.array([len(text.as_py().split()) if text.is_valid else 0
                     for text in texts.cast(pa.binary())], pa.int64())
