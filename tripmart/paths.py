"""Files and folders on the storage that Spark writes to, local or shared."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this process created earlier in the same run."""
    found, fs = hadoop_path(spark, path)
    fs.delete(found, True)


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """The numbers N of the completely written ``batch-N`` folders in ``root``, in order."""
    found, fs = hadoop_path(spark, root)
    if not fs.exists(found):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(found)]
    return sorted(int(n[6:]) for n in names if n.startswith("batch-") and n[6:].isdigit()
                  and path_exists(spark, f"{root}/{n}/_SUCCESS"))
