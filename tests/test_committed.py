"""Folders with a commit log: what readers see before, during and after commits, and compaction."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.sinks.committed import CommittedFolder

SCHEMA = "k int, v string, day date"


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def some_rows(spark, start: int, end: int):
    """Made-up rows over four days, one of them null, with repeated rows."""
    return spark.range(start, end).select(
        (F.col("id") % 50).cast("int").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"),
        F.when(F.col("id") % 4 > 0, F.date_add(F.lit("2024-01-01"), (F.col("id") % 4).cast("int")))
        .alias("day"))


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_commits_replace_or_add_rows(spark, scratch_dir, partition_by):
    folder = CommittedFolder(spark, f"{scratch_dir}/t", SCHEMA, partition_by)
    assert folder.read().count() == 0 and folder.read().columns == ["k", "v", "day"]
    folder.append(some_rows(spark, 0, 40), "s", 0)
    folder.append(some_rows(spark, 0, 40), "s", 0)  # a replay
    folder.append(some_rows(spark, 40, 60), "s", 1)
    assert rows_of(folder.read()) == rows_of(some_rows(spark, 0, 60))
    new = some_rows(spark, 0, 8).where("day = '2024-01-02'")
    folder.replace(new)
    kept = some_rows(spark, 0, 60).where("day IS NULL OR day != '2024-01-02'")
    assert rows_of(folder.read()) == rows_of(new.union(kept) if partition_by else new)


def test_files_of_a_stopped_writer_are_not_read(spark, scratch_dir, monkeypatch):
    folder = CommittedFolder(spark, f"{scratch_dir}/t", SCHEMA, "day")
    folder.append(some_rows(spark, 0, 30))
    folder.append(some_rows(spark, 30, 40))
    with monkeypatch.context() as patch:
        patch.setattr(CommittedFolder, "_commit", lambda *_: 1 / 0)
        for write in (folder.append, folder.replace):
            with pytest.raises(ZeroDivisionError):
                write(some_rows(spark, 0, 20))
        with pytest.raises(ZeroDivisionError):
            folder.compact(1 << 20)
    assert rows_of(CommittedFolder(spark, f"{scratch_dir}/t", SCHEMA, "day").read()) == rows_of(
        some_rows(spark, 0, 40))


@pytest.mark.parametrize("plain", [True, False])
@pytest.mark.parametrize("partition_by", [None, "day"])
def test_compaction_keeps_rows_and_evens_files(spark, scratch_dir, plain, partition_by):
    folder = CommittedFolder(spark, f"{scratch_dir}/t", SCHEMA, partition_by)
    for start in range(0, 20_000, 4000):
        rows = some_rows(spark, start, start + 4000).repartition(5)
        if plain:
            writer = rows.write.mode("append")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder.path)
        else:
            folder.append(rows)
    target = 200_000
    assert folder.compact(target) > 0
    by_day: dict[str, list[int]] = {}
    for file, size in folder.files().items():
        by_day.setdefault(file.rpartition("/")[0], []).append(size)
    assert len(by_day) == (4 if partition_by else 1)
    for sizes in by_day.values():
        assert sum(size < target / 2 for size in sizes) <= 1 and max(sizes) <= 2 * target
    files = folder.files()
    assert folder.compact(target) == 0 and folder.files() == files
    assert rows_of(folder.read()) == rows_of(some_rows(spark, 0, 20_000))
    folder.append(some_rows(spark, 0, 10))
    assert folder.read().count() == 20_010
