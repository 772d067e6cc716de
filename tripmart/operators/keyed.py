"""A result table kept current by keyed upserts, for streaming aggregates.

Update-mode streaming aggregates emit the full new value of every key that
changed in a micro-batch. Upserting those rows by key is idempotent. The table
is a folder with a commit log, so a stopped upsert changes nothing, and a batch
rewrites only the partitions that it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripmart.sinks.committed import CommittedFolder


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class KeyedResultTable:
    """Table at ``path`` holding one row per ``keys`` (NULL keys allowed)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str],
                 partition_by: str | None = None):
        self.folder = CommittedFolder(spark, path, schema, partition_by)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        return self.folder.read()

    def touched(self, updates: DataFrame) -> DataFrame:
        """The stored rows of the partitions that ``updates`` has rows of.

        Their values are listed first (one row per partition value), so that only those are read.
        """
        if not self.folder.partition_by:
            return self.read()
        part = F.col(self.folder.partition_by)
        values = [row[0] for row in updates.select(part).distinct().collect()]
        return self.read().where(part.isin([v for v in values if v is not None])
                                 | (part.isNull() if None in values else F.lit(False)))

    def upsert(self, updates: DataFrame, stream: str = "", batch: int | None = None) -> None:
        """Replace the rows of the keys in ``updates``; other keys keep their rows."""
        updates = updates.persist()
        try:
            stored, keys = self.touched(updates), updates.select(*self.keys).distinct()
            kept = stored.join(keys, null_safe_match(stored, keys, self.keys), "left_anti")
            self.folder.replace(updates.unionByName(kept), stream, batch)
        finally:
            updates.unpersist()

    def add(self, changes: DataFrame, measure: str, stream: str, batch: int) -> None:
        """Add ``changes`` to the stored ``measure`` of rows that are equal otherwise; once for each batch.

        ``changes`` is read twice: it should come from stored rows.
        """
        if self.folder.has(stream, batch):
            return
        others = [name for name in self.folder.schema.names if name != measure]
        self.folder.replace(changes.unionByName(self.touched(changes)).groupBy(*others)
                            .agg(F.sum(measure).alias(measure)), stream, batch)
