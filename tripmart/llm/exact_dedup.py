"""Exact de-duplication with a cuckoo-filter index of live text digests.

Each task keeps an index of the digests it has met. The filter says which
digests are new; what it reports as known is verified against the stored keys.
Tasks first collapse the copies in their own input, with a bounded index from
which old digests are deleted, so a text with millions of copies reaches the
final index as a few counted rows.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from tripmart.llm.common import read_documents, saved

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Digests that a task's index holds while it collapses the copies in its own input.
LIVE_DIGESTS = 100_000
# Digests that one task of the final pass indexes.
DIGESTS_PER_TASK = 200_000
GROUPS = ("digest binary, keep_chars bigint, keep_id bigint, keep_row bigint, "
          "group_size bigint")


class CuckooIndex:
    """Records by digest, behind a cuckoo filter of 16-bit marks in buckets of four places.

    A digest's mark lies in one of two buckets. A mark without a free place
    pushes another to that one's other bucket; where this does not end, the
    filter is doubled and filled anew from the stored digests.
    """

    PLACES, PUSHES = 4, 200

    def __init__(self, buckets: int = 64):
        self.count = 0
        self.contents: list[dict[bytes, tuple]] = []
        self._resize(buckets)

    def _home(self, digest: bytes) -> tuple[int, int]:
        value = int.from_bytes(digest[:8], "little")
        return value & self.mask, value >> 48 or 1

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _places(self, bucket: int) -> range:
        return range(bucket * self.PLACES, (bucket + 1) * self.PLACES)

    def _resize(self, buckets: int) -> None:
        stored = [item for content in self.contents for item in content.items()]
        while True:
            self.mask = buckets - 1
            self.marks = array("H", bytes(2 * buckets * self.PLACES))
            self.contents = [{} for _ in range(buckets)]
            for digest, record in stored:
                home, mark = self._home(digest)
                self.contents[home][digest] = record
                if not self._mark(home, mark):
                    break
            else:
                return
            buckets *= 2

    def _mark(self, bucket: int, mark: int) -> bool:
        for turn in range(self.PUSHES):
            for at in (bucket, self._other(bucket, mark)):
                for place in self._places(at):
                    if not self.marks[place]:
                        self.marks[place] = mark
                        return True
            bucket = self._other(bucket, mark) if turn % 2 else bucket
            place = bucket * self.PLACES + turn % self.PLACES
            mark, self.marks[place] = self.marks[place], mark
            bucket = self._other(bucket, mark)
        return False

    def may_hold(self, digest: bytes) -> bool:
        home, mark = self._home(digest)
        return any(self.marks[place] == mark
                   for at in (home, self._other(home, mark)) for place in self._places(at))

    def get(self, digest: bytes) -> tuple | None:
        """The record of a live digest: the filter's answer, verified in the stored keys."""
        return self.contents[self._home(digest)[0]].get(digest) if self.may_hold(digest) else None

    def put(self, digest: bytes, record: tuple) -> None:
        home, mark = self._home(digest)
        content = self.contents[home]
        fresh = digest not in content
        content[digest] = record
        if fresh:
            self.count += 1
            if not self._mark(home, mark):
                self._resize(2 * (self.mask + 1))

    def delete(self, digest: bytes) -> tuple:
        """Remove a live digest and return its record."""
        home, mark = self._home(digest)
        record = self.contents[home].pop(digest)
        for at in (home, self._other(home, mark)):
            for place in self._places(at):
                if self.marks[place] == mark:
                    self.marks[place] = 0
                    self.count -= 1
                    return record
        raise KeyError(digest)


@arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text's UTF-8 without ASCII white space; a null text counts as empty."""
    return pa.array([sha256((t.as_py() or b"").translate(None, WHITE_SPACE)).digest()
                     for t in texts.cast(pa.binary())], pa.binary())


def _merge(batches: Iterable[pa.RecordBatch], live: int | None) -> Iterator[pa.RecordBatch]:
    """One row per digest. With a ``live`` bound, the oldest digests leave early."""
    index, order, ready = CuckooIndex(), {}, []

    def rows(records: list[tuple]) -> pa.RecordBatch:
        names = ["digest", "keep_chars", "keep_id", "keep_row", "group_size"]
        types = [pa.binary(), *[pa.int64()] * 4]
        columns = zip(*records, strict=True) if records else [[]] * 5
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                               names=names)

    def better(a: tuple, b: tuple) -> tuple:
        return min(a, b, key=lambda r: (-r[0], r[1] is None, r[1] or 0, r[2]))

    for batch in batches:
        for digest, *record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            known = index.get(digest)
            if known:
                record = [*better(known, record)[:3], known[3] + record[3]]
            else:
                order[digest] = None
            index.put(digest, tuple(record))
            if live and index.count > live:
                oldest = next(iter(order))
                del order[oldest]
                ready.append((oldest, *index.delete(oldest)))
        if ready:
            yield rows(ready)
            ready = []
    digests = list(order)
    for start in range(0, len(digests), 10_000):
        yield rows([(d, *index.get(d)) for d in digests[start:start + 10_000]])


def digest_rows(docs: DataFrame) -> DataFrame:
    """Saved ``(doc_id, row, n_chars, digest)``; ``row`` tells repeated rows apart."""
    return saved(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
        text_digest("text").alias("digest")), "digests")


def copy_groups(digests: DataFrame) -> DataFrame:
    """The row that stays and the number of rows, for every distinct digest."""
    collapsed = (digests.select("digest", "n_chars", "doc_id", "row",
                                F.lit(1).cast("bigint").alias("n"))
                 .mapInArrow(lambda batches: _merge(batches, LIVE_DIGESTS), GROUPS))
    tasks = digests.count() // DIGESTS_PER_TASK + 1
    return (collapsed.repartition(tasks, "digest")
            .mapInArrow(lambda batches: _merge(batches, None), GROUPS))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the row that stands for all equal texts.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. The longest original text stays, then the smallest
    ``doc_id`` (null last), then any one of repeated rows. Returns ``doc_id,
    keep_id, group_size, kept, digest``. Other columns of ``docs`` are ignored.
    """
    digests = digest_rows(docs)
    groups = copy_groups(digests).where("group_size > 1").withColumnRenamed("digest", "of")
    single = F.col("of").isNull()
    return digests.join(groups, F.col("digest") == F.col("of"), "left").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "digest")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    found = exact_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows without a ``doc_id`` cannot be told apart and stay.
    """
    found = saved(exact_duplicates(docs).where("NOT kept").select("doc_id", "keep_id"), "copies")
    gone = found.select("doc_id").distinct()
    # Where a whole row is repeated, one of the rows with this id has to stay.
    repeated = found.where("doc_id = keep_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns).unionByName(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))
