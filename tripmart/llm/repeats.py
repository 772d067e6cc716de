"""Remove repeated passages with suffix arrays over the places where texts can repeat.

Every string of ``LENGTH`` bytes contains a mark, the byte group with the
smallest hash in it, so equal strings have equal marks. Only text around marks
that occur more than once can repeat. It is dealt by mark, and a suffix array
of each part brings equal strings together. All but the first go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.llm.common import read_documents, saved
from tripmart.llm.near_dedup import INVERSES, POWERS, _mix
from tripmart.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 100
GRAM = 32
# Bytes that one suffix array covers, but for a single mark with more.
ARRAY_BYTES = 1_000_000
PLACE_BITS = np.uint64(2**28 - 1)
CODEC = "zstd"


class Marks(NamedTuple):
    """Marks of a text; the first and last start of the strings each belongs to; a hash of these."""

    mark: np.ndarray
    first: np.ndarray
    last: np.ndarray
    shape: np.ndarray


def find_marks(text: bytes) -> Marks:
    data = np.frombuffer(text, np.uint8)
    count, span = len(data) - LENGTH + 1, LENGTH - GRAM + 1
    if count < 1:
        return Marks(*[np.zeros(0, np.int64)] * 4)
    inverses = INVERSES.upto(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (data.astype(np.uint64) + np.uint64(1)) * POWERS.upto(len(data)), dtype=np.uint64)])
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * inverses[:len(data) - GRAM + 1])
    # The leftmost of the smallest hashes: the low bits hold the place.
    keys = (grams & ~PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    rows = -(-len(keys) // span) + 1
    blocks = np.full(rows * span, 2**64 - 1, np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(rows, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:count], ahead[span - 1:span - 1 + count]) & PLACE_BITS
    first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    last = np.append(first[1:], count) - 1
    shape = _mix((sums[last + LENGTH] - sums[first]) * inverses[first]
                 + (last - first).astype(np.uint64))
    return Marks(grams[smallest[first].astype(np.int64)].view(np.int64), first, last,
                 shape.view(np.int64))


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte ranges in order, joined where they touch or overlap."""
    found: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if found and first <= found[-1][1]:
            found[-1] = found[-1][0], max(last, found[-1][1])
        else:
            found.append((first, last))
    return found


def _marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = [find_marks(t.as_py() or b"") for t in part.column("text").cast(pa.binary())]
            rows = np.repeat(np.arange(len(found)), [len(f.mark) for f in found])
            yield pa.record_batch({
                "mark": pa.array(np.concatenate([f.mark for f in found]), pa.int64()),
                "shape": pa.array(np.concatenate([f.shape for f in found]), pa.int64()),
                "doc_id": part.column("doc_id").take(pa.array(rows, pa.int64()))})


def _fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where repeated marks stand, with the text around those that have different ones.

    Of equal places in a batch, all but the first are removed at once; their
    ranges come without a mark.
    """
    for batch in batches:
        best: dict[tuple[int, bytes | None], tuple[int, int, int]] = {}
        gone: dict[int, list[tuple[int, int]]] = {}
        for doc_id, packed, size, alike, mixed in zip(*(batch.column(c) for c in (
                "doc_id", "packed", "size", "alike", "mixed")), strict=True):
            doc_id, text = doc_id.as_py(), pa.decompress(packed.as_py(), size.as_py(), CODEC, asbytes=True)
            marks, first, last, _ = find_marks(text)
            for group, with_text in ((alike, False), (mixed, True)):
                chosen = np.isin(marks, group.values.to_numpy())
                for mark, a, b in zip(*(x[chosen].tolist() for x in (marks, first, last)),
                                      strict=True):
                    key, place = (mark, text[a:b + LENGTH] if with_text else None), (doc_id, a, b + LENGTH)
                    other = best.setdefault(key, place)
                    if place < other:
                        best[key], place = place, other
                    if place != best[key]:
                        gone.setdefault(place[0], []).append(place[1:])
        rows = [(None, doc_id, *part, None) for doc_id, parts in gone.items() for part in merged(parts)]
        rows += [(mark, *place, part) for (mark, part), place in best.items()]
        for start in range(0, len(rows), 20_000):
            columns = zip(*rows[start:start + 20_000], strict=True)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, [*[pa.int64()] * 4, pa.binary()], strict=True)],
                names=["mark", "doc_id", "first", "last", "part"])


def repeated_starts(parts: list[bytes], docs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``(part, offset)`` of the strings that also start earlier in the given parts."""
    sizes = np.array([len(p) + 1 for p in parts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
    order = suffix_array(data, LENGTH)
    group = np.cumsum(common_prefixes(data, order, LENGTH) < LENGTH)
    part = np.repeat(np.arange(len(parts)), sizes)[order]
    offset = order - begins[part]
    inside = offset + LENGTH < sizes[part]
    group, part, offset = group[inside], part[inside], offset[inside]
    alone = np.bincount(group) < 2 if len(group) else np.zeros(0, bool)
    shared = ~alone[group]
    group, part, offset = group[shared], part[shared], offset[shared]
    by = np.lexsort((first[part] + offset, docs[part], group))
    group, part, offset = group[by], part[by], offset[by]
    leads = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else []
    lead = np.repeat(leads, np.diff(np.append(leads, len(group)))).astype(int)
    later = (docs[part] != docs[part[lead]]) | (first[part] + offset != first[part[lead]] + offset[lead])
    return np.column_stack([part[later], offset[later]])


def _suffix_ranges(rows: list[tuple]) -> list[tuple[int, int, int]]:
    """Repeated ranges ``(doc_id, first, last)`` in fragments whose texts differ."""
    _, docs, first, _, parts = zip(*rows, strict=True)
    found = repeated_starts(list(parts), np.array(docs), np.array(first))
    part, offset = found[np.lexsort(found.T[::-1])].T
    breaks = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (offset[1:] != offset[:-1] + 1)))
    if not len(part):
        return []
    ends = np.append(breaks[1:], len(part)) - 1
    return [(docs[p], first[p] + a, first[p] + b + LENGTH) for p, a, b in zip(
        part[breaks].tolist(), offset[breaks].tolist(), offset[ends].tolist(), strict=True)]


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed byte ranges ``(doc_id, first, last)`` from the rows of ``_fragments``, by mark."""
    rows = (row for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    waiting, found, size = [], [], 0

    def ready() -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                               names=["doc_id", "first", "last"])

    for _, same in groupby(rows, key=lambda row: row[0]):
        same = list(same)
        if len(same) > 1 and same[0][4] is None:
            lead = min(row[1:4] for row in same)
            found += [row[1:4] for row in same if row[1:4] != lead]
        elif len(same) > 1:
            waiting += same
            size += sum(len(row[4]) for row in same)
        if size >= ARRAY_BYTES:
            found += _suffix_ranges(waiting)
            waiting, size = [], 0
        if len(found) >= 50_000:
            yield ready()
            found = []
    found += _suffix_ranges(waiting) if waiting else []
    yield ready()


def _packed(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, packed)``: texts are compressed, as all of them are shuffled."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "size": pa.array(map(len, texts), pa.int64()),
                "packed": pa.array([pa.compress(t, CODEC, asbytes=True) for t in texts], pa.binary())})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        pack, "doc_id bigint, size bigint, packed binary")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(doc_id, first, last)``: byte ranges, the end exclusive, that repeat earlier text."""
    long = docs.where(f"octet_length(text) >= {LENGTH}")
    marks = long.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _marks, "mark bigint, shape bigint, doc_id bigint")
    often = saved(marks.groupBy(F.col("mark").alias("of")).agg(
        F.count("*").alias("n"), (F.min("shape") != F.max("shape")).alias("differ"))
        .where("n > 1").select("of", "differ"), "repeated_marks")
    wanted = (marks.join(often, F.col("mark") == F.col("of")).groupBy(F.col("doc_id").alias("in"))
              .agg(F.collect_set(F.expr("CASE WHEN differ THEN mark END")).alias("mixed"),
                   F.collect_set(F.expr("CASE WHEN NOT differ THEN mark END")).alias("alike")))
    parts = saved(_packed(long).join(wanted, F.col("doc_id") == F.col("in"))
                  .select("doc_id", "size", "packed", "mixed", "alike")
                  .mapInArrow(_fragments, "mark bigint, doc_id bigint, first bigint, last bigint, "
                                          "part binary"), "fragments")
    found = (parts.where("mark IS NOT NULL").repartition("mark").sortWithinPartitions("mark")
             .mapInArrow(_repeats, "doc_id bigint, first bigint, last bigint"))
    return found.unionByName(parts.where("mark IS NULL").select("doc_id", "first", "last"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or further ahead in the
    same one. ``kept`` holds the remaining bytes. A null text counts as empty.
    Rows that share a ``doc_id`` take the same place in the order.
    """
    ranges = repeated_ranges(docs).groupBy(F.col("doc_id").alias("in")).agg(
        F.collect_set(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for packed, size, ranges in zip(*(batch.column(c) for c in ("packed", "size", "ranges")),
                                            strict=True):
                text, at, kept = pa.decompress(packed.as_py(), size.as_py(), CODEC, asbytes=True), 0, []
                gone = merged((r["first"], r["last"]) for r in ranges.as_py() or ())
                for first, last in gone:
                    kept.append(text[at:first])
                    at = last
                found.append((len(text), sum(b - a for a, b in gone), len(gone),
                              b"".join([*kept, text[at:]])))
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                columns, [*[pa.int64()] * 3, pa.binary()], strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _packed(docs).join(ranges, F.col("doc_id") == F.col("in"), "left").select(
        "doc_id", "size", "packed", "ranges").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def run_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
