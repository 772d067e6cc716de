"""Vector codes: each vector becomes one byte a part, the index of the nearest codebook entry.

All arithmetic is in integers, so the same table gives the same codes on every
cluster. Parts and entries are compared by their Walsh-Hadamard coefficients,
whose squared differences add up to the squared distance times the width. The
slow coefficients come first; an entry is left out as soon as it is further
off than one whose whole distance is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.llm.common import saved
from tripmart.sources.files import read_dataset

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Vectors compared at once, and coefficients added before entries are left out.
ROWS = 2048
STEPS = (4, 8)


def sequency_order(width: int) -> np.ndarray:
    """Places of the Walsh-Hadamard coefficients of a power of two, by their number of sign changes."""
    place = np.arange(width)
    gray, order = place ^ (place >> 1), np.zeros(width, np.int64)
    for _ in range(width.bit_length() - 1):
        order, gray = order << 1 | gray & 1, gray >> 1
    return order


def coefficients(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, zero-padded to a power of two, slow ones first."""
    width = 1 << max(rows.shape[1] - 1, 0).bit_length()
    found = np.zeros((len(rows), width), np.int64)
    found[:, :rows.shape[1]] = rows
    half = 1
    while half < width:
        pairs = found.reshape(len(rows), -1, 2, half)
        found = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
        half *= 2
    return found.reshape(len(rows), width)[:, sequency_order(width)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and the squared distance."""
    parts, entries = coefficients(parts), coefficients(entries)
    width, rows = parts.shape[1], np.arange(len(parts))
    first = min(STEPS[0], width)
    near = sum((parts[:, at, None] - entries[None, :, at]) ** 2 for at in range(first))
    # The whole distance of a promising entry bounds the distance of the nearest one.
    bound = ((parts - entries[near.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(near <= bound[:, None])
    near = near[row, entry]
    for start, end in zip((first, *STEPS[1:]), (*STEPS[1:], width)):
        if start < end:
            near = near + ((parts[row, start:end] - entries[entry, start:end]) ** 2).sum(1)
            left = near <= bound[row]
            row, entry, near = row[left], entry[left], near[left]
    best = np.minimum.reduceat(near, np.searchsorted(row, rows)) if len(rows) else near
    row, entry = (found[near == best[row]] for found in (row, entry))
    return entry[np.searchsorted(row, rows)], best // width


def whole_vectors(vectors: DataFrame, id_column: str, vector: str, label: str) -> DataFrame:
    """``(id, label, whole)`` of vectors without null or non-finite components, in whole numbers.

    Vectors are zero-padded to the same length, a multiple of ``PARTS``.
    Components so large that a distance would not fit into 64 bits are held at
    the limit, which is beyond 65,000 for parts of 16 components.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    good = rows.where(F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    longest = good.agg(F.max(F.size("vector"))).first()[0] or 0
    length = -(-longest // PARTS)
    limit = (1 << 30) // (1 << max(length - 1, 0).bit_length())
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), PARTS * length - F.size("vector")))
    whole = F.transform(padded, lambda x: F.floor(F.greatest(
        F.least(x * SCALE, F.lit(float(limit))), F.lit(-float(limit)))).cast("int"))
    return saved(good.select("id", "label", whole.alias("whole")), "whole_vectors")


def _parts(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, cut into parts."""
    values = batch.column("whole").flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64).reshape(len(batch), PARTS, -1)


def first_entries(whole: DataFrame) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as ``[part, entry, place]``."""
    rows = whole.where("id IS NOT NULL").orderBy("id", "whole").limit(ENTRIES).select("whole").collect()
    if not rows:
        return np.zeros((PARTS, 0, 0), np.int64)
    return np.array([row["whole"] for row in rows], np.int64).reshape(len(rows), PARTS, -1).swapaxes(0, 1)


def improved(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the parts nearest to it, rounded down.

    Every task adds up its own parts, so a table of sums leaves it whatever its number of rows.
    """
    width = books.shape[2]
    names = [f"s{place}" for place in range(width)]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                parts = _parts(batch.slice(at, ROWS))
                for part in range(PARTS):
                    entry, _ = nearest(parts[:, part], books[part])
                    np.add.at(sums[part], entry, np.pad(parts[:, part], ((0, 0), (0, 1)),
                                                        constant_values=1))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.record_batch([pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)],
                              ["part", "entry", *names, "n"])

    schema = ", ".join(f"{name} bigint" for name in ("part", "entry", *names, "n"))
    totals = (whole.select("whole").mapInArrow(add_up, schema).groupBy("part", "entry")
              .agg(*[F.sum(name).alias(name) for name in (*names, "n")]).collect())
    books = books.copy()
    for part, entry, *sums, n in totals:
        books[part, entry] = [total // n for total in sums]
    return books


def train_codebooks(whole: DataFrame) -> np.ndarray:
    """Codebooks ``[part, entry, place]`` after ``ROUNDS`` rounds over all vectors."""
    books = first_entries(whole)
    for _ in range(ROUNDS if books.size else 0):
        books = improved(whole, books)
    return books


def encode_vectors(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``(id, label, code, error)``: one byte a part, and the squared distance from the entries."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, len(whole_batch), ROWS):
                batch = whole_batch.slice(at, ROWS)
                parts, codes = _parts(batch), np.zeros((len(batch), PARTS), np.uint8)
                errors = np.zeros(len(batch), np.int64)
                for part in range(PARTS if books.size else 0):
                    codes[:, part], error = nearest(parts[:, part], books[part])
                    errors += error
                yield pa.record_batch([batch.column("id"), batch.column("label"),
                                       pa.array([code.tobytes() for code in codes], pa.binary()),
                                       pa.array(errors)], ["id", "label", "code", "error"])

    kinds = {name: whole.schema[name].dataType.simpleString() for name in ("id", "label")}
    return whole.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code binary, error bigint")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(embeddings: DataFrame) -> DataFrame:
    """Codes and errors of all usable rows of ``(vec_id, embedding, label)``.

    ``label_error`` is the error of all vectors of a label; those without one
    count together. Rows whose vector is null or holds a null or non-finite
    component are left out. Other columns are ignored.
    """
    whole = whole_vectors(embeddings, "vec_id", "embedding", "label")
    books = train_codebooks(whole)
    coded = saved(encode_vectors(whole, books), "codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def run_coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return coded_embeddings(read_dataset(spark, data_dir, "embeddings"))
