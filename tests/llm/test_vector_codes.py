"""Vector codes against plain integer k-means over all entries."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import vector_codes as codes

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, whole int"


def plain_codes(rows):
    """Every part against every entry; labels of None count together."""
    rows = sorted((r for r in rows if r[1] is not None
                   and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.array([[math.floor(1024 * x) for x in r[1]] for r in rows], np.int64)
    parts = np.split(whole, 4, 1)
    books = [part[:256].copy() for part in parts]

    def distances(part, book):
        return ((part[:, None] - book[None]) ** 2).sum(2)

    for _ in range(4):
        for part, book in zip(parts, books):
            entry = distances(part, book).argmin(1)
            for e in set(entry.tolist()):
                members = part[entry == e]
                book[e] = [int(total) // len(members) for total in members.sum(0)]
    found = [distances(part, book) for part, book in zip(parts, books)]
    errors = sum(d.min(1) for d in found).tolist()
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return {row[0]: ("".join(f"{d[at].argmin():02x}" for d in found), errors[at], by_label[row[2]], digest)
            for at, row in enumerate(rows)}


@pytest.mark.parametrize(("count", "width"), [(900, 24), (40, 8), (300, 4)])
def test_codes_equal_plain_ones(spark, count, width):
    rng = np.random.default_rng(count)
    # Few different values, so that many distances are equal.
    vectors = rng.integers(-3, 4, (count, width)) / 8 + rng.integers(0, 2, (count, 1)) / 2048
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3, "x", 1) for i, v in enumerate(vectors)]
    # Invented bad vectors.
    rows += [(count, None, 1, "x", 1), (count + 1, [None] * width, 1, "x", 1),
             (count + 2, [math.inf] * width, 1, "x", 1), (count + 3, [math.nan] * width, 1, "x", 1)]
    found = codes.coded_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == plain_codes(rows)


def test_odd_vectors(spark):
    assert codes.coded_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [], 1, "x", 1), (2, [1.0] * 5, 1, "x", 1), (3, [1e300] * 8, 1, "x", 1), (3, [0.0], 1, "x", 1)]
    found = codes.coded_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["vec_id"] for r in found) == [1, 2, 3, 3] and all(r["error"] == 0 for r in found)


def test_coefficients_keep_distances_and_start_with_the_slowest():
    rng = np.random.default_rng(3)
    for width in (1, 2, 5, 8, 16):
        rows = rng.integers(-99, 99, (2, width))
        found = codes.coefficients(rows)
        assert ((found[0] - found[1]) ** 2).sum() == found.shape[1] * ((rows[0] - rows[1]) ** 2).sum()
    changes = (np.diff(codes.coefficients(np.eye(16, dtype=int)).T, axis=1) != 0).sum(1)
    assert changes.tolist() == list(range(16))
