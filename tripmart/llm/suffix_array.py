"""Suffix arrays by induced sorting, written with whole-array operations.

Suffixes are classified by whether they are smaller than the next one. The
leftmost smaller ones (LMS) are sorted first, by their substrings and then by
pairs of ranks; one pass over the character buckets in each direction induces
the order of all others.
"""

from __future__ import annotations

import numpy as np


def _runs(values: np.ndarray) -> np.ndarray:
    """Each entry's place within its run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the given order of the LMS suffixes."""
    sizes = np.bincount(text, minlength=257)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    order = np.full(len(text), -1, np.int64)
    by_char = lms[np.argsort(text[lms], kind="stable")]
    first_lms = np.concatenate([[0], np.cumsum(np.bincount(text[lms], minlength=257))])

    def put(found: np.ndarray, free: np.ndarray, step: int) -> None:
        chars = text[found]
        by = np.argsort(chars, kind="stable")
        chars = chars[by]
        order[free[chars] + step * _runs(chars)] = found[by]
        free += step * np.bincount(chars, minlength=257)

    free = heads.copy()
    for char in np.flatnonzero(sizes):
        done = heads[char]
        while done < free[char]:
            wave, done = order[done:free[char]], free[char]
            before = wave[wave > 0] - 1
            before = before[~smaller[before]]
            if len(before):
                put(before, free, 1)
        before = by_char[first_lms[char]:first_lms[char + 1]]
        before = before[before > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            put(before, free, 1)
    larger_end = free.copy()
    free = ends - 1
    for char in np.flatnonzero(sizes)[::-1]:
        done = ends[char] - 1
        while done > free[char]:
            wave, done = order[free[char] + 1:done + 1][::-1], free[char]
            before = wave[wave > 0] - 1
            before = before[smaller[before]]
            if len(before):
                put(before, free, -1)
        before = order[heads[char]:larger_end[char]][::-1]
        before = before[before > 0] - 1
        before = before[smaller[before]]
        if len(before):
            put(before, free, -1)
        if char == 0:
            order[0] = len(text) - 1
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte array in an order that is right for their first ``depth`` bytes."""
    text = np.append(data.astype(np.int64) + 1, 0)
    n = len(text)
    step = np.sign(text[1:] - text[:-1])
    at = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n - 1)[::-1])[::-1]
    smaller = np.append(np.append(step, -1)[at] > 0, True)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_substring = _induce(text, smaller, lms)
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    ordered = by_substring[is_lms[by_substring]]
    # Name equal LMS substrings alike; each runs up to and with the next LMS suffix's first byte.
    following = np.zeros(n, np.int64)
    following[lms] = np.append(lms[1:], n - 1)
    length = following[ordered] - ordered + 1
    same = np.append(False, length[1:] == length[:-1])
    checked, offset = np.flatnonzero(same), 0
    while len(checked):
        a, b = ordered[checked] + offset, ordered[checked - 1] + offset
        equal = text[a] == text[b]
        same[checked[~equal]] = False
        offset += 1
        checked = checked[equal & (offset < length[checked])]
    rank = np.zeros(n, np.int64)
    rank[ordered] = np.cumsum(~same)
    names, covered = rank[lms], 1
    # LMS suffixes are two bytes apart at least.
    while covered * 2 < depth + 2 and len(names) and names.max() < len(names):
        later = np.append(names[covered:], np.zeros(min(covered, len(names)), np.int64))
        pairs = names * (len(names) + 1) + later
        by = np.argsort(pairs, kind="stable")
        changed = np.append(True, pairs[by][1:] != pairs[by][:-1])
        names = np.empty(len(names), np.int64)
        names[by] = np.cumsum(changed)
        covered *= 2
    return _induce(text, smaller, lms[np.argsort(names, kind="stable")])[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in ``order``, the bytes shared with the one before it, ``depth`` at most.

    They are computed in text order: where the bytes before two neighbours are
    equal, the common prefix is one shorter than that of the suffix before.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    places = np.arange(n)
    known = np.zeros(n, bool)
    known[1:] = ((before[:-1] >= 0) & (before[1:] == before[:-1] + 1)
                 & (data[:-1] == data[before[:-1]]))
    start = np.flatnonzero(~known & (before >= 0))
    shared, left, offset = np.zeros(n, np.int64), start, 0
    # The following suffixes read on from here, so whole common prefixes are needed.
    while len(left):
        left = left[(left + offset < n) & (before[left] + offset < n)]
        a = np.ascontiguousarray(eights[np.minimum(left + offset, n)]).view(np.uint64).ravel()
        b = np.ascontiguousarray(eights[np.minimum(before[left] + offset, n)]).view(np.uint64).ravel()
        unlike = a ^ b
        equal = unlike == 0
        low = unlike & (~unlike + np.uint64(1))
        shared[left] += np.where(equal, 8, np.log2(np.maximum(low, 1).astype(float)) // 8).astype(int)
        left, offset = left[equal], offset + 8
    source = np.maximum.accumulate(np.where(known, 0, places))
    shared = np.maximum(shared[source] - (places - source), 0)
    shared = np.minimum(shared, n - np.maximum(places, before))
    return np.minimum(shared, depth)[order]
