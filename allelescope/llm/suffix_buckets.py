"""Suffixes of a byte string in buckets of those that begin alike, by bucket-pointer refinement.

Suffixes are first sorted by their leading bytes. Each then points to its bucket, which is
the place of the bucket's first member in sorted order. Two suffixes of one bucket agree
further exactly if the suffixes that start where their known part ends are in one bucket
too. So each pass sorts the members of every open bucket by the pointers at that later
offset, and later passes reuse the pointers it has refined: known lengths double.
"""

from __future__ import annotations

import numpy as np

#: Leading bytes that the first sort compares.
FIRST = 8


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """A bucket for each position of `data`. Two positions that `depth` bytes follow share
    one exactly if those bytes are equal."""
    count, known = len(data), min(FIRST, depth)
    padded = np.concatenate([data, np.zeros(known, np.uint8)])
    leading = np.zeros(count, dtype=np.uint64)
    for k in range(known):
        leading = (leading << np.uint64(8)) | padded[k : k + count]
    order = np.argsort(leading)
    heads = _changes(leading[order])
    pointers = np.full(count + depth, count, dtype=np.uint64)
    pointers[order] = _head_places(heads)
    while known < depth:
        step = min(known, depth - known)
        alone = heads & np.append(heads[1:], True)
        places = np.flatnonzero(~alone)
        if not len(places):
            break
        members = order[places]
        keys = (pointers[members] << np.uint64(32)) | pointers[members + step]
        by_key = np.argsort(keys)
        order[places] = members = members[by_key]
        heads[places] = _changes(keys[by_key])
        pointers[members] = _head_places(heads)[places]
        known += step
    return pointers[:count]


def _changes(ranked: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array."""
    changes = np.ones(len(ranked), dtype=bool)
    changes[1:] = ranked[1:] != ranked[:-1]
    return changes


def _head_places(heads: np.ndarray) -> np.ndarray:
    """For each place in sorted order, the place of its bucket's first member."""
    return np.maximum.accumulate(np.where(heads, np.arange(len(heads)), 0)).astype(np.uint64)


def repeated_starts(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Which of the `starts` begin a string of `depth` bytes that another of them begins too."""
    _, bucket, members = np.unique(bucket_pointers(data, depth)[starts], return_inverse=True, return_counts=True)
    return members[bucket] > 1
