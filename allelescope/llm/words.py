"""Words of many texts as arrays of 64-bit hashes, for work that runs inside tasks.

A word is a run of bytes other than the six ASCII white-space characters (tab to
carriage return, and space). Texts are handled in blocks of a few megabytes, so memory
does not depend on how many texts a task has; one very long text makes a block of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Odd multipliers of the hashes; any odd 64-bit numbers do.
STEP, MIX_A, MIX_B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


class Words(NamedTuple):
    """Words of a block of texts; those of text i are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: bytes


def blocks(texts: Sequence[bytes], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about `block_bytes` together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > block_bytes:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if size:
        yield start, len(texts)
    hand_back()


def hand_back() -> None:
    """Return memory to the system that work on large arrays has freed. Workers live on
    between tasks, and the C library and Arrow would keep it from other stages. Does nothing
    where the C library can't."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values whose every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes at each `starts[i]:ends[i]`, eight bytes a step."""
    left = ends - starts
    hashes = mixed(left.astype(np.uint64) * STEP)
    todo, at = np.arange(len(starts)), starts
    while len(todo):
        part = np.zeros(len(todo), dtype=np.uint64)
        for k in range(8):
            byte = data[np.minimum(at + k, len(data) - 1)].astype(np.uint64)
            byte[left <= k] = 0
            part |= byte << np.uint64(8 * k)
        hashes[todo] = mixed(hashes[todo] * STEP + part)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return hashes


def split_words(texts: Sequence[bytes]) -> Words:
    """The words of one block of texts."""
    data = b"\n" + b"\n".join(texts) + b"\n"
    array = np.frombuffer(data, dtype=np.uint8)
    gap = SPACE[array]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    firsts = np.concatenate([[1], 1 + np.cumsum(sizes + 1)])
    return Words(range_hashes(array, starts, ends), starts, ends, np.searchsorted(starts, firsts), data)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` neighbouring values; item i covers i to i + length - 1."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done, power, size = np.zeros(count, dtype=np.uint64), 0, 1, 1
    runs, step = hashes, int(STEP)  # runs[i] covers `size` values from i; step is the multiplier to that power
    while True:
        if length & size:
            total += runs[done : done + count] * np.uint64(power)
            done, power = done + size, power * step % 2**64
        if size * 2 > length:
            return mixed(total)
        runs = runs[:-size] + runs[size:] * np.uint64(step)
        size, step = size * 2, step * step % 2**64


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the words at which a window of `length` words fits into its own text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    offsets = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - offsets, counts)
