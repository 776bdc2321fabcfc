"""Weighted sets of word shingles, and samples of them whose chance to agree is the
weighted Jaccard similarity of the sets (improved consistent weighted sampling).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from allelescope.llm import words as wd

#: Elements sampled at once, so that the arrays stay in the processor's cache.
CHUNK = 1 << 15
_STEPS = (np.arange(65536) + 0.5) / 65536
#: Minus the logarithm of a uniform number, by 16 random bits: two make a Gamma(2, 1).
EXPONENTIAL = -np.log(_STEPS).astype(np.float32)


def _gamma_quantiles() -> np.ndarray:
    """Gamma(2, 1) by 16 random bits: the quantiles of 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 40, 400_001)
    return np.interp(_STEPS, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


GAMMA = _gamma_quantiles()


class Sets(NamedTuple):
    """Distinct shingles of some texts, sorted within each; text i has `bounds[i]:bounds[i + 1]`."""

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def shingle_sets(texts: list[bytes], size: int) -> Iterator[tuple[int, Sets]]:
    """Sets of each block of texts, with where the block starts. A text of fewer words than
    `size`, but not none, is one shingle. A shingle weighs 1 + the logarithm of its
    occurrences in the text."""
    for i, j in wd.blocks(texts):
        words = wd.split_words(texts[i:j])
        counts = np.diff(words.bounds)
        starts = wd.window_starts(words.bounds, size)
        text = np.searchsorted(words.bounds, starts, side="right") - 1
        hashes = wd.window_hashes(words.hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
        short = np.flatnonzero((counts > 0) & (counts < size))
        whole = [wd.window_hashes(words.hashes[words.bounds[k] : words.bounds[k + 1]], int(counts[k]))[0] for k in short]
        text, hashes = np.append(text, short), np.append(hashes, np.array(whole, dtype=np.uint64))
        both, times = np.unique((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)), return_counts=True)
        keys = both & np.uint64((1 << 40) - 1)
        weights = np.ones(len(keys), dtype=np.float32)
        weights[times > 1] += np.log(times[times > 1])
        yield i, Sets(keys, weights, np.searchsorted(both >> np.uint64(40), np.arange(j - i + 1)))


def samples(sets: Sets, count: int) -> np.ndarray:
    """`count` samples of each set, texts x samples, as 32-bit numbers: equal numbers mean
    the same shingle at the same level of weight. A set without shingles has all zeros.

    For shingle s with weight S, with r and c from Gamma(2, 1) and b uniform, all drawn by
    hashing s: level t = floor(ln S / r + b), and the sample is the shingle with the least
    a = c exp(-r (t - b + 1)). The least a itself stands for shingle and level."""
    out = np.full((len(sets.bounds) - 1, count), np.inf, dtype=np.float32)
    full = np.diff(sets.bounds) > 0
    logs, mask = np.log(sets.weights), np.uint64(0xFFFF)
    for low in range(0, len(sets.keys), CHUNK):
        high = min(low + CHUNK, len(sets.keys))
        first = np.searchsorted(sets.bounds, low, side="right") - 1
        last = np.searchsorted(sets.bounds, high, side="left")
        texts = np.arange(first, last)[full[first:last]]
        cuts = np.maximum(sets.bounds[texts] - low, 0)
        keys, other = sets.keys[low:high] + np.uint64(1), np.flatnonzero(logs[low:high])
        levels = logs[low:high][other]
        for k in range(count):
            bits = keys * np.uint64((2 * k + 1) * int(wd.STEP) % 2**64)
            bits = (bits ^ (bits >> np.uint64(32))) * wd.MIX_A
            bits ^= bits >> np.uint64(29)
            r = GAMMA[bits & mask]
            b = ((bits >> np.uint64(16)) & mask).astype(np.float32) * np.float32(1 / 65536)
            c = EXPONENTIAL[(bits >> np.uint64(32)) & mask] + EXPONENTIAL[bits >> np.uint64(48)]
            level = 1 - b
            if len(other):  # t is 0 for a weight of 1
                level[other] += np.floor(levels / r[other] + b[other])
            out[texts, k] = np.minimum(out[texts, k], np.minimum.reduceat(c * np.exp(-r * level), cuts))
    out[~full] = 0
    return out.view(np.uint32)


def weighted_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Sum of the lesser weights over sum of the greater ones; 0 for two empty sets."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = float(np.minimum(wa[i], wb[j]).sum())
    return shared / max(float(wa.sum()) + float(wb.sum()) - shared, 1e-9)
