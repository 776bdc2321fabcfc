"""Bit-sliced signatures: which terms a block of documents may hold, and how often.

A document's signature is a Bloom filter of its terms. It also holds each term together
with every level of `LEVELS` that the term's count reaches, so a lookup bounds the count.
Signatures are stored by bit: row b holds bit b of all documents. A lookup combines a few
rows and so answers for the whole block at once. It may report a term or a level too many,
never one too few.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from allelescope.llm import words as wd

#: Bits of a signature for each entry, and those that an entry sets: a lookup is wrong about
#: one text in 50,000 or fewer.
BITS_PER_ENTRY, ROWS_PER_ENTRY = 24, 10

#: Text split into terms at a time.
SPLIT_BYTES = 2 << 20

TERM_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def _levels() -> np.ndarray:
    levels = [1]
    while levels[-1] < 1 << 40:
        levels.append(max(levels[-1] + 1, levels[-1] * 5 // 4))
    return np.array(levels)


LEVELS = _levels()


class Terms(NamedTuple):
    """Distinct terms of each text, as parallel arrays, and the length of each text in terms."""

    text: np.ndarray
    hash: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def text_terms(texts: list[bytes]) -> Terms:
    """Terms are runs of letters, digits and non-ASCII characters; only A to Z are lower-cased."""
    parts = [(i, _split(texts[i:j])) for i, j in wd.blocks(texts, SPLIT_BYTES)]
    lengths = np.zeros(len(texts), dtype=np.int64)
    for i, part in parts:
        lengths[i : i + len(part.lengths)] = part.lengths
    return Terms(np.concatenate([i + p.text for i, p in parts]), np.concatenate([p.hash for _, p in parts]), np.concatenate([p.count for _, p in parts]), lengths)


def _split(texts: list[bytes]) -> Terms:
    data = LOWER[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = TERM_BYTES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = wd.range_hashes(data, starts, ends)
    firsts = np.concatenate([[1], 1 + np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    bounds = np.searchsorted(starts, firsts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pair = wd.mixed(hashes + owner.astype(np.uint64) * wd.STEP)
    _, first, count = np.unique(pair, return_index=True, return_counts=True)
    return Terms(owner[first], hashes[first], count, np.diff(bounds))


def entry_rows(hashes: np.ndarray, level: int | np.ndarray, width: int) -> np.ndarray:
    """Signature bits of terms at a level, one column for each of `ROWS_PER_ENTRY`."""
    base = wd.mixed(hashes ^ (np.asarray(level, dtype=np.uint64) * wd.MIX_A))
    steps = np.arange(1, ROWS_PER_ENTRY + 1, dtype=np.uint64) * wd.STEP
    return (wd.mixed(base[:, None] + steps) % np.uint64(width)).astype(np.int64)


def signature_widths(terms: Terms) -> np.ndarray:
    """Bits that each text's signature takes: a power of two, so that texts share widths."""
    entries = np.bincount(terms.text, np.searchsorted(LEVELS, terms.count, side="right"), len(terms.lengths))
    return BITS_PER_ENTRY * 2 ** np.ceil(np.log2(np.maximum(entries, 4))).astype(np.int64)


def slices(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, width: int) -> np.ndarray:
    """Signatures of `texts` texts of one width, by bit and packed."""
    bits = np.zeros((width, texts), dtype=bool)
    for level, least in enumerate(LEVELS):
        held = counts >= least
        if not held.any():
            break
        text, hashes, counts = text[held], hashes[held], counts[held]
        bits[entry_rows(hashes, level, width), text[:, None]] = True
    return np.packbits(bits, axis=1)


def reached_levels(packed: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each term that any text may hold: its index, and the number of levels that each
    text may reach (row by term; 0: the text does not hold it)."""
    found = np.arange(len(hashes))
    held = np.full((len(hashes), packed.shape[1]), 255, dtype=np.uint8)
    terms = reached = None
    for level in range(len(LEVELS)):
        rows = entry_rows(hashes[found], level, len(packed))
        for k in range(ROWS_PER_ENTRY):
            held &= packed[rows[:, k]]
        some = held.any(axis=1)
        found, held = found[some], held[some]
        flags = np.unpackbits(held, axis=1, count=texts)
        if terms is None:
            terms, reached = found, flags
        elif len(found):
            reached[np.searchsorted(terms, found)] += flags
        else:
            break
    return terms, reached
