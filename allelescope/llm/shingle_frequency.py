"""Inverse document frequency of every shingle of a corpus, with near copies counted as about one.

A notice that a thousand different documents hold says little about any of them. The text
that a thousand near copies share is what makes them copies, and must keep its weight. So a
shingle does not count its holders, but how many different ones there are: one over the
chance that two holders drawn at random carry the same print. A print is drawn from the whole
text, and two texts carry the same one with the fourth power of their similarity.

Documents are dealt into pieces. A piece sends all its shingles with their prints to buckets
by leading bits, one row for each piece and bucket, and gets back one byte for each shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from allelescope.llm import shared_keys as sk
from allelescope.llm import weighted_minhash as wm
from allelescope.llm import words as wd

SENT = "piece int, bucket int, keys binary, prints binary"
ANSWERED = "piece int, bucket int, levels binary"
#: Samples that a print is made of.
SAMPLES = 4
#: Levels for each doubling of the number of different documents.
STEPS = 8


def level_weights(documents: int) -> np.ndarray:
    """Weight of each level, from 1 down to log 3 / log (1 + documents) if all hold a shingle."""
    pairs = 2.0 ** (np.arange(256) / STEPS)
    return (np.log1p(documents / pairs) / np.log1p(max(documents, 1))).astype(np.float32)


def prints(sets: wm.Sets) -> np.ndarray:
    """A 16-bit number for each text."""
    drawn = wm.samples(sets._replace(weights=np.ones(len(sets.keys), np.float32)), SAMPLES).astype(np.uint64)
    return (wd.window_hashes(drawn.ravel(), SAMPLES)[::SAMPLES] >> np.uint64(48)).astype(np.uint16)


def _in_order(sets: list[wm.Sets], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the shingles of a piece by key, their sorted 64-bit keys, and where each bucket begins."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(s.keys for s in sets)]) << np.uint64(24)
    order = np.argsort(keys)
    return order, keys[order], sk.bucket_cuts(keys[order], bits)


def sent(piece: int, sets: list[wm.Sets], bits: int) -> pa.Table:
    """Rows of `SENT` for one piece."""
    order, keys, cuts = _in_order(sets, bits)
    marks = np.concatenate([np.zeros(0, np.uint16), *(np.repeat(prints(s), np.diff(s.bounds)) for s in sets)])[order]
    short = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    spans = [(b, cuts[b], cuts[b + 1]) for b in np.flatnonzero(np.diff(cuts))]
    return pa.table({
        "piece": pa.array([piece] * len(spans), pa.int32()),
        "bucket": pa.array([b for b, _, _ in spans], pa.int32()),
        "keys": pa.array([short[i:j].tobytes() for _, i, j in spans], pa.binary()),
        "prints": pa.array([marks[i:j].tobytes() for _, i, j in spans], pa.binary()),
    })


def different(holders: np.ndarray, agreeing: np.ndarray) -> np.ndarray:
    """How many different documents there are among `holders`, of which `agreeing` pairs (each
    one with itself included) carry the same print. Prints that agree by chance don't count."""
    return holders**2 / np.maximum(agreeing - holders**2 / 65536, holders)


def answered(table: pa.Table) -> pa.Table:
    """Rows of `ANSWERED` for one bucket: the level of each shingle, in the order sent.

    Level 0 goes up to three different documents, as so few prints don't tell copies from
    others; from there on levels follow the logarithm of half the number of other documents."""
    blobs = table.column("keys").to_pylist()
    keys = np.frombuffer(b"".join(blobs), np.uint32).astype(np.uint64) << np.uint64(16)
    keys |= np.frombuffer(b"".join(table.column("prints").to_pylist()), np.uint16)
    order = np.argsort(keys)
    ranked = keys[order]
    runs = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    alike = np.diff(np.append(runs, len(ranked))).astype(np.float64)
    shingle = ranked[runs] >> np.uint64(16)
    firsts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    holders = np.add.reduceat(alike, firsts)
    others = np.maximum((different(holders, np.add.reduceat(alike**2, firsts)) - 1) / 2, 1)
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat(np.minimum(np.rint(STEPS * np.log2(others)), 255).astype(np.uint8), holders.astype(np.int64))
    bounds = np.cumsum([0, *(len(blob) // 4 for blob in blobs)])
    found = pa.array([levels[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())
    return pa.table({"piece": table.column("piece"), "bucket": table.column("bucket"), "levels": found})


def levels_of(answers: pa.Table, sets: list[wm.Sets], bits: int) -> list[np.ndarray]:
    """The answers to one piece: the level of each shingle of its `sets`."""
    order, _, cuts = _in_order(sets, bits)
    ranked = np.zeros(len(order), np.uint8)
    for bucket, levels in zip(answers.column("bucket").to_pylist(), answers.column("levels").to_pylist()):
        ranked[cuts[bucket] : cuts[bucket + 1]] = np.frombuffer(levels, np.uint8)
    levels = np.empty(len(order), np.uint8)
    levels[order] = ranked
    return np.split(levels, np.cumsum([len(s.keys) for s in sets])[:-1])
