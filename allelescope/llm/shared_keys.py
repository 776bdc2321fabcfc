"""Find out which hashed keys occur in more than one place of a corpus.

Documents are dealt into pieces. A piece sends its distinct keys, sorted and packed, to
buckets by their leading bits: one row for each piece and bucket instead of one for each
key, and a key that fills a third of the corpus costs a piece no more than a rare one.
A bucket answers with one bit for each key it was sent, in the same order, so a piece
that works out its keys again can read the answer without any key coming back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

SENT = "piece int, bucket int, level int, keys binary, anchors binary, repeats binary"
ANSWERED = "piece int, bucket int, level int, shared binary"
#: Text that a piece holds at most, if documents are small beside it.
PIECE_BYTES = 64 << 20


def piece_count(spark: SparkSession, text_bytes: int) -> int:
    """Pieces to deal documents into, each the work of one task: twice
    `spark.sql.shuffle.partitions`, and more if they would hold over `PIECE_BYTES`."""
    return max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // PIECE_BYTES))


def bucket_bits(pieces: int, text_bytes: int) -> int:
    """Leading key bits that choose the bucket. A bucket serves about 8 MB of text, so rows
    between pieces and buckets don't get too small; there are 64 or more, and no more than
    pieces beyond that."""
    return (max(64, min(pieces, text_bytes >> 23)) - 1).bit_length()


def sent_keys(piece: int, level: int, keys: np.ndarray, anchors: np.ndarray | None, bits: int, width: int) -> dict:
    """Columns of `SENT` for one piece. `anchors` marks the keys that others may match
    (None: all). `width` is the number of bytes kept of a key beside the bucket's bits."""
    distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
    anchor = np.ones(len(distinct), dtype=bool)
    if anchors is not None:
        anchor = np.isin(distinct, keys[anchors], assume_unique=False)
    cuts = bucket_cuts(distinct, bits)
    short = ((distinct << np.uint64(bits)) >> np.uint64(64 - 8 * width)).astype(f"<u{width}")
    spans = [(b, cuts[b], cuts[b + 1]) for b in np.flatnonzero(np.diff(cuts))]
    return {
        "piece": [piece] * len(spans),
        "bucket": [int(b) for b, _, _ in spans],
        "level": [level] * len(spans),
        "keys": [short[i:j].tobytes() for _, i, j in spans],
        "anchors": [np.packbits(anchor[i:j]).tobytes() for _, i, j in spans],
        "repeats": [np.packbits(counts[i:j] > 1).tobytes() for _, i, j in spans],
    }


def bucket_cuts(distinct: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket begins among sorted keys, and the end of the last."""
    lows = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(distinct, lows), len(distinct))


def _answer(width: int):
    def answer(table: pa.Table) -> pa.Table:
        blobs = table.column("keys").to_pylist()
        sizes = [len(blob) // width for blob in blobs]
        keys = np.frombuffer(b"".join(blobs), dtype=f"<u{width}")

        def flags(name: str) -> np.ndarray:
            packed = table.column(name).to_pylist()
            return np.concatenate([np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p, n in zip(packed, sizes)])

        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        lengths = np.diff(np.append(starts, len(ranked)))
        many = (lengths > 1) | (np.maximum.reduceat(flags("repeats")[order], starts) > 0)
        found = many & (np.maximum.reduceat(flags("anchors")[order], starts) > 0)
        shared = np.empty(len(keys), dtype=bool)
        shared[order] = np.repeat(found, lengths)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        bits = [np.packbits(shared[i:j]).tobytes() for i, j in zip(bounds, bounds[1:])]
        return pa.table({name: table.column(name) for name in ("piece", "bucket", "level")} | {"shared": pa.array(bits, pa.binary())})

    return answer


def shared_keys(sent: DataFrame, width: int, bits: int) -> DataFrame:
    """For every row of `SENT`, which of its keys occur elsewhere too (or twice in its own
    piece) and have an anchor among their occurrences. Columns: `ANSWERED`."""
    return sent.repartitionById(1 << bits, F.col("bucket")).groupBy("bucket").applyInArrow(_answer(width), ANSWERED)


def read_answer(answers: pa.Table, level: int, distinct: np.ndarray, bits: int) -> np.ndarray:
    """The answers to one piece at one level, as a flag for each of its distinct sorted keys."""
    cuts = bucket_cuts(distinct, bits)
    shared = np.zeros(len(distinct), dtype=bool)
    rows = zip(*(answers.column(name).to_pylist() for name in ("bucket", "level", "shared")))
    for bucket, at, packed in rows:
        if at == level:
            i, j = cuts[bucket], cuts[bucket + 1]
            shared[i:j] = np.unpackbits(np.frombuffer(packed, np.uint8), count=j - i)
    return shared


#: Column of dealt documents that holds their piece.
PIECE = "__piece"


def dealt(docs: DataFrame, id_cols: list[str], pieces: int) -> DataFrame:
    """`docs` with the piece of each document, by a hash of `id_cols`, as column `PIECE`.
    Every piece is a partition of its own, so no task gets several by chance."""
    piece = F.pmod(F.xxhash64(*id_cols), F.lit(pieces)).cast("int")
    return docs.withColumn(PIECE, piece).repartitionById(pieces, F.col(PIECE))


def by_piece(answers: DataFrame, pieces: int) -> GroupedData:
    """Answers grouped by piece, in the partitions of `dealt`."""
    return answers.repartitionById(pieces, F.col("piece")).groupBy("piece")
