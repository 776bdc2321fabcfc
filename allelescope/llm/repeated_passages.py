"""Removal of passages that occur more than once in a corpus.

A passage is repeated if a window of `window` words starts at two places or more. A
window of that length always holds a whole block of (window + 1) // 2 words that starts
at a multiple of the block's length, counted from the start of its text. So:

1. Those fixed, non-overlapping blocks of every text are the index.
2. Every rolling run of as many words, of every text, probes the index.
3. Each hit is extended: all windows that hold it are compared with all others that hold
   a hit, so neighbouring windows that repeat join up to the longest exact repeat.

Steps 2 and 3 compare hashes by way of `shared_keys`: no pair of documents is ever formed,
so a passage that thousands of documents share costs one entry for each piece of the
corpus. Step 2 keeps 32 bits of a hash beside the bucket's (a false hit only costs a
comparison in step 3); step 3 keeps 64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from allelescope.functions.shipping import ship_by_value
from allelescope.llm import shared_keys as sk
from allelescope.llm import words as wd

WINDOW = 35
PROBE, EXTEND = 1, 2


def _texts(table: pa.Table, text_col: str) -> list[bytes]:
    return [t or b"" for t in table.column(text_col).cast(pa.large_binary()).to_pylist()]


def _blocks(texts: list[bytes], window: int):
    """For each block of texts: where it starts, its words, and the windows that fit in."""
    for i, j in wd.blocks(texts):
        words = wd.split_words(texts[i:j])
        yield i, words, wd.window_starts(words.bounds, window)


def _probe_keys(words: wd.Words, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of a block's length that lie in some window, and which are index blocks."""
    size = (window + 1) // 2
    long = np.diff(words.bounds) >= window
    at = wd.window_starts(words.bounds, size)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    at, text = at[long[text]], text[long[text]]
    keys = wd.window_hashes(words.hashes, size)[at]
    return at, keys, (at - words.bounds[text]) % size == 0


def _all_probes(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [_probe_keys(words, starts, window)[1:] for _, words, starts in _blocks(texts, window)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    return np.concatenate([k for k, _ in parts]), np.concatenate([a for _, a in parts])


def _hit_windows(texts: list[bytes], window: int, distinct: np.ndarray, shared: np.ndarray):
    """For each block of texts: its words, and the start and hash of every window that holds a hit."""
    size = (window + 1) // 2
    hits = distinct[shared]
    for i, words, starts in _blocks(texts, window):
        at, keys, _ = _probe_keys(words, starts, window)
        hit = np.zeros(len(words.hashes) + 1, dtype=np.int32)
        if len(hits):
            found = np.minimum(np.searchsorted(hits, keys), len(hits) - 1)
            hit[at[hits[found] == keys] + 1] = 1
        hit = np.cumsum(hit)
        starts = starts[hit[starts + window - size + 1] > hit[starts]]
        yield i, words, starts, wd.window_hashes(words.hashes, window)[starts]


def _rows(columns: dict) -> pa.Table:
    return pa.table({k: pa.array(v, pa.int32() if k in ("piece", "bucket", "level") else pa.binary()) for k, v in columns.items()})


def _piece_of(table: pa.Table) -> int:
    return table.column(sk.PIECE)[0].as_py()


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
    added: tuple[str, str, str] = ("n_words", "n_removed", "kept"),
) -> DataFrame:
    """`docs` with `n_words`, `n_removed` and `kept`: the text's words that no repeated
    window covers, joined by single spaces.

    Windows are judged on the texts as given, so every copy of a repeated passage goes.
    A null or empty text has no words and an empty `kept`; a text shorter than the window
    loses nothing; an empty table gives an empty one. Rows that are equal in all columns
    count as separate texts. `added` names the new columns; columns of those names are replaced.
    """
    for module in (wd, sk, __name__):
        ship_by_value(module)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    pieces = sk.piece_count(docs.sparkSession, size)
    bits = sk.bucket_bits(pieces, size)
    # By text too: rows without an id, or with a repeated one, would else meet in one piece.
    dealt = sk.dealt(docs.drop(*added), [id_col, text_col], pieces)

    def probes(table: pa.Table) -> pa.Table:
        keys, anchors = _all_probes(_texts(table, text_col), window)
        return _rows(sk.sent_keys(_piece_of(table), PROBE, keys, anchors, bits, 4))

    def extensions(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _rows({name: [] for name in ("piece", "bucket", "level", "keys", "anchors", "repeats")})
        texts = _texts(table, text_col)
        distinct = np.unique(_all_probes(texts, window)[0])
        shared = sk.read_answer(answers, PROBE, distinct, bits)
        keys = [keys for *_, keys in _hit_windows(texts, window, distinct, shared)]
        return _rows(sk.sent_keys(_piece_of(table), EXTEND, np.concatenate([np.zeros(0, np.uint64), *keys]), None, bits, 8))

    def removal(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _texts(table, text_col)
        distinct = np.unique(_all_probes(texts, window)[0])
        shared = sk.read_answer(answers, PROBE, distinct, bits)
        found = list(_hit_windows(texts, window, distinct, shared))
        windows = np.unique(np.concatenate([np.zeros(0, np.uint64), *(keys for *_, keys in found)]))
        repeated = windows[sk.read_answer(answers, EXTEND, windows, bits)]
        n_words, n_removed, kept = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [b""] * len(texts)
        for i, words, starts, keys in found:
            starts = starts[np.isin(keys, repeated)]
            cover = np.zeros(len(words.hashes) + 1, dtype=np.int32)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + window, -1)
            keep = np.cumsum(cover[:-1]) == 0
            for k, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]), start=i):
                own = texts[k].split()
                n_words[k], n_removed[k] = b - a, (b - a) - np.count_nonzero(keep[a:b])
                if n_removed[k]:
                    own = [own[at] for at in np.flatnonzero(keep[a:b])]
                kept[k] = b" ".join(own)
        out = table.drop_columns([sk.PIECE])
        for name, values in zip(added, (pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.binary()).cast(pa.string()))):
            out = out.append_column(name, values)
        return out

    schema = T.StructType([*dealt.drop(sk.PIECE).schema.fields]).add(added[0], "long").add(added[1], "long").add(added[2], "string")
    by_piece = dealt.groupBy(sk.PIECE)
    hits = sk.shared_keys(by_piece.applyInArrow(probes, sk.SENT), 4, bits)
    wide = by_piece.cogroup(sk.by_piece(hits, pieces)).applyInArrow(extensions, sk.SENT)
    answers = hits.unionByName(sk.shared_keys(wide, 8, bits))
    return by_piece.cogroup(sk.by_piece(answers, pieces)).applyInArrow(removal, schema)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """`docs` without their repeated passages, in the same columns. A text that loses
    nothing stays as it is, white space included."""
    found = repeated_passages(docs, id_col, text_col, window, added=("__words", "__removed", "__kept"))
    text = F.when(F.col("__removed") > 0, F.col("__kept")).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).select(*docs.columns)
