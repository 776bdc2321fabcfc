"""Token counts of documents under a unigram segmentation.

A text is cut into pre-tokens by a pattern; each pre-token is split into the vocabulary's
pieces with the greatest sum of log probabilities. The forward scores of a prefix hold for
all pre-tokens that begin with it, so distinct pre-tokens are visited in the order of a
trie and each shared prefix is scored once.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from allelescope.functions.shipping import ship_by_value
from allelescope.llm import words as wd

#: How byte-level vocabularies cut text before they split it into pieces.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is not one of the six ASCII characters which part words here.
OTHER_SPACE = regex.compile(r"[^\S\t-\r ]")

#: Pre-tokens whose counts a task remembers before it starts afresh.
KNOWN = 500_000


def read_ranks(path: str) -> dict[bytes, float]:
    """Pieces of a rank file (base64 piece and rank on each line) with their log
    probability. Such files give only an order of frequency, so Zipf's law stands in for
    the counts: a piece's probability falls as one over its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


def piece_counts(pre_tokens: Iterable[bytes], pieces: dict[bytes, float], longest: int) -> dict[bytes, int]:
    """Number of pieces in the best split of each distinct pre-token.

    In sorted order neighbours share their prefix, as on a depth-first walk of a trie;
    `best` and `count` hold the forward scores along the current path. Equal scores go to
    the split whose last piece is longest. A byte that no piece covers counts as one token.
    """
    best, count, path, found = [0.0], [0], b"", {}
    for token in sorted(pre_tokens):
        shared, most = 0, min(len(path), len(token))
        while shared < most and path[shared] == token[shared]:
            shared += 1
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(token) + 1):
            top, pieces_to_here = best[end - 1] - 100.0, count[end - 1] + 1
            for start in range(max(0, end - longest), end):
                score = pieces.get(token[start:end])
                if score is not None and best[start] + score > top:
                    top, pieces_to_here = best[start] + score, count[start] + 1
            best.append(top)
            count.append(pieces_to_here)
        path, found[token] = token, count[-1]
    return found


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word with the white space before it, and white space that ends a text: data,
    starts, ends and text of each. No pre-token crosses such a border; texts with other
    white space, where one could, stay whole."""
    words = wd.split_words(texts)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    last = np.cumsum(sizes + 1)
    first = last - sizes
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    starts = np.concatenate([[0], words.ends[:-1]]) if len(words.ends) else words.starts
    starts = np.maximum(starts, first[text])
    tails = np.where(np.diff(words.bounds) > 0, np.append(words.ends, 0)[words.bounds[1:] - 1], first)
    odd = np.array([bool(OTHER_SPACE.search(t.decode("utf-8", "replace"))) for t in texts], dtype=bool)
    whole, tail = np.flatnonzero(odd), np.flatnonzero(~odd & (tails < last))
    plain = ~odd[text]
    return (np.frombuffer(words.data, np.uint8), np.concatenate([starts[plain], first[whole], tails[tail]]),
            np.concatenate([words.ends[plain], last[whole], last[tail]]), np.concatenate([text[plain], whole, tail]))


def count_tokens(texts: list[bytes], pieces: dict[bytes, float], longest: int, known: dict[bytes, int] | None = None) -> np.ndarray:
    """Tokens of each text. `known` keeps the counts of pre-tokens from one call to the next."""
    known = {} if known is None else known
    pattern, totals = regex.compile(PRE_TOKEN), np.zeros(len(texts), dtype=np.int64)
    for i, j in wd.blocks(texts):
        data, starts, ends, text = _segments(texts[i:j])
        _, first, inverse = np.unique(wd.range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        parts = [[p.encode() for p in pattern.findall(raw[a:b].decode("utf-8", "replace"))]
                 for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if len(known) > KNOWN:
            known.clear()
        known |= piece_counts({p for part in parts for p in part if p not in known}, pieces, longest)
        counts = np.array([sum([known[p] for p in part]) for part in parts], dtype=np.int64)
        totals[i:j] = np.bincount(text, weights=counts[inverse] if len(counts) else None, minlength=j - i)
    return totals


def with_token_counts(docs: DataFrame, pieces: dict[bytes, float], text_col: str = "text") -> DataFrame:
    """`docs` with `n_tokens` (long): 0 for a null or empty text. `pieces` gives the log
    probability of each piece of the vocabulary. A column of that name is replaced."""
    for module in (wd, __name__):
        ship_by_value(module)
    docs, longest = docs.drop("n_tokens"), max(map(len, pieces), default=1)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches):
        known: dict[bytes, int] = {}
        for batch in batches:
            texts = [t or b"" for t in batch.column(text_col).cast(pa.large_binary()).to_pylist()]
            totals = pa.array(count_tokens(texts, shared.value, longest, known))
            yield pa.RecordBatch.from_arrays([*batch.columns, totals], names=[*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, T.StructType([*docs.schema.fields]).add("n_tokens", "long"))
