"""Ranked search by words over a corpus, with an index of bit-sliced signatures.

The index holds, for every block of documents, their signatures, their lengths and how
many of them hold each term. A search works in this order:

1. Term frequencies of the corpus, summed over blocks, give each query term its weight.
2. Weighted sums of signature rows bound every document's score from above.
3. The documents with the highest bounds are scored exactly; the score of the last that
   would be returned is a bar that no lower document can pass.
4. All documents whose bound reaches the bar are scored exactly, from their texts.

Scores are whole numbers, so bounds hold exactly and equal scores are true ties.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allelescope.functions.bounded import broadcast_if_small
from allelescope.functions.shipping import ship_by_value
from allelescope.llm import bit_slices as bs
from allelescope.llm import words as wd
from allelescope.llm.saved import saved

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Text of one index block, queries that a search handles together, and texts whose bounds
#: are summed at a time.
BLOCK_BYTES, QUERIES_AT_ONCE, TEXTS_AT_ONCE = 8 << 20, 1000, 512
#: Two independent hashes of a text find it again.
TEXT_KEY = ("text_a", "text_b")


class Corpus(NamedTuple):
    texts: int
    terms: int


class Queries(NamedTuple):
    """A block of queries: hashes and weights of all their terms, and each query's terms."""

    hashes: np.ndarray
    weights: np.ndarray
    members: list[np.ndarray]


def gain(count, length, corpus: Corpus):
    """What `count` occurrences of a term of weight 1 add to the score of a text of `length`
    terms: it levels off with the count, and earlier in short texts."""
    size = 100 - 50 + (50 * length * corpus.texts) // corpus.terms
    return (1_000_000_000 * count) // (1000 * count + 20 * size)


def with_text_key(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn(TEXT_KEY[0], F.xxhash64(text_col)).withColumn(TEXT_KEY[1], F.xxhash64(F.lit(1), text_col))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each block of documents and signature width. Built where the documents
    are read, without a shuffle. Texts without a term are left out."""
    for module in (wd, bs, __name__):
        ship_by_value(module)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            texts = [t or b"" for t in table.column("text").cast(pa.large_binary()).to_pylist()]
            for i, j in wd.blocks(texts, BLOCK_BYTES):
                # By id, so that of equal texts those with the smallest ids come first.
                order = pc.sort_indices(table.slice(i, j - i), [("id", "ascending")], null_placement="at_end").to_numpy()
                yield from index_rows(table.slice(i, j - i).take(order), [texts[i + k] for k in order])

    def index_rows(table: pa.Table, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        terms = bs.text_terms(texts)
        widths = bs.signature_widths(terms)
        widths[terms.lengths == 0] = 0
        for width in np.unique(widths[widths > 0]):
            own = np.flatnonzero(widths == width)
            at = np.isin(terms.text, own)
            place = np.searchsorted(own, terms.text[at])
            packed = bs.slices(place, terms.hash[at], terms.count[at], len(own), int(width))
            held, texts_with = np.unique(terms.hash[at], return_counts=True)
            part = table.take(own)
            columns = {name: pa.ListArray.from_arrays([0, len(own)], part.column(name).combine_chunks()) for name in ("id", *TEXT_KEY)}
            columns |= {
                "length": pa.array([terms.lengths[own]], pa.list_(pa.int64())),
                "slices": pa.array([packed.tobytes()], pa.binary()),
                "term": pa.array([held.tobytes()], pa.binary()),
                "texts_with": pa.array([texts_with.astype(np.int64).tobytes()], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = with_text_key(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        blocks, f"id array<{kind}>, text_a array<bigint>, text_b array<bigint>, length array<bigint>, slices binary, term binary, texts_with binary"
    )


def _numbers(row: dict, name: str, dtype=np.int64) -> np.ndarray:
    return np.frombuffer(row[name], dtype) if isinstance(row[name], bytes) else np.asarray(row[name], dtype)


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def texts_with(index: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """The number of documents that hold each of the (sorted) terms."""

    def count(batches):
        total = np.zeros(len(hashes), dtype=np.int64)
        for row in _index_blocks(batches):
            held = _numbers(row, "term", np.uint64)
            at = np.minimum(np.searchsorted(held, hashes), len(held) - 1)
            total += np.where(held[at] == hashes, _numbers(row, "texts_with")[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": pa.array(some), "n": pa.array(total[some])})

    found = np.zeros(len(hashes), dtype=np.int64)
    for row in index.select("term", "texts_with").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
        found[row["at"]] = row["n"]
    return found


def bounds(row: dict, queries: Queries, corpus: Corpus) -> Iterator[tuple[int, np.ndarray]]:
    """No document's score for a query is above these: by query and document, some documents at a time."""
    lengths = _numbers(row, "length")
    packed = _numbers(row, "slices", np.uint8).reshape(-1, (len(lengths) + 7) // 8)
    terms, levels = bs.reached_levels(packed, queries.hashes, len(lengths))
    # Rows of terms that no document holds stay zero, in one extra row at the end.
    place = np.full(len(queries.hashes), len(terms))
    place[terms] = np.arange(len(terms))
    members = [place[m] for m in queries.members]
    members = [np.append(m[m < len(terms)], len(terms)) for m in members]
    starts = np.cumsum([0, *map(len, members[:-1])])
    members = np.concatenate(members)
    most = np.minimum(np.append(bs.LEVELS[1:] - 1, bs.LEVELS[-1])[:, None], lengths)
    gains = np.vstack([np.zeros_like(lengths), gain(most[: levels.max(initial=0)], lengths, corpus)])
    for i in range(0, len(lengths), TEXTS_AT_ONCE):
        part = levels[:, i : i + TEXTS_AT_ONCE]
        value = np.zeros((len(terms) + 1, part.shape[1]), dtype=np.int64)
        value[:-1] = queries.weights[terms][:, None] * gains[part, np.arange(i, i + part.shape[1])]
        yield i, np.add.reduceat(value[members], starts, axis=0)


def _candidates(found: list, id_type: pa.DataType) -> pa.RecordBatch:
    """Rows of `query, id, text_a, text_b, bound`."""
    query, ids, a, b, bound = (list(x) for x in zip(*found)) if found else ([], [], [], [], [])
    return pa.RecordBatch.from_pydict({
        "query": pa.array(query, pa.int64()), "id": pa.array(ids, id_type), "text_a": pa.array(a, pa.int64()),
        "text_b": pa.array(b, pa.int64()), "bound": pa.array(bound, pa.int64()),
    })


def candidates(index: DataFrame, queries: Queries, corpus: Corpus, k: int, bars: np.ndarray | None) -> DataFrame:
    """Documents whose bound reaches the query's bar, or without bars, the k highest bounds
    of each task. Of equal texts in a block, those beyond the k smallest ids cannot be among
    the k best and are left out."""
    kind = index.schema["id"].dataType.elementType.simpleString()

    def rows_of(row: dict, query: np.ndarray, text: np.ndarray, bound: np.ndarray) -> list:
        return [(int(q), row["id"][t], row["text_a"][t], row["text_b"][t], int(b)) for q, t, b in zip(query, text, bound)]

    def above_bar(batches):
        for batch in batches:
            for row in _index_blocks([batch]):
                parts = [(i, *np.nonzero(bound >= bars[:, None]), bound) for i, bound in bounds(row, queries, corpus)]
                hits = pd.DataFrame({
                    "query": np.concatenate([q for _, q, _, _ in parts]), "text": np.concatenate([i + t for i, _, t, _ in parts]),
                    "bound": np.concatenate([bound[q, t] for _, q, t, bound in parts]),
                })
                hits["a"], hits["b"] = _numbers(row, "text_a")[hits["text"]], _numbers(row, "text_b")[hits["text"]]
                hits = hits[hits.sort_values("text").groupby(["query", "a", "b"]).cumcount().sort_index() < k]
                yield _candidates(rows_of(row, hits["query"], hits["text"], hits["bound"]), batch.schema.field("id").type.value_type)

    def highest(batches):
        best: list[list] = [[] for _ in queries.members]
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type.value_type
            for row in _index_blocks([batch]):
                for i, bound in bounds(row, queries, corpus):
                    top = np.argsort(-bound, axis=1, kind="stable")[:, :k]
                    for q, own in enumerate(top):
                        least = best[q][-1][-1] if len(best[q]) == k else 0
                        own = own[bound[q, own] > least]
                        if len(own):
                            new = rows_of(row, np.full(len(own), q), own + i, bound[q, own])
                            best[q] = sorted(best[q] + new, key=lambda x: -x[-1])[:k]
        if kind is not None:
            yield _candidates([x for own in best for x in own], kind)

    schema = f"query bigint, id {kind}, text_a bigint, text_b bigint, bound bigint"
    return index.select("id", *TEXT_KEY, "length", "slices").mapInArrow(highest if bars is None else above_bar, schema)


def exact_scores(docs: DataFrame, found: DataFrame, terms: list[dict[bytes, int]], corpus: Corpus) -> DataFrame:
    """`found` with the `score` of each row, from the text itself. Equal texts are scored once."""
    asked = found.groupBy(*TEXT_KEY).agg(F.collect_set("query").alias("queries"))
    # Few candidates go to the texts; many meet them in a shuffle.
    texts = docs.join(broadcast_if_small(asked, row_bytes=256), list(TEXT_KEY)).dropDuplicates(TEXT_KEY)

    def score(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                counts = Counter(t.lower() for t in TERM.findall(row["text"].encode()))
                length = sum(counts.values())
                for q in row["queries"]:
                    total = sum(w * gain(counts[t], length, corpus) for t, w in terms[q].items() if t in counts)
                    rows.append((row["text_a"], row["text_b"], q, total))
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=[*TEXT_KEY, "query", "score"])

    scores = texts.mapInArrow(score, "text_a bigint, text_b bigint, query bigint, score bigint")
    return found.join(scores, [*TEXT_KEY, "query"])


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
    query_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The `k` documents that match each query best: the query's id, `rank` from 1, the
    document's id and `score`.

    The document's column keeps its name, with `found_` before it if the query's has the same.
    Equal scores rank by document id, null ids last. Documents with score 0 are left out, so
    a query may have fewer rows, or none. Rows of one query id make one query with the terms
    of all their texts; null texts have no terms. Each row of `docs` counts as a document,
    repeated ones too. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    index = saved(build_index(docs, id_col, text_col), "lexical-index")
    totals = index.agg(
        F.sum(F.size("length")).alias("texts"), F.sum(F.aggregate("length", F.lit(0).cast("bigint"), lambda s, x: s + x)).alias("terms")
    ).first()
    match_col = id_col if id_col != query_col else f"found_{id_col}"
    schema = queries.select(query_col).schema.add("rank", "integer").add(match_col, docs.schema[id_col].dataType).add("score", "long")
    result = spark.createDataFrame([], schema)
    if not totals["texts"]:
        return result
    corpus = Corpus(totals["texts"], totals["terms"])
    keyed = with_text_key(docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()), "text")
    grouped = queries.groupBy(query_col).agg(F.array_join(F.collect_set(query_text_col), " ").alias("text"))
    for block in batched(grouped.toLocalIterator(), QUERIES_AT_ONCE):
        terms = [sorted({t.lower() for t in TERM.findall(row["text"].encode())}) for row in block]
        result = result.union(_search(index, keyed, block, terms, corpus, k, schema))
    return result


def _search(index: DataFrame, docs: DataFrame, block, terms: list[list[bytes]], corpus: Corpus, k: int, schema) -> DataFrame:
    """The best documents of one block of queries."""
    spark = index.sparkSession
    distinct = sorted({t for own in terms for t in own})
    hashes = wd.range_hashes(*_placed(distinct)) if distinct else np.zeros(0, np.uint64)
    order = np.argsort(hashes)
    place = {distinct[i]: at for at, i in enumerate(order)}
    held = texts_with(index, hashes[order])
    weights = np.array([math.floor(1000 * math.log((2 * corpus.texts + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)
    queries = Queries(hashes[order], weights, [np.array([place[t] for t in own], dtype=np.int64) for own in terms])
    weighted = [{t: int(weights[place[t]]) for t in own} for own in terms]

    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"))
    first = candidates(index, queries, corpus, k, None).withColumn("nth", F.row_number().over(by_bound)).where(F.col("nth") <= k)
    first = exact_scores(docs, saved(first.drop("nth"), "first-candidates"), weighted, corpus).where("score > 0")
    bars = np.ones(len(terms), dtype=np.int64)
    for row in first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("bar")).where(F.col("n") == k).collect():
        bars[row["query"]] = row["bar"]

    found = saved(candidates(index, queries, corpus, k, bars), "lexical-candidates")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = exact_scores(docs, found, weighted, corpus).where("score > 0").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"query bigint, name {schema[0].dataType.simpleString()}")
    return saved(best.join(names, "query").select("name", "rank", "id", "score"), "lexical-results")


def _placed(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms one after the other, with their starts and ends."""
    ends = np.cumsum([len(t) for t in terms])
    return np.frombuffer(b"".join(terms), np.uint8), ends - [len(t) for t in terms], ends
