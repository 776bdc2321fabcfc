"""Nearest vectors by cosine, with a vantage-point tree for each shard of the vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allelescope.functions.shipping import ship_by_value
from allelescope.llm import vantage_tree as vt

#: Vectors of a shard and queries of a block, about: what one task holds.
SHARD, BLOCK = 8_192, 8_192
#: Vector components that a step over tied vectors holds, about.
TIED = 1 << 23


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors whose largest component is 1 or -1, to 50 binary places. Those of one direction
    become equal, and no product of their components is too large for a double."""
    return np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 2.0**50) / 2.0**50 + 0.0


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of `a` with the same row of `b`."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` vectors with the largest cosine to each query: query_id, rank (from 1),
    `id_col`, score. Ties go to the smaller id; a vector with the query's id is no candidate.

    Every vector is indexed. `factor` 1 finds the exact result; larger factors prune more.
    Vectors without a direction take no part, and vectors of different lengths are never
    compared. Fewer candidates than `k` give fewer rows, none give none.

    Each shard meets each block of queries in one task, so memory is bounded at any size.
    Of several queries with one id the least vector counts; each row of `vectors` is a
    candidate of its own. Vectors of one direction tie exactly, whatever their lengths.
    Vectors of one direction in a shard are searched once and stand for their k + 1 smallest ids:
    no other copy can be among the k nearest.
    """
    for module in (vt, __name__):
        ship_by_value(module)
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.size(vector_col).alias("dim")]
    points, asked = (df.where(usable(F.col(vector_col))).select(*columns) for df in (vectors, queries))
    # One query for each id, so that no neighbour is listed twice.
    asked = asked.groupBy("id").agg(F.min(F.struct("v", "dim")).alias("q")).select("id", "q.*")
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((points, SHARD), (asked, BLOCK)))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    points = points.withColumn("shard", shard).withColumn("block", each(blocks))
    asked = asked.withColumn("block", block).withColumn("shard", each(shards))
    result = "query_id long, id long, score double"

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        own = own.sort_values("id")
        vectors, ids = _scaled(_matrix(own["v"])), own["id"].to_numpy()
        _, first, copy = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        order = np.argsort(copy.ravel(), kind="stable")
        starts = np.searchsorted(copy.ravel()[order], np.arange(len(first) + 1))
        points, asked = vectors[first], _scaled(_matrix(wanted["v"]))
        units, directions = _units(points), _units(asked)
        tree = vt.build(units, np.arange(len(units)))

        def ranked(query: np.ndarray, row: np.ndarray) -> pd.DataFrame:
            score = cosines(asked[query], points[row])
            many = np.minimum(starts[row + 1] - starts[row], k + 1)
            nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            out = pd.DataFrame({"query_id": np.repeat(wanted["id"].to_numpy()[query], many), "id": ids[order[np.repeat(starts[row], many) + nth]], "score": np.repeat(score, many)})
            out = out[out["query_id"] != out["id"]].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
            return out.groupby("query_id").head(k)

        # k + 1 distinct vectors: the query's own may be one of them. The next one tells
        # whether others tie with the last; then all within its distance are ranked.
        found = vt.Search(units, directions, k + 2, factor)
        found.visit(tree, np.arange(len(asked)))
        last, after = found.away[:, k], found.away[:, k + 1]
        tied = np.isfinite(after) & (after <= last + vt.SLACK)
        query, place = np.nonzero((found.row[:, : k + 1] >= 0) & ~tied[:, None])
        parts, open_, step = [ranked(query, found.row[query, place])], np.flatnonzero(tied), max(1, TIED // units.size)
        for i in range(0, len(open_), step):
            some = open_[i : i + step]
            query, row = vt.within(tree, units, directions[some], last[some], factor)
            parts.append(ranked(some[query], row))
        return pd.concat(parts)

    keys = ["shard", "block", "dim"]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
