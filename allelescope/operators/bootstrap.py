"""Bootstrap confidence intervals of the per-job correlations.

Each replicate resamples the variant lines with replacement, in the Poisson form of
the bootstrap: every line appears ``w`` times, with ``w`` drawn from Poisson(1) per
line and replicate. The draw is a hash of the seed, the replicate and the line's
``row_id``, so it needs no random state: a recomputed task (after a lost executor)
draws the same weights, and all jobs of a replicate resample the same lines, which
keeps intervals of different models over one dataset comparable.

A task takes one job and some of its replicates. It sorts the job's pairs once, and a
replicate only sums weights along that order, so no row is copied or sorted again. The
replicates of jobs with more than ``rows_per_job`` rows are ordinary groups
``(job, replicate)`` for :func:`allelescope.operators.metrics.correlation_metrics`
instead, which ranks groups of any size over many tasks. Spearman ranks are exact
both ways. The intervals are percentiles over at most ``replicates`` values per job.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from . import correlations
from .metrics import METRIC_COLUMNS, ROWS_PER_BUCKET, correlation_metrics, saved
from .scores import with_job_key

# Replicates per job, and the two-sided coverage of the intervals.
DEFAULT_REPLICATES = 200
DEFAULT_LEVEL = 0.95

# Replicates that one task draws for a job.
REPLICATES_PER_TASK = 10

# 53 random bits per draw, the precision of a double.
_BITS = 53


def _poisson_cdf() -> list[float]:
    """P(W <= k) for k = 0, 1, ..., W ~ Poisson(1), up to where it is 1 in double precision."""
    out, total = [], 0.0
    while not out or total + math.exp(-1.0) / math.factorial(len(out)) > total:
        total += math.exp(-1.0) / math.factorial(len(out))
        out.append(total)
    return out


def uniform_draw(seed: int, replicate: Column, key: Column) -> Column:
    """A number in [0, 1) fixed by the seed, the replicate and the key."""
    h = F.xxhash64(F.lit(seed).cast("long"), replicate.cast("long"), key.cast("long"))
    return (h.bitwiseAND(F.lit((1 << _BITS) - 1))).cast("double") / float(1 << _BITS)


def poisson_weight(u: Column) -> Column:
    """Inverse Poisson(1) distribution at ``u``: the number of cumulative
    probabilities below ``u``."""
    return sum((F.when(u >= c, 1).otherwise(0) for c in _poisson_cdf()), F.lit(0))


def bootstrap_weights(rows: DataFrame, replicates: int, seed: int, key: str = "row_id") -> DataFrame:
    """``rows`` once per replicate ``b`` (0-based), with the Poisson weight ``w``."""
    b = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b")
    per = rows.select("*", b)
    return per.withColumn("w", poisson_weight(uniform_draw(seed, F.col("b"), F.col(key))))


def _hashed(seed: np.ndarray | np.uint64, key: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash of whole numbers, equal to Spark's ``xxhash64``."""
    one, two, three, four, five = (
        np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
    )

    def turned(v: np.ndarray, bits: int) -> np.ndarray:
        return (v << np.uint64(bits)) | (v >> np.uint64(64 - bits))

    h = (seed + five + np.uint64(8)) ^ (turned(key * two, 31) * one)
    h = turned(h, 27) * one + four
    h = (h ^ (h >> np.uint64(33))) * two
    h = (h ^ (h >> np.uint64(29))) * three
    return h ^ (h >> np.uint64(32))


def drawn_weights(keys: pa.ChunkedArray, replicate: int, seed: int) -> np.ndarray:
    """The weights that :func:`bootstrap_weights` draws for ``keys`` in one replicate."""
    start = np.array([42], dtype=np.uint64)
    for part in (seed, replicate):
        start = _hashed(start, np.array([part], dtype=np.int64).view(np.uint64))
    h = _hashed(start, pc.fill_null(keys, 0).to_numpy().view(np.uint64))
    if keys.null_count:
        h = np.where(keys.is_null().to_numpy(), start, h)
    u = (h & np.uint64((1 << _BITS) - 1)).astype(np.float64) / float(1 << _BITS)
    return np.searchsorted(_poisson_cdf(), u, side="right")


def replicate_metrics(
    scores_by_pos: DataFrame, replicates: int = DEFAULT_REPLICATES, seed: int = 0, rows_per_job: int = ROWS_PER_BUCKET
) -> DataFrame:
    """The four correlations of every job in every bootstrap replicate ``b`` that has rows."""
    for module in (correlations.__name__, __name__):
        ship_by_value(module)
    rows = saved(scores_by_pos.select("job_pos", F.col("row_id").cast("long"), F.col("logfc").cast("double"), F.col("effect_size").cast("double")))
    sizes = saved(rows.groupBy("job_pos").agg((F.count(F.lit(1)) > rows_per_job).alias("large")))
    sized = rows.join(F.broadcast(sizes), "job_pos")

    def draw(group: pa.Table) -> pa.Table:
        job, first = group.column("job_pos")[0], group.column("first")[0].as_py()
        x, y = (pc.fill_null(group.column(name), correlations.NAN).to_numpy() for name in ("logfc", "effect_size"))
        valid = ~(np.isnan(x) | np.isnan(y))
        pairs, found = correlations.Pairs(x[valid], y[valid]), []
        for b in range(first, min(first + REPLICATES_PER_TASK, replicates)):
            weights = drawn_weights(group.column("row_id"), b, seed)
            if weights.any():
                found.append((b, *pairs.metrics(weights[valid])))
        columns = list(zip(*found)) or [()] * (1 + len(METRIC_COLUMNS))
        table = {"job_pos": pa.array([job.as_py()] * len(found), job.type), "b": pa.array(columns[0], pa.int32())}
        return pa.table(table | {m: pa.array(v, pa.float64()) for m, v in zip(METRIC_COLUMNS, columns[1:])})

    firsts = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1), F.lit(REPLICATES_PER_TASK))).alias("first")
    types = ", ".join(f"{m} double" for m in METRIC_COLUMNS)
    job_type = rows.schema["job_pos"].dataType.simpleString()
    small = sized.where("NOT large").select("job_pos", "row_id", "logfc", "effect_size", firsts)
    drawn = small.groupBy("job_pos", "first").applyInArrow(draw, f"job_pos {job_type}, b int, {types}")
    if sizes.where("large").isEmpty():
        return drawn
    copies = bootstrap_weights(sized.where("large").drop("large"), replicates, seed).select(
        "job_pos", "b", "logfc", "effect_size", F.explode(F.array_repeat(F.lit(1), F.col("w"))).alias("copy")
    ).drop("copy")
    return drawn.unionByName(correlation_metrics(copies, ["job_pos", "b"]).select(*drawn.columns))


def _interval(metric: str, low: float, high: float) -> list[Column]:
    v = F.col(metric)
    defined = F.when(~F.isnan(v), v)
    q = F.percentile(defined, [low, high])
    return [q[0].alias(f"{metric}_low"), q[1].alias(f"{metric}_high"), F.count(defined).alias(f"n_{metric}")]


def correlation_intervals(
    scores_by_pos: DataFrame,
    jobs: DataFrame,
    replicates: int = DEFAULT_REPLICATES,
    level: float = DEFAULT_LEVEL,
    seed: int = 0,
) -> DataFrame:
    """Per job: percentile bootstrap intervals of the signed Spearman and Pearson
    correlations, and how many replicates each was defined in (replicates with
    fewer than three valid pairs or a constant side have no correlation)."""
    alpha = (1.0 - level) / 2.0
    m = replicate_metrics(scores_by_pos, replicates, seed)
    out = m.groupBy("job_pos").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_replicates"),
        *_interval("spearman_signed", alpha, 1.0 - alpha),
        *_interval("pearson_signed", alpha, 1.0 - alpha),
    )
    return with_job_key(
        out.select(
            "job_pos",
            "n_replicates",
            F.col("n_spearman_signed").cast("bigint").alias("n_spearman_defined"),
            "spearman_signed_low",
            "spearman_signed_high",
            F.col("n_pearson_signed").cast("bigint").alias("n_pearson_defined"),
            "pearson_signed_low",
            "pearson_signed_high",
        ),
        jobs,
    )
