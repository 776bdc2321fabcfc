"""Correlation metrics per group (a job, or a job and cutoff) over valid pairs.

Pearson correlations are algebraic aggregates (``covar_pop``, ``stddev_pop``), so
they aggregate partially on the map side and never gather a group in one task.

Spearman correlations need exact mean ranks. :func:`value_positions` computes, for
every distinct value of a group, how many values are equal and how many are
smaller. Values are first counted per (group, value), which collapses a dominant
value to one row. When no group has more than ``rows_per_bucket`` distinct values,
one window per group sorts them. Otherwise each group's distinct values are cut into
value ranges at approximate quantiles; equal values always share a range, so the
ranks stay exact however rough the cuts are. Each range is sorted on its own and
offset by the counts of the ranges below it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bounded import broadcast_if_small
from ..functions.search import count_below
from ..session import checkpoint_root

# Largest number of distinct values of one group sorted in a single task.
ROWS_PER_BUCKET = 2_000_000

NAN = float("nan")

METRIC_COLUMNS = ("spearman_signed", "spearman_unsigned", "pearson_signed", "pearson_unsigned")


def largest_group(df: DataFrame, group_cols: list[str]) -> int:
    """Rows of the largest group (one small aggregation job)."""
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


def value_positions(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    biggest: int | None = None,
) -> DataFrame:
    """Distinct ``(group, value)`` rows with ``n_eq`` (rows equal) and ``n_lt`` (rows smaller).

    Rows with a null value are ignored. The value column must be orderable and free
    of NaN. ``biggest`` is an upper bound on any group's row count; when it is not
    given it is measured.
    """
    g = list(group_cols)
    vc = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, value_col)
        .agg(F.count(F.lit(1)).alias("n_eq"))
    )
    if biggest is None:
        biggest = largest_group(vc, g)
    running = Window.unboundedPreceding, Window.currentRow
    if biggest <= rows_per_bucket:
        w = Window.partitionBy(*g).orderBy(value_col).rowsBetween(*running)
        return vc.withColumn("n_lt", F.sum("n_eq").over(w) - F.col("n_eq"))

    n_buckets = math.ceil(biggest / rows_per_bucket)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 20 * n_buckets)
    checkpoint_root(df.sparkSession)
    # Cut points are computed once and saved, so every use below sees the same ranges.
    cuts = (
        vc.groupBy(*g)
        .agg(F.array_distinct(F.percentile_approx(value_col, probs, accuracy)).alias("cuts"))
        .checkpoint()
    )
    levels = max(1, n_buckets.bit_length())
    bucketed = vc.join(broadcast_if_small(cuts, row_bytes=8 * n_buckets + 64), g).select(
        *g, value_col, "n_eq", count_below(F.col("cuts"), F.col(value_col), levels).alias("bucket")
    )
    w_in = Window.partitionBy(*g, "bucket").orderBy(value_col).rowsBetween(*running)
    within = bucketed.withColumn("n_lt_in", F.sum("n_eq").over(w_in) - F.col("n_eq"))
    totals = bucketed.groupBy(*g, "bucket").agg(F.sum("n_eq").alias("n_bucket"))
    below = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(
        totals.select(*g, "bucket", F.coalesce(F.sum("n_bucket").over(below), F.lit(0)).alias("offset"))
    )
    return within.join(broadcast_if_small(offsets), [*g, "bucket"]).select(
        *g, value_col, "n_eq", (F.col("n_lt_in") + F.col("offset")).alias("n_lt")
    )


def with_average_rank(
    df: DataFrame, group_cols: list[str], value_col: str, rank_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET, biggest: int | None = None,
) -> DataFrame:
    """Add the 1-based ascending rank of ``value_col`` within each group; equal values
    share the mean of their positions. Rows with a null value get a null rank."""
    pos = value_positions(df, group_cols, value_col, rows_per_bucket, biggest).select(
        *group_cols,
        value_col,
        (F.col("n_lt") + (F.col("n_eq") + 1) / 2.0).cast("double").alias(rank_col),
    )
    return df.join(pos, [*group_cols, value_col], "left")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Used where one input feeds several passes (a sizing pass, several rankings):
    they read the saved rows instead of recomputing them, and the lineage restarts
    from durable files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_average_ranks(
    df: DataFrame, group_cols: list[str], sides: list[tuple[str, str]], rows_per_bucket: int = ROWS_PER_BUCKET,
    save: bool = True, biggest: int | None = None,
) -> DataFrame:
    """Add a mean-rank column for each ``(value column, rank column)`` pair.

    Every side's positions are computed from ``df`` itself, so the sides share one
    input instead of each ranking the output of the previous join. ``save=False``
    when ``df`` already reads saved rows. ``biggest`` bounds the rows of any group
    when the caller already knows it; otherwise it is measured.
    """
    if save:
        df = saved(df)
    if biggest is None:
        biggest = largest_group(df, group_cols)
    if biggest <= rows_per_bucket:
        # Every group fits one task: rank the rows in place. All sides share one
        # shuffle by group; the mean rank of v is (rank + rows at most v) / 2.
        out = df
        for value_col, rank_col in sides:
            v = F.col(value_col)
            w = Window.partitionBy(*group_cols).orderBy(v.asc_nulls_last())
            at_most = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
            out = out.withColumn(rank_col, F.when(v.isNotNull(), (F.rank().over(w) + at_most) / 2.0))
        return out
    out = df
    for value_col, rank_col in sides:
        pos = value_positions(df, group_cols, value_col, rows_per_bucket, biggest).select(
            *group_cols,
            value_col,
            (F.col("n_lt") + (F.col("n_eq") + 1) / 2.0).cast("double").alias(rank_col),
        )
        out = out.join(pos, [*group_cols, value_col], "left")
    return out


def valid_pair(x: str, y: str) -> Column:
    """Both sides present and not NaN (infinities count as values)."""
    return (
        F.col(x).isNotNull() & ~F.isnan(x) & F.col(y).isNotNull() & ~F.isnan(y)
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r as an aggregate: NaN below three pairs or when a side is constant."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    defined = (F.count(xc) >= 3) & (F.max(xc) > F.min(xc)) & (F.max(yc) > F.min(yc))
    r = F.try_divide(F.covar_pop(xc, yc), F.stddev_pop(xc) * F.stddev_pop(yc))
    return F.when(F.coalesce(defined, F.lit(False)), F.coalesce(r, F.lit(NAN))).otherwise(F.lit(NAN))


def ranked_pairs(
    scores: DataFrame, group_cols: list[str], x: str = "logfc", y: str = "effect_size",
    rows_per_bucket: int = ROWS_PER_BUCKET, unsigned: bool = True, save: bool = True,
    biggest: int | None = None,
) -> DataFrame:
    """Valid pairs with their values, absolute values and mean ranks of each."""
    pairs = scores.where(valid_pair(x, y)).select(
        *group_cols, F.col(x).alias("x"), F.col(y).alias("y"), F.abs(x).alias("ax"), F.abs(y).alias("ay")
    )
    sides = [("x", "rx"), ("y", "ry")] + ([("ax", "rax"), ("ay", "ray")] if unsigned else [])
    return with_average_ranks(pairs, group_cols, sides, rows_per_bucket, save, biggest)


def correlation_metrics(
    scores: DataFrame, group_cols: list[str], x: str = "logfc", y: str = "effect_size",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Per group: scored rows, valid pairs and the four correlations.

    ``n_variants_scored`` counts every row, invalid pairs included; the metrics use
    valid pairs only and are NaN, never null, when undefined.
    """
    base = saved(scores.select(*group_cols, F.col(x).alias("_x"), F.col(y).alias("_y")))
    # One row per group, saved: it sizes the ranking (the largest group's valid
    # pairs) and joins the output, so the rows are counted only once.
    counts = saved(
        base.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("n_variants_scored"),
            F.count_if(valid_pair("_x", "_y")).alias("n_valid"),
        )
    )
    biggest = counts.agg(F.max("n_valid")).first()[0] or 0
    # Values and their sizes are ranked one after the other, each pass ending in a saved row
    # per group. Otherwise a task would hold the sorted rows of all four rankings at once,
    # and those of any other metrics that the caller joins by group.
    sizes = base.select(*group_cols, F.abs("_x").alias("_x"), F.abs("_y").alias("_y"))
    signed, unsigned = (
        saved(ranked_pairs(rows, group_cols, "_x", "_y", rows_per_bucket, unsigned=False, save=False, biggest=biggest)
        .groupBy(*group_cols)
        .agg(pearson("rx", "ry").alias(f"spearman_{name}"), pearson("x", "y").alias(f"pearson_{name}")))
        for name, rows in (("signed", base), ("unsigned", sizes))
    )
    agg = signed.join(unsigned, list(group_cols))
    out = counts.join(agg, list(group_cols), "left")
    return out.select(
        *group_cols,
        F.col("n_variants_scored").cast("bigint"),
        F.col("n_valid").cast("bigint"),
        *[F.coalesce(m, F.lit(NAN)).alias(m) for m in METRIC_COLUMNS],
    )


def pearson_metrics(scores: DataFrame, group_cols: list[str], x: str = "logfc", y: str = "effect_size") -> DataFrame:
    """Per group: valid pairs and both Pearson correlations, with no ranking pass."""
    v = valid_pair(x, y)
    pairs = scores.select(*group_cols, F.when(v, F.col(x)).alias("x"), F.when(v, F.col(y)).alias("y"))
    return pairs.groupBy(*group_cols).agg(
        F.count_if(F.col("x").isNotNull()).cast("bigint").alias("n_valid"),
        pearson("x", "y").alias("pearson_signed"),
        pearson(F.abs("x"), F.abs("y")).alias("pearson_unsigned"),
    )


def spearman_metrics(
    scores: DataFrame, group_cols: list[str], x: str = "logfc", y: str = "effect_size",
    unsigned: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Per group: valid pairs and one Spearman correlation (signed, or of absolute values)."""
    base = saved(scores.select(*group_cols, F.col(x).alias("_x"), F.col(y).alias("_y")))
    counts = saved(
        base.groupBy(*group_cols).agg(F.count_if(valid_pair("_x", "_y")).cast("bigint").alias("n_valid"))
    )
    biggest = counts.agg(F.max("n_valid")).first()[0] or 0
    pairs = base.where(valid_pair("_x", "_y")).select(
        *group_cols,
        (F.abs("_x") if unsigned else F.col("_x")).alias("x"),
        (F.abs("_y") if unsigned else F.col("_y")).alias("y"),
    )
    pairs = with_average_ranks(
        pairs, group_cols, [("x", "rx"), ("y", "ry")], rows_per_bucket, save=False, biggest=biggest
    )
    name = "spearman_unsigned" if unsigned else "spearman_signed"
    agg = pairs.groupBy(*group_cols).agg(pearson("rx", "ry").alias(name))
    return counts.join(agg, list(group_cols), "left").select(
        *group_cols, "n_valid", F.coalesce(name, F.lit(NAN)).alias(name)
    )


def average_ranks(scores: DataFrame, group_cols: list[str], key_cols: list[str], x: str = "logfc",
                  y: str = "effect_size", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every row with its mean ranks on both sides among the group's valid pairs."""
    v = valid_pair(x, y)
    rows = scores.select(*group_cols, *key_cols, F.when(v, F.col(x)).alias("vx"), F.when(v, F.col(y)).alias("vy"))
    rows = with_average_ranks(rows, group_cols, [("vx", "rank_logfc"), ("vy", "rank_effect")], rows_per_bucket)
    return rows.select(*group_cols, *key_cols, "rank_logfc", "rank_effect")


# Quantile resolution of the approximate ranks.
APPROX_RANK_POINTS = 1000


def approx_spearman(scores: DataFrame, group_cols: list[str], x: str = "logfc", y: str = "effect_size",
                    points: int = APPROX_RANK_POINTS, accuracy: int = 10_000) -> DataFrame:
    """Spearman correlations from approximate ranks, with no shuffle of the rows.

    Each group's quantiles (``percentile_approx``, plus the exact minimum) are
    broadcast, and a row's rank is its mean position among them. The rank error is
    about one quantile step, so the correlations land within about ``1/points`` of the
    exact ones; they are NaN exactly where the exact ones are (fewer than three pairs,
    or a constant side).
    """
    g = list(group_cols)
    base = saved(scores.select(*g, F.col(x).alias("_x"), F.col(y).alias("_y")))
    pairs = base.where(valid_pair("_x", "_y")).select(
        *g, F.col("_x").alias("x"), F.col("_y").alias("y"), F.abs("_x").alias("ax"), F.abs("_y").alias("ay")
    )
    probs = [i / points for i in range(1, points)]
    sides = ("x", "y", "ax", "ay")
    quantiles = pairs.groupBy(*g).agg(
        *[
            F.concat(F.array(F.min(s)), F.percentile_approx(s, probs, accuracy)).alias(f"q_{s}")
            for s in sides
        ]
    )
    levels = (points + 1).bit_length()
    # Negated quantiles in ascending order, built once per group: the count of
    # quantiles at most v is the size minus the count of negated ones below -v.
    quantiles = quantiles.select(
        *g, *[c for s in sides for c in (F.col(f"q_{s}"), F.reverse(F.transform(f"q_{s}", lambda t: -t)).alias(f"n_{s}"))]
    )
    # One row per group holds 2 * len(sides) arrays of about ``points`` doubles.
    with_q = pairs.join(broadcast_if_small(saved(quantiles), row_bytes=16 * len(sides) * (points + 1) + 64), g)
    ranks = []
    for s in sides:
        q = F.col(f"q_{s}")
        below = count_below(q, F.col(s), levels)
        at_most = F.size(q) - count_below(F.col(f"n_{s}"), -F.col(s), levels)
        ranks.append(((below + at_most) / 2.0).alias(f"r{s}"))
    ranked = with_q.select(*g, *sides, *ranks)
    counts = base.groupBy(*g).agg(F.count_if(valid_pair("_x", "_y")).cast("bigint").alias("n_valid"))

    def guarded(rank_a: str, rank_b: str, a: str, b: str) -> Column:
        defined = (F.count(F.lit(1)) >= 3) & (F.max(a) > F.min(a)) & (F.max(b) > F.min(b))
        r = F.try_divide(F.covar_pop(rank_a, rank_b), F.stddev_pop(rank_a) * F.stddev_pop(rank_b))
        return F.when(defined, F.coalesce(r, F.lit(NAN))).otherwise(F.lit(NAN))

    agg = ranked.groupBy(*g).agg(
        guarded("rx", "ry", "x", "y").alias("spearman_signed"),
        guarded("rax", "ray", "ax", "ay").alias("spearman_unsigned"),
    )
    return counts.join(agg, g, "left").select(
        *g,
        "n_valid",
        F.coalesce("spearman_signed", F.lit(NAN)).alias("spearman_signed"),
        F.coalesce("spearman_unsigned", F.lit(NAN)).alias("spearman_unsigned"),
    )
