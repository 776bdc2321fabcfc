"""Scorer output: one current prediction per job and variant line, and log fold changes.

Scorers may score a line again later (the latest ``scored_at`` wins) and may write
exact repeats. The merge is a ``max_by`` aggregation keyed by job and ``row_id``:
keys are near-unique, so the hash aggregation spreads evenly even when one job
holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bounded import broadcast_if_small
from ..functions.columns import JOB_KEY, assay_key
from .jobs import MANY_TRACKS
from .metrics import saved, value_positions

PREDICTION_KEY = (*JOB_KEY, "row_id")

# A prediction is "late" when scored more than this long after its job's median time.
LATE_AFTER_MICROS = 7 * 24 * 3600 * 1_000_000


def keyed_predictions(preds: DataFrame) -> DataFrame:
    """Predictions with the job's assay written ``NA`` when missing."""
    return preds.withColumn("assay", assay_key("assay"))


def current_predictions(preds: DataFrame) -> DataFrame:
    """The latest prediction per job and line; ties on ``scored_at`` carry equal values."""
    latest = keyed_predictions(preds).groupBy(*PREDICTION_KEY).agg(
        F.max_by(F.struct("pred_allele1", "pred_allele2", "scored_at"), F.col("scored_at")).alias("p")
    )
    return latest.select(*PREDICTION_KEY, "p.pred_allele1", "p.pred_allele2", "p.scored_at")


def _as_double(arr: Column) -> Column:
    return F.transform(arr, lambda x: x.cast("double"))


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def logfc_expr(pred1: str | Column, pred2: str | Column, many_tracks: Column) -> Column:
    """log2 fold change of allele 2 over allele 1 in double precision, no pseudocount.

    Folded ensembles average the per-fold log ratios; many-track models take the log
    ratio of the track means. Null when either array is null or empty, the lengths
    differ, or any element is null, NaN, zero or negative. Elements are widened to
    double inside the folds, so no array is copied.
    """
    a1 = F.col(pred1) if isinstance(pred1, str) else pred1
    a2 = F.col(pred2) if isinstance(pred2, str) else pred2
    n = F.size(a1)

    def bad(a: Column) -> Column:
        return F.coalesce(F.exists(a, lambda x: x.isNull() | F.isnan(x) | (x <= 0)), F.lit(True))

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double"))

    invalid = a1.isNull() | a2.isNull() | (n == 0) | (n != F.size(a2)) | bad(a1) | bad(a2)
    per_fold = F.zip_with(a1, a2, lambda x, y: F.log2(y.cast("double")) - F.log2(x.cast("double")))
    folded = F.aggregate(per_fold, F.lit(0.0), lambda acc, v: acc + v) / n
    tracks = F.log2(total(a2) / n) - F.log2(total(a1) / n)
    return F.when(invalid, F.lit(None).cast("double")).when(
        F.coalesce(many_tracks, F.lit(False)), tracks
    ).otherwise(folded)


def with_model_kind(df: DataFrame, conventions: DataFrame) -> DataFrame:
    """Attach ``many_tracks`` (true for many-track models) from the model conventions."""
    kinds = conventions.select("model", (F.col("kind") == MANY_TRACKS).alias("many_tracks"))
    return df.join(kinds, "model", "left").withColumn(
        "many_tracks", F.coalesce("many_tracks", F.lit(False))
    )


def log_fold_change(current: DataFrame, conventions: DataFrame) -> DataFrame:
    """One log2 fold change per current prediction."""
    k = with_model_kind(current, conventions)
    return k.select(*PREDICTION_KEY, logfc_expr("pred_allele1", "pred_allele2", F.col("many_tracks")).alias("logfc"))


def score_folded(current: DataFrame, conventions: DataFrame) -> DataFrame:
    """Per-fold and combined log fold changes of folded-ensemble jobs."""
    k = with_model_kind(current, conventions).where(~F.col("many_tracks"))
    a1 = _as_double(F.col("pred_allele1"))
    a2 = _as_double(F.col("pred_allele2"))

    def ok(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (x > 0)

    folds = F.when(
        a1.isNotNull() & a2.isNotNull(),
        F.zip_with(a1, a2, lambda x, y: F.when(ok(x) & ok(y), F.log2(y) - F.log2(x))),
    )
    return k.select(
        *PREDICTION_KEY,
        F.size(folds).cast("int").alias("n_folds"),
        folds.alias("fold_logfc"),
        logfc_expr("pred_allele1", "pred_allele2", F.lit(False)).alias("logfc"),
    )


def score_tracks(current: DataFrame, conventions: DataFrame) -> DataFrame:
    """Track means and log fold changes of many-track model jobs."""
    k = with_model_kind(current, conventions).where(F.col("many_tracks"))

    def mean_of(arr: Column) -> Column:
        a = _as_double(arr)
        bad = F.exists(a, lambda x: x.isNull() | F.isnan(x))
        return F.when(a.isNull() | (F.size(a) == 0) | F.coalesce(bad, F.lit(True)), F.lit(None).cast("double")).otherwise(_mean(a))

    m1 = mean_of(F.col("pred_allele1"))
    m2 = mean_of(F.col("pred_allele2"))
    withm = k.select(*PREDICTION_KEY, F.size("pred_allele1").cast("int").alias("n_tracks"), m1.alias("mean1"), m2.alias("mean2"))
    usable = (F.col("mean1") > 0) & (F.col("mean2") > 0)
    return withm.withColumn(
        "logfc", F.when(F.coalesce(usable, F.lit(False)), F.log2("mean2") - F.log2("mean1"))
    )


def late_predictions(preds: DataFrame) -> DataFrame:
    """Per job: all rows, rows superseded by a later scoring or an exact repeat, and
    rows scored more than seven days after the job's (lower) median scoring time."""
    keyed = keyed_predictions(preds).select(*PREDICTION_KEY, F.unix_micros("scored_at").alias("t"))
    per_line = keyed.groupBy(*PREDICTION_KEY).agg(F.count(F.lit(1)).alias("n"))
    counts = per_line.groupBy(*JOB_KEY).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_lines")
    )
    pos = value_positions(keyed, list(JOB_KEY), "t")
    pos = pos.join(counts.select(*JOB_KEY, "n_rows"), list(JOB_KEY))
    k = F.floor((F.col("n_rows") - 1) / 2)
    # Saved: one row per job, counted by the broadcast check and then joined.
    median = saved(
        pos.where((F.col("n_lt") <= k) & (k < F.col("n_lt") + F.col("n_eq"))).select(
            *JOB_KEY, F.col("t").alias("median_t")
        )
    )
    late = (
        keyed.join(broadcast_if_small(median), list(JOB_KEY))
        .groupBy(*JOB_KEY)
        .agg(F.count_if(F.col("t") - F.col("median_t") > LATE_AFTER_MICROS).alias("n_late"))
    )
    return counts.join(late, list(JOB_KEY), "left").select(
        *JOB_KEY,
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") - F.col("n_lines")).cast("bigint").alias("n_superseded"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
    )
