"""Per-job score tables and outcomes: variant sets matched to current predictions.

Heavy tables carry the compact integer ``job_pos`` instead of the four key strings;
the strings are joined back from the small job table at the end.

The prediction side is hash-partitioned on ``row_id`` once: the latest-wins merge
(keyed by job and ``row_id``) and the join with the variant set (keyed by ``row_id``)
then share that partitioning, so the largest table is shuffled a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import JOB_KEY, assay_key
from .jobs import MANY_TRACKS
from .metrics import NAN, METRIC_COLUMNS, correlation_metrics
from .predictions import logfc_expr, with_model_kind

SCORE_COLUMNS = ("row_id", "chrom", "start", "allele1", "allele2", "effect_size")


def job_keys(jobs: DataFrame) -> DataFrame:
    """The small ``job_pos`` to job key table (broadcast by the planner's size check)."""
    return jobs.select("job_pos", *JOB_KEY)


def _planned(preds: DataFrame, jobs: DataFrame, conventions: DataFrame) -> DataFrame:
    """Prediction rows of planned jobs with their ``job_pos`` and model kind."""
    keyed = with_model_kind(preds.withColumn("assay", assay_key("assay")), conventions)
    return keyed.join(jobs.select("job_pos", *JOB_KEY), list(JOB_KEY)).select(
        "job_pos",
        "row_id",
        F.col("dataset").alias("pred_dataset"),
        "scored_at",
        "pred_allele1",
        "pred_allele2",
        "many_tracks",
    )


def _with_logfc(df: DataFrame) -> DataFrame:
    return df.select(
        "job_pos", "row_id", "pred_dataset", "scored_at",
        logfc_expr("pred_allele1", "pred_allele2", F.col("many_tracks")).alias("logfc"),
    )


def _planned_logfc(preds: DataFrame, jobs: DataFrame, conventions: DataFrame) -> DataFrame:
    """Prediction rows of planned jobs with their ``job_pos`` and log fold change."""
    return _with_logfc(_planned(preds, jobs, conventions))


def latest_logfc_with_time(preds: DataFrame, jobs: DataFrame, conventions: DataFrame) -> DataFrame:
    """Like :func:`latest_logfc`, keeping the ``scored_at`` of the row that won."""
    return (
        _planned_logfc(preds, jobs, conventions)
        .groupBy("job_pos", "row_id", "pred_dataset")
        .agg(F.max_by(F.struct("logfc", "scored_at"), "scored_at").alias("w"))
        .select("job_pos", "row_id", "pred_dataset", "w.logfc", "w.scored_at")
    )


def latest_logfc(preds: DataFrame, jobs: DataFrame, conventions: DataFrame) -> DataFrame:
    """``(job_pos, row_id, logfc)``: the log fold change of each planned job's latest
    prediction per line. Predictions of jobs outside the plan are ignored.

    Rows are hash-partitioned by ``row_id`` once, for both the merge and the later
    join to the variant set. The log fold change is computed before that shuffle, so
    only one double per row travels.
    """
    planned = _planned(preds, jobs, conventions)
    shuffled = _with_logfc(planned).repartition("row_id")
    # The dataset is fixed by the job, so grouping by it too changes nothing and keeps
    # the aggregation buffer fixed-width (a hash aggregation, no sort).
    return shuffled.groupBy("job_pos", "row_id", "pred_dataset").agg(F.max_by("logfc", "scored_at").alias("logfc"))


def job_scores_by_pos(
    variant_set: DataFrame, preds: DataFrame, jobs: DataFrame, conventions: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Score rows keyed by ``job_pos``: each variant-set line of the job's dataset that
    has a current prediction for the job, with its effect size and ``logfc``."""
    lf = latest_logfc(preds, jobs, conventions)
    vs = variant_set.select(*SCORE_COLUMNS, "dataset", *extra).repartition("row_id")
    joined = lf.join(vs, "row_id").where(F.col("pred_dataset") == F.col("dataset"))
    return joined.select("job_pos", *SCORE_COLUMNS, "logfc", *extra)


def with_job_key(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Replace ``job_pos`` with the four job key columns."""
    rest = [c for c in df.columns if c != "job_pos"]
    return df.join(job_keys(jobs), "job_pos").select(*JOB_KEY, *rest)


def job_scores(variant_set: DataFrame, preds: DataFrame, jobs: DataFrame, conventions: DataFrame) -> DataFrame:
    """The per-job score table with the job key spelled out."""
    return with_job_key(job_scores_by_pos(variant_set, preds, jobs, conventions), jobs)


def job_metrics(scores_by_pos: DataFrame, jobs: DataFrame, **kw) -> DataFrame:
    """The scored count and four correlations of every job with score rows."""
    m = correlation_metrics(scores_by_pos, ["job_pos"], **kw)
    return with_job_key(m.drop("n_valid"), jobs)


def prediction_coverage(variant_set: DataFrame, scores_by_pos: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job: variant-set lines, lines scored, scored with a null logfc, and missing."""
    n_set = variant_set.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_set"))
    scored = scores_by_pos.groupBy("job_pos").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("logfc").isNull()).alias("n_null_logfc")
    )
    j = jobs.select("job_pos", *JOB_KEY)
    out = j.join(n_set, "dataset", "left").join(scored, "job_pos", "left")
    n_set_c = F.coalesce("n_set", F.lit(0))
    n_scored_c = F.coalesce("n_scored", F.lit(0))
    return out.select(
        *JOB_KEY,
        n_set_c.cast("bigint").alias("n_set"),
        n_scored_c.cast("bigint").alias("n_scored"),
        F.coalesce("n_null_logfc", F.lit(0)).cast("bigint").alias("n_null_logfc"),
        (n_set_c - n_scored_c).cast("bigint").alias("n_missing"),
    )


def job_outcomes(
    jobs: DataFrame,
    metrics_by_pos: DataFrame,
    specs: DataFrame,
    variant_set: DataFrame,
    preds: DataFrame,
    tracks: DataFrame,
    conventions: DataFrame,
) -> DataFrame:
    """One outcome row per planned job; a failure never touches another job's row.

    Errors, first rule first: the dataset has no spec; a many-track model finds no
    track for its accession; the variant set is non-empty but the job has no
    prediction at all. Error rows have a zero count and null metrics. A job with an
    empty variant set succeeds with zero rows and NaN metrics.
    """
    has_spec = specs.select("dataset").distinct().withColumn("has_spec", F.lit(True))
    n_set = variant_set.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_set"))
    predicted = (
        preds.select(*JOB_KEY).withColumn("assay", assay_key("assay")).distinct().withColumn("has_preds", F.lit(True))
    )
    kinds = conventions.select("model", (F.col("kind") == MANY_TRACKS).alias("many_tracks"))
    found = tracks.select("job_pos", "found")
    j = (
        jobs.select("job_pos", *JOB_KEY)
        .join(has_spec, "dataset", "left")
        .join(n_set, "dataset", "left")
        .join(predicted, list(JOB_KEY), "left")
        .join(kinds, "model", "left")
        .join(found, "job_pos", "left")
        .join(metrics_by_pos, "job_pos", "left")
    )
    message = (
        F.when(F.col("has_spec").isNull(), F.lit("KeyError: no spec"))
        .when(F.coalesce("many_tracks", F.lit(False)) & ~F.coalesce("found", F.lit(False)), F.lit("KeyError: no tracks"))
        .when((F.coalesce("n_set", F.lit(0)) > 0) & F.col("has_preds").isNull(), F.lit("RuntimeError: no predictions"))
    )
    failed = message.isNotNull()
    metric_cols = [
        F.when(failed, F.lit(None).cast("double")).otherwise(F.coalesce(m, F.lit(NAN))).alias(m) for m in METRIC_COLUMNS
    ]
    return j.select(
        "job_pos",
        *JOB_KEY,
        F.when(failed, F.lit(0)).otherwise(F.coalesce("n_variants_scored", F.lit(0))).cast("bigint").alias("n_variants_scored"),
        *metric_cols,
        F.when(failed, F.lit("error")).otherwise(F.lit("success")).alias("status"),
        message.alias("error_message"),
    )
