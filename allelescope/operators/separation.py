"""How well the size of a predicted effect tells significant variants from the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .metrics import NAN, ROWS_PER_BUCKET, saved, value_positions
from .variants import DatasetSpec, label_rule, pvalue_rule


def ruled_studies(specs: list[DatasetSpec]) -> list[str]:
    """Studies that tell significant variants from others, by p-value or label."""
    return [s.dataset for s in specs if s.cutoff is not None or s.label_col]


def with_significance(variants: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Rows of the studies with a rule, with ``significant``. Rows without a value that
    their study's rules test are left out: they are neither."""
    by_pvalue = [s.dataset for s in specs if s.cutoff is not None]
    by_label = [s.dataset for s in specs if s.label_col]
    has_pvalue = F.col("pvalue").isNotNull() & ~F.isnan("pvalue")
    tested = (~F.col("dataset").isin(by_pvalue) | has_pvalue) & (
        ~F.col("dataset").isin(by_label) | F.col("label").isNotNull()
    )
    rule = F.coalesce(pvalue_rule(specs) & label_rule(specs), F.lit(False))
    return variants.where(F.col("dataset").isin(ruled_studies(specs)) & tested).withColumn("significant", rule)


def control_separation(scores_by_pos: DataFrame, jobs: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per job of ``jobs``: significant and other rows with a usable ``logfc``, the area
    under the ROC curve of its absolute value, and the average precision.

    Both follow from how many rows of each kind lie below every distinct score, which
    the exact ranking counts without sorting a large job in one task. They are NaN when
    either kind is missing.
    """
    usable = F.col("logfc").isNotNull() & ~F.isnan("logfc")
    rows = saved(scores_by_pos.where(usable).select("job_pos", "significant", F.abs("logfc").alias("score")))
    counts = saved(rows.groupBy("job_pos").agg(
        F.count_if("significant").alias("n_positive"), F.count_if(~F.col("significant")).alias("n_negative")
    ))
    every = value_positions(rows, ["job_pos"], "score", rows_per_bucket)
    hits = value_positions(rows.where("significant"), ["job_pos"], "score", rows_per_bucket).select(
        "job_pos", "score", F.col("n_eq").alias("hit_eq"), F.col("n_lt").alias("hit_lt")
    )
    steps = hits.join(every, ["job_pos", "score"]).join(counts, "job_pos")
    others_below = (F.col("n_lt") - F.col("hit_lt")) + (F.col("n_eq") - F.col("hit_eq")) / 2
    precision = (F.col("n_positive") - F.col("hit_lt")) / (F.col("n_positive") + F.col("n_negative") - F.col("n_lt"))
    curves = steps.groupBy("job_pos").agg(
        F.sum(F.col("hit_eq") * others_below).alias("won"), F.sum(F.col("hit_eq") * precision).alias("precisions")
    )
    out = jobs.join(counts, "job_pos", "left").join(curves, "job_pos", "left")
    both = (F.col("n_positive") > 0) & (F.col("n_negative") > 0)

    def or_nan(value: Column) -> Column:
        return F.when(both, value).otherwise(F.lit(NAN))

    return out.select(
        "dataset", "model", "accession", "assay",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_positive", "n_negative")],
        or_nan(F.col("won") / F.col("n_positive") / F.col("n_negative")).alias("auroc"),
        or_nan(F.col("precisions") / F.col("n_positive")).alias("average_precision"),
    )
