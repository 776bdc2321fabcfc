"""Breakdowns of the benchmark beyond one row per job.

``chromosome_metrics`` splits each job's correlations by chromosome, to show whether
one chromosome drives a job's result. ``model_agreement`` compares models with each
other rather than with the measured effects: how closely do a model's log fold
changes follow the mean of the other models planned on the same dataset, accession
and assay?

Both reuse :func:`allelescope.operators.metrics.correlation_metrics`, so their
Spearman ranks are exact and no group is sorted in one task however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .metrics import METRIC_COLUMNS, ROWS_PER_BUCKET, correlation_metrics
from .scores import with_job_key

# The site, then the model that is compared with the others on it.
AGREEMENT_GROUP = ("dataset", "accession", "assay", "model")


def chromosome_metrics(scores_by_pos: DataFrame, jobs: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per job and chromosome: scored rows, valid pairs and the four correlations,
    under the same rules as the per-job metrics.

    Rows without a chromosome form a group of their own (``chrom`` null): the group
    key is the chromosome with null written empty plus a flag for null, so the
    joins inside the metrics, which match keys by equality, keep that group whole.
    """
    keyed = scores_by_pos.withColumn("chrom_missing", F.col("chrom").isNull()).withColumn(
        "chrom", F.coalesce(F.col("chrom"), F.lit(""))
    )
    m = correlation_metrics(keyed, ["job_pos", "chrom", "chrom_missing"], rows_per_bucket=rows_per_bucket)
    m = m.withColumn("chrom", F.when(~F.col("chrom_missing"), F.col("chrom"))).drop("chrom_missing")
    return with_job_key(m, jobs)


def _usable(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def model_agreement(scores_by_pos: DataFrame, jobs: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per dataset, accession, assay and model: the lines that this model and at least
    one other scored with a usable log fold change (``n_shared``), and the four
    correlations over those lines between the model's log fold change and the mean of
    the others' on that line.

    A line yields one row per model, however many models scored it. Its log fold changes
    are gathered in model order, at most one per model planned on its site (repeated
    variant lines collapse first, map side), so equal lines have exactly equal means.
    Both steps group by line and keep the ``row_id`` partitioning of the score rows.
    """
    site = Window.partitionBy("dataset", "accession", "assay")
    # Rows carry numbers for the site and for the model in it; the names are joined at the end.
    numbered = jobs.select(
        "job_pos", *AGREEMENT_GROUP, F.min("job_pos").over(site).alias("site"), F.dense_rank().over(site.orderBy("model")).alias("nth")
    )
    lines = scores_by_pos.join(numbered.select("job_pos", "site", "nth"), "job_pos").where(_usable(F.col("logfc")))
    # One log fold change per model and line; repeated variant lines carry the same one.
    per_model = lines.groupBy("row_id", "site", "nth").agg(F.max("logfc").alias("v"))
    per_line = per_model.groupBy("row_id", "site").agg(F.sort_array(F.collect_list(F.struct("nth", "v"))).alias("m"))

    def against_others(own: Column) -> Column:
        others = F.filter("m", lambda o: o["nth"] != own["nth"])
        total = F.aggregate(others, F.lit(0.0), lambda t, o: t + o["v"])
        return F.struct(own["nth"].alias("nth"), own["v"].alias("x"), (total / F.size(others)).alias("y"))

    shared = per_line.where(F.size("m") > 1).select("site", F.explode(F.transform("m", against_others)).alias("p"))
    m = correlation_metrics(shared.select("site", "p.*"), ["site", "nth"], x="x", y="y", rows_per_bucket=rows_per_bucket)
    names = numbered.select("site", "nth", *AGREEMENT_GROUP).distinct()
    return m.join(names, ["site", "nth"]).select(*AGREEMENT_GROUP, F.col("n_valid").alias("n_shared"), *METRIC_COLUMNS)


def variant_disagreement(scores_by_pos: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per variant line and site (dataset, accession, assay): how many models scored
    it with a usable log fold change, and the mean, population standard deviation,
    smallest and largest of their values, to find the variants the models disagree
    on most. Lines with one usable model have a zero deviation.

    Repeated variant lines collapse to one value per model first (map side); both
    groupings are by line and keep the ``row_id`` partitioning of the score rows.
    """
    site = ["dataset", "accession", "assay"]
    lines = scores_by_pos.join(jobs.select("job_pos", "model", *site), "job_pos").where(_usable(F.col("logfc")))
    per_model = lines.groupBy("row_id", *site, "chrom", "start", "model").agg(F.max("logfc").alias("v"))
    return per_model.groupBy("row_id", *site, "chrom", "start").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_models"),
        F.avg("v").alias("mean_logfc"),
        F.stddev_pop("v").alias("sd_logfc"),
        F.min("v").alias("min_logfc"),
        F.max("v").alias("max_logfc"),
    ).select(*site, "row_id", "chrom", "start", "n_models", "mean_logfc", "sd_logfc", "min_logfc", "max_logfc")
