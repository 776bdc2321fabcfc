"""How well one study's measured effects predict another's at the variants they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .metrics import METRIC_COLUMNS, ROWS_PER_BUCKET, correlation_metrics

SITE = ("genome_build", "chrom", "start", "low_allele", "high_allele")


def _at_sites(variants: DataFrame) -> DataFrame:
    """Rows with two different alleles, keyed by site with the alleles in letter order;
    ``sign`` is -1 where that order reverses the row's own."""
    return variants.where(F.col("allele1") != F.col("allele2")).select(
        "dataset", "genome_build", "chrom", "start", "effect_size",
        F.least("allele1", "allele2").alias("low_allele"),
        F.greatest("allele1", "allele2").alias("high_allele"),
        F.when(F.col("allele1") < F.col("allele2"), 1.0).otherwise(-1.0).alias("sign"),
    )


def study_replication(
    significant: DataFrame, measured: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Per ordered pair of studies, the correlations between the effects of ``dataset``'s
    ``significant`` rows and the mean effect ``other`` measured for the same variant.

    ``other`` may name the alleles in the opposite order; its effect then changes sign.
    Each study's effects are averaged per site before the join, so repeated lines
    neither travel nor multiply.
    """
    effects = _at_sites(measured).where(F.col("effect_size").isNotNull() & ~F.isnan("effect_size"))
    means = effects.groupBy(*SITE, F.col("dataset").alias("other")).agg(
        F.avg(F.col("effect_size") * F.col("sign")).alias("mean_effect")
    )
    matched = _at_sites(significant).join(means, list(SITE)).where(F.col("dataset") != F.col("other"))
    pairs = matched.select("dataset", "other", "effect_size", (F.col("mean_effect") * F.col("sign")).alias("predicted"))
    m = correlation_metrics(pairs, ["dataset", "other"], x="predicted", rows_per_bucket=rows_per_bucket)
    return m.select("dataset", "other", F.col("n_variants_scored").alias("n_matched"), *METRIC_COLUMNS)
