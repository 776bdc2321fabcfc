"""Reports: report subsets, ranked comparisons, labels and model summaries.

A subset names datasets, accessions and (optionally) models. Its (dataset,
accession) pairs are exploded into a small table and equi-joined to the results,
so every subset is answered by one join; the model list is a residual filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import JOB_KEY, display_label

NAN = float("nan")


def _defined(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def subset_members(subsets: DataFrame, results: DataFrame) -> DataFrame:
    """Each (subset, result) where the result's dataset, accession and model are listed
    (a null or empty model list means every model). Error rows are included."""
    pairs = subsets.select(
        "subset",
        F.explode(F.array_distinct("datasets")).alias("dataset"),
        "accessions",
        "models",
    ).select("subset", "dataset", F.explode(F.array_distinct("accessions")).alias("accession"), "models")
    j = results.join(pairs, ["dataset", "accession"])
    every_model = F.col("models").isNull() | (F.size("models") == 0)
    return j.where(every_model | F.array_contains("models", F.col("model"))).select(
        "subset", "file_name", "dataset", "model", "accession", "assay", "status", "pearson_signed"
    )


def display_labels(jobs: DataFrame, conventions: DataFrame) -> DataFrame:
    """The display label of every job: model name, accession and assay."""
    names = conventions.select("model", "display_name")
    j = jobs.join(names, "model", "left")
    return j.select(
        *JOB_KEY, display_label(F.coalesce("display_name", "model"), F.col("accession"), F.col("assay")).alias("label")
    )


def models_present(members: DataFrame, conventions: DataFrame) -> DataFrame:
    """Per subset, the distinct models with results, with display name, colour and order."""
    conv = conventions.select("model", "model_pos", "display_name", "color")
    present = members.select("subset", "model").distinct()
    return present.join(conv, "model", "left").select(
        "subset",
        "model",
        F.col("model_pos").cast("int"),
        F.coalesce("display_name", "model").alias("display_name"),
        "color",
    )


def leaderboard(members: DataFrame, conventions: DataFrame) -> DataFrame:
    """Jobs of each subset ranked by signed Pearson r, highest first; ties by job key.
    Rows with a null or NaN correlation (error rows among them) are left out."""
    names = conventions.select("model", "display_name")
    ranked = members.where(_defined("pearson_signed")).join(names, "model", "left")
    order = Window.partitionBy("subset").orderBy(F.desc("pearson_signed"), *JOB_KEY)
    return ranked.select(
        "subset",
        F.row_number().over(order).cast("int").alias("rank"),
        display_label(F.coalesce("display_name", "model"), F.col("accession"), F.col("assay")).alias("label"),
        *JOB_KEY,
        "pearson_signed",
    )


def render_reports(board: DataFrame, present: DataFrame) -> DataFrame:
    """Every subset's ranked rows with the model's colour, in one pass."""
    colours = present.select("subset", "model", "color")
    return board.join(colours, ["subset", "model"], "left").select(
        "subset", "rank", "label", "model", "color", "pearson_signed"
    )


def best_model_per_dataset(results: DataFrame) -> DataFrame:
    """Per run and dataset, the successful job with the highest signed Pearson r."""
    ok = results.where((F.col("status") == "success") & _defined("pearson_signed"))
    order = Window.partitionBy("run_id", "dataset").orderBy(F.desc("pearson_signed"), "model", "accession", "assay")
    return (
        ok.withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") == 1)
        .select("run_id", "dataset", "model", "accession", "assay", "pearson_signed")
    )


def model_summary(results: DataFrame) -> DataFrame:
    """Per run and model: jobs, successes, and each metric's mean over successes."""
    success = F.col("status") == "success"

    def mean_of(m: str):
        return F.avg(F.when(success & _defined(m), F.col(m))).alias(f"mean_{m}")

    return results.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_if(success).alias("n_success"),
        mean_of("spearman_signed"),
        mean_of("pearson_signed"),
        mean_of("spearman_unsigned"),
        mean_of("pearson_unsigned"),
    )
