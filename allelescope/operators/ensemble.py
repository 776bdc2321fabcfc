"""A weighted combination of all jobs of a study, judged on chromosomes it did not learn from.

Ridge regression needs only sums of products, so each task adds up small matrices over
its rows and no study is gathered. Leaving a chromosome out is subtracting its matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .metrics import pearson, saved

# Matrices a task holds before it passes them on.
HELD_MATRICES = 256


def _finite(c: str) -> Column:
    v = F.abs(c)
    return v.isNotNull() & ~F.isnan(v) & (v < float("inf"))


def complete_rows(scores_by_pos: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, studies)``: variant rows with an effect ``y`` and a finite log fold change
    of every job of their study, ``x`` in the order of the study's ``members``."""
    finite = saved(
        scores_by_pos.where(_finite("logfc"))
        .join(jobs.select("job_pos", "dataset"), "job_pos")
        .select("dataset", "chrom", "row_id", "job_pos", "logfc", "effect_size")
    )
    studies = saved(finite.groupBy("dataset").agg(F.array_sort(F.collect_set("job_pos")).alias("members")))
    lines = finite.where(_finite("effect_size")).groupBy("dataset", "chrom", "row_id", F.col("effect_size").alias("y"))
    wide = lines.agg(F.array_sort(F.collect_list(F.struct("job_pos", "logfc"))).alias("x"))
    rows = wide.join(studies, "dataset").where(F.size("x") == F.size("members"))
    return saved(rows.select("dataset", "chrom", "y", F.col("x.logfc").alias("x"))), studies


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of (1, x, y) per study and chromosome over a task's rows."""
    held: dict[tuple, np.ndarray] = {}

    def passed_on() -> pd.DataFrame:
        keys = list(held)
        return pd.DataFrame({
            "dataset": [k[0] for k in keys], "chrom": [k[1] for k in keys], "m": [held[k].ravel() for k in keys]
        })

    for batch in batches:
        for key, g in batch.groupby(["dataset", "chrom"], dropna=False):
            z = np.column_stack([np.ones(len(g)), np.stack(g["x"].to_list()), g["y"].to_numpy()])
            held[key] = held.get(key, 0) + z.T @ z
        if len(held) > HELD_MATRICES:
            yield passed_on()
            held.clear()
    if held:
        yield passed_on()


def ridge(moments: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise squared error plus the squared weights, from
    the sums of products of (1, x, y)."""
    means = moments[0] / moments[0, 0]
    centred = moments[1:, 1:] - moments[0, 0] * np.outer(means[1:], means[1:])
    weights = np.linalg.solve(centred[:-1, :-1] + np.eye(len(centred) - 1), centred[:-1, -1])
    return float(means[-1] - means[1:-1] @ weights), weights


def _held_out(study: pd.DataFrame) -> pd.DataFrame:
    own = np.stack(study["m"].to_list())
    side = int(round(own.shape[1] ** 0.5))
    fits = [ridge((own[np.arange(len(own)) != i].sum(axis=0)).reshape(side, side)) for i in range(len(own))]
    return pd.DataFrame({
        "dataset": study["dataset"], "chrom": study["chrom"],
        "intercept": [a for a, _ in fits], "weights": [b for _, b in fits],
    })


def held_out_weights(rows: DataFrame) -> DataFrame:
    """Per study and chromosome, the combination learned from all its other chromosomes.
    Studies with complete rows on one chromosome only have none."""
    ship_by_value(__name__)
    parts = rows.mapInPandas(_moments, "dataset string, chrom string, m array<double>")
    cells = parts.select("dataset", "chrom", F.posexplode("m").alias("cell", "v"))
    sums = cells.groupBy("dataset", "chrom", "cell").agg(F.sum("v").alias("v"))
    whole = saved(sums.groupBy("dataset", "chrom").agg(F.array_sort(F.collect_list(F.struct("cell", "v")))["v"].alias("m")))
    several = whole.groupBy("dataset").count().where("count > 1")
    learnable = whole.join(several, "dataset", "left_semi")
    return learnable.groupBy("dataset").applyInPandas(
        _held_out, "dataset string, chrom string, intercept double, weights array<double>"
    )


def combined_model(rows: DataFrame, studies: DataFrame, weights: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per study, the correlation of its held-out predictions with the measured effects,
    beside that of its best single job over the same rows."""
    w = weights.withColumnsRenamed({"dataset": "_dataset", "chrom": "_chrom"})
    fitted = rows.join(w, (F.col("dataset") == F.col("_dataset")) & F.col("chrom").eqNullSafe(F.col("_chrom")))
    terms = F.zip_with("x", "weights", lambda x, b: x * b)
    predicted = F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda total, t: total + t)
    combined = fitted.select("dataset", "y", predicted.alias("p")).groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_variants"), pearson("p", "y").alias("pearson_combined")
    )
    single = rows.join(studies, "dataset").select("dataset", "y", F.explode(F.arrays_zip("members", "x")).alias("j"))
    single = single.select("dataset", "y", F.col("j.members").alias("job_pos"), F.col("j.x").alias("x"))
    single = single.groupBy("dataset", "job_pos").agg(pearson("x", "y").alias("r")).join(jobs.select("job_pos", "stem"), "job_pos")
    order = F.struct(F.isnan("r").alias("undefined"), (-F.col("r")).alias("r"), "stem")
    best = single.groupBy("dataset").agg(F.min_by(F.struct("stem", "r"), order).alias("best"))
    return combined.join(best, "dataset").join(studies, "dataset").select(
        "dataset", F.size("members").cast("bigint").alias("n_jobs"), "n_variants", "pearson_combined",
        F.col("best.stem").alias("best_stem"), F.col("best.r").alias("pearson_best"),
    )
