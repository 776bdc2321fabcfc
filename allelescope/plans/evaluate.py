"""The whole evaluation as one batch job, with durable outputs.

Steps, in order:

1. write the run's job manifest (JSON) before any work starts;
2. normalise and filter the variant lines once, for every study, and save the
   variant set partitioned by dataset;
3. match current predictions to the variant set and save the per-job scores
   partitioned by job key (each write is a new version of the table and readers
   see the newest version of every partition: a rerun of some jobs replaces only
   their partitions, and nothing is overwritten);
4. compute every job's metrics and outcome from the saved scores;
5. write one JSON result record per job, failed or not, partitioned by stem;
6. write the combined results table and read it back.

Saved tables are read back before the next step, so later steps never recompute
the earlier ones and each step's lineage starts from durable files.
"""

from __future__ import annotations

import logging
import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import JOB_KEY, job_stem
from ..operators import jobs as J
from ..operators import metrics as M
from ..operators import scores as S
from ..operators import variants as V
from ..session import run_folder
from ..sources.tables import Tables
from . import sinks

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = (
    "stem",
    *JOB_KEY,
    "n_variants_scored",
    *M.METRIC_COLUMNS,
    "status",
    "error_message",
)


@dataclass
class EvaluationOutputs:
    """Where one evaluation wrote its tables."""

    root: str

    @property
    def manifest(self) -> str:
        return os.path.join(self.root, "manifest")

    @property
    def variant_set(self) -> str:
        return os.path.join(self.root, "variant_set")

    @property
    def scores(self) -> str:
        return os.path.join(self.root, "scores")

    @property
    def records(self) -> str:
        return os.path.join(self.root, "records")

    @property
    def results(self) -> str:
        return os.path.join(self.root, "results")


def evaluate(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    run_id: str = "run",
    job_id_prefix: str = "job",
    only: DataFrame | None = None,
) -> DataFrame:
    """Run the evaluation over the input tables in ``base_dir`` into ``out_dir``.

    ``only`` (column ``stem``) restricts the run to some jobs (a rerun); their score
    partitions, records and result rows are replaced, also by nothing, and the other
    jobs' outputs and the run's manifest are kept. The wall time in a job's record is
    that of the run, as all jobs are evaluated together.
    Returns the results table as read back from disk.
    """
    t = Tables(spark, base_dir)
    out = EvaluationOutputs(out_dir)
    specs = V.load_specs(t.dataset_specs)

    jobs = J.plan_jobs(t.plan_entries)
    started = time.monotonic()
    if only is None:
        sinks.write_manifest(J.submit_manifest(t.plan_entries, run_id, job_id_prefix), out.manifest)
    else:
        jobs = jobs.join(only.select("stem").distinct(), "stem", "left_semi")

    vs = V.variant_set(V.normalize_variants(t.qtl_variants, specs), specs)
    vs = sinks.write_partitioned(vs, out.variant_set, ["dataset"], spark)

    scores = S.job_scores(vs, t.allele_predictions, jobs, t.model_conventions)
    scores = sinks.write_partitioned(scores, out.scores, list(JOB_KEY), spark, replaces=jobs)
    jobs_small = jobs.select("job_pos", *JOB_KEY)
    scores_by_pos = scores.join(jobs_small, list(JOB_KEY)).drop(*JOB_KEY)

    metrics = M.correlation_metrics(scores_by_pos, ["job_pos"]).drop("n_valid")
    tracks = J.track_lookup(jobs, t.track_catalog, t.model_conventions)
    outcomes = S.job_outcomes(jobs, metrics, t.dataset_specs, vs, t.allele_predictions, tracks, t.model_conventions)
    outcomes = outcomes.withColumn("stem", job_stem()).select(*OUTCOME_COLUMNS)

    results = sinks.write_partitioned(outcomes, out.results, ["stem"], spark)

    done = results if only is None else results.join(only.select("stem").distinct(), "stem", "left_semi")
    records = done.select(
        "stem",
        *JOB_KEY,
        "n_variants_scored",
        *M.METRIC_COLUMNS,
        F.lit(time.monotonic() - started).alias("wall_time_seconds"),
        "status",
        "error_message",
        F.lit(out.scores).alias("result_parquet"),
        F.lit(None).cast("string").alias("state_log"),
        F.lit(spark.sparkContext.applicationId).alias("slurm_job_id"),
        F.lit(None).cast("string").alias("hostname"),
        F.lit(None).cast("string").alias("gpu_name"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("started_utc"),
    )
    sinks.write_result_records(records, out.records)
    return results.select(*OUTCOME_COLUMNS)


def evaluate_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole evaluation over ``base_dir`` into a fresh folder of the shared work area."""
    return evaluate(spark, base_dir, run_folder(spark, "evaluate_benchmark"))


def rerun_incomplete(
    spark: SparkSession, base_dir: str, out_dir: str, run_id: str, include_errors: bool = True
) -> DataFrame:
    """Relaunch the jobs of ``run_id`` that are pending (or, optionally, failed) into
    ``out_dir``; their new records and partitions replace the old ones."""
    from .. import queries

    todo = queries.rerun_incomplete_jobs(spark, base_dir, run_id, include_errors)
    return evaluate(spark, base_dir, out_dir, run_id=run_id, only=todo)
