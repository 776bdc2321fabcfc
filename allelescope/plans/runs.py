"""Batch jobs around a run: submission, collection, durable tables and reports."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import JOB_KEY
from ..operators import ensemble
from ..operators import jobs as J
from ..operators import reports as R
from ..operators import results as RR
from ..operators import scores as S
from ..operators import signals
from ..operators import variants as V
from ..session import run_folder
from ..sources.tables import Tables
from . import sinks

log = logging.getLogger(__name__)

COLLECTED_COLUMNS = (
    "run_id", "file_name", "dataset", "model", "accession", "assay", "n_variants_scored",
    "spearman_signed", "spearman_unsigned", "pearson_signed", "pearson_unsigned",
    "wall_time_seconds", "status", "error_message", "started_utc",
)


def submit(spark: SparkSession, plan: DataFrame, run_id: str, job_id_prefix: str, path: str) -> DataFrame:
    """Write a run's manifest (every plan entry, in order) and read it back."""
    sinks.write_manifest(J.submit_manifest(plan, run_id, job_id_prefix), path)
    return sinks.read_manifest(spark, path)


def submit_jobs(spark: SparkSession, base_dir: str, run_id: str = "run", job_id_prefix: str = "job") -> DataFrame:
    """Record a run's job manifest in a fresh folder of the shared work area."""
    plan = Tables(spark, base_dir).plan_entries
    return submit(spark, plan, run_id, job_id_prefix, os.path.join(run_folder(spark, "submit_jobs"), "manifest"))


@dataclass
class Collection:
    """The collected results table and its side reports."""

    results: DataFrame
    unreadable: DataFrame
    status_counts: DataFrame
    pending: DataFrame
    pending_preview: DataFrame
    errored: DataFrame
    report: DataFrame


def collect(spark: SparkSession, records: DataFrame, manifest: DataFrame, path: str) -> Collection:
    """Gather the current version of every result file into one table at ``path``.

    Unreadable files are reported, never fatal; the table is written whole and read
    back, and the side reports are computed from the table read back.
    """
    current = RR.current_result_records(records)
    parsed = RR.parse_result_records(current)
    results = sinks.write_table(parsed, path, spark)
    pending = RR.pending_jobs(manifest, results)
    return Collection(
        results=results,
        unreadable=RR.unreadable_records(current),
        status_counts=RR.status_counts(results),
        pending=pending,
        pending_preview=RR.pending_preview(pending),
        errored=RR.errored_jobs(results),
        report=RR.metrics_report(results),
    )


def collect_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collect every run's result files into a results table in the shared work area."""
    t = Tables(spark, base_dir)
    c = collect(spark, t.result_records, t.job_manifest, os.path.join(run_folder(spark, "collect_results"), "results"))
    extras = [x for x in c.results.columns if x not in RR.RESULT_COLUMNS and x not in ("run_id", "file_name")]
    return c.results.select(*COLLECTED_COLUMNS, *extras)


def benchmark_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the combined results durably (a new whole version of the table) and read them back."""
    t = Tables(spark, base_dir)
    parsed = RR.parse_result_records(RR.current_result_records(t.result_records))
    path = os.path.join(run_folder(spark, "benchmark_table"), "results")
    back = sinks.write_table(parsed, path, spark)
    return back.select("run_id", "file_name", "status", "pearson_signed", "spearman_signed")


def render(results: DataFrame, subsets: DataFrame, conventions: DataFrame) -> DataFrame:
    """Every subset's ranked comparison with labels and model colours, in one pass."""
    members = R.subset_members(subsets, results)
    board = R.leaderboard(members, conventions)
    return R.render_reports(board, R.models_present(members, conventions))


def render_reports(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Ranked comparisons of one run (by default the latest); nothing when it has no results."""
    t = Tables(spark, base_dir)
    results = RR.parse_result_records(RR.current_result_records(t.result_records))
    if run_id is None:
        latest = results.agg(F.max("run_id").alias("run_id"))
        run = results.join(F.broadcast(latest), "run_id")
    else:
        run = results.where(F.col("run_id") == F.lit(run_id))
    if run.isEmpty():
        log.warning("run %s has no results; no reports rendered", run_id or "(latest)")
    return render(run, t.report_subsets, t.model_conventions)


def variant_set_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored variant set, saved as a table partitioned by dataset and read back."""
    t = Tables(spark, base_dir)
    specs = V.load_specs(t.dataset_specs)
    vs = V.variant_set(V.normalize_variants(t.qtl_variants, specs), specs)
    return sinks.write_partitioned(vs, os.path.join(run_folder(spark, "variant_set"), "variant_set"), ["dataset"], spark)


def job_scores_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-job score table, saved partitioned by job key and read back."""
    t = Tables(spark, base_dir)
    specs = V.load_specs(t.dataset_specs)
    vs = V.variant_set(V.normalize_variants(t.qtl_variants, specs), specs)
    jobs = J.plan_jobs(t.plan_entries)
    scores = S.job_scores(vs, t.allele_predictions, jobs, t.model_conventions)
    return sinks.write_partitioned(scores, os.path.join(run_folder(spark, "job_scores"), "scores"), list(JOB_KEY), spark)


def independent_signals(spark: SparkSession, base_dir: str, distance: int = signals.DEFAULT_DISTANCE) -> DataFrame:
    """Every job's correlations over independent signals only: of the significant variants
    closer than ``distance`` bases the strongest stands for all. The kept variants are saved."""
    t = Tables(spark, base_dir)
    specs = V.load_specs(t.dataset_specs)
    vs = V.variant_set(V.normalize_variants(t.qtl_variants, specs), specs)
    path = os.path.join(run_folder(spark, "independent_signals"), "kept")
    kept = sinks.write_table(signals.independent_signals(vs, distance), path, spark)
    jobs = J.plan_jobs(t.plan_entries)
    scores = S.job_scores_by_pos(vs, t.allele_predictions, jobs, t.model_conventions)
    return signals.signal_metrics(scores, kept, jobs)


def combined_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study, whether a weighted combination of its jobs beats the best of them on
    chromosomes it did not learn from. The weights of every held-out chromosome are saved."""
    t = Tables(spark, base_dir)
    specs = V.load_specs(t.dataset_specs)
    vs = V.variant_set(V.normalize_variants(t.qtl_variants, specs), specs)
    jobs = J.plan_jobs(t.plan_entries)
    scores = S.job_scores_by_pos(vs, t.allele_predictions, jobs, t.model_conventions)
    rows, studies = ensemble.complete_rows(scores, jobs)
    path = os.path.join(run_folder(spark, "combined_model"), "weights")
    weights = sinks.write_table(ensemble.held_out_weights(rows), path, spark)
    return ensemble.combined_model(rows, studies, weights, jobs)


def upsert_current_predictions(preds: DataFrame, table_path: str) -> DataFrame:
    """Merge scorer output into the current-predictions table at ``table_path``: per job
    and ``row_id`` the latest ``scored_at`` wins (exact repeats collapse). Only the
    job partitions the new rows touch get a new version. Returns the table read back."""
    from ..operators.predictions import PREDICTION_KEY, keyed_predictions
    from ..streaming import upsert

    rows = keyed_predictions(preds).select(*PREDICTION_KEY, "pred_allele1", "pred_allele2", "scored_at")
    upsert.upsert_latest(rows, table_path, list(PREDICTION_KEY), "scored_at", list(JOB_KEY))
    return upsert.read_table(preds.sparkSession, table_path, rows.schema, list(JOB_KEY)).select(*rows.columns)


def current_predictions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-predictions table built by upserting all scorer output once."""
    t = Tables(spark, base_dir)
    path = os.path.join(run_folder(spark, "current_predictions"), "current")
    return upsert_current_predictions(t.allele_predictions, path)
