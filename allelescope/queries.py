"""Ready-made jobs over a folder of input tables: each takes ``(spark, base_dir)``.

These are the entry points a data team runs: they read the benchmark's Parquet
tables from ``base_dir`` and return a DataFrame. The building blocks live in
:mod:`allelescope.operators`; jobs that write durable tables live in
:mod:`allelescope.plans` and :mod:`allelescope.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import JOB_KEY
from .operators import bootstrap as B
from .operators import comparisons as C
from .operators import jobs as J
from .operators import metrics as M
from .operators import predictions as P
from .operators import replication, separation
from .operators import reports as R
from .operators import results as RR
from .operators import scores as S
from .operators import variants as V
from .sources.tables import Tables

# Cutoffs tried by the cutoff sweep, as -log10(p).
SWEEP_CUTOFFS = (2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)

# Two metrics agree in the orientation check when they differ by at most this.
SWAP_TOLERANCE = 1e-9


class Inputs:
    """Derived inputs of one folder, built once per job."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.t = Tables(spark, base_dir)
        self._specs = None
        self._jobs = None

    @property
    def specs(self) -> list[V.DatasetSpec]:
        if self._specs is None:
            self._specs = V.load_specs(self.t.dataset_specs)
        return self._specs

    @property
    def normalized(self) -> DataFrame:
        return V.normalize_variants(self.t.qtl_variants, self.specs)

    def variant_set(self, significant_only: bool = True) -> DataFrame:
        return V.variant_set(self.normalized, self.specs, significant_only)

    @property
    def jobs(self) -> DataFrame:
        if self._jobs is None:
            self._jobs = J.plan_jobs(self.t.plan_entries)
        return self._jobs

    def scores_by_pos(self, significant_only: bool = True) -> DataFrame:
        return S.job_scores_by_pos(
            self.variant_set(significant_only), self.t.allele_predictions, self.jobs, self.t.model_conventions
        )

    @property
    def current_records(self) -> DataFrame:
        return RR.current_result_records(self.t.result_records)

    @property
    def results(self) -> DataFrame:
        """Results with the known columns only, which needs no pass for other keys."""
        return RR.parse_result_records(self.current_records, extras=[])

    def run_results(self, run_id: str | None) -> DataFrame:
        """Results of one run; by default the latest run (largest ``run_id``)."""
        res = self.results
        if run_id is not None:
            return res.where(F.col("run_id") == F.lit(run_id))
        latest = res.agg(F.max("run_id").alias("run_id"))
        return res.join(F.broadcast(latest), "run_id")


# Plan and jobs


def job_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct jobs of the plan in declared order, with their stems."""
    return J.job_matrix(Tables(spark, base_dir).plan_entries)


def job_stem(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stem of every manifest row, rebuilt and checked against the recorded one."""
    return J.manifest_stems(Tables(spark, base_dir).job_manifest)


def job_spec_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first plan entry matching each manifest job."""
    t = Tables(spark, base_dir)
    return J.job_spec_lookup(t.job_manifest, t.plan_entries)


def job_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variant-set rows each job must score, by chromosome."""
    i = Inputs(spark, base_dir)
    return J.job_variants(i.jobs, i.variant_set())


def track_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted track indices of every many-track job."""
    i = Inputs(spark, base_dir)
    return J.track_lookup(i.jobs, i.t.track_catalog, i.t.model_conventions).select(
        *JOB_KEY, "tracks", "n_tracks", "found"
    )


def resolve_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorer kind, weights path, batch size and output head of every job."""
    i = Inputs(spark, base_dir)
    return J.resolve_scorers(i.jobs, i.t.model_conventions, i.t.accession_dirs).drop("job_pos")


def input_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned datasets that cannot run, with the reason."""
    t = Tables(spark, base_dir)
    return J.input_audit(t.plan_entries, t.dataset_specs, t.qtl_variants, t.genome_tiles)


def dry_run_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The jobs a run would launch and the input problems blocking each."""
    t = Tables(spark, base_dir)
    audit = J.input_audit(t.plan_entries, t.dataset_specs, t.qtl_variants, t.genome_tiles)
    return J.dry_run_check(t.plan_entries, audit)


# Variants


def normalize_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every study's lines in the common variant schema."""
    return Inputs(spark, base_dir).normalized


def orient_alleles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which raw columns each study uses as allele 1 and 2, and whether they swap."""
    return V.orient_alleles(Tables(spark, base_dir).dataset_specs)


def filter_pvalue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized lines passing their study's p-value rule."""
    i = Inputs(spark, base_dir)
    return V.filter_pvalue(i.normalized, i.specs)


def filter_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized lines passing their study's label rule."""
    i = Inputs(spark, base_dir)
    return V.filter_label(i.normalized, i.specs)


def filter_snv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized single-base variants."""
    return V.filter_snv(Inputs(spark, base_dir).normalized)


def filter_used(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized lines flagged as used."""
    return V.filter_used(Inputs(spark, base_dir).normalized)


def variant_set_unfiltered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Used single-base variants of every study, significance rules off."""
    return Inputs(spark, base_dir).variant_set(significant_only=False)


def variant_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study: source, all lines, kept lines and the rules applied."""
    i = Inputs(spark, base_dir)
    return V.variant_provenance(i.t.qtl_variants, i.variant_set(), i.specs, spark)


# Genome


# Predictions and scores


def current_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current prediction per job and variant line."""
    return P.current_predictions(Tables(spark, base_dir).allele_predictions)


def log_fold_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log2 fold change of every current prediction."""
    t = Tables(spark, base_dir)
    return P.log_fold_change(P.current_predictions(t.allele_predictions), t.model_conventions)


def score_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-fold and combined log fold changes of folded-ensemble jobs."""
    t = Tables(spark, base_dir)
    return P.score_folded(P.current_predictions(t.allele_predictions), t.model_conventions)


def score_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track means and log fold changes of many-track jobs."""
    t = Tables(spark, base_dir)
    return P.score_tracks(P.current_predictions(t.allele_predictions), t.model_conventions)


def late_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: rows, superseded rows and rows scored well after the bulk."""
    return P.late_predictions(Tables(spark, base_dir).allele_predictions)


def prediction_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: variant-set rows with a usable prediction, a null one, or none."""
    i = Inputs(spark, base_dir)
    vs = i.variant_set()
    scores = S.job_scores_by_pos(vs, i.t.allele_predictions, i.jobs, i.t.model_conventions)
    return S.prediction_coverage(vs, scores, i.jobs)


# Metrics


def job_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored count and four correlations of every job."""
    i = Inputs(spark, base_dir)
    return S.job_metrics(i.scores_by_pos(), i.jobs)


def metrics_all_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four correlations over all used single-base variants."""
    i = Inputs(spark, base_dir)
    return S.job_metrics(i.scores_by_pos(significant_only=False), i.jobs)


def metrics_by_chromosome(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored count and four correlations of every job on each chromosome."""
    i = Inputs(spark, base_dir)
    return C.chromosome_metrics(i.scores_by_pos(), i.jobs)


def model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each model's log fold changes follow the mean of the other models
    planned on the same dataset, accession and assay, over the significant lines."""
    i = Inputs(spark, base_dir)
    return C.model_agreement(i.scores_by_pos(), i.jobs)


def variant_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per significant variant line and site, the spread of log fold changes across
    the models that scored it."""
    i = Inputs(spark, base_dir)
    return C.variant_disagreement(i.scores_by_pos(), i.jobs)


def study_replication(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well every study's measured effects predict every other's at shared variants:
    the ceiling against which to read the models' correlations."""
    i = Inputs(spark, base_dir)
    return replication.study_replication(i.variant_set(), i.variant_set(significant_only=False))


def control_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the size of each job's predicted effects tells its study's significant
    variants from the others, in studies with a p-value or label rule."""
    i = Inputs(spark, base_dir)
    jobs = i.jobs.where(F.col("dataset").isin(separation.ruled_studies(i.specs)))
    rows = separation.with_significance(i.variant_set(significant_only=False), i.specs)
    scores = S.job_scores_by_pos(rows, i.t.allele_predictions, jobs, i.t.model_conventions, extra=("significant",))
    return separation.control_separation(scores, jobs)


def correlation_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% percentile bootstrap intervals of every job's signed correlations (200
    replicates that resample the significant variant lines)."""
    i = Inputs(spark, base_dir)
    return B.correlation_intervals(i.scores_by_pos(), i.jobs)


def pearson_signed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: valid pairs and the signed Pearson correlation."""
    i = Inputs(spark, base_dir)
    return S.with_job_key(M.pearson_metrics(i.scores_by_pos(), ["job_pos"]).drop("pearson_unsigned"), i.jobs)


def pearson_unsigned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: valid pairs and the Pearson correlation of absolute values."""
    i = Inputs(spark, base_dir)
    return S.with_job_key(M.pearson_metrics(i.scores_by_pos(), ["job_pos"]).drop("pearson_signed"), i.jobs)


def spearman_signed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: valid pairs and the signed Spearman correlation."""
    i = Inputs(spark, base_dir)
    return S.with_job_key(M.spearman_metrics(i.scores_by_pos(), ["job_pos"]), i.jobs)


def spearman_unsigned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: valid pairs and the Spearman correlation of absolute values."""
    i = Inputs(spark, base_dir)
    return S.with_job_key(M.spearman_metrics(i.scores_by_pos(), ["job_pos"], unsigned=True), i.jobs)


def average_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ranks of every score row among its job's valid pairs."""
    i = Inputs(spark, base_dir)
    return S.with_job_key(M.average_ranks(i.scores_by_pos(), ["job_pos"], ["row_id"]), i.jobs)


def approx_spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlations from approximate ranks, for very large jobs."""
    i = Inputs(spark, base_dir)
    return S.with_job_key(M.approx_spearman(i.scores_by_pos(), ["job_pos"]), i.jobs)


def cutoff_sweep(spark: SparkSession, base_dir: str, cutoffs: tuple[float, ...] = SWEEP_CUTOFFS) -> DataFrame:
    """Job correlations as if each study's p-value cutoff were each of ``cutoffs``.

    Scores are built once without the p-value rule; every row is then tagged with the
    cutoffs it passes, and the metrics group by job and cutoff in one pass.
    """
    i = Inputs(spark, base_dir)
    with_cutoff = [s.dataset for s in i.specs if s.cutoff is not None]
    base_set = V.variant_set(i.normalized, i.specs, significant_only=False).where(V.label_rule(i.specs))
    jobs = i.jobs.where(F.col("dataset").isin(with_cutoff))
    scores = S.job_scores_by_pos(base_set, i.t.allele_predictions, jobs, i.t.model_conventions, extra=("pvalue",))
    grid = F.array(*[F.lit(float(c)) for c in cutoffs])
    swept = scores.select("*", F.explode(grid).alias("cutoff")).where(
        V.passes_pvalue("pvalue", F.col("cutoff"))
    )
    m = M.correlation_metrics(swept, ["job_pos", "cutoff"]).drop("n_valid")
    cells = jobs.select("job_pos", F.explode(grid).alias("cutoff"))
    out = cells.join(m, ["job_pos", "cutoff"], "left").select(
        "job_pos",
        "cutoff",
        F.coalesce("n_variants_scored", F.lit(0)).cast("bigint").alias("n_variants_scored"),
        *[F.coalesce(c, F.lit(M.NAN)).alias(c) for c in M.METRIC_COLUMNS],
    )
    return S.with_job_key(out, i.jobs)


def allele_swap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics with allele roles reversed must negate signed and keep unsigned values."""
    i = Inputs(spark, base_dir)
    scores = i.scores_by_pos()
    m = M.correlation_metrics(scores, ["job_pos"])
    s = M.correlation_metrics(scores.withColumn("logfc", -F.col("logfc")), ["job_pos"])
    s = s.select("job_pos", *[F.col(c).alias(f"swapped_{c}") for c in M.METRIC_COLUMNS])
    j = m.join(s, "job_pos")

    def same(a, b):
        both_nan = F.isnan(a) & F.isnan(b)
        return F.coalesce(both_nan | (F.abs(a - b) <= SWAP_TOLERANCE), F.lit(False))

    ok = (
        same(F.col("swapped_spearman_signed"), -F.col("spearman_signed"))
        & same(F.col("swapped_pearson_signed"), -F.col("pearson_signed"))
        & same(F.col("swapped_spearman_unsigned"), F.col("spearman_unsigned"))
        & same(F.col("swapped_pearson_unsigned"), F.col("pearson_unsigned"))
    )
    return S.with_job_key(
        j.select("job_pos", "swapped_spearman_signed", "swapped_pearson_signed", ok.alias("ok")), i.jobs
    )


def job_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outcome row per planned job: metrics on success, an error row otherwise."""
    return _outcomes(Inputs(spark, base_dir)).drop("job_pos")


def _outcomes(i: Inputs) -> DataFrame:
    vs = i.variant_set()
    scores = S.job_scores_by_pos(vs, i.t.allele_predictions, i.jobs, i.t.model_conventions)
    metrics = M.correlation_metrics(scores, ["job_pos"]).drop("n_valid")
    tracks = J.track_lookup(i.jobs, i.t.track_catalog, i.t.model_conventions)
    return S.job_outcomes(
        i.jobs, metrics, i.t.dataset_specs, vs, i.t.allele_predictions, tracks, i.t.model_conventions
    )


# Result records


def current_result_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of every result file."""
    return Inputs(spark, base_dir).current_records


def parse_result_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of readable result files; extra keys after the known columns."""
    return RR.parse_result_records(Inputs(spark, base_dir).current_records)


def unreadable_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result files that could not be read, with the reason."""
    return RR.unreadable_records(Inputs(spark, base_dir).current_records)


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: collected results, successes and failures."""
    return RR.status_counts(Inputs(spark, base_dir).results)


def pending_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest jobs without a readable result in their run."""
    i = Inputs(spark, base_dir)
    return RR.pending_jobs(i.t.job_manifest, i.results)


def pending_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: the pending count and the first ten pending stems."""
    i = Inputs(spark, base_dir)
    return RR.pending_preview(RR.pending_jobs(i.t.job_manifest, i.results))


def errored_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stem and message of every failed job."""
    return RR.errored_jobs(Inputs(spark, base_dir).results)


def metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful jobs per run with metrics shown to three places."""
    return RR.metrics_report(Inputs(spark, base_dir).results)


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job stem: attempts, successes, failures and the latest success's Pearson r."""
    return RR.run_history(Inputs(spark, base_dir).results)


def run_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job stem and successful run, the change of its metrics since the stem's
    previous successful run."""
    return RR.run_changes(Inputs(spark, base_dir).results)


def best_model_per_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and dataset, the job with the highest signed Pearson r."""
    return R.best_model_per_dataset(Inputs(spark, base_dir).results)


def model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and model: jobs, successes and mean metrics."""
    return R.model_summary(Inputs(spark, base_dir).results)


def rerun_incomplete_jobs(
    spark: SparkSession, base_dir: str, run_id: str | None = None, include_errors: bool = True
) -> DataFrame:
    """Jobs of a run to relaunch after a stop: pending ones and, optionally, failed ones.

    A stem listed twice appears once, at its smallest manifest position. By default the
    latest run is used.
    """
    i = Inputs(spark, base_dir)
    results = i.results
    manifest = i.t.job_manifest
    if run_id is not None:
        manifest = manifest.where(F.col("run_id") == F.lit(run_id))
    else:
        latest = manifest.agg(F.max("run_id").alias("run_id"))
        manifest = manifest.join(F.broadcast(latest), "run_id")
    pending = RR.pending_jobs(manifest, results).select("run_id", "manifest_pos", "stem", F.lit("pending").alias("reason"))
    todo = pending
    if include_errors:
        errors = results.where(F.col("status") == "error").select(
            "run_id", F.regexp_replace("file_name", r"\.result\.json$", "").alias("stem")
        )
        failed = manifest.join(errors, ["run_id", "stem"]).select(
            "run_id", "manifest_pos", "stem", F.lit("error").alias("reason")
        )
        todo = todo.unionByName(failed)
    return todo.groupBy("run_id", "stem").agg(
        F.min_by(F.struct("manifest_pos", "reason"), F.col("manifest_pos")).alias("f")
    ).select("run_id", F.col("f.manifest_pos").alias("manifest_pos"), "stem", F.col("f.reason").alias("reason"))


# Reports


def subset_members(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The results of one run in every report subset (by default the latest run)."""
    i = Inputs(spark, base_dir)
    return R.subset_members(i.t.report_subsets, i.run_results(run_id))


def display_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The display label of every planned job."""
    i = Inputs(spark, base_dir)
    return R.display_labels(i.jobs, i.t.model_conventions)


def models_present(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Per report subset, the models with results, with display name and colour."""
    i = Inputs(spark, base_dir)
    members = R.subset_members(i.t.report_subsets, i.run_results(run_id))
    return R.models_present(members, i.t.model_conventions)


def leaderboard(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Jobs of each report subset ranked by signed Pearson r."""
    i = Inputs(spark, base_dir)
    members = R.subset_members(i.t.report_subsets, i.run_results(run_id))
    return R.leaderboard(members, i.t.model_conventions)
