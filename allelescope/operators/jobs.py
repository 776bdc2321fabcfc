"""Jobs: the evaluation plan flattened to (dataset, model, accession, assay) keys.

A job is a group of rows, not a process: every later operator carries the job key
(or the compact ``job_pos`` integer) and groups by it. Plans, conventions, catalogs
and specs are small configuration tables: Spark's planner broadcasts them when their
size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import JOB_KEY, assay_key, job_stem, raw_assay

MANY_TRACKS = "many_tracks"


def plan_jobs(plan: DataFrame) -> DataFrame:
    """One row per distinct job key, from its first plan entry (smallest ``entry_id``).

    Columns: ``job_pos`` (0-based order of first entries), the job key with the assay
    written ``NA`` when missing, ``stem``, and the first entry's ``entry_id``,
    ``plan_pos``, ``raw_assay`` (empty as null), ``entry_kind`` and ``entry_batch_size``.
    """
    keyed = plan.select(
        "entry_id",
        "dataset",
        "plan_pos",
        "model",
        "accession",
        assay_key("assay").alias("assay"),
        raw_assay("assay").alias("raw_assay"),
        F.col("kind").alias("entry_kind"),
        F.col("batch_size").alias("entry_batch_size"),
    )
    first = keyed.groupBy(*JOB_KEY).agg(
        F.min_by(
            F.struct("entry_id", "plan_pos", "raw_assay", "entry_kind", "entry_batch_size"),
            F.col("entry_id"),
        ).alias("e")
    )
    order = Window.orderBy(F.col("e.entry_id"))
    return first.select(
        (F.row_number().over(order) - 1).cast("int").alias("job_pos"),
        *JOB_KEY,
        job_stem().alias("stem"),
        F.col("e.entry_id").alias("entry_id"),
        F.col("e.plan_pos").alias("plan_pos"),
        F.col("e.raw_assay").alias("raw_assay"),
        F.col("e.entry_kind").alias("entry_kind"),
        F.col("e.entry_batch_size").alias("entry_batch_size"),
    )


def job_matrix(plan: DataFrame) -> DataFrame:
    """Distinct jobs of the plan in declared order, with their stems."""
    return plan_jobs(plan).select("job_pos", *JOB_KEY, "stem")


def manifest_stems(manifest: DataFrame) -> DataFrame:
    """Rebuild each manifest row's stem and check it against the recorded one."""
    built = job_stem()
    return manifest.select(
        "run_id",
        "manifest_pos",
        built.alias("stem_built"),
        F.coalesce(built == F.col("stem"), F.lit(False)).alias("matches"),
    )


def job_spec_lookup(manifest: DataFrame, plan: DataFrame) -> DataFrame:
    """The first plan entry matching each manifest job; ``found`` is false without one."""
    jobs = plan_jobs(plan).select(
            *JOB_KEY,
            "entry_id",
            F.col("entry_kind").alias("kind"),
            F.col("entry_batch_size").alias("batch_size"),
        )
    m = manifest.select("run_id", "manifest_pos", "dataset", "model", "accession", assay_key("assay").alias("assay"))
    return m.join(jobs, list(JOB_KEY), "left").select(
        "run_id",
        "manifest_pos",
        "entry_id",
        "kind",
        "batch_size",
        F.col("entry_id").isNotNull().alias("found"),
    )


def headed_models(catalog: DataFrame) -> DataFrame:
    """Models whose tracks are split into output heads (catalog rows with a type)."""
    return catalog.where(F.col("output_type").isNotNull()).select("model").distinct().withColumn("headed", F.lit(True))


def track_lookup(jobs: DataFrame, catalog: DataFrame, conventions: DataFrame) -> DataFrame:
    """Sorted distinct track indices each many-track job's accession selects.

    For a model with output heads, a job with an assay only takes tracks of the head
    named by the lower-cased assay. ``found`` is false and ``tracks`` empty when none match.
    """
    kinds = conventions.select("model", F.col("kind").alias("model_kind"))
    track_jobs = jobs.join(kinds, "model").where(F.col("model_kind") == MANY_TRACKS)
    heads = headed_models(catalog)
    cat = catalog.select("model", "accession", "output_type", "track_index").join(heads, "model", "left")
    cond = (
        (track_jobs["model"] == cat["model"])
        & (track_jobs["accession"] == cat["accession"])
        & (
            cat["headed"].isNull()
            | track_jobs["raw_assay"].isNull()
            | (cat["output_type"] == F.lower(track_jobs["raw_assay"]))
        )
    )
    joined = track_jobs.join(cat, cond, "left").select(
        track_jobs["job_pos"], track_jobs["dataset"], track_jobs["model"], track_jobs["accession"],
        track_jobs["assay"], track_jobs["raw_assay"], cat["track_index"],
    )
    grouped = joined.groupBy("job_pos", *JOB_KEY, "raw_assay").agg(
        F.array_sort(F.collect_set("track_index")).alias("tracks")
    )
    return grouped.select(
        "job_pos",
        *JOB_KEY,
        "raw_assay",
        F.col("tracks").cast("array<int>").alias("tracks"),
        F.size("tracks").cast("int").alias("n_tracks"),
        (F.size("tracks") > 0).alias("found"),
    )


def resolve_scorers(jobs: DataFrame, conventions: DataFrame, accession_dirs: DataFrame) -> DataFrame:
    """Scorer kind, weights path, batch size and output head of every job.

    Folded ensembles read ``<weights_dir>/<cell-type dir>`` (the accession unless the
    accession has its own folder) and keep the entry's batch size. Many-track models
    read ``<weights_dir>`` and take the smaller of the entry's batch size and the
    model's cap. A binned multi-head model reads the ATAC head when the assay is
    missing or ATAC, otherwise the DNASE head.
    """
    conv = conventions.select("model", F.col("kind").alias("model_kind"), "weights_dir", "batch_cap", "bin_size")
    dirs = accession_dirs.select("accession", "cell_type_dir")
    j = jobs.join(conv, "model", "left").join(dirs, "accession", "left")
    known = F.col("model_kind").isNotNull()
    kind = F.when(known, F.coalesce("entry_kind", "model_kind"))
    many = kind == F.lit(MANY_TRACKS)
    path = F.when(many, F.col("weights_dir")).otherwise(
        F.concat_ws("/", F.col("weights_dir"), F.coalesce("cell_type_dir", "accession"))
    )
    batch = F.when(many, F.least("entry_batch_size", "batch_cap")).otherwise(F.col("entry_batch_size"))
    headed = F.col("bin_size").isNotNull()
    head = F.when(
        headed,
        F.when(F.col("raw_assay").isNull() | (F.upper("raw_assay") == "ATAC"), F.lit("atac")).otherwise(F.lit("dnase")),
    )
    return j.select(
        "job_pos",
        *JOB_KEY,
        kind.alias("kind"),
        F.when(known, path).alias("weights_path"),
        batch.cast("int").alias("batch_size"),
        head.alias("head"),
    )


def input_audit(plan: DataFrame, specs: DataFrame, raw_variants: DataFrame, genome: DataFrame) -> DataFrame:
    """Planned datasets that cannot run, one row per problem:
    ``no_spec``, ``no_variants`` or ``no_genome`` (no tile for the spec's build)."""
    planned = plan.select("dataset").distinct()
    spec = specs.select("dataset", "genome_build")
    with_lines = raw_variants.select("dataset").distinct()
    builds = genome.select("genome_build").distinct()
    no_spec = planned.join(spec, "dataset", "left_anti").select("dataset", F.lit("no_spec").alias("problem"))
    no_vars = planned.join(with_lines, "dataset", "left_anti").select("dataset", F.lit("no_variants").alias("problem"))
    no_genome = (
        planned.join(spec, "dataset")
        .join(builds, "genome_build", "left_anti")
        .select("dataset", F.lit("no_genome").alias("problem"))
    )
    return no_spec.unionByName(no_vars).unionByName(no_genome)


def job_variants(jobs: DataFrame, variant_set: DataFrame) -> DataFrame:
    """Rows each job must score, by job and chromosome (repeated lines count)."""
    per_chrom = variant_set.groupBy("dataset", "chrom").agg(F.count(F.lit(1)).alias("n_variants"))
    j = jobs.select(*JOB_KEY)
    return j.join(per_chrom, "dataset").select(*JOB_KEY, "chrom", "n_variants")


def submit_manifest(plan: DataFrame, run_id: str, job_id_prefix: str) -> DataFrame:
    """A run's manifest: every plan entry in ``entry_id`` order (a repeated entry twice)."""
    order = Window.orderBy("entry_id")
    pos = (F.row_number().over(order) - 1).cast("int")
    return plan.select(
        F.lit(run_id).alias("run_id"),
        pos.alias("manifest_pos"),
        F.concat(F.lit(f"{job_id_prefix}_"), pos.cast("string")).alias("job_id"),
        "dataset",
        "model",
        "accession",
        "assay",
        job_stem().alias("stem"),
    )


def dry_run_check(plan: DataFrame, audit: DataFrame) -> DataFrame:
    """Each plan entry a run would launch with the sorted input problems of its dataset."""
    problems = audit.groupBy("dataset").agg(F.array_sort(F.collect_set("problem")).alias("problems"))
    order = Window.orderBy("entry_id")
    entries = plan.select("entry_id", "dataset", job_stem().alias("stem"))
    return entries.join(problems, "dataset", "left").select(
        (F.row_number().over(order) - 1).cast("int").alias("pos"),
        "stem",
        F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
    )
