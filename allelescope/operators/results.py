"""Result records: one JSON document per job and run, collected into one table.

Records are parsed with ``from_json`` into a string map, which tells a complete JSON
object (a map) from empty, cut-off or non-object content (null) without failing the
collection, and lists every key, so keys outside the known set survive as extra
columns. Known keys are then cast to their types; bare ``NaN`` is a valid number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bounded import collect_small
from ..functions.columns import RESULT_SUFFIX, stem_of_file, three_places

# The columns of a result record, in order, with their types.
RESULT_FIELDS = (
    ("dataset", "string"),
    ("model", "string"),
    ("accession", "string"),
    ("assay", "string"),
    ("n_variants_scored", "bigint"),
    ("spearman_signed", "double"),
    ("spearman_unsigned", "double"),
    ("pearson_signed", "double"),
    ("pearson_unsigned", "double"),
    ("wall_time_seconds", "double"),
    ("status", "string"),
    ("error_message", "string"),
    ("result_parquet", "string"),
    ("state_log", "string"),
    ("slurm_job_id", "string"),
    ("hostname", "string"),
    ("gpu_name", "string"),
    ("started_utc", "string"),
)
RESULT_COLUMNS = tuple(name for name, _ in RESULT_FIELDS)
METRICS = ("spearman_signed", "spearman_unsigned", "pearson_signed", "pearson_unsigned")


def current_result_records(records: DataFrame) -> DataFrame:
    """The file version on disk: the latest ``modified_at`` per run and file name."""
    latest = records.groupBy("run_id", "file_name").agg(
        F.max_by(F.struct("record_id", "modified_at", "content"), F.col("modified_at")).alias("r")
    )
    return latest.select("run_id", "file_name", "r.record_id", "r.modified_at", "r.content")


def parsed_content(content: Column) -> Column:
    """A file's content as a map of texts; null unless it is one complete JSON object.

    The parser stops after the first object, so the content is put into another one
    whose last key is only reached if nothing but white space follows the content."""
    whole = F.from_json(F.concat(F.lit('{"record":'), content, F.lit(',"end":1}')), "record map<string,string>, end int")
    return F.when(whole["end"] == 1, whole["record"])


def _with_map(current: DataFrame) -> DataFrame:
    return current.withColumn("doc", parsed_content(F.col("content")))


def _column_names(keys: list[str]) -> dict[str, str]:
    """A column name for each extra key: the key itself, or with ``extra_`` before it as
    often as needed where another column has that name in any case."""
    taken, names = {c.lower() for c in ("run_id", "file_name", *RESULT_COLUMNS)}, {}
    for key in keys:
        name = key
        while name.lower() in taken:
            name = f"extra_{name}"
        taken.add(name.lower())
        names[key] = name
    return names


def typed_field(doc: Column, name: str, dtype: str) -> Column:
    """Key ``name`` of a parsed record cast to ``dtype`` (bare NaN reads as NaN)."""
    raw = doc[name]
    if dtype == "string":
        return raw.alias(name)
    text = F.regexp_replace(raw, '^"(.*)"$', "$1")
    if dtype == "bigint":
        val = F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
    else:
        val = text.try_cast(dtype)
    return val.alias(name)


def extra_keys(current: DataFrame) -> list[str]:
    """Keys found in readable records beyond the known ones, sorted."""
    keys = (
        _with_map(current)
        .select(F.explode(F.map_keys("doc")).alias("k"))
        .where(~F.col("k").isin(*RESULT_COLUMNS))
        .distinct()
    )
    return sorted(r.k for r in keys.collect())


def parse_result_records(current: DataFrame, extras: list[str] | None = None) -> DataFrame:
    """Typed rows of readable current records: known columns first, extra keys after
    (as text, null where absent). Unreadable records yield no row."""
    if extras is None:
        extras = extra_keys(current)
    d = _with_map(current).where(F.col("doc").isNotNull())
    doc = F.col("doc")
    return d.select(
        "run_id",
        "file_name",
        *[typed_field(doc, n, t) for n, t in RESULT_FIELDS],
        *[F.regexp_replace(doc[k], r'^"(NaN|[+-]?Infinity)"$', '$1').alias(name) for k, name in _column_names(extras).items()],
    )


def unreadable_records(current: DataFrame) -> DataFrame:
    """Current records that are not one complete JSON object, with the reason."""
    d = _with_map(current).where(F.col("doc").isNull())
    return d.select(
        "run_id",
        "file_name",
        F.when(F.coalesce(F.col("content"), F.lit("")).rlike(r"^\s*$"), F.lit("empty"))
        .otherwise(F.lit("malformed"))
        .alias("reason"),
    )


def status_counts(results: DataFrame) -> DataFrame:
    """Per run: collected results, successes and failures."""
    return results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") == "error").alias("n_error"),
    )


def pending_jobs(manifest: DataFrame, results: DataFrame) -> DataFrame:
    """Manifest rows with no readable result file in their run (failed jobs are not pending)."""
    have = results.select("run_id", "file_name").distinct()
    m = manifest.select(
        "run_id", "manifest_pos", "stem", "job_id", F.concat("stem", F.lit(RESULT_SUFFIX)).alias("file_name")
    )
    return m.join(have, ["run_id", "file_name"], "left_anti").select("run_id", "manifest_pos", "stem", "job_id")


def pending_preview(pending: DataFrame, first_n: int = 10) -> DataFrame:
    """Per run: the pending count and the stems of the first ``first_n`` in submission order."""
    counts = pending.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_pending"))
    order = Window.partitionBy("run_id").orderBy("manifest_pos")
    first = (
        pending.withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") <= first_n)
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_list(F.struct("manifest_pos", "stem"))).alias("f"))
        .select("run_id", F.transform("f", lambda x: x["stem"]).alias("first_stems"))
    )
    return counts.join(first, "run_id").select("run_id", F.col("n_pending").cast("bigint"), "first_stems")


def errored_jobs(results: DataFrame) -> DataFrame:
    """Stem and message of every failed job."""
    return results.where(F.col("status") == "error").select(
        "run_id", stem_of_file("file_name").alias("stem"), "error_message"
    )


def metrics_report(results: DataFrame) -> DataFrame:
    """Successful jobs per run, ordered by job key, metrics shown to three places."""
    order = Window.partitionBy("run_id").orderBy("dataset", "model", "accession", "assay")
    ok = results.where(F.col("status") == "success")
    return ok.select(
        "run_id",
        F.row_number().over(order).cast("int").alias("pos"),
        "dataset",
        "model",
        "accession",
        "assay",
        "n_variants_scored",
        *[three_places(m).alias(m) for m in METRICS],
        three_places("wall_time_seconds").alias("wall_time_seconds"),
    )


def run_history(results: DataFrame) -> DataFrame:
    """Per job stem across runs: attempts, successes, failures and the signed Pearson r
    of its latest success (latest ``started_utc``, then the larger ``run_id``)."""
    success = F.col("status") == "success"
    return (
        results.withColumn("stem", stem_of_file("file_name"))
        .groupBy("stem")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count_if(success).alias("n_success"),
            F.count_if(F.col("status") == "error").alias("n_error"),
            F.max_by(
                F.when(success, F.col("pearson_signed")),
                F.when(success, F.struct("started_utc", "run_id")),
            ).alias("last_pearson_signed"),
        )
    )


def run_changes(results: DataFrame) -> DataFrame:
    """Per job stem and successful run: the stem's previous successful run (ordered by
    ``started_utc``, then ``run_id``; nulls first) and the change of the scored count
    and of each correlation since then. A stem's first success has null changes.

    The window is partitioned by stem, which holds at most one row per run.
    """
    ok = results.where(F.col("status") == "success").withColumn("stem", stem_of_file("file_name"))
    w = Window.partitionBy("stem").orderBy(F.col("started_utc").asc_nulls_first(), F.col("run_id").asc_nulls_first())
    changes = [
        (F.col(c) - F.lag(c).over(w)).alias(f"delta_{c}") for c in ("n_variants_scored", *METRICS)
    ]
    return ok.select(
        "stem",
        "run_id",
        F.lag("run_id").over(w).alias("previous_run_id"),
        "n_variants_scored",
        *METRICS,
        *changes,
    )

