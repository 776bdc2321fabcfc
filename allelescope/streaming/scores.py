"""Per-job scores kept current while prediction rows stream in.

Prediction rows arrive in any order and batching, late and rescored ones included.
Each micro-batch is turned into score rows (log fold change, matched to the static
variant set of the job's dataset) and upserted into the score table keyed by job
and ``row_id``: the latest ``scored_at`` wins whatever the arrival order, and no row
is dropped for arriving late (there is no watermark). The stream's checkpoint and
the idempotent upsert let it restart without losing or double-counting rows.
"""

from __future__ import annotations

import math
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import JOB_KEY
from ..operators import scores as S
from ..plans.sinks import is_committed
from . import upsert

PREDICTION_SCHEMA = (
    "pred_id BIGINT, dataset STRING, model STRING, accession STRING, assay STRING, row_id BIGINT, "
    "pred_allele1 ARRAY<FLOAT>, pred_allele2 ARRAY<FLOAT>, scored_at TIMESTAMP"
)

SCORE_TABLE_SCHEMA = (
    "dataset STRING, model STRING, accession STRING, assay STRING, row_id BIGINT, chrom STRING, "
    "start BIGINT, allele1 STRING, allele2 STRING, effect_size DOUBLE, logfc DOUBLE, scored_at TIMESTAMP"
)

SCORE_COLUMNS = (*JOB_KEY, "row_id", "chrom", "start", "allele1", "allele2", "effect_size", "logfc")

# Each job's rows are split into folders of about this many by a hash of the line, so a
# batch rewrites only the folders of the lines it changes, not a whole large job, and
# small jobs aren't scattered over many files.
ROWS_PER_KEY_BUCKET = 100_000

# Folders for each job in tables that don't say how many they have.
KEY_BUCKETS = 16

# Folder of a score table that says into how many folders a job is split.
BUCKET_COUNT = "_key_buckets"


def key_bucket_count(spark: SparkSession, table_path: str, variant_set: DataFrame, wanted: int | None = None) -> int:
    """Into how many folders the table at ``table_path`` splits each job. A new table gets
    ``wanted``, or as many as the largest dataset needs, and keeps that number for good."""
    path = os.path.join(table_path, BUCKET_COUNT)
    try:
        return spark.read.schema("n INT").parquet(path).first()["n"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    if is_committed(spark, table_path):
        return wanted or KEY_BUCKETS
    if wanted is None:
        largest = variant_set.groupBy("dataset").count().agg(F.max("count")).first()[0] or 0
        wanted = max(1, math.ceil(largest / ROWS_PER_KEY_BUCKET))
    spark.range(1).select(F.lit(wanted).alias("n")).write.parquet(path)
    return wanted


def batch_scores(preds: DataFrame, variant_set: DataFrame, jobs: DataFrame, conventions: DataFrame) -> DataFrame:
    """Score rows of one batch of predictions, with the ``scored_at`` they came from."""
    lf = S.latest_logfc_with_time(preds, jobs, conventions)
    vs = variant_set.select(*S.SCORE_COLUMNS, "dataset")
    joined = lf.join(vs, "row_id").where("pred_dataset = dataset")
    keyed = S.with_job_key(joined.select("job_pos", *S.SCORE_COLUMNS, "logfc", "scored_at"), jobs)
    return keyed.select(*SCORE_COLUMNS, "scored_at")


def start_scoring(
    spark: SparkSession,
    source_dir: str,
    variant_set: DataFrame,
    jobs: DataFrame,
    conventions: DataFrame,
    table_path: str,
    checkpoint_path: str,
    bytes_per_batch: int = upsert.BATCH_BYTES,
    key_buckets: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet prediction files in ``source_dir``; it processes
    what is there and stops (``availableNow``); start it again for newer files.
    ``key_buckets`` splits each job's folder of a new score table; by default the number
    follows the size of the variant set."""
    key_buckets = key_bucket_count(spark, table_path, variant_set, key_buckets)
    stream = (
        spark.readStream.schema(PREDICTION_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = batch_scores(batch, variant_set, jobs, conventions)
        upsert.upsert_latest(rows, table_path, [*JOB_KEY, "row_id"], "scored_at", list(JOB_KEY), key_buckets)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def current_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """The score table kept by the stream."""
    return upsert.read_table(spark, table_path, SCORE_TABLE_SCHEMA, list(JOB_KEY)).select(*SCORE_COLUMNS)
