"""Result files collected continuously as they land or are rewritten.

The stream reads result-record rows (run, file name, modification time, content)
in any order and batching. Each micro-batch is parsed and upserted into a table
keyed by run and file name, partitioned by run: a later version of a file replaces
the earlier row, and a later unreadable version marks it unreadable. The results
view keeps the readable rows. The stream's checkpoint and the idempotent upsert
let it stop and restart without losing or repeating updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import results as RR
from . import upsert

RECORD_SCHEMA = "record_id BIGINT, run_id STRING, file_name STRING, modified_at TIMESTAMP, content STRING"

STREAM_COLUMNS = (
    "run_id", "file_name", "status", "n_variants_scored",
    "spearman_signed", "spearman_unsigned", "pearson_signed", "pearson_unsigned",
)

TABLE_SCHEMA = (
    "run_id STRING, file_name STRING, modified_at TIMESTAMP, readable BOOLEAN, status STRING, "
    "n_variants_scored BIGINT, spearman_signed DOUBLE, spearman_unsigned DOUBLE, "
    "pearson_signed DOUBLE, pearson_unsigned DOUBLE"
)


def parsed_versions(records: DataFrame) -> DataFrame:
    """Every record version typed, with ``readable`` false for empty or cut-off files."""
    doc = RR.parsed_content(F.col("content"))
    with_doc = records.select("run_id", "file_name", "modified_at", doc.alias("doc"))
    types = dict(RR.RESULT_FIELDS)
    cols = [RR.typed_field(F.col("doc"), n, types[n]) for n in STREAM_COLUMNS[2:]]
    return with_doc.select(
        "run_id", "file_name", "modified_at", F.col("doc").isNotNull().alias("readable"), *cols
    )


def start_collecting(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str, bytes_per_batch: int = upsert.BATCH_BYTES
) -> StreamingQuery:
    """Start the stream from Parquet record files in ``source_dir``; it processes what
    is there and stops (``availableNow``); start it again to take newer files."""
    stream = (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )

    def apply(batch: DataFrame, epoch_id: int) -> None:
        upsert.upsert_latest(parsed_versions(batch), table_path, ["run_id", "file_name"], "modified_at", ["run_id"])

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def current_results(spark: SparkSession, table_path: str) -> DataFrame:
    """The results table kept by the stream: readable current versions only."""
    t = upsert.read_table(spark, table_path, TABLE_SCHEMA, ["run_id"])
    return t.where("readable").select(*STREAM_COLUMNS)
