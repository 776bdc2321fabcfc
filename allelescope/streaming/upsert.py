"""Latest-version upserts into a partitioned Parquet table, one micro-batch at a time.

Each batch is reduced to its latest row per key and merged with the current rows
of the partitions the batch touches; the merged partitions are written as a new
version of the table (see :mod:`allelescope.plans.sinks`: nothing is overwritten,
and readers see the newest committed version of every partition). The merge keeps the row
with the larger ordering value per key, so applying a batch twice (a replay after a
restart) gives the same table: together with the stream's checkpoint this loses
and repeats nothing.

With ``buckets > 1`` each partition is split further by a hash of the key
(``key_bucket``), so a batch rewrites only the buckets it touches: a partition that
holds a large share of the table (one hot job) is not rewritten whole for a few
changed keys. Readers drop the bucket column.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..plans.sinks import read_current, write_version
from ..session import checkpoint_root

# Partition column that splits each partition by a hash of the key.
BUCKET_COL = "key_bucket"

# Files that a stream takes at a time. A batch costs a new version of every partition it
# touches, so many small files go together instead of one by one.
BATCH_BYTES = 1 << 30

# Rows of a partition that one task writes.
ROWS_PER_FILE = 1_000_000


def latest_per_key(df: DataFrame, key_cols: list[str], order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` per key (ties carry equal values)."""
    rest = [c for c in df.columns if c not in key_cols]
    return df.groupBy(*key_cols).agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_r")).select(
        *key_cols, *[F.col(f"_r.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def upsert_latest(
    batch: DataFrame,
    table_path: str,
    key_cols: list[str],
    order_col: str,
    partition_cols: list[str],
    buckets: int = 1,
) -> None:
    """Merge ``batch`` into the table at ``table_path``: per key the latest row wins.
    ``buckets`` must stay the same for the life of a table."""
    spark = batch.sparkSession
    fresh = latest_per_key(batch, key_cols, order_col)
    fresh = fresh.withColumn(
        BUCKET_COL, F.pmod(F.xxhash64(*key_cols), F.lit(max(1, buckets))).cast("int")
    )
    parts = [*partition_cols, BUCKET_COL]
    checkpoint_root(spark)
    fresh = fresh.checkpoint()
    touched = fresh.select(*parts).distinct()
    existing = read_current(spark, table_path, fresh.schema, parts, only=touched)
    merged = latest_per_key(existing.unionByName(fresh), key_cols, order_col)
    write_version(_by_partition(merged, existing.select(*parts).unionByName(fresh.select(*parts)), parts, key_cols), table_path, parts, holds=touched)


def _by_partition(df: DataFrame, rows: DataFrame, parts: list[str], key_cols: list[str]) -> DataFrame:
    """``df`` with the rows of each partition in one task, so that a task writes few files
    and not one in every partition. Several tasks share a partition of more than
    ``ROWS_PER_FILE`` rows. ``rows`` holds a row of ``parts`` for each row to expect."""
    own = [F.col(c).alias(f"_key{i}") for i, c in enumerate(parts)]
    sizes = rows.groupBy(*own).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_shares"))
    folders, shares = sizes.agg(F.count("*"), F.sum("_shares")).first()
    tasks = min(max(1, shares or 0), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if shares == folders or not folders:
        return df.repartition(tasks, *parts)
    large = F.broadcast(sizes.where("_shares > 1"))
    matches = [df[c].eqNullSafe(large[f"_key{i}"]) for i, c in enumerate(parts)]
    share = F.pmod(F.hash(*key_cols), F.coalesce("_shares", F.lit(1)))
    return df.join(large, reduce(and_, matches), "left").repartition(tasks, *parts, share).select(*df.columns)


def read_table(spark: SparkSession, table_path: str, schema, partition_cols: list[str]) -> DataFrame:
    """The upserted table (without its bucket column), or an empty one before the
    first batch. ``partition_cols`` are those the upserts used."""
    empty = spark.createDataFrame([], schema)
    with_bucket = StructType([*empty.schema.fields, StructField(BUCKET_COL, IntegerType())])
    return read_current(spark, table_path, with_bucket, [*partition_cols, BUCKET_COL]).select(*empty.columns)
