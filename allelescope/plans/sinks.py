"""Durable outputs: partitioned tables, result records and manifests.

Nothing here deletes or overwrites files. Every write goes to a new version folder
``<path>/write_version=<id>/`` (ids sort in the order of writing), partitioned
below it as asked. Once all its files are there, one more file under
``<path>/_commits/`` names the version and the partitions it replaces, those that
are now empty included. Readers trust only commits: for every partition value they
take the newest committed version. So a rerun of some jobs replaces exactly their
partitions, a whole-table write replaces the whole table, and a write that fails or
stops half-way leaves the table as it was.
Older versions stay on storage until their owner removes them. Every writer reads
its table back, so callers continue from durable files rather than from the
lineage that produced them.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Partition column naming the version folder a row was written in.
VERSION_COL = "write_version"

# Folder of a table that lists its committed versions; hidden from readers of the files.
COMMITS = "_commits"

# Upper bound on rows per written file.
MAX_RECORDS_PER_FILE = 5_000_000

MANIFEST_SCHEMA = (
    "run_id STRING, manifest_pos INT, job_id STRING, dataset STRING, model STRING, "
    "accession STRING, assay STRING, stem STRING"
)


def new_version() -> str:
    """A version id that sorts after every id taken before it on this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_version(
    df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet", replaces: DataFrame | None = None,
    holds: DataFrame | None = None, **options
) -> str:
    """Write ``df`` into a new version folder of the table at ``path``, commit it and
    return its id. It replaces the partitions that ``df`` has rows of, and those listed
    in ``replaces`` (which has the partition columns). ``holds`` lists the partitions of
    ``df`` if they are known; otherwise the written files are searched for them."""
    version = new_version()
    own = os.path.join(path, f"{VERSION_COL}={version}")
    w = df.write.format(fmt).options(**options)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.save(own)
    written = df.sparkSession.range(1).select()
    if partition_cols:
        written = holds if holds is not None else df.sparkSession.read.schema(df.schema).format(fmt).load(own)
        written = written.select(*partition_cols)
        if replaces is not None:
            written = written.unionByName(replaces.select(*partition_cols))
        written = written.distinct()
    commit = written.withColumn(VERSION_COL, F.lit(version))
    commit.coalesce(1).write.mode("append").parquet(os.path.join(path, COMMITS))
    return version


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has a committed version."""
    try:
        return not spark.read.schema(f"{VERSION_COL} STRING").parquet(os.path.join(path, COMMITS)).isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _read_written(
    spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str], replaces: DataFrame | None = None, **options
) -> DataFrame:
    """Write ``df`` as a new version and read the current table back."""
    write_version(df, path, partition_cols, replaces=replaces, **options)
    return read_current(spark, path, df.schema, partition_cols).select(*df.columns)


def read_current(
    spark: SparkSession, path: str, schema: StructType, partition_cols: list[str], fmt: str = "parquet",
    only: DataFrame | None = None,
) -> DataFrame:
    """The rows of the newest committed version of every partition of the table at
    ``path``, or of the partitions listed in ``only``. Superseded versions are not read.

    ``schema`` names every column, partition columns included; its types also apply
    to partition values, so none is re-typed from its folder name. Partition values
    are matched null-safely (a null value has its own folder).
    """
    if not is_committed(spark, path):
        return spark.createDataFrame([], schema)
    keys = [StructField(c, schema[c].dataType) for c in partition_cols]
    commits = spark.read.schema(StructType([*keys, StructField(VERSION_COL, StringType())])).parquet(os.path.join(path, COMMITS))
    if only is not None:
        matches = [commits[c].eqNullSafe(only[c]) for c in partition_cols]
        commits = commits.join(only, reduce(and_, matches), "left_semi")
    latest = commits.groupBy(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(partition_cols)]).agg(F.max(VERSION_COL).alias("_latest"))
    versions = sorted(r["_latest"] for r in latest.select("_latest").where("_latest is not null").distinct().collect())
    if not versions:
        return spark.createDataFrame([], schema)
    full = StructType([*schema.fields, StructField(VERSION_COL, StringType())])
    folders = [os.path.join(path, f"{VERSION_COL}={v}") for v in versions]
    t = spark.read.schema(full).format(fmt).option("basePath", path).load(folders)
    if partition_cols and (only is not None or len(versions) > 1):
        cond = [t[c].eqNullSafe(latest[f"_key{i}"]) for i, c in enumerate(partition_cols)]
        t = t.join(latest, [*cond, t[VERSION_COL] == latest["_latest"]], "left_semi")
    return t.select(*schema.fieldNames())


def write_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], spark: SparkSession, replaces: DataFrame | None = None
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` or listed in ``replaces``; return the whole current
    table read back.

    Rows are rebalanced by partition value first, which brings small partitions together
    and splits large ones, so the number of files follows the data and a partition
    holding a large share of the rows is still written by many tasks.
    """
    return _read_written(spark, df.hint("rebalance", *partition_cols), path, partition_cols, replaces, maxRecordsPerFile=MAX_RECORDS_PER_FILE)


def write_table(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Replace the table at ``path`` as a whole and read it back."""
    return _read_written(spark, df, path, [])


def write_result_records(records: DataFrame, path: str) -> None:
    """One JSON record per job under ``<path>/write_version=<id>/stem=<stem>/``; a
    rerun of a job replaces its own record only. Null fields are written as nulls."""
    write_version(records.repartition("stem"), path, ["stem"], "json", ignoreNullFields="false")


def read_result_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current record of every job written by :func:`write_result_records`."""
    return read_current(spark, path, schema, ["stem"], "json")


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Record the jobs a run was asked to do, before any of them runs. Other runs'
    manifests at ``path`` stay."""
    write_version(manifest.coalesce(1), path, ["run_id"], "json")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the current manifest back with its fixed schema."""
    schema = spark.createDataFrame([], MANIFEST_SCHEMA).schema
    return read_current(spark, path, schema, ["run_id"], "json")
