"""Reading the benchmark's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Names of the benchmark's input tables, one Parquet file or folder each.
TABLE_NAMES = (
    "qtl_variants",
    "dataset_specs",
    "genome_tiles",
    "plan_entries",
    "model_conventions",
    "accession_dirs",
    "track_catalog",
    "model_weights",
    "report_subsets",
    "allele_predictions",
    "job_manifest",
    "result_records",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``name.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; the scan prunes columns and pushes filters down."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).plan_entries``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
