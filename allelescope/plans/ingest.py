"""Ingest: every study's raw variant file into one normalised variant table.

Each study's file is a headed, tab-separated text file named by its spec. All
columns are read as text and selected by name (an explicit CSV schema would bind by
position), then cast; values that cannot be read become null rather than failing
the load. The normalised table is written partitioned by dataset, with a
provenance table beside it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import variants as V
from . import sinks


def scan_variant_file(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """One study's variant lines, every column as text, tagged with its dataset."""
    raw = spark.read.csv(path, sep="\t", header=True, inferSchema=False, mode="PERMISSIVE")
    return raw.withColumn("dataset", F.lit(dataset))


def scan_variant_files(spark: SparkSession, specs: list[V.DatasetSpec], input_root: str) -> DataFrame:
    """All studies' lines normalised by their own specs, as one table."""
    parts = []
    for s in specs:
        raw = scan_variant_file(spark, os.path.join(input_root, s.source_file), s.dataset)
        parts.append(V.normalize_variants(raw, [s]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Ingested:
    variants: DataFrame
    provenance: DataFrame


def ingest_variant_files(
    spark: SparkSession, specs_table: DataFrame, input_root: str, out_dir: str
) -> Ingested:
    """Read every specified study's file, write the normalised table partitioned by
    dataset and the per-study provenance, and read both back."""
    specs = V.load_specs(specs_table)
    variants = scan_variant_files(spark, specs, input_root)
    variants = sinks.write_partitioned(variants, os.path.join(out_dir, "variants"), ["dataset"], spark)
    kept = V.variant_set(variants, specs)
    provenance = V.variant_provenance(variants, kept, specs, spark)
    provenance = sinks.write_table(provenance, os.path.join(out_dir, "provenance"), spark)
    return Ingested(variants.select(*V.VARIANT_COLUMNS), provenance)
