"""Clean a corpus of documents for training and mix its sources.

Each stage works on what the stage before it kept. `run` applies all of them to the
`documents` table of a folder and returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allelescope.llm.decontamination import without_benchmark
from allelescope.llm.language_id import with_known_language
from allelescope.llm.near_duplicates import one_of_each_group
from allelescope.llm.repeated_passages import without_repeats
from allelescope.llm.saved import saved
from allelescope.llm.source_mix import mixed


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that have no language: null texts and texts without letters."""
    return with_known_language(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return without_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return without_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents of every source to its target; `copies` says how often each is used."""
    return mixed(docs)


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", near_dedup),
    ("repeated passage removal", passage_dedup),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
