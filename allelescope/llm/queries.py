"""Ready-made jobs of the text operators: `(spark, base_dir) -> DataFrame` over a folder
of Parquet tables (`documents`, `benchmark`, `conversations`, `embeddings`, `pages`)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelescope.llm.decontamination import benchmark_overlap
from allelescope.llm.language_id import learn, with_language
from allelescope.llm.lexical_search import best_documents
from allelescope.llm.licence_scan import with_licences
from allelescope.llm.near_duplicates import near_duplicates
from allelescope.llm.nearest_vectors import nearest
from allelescope.llm.repeated_passages import repeated_passages
from allelescope.llm.repeated_strings import repeated_strings
from allelescope.llm.source_mix import with_mix
from allelescope.llm.token_counts import read_ranks, with_token_counts
from allelescope.llm.warc import read_archives, write_archives
from allelescope.session import run_folder


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words repeated passages of 35 words or more take, and a
    digest of the text that is left."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document. A fourth of the documents, by a checksum of
    their id, is held out of training so that accuracy can be measured on them."""
    docs = table(spark, base_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    network = learn(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "text", "held_out"), network).select("doc_id", "held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary, given by the path of its
    rank file; by default the 50k one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, read_ranks(path)).select("doc_id", "n_tokens")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in each document, with the best match first."""
    docs = with_licences(table(spark, base_dir, "documents").select("doc_id", "text"))
    best = F.get("licences", F.lit(0))
    return docs.select("doc_id", best["licence"].alias("licence"), best["score"].alias("score"), F.col("licences.licence").alias("licences"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words that lie in 13-word passages of the benchmark, the items
    they come from, and whether they make up a twentieth of it or more."""
    found = benchmark_overlap(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn and half as large again
    as the corpus, takes of each document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return with_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one by id, among all others."""
    vectors = table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages in a new folder under `spark.checkpoint.dir` and reads the records back."""
    path = run_folder(spark, "warc")
    write_archives(table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its least id."""
    return near_duplicates(table(spark, base_dir, "documents").select("doc_id", "text"))


def string_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many bytes repeated strings of 200 bytes or more take, in how many
    places, and a digest of what is left."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return best_documents(docs, table(spark, base_dir, "benchmark").select("item_id", "text"))
