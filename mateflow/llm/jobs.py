"""Corpus jobs by name: each takes the session and the folder of tables and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mateflow.llm import (contamination, fingerprints, language, lexical_search, licenses, mixing, near_duplicates, personal_data, repeats,
                          tokens, urls, vector_search)
from mateflow.llm.text import scratch_path
from mateflow.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that follows the source weights."""
    sizes = mixing.measured(_table(spark, tables_dir, "documents"))
    return mixing.mix_sources(sizes, sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by their urls."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"))


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token ids in files, and where each document's ids stand in them."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(_table(spark, tables_dir, "documents"), path,
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.token_index(tokens.read_tokens(spark, path))


def named_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that documents name."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    return contamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in documents."""
    return personal_data.summarize_personal_data(_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from labelled documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = language.held_out(F.col("doc_id"))
    found = language.identify_languages(docs, language.sample_text(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped with their copies and near copies."""
    return near_duplicates.duplicate_classes(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_search.nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors)


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by fingerprints that differ in two bits at most."""
    return fingerprints.fingerprint_components(_table(spark, tables_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.search_documents(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))
