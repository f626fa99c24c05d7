"""From raw documents to training tokens, in five stages.

``run(spark, tables_dir)`` takes the table ``documents`` through all of ``STAGES``. Each stage works on what
the one before it kept, and its result is stored before the next one begins, so a failure repeats one stage
at most. Once the next stage is stored too, that copy of the documents is removed. A stage is a function of
the session, the documents and the folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mateflow.llm import contamination, language, mixing, near_duplicates, tokens
from mateflow.llm.text import remove_scratch, scratch_path
from mateflow.sources.tables import table_path


def keep_clear_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a clear language."""
    return language.keep_identified(docs, language.sample_text(docs))


def with_key(docs: DataFrame) -> DataFrame:
    """Adds ``_key``, a hash of id and text: rows without an id, or with the same one, stay apart by their texts."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id, or one without an id if none has any.

    Rows that repeat both id and text count as one document.
    """
    keyed = with_key(docs)
    classes = near_duplicates.duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text")).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first")
    kept = (keyed.select("_key", "doc_id").distinct().join(classes.withColumnRenamed("doc_id", "_key"), "_key")
            .groupBy("class_id").agg(first).select("first._key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    keyed = with_key(docs)
    found = contamination.find_contamination(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    leaks = found.where("contaminated").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each source its share: leave out some of its documents, or repeat them."""
    # Whole rows travel in one column, so that no name in them can clash with those that the mix works with.
    keyed = with_key(docs).select(F.col("_key").alias("doc_id"), "source", "text", F.struct(*docs.columns).alias("row"))
    mixed = mixing.mix_sources(keyed).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def write_training_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Store the documents as token ids; returns where each document's ids stand."""
    path = scratch_path(spark, "training-tokens")
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.token_index(tokens.read_tokens(spark, path))


STAGES = [
    ("language", keep_clear_language),
    ("near duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_passages),
    ("mix", mix_by_source),
    ("tokens", write_training_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, from the table ``documents`` to the positions of its tokens."""
    docs, before = spark.read.parquet(table_path(tables_dir, "documents")), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        if before:
            remove_scratch(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
