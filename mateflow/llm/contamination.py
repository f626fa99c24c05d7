"""Benchmark passages in documents, found with a prefix-filtered join.

A benchmark item is cut into windows of consecutive words. A document can only hold a window if it holds
the window's rarest pair of neighbouring words, so pairs are ordered by how often they occur in the whole
corpus and only each window's rarest one, its necessary prefix, is joined with the documents. Where it is
found, its place in the window fixes where the window would begin; places that don't leave room for the
whole window are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mateflow.llm.text import (MAX_BROADCAST_ROWS, broadcast_small, join_documents, scratch_path, versioned, word_grams,
                                words_of)


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """The windows of all items, ``words``, each once with every ``item`` that holds it."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("all_words")).where(F.size("all_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - size + 1, F.lit(1)))
    return (items.select("item_id", "all_words", F.explode(starts).alias("at"))
            .select(F.slice("all_words", F.col("at"), size).alias("words"), F.col("item_id").cast("string").alias("item"))
            .distinct())


def _grams(docs: DataFrame, n: int) -> DataFrame:
    words = versioned(docs).select("doc_id", "version", words_of(F.col("text")).alias("words"))
    return words.select("doc_id", "version", F.size("words").alias("n_words"),
                        F.posexplode(word_grams(F.col("words"), n)).alias("p", "gram"))


def _covered(hits: Column) -> Column:
    """How many word positions lie inside at least one hit."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        hits, lambda h: F.sequence(h["start"], h["start"] + F.size(h["words"]) - 1)))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document repeats benchmark items, one row per document.

    A window is ``size`` consecutive words of an item; a shorter item is one window. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``n_items`` (items with an occurring
    window), ``items_sha256`` (of their ids, sorted as text and joined by commas) and ``contaminated``.
    Null and empty texts have no words; items without words are never found; an item without an id marks
    words but isn't counted. Repeated rows each get the same result; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "windows")
    item_windows(benchmark, size).write.parquet(path)
    holders = spark.read.parquet(path)
    windows = holders.select("words").distinct()
    pair = F.least(F.size("words"), F.lit(2))
    grams = windows.select("words", pair.alias("n"), F.posexplode(F.when(
        pair == 1, word_grams(F.col("words"), 1)).otherwise(
        F.slice(word_grams(F.col("words"), 2), 1, F.greatest(F.size("words") - 1, F.lit(1))))).alias("o", "gram"))
    sizes = {r["n"]: r["count"] for r in grams.groupBy("n").count().collect()}  # at most two rows

    candidates = None
    for n, count in sizes.items():  # single words only if there are items of one word
        own, corpus = grams.where(F.col("n") == n), _grams(docs, n)
        wanted = broadcast_small(own.select("gram").distinct(), count)
        frequency = corpus.join(wanted, "gram").groupBy("gram").agg(F.count("*").alias("frequency"))
        rarest = Window.partitionBy("words").orderBy(F.coalesce("frequency", F.lit(0)), "o")
        prefixes = (own.join(frequency, "gram", "left").withColumn("rank", F.row_number().over(rarest))
                    .where("rank = 1 and frequency > 0").select("gram", "o", "words"))
        found = (corpus.join(broadcast_small(prefixes, count), "gram")
                 .withColumn("start", F.col("p") - F.col("o"))
                 .where((F.col("start") >= 0) & (F.col("start") + F.size("words") <= F.col("n_words")))
                 .select("doc_id", "version", "start", "words"))
        candidates = found if candidates is None else candidates.unionByName(found)

    texts = versioned(docs)
    counted = texts.select("doc_id", "version", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    none = F.sha2(F.lit(""), 256)
    if candidates is None:
        return counted.select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"),
                              F.lit(0).cast("bigint").alias("n_items"), none.alias("items_sha256"),
                              F.lit(False).alias("contaminated"))
    # Only texts with a candidate are fetched again: up to the row limit, the others are left out before any shuffle.
    path = scratch_path(spark, "places")
    (candidates.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "words")).alias("places"))
     .write.parquet(path))
    places = spark.read.parquet(path)
    n_places = places.count()
    if n_places <= MAX_BROADCAST_ROWS:
        texts = join_documents(texts, F.broadcast(places.select("doc_id", "version")), "left_semi")
    words = join_documents(texts, places, "inner").select(
        "doc_id", "version", "places", words_of(F.col("text")).alias("words"))
    hits = (words.select("doc_id", "version", F.filter("places", lambda c: F.slice(
        "words", c["start"] + 1, F.size(c["words"])) == c["words"]).alias("hits"))
        .where(F.size("hits") > 0).distinct())  # repeated rows
    found_items = (hits.select("doc_id", "version", _covered(F.col("hits")).alias("n_hit"),
                               F.explode(F.array_distinct("hits.words")).alias("words"))
                   .join(broadcast_small(holders, holders.count()), "words")
                   .groupBy("doc_id", "version", "n_hit").agg(F.array_sort(F.collect_set("item")).alias("found_items")))
    return join_documents(counted, found_items).select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("found_items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(F.sha2(F.array_join("found_items", ","), 256), none).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))
