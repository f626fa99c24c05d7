"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by its weight, in words, but at most ``max_copies`` times what it has;
what it can't fill goes to the others. A source that must give more words than it has first gives whole
copies of every document. For the rest, its documents are ranked by random odds divided by their inclusion
odds, and the first ones are taken until the words are reached: a sample of fixed size. The inclusion odds
grow with a document's length, slowly, so that long documents are preferred and short ones still appear.

The rank where a source's sample ends is found with histograms: each pass sums words by the next ten bits of
the rank and keeps the interval where the sample ends. No source is ever sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mateflow.llm.text import broadcast_small, scratch_path

SIZE_PATTERN = r"[^\x20\x09-\x0D]+"
LEVELS, BITS = 4, 10
RANKS = 1 << (LEVELS * BITS)


def text_size(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(SIZE_PATTERN)), F.lit(0)).cast("bigint")


def odds_factor(docs: DataFrame) -> Column:
    """The factor on each document's inclusion odds: its column ``boost``, or else one that grows with its words."""
    if "boost" in docs.columns:
        return F.col("boost")
    return 1 + F.log1p(text_size(F.col("text")) if "text" in docs.columns else F.col("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_copies: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` in words.

    Sources take the weights in turn, in code point order, null last. With sources ordered by how soon they
    are full, the level at which each not yet full source gets ``level * weight`` rises until the last full
    source and falls after it, so its maximum is the level that uses the whole share.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.select("*", F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
                             (F.col("source_size") * max_copies).alias("most"))
    everything = Window.partitionBy()
    by_fullness = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.sum("most").over(by_fullness) - F.col("most")
    left = F.sum("weight").over(everything) - F.sum("weight").over(by_fullness) + F.col("weight")
    level = (F.sum("source_size").over(everything) * share - filled) / left
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _rank(doc_id: Column, chance: Column, boost: Column, seed: int) -> Column:
    """Random odds over inclusion odds, on a whole-number scale from 0 to ``RANKS``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    ratio = uniform / (1 - uniform) * (1 - chance) / (chance * boost)
    return F.when(chance > 0, F.least(F.floor(ratio / (1 + ratio) * RANKS), F.lit(RANKS - 1))).otherwise(RANKS - 1)


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0,
             seed: int = 1) -> DataFrame:
    """How each source is sampled, one row per source.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and optionally ``boost`` (see ``odds_factor``). Adds to ``source_targets``: ``certain`` (whole copies of each document), ``chance`` (of
    one more copy) and ``last_rank`` (of the sample).
    """
    # Up to the row limit, the plan goes to the documents, so that a large source stays spread over all tasks.
    n_sources = sizes.select("source").distinct().count()
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = source_targets(sizes, weights, share, max_copies).select(
        "source", "source_size", "target", F.floor(copies).alias("certain"), (copies - F.floor(copies)).alias("chance"))
    ends = broadcast_small(sources.withColumns({
        "inside": F.lit(0).cast("bigint"), "wanted": F.col("target") - F.col("certain") * F.col("source_size")}), n_sources)
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * BITS
        ranked = _with_rank(sizes, ends, seed)
        bins = (ranked.where(F.shiftright("rank", shift + BITS) == F.col("inside"))
                .groupBy("source", "wanted", F.shiftright("rank", shift).alias("bin")).agg(F.sum("size").alias("words")))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        first = (bins.withColumn("so_far", so_far).where("so_far > wanted").groupBy("source").agg(
            F.min_by(F.struct("bin", (F.col("wanted") - F.col("so_far") + F.col("words")).alias("rest"), "words"), "bin").alias("end"))
            .withColumnRenamed("source", "_source"))
        ends = broadcast_small(sources.join(first, sources["source"].eqNullSafe(first["_source"]), "left").select(
            *sources.columns, F.coalesce("end.bin", F.lit(1 << (level * BITS))).alias("inside"),
            F.coalesce("end.rest", F.lit(0.0)).alias("wanted"), F.col("end.words").alias("words")), n_sources)
    # The last interval holds one document or a few: it is taken if that comes nearer to the target.
    last = F.when(F.col("wanted") * 2 >= F.col("words"), F.col("inside")).otherwise(F.col("inside") - 1)
    return ends.select(*sources.columns, last.alias("last_rank"))


def _with_rank(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    own = plan.withColumnRenamed("source", "_source")
    return (docs.join(own, docs["source"].eqNullSafe(own["_source"])).drop("_source")
            .withColumn("rank", _rank(F.col("doc_id"), F.col("chance"), odds_factor(docs), seed)))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and any ``boost`` of all documents, stored, because planning reads them repeatedly."""
    path = scratch_path(docs.sparkSession, "sizes")
    given = [c for c in docs.columns if c == "boost"]
    docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), *given).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mix_sources(docs: DataFrame, sizes: DataFrame | None = None, seed: int = 1, **settings) -> DataFrame:
    """All rows of ``docs`` with ``source_size``, ``target`` and ``copies``, the times the mix takes the document.

    Null sources are one source. A source without words gets the target 0. Rows that repeat an id have the
    same rank and are taken or left together. The same documents and seed always give the same mix.
    """
    plan = plan_mix(measured(docs) if sizes is None else sizes, seed=seed, **settings)
    ranked = _with_rank(docs, plan, seed)
    copies = F.col("certain") + ((F.col("chance") > 0) & (F.col("rank") <= F.col("last_rank"))).cast("int")
    return ranked.select(*[docs[c] for c in docs.columns], "source_size", "target", copies.cast("int").alias("copies"))
