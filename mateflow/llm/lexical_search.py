"""Ranked word search for many queries at once, by the Best Position Algorithm.

Documents stay where they are. Each task builds impact lists for its own documents: one list per query term,
with the documents in which the term counts most in front. A query reads all of its lists from the top, a few
positions at a time, and looks every new document up in its other lists. Those direct accesses also tell where
the document stands there, so each list has a best position: everything up to it has been seen. A document not
yet seen can't score more than the sum of the impacts that follow the best positions, and a query stops as
soon as this is below its k-th best score. Then the best documents of all tasks are ranked together.

Term weights need counts over all documents, which a first pass collects.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mateflow.llm.text import scratch_path, words_of

#: Queries are searched in blocks of about this much text, so that a task can hold their terms.
BLOCK_BYTES = 16 << 20
#: A task builds lists for this many terms of documents at a time.
ENTRIES_AT_ONCE = 4_000_000
STEP = 32
NO_ID = (1 << 63) - 1
#: Lower-cases A-Z and turns everything else that can't be part of a word into a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if 0x41 <= b <= 0x5A else 0x20
                   for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """For each document, its number of words and how often each term of the vocabulary occurs."""
    known = vocabulary.value
    for batch in batches:
        sizes, terms, counts = [], [], []
        for text in batch.column("text"):
            words = (text.as_py() or b"").translate(WORD_BYTES).split()
            found = Counter(words)
            used = [w for w in found if w in known]
            sizes.append(len(words))
            terms.append([known[w] for w in used])
            counts.append([found[w] for w in used])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
            names=["doc_id", "size", "terms", "counts"])


class ImpactLists:
    """The documents of each term, those with the largest gain first, and where each document stands."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, gain: np.ndarray, n_docs: int):
        order = np.lexsort((doc, -gain, term))
        self.doc, self.gain, self.n_docs = doc[order], gain[order], n_docs
        self.term = term[order]
        key = self.term * n_docs + self.doc
        self.place = np.argsort(key)
        self.key = key[self.place]

    def bounds(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.term, terms, "left"), np.searchsorted(self.term, terms, "right")

    def find(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each document stands in each term's list, and whether it is there at all."""
        wanted = terms[:, None] * self.n_docs + docs[None, :]
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        return self.place[at], self.key[at] == wanted


def best_documents(lists: ImpactLists, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` documents that score highest, ties by smaller id; all scores are above 0."""
    begin, end = lists.bounds(terms)
    used = (end > begin) & (weights > 0)
    terms, weights, begin, end = terms[used], weights[used], begin[used], end[used]
    best, scores = np.array([], np.int64), np.array([], np.int64)
    if not len(terms):
        return best, scores
    seen = [np.zeros(n, bool) for n in end - begin]
    position = np.zeros(len(terms), np.int64)  # how much of each list has been seen without a gap
    known = np.zeros(lists.n_docs, bool)
    read, step = 0, STEP
    while True:
        rows = np.concatenate([np.arange(b, e) for b, e in zip(np.minimum(begin + read, end), np.minimum(begin + read + step, end), strict=True)])
        read, step = read + step, step * 2
        docs = np.unique(lists.doc[rows])
        docs = docs[~known[docs]]
        known[docs] = True
        place, there = lists.find(terms, docs)
        found = (np.where(there, lists.gain[place], 0) * weights[:, None]).sum(axis=0)
        best, scores = np.concatenate([best, docs]), np.concatenate([scores, found])
        top = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[top], scores[top]
        unseen = 0
        for i, marks in enumerate(seen):
            marks[place[i][there[i]] - begin[i]] = True
            gap = np.argmin(marks[position[i]:]) if position[i] < len(marks) else 0
            position[i] = position[i] + gap if position[i] < len(marks) and not marks[position[i] + gap] else len(marks)
            if position[i] < len(marks):
                unseen += int(lists.gain[begin[i] + position[i]]) * int(weights[i])
        # At an equal score a document not yet seen could still win by its id.
        if unseen == 0 or len(best) == k and unseen < scores[-1]:
            return best, scores


def _search(batches: Iterator[pa.RecordBatch], queries, n_docs: int, n_words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among those of a task, a few million terms at a time."""
    def search(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, size = table.column("doc_id").to_numpy(), table.column("size").to_numpy()
        lengths = np.diff(table.column("terms").chunk(0).offsets.to_numpy())
        doc = np.repeat(np.arange(len(ids)), lengths)
        term = table.column("terms").chunk(0).flatten().to_numpy().astype(np.int64)
        count = table.column("counts").chunk(0).flatten().to_numpy()
        length = 100 - 75 + 75 * size * n_docs // n_words
        lists = ImpactLists(doc, term, 1_000_000_000 * count // (1000 * count + 8 * length[doc]), len(ids))
        found = [(item, *best_documents(lists, ids, terms, weights, k)) for item, terms, weights in queries.value]
        items = np.repeat(np.array([item for item, _, _ in found], np.int64), [len(best) for _, best, _ in found])
        best, scores = (np.concatenate([f[i] for f in found]).astype(np.int64) for i in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids[best]), pa.array(scores)], names=["item", "doc_id", "score"])

    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= ENTRIES_AT_ONCE:
            yield search(held)
            held, entries = [], 0
    if entries:
        yield search(held)


def _search_block(words: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Search one block of queries: rows of ``item`` and its ``words``."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "terms")
    items = [(row["item"], Counter(w.encode() for w in row["words"])) for row in words.collect()]
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, counts in items for w in counts}))}
    shared = spark.sparkContext.broadcast(vocabulary)
    docs.mapInArrow(lambda batches: _count_terms(batches, shared),
                    "doc_id bigint, size bigint, terms array<int>, counts array<bigint>").write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_words = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holding.items()}
    queries = []
    for item, counts in items:
        terms = [(vocabulary[w], n * weight[vocabulary[w]]) for w, n in counts.items() if vocabulary[w] in weight]
        queries.append((item, *np.array(terms, np.int64).reshape(-1, 2).T))
    sent = spark.sparkContext.broadcast(queries)
    return counted.where(F.size("terms") > 0).mapInArrow(
        lambda batches: _search(batches, sent, n_docs, n_words, k), "item bigint, doc_id bigint, score bigint")


def search_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Both are scored by their words: runs of digits, letters and characters beyond ASCII, ignoring the case of A-Z.
    A term adds more the rarer it is, the more often it occurs in the document and the shorter that is (BM25 in
    whole numbers, with k1 = 0.8 and b = 0.75). Terms that an item repeats count as often. Documents without a
    common term aren't returned, so an item can have fewer than ``k`` rows or none. Equal scores go to the smaller
    id, documents without an id last. Every row counts as a document of its own. Items that share an id are
    searched as one text; repeated rows of an item count once.
    """
    spark = docs.sparkSession
    texts = items.select(F.col("item_id").alias("item_id"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    merged = texts.groupBy("item_id").agg(F.flatten(F.array_sort(F.collect_list("words"))).alias("words"))
    path = scratch_path(spark, "queries")
    merged.withColumn("item", F.monotonically_increasing_id()).write.parquet(path)
    merged = spark.read.parquet(path)
    size = merged.agg(F.coalesce(F.sum(F.length(F.concat_ws(" ", "words"))), F.lit(0))).first()[0]
    n_blocks = math.ceil(size / BLOCK_BYTES)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = spark.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    for number in range(n_blocks):
        block = merged.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == number)
        found = found.union(_search_block(block.select("item", "words"), texts, k))
    ranked = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", ranked).where(F.col("rank") <= k).join(merged.select("item", "item_id"), "item")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
