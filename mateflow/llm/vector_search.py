"""Exact nearest vectors by distributed histogram selection.

Every query is scored against every candidate, block by block, but scores are counted instead of kept: each
pass sums one histogram of scores per query over the whole table and narrows the interval that holds the
query's k-th highest score, until that value is known exactly. A last pass keeps the scores from that value
on, at most k ties of each block, and ranks them. So no more than a few scores per query ever travel.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mateflow.session import checkpoint_root

QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 32_768, 16_384  # that meet in a task, some MB each
ROWS_AT_ONCE = 512  # queries whose scores are held at the same time
BIN_BITS = 8
BINS = 1 << BIN_BITS


def usable(vector: Column) -> Column:
    """Neither null nor with a null, infinite or undefined component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def _scores(queries: pa.Table, candidates: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and the matrix of integer inner products; a query's own row gets the lowest score."""
    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.combine_chunks()
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("vec_id").to_numpy(), np.floor(scale * flat.astype(np.float64)).reshape(table.num_rows, -1)
    (query_ids, q), (vec_ids, c) = read(queries), read(candidates)
    exact = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * q.shape[1] < 2.0 ** 53
    scores = (q @ c.T).astype(np.int64) if exact else q.astype(np.int64) @ c.astype(np.int64).T
    scores[query_ids[:, None] == vec_ids[None, :]] = np.iinfo(np.int64).min
    return query_ids, vec_ids, scores


def _count_scores(queries: pa.Table, candidates: pa.Table, scale: int, shift: int) -> pa.Table:
    """How many scores each query has in each of ``BINS`` intervals, ``2 ** shift`` wide, from its ``low`` on."""
    if not queries.num_rows or not candidates.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "bin": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
    ids, _, scores = _scores(queries, candidates, scale)
    low = queries.column("low").to_numpy()[:, None]
    inside = (scores >= low) & (scores - low < BINS << shift)
    row, column = np.nonzero(inside)
    counts = np.bincount(row * BINS + ((scores - low)[row, column] >> shift), minlength=len(ids) * BINS)
    found = np.nonzero(counts)[0]
    return pa.table({"query_id": ids[found // BINS], "bin": (found % BINS).astype(np.int32), "n": counts[found]})


def _best_scores(queries: pa.Table, candidates: pa.Table, scale: int, k: int) -> pa.Table:
    """Scores from each query's k-th highest on; of a block's ties, the k smallest ids."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and candidates.num_rows:
        ids, vec_ids, scores = _scores(queries, candidates, scale)
        own = np.iinfo(np.int64).min
        for query, low, row in zip(ids, queries.column("low").to_numpy(), scores, strict=True):
            at = np.nonzero((row >= low) & (row != own))[0]
            at = at[np.lexsort((vec_ids[at], -row[at]))][:k]
            out.append((np.full(len(at), query), vec_ids[at], row[at]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.array([], np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``; components count as ``floor(scale * x)``, and scores must stay
    within 55 bits. Ties go to the smaller id. A query never finds its own id; one with fewer candidates gets all of
    them. Vectors that are null or hold null or non-finite components take no part, and only vectors of the
    same length are compared. Rows that repeat a query's id and vector count once.
    """
    checkpoint_root(vectors.sparkSession)
    clean = lambda df: df.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").where(usable(F.col("vector")))
    queries, vectors = clean(queries).distinct(), clean(vectors)
    n_queries = queries.count()
    n_vectors, highest = vectors.select(F.count("*"), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    longest = vectors.select(F.max(F.size("vector"))).first()[0] or 1
    query_blocks = max(1, math.ceil(n_queries / QUERIES_AT_ONCE))
    vector_blocks = max(1, math.ceil(n_vectors / CANDIDATES_AT_ONCE))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = [F.size("vector").alias("length"), "query_block", "vector_block"]
    candidates = (vectors.withColumn("vector_block", block(vector_blocks))
                  .withColumn("query_block", every(query_blocks)).groupBy(*keys))

    def compare(ends: DataFrame, function, schema: str) -> DataFrame:
        """Every block of queries, which know where their interval begins, with every block of candidates."""
        blocks = (ends.withColumn("query_block", block(query_blocks))
                  .withColumn("vector_block", every(vector_blocks)).groupBy(*keys))
        in_turn = lambda q, c: pa.concat_tables(function(q.slice(at, ROWS_AT_ONCE), c) for at in range(0, max(q.num_rows, 1), ROWS_AT_ONCE))
        return blocks.cogroup(candidates).applyInArrow(in_turn, schema)

    # All scores lie within half of 2 ** bits around 0; each pass settles the next BIN_BITS bits.
    bits = math.log2(max(1.0, longest * (scale * float(highest or 0) + 1) ** 2)) + 1
    passes = max(1, math.ceil(bits / BIN_BITS))
    if passes * BIN_BITS > 56:
        raise ValueError("scores are too large for exact whole numbers; choose a smaller scale")
    ends = queries.select("vec_id", "vector", F.lit(-(1 << (passes * BIN_BITS - 1))).cast("bigint").alias("low"),
                          F.lit(k).cast("bigint").alias("wanted"))
    from_top = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
    for shift in reversed(range(0, passes * BIN_BITS, BIN_BITS)):
        bins = (compare(ends, partial(_count_scores, scale=scale, shift=shift), "query_id long, bin int, n long")
                .groupBy("query_id", "bin").agg(F.sum("n").alias("n")).withColumn("so_far", from_top))
        reached = (bins.join(ends.select(F.col("vec_id").alias("query_id"), "wanted"), "query_id").where("so_far >= wanted")
                   .groupBy(F.col("query_id").alias("vec_id"))
                   .agg(F.max(F.struct("bin", (F.col("wanted") - F.col("so_far") + F.col("n")).alias("rest"))).alias("end")))
        # A query with fewer than k candidates never reaches its end and keeps the lowest bound.
        ends = ends.join(reached, "vec_id", "left").select(
            "vec_id", "vector", (F.col("low") + F.coalesce(F.col("end.bin").cast("bigint") * (1 << shift), F.lit(0))).alias("low"),
            F.coalesce("end.rest", "wanted").alias("wanted")).checkpoint()

    best = compare(ends, partial(_best_scores, scale=scale, k=k), "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
