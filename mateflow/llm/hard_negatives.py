"""Hard negatives by angular triangle filtering.

A hard negative is a vector of another label that an anchor finds almost as similar as one of its own label.
Each vector is stored with its norm and its angles to a few reference directions. The angle between an anchor
and a vector lies between the difference and the sum of their angles to any reference, which bounds its cosine
and, with the norms, the score. Vectors near each other form tiles that share such bounds. Only tiles whose
bounds overlap the window of scores that an anchor still looks for are scored, in whole numbers.

Anchors and vectors meet in blocks of a fixed size. From each meeting only the few best rows of every window are
passed on, to be ranked with those of the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mateflow.llm.text import scratch_path
from mateflow.llm.vector_search import usable

REFERENCES = 16
ANCHORS_AT_ONCE, VECTORS_AT_ONCE, TILE = 32_768, 16_384, 256
ANGLE_ERROR = 1e-6  # far above the rounding errors of stored angles
NONE = -(1 << 62)


def _flat(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def angles_to(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The angle of each vector to each direction; a right angle where either is zero."""
    norms = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(directions, axis=1)[None, :]
    return np.arccos(np.clip(np.divide(vectors @ directions.T, norms, out=np.zeros_like(norms), where=norms > 0), -1, 1))


def _measured(batches: Iterator[pa.RecordBatch], references: dict[int, np.ndarray], scale: int) -> Iterator[pa.RecordBatch]:
    """Vectors in whole numbers with their norms and angles."""
    for batch in batches:
        lengths = np.diff(batch.column("vector").offsets.to_numpy())
        for length in np.unique(lengths):
            part = batch.take(pa.array(np.nonzero(lengths == length)[0]))
            whole = np.floor(scale * _flat(part.column("vector"), part.num_rows).astype(np.float64))
            angles = angles_to(references[int(length)], whole)
            lists = lambda a, kind: pa.ListArray.from_arrays(np.arange(len(a) + 1, dtype=np.int32) * a.shape[1], pa.array(a.ravel(), kind))
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("label"), lists(whole, pa.int32()), pa.array(np.linalg.norm(whole, axis=1)),
                 lists(angles, pa.float32())], names=["vec_id", "label", "vector", "norm", "angles"])


def score_bounds(norms: np.ndarray, angles: np.ndarray, tile_norms: np.ndarray, tile_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest possible score of every anchor with any vector of every tile.

    ``tile_norms`` and ``tile_angles`` hold the smallest and the largest value of each tile.
    """
    nearest, furthest = np.zeros((len(norms), len(tile_norms[0]))), np.full((len(norms), len(tile_norms[0])), np.pi)
    for r in range(angles.shape[1]):
        own, (low, high) = angles[:, r, None], (a[None, :, r] for a in tile_angles)
        nearest = np.maximum(nearest, np.maximum(own - high, low - own))
        furthest = np.minimum(furthest, np.minimum(own + high, 2 * np.pi - own - low))
    top = np.cos(np.maximum(nearest - ANGLE_ERROR, 0))
    bottom = np.cos(np.minimum(furthest + ANGLE_ERROR, np.pi))
    small, large = tile_norms
    return (np.floor(norms[:, None] * bottom * np.where(bottom > 0, small, large) - 1),
            np.ceil(norms[:, None] * top * np.where(top > 0, large, small) + 1))


def _best_in_windows(anchors: pa.Table, vectors: pa.Table, k: int, least: int | None) -> pa.Table:
    """Each anchor's ``k`` best vectors of its own label or, given ``least``, of other labels for each positive.

    Those of other labels score at least ``least`` percent of the positive's score, and at most as much as it.
    """
    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    if not anchors.num_rows or not vectors.num_rows:
        return schema.empty_table()
    ids, labels, norms = (vectors.column(c).to_numpy() for c in ("vec_id", "label", "norm"))
    matrix, angles = _flat(vectors.column("vector"), len(ids)).astype(np.float64), _flat(vectors.column("angles"), len(ids)).astype(np.float64)
    # Vectors with the same nearest reference and about the same angle to it share a tile.
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
    ids, labels, norms, matrix, angles = (a[order] for a in (ids, labels, norms, matrix, angles))
    starts = np.arange(0, len(ids), TILE)
    ends_of = lambda a: (np.minimum.reduceat(a, starts), np.maximum.reduceat(a, starts))
    tile_norms, tile_angles = ends_of(norms), ends_of(angles)

    out = []
    for at in range(0, anchors.num_rows, 2048):
        part = anchors.slice(at, 2048)
        own = _flat(part.column("vector"), part.num_rows).astype(np.float64)
        if least is None:
            anchor = np.arange(part.num_rows)
            positive = score = np.zeros(len(anchor), np.int64)
            low, high = np.full(len(anchor), NONE + 1), np.full(len(anchor), -NONE)
        else:
            given = part.column("positives").combine_chunks()
            anchor = np.repeat(np.arange(part.num_rows), np.diff(given.offsets.to_numpy()))
            positive, score = (given.flatten().field(name).to_numpy() for name in ("vec_id", "score"))
            low, high = -(-least * score // 100), score
        own_ids, own_labels = part.column("vec_id").to_numpy()[anchor], part.column("label").to_numpy()[anchor]
        bounds = score_bounds(part.column("norm").to_numpy(), _flat(part.column("angles"), part.num_rows).astype(np.float64), tile_norms, tile_angles)
        lowest, highest = (b[anchor] for b in bounds)
        scores, found = np.full((len(anchor), k), NONE), np.full((len(anchor), k), -NONE)
        for tile in np.argsort(-highest.sum(axis=0)):
            rows = np.nonzero((highest[:, tile] >= np.maximum(low, scores[:, -1])) & (lowest[:, tile] <= high) & (low <= high))[0]
            span = slice(starts[tile], starts[tile] + TILE)
            used, back = np.unique(anchor[rows], return_inverse=True)
            new = (own[used] @ matrix[span].T).astype(np.int64)[back]
            fits = ((own_labels[rows, None] == labels[None, span]) == (least is None)) & (own_ids[rows, None] != ids[None, span])
            fits &= (new >= np.maximum(low[rows], scores[rows, -1])[:, None]) & (new <= high[rows, None])
            hit = fits.any(axis=1)
            rows, new = rows[hit], np.where(fits, new, NONE)[hit]
            new = np.concatenate([scores[rows], new], axis=1)
            who = np.concatenate([found[rows], np.broadcast_to(ids[span], (len(rows), len(ids[span])))], axis=1)
            best = np.lexsort((who, -new), axis=-1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(new, best, axis=1), np.take_along_axis(who, best, axis=1)
        row, place = np.nonzero(scores > NONE)
        out.append(pa.table([own_ids[row], positive[row], score[row], found[row, place], scores[row, place]], schema=schema))
    return pa.concat_tables(out)


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, n_positives: int = 5, n_negatives: int = 5, least: int = 80,
                        scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the most similar vectors of other labels that don't beat it.

    Both tables have ``vec_id``, ``vector`` and ``label``. The score of two vectors is the inner product of their
    components, each taken as ``floor(scale * x)``. An anchor's positives are the ``n_positives`` vectors of its label
    with the highest scores. Negatives score at least ``least`` percent of the positive and at most as much; the
    ``n_negatives`` highest are returned, all if there are fewer: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``. Equal scores go to the smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no part, and only vectors of the
    same length are compared. Of rows that share an id, the one with the smallest label and vector counts. A
    ValueError is raised if scores could exceed 53 bits.
    """
    spark = vectors.sparkSession
    row = F.struct(F.col("label").cast("bigint").alias("label"), "vector")
    clean = lambda df: (df.where(usable(F.col("vector")) & (F.size("vector") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
                        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*"))
    candidates = clean(vectors)
    sizes = vectors.where(usable(F.col("vector"))).agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    if sizes[0] and (scale * float(sizes[0]) + 1) ** 2 * sizes[1] >= 2 ** 53:
        raise ValueError("scores are too large for exact whole numbers; choose a smaller scale")
    by_hash = F.row_number().over(Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("vec_id"), "vec_id"))
    chosen = candidates.withColumn("_n", by_hash).where(F.col("_n") <= REFERENCES).select("vector").collect()
    references: dict[int, np.ndarray] = {}
    for length in {len(r["vector"]) for r in chosen}:
        references[length] = np.array([r["vector"] for r in chosen if len(r["vector"]) == length], np.float64)

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    measure = lambda df, purpose: stored(df.mapInArrow(
        lambda batches: _measured(batches, references, scale), "vec_id bigint, label bigint, vector array<int>, norm double, angles array<float>"), purpose)
    candidates = measure(candidates, "vectors")
    # An anchor whose length no vector has can't have a positive.
    anchors = measure(clean(anchors).where(F.size("vector").isin(list(references))), "anchors")
    anchor_blocks, vector_blocks = (max(1, math.ceil(df.count() / n)) for df, n in ((anchors, ANCHORS_AT_ONCE), (candidates, VECTORS_AT_ONCE)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = [F.size("vector").alias("length"), "anchor_block", "vector_block"]

    def best(rows: DataFrame, k: int, least: int | None) -> DataFrame:
        """The best vectors for every window of ``rows``, from all blocks."""
        a = rows.withColumn("anchor_block", block(anchor_blocks)).withColumn("vector_block", every(vector_blocks)).groupBy(*keys)
        v = candidates.withColumn("vector_block", block(vector_blocks)).withColumn("anchor_block", every(anchor_blocks)).groupBy(*keys)
        found = a.cogroup(v).applyInArrow(lambda x, y: _best_in_windows(x, y, k, least),
                                          "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint")
        ranked = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", ranked).where(F.col("rank") <= k)

    positives = best(anchors, n_positives, None).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    return best(stored(anchors.join(positives, "vec_id"), "positives"), n_negatives, least).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
