"""Hard negatives against a plain comparison of all pairs."""

import math
import random

import numpy as np
import pytest

from mateflow.llm import hard_negatives

SCHEMA = "vec_id long, vector array<float>, label int, norm string, angles int"


def plain_negatives(anchors, rows, k=5, least=80):
    good = {i: (label, [math.floor(256 * np.float64(np.float32(x))) for x in v]) for i, v, label in rows
            if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in anchors:
        if a not in good:
            continue
        label, vector = good[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i) for i, (_, v) in good.items() if i != a and len(v) == len(vector))
        for positive, p in [(-s, i) for s, i in scores if good[i][0] == label][:k]:
            fits = [(-s, i) for s, i in scores if good[i][0] != label and least * positive <= 100 * -s <= 100 * positive][:k]
            out += [(a, p, rank, i, positive, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize(("tile", "anchors_at_once", "vectors_at_once"), [(256, 32_768, 16_384), (4, 7, 50)])
def test_equals_plain_comparison(spark, monkeypatch, tile, anchors_at_once, vectors_at_once):
    """Also with many blocks and tiles; vectors lie in clusters, so that most tiles can be left out."""
    for name, value in (("TILE", tile), ("ANCHORS_AT_ONCE", anchors_at_once), ("VECTORS_AT_ONCE", vectors_at_once)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(2)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centers)], rng.randrange(3)) for i in range(250)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(30)]  # ties
    rows += [(2000, None, 1), (2001, [], 1), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2003, [math.nan] * 6, 2), (2004, [math.inf] * 6, 2),
             (2005, [1.0] * 6, None), (2006, [0.0] * 6, 1), (2007, [1.0, 2.0], 0), (2008, [1.0, 1.0], 0), (2009, [1.0, 1.5], 1)]
    frame = spark.createDataFrame([(*r, "extra", 1) for r in rows + rows[:5]], SCHEMA).repartition(3)
    anchors = [*range(0, 250, 10), 1000, *range(2000, 2010)]
    got = hard_negatives.mine_hard_negatives(frame.where(frame.vec_id.isin(anchors)), frame).collect()
    expected = plain_negatives(anchors, rows)
    assert sorted(map(tuple, got)) == expected and len(expected) > 300


def test_bounds_hold_and_leave_out_tiles():
    rng = np.random.default_rng(1)
    directions, centers = rng.normal(size=(16, 8)), rng.normal(size=(16, 8)) * 300
    vectors = np.floor(centers.repeat(10, axis=0) + rng.normal(size=(160, 8)) * 20)
    vectors[0] = 0
    angles, norms = hard_negatives.angles_to(directions, vectors), np.linalg.norm(vectors, axis=1)
    tiles = angles.reshape(16, 10, 16)
    low, high = hard_negatives.score_bounds(norms, angles, (norms.reshape(16, 10).min(1), norms.reshape(16, 10).max(1)), (tiles.min(1), tiles.max(1)))
    scores = (vectors @ vectors.T).reshape(160, 16, 10)
    assert (low[:, :, None] <= scores).all() and (scores <= high[:, :, None]).all()
    assert (high < 0.8 * norms[:, None] ** 2).mean() > 0.3


def test_empty_and_too_large(spark):
    frame = spark.createDataFrame([(1, [1e9], 1, "", 1)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), frame.limit(0)).collect() == []
    with pytest.raises(ValueError, match="smaller scale"):
        hard_negatives.mine_hard_negatives(frame, frame)
