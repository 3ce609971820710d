"""Clustering in column blocks against the plain method."""

from __future__ import annotations

import numpy as np
import pytest

from adtide.llm import sharded_kmeans


def plain(x: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for turn in range(rounds + 1):
        distances = np.array([[sum(int(d) ** 2 for d in v - c) for c in centroids] for v in x])
        nearest = distances.argmin(1)
        if turn < rounds:
            centroids = np.array([x[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else old for c, old in enumerate(centroids)])
    return nearest, distances.min(1), centroids


@pytest.mark.parametrize("block_columns", [1, 3, 8, 32])
def test_blocks_give_the_plain_result(spark, block_columns, monkeypatch):
    monkeypatch.setattr(sharded_kmeans, "CHUNK", 7)
    rng = np.random.default_rng(3)
    x = rng.integers(-5, 6, (120, 8))
    x[:40] *= 30_000
    x[40:50] = x[40]
    # The last two starting points are equal, so one of them never gets a vector.
    start = np.vstack([x[[0, 41, 60, 80, 100]], x[100:101]])
    rows = spark.createDataFrame([(i if i else None, v.tolist(), "clash") for i, v in enumerate(x)], "vec_id long, vector array<long>, cluster string").repartition(3)
    found, ends = sharded_kmeans.cluster_vectors(rows, start, 3, block_columns=block_columns)
    nearest, distance, centroids = plain(x, start, 3)
    assert (ends == centroids).all()
    assert {r.id or 0: (r.cluster, r.distance) for r in found.collect()} == {i: (c, d) for i, (c, d) in enumerate(zip(nearest.tolist(), distance.tolist()))}


def test_no_vectors_and_too_large_ones(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    found, ends = sharded_kmeans.cluster_vectors(none, np.empty((0, 4), np.int64), 2)
    assert found.count() == 0 and ends.shape == (0, 4)
    large = spark.createDataFrame([(1, [1 << 40, 0])], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="too large"):
        sharded_kmeans.cluster_vectors(large, np.zeros((1, 2), np.int64), 1)
