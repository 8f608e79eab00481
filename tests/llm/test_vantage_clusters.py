"""k-means over a vantage-point tree against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from quarry.llm import vantage_clusters

SHAPE = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, k, rounds, dims):
    kept = [(r[0], [math.floor(256 * x) for x in np.array(r[1], np.float32).astype(float)]) for r in rows
            if r[1] is not None and len(r[1]) == dims and all(x is not None and math.isfinite(x) for x in r[1])]
    centroids = [v for _, _, v in sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v, v) for i, v in kept)[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        for i, own in groups.items():
            centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *place(v)) for i, v in kept]
    return sorted((i, c, d, sum(e for _, e, o in found if o == c), sum(e for _, e, _ in found),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    coarse = [(i, [rng.randint(-2, 2) / 256 for _ in range(4)], 1, "x") for i in range(150)]  # many ties
    fine = [(i, [rng.gauss(0, 1) for _ in range(4)], None, None) for i in range(150, 400)]
    odd = [(900, None, 1, ""), (901, [1.0] * 3, 1, ""), (902, [None, 1.0, 1.0, 1.0], 1, ""),
           (903, [float("nan")] * 4, 1, ""), (904, [float("inf"), 0.0, 0.0, 0.0], 1, ""), (905, [], 1, "")]
    return coarse + fine + odd + fine[:5]


@pytest.mark.parametrize("k", [1, 7, 40, 1000])
def test_clusters_match_plain_k_means(spark, rows, k):
    got = vantage_clusters.clustered(spark.createDataFrame(rows, SHAPE), clusters=k, rounds=3, dimensions=4)
    assert sorted(tuple(r)[:6] for r in got.collect()) == plain_clusters(rows, k, 3, 4)


def test_tree_search_finds_the_first_nearest_centroid():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-3, 4, (60, 3)).astype(float)
    vectors = rng.integers(-4, 5, (500, 3)).astype(float)
    who, best = vantage_clusters.nearest(vectors, centroids, vantage_clusters.vantage_tree(centroids))
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (who == every.argmin(1)).all() and (best == every.min(1)).all()


def test_no_usable_vector(spark, rows):
    assert vantage_clusters.clustered(spark.createDataFrame(rows[:0], SHAPE), dimensions=4).count() == 0
    assert vantage_clusters.clustered(spark.createDataFrame(rows, SHAPE), dimensions=9).count() == 0
