"""Clusters of vectors against plain Python, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from streamtally.llm.centroid_clusters import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def clusters(rows, k, rounds, size, scale):
    vectors = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
               if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(vectors, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:k]]
    best = lambda v: min((sum((x - y)**2 for x, y in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in vectors:
            members.setdefault(best(v)[1], []).append(v)
        for j, own in members.items():
            centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, *best(v)[::-1]) for i, v in vectors), centroids


@pytest.mark.parametrize("k, scale", [(5, 4), (1, 64), (400, 64)])
def test_same_clusters_as_plain_python(spark, k, scale):
    pick = random.Random(1)
    rows = [(i, [pick.choice([-1.5, -0.25, 0.0, 0.25, pick.random()]) for _ in range(3)]) for i in range(300)]
    rows += [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]),
             (904, [float("inf"), 0.0, 0.0]), (905, []), (7, rows[7][1])] + [(i, [0.5, 0.5, 0.5]) for i in range(1000, 1200)]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    found, centroids = cluster_vectors(vectors, k, 3, 3, scale)
    expected = clusters(rows, k, 3, 3, scale)
    assert (sorted(map(tuple, found.collect())), centroids.tolist()) == expected


def test_ties_go_to_the_smaller_number():
    assert nearest(np.array([[0, 0], [3, 0], [0, 9]]), np.array([[2, 0], [-2, 0], [2, 0], [0, 9]])).tolist() == [0, 0, 3]


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_huge_components_are_refused(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(spark.createDataFrame([(1, [1e30], "", "")], SCHEMA), size=1)
