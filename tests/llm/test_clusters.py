"""Vector clusters against plain Python on small random vectors."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from attrition.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, vector string"


def expected(rows: list[tuple], k: int, rounds: int) -> dict[int, tuple[int, int]]:
    kept = {i: [math.floor(8 * x) for x in v] for i, v, _ in rows
            if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    place = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members: dict[int, list] = {}
        for v in kept.values():
            members.setdefault(place(v)[1], []).append(v)
        for n, vectors in members.items():
            centroids[n] = [sum(c) // len(vectors) for c in zip(*vectors)]
    return {i: place(v) for i, v in kept.items()}


def test_clusters_equal_plain_python(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.5, 0.25, 2.0]) + draw.randrange(-8, 8) / 64 for _ in range(3)], "clash") for i in range(120)]
    rows += [(i + 500, [0.5, 0.5, -0.5], "repeated") for i in range(60)]
    rows += [(900, None, ""), (901, [], ""), (902, [1.0, 2.0], ""), (903, [1.0, None, 2.0], ""),
             (904, [1.0, float("nan"), 2.0], ""), (905, [1.0, float("inf"), 2.0], ""), (906, [1.0, 2.0, float("-inf")], "")]
    vectors = clusters.integer_vectors(spark.createDataFrame(rows, SCHEMA), size=3, scale=8)
    got = clusters.assign(vectors, clusters.fit_centroids(vectors, clusters=7, rounds=3)).collect()
    wanted = expected(rows, 7, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == wanted
    for r in got:
        assert r.cluster_inertia == sum(d for d, c in wanted.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in wanted.values())


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (3, [5.0, 5.0], "")], SCHEMA)
    vectors = clusters.integer_vectors(rows, size=2, scale=1)
    found = clusters.assign(vectors, clusters.fit_centroids(vectors, clusters=16, rounds=2)).collect()
    assert {r.vec_id for r in found} == {1, 2, 3} and all(r.distance == 0 for r in found)
    none = vectors.where(F.lit(False))
    assert clusters.assign(none, clusters.fit_centroids(none, clusters=4, rounds=2)).count() == 0
