"""Clusters of vectors around integer centroids (Lloyd's algorithm), in JVM expressions only.

Components become integers, so sums and distances are exact and do not depend on
how rows are spread over tasks. Centroids are literals of the plan: each pass is
one scan that picks the nearest centroid and, to move the centroids, one sum for
each component, added up before the shuffle. Only one row per cluster reaches the
driver. A cluster that holds most vectors costs no more than others.

Vectors of another length, or with a null, NaN or infinite component, belong to no
cluster and are left out. Repeated vectors all count. An empty table gives an empty
result. Scaled components must stay below 2**27 in size; sums beyond 64 bits raise
an arithmetic error.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import reliable


def literal(value: list, type_name: str) -> Column:
    """A nested list as one constant of the plan."""
    return F.from_json(F.lit(json.dumps(value)), type_name)


def integer_vectors(df: DataFrame, size: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of every component, for vectors of ``size`` finite components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where((F.size(vector) == size) & finite).select(
        F.col(id_col).alias("vec_id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """A struct of the squared ``distance`` to the nearest centroid and its number, ``cluster``; the smaller number wins ties."""
    def distance(centroid: Column) -> Column:
        return F.aggregate(F.zip_with(vector, centroid, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda a, b: a + b)

    return F.array_min(F.transform(literal(centroids, "array<array<bigint>>"), lambda centroid, number: F.struct(
        distance(centroid).alias("distance"), number.alias("cluster"))))


def fit_centroids(vectors: DataFrame, clusters: int, rounds: int, seed: int = 1) -> list[list[int]]:
    """Centroids after ``rounds`` moves. They start at the vectors whose seeded id has the smallest SHA-256.

    Each centroid moves to the floor of the mean of its vectors; one without vectors stays.
    With fewer vectors than ``clusters``, each vector starts a centroid.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(row.vector) for row in vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()]
    for _ in range(rounds if centroids else 0):
        placed = vectors.select(nearest(F.col("vector"), centroids)["cluster"].alias("cluster"), "vector")
        sums = placed.groupBy("cluster").agg(
            F.count("*").alias("rows"), *[F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(len(centroids[0]))])
        for cluster, rows, *total in sums.collect():
            centroids[cluster] = [t // rows for t in total]
    return centroids


def assign(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, and the distances summed over the cluster and over all vectors."""
    placed = reliable(vectors.select("vec_id", nearest(F.col("vector"), centroids).alias("place")).select(
        "vec_id", F.col("place.cluster").alias("cluster"), F.col("place.distance").alias("distance")))
    inertia = [0] * len(centroids)
    for cluster, total in placed.groupBy("cluster").agg(F.sum("distance")).collect():
        inertia[cluster] = total
    return placed.select("*", literal(inertia, "array<bigint>")[F.col("cluster")].alias("cluster_inertia"),
                         F.lit(sum(inertia)).cast("long").alias("inertia"))
