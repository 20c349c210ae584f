"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import reliable


#: Links that one task joins by itself: 16 MB. More go through rounds of joins.
SMALL_GRAPH = 1_000_000


def small_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a bounded number of links."""
    pairs = [np.stack([np.asarray(b["a"]), np.asarray(b["b"])]) for b in batches]
    if not pairs:
        return
    nodes, at = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    parent = list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in at.reshape(2, -1).T.tolist():
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_pydict({"node": nodes, "component": nodes[[root(i) for i in range(len(nodes))]]})


def connected_components(links: DataFrame, small: int = SMALL_GRAPH) -> DataFrame:
    """Rows (node, component) from links (a, b); the smallest node names the component.

    At most ``small`` links are joined in one task. Beyond that, each round
    gives every node, and the node that names its component, the smallest label
    among its neighbours and then the label of that label, so the rounds grow with the logarithm of the longest way. Minima are taken
    before the shuffle, so a node with many links costs one row per task.
    """
    links = reliable(links.where("a != b").select("a", "b"))
    if links.count() <= small:
        return reliable(links.coalesce(1).mapInArrow(small_components, "node long, component long"))
    both = reliable(links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = reliable(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")))
    while True:
        other = F.col("component").alias("other")
        seen = both.join(labels.select(F.col("node").alias("b"), other), "b").groupBy("a").agg(F.min("other").alias("other")).withColumnRenamed("a", "node")
        # A smaller label also goes to the node that names the component so far, and so to all of it.
        named = labels.join(seen, "node").select("component", "other").groupBy(F.col("component").alias("node")).agg(F.min("other").alias("other"))
        near = seen.union(named).groupBy("node").agg(F.min("other").alias("other"))
        better = labels.join(near, "node").select("node", F.least("component", "other").alias("component"), F.col("component").alias("before"))
        jump = better.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = reliable(better.join(jump, "component").select("node", F.col("further").alias("component"), "before"))
        labels = new.select("node", "component")
        if new.where("component != before").isEmpty():
            return labels
