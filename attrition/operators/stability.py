"""Do the most important features of a model agree from one registered run to the next?

A run's importances hold as it was last logged. Runs of one model name follow each other
by registration time, then id, whenever they were logged. A run without usable
importances has no place in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions import kernels as K

#: What the order of runs needs; importances stay behind until two runs are compared.
PLACE = ["model_name", "registered_at", "model_id"]


def usable(importances: str | Column) -> Column:
    """(name, value) of each importance that is neither NULL nor NaN, by name; NULL when there are none."""
    entries = F.array_sort(F.map_entries(importances))
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & ~F.isnan(e["value"]))
    return F.when(F.size(kept) > 0, kept)


def latest_logged(runs: DataFrame) -> DataFrame:
    """One row per ``model_id`` as last logged, with ``usable`` importances; rows without an id are left out."""
    row = F.struct("logged_at", "model_name", "registered_at", usable("importances").alias("usable"))
    return runs.where("model_id IS NOT NULL").groupBy("model_id").agg(F.max(row).alias("_last")).select("model_id", "_last.*")


def previous_runs(runs: DataFrame) -> DataFrame:
    """(model_id, previous_model_id) for each run but the first of its name.

    Only names, times and ids are sorted, and a name that most runs share is spread over
    all tasks.
    """
    placed = runs.select(F.struct("model_name").alias("_name"), F.struct(*PLACE[1:]).alias("_place"))
    ordered = K.running_totals(placed, ["_name"], ["_place"], [], neighbours=True)
    return ordered.where("prev_value IS NOT NULL").select("_place.model_id", F.col("prev_value.model_id").alias("previous_model_id"))


def _pearson(x: str, y: str) -> Column:
    """Correlation of two arrays of equal length; NULL when either has a single value throughout."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, v: s + v)
    squares = lambda a, b: total(F.zip_with(a, b, lambda p, q: p * q))
    r = squares(x, y) / F.sqrt(squares(x, x) * squares(y, y))
    varied = (F.size(F.array_distinct(x)) > 1) & (F.size(F.array_distinct(y)) > 1)
    return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def compare_runs(pairs: DataFrame, runs: DataFrame, top: int = 10, limit: float = 0.8) -> DataFrame:
    """Add ``n_features``, ``correlation`` and ``stable`` to pairs (model_id, previous_model_id).

    All features among either run's ``top`` largest importances count (ties to the smaller
    name), with 0 where a run lacks one. Values are taken relative to the run's largest, so
    shares and split counts compare alike.
    """
    held = runs.select("model_id", "usable")
    both = pairs.join(held.withColumnRenamed("usable", "_a"), "model_id") \
        .join(held.select(F.col("model_id").alias("previous_model_id"), F.col("usable").alias("_b")), "previous_model_id")

    def leading(entries: str) -> Column:
        ranked = F.array_sort(F.transform(entries, lambda e: F.struct((-e["value"]).alias("less"), e["key"].alias("key"))))
        return F.transform(F.slice(ranked, 1, top), lambda e: e["key"])

    def values(entries: str) -> Column:
        by_name = F.map_from_entries(entries)
        largest = F.array_max(F.transform(entries, lambda e: F.abs(e["value"])))
        return F.transform("_names", lambda n: F.coalesce(F.element_at(by_name, n), F.lit(0.0)) / F.when(largest > 0, largest).otherwise(1.0))

    def centred(column: str) -> Column:
        mean = F.aggregate(column, F.lit(0.0), lambda s, v: s + v) / F.size(column)
        # Equal values stay exactly equal: each differs from the mean by the same amount.
        return F.transform(F.arrays_zip(F.col(column).alias("v"), F.array_repeat(mean, F.size(column)).alias("m")), lambda e: e["v"] - e["m"])

    named = both.withColumn("_names", F.array_union(leading("_a"), leading("_b")))
    vectors = named.withColumns({"_x": values("_a"), "_y": values("_b")}).withColumns({"_x": centred("_x"), "_y": centred("_y")})
    scored = vectors.withColumn("correlation", _pearson("_x", "_y"))
    return scored.select(*pairs.columns, F.size("_names").alias("n_features"), "correlation",
                         F.coalesce(F.col("correlation") >= limit, F.lit(False)).alias("stable"))


def importance_stability(runs: DataFrame, top: int = 10, limit: float = 0.8) -> DataFrame:
    """Each run of ``runs`` but the first of its name, compared with the run just before it."""
    held = latest_logged(runs).where("usable IS NOT NULL").persist()
    compared = compare_runs(previous_runs(held), held, top, limit)
    return compared.join(held.select("model_id", "model_name"), "model_id") \
        .select("model_name", "model_id", "previous_model_id", "n_features", "correlation", "stable")
