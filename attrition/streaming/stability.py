"""Streaming check that successive registered runs agree on their important features.

The state is two tables that only grow: the runs as logged, and the comparisons made.
After each batch the order of all runs is found anew from their names, times and ids, and
only pairs that are new, or of which a run was logged again, are compared. So a run that
arrives late takes its place, and the run after it is compared with it from then on.

A batch reads only what earlier batches wrote, so one that is replayed after a failure
replaces its own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition.operators import stability as S
from attrition.sources.tables import IMPORTANCE_SCHEMA
from attrition.streaming.common import file_stream, read_or_empty, write_batch

RUNS = ("model_id string, logged_at timestamp, model_name string, registered_at timestamp, "
        "usable array<struct<key: string, value: double>>, batch_id long")
#: ``run_version`` and ``previous_version`` tell by which importances two runs were compared.
COMPARED = ("model_id string, previous_model_id string, run_version long, previous_version long, model_name string, "
            "n_features int, correlation double, stable boolean, batch_id long")


def newest(rows: DataFrame, order: str) -> DataFrame:
    """The row of each ``model_id`` that is last by ``order``."""
    others = [c for c in rows.columns if c not in ("model_id", order)]
    return rows.groupBy("model_id").agg(F.max(F.struct(order, *others)).alias("_last")).select("model_id", "_last.*")


def apply_batch(spark: SparkSession, logged: DataFrame, out: str, batch_id: int) -> None:
    """Add the runs of one batch and renew the comparisons that they change."""
    earlier = lambda name, schema: read_or_empty(spark, os.path.join(out, name), schema).where(F.col("batch_id") < batch_id)
    write_batch(S.latest_logged(logged), os.path.join(out, "runs"), batch_id)
    seen = read_or_empty(spark, os.path.join(out, "runs"), RUNS).where(F.col("batch_id") <= batch_id).drop("batch_id")
    runs = newest(seen, "logged_at").withColumn("version", F.xxhash64("logged_at", "model_name", "registered_at", "usable")).persist()

    ordered = S.previous_runs(runs.where("usable IS NOT NULL"))
    version = lambda key, name: runs.select(F.col("model_id").alias(key), F.col("version").alias(name))
    # A run that is first, or has nothing left to compare, has no previous run.
    wanted = runs.select("model_id", "model_name").join(ordered, "model_id", "left") \
        .join(version("model_id", "run_version"), "model_id").join(version("previous_model_id", "previous_version"), "previous_model_id", "left")
    pair = ["previous_model_id", "run_version", "previous_version"]
    known = newest(earlier("compared", COMPARED), "batch_id").select("model_id", F.struct(*pair).alias("_known"))
    changed = wanted.join(known, "model_id", "left").where(~F.struct(*pair).eqNullSafe(F.col("_known"))).drop("_known").persist()
    scores = S.compare_runs(changed.where("previous_model_id IS NOT NULL").select("model_id", "previous_model_id"), runs).drop("previous_model_id")
    write_batch(changed.join(scores, "model_id", "left"), os.path.join(out, "compared"), batch_id)
    changed.unpersist()
    runs.unpersist()


def start_stability(spark: SparkSession, source: str, checkpoint: str, out: str, max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Follow the importances that arrive in ``source`` and keep the comparisons under ``out`` current."""
    writer = file_stream(spark, source, IMPORTANCE_SCHEMA, max_files).writeStream \
        .foreachBatch(lambda batch, batch_id: apply_batch(batch.sparkSession, batch, out, batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stability(spark: SparkSession, out: str) -> DataFrame:
    """The comparisons that hold now."""
    return newest(read_or_empty(spark, os.path.join(out, "compared"), COMPARED), "batch_id").where("previous_model_id IS NOT NULL") \
        .select("model_name", "model_id", "previous_model_id", "n_features", "correlation", "stable")
