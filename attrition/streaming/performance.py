"""Streaming daily performance of serving models from predictions and late outcomes.

Predictions and outcome reports arrive in any order. The state consists of counts
that add up: how many predictions of a customer wait for the outcome of a month, and
how many of a model and day have each label, prediction and score. A report that
changes a customer's label takes that customer's predictions out of the old counts and
adds them to the new ones. Each batch appends its changes and never reads a raw
prediction again; days whose counts changed get new figures.

All tables are partitioned by month and batch. A batch reads only what earlier batches
wrote, so one that is replayed after a failure replaces its own changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition import spec
from attrition.functions import columns as C
from attrition.operators import evaluate as E
from attrition.operators import monitor as M
from attrition.operators import scoring as SC
from attrition.sources.tables import OUTCOME_SCHEMA, PREDICTION_SCHEMA
from attrition.streaming.common import file_stream, overwrite_partitions, read_or_empty, write_batch

CUSTOMER = ["customer_id", "period_start"]
SCORED = ["model_id", "window_start", "prediction", "score"]
_PART = "month string, batch_id long"
_SCORED = "model_id string, window_start timestamp, prediction int, score double"
STATE = {
    "seen": f"prediction_id long, {_PART}",
    "waiting": f"customer_id string, period_start timestamp, {_SCORED}, n long, {_PART}",
    "labels": f"customer_id string, period_start timestamp, newest struct<reported_at: timestamp, outcome_id: long, label: int>, {_PART}",
    "counts": f"{_SCORED}, label int, n long, {_PART}",
}
RESULT_SCHEMA = ("model_id string, window_start timestamp, data_size long, accuracy double, precision double, "
                 "recall double, f1_score double, roc_auc double")


class State:
    """The tables under ``out`` as they were before batch ``batch_id``."""

    def __init__(self, spark: SparkSession, out: str, batch_id: int):
        self.spark, self.out, self.batch_id = spark, out, batch_id

    def read(self, name: str, months: list[str]) -> DataFrame:
        return self.rows(name, months).where(F.col("batch_id") < self.batch_id).drop("month", "batch_id")

    def rows(self, name: str, months: list[str]) -> DataFrame:
        return read_or_empty(self.spark, os.path.join(self.out, name), STATE[name]).where(F.col("month").isin(months))

    def append(self, name: str, rows: DataFrame, at: str) -> None:
        write_batch(rows.withColumn("month", F.date_format(at, "yyyy-MM")), os.path.join(self.out, name), self.batch_id, ["month"])


def apply_batch(state: State, predictions: DataFrame, outcomes: DataFrame) -> None:
    """Add new predictions and outcome reports to the state and renew the figures of the days that they change."""
    slim = SC.distinct_predictions(predictions).select(
        "prediction_id", F.upper(C.strip("customerID")).alias("customer_id"), C.month_start("scored_at").alias("period_start"),
        "model_id", C.day_start("scored_at").alias("window_start"), "prediction", F.col("probability_class_1").alias("score"))
    reports = SC.newest_reports(outcomes).drop("n_reports")
    months = sorted(r.month for r in slim.select("period_start").union(reports.select("period_start"))
                    .select(F.date_format("period_start", "yyyy-MM").alias("month")).distinct().collect())
    if not months:
        return
    new = slim.join(state.read("seen", months), "prediction_id", "left_anti").persist()
    state.append("seen", new.select("prediction_id", "period_start"), "period_start")
    arrived = new.groupBy(*CUSTOMER, *SCORED).agg(F.count(F.lit(1)).alias("n"))

    known = state.read("labels", months).groupBy(*CUSTOMER).agg(F.max("newest").alias("known"))
    changed = reports.join(known, CUSTOMER, "left").where("known IS NULL OR newest > known").persist()
    state.append("labels", changed.select(*CUSTOMER, "newest"), "period_start")
    # Labels after this batch for what arrived; for what waited, the old label goes and the new one comes.
    labels = known.select(*CUSTOMER, F.col("known").alias("newest")).unionByName(reports).groupBy(*CUSTOMER).agg(F.max("newest").alias("newest"))
    added = arrived.join(labels, CUSTOMER).select(*SCORED, F.col("newest.label").alias("label"), "n")
    moved = changed.select(*CUSTOMER, F.col("known.label").alias("old"), F.col("newest.label").alias("label")).where("old IS NULL OR old != label")
    waited = state.read("waiting", months).join(moved, CUSTOMER)
    changes = added.unionByName(waited.select(*SCORED, "label", "n")) \
        .unionByName(waited.where("old IS NOT NULL").select(*SCORED, F.col("old").alias("label"), (-F.col("n")).alias("n")))
    state.append("counts", changes.groupBy(*SCORED, "label").agg(F.sum("n").alias("n")).where("n != 0"), "window_start")
    state.append("waiting", arrived, "period_start")
    new.unpersist()
    changed.unpersist()
    renew_days(state, months)


def renew_days(state: State, months: list[str]) -> None:
    """New figures and findings for the days whose counts this batch changed."""
    counts = state.rows("counts", months).where(F.col("batch_id") <= state.batch_id)
    days = [r.window_start for r in counts.where(F.col("batch_id") == state.batch_id).select("window_start").distinct().collect()]
    if not days:
        return
    merged = counts.where(F.col("window_start").isin(days)).groupBy(*SCORED, "label").agg(F.sum("n").alias("n")).where("n > 0")
    rows = E.metrics_of_counts(merged, ["model_id", "window_start"]).withColumnRenamed("n", "data_size")
    overwrite_partitions(rows.withColumn("day", F.date_format("window_start", "yyyy-MM-dd")), os.path.join(state.out, "result"), ["day"])
    record = read_performance(state.spark, state.out).withColumnsRenamed({"model_id": "model_version", "window_start": "timestamp"})
    findings = M.create_alerts(M.threshold_breach(record), M.relative_degradation(record)).where(F.col("timestamp").isin(days))
    write_batch(findings, os.path.join(state.out, "alerts"), state.batch_id)


def start_performance(spark: SparkSession, predictions: str, outcomes: str, checkpoint: str, out: str, max_files: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Follow the files that arrive in two folders and keep the daily performance under ``out`` current."""
    of = lambda name, schema, path: file_stream(spark, path, schema, max_files).select(F.struct(*schema.names).alias(name))
    rows = of("scored", PREDICTION_SCHEMA, predictions).unionByName(of("reported", OUTCOME_SCHEMA, outcomes), allowMissingColumns=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        apply_batch(State(batch.sparkSession, out, batch_id), held.where("scored IS NOT NULL").select("scored.*"),
                    held.where("reported IS NOT NULL").select("reported.*"))
        held.unpersist()

    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_performance(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(out, "result"), RESULT_SCHEMA).select("model_id", "window_start", "data_size", *spec.METRICS)
