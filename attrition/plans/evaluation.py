"""Evaluation of the serving models on their logged scores and late outcomes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import spec
from attrition.functions import columns as C
from attrition.operators import alerts as AL
from attrition.operators import drift as D
from attrition.operators import evaluate as E
from attrition.operators import monitor as M
from attrition.operators import scoring as SC
from attrition.session import dataset_tag, workspace
from attrition.sources import history, tables
from attrition.sources.files import exists

BY_MODEL = ["model_id"]


def latest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return SC.latest_outcomes(tables.outcomes(spark, root))


def scored_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return SC.scored_outcomes(tables.predictions(spark, root), tables.outcomes(spark, root)) \
        .drop("score_0")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return SC.scored_outcomes(tables.predictions(spark, root), tables.outcomes(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return E.confusion_matrix(_scored(spark, root), BY_MODEL)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.classification_metrics(_scored(spark, root), BY_MODEL)


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return E.class_report(_scored(spark, root), BY_MODEL)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return E.roc_auc(_scored(spark, root), BY_MODEL)


def roc_auc_ovr(spark: SparkSession, root: str) -> DataFrame:
    return E.roc_auc_ovr(_scored(spark, root), BY_MODEL)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return E.roc_curve(_scored(spark, root), BY_MODEL)


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return E.pr_curve(_scored(spark, root), BY_MODEL)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return E.quality_gate(E.classification_metrics(_scored(spark, root), BY_MODEL), BY_MODEL)


def composite_rank(spark: SparkSession, root: str) -> DataFrame:
    return E.composite_rank(E.classification_metrics(_scored(spark, root), BY_MODEL))


def performance_by_period(spark: SparkSession, root: str, period: str = "1 day") -> DataFrame:
    """Five metrics and the labelled size per serving model and tumbling UTC window."""
    return period_metrics(_scored(spark, root), period)


def period_metrics(scored: DataFrame, period: str = "1 day") -> DataFrame:
    scored = scored.withColumn("window_start", F.window("scored_at", period).start)
    return E.classification_metrics(scored, BY_MODEL + ["window_start"]).withColumnRenamed("n", "data_size") \
        .select("model_id", "window_start", "data_size", *spec.METRICS)


def drift_target(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the label and the prediction between the first and last month of labelled scores."""
    scored = _scored(spark, root).withColumn("_month", C.month_start("scored_at"))
    span = scored.agg(F.min("_month").alias("a"), F.max("_month").alias("b")).first()
    cols = scored.select("_month", F.col("label").cast("string").alias("label"),
                         F.col("prediction").cast("string").alias("prediction"))
    base = cols.where(F.col("_month") == F.lit(span["a"]))
    cur = cols.where(F.col("_month") == F.lit(span["b"]))
    kinds = {"label": "categorical", "prediction": "categorical"}
    distinct = {r["column"]: r["d"] for r in D.K.frequencies(base, ["label", "prediction"])
                .groupBy("column").agg(F.count(F.lit(1)).alias("d")).collect()}
    d = D.DriftFrame(base, cur, kinds=kinds, distinct=distinct)
    return D.drift_table(d).select("column", "test", "score", "threshold", "drifted")


# ------------------------------------------------------------------ prediction log

def risk_labels(spark: SparkSession, root: str) -> DataFrame:
    return SC.risk_labels(tables.predictions(spark, root))


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    return SC.prediction_summary(tables.predictions(spark, root))


def rate_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return SC.rate_anomaly(SC.prediction_summary(tables.predictions(spark, root)))


def low_confidence(spark: SparkSession, root: str) -> DataFrame:
    return SC.low_confidence(tables.predictions(spark, root))


# ------------------------------------------------------------------ monitoring cycle

def monitor_performance_cycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily metrics per serving model, threshold and degradation findings, and rate-limited alerts.

    ``out`` holds lasting tables, by default one set for each input folder: the
    daily metrics and the decided alerts. A repeated cycle replaces the days that
    it covers. Earlier days serve as baselines, and alerts sent for them count
    for the rate limit.
    """
    out = out or workspace(spark, "monitoring", dataset_tag(root), "performance")
    run, metrics_at, alerts_at = history.new_run(), os.path.join(out, "metric_history"), os.path.join(out, "alerts")
    day = ["model_version", "timestamp"]
    earlier = None
    if exists(spark, alerts_at):
        runs = history.newest_runs(spark.read.parquet(metrics_at), day).withColumnsRenamed({"model_version": "model_id", "timestamp": "window_start"})
        earlier = history.of_runs(spark.read.parquet(alerts_at), runs).where("sent").drop("run", "passes", "sent")
    daily = performance_by_period(spark, root)
    history.append_run(daily.select(F.col("model_id").alias("model_version"), F.col("window_start").alias("timestamp"),
                                    *spec.METRICS, "data_size"), metrics_at, run)
    known = spark.read.parquet(metrics_at)
    today = known.where(F.col("run") == run).select(*day)
    record = history.of_runs(known, history.newest_runs(known, day)).drop("run")
    breaches = M.threshold_breach(record).join(today, day, "left_semi")
    drops = M.relative_degradation(record).join(today, day, "left_semi")
    alerts = M.create_alerts(breaches, drops)
    day_end = F.col("timestamp") + F.expr("INTERVAL 1 DAY")
    staged = alerts.select(
        F.col("alert_id").alias("id"), "alert_type", "severity", "title", "message",
        day_end.alias("timestamp"), "source", F.col("model_version").alias("model_id"),
        F.col("timestamp").alias("window_start"), "metric_name", "finding")
    if earlier is not None:
        covered = today.select(F.col("model_version").alias("model_id"), F.col("timestamp").alias("window_start"))
        staged = staged.unionByName(earlier.join(covered, ["model_id", "window_start"], "left_anti"))
    decided = AL.alert_rate_limit(AL.alert_rules(staged, "MEDIUM", distinct=False), limits={"MODEL_DEGRADATION": 60})
    covered = today.select(F.col("model_version").alias("model_id"), F.col("timestamp").alias("window_start"))
    history.append_run(decided.join(covered, ["model_id", "window_start"], "left_semi"), alerts_at, run)
    decided = spark.read.parquet(alerts_at).where(F.col("run") == run)
    values = breaches.select(F.col("model_version").alias("model_id"), F.col("timestamp").alias("window_start"),
                             "metric_name", F.lit("THRESHOLD_BREACH").alias("finding"), "current_value",
                             "threshold_value") \
        .unionByName(drops.select(F.col("model_version").alias("model_id"), F.col("timestamp").alias("window_start"),
                                  "metric_name", F.lit("PERFORMANCE_DEGRADATION").alias("finding"), "current_value",
                                  F.col("baseline_value").alias("threshold_value")))
    return values.join(decided.select("model_id", "window_start", "metric_name", "finding", "severity", "sent"),
                       ["model_id", "window_start", "metric_name", "finding"]) \
        .select("model_id", "window_start", "finding", "metric_name", "current_value", "threshold_value",
                "severity", "sent")
