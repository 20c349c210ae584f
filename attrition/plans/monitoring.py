"""Jobs over the metric history and the alert log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import alerts as AL
from attrition.operators import monitor as M
from attrition.session import run_folder
from attrition.sources import files, tables


def _history(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_records(tables.metric_history(spark, root))


def threshold_breach(spark: SparkSession, root: str) -> DataFrame:
    return M.threshold_breach(_history(spark, root))


def relative_degradation(spark: SparkSession, root: str) -> DataFrame:
    return M.relative_degradation(_history(spark, root))


def performance_trend(spark: SparkSession, root: str) -> DataFrame:
    return M.performance_trend(_history(spark, root))


def recent_history(spark: SparkSession, root: str) -> DataFrame:
    return M.recent_history(_history(spark, root)).select(
        "model_version", "recency", "timestamp", "accuracy", "f1_score", "roc_auc", "data_size")


def create_alerts(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return M.create_alerts(M.threshold_breach(h), M.relative_degradation(h))


# ------------------------------------------------------------------ alerts

def alert_rules(spark: SparkSession, root: str) -> DataFrame:
    return AL.alert_rules(tables.alerts(spark, root)).select(
        "id", "alert_type", "severity", "source", "timestamp", "passes")


def alert_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    return AL.alert_rate_limit(AL.alert_rules(tables.alerts(spark, root))).select(
        "id", "alert_type", "source", "timestamp", "passes", "sent")


def resolve_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alert state with resolutions applied; the state table is written and read back."""
    state = AL.resolve_alerts(tables.alerts(spark, root), tables.resolutions(spark, root))
    path = os.path.join(out or run_folder(spark, "alert_state"), "state")
    files.write_table(state, path)
    return spark.read.parquet(path).select(
        "id", "alert_type", "source", "timestamp", "resolved", "resolved_at", "resolved_by", "active")


def filter_alerts(spark: SparkSession, root: str, hours: float = 24, severity: str | None = None,
                  alert_type: str | None = None) -> DataFrame:
    return AL.filter_alerts(tables.alerts(spark, root), None, hours, severity, alert_type).select(
        "id", "alert_type", "severity", "source", "timestamp", "title")


def alert_statistics(spark: SparkSession, root: str) -> DataFrame:
    state = AL.resolve_alerts(tables.alerts(spark, root), tables.resolutions(spark, root))
    return AL.alert_statistics(state)


def alert_summary(spark: SparkSession, root: str, hours_back: float = 24) -> DataFrame:
    return AL.alert_summary(tables.alerts(spark, root), None, hours_back)


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    return AL.latest_alerts(tables.alerts(spark, root)).select(
        "rank", "id", "alert_type", "severity", "source", "timestamp")


def alert_retention(spark: SparkSession, root: str, days: int = 30, out: str | None = None) -> DataFrame:
    """Rewrite the alert table with the alerts of the last ``days`` and count the rest."""
    alerts = tables.alerts(spark, root)
    kept, as_of = AL.alert_retention(alerts, None, days)
    path = os.path.join(out or run_folder(spark, "alert_retention"), "alerts")
    files.write_table(kept, path)
    n_kept = spark.read.parquet(path).count()
    total = alerts.count()
    return spark.createDataFrame([(as_of, n_kept, total - n_kept)], "as_of timestamp, kept long, removed long")
