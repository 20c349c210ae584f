"""Drift jobs: the earliest extract is the baseline, later extracts are compared with it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import spec
from attrition.operators import alerts as AL
from attrition.operators import drift as D
from attrition.plans.extracts import earliest_snapshot, ingest_rows, latest_snapshot
from attrition.session import dataset_tag, workspace
from attrition.sources import history
from attrition.sources.files import exists


def _pair(spark: SparkSession, root: str, by_snapshot: bool = False) -> D.DriftFrame:
    rows = ingest_rows(spark, root)
    first = earliest_snapshot(rows)
    baseline = rows.where(F.col(spec.SNAPSHOT) == F.lit(first))
    if by_snapshot:
        current = rows.where(F.col(spec.SNAPSHOT) > F.lit(first))
        return D.DriftFrame(baseline, current, by=[spec.SNAPSHOT])
    current = rows.where(F.col(spec.SNAPSHOT) == F.lit(latest_snapshot(rows)))
    return D.DriftFrame(baseline, current)


def infer_feature_types(spark: SparkSession, root: str) -> DataFrame:
    rows = ingest_rows(spark, root)
    return D.infer_feature_types(rows.where(F.col(spec.SNAPSHOT) == F.lit(earliest_snapshot(rows))))


def drift_mean_shift(spark: SparkSession, root: str) -> DataFrame:
    return D.mean_shift(_pair(spark, root))


def drift_ks(spark: SparkSession, root: str) -> DataFrame:
    return D.ks_test(_pair(spark, root))


def drift_wasserstein(spark: SparkSession, root: str) -> DataFrame:
    return D.wasserstein(_pair(spark, root))


def drift_jensen_shannon(spark: SparkSession, root: str) -> DataFrame:
    return D.jensen_shannon(_pair(spark, root))


def drift_chi_square(spark: SparkSession, root: str) -> DataFrame:
    return D.chi_square(_pair(spark, root))


def drift_z_test(spark: SparkSession, root: str) -> DataFrame:
    return D.z_test(_pair(spark, root))


def drift_psi(spark: SparkSession, root: str) -> DataFrame:
    return D.psi(_pair(spark, root))


def drift_table(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_table(_pair(spark, root))


def drift_dataset(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_dataset(D.drift_table(_pair(spark, root)))


def with_saved_baseline(spark: SparkSession, d: D.DriftFrame, out: str) -> D.DriftFrame:
    """Use the baseline's frequencies saved under ``out``, counting them first if no run has finished that."""
    baseline = os.path.join(out, f"baseline_{d.baseline.agg(F.min(F.unix_seconds(spec.SNAPSHOT))).first()[0]}")
    if not exists(spark, f"{baseline}/_SUCCESS"):
        d.frequencies().write.mode("overwrite").parquet(baseline)
    d.saved = spark.read.parquet(baseline)
    return d


def monitor_drift_cycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare every later extract with the baseline and raise rate-limited drift alerts.

    ``out`` holds lasting tables, by default one set for each input folder: the
    baseline's frequencies, counted once and then reused, the per-column drift of
    each extract and the sent alerts. A repeated cycle replaces what it found before, and alerts sent for
    other extracts count for the rate limit.
    """
    out = out or workspace(spark, "monitoring", dataset_tag(root), "drift")
    run, tables_at = history.new_run(), lambda name: os.path.join(out, name)
    d = with_saved_baseline(spark, _pair(spark, root, by_snapshot=True), out)
    earlier = _sent_before(spark, tables_at("drift_table"), tables_at("alerts"))
    history.append_run(D.drift_table(d), tables_at("drift_table"), run)
    table = spark.read.parquet(tables_at("drift_table")).where(F.col("run") == run).drop("run")
    summary = D.drift_dataset(table, by=[spec.SNAPSHOT])
    alerts = summary.where("dataset_drift").select(
        F.concat(F.lit("DATA_DRIFT_"), F.unix_seconds(spec.SNAPSHOT).cast("string")).alias("id"),
        F.lit("DATA_DRIFT").alias("alert_type"), F.lit("HIGH").alias("severity"),
        F.lit("Input distribution shift").alias("title"),
        F.format_string("Shift found in %d columns (share %.2f)", "n_drifted", "drift_share").alias("message"),
        F.col(spec.SNAPSHOT).alias("timestamp"), F.lit("data_drift_monitor").alias("source"),
        F.create_map().cast("map<string,string>").alias("metadata"))
    if earlier is not None:
        now = table.select(F.col(spec.SNAPSHOT).alias("timestamp")).distinct()
        alerts = alerts.unionByName(earlier.join(now, "timestamp", "left_anti"), allowMissingColumns=True)
    decided = AL.alert_rate_limit(AL.alert_rules(alerts, "MEDIUM", distinct=False))
    found = summary.join(decided.select(F.col("timestamp").alias(spec.SNAPSHOT), "sent", "id", "alert_type", "title", "message", "source"), spec.SNAPSHOT, "left")
    history.append_run(found, tables_at("alerts"), run)
    return spark.read.parquet(tables_at("alerts")).where(F.col("run") == run).select(
        spec.SNAPSHOT, "n_columns", "n_drifted", "drift_share", "dataset_drift", "severity",
        F.coalesce("sent", F.lit(False)).alias("alert_sent"))


def _sent_before(spark: SparkSession, drift: str, alerts: str) -> DataFrame | None:
    """The alerts that the newest earlier run of each extract sent, or None before the first run."""
    if not exists(spark, alerts):
        return None
    runs = history.newest_runs(spark.read.parquet(drift), [spec.SNAPSHOT])
    return history.of_runs(spark.read.parquet(alerts), runs).where("sent").select(
        "id", "alert_type", F.lit("HIGH").alias("severity"), "title", "message", F.col(spec.SNAPSHOT).alias("timestamp"), "source")
