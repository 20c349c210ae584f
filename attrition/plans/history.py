"""One lasting history of monthly drift and performance checks."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import spec
from attrition.operators import drift as D
from attrition.operators import scoring as SC
from attrition.plans.drift import with_saved_baseline
from attrition.plans.evaluation import period_metrics
from attrition.plans.extracts import earliest_snapshot, ingest_rows
from attrition.session import dataset_tag, workspace
from attrition.sources import history, tables

RECORD = "kind string, subject string, period_start timestamp, metric string, value double, breached boolean"


def months_of(spark: SparkSession, root: str) -> list[str]:
    """The UTC calendar months, as yyyy-MM, with extracts or predictions."""
    stamps = tables.extracts(spark, root).select(F.col(spec.SNAPSHOT).alias("at")).union(tables.predictions(spark, root).select("scored_at"))
    return sorted(r.month for r in stamps.select(F.date_format("at", "yyyy-MM").alias("month")).distinct().collect())


def baseline_extract(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned rows of the earliest extract."""
    first = earliest_snapshot(tables.extracts(spark, root))
    return ingest_rows(spark, root).where(F.col(spec.SNAPSHOT) == F.lit(first))


def drift_records(spark: SparkSession, baseline: DataFrame, root: str, start: dt.datetime, end: dt.datetime, baselines: str) -> DataFrame:
    """The share of drifted columns of each extract of a span of time, against the earliest extract.

    The tests read the rows several times, so these are cleaned once and kept until the few records are there.
    """
    first, at = earliest_snapshot(baseline), F.col(spec.SNAPSHOT)
    current = ingest_rows(spark, root).where((at > F.lit(first)) & (at >= F.lit(start)) & (at < F.lit(end))).persist()
    try:
        if current.isEmpty():
            return spark.createDataFrame([], RECORD)
        d = with_saved_baseline(spark, D.DriftFrame(baseline, current, by=[spec.SNAPSHOT]), baselines)
        return spark.createDataFrame(_drift_shares(d).collect(), RECORD)
    finally:
        current.unpersist()


def _drift_shares(d: D.DriftFrame) -> DataFrame:
    at = F.col(spec.SNAPSHOT)
    return D.drift_dataset(D.drift_table(d), by=[spec.SNAPSHOT]).select(
        F.lit("drift").alias("kind"), F.lit("subscriber_extracts").alias("subject"), at.alias("period_start"),
        F.lit("drift_share").alias("metric"), F.col("drift_share").alias("value"), F.col("dataset_drift").alias("breached"))


def performance_records(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The daily metrics of each serving model in a span of whole months."""
    within = lambda column: (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))
    scored = SC.scored_outcomes(tables.predictions(spark, root).where(within("scored_at")), tables.outcomes(spark, root).where(within("period_start")))
    least = F.create_map(*[F.lit(x) for pair in spec.MONITOR_MINIMUMS.items() for x in pair])
    long = period_metrics(scored).unpivot(["model_id", "window_start"], spec.METRICS, "metric", "value").where("value IS NOT NULL")
    return long.select(F.lit("performance").alias("kind"), F.col("model_id").alias("subject"), F.col("window_start").alias("period_start"),
                       "metric", "value", (F.col("value") < least[F.col("metric")]).alias("breached"))


def run_month(spark: SparkSession, root: str, month: str, out: str, baseline: DataFrame | None = None) -> None:
    """Check one month (yyyy-MM) and put its records in place of those of earlier runs.

    ``out`` holds the history and the baseline's frequencies, for this and later applications.
    Runs of several months can share the rows of a ``baseline_extract``.
    """
    baseline = baseline or baseline_extract(spark, root)
    start = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    found = drift_records(spark, baseline, root, start, end, out).unionByName(performance_records(spark, root, start, end))
    history.replace_months(found.withColumn("month", F.lit(month)), os.path.join(out, "records"), [month])


def read_history(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{RECORD}, month string").parquet(os.path.join(out, "records")).where("kind IS NOT NULL").drop("month")


def monitoring_history(spark: SparkSession, root: str, out: str | None = None, parallel: int = 4) -> DataFrame:
    """Run every month's checks into the lasting history and return all of it.

    The newest month runs first, which also saves the baseline. It runs again with all
    others, ``parallel`` at a time, and still counts once.
    """
    out = out or workspace(spark, "monitoring", dataset_tag(root), "history")
    months, baseline = months_of(spark, root), baseline_extract(spark, root).persist()
    for month in months[-1:]:
        run_month(spark, root, month, out, baseline)
    with ThreadPoolExecutor(parallel) as pool:
        list(pool.map(lambda month: run_month(spark, root, month, out, baseline), months))
    baseline.unpersist()
    return read_history(spark, out)
