"""Operators over the prediction log and the late outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions import columns as C


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per prediction_id (rows sharing an id are copies)."""
    return predictions.dropDuplicates(["prediction_id"])


def newest_reports(outcomes: DataFrame) -> DataFrame:
    """(customer_id, period_start, newest, n_reports): the newest valid report as a struct that sorts by age."""
    valid = outcomes.dropDuplicates(["outcome_id"]).select(
        F.upper(C.strip("customerID")).alias("customer_id"), "period_start", "outcome_id", "reported_at",
        C.yes_no_label("outcome").cast("int").alias("label")).where(F.col("label").isNotNull())
    return valid.groupBy("customer_id", "period_start").agg(
        F.max(F.struct("reported_at", "outcome_id", "label")).alias("newest"), F.count(F.lit(1)).alias("n_reports"))


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One label per (customer_id, period_start): the newest valid report wins.

    Customer ids are trimmed and upper-cased; valid outcomes read Yes or No in
    any case. Ties on report time go to the larger outcome id.
    """
    return newest_reports(outcomes).select("customer_id", "period_start", F.col("newest.label").alias("label"),
                                           F.col("newest.reported_at").alias("reported_at"), F.col("n_reports").cast("long"))


def scored_outcomes(predictions: DataFrame, outcomes: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Each prediction with the resolved outcome of its customer for the month it was scored.

    Customers holding more than ``hot_share`` of the predictions (at most
    1 / hot_share of them, such as a monitoring probe) are joined against a
    broadcast of only their own outcome rows; all other customers take the
    shuffle join, whose outcome side has one row per key.
    """
    preds = distinct_predictions(predictions).select(
        "prediction_id", F.upper(C.strip("customerID")).alias("customer_id"), "model_id", "scored_at",
        C.month_start("scored_at").alias("period_start"), "prediction",
        F.col("probability_class_1").alias("score"), F.col("probability_class_0").alias("score_0"))
    labels = latest_outcomes(outcomes).select("customer_id", "period_start", "label")
    keys = ["customer_id", "period_start"]
    per_key = preds.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.agg(F.sum("_n")).first()[0] or 0
    hot = [r[0] for r in per_key.where(F.col("_n") > F.lit(hot_share * total)).select("customer_id").collect()]
    columns = ["prediction_id", "customer_id", "model_id", "scored_at", "label", "prediction", "score", "score_0"]
    if not hot:
        return preds.join(labels, keys).select(*columns)
    is_hot = F.col("customer_id").isin(hot)
    hot_part = preds.where(is_hot).join(F.broadcast(labels.where(is_hot)), keys)
    cold_part = preds.where(~is_hot).join(labels.where(~is_hot), keys)
    return hot_part.select(*columns).unionByName(cold_part.select(*columns))


def risk_labels(predictions: DataFrame) -> DataFrame:
    """Risk level from the label, confidence max(p0, p1) and a dashboard band from p1."""
    p0, p1 = F.col("probability_class_0"), F.col("probability_class_1")
    band = F.when(p1.isNull(), F.lit(None).cast("string")).when(p1 < 0.5, "Low").when(p1 < 0.75, "Medium") \
        .otherwise("High")
    confidence = F.when(p0.isNotNull() & p1.isNotNull(), F.greatest(p0, p1))
    return distinct_predictions(predictions).select(
        "prediction_id", "customerID", "model_id",
        F.when(F.col("prediction") == 1, "High").otherwise("Low").alias("risk_level"),
        confidence.alias("confidence"), band.alias("band"))


def prediction_summary(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Predictions, predicted churners and predicted rate per model and UTC day."""
    by = by or ["model_id"]
    rows = distinct_predictions(predictions).withColumn("day", C.day_start("scored_at"))
    return rows.groupBy(*by, "day").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("prediction") == 1).alias("positives")) \
        .withColumn("positive_rate", F.col("positives") / F.col("total"))


def rate_anomaly(summary: DataFrame, expected: float = 0.25, limit: float = 0.1, critical: float = 0.2,
                 by: list[str] | None = None) -> DataFrame:
    by = by or ["model_id", "day"]
    d = F.abs(F.col("positive_rate") - F.lit(expected))
    alert = d > limit
    sev = F.when(~alert, F.lit(None).cast("string")).when(d < critical, "warning").otherwise("critical")
    return summary.select(*by, "positive_rate", d.alias("deviation"), alert.alias("alert"), sev.alias("severity"))


def low_confidence(predictions: DataFrame, cutoff: float = 0.6, share: float = 0.5,
                   by: list[str] | None = None) -> DataFrame:
    """Share of scored rows with p1 below the cut-off per model and day."""
    by = by or ["model_id"]
    p1 = F.col("probability_class_1")
    rows = distinct_predictions(predictions).withColumn("day", C.day_start("scored_at"))
    agg = rows.groupBy(*by, "day").agg(F.count_if(p1.isNotNull()).alias("scored"),
                                       F.count_if(p1 < cutoff).alias("_low"))
    low = F.when(F.col("scored") > 0, F.col("_low") / F.col("scored"))
    return agg.select(*by, "day", F.col("scored").cast("long"), low.alias("low_share"),
                      F.coalesce(low > share, F.lit(False)).alias("alert"))
