"""Declared schemas and readers for the subscription business tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


EXTRACT_SCHEMA = _struct(
    ("customerID", _S), ("gender", _S), ("SeniorCitizen", _I), ("Partner", _S),
    ("Dependents", _S), ("tenure", _I), ("PhoneService", _S), ("MultipleLines", _S),
    ("InternetService", _S), ("OnlineSecurity", _S), ("OnlineBackup", _S),
    ("DeviceProtection", _S), ("TechSupport", _S), ("StreamingTV", _S),
    ("StreamingMovies", _S), ("Contract", _S), ("PaperlessBilling", _S),
    ("PaymentMethod", _S), ("MonthlyCharges", _D), ("TotalCharges", _S), ("Churn", _S),
    ("snapshot_at", _TS), ("loaded_at", _TS), ("source_file", _S),
)

PREDICTION_SCHEMA = _struct(
    ("prediction_id", _L), ("customerID", _S), ("model_id", _S), ("scored_at", _TS),
    ("logged_at", _TS), ("channel", _S), ("prediction", _I),
    ("probability_class_0", _D), ("probability_class_1", _D),
)

OUTCOME_SCHEMA = _struct(
    ("outcome_id", _L), ("customerID", _S), ("period_start", _TS), ("outcome", _S),
    ("reported_at", _TS), ("source", _S),
)

METRIC_HISTORY_SCHEMA = _struct(
    ("model_version", _S), ("timestamp", _TS), ("accuracy", _D), ("precision", _D),
    ("recall", _D), ("f1_score", _D), ("roc_auc", _D), ("data_size", _L),
)

ALERT_SCHEMA = _struct(
    ("id", _S), ("alert_type", _S), ("severity", _S), ("title", _S), ("message", _S),
    ("timestamp", _TS), ("source", _S), ("metadata", T.MapType(_S, _S, True)),
)

RESOLUTION_SCHEMA = _struct(
    ("alert_id", _S), ("resolved_at", _TS), ("resolved_by", _S), ("note", _S),
)

RUN_SCHEMA = _struct(
    ("model_id", _S), ("model_name", _S), ("model_type", _S), ("stage", _S),
    ("registered_at", _TS), ("performance_metrics", T.MapType(_S, _D, True)),
    ("metrics", T.MapType(_S, _D, True)), ("hyperparameters", T.MapType(_S, _S, True)),
    ("feature_columns", T.ArrayType(_S, True)), ("created_by", _S), ("description", _S),
    ("experiment_name", _S),
)

STAGE_CHANGE_SCHEMA = _struct(
    ("model_id", _S), ("from_stage", _S), ("to_stage", _S), ("changed_at", _TS),
    ("changed_by", _S), ("reason", _S),
)

TRIAL_SCHEMA = _struct(
    ("study_name", _S), ("trial_number", _I), ("state", _S), ("value", _D),
    ("params", T.MapType(_S, _S, True)), ("datetime_start", _TS), ("datetime_complete", _TS),
)

IMPORTANCE_SCHEMA = _struct(
    ("model_id", _S), ("model_name", _S), ("registered_at", _TS), ("logged_at", _TS),
    ("importances", T.MapType(_S, _D, True)),
)

SCHEMAS = {
    "subscriber_extracts": EXTRACT_SCHEMA,
    "prediction_log": PREDICTION_SCHEMA,
    "churn_outcomes": OUTCOME_SCHEMA,
    "metric_history": METRIC_HISTORY_SCHEMA,
    "alert_log": ALERT_SCHEMA,
    "alert_resolutions": RESOLUTION_SCHEMA,
    "model_runs": RUN_SCHEMA,
    "stage_changes": STAGE_CHANGE_SCHEMA,
    "tuning_trials": TRIAL_SCHEMA,
    "run_importances": IMPORTANCE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def as_delivered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table with the schema that its own files state, for schema checks."""
    return spark.read.parquet(table_path(root, name))


def extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriber_extracts")


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "churn_outcomes")


def metric_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_history")


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_log")


def resolutions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_resolutions")


def model_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_runs")


def stage_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stage_changes")


def trials(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tuning_trials")


def run_importances(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_importances")
