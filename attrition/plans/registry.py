"""Jobs over the model registry (run log, stage events) and the trial log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import spec
from attrition.operators import stability as S
from attrition.session import run_folder
from attrition.sources import files, tables

RUN_COLUMNS = ["model_id", "stage", "model_name", "model_type", "registered_at", "experiment_name", *spec.METRICS,
               "n_features", "id_in_features"]


def importance_stability(spark: SparkSession, root: str) -> DataFrame:
    """Whether the ten most important features of each registered run agree with those of the run before it."""
    return S.importance_stability(tables.run_importances(spark, root))
