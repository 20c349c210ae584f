"""A fitted feature chain: derive, scale, interact, bin, select, reduce.

``fit`` computes a bounded state (statistics, edges, the selected names and an
MLlib PCA model) on training rows; ``save`` / ``load`` persist it; ``transform``
applies it to any extract with column expressions and the PCA model, so the
same state scores batches and streams alike.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import spec
from attrition.functions import columns as C
from attrition.operators import features as FE

NUMERIC = ["tenure", "monthly_charges", "total_charges"]
DERIVED = ["clv", "avg_monthly_charges", "charge_per_tenure", "charges_ratio", "tenure_monthly_charges_ratio",
           "service_count", "premium_count", "streaming_count", "long_term"]


def derive(df: DataFrame, monthly_median: float | None) -> DataFrame:
    """Analysis-typed numerics (missing totals of new customers filled) and derived features."""
    base = df.withColumns({"monthly_charges": C.nan_to_null("MonthlyCharges"),
                           "total_charges": C.parse_decimal("TotalCharges")})
    base = FE.charge_features(FE.service_features(
        base.withColumn("total_charges", F.when(F.col("total_charges").isNull() & (F.col("tenure") == 0), 0.0)
                        .otherwise(F.col("total_charges"))), monthly_median))
    return base


class FeatureChain:
    def __init__(self, state: dict | None = None, pca=None):
        self.state = state or {}
        self.pca = pca

    # -- fitting
    def fit(self, rows: DataFrame, label: str = "label", k: int = 8, variance: float = 0.95) -> "FeatureChain":
        median = FE.fit_quantile_edges(rows, "MonthlyCharges", [0.5])
        monthly_median = median[0] if median else None
        derived = derive(rows, monthly_median)
        scaled_cols = NUMERIC + DERIVED
        moments = FE.fit_moments(derived, scaled_cols)
        edges = FE.fit_quantile_edges(derived, "monthly_charges")
        candidates = [f"{c}_z" for c in scaled_cols] + [f"poly_{a}_x_{b}" for i, a in enumerate(NUMERIC)
                                                        for b in NUMERIC[i + 1:]]
        staged = self._stage(derived, moments, edges)
        scores = FE.anova_scores(staged, candidates, label, k)
        selected = FE.feature_names_selected(scores)
        self.state = {"monthly_median": monthly_median, "moments": moments, "charge_edges": edges,
                      "selected": selected, "variance": variance}
        filled = staged.fillna(0.0, subset=selected)
        pca_model, explained = FE.pca_explained(filled, selected, variance)
        self.pca = pca_model
        self.state["explained"] = explained
        self.state["kept"] = sum(1 for row in explained if row[3])
        return self

    @staticmethod
    def _stage(derived: DataFrame, moments: dict, edges: list[float]) -> DataFrame:
        scaled = FE.scale_standard(derived, moments, NUMERIC + DERIVED)
        inter = FE.polynomial_features(scaled, NUMERIC)
        return FE.fixed_groups(inter).withColumn("charge_quartile", FE.bin_by_edges(F.col("monthly_charges"), edges))

    # -- applying
    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        from pyspark.ml.feature import VectorAssembler
        from pyspark.ml.functions import vector_to_array

        keep = keep if keep is not None else [c for c in spec.ROW_KEY if c in df.columns]
        s = self.state
        staged = self._stage(derive(df, s["monthly_median"]), s["moments"], s["charge_edges"])
        selected = s["selected"]
        filled = staged.fillna(0.0, subset=selected)
        vec = VectorAssembler(inputCols=selected, outputCol="_features").transform(filled)
        self.pca.setInputCol("_features").setOutputCol("_pcs")
        out = self.pca.transform(vec).withColumn("_arr", vector_to_array("_pcs"))
        pcs = [F.col("_arr")[i].alias(f"PC_{i + 1}") for i in range(s["kept"])]
        return out.select(*keep, *selected, "tenure_group", "charge_group", "charge_quartile", *pcs)

    # -- persistence
    def save(self, path: str) -> str:
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(self.state),)], "state string").coalesce(1) \
            .write.mode("overwrite").json(os.path.join(path, "state"))
        self.pca.write().overwrite().save(os.path.join(path, "pca"))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureChain":
        from pyspark.ml.feature import PCAModel

        state = json.loads(spark.read.json(os.path.join(path, "state")).first()["state"])
        state["explained"] = [tuple(r) for r in state["explained"]]
        return cls(state, PCAModel.load(os.path.join(path, "pca")))
