"""Feature jobs over the customer extracts.

Fitted states (vocabularies, statistics, edges) come from the earliest extract,
the baseline, and are applied to every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import spec
from attrition.functions import columns as C
from attrition.operators import clean
from attrition.operators import features as FE
from attrition.operators.chain import FeatureChain
from attrition.plans.extracts import baseline_rows, filled_rows
from attrition.session import run_folder
from attrition.sources import tables

SELECTOR_FEATURES = ["SeniorCitizen", "tenure", "monthly_charges", "total_charges", "clv", "service_count",
                     "premium_count", "streaming_count", "long_term"]
NUMERIC = ["tenure", "monthly_charges", "total_charges"]


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Category codes fitted on the earliest extract (NULL as 'nan')."""
    return FE.fit_label_codes(baseline_rows(tables.extracts(spark, root)))


def label_encode_apply(spark: SparkSession, root: str) -> DataFrame:
    """Fitted codes applied to every extract row; unseen values get -1."""
    ex = tables.extracts(spark, root)
    vocab = FE.vocabulary(FE.fit_label_codes(baseline_rows(ex)))
    coded = FE.apply_label_codes(ex, vocab)
    first = ["Contract_code", "InternetService_code", "PaymentMethod_code"]
    rest = [f"{c}_code" for c in spec.CATEGORICAL_FEATURES if f"{c}_code" not in first]
    return coded.select(*spec.ROW_KEY, *first, *rest)


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes fitted on the earliest extract, for every row; missing and unseen values get -1."""
    ex = tables.extracts(spark, root)
    vocab = FE.vocabulary(FE.fit_label_codes(baseline_rows(ex), missing=None))
    return FE.apply_label_codes(ex, vocab, missing=None).select(*spec.ROW_KEY, *[f"{c}_code" for c in spec.CATEGORICAL_FEATURES])


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    names = [n for pairs in spec.ONE_HOT_CATEGORIES.values() for _, n in pairs]
    return FE.one_hot(tables.extracts(spark, root)).select(*spec.ROW_KEY, *names)


def charge_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.charge_features(filled_rows(spark, root)).select(
        *spec.ROW_KEY, "clv", "avg_monthly_charges", "charge_per_tenure", "charges_ratio",
        "tenure_monthly_charges_ratio")


def baseline_monthly_median(ex: DataFrame) -> float | None:
    edges = FE.fit_quantile_edges(baseline_rows(ex), "MonthlyCharges", [0.5])
    return edges[0] if edges else None


def service_features(spark: SparkSession, root: str) -> DataFrame:
    ex = tables.extracts(spark, root)
    return FE.service_features(ex, baseline_monthly_median(ex)).select(
        *spec.ROW_KEY, "service_count", "premium_count", "has_premium", "streaming_count", "has_streaming",
        "long_term", "senior_high")


def bin_groups(spark: SparkSession, root: str) -> DataFrame:
    return FE.fixed_groups(tables.extracts(spark, root)).select(*spec.ROW_KEY, "tenure_group", "charge_group")


def bin_custom(spark: SparkSession, root: str) -> DataFrame:
    ex = tables.extracts(spark, root)
    return ex.select(*spec.ROW_KEY, C.right_closed_bin(F.col("tenure"), spec.TENURE_EDGES, True).alias("tenure_bin"))


def bin_quantile(spark: SparkSession, root: str) -> DataFrame:
    ex = tables.extracts(spark, root)
    edges = FE.fit_quantile_edges(baseline_rows(ex).select(C.nan_to_null("MonthlyCharges").alias("m")), "m")
    return ex.select(*spec.ROW_KEY, FE.bin_by_edges(F.col("MonthlyCharges"), edges).alias("charge_quartile"))


def bin_uniform(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    ex = tables.extracts(spark, root)
    edges = FE.fit_uniform_edges(baseline_rows(ex), "MonthlyCharges", k)
    return ex.select(*spec.ROW_KEY, FE.bin_uniform(F.col("MonthlyCharges"), edges).alias("charge_bin"))


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    out = FE.polynomial_features(filled_rows(spark, root), NUMERIC)
    return out.select(*spec.ROW_KEY, *[c for c in out.columns if c.startswith("poly_")])


def _scaled(spark: SparkSession, root: str, fn, suffix: str) -> DataFrame:
    rows = filled_rows(spark, root)
    stats = FE.fit_moments(baseline_rows(rows), NUMERIC)
    return fn(rows, stats, NUMERIC, suffix).select(*spec.ROW_KEY, *[f"{c}{suffix}" for c in NUMERIC])


def scale_standard(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(spark, root, FE.scale_standard, "_z")


def scale_minmax(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(spark, root, FE.scale_minmax, "_mm")


def scale_robust(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(spark, root, FE.scale_robust, "_rs")


def selector_rows(spark: SparkSession, root: str, labelled: bool = True) -> DataFrame:
    """Earliest-extract rows with the nine scored features (and the label)."""
    base = baseline_rows(tables.extracts(spark, root))
    rows = base.withColumns({"monthly_charges": C.nan_to_null("MonthlyCharges"),
                             "total_charges": C.parse_decimal("TotalCharges"),
                             "label": C.yes_no_label("Churn")})
    rows = FE.charge_features(FE.service_features(clean.fill_conditional(rows), None))
    return rows.where(F.col("label").isNotNull()) if labelled else rows


def select_anova(spark: SparkSession, root: str) -> DataFrame:
    return FE.anova_scores(selector_rows(spark, root), SELECTOR_FEATURES).select("feature", "f_score", "rank",
                                                                                 "selected")


def select_chi2(spark: SparkSession, root: str) -> DataFrame:
    return FE.chi2_scores(selector_rows(spark, root), SELECTOR_FEATURES).select("feature", "chi2", "rank", "selected")


def select_mutual_info(spark: SparkSession, root: str) -> DataFrame:
    return FE.mutual_info_scores(selector_rows(spark, root), SELECTOR_FEATURES).select("feature", "mi", "rank",
                                                                                       "selected")


def rank_features(spark: SparkSession, root: str) -> DataFrame:
    rows = selector_rows(spark, root).cache()
    return FE.rank_features(FE.anova_scores(rows, SELECTOR_FEATURES), FE.chi2_scores(rows, SELECTOR_FEATURES),
                            FE.mutual_info_scores(rows, SELECTOR_FEATURES))


def pca_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Explained variance of every principal component of the centred features."""
    _, rows = FE.pca_explained(selector_rows(spark, root, labelled=False), SELECTOR_FEATURES)
    return spark.createDataFrame(rows, "component int, explained double, cumulative double, kept boolean")


def feature_state_fit_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the feature chain on labelled baseline rows, save it, reload it and apply it
    to every extract row."""
    ex = tables.extracts(spark, root)
    fit_rows = baseline_rows(ex).withColumn("label", C.yes_no_label("Churn")).where(F.col("label").isNotNull())
    path = os.path.join(out or run_folder(spark, "feature_state"), "chain")
    FeatureChain().fit(fit_rows).save(path)
    return FeatureChain.load(spark, path).transform(ex)
