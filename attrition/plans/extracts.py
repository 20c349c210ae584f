"""Jobs over the customer extract table: cleaning, validation, profiles, reports.

Every job takes the SparkSession and the folder holding the tables, and
returns a DataFrame. Jobs that persist results write under the session's
shared workspace.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import spec
from attrition.functions import columns as C
from attrition.operators import clean, leakage, profile, quality
from attrition.operators.drift import infer_feature_types
from attrition.session import run_folder
from attrition.sources import files, tables


def earliest_snapshot(df: DataFrame):
    return df.agg(F.min(spec.SNAPSHOT)).first()[0]


def latest_snapshot(df: DataFrame):
    return df.agg(F.max(spec.SNAPSHOT)).first()[0]


def baseline_rows(df: DataFrame) -> DataFrame:
    """Rows of the earliest extract (the fit and drift baseline)."""
    return df.where(F.col(spec.SNAPSHOT) == F.lit(earliest_snapshot(df)))


def ingest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned customer table as a lazy plan (coerce, fill, distinct)."""
    return clean.ingest_clean(tables.extracts(spark, root))


def coerced_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row key with analysis-typed numeric columns, every input row kept."""
    return clean.coerced_view(tables.extracts(spark, root))


def filled_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.fill_conditional(coerced_rows(spark, root))


# ------------------------------------------------------------------ cleaning

def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Analysis types: total charges parsed from text, NaN monthly charges as NULL."""
    return coerced_rows(spark, root)


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows with no missing cell among the 21 source columns."""
    df = tables.extracts(spark, root)
    first = ["customerID", "snapshot_at", "loaded_at", "tenure", "MonthlyCharges", "TotalCharges", "Churn"]
    return clean.complete_cases(df).select(*first, *[c for c in df.columns if c not in first])


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated extract rows removed, one copy kept."""
    df = tables.extracts(spark, root)
    first = ["customerID", "snapshot_at", "loaded_at", "MonthlyCharges", "TotalCharges", "Churn"]
    return clean.dedup_rows(df).select(*first, *[c for c in df.columns if c not in first])


def fill_conditional(spark: SparkSession, root: str) -> DataFrame:
    """Missing totals of customers with tenure 0 set to 0.0."""
    return filled_rows(spark, root).select(*spec.ROW_KEY, "tenure", "total_charges")


def fill_constant(spark: SparkSession, root: str, columns: tuple[str, ...] = ("senior_citizen", "tenure", "monthly_charges", "total_charges"),
                  value: float = 0.0) -> DataFrame:
    """Missing numbers replaced with a constant, as scoring does."""
    return clean.fill_constant(coerced_rows(spark, root), list(columns), value)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """NULL tenure and charges filled with medians fitted on the whole input."""
    return clean.impute_median(coerced_rows(spark, root), ["tenure", "monthly_charges", "total_charges"]) \
        .select(*spec.ROW_KEY, "tenure", "monthly_charges", "total_charges")


def clean_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of what the ingest cleaning changed."""
    return clean.clean_audit(tables.extracts(spark, root))


def drop_null_target(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a usable churn label, as 0 or 1."""
    return clean.drop_null_target(tables.extracts(spark, root)).select(*spec.ROW_KEY, "label")


# ------------------------------------------------------------------ validation

def _checked(spark: SparkSession, root: str):
    return tables.extracts(spark, root)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Expected against actual columns, as the table's own files state them."""
    return quality.check_schema(tables.as_delivered(spark, root, "subscriber_extracts"))


def check_castable(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_castable(_checked(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(_checked(spark, root))


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_profile(_checked(spark, root))


def range_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.range_check(_checked(spark, root))


def cardinality_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.cardinality_check(_checked(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return quality.class_balance(_checked(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.iqr_outliers(_checked(spark, root))


def validate_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The full validation suite per extract; findings are written and read back."""
    findings = quality.validate_extract(_checked(spark, root), by=[spec.SNAPSHOT], delivered=tables.as_delivered(spark, root, "subscriber_extracts"))
    out = out or os.path.join(run_folder(spark, "validate_extract"), "findings")
    files.write_table(findings.coalesce(1), out)
    return spark.read.parquet(out).select(spec.SNAPSHOT, *quality.FINDING_FIELDS)


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_suite(tables.as_delivered(spark, root, "subscriber_extracts")).select("test", "value", "passed")


def compare_profiles(spark: SparkSession, root: str) -> DataFrame:
    df = _checked(spark, root)
    base = df.where(F.col(spec.SNAPSHOT) == F.lit(earliest_snapshot(df)))
    cur = df.where(F.col(spec.SNAPSHOT) == F.lit(latest_snapshot(df)))
    return quality.compare_profiles(base, cur)


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_conflicts(_checked(spark, root))


# ------------------------------------------------------------------ profiles

def label_leakage(spark: SparkSession, root: str, limit: float = 0.9) -> DataFrame:
    """How well each feature alone predicts the churn of later extracts; very good ones give the label away."""
    rows = ingest_rows(spark, root).withColumn("label", C.yes_no_label(spec.LABEL)).where("label is not null")
    first = F.lit(earliest_snapshot(rows))
    return leakage.label_leakage(rows.where(F.col(spec.SNAPSHOT) == first), rows.where(F.col(spec.SNAPSHOT) > first),
                                 infer_feature_types(baseline_rows(ingest_rows(spark, root))), limit)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_numeric(ingest_rows(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(ingest_rows(spark, root))


def describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_categorical(tables.extracts(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.dataset_summary(tables.extracts(spark, root))


def histogram_by_label(spark: SparkSession, root: str, column: str = "MonthlyCharges", bins: int = 20) -> DataFrame:
    return profile.histogram_by_label(tables.extracts(spark, root), column, bins)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(ingest_rows(spark, root))


def approx_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_profile(tables.extracts(spark, root))


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_quantiles(ingest_rows(spark, root))


# ------------------------------------------------------------------ reports and jobs

def revenue_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per extract, contract and tenure group: customers, churners, churn rate and
    the lifetime value (tenure x monthly charge) the churners carried."""
    df = clean.latest_load(tables.extracts(spark, root).select(
        spec.ID, spec.SNAPSHOT, spec.LOADED, "Contract", "tenure", "MonthlyCharges", "Churn"))
    y = C.yes_no_label("Churn")
    rows = df.select(
        spec.SNAPSHOT, C.canonical("Contract", spec.CONTRACT_VALUES).alias("contract"),
        F.coalesce(C.right_closed_bin(F.col("tenure"), spec.TENURE_EDGES, False), F.lit(-1)).alias("tenure_group"),
        y.alias("label"), (F.col("tenure") * C.nan_to_null("MonthlyCharges")).alias("clv")
    ).where(F.col("label").isNotNull())
    agg = rows.groupBy(spec.SNAPSHOT, "contract", "tenure_group").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("label").alias("churners"),
        F.sum(F.when(F.col("label") == 1, F.col("clv"))).alias("clv_at_risk"))
    return agg.select(spec.SNAPSHOT, "contract", F.col("tenure_group").cast("int"), F.col("customers").cast("long"),
                      F.col("churners").cast("long"), (F.col("churners") / F.col("customers")).alias("churn_rate"),
                      F.coalesce("clv_at_risk", F.lit(0.0)).alias("clv_at_risk"))


def ingest_subscribers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load, clean, validate, profile and write the customer table.

    Writes under ``out``: ``customers`` (partitioned by snapshot month),
    ``validation`` (findings per extract), ``describe_numeric`` and
    ``value_counts``. Returns the written customer table.
    """
    out = out or run_folder(spark, "ingest_subscribers")
    raw = clean.trim_column_names(tables.extracts(spark, root))
    delivered = clean.trim_column_names(tables.as_delivered(spark, root, "subscriber_extracts"))
    files.write_table(quality.validate_extract(raw, by=[spec.SNAPSHOT], delivered=delivered).coalesce(1),
                      os.path.join(out, "validation"))
    cleaned = files.with_month(clean.ingest_clean(raw), spec.SNAPSHOT)
    customers = os.path.join(out, "customers")
    files.write_table(cleaned, customers, partition_by=["snapshot_month"])
    table = spark.read.parquet(customers).select(*spec.EXTRACT_COLUMNS)
    files.write_table(profile.describe_numeric(table).coalesce(1), os.path.join(out, "describe_numeric"))
    files.write_table(profile.value_counts(table).coalesce(1), os.path.join(out, "value_counts"))
    return table
