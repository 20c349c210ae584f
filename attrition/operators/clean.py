"""Cleaning operators for customer extracts.

Each function takes and returns a DataFrame; nothing runs until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import spec
from attrition.functions import columns as C


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names; case is kept."""
    names = [n.strip() for n in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after trimming: {names}")
    return df.toDF(*names)


def coerce_types(df: DataFrame, total: str = "TotalCharges", monthly: str = "MonthlyCharges") -> DataFrame:
    """Text total -> double (plain decimals only); NaN monthly charges -> NULL.

    All other columns keep their names and values.
    """
    return df.withColumns({total: C.parse_decimal(total), monthly: C.nan_to_null(monthly)})


def coerced_view(df: DataFrame) -> DataFrame:
    """Row key plus the four numeric columns under analysis names."""
    return df.select(
        *spec.ROW_KEY,
        F.col("SeniorCitizen").alias("senior_citizen"),
        F.col("tenure"),
        C.nan_to_null("MonthlyCharges").alias("monthly_charges"),
        C.parse_decimal("TotalCharges").alias("total_charges"),
    )


def fill_conditional(df: DataFrame, total: str = "total_charges", tenure: str = "tenure") -> DataFrame:
    """A missing total of a customer with tenure 0 becomes 0.0; other NULLs stay."""
    return df.withColumn(total, F.when(F.col(total).isNull() & (F.col(tenure) == 0), F.lit(0.0))
                         .otherwise(F.col(total)))


def fill_constant(df: DataFrame, columns: list[str], value: float = 0.0) -> DataFrame:
    """NULL (and NaN) -> a constant in the given numeric columns."""
    return df.withColumns({c: F.coalesce(C.nan_to_null(c) if isinstance(df.schema[c].dataType,
                                                                        (T.DoubleType, T.FloatType))
                                         else F.col(c), F.lit(value).cast(df.schema[c].dataType))
                           for c in columns})


def complete_cases(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where no listed column is NULL, NaN or a lone space."""
    columns = columns or spec.SOURCE_COLUMNS
    missing = []
    for c in columns:
        dtype = df.schema[c].dataType
        cond = C.is_missing(c, dtype)
        if isinstance(dtype, T.StringType):
            cond = cond | (F.col(c) == " ")
        missing.append(cond)
    return df.where(~C.any_of(missing))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULL equal to NULL, NaN equal to NaN)."""
    return C.distinct_rows(df)


def drop_null_target(df: DataFrame, label: str = "Churn", out: str = "label") -> DataFrame:
    """Keep rows whose label reads Yes or No (trimmed, any case), as 1 / 0."""
    return df.withColumn(out, C.yes_no_label(label)).where(F.col(out).isNotNull())


def latest_load(df: DataFrame, key: list[str] | None = None, order: str = "loaded_at") -> DataFrame:
    """Per key, the row with the latest load time.

    An aggregation (with partial aggregation before the shuffle) rather than a
    ranking window, so a key with many loads never sorts a whole group.
    """
    key = key or [spec.ID, spec.SNAPSHOT]
    rest = [c for c in df.columns if c not in key and c != order]
    maps = C.map_columns(df)
    if maps:
        raise ValueError("latest_load needs comparable columns")
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in [order] + rest]) \
        .select(*df.columns)


def impute_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULLs by the column's interpolated median over the whole input.

    The medians are a bounded fitted state (one number per column) and are
    applied as literals.
    """
    from attrition.functions.kernels import quantile_columns

    medians = {r["column"]: r["value"] for r in quantile_columns(df, columns, [0.5]).collect()}
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double"))
                           for c in columns})


def ingest_clean(df: DataFrame) -> DataFrame:
    """The cleaning chain of the ingest job: coerce, fill new-customer totals, distinct rows."""
    coerced = coerce_types(trim_column_names(df))
    filled = fill_conditional(coerced, total="TotalCharges", tenure="tenure")
    return filled.dropDuplicates()


def clean_audit(raw: DataFrame) -> DataFrame:
    """One row describing what the ingest cleaning did to ``raw``."""
    parsed = C.parse_decimal("TotalCharges")
    cleaned = ingest_clean(raw)
    before = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("TotalCharges").isNotNull() & parsed.isNull()).alias("unparsed_totals"),
        F.count_if(parsed.isNull() & (F.col("tenure") == 0)).alias("filled_totals"),
    ).first()
    null_cells = C.sum_of([F.sum(C.is_missing(c, cleaned.schema[c].dataType).cast("long"))
                           for c in spec.SOURCE_COLUMNS])
    after = cleaned.agg(F.count(F.lit(1)).alias("rows_out"),
                        F.coalesce(null_cells, F.lit(0)).alias("null_cells_out")).first()
    row = (before["rows_in"], before["unparsed_totals"], before["filled_totals"],
           before["rows_in"] - after["rows_out"], after["rows_out"], after["null_cells_out"])
    return raw.sparkSession.createDataFrame(
        [row], "rows_in long, unparsed_totals long, filled_totals long, duplicates_removed long, "
               "rows_out long, null_cells_out long")
