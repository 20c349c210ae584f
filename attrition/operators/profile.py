"""Profiles of a table: numeric summaries, frequencies, correlations, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import spec
from attrition.functions import columns as C
from attrition.functions import kernels as K


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    columns = columns or spec.NUMERIC_COLUMNS
    long = K.long_format(df, [], columns, "double").where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = K.exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
          for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(moments, "column", "left").join(quart, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, value, n) for every non-NULL exact value."""
    columns = columns or spec.CATEGORICAL_COLUMNS
    return K.frequencies(df, columns).select("column", "value", F.col("n").cast("long"))


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, unique, most frequent value (ties to the smallest) and its frequency."""
    columns = columns or (spec.CATEGORICAL_COLUMNS + [spec.ID])
    freq = K.frequencies(df, columns, keep_nulls=True)
    present = F.col("value").isNotNull()
    best = F.min(F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))))
    agg = freq.groupBy("column").agg(
        F.sum(F.when(present, F.col("n")).otherwise(0)).alias("count"),
        F.count_if(present).alias("unique"), best.alias("_top"))
    return agg.select("column", F.col("count").cast("long"), F.col("unique").cast("long"),
                      F.col("_top.value").alias("top"), (-F.col("_top.neg")).cast("long").alias("freq"))


def dataset_summary(df: DataFrame) -> DataFrame:
    """Per column its type and NULL count, with table rows, columns and duplicates."""
    from attrition.operators.quality import duplicate_counts

    columns = df.columns
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]).first()
    dup = duplicate_counts(df).first()
    rows = [(c, C.type_name(df.schema[c].dataType), nulls[f"_n{i}"], dup["rows"] or 0, len(columns),
             (dup["rows"] or 0) - (dup["distinct_rows"] or 0)) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(
        rows, "column string, data_type string, null_count long, rows long, columns long, duplicate_rows long")


def histogram_by_label(df: DataFrame, column: str = "MonthlyCharges", bins: int = 20,
                       label: str = "Churn") -> DataFrame:
    """Equal-width histogram of ``column`` split by the Yes / No label."""
    y = C.yes_no_label(label)
    x = C.nan_to_null(F.col(column).cast("double"))
    rows = df.select(x.alias("_x"), F.when(y == 1, "Yes").when(y == 0, "No").alias("label")) \
        .where(F.col("_x").isNotNull() & F.col("label").isNotNull())
    stats = rows.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, bin_start double, bin_end double, label string, n long")
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    counted = rows.groupBy(b.cast("int").alias("bin"), "label").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"),
                          (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("bin_end"),
                          "label", F.col("n").cast("long"))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in one aggregation."""
    columns = columns or spec.NUMERIC_COLUMNS
    xs = {c: C.nan_to_null(F.col(c).cast("double")) for c in columns}
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for k, (a, b) in enumerate(pairs):
        both = xs[a].isNotNull() & xs[b].isNotNull()
        aggs += [F.count_if(both).alias(f"n{k}"), F.regr_sxy(xs[b], xs[a]).alias(f"sxy{k}"),
                 F.regr_sxx(xs[b], xs[a]).alias(f"sxx{k}"), F.regr_syy(xs[b], xs[a]).alias(f"syy{k}")]
    agg = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}"))
        r = F.when((F.col(f"n{k}") >= 2) & (denom > 0), F.col(f"sxy{k}") / denom)
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r"),
                                F.col(f"n{k}").cast("long").alias("n")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), r.alias("r"),
                                    F.col(f"n{k}").cast("long").alias("n")))
    return agg.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


def approx_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates per column with exact NULL and row counts.

    Values are unpivoted to (column, text) and sketched with one small buffer
    per column group; NULL and row counts come from one plain aggregation.
    """
    columns = df.columns
    as_text = df.select(*[(F.to_json(c) if isinstance(df.schema[c].dataType,
                                                       (T.MapType, T.ArrayType, T.StructType))
                           else F.col(c)).cast("string").alias(c) for c in columns])
    sketches = K.long_format(as_text, [], columns).groupBy("column").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_estimate"))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").cast("long").alias("null_count"),
                        F.col("_rows").cast("long").alias("rows")) for i, c in enumerate(columns)]
    nulls = counts.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")
    return nulls.join(sketches, "column", "left").select(
        "column", F.coalesce("distinct_estimate", F.lit(0)).cast("long").alias("distinct_estimate"),
        "null_count", "rows")


def approx_quantiles(df: DataFrame, columns: list[str] | None = None, qs: list[float] | None = None,
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles; rank error at most n / accuracy."""
    columns = columns or ["tenure", "MonthlyCharges", "TotalCharges"]
    qs = qs or [round(0.1 * i, 1) for i in range(1, 10)]
    aggs = [F.percentile_approx(C.nan_to_null(F.col(c).cast("double")), qs, accuracy).alias(f"_q{i}")
            for i, c in enumerate(columns)]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(q).alias("q"), F.col(f"_q{i}")[j].alias("value"))
               for i, c in enumerate(columns) for j, q in enumerate(qs)]
    return agg.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")
