"""Validation checks as finding tables.

Every check returns rows ``(by..., check, column, metric, value, severity)``.
``by`` lists group keys (for example ``snapshot_at``) so that one pass
validates many extracts; with no keys the whole input is one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import spec
from attrition.functions import columns as C
from attrition.functions import kernels as K

FINDING_FIELDS = ["check", "column", "metric", "value", "severity"]
FINDING_SCHEMA = "check string, column string, metric string, value double, severity string"


def finding(check: str, column: str | None, metric: str, value: Column, severity: Column) -> Column:
    return F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
                    F.lit(metric).alias("metric"), value.cast("double").alias("value"),
                    severity.alias("severity"))


def _explode(df: DataFrame, by: list[str], structs: list[Column]) -> DataFrame:
    return df.select(*by, F.explode(F.array(*structs)).alias("_f")).select(*by, *[f"_f.{f}" for f in FINDING_FIELDS])


def _grouped(df: DataFrame, by: list[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def check_schema(df: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Missing expected columns are errors, extra columns warnings, two columns must be integers."""
    expected = expected or spec.SOURCE_COLUMNS
    actual = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for c in expected:
        absent = c not in actual
        rows.append(("schema", c, "missing", 1.0 if absent else 0.0, "error" if absent else "info"))
    for c in actual:
        if c not in expected:
            rows.append(("schema", c, "extra", 1.0, "warning"))
    for c in spec.INTEGER_COLUMNS:
        ok = c in actual and isinstance(actual[c], (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
        rows.append(("schema", c, "integer_type", 1.0 if ok else 0.0, "info" if ok else "error"))
    return df.sparkSession.createDataFrame(rows, FINDING_SCHEMA)


def _castable_parts(df: DataFrame, columns: list[str]) -> tuple[list[Column], list[Column]]:
    aggs, structs = [], []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            fails = F.col(c).isNotNull() & ~C.strip(c).rlike(C.DECIMAL_PATTERN)
            aggs.append(F.count_if(fails).alias(f"_cast{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_cast{i}"))
        n = F.col(f"_cast{i}")
        structs.append(finding("castable", c, "failed_casts", n, F.when(n > 0, "error").otherwise("info")))
    return aggs, structs


def check_castable(df: DataFrame, columns: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Count non-NULL values that do not parse as plain decimal numbers."""
    by = by or []
    aggs, structs = _castable_parts(df, columns or spec.NUMERIC_COLUMNS)
    return _explode(_grouped(df, by, *aggs), by, structs)


ROWS = "_rows"


def _null_parts(df: DataFrame, columns: list[str], required: set) -> tuple[list[Column], list[Column]]:
    """Aggregates and findings of the missing-value check; the row count is added by the caller."""
    aggs = [F.count_if(C.is_missing(c, df.schema[c].dataType)).alias(f"_n{i}") for i, c in enumerate(columns)]
    rows = F.col("_rows")
    structs = []
    for i, c in enumerate(columns):
        n = F.col(f"_n{i}")
        pct = F.when(rows > 0, n * 100.0 / rows).otherwise(F.lit(0.0))
        sev = F.when(F.lit(c in required) & (n > 0), "error").when(pct > 30, "warning").otherwise("info")
        structs += [finding("missing", c, "null_count", n, sev), finding("missing", c, "null_percent", pct, sev)]
    total = C.sum_of([F.col(f"_n{i}") for i in range(len(columns))])
    cell_pct = F.when(rows > 0, total * 100.0 / (rows * len(columns))).otherwise(F.lit(0.0))
    structs.append(finding("missing", None, "null_cell_percent", cell_pct, F.lit("info")))
    return aggs, structs


def null_profile(df: DataFrame, required: list[str] | None = None, by: list[str] | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """NULL (or NaN) counts and percents per column, plus the share of missing cells."""
    by = by or []
    columns = columns or df.columns
    aggs, structs = _null_parts(df, columns, set(required or spec.REQUIRED_COLUMNS))
    return _explode(_grouped(df, by, F.count(F.lit(1)).alias(ROWS), *aggs), by, structs)


def row_checks(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Castable, missing, range and balance findings from one aggregation pass."""
    by = by or []
    columns = df.columns
    parts = [_castable_parts(df, spec.NUMERIC_COLUMNS),
             _null_parts(df, columns, set(spec.REQUIRED_COLUMNS)),
             _range_parts(df, spec.RANGE_BOUNDS),
             _balance_parts("Churn")]
    aggs = [F.count(F.lit(1)).alias(ROWS)] + [a for p in parts for a in p[0]]
    structs = [s for p in parts for s in p[1]]
    return _explode(_grouped(df, by, *aggs), by, structs)


def duplicate_counts(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., rows, distinct_rows) with all columns compared, NULL equal to NULL."""
    by = by or []
    comparable = df.withColumns({m: F.array_sort(F.map_entries(m)) for m in C.map_columns(df)})
    per_row = comparable.groupBy(*comparable.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return _grouped(per_row, by, F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def duplicate_profile(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows beyond the first copy of each exact duplicate; any is a warning."""
    by = by or []
    counts = duplicate_counts(df, by)
    dup = F.col("rows") - F.col("distinct_rows")
    pct = F.when(F.col("rows") > 0, dup * 100.0 / F.col("rows")).otherwise(F.lit(0.0))
    sev = F.when(dup > 0, "warning").otherwise("info")
    return _explode(counts, by, [finding("duplicates", None, "duplicate_count", dup, sev),
                                 finding("duplicates", None, "duplicate_percent", pct, sev)])


def _numeric(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.StringType):
        return C.parse_decimal(c)
    return C.nan_to_null(F.col(c).cast("double"))


def _range_parts(df: DataFrame, bounds: dict) -> tuple[list[Column], list[Column]]:
    """Aggregates and findings of the range check; the row count is added by the caller."""
    aggs, structs = [], []
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        x = _numeric(df, c)
        aggs.append(F.count_if((x < lo) | (x > hi)).alias(f"_o{i}"))
        n = F.col(f"_o{i}")
        pct = F.when(F.col("_rows") > 0, n * 100.0 / F.col("_rows")).otherwise(F.lit(0.0))
        sev = F.when(pct > 5, "error").when(n > 0, "warning").otherwise("info")
        structs += [finding("range", c, "out_of_range_count", n, sev),
                    finding("range", c, "out_of_range_percent", pct, sev)]
    return aggs, structs


def range_check(df: DataFrame, bounds: dict | None = None, by: list[str] | None = None) -> DataFrame:
    """Share of numbers outside inclusive bounds; over 5% is an error, any a warning."""
    by = by or []
    aggs, structs = _range_parts(df, bounds or spec.RANGE_BOUNDS)
    return _explode(_grouped(df, by, F.count(F.lit(1)).alias(ROWS), *aggs), by, structs)


def cardinality_check(df: DataFrame, columns: list[str] | None = None, by: list[str] | None = None,
                      limit: int = 50, gender_limit: int = 3) -> DataFrame:
    """Distinct exact values per column (NULL counts as a value when present)."""
    columns = columns or spec.CATEGORICAL_COLUMNS
    by = by or []
    freq = K.frequencies(df, columns, by, keep_nulls=True)
    counts = freq.groupBy(*by, "column").agg(F.count(F.lit(1)).alias("value"))
    sev = F.when((F.col("value") > limit) | ((F.col("column") == "gender") & (F.col("value") > gender_limit)),
                 "warning").otherwise("info")
    return counts.select(*by, F.lit("cardinality").alias("check"), "column",
                         F.lit("distinct_count").alias("metric"), F.col("value").cast("double").alias("value"),
                         sev.alias("severity"))


def _balance_parts(label: str) -> tuple[list[Column], list[Column]]:
    aggs = [F.avg(C.yes_no_label(label).cast("double")).alias("_rate")]
    rate = F.col("_rate")
    sev = F.when(rate.isNull(), "info").when((rate < 0.1) | (rate > 0.9), "warning").otherwise("info")
    severe = F.when((rate < 0.05) | (rate > 0.95), 1.0).otherwise(0.0)
    return aggs, [finding("balance", label, "churn_rate", rate, sev),
                  finding("balance", label, "severe_imbalance", severe, sev)]


def class_balance(df: DataFrame, label: str = "Churn", by: list[str] | None = None) -> DataFrame:
    """Positive share among known labels; warns below 0.1 or above 0.9."""
    by = by or []
    aggs, structs = _balance_parts(label)
    return _explode(_grouped(df, by, *aggs), by, structs)


def iqr_outliers(df: DataFrame, columns: list[str] | None = None, by: list[str] | None = None,
                 limit: float = 10.0) -> DataFrame:
    """Percent of values strictly outside [p25 - 1.5 IQR, p75 + 1.5 IQR]."""
    columns = columns or ["tenure", "MonthlyCharges", "TotalCharges"]
    by = by or []
    long = df.select(*by, *[_numeric(df, c).alias(c) for c in columns]).unpivot(by, columns, "column", "value") \
        .where(F.col("value").isNotNull())
    quart = K.exact_quantiles(long, by + ["column"], "value", [0.25, 0.75])
    fences = quart.groupBy(*by, "column").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("_p25"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("_p75"))
    fences = fences.select(*by, "column", (F.col("_p25") - 1.5 * (F.col("_p75") - F.col("_p25"))).alias("_lo"),
                           (F.col("_p75") + 1.5 * (F.col("_p75") - F.col("_p25"))).alias("_hi"))
    counted = long.join(fences, by + ["column"], "left").groupBy(*by, "column").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("_out"))
    groups = df.select(*by).distinct() if by else None
    pct = F.when(F.col("_n") > 0, F.col("_out") * 100.0 / F.col("_n")).otherwise(F.lit(0.0))
    out = counted.select(*by, F.lit("outliers").alias("check"), "column", F.lit("outlier_percent").alias("metric"),
                         pct.cast("double").alias("value"),
                         F.when(pct > limit, "warning").otherwise("info").alias("severity"))
    # Columns without any value still report 0 percent.
    base = (groups if groups is not None else df.sparkSession.range(1).select()) \
        .select(*by, F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))
    return base.join(out, by + ["column"], "left").select(
        *by, F.lit("outliers").alias("check"), "column", F.lit("outlier_percent").alias("metric"),
        F.coalesce("value", F.lit(0.0)).alias("value"), F.coalesce("severity", F.lit("info")).alias("severity"))


def validate_extract(df: DataFrame, by: list[str] | None = None, delivered: DataFrame | None = None) -> DataFrame:
    """The full suite per group, then an ``overall`` / ``is_valid`` row per group.

    A schema error stops the other checks: only the schema rows and the
    overall verdict are produced. ``delivered`` is the table with the schema of its
    own files, if ``df`` was read with a declared one.
    """
    by = by or []
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    schema = [tuple(r) for r in check_schema(df if delivered is None else delivered).collect()]
    schema_structs = [F.struct(F.lit(r[0]).alias("check"), F.lit(r[1]).alias("column"), F.lit(r[2]).alias("metric"),
                               F.lit(r[3]).cast("double").alias("value"), F.lit(r[4]).alias("severity"))
                      for r in schema]
    findings = groups.select(*by, F.explode(F.array(*schema_structs)).alias("_f")) \
        .select(*by, *[f"_f.{f}" for f in FINDING_FIELDS])
    if not any(r[4] == "error" for r in schema):
        parts = [row_checks(df, by=by), duplicate_profile(df, by=by), cardinality_check(df, by=by),
                 iqr_outliers(df, by=by)]
        for p in parts:
            findings = findings.unionByName(p)
    findings = findings.cache()
    verdict = findings.groupBy(*by).agg(F.max((F.col("severity") == "error").cast("int")).alias("_err")) \
        if by else findings.agg(F.max((F.col("severity") == "error").cast("int")).alias("_err"))
    overall = verdict.select(*by, F.lit("overall").alias("check"), F.lit(None).cast("string").alias("column"),
                             F.lit("is_valid").alias("metric"),
                             F.when(F.col("_err") == 1, 0.0).otherwise(1.0).alias("value"),
                             F.lit("info").alias("severity"))
    return findings.unionByName(overall)


def quality_suite(df: DataFrame, by: list[str] | None = None,
                  expected_types: dict | None = None) -> DataFrame:
    """Five tests without a baseline: (by..., test, value)."""
    by = by or []
    expected_types = expected_types or spec.EXPECTED_TYPES
    columns = [c for c in df.columns if c not in by]
    miss = [C.is_missing(c, df.schema[c].dataType) for c in columns]
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(C.any_of(miss)).alias("_rows_with_nulls")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(miss[i]).alias(f"_m{i}"))
        clean = F.when(~miss[i], F.col(c))
        if isinstance(df.schema[c].dataType, T.MapType):
            clean = F.to_json(clean)
        aggs += [F.min(clean).alias(f"_lo{i}"), F.max(clean).alias(f"_hi{i}")]
    agg = _grouped(df, by, *aggs)
    with_nulls = C.sum_of([(F.col(f"_m{i}") > 0).cast("long") for i in range(len(columns))])
    constant = C.sum_of([(F.col(f"_lo{i}").isNull() | (F.col(f"_lo{i}") == F.col(f"_hi{i}"))).cast("long")
                         for i in range(len(columns))])
    wrong = sum(1 for c in columns if C.type_name(df.schema[c].dataType) != expected_types.get(c, "string"))
    dups = duplicate_counts(df, by)
    if by:
        joined = agg.join(dups, by)
    else:
        d = dups.first()
        joined = agg.withColumns({"rows": F.lit(d["rows"] or 0), "distinct_rows": F.lit(d["distinct_rows"] or 0)})
    tests = F.array(
        F.struct(F.lit("columns_with_nulls").alias("test"), with_nulls.cast("long").alias("value")),
        F.struct(F.lit("rows_with_nulls").alias("test"), F.col("_rows_with_nulls").cast("long").alias("value")),
        F.struct(F.lit("constant_columns").alias("test"), constant.cast("long").alias("value")),
        F.struct(F.lit("duplicate_rows").alias("test"),
                 (F.col("rows") - F.col("distinct_rows")).cast("long").alias("value")),
        F.struct(F.lit("column_types").alias("test"), F.lit(wrong).cast("long").alias("value")),
    )
    extra = [F.col("_rows").cast("long").alias("_n_rows"),
             C.sum_of([F.col(f"_m{i}") for i in range(len(columns))]).cast("long").alias("_missing_cells")]
    return joined.select(*by, F.explode(tests).alias("_t"), *extra) \
        .select(*by, "_t.test", "_t.value", (F.col("_t.value") == 0).alias("passed"), "_n_rows", "_missing_cells")


def compare_profiles(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Quality figures of two tables side by side with their change."""
    def figures(df: DataFrame) -> dict:
        rows = quality_suite(df).collect()
        out = {r["test"]: r["value"] for r in rows}
        out["rows"] = rows[0]["_n_rows"] if rows else 0
        out["missing_cells"] = rows[0]["_missing_cells"] if rows else 0
        return out
    b, c = figures(baseline), figures(current)
    order = ["columns_with_nulls", "rows_with_nulls", "constant_columns", "duplicate_rows", "column_types",
             "rows", "missing_cells"]
    data = [(t, int(b[t]), int(c[t]), int(c[t]) - int(b[t])) for t in order]
    return baseline.sparkSession.createDataFrame(data, "test string, baseline long, current long, change long")


def label_conflicts(df: DataFrame, label: str = "Churn", features: list[str] | None = None,
                    categorical: list[str] | None = None) -> DataFrame:
    """Feature profiles with both labels, and category values with several spellings."""
    features = features or spec.FEATURE_COLUMNS
    categorical = categorical or spec.CATEGORICAL_COLUMNS
    labelled = df.withColumn("_y", C.yes_no_label(label)).where(F.col("_y").isNotNull())
    conflicts = labelled.groupBy(*features).agg(
        F.min("_y").alias("_lo"), F.max("_y").alias("_hi"), F.min(spec.ID).alias("subject"),
        F.count(F.lit(1)).alias("n")).where(F.col("_lo") != F.col("_hi"))
    conflicts = conflicts.select(F.lit("conflict").alias("kind"), "subject", F.lit(None).cast("string").alias("value"),
                                 "n", F.lit(None).cast("long").alias("variants"))
    freq = K.frequencies(labelled, categorical)
    spelled = freq.withColumn("_norm", F.lower(C.strip("value"))).groupBy("column", "_norm").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    spelled = spelled.select(F.lit("spelling").alias("kind"), F.col("column").alias("subject"),
                             F.col("_norm").alias("value"), F.col("n").cast("long"), F.col("variants").cast("long"))
    return conflicts.unionByName(spelled)
