"""Drift between a baseline table and current tables.

``current`` may hold several comparison groups (``by``, for example each later
snapshot); the baseline is reduced once to frequency and moment tables and
shared by every group. Only counts per (group, column, value) are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import spec
from attrition.functions import columns as C
from attrition.functions import kernels as K
from attrition.functions import stats as S

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)
SHARE_FLOOR = 0.0001


def infer_feature_types(baseline: DataFrame, candidates: list[str] | None = None,
                        max_levels: int = 10) -> DataFrame:
    """(column, data_type, distinct, kind): numeric when numeric-typed with more than 10 values."""
    candidates = candidates or spec.DRIFT_CANDIDATES
    freq = K.frequencies(baseline, candidates)
    distinct = freq.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    meta = [(c, C.type_name(baseline.schema[c].dataType), isinstance(baseline.schema[c].dataType, NUMERIC_TYPES))
            for c in candidates]
    names = baseline.sparkSession.createDataFrame(meta, "column string, data_type string, _numeric boolean")
    out = names.join(distinct, "column", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)).cast("long"))
    kind = F.when(F.col("_numeric") & (F.col("distinct") > max_levels), "numeric").otherwise("categorical")
    return out.select("column", "data_type", "distinct", kind.alias("kind"))


class DriftFrame:
    """Baseline and current reduced to the tables every drift test needs."""

    def __init__(self, baseline: DataFrame, current: DataFrame, by: list[str] | None = None,
                 kinds: dict[str, str] | None = None, distinct: dict[str, int] | None = None):
        self.spark = baseline.sparkSession
        self.by = by or []
        self.baseline, self.current = baseline, current
        if kinds is None:
            info = infer_feature_types(baseline).collect()
            kinds = {r["column"]: r["kind"] for r in info}
            distinct = {r["column"]: r["distinct"] for r in info}
        self.kinds = kinds
        self.distinct = distinct or {}
        self.numeric = [c for c, k in kinds.items() if k == "numeric"]
        self.categorical = [c for c, k in kinds.items() if k == "categorical"]
        self.groups = [tuple(r) for r in current.select(*self.by).distinct().collect()] if self.by else [()]
        self.baseline_rows = baseline.count()
        self.saved: DataFrame | None = None  # the baseline's ``frequencies``, if counted before

    def _replicate(self, df: DataFrame) -> DataFrame:
        """Copy a baseline table once per comparison group (the group list is small)."""
        if not self.by:
            return df
        structs = [F.struct(*[F.lit(v).cast(self.current.schema[k].dataType).alias(k)
                              for k, v in zip(self.by, g)]) for g in self.groups]
        return df.withColumn("_g", F.explode(F.array(*structs))).select("_g.*", *df.columns)

    def frequencies(self) -> DataFrame:
        """How often the baseline has each value of each column, as text: (column, value, n)."""
        numeric = K.frequencies(self.baseline, self.numeric, value_type="double")
        return K.frequencies(self.baseline, self.categorical).unionByName(numeric.withColumn("value", F.col("value").cast("string")))

    def _baseline_counts(self, columns: list[str], value_type: str) -> DataFrame:
        if self.saved is None:
            counts = K.frequencies(self.baseline, columns, value_type=value_type)
        else:
            counts = self.saved.where(F.col("column").isin(columns)).withColumn("value", F.col("value").cast(value_type))
        return counts.withColumnRenamed("n", "nb")

    def categorical_counts(self) -> DataFrame:
        """(by..., column, value, nb, nc) over the union of values, NULLs left out."""
        b = self._baseline_counts(self.categorical, "string")
        c = K.frequencies(self.current, self.categorical, self.by).withColumnRenamed("n", "nc")
        j = self._replicate(b).join(c, self.by + ["column", "value"], "full")
        return j.select(*self.by, "column", "value", F.coalesce("nb", F.lit(0)).alias("nb"),
                        F.coalesce("nc", F.lit(0)).alias("nc"))

    def numeric_counts(self) -> DataFrame:
        """(by..., column, value, nb, nc) with double values, NULL and NaN left out."""
        b = self._baseline_counts(self.numeric, "double")
        c = K.frequencies(self.current, self.numeric, self.by, value_type="double").withColumnRenamed("n", "nc")
        b, c = b.where(~F.isnan("value")), c.where(~F.isnan("value"))
        j = self._replicate(b).join(c, self.by + ["column", "value"], "full")
        return j.select(*self.by, "column", "value", F.coalesce("nb", F.lit(0)).alias("nb"),
                        F.coalesce("nc", F.lit(0)).alias("nc"))

    def baseline_moments(self) -> DataFrame:
        long = K.long_format(self.baseline, [], self.numeric, "double").where(
            F.col("value").isNotNull() & ~F.isnan("value"))
        return long.groupBy("column").agg(F.avg("value").alias("mean_baseline"),
                                          F.stddev_samp("value").alias("std_baseline"),
                                          F.stddev_pop("value").alias("std_pop_baseline"))

    def current_moments(self) -> DataFrame:
        long = K.long_format(self.current, self.by, self.numeric, "double").where(
            F.col("value").isNotNull() & ~F.isnan("value"))
        return long.groupBy(*self.by, "column").agg(F.avg("value").alias("mean_current"))

    def all_columns(self, kind: str | None = None) -> DataFrame:
        cols = [c for c, k in self.kinds.items() if kind is None or k == kind]
        names = self.spark.createDataFrame([(c, self.kinds[c]) for c in cols], "column string, kind string")
        return self._replicate(names)


def mean_shift(d: DriftFrame, limit: float = 2.0) -> DataFrame:
    j = d.all_columns("numeric").join(d.baseline_moments(), "column", "left") \
        .join(d.current_moments(), d.by + ["column"], "left")
    score = F.when(F.col("std_baseline") > 0,
                   F.abs(F.col("mean_current") - F.col("mean_baseline")) / F.col("std_baseline"))
    drifted = F.coalesce(score > limit, F.lit(False))
    sev = F.when(~drifted, F.lit(None).cast("string")).when(score < 3, "warning").otherwise("critical")
    return j.select(*d.by, "column", "mean_baseline", "mean_current", "std_baseline", score.alias("score"),
                    drifted.alias("drifted"), sev.alias("severity"))


def _ecdf(d: DriftFrame) -> DataFrame:
    run = K.running_totals(d.numeric_counts(), d.by + ["column"], ["value"], ["nb", "nc"], neighbours=True)
    fb = F.try_divide(F.col("cum_nb"), F.col("tot_nb"))
    fc = F.try_divide(F.col("cum_nc"), F.col("tot_nc"))
    return run.withColumns({"gap": F.abs(fb - fc)})


def ks_test(d: DriftFrame, alpha: float = 0.05) -> DataFrame:
    agg = _ecdf(d).groupBy(*d.by, "column").agg(
        F.max("gap").alias("_d"), F.first("tot_nb").alias("n"), F.first("tot_nc").alias("m"))
    ok = (F.col("n") > 0) & (F.col("m") > 0)
    stat = F.when(ok, F.col("_d"))
    t = stat * F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m")))
    p = S.kolmogorov_tail(t)
    j = d.all_columns("numeric").join(agg, d.by + ["column"], "left")
    return j.select(*d.by, "column", stat.alias("statistic"), p.alias("p_value"),
                    F.coalesce(p < alpha, F.lit(False)).alias("drifted"))


def wasserstein(d: DriftFrame, limit: float = 0.1) -> DataFrame:
    e = _ecdf(d)
    area = F.sum(F.col("gap") * F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0)))
    agg = e.groupBy(*d.by, "column").agg(area.alias("_area"))
    j = d.all_columns("numeric").join(agg, d.by + ["column"], "left") \
        .join(d.baseline_moments(), "column", "left")
    dist = F.col("_area") / F.greatest(F.coalesce(F.col("std_pop_baseline"), F.lit(0.0)), F.lit(0.001))
    return j.select(*d.by, "column", dist.alias("distance"), F.coalesce(dist >= limit, F.lit(False)).alias("drifted"))


def _shares(d: DriftFrame) -> DataFrame:
    counts = d.categorical_counts()
    tot = counts.groupBy(*d.by, "column").agg(F.sum("nb").alias("tot_b"), F.sum("nc").alias("tot_c"),
                                              F.count_if(F.col("nb") > 0).alias("k"),
                                              F.count(F.lit(1)).alias("values"), F.min("value").alias("v_min"))
    return counts.join(tot, d.by + ["column"]).withColumns({
        "p": F.try_divide(F.col("nb"), F.col("tot_b")), "q": F.try_divide(F.col("nc"), F.col("tot_c"))})


def jensen_shannon(d: DriftFrame, limit: float = 0.1) -> DataFrame:
    s = _shares(d).withColumn("m", (F.col("p") + F.col("q")) / 2.0)
    term = F.when(F.col("p") > 0, F.col("p") * F.log(F.col("p") / F.col("m"))).otherwise(0.0) + \
        F.when(F.col("q") > 0, F.col("q") * F.log(F.col("q") / F.col("m"))).otherwise(0.0)
    agg = s.groupBy(*d.by, "column").agg((F.sum(term) / 2.0).alias("_div"))
    j = d.all_columns("categorical").join(agg, d.by + ["column"], "left")
    dist = F.sqrt(F.greatest(F.col("_div"), F.lit(0.0)))
    return j.select(*d.by, "column", dist.alias("distance"), F.coalesce(dist >= limit, F.lit(False)).alias("drifted"))


def chi_square(d: DriftFrame, alpha: float = 0.05) -> DataFrame:
    s = _shares(d)
    expected = F.col("p") * F.col("tot_c")
    term = F.when(F.col("nb") > 0, F.try_divide((F.col("nc") - expected) ** 2, expected))
    agg = s.groupBy(*d.by, "column").agg(
        F.sum(term).alias("statistic"), F.first("k").alias("k"),
        F.count_if((F.col("nb") == 0) & (F.col("nc") > 0)).alias("new_values"))
    p = F.when(F.col("k") >= 2, S.chi2_tail(F.col("statistic"), (F.col("k") - 1).cast("double")))
    j = d.all_columns("categorical").join(agg, d.by + ["column"], "left")
    new = F.coalesce("new_values", F.lit(0)).cast("long")
    return j.select(*d.by, "column", "statistic", p.alias("p_value"), new.alias("new_values"),
                    (F.coalesce(p < alpha, F.lit(False)) | (new > 0)).alias("drifted"))


def z_test(d: DriftFrame, alpha: float = 0.05, binary_only: bool = True) -> DataFrame:
    s = _shares(d)
    first = s.where(F.col("value") == F.col("v_min")).select(
        *d.by, "column", "values", F.col("tot_b").alias("n1"), F.col("tot_c").alias("n2"),
        F.col("p").alias("p1"), F.col("q").alias("p2"))
    if binary_only:
        first = first.where(F.col("values") == 2)
    pooled = (F.col("p1") * F.col("n1") + F.col("p2") * F.col("n2")) / (F.col("n1") + F.col("n2"))
    denom = F.sqrt(pooled * (1 - pooled) * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    z = F.when(denom > 0, (F.col("p1") - F.col("p2")) / denom)
    out = first.select(*d.by, "column", z.alias("z"))
    p = S.normal_two_sided(F.col("z"))
    out = out.select(*d.by, "column", "z", F.when(F.col("z").isNotNull(), p).alias("p_value"))
    if not binary_only:
        out = d.all_columns("categorical").join(out, d.by + ["column"], "left").drop("kind")
    return out.withColumn("drifted", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def psi(d: DriftFrame, deciles: dict[str, list[float]] | None = None) -> DataFrame:
    """Population stability index on baseline decile bins (numeric) or categories."""
    if deciles is None:
        deciles = baseline_deciles(d.baseline, d.numeric)
    parts = []
    if d.numeric:
        x = F.col("value")
        bin_expr = None
        for c in d.numeric:
            edges = deciles.get(c, [])
            b = C.sum_of([(x > F.lit(e)).cast("int") for e in edges]) if edges else F.lit(0)
            cond = F.col("column") == c
            bin_expr = F.when(cond, b) if bin_expr is None else bin_expr.when(cond, b)
        num = d.numeric_counts().withColumn("bin", bin_expr.cast("string")) \
            .groupBy(*d.by, "column", "bin").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc"))
        parts.append(num.withColumn("kind", F.lit("numeric")))
    if d.categorical:
        cat = d.categorical_counts().withColumnRenamed("value", "bin")
        parts.append(cat.select(*d.by, "column", "bin", "nb", "nc").withColumn("kind", F.lit("categorical")))
    cells = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return psi_from_counts(cells, d.by)


def psi_from_counts(cells: DataFrame, by: list[str]) -> DataFrame:
    """PSI and level from (by..., column, kind, bin, nb, nc) counts."""
    w = cells.groupBy(*by, "column", "kind").agg(F.sum("nb").alias("tot_b"), F.sum("nc").alias("tot_c"))
    j = cells.join(w, by + ["column", "kind"])
    r = F.greatest(F.coalesce(F.try_divide(F.col("nb"), F.col("tot_b")), F.lit(0.0)), F.lit(SHARE_FLOOR))
    c = F.greatest(F.coalesce(F.try_divide(F.col("nc"), F.col("tot_c")), F.lit(0.0)), F.lit(SHARE_FLOOR))
    agg = j.groupBy(*by, "column", "kind").agg(F.sum((c - r) * F.log(c / r)).alias("psi"))
    numeric = F.col("kind") == "numeric"
    level = F.when(F.col("psi") >= F.when(numeric, 0.3).otherwise(0.25), "significant") \
        .when(F.col("psi") >= F.when(numeric, 0.2).otherwise(0.15), "drift").otherwise("none")
    return agg.select(*by, "column", "kind", "psi", level.alias("level"))


def baseline_deciles(baseline: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Inner PSI edges: interpolated deciles q = 0.1..0.9, equal edges merged."""
    if not columns:
        return {}
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    out: dict[str, set] = {c: set() for c in columns}
    for r in K.quantile_columns(baseline, columns, qs).collect():
        if r["value"] is not None:
            out[r["column"]].add(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def drift_table(d: DriftFrame, large: int = 1000) -> DataFrame:
    """One test per column chosen by kind and baseline size, with score, cut-off and flag."""
    n = d.baseline_rows
    parts = []
    if d.numeric:
        if n > large:
            t = wasserstein(d).select(*d.by, "column", F.lit("wasserstein").alias("test"),
                                      F.col("distance").alias("score"), F.lit(0.1).alias("threshold"), "drifted")
        else:
            t = ks_test(d).select(*d.by, "column", F.lit("ks").alias("test"), F.col("p_value").alias("score"),
                                  F.lit(0.05).alias("threshold"), "drifted")
        parts.append(t.withColumn("kind", F.lit("numeric")))
    if d.categorical:
        if n > large:
            t = jensen_shannon(d).select(*d.by, "column", F.lit("jensen_shannon").alias("test"),
                                         F.col("distance").alias("score"), F.lit(0.1).alias("threshold"), "drifted")
            parts.append(t.withColumn("kind", F.lit("categorical")))
        else:
            multi = [c for c in d.categorical if d.distinct.get(c, 0) > 2]
            binary = [c for c in d.categorical if c not in multi]
            if multi:
                t = chi_square(d).where(F.col("column").isin(multi)).select(
                    *d.by, "column", F.lit("chi_square").alias("test"), F.col("p_value").alias("score"),
                    F.lit(0.05).alias("threshold"), "drifted")
                parts.append(t.withColumn("kind", F.lit("categorical")))
            if binary:
                t = z_test(d, binary_only=False).where(F.col("column").isin(binary)).select(
                    *d.by, "column", F.lit("z_test").alias("test"), F.col("p_value").alias("score"),
                    F.lit(0.05).alias("threshold"), "drifted")
                parts.append(t.withColumn("kind", F.lit("categorical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*d.by, "column", "kind", "test", F.col("score").cast("double"),
                      F.col("threshold").cast("double"), "drifted")


def drift_dataset(table: DataFrame, by: list[str] | None = None, share: float = 0.5,
                  high: float = 0.25) -> DataFrame:
    """Count, share and sorted names of drifted columns, dataset flag and severity."""
    by = by or []
    aggs = [F.count(F.lit(1)).alias("n_columns"), F.count_if("drifted").alias("n_drifted"),
            F.sort_array(F.collect_list(F.when(F.col("drifted"), F.col("column")))).alias("drifted_columns")]
    agg = table.groupBy(*by).agg(*aggs) if by else table.agg(*aggs)
    ratio = F.try_divide(F.col("n_drifted").cast("double"), F.col("n_columns"))
    return agg.select(*by, F.col("n_columns").cast("long"), F.col("n_drifted").cast("long"),
                      ratio.alias("drift_share"), "drifted_columns",
                      F.coalesce(ratio >= share, F.lit(False)).alias("dataset_drift"),
                      F.when(ratio > high, "HIGH").otherwise("MEDIUM").alias("severity"))
