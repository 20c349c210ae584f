"""Feature operators: encodings, derived columns, bins, scalers, selectors, PCA.

Fitting computes a small, bounded state (vocabularies, statistics, edges) that
is then applied as literal expressions, so applying never shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition import spec
from attrition.functions import columns as C
from attrition.functions import kernels as K

# Largest vocabulary applied as a map literal; larger ones are joined.
MAP_LITERAL_LIMIT = 50_000
MISSING_TOKEN = "nan"


# ---------------------------------------------------------------- encodings

def fit_label_codes(df: DataFrame, columns: list[str] | None = None, missing: str | None = MISSING_TOKEN) -> DataFrame:
    """(column, value, code): rank of the exact text among the sorted distinct values.

    NULL is the category ``missing``; with None it gets no code. Spark orders strings by UTF-8 bytes, which is
    code point order.
    """
    columns = columns or spec.CATEGORICAL_FEATURES
    long = K.long_format(df, [], columns).select("column", F.coalesce("value", F.lit(missing)).alias("value"))
    vocab = long.where(F.col("value").isNotNull()).distinct()
    rank = F.dense_rank().over(Window.partitionBy("column").orderBy("value")) - 1
    return vocab.select("column", "value", rank.cast("int").alias("code"))


def vocabulary(codes: DataFrame, limit: int = MAP_LITERAL_LIMIT):
    """A fitted vocabulary as a dict when it has at most ``limit`` entries (counted first),
    otherwise the (column, value, code) DataFrame itself, applied by joins."""
    if codes.count() > limit:
        return codes
    out: dict[str, dict[str, int]] = {}
    for r in codes.collect():
        out.setdefault(r["column"], {})[r["value"]] = int(r["code"])
    return out


def apply_label_codes(df: DataFrame, vocab, suffix: str = "_code", missing: str | None = MISSING_TOKEN) -> DataFrame:
    """Add ``<column><suffix>``: the fitted code of the exact text, -1 when unseen.

    NULL is looked up as ``missing``; with None it gets -1.

    A small vocabulary is applied as map literals (no shuffle); a large one, given
    as a DataFrame, is joined column by column.
    """
    if isinstance(vocab, DataFrame):
        out = df
        for c in [r[0] for r in vocab.select("column").distinct().collect()]:
            table = vocab.where(F.col("column") == c).select(F.col("value").alias("_v"),
                                                             F.col("code").alias(f"{c}{suffix}"))
            out = out.join(table, F.coalesce(F.col(c), F.lit(missing)) == F.col("_v"), "left").drop("_v") \
                .withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1)))
        return out
    return df.withColumns({
        f"{c}{suffix}": F.coalesce(F.try_element_at(K.literal_map(mapping),
                                                    F.coalesce(F.col(c), F.lit(missing))),
                                   F.lit(-1)).cast("int")
        for c, mapping in vocab.items()})


def one_hot(df: DataFrame, categories: dict | None = None) -> DataFrame:
    """0/1 indicators of known categories, matched trimmed and case-insensitively."""
    categories = categories or spec.ONE_HOT_CATEGORIES
    cols = {}
    for c, pairs in categories.items():
        t = C.norm_text(c)
        for value, name in pairs:
            cols[name] = F.coalesce((t == value.lower()).cast("int"), F.lit(0))
    return df.withColumns(cols)


# ---------------------------------------------------------------- derived columns

def charge_features(df: DataFrame, tenure: str = "tenure", monthly: str = "monthly_charges",
                    total: str = "total_charges") -> DataFrame:
    """Lifetime value, average and per-tenure charges, and charge ratios."""
    t, m, T = F.col(tenure).cast("double"), F.col(monthly).cast("double"), F.col(total).cast("double")
    return df.withColumns({
        "clv": t * m,
        "avg_monthly_charges": F.try_divide(T, t + 1),
        "charge_per_tenure": F.try_divide(m, t + 1),
        "charges_ratio": F.try_divide(T, t * m + 1),
        "tenure_monthly_charges_ratio": F.try_divide(t, m + 1),
    })


def service_codes(df: DataFrame) -> dict[str, Column]:
    return {c: C.code_of(c, cats) for c, cats in spec.SERVICE_CODES.items()}


def service_features(df: DataFrame, monthly_median: float | None) -> DataFrame:
    """Service counts and flags on the source's label codes (unknown or NULL adds 0)."""
    codes = service_codes(df)
    service = C.sum_of([codes[c] for c in spec.SERVICE_COLUMNS])
    premium = C.sum_of([codes[c] for c in spec.PREMIUM_SERVICES])
    streaming = C.sum_of([codes[c] for c in spec.STREAMING_SERVICES])
    monthly = C.nan_to_null(F.col("MonthlyCharges").cast("double"))
    senior = (F.col("SeniorCitizen") == 1) & (monthly > F.lit(monthly_median))
    return df.withColumns({
        "service_count": service.cast("int"),
        "premium_count": premium.cast("int"),
        "has_premium": (premium > 0).cast("int"),
        "streaming_count": streaming.cast("int"),
        "has_streaming": (streaming > 0).cast("int"),
        "long_term": (codes["Contract"] >= 1).cast("int"),
        "senior_high": F.coalesce(senior, F.lit(False)).cast("int"),
    })


def polynomial_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """The inputs as ``poly_<c>`` plus every product of two different inputs."""
    out = {f"poly_{c}": F.col(c).cast("double") for c in columns}
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            out[f"poly_{a}_x_{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    return df.withColumns(out)


# ---------------------------------------------------------------- bins

def fixed_groups(df: DataFrame) -> DataFrame:
    """Tenure and monthly-charge groups; lowest edge excluded; else -1."""
    return df.withColumns({
        "tenure_group": F.coalesce(C.right_closed_bin(F.col("tenure"), spec.TENURE_EDGES, False), F.lit(-1)),
        "charge_group": F.coalesce(C.right_closed_bin(F.col("MonthlyCharges"), spec.CHARGE_EDGES, False),
                                   F.lit(-1)),
    })


def bin_by_edges(x: Column, edges: list[float]) -> Column:
    """Right-closed bins over sorted distinct edges, minimum included; NULL outside."""
    if not edges:
        return F.lit(None).cast("int")
    inner = edges[1:-1]
    count = C.sum_of([(x > F.lit(e)).cast("int") for e in inner]) if inner else F.lit(0)
    inside = (x >= F.lit(edges[0])) & (x <= F.lit(edges[-1])) & ~F.isnan(x)
    return F.when(inside, count).cast("int")


def fit_quantile_edges(df: DataFrame, column: str, qs: list[float] | None = None) -> list[float]:
    """Interpolated quantile edges (NULL and NaN left out), equal edges merged."""
    qs = qs or [0.0, 0.25, 0.5, 0.75, 1.0]
    values = [r["value"] for r in K.exact_quantiles(df.select(F.col(column).cast("double").alias("_x")), [], "_x", qs)
              .orderBy("q").collect() if r["value"] is not None]
    return sorted(set(values))


def fit_uniform_edges(df: DataFrame, column: str, k: int = 4) -> list[float]:
    x = C.nan_to_null(F.col(column).cast("double"))
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return []
    return [lo + i * (hi - lo) / k for i in range(k + 1)]


def bin_uniform(x: Column, edges: list[float]) -> Column:
    """Bin i for x in (edge i, edge i+1], x = lo in bin 0; NULL outside."""
    if not edges:
        return F.lit(None).cast("int")
    if edges[0] == edges[-1]:
        return F.when(x == F.lit(edges[0]), F.lit(0)).cast("int")
    return C.right_closed_bin(x, edges, include_lowest=True)


# ---------------------------------------------------------------- scalers

def fit_moments(df: DataFrame, columns: list[str]) -> dict[str, dict[str, float]]:
    """mean, population std, min, max and exact quartiles per column (one row each)."""
    aggs = []
    for c in columns:
        x = C.nan_to_null(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    out = {c: {k: row[f"{c}__{k}"] for k in ("mean", "std", "min", "max")} for c in columns}
    for r in K.quantile_columns(df, columns, [0.25, 0.5, 0.75]).collect():
        out[r["column"]][f"q{r['q']}"] = r["value"]
    return out


def scale_standard(df: DataFrame, stats: dict, columns: list[str], suffix: str = "_z") -> DataFrame:
    cols = {}
    for c in columns:
        s = stats[c]
        dev = s["std"] if s["std"] not in (None, 0.0) else 1.0
        mean = s["mean"] if s["mean"] is not None else 0.0
        cols[f"{c}{suffix}"] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(dev)
    return df.withColumns(cols)


def scale_minmax(df: DataFrame, stats: dict, columns: list[str], suffix: str = "_mm") -> DataFrame:
    cols = {}
    for c in columns:
        lo, hi = stats[c]["min"], stats[c]["max"]
        x = F.col(c).cast("double")
        if lo is None:
            cols[f"{c}{suffix}"] = F.lit(None).cast("double")
        elif hi == lo:
            cols[f"{c}{suffix}"] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            cols[f"{c}{suffix}"] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(cols)


def scale_robust(df: DataFrame, stats: dict, columns: list[str], suffix: str = "_rs") -> DataFrame:
    cols = {}
    for c in columns:
        s = stats[c]
        med = s.get("q0.5")
        if med is None:
            cols[f"{c}{suffix}"] = F.lit(None).cast("double")
            continue
        iqr = s["q0.75"] - s["q0.25"]
        iqr = iqr if iqr != 0 else 1.0
        cols[f"{c}{suffix}"] = (F.col(c).cast("double") - F.lit(med)) / F.lit(iqr)
    return df.withColumns(cols)


# ---------------------------------------------------------------- selectors

def _ranked(scores: DataFrame, score: str) -> DataFrame:
    """rank 1 = highest score, NULL last, ties by feature name (over few feature rows)."""
    w = Window.orderBy(F.col(score).desc_nulls_last(), F.col("feature"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def _class_moments(df: DataFrame, features: list[str], label: str) -> DataFrame:
    long = df.select(F.col(label).alias("_y"), *[F.col(f).cast("double").alias(f) for f in features]) \
        .unpivot(["_y"], features, "feature", "x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    return long.groupBy("feature", "_y").agg(
        F.count(F.lit(1)).alias("cn"), F.avg("x").alias("cmean"), F.var_pop("x").alias("cvar"),
        F.sum("x").alias("csum"), F.min("x").alias("cmin"))


def anova_scores(df: DataFrame, features: list[str], label: str = "label", k: int = 20) -> DataFrame:
    """One-way ANOVA F of each feature against the label."""
    m = _class_moments(df, features, label)
    overall = m.groupBy("feature").agg(
        F.sum("cn").alias("tn"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("cn") * F.col("cmean")) / F.sum("cn")).alias("grand"))
    j = m.join(overall, "feature")
    ss = j.groupBy("feature").agg(
        F.first("tn").alias("tn"), F.first("k").alias("k"),
        F.sum(F.col("cn") * (F.col("cmean") - F.col("grand")) ** 2).alias("ssb"),
        F.sum(F.col("cn") * F.col("cvar")).alias("ssw"))
    f = F.when((F.col("k") >= 2) & (F.col("tn") > F.col("k")) & (F.col("ssw") > 0),
               (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("tn") - F.col("k"))))
    names = df.sparkSession.createDataFrame([(x,) for x in features], "feature string")
    scores = names.join(ss.select("feature", f.alias("f_score")), "feature", "left")
    return _ranked(scores, "f_score").withColumn("selected", F.col("rank") <= k)


def chi2_scores(df: DataFrame, features: list[str], label: str = "label", k: int = 20) -> DataFrame:
    """Chi-square of per-class sums of a non-negative feature against class shares."""
    m = _class_moments(df, features, label)
    tot = m.groupBy("feature").agg(F.sum("cn").alias("tn"), F.sum("csum").alias("total"),
                                   F.min("cmin").alias("lo"))
    j = m.join(tot, "feature").withColumn("expected", F.col("cn") / F.col("tn") * F.col("total"))
    chi = j.groupBy("feature").agg(
        F.first("total").alias("total"), F.first("lo").alias("lo"),
        F.sum(F.try_divide((F.col("csum") - F.col("expected")) ** 2, F.col("expected"))).alias("chi"))
    val = F.when((F.col("lo") >= 0) & (F.col("total") != 0), F.col("chi"))
    names = df.sparkSession.createDataFrame([(x,) for x in features], "feature string")
    scores = names.join(chi.select("feature", val.alias("chi2")), "feature", "left")
    return _ranked(scores, "chi2").withColumn("selected", (F.col("rank") <= k) & F.col("chi2").isNotNull())


def mutual_info_scores(df: DataFrame, features: list[str], label: str = "label", k: int = 20,
                       max_levels: int = 10) -> DataFrame:
    """Mutual information (natural log) of binned features with the label."""
    rows = df.select(F.col(label).alias("_y"), *[F.col(f).cast("double").alias(f) for f in features])
    long = rows.unpivot(["_y"], features, "feature", "x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    levels = {r["feature"]: r["d"] for r in long.select("feature", "x").distinct()
              .groupBy("feature").agg(F.count(F.lit(1)).alias("d")).collect()}
    edges = {}
    many = [f for f in features if levels.get(f, 0) > max_levels]
    if many:
        q = K.exact_quantiles(long.where(F.col("feature").isin(many)), ["feature"], "x", [0.0, 0.25, 0.5, 0.75, 1.0])
        for r in q.collect():
            edges.setdefault(r["feature"], set()).add(r["value"])
    x = F.col("x")
    bin_expr = None
    for f in features:
        b = bin_by_edges(x, sorted(edges[f])).cast("double") if f in edges else x
        cond = F.col("feature") == f
        bin_expr = F.when(cond, b) if bin_expr is None else bin_expr.when(cond, b)
    cells = long.withColumn("_bin", bin_expr).groupBy("feature", "_bin", "_y").agg(F.count(F.lit(1)).alias("cn"))
    w_f = Window.partitionBy("feature")
    cells = cells.withColumns({
        "tn": F.sum("cn").over(w_f),
        "bin_n": F.sum("cn").over(Window.partitionBy("feature", "_bin")),
        "class_n": F.sum("cn").over(Window.partitionBy("feature", "_y")),
    })
    term = (F.col("cn") / F.col("tn")) * F.log((F.col("cn") * F.col("tn")) / (F.col("bin_n") * F.col("class_n")))
    mi = cells.groupBy("feature").agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mi"))
    names = df.sparkSession.createDataFrame([(x_,) for x_ in features], "feature string")
    scores = names.join(mi, "feature", "left").withColumn("mi", F.coalesce("mi", F.lit(0.0)))
    return _ranked(scores, "mi").withColumn("selected", F.col("rank") <= k)


def rank_features(anova: DataFrame, chi2: DataFrame, mi: DataFrame) -> DataFrame:
    """All selector scores in one table, keyed by feature name."""
    union = anova.select(F.lit("anova").alias("method"), "feature", F.col("f_score").alias("score")) \
        .unionByName(chi2.select(F.lit("chi2").alias("method"), "feature", F.col("chi2").alias("score"))) \
        .unionByName(mi.select(F.lit("mutual_info").alias("method"), "feature", F.col("mi").alias("score")))
    w = Window.partitionBy("method").orderBy(F.col("score").desc_nulls_last(), F.col("feature"))
    return union.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- reduction

def pca_explained(df: DataFrame, features: list[str], threshold: float = 0.95):
    """Fit MLlib PCA on the centred features; returns (model, rows of explained variance)."""
    from pyspark.ml.feature import PCA, VectorAssembler

    rows = df.where(C.all_of([F.col(f).isNotNull() for f in features]))
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(
        rows.select(*[F.col(f).cast("double").alias(f) for f in features]))
    model = PCA(k=len(features), inputCol="_features", outputCol="_pcs").fit(vec)
    explained = [float(v) for v in model.explainedVariance.toArray()]
    cumulative, out, kept_done = 0.0, [], False
    for i, e in enumerate(explained):
        cumulative += e
        out.append((i + 1, e, cumulative, not kept_done))
        if cumulative > threshold:
            kept_done = True
    return model, out


def feature_names_selected(scores: DataFrame) -> list[str]:
    return [r["feature"] for r in scores.where("selected").orderBy("rank").collect()]


def isfinite(v) -> bool:
    return v is not None and not (isinstance(v, float) and (math.isnan(v) or math.isinf(v)))
