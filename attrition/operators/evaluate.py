"""Evaluation of scored tables ``(by..., label, prediction, score)``.

Every operator takes group keys, so one pass evaluates many models, days or
segments. Confusion counts are aggregated before any arithmetic; exact AUC and
curves use the running-count kernel over distinct scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition import spec
from attrition.functions import columns as C
from attrition.functions import kernels as K

CELLS = [(a, p) for a in (0, 1) for p in (0, 1)]


def confusion_matrix(scored: DataFrame, by: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(by..., actual, predicted, n) with all four cells of every group."""
    counts = scored.groupBy(*by, F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = scored.select(*by).distinct().select(
        *by, F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                 for a, p in CELLS])).alias("_c")).select(*by, "_c.actual", "_c.predicted")
    return grid.join(counts, by + ["actual", "predicted"], "left") \
        .select(*by, F.col("actual").cast("int"), F.col("predicted").cast("int"),
                F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def per_class(scored: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: n, accuracy, and precision / recall / F1 / support of each class."""
    y, p = F.col(label), F.col(prediction)
    return class_metrics(scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a, b in CELLS]))


def class_metrics(agg: DataFrame) -> DataFrame:
    """``per_class`` from the size ``n`` of each group and its cells ``c<actual><predicted>``."""
    cols = {}
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{o}{c}"), F.col(f"c{c}{o}")
        cols[f"precision_{c}"] = _ratio(tp, tp + fp)
        cols[f"recall_{c}"] = _ratio(tp, tp + fn)
        cols[f"support_{c}"] = tp + fn
    out = agg.withColumns(cols)
    out = out.withColumns({f"f1_{c}": _f1(F.col(f"precision_{c}"), F.col(f"recall_{c}")) for c in (0, 1)})
    return out.withColumn("accuracy", _ratio(F.col("c00") + F.col("c11"), F.col("n")))


def weighted_metrics(classes: DataFrame, by: list[str]) -> DataFrame:
    """Support-weighted precision, recall and F1 from ``per_class`` output."""
    n = F.col("support_0") + F.col("support_1")

    def w(m: str) -> Column:
        return _ratio(F.col(f"{m}_0") * F.col("support_0") + F.col(f"{m}_1") * F.col("support_1"), n)
    return classes.select(*by, F.col("n").cast("long"), "accuracy", w("precision").alias("precision"),
                          w("recall").alias("recall"), w("f1").alias("f1_score"))


def score_counts(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
                 positive: int = 1) -> DataFrame:
    """(by..., score, pos, neg) over rows with a non-NULL score."""
    y = F.col(label)
    return scored.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).cast("double").alias("s")).agg(
        F.count_if(y == positive).alias("pos"), F.count_if(y != positive).alias("neg"))


def roc_auc(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
            positive: int = 1) -> DataFrame:
    """Exact AUC per group, ties counting one half: (by..., positives, negatives, auc)."""
    return auc_of_counts(score_counts(scored, by, label, score, positive), by)


def auc_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``roc_auc`` from the numbers of positives and negatives at each score: (by..., s, pos, neg)."""
    run = K.running_totals(counts, by, ["s"], ["neg", "pos"])
    below = F.col("cum_neg") - F.col("neg")
    agg = run.groupBy(*by).agg(
        F.first("tot_pos").alias("positives"), F.first("tot_neg").alias("negatives"),
        F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def metrics_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``classification_metrics`` from numbers ``n`` of rows with equal label, prediction and score."""
    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    cells = counts.groupBy(*by).agg(F.sum("n").alias("n"), *[
        total((F.col("label") == a) & (F.col("prediction") == b)).alias(f"c{a}{b}") for a, b in CELLS])
    at_score = counts.where("score IS NOT NULL").groupBy(*by, F.col("score").alias("s")).agg(
        total(F.col("label") == 1).alias("pos"), total(F.col("label") != 1).alias("neg"))
    auc = auc_of_counts(at_score, by).select(*by, F.col("auc").alias("roc_auc"))
    return weighted_metrics(class_metrics(cells), by).join(auc, by, "left")


def classification_metrics(scored: DataFrame, by: list[str], label: str = "label",
                           prediction: str = "prediction", score: str = "score") -> DataFrame:
    """(by..., n, accuracy, precision, recall, f1_score, roc_auc) with weighted averages."""
    if not by:
        whole = scored.withColumn("_all", F.lit(1))
        return classification_metrics(whole, ["_all"], label, prediction, score).drop("_all")
    metrics = weighted_metrics(per_class(scored, by, label, prediction), by)
    auc = roc_auc(scored, by, label, score).select(*by, F.col("auc").alias("roc_auc"))
    return metrics.join(auc, by, "left")


def class_report(scored: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class, macro and weighted rows of precision, recall, F1 and support."""
    cls = per_class(scored, by, label, prediction)
    n = F.col("support_0") + F.col("support_1")
    rows = []
    for c in (0, 1):
        rows.append(F.struct(F.lit(str(c)).alias("class"), F.col(f"precision_{c}").alias("precision"),
                             F.col(f"recall_{c}").alias("recall"), F.col(f"f1_{c}").alias("f1_score"),
                             F.col(f"support_{c}").cast("long").alias("support")))
    macro = [(F.col(f"{m}_0") + F.col(f"{m}_1")) / 2.0 for m in ("precision", "recall", "f1")]
    rows.append(F.struct(F.lit("macro avg").alias("class"), macro[0].alias("precision"), macro[1].alias("recall"),
                         macro[2].alias("f1_score"), n.cast("long").alias("support")))
    weighted = [_ratio(F.col(f"{m}_0") * F.col("support_0") + F.col(f"{m}_1") * F.col("support_1"), n)
                for m in ("precision", "recall", "f1")]
    rows.append(F.struct(F.lit("weighted avg").alias("class"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1_score"), n.cast("long").alias("support")))
    return cls.select(*by, F.explode(F.array(*rows)).alias("_r")).select(*by, "_r.*")


def roc_auc_ovr(scored: DataFrame, by: list[str], label: str = "label", score_1: str = "score",
                score_0: str = "score_0") -> DataFrame:
    """One-versus-rest AUC of each class with macro and support-weighted means."""
    base = scored.where(F.col(score_1).isNotNull())
    a1 = roc_auc(base, by, label, score_1, positive=1).select(*by, F.col("auc").alias("auc_class_1"),
                                                              F.col("positives").alias("_n1"))
    a0 = roc_auc(base.where(F.col(score_0).isNotNull()), by, label, score_0, positive=0) \
        .select(*by, F.col("auc").alias("auc_class_0"), F.col("positives").alias("_n0"))
    j = a1.join(a0, by, "full")
    macro = (F.col("auc_class_0") + F.col("auc_class_1")) / 2.0
    weighted = (F.col("auc_class_0") * F.col("_n0") + F.col("auc_class_1") * F.col("_n1")) / (F.col("_n0") + F.col("_n1"))
    return j.select(*by, "auc_class_0", "auc_class_1", macro.alias("auc_macro"), weighted.alias("auc_weighted"))


def _curve_base(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    counts = score_counts(scored, by, label, score)
    run = K.running_totals(counts, by, ["s"], ["neg", "pos"])
    return run.withColumns({"pos_ge": F.col("tot_pos") - F.col("cum_pos") + F.col("pos"),
                            "neg_ge": F.col("tot_neg") - F.col("cum_neg") + F.col("neg")})


def roc_curve(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., threshold, fpr, tpr) at every distinct score of groups with both classes."""
    run = _curve_base(scored, by, label, score).where((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0))
    return run.select(*by, F.col("s").alias("threshold"), (F.col("neg_ge") / F.col("tot_neg")).alias("fpr"),
                      (F.col("pos_ge") / F.col("tot_pos")).alias("tpr"))


def pr_curve(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., threshold, precision, recall) at every distinct score of groups with a positive."""
    run = _curve_base(scored, by, label, score).where(F.col("tot_pos") > 0)
    return run.select(*by, F.col("s").alias("threshold"),
                      (F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))).alias("precision"),
                      (F.col("pos_ge") / F.col("tot_pos")).alias("recall"))


def quality_gate(metrics: DataFrame, by: list[str], minimums: dict | None = None) -> DataFrame:
    """(by..., metric, value, minimum, passed) plus an 'all' row per group."""
    minimums = minimums or spec.GATE_MINIMUMS
    rows = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                     F.lit(float(t)).alias("minimum"),
                     F.coalesce(F.col(m) >= F.lit(float(t)), F.lit(False)).alias("passed"))
            for m, t in minimums.items()]
    every = C.all_of([F.coalesce(F.col(m) >= F.lit(float(t)), F.lit(False)) for m, t in minimums.items()])
    rows.append(F.struct(F.lit("all").alias("metric"), F.lit(None).cast("double").alias("value"),
                         F.lit(None).cast("double").alias("minimum"), every.alias("passed")))
    return metrics.select(*by, F.explode(F.array(*rows)).alias("_g")).select(*by, "_g.*")


def composite_rank(metrics: DataFrame, key: str = "model_id") -> DataFrame:
    """Equal-weight mean of the five metrics (NULL as 0); rank 1 wins, ties by key.

    The window spans one row per model, a bounded set.
    """
    composite = C.sum_of([F.coalesce(F.col(m), F.lit(0.0)) for m in spec.METRICS]) / 5.0
    scored = metrics.select(key, composite.alias("composite"))
    rank = F.row_number().over(Window.orderBy(F.col("composite").desc(), F.col(key)))
    return scored.withColumn("rank", rank.cast("int")).withColumn("winner", F.col("rank") == 1)
