"""Features that give the label away on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions import columns as C
from attrition.operators import drift, evaluate


def label_leakage(fit: DataFrame, test: DataFrame, kinds: DataFrame, limit: float = 0.9) -> DataFrame:
    """Score ``test`` rows by one feature at a time and report each feature's AUC.

    A row's score is the share of label 1 among ``fit`` rows with the same value,
    or among all of them if none has it. Numeric features (see ``kinds``: column,
    kind) are compared by decile bins of ``fit``; NULL is a value of its own.
    Rows are reduced to counts per value before the two sides meet.
    """
    known = {r["column"]: r["kind"] for r in kinds.select("column", "kind").collect()}
    edges = drift.baseline_deciles(fit, [c for c, kind in known.items() if kind == "numeric"])

    def counts(rows: DataFrame) -> DataFrame:
        cells = []
        for c, kind in known.items():
            value = F.col(c)
            if kind == "numeric":
                x = C.nan_to_null(value.cast("double"))
                value = F.when(x.isNotNull(), C.sum_of([F.lit(0), *[(x > e).cast("int") for e in edges.get(c, [])]]))
            cells.append(F.struct(F.lit(c).alias("column"), value.cast("string").alias("value")))
        return rows.select("label", F.explode(F.array(*cells)).alias("x")).groupBy("x.column", "x.value").agg(
            F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))

    overall = fit.agg(F.avg("label")).first()[0]
    share = counts(fit).select(F.col("column").alias("_c"), F.col("value").alias("_v"), (F.col("pos") / (F.col("pos") + F.col("neg"))).alias("share"))
    scored = counts(test).join(share, (F.col("column") == F.col("_c")) & F.col("value").eqNullSafe(F.col("_v")), "left")
    by_score = scored.groupBy("column", F.coalesce("share", F.lit(overall)).alias("s")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    auc = evaluate.auc_of_counts(by_score, ["column"])
    return kinds.select("column", "kind").join(auc, "column", "left") \
        .select("column", "kind", "auc", F.coalesce(F.col("auc") >= limit, F.lit(False)).alias("leaks"))
