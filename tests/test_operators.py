"""Operators on small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.functions import columns as C
from attrition.functions import kernels as K
from attrition.operators import drift as D
from attrition.operators import evaluate as E
from attrition.operators import features as FE
from attrition.operators import split as SP


def scored(spark, labels, scores, threshold=0.5):
    rows = [("m", y, int(s > threshold), float(s)) for y, s in zip(labels, scores)]
    return spark.createDataFrame(rows, "model_id string, label int, prediction int, score double")


def test_five_scores(spark):
    df = scored(spark, [0, 1, 1, 0, 1], [.2, .7, .4, .1, .8])
    cm = {(r.actual, r.predicted): r.n for r in E.confusion_matrix(df, ["model_id"]).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 2}
    m = E.classification_metrics(df, ["model_id"]).first()
    assert m.accuracy == pytest.approx(0.8)
    assert m.precision == pytest.approx(0.866667, abs=1e-6)
    assert m.f1_score == pytest.approx(0.8)
    assert m.roc_auc == pytest.approx(1.0)


def test_ten_scores_auc_with_brute_force(spark):
    y = [0, 1, 1, 0, 1, 1, 0, 0, 1, 0]
    s = [.2, .7, .4, .1, .8, .9, .3, .6, .7, .2]
    auc = E.roc_auc(scored(spark, y, s), ["model_id"]).first().auc
    pos = [b for a, b in zip(y, s) if a == 1]
    neg = [b for a, b in zip(y, s) if a == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute) and auc == pytest.approx(0.96)


def test_auc_single_class_is_null(spark):
    assert E.roc_auc(scored(spark, [1, 1], [.3, .4]), ["model_id"]).first().auc is None


def test_roc_curve_ends_at_one(spark):
    curve = E.roc_curve(scored(spark, [0, 1, 1, 0], [.1, .4, .4, .9]), ["model_id"]).orderBy("threshold").collect()
    assert curve[0].tpr == 1.0 and curve[0].fpr == 1.0
    assert [c.threshold for c in curve] == [0.1, 0.4, 0.9]


def test_tenure_groups_and_custom_bins(spark):
    df = spark.createDataFrame([(t,) for t in [0, 1, 12, 13, 100, 101, None]], "tenure int")
    groups = [r[0] for r in df.select(F.coalesce(C.right_closed_bin(F.col("tenure"), [0, 12, 24, 48, 72, 100], False),
                                                 F.lit(-1))).collect()]
    assert groups == [-1, 0, 0, 1, 4, -1, -1]
    df2 = spark.createDataFrame([(t,) for t in [-1, 0, 12, 13, 100, 101]], "tenure int")
    custom = [r[0] for r in df2.select(C.right_closed_bin(F.col("tenure"), [0, 12, 24, 48, 72, 100], True)).collect()]
    assert custom == [None, 0, 0, 1, 4, None]


def test_quantile_bins_merge_repeated_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 2, 3, 4, 5]], "x double")
    edges = FE.fit_quantile_edges(df, "x")
    assert edges == [1.0, 1.5, 3.25, 5.0]
    bins = [r[0] for r in df.select(FE.bin_by_edges(F.col("x"), edges)).collect()]
    assert bins == [0, 0, 0, 0, 1, 1, 2, 2]


def test_uniform_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 2.5, 5.0, 10.0, float("nan")]], "x double")
    edges = FE.fit_uniform_edges(df, "x", 4)
    assert [r[0] for r in df.select(FE.bin_uniform(F.col("x"), edges)).collect()] == [0, 0, 1, 3, None]


def test_exact_quantiles_match_numpy_and_ignore_partitioning(spark):
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.normal(size=500).round(2)] + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    qs = [0.1, 0.25, 0.5, 0.9]
    clean = [v for v in values if v is not None and not math.isnan(v)]
    for parts in (1, 7):
        got = {r.q: r.value for r in K.exact_quantiles(df.repartition(parts), [], "x", qs).collect()}
        for q in qs:
            assert got[q] == pytest.approx(float(np.quantile(clean, q)))


def test_split_sizes_and_stratification(spark):
    rows = [(f"c{i}", i % 7 == 0 and 1 or 0) for i in range(203)]
    df = spark.createDataFrame(rows, "id string, label int")
    a = {r.id: r.split for r in SP.assign_splits(df, ["id"], "label", 42).collect()}
    b = {r.id: r.split for r in SP.assign_splits(df.repartition(5), ["id"], "label", 42).collect()}
    assert a == b
    n = len(rows)
    test = math.ceil(0.2 * n)
    val = math.ceil(0.125 * (n - test))
    sizes = {s: list(a.values()).count(s) for s in ("test", "validation", "train")}
    assert sizes == {"test": test, "validation": val, "train": n - test - val}
    pos = sum(r[1] for r in rows)
    for s, size in sizes.items():
        got = sum(1 for (i, y) in rows if y == 1 and a[i] == s)
        assert abs(got - pos / n * size) < 1


def test_cuts_by_several_counts_equal_sorted_hashes(spark, monkeypatch):
    """Folds are the even pieces of each class in hash order, however many counts it takes to find them."""
    df = spark.range(3000).selectExpr("id", "if(id % 5 = 0, null, cast(id % 3 as int)) as label")
    once = {r.id: r.fold for r in SP.stratified_folds(df, ["id"], "label", 4, 3).collect()}
    monkeypatch.setattr(SP, "FEW_ROWS", 0)
    assert once == {r.id: r.fold for r in SP.stratified_folds(df.repartition(3), ["id"], "label", 4, 3).collect()}
    hashes = df.select("id", "label", F.shiftrightunsigned(F.xxhash64(F.lit(3), "id"), 1).alias("h")).collect()
    for label in (None, 0, 1, 2):
        ordered = [once[r.id] for r in sorted(hashes, key=lambda r: r.h) if r.label == label]
        assert ordered == sorted(ordered)
        sizes = [ordered.count(fold) for fold in range(4)]
        assert max(sizes) - min(sizes) <= 1
    assert SP.stratified_folds(df.limit(0), ["id"], "label").count() == SP.assign_splits(df.limit(0), ["id"], "label").count() == 0
    few = [r.split for r in SP.assign_splits(df.limit(1), ["id"], "label").collect()]
    assert few == ["test"]


def test_ks_statistic_against_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [float(v) for v in rng.normal(size=300).round(1)]
    cur = [float(v) for v in (rng.normal(size=200) + 0.3).round(1)]
    bdf = spark.createDataFrame([(v,) for v in base], "x double")
    cdf = spark.createDataFrame([(v,) for v in cur], "x double")
    d = D.DriftFrame(bdf, cdf, kinds={"x": "numeric"})
    got = D.ks_test(d).first().statistic
    grid = sorted(set(base + cur))
    brute = max(abs(sum(v <= g for v in base) / len(base) - sum(v <= g for v in cur) / len(cur)) for g in grid)
    assert got == pytest.approx(brute)
    assert D.ks_test(D.DriftFrame(bdf, bdf, kinds={"x": "numeric"})).first().statistic == 0.0


def test_z_test_p_value_is_normal_tail(spark):
    bdf = spark.createDataFrame([("a",)] * 30 + [("b",)] * 70, "c string")
    cdf = spark.createDataFrame([("a",)] * 50 + [("b",)] * 50, "c string")
    row = D.z_test(D.DriftFrame(bdf, cdf, kinds={"c": "categorical"})).first()
    assert row.p_value == pytest.approx(math.erfc(abs(row.z) / math.sqrt(2)))


def test_parse_decimal_rules(spark):
    texts = [" 12.5 ", "1,234.5", "n/a", " ", None, "-3", ".5", "7."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_decimal("t")).collect()]
    assert got == [12.5, None, None, None, None, -3.0, 0.5, 7.0]


def test_label_codes_treat_null_as_category_and_unseen_as_minus_one(spark):
    fit = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    vocab = FE.vocabulary(FE.fit_label_codes(fit, ["c"]))
    assert vocab == {"c": {"a": 0, "b": 1, "nan": 2}}
    apply = spark.createDataFrame([("a",), (None,), ("z",)], "c string")
    assert [r.c_code for r in FE.apply_label_codes(apply, vocab).collect()] == [0, 2, -1]


def test_fused_row_checks_equal_separate_checks(spark, tiny):
    from attrition.operators import quality as Q
    from attrition.sources import tables

    df = tables.extracts(spark, tiny)
    by = ["snapshot_at"]
    fused = Q.row_checks(df, by)
    separate = Q.check_castable(df, by=by).unionByName(Q.null_profile(df, by=by)) \
        .unionByName(Q.range_check(df, by=by)).unionByName(Q.class_balance(df, by=by))
    key = lambda r: (str(r.snapshot_at), r.check, str(r.column), r.metric)
    assert sorted(map(tuple, fused.collect()), key=str) == sorted(map(tuple, separate.collect()), key=str)


def test_approx_profile_close_to_exact(spark, tiny):
    from attrition.operators import profile as P
    from attrition.sources import tables

    df = tables.extracts(spark, tiny)
    approx = {r.column: r for r in P.approx_profile(df).collect()}
    for c in df.columns:
        exact = df.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert abs(approx[c].distinct_estimate - exact) <= 0.05 * exact
        assert approx[c].null_count == df.where(F.col(c).isNull()).count()


def test_large_vocabulary_join_path_equals_literal_path(spark):
    fit = spark.createDataFrame([("b", "x"), ("a", None), ("c", "y")], "c string, d string")
    codes = FE.fit_label_codes(fit, ["c", "d"])
    small = FE.vocabulary(codes)
    large = FE.vocabulary(codes, limit=1)
    assert isinstance(small, dict) and not isinstance(large, dict)
    rows = spark.createDataFrame([("a", "y"), (None, None), ("z", "x")], "c string, d string")
    key = lambda r: (str(r.c), str(r.d))
    got_small = sorted(((r.c, r.d, r.c_code, r.d_code) for r in FE.apply_label_codes(rows, small).collect()), key=str)
    got_large = sorted(((r.c, r.d, r.c_code, r.d_code) for r in FE.apply_label_codes(rows, large).collect()), key=str)
    assert got_small == got_large


def test_daily_groups_use_utc_whatever_the_session_zone(spark):
    from attrition.operators import scoring as SC

    # Predictions made up for the test: one just before and one just after UTC midnight.
    rows = spark.sql("""SELECT * FROM VALUES
        (1L, 'c1', 'm', timestamp'2025-03-01 23:30:00', timestamp'2025-03-01 23:30:00', 'batch', 1, 0.3D, 0.7D),
        (2L, 'c2', 'm', timestamp'2025-03-02 00:30:00', timestamp'2025-03-02 00:30:00', 'batch', 0, 0.8D, 0.2D)
        AS t(prediction_id, customerID, model_id, scored_at, logged_at, channel, prediction,
             probability_class_0, probability_class_1)""")
    expected = sorted(r.total for r in SC.prediction_summary(rows).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = SC.prediction_summary(rows).select(F.unix_seconds("day").alias("d"), "total").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(r.total for r in days) == expected == [1, 1]
    assert sorted(r.d % 86400 for r in days) == [0, 0]


def test_unlabelled_extract_has_no_severe_imbalance(spark):
    from attrition.operators.quality import class_balance
    found = {r.metric: r.value for r in class_balance(spark.createDataFrame([(None,)], "Churn string")).collect()}
    assert found == {"churn_rate": None, "severe_imbalance": 0.0}


def test_missing_categories_get_minus_one(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("nan",), (None,)], "x string")
    vocab = FE.vocabulary(FE.fit_label_codes(fit, ["x"], missing=None))
    rows = spark.createDataFrame([("a",), ("b",), ("nan",), (None,), ("new",)], "x string")
    assert [r.x_code for r in FE.apply_label_codes(rows, vocab, missing=None).collect()] == [0, 1, 2, -1, -1]


def test_label_leakage_equals_pair_counts(spark):
    from attrition.operators import leakage

    fit = [("y", 1.0, 1), ("y", 2.0, 1), ("n", 3.0, 0), ("n", 4.0, 1), (None, 5.0, 0)]
    test = [("y", 1.5, 1), ("n", None, 0), ("new", 3.5, 1), (None, 4.5, 0), ("y", 9.0, 0)]
    schema = "c string, v double, label int"
    kinds = spark.createDataFrame([("c", "categorical"), ("v", "numeric")], "column string, kind string")
    got = {r.column: r for r in leakage.label_leakage(spark.createDataFrame(fit, schema), spark.createDataFrame(test, schema), kinds).collect()}
    share = {"y": 1.0, "n": 0.5, None: 0.0}
    pos, neg = ([share.get(c, 0.6) for c, _, y in test if y == k] for k in (1, 0))
    auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(got["c"].auc - auc) < 1e-12 and not got["c"].leaks and 0 <= got["v"].auc <= 1


def test_schema_check_sees_missing_extra_and_mistyped_columns(spark):
    from attrition import spec
    from attrition.operators import quality

    names = [c for c in spec.SOURCE_COLUMNS if c != "Contract"] + ["region"]
    rows = {(r.column, r.metric): (r.value, r.severity) for r in quality.check_schema(spark.createDataFrame([], ", ".join(f"`{c}` string" for c in names))).collect()}
    assert rows["Contract", "missing"] == (1.0, "error") and rows["region", "extra"] == (1.0, "warning")
    assert rows["tenure", "integer_type"] == (0.0, "error") and rows["gender", "missing"] == (0.0, "info")
