"""Scalers, feature selection and drift distances on a few rows, with answers worked out by hand."""

from __future__ import annotations

import math

import pytest

from attrition.operators import drift as D
from attrition.operators import features as FE


def column(spark, values, kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_scalers(spark):
    rows = column(spark, [0.0, 1.0, 2.0, 3.0, 4.0])
    stats = FE.fit_moments(rows, ["x"])
    for scale, expected in ((FE.scale_standard, 2 / math.sqrt(2)), (FE.scale_minmax, 1.0), (FE.scale_robust, 1.0)):
        scaled = {r[0]: r[1] for r in scale(rows, stats, ["x"]).collect()}
        assert scaled[4.0] == pytest.approx(expected), scale.__name__
    # Fitted state is applied as it is: values outside the fitted range stay outside.
    assert FE.scale_minmax(column(spark, [8.0]), stats, ["x"]).first()[1] == 2.0


def test_anova_of_two_classes(spark):
    """Class means 2 and 5 around 3.5: 13.5 between the classes, 4 / 4 within them."""
    rows = spark.createDataFrame([(0, 1.0, 1.0), (0, 2.0, 1.0), (0, 3.0, 2.0), (1, 4.0, 1.0), (1, 5.0, 2.0), (1, 6.0, 1.0)],
                                 "label int, x double, y double")
    found = {r.feature: r for r in FE.anova_scores(rows, ["x", "y"], "label").collect()}
    assert found["x"].f_score == pytest.approx(13.5) and found["y"].f_score == pytest.approx(0.0)
    assert (found["x"]["rank"], found["y"]["rank"]) == (1, 2)


def test_wasserstein_of_a_shift_by_one(spark):
    base, moved = column(spark, [0.0, 1.0, 2.0, 3.0]), column(spark, [1.0, 2.0, 3.0, 4.0])
    row = D.wasserstein(D.DriftFrame(base, moved, kinds={"x": "numeric"})).first()
    assert row.distance == pytest.approx(1 / math.sqrt(1.25)) and row.drifted


def test_category_distances(spark):
    frame = lambda a, b: D.DriftFrame(column(spark, a, "string"), column(spark, b, "string"), kinds={"x": "categorical"})
    row = D.jensen_shannon(frame(["a", "b"], ["a", "a"])).first()
    half = (0.5 * math.log(0.5 / 0.75) + 0.5 * math.log(0.5 / 0.25) + math.log(1 / 0.75)) / 2
    assert row.distance == pytest.approx(math.sqrt(half)) and row.drifted
    row = D.chi_square(frame(["a"] * 30 + ["b"] * 10, ["a"] * 20 + ["b"] * 20)).first()
    # 30 and 10 are expected: 100 / 30 + 100 / 10, with one degree of freedom.
    assert row.statistic == pytest.approx(40 / 3) and row.p_value == pytest.approx(math.erfc(math.sqrt(40 / 3 / 2)), rel=1e-4)
    assert row.new_values == 0 and row.drifted
