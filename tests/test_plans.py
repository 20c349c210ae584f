"""Physical plans stay on the JVM, prune columns and push filters to the scan."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from attrition import spec
from attrition.plans import evaluation, extracts, training
from attrition.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_no_python_and_prunes_columns(spark, tiny):
    plan = plan_text(extracts.revenue_at_risk(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_baseline_filter_reaches_the_scan(spark, tiny):
    ex = tables.extracts(spark, tiny)
    first = extracts.earliest_snapshot(ex)
    plan = plan_text(ex.where(F.col(spec.SNAPSHOT) == F.lit(first)).select(spec.ID))
    assert "PushedFilters: [IsNotNull(snapshot_at), EqualTo(snapshot_at" in plan


def test_metrics_plan_has_no_unpartitioned_window(spark, tiny):
    plan = plan_text(evaluation.classification_metrics(spark, tiny))
    assert "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line
            assert "windowspecdefinition(specifiedwindowframe" not in line


def test_search_keeps_the_better_settings_and_is_repeatable(spark, monkeypatch):
    """Twelve settings of known, made-up quality; one fails, and of two equal ones the first wins."""
    quality = {}

    def try_settings(family, folded, settings, rows_share, budget):
        for s in settings:
            quality.setdefault(str(s), len(quality))
        numbers = [quality[str(s)] for s in settings]
        return [None if n == 11 else (min(n, 9) / 10 + budget / 100, 7) for n in numbers]

    monkeypatch.setattr(training, "try_settings", try_settings)
    steps = ((12, 0.2, 0.1), (4, 0.5, 0.5), (2, 1.0, 1.0))
    trials, best = training.search("gbt", None, random.Random(1), steps)
    assert [t for t, *_, state, _ in trials if state == "COMPLETE"] == [9, 10]
    assert [t for t, *_, chosen in trials if chosen] == [9] and best["n_estimators"] == 7
    assert trials[11][2:4] == (None, "FAIL") and trials[0][3] == "PRUNED"
    assert training.search("gbt", None, random.Random(1), steps)[0] == trials


def test_weighted_f1_by_hand(spark):
    scored = spark.createDataFrame([(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2, "label int, prediction int")
    assert training._weighted_f1(scored) == pytest.approx((6 * 10 / 13 + 4 * 4 / 7) / 10)
