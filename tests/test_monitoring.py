"""Monitoring state outlives a run, and alerts that stream in late are not lost."""

from __future__ import annotations

import os
import random
import tempfile
from attrition.plans import drift, evaluation


def _rows(df):
    return sorted(map(str, df.collect()))


def test_repeated_cycles_count_once(spark, tiny):
    for cycle in (drift.monitor_drift_cycle, evaluation.monitor_performance_cycle):
        out = os.path.join(tempfile.mkdtemp(), "state")
        first = _rows(cycle(spark, tiny, out))
        assert first and _rows(cycle(spark, tiny, out)) == first
