"""The monitoring history lasts over applications and doesn't depend on the order of runs."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from attrition import spec
from attrition.plans import drift, evaluation, history

OTHER_APPLICATION = """
import sys
from attrition.plans import history
from attrition.session import build_session, workspace
spark = build_session("local[2]", 2, extra={"spark.checkpoint.dir": sys.argv[1]})
history.run_month(spark, sys.argv[2], sys.argv[3], workspace(spark, "history"))
print(workspace(spark, "history"))
spark.stop()
"""


def test_repeated_months_of_two_applications_equal_both_checks_at_once(spark, tiny):
    months, shared = history.months_of(spark, tiny), tempfile.mkdtemp()
    place = os.path.dirname(os.path.dirname(os.path.abspath(history.__file__)))
    run = subprocess.run([sys.executable, "-c", OTHER_APPLICATION, shared, tiny, months[0]], capture_output=True, text=True,
                         check=True, env={**os.environ, "PYTHONPATH": os.path.dirname(place)})
    out = run.stdout.strip().splitlines()[-1]
    assert out == os.path.join(shared, "attrition", "history")
    assert history.read_history(spark, out).count() > 0
    got = history.monitoring_history(spark, tiny, out).collect()

    checked = {("drift", "subscriber_extracts", r.snapshot_at, "drift_share"): (r.drift_share, r.dataset_drift)
               for r in drift.monitor_drift_cycle(spark, tiny, tempfile.mkdtemp() + "/cycle").collect()}
    for r in evaluation.performance_by_period(spark, tiny).collect():
        checked |= {("performance", r.model_id, r.window_start, m): (r[m], r[m] < spec.MONITOR_MINIMUMS[m])
                    for m in spec.METRICS if r[m] is not None}
    found = {(r.kind, r.subject, r.period_start, r.metric): (r.value, r.breached) for r in got}
    assert len(got) == len(found) and found.keys() == checked.keys()
    assert all(abs(v - checked[k][0]) < 1e-9 and b == checked[k][1] for k, (v, b) in found.items())


def test_months_share_cleaned_rows(spark, tiny, monkeypatch, tmp_path):
    from attrition.plans import history as months

    kept, frame = [], months.D.DriftFrame

    def watched(baseline, current, **given):
        kept.append(baseline.storageLevel.useMemory and current.storageLevel.useMemory)
        return frame(baseline, current, **given)

    monkeypatch.setattr(months.D, "DriftFrame", watched)
    months.monitoring_history(spark, tiny, str(tmp_path))
    assert len(kept) > 2 and all(kept)
