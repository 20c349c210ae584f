"""Agreement of importances between successive runs, against a plain walk over the sorted runs."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np

from attrition.operators import stability as S
from attrition.sources import tables


def walk(rows) -> dict:
    last = {}
    for r in sorted(rows, key=lambda r: r.logged_at):
        last[r.model_id] = r
    names = {}
    for r in sorted(last.values(), key=lambda r: (r.registered_at, r.model_id)):
        values = {k: v for k, v in (r.importances or {}).items() if v is not None and not math.isnan(v)}
        if values:
            names.setdefault(r.model_name, []).append((r.model_id, values))
    out = {}
    for runs in names.values():
        for (a, x), (b, y) in zip(runs, runs[1:]):
            top = lambda v: sorted(v, key=lambda k: (-v[k], k))[:10]
            both = sorted(set(top(x)) | set(top(y)))
            p, q = [x.get(k, 0.0) for k in both], [y.get(k, 0.0) for k in both]
            r = None if len(set(p)) < 2 or len(set(q)) < 2 else round(float(np.corrcoef(p, q)[0, 1]), 9)
            out[b] = (a, len(both), r, r is not None and r >= 0.8)
    return out


def found(df) -> dict:
    return {r.model_id: (r.previous_model_id, r.n_features, None if r.correlation is None else round(r.correlation, 9), r.stable)
            for r in df.collect()}


def made_up_runs(spark):
    """Runs made up for the test: one logged late, one logged again without values, equal and missing importances."""
    day = lambda n: dt.datetime(2025, 1, n)
    nan = float("nan")
    rows = [("a", "one", day(1), day(1), {"x": 3.0, "y": 1.0, "z": 0.5}), ("b", "one", day(2), day(9), {"x": 0.6, "y": 0.2, "z": None}),
            ("c", "one", day(3), day(3), {"x": 0.1, "y": 0.9}), ("c", "one", day(3), day(3), {"x": 0.1, "y": 0.9}),
            ("d", "one", day(4), day(4), {"x": 1.0, "y": 2.0}), ("d", "one", day(4), day(8), {"x": nan, "y": None}),
            ("e", "one", day(5), day(5), {"x": 2.0, "y": 2.0}), ("f", "two", day(1), day(1), None), ("g", "two", day(2), day(2), {"q": 1.0}),
            ("h", "two", day(2), day(2), {"q": 4.0}), ("i", None, day(1), day(1), {"x": 1.0, "y": 5.0}), ("j", None, day(2), day(2), {"x": 2.0, "y": 10.0})]
    return spark.createDataFrame(rows, tables.IMPORTANCE_SCHEMA)


def test_batch_equals_walk(spark, sf001):
    for runs in (tables.run_importances(spark, sf001), made_up_runs(spark)):
        expected = walk(runs.collect())
        assert expected and found(S.importance_stability(runs)) == expected
    assert S.importance_stability(runs.limit(0)).count() == 0
