"""Shards: every document once, in order, gapless and of near-equal size."""

from __future__ import annotations

import random

import pytest

from attrition.llm.shards import balanced_shards
from attrition.session import run_folder

SCHEMA = "doc_id long, text string, size string, shard string"


def shards_of(spark, rows: list[tuple], shards: int, overhead: int = 16) -> list:
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    return balanced_shards(docs, run_folder(spark, "test_shards"), shards, overhead).collect()


@pytest.mark.parametrize("partitions", [3, 40])
def test_sizes_order_and_slots(spark, partitions):
    draw = random.Random(2)
    rows = [(i * 7, "é" * draw.choice([0, 1, 5, 40, 300])) for i in range(400)]
    # One text that outweighs several shards, odd rows, and many repeated rows.
    rows += [(71, "x" * 30_000), (3000, None), (3001, ""), (None, "without an id"), (None, None)] + [(1400, "same row")] * 150
    draw.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = shards_of(spark, rows, 12)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id or -1, r.text) for r in got) == sorted((i or -1, t or "") for i, t in rows)
    assert all(r.size == len(r.text.encode()) + 16 for r in got)
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id or -1 for r in ordered] == sorted(r.doc_id or -1 for r in got)
    total, start, last = sum(r.size for r in got), 0, {}
    for r in ordered:
        assert r.slot == last.get(r.shard, -1) + 1
        last[r.shard] = r.slot
        middle = start + r.size - r.size // 2
        assert r.shard == sum(total * k // 12 <= middle for k in range(1, 12))
        start += r.size


def test_small_tables(spark):
    assert shards_of(spark, [], 5) == []
    assert [(r.shard, r.slot, r.size) for r in shards_of(spark, [(1, None)], 5)] == [(2, 0, 16)]
    assert len(shards_of(spark, [(1, ""), (2, None)], 3, overhead=0)) == 2
