"""Near copies against brute force, on small texts that the tests make up."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.near_copies import near_copy_groups, without_near_copies

SCHEMA = "doc_id long, text string"


def fold(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows: list[tuple], width: int, threshold: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        w = fold(text)
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_copies(n: int) -> list[tuple]:
    """Edited copies of a few random texts, with odd rows first."""
    draw = random.Random(3)
    words = [f"W{i}é" for i in range(300)]
    bases = [draw.choices(words, k=size) for size in (3, 8, 30, 60, 250, 300)]
    rows = [(0, None), (1, ""), (2, "a"), (3, "A "), (4, "a b c"), (5, " \n")]
    for i in range(6, n):
        text = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 3, 5])):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i, " ".join(text)))
    return rows


@pytest.mark.parametrize("block_texts", [1024, 30])
def test_groups_equal_brute_force(spark, block_texts):
    rows = made_up_copies(260)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("set_id", F.lit("a column of the same name"))
    got = near_copy_groups(docs, 4, 85, block_texts=block_texts).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 4, 85)


def test_empty_table_and_one_text_per_group(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(3, text), (1, text), (2, "something else"), (4, None)], SCHEMA)
    assert sorted(r.doc_id for r in without_near_copies(docs).collect()) == [1, 2, 4]


def test_components_by_rounds_equal_one_task(spark):
    draw = random.Random(1)
    links = spark.createDataFrame([(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(k, k + 1) for k in range(400, 450)], "a long, b long")
    rows = lambda df: {(r.node, r.component) for r in df.collect()}
    assert rows(connected_components(links, small=0)) == rows(connected_components(links))
