"""Repeated passages wherever they stand, against a plain search for earlier runs of words."""

from __future__ import annotations

import random

from attrition.llm import repeats


def test_inline_passages_and_short_lines_are_found_whole(spark):
    draw = random.Random(3)
    prose = lambda n: [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]
    rows = []
    for i in range(0, 60, 2):
        passage = prose(20 + i)
        rows += [(i, " ".join(prose(9) + passage + prose(30))), (i + 1, " ".join(prose(i) + passage + prose(7)))]
    rows += [(100, "Top line here\nAll rights reserved\nbody one"), (101, "Other top\nAll rights reserved\nbody two"), (102, "again " * 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {r.doc_id: (texts[r.doc_id][r.begin: r.end], r.words, r.first_doc_id) for r in repeats.repeated_passages(docs).collect()}
    expected = {i + 1: (" ".join(texts[i].split()[9:-30]), 20 + i, i) for i in range(0, 60, 2)}
    assert found == expected | {101: ("All rights reserved", 3, 100), 102: (" ".join(["again"] * 70), 70, 102)}
