"""Licence notices that are common in the corpus they are searched in."""

from __future__ import annotations

from pyspark.sql import functions as F

from attrition.llm import licences


def test_common_notices_without_the_word_licence_are_found(spark):
    opening = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    rows = [(i, f"ordinary text number {i} goes on\nand has another line of words") for i in range(60)] + [(i, f"header {i}\n{opening}") for i in range(100, 140)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, *licences.fit_licences(docs)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(i, 1, "mit") for i in range(100, 140)]


def test_ordinary_text_is_learned_from_every_document(spark):
    """A text made up of single words that notices use too, in a fifth of 3,000 documents: those last by the hash of their id."""
    ids = [i for (i,) in spark.range(3000).orderBy(F.xxhash64("id")).collect()]
    passage = "forms person files copy software source program conditions terms binary"
    docs = spark.createDataFrame([(i, passage if n >= 2400 else f"ordinary text number {i}") for n, i in enumerate(ids)], "doc_id long, text string")
    model, least = licences.fit_licences(docs)
    assert licences.find_licences(docs, model, least, min_trace=0.0).count() == 0
