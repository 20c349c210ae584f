"""Licence notices in texts, found by a trained paragraph classifier.

Paragraphs become sparse sets of those words and word pairs that known notices
hold. A logistic regression over these tells licence families from ordinary
text; it learns from parts of the known notices and from the whole corpus. What
it takes for a notice is compared with the family's notices: close ones confirm
the family, the rest are reported as ``unknown``. Everything runs as DataFrame
operations and MLlib transformers.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.text import reliable

#: Licence families and the opening words of their notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Released under the BSD License."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
FAMILIES = sorted({family for family, _ in NOTICES})
FEATURES = 1 << 14
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


def word_list(text: F.Column) -> F.Column:
    """Lower-cased runs of letters and digits; every character beyond ASCII counts as a letter."""
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")


def paragraphs(docs: DataFrame) -> DataFrame:
    """Every line of every text that holds words: doc_id, line (from 0) and words."""
    lines = docs.select(F.col("doc_id"), F.posexplode(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")).alias("line", "paragraph"))
    return lines.withColumn("words", word_list(F.col("paragraph"))).where(F.size("words") > 0)


def known_grams(rows: DataFrame) -> DataFrame:
    """Add ``grams``: the words and word pairs of ``words`` that also stand in a known notice, in fixed order."""
    templates = [[w for w in re.split(SEPARATORS, notice.lower()) if w] for _, notice in NOTICES]
    known = sorted({gram for words in templates for gram in (*words, *map(" ".join, zip(words, words[1:])))})
    pairs = NGram(n=2, inputCol="words", outputCol="_pairs").transform(rows)
    return pairs.withColumn("grams", F.array_intersect(F.array(*map(F.lit, known)), F.concat("words", "_pairs"))).drop("_pairs")


def features(rows: DataFrame) -> DataFrame:
    """Add the sparse vector of ``grams``."""
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows)


def notices(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame(NOTICES, "family string, notice string")
    return rows.select("family", word_list(F.col("notice")).alias("template"))


def word_pairs(words: F.Column) -> F.Column:
    """The distinct pairs of neighbouring words; none if there are fewer than two words."""
    return F.array_distinct(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))))


def fit_licences(docs: DataFrame, min_trace: float = 0.2) -> tuple[PipelineModel, float]:
    """The classifier and the chance of being a notice that ordinary paragraphs stay under.

    Ordinary text is learned from the paragraphs of all documents, counted by the
    grams they share with notices; half of the paragraphs only set the second
    value, so that one ordinary paragraph in a thousand passes it. Paragraphs that
    speak of licences, or hold ``min_trace`` of a known notice's word pairs, don't
    count as ordinary. One shared pair is no trace, since short notices have pairs
    like "under the". Ordinary text and notices weigh the same in the fit, however
    large the corpus is.
    """
    spark = docs.sparkSession
    known = notices(spark).withColumn("label", F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double"))
    # All parts of a notice from four words on: texts quote notices in part.
    parts = known.withColumn("from", F.explode(F.sequence(F.lit(1), F.size("template") - 3))) \
        .withColumn("n", F.explode(F.sequence(F.lit(4), F.size("template") - F.col("from") + 1))) \
        .select("label", F.slice("template", F.col("from"), F.col("n")).alias("words"))
    signs = [w for (w,) in known.select(F.explode("template").alias("w")).where(F.col("w").startswith("licens")).distinct().collect()]
    counted = reliable(known_grams(paragraphs(docs)).groupBy("grams", (F.xxhash64("doc_id", "line") % 2 == 0).alias("fitted")).agg(F.count(F.lit(1)).alias("n")))
    known_pairs = [r.pairs for r in known.select(word_pairs(F.col("template")).alias("pairs")).collect()]
    shared = lambda pairs: F.size(F.array_intersect(F.col("grams"), F.array(*map(F.lit, pairs))))
    traces = [shared(pairs) >= max(2, min_trace * len(pairs)) for pairs in known_pairs]
    ordinary = reliable(counted.where(~F.arrays_overlap("grams", F.array(*map(F.lit, signs))) & ~reduce(or_, traces)))
    plain = ordinary.where("fitted")
    share = parts.count() / (plain.agg(F.sum("n")).first()[0] or 1)
    training = reliable(features(known_grams(parts).select("label", "grams", F.lit(1.0).alias("weight"))
                                 .unionByName(plain.select(F.lit(0.0).alias("label"), "grams", (F.col("n") * share).alias("weight")))))
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=1e-4, weightCol="weight").fit(training)
    notice = 1 - vector_to_array("probability")[0]
    passed = model.transform(features(ordinary.where("NOT fitted"))).groupBy(F.round(notice, 6).alias("p")).agg(F.sum("n").alias("n")) \
        .agg(F.percentile("p", 0.999, F.col("n"))).first()[0]
    return model, max(0.5, passed or 0.0)


def find_licences(docs: DataFrame, model: PipelineModel, least: float, min_similarity: float = 0.7, min_trace: float = 0.2) -> DataFrame:
    """One row for each paragraph taken for a licence notice: doc_id, line, family, probability, similarity.

    ``similarity`` is the largest part of a notice's word pairs that the
    paragraph holds, over the notices of the likeliest family; below
    ``min_similarity`` the family is ``unknown``, and below ``min_trace`` the
    comparison rejects the paragraph. Null and empty texts give no
    rows; repeated rows are each reported.
    """
    p = vector_to_array("probability")
    likely = model.transform(features(known_grams(paragraphs(docs)))).where(1 - p[0] > least) \
        .select("doc_id", "line", "words", F.slice(p, 2, len(FAMILIES)).alias("p"), (1 - p[0]).alias("probability"))
    found = likely.where("size(words) > 1").withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("p", F.array_max("p")).cast("int")))
    templates = notices(docs.sparkSession).groupBy("family").agg(F.collect_list("template").alias("templates"))
    share = lambda t: F.size(F.array_intersect(word_pairs(t), word_pairs(F.col("words")))) / F.size(word_pairs(t))
    return found.join(F.broadcast(templates), "family") \
        .withColumn("similarity", F.array_max(F.transform("templates", share))).where(F.col("similarity") >= min_trace) \
        .select("doc_id", "line", F.when(F.col("similarity") >= min_similarity, F.col("family")).otherwise("unknown").alias("family"), "probability", "similarity")
