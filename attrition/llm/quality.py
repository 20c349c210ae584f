"""Quality grades of texts by ordinal regression on hashed character trigrams.

A cumulative-link model has one weight for each hashed trigram, shared by all
grades, and ordered thresholds between grades: P(grade <= k) is the logistic
function of threshold k minus the text's score. It gives the expected grade and
the chance of reaching a wanted grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import chunks, string_bytes, whole_texts

#: log2 of the number of trigram buckets.
BUCKET_BITS = 12


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram within a text, and where each text's trigrams start."""
    data, bounds = string_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    d = data.astype(np.uint32)
    bucket = ((d[:-2] * np.uint32(0x9E3779B1) + d[1:-1] * np.uint32(0x85EBCA77) + d[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(len(bucket) + 2, bool)
    inside[[*(bounds[1:][bounds[1:] > 0] - 1), *(bounds[1:][bounds[1:] > 1] - 2)]] = False
    inside[-2:] = False
    return bucket[inside[:-2]], np.concatenate([[0], np.cumsum(inside)])[bounds]


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        bucket, first = trigram_buckets(texts)
        total = np.concatenate([[0], np.cumsum(self.weights[bucket])])
        return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)

    def reaches(self, scores: np.ndarray) -> np.ndarray:
        """For each text, the chance that its grade is above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -30, 30)))


def fit_grades(docs: DataFrame, grades: DataFrame, max_examples: int = 3_000, steps: int = 400, decay: float = 1e-6) -> OrdinalModel:
    """Fit on at most ``max_examples`` graded documents, chosen by a hash of their id.

    ``grades`` has doc_id and grade, integers from 0. Rows with a null are left
    out; a document graded twice takes the lower grade.
    """
    known = grades.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                bucket, first = trigram_buckets(part["text"])
                size = 1 << BUCKET_BITS
                rows = [np.bincount(bucket[a:b], minlength=size) / max(b - a, 1) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "grade": part["grade"],
                                                  "shares": pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())})

    rows = whole_texts(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(count, "doc_id long, grade int, shares binary").toPandas().sort_values("doc_id")
    if not len(rows):
        return OrdinalModel(np.zeros(1 << BUCKET_BITS), np.zeros(1))
    x = np.frombuffer(b"".join(rows["shares"]), np.float32).reshape(len(rows), -1)
    grade = rows["grade"].to_numpy()
    levels = max(int(grade.max()), 1)
    above = (grade[:, None] > np.arange(levels)).astype(np.float32)
    share = np.clip(above.mean(0), 0.01, 0.99)
    # Thresholds stay in order as a first value and positive gaps.
    start = np.log((1 - share) / share)
    parameters = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    scale = 1 / np.sqrt(np.mean(x ** 2, axis=0) + 1e-8)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        w, gaps = parameters[: x.shape[1]], np.exp(parameters[x.shape[1] + 1:])
        thresholds = parameters[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])
        error = 1 / (1 + np.exp(np.clip(thresholds - (x @ (w * scale).astype(np.float32))[:, None], -30, 30))) - above
        by_threshold = -error.mean(0)
        gradient = np.concatenate([scale * (error.sum(1).astype(np.float32) @ x) / len(x) + decay * w, [by_threshold.sum()],
                                   gaps * (by_threshold[::-1].cumsum()[::-1][1:])])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        parameters = parameters - 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    gaps = np.exp(parameters[x.shape[1] + 1:])
    return OrdinalModel(parameters[: x.shape[1]] * scale, parameters[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)]))


def grade_texts(docs: DataFrame, model: OrdinalModel, wanted: int = 1, chance: float = 0.5) -> DataFrame:
    """Rows (doc_id, expected_grade, tail_probability, kept).

    ``tail_probability`` is the chance of a grade of at least ``wanted``; texts
    with at least ``chance`` are kept. Empty and null texts have the score 0.
    Repeated rows are each graded.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                reached = model.reaches(model.scores(part["text"]))
                tail = reached[:, wanted - 1]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "expected_grade": reached.sum(1), "tail_probability": tail, "kept": tail >= chance})

    return whole_texts(docs).mapInArrow(grade, "doc_id long, expected_grade double, tail_probability double, kept boolean")
