"""From raw documents to packed training sequences.

Five stages, each on all that the one before kept: drop toxic documents, drop
exact copies, keep one document of each group of near copies, drop documents
that hold benchmark questions, and pack the rest. ``run`` writes each stage as
Parquet in the shared folder and reads it again, so a lost executor costs no
earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import contamination, exact_copies, near_copies, packing, toxicity
from attrition.llm.jobs import table, vocabulary_file
from attrition.llm.text import row_key
from attrition.session import run_folder


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``find`` doesn't report.

    ``find`` sees a key of id and text as ``doc_id``, so a clean document stays
    when it has no id or shares one with a reported document.
    """
    rejected = find(docs.select(row_key().alias("doc_id"), "text")).select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, row_key() == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled examples mark as toxic."""
    index = toxicity.fit_examples(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return without(docs, lambda rows: toxicity.score_toxicity(rows, index).where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each text."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group that shares 80 % of its five-word shingles."""
    return near_copies.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without(docs, lambda rows: contamination.contaminated(rows, table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(packing.token_pieces(docs, vocabulary_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
