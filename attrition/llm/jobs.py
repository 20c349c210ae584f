"""Corpus jobs of (spark, folder): each reads whole tables of the folder and returns its result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import (alignment, clusters, contamination, exact_copies, licences, near_copies, packing, quality, repeats, shards,
                           token_files, toxicity)
from attrition.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids and list each document's place and checksum as read back."""
    path = run_folder(spark, "token_files")
    token_files.write_tokens(table(spark, folder, "documents"), path, vocabulary_file())
    return token_files.token_digests(token_files.read_tokens(spark, path))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text that stays: the one with the largest id."""
    return exact_copies.copy_groups(table(spark, folder, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence of at most 2048 tokens."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), vocabulary_file()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is held out of the labelled examples."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels.where(~held_out)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "evidence")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages to cut because an earlier document holds them already, with their offsets."""
    return repeats.repeated_passages(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions that documents hold, word for word or with other values."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document: 0 junk, 1 readable but toxic, 2 good; keep those likely to reach 1."""
    labels = table(spark, folder, "labels")
    grades = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.col("toxic")).alias("grade"))
    docs = table(spark, folder, "documents")
    return quality.grade_texts(docs, quality.fit_grades(docs, grades.where("grade IS NOT NULL")))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of all documents that state a licence, with its family."""
    docs = table(spark, folder, "documents")
    return licences.find_licences(docs, *licences.fit_licences(docs))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, through links."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"), width=4, threshold=85)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Place every vector of 64 components in one of 16 clusters, with exact integer distances."""
    vectors = clusters.integer_vectors(table(spark, folder, "embeddings"), size=64, scale=64)
    centroids = clusters.fit_centroids(vectors, clusters=16, rounds=3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return clusters.assign(vectors, centroids).withColumn(
        "centroid_sha256", clusters.literal(digests, "array<string>")[F.col("cluster")])


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents, in order of id, to 40 shards of near-equal bytes; each document also costs 16 bytes."""
    placed = shards.balanced_shards(table(spark, folder, "documents"), run_folder(spark, "shards"), shards=40, overhead=16)
    return placed.select("doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a sentence-piece vocabulary in every document."""
    return alignment.aligned_documents(table(spark, folder, "documents"), run_folder(spark, "alignment"),
                                       vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
