"""Token ids of a corpus in ORC files, in the order of document ids.

Each document is a row with its ids as a list of integers, which ORC stores
run-length encoded in stripes. Row indexes and Bloom filters on ``doc_id`` let a
reader skip stripes without the wanted documents, and stripes are read in
parallel. Rows carry only their place inside their file; a reader adds the
totals of the files before, so no task counts the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.text import chunks, whole_texts
from attrition.llm.tokens import PART_BYTES, crc32, encoded


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, stripe_bytes: int = 64 << 20) -> None:
    """Encode every text, append ``end_id`` and write the ids to ORC files under ``path``.

    A null text counts as empty and gives just ``end_id``; a null id comes
    first; repeated ids are ordered by text. Columns other than ``doc_id`` and
    ``text`` are ignored. An empty table writes no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, shard = 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in chunks(batch, size=PART_BYTES):
                ids, first = encoded(vocabulary, part["text"], end_id)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.full(part.num_rows, shard, np.int32)),
                    "doc_id": part["doc_id"],
                    "position": before + first[:-1],
                    "n_tokens": np.diff(first),
                    "tokens": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32))),
                })
                before += int(first[-1])

    whole_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(encode, "shard int, doc_id long, position long, n_tokens long, tokens array<int>") \
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true") \
        .option("orc.stripe.size", str(stripe_bytes)).option("compression", "zstd").orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, tokens); ``start`` counts the ids of all documents before.

    The totals are one row for each file, so they are small enough to
    broadcast: 100 TB of text in files of 64 MB are under two million rows.
    """
    rows = spark.read.orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")) \
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(shards), "shard") \
        .select("doc_id", (F.col("base") + F.col("position")).alias("start"), "n_tokens", "tokens")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replace the ids of each document by their CRC-32."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ids, ends = np.asarray(lists.flatten()).astype("<u4"), np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": batch["n_tokens"],
                "ids_crc32": pa.array([crc32(ids[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.int64()),
            })

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
