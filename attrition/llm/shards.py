"""Contiguous shards of near-equal byte size, cut by prefix sums over whole partitions.

Documents are written once in order of their ids, as range partitions. One total per
partition gives each partition's place in the corpus, so documents are added up one
by one only in the few partitions where a cut falls. The shard of every row then
follows from its place and the cuts, without another shuffle of texts.

All steps are DataFrame functions. The driver receives one row for each partition and
cut. Ids that are null come first; rows with one id are ordered by their text and may
fall in two shards. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.clusters import literal
from attrition.llm.text import whole_texts

#: ``monotonically_increasing_id`` keeps the row number within a partition in its lower bits.
ROW_BITS = 33


def write_in_order(docs: DataFrame, path: str, overhead: int) -> DataFrame:
    """Write ``doc_id``, ``text`` and ``size`` in order of id; ``place`` numbers the rows of each partition."""
    ordered = whole_texts(docs).withColumn("size", F.octet_length("text").cast("long") + overhead)
    keys = ["doc_id", F.xxhash64("text")]
    # Repeated rows also differ in where they were read, so that they spread over partitions.
    rows = ordered.withColumn("read_at", F.monotonically_increasing_id()).repartitionByRange(*keys, "read_at")
    rows.sortWithinPartitions(*keys, "read_at").drop("read_at").withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def first_rows(rows: DataFrame, shards: int, before: dict[int, tuple[int, int]], total: int) -> list[int]:
    """The row with which each shard begins: the first whose middle byte lies beyond the shard's target.

    ``before`` has the rows and bytes before each partition, in order.
    """
    parts, starts = list(before), [size for _, size in before.values()]
    targets = [total * k // shards for k in range(1, shards)]
    cut_parts = [parts[bisect_right(starts, target) - 1] for target in targets]
    running = F.sum("size").over(Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    middle = literal([before.get(p, (0, 0))[1] for p in range(parts[-1] + 1)], "array<bigint>")[F.col("part")] + running - F.expr("size div 2")
    reached = F.size(F.filter(literal(targets, "array<bigint>"), lambda target: target <= middle))
    inside = rows.where(F.col("part").isin(sorted(set(cut_parts)))).select("part", reached.alias("reached"))
    counts: dict[int, dict[int, int]] = {}
    for part, shard, n in inside.groupBy("part", "reached").count().collect():
        counts.setdefault(part, {})[shard] = n
    return [0] + [before[part][0] + sum(n for shard, n in counts[part].items() if shard < k)
                  for k, part in enumerate(cut_parts, 1)]


def balanced_shards(docs: DataFrame, path: str, shards: int, overhead: int = 0) -> DataFrame:
    """Place each document in a shard and a gapless ``slot`` there: ``doc_id``, ``text``, ``size``, ``shard``, ``slot``.

    A document's size is the UTF-8 bytes of its text (null: none) plus ``overhead``. Each cut
    lies at the document boundary nearest to its target, so a shard misses the mean by at most
    the size of one document. ``path`` is a new folder on shared storage for the ordered texts.
    """
    part = F.shiftright("place", ROW_BITS).cast("int")
    rows = write_in_order(docs, path, overhead).withColumn("part", part)
    totals = sorted(rows.groupBy("part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect())
    ends = list(accumulate(((t.rows, t.bytes) for t in totals), lambda a, b: (a[0] + b[0], a[1] + b[1]), initial=(0, 0)))
    before = {t.part: end for t, end in zip(totals, ends)}
    firsts = first_rows(rows, shards, before, ends[-1][1]) if totals else [0] * shards
    rows_before = literal([before.get(p, (0, 0))[0] for p in range(max(before, default=0) + 1)], "array<bigint>")
    row: Column = rows_before[F.col("part")] + F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    begun = literal(firsts, "array<bigint>")
    numbered = rows.withColumn("row", row).withColumn("shard", F.size(F.filter(begun, lambda first: first <= F.col("row"))) - 1)
    return numbered.select("doc_id", "text", "size", "shard", (F.col("row") - begun[F.col("shard")]).alias("slot"))
