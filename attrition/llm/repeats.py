"""Passages that repeat across a corpus, found by hashing lines, sentences and runs of words.

A unit is a stretch of text that ends with a line or a sentence; every repeated
unit counts. A passage may also stand inside other sentences. Such passages are
found by runs of ``min_words`` words in two steps. Of each run, the shorter run
of smallest hash inside it is its anchor, whatever stands around it, so equal
runs have equal anchors. Only around anchors that repeat are all runs then
compared. The earliest occurrence stays, and later ones are marked for removal
with their offsets in the original text; what overlaps or adjoins forms one
passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.text import Words, chunks, mix, reliable, whole_texts, windows, words

_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?"]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

PLACE = "digest long, doc_id long, word int, words int, begin int, end int"


def places(part: pa.RecordBatch, found: Words, digest: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Rows of the stretches from word ``begin`` to word ``end``: digest, place by words, and byte offsets in the text."""
    text = np.searchsorted(found.first, begin, side="right") - 1
    return pa.RecordBatch.from_pydict({
        "digest": digest.view(np.int64), "doc_id": part["doc_id"].take(pa.array(text)),
        "word": (begin - found.first[text]).astype(np.int32), "words": (end - begin + 1).astype(np.int32),
        "begin": (found.start[begin] - found.bounds[text]).astype(np.int32), "end": (found.end[end] - found.bounds[text]).astype(np.int32)})


def units(docs: DataFrame) -> DataFrame:
    """The lines and sentences of all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = words(part["text"])
                n = len(found.start)
                if not n:
                    continue
                # A unit ends with a word before a line end, with a full stop, or with the text.
                line_ends = np.concatenate([[0], np.cumsum(found.data == 10)])
                last = np.ones(n, bool)
                last[:-1] = _STOP[found.data[found.end[:-1] - 1]] | (line_ends[found.start[1:]] > line_ends[found.end[:-1]])
                last[found.first[1:][found.first[1:] > 0] - 1] = True
                end = np.flatnonzero(last)
                begin = np.concatenate([[0], end[:-1] + 1])
                place = np.arange(n) - np.repeat(begin, end - begin + 1)
                digest = mix(np.add.reduceat(mix(found.hashes() + _FACTOR * (place + 1).astype(np.uint64)), begin))
                yield places(part, found, digest, begin, end)

    return docs.mapInArrow(find, PLACE)


def anchors(docs: DataFrame, width: int) -> DataFrame:
    """Rows (digest, doc_id, word) of the anchors of all runs of ``width`` words."""
    spread = width // 2 + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = words(part["text"])
                hashes, at = windows(found.hashes(), found.first, width - spread + 1)
                if len(at) < spread:
                    continue
                inside = np.flatnonzero(at[spread - 1:] - at[: len(at) - spread + 1] == spread - 1)
                inside = inside[np.searchsorted(found.first, at[inside], side="right") == np.searchsorted(found.first, at[inside + spread - 1], side="right")]
                least, chosen = hashes[inside], inside.copy()
                for k in range(1, spread):
                    less = hashes[inside + k] < least
                    least[less], chosen[less] = hashes[inside + k][less], inside[less] + k
                chosen = np.unique(chosen)
                text = np.searchsorted(found.first, at[chosen], side="right") - 1
                yield pa.RecordBatch.from_pydict({"digest": hashes[chosen].view(np.int64), "doc_id": part["doc_id"].take(pa.array(text)),
                                                  "word": (at[chosen] - found.first[text]).astype(np.int32)})

    return docs.mapInArrow(find, "digest long, doc_id long, word int")


def runs(docs: DataFrame, width: int) -> DataFrame:
    """The runs of ``width`` words that hold one of the anchors in ``anchors`` (places by words)."""
    spread = width // 2 + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = words(part["text"])
                hashes, at = windows(found.hashes(), found.first, width)
                lists = part["anchors"]
                place = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(found.first[:-1], lists.value_lengths().to_numpy(zero_copy_only=False))
                # Rows that share an id share their anchors, also where a text is shorter.
                held = np.zeros(len(found.start) + 1, np.int64)
                held[place[place < len(found.start)] + 1] = 1
                held = np.cumsum(held)
                near = held[at + spread] > held[at]
                yield places(part, found, hashes[near], at[near], at[near] + width - 1)

    return docs.mapInArrow(find, PLACE)


def later_places(found: DataFrame) -> DataFrame:
    """The places whose digest an earlier place has that they don't overlap, with that place's doc_id."""
    earliest = found.groupBy("digest").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("digest", "first")
    return found.join(earliest, "digest").where("doc_id > first.doc_id or doc_id = first.doc_id and word >= first.word + words") \
        .select("doc_id", "word", "words", "begin", "end", F.col("first.doc_id").alias("first_doc_id"))


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """One row for each passage to remove: doc_id, begin, end, words, first_doc_id.

    Lines and sentences count at any length, other stretches from ``min_words``
    words on. ``begin`` and ``end`` are byte offsets in the original UTF-8 text.
    The smallest identifier, then the earliest place, holds the occurrence that
    stays; ``first_doc_id`` names it for the beginning of the passage. Rows
    without an identifier are left out, and repeated rows with one identifier
    count once. Empty texts and tables give no rows.
    """
    texts = whole_texts(docs).where("doc_id is not null")
    found = anchors(texts, min_words)
    repeated = found.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    around = found.join(repeated, "digest").groupBy("doc_id").agg(F.collect_set("word").alias("anchors"))
    inline = reliable(runs(texts.join(around, "doc_id"), min_words))
    later = later_places(units(texts)).union(later_places(inline))

    within = Window.partitionBy("doc_id").orderBy("word", F.desc("words"), "begin", "end")
    reach = F.max(F.col("word") + F.col("words")).over(within.rowsBetween(Window.unboundedPreceding, -1))
    numbered = later.withColumn("_opens", F.when(F.col("word") <= reach, 0).otherwise(1)).withColumn("_passage", F.sum("_opens").over(within))
    return numbered.groupBy("doc_id", "_passage").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), (F.max(F.col("word") + F.col("words")) - F.min("word")).cast("int").alias("words"),
        F.min_by("first_doc_id", "word").alias("first_doc_id")).drop("_passage")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the passages cut from ``text``; other columns stay as they are."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("_cuts")).withColumnRenamed("doc_id", "_cut_id")
    joined = docs.join(cuts, F.col("doc_id") == F.col("_cut_id"), "left")
    data = F.encode("text", "utf-8")
    # Keep what lies between the end of one cut and the beginning of the next.
    starts = F.concat(F.array(F.lit(0)), F.transform("_cuts", lambda c: c["end"]))
    stops = F.concat(F.transform("_cuts", lambda c: c["begin"]), F.array(F.octet_length("text")))
    kept = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda x: F.decode(F.substring(data, x["a"] + 1, x["b"] - x["a"]), "utf-8"))
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))).select(docs.columns)
