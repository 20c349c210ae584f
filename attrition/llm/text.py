"""Vectorised text helpers for Arrow batches inside Spark tasks.

Documents are read as whole texts; a null text counts as empty. Words are the
maximal runs of bytes other than space, tab and line ends, found and hashed on
the UTF-8 bytes with numpy, so the cost per word stays well below that of a
Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.session import checkpoint_root

#: Text bytes handled at once inside a task. Only a single longer document goes beyond.
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that part words when punctuation does not belong to them; letters beyond ASCII do.
_PARTS = np.ones(256, dtype=bool)
_PARTS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_ODD1, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_TAIL = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _ODD2
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``size`` bytes of text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """The words of a batch of texts.

    ``data`` holds the bytes of all texts, ``bounds`` where each text starts
    (with the end of the last), ``start`` and ``end`` the bytes of each word
    and ``first`` the index of each text's first word (with the total).
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, prefix: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes; A-Z count as a-z."""
        data = _FOLD[self.data]
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        length = self.end - self.start
        if prefix:
            length = np.minimum(length, prefix)
        out = mix(length.astype(np.uint64) + _ODD1)
        live, at = np.arange(len(length)), self.start
        left = length
        while len(live):
            piece = eight[at] & _TAIL[np.minimum(left, 8)]
            out[live] = mix((out[live] ^ piece) * _ODD1 + np.uint64(1))
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
        return out

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and the bounds of each value; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]: offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array, punctuation: bool = True) -> Words:
    """Find the words of each text, with or without punctuation; a word never spans two texts."""
    data, bounds = string_bytes(texts)
    space = np.concatenate([[True], (_SPACE if punctuation else _PARTS)[data], [True]])
    begins = ~space[1:-1] & space[:-2]
    ends = ~space[1:-1] & space[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] |= ~space[1:-1][edges]
    ends[edges - 1] |= ~space[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive values inside one text.

    Returns the hashes and the index of each run's first value. Texts with
    fewer values have no run.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    out = np.full(len(at), width, np.uint64)
    for k in range(width):
        out = mix(out * _ODD1 + values[at + k])
    return out, at


def reliable(df: DataFrame) -> DataFrame:
    """Cut the lineage with a checkpoint in the shared folder, which outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_key() -> Column:
    """A 64-bit hash of ``doc_id`` and ``text`` together; it tells rows apart whose ids are null or repeat."""
    return F.xxhash64("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")))


def whole_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the identifier and the text, null as empty; other columns can't clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
