"""Exact copies of texts, found by inserting their full bytes into Patricia tries.

A Patricia trie is a prefix tree whose edges hold whole strings. The end of
each text in the tree keeps the identifier of the copy that stays and the
number of copies. Tasks first merge the copies of their own input, so a text
that makes up a third of the corpus travels once per task; the tasks that own a
length and content hash then merge what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import chunks, whole_texts

#: Bytes of text that a trie holds before it hands finished subtrees on.
TRIE_BYTES = 64 << 20


class Node:
    __slots__ = ("label", "below", "owner", "copies")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label, self.below, self.owner, self.copies = label, {}, owner, copies


def shared_length(text: bytes, at: int, label: bytes) -> int:
    """How many bytes of ``label`` stand in ``text`` at ``at``."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if text.startswith(label[low:middle], at + low) else (low, middle - 1)
    return low


class Trie:
    """Texts with, for each, the identifier that stays and the number of copies."""

    def __init__(self, largest: bool):
        self.root, self.bytes, self.prefer = Node(b""), 0, max if largest else min

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = child = Node(text[at:])
                self.bytes += len(text) - at + 200
                node, at = child, len(text)
            elif text.startswith(child.label, at):
                node, at = child, at + len(child.label)
            else:
                k = shared_length(text, at, child.label)
                fork = Node(child.label[:k])
                fork.below[child.label[k]] = child
                node.below[text[at]], child.label = fork, child.label[k:]
                node, at = fork, at + k
        known = [x for x in (node.owner, owner) if x is not None]
        node.owner, node.copies = self.prefer(known) if known else None, node.copies + copies

    def texts(self) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(self.root, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.copies:
                yield text, node.owner, node.copies
            stack += [(x, text) for x in node.below.values()]


def text_owners(docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row for each distinct text: (text, keep_id, group_size).

    ``keep`` says whether the smallest or the largest identifier stays. Null
    texts count as empty; a null identifier stays only if a text has no other.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    largest = keep == "largest"

    def rows(found: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
        texts, owners, copies, size = [], [], [], 0
        make = lambda: pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())], ["text", "keep_id", "group_size"])
        for text, owner, n in found:
            texts.append(text)
            owners.append(owner)
            copies.append(n)
            size += len(text)
            if size > 8 << 20:
                yield make()
                texts, owners, copies, size = [], [], [], 0
        if texts:
            yield make()

    def merge_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the copies in this task's input; a full trie is handed on and a new one begun."""
        trie = Trie(largest)
        for batch in batches:
            for part in chunks(batch):
                for text, owner in zip(part["text"].cast(pa.binary()).to_pylist(), part["doc_id"].to_pylist()):
                    trie.insert(text, owner)
                if trie.bytes > trie_bytes:
                    yield from rows(trie.texts())
                    trie = Trie(largest)
        yield from rows(trie.texts())

    def merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the rows of all tasks. They come sorted by hash: past a hash, its subtree is finished."""
        trie, last = Trie(largest), None
        for batch in batches:
            for part in chunks(batch):
                columns = (part["hash"].to_pylist(), part["text"].cast(pa.binary()).to_pylist(), part["keep_id"].to_pylist(), part["group_size"].to_pylist())
                for key, text, owner, copies in zip(*columns):
                    if trie.bytes > trie_bytes and key != last:
                        yield from rows(trie.texts())
                        trie = Trie(largest)
                    trie.insert(text, owner, copies)
                    last = key
        yield from rows(trie.texts())

    schema = "text string, keep_id long, group_size long"
    own = whole_texts(docs).mapInArrow(merge_own, schema).withColumns({"length": F.octet_length("text"), "hash": F.xxhash64("text")})
    return own.repartition("length", "hash").sortWithinPartitions("hash").mapInArrow(merge_all, schema)


def copy_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept, text_sha256.

    Repeated rows with the same identifier and text form a group and are all
    marked as kept. The empty table gives no rows.
    """
    groups = text_owners(docs, keep).where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return whole_texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left") \
        .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents with one row for each distinct text and all their columns."""
    kept = copy_groups(docs, keep).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).distinct()
    rows = docs.withColumn("_text", F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text") == F.col("_kept_text"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_text"]).drop("_text")
