"""Near copies: groups of texts whose word shingles overlap almost fully.

Two texts link when their shingle sets have a Jaccard similarity of at least
``threshold`` (85 %, say). The result is exact, up to collisions of 64-bit
hashes, and comes in four steps:

1. Texts with equal sets form a class; one text stands for each class.
2. Linked sets miss few of each other's shingles. In one order of shingles for
   the whole corpus, rare ones first, linked sets therefore share one of their
   first few shingles. Sets whose first shingles occur nowhere else drop out,
   which are nearly all texts without a near copy.
3. What is left falls into groups that share first shingles. In each group a
   signature tree holds, per node, the union of its sets as a bitmap and the
   range of their sizes. Walking pairs of nodes, it skips those that can't
   overlap enough and those known to be connected, and compares the rest.
4. Connected links give the components.

Large texts take part in step 2 with a fixed share of their shingles, chosen by
hash. They are at least ``SAMPLED_FROM`` shingles long, so linked ones share
none of these with a probability below 1e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.text import chunks, mix, reliable, row_key, whole_texts, windows, words

SAMPLED_FROM = 200
SAMPLED = 0.3
#: A task compares at most about so many texts and shingles at once.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 20
#: Bits of the fixed-size filter that keeps texts without candidates out of step 3.
FILTER_BITS = 1 << 23

ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text in a row, and where each text's begin.

    A text with fewer words than ``width`` has its whole sequence as the one
    shingle; a text without words has none.
    """
    found = words(texts)
    hashes = found.hashes()
    parts = [windows(hashes, found.first, width)]
    count = np.diff(found.first)
    for k in range(1, width):
        value, at = windows(hashes, found.first, k)
        short = count[np.searchsorted(found.first, at, side="right") - 1] == k
        parts.append((value[short], at[short]))
    value, at = (np.concatenate(x) for x in zip(*parts))
    text = np.searchsorted(found.first, at, side="right") - 1
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(len(texts) + 1))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def sampled(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(40)) < np.uint64(int(SAMPLED * (1 << 24)))


def summaries(docs: DataFrame, width: int) -> DataFrame:
    """For each text: n_shingles, two digests of its set, and how many shingles take part as a sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                value, first = shingle_sets(part["text"], width)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_shingles": np.diff(first), "set_id": sums(mix(value), first).view(np.int64),
                    "second": sums(mix(value ^ ODD), first).view(np.int64), "n_sampled": sums(sampled(value).astype(np.int64), first)})

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, second long, n_sampled long")


def entries(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """Rows (key, set_id) of the shingles that take part in step 2; the lowest bit tells all from sampled ones."""
    both_to = SAMPLED_FROM * 100 / threshold

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.uint64(1)
        for batch in batches:
            for part in chunks(batch):
                value, first = shingle_sets(part["text"], width)
                size = np.diff(first)
                # Copies inside a batch give the same rows, so one of them is enough.
                set_id = sums(mix(value), first)
                single = np.zeros(len(size), bool)
                single[np.unique(set_id, return_index=True)[1]] = True
                per = lambda x: np.repeat(x, size)
                few, many = per(single & (size <= both_to)), per(single & (size >= SAMPLED_FROM)) & sampled(value)
                owner = per(set_id).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "key": np.concatenate([value[few] | last, value[many] & ~last]).view(np.int64), "set_id": np.concatenate([owner[few], owner[many]])})

    return docs.mapInArrow(run, "key long, set_id long")


def candidate_groups(docs: DataFrame, sets: DataFrame, width: int, threshold: int) -> DataFrame:
    """Rows (node, component) of set ids that share one of their first shingles."""
    found = entries(docs, width, threshold)
    shared = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a != b").select("key", "n")
    mine = found.join(shared, "key").groupBy("set_id", (F.col("key").bitwiseAND(1)).alias("whole")).agg(F.sort_array(F.collect_set(F.struct("n", "key"))).alias("keys"))
    size = F.when(F.col("whole") == 1, F.col("n_shingles")).otherwise(F.col("n_sampled"))
    # Linked sets miss at most this part of each other; shingles found nowhere else come first in the order.
    missed = F.floor(F.col("n_shingles") * (100 - threshold) / 100)
    first = (missed + 1 - (size - F.size("keys"))).cast("int")
    heads = reliable(mine.join(sets.select("set_id", "n_shingles", "n_sampled"), "set_id").withColumn("first", first).where("first > 0")
                     .select("set_id", F.explode(F.slice("keys", F.lit(1), F.col("first"))).alias("k")).select("set_id", F.col("k.key").alias("key")))
    leaders = heads.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a != b").select("key", "a")
    return connected_components(heads.join(leaders, "key").select("a", F.col("set_id").alias("b")).distinct())


def candidate_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the texts in ``members`` (doc_id), as packed 64-bit integers.

    A bitmap of fixed size tells tasks which texts surely have no candidates,
    so that only the others' sets are shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).cast("int")
    bits = members.select(slot.alias("slot")).groupBy((F.col("slot") / 32).cast("int").alias("at")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, slot % 32)")).alias("bits")).toPandas()
    filled = np.zeros(FILTER_BITS // 32, np.uint32)
    filled[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["slot"].to_numpy()
            batch = batch.filter(pa.array((filled[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1))
            for part in chunks(batch):
                value, first = shingle_sets(part["text"], width)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "shingles": pa.array([value[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())})

    return docs.withColumn("slot", slot).mapInArrow(run, "doc_id long, shingles binary").join(members, "doc_id")


class SignatureTree:
    """Sets under a binary tree whose nodes hold the union of their sets and the range of sizes."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, threshold: int):
        self.threshold, self.size = threshold, np.array([len(s) for s in sets])
        token, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.size)
        # Only shingles held twice can overlap; each gets a bit of its own.
        _, token, held = np.unique(token, return_inverse=True, return_counts=True)
        bit = np.cumsum(held > 1) - 1
        row, bit = row[held[token] > 1], bit[token][held[token] > 1]
        leaves = 1 << max(len(sets) - 1, 1).bit_length()
        width = int(bit.max()) // 64 + 1 if len(bit) else 1
        self.bits = [np.zeros((leaves, width), np.uint64)]
        np.bitwise_or.at(self.bits[0], (row, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))
        self.parent = labels.copy()
        big = np.iinfo(np.int64).max
        low, high = np.full(leaves, big), np.full(leaves, -1)
        low[: len(sets)] = high[: len(sets)] = self.size
        self.low, self.high = [low], [high]
        while len(self.low[-1]) > 1:
            self.bits.append(self.bits[-1][::2] | self.bits[-1][1::2])
            self.low.append(np.minimum(self.low[-1][::2], self.low[-1][1::2]))
            self.high.append(np.maximum(self.high[-1][::2], self.high[-1][1::2]))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below two nodes can overlap enough; for leaves, whether they do."""
        low, high = self.low[level], self.high[level]
        ok = high[np.stack([a, b])].min(0) >= 0
        # 100 overlap >= t union, with union = sizes - overlap
        need = self.threshold * (np.where(ok, low[a], 0) + np.where(ok, low[b], 0))
        ok &= (100 + self.threshold) * np.minimum(high[a], high[b]) >= need
        at = np.flatnonzero(ok)
        step = max(1, (1 << 21) // self.bits[level].shape[1])
        for k in range(0, len(at), step):
            some = at[k: k + step]
            overlap = np.bitwise_count(self.bits[level][a[some]] & self.bits[level][b[some]]).sum(1, dtype=np.int64)
            ok[some] = (100 + self.threshold) * overlap >= need[some]
        return ok

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect linked sets."""
        for x, y in zip(a.tolist(), b.tolist()):
            p, q = self.root(x), self.root(y)
            self.parent[max(p, q)] = min(p, q)

    def links(self) -> list[tuple[int, int]]:
        """Connect all linked sets; return a link from each to the first of its component."""
        n = len(self.size)
        # Neighbours and the first set connect most groups of copies at once.
        for a, b in ((np.arange(n - 1), np.arange(1, n)), (np.zeros(n - 1, np.int64), np.arange(1, n))):
            linked = self.may_link(0, a, b)
            self.join(a[linked], b[linked])
        level = len(self.low) - 1
        a = b = np.zeros(1, np.int64)
        while level:
            level -= 1
            a, b = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
            ordered = a <= b if level else a < b
            a, b = a[ordered], b[ordered]
            # One component below both nodes: nothing left to connect.
            root = np.full(len(self.low[0]), -1)
            root[:n] = [self.root(i) for i in range(n)]
            below = root.reshape(len(self.low[level]), -1)
            least, most = np.where(below < 0, n, below).min(1), below.max(1)
            open_pair = ~((least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b]))
            a, b = a[open_pair], b[open_pair]
            ok = self.may_link(level, a, b)
            a, b = a[ok], b[ok]
        self.join(a, b)
        return [(self.root(i), i) for i in range(n) if self.root(i) != i]


def tree_links(rows: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) between sets of the same task; rows are (task, set_id, component, shingles).

    Sets with the same component count as connected already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []

        def found() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                held.sort(key=lambda r: (len(r[2]), r[2][:8], r[0]))
                firsts: dict[int, int] = {}
                labels = np.array([firsts.setdefault(r[1], i) for i, r in enumerate(held)])
                links = SignatureTree([np.frombuffer(r[2], np.uint64) for r in held], labels, threshold).links()
                if links:
                    yield pa.RecordBatch.from_pydict({"a": pa.array([held[i][0] for i, _ in links], pa.int64()), "b": pa.array([held[j][0] for _, j in links], pa.int64())})

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("task", "set_id", "component", "shingles"))):
                if row[0] != task:
                    yield from found()
                    task, held = row[0], []
                held.append(row[1:])
        yield from found()

    columns = rows.select("task", "set_id", "component", "shingles")
    return columns.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def group_links(sets: DataFrame, threshold: int, block_texts: int, block_shingles: int) -> DataFrame:
    """Links that connect all linked sets within each candidate group; rows are (set_id, grp, shingles).

    Groups beyond a block are split by hash. Blocks are first connected inside,
    then through one set of each part. Only sets outside a group's largest part
    then still meet all blocks, in blocks of their own, so a group of very many
    near copies never costs all pairs.
    """
    size = sets.groupBy("grp").agg(F.count(F.lit(1)).alias("texts"), F.sum(F.octet_length("shingles") / 8).alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("texts") / block_texts), F.ceil(F.col("shingles") / block_shingles))
    sets = reliable(sets.join(size.select("grp", blocks.alias("blocks")), "grp"))
    block = lambda name, n: F.pmod(F.xxhash64("set_id", F.lit(name)), n)
    inside = sets.withColumns({"task": F.xxhash64("grp", block("block", F.col("blocks"))), "component": F.col("set_id")})
    links = reliable(tree_links(inside, threshold))
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links

    def parts(links: DataFrame) -> DataFrame:
        known = connected_components(links).withColumnRenamed("node", "set_id")
        return large.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))

    heads = parts(links).where("set_id = component")
    count = heads.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / block_texts).alias("n"))
    links = reliable(links.union(tree_links(heads.join(count, "grp").withColumn("task", F.xxhash64("grp", block("head", F.col("n")))), threshold)))
    now = reliable(parts(links))
    per_part = now.groupBy("grp", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = per_part.groupBy("grp").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all")) \
        .select("grp", F.col("top.component").alias("top"), (F.col("all") - F.col("top.n")).alias("others")).where("others > 0")
    open_groups = now.join(largest, "grp").withColumn("other_blocks", F.ceil(F.col("others") / block_texts))
    pair = lambda mine, theirs: F.xxhash64("grp", mine, theirs)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    own, other = block("block", F.col("blocks")), block("other", F.col("other_blocks"))
    all_rows = open_groups.withColumn("x", every(F.col("other_blocks"))).withColumn("task", pair(own, F.col("x")))
    others = open_groups.where("component != top").withColumn("x", every(F.col("blocks"))).withColumn("task", pair(F.col("x"), other))
    met = all_rows.select("task", "set_id", "component", "shingles").union(others.select("task", "set_id", "component", "shingles")).dropDuplicates(["task", "set_id"])
    return links.union(tree_links(met, threshold))


def near_copy_groups(docs: DataFrame, width: int = 5, threshold: int = 80, block_texts: int = BLOCK_TEXTS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): the smallest id that a text reaches by links.

    ``width`` is the words in a shingle and ``threshold`` the least Jaccard
    similarity in percent. Texts without words, null ones too, link with
    nothing. Repeated rows each give a row, and rows without an identifier are
    left out.
    """
    texts = whole_texts(docs).where("doc_id is not null")
    summary = reliable(summaries(texts, width))
    classes = reliable(summary.where("n_shingles > 0").groupBy("set_id", "second", "n_shingles", "n_sampled").agg(F.min("doc_id").alias("doc_id")))
    groups = reliable(candidate_groups(texts, classes, width, threshold).select(F.col("node").alias("set_id"), F.col("component").alias("grp")))
    members = reliable(classes.join(groups, "set_id").select("doc_id", "set_id", "grp"))
    sets = candidate_sets(texts, members, width).dropDuplicates(["set_id"])
    components = connected_components(group_links(sets, threshold, block_texts, block_shingles)).withColumnRenamed("node", "set_id")
    named = reliable(classes.join(components, "set_id", "left").select("set_id", "second", "doc_id", F.coalesce("component", "set_id").alias("component"), F.col("component").isNotNull().alias("linked")))
    least = named.where("linked").groupBy("component").agg(F.min("doc_id").alias("least"))
    owners = named.join(least, "component", "left").select("set_id", "second", F.when(F.col("linked"), F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
    return summary.join(owners, ["set_id", "second"], "left") \
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """The documents with only the one of smallest id of each group, and all their columns.

    Documents without an id take part too; one stays only if its group has no id.
    Different texts under one id count as different documents.
    """
    groups = near_copy_groups(docs.select(row_key().alias("doc_id"), "text"), width, threshold).select(F.col("doc_id").alias("_key"), "component_id")
    ids = docs.select(row_key().alias("_key"), F.col("doc_id").alias("_id")).distinct()
    kept = groups.join(ids, "_key").groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("_least")).select("_least._key")
    return docs.join(kept, row_key() == F.col("_key"), "left_semi")
