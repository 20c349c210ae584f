"""Alignment of the tokens of two tokenizers over the same bytes, by interval coalescing.

A byte-level BPE vocabulary (A) and a sentence-piece model (B) cut each text, with a
space before it, into tokens. Tokens of A and B whose bytes overlap are linked; where
both end, a group of tokens ends. How often two ids are linked in the whole corpus
tells how good a match they are.

No token of either tokenizer crosses from a word to the space after it, so each
distinct word of a part of the corpus is encoded and aligned once. Each part writes its
documents as numbers of linked id pairs, and the pairs with their counts. Counts are
added up over all parts by a shuffle on id pairs, and each part gets back only those
of its own pairs. Nothing is broadcast, and no group exceeds one part.

Texts that are null, empty, or that either tokenizer can't reproduce byte for byte have
no tokens. Ids may be null or repeat. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attrition.llm.text import chunks, string_bytes, whole_texts
from attrition.llm.tokens import gather

#: Text bytes of a part: larger ones repeat more words, smaller ones need less memory.
PART_BYTES = 3 << 20
#: Words encoded in one call.
RUN_WORDS = 500
SUMMARY = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: Rows of a part: its documents with the numbers of their linked pairs, and one row with the pairs.
PARTS = pa.schema([
    ("part", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("links", pa.list_(pa.int32())),
    ("pairs", pa.list_(pa.struct([("pair", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])))])


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class TokenBytes:
    """The bytes of each token id, all in a row, and where each one's start."""

    data: np.ndarray
    begin: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> TokenBytes:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]))


@dataclass
class Spans:
    """Tokens of words laid end to end: ids, the word of each, and the bytes that each one covers."""

    ids: np.ndarray
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray


class TokenizerPair:
    """Encodes words, each with the space before it, with both tokenizers."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("pieces must not go on after the end of a word")
        value = byte_level_values()
        names = {i: token for token, i in self.a.get_vocab().items()}
        spelled = [names.get(i, "") for i in range(max(names) + 1)]
        self.bytes_a = TokenBytes.of([bytes(value[c] for c in t) if all(c in value for c in t) else t.encode() for t in spelled])
        self.bytes_b = TokenBytes.of([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                      for i, p in enumerate(pieces)])

    def encode(self, words: pa.Array) -> tuple[Spans, Spans, np.ndarray]:
        """Tokens of A and of B, and which words both reproduce; the others get no tokens.

        Words are encoded in runs, as neither tokenizer joins them. A word that ends in white
        space ends its run. One that a model can't reproduce gets a run of its own.
        """
        data, bounds = string_bytes(words)
        size = np.diff(bounds)
        alone = np.asarray(pc.match_substring(words, "▁"))
        opens = (np.arange(len(words)) % RUN_WORDS == 0) | alone
        opens[1:] |= (alone | ~visible(data[bounds[1:] - 1], data[bounds[1:] - 2]))[:-1]
        while True:
            first = np.append(np.flatnonzero(opens), len(words))
            offsets = bounds[first]
            texts = pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))).to_pylist()
            a = flat([x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)])
            # The model puts a space before each text by itself.
            b = flat(self.b.encode([text[1:] for text in texts], num_threads=1))
            same = same_bytes(*a, self.bytes_a, data, offsets) & same_bytes(*b, self.bytes_b, data, offsets)
            if np.all(same | (np.diff(first) == 1)):
                break
            opens |= np.repeat(~same, np.diff(first))
        whole = np.repeat(same, np.diff(first))
        ends = np.cumsum(np.where(whole, size, 0))
        return spans(a[0][same[a[1]]], self.bytes_a, ends), spans(b[0][same[b[1]]], self.bytes_b, ends), whole


def visible(last: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Whether a character that ends with these two bytes is surely no white space: ASCII signs and Latin letters."""
    return ((last > 32) & (last < 127)) | ((last > 127) & (earlier == 0xC3))


def flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the index of the list that each came from."""
    count = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, int(count.sum())), np.repeat(np.arange(len(found)), count)


def same_bytes(ids: np.ndarray, text: np.ndarray, table: TokenBytes, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text give its bytes again."""
    size = np.bincount(text, table.begin[ids + 1] - table.begin[ids], len(bounds) - 1).astype(np.int64)
    same = size == np.diff(bounds)
    got, _ = gather(table.data, table.begin, ids[same[text]])
    at = np.flatnonzero(same)
    wanted, begin = gather(data, bounds, at)
    same[at[np.searchsorted(begin, np.flatnonzero(got != wanted), "right") - 1]] = False
    return same


def spans(ids: np.ndarray, table: TokenBytes, word_ends: np.ndarray) -> Spans:
    size = table.begin[ids + 1] - table.begin[ids]
    end = np.cumsum(size)
    return Spans(ids, np.searchsorted(word_ends, end - size, "right"), end - size, end)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    """One pair for each Python worker, shared by the tasks that it runs."""
    # A task has one core; a pool of threads would only add memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenizerPair(byte_level_file, piece_file)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts, each with a space before it, at spaces that follow a word; also each text's first word (with the total).

    A cut needs a visible character before the space, as white space may join it, and one
    character after it. Characters beyond ASCII count as visible when they are Latin letters;
    after others the word goes on, which only makes it longer.
    """
    spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
    data, bounds = string_bytes(spaced)
    before, earlier = np.roll(data, 1), np.roll(data, 2)
    cut = (data == 32) & visible(before, earlier)
    cut[bounds[1:] - 1] = False
    cut[bounds[:-1]] = True
    start = np.flatnonzero(cut)
    offsets = np.append(start, len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return words, np.searchsorted(start, bounds)


@dataclass
class Alignment:
    """Groups and links of the tokens of distinct words."""

    groups: np.ndarray
    spelled: pa.Array
    link_word: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(a: Spans, b: Spans, n_words: int) -> Alignment:
    """Coalesce the intervals of both tokenizers into groups, and link the tokens that overlap within them."""
    n_a, total = len(a.ids), len(a.ids) + len(b.ids)
    ids, word = np.concatenate([a.ids, b.ids]), np.concatenate([a.word, b.word])
    start, end = np.concatenate([a.start, b.start]), np.concatenate([a.end, b.end])
    order = np.lexsort((np.arange(total) >= n_a, start))
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(total, bool)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.cumsum(opens) - 1
    # Between two starts, one token of A and one of B cover the same bytes.
    from_b = order >= n_a
    last_a = np.maximum.accumulate(np.where(from_b, 0, order))
    last_b = np.maximum.accumulate(np.where(from_b, order, n_a))
    closes = np.append(start[order][1:] != start[order][:-1], True) if total else np.zeros(0, bool)
    link_a, link_b = last_a[closes], last_b[closes]
    # Spell groups as ids of A, then ids of B.
    spell = np.lexsort((np.arange(total), from_b, group))
    side, of_group, of_word = from_b[spell], group[spell], word[order][spell]
    mark = np.full(total, ",", object)
    mark[:-1][side[1:] != side[:-1]] = "|"
    mark[:-1][of_group[1:] != of_group[:-1]] = ";"
    mark[:-1][of_word[1:] != of_word[:-1]] = ""
    mark[-1:] = ""
    parts = pc.binary_join_element_wise(pa.array(ids[order][spell]).cast(pa.string()), pa.array(mark, pa.string()), "")
    bounds = pa.array(np.searchsorted(of_word, np.arange(n_words + 1)).astype(np.int32))
    return Alignment(np.bincount(word[order][opens], minlength=n_words), pc.binary_join(pa.ListArray.from_arrays(bounds, parts), ""),
                     word[link_a], ids[link_a], ids[link_b])


def align_part(pair: TokenizerPair, doc_id: pa.Array, texts: pa.Array, part: int) -> Iterator[pa.RecordBatch]:
    """One row for each document of a part, then one with all its linked id pairs and their counts."""
    words, first = split_words(texts)
    coded = words.dictionary_encode()
    at, n_words = np.asarray(coded.indices).astype(np.int64), len(coded.dictionary)
    a, b, whole = pair.encode(coded.dictionary)
    found = align(a, b, n_words)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    usable = np.asarray(pc.binary_length(texts)) > 0
    usable[text[~whole[at]]] = False
    at, text = at[usable[text]], text[usable[text]]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    per_text = lambda per_word: np.bincount(text, per_word[at], len(texts)).astype(np.int64)
    count = lambda of: np.bincount(of, minlength=n_words)
    lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
    spelled = pc.binary_join(lists(bounds, found.spelled.take(pa.array(at))), ";")
    digests = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spelled.to_pylist()]
    codes, number = np.unique(found.link_a << 32 | found.link_b, return_inverse=True)
    links, ends = gather(number.astype(np.int32), np.searchsorted(found.link_word, np.arange(n_words + 1)), at)
    columns = {"part": np.full(len(texts), part), "doc_id": doc_id, "n_a": per_text(count(a.word)), "n_b": per_text(count(b.word)),
               "n_groups": per_text(found.groups), "n_links": np.diff(ends[bounds]), "groups_sha256": digests,
               "links": lists(ends[bounds], pa.array(links)), "pairs": pa.nulls(len(texts), PARTS.field("pairs").type)}
    yield pa.RecordBatch.from_pydict(columns, PARTS)
    times = np.bincount(links, minlength=len(codes))
    pairs = pa.StructArray.from_arrays([pa.array(c) for c in (np.arange(len(codes), dtype=np.int32), codes >> 32, codes & 0xFFFFFFFF, times)],
                                       ["pair", "a", "b", "n"])
    only = {"part": pa.array([part]), "pairs": pa.ListArray.from_arrays(pa.array([0, len(codes)], pa.int32()), pairs)}
    yield pa.RecordBatch.from_pydict({f.name: only.get(f.name, pa.nulls(1, f.type)) for f in PARTS}, PARTS)


def write_alignment(docs: DataFrame, path: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align every text and write the result, part by part, to a new folder on shared storage."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, part = tokenizer_pair(byte_level_file, piece_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in chunks(batch, size=PART_BYTES):
                yield from align_part(pair, rows["doc_id"], rows["text"], part)
                part += 1

    whole_texts(docs).mapInArrow(parts, from_arrow_schema(PARTS)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How often ids ``a`` and ``b`` are linked in the corpus, and whether no other ``a`` is linked more often with ``b``."""
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))


def score_documents(aligned: DataFrame) -> DataFrame:
    """Add to each document the links that are the best for their id of B, and the counts of all its links."""
    pairs = aligned.where("pairs IS NOT NULL").select(F.col("part").alias("home"), F.inline("pairs"))
    scores = pairs.join(pair_counts(pairs), ["a", "b"]).select("home", "pair", "count", "best")

    def add_up(docs: pa.Table, scores: pa.Table) -> pa.Table:
        docs, place = docs.combine_chunks(), np.asarray(scores["pair"])
        links, ends = np.asarray(pc.list_flatten(docs["links"])), np.cumsum(docs["n_links"])
        for name, score in (("n_best", "best"), ("count_sum", "count")):
            value = np.zeros(len(place), np.int64)
            value[place] = scores[score]
            total = np.concatenate([[0], np.cumsum(value[links])])
            docs = docs.append_column(name, pa.array(total[ends] - total[ends - docs["n_links"]]))
        return docs.drop_columns(["part", "links"])

    return aligned.where("pairs IS NULL").drop("pairs").groupBy("part").cogroup(scores.groupBy("home")).applyInArrow(
        add_up, f"{SUMMARY}, n_best long, count_sum long")


def aligned_documents(docs: DataFrame, path: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """For each document its tokens, groups and links, and how well its links agree with the whole corpus."""
    return score_documents(write_alignment(docs, path, byte_level_file, piece_file))
