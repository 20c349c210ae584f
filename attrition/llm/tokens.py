"""Exact token ids of whole texts with a BPE vocabulary file, at corpus speed.

Most words of a corpus repeat, so each distinct word of a batch is encoded once
and its ids are gathered for all its places. Words are cut only at white space,
which the vocabulary drops, so the ids equal those of encoding the whole text.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Words of ASCII and composed Latin-1 letters, whose lower case and split need no Unicode tables.
PLAIN_WORD = r"^[!-~À-ÖØ-öø-ÿ]+$"
#: The vocabulary's split of such words, lower-cased: contractions, letter runs, single digits, other runs.
PIECES = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
#: Text bytes encoded at once: larger parts repeat more words, smaller ones need less memory.
PART_BYTES = 8 << 20


def gather(ids: np.ndarray, begin: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the slices ``begin[i]:begin[i + 1]`` of ``ids`` for each i in ``at``; also where each one starts."""
    size = begin[at + 1] - begin[at]
    total = np.concatenate([[0], np.cumsum(size)])
    return ids[np.arange(total[-1]) + np.repeat(begin[at] - total[:-1], size)], total


def joined(strings: pa.Array, size: int, by: str) -> list[str]:
    """Join each run of ``size`` strings."""
    ends = np.append(np.arange(0, len(strings), size), len(strings)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), strings), by).to_pylist()


class WordEncoder:
    """Encodes texts word by word. The vocabulary must lower-case texts and drop white space.

    The ids of about the first ``keep`` distinct pieces stay in memory for later batches.
    """

    def __init__(self, path: str, keep: int = 400_000):
        self.whole = Tokenizer.from_file(path)
        encode = lambda text: self.whole.encode(text, add_special_tokens=False).ids
        if encode("A b's\né1") != [i for w in ("a", "b", "'s", "é", "1") for i in encode(w)]:
            raise ValueError("the vocabulary must lower-case texts and drop white space between words")
        # For pieces that are already lower-cased and split, the same model without these steps.
        self.piecewise = Tokenizer.from_file(path)
        self.piecewise.normalizer = None
        self.piecewise.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Pieces met so far with their ids; the first one ends a word and has none.
        self.known, self.keep = pa.array(["\n"]), keep
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words: each distinct piece is encoded once, frequent ones once for all batches."""
        coded = pa.array(PIECES.findall(joined(words, len(words), "\n")[0].lower() + "\n"), pa.string()).dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.known)
        new = coded.dictionary.filter(pc.is_null(place))
        place = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.known) + np.arange(len(new))
        ids, begin = self.ids, self.begin
        if len(new):
            found = self.piecewise.encode_batch_fast(joined(new, 500, " "), add_special_tokens=False)
            more = np.concatenate([np.array(x.ids, np.uint32) for x in found])
            ids = np.concatenate([ids, more])
            begin = np.concatenate([begin, begin[-1] + np.flatnonzero(self.closes[more]) + 1])
            if len(self.known) < self.keep:
                self.known, self.ids, self.begin = pa.concat_arrays([self.known, new]), ids, begin
        at = place[np.asarray(coded.indices)]
        ids, total = gather(ids, begin, at)
        return ids, np.concatenate([[0], total[np.flatnonzero(at == 0)]])

    def distinct_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.and_(pc.match_substring_regex(words, PLAIN_WORD), pc.invert(pc.match_substring(words, "<|")))
        rest = words.filter(pc.invert(plain))
        ids, begin = self.plain_words(words.filter(plain)) if len(rest) < len(words) else (np.zeros(0, np.uint32), np.zeros(1, np.int64))
        if not len(rest):
            return ids, begin
        more = [x.ids for x in self.whole.encode_batch_fast(rest.to_pylist(), add_special_tokens=False)]
        ids = np.concatenate([ids, np.array([i for x in more for i in x], np.uint32)])
        begin = np.concatenate([begin, begin[-1] + np.cumsum([len(x) for x in more])])
        chosen = np.asarray(plain.to_numpy(zero_copy_only=False), bool)
        place = np.where(chosen, np.cumsum(chosen) - 1, chosen.sum() + np.cumsum(~chosen) - 1)
        return gather(ids, begin, place)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (with the end of the last)."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        first = np.asarray(split.offsets).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        if not len(coded):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        ids, total = gather(*self.distinct_words(coded.dictionary), np.asarray(coded.indices))
        return ids, total[first - first[0]]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, shared by the tasks that it runs."""
    return WordEncoder(path)


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))


def encoded(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row with ``end_id`` after each text, and where each text starts."""
    ids, first = encoder(path).encode(texts)
    return np.insert(ids, first[1:], end_id), first + np.arange(len(first))
