"""Benchmark questions inside training texts, also with other numbers, names or units.

Texts and questions are turned into templates: numbers, names and units become
typed placeholders. Windows of template words are joined by hash, and an
occurrence counts only if its placeholders are filled consistently, that is,
each value of the question always stands for the same value there. The plain
lower-cased words are joined too, so a verbatim question is found whatever its
placeholders, and also where capitals differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import chunks, mix, whole_texts, windows, words

#: Words that count as units right after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz t ml l s min h hour hours minute minutes second seconds day days week weeks "
         "month months year years k c f hz khz mhz ghz w kw mw v a j kj cal kcal pa kpa bar percent usd eur dollars euros cents").split()
NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (11, 12, 13))

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[10, *(ord(c) for c in ".!?")]] = True


@dataclass
class Templates:
    """Template words of a batch of texts, with the words' own hashes and places."""

    template: np.ndarray
    value: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def templates(texts: pa.Array) -> Templates:
    found = words(texts, punctuation=False)
    value, data, start = found.hashes(), found.data, found.start
    if not len(start):
        return Templates(value, value, found.first, start, start)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    opens = np.zeros(len(start), bool)
    opens[found.first[:-1][np.diff(found.first) > 0]] = True
    opens[1:] |= stops[start[1:]] > stops[found.end[:-1]]
    number = digits[found.end] > digits[start]
    lead = data[start]
    second = data[np.minimum(start + 1, len(data) - 1)]
    upper = (lead >= 65) & (lead <= 90) | (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    units = words(pa.array(UNITS)).hashes()
    after_number = np.concatenate([[False], number[:-1]]) & ~opens
    template = value.copy()
    template[upper & ~opens] = NAME
    template[after_number & np.isin(value, units)] = UNIT
    template[number] = NUMBER
    return Templates(template, value, found.first, start - found.bounds[found.text_of_word()], found.end - found.bounds[found.text_of_word()])


@dataclass
class Questions:
    """Windows of a bounded set of questions, sorted by hash."""

    ids: np.ndarray
    total: np.ndarray       # windows of each question
    first: np.ndarray       # index of each question's first word in ``value``, with the total
    value: np.ndarray       # hashes of all questions' words
    slot: np.ndarray        # whether each word is a placeholder
    hash: np.ndarray
    question: np.ndarray
    word: np.ndarray        # of each window, its first word in ``value``
    width: int
    seen: np.ndarray        # by the top 20 bits of a hash, whether any window has them
    plain: bool

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array, width: int, plain: bool = False) -> Questions:
        """Questions as templates, or as ``plain`` words without placeholders."""
        t = templates(texts)
        slot = np.isin(t.template, (NUMBER, NAME, UNIT)) & (not plain)
        hashes, at = windows(t.value if plain else t.template, t.first, width)
        # Windows of mostly placeholders say little about a question.
        filled = np.concatenate([[0], np.cumsum(slot)])
        telling = filled[at + width] - filled[at] <= width // 2
        hashes, at = hashes[telling], at[telling]
        question = np.searchsorted(t.first, at, side="right") - 1
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[(hashes >> np.uint64(44)).astype(np.int64)] = True
        return cls(ids, np.bincount(question, minlength=len(ids)), t.first, t.value, slot, hashes[order], question[order], at[order], width, seen, plain)


def consistent(question: np.ndarray, text: np.ndarray) -> bool:
    """Whether at least four fifths of the filled placeholders follow one assignment of values."""
    if not len(question):
        return True
    pairs, n = np.unique(np.stack([question, text]), axis=1, return_counts=True)
    order = np.argsort(-n, kind="stable")
    used: tuple[set, set] = set(), set()
    fit = 0
    for k in order:
        a, b = pairs[:, k].tolist()
        if a not in used[0] and b not in used[1]:
            fit += n[k]
            used[0].add(a)
            used[1].add(b)
    return fit >= 0.8 * len(question)


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, min_share: float = 0.8, block_questions: int = 20_000) -> DataFrame:
    """One row for each question found in a document: doc_id, item_id, share, begin, end.

    ``share`` is the part of the question's windows that the text holds, at
    least ``min_share``; ``begin`` and ``end`` are byte offsets of the matched
    stretch. Questions go out to the tasks in blocks of ``block_questions``,
    each against all documents, so a broadcast never grows with the benchmark.
    Questions shorter than a window, empty texts and nulls match nothing.
    """
    questions = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null").distinct()
    blocks = max(1, -(-questions.count() // block_questions))
    texts, out = whole_texts(docs), None
    for block in range(blocks):
        rows = questions.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        forms = [Questions.of(rows["item_id"].to_numpy(np.int64), pa.array(rows["text"], pa.string()), width, plain) for plain in (True, False)]
        found = texts.mapInArrow(finder(forms, min_share),
                                 "doc_id long, item_id long, share double, begin int, end int")
        out = found if out is None else out.union(found)
    return out


def occurrence(q: Questions, t: Templates, question: int, word: np.ndarray, at: np.ndarray, min_share: float) -> tuple[float, int, int] | None:
    """Share, begin and end of a place where the text holds the question with consistent values.

    ``word`` and ``at`` are where matching windows begin in the question and in
    the text, by place in the text. Windows of one occurrence lie about as far
    apart in both. If none is found, all windows count as one occurrence with
    other text in between.
    """

    def checked(some: np.ndarray) -> tuple[float, int, int] | None:
        share = len(np.unique(word[some])) / q.total[question]
        if share < min_share:
            return None
        places = np.unique(np.stack([(word[some, None] + np.arange(q.width)).ravel(), (at[some, None] + np.arange(q.width)).ravel()]), axis=1)
        places = places[:, q.slot[places[0]]]
        return (share, int(t.start[at[some].min()]), int(t.end[at[some].max() + q.width - 1])) if consistent(q.value[places[0]], t.value[places[1]]) else None

    every = np.arange(len(at))
    if len(np.unique(word)) < min_share * q.total[question]:
        return None
    first, length = q.first[question], q.first[question + 1] - q.first[question]
    shift, slack = at - word, length // 2
    shifts, votes = np.unique(shift, return_counts=True)
    low, high = np.searchsorted(at, shifts + first - slack), np.searchsorted(at, shifts + first + length + slack)
    maybe = np.flatnonzero(high - low >= min_share * q.total[question])
    for k in maybe[np.argsort(-votes[maybe], kind="stable")]:
        some = every[low[k]: high[k]]
        away = np.abs(shift[some] - shifts[k])
        some, away = some[away <= slack], away[away <= slack]
        # Of equal windows, the one nearest to its place in the question belongs to this occurrence.
        some = some[np.lexsort((away, word[some]))]
        found = checked(some[np.unique(word[some], return_index=True)[1]])
        if found:
            return found
    return checked(every)


def matches(q: Questions, t: Templates, min_share: float) -> Iterator[tuple[tuple[int, int], tuple[float, int, int]]]:
    """For each text and question that match: their numbers, and share, begin and end."""
    hashes, at = windows(t.value if q.plain else t.template, t.first, q.width)
    maybe = q.seen[(hashes >> np.uint64(44)).astype(np.int64)]
    hashes, at = hashes[maybe], at[maybe]
    low, high = np.searchsorted(q.hash, hashes), np.searchsorted(q.hash, hashes, side="right")
    times = high - low
    at, hit = np.repeat(at, times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    if not len(at):
        return
    text = np.searchsorted(t.first, at, side="right") - 1
    key = text * len(q.ids) + q.question[hit]
    order = np.lexsort((at, key))
    key, at, hit = key[order], at[order], hit[order]
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(key) != 0, [True]]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        row, question = divmod(int(key[a]), len(q.ids))
        match = occurrence(q, t, question, q.word[hit[a:b]], at[a:b], min_share)
        if match:
            yield (row, question), match


def finder(forms: list[Questions], min_share: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                t, best = templates(part["text"]), {}
                for q in forms:
                    for key, match in matches(q, t, min_share):
                        if key not in best or match[0] > best[key][0]:
                            best[key] = match
                if best:
                    row, question = zip(*best)
                    share, begin, end = zip(*best.values())
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part["doc_id"].take(pa.array(row)), "item_id": pa.array(forms[0].ids[list(question)], pa.int64()), "share": pa.array(share, pa.float64()),
                        "begin": pa.array(begin, pa.int32()), "end": pa.array(end, pa.int32())})
    return find
