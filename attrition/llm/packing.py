"""Packing of documents into training sequences by a grouping genetic algorithm.

A packing is a set of bins, each a sequence of at most ``size`` tokens.
Crossover takes whole well-filled bins from one parent, removes their documents
from the other parent's bins, and fits the documents left without a bin where
they leave the least room. Documents are dealt to regions of bounded size; each
region evolves on several islands, tasks with seeds of their own, and islands
pass their best packing to their neighbour between epochs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import chunks, reliable, whole_texts
from attrition.llm.tokens import PART_BYTES, crc32, encoded

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode texts, append ``end_id`` and cut only documents longer than ``size`` into pieces.

    One row for each piece. A null text counts as empty and gives one piece of
    one token. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=PART_BYTES):
                ids, first = encoded(vocabulary, part["text"], end_id)
                total = np.diff(first)
                pieces = -(-total // size)
                row = np.repeat(np.arange(part.num_rows), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * size
                length = np.minimum(size, total[row] - start)
                begin = first[:-1][row] + start
                sums = [crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"].take(pa.array(row)), "piece": number.astype(np.int32), "start": start,
                    "length": length, "ids_crc32": pa.array(sums, pa.int64())})

    return whole_texts(docs).mapInArrow(cut, PIECE)


class Packer:
    """Best-fit packing and crossover of bins for one list of lengths."""

    def __init__(self, lengths: list[int], size: int, seed: int):
        self.lengths, self.size, self.random = lengths, size, random.Random(seed)
        self.least = -(-sum(lengths) // size)

    def fit(self, bins: list[list[int]], items: list[int]) -> list[list[int]]:
        """Add items, longest first, each to the bin that it fills best; open bins as needed."""
        lengths = self.lengths
        by_room: dict[int, list[list[int]]] = {}
        open_rooms = 0  # bit r is set while a bin has room for r tokens
        for x in bins:
            room = self.size - sum(map(lengths.__getitem__, x))
            by_room.setdefault(room, []).append(x)
            open_rooms |= 1 << room
        bins = list(bins)
        for item in sorted(items, key=lengths.__getitem__, reverse=True):
            length = lengths[item]
            enough = open_rooms >> length
            if enough:
                room = length + (enough & -enough).bit_length() - 1
                chosen = by_room[room].pop()
                if not by_room[room]:
                    open_rooms ^= 1 << room
            else:
                room, chosen = self.size, []
                bins.append(chosen)
            chosen.append(item)
            by_room.setdefault(room - length, []).append(chosen)
            open_rooms |= 1 << (room - length)
        return bins

    def filled(self, x: list[int]) -> int:
        return sum(map(self.lengths.__getitem__, x))

    def fitness(self, bins: list[list[int]]) -> tuple[int, int]:
        """Fewer bins are better; among equals, uneven filling leaves room for more documents."""
        return len(bins), -sum(self.filled(x) ** 2 for x in bins)

    def cross(self, mother: list[list[int]], father: list[list[int]]) -> list[list[int]]:
        """Inject the father's fullest bins, drop what they repeat, and refit the displaced documents."""
        good = sorted(father, key=self.filled, reverse=True)
        good = self.random.sample(good[: max(1, len(good) // 2)], max(1, len(good) // 4))
        taken = {i for x in good for i in x}
        intact, displaced = [list(x) for x in good], []
        for x in mother:
            rest = [i for i in x if i not in taken]
            if len(rest) == len(x):
                intact.append(list(x))
            else:
                displaced += rest
        # The loosest bin goes too, so that its documents may fill gaps elsewhere.
        if len(intact) > len(good):
            loosest = min(range(len(good), len(intact)), key=lambda i: self.filled(intact[i]))
            displaced += intact.pop(loosest)
        return self.fit(intact, displaced)

    def evolve(self, parents: list[list[list[int]]], generations: int, population: int) -> list[list[int]]:
        """The best packing after some generations, or the first that reaches the least possible number of bins."""
        everyone = range(len(self.lengths))
        people = sorted(parents or [self.fit([], list(everyone))], key=self.fitness)
        while len(people[0]) > self.least and len(people) < population:
            some = self.random.sample(everyone, len(self.lengths) // 4)
            chosen = set(some)
            people.append(self.fit(self.fit([], some), [i for i in everyone if i not in chosen]))
        people.sort(key=self.fitness)
        for _ in range(generations):
            if len(people[0]) <= self.least:
                break
            mother, father = self.random.sample(people, 2)
            child = self.cross(mother, father)
            if self.fitness(child) < self.fitness(people[-1]):
                people[-1] = child
                people.sort(key=self.fitness)
        return people[0]


def pack(pieces: DataFrame, size: int = 2048, region_pieces: int = 8192, islands: int = 2, epochs: int = 2,
         generations: int = 12, population: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``size``.

    Every row gets a place, repeated rows too, and places fill each sequence
    without gaps. The empty table gives no rows. A packing that reaches the
    least possible number of sequences for its region ends the search there.
    """
    # Only numbers of rows take part, so columns of any type, nulls included, stay as they are.
    pieces = reliable(pieces.withColumn("_row", F.monotonically_increasing_id()))
    regions = max(1, -(-pieces.count() // region_pieces))
    dealt = pieces.select("_row", F.col("length").cast("long").alias("length"), F.pmod(F.xxhash64("_row"), F.lit(regions)).cast("int").alias("region"))
    schema = "_row long, length long, region int"

    def epoch(number: int, last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            island = 0 if last else int(group["island"].iloc[0])
            versions = [x.sort_values("_row").reset_index(drop=True) for _, x in group.groupby("origin")]
            rows = versions[0]
            packer = Packer(rows["length"].tolist(), size, seed=hash((int(rows["region"].iloc[0]), island, number)))
            parents = []
            if number:
                for x in versions:
                    parents.append([list(map(int, i)) for i in x.groupby("bin").indices.values()])
            bins = packer.evolve(parents, generations, population)
            place, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for b, items in enumerate(bins):
                at = 0
                for i in items:
                    place[i], offset[i] = b, at
                    at += packer.lengths[i]
            return rows.assign(bin=place, offset=offset, origin=island, island=island)
        return run

    state = schema + ", island int, origin int, bin long, offset long"
    rows = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(islands))))) \
        .withColumns({"origin": F.lit(0), "bin": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    for number in range(epochs):
        rows = rows.groupBy("region", "island").applyInPandas(epoch(number, last=False), state)
        if number < epochs - 1:  # each island keeps its best packing and passes it to the next island
            rows = rows.withColumn("island", F.explode(F.array_distinct(F.array("island", F.pmod(F.col("island") + 1, F.lit(islands)).cast("int")))))
    best = rows.groupBy("region").applyInPandas(epoch(epochs, last=True), state)
    places = best.select("_row", (F.col("region").cast("long") * F.lit(1 << 32) + F.col("bin")).alias("sequence_id"), "offset")
    return pieces.join(places, "_row").drop("_row")
