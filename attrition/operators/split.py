"""Seeded, exactly sized, stratified splits and cross-validation folds.

Membership depends only on the seed and the row key: each row has a seeded hash, and the
rows of a class are divided at fixed places of their hash order. Those places are found
from counts of ever narrower hash ranges, so no row moves between tasks and nothing
depends on partitioning or input order. The input is read a few times over; checkpoint it
first if it is costly to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions import kernels as K

HASH_BITS = 63
#: Each count tells 4,096 parts of every hash range that holds a cut.
STEP_BITS = 12
#: Ranges that hold at most so many rows together are counted by single hashes.
FEW_ROWS = 20_000


def divide(df: DataFrame, key: list[str], seed: int, label: str | None, sizes: Callable[[dict], dict]) -> DataFrame:
    """Add ``_part``: 0, 1, ... for the first, second, ... part of each class in hash order.

    ``sizes`` gets the rows of each value of ``label`` (of None without a label) and gives
    the sizes of its parts. Sizes are exact for unique keys; rows that repeat a key stay
    together.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1)
    group = F.col(label) if label else F.lit(None).cast("int")
    rows = df.select(group.alias("cls"), hashed.alias("h"))
    cuts: dict[tuple, tuple[int, int]] | None = None  # (class, number of the cut): hash range, rows of it before the cut
    inside, bits, finer = F.lit(True), HASH_BITS, HASH_BITS - STEP_BITS
    while bits:
        counts: dict[object, list] = {}
        for r in rows.where(inside).groupBy("cls", F.shiftright("h", finer).alias("part")).agg(F.count(F.lit(1)).alias("n")).collect():
            counts.setdefault(r["cls"], []).append((r["part"], r["n"]))
        if cuts is None:
            quotas = sizes({cls: sum(n for _, n in parts) for cls, parts in counts.items()})
            cuts = {(cls, i): (0, sum(q[:i + 1])) for cls, q in quotas.items() for i in range(len(q) - 1)}
        held, narrowed = {}, {}
        for (cls, i), (whole, before) in cuts.items():
            for part, n in sorted(counts.get(cls, [])):
                if part >> (bits - finer) != whole:
                    continue
                if before < n:
                    narrowed[cls, i], held[cls, part] = (part, before), n
                    break
                before -= n
        # A cut behind the last row of its class divides nothing and is left out here.
        cuts, bits = narrowed, finer
        if not cuts:
            break
        inside = F.lit(False)
        for cls, part in held:
            inside = inside | (F.col("cls").eqNullSafe(F.lit(cls)) & (F.shiftright("h", bits) == part))
        finer = 0 if sum(held.values()) <= FEW_ROWS else max(0, bits - STEP_BITS)
    part = F.lit(0)
    for (cls, _), (first, _) in (cuts or {}).items():
        part = part + (group.eqNullSafe(F.lit(cls)) & (hashed >= first)).cast("int")
    return df.withColumn("_part", part)


def split_sizes(n: int, test_size: float = 0.2, validation_size: float | None = 0.125) -> list[int]:
    """[test, validation, train] (or [test, train]) sizes, rounding the held-out parts up."""
    test = math.ceil(test_size * n)
    if validation_size is None:
        return [test, n - test]
    validation = math.ceil(validation_size * (n - test))
    return [test, validation, n - test - validation]


def assign_splits(df: DataFrame, key: list[str], label: str, seed: int = 42, test_size: float = 0.2,
                  validation_size: float | None = 0.125, stratify: bool = True) -> DataFrame:
    """Add ``split`` ('test', 'validation', 'train') with exact sizes.

    Stratified: per class the count in each split differs from the class share
    times the split size by less than one.
    """
    names = ["test", "train"] if validation_size is None else ["test", "validation", "train"]

    def sizes(counts: dict) -> dict:
        whole = split_sizes(sum(counts.values()), test_size, validation_size)
        return K.stratified_quotas(counts, whole) if stratify else {None: whole}

    parts = divide(df, key, seed, label if stratify else None, sizes)
    return parts.withColumn("split", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_part") + 1)).drop("_part")


def stratified_folds(df: DataFrame, key: list[str], label: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class, fold sizes differ by at most 1."""
    even = lambda n: [n * (i + 1) // k - n * i // k for i in range(k)]
    return divide(df, key, seed, label, lambda counts: {cls: even(n) for cls, n in counts.items()}).withColumnRenamed("_part", "fold")


def split_stats(df: DataFrame, label: str = "label") -> DataFrame:
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg(F.col(label).cast("double")).alias("positive_rate"))
