"""Distributed kernels shared by many operators.

- ``frequencies``: one shuffle that counts every (column, value) of many columns.
- ``running_totals``: exact ordered running sums within groups without putting a
  group in one task: rows are range-partitioned on (group, order) and
  checkpointed, summed inside each range, and the per-range totals (one row per
  range and group) give the offsets.
- ``exact_quantiles``: interpolated order statistics at rank (n - 1) q from the
  running counts of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.session import checkpoint_root


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def long_format(df: DataFrame, ids: list[str], columns: list[str], value_type: str = "string",
                column_name: str = "column", value_name: str = "value") -> DataFrame:
    """Unpivot ``columns`` to (ids..., column, value) with one value type."""
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(ids, columns, column_name, value_name)


def frequencies(df: DataFrame, columns: list[str], by: list[str] | None = None,
                value_type: str = "string", keep_nulls: bool = False) -> DataFrame:
    """Counts of each (by..., column, value): one aggregation for all columns.

    Partial aggregation happens before the shuffle, so a value held by many rows
    travels as one partial count per task.
    """
    by = by or []
    long = long_format(df, by, columns, value_type)
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def running_totals(df: DataFrame, keys: list[str], order: list[str], measures: list[str],
                   neighbours: bool = False, partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``measures`` over ``order`` within ``keys``.

    Adds ``cum_<m>`` (running sum, this row included) and ``tot_<m>`` (group
    total). With ``neighbours``, also ``next_value`` and ``prev_value``: the
    next and previous ``order[0]`` value within the group. The input must have
    one row per (keys, order).
    """
    parts = partitions or shuffle_partitions(df)
    lead_col = order[0]
    # The range id must be identical in both branches below, so the ranged
    # table is materialised once (a reliable checkpoint in the shared folder)
    # instead of trusting two evaluations of the range exchange to agree.
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(parts, *[F.col(c) for c in keys + order]) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    group = keys + ["_pid"]

    aggs = [F.sum(m).alias(f"_ps_{m}") for m in measures]
    if neighbours:
        aggs += [F.min(lead_col).alias("_first"), F.max(lead_col).alias("_last")]
    per_range = ranged.groupBy(*group).agg(*aggs)
    w_keys = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    w_ranges = w_keys.orderBy("_pid")
    before = w_ranges.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *group,
        *[F.coalesce(F.sum(f"_ps_{m}").over(before), F.lit(0)).alias(f"_off_{m}") for m in measures],
        *[F.sum(f"_ps_{m}").over(w_keys).alias(f"tot_{m}") for m in measures],
        *([F.lead("_first").over(w_ranges).alias("_next_first"),
           F.lag("_last").over(w_ranges).alias("_prev_last")] if neighbours else []),
    )

    w_local = Window.partitionBy(*group).orderBy(*order)
    upto = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        *[F.sum(m).over(upto).alias(f"_loc_{m}") for m in measures],
        *([F.lead(lead_col).over(w_local).alias("_next"),
           F.lag(lead_col).over(w_local).alias("_prev")] if neighbours else []),
    )
    joined = local.join(offsets, group)
    out = joined.withColumns({f"cum_{m}": F.col(f"_off_{m}") + F.col(f"_loc_{m}") for m in measures})
    if neighbours:
        out = out.withColumns({"next_value": F.coalesce("_next", "_next_first"),
                               "prev_value": F.coalesce("_prev", "_prev_last")})
    drop = ["_pid"] + [f"_ps_{m}" for m in measures] + [f"_off_{m}" for m in measures] + \
        [f"_loc_{m}" for m in measures]
    if neighbours:
        drop += ["_next", "_prev", "_next_first", "_prev_last"]
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """Interpolated quantiles per group: (keys..., q, value).

    The value at q is linear between the sorted values at ranks floor and ceil
    of (n - 1) q (0-based), NULL and NaN values left out. Only distinct values
    and their counts are ordered, so a value repeated in many rows costs one row.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull() & ~F.isnan(v.cast("double"))) \
        .groupBy(*keys, v.cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    run = running_totals(counts, keys, ["_v"], ["_n"])
    low = F.col("cum__n") - F.col("_n")
    aggs = [F.first("tot__n").alias("_total")]
    for i, q in enumerate(qs):
        pos = (F.col("tot__n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((low <= lo) & (lo < F.col("cum__n")), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((low <= hi) & (hi < F.col("cum__n")), F.col("_v"))).alias(f"_hi{i}"))
    grouped = run.groupBy(*keys).agg(*aggs) if keys else run.agg(*aggs)
    rows = []
    for i, q in enumerate(qs):
        pos = (F.col("_total") - 1) * F.lit(float(q))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        rows.append(F.struct(F.lit(float(q)).alias("q"), (lo + frac * (hi - lo)).alias("value")))
    return grouped.select(*keys, F.explode(F.array(*rows)).alias("_r")).select(*keys, "_r.q", "_r.value")


def quantile_columns(df: DataFrame, columns: list[str], qs: list[float],
                     by: list[str] | None = None) -> DataFrame:
    """Exact quantiles of several numeric columns in one pass: (by..., column, q, value)."""
    by = by or []
    long = long_format(df, by, columns, "double")
    return exact_quantiles(long, by + ["column"], "value", qs)


def stratified_quotas(class_counts: dict, sizes: list[int]) -> dict:
    """Split each class count over splits of the given total sizes.

    For two classes every cell differs from (class share) x (split size) by
    less than one: the first class is rounded by largest remainder and the
    second takes the rest of each split. More classes are rounded by largest
    remainder per class, then corrected toward the split sizes.
    """
    n = sum(class_counts.values())
    labels = sorted(class_counts)
    quotas = {c: [0] * len(sizes) for c in labels}
    if n == 0:
        return quotas

    def round_row(target: list[float], total: int) -> list[int]:
        base = [math.floor(t) for t in target]
        short = total - sum(base)
        order = sorted(range(len(target)), key=lambda j: (-(target[j] - base[j]), j))
        for j in order[:max(short, 0)]:
            base[j] += 1
        return base

    if len(labels) <= 2:
        first = labels[0]
        quotas[first] = round_row([class_counts[first] * s / n for s in sizes], class_counts[first])
        if len(labels) == 2:
            quotas[labels[1]] = [s - a for s, a in zip(sizes, quotas[first])]
        return quotas
    for c in labels:
        quotas[c] = round_row([class_counts[c] * s / n for s in sizes], class_counts[c])
    for j, s in enumerate(sizes):
        diff = s - sum(quotas[c][j] for c in labels)
        for c in labels:
            if diff == 0:
                break
            for k in range(len(sizes)):
                if k == j:
                    continue
                if diff > 0 and quotas[c][k] > 0:
                    quotas[c][k] -= 1
                    quotas[c][j] += 1
                    diff -= 1
                    break
                if diff < 0 and quotas[c][j] > 0:
                    quotas[c][j] -= 1
                    quotas[c][k] += 1
                    diff += 1
                    break
    return quotas


def literal_map(pairs: dict, key_type: str = "string", value_type: str = "int") -> Column:
    """A map literal from a small Python dict (vocabularies, thresholds)."""
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    items = []
    for k, v in pairs.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items).cast(f"map<{key_type},{value_type}>")


def empty_like(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)
