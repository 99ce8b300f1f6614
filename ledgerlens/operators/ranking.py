"""Sorting, top-k, rank sums, n-tiles, group-mean imputation and extreme keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .quantiles import join_group_table, join_on_keys


def sort_rows(df: DataFrame, keys: Sequence[Column], position: str | None = None) -> DataFrame:
    """Sort by explicit column orders (state NULL placement in each, e.g. ``desc_nulls_last``).

    With ``position`` a 1-based row number in that order is added, so the order
    survives an order-insensitive comparison. The sort is range-partitioned
    and distributed; the numbering takes each row's index inside its sorted
    partition and adds the row counts of the partitions before it (one row per
    partition), so no single task sees all rows. The sorted rows are written
    once so both passes see the same partitions.
    """
    out = df.orderBy(*keys)
    if not position:
        return out
    tagged = cut_lineage(
        out.select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mono"))
    )
    firsts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__rows"), F.min("__mono").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select("__pid", "__first", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), on="__pid", how="inner").withColumn(
        position, F.col("__offset") + (F.col("__mono") - F.col("__first")) + 1
    )
    return numbered.drop("__pid", "__mono", "__first", "__offset").orderBy(position)


def sort_by_category(df: DataFrame, col: str, order: Sequence[Any]) -> DataFrame:
    """Sort in a given order of values (e.g. Monday to Sunday); unknown values last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return df.orderBy(F.when(pos == 0, F.lit(len(order) + 1)).otherwise(pos), F.col(col))


def head_tail(df: DataFrame, n: int, order_by: Sequence[str], tail: bool = False) -> DataFrame:
    """First or last ``n`` rows in a total order (top-k, no full sort)."""
    cols = [F.col(c).desc() if tail else F.col(c).asc() for c in order_by]
    return df.orderBy(*cols).limit(n)


def top_k_groups(df: DataFrame, keys: Sequence[str], metric: Column, k: int, name: str = "metric") -> DataFrame:
    """The ``k`` largest groups by an aggregate, ties by the keys ascending."""
    agg = df.groupBy(*keys).agg(metric.alias(name))
    return agg.orderBy(F.col(name).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def arg_extreme(df: DataFrame, key: str, metric: Column, largest: bool = True) -> DataFrame:
    """The key with the largest (or smallest) metric, the smallest key on ties; one row.

    A global ``min_by`` over per-key aggregates: partial aggregation leaves
    one candidate per partition.
    """
    per_key = df.groupBy(key).agg(metric.alias("__m"))
    order = F.struct((-F.col("__m")) if largest else F.col("__m"), F.col(key))
    return per_key.agg(F.min_by(F.col(key), order).alias(key))


def rank_sum(
    df: DataFrame, key: str, metrics: Sequence[str], k: int, rank_names: Sequence[str] | None = None, sum_name: str = "rank_sum",
    pinned: Sequence[str] = (),
) -> DataFrame:
    """Rank rows by each metric descending (NULLs last, ties by ``key``), add the ranks, keep the k lowest sums.

    Rows whose key is ``pinned`` stay as well, with the ranks they have.

    Input is one row per key of an aggregate (a report-sized table), so each
    ordering window runs over that small table.
    """
    names = list(rank_names or [f"rank_{m}" for m in metrics])
    out = df
    for m, n in zip(metrics, names):
        out = out.withColumn(n, F.row_number().over(Window.orderBy(F.col(m).desc_nulls_last(), F.col(key))))
    out = out.withColumn(sum_name, sum((F.col(n) for n in names), F.lit(0)))
    place = F.row_number().over(Window.orderBy(F.col(sum_name), F.col(names[0])))
    kept = out.withColumn("__place", place).where((F.col("__place") <= k) | F.col(key).isin(list(pinned)))
    return kept.orderBy("__place").drop("__place")


def window_ntile(df: DataFrame, n: int, order_by: Sequence[Column], name: str = "ntile") -> DataFrame:
    """``NTILE(n)`` over a global order; meant for aggregated (report-sized) rows."""
    return df.withColumn(name, F.ntile(n).over(Window.orderBy(*order_by)))


def impute_group_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Fill missing values with their group's mean; a group with no values stays missing.

    The means come from an aggregate joined back on the group keys, so a huge
    group is reduced on the map side instead of in one window task.
    """
    means = df.groupBy(*by).agg(*[F.avg(c).alias(f"__mean_{c}") for c in cols])
    joined = join_group_table(df, means, by, how="left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in cols}).drop(
        *[f"__mean_{c}" for c in cols]
    )


def top_k_with_other(
    df: DataFrame, key: str, metrics: Mapping[str, Column], order_metric: str, k: int, other_label: str = "other"
) -> DataFrame:
    """Top ``k`` groups by ``order_metric`` plus one row holding total minus their sum for each metric."""
    agg = df.groupBy(key).agg(*[m.alias(n) for n, m in metrics.items()])
    top = agg.orderBy(F.col(order_metric).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)
    top_sums = top.agg(*[F.sum(n).alias(n) for n in metrics])
    whole = df.agg(*[m.alias(f"__all_{n}") for n, m in metrics.items()])
    other = join_on_keys(top_sums, whole, []).select(
        F.lit(other_label).alias(key), *[(F.col(f"__all_{n}") - F.coalesce(F.col(n), F.lit(0))).alias(n) for n in metrics]
    )
    return top.unionByName(other)
