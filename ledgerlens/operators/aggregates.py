"""Aggregations and reshaping: grouped figures, shares, pivots, histograms, box plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, cut_lineage_counted
from .quantiles import attach_quantiles, cumulative_counts, join_group_table, join_on_keys, quantiles

#: Column values in one part of a zero-filled crosstab.
GRID_PART = 1000


def agg_global(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """One row of aggregates over the whole table."""
    return df.agg(*aggs)


def agg_grouped(df: DataFrame, keys: Sequence[str | Column], aggs: Sequence[Column], drop_null_keys: bool = False) -> DataFrame:
    """Named aggregates per group. ``drop_null_keys`` gives pandas' behaviour of dropping NULL groups."""
    src = df
    if drop_null_keys:
        src = src.dropna(subset=[k for k in keys if isinstance(k, str)])
    return src.groupBy(*keys).agg(*aggs)


def count_distinct_ids(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of different whole-number ids per group, from bitmaps of 32,768 ids each.

    A group sends one bitmap for each stretch of ids that it has, not its rows, so this
    suits ids that lie close together. NULL doesn't count.
    """
    ids = F.col(col).cast("long")
    parts = df.groupBy(*keys, F.bitmap_bucket_number(ids).alias("__part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.coalesce(ids, F.lit(0)))).alias("__bits")
    )
    return parts.groupBy(*keys).agg(F.coalesce(F.sum(F.when(F.col("__part").isNotNull(), F.bitmap_count("__bits"))), F.lit(0)).alias(name))


def agg_count_distinct(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Exact distinct counts of several columns at once: ``{output: column}``."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(o) for o, c in cols.items()])


def count_distinct_where(df: DataFrame, keys: Sequence[str], entity: str, conds: Mapping[str, Column]) -> DataFrame:
    """Per group: distinct non-missing ``entity`` values with at least one row meeting each named condition.

    Equal to ``COUNT(DISTINCT CASE WHEN cond THEN entity END)`` for every
    condition, computed in two levels: one row per (group, entity) carrying a
    flag per condition (a partial aggregate, so a busy entity collapses on the
    map side), then a count of the flags per group. Each entity is shuffled
    once, where one aggregate of several distinct counts expands every row
    once per count before its shuffle. A missing condition counts as false;
    a group none of whose rows has an entity value is absent.
    """
    keys = list(keys)
    names = list(conds)
    flags = df.where(F.col(entity).isNotNull()).groupBy(*keys, entity).agg(
        *[F.max(F.coalesce(c, F.lit(False))).alias(f"__f{i}") for i, c in enumerate(conds.values())]
    )
    aggs = [F.count_if(F.col(f"__f{i}")).alias(name) for i, name in enumerate(names)]
    return flags.groupBy(*keys).agg(*aggs) if keys else flags.agg(*aggs)


def agg_filtered(df: DataFrame, keys: Sequence[str], conds: Mapping[str, Column]) -> DataFrame:
    """``COUNT(*) FILTER (WHERE cond)`` for several named conditions."""
    return df.groupBy(*keys).agg(*[F.count_if(c).alias(o) for o, c in conds.items()])


def agg_flag_rate(df: DataFrame, keys: Sequence[str], flag: str, prefix: str = "") -> DataFrame:
    """Rows, flagged rows and their share, for a 0/1 or boolean flag."""
    f = F.col(flag).cast("int")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.sum(f).alias(f"{prefix}flagged"),
        F.avg(f).alias(f"{prefix}rate"),
    )


def agg_stddev(df: DataFrame, keys: Sequence[str], col: str, name: str = "std") -> DataFrame:
    """Sample standard deviation (NULL for one row)."""
    return df.groupBy(*keys).agg(F.stddev_samp(col).alias(name))


def agg_percentile_disc(df: DataFrame, keys: Sequence[str], col: str, p: float, name: str = "percentile") -> DataFrame:
    """SQL ``percentile_disc(p)``: first value whose cumulative share reaches ``p``."""
    return quantiles(df, col, [p], keys, "discrete", [name]).drop("n")


def agg_quantile(df: DataFrame, keys: Sequence[str], col: str, ps: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles (pandas' default)."""
    return quantiles(df, col, ps, keys, "linear", names).drop("n")


def agg_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], min_count: int, count_name: str = "rows") -> DataFrame:
    """Aggregates of groups with more than ``min_count`` rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *aggs).where(F.col(count_name) > min_count)


def agg_two_level(
    df: DataFrame, entity: Sequence[str], segment: Sequence[str], inner: Sequence[Column], outer: Sequence[Column]
) -> DataFrame:
    """Aggregate per entity, then aggregate the entity rows per segment."""
    per_entity = df.groupBy(*entity, *segment).agg(*inner)
    return per_entity.groupBy(*segment).agg(*outer)


def _long(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Cast the columns to text and stack them into (column_name, value) rows."""
    packed = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols])
    return df.select(F.inline(packed))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sorted domain of each column: (column_name, value, position), NULL once and last.

    Values are compared as text by code point. Positions come from exact
    distributed cumulative counts over the distinct values, so a free-text
    column with a huge domain is numbered without sorting it in one task.
    """
    dv = _long(df, cols).distinct()
    non_null = dv.where(F.col("value").isNotNull())
    ranked = cumulative_counts(non_null, "value", ["column_name"]).select(
        "column_name", "value", (F.col("n_below") + 1).alias("position"), F.col("n_total")
    )
    totals = non_null.groupBy("column_name").agg(F.count(F.lit(1)).alias("__n"))
    nulls = dv.where(F.col("value").isNull()).join(totals, on="column_name", how="left").select(
        "column_name", "value", (F.coalesce(F.col("__n"), F.lit(0)) + 1).alias("position")
    )
    return ranked.drop("n_total").unionByName(nulls)


def value_counts(df: DataFrame, cols: Sequence[str], denominator: str | float = "all", digits: int | None = 2) -> DataFrame:
    """Count and percent of each non-missing value of several columns.

    ``denominator`` is 'all' (every row of the input), 'non_null' (rows where
    the column is set) or a fixed number.
    """
    long = _long(df, cols)
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    if denominator == "all":
        total = df.agg(F.count(F.lit(1)).alias("__total"))
        counts = join_on_keys(counts, total, [])
    elif denominator == "non_null":
        counts = counts.withColumn("__total", F.sum("rows").over(Window.partitionBy("column_name")))
    else:
        counts = counts.withColumn("__total", F.lit(float(denominator)))
    pct = F.col("rows") * 100.0 / F.col("__total")
    if digits is not None:
        pct = F.round(pct, digits)
    return counts.select("column_name", "value", "rows", pct.alias("percent"))


def share_of_total(df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column], totals: Mapping[str, Column]) -> DataFrame:
    """Per-group metrics with each divided by a whole-table total of the same metric.

    ``totals`` holds the matching whole-table aggregate (for a distinct count
    the distinct count over the whole table, not the sum over groups).
    """
    grouped = df.groupBy(*keys).agg(*[m.alias(n) for n, m in metrics.items()])
    whole = df.agg(*[t.alias(f"__total_{n}") for n, t in totals.items()])
    out = join_on_keys(grouped, whole, [])
    return out.select(
        *keys,
        *metrics.keys(),
        *[F.try_divide(F.col(n).cast("double"), F.col(f"__total_{n}")).alias(f"{n}_share") for n in totals],
    )


def pivot_aggregate(
    df: DataFrame, index: Sequence[str], column: str, values: Sequence[Any], agg: Column, fill: Any = None
) -> DataFrame:
    """Long to wide; pass ``values`` so Spark does not run a job to discover them."""
    out = df.groupBy(*index).pivot(column, list(values)).agg(agg)
    if fill is not None:
        out = out.fillna(fill, subset=[str(v) for v in values])
    return out


def crosstab_row_share(df: DataFrame, row: str, col: str, name: str = "row_pct", count: str = "rows", zero_fill: bool = True) -> DataFrame:
    """Contingency table in long form with row percentages.

    One row per (row value, column value); with ``zero_fill`` every pair of
    values that occur in the data appears, with 0 where none. The column's values
    are dealt into parts of about GRID_PART; each row value visits every part, so
    neither side's values are ever in one place. Rows without a column value do not count.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(row, col).agg(F.count(F.lit(1)).alias(count))
    counts = cut_lineage(counts)
    totals = counts.groupBy(row).agg(F.sum(count).alias("__total"))
    if zero_fill:
        domain, values = cut_lineage_counted(counts.select(col).distinct())
        parts = max(1, -(-values // GRID_PART))
        domain = domain.groupBy(F.pmod(F.xxhash64(col), F.lit(parts)).alias("__part")).agg(F.collect_list(col).alias("__values"))
        visits = counts.select(row).distinct().select(row, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("__part"))
        grid = visits.join(domain, "__part").select(row, F.explode("__values").alias(col))
        counts = join_on_keys(grid, counts, [row, col], how="left").fillna(0, subset=[count])
    shares = join_group_table(counts, totals, [row])
    return shares.select(row, col, count, (F.col(count) * 100.0 / F.col("__total")).alias(name))


def compare_distributions(df: DataFrame, segment: str, col: str, segments: Sequence[str]) -> DataFrame:
    """Share of each value of ``col`` within each segment, segments side by side.

    A value unseen in a segment has NULL there.
    """
    counts = df.groupBy(segment, col).agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__share", F.col("__n") / F.sum("__n").over(Window.partitionBy(segment)))
    return counts.groupBy(col).pivot(segment, list(segments)).agg(F.first("__share"))


def period_change(df: DataFrame, key: str, period: str, value: str, base: Any, nxt: Any) -> DataFrame:
    """``(next mean / base mean - 1) * 100`` per key."""
    out = df.groupBy(key).agg(
        F.avg(F.when(F.col(period) == F.lit(base), F.col(value))).alias("base_mean"),
        F.avg(F.when(F.col(period) == F.lit(nxt), F.col(value))).alias("next_mean"),
    )
    return out.withColumn("change_pct", (F.try_divide(F.col("next_mean"), F.col("base_mean")) - 1) * 100)


def group_vs_overall(df: DataFrame, key: str, value: str, agg: str = "mean") -> DataFrame:
    """Group metric beside the whole-table metric (mean, sum or count), from one ``rollup`` pass.

    Rows with a missing key are left out of the groups but count in the overall figure.
    """
    fn = {"mean": F.avg, "sum": F.sum, "count": F.count}[agg]
    rolled = df.rollup(key).agg(fn(value).alias("metric"), F.grouping(key).alias("__g"))
    overall = rolled.where(F.col("__g") == 1).select(F.col("metric").alias("overall"))
    groups = rolled.where((F.col("__g") == 0) & F.col(key).isNotNull()).drop("__g")
    return join_on_keys(groups, overall, [])


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram over [min, max]; every bin present, the last holding the maximum.

    Bin b holds ``lo + (b-1) w <= x < lo + b w``. A constant column puts all
    rows in bin 1.
    """
    v = F.col(col)
    src = df.where(v.isNotNull() & ~F.isnan(v.cast("double")))
    rng = src.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((v - F.col("lo")) / w).cast("int") + 1, F.lit(bins))
    )
    counts = join_on_keys(src.select(col), rng, []).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = join_on_keys(grid, rng, [])
    return grid.join(F.broadcast(counts), on="bin", how="left").select(
        "bin", "lo", "hi", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def boxplot_stats(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and outlier count per group."""
    by = list(by)
    with_q = attach_quantiles(df, col, [0.25, 0.5, 0.75], by, "linear", ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(col)
    return with_q.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_f, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_f, v)).alias("upper_whisker"),
        F.count_if((v < lo_f) | (v > hi_f)).alias("outliers"),
    )


def filter_repeat_entities(df: DataFrame, key: str, min_rows: int = 2, count_name: str | None = None) -> DataFrame:
    """Rows of entities (users) with at least ``min_rows`` rows; optionally with their row count."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name or "__rows")).where(
        F.col(count_name or "__rows") >= min_rows
    )
    out = df.join(counts, on=key, how="inner")
    return out if count_name else out.drop("__rows")
