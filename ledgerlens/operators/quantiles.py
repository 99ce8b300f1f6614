"""Exact quantiles, ranks and cumulative counts that hold at any group size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window without ``partitionBy`` sorts a whole table in
one task. Both break when one group holds billions of rows. Every exact
order statistic in the library therefore goes through ``cumulative_counts``:

1. Count rows per group and distinct value (a partial aggregate: hot values
   collapse on the map side before the shuffle).
2. Cut each group's distinct values into ``buckets`` ranges of about equal
   size with one approximate-quantile sketch per group. There are 256 ranges,
   or more when the table holds over 256 million distinct values, so that a
   range stays near a million values.
3. Assign every distinct value its range by a binary search over the sketch
   edges (a few array lookups, JVM-side) and take running sums inside each
   (group, range) window. No window holds more than about 1/buckets of a
   group's distinct values.
4. Add the running totals of the preceding ranges (a table of groups x
   buckets rows) to get, for each distinct value, the exact number of rows
   below it.

From these counts quantiles (interpolated or discrete), mid-ranks and
rank-sum statistics are plain aggregates. The result is exact; only the
balance of the ranges depends on the sketch. The distinct-value table of
step 1 is checkpointed (an eager job), so building a quantile runs that one
aggregation right away. Small and large tables take the same plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage_counted

# Ranges per group on the range path: at least BUCKETS, doubled until a range
# holds about ROWS_PER_BUCKET distinct values of the whole table.
BUCKETS = 256
ROWS_PER_BUCKET = 1_000_000
SKETCH_ACCURACY = 10_000
# Sketch accuracy per range: the rank error of an edge stays well inside one range.
ACCURACY_PER_BUCKET = 40
# Per-group tables up to this many rows are broadcast to the rows they belong to.
GROUP_TABLE_ROWS = 100_000
# Above this many probabilities, quantiles are picked by exploding matches instead of one aggregate each.
MANY_PROBS = 8


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL.

    With no keys, ``right`` must be a single row (a global aggregate); it is
    broadcast and attached to every left row.
    """
    keys = list(keys)
    if not keys:
        one = F.lit(1).alias("__one")
        attached = left.select("*", one).join(F.broadcast(right.select("*", one)), on="__one", how=how)
        return attached.drop("__one")
    renamed = right.withColumnsRenamed({k: f"__rk_{k}" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"__rk_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"__rk_{k}" for k in keys])


def join_group_table(df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``join_on_keys`` with one row per group, such as limits or means.

    The group table is written first. If it has at most GROUP_TABLE_ROWS rows it is
    broadcast, so the rows of ``df`` stay where they are, however uneven the groups.
    """
    if not keys:
        return join_on_keys(df, groups, keys, how)
    groups, rows = cut_lineage_counted(groups)
    return join_on_keys(df, F.broadcast(groups) if rows <= GROUP_TABLE_ROWS else groups, keys, how)


def buckets_for(distinct_rows: int) -> int:
    """Ranges per group for a distinct-value table of ``distinct_rows`` rows (a power of two)."""
    buckets = BUCKETS
    while buckets * ROWS_PER_BUCKET < distinct_rows:
        buckets *= 2
    return buckets


def _finite(df: DataFrame, value: str) -> Column:
    dtype = df.schema[value].dataType
    col = F.col(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def _assign_bucket(df: DataFrame, value: str, edges: str, buckets: int) -> DataFrame:
    """Range index of ``value`` among the sorted ``edges`` (count of edges below it), by binary search."""
    df = df.withColumn("__bucket", F.lit(0))
    step = buckets // 2
    while step >= 1:
        cand = F.col("__bucket") + F.lit(step)
        df = df.withColumn(
            "__bucket",
            F.when(F.element_at(F.col(edges), cand) < F.col(value), cand).otherwise(F.col("__bucket")),
        )
        step //= 2
    return df


SAMPLE_PER_BUCKET = 20


def _sampled_edges(counts: DataFrame, value: str, by: list[str], buckets: int, distinct_rows: int) -> DataFrame:
    """Range edges for values a sketch cannot summarise (text): evenly spaced values of a bounded sample.

    The sample holds about ``SAMPLE_PER_BUCKET * buckets`` distinct values in
    total, so every group's sorted list stays small. A group missing from the
    sample gets no edges and keeps all its values in range 0.
    """
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / max(distinct_rows, 1))
    sample = counts.select(*by, value).sample(fraction=fraction, seed=17)
    grouped = sample.groupBy(*by) if by else sample.groupBy()
    sorted_values = grouped.agg(F.array_sort(F.collect_list(value)).alias("__s"))
    picks = F.transform(
        F.sequence(F.lit(1), F.lit(buckets - 1)),
        lambda i: F.element_at("__s", F.greatest(F.lit(1), F.ceil(i * F.size("__s") / F.lit(buckets)).cast("int"))),
    )
    return sorted_values.select(*by, picks.alias("__edges"))


def cumulative_counts(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weights: Mapping[str, Column] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Per group and distinct non-missing ``value``: weight sums at, below and in total.

    ``weights`` maps an output name to a numeric column summed per value
    (default ``{"n": 1}``, the row count). For each weight ``w`` the result has
    ``w`` (sum at the value), ``w_below`` (sum over smaller values of the group)
    and ``w_total`` (sum over the group). NaN counts as missing. ``buckets``
    (a power of two) fixes the number of ranges on the range path; by default
    it grows with the number of distinct values (``buckets_for``).
    """
    if buckets is not None and (buckets < 2 or buckets & (buckets - 1)):
        raise ValueError("buckets must be a power of two >= 2")
    by = list(by)
    weights = dict(weights or {"n": F.lit(1)})
    base = df.where(_finite(df, value))
    counts = base.groupBy(*by, value).agg(*[F.sum(w).alias(name) for name, w in weights.items()])
    # The distinct-value table feeds the sketch, the range windows and the range
    # totals. Checkpointing it to the shared checkpoint folder computes the input
    # once and keeps the plan of every caller (and of nested trims) linear.
    counts, distinct_rows = cut_lineage_counted(counts)

    buckets = buckets or buckets_for(distinct_rows)
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(SKETCH_ACCURACY, ACCURACY_PER_BUCKET * buckets)
    if isinstance(counts.schema[value].dataType, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        sketch = counts.groupBy(*by).agg(F.percentile_approx(value, probs, accuracy).alias("__edges"))
    else:
        sketch = _sampled_edges(counts, value, by, buckets, distinct_rows)
    keyed = _assign_bucket(join_on_keys(counts, sketch, by, how="left"), value, "__edges", buckets).drop("__edges")

    inside = Window.partitionBy(*by, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.select(
        *by,
        value,
        "__bucket",
        *weights.keys(),
        *[F.coalesce(F.sum(name).over(inside), F.lit(0)).alias(f"__{name}_in") for name in weights],
    )

    totals = keyed.groupBy(*by, "__bucket").agg(*[F.sum(name).alias(f"__{name}_bt") for name in weights])
    before = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "__bucket",
        *[F.coalesce(F.sum(f"__{name}_bt").over(before), F.lit(0)).alias(f"__{name}_off") for name in weights],
        *[F.sum(f"__{name}_bt").over(whole).alias(f"{name}_total") for name in weights],
    )
    if not by:
        offsets = F.broadcast(offsets)
    out = join_on_keys(ranked, offsets, [*by, "__bucket"])
    return out.select(
        *by,
        value,
        *weights.keys(),
        *[(F.col(f"__{name}_off") + F.col(f"__{name}_in")).alias(f"{name}_below") for name in weights],
        *[F.col(f"{name}_total") for name in weights],
    )


def _prob_fraction(p: float) -> Fraction:
    return Fraction(str(p))


def quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    method: str = "linear",
    names: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group; one row per group.

    ``method='linear'`` interpolates between order statistics at position
    ``(n - 1) * p`` (pandas, NumPy and Spark ``percentile``). ``method='discrete'``
    is SQL ``percentile_disc``: the first value whose cumulative share of the
    group reaches ``p``. Missing values are ignored; a group with none is absent.
    Output columns are ``names`` (default ``q0, q1, ...``) plus ``n``, the count
    of non-missing values.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    cc = cumulative_counts(df, value, by, buckets=buckets)
    if len(probs) > MANY_PROBS:
        return quantiles_from_counts(cc, value, probs, by, method, names)
    below, at, total, v = F.col("n_below"), F.col("n"), F.col("n_total"), F.col(value)
    aggs: list[Column] = [F.max("n_total").alias("n")]
    post: list[Column] = []
    for name, p in zip(names, probs):
        if method == "linear":
            h = (total - 1).cast("double") * F.lit(float(p))
            lo, hi = F.floor(h), F.ceil(h)
            aggs += [
                F.max(F.when((below <= lo) & (lo < below + at), v)).alias(f"__{name}_lo"),
                F.max(F.when((below <= hi) & (hi < below + at), v)).alias(f"__{name}_hi"),
            ]
            hn = (F.col("n") - 1).cast("double") * F.lit(float(p))
            frac = hn - F.floor(hn)
            lo_v, hi_v = F.col(f"__{name}_lo").cast("double"), F.col(f"__{name}_hi").cast("double")
            post.append((lo_v + (hi_v - lo_v) * frac).alias(name))
        elif method == "discrete":
            fr = _prob_fraction(p)
            reached = (below + at) * F.lit(fr.denominator) >= total * F.lit(fr.numerator)
            aggs.append(F.min(F.when(reached, v)).alias(name))
            post.append(F.col(name))
        else:
            raise ValueError(f"unknown method {method!r}")
    grouped = cc.groupBy(*by).agg(*aggs) if by else cc.agg(*aggs)
    return grouped.select(*by, *post, "n")


def quantiles_from_counts(
    cc: DataFrame, value: str, probs: Sequence[float], by: list[str], method: str, names: list[str]
) -> DataFrame:
    """Quantiles for a long list of probabilities from the result of ``cumulative_counts``.

    Each distinct value emits only the probabilities whose target rank falls
    on it (a filtered array, exploded), so the plan holds one expression per
    step rather than one aggregate per probability.
    """
    below, at, total, v = F.col("n_below"), F.col("n"), F.col("n_total"), F.col(value)
    idx = F.sequence(F.lit(0), F.lit(len(probs) - 1))
    if method == "linear":
        p_arr = F.array(*[F.lit(float(p)) for p in probs])

        def pos(i: Column) -> Column:
            return (total - 1).cast("double") * F.element_at(p_arr, i + 1)

        def hits(rank) -> Column:
            return F.filter(idx, lambda i: (rank(i) >= below) & (rank(i) < below + at))

        lo_rows = cc.select(*by, v.alias("__v"), F.explode(hits(lambda i: F.floor(pos(i)))).alias("__i"), F.lit(0).alias("__side"))
        hi_rows = cc.select(*by, v.alias("__v"), F.explode(hits(lambda i: F.ceil(pos(i)))).alias("__i"), F.lit(1).alias("__side"))
        picked = lo_rows.unionByName(hi_rows).groupBy(*by, "__i").agg(
            F.max(F.when(F.col("__side") == 0, F.col("__v"))).cast("double").alias("__lo"),
            F.max(F.when(F.col("__side") == 1, F.col("__v"))).cast("double").alias("__hi"),
        )
        n_tab = cc.groupBy(*by).agg(F.max("n_total").alias("n")) if by else cc.agg(F.max("n_total").alias("n"))
        picked = join_on_keys(picked, n_tab, by)
        h = (F.col("n") - 1).cast("double") * F.element_at(p_arr, F.col("__i") + 1)
        picked = picked.withColumn("__q", F.col("__lo") + (F.col("__hi") - F.col("__lo")) * (h - F.floor(h)))
    elif method == "discrete":
        fracs = [_prob_fraction(p) for p in probs]
        num = F.array(*[F.lit(f.numerator) for f in fracs])
        den = F.array(*[F.lit(f.denominator) for f in fracs])

        def reached(i: Column, extra: Column) -> Column:
            return (extra) * F.element_at(den, i + 1) >= total * F.element_at(num, i + 1)

        first = F.filter(idx, lambda i: reached(i, below + at) & ~reached(i, below))
        picked = cc.select(*by, v.alias("__q"), F.explode(first).alias("__i"), F.col("n_total").alias("n"))
    else:
        raise ValueError(f"unknown method {method!r}")
    grouped = picked.groupBy(*by) if by else picked.groupBy()
    wide = grouped.agg(F.map_from_entries(F.collect_list(F.struct("__i", "__q"))).alias("__m"), F.max("n").alias("n"))
    return wide.select(*by, *[F.try_element_at("__m", F.lit(i)).alias(name) for i, name in enumerate(names)], "n")


def median(df: DataFrame, value: str, by: Sequence[str] = (), method: str = "linear", name: str = "median") -> DataFrame:
    return quantiles(df, value, [0.5], by, method, [name])


def attach_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    method: str = "linear",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``df`` with their group's quantiles attached as columns.

    Groups without any non-missing value get NULL quantiles.
    """
    q = quantiles(df, value, probs, by, method, names).drop("n")
    return join_group_table(df, q, by, how="left")


def mid_rank_pct(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "pct_rank") -> DataFrame:
    """Percentile rank with averaged ties, as pandas ``rank(pct=True)``.

    ``(values below + (ties + 1) / 2) / non-missing count``; a missing value
    gets NULL. Every input row is kept.

    The edges of about equally large value ranges are rows' own values. Rows that
    equal an edge, so all rows of a very common value, need only the counts of the
    ranges below; they and missing values stay where they are. The rest is ranked
    inside its range, which no common value can fill.
    """
    by = list(by)
    rows, total = cut_lineage_counted(df)
    present, buckets = _finite(rows, value), buckets_for(total)
    if isinstance(rows.schema[value].dataType, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        probs = [i / buckets for i in range(1, buckets)]
        accuracy = max(SKETCH_ACCURACY, ACCURACY_PER_BUCKET * buckets)
        edges = rows.where(present).groupBy(*by).agg(F.percentile_approx(value, probs, accuracy).alias("__edges"))
    else:
        edges = _sampled_edges(rows.where(present), value, by, buckets, total)
    placed = _assign_bucket(join_group_table(rows, edges, by, how="left"), value, "__edges", buckets)
    on_edge = F.coalesce(F.get("__edges", F.col("__bucket")) == F.col(value), F.lit(False))
    placed = placed.withColumn("__range", F.when(present, 2 * F.col("__bucket") + on_edge.cast("int"))).drop("__edges", "__bucket")

    sizes = placed.where(present).groupBy(*by, "__range").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *by, "__range", "__size",
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__below"),
        F.sum("__size").over(Window.partitionBy(*by)).alias("__all"),
    )
    placed = join_group_table(placed, sizes, [*by, "__range"], how="left")
    inside = present & (F.col("__range") % 2 == 0)
    order = Window.partitionBy(*by, "__range").orderBy(value)
    # the first and the last place among the ties
    places = F.rank().over(order) + F.count(F.lit(1)).over(order.rangeBetween(Window.unboundedPreceding, 0))
    ranked = placed.where(inside).withColumn(name, (F.col("__below") + places / 2.0) / F.col("__all"))
    settled = placed.where(~inside).withColumn(name, (F.col("__below") + (F.col("__size") + 1) / 2.0) / F.col("__all"))
    return settled.unionByName(ranked).drop("__range", "__size", "__below", "__all")


def quantile_bins(df: DataFrame, value: str, q: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Quantile bins as pandas ``qcut(duplicates='drop')``: one row per bin.

    Edges are the distinct interpolated quantiles ``0, 1/q, ..., 1``; bins are
    right-closed and the first also holds the minimum. Columns: ``bin`` (from
    1), ``lo``, ``hi``, ``rows``.
    """
    by = list(by)
    probs = [i / q for i in range(q + 1)]
    qs = quantiles(df, value, probs, by, "linear")
    edges = qs.select(*by, F.array_distinct(F.array(*[F.col(f"q{i}") for i in range(q + 1)])).alias("__edges"))
    edges = edges.select(*by, F.array_sort("__edges").alias("__edges"))
    rows = join_on_keys(df.where(_finite(df, value)).select(*by, value), edges, by)
    v = F.col(value).cast("double")
    # index of the bin: number of inner edges strictly below the value, plus one
    inner_below = F.size(F.filter(F.slice("__edges", 2, 1 << 20), lambda e: e < v))
    n_edges = F.size("__edges")
    binned = rows.withColumn("bin", F.least(F.greatest(inner_below, F.lit(0)) + 1, F.greatest(n_edges - 1, F.lit(1))))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"))
    spans = edges.select(*by, "__edges", F.explode(F.sequence(F.lit(1), F.greatest(n_edges - 1, F.lit(1)))).alias("bin"))
    spans = spans.select(
        *by,
        "bin",
        F.element_at("__edges", F.col("bin")).alias("lo"),
        F.element_at("__edges", F.least(F.col("bin") + 1, F.size("__edges"))).alias("hi"),
    )
    return join_on_keys(spans, counts, [*by, "bin"], how="left").select(
        *by, "bin", "lo", "hi", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def multi_quantiles(
    df: DataFrame,
    specs: Mapping[str, tuple[str, float]],
    by: Sequence[str] = (),
    method: str = "linear",
) -> DataFrame:
    """Quantiles of several columns in one distributed pass; one row per group.

    ``specs`` maps an output name to ``(column, p)``. The columns are stacked
    as (column name, value as double) so one cumulative-count pipeline serves
    all of them. Groups where a column has no value get NULL for it.
    """
    by = list(by)
    cols = sorted({c for c, _ in specs.values()})
    stacked = df.select(
        *by,
        F.inline(F.array(*[F.struct(F.lit(c).alias("__col"), F.col(c).cast("double").alias("__v")) for c in cols])),
    )
    probs = sorted({p for _, p in specs.values()})
    q = quantiles(stacked, "__v", probs, [*by, "__col"], method, [f"__q{i}" for i in range(len(probs))])
    aggs = [
        F.max(F.when(F.col("__col") == F.lit(c), F.col(f"__q{probs.index(p)}"))).alias(name)
        for name, (c, p) in specs.items()
    ]
    return q.groupBy(*by).agg(*aggs) if by else q.agg(*aggs)


def window_pct_rank(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "pct_rank") -> DataFrame:
    """Percentile rank with averaged ties (see ``mid_rank_pct``); not ``percent_rank``."""
    return mid_rank_pct(df, col, by, name)


def bin_quantile(df: DataFrame, col: str, q: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Quantile bins with merged equal edges (see ``quantile_bins``)."""
    return quantile_bins(df, col, q, by)
