"""Outlier trimming on percentile and interquartile limits, and the least-spread band search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .quantiles import cumulative_counts, join_group_table, join_on_keys, multi_quantiles, quantiles, quantiles_from_counts


@dataclass(frozen=True)
class Limit:
    """One limit of a percentile trim: keep rows where ``column op percentile(p)``.

    ``op`` is '<' or '>' (strict) or '<=' / '>='; ``keep_null`` lets a missing
    value pass.
    """

    column: str
    p: float
    op: str = "<"
    keep_null: bool = False


def column_quantiles(df: DataFrame, specs: Sequence[tuple[str, float]], method: str = "discrete") -> DataFrame:
    """Quantiles of several columns in one pass: one row with a column ``{col}__{i}`` per spec."""
    return multi_quantiles(df, {f"{c}__{i}": (c, p) for i, (c, p) in enumerate(specs)}, [], method)


def trim_percentile_disc(df: DataFrame, rules: Sequence[Limit]) -> DataFrame:
    """Keep rows inside every rule's discrete-percentile limit, all limits from the unfiltered table."""
    limits = column_quantiles(df, [(r.column, r.p) for r in rules], "discrete")
    joined = join_on_keys(df, limits, [])
    cond: Column = F.lit(True)
    for i, r in enumerate(rules):
        v, lim = F.col(r.column), F.col(f"{r.column}__{i}")
        test = {"<": v < lim, ">": v > lim, "<=": v <= lim, ">=": v >= lim}[r.op]
        if r.keep_null:
            test = v.isNull() | test
        cond = cond & F.coalesce(test, F.lit(False))
    return joined.where(cond).select(*df.columns)


def keep_at_most(df: DataFrame, col: str, limit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``col`` is at most the limit of their group (the limit table's only other column)."""
    name = [c for c in limit.columns if c not in by][0]
    return join_group_table(df, limit, by, how="left").where(F.col(col) <= F.col(name)).drop(name)


def trim_upper_quantile(df: DataFrame, col: str, p: float = 0.99, by: Sequence[str] = ()) -> DataFrame:
    """Keep rows with ``col <=`` the interpolated ``p`` quantile of their group; missing values drop."""
    return keep_at_most(df, col, quantiles(df, col, [p], by, "linear", ["__limit"]).drop("n"), by)


def iqr_limits(df: DataFrame, col: str, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Interpolated quartiles and fences per group: q1, q3, lower_fence, upper_fence."""
    q = quantiles(df, col, [0.25, 0.75], by, "linear", ["q1", "q3"]).drop("n")
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower_fence", F.col("q1") - k * iqr).withColumn("upper_fence", F.col("q3") + k * iqr)


def trim_iqr(
    df: DataFrame, col: str, k: float = 1.5, keep_null: bool = False, lower: str = "fence", by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows inside the interquartile fences.

    ``lower='fence'`` keeps ``lower_fence <= x <= upper_fence``; ``lower='q1'``
    is the strict variant ``q1 < x < upper_fence``. ``keep_null`` keeps rows
    with a missing value.
    """
    lim = iqr_limits(df, col, k, by)
    joined = join_group_table(df, lim, list(by), how="left")
    v = F.col(col)
    if lower == "fence":
        inside = (v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))
    elif lower == "q1":
        inside = (v > F.col("q1")) & (v < F.col("upper_fence"))
    else:
        raise ValueError(f"unknown lower {lower!r}")
    if keep_null:
        inside = v.isNull() | inside
    return joined.where(F.coalesce(inside, F.lit(False))).select(*df.columns)


def outliers_by_group(df: DataFrame, col: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows strictly outside their own group's fences, with the fences."""
    lim = iqr_limits(df, col, k, by)
    joined = join_group_table(df, lim, list(by), how="inner")
    v = F.col(col)
    return joined.where((v < F.col("lower_fence")) | (v > F.col("upper_fence")))


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """The two fences and the share of non-missing values at or below each."""
    lim = iqr_limits(df, col, k)
    joined = join_on_keys(df.where(F.col(col).isNotNull()).select(col), lim, [])
    v = F.col(col)
    shares = joined.agg(
        F.first("lower_fence").alias("lower"),
        F.first("upper_fence").alias("upper"),
        F.avg((v <= F.col("lower_fence")).cast("double")).alias("lower_share"),
        F.avg((v <= F.col("upper_fence")).cast("double")).alias("upper_share"),
    )
    return shares.select(
        F.inline(
            F.array(
                F.struct(F.lit("lower").alias("fence"), F.col("lower").alias("value"), F.col("lower_share").alias("share_at_or_below")),
                F.struct(F.lit("upper").alias("fence"), F.col("upper").alias("value"), F.col("upper_share").alias("share_at_or_below")),
            )
        )
    )


def best_percentile_band(
    df: DataFrame,
    col: str,
    min_rows: int,
    max_rows: int,
    low_range: tuple[int, int] = (10, 49),
    min_width: int = 10,
) -> DataFrame:
    """Search percentile bands [P_low, P_high] for the one of least spread within a row range.

    Low runs over ``low_range`` (inclusive), high from low + ``min_width`` to
    100. A band keeps rows with ``P_low <= x <= P_high`` (interpolated
    percentiles). Among bands with ``min_rows``..``max_rows`` rows, the least
    sample standard deviation wins, then the lower ``low``, then ``high``.

    Everything comes from one table of distinct values with running counts, so the
    data is read once. Each value gets a bucket in which values equal to a percentile
    sit apart from values between two percentiles; moments (count, sum and sum of
    squares of median-centred values) are summed per bucket, and every band is a
    difference of two running sums over at most ~200 buckets. ``median`` is the
    interpolated median of the rows inside the band.
    """
    probs = [i / 100 for i in range(101)]
    names = [f"p{i}" for i in range(101)]
    values = cut_lineage(cumulative_counts(df, col))
    pct = quantiles_from_counts(values, col, probs, [], "linear", names)
    # one row that is read four times below
    pct = cut_lineage(
        pct.select(
            F.array(*[F.col(n) for n in names]).alias("__p"),
            F.array_distinct(F.array_sort(F.array(*[F.col(n) for n in names]))).alias("__e"),
            F.col("p50").alias("__c"),
        )
    )
    v = F.col(col).cast("double")
    rows = join_on_keys(values.select(v.alias("__x"), "n"), pct, [])
    x = F.col("__x")
    # Distinct edges E: a value equal to E[j] falls in bucket 2j+1, one strictly
    # between E[j] and E[j+1] in bucket 2j+2, so inclusive bands are bucket ranges.
    bucket = F.size(F.filter("__e", lambda e: e < x)) + F.size(F.filter("__e", lambda e: e <= x))
    d = x - F.col("__c")
    moments = rows.groupBy(bucket.alias("__b")).agg(
        F.sum("n").alias("__n"), F.sum(F.col("n") * d).alias("__s1"), F.sum(F.col("n") * d * d).alias("__s2")
    )
    # prefix sums over every bucket index (at most 2 * 101 + 1 rows)
    all_b = pct.select(F.explode(F.sequence(F.lit(0), F.size("__e") * 2)).alias("__b"))
    cum = all_b.join(moments, on="__b", how="left").fillna(0, subset=["__n", "__s1", "__s2"])
    upto = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    cum = cum.select(
        "__b",
        F.sum("__n").over(upto).alias("__cn"),
        F.sum("__s1").over(upto).alias("__cs1"),
        F.sum("__s2").over(upto).alias("__cs2"),
    )
    lows = df.sparkSession.range(low_range[0], low_range[1] + 1).select(F.col("id").cast("int").alias("low"))
    highs = F.sequence(F.col("low") + min_width, F.greatest(F.col("low") + min_width, F.lit(100)))
    grid = lows.select("low", F.explode(highs).alias("high")).where(F.col("high") <= 100)
    g = join_on_keys(grid, pct.select("__p", "__e"), [])

    def idx(p: Column) -> Column:
        return F.array_position("__e", F.element_at("__p", p + 1)) - 1

    g = g.select("low", "high", (idx(F.col("low")) * 2).alias("__lo_prev"), (idx(F.col("high")) * 2 + 1).alias("__hi_b"))
    hi_c = cum.select(F.col("__b").alias("__hi_b"), F.col("__cn").alias("__hn"), F.col("__cs1").alias("__h1"), F.col("__cs2").alias("__h2"))
    lo_c = cum.select(F.col("__b").alias("__lo_prev"), F.col("__cn").alias("__ln"), F.col("__cs1").alias("__l1"), F.col("__cs2").alias("__l2"))
    bands = g.join(F.broadcast(hi_c), on="__hi_b").join(F.broadcast(lo_c), on="__lo_prev")
    n = (F.col("__hn") - F.col("__ln")).cast("double")
    s1 = F.col("__h1") - F.col("__l1")
    s2 = F.col("__h2") - F.col("__l2")
    var = (s2 - s1 * s1 / n) / (n - 1)
    stats = bands.select("low", "high", F.col("__ln").alias("__before"), n.cast("long").alias("rows"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"))
    ok = stats.where((F.col("rows") >= min_rows) & (F.col("rows") <= max_rows) & (F.col("rows") > 1))
    best = cut_lineage(ok.orderBy("std", "low", "high").limit(1))
    # the one or two middle rows of the band, by their places in the whole table
    middle = F.col("__before") + (F.col("rows") - 1) / 2.0
    holds = lambda place: (F.col("n_below") <= place) & (place < F.col("n_below") + F.col("n"))
    at = lambda place: F.max(F.when(holds(place), v))
    median = join_on_keys(values, best, []).agg(((at(F.floor(middle)) + at(F.ceil(middle))) / 2).alias("median"))
    return join_on_keys(join_on_keys(best, pct.select("__p"), []), median, []).select(
        "low",
        "high",
        "rows",
        "std",
        F.element_at("__p", F.col("low") + 1).alias("low_value"),
        F.element_at("__p", F.col("high") + 1).alias("high_value"),
        "median",
    )
