"""phi-k association between a target column and other columns of mixed type.

phi-k (Baak, Koopman, Snoek and Klous, 2020) turns the Pearson chi-square of
a contingency table into a correlation: the correlation of a bivariate
normal which, cut at the same marginal proportions, gives the same
chi-square. It works for categorical, ordinal and interval columns alike.

The heavy part, counting every pair of values for every pair of columns, is one
Spark aggregation; interval columns are first cut into equal-width bins. The
chi-square of a pair is a sum over those counts, so tables are never laid out, and
only the value frequencies of each column reach the Python solver. A column may
have a million values.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .quantiles import join_group_table, join_on_keys

_STEP = 1 / 1024
_GRID = np.arange(-9.0, 9.0 + 2 * _STEP, _STEP)
_CDF = np.array([0.5 * math.erfc(-x / math.sqrt(2)) for x in _GRID])
_SLOPE = _STEP * np.exp(-0.5 * _GRID**2) / math.sqrt(2 * math.pi)


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    """The standard normal distribution function, by cubic interpolation of a fine table (error below 1e-14)."""
    place = (np.clip(x, -9.0, 9.0) + 9.0) / _STEP
    i = place.astype(int)
    t = place - i
    rise = _CDF[i + 1] - _CDF[i]
    return _CDF[i] + t * (_SLOPE[i] + t * (3 * rise - 2 * _SLOPE[i] - _SLOPE[i + 1] + t * (_SLOPE[i] + _SLOPE[i + 1] - 2 * rise)))


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)
_PIECES = 24
#: Value frequencies beyond this number are merged with their neighbours where the normal distribution is integrated.
_BANDS = 200


def _bvn_cells(row_edges: np.ndarray, col_edges: np.ndarray, rho: float) -> np.ndarray:
    """Cell probabilities of a standard bivariate normal cut at the given edges.

    Each row band is cut into pieces and integrated with Gauss-Legendre
    quadrature over the row variable, the column bands coming from the
    conditional normal CDF. At full correlation the mass lies on the diagonal
    and the cells are overlaps of the two bands.
    """
    if rho >= 1.0:
        lo = np.maximum.outer(row_edges[:-1], col_edges[:-1])
        hi = np.minimum.outer(row_edges[1:], col_edges[1:])
        cells = np.where(hi > lo, _phi_cdf(hi) - _phi_cdf(lo), 0.0)
        return cells / cells.sum()
    s = math.sqrt(1.0 - rho * rho)
    cells = np.zeros((len(row_edges) - 1, len(col_edges) - 1))
    for i in range(len(row_edges) - 1):
        a, b = max(row_edges[i], -8.0), min(row_edges[i + 1], 8.0)
        if b <= a:
            continue
        cuts = np.linspace(a, b, (_PIECES if len(row_edges) <= 50 else 2) + 1)
        half = 0.5 * np.diff(cuts)
        x = (half[:, None] * _NODES[None, :] + (0.5 * (cuts[:-1] + cuts[1:]))[:, None]).ravel()
        w = (half[:, None] * _WEIGHTS[None, :]).ravel() * np.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)
        cond = _phi_cdf((col_edges[:, None] - rho * x) / s)
        cells[i] = (np.diff(cond, axis=0) * w).sum(axis=1)
    total = cells.sum()
    return cells / total if total > 0 else cells


def _chi2(table: np.ndarray) -> float:
    n = table.sum()
    if n <= 0:
        return 0.0
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / n
    mask = expected > 0
    return float((((table - expected) ** 2)[mask] / expected[mask]).sum())


def phik_from_table(table: np.ndarray) -> float:
    """phi-k of one contingency table (rows x columns of counts)."""
    return phik_from_frequencies(_chi2(table), table.sum(axis=1), table.sum(axis=0))


def phik_from_frequencies(chi2: float, rows: np.ndarray, cols: np.ndarray) -> float:
    """phi-k of two columns from the chi-square of their contingency table and how often each of their values occurs."""
    rows, cols = rows[rows > 0], cols[cols > 0]
    r, k, n = len(rows), len(cols), rows.sum()
    if r < 2 or k < 2:
        return float("nan")
    pedestal = (r - 1) * (k - 1)
    if chi2 <= pedestal:
        return 0.0
    row_edges, col_edges = _normal_edges(rows), _normal_edges(cols)
    full = _chi2(n * _bvn_cells(row_edges, col_edges, 1.0))
    top = n * (min(r, k) - 1)

    def model(rho: float) -> float:
        # runs from the noise pedestal to the maximum
        chi = _chi2(n * _bvn_cells(row_edges, col_edges, rho))
        return pedestal + (top - pedestal) * (chi / full if full > 0 else 0.0)

    lo, hi = 0.0, 0.9999
    if chi2 >= model(hi):
        return 1.0
    for _ in range(40):
        mid = (lo + hi) / 2
        if model(mid) < chi2:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _normal_edges(counts: np.ndarray) -> np.ndarray:
    """Where to cut a normal variable to get the given frequencies; rare neighbours are merged if there are too many."""
    upto = np.cumsum(counts) / counts.sum()
    if len(counts) > _BANDS:
        band = np.floor(upto * _BANDS).astype(int)
        upto = upto[np.r_[band[1:] != band[:-1], True]]
    return np.concatenate([[-np.inf], _norm_ppf(upto[:-1]), [np.inf]])


def _norm_ppf(p: np.ndarray) -> np.ndarray:
    from statistics import NormalDist

    nd = NormalDist()
    return np.array([nd.inv_cdf(min(max(float(q), 1e-12), 1 - 1e-12)) for q in p])


def _binned(df: DataFrame, interval_cols: Sequence[str], bins: int) -> DataFrame:
    """Cut interval columns into ``bins`` equal-width bins (the maximum in the last bin)."""
    if not interval_cols:
        return df
    rng = df.agg(
        *[F.min(c).cast("double").alias(f"__min_{c}") for c in interval_cols],
        *[F.max(c).cast("double").alias(f"__max_{c}") for c in interval_cols],
    )
    out = join_on_keys(df, rng, [])
    for c in interval_cols:
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        width = (hi - lo) / F.lit(float(bins))
        idx = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((F.col(c) - lo) / width).cast("int"), F.lit(bins - 1)))
        # as text of one length, so that bins keep their order
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.lpad(idx.cast("string"), len(str(bins - 1)), "0")))
    return out.drop(*[f"__min_{c}" for c in interval_cols], *[f"__max_{c}" for c in interval_cols])


def _phik_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], interval_cols: Sequence[str], bins: int) -> DataFrame:
    """(column_a, column_b, phik, rows) for each pair; rows without one of the two values don't count."""
    cols = list(dict.fromkeys(c for pair in pairs for c in pair))
    binned = _binned(df.select(*cols), [c for c in cols if c in interval_cols], bins)
    values = [
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y"))
        for i, (a, b) in enumerate(pairs)
    ]
    cells = binned.select(F.inline(F.array(*values))).where("x is not null and y is not null")
    cells = cut_lineage(cells.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).cast("double").alias("n")))
    xs, ys = (cells.groupBy("pair", c).agg(F.sum("n").alias(f"n_{c}")) for c in "xy")
    # chi-square is n * (sum of n_xy^2 / (n_x * n_y) - 1)
    share = F.col("n") * F.col("n") / (F.col("n_x") * F.col("n_y"))
    sums = join_group_table(join_group_table(cells, xs, ["pair", "x"]), ys, ["pair", "y"])
    sums = sums.groupBy("pair").agg(F.sum("n").alias("rows"), (F.sum("n") * (F.sum(share) - 1)).alias("chi2"))

    def frequencies(side: DataFrame, c: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(c, f"n_{c}")))
        return side.groupBy("pair").agg(F.transform(ordered, lambda v: v[f"n_{c}"]).alias(f"{c}_counts"))

    @F.pandas_udf("double")
    def solve(chi2: pd.Series, rows: pd.Series, cols: pd.Series) -> pd.Series:
        return pd.Series([phik_from_frequencies(*row) for row in zip(chi2, rows, cols)], dtype=float)

    found = sums.join(frequencies(xs, "x"), "pair").join(frequencies(ys, "y"), "pair")
    name = lambda side: F.array(*[F.lit(pair[side]) for pair in pairs])[F.col("pair")]
    return found.select(
        name(0).alias("column_a"), name(1).alias("column_b"), solve("chi2", "x_counts", "y_counts").alias("phik"), F.col("rows").cast("long").alias("rows")
    )


def phik_with_target(
    df: DataFrame, target: str, cols: Sequence[str], interval_cols: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """phi-k of each column with ``target``, ranked from strongest to weakest.

    Missing values are dropped per pair. Output: column_name, phik, rows
    (pairs counted), rank (1 = strongest).
    """
    scores = _phik_pairs(df, [(c, target) for c in cols], interval_cols, bins)
    scores = scores.select(F.col("column_a").alias("column_name"), "phik", "rows")
    # one row per column: the ranking window runs over the result, not the data
    return scores.withColumn("rank", F.row_number().over(Window.orderBy(F.col("phik").desc_nulls_last(), "column_name")))


def phik_matrix(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """phi-k for every pair of columns, counted in one pass: one row per (column_a, column_b), column_a first in ``cols``."""
    return _phik_pairs(df, list(combinations(cols, 2)), interval_cols, bins)


# Python workers need this module's functions, not an installed copy of the
# package: ship them with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
