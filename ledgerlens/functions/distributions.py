"""Tail probabilities of the normal and Student t distributions as Column functions.

Spark has no ``erf`` or incomplete beta function, so the tails are vectorised
pandas UDFs. They only ever run on aggregated rows (one row per test or per
segment), never on raw data, so the Python hop costs nothing that grows with
the input.
"""

from __future__ import annotations

import sys

import math

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_SQRT2 = math.sqrt(2.0)


def norm_sf_scalar(z: float) -> float:
    """Upper tail 1 - Phi(z)."""
    return 0.5 * math.erfc(z / _SQRT2)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_sf_scalar(t: float, df: float) -> float:
    """Upper tail P(T > t) of Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    tail = 0.5 * betainc_regularized(df / 2.0, 0.5, x)
    return tail if t >= 0 else 1.0 - tail


def _nullable(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(fn(*[float(v) for v in values]))
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _norm_sf_udf(z: pd.Series) -> pd.Series:
    return _nullable(norm_sf_scalar, z)


@pandas_udf(DoubleType())
def _t_sf_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable(t_sf_scalar, t, df)


def normal_sf(z: Column) -> Column:
    """1 - Phi(z) as a column; NULL in, NULL out."""
    return _norm_sf_udf(z.cast("double"))


def normal_p_value(z: Column, alternative: str = "two-sided") -> Column:
    """p-value of a z statistic for ``a`` relative to ``b`` (greater, less, two-sided)."""
    z = z.cast("double")
    if alternative == "greater":
        return _norm_sf_udf(z)
    if alternative == "less":
        return _norm_sf_udf(-z)
    if alternative == "two-sided":
        return F.when(z.isNotNull(), F.least(F.lit(1.0), 2.0 * _norm_sf_udf(F.abs(z))))
    raise ValueError(f"unknown alternative {alternative!r}")


def t_p_value(t: Column, df: Column, alternative: str = "two-sided") -> Column:
    """p-value of a t statistic with ``df`` degrees of freedom."""
    t, df = t.cast("double"), df.cast("double")
    if alternative == "greater":
        return _t_sf_udf(t, df)
    if alternative == "less":
        return _t_sf_udf(-t, df)
    if alternative == "two-sided":
        return F.when(t.isNotNull() & df.isNotNull(), F.least(F.lit(1.0), 2.0 * _t_sf_udf(F.abs(t), df)))
    raise ValueError(f"unknown alternative {alternative!r}")


def normal_quantile(p: float) -> float:
    """Standard normal quantile, for design parameters fixed before a job runs."""
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


__all__ = [
    "betainc_regularized",
    "norm_sf_scalar",
    "normal_p_value",
    "normal_quantile",
    "normal_sf",
    "t_p_value",
    "t_sf_scalar",
]


# Python workers need this module's functions, not an installed copy of the
# package: ship them with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
