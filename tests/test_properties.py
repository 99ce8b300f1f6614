"""Property checks with generated small inputs: exactness against NumPy, invariance to partitioning."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import quantiles as Q
from ledgerlens.operators.aggregates import value_counts
from ledgerlens.operators.association import phik_from_table
from ledgerlens.operators.stats import mann_whitney_u

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60)


@SETTINGS
@given(vals=values, parts=st.integers(1, 5))
def test_quantiles_equal_numpy_under_any_partitioning(spark, vals, parts):
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(parts)
    present = [v for v in vals if v is not None]
    rows = Q.quantiles(df, "v", [0.0, 0.3, 0.5, 0.99, 1.0], buckets=4).collect()
    if not present:
        assert rows == [] or rows[0]["n"] is None or rows[0]["n"] == 0
        return
    got = [rows[0][f"q{i}"] for i in range(5)]
    assert np.allclose(got, np.quantile(np.array(present), [0.0, 0.3, 0.5, 0.99, 1.0]), rtol=1e-9, atol=1e-6)


@SETTINGS
@given(a=st.lists(st.integers(0, 6), min_size=1, max_size=30), b=st.lists(st.integers(0, 6), min_size=1, max_size=30))
def test_u_statistics_add_up(spark, a, b):
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b]
    df = spark.createDataFrame(rows, "g string, v double")
    ua = mann_whitney_u(df, "v", "g", "a", "b").collect()[0]
    ub = mann_whitney_u(df, "v", "g", "b", "a").collect()[0]
    if ua.u_stat is not None and ub.u_stat is not None:
        assert ua.u_stat + ub.u_stat == len(a) * len(b)


@SETTINGS
@given(cats=st.lists(st.sampled_from(["x", "y", "z", None]), min_size=1, max_size=50))
def test_value_count_shares_sum_to_100(spark, cats):
    df = spark.createDataFrame([(c,) for c in cats], "c string")
    rows = value_counts(df, ["c"], denominator="non_null", digits=None).collect()
    if any(c is not None for c in cats):
        assert abs(sum(r.percent for r in rows) - 100.0) < 1e-9


@settings(max_examples=30, deadline=None)
@given(table=st.lists(st.lists(st.integers(0, 40), min_size=2, max_size=4), min_size=2, max_size=4))
def test_phik_bounded_and_symmetric(table):
    width = min(len(r) for r in table)
    t = np.array([r[:width] for r in table], float)
    a, b = phik_from_table(t), phik_from_table(t.T)
    if not np.isnan(a):
        assert 0.0 <= a <= 1.0 and abs(a - b) < 1e-6
