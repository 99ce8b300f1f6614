"""Test statistics against hand-checked values on two small samples."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import stats
from ledgerlens.operators.aggregates import count_distinct_where

A = [1, 2, 2, 3, 4, 5, 5, 7, 9, 12]
B = [0, 1, 1, 2, 2, 3, 3, 4, 5]


@pytest.fixture(scope="module")
def samples(spark):
    rows = [("a", float(v)) for v in A] + [("b", float(v)) for v in B] + [("a", None), ("c", 100.0)]
    return spark.createDataFrame(rows, "grp string, value double")


def test_welch(samples):
    r = stats.ttest_welch(samples, "value", "grp", "a", "b", "greater").collect()[0]
    assert math.isclose(r.t_stat, 2.193634, rel_tol=1e-6)
    assert math.isclose(r.df, 12.872919, rel_tol=1e-6)
    assert math.isclose(r.p_value, 0.023619, rel_tol=1e-4)


def test_student(samples):
    r = stats.ttest_student(samples, "value", "grp", "a", "b", "two-sided").collect()[0]
    assert math.isclose(r.t_stat, 2.115109, rel_tol=1e-6)
    assert r.df == 17
    assert math.isclose(r.p_value, 0.049489, rel_tol=1e-4)


def test_mann_whitney(samples):
    r = stats.mann_whitney_u(samples, "value", "grp", "a", "b", "greater").collect()[0]
    assert r.u_stat == 67.5
    assert math.isclose(r.z, 1.814692, rel_tol=1e-6)
    assert math.isclose(r.p_value, 0.034786, rel_tol=1e-4)
    assert r.n_a * r.n_b == 90


def test_mann_whitney_u_sum(samples):
    ra = stats.mann_whitney_u(samples, "value", "grp", "a", "b").collect()[0]
    rb = stats.mann_whitney_u(samples, "value", "grp", "b", "a").collect()[0]
    assert ra.u_stat + rb.u_stat == ra.n_a * ra.n_b


def test_ztest(spark):
    df = spark.createDataFrame([(345, 1000, 300, 1000)], "sa long, na long, sb long, nb long")
    one = stats.ztest_from_counts(df, "sa", "na", "sb", "nb", "greater").collect()[0]
    two = stats.ztest_from_counts(df, "sa", "na", "sb", "nb", "two-sided").collect()[0]
    assert math.isclose(one.z, 2.152673, rel_tol=1e-6)
    assert math.isclose(one.p_value, 0.015672, rel_tol=1e-4)
    assert math.isclose(two.p_value, 0.031344, rel_tol=1e-4)


def test_ztest_degenerate_is_null(spark):
    df = spark.createDataFrame([(0, 10, 0, 10), (1, 0, 1, 5)], "sa long, na long, sb long, nb long")
    assert all(r.z is None and r.p_value is None for r in stats.ztest_from_counts(df, "sa", "na", "sb", "nb").collect())


def test_sample_size_power(spark):
    df = spark.createDataFrame([(1,)] * 30 + [(0,)] * 70, "f int")
    r = stats.sample_size_power(df, F.col("f")).collect()[0]
    assert math.isclose(r.h, -0.019557, rel_tol=1e-4)
    assert r.n_per_arm_int == 41040


def test_count_distinct_where_equals_count_distinct(spark):
    rows = (
        [("d1", "u1", "A", 1), ("d1", "u1", "A", 0), ("d1", "u2", "B", None), ("d1", None, "A", 1)]
        + [("d1", "hot", "B", i % 2) for i in range(2000)]
        + [("d2", "u1", None, 1), ("d2", "u3", "A", 0), (None, "u4", "B", 1), ("d3", None, "A", 1)]
    )
    df = spark.createDataFrame(rows, "d string, u string, g string, flag int")
    conds = {"any": F.lit(True), "a": F.col("g") == "A", "b_flag": (F.col("g") == "B") & (F.col("flag") == 1)}
    direct = df.groupBy("d").agg(*[F.count_distinct(F.when(c, F.col("u"))).alias(n) for n, c in conds.items()])
    got = count_distinct_where(df, ["d"], "u", conds)
    # a group whose rows all lack the entity is absent from the two-level count
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        (tuple(r) for r in direct.collect() if r.d != "d3"), key=str
    )
    total = count_distinct_where(df, [], "u", conds).collect()[0]
    assert (total.any, total.a, total.b_flag) == (5, 2, 2)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_mann_whitney_of_equal_values_has_a_statistic_but_no_p_value(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0)], "g string, v double")
    row = stats.mann_whitney_u(df, "v", "g", "a", "b").collect()[0]
    assert row["u_stat"] == 1.0 and row["p_value"] is None
