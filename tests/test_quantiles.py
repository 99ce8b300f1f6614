"""Exact quantiles and ranks against pandas, on both the one-window and the range-bucket paths."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import quantiles as Q


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 40, 1500).astype(float), rng.normal(size=900), np.full(300, 7.0)])
    groups = rng.integers(0, 3, len(vals))
    pdf = pd.DataFrame({"g": groups, "v": vals})
    pdf.loc[::53, "v"] = np.nan
    pdf.loc[::211, "g"] = None
    sdf = spark.createDataFrame(pdf.astype({"g": "Int64"})).withColumn("v", F.nanvl("v", F.lit(None)))
    return pdf, sdf


def test_linear_matches_pandas(frame):
    pdf, sdf = frame
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    out = {r["g"]: r for r in Q.quantiles(sdf, "v", probs, ["g"], buckets=8).collect()}
    for g, sub in pdf.groupby("g", dropna=False):
        key = None if pd.isna(g) else int(g)
        exp = sub.v.dropna().quantile(probs).values
        got = [out[key][f"q{i}"] for i in range(len(probs))]
        assert np.allclose(exp, got), (g, exp, got)
        assert out[key]["n"] == sub.v.notna().sum()


def test_discrete_is_first_value_reaching_share(frame):
    pdf, sdf = frame
    probs = [0.01, 0.3, 0.5, 0.99]
    row = Q.quantiles(sdf, "v", probs, [], "discrete", buckets=4).collect()[0]
    s = np.sort(pdf.v.dropna().values)
    for i, p in enumerate(probs):
        assert row[f"q{i}"] == s[math.ceil(round(p * len(s), 9)) - 1]


def test_many_probabilities(frame):
    pdf, sdf = frame
    probs = [i / 100 for i in range(101)]
    row = Q.quantiles(sdf, "v", probs, []).collect()[0]
    assert np.allclose([row[f"q{i}"] for i in range(101)], pdf.v.dropna().quantile(probs).values)


def test_mid_rank_pct_matches_pandas_rank(frame):
    pdf, sdf = frame
    got = Q.mid_rank_pct(sdf, "v").toPandas()
    exp = pdf.v.rank(pct=True)
    assert np.allclose(np.sort(got.pct_rank.dropna().values), np.sort(exp.dropna().values))
    assert got.pct_rank.isna().sum() == pdf.v.isna().sum()


def test_small_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    d = Q.quantiles(df, "x", [0.5, 0.99], method="discrete").collect()[0]
    lin = Q.quantiles(df, "x", [0.5, 0.99]).collect()[0]
    assert (d.q0, d.q1) == (2.0, 4.0)
    assert lin.q0 == 2.5 and math.isclose(lin.q1, 3.97)
    w = spark.createDataFrame([(10.0,), (10.0,), (20.0,), (30.0,), (None,)], "x double")
    ranks = sorted((r.x, r.pct_rank) for r in Q.mid_rank_pct(w, "x").collect() if r.x is not None)
    assert [r[1] for r in ranks] == [0.375, 0.375, 0.75, 1.0]
    bins = Q.quantile_bins(spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 9.0]], "v double"), "v").orderBy("bin").collect()
    assert [(b.lo, b.hi, b.rows) for b in bins] == [(1.0, 2.25, 6), (2.25, 9.0, 2)]


def test_text_positions_in_order(spark):
    from ledgerlens.operators.aggregates import distinct_values

    words = [f"w{i:04d}" for i in range(0, 3000, 7)] + ["Ä", "a", "B", " b", None]
    rows = [(w, "x") for w in words] + [(w, "y") for w in words[:5]] + [("only", None)]
    df = spark.createDataFrame(rows, "t string, u string")
    got = {(r.column_name, r.value): r.position for r in distinct_values(df, ["t", "u"]).collect()}
    expected_t = sorted({w for w in words if w is not None} | {"only"})
    assert [got[("t", w)] for w in expected_t] == list(range(1, len(expected_t) + 1))
    assert got[("t", None)] == len(expected_t) + 1
    assert got[("u", "x")] == 1 and got[("u", "y")] == 2 and got[("u", None)] == 3


def test_bucket_count_grows_with_distinct_values():
    assert Q.buckets_for(10) == Q.BUCKETS
    assert Q.buckets_for(Q.BUCKETS * Q.ROWS_PER_BUCKET) == Q.BUCKETS
    assert Q.buckets_for(Q.BUCKETS * Q.ROWS_PER_BUCKET + 1) == 2 * Q.BUCKETS
    assert Q.buckets_for(10**12) * Q.ROWS_PER_BUCKET >= 10**12


def test_many_ranges_stay_exact(frame, monkeypatch):
    pdf, sdf = frame
    monkeypatch.setattr(Q, "ROWS_PER_BUCKET", 1)
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    out = {r["g"]: r for r in Q.quantiles(sdf, "v", probs, ["g"]).collect()}
    for g, sub in pdf.groupby("g", dropna=False):
        key = None if pd.isna(g) else int(g)
        assert np.allclose(sub.v.dropna().quantile(probs).values, [out[key][f"q{i}"] for i in range(len(probs))])


@pytest.mark.parametrize("kind", ["double", "string"])
def test_pct_rank_with_common_values_and_groups(spark, kind):
    rng = np.random.default_rng(3)
    values = np.where(rng.random(4000) < 0.4, 7.0, rng.integers(0, 900, 4000).astype(float))
    frame = pd.DataFrame({"g": rng.choice(["a", "b"], 4000), "v": values})
    frame.loc[::9, "v"] = np.nan
    frame["v"] = frame["v"] if kind == "double" else frame["v"].map(lambda x: None if np.isnan(x) else f"{x:05.0f}")
    expected = frame.assign(p=frame.groupby("g")["v"].rank(pct=True))
    df = spark.createDataFrame([(i, g, None if v is None or v != v else v) for i, (g, v) in enumerate(zip(frame["g"], frame["v"]))], f"i int, g string, v {kind}")
    ranked = Q.window_pct_rank(df, "v", ["g"])
    got = {r.i: r.pct_rank for r in ranked.collect()}
    assert len(got) == 4000
    assert all((got[i] is None and p != p) or abs(got[i] - p) < 1e-12 for i, p in enumerate(expected["p"]))
    joins = [line for line in ranked._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("v#" in line for line in joins)
