import math

import numpy as np
import pytest

from ledgerlens.operators.outliers import best_percentile_band
from ledgerlens.plans import startups
from ledgerlens.sources import read_table
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (startups.company_split_job, startups.COMPANY_SPLIT_SQL),
    (startups.funding_by_year_job, startups.FUNDING_BY_YEAR_SQL),
    (startups.token_price_acquisitions_job, startups.TOKEN_PRICE_ACQUISITIONS_SQL),
    (startups.category_price_ranking_job, startups.CATEGORY_PRICE_RANKING_SQL),
    (startups.rounds_by_status_job, startups.ROUNDS_BY_STATUS_SQL),
    (startups.company_key_overlap_job, startups.COMPANY_KEY_OVERLAP_SQL),
    (startups.acquisition_join_fanout_job, startups.ACQUISITION_JOIN_FANOUT_SQL),
    (startups.funding_iqr_fences_job, startups.FUNDING_IQR_FENCES_SQL),
    (startups.company_funding_pct_rank_job, startups.COMPANY_FUNDING_PCT_RANK_SQL),
    (startups.shared_username_groups_job, startups.SHARED_USERNAME_GROUPS_SQL),
    (startups.ultimate_owners_job, startups.ULTIMATE_OWNERS_SQL),
    (startups.company_profile_job, startups.COMPANY_PROFILE_SQL),
    (startups.staff_education_table_job, startups.STAFF_EDUCATION_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_on_odd_rows(spark, scale):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(startups.company_split_job(spark, base), base, startups.COMPANY_SPLIT_SQL)


def test_quantile_bins_match_pandas(spark, sf_dir):
    import pandas as pd

    _, rows = duckdb_rows(sf_dir, f"SELECT funding_total FROM ({startups._TARGET_SQL}) WHERE funding_total IS NOT NULL")
    values = pd.Series([r[0] for r in rows])
    cats, edges = pd.qcut(values, 4, retbins=True, duplicates="drop")
    expected = cats.value_counts(sort=False).tolist()
    got = startups.funding_quantile_bins_job(spark, sf_dir).orderBy("bin").collect()
    assert [r.companies for r in got] == expected
    assert np.allclose([r.lo for r in got] + [got[-1].hi], edges)


def test_nullity_distance_matches_direct_count(spark, sf_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(sf_dir + "/company_rounds.parquet").to_pandas()
    got = {(r.column_a, r.column_b): r.distance for r in startups.company_nullity_distance_job(spark, sf_dir).collect()}
    cols = list(table.columns)
    assert len(got) == len(cols) * (len(cols) - 1) // 2
    for (a, b), d in got.items():
        assert cols.index(a) < cols.index(b)
        assert math.isclose(d, math.sqrt((table[a].isna() != table[b].isna()).sum()), abs_tol=1e-12)


def _brute_band(values, min_rows, max_rows):
    v = np.asarray(values, float)
    pct = np.percentile(v, np.arange(101))
    best = None
    for lo in range(10, 50):
        for hi in range(lo + 10, 101):
            sel = v[(v >= pct[lo]) & (v <= pct[hi])]
            if min_rows <= len(sel) <= max_rows and len(sel) > 1:
                key = (sel.std(ddof=1), lo, hi)
                if best is None or key < best:
                    best = key
    return best


def test_band_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    # made-up heavy-tailed amounts with ties, for the test only
    values = np.round(rng.lognormal(10, 1.2, 600), -3).tolist() + [5000.0] * 40
    df = spark.createDataFrame([(x,) for x in values], "x double")
    got = best_percentile_band(df, "x", 250, 420).collect()[0]
    std, lo, hi = _brute_band(values, 250, 420)
    assert (got.low, got.high) == (lo, hi)
    assert math.isclose(got.std, std, rel_tol=1e-6)


def test_typical_funding_equals_brute_force(spark, sf_dir):
    row = startups.typical_funding_job(spark, sf_dir).collect()[0]
    funded = startups.target_companies(read_table(spark, sf_dir, "company_rounds")).where("funding_total > 0")
    values = [r.funding_total for r in funded.select("funding_total").collect()]
    std, low, high = _brute_band(values, int(0.45 * len(values)), int(0.70 * len(values)))
    assert (row.low, row.high) == (low, high) and math.isclose(row.std, std, rel_tol=1e-6)
    inside = [v for v in values if np.percentile(values, low) <= v <= np.percentile(values, high)]
    assert row.rows == len(inside) and math.isclose(row.median_funding, np.median(inside))


def test_profile_counts_each_source_alone(spark):
    rounds = spark.createDataFrame(
        [(1, "Acme", 10, 1, 5.0), (1, "Acme", 10, 1, 5.0), (1, "Acme", 11, 1, None), (2, None, None, None, None), (None, None, 12, 3, 2.0)],
        "company_id long, name string, funding_round_id long, round_company_id long, raised_amount double",
    ).selectExpr("*", "DATE'2010-01-01' AS funded_at")
    sales = spark.createDataFrame([(2, 1), (2, 1), (9, 3)], "acquiring_company_id long, acquired_company_id long")
    people = spark.createDataFrame([(1,), (1,), (1,), (None,), (8,)], "company_id long")
    found = startups.company_profile(rounds, sales, people).drop("first_funded", "last_funded")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "Acme", 2, 5.0, 2, 0, 3), (2, None, 0, 0.0, 0, 2, 0), (3, None, 1, 2.0, 1, 0, 0),
    ]
