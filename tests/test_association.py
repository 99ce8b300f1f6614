import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators.association import phik_from_table, phik_matrix, phik_with_target
from ledgerlens.plans import venues
from tests.oracle import duckdb_rows


def test_independent_table_is_zero():
    table = np.outer([100, 200, 300], [50, 50, 100]).astype(float)
    assert phik_from_table(table) == 0.0


def test_diagonal_table_is_strong_and_symmetric():
    table = np.array([[300, 10, 0], [10, 300, 10], [0, 10, 300]], float)
    a, b = phik_from_table(table), phik_from_table(table.T)
    assert 0.8 < a <= 1.0
    assert abs(a - b) < 1e-6


def test_weaker_link_scores_lower():
    strong = np.array([[300, 30], [30, 300]], float)
    weak = np.array([[200, 130], [130, 200]], float)
    assert phik_from_table(weak) < phik_from_table(strong)


def test_ranking_on_made_up_columns(spark):
    rng = np.random.default_rng(5)
    # made-up rows for the test: y follows a, b is noise
    a = rng.integers(0, 4, 2000)
    y = a * 1.0 + rng.normal(0, 0.3, 2000)
    b = rng.integers(0, 4, 2000)
    rows = [(float(yy), str(aa), str(bb)) for yy, aa, bb in zip(y, a, b)] + [(None, "0", "1")]
    df = spark.createDataFrame(rows, "y double, a string, b string")
    out = {r.column_name: r for r in phik_with_target(df, "y", ["a", "b"], ["y"]).collect()}
    assert out["a"].rank == 1 and out["a"].phik > 0.8
    assert out["b"].phik < 0.2
    assert out["a"].rows == 2000


def direct_phik(frame, a, b, interval_cols, bins):
    """phi-k of two columns from their whole contingency table, and the rows counted."""
    codes = []
    for c in (a, b):
        if c in interval_cols:
            low, high = frame[c].min(), frame[c].max()
            codes.append(((frame[c] - low) / ((high - low) / bins)).floordiv(1).clip(upper=bins - 1))
        else:
            codes.append(frame[c].astype(object).where(frame[c].notna(), None))
    table = pd.crosstab(*codes).to_numpy(float)
    return phik_from_table(table), int(table.sum())


def test_rating_drivers_equal_a_direct_count(spark, sf_dir):
    columns, rows = duckdb_rows(sf_dir, venues.VENUE_DEDUP_SQL)
    frame = pd.DataFrame(rows, columns=columns)
    got = {r.column_name: r for r in venues.rating_phik_drivers_job(spark, sf_dir).collect()}
    expected = {c: direct_phik(frame, c, "rating", [*venues.PHIK_INTERVAL_COLUMNS], 10) for c in venues.PHIK_COLUMNS}
    assert {c: r.rows for c, r in got.items()} == {c: n for c, (_, n) in expected.items()}
    for c, (phik, _) in expected.items():
        assert got[c].phik == pytest.approx(phik, abs=1e-6, nan_ok=True), c
    assert [r.rank for r in sorted(got.values(), key=lambda r: (-r.phik, r.column_name))] == list(range(1, len(got) + 1))


def test_many_bins_keep_their_order(spark):
    rng = np.random.default_rng(6)
    x = rng.exponential(size=4000)  # made-up skewed numbers, so that the order of the bins matters
    frame = pd.DataFrame({"x": x, "y": x + rng.exponential(size=4000)})
    got = phik_matrix(spark.createDataFrame(frame), ["x", "y"], ["x", "y"], bins=15).first()
    assert got.phik == pytest.approx(direct_phik(frame, "x", "y", ["x", "y"], 15)[0], abs=1e-6)


@pytest.mark.parametrize("rho", [0.1, 0.5, 0.9])
def test_phik_of_a_halved_normal_is_its_correlation(rho):
    # two correlated normals cut at their medians: both are above with probability 1/4 + asin(rho) / (2 pi)
    both = 0.25 + np.arcsin(rho) / (2 * np.pi)
    table = np.array([[both, 0.5 - both], [0.5 - both, both]]) * 1e9
    assert abs(phik_from_table(table) - rho) < 1e-4


def test_phik_of_columns_with_very_many_values(spark):
    df = spark.range(60_000).selectExpr("id AS key", "id % 20000 AS wide", "id % 4 AS narrow", "hash(id) % 3 AS noise")
    got = {(r.column_a, r.column_b): r.phik for r in phik_matrix(df, ["wide", "narrow", "noise"]).collect()}
    assert got["wide", "narrow"] == 1.0 and got["narrow", "noise"] < 0.1 and len(got) == 3
