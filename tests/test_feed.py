import math

import numpy as np
import pytest

from ledgerlens.plans import feed
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (feed.feed_sessions_load_job, feed.FEED_SESSIONS_LOAD_SQL),
    (feed.registration_trend_job, feed.REGISTRATION_TREND_SQL),
    (feed.page_count_distribution_job, feed.PAGE_COUNT_DISTRIBUTION_SQL),
    (feed.session_quality_trend_job, feed.SESSION_QUALITY_TREND_SQL),
    (feed.session_quality_summary_job, feed.SESSION_QUALITY_SUMMARY_SQL),
    (feed.feed_sample_size_job, feed.FEED_SAMPLE_SIZE_SQL),
    (feed.experiment_duration_job, feed.EXPERIMENT_DURATION_SQL),
    (feed.feed_arm_conflicts_job, feed.FEED_ARM_CONFLICTS_SQL),
    (feed.feed_covariate_balance_job, feed.FEED_COVARIATE_BALANCE_SQL),
    (feed.busiest_feed_user_job, feed.BUSIEST_FEED_USER_SQL),
    (feed.feed_duration_by_region_job, feed.FEED_DURATION_BY_REGION_SQL),
    (feed.install_cohort_retention_job, feed.INSTALL_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def _student(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    na, nb = len(a), len(b)
    sp = ((na - 1) * a.var(ddof=1) + (nb - 1) * b.var(ddof=1)) / (na + nb - 2)
    return (a.mean() - b.mean()) / math.sqrt(sp * (1 / na + 1 / nb))


def test_session_experiment_matches_direct_computation(spark, sf_dir):
    t_sql = f"""WITH t AS ({feed._CLEAN_TEST_SQL})
        SELECT test_group, session_date, count(DISTINCT user_id) FROM t GROUP BY 1, 2"""
    _, rows = duckdb_rows(sf_dir, t_sql)
    a = [r[2] for r in rows if r[0] == "A"]
    b = [r[2] for r in rows if r[0] == "B"]
    g_sql = f"""WITH t AS ({feed._CLEAN_TEST_SQL})
        SELECT count(*) FILTER (WHERE test_group = 'A'), count(*) FILTER (WHERE test_group = 'B'),
               count(*) FILTER (WHERE test_group = 'A' AND page_counter >= 4),
               count(*) FILTER (WHERE test_group = 'B' AND page_counter >= 4) FROM t"""
    _, [(na, nb, ga, gb)] = duckdb_rows(sf_dir, g_sql)
    row = feed.session_experiment_job(spark, sf_dir).collect()[0]
    assert math.isclose(row.t_stat, _student(a, b), rel_tol=1e-9)
    p = (ga + gb) / (na + nb)
    z = (ga / na - gb / nb) / math.sqrt(p * (1 - p) * (1 / na + 1 / nb))
    assert math.isclose(row.z, z, rel_tol=1e-9)
    assert math.isclose(row.z_p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9)
    assert math.isclose(row.lift, gb / nb - ga / na, rel_tol=1e-9)
    assert (row.sessions_a, row.sessions_b) == (na, nb)


def test_daily_users_ttest_per_device(spark, sf_dir):
    sql = f"""WITH t AS ({feed._CLEAN_TEST_SQL})
        SELECT device, test_group, session_date, count(DISTINCT user_id) FROM t GROUP BY 1, 2, 3"""
    _, rows = duckdb_rows(sf_dir, sql)
    out = {r.device: r for r in feed.feed_daily_users_ttest_job(spark, sf_dir).collect()}
    for device in {r[0] for r in rows}:
        a = [r[3] for r in rows if r[0] == device and r[1] == "A"]
        b = [r[3] for r in rows if r[0] == device and r[1] == "B"]
        assert (out[device].days_a, out[device].days_b) == (len(a), len(b))
        if len(a) >= 2 and len(b) >= 2:
            assert math.isclose(out[device].t_stat, _student(a, b), rel_tol=1e-9)


def test_good_share_by_region_matches_direct_computation(spark, sf_dir):
    sql = f"""WITH t AS ({feed._CLEAN_TEST_SQL})
        SELECT region, count(*) FILTER (WHERE test_group = 'A'), count(*) FILTER (WHERE test_group = 'B'),
               count(*) FILTER (WHERE test_group = 'A' AND page_counter >= 4),
               count(*) FILTER (WHERE test_group = 'B' AND page_counter >= 4) FROM t GROUP BY region"""
    _, expected = duckdb_rows(sf_dir, sql)
    rows = {r.region: r for r in feed.feed_good_share_by_region_job(spark, sf_dir).collect()}
    assert rows.keys() == {region for region, *_ in expected}
    for region, na, nb, ga, gb in expected:
        r, p = rows[region], (ga + gb) / (na + nb)
        z = (ga / na - gb / nb) / math.sqrt(p * (1 - p) * (1 / na + 1 / nb))
        assert (r.sessions_a, r.sessions_b) == (na, nb)
        assert math.isclose(r.good_a, ga / na, rel_tol=1e-9) and math.isclose(r.good_b, gb / nb, rel_tol=1e-9)
        assert math.isclose(r.z, z, rel_tol=1e-9) and math.isclose(r.p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9)


def test_session_load_partitions_and_replaces(spark, sf_dir, tmp_path):
    out = str(tmp_path / "sessions")
    first = feed.write_sessions(spark, sf_dir, out)
    second = feed.write_sessions(spark, sf_dir, out)
    assert first.rows == second.rows == spark.read.parquet(sf_dir + "/feed_sessions.parquet").count()
    assert first.late_rows == second.late_rows > 0


def test_arm_conflict_summary(spark, sf_dir):
    _, [(n, share)] = duckdb_rows(sf_dir, """
        WITH u AS (SELECT user_id, count(DISTINCT test_group) AS g FROM feed_sessions WHERE test_group IS NOT NULL GROUP BY 1)
        SELECT count(*) FILTER (WHERE g > 1), count(*) FILTER (WHERE g > 1) / count(*) FROM u""")
    r = feed.arm_conflict_summary_job(spark, sf_dir).collect()[0]
    assert r.conflicting_users == n and math.isclose(r.conflicting_share, share)


def test_duration_needs_a_reachable_rate(spark):
    # good sessions: half in R1, none in R2, all in R3
    rows = [(r, f"u{i}", "2025-09-01", 4 if good else 1) for r, goods in [("R1", [1, 0]), ("R2", [0, 0]), ("R3", [1, 1])]
            for i, good in enumerate(goods)]
    sessions = spark.createDataFrame(rows, "region string, user_id string, session_date string, page_counter int")
    sessions = sessions.selectExpr("*", "CAST(NULL AS STRING) AS test_group")
    found = {r.region: r for r in feed.feed_duration_by_region(sessions).collect()}
    assert found["R1"].days_needed == math.ceil(found["R1"].n_per_arm)
    assert all(found[r].daily_users_mean == 2 and found[r].n_per_arm is None and found[r].days_needed is None for r in ["R2", "R3"])


def test_retention_counts_from_each_users_own_install_day(spark):
    rows = [
        ("a", "2025-09-03", "2025-09-03"),  # a Wednesday
        ("a", "2025-09-03", "2025-09-09"),  # day 6: still week 0
        ("a", "2025-09-05", "2025-09-10"),  # a later install date does not move the first
        ("b", "2025-09-01", "2025-09-01"),
        ("b", "2025-09-01", "2025-08-30"),  # before the install: no week
        ("c", "2025-09-07", "2025-09-01"),  # only before the install: counts in the cohort
    ]
    sessions = spark.createDataFrame(rows, "user_id string, i string, s string")
    sessions = sessions.selectExpr("user_id", "CAST(i AS DATE) AS install_date", "CAST(s AS DATE) AS session_date")
    found = sorted((str(r[0]), *r[1:]) for r in feed.install_cohort_retention(sessions).collect())
    assert found == [("2025-09-01", 0, 3, 2, 2 / 3), ("2025-09-01", 1, 3, 1, 1 / 3)]
