"""Feed experiment: session loading, pre-test baselines, test design, split checks and the test result."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregates import count_distinct_where
from ..operators.quantiles import join_on_keys
from ..operators.ranking import arg_extreme
from ..operators.stats import (
    ab_covariate_balance,
    ab_exclusive_users,
    experiment_duration as days_to_collect,
    sample_size_power,
    sizes_for_rates,
    ttest_student,
    ztest_from_counts,
)
from ..session import cut_lineage
from ..sources import read_latest, read_table, warehouse_path, write_table

log = logging.getLogger(__name__)

GOOD_PAGES = 4
RELATIVE_LIFT = 0.03
ALPHA, POWER = 0.05, 0.8


def load_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with the date the session started, how many days later it was loaded, and a test flag."""
    start = F.to_date("session_start_ts")
    late = F.datediff("session_date", start)
    return sessions.select(
        "session_id",
        "user_id",
        "session_date",
        "session_start_ts",
        start.alias("start_date"),
        late.cast("int").alias("late_days"),
        (late > 0).alias("is_late"),
        "page_counter",
        "registration_flag",
        "region",
        "device",
        "test_group",
        F.col("test_group").isNotNull().alias("in_test"),
    )


@dataclass
class SessionLoadReport:
    rows: int
    late_rows: int


def write_sessions(spark: SparkSession, base_dir: str, out_path: str) -> SessionLoadReport:
    """Write a new version of the session table, partitioned by ``session_date``; a rerun replaces it for readers."""
    loaded = load_sessions(read_table(spark, base_dir, "feed_sessions"))
    write_table(loaded, out_path, partition_by=["session_date"])
    written = read_latest(spark, out_path)
    counts = written.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_late").alias("late")).collect()[0]
    return SessionLoadReport(counts["rows"], counts["late"])


def _pretest(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("test_group").isNull())


def _good(col: str = "page_counter"):
    return F.col(col) >= GOOD_PAGES


def registration_trend(sessions: DataFrame) -> DataFrame:
    """Daily active and registered users before the test, marking the days of highest and lowest ratio."""
    daily = count_distinct_where(
        _pretest(sessions), ["session_date"], "user_id",
        {"users": F.lit(True), "registered_users": F.col("registration_flag") == 1},
    )
    daily = daily.withColumn("registration_ratio", F.col("registered_users") / F.col("users"))
    extremes = daily.agg(
        F.min_by("session_date", F.struct(-F.col("registration_ratio"), F.col("session_date"))).alias("__max_day"),
        F.min_by("session_date", F.struct(F.col("registration_ratio"), F.col("session_date"))).alias("__min_day"),
    )
    out = join_on_keys(daily, extremes, [])
    return out.select(
        "session_date", "users", "registered_users", "registration_ratio",
        (F.col("session_date") == F.col("__max_day")).alias("is_max_ratio"),
        (F.col("session_date") == F.col("__min_day")).alias("is_min_ratio"),
    )


def page_count_distribution(sessions: DataFrame) -> DataFrame:
    pre = _pretest(sessions)
    counts = pre.groupBy("page_counter").agg(F.count(F.lit(1)).alias("sessions"))
    total = pre.agg(F.count(F.lit(1)).alias("__all"))
    return join_on_keys(counts, total, []).select("page_counter", "sessions", (F.col("sessions") / F.col("__all")).alias("share"))


def session_quality_trend(sessions: DataFrame) -> DataFrame:
    """Daily share of good sessions (at least four pages) before the test."""
    daily = _pretest(sessions).groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(_good()).alias("good_sessions")
    )
    return daily.withColumn("good_share", F.col("good_sessions") / F.col("sessions"))


def session_quality_summary(sessions: DataFrame, last_days: int = 7) -> DataFrame:
    """Mean and spread of the daily good-session share, and its mean over the latest days present.

    The ordering window runs over the daily table (one row per calendar day).
    """
    daily = session_quality_trend(sessions)
    ranked = daily.withColumn("__recent", F.row_number().over(Window.orderBy(F.col("session_date").desc())))
    return ranked.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("good_share").alias("mean_share"),
        F.stddev_samp("good_share").alias("std_share"),
        F.avg(F.when(F.col("__recent") <= last_days, F.col("good_share"))).alias("last7_mean"),
    )


def feed_sample_size(sessions: DataFrame) -> DataFrame:
    """Sessions per arm to detect a 3 percent relative lift in good-session share, per region and overall."""
    pre = _pretest(sessions).withColumn("__good", _good().cast("double"))
    rolled = pre.rollup("region").agg(F.avg("__good").alias("p1"), F.grouping("region").alias("__all"))
    rolled = rolled.select(F.when(F.col("__all") == 1, F.lit("all")).otherwise(F.col("region")).alias("region"), "p1")
    return sizes_for_rates(rolled, RELATIVE_LIFT, ALPHA, POWER)


def experiment_duration(sessions: DataFrame) -> DataFrame:
    """Days the test must run: ceil(2 * sessions per arm / mean daily users before the test)."""
    pre = _pretest(sessions)
    sizes = sample_size_power(pre, _good(), (), RELATIVE_LIFT, ALPHA, POWER)
    return days_to_collect(pre, "user_id", "session_date", sizes)


def feed_duration_by_region(sessions: DataFrame) -> DataFrame:
    """Days the test would have to run in each region; a user of two regions counts in both.

    A region whose good-session share is 0, or would pass 1 with the lift, has no sample size.
    """
    pre = _pretest(sessions)
    sizes = sample_size_power(pre, _good(), ["region"], RELATIVE_LIFT, ALPHA, POWER)
    sizes = sizes.withColumn("n_per_arm", F.when(F.col("p2") <= 1, F.col("n_per_arm")))
    return days_to_collect(pre, "user_id", "session_date", sizes, ["region"])


def install_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Share of each install week's users who come back in each week of their own time.

    A user installs on the earliest install_date of their sessions; days 0 to 6 from
    there are week 0. Sessions dated before that count for no week. Each user is one
    row with their distinct session days, so a very active user is no heavier.
    """
    users = sessions.groupBy("user_id").agg(F.min("install_date").alias("installed"), F.collect_set("session_date").alias("days"))
    weeks = F.transform("days", lambda day: F.floor(F.datediff(day, F.col("installed")) / 7).cast("int"))
    users = users.select(F.to_date(F.date_trunc("week", "installed")).alias("cohort_week"), F.array_distinct(weeks).alias("weeks"))
    cohorts = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = users.select("cohort_week", F.explode("weeks").alias("week_no")).where("week_no >= 0")
    active = active.groupBy("cohort_week", "week_no").agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "week_no", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def arm_users_by_day(sessions: DataFrame) -> DataFrame:
    """Users of each arm per test day, their difference in percent, and those of the day who are in both arms.

    A user in both arms on any dates stays in the other counts. Repeated sessions change nothing.
    """
    a, b = F.col("test_group") == "A", F.col("test_group") == "B"
    seen = sessions.where(F.col("test_group").isNotNull()).groupBy("user_id", "session_date")
    seen = seen.agg(F.bool_or(a).alias("a"), F.bool_or(b).alias("b"))
    both = seen.groupBy("user_id").agg(F.bool_or("a").alias("any_a"), F.bool_or("b").alias("any_b"))
    both = both.where("any_a AND any_b").select("user_id", F.lit(True).alias("both"))
    days = seen.join(both, "user_id", "left").groupBy("session_date").agg(
        F.count_if("a").alias("users_a"), F.count_if("b").alias("users_b"), F.count("both").alias("users_in_both")
    )
    difference = F.try_divide(F.abs(F.col("users_a") - F.col("users_b")) * 100.0, F.col("users_a"))
    return days.withColumn("diff_pct", difference)


def _test_sessions(sessions: DataFrame) -> DataFrame:
    """Test sessions of users seen in only one arm."""
    return ab_exclusive_users(sessions.where(F.col("test_group").isNotNull()), "user_id", "test_group")


def feed_arm_conflicts(sessions: DataFrame) -> DataFrame:
    """Test sessions left after removing users seen in both arms."""
    return _test_sessions(sessions).select("session_id", "user_id", "test_group", "session_date", "page_counter")


def arm_conflict_summary(sessions: DataFrame) -> DataFrame:
    """Number of users seen in both arms and their share of all test users."""
    test = sessions.where(F.col("test_group").isNotNull())
    arms = test.groupBy("user_id").agg(F.count_distinct("test_group").alias("__arms"))
    return arms.agg(
        F.count_if(F.col("__arms") > 1).alias("conflicting_users"),
        (F.count_if(F.col("__arms") > 1) / F.count(F.lit(1))).alias("conflicting_share"),
    )


def feed_covariate_balance(sessions: DataFrame) -> DataFrame:
    """Share of each arm's users per device and per region."""
    out = ab_covariate_balance(_test_sessions(sessions), "user_id", "test_group", ["device", "region"])
    return out.select("dimension", "value", "test_group", "users", "share")


def _daily_users(test: DataFrame, by: list[str]) -> DataFrame:
    return test.groupBy(*by, "test_group", "session_date").agg(F.count_distinct("user_id").alias("daily_users"))


def session_experiment(sessions: DataFrame) -> DataFrame:
    """Arm sizes, a t-test on daily users, the good-session lift and a two-sided z-test."""
    # read for every figure below, so the clean-up runs once
    test = cut_lineage(_test_sessions(sessions).select("user_id", "test_group", "session_date", "page_counter"))
    a, b = F.col("test_group") == "A", F.col("test_group") == "B"
    users = count_distinct_where(test, [], "user_id", {"users_a": a, "users_b": b})
    figures = test.agg(
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        F.count_if(a).alias("sessions_a"),
        F.count_if(b).alias("sessions_b"),
        F.count_if(a & _good()).alias("__good_a"),
        F.count_if(b & _good()).alias("__good_b"),
    )
    base = join_on_keys(users, figures, [])
    z = ztest_from_counts(base, "__good_a", "sessions_a", "__good_b", "sessions_b", "two-sided")
    z = z.withColumn("good_a", F.try_divide(F.col("__good_a").cast("double"), F.col("sessions_a"))).withColumn(
        "good_b", F.try_divide(F.col("__good_b").cast("double"), F.col("sessions_b"))
    )
    t = ttest_student(_daily_users(test, []), "daily_users", "test_group", "A", "B", "two-sided")
    t = t.select(F.col("t_stat"), F.col("p_value").alias("t_p_value"), F.col("reject").alias("t_reject"))
    out = join_on_keys(z, t, [])
    return out.select(
        "users_a", "users_b", "first_date", "last_date", "t_stat", "t_p_value", "t_reject", "sessions_a", "sessions_b",
        "good_a", "good_b", (F.col("good_b") - F.col("good_a")).alias("lift"), "z",
        F.col("p_value").alias("z_p_value"), F.col("reject").alias("z_reject"),
    )


def busiest_feed_user(sessions: DataFrame) -> DataFrame:
    """All sessions of the user with the most pre-test sessions (smallest id on ties)."""
    top = arg_extreme(_pretest(sessions), "user_id", F.count(F.lit(1)))
    return sessions.join(F.broadcast(top), on="user_id", how="left_semi").select(
        "session_id", "user_id", "session_start_ts", "page_counter"
    )


def feed_good_share_by_region(sessions: DataFrame) -> DataFrame:
    """Two-sided z-test of good-session share between arms within each region."""
    test = _test_sessions(sessions)
    a, b = F.col("test_group") == "A", F.col("test_group") == "B"
    counts = test.groupBy("region").agg(
        F.count_if(a).alias("sessions_a"),
        F.count_if(b).alias("sessions_b"),
        F.count_if(a & _good()).alias("__good_a"),
        F.count_if(b & _good()).alias("__good_b"),
    )
    out = ztest_from_counts(counts, "__good_a", "sessions_a", "__good_b", "sessions_b", "two-sided")
    return out.select(
        "region", "sessions_a", "sessions_b",
        F.try_divide(F.col("__good_a").cast("double"), F.col("sessions_a")).alias("good_a"),
        F.try_divide(F.col("__good_b").cast("double"), F.col("sessions_b")).alias("good_b"),
        "z", "p_value", "reject",
    )


def feed_daily_users_ttest(sessions: DataFrame) -> DataFrame:
    """Student t-test on daily distinct users between arms, per device."""
    daily = _daily_users(_test_sessions(sessions), ["device"])
    t = ttest_student(daily, "daily_users", "test_group", "A", "B", "two-sided", by=["device"])
    return t.select(
        "device", F.col("n_a").alias("days_a"), F.col("n_b").alias("days_b"), "mean_a", "mean_b", "t_stat", "p_value", "reject"
    )


def _sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_sessions")


def feed_sessions_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the warehouse table ``feed_sessions``, partitioned by date, and return it; late rows are logged."""
    path = warehouse_path(spark, "feed_sessions")
    log.info("feed sessions: %s", write_sessions(spark, base_dir, path))
    return read_latest(spark, path).select(load_sessions(_sessions(spark, base_dir)).columns)


def registration_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return registration_trend(_sessions(spark, base_dir))


def page_count_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_count_distribution(_sessions(spark, base_dir))


def session_quality_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_quality_trend(_sessions(spark, base_dir))


def session_quality_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_quality_summary(_sessions(spark, base_dir))


def feed_sample_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_sample_size(_sessions(spark, base_dir))


def experiment_duration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment_duration(_sessions(spark, base_dir))


def feed_duration_by_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_duration_by_region(_sessions(spark, base_dir))


def install_cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return install_cohort_retention(_sessions(spark, base_dir))


def feed_arm_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_arm_conflicts(_sessions(spark, base_dir))


def arm_conflict_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return arm_conflict_summary(_sessions(spark, base_dir))


def feed_covariate_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_covariate_balance(_sessions(spark, base_dir))


def session_experiment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_experiment(_sessions(spark, base_dir))


def busiest_feed_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return busiest_feed_user(_sessions(spark, base_dir))


def feed_good_share_by_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_good_share_by_region(_sessions(spark, base_dir))


def feed_daily_users_ttest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_daily_users_ttest(_sessions(spark, base_dir))


# Reference SQL (DuckDB) for the feed reports without test statistics.
FEED_SESSIONS_LOAD_SQL = """
SELECT session_id, user_id, session_date, session_start_ts, CAST(session_start_ts AS DATE) AS start_date,
       CAST(session_date - CAST(session_start_ts AS DATE) AS INTEGER) AS late_days,
       session_date > CAST(session_start_ts AS DATE) AS is_late, page_counter, registration_flag, region, device,
       test_group, test_group IS NOT NULL AS in_test
FROM feed_sessions
"""

REGISTRATION_TREND_SQL = """
WITH d AS (
    SELECT session_date, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (WHERE registration_flag = 1) AS registered_users,
           count(DISTINCT user_id) FILTER (WHERE registration_flag = 1) / count(DISTINCT user_id) AS registration_ratio
    FROM feed_sessions WHERE test_group IS NULL GROUP BY session_date
)
SELECT *, session_date = (SELECT session_date FROM d ORDER BY registration_ratio DESC, session_date LIMIT 1) AS is_max_ratio,
       session_date = (SELECT session_date FROM d ORDER BY registration_ratio, session_date LIMIT 1) AS is_min_ratio
FROM d
"""

PAGE_COUNT_DISTRIBUTION_SQL = """
SELECT page_counter, count(*) AS sessions,
       count(*) / (SELECT count(*) FROM feed_sessions WHERE test_group IS NULL) AS share
FROM feed_sessions WHERE test_group IS NULL GROUP BY page_counter
"""

_TREND_SQL = """
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE page_counter >= 4) AS good_sessions,
       count(*) FILTER (WHERE page_counter >= 4) / count(*) AS good_share
FROM feed_sessions WHERE test_group IS NULL GROUP BY session_date
"""

SESSION_QUALITY_TREND_SQL = _TREND_SQL

SESSION_QUALITY_SUMMARY_SQL = f"""
WITH d AS ({_TREND_SQL})
SELECT count(*) AS days, avg(good_share) AS mean_share, stddev_samp(good_share) AS std_share,
       (SELECT avg(good_share) FROM (SELECT good_share FROM d ORDER BY session_date DESC LIMIT 7)) AS last7_mean
FROM d
"""

FEED_SAMPLE_SIZE_SQL = """
WITH p AS (
    SELECT region, avg(CASE WHEN page_counter >= 4 THEN 1.0 ELSE 0.0 END) AS p1 FROM feed_sessions
    WHERE test_group IS NULL GROUP BY region
    UNION ALL
    SELECT 'all', avg(CASE WHEN page_counter >= 4 THEN 1.0 ELSE 0.0 END) FROM feed_sessions WHERE test_group IS NULL
),
h AS (SELECT region, p1, p1 * 1.03 AS p2, 2 * asin(sqrt(p1)) - 2 * asin(sqrt(p1 * 1.03)) AS h FROM p)
SELECT region, p1, p2, h,
       CASE WHEN h <> 0 THEN 2 * pow((1.959963984540054 + 0.8416212335729143) / h, 2) END AS n_per_arm,
       CAST(floor(CASE WHEN h <> 0 THEN 2 * pow((1.959963984540054 + 0.8416212335729143) / h, 2) END) AS BIGINT) AS n_per_arm_int
FROM h
"""

EXPERIMENT_DURATION_SQL = f"""
WITH d AS (SELECT session_date, count(DISTINCT user_id) AS u FROM feed_sessions WHERE test_group IS NULL GROUP BY 1),
n AS (SELECT n_per_arm FROM ({FEED_SAMPLE_SIZE_SQL}) WHERE region = 'all')
SELECT avg(u) AS daily_users_mean, any_value(n.n_per_arm) AS n_per_arm,
       CAST(ceil(2 * any_value(n.n_per_arm) / avg(u)) AS BIGINT) AS days_needed
FROM d, n
"""

FEED_DURATION_BY_REGION_SQL = f"""
WITH d AS (SELECT region, session_date, count(DISTINCT user_id) AS u FROM feed_sessions WHERE test_group IS NULL GROUP BY ALL),
m AS (SELECT region, avg(u) AS daily_users_mean FROM d GROUP BY region),
p AS (SELECT region, avg(CASE WHEN page_counter >= 4 THEN 1.0 ELSE 0.0 END) AS p1 FROM feed_sessions
      WHERE test_group IS NULL GROUP BY region),
n AS (SELECT region, CASE WHEN p1 > 0 AND p1 * 1.03 <= 1 THEN
          2 * pow((1.959963984540054 + 0.8416212335729143) / (2 * asin(sqrt(p1)) - 2 * asin(sqrt(least(p1 * 1.03, 1)))), 2)
      END AS n_per_arm FROM p)
SELECT region, daily_users_mean, n_per_arm, CAST(ceil(2 * n_per_arm / daily_users_mean) AS BIGINT) AS days_needed
FROM m JOIN n USING (region)
"""

INSTALL_COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, min(install_date) AS installed FROM feed_sessions GROUP BY user_id),
c AS (SELECT date_trunc('week', installed)::DATE AS cohort_week, count(*) AS cohort_users FROM u GROUP BY 1),
a AS (SELECT date_trunc('week', installed)::DATE AS cohort_week, CAST((session_date - installed) // 7 AS INTEGER) AS week_no,
             count(DISTINCT user_id) AS active_users
      FROM feed_sessions JOIN u USING (user_id) WHERE session_date >= installed GROUP BY 1, 2)
SELECT cohort_week, week_no, cohort_users, active_users, active_users / cohort_users AS retention FROM a JOIN c USING (cohort_week)
"""

FEED_TEST_MONITOR_SQL = """
WITH t AS (SELECT * FROM feed_sessions WHERE test_group IS NOT NULL),
both_arms AS (SELECT user_id FROM t WHERE test_group = 'A' INTERSECT SELECT user_id FROM t WHERE test_group = 'B'),
d AS (
    SELECT session_date, count(DISTINCT user_id) FILTER (WHERE test_group = 'A') AS users_a,
           count(DISTINCT user_id) FILTER (WHERE test_group = 'B') AS users_b,
           count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM both_arms)) AS users_in_both
    FROM t GROUP BY session_date
)
SELECT *, abs(users_a - users_b) * 100.0 / nullif(users_a, 0) AS diff_pct FROM d
"""

_CLEAN_TEST_SQL = """
SELECT * FROM feed_sessions WHERE test_group IS NOT NULL AND user_id NOT IN (
    SELECT user_id FROM feed_sessions WHERE test_group IS NOT NULL GROUP BY user_id HAVING count(DISTINCT test_group) > 1)
"""

FEED_ARM_CONFLICTS_SQL = f"SELECT session_id, user_id, test_group, session_date, page_counter FROM ({_CLEAN_TEST_SQL})"

FEED_COVARIATE_BALANCE_SQL = f"""
WITH t AS ({_CLEAN_TEST_SQL}),
a AS (SELECT test_group, count(DISTINCT user_id) AS arm_users FROM t GROUP BY 1),
l AS (SELECT 'device' AS dimension, device AS value, test_group, user_id FROM t
      UNION ALL SELECT 'region', region, test_group, user_id FROM t)
SELECT l.dimension, l.value, l.test_group, count(DISTINCT l.user_id) AS users,
       count(DISTINCT l.user_id) / any_value(a.arm_users) AS share
FROM l JOIN a ON a.test_group = l.test_group GROUP BY 1, 2, 3
"""

BUSIEST_FEED_USER_SQL = """
WITH top AS (SELECT user_id FROM feed_sessions WHERE test_group IS NULL GROUP BY user_id
             ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT session_id, user_id, session_start_ts, page_counter FROM feed_sessions WHERE user_id IN (SELECT user_id FROM top)
"""
