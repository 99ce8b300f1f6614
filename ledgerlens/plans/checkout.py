"""Checkout experiment: event log loading, participant cleanup, horizon, funnel and conversion test."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import count_distinct_where
from ..operators.profiling import profile_duplicates
from ..operators.stats import (
    ab_conversion,
    ab_group_balance,
    ab_user_tests,
    conflicting_users,
    events_within_horizon as horizon_events,
    sample_size_check,
    size_over_baseline,
    ztest_from_counts,
)
from ..session import cut_lineage, shared_stage
from ..sources import SCHEMAS, publish, read_latest, read_table, scan_csv_zip, table_paths, warehouse_path, write_table

log = logging.getLogger(__name__)

TARGET_TEST = "checkout_flow_test"
CONTROL, TREATMENT = "A", "B"
FUNNEL_STEPS = ["registration", "login", "product_page", "product_cart", "purchase"]
HORIZON_DAYS = 6
# Design of the checkout test: baseline conversion and the rate to detect.
BASELINE_RATE, TARGET_RATE = 0.30, 0.33
# Conversion gain to detect where the baseline is measured.
RATE_LIFT = 0.03


def clean_events(actions: DataFrame) -> DataFrame:
    """Distinct event rows (NULLs equal) with the purchase amount parsed from ``details``.

    ``amount`` is set only for purchases whose details hold a number.
    """
    distinct = actions.select("user_id", "event_dt", "event_name", "details").distinct()
    amount = F.when(F.col("event_name") == "purchase", F.col("details").try_cast("decimal(38,10)").cast("double"))
    return distinct.withColumn("amount", amount)


@dataclass
class EventLoadReport:
    rows_in: int
    rows_out: int

    @property
    def repeats_removed(self) -> int:
        return self.rows_in - self.rows_out


def load_checkout_events(spark: SparkSession, base_dir: str, out_path: str) -> EventLoadReport:
    """Write the de-duplicated event log to ``out_path`` (a rerun replaces it) and count removed repeats."""
    raw = read_table(spark, base_dir, "test_actions")
    write_table(clean_events(raw), out_path)
    return EventLoadReport(raw.count(), read_latest(spark, out_path).count())


def load_event_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load every zipped CSV file of ``folder`` into the warehouse table ``event_archive``, repeats included."""
    return publish(scan_csv_zip(spark, folder, SCHEMAS["test_actions"]), "event_archive")


def action_duplicate_profile(actions: DataFrame) -> DataFrame:
    """Surplus rows for whole rows and for (user, time, event) and (user, time) keys."""
    return profile_duplicates(
        actions,
        {
            "all_columns": ["user_id", "event_dt", "event_name", "details"],
            "user_time_event": ["user_id", "event_dt", "event_name"],
            "user_time": ["user_id", "event_dt"],
        },
    )


def participant_arm_conflicts(participants: DataFrame) -> DataFrame:
    """Users listed in both arms of the same experiment."""
    return conflicting_users(participants, "user_id", "group", by=["ab_test"]).select("ab_test", "user_id", "groups", "listings")


def _user_tests(participants: DataFrame, target: str) -> DataFrame:
    return ab_user_tests(participants, "user_id", "ab_test", "group", target, TREATMENT, CONTROL)


def competing_test_cleanup(participants: DataFrame, target: str = TARGET_TEST) -> DataFrame:
    """Target-test participants without contamination.

    Removes users treated (group B) in the target and in any other test,
    detected over the whole table, and users listed in both arms of the
    target. ``in_other_test`` flags users who appear in any other test. A user
    listed with several devices keeps the first in alphabetical order.
    """
    keep = _user_tests(participants, target).where("NOT both_arms AND NOT treated_elsewhere")
    rows = participants.where(F.col("ab_test") == target).groupBy("user_id", "group").agg(F.min("device").alias("device"))
    return rows.join(keep, on="user_id", how="inner").select("user_id", "group", "device", "in_other_test")


def removed_participants(participants: DataFrame, target: str = TARGET_TEST) -> DataFrame:
    """Target-test users removed by ``competing_test_cleanup``, with the reason."""
    removed = _user_tests(participants, target).where("both_arms OR treated_elsewhere")
    reason = F.when(F.col("both_arms"), "both_arms").otherwise("treated_in_other_test")
    return removed.select("user_id", reason.alias("reason"))


def _horizon(actions: DataFrame, participants: DataFrame, target: str = TARGET_TEST) -> DataFrame:
    users = competing_test_cleanup(participants, target).select("user_id", "group").distinct()
    # the user id is part of the distinct key, so keeping the test users' events
    # first gives the same rows and de-duplicates only those
    own = actions.join(users.select("user_id"), on="user_id", how="left_semi")
    events = clean_events(own).join(users, on="user_id", how="inner")
    return horizon_events(events, "user_id", "event_dt", "event_name", "registration", HORIZON_DAYS)


def events_within_horizon(actions: DataFrame, participants: DataFrame, target: str = TARGET_TEST) -> DataFrame:
    """Each cleaned participant's distinct events up to six whole days after their first registration."""
    return _horizon(actions, participants, target).select(
        "user_id", "group", "event_dt", "event_name", "reg_dt", "days_since_reg"
    )


def checkout_funnel(horizon: DataFrame) -> DataFrame:
    """Distinct users per arm at each product step, and their share of the arm's visitors."""
    return ab_conversion(horizon, "user_id", "group", "event_name", FUNNEL_STEPS).select(
        "group", "step", "users", "share_of_visitors"
    )


def _conversion_counts(horizon: DataFrame, by: list[str]) -> DataFrame:
    bought = F.col("event_name") == "purchase"
    ga, gb = F.col("group") == CONTROL, F.col("group") == TREATMENT
    conds = {"visitors_a": ga, "visitors_b": gb, "buyers_a": ga & bought, "buyers_b": gb & bought}
    return count_distinct_where(horizon, by, "user_id", conds)


def _conversion_test(counts: DataFrame, by: list[str]) -> DataFrame:
    counts = counts.withColumn("conv_a", F.try_divide(F.col("buyers_a").cast("double"), F.col("visitors_a"))).withColumn(
        "conv_b", F.try_divide(F.col("buyers_b").cast("double"), F.col("visitors_b"))
    )
    out = ztest_from_counts(counts, "buyers_a", "visitors_a", "buyers_b", "visitors_b", "greater", direction="b_minus_a")
    return out.select(*by, "visitors_a", "visitors_b", "buyers_a", "buyers_b", "conv_a", "conv_b", "z", "p_value", "reject")


def conversion_experiment(horizon: DataFrame) -> DataFrame:
    """Purchase conversion per arm and a one-sided pooled z-test that the treatment converts better."""
    return _conversion_test(_conversion_counts(horizon, []), [])


def checkout_conversion_by_device(horizon: DataFrame, participants: DataFrame, target: str = TARGET_TEST) -> DataFrame:
    """The conversion test within each device of the users' target-test listing."""
    devices = participants.where(F.col("ab_test") == target).select("user_id", "device").distinct()
    tagged = horizon.join(devices, on="user_id", how="inner")
    return _conversion_test(_conversion_counts(tagged, ["device"]), ["device"])


@dataclass
class ConversionRun:
    result: DataFrame
    removed_users: int


def run_conversion_experiment(spark: SparkSession, base_dir: str, out_dir: str) -> ConversionRun:
    """Write the per-arm conversion table and the removed users under ``out_dir``; return the test."""
    participants = read_table(spark, base_dir, "test_participants")
    result = cut_lineage(conversion_experiment(_shared_horizon(spark, base_dir)))
    per_arm = result.select(
        F.inline(
            F.array(
                F.struct(F.lit(CONTROL).alias("group"), F.col("visitors_a").alias("visitors"), F.col("buyers_a").alias("buyers"), F.col("conv_a").alias("conversion")),
                F.struct(F.lit(TREATMENT).alias("group"), F.col("visitors_b").alias("visitors"), F.col("buyers_b").alias("buyers"), F.col("conv_b").alias("conversion")),
            )
        )
    )
    write_table(per_arm, f"{out_dir}/conversion_per_arm")
    write_table(removed_participants(participants), f"{out_dir}/removed_participants")
    removed = read_latest(spark, f"{out_dir}/removed_participants").count()
    return ConversionRun(result, removed)


def checkout_group_balance(participants: DataFrame) -> DataFrame:
    """Distinct users per arm of each experiment and their relative difference."""
    return ab_group_balance(participants, "user_id", "group", CONTROL, TREATMENT, by=["ab_test"]).select(
        "ab_test", "users_a", "users_b", "diff_pct"
    )


def checkout_sample_size(participants: DataFrame, target: str = TARGET_TEST) -> DataFrame:
    """Users per arm needed for a 0.30 to 0.33 conversion lift, against the test's actual users."""
    return sample_size_check(participants.where(F.col("ab_test") == target), "user_id", BASELINE_RATE, TARGET_RATE)


def checkout_power_by_device(conversions: DataFrame, lift: float = RATE_LIFT) -> DataFrame:
    """Per device, users an arm needs to show ``lift`` over the control arm's conversion, against the users present.

    ``conversions`` comes from ``checkout_conversion_by_device``. A device without
    control visitors has no baseline, so no required size.
    """
    sized = conversions.select(
        "device",
        F.col("conv_a").alias("baseline"),
        size_over_baseline(F.col("conv_a"), lift).alias("required_per_arm"),
        (F.col("visitors_a") + F.col("visitors_b")).alias("actual_users"),
    )
    return sized.withColumn("enough", F.col("actual_users") >= F.col("required_per_arm"))


def purchase_value_per_arm(actions: DataFrame, participants: DataFrame, target: str = TARGET_TEST) -> DataFrame:
    """Purchase count, amount and amount per buyer per arm within the horizon."""
    return purchase_value_per_arm_from_horizon(_horizon(actions, participants, target))


def purchase_value_per_arm_from_horizon(h: DataFrame) -> DataFrame:
    """Purchase figures per arm from horizon events that carry the parsed ``amount``."""
    is_p = F.col("event_name") == "purchase"
    out = h.groupBy("group").agg(
        F.count_if(is_p).alias("purchases"),
        F.sum(F.when(is_p, F.col("amount"))).alias("amount_sum"),
        F.count_distinct(F.when(is_p, F.col("user_id"))).alias("__buyers"),
    )
    return out.select("group", "purchases", "amount_sum", F.try_divide(F.col("amount_sum"), F.col("__buyers")).alias("amount_per_buyer"))


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "test_actions"), read_table(spark, base_dir, "test_participants")


def _shared_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The horizon events, written once per application for the funnel and the tests."""
    return shared_stage(spark, "checkout_horizon", table_paths(base_dir, "test_actions", "test_participants"), lambda: _horizon(*_tables(spark, base_dir)))


def checkout_events_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the warehouse table ``checkout_events`` and return it; the repeats removed are logged."""
    path = warehouse_path(spark, "checkout_events")
    log.info("checkout events: %s", load_checkout_events(spark, base_dir, path))
    return read_latest(spark, path)


def action_duplicate_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return action_duplicate_profile(read_table(spark, base_dir, "test_actions"))


def participant_arm_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return participant_arm_conflicts(read_table(spark, base_dir, "test_participants"))


def competing_test_cleanup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return competing_test_cleanup(read_table(spark, base_dir, "test_participants"))


_HORIZON_COLUMNS = ["user_id", "group", "event_dt", "event_name", "reg_dt", "days_since_reg"]


def events_within_horizon_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _shared_horizon(spark, base_dir).select(*_HORIZON_COLUMNS)


def checkout_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return checkout_funnel(_shared_horizon(spark, base_dir))


def conversion_experiment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the per-arm conversion and the removed users to the warehouse folder ``checkout_test``; return the test."""
    run = run_conversion_experiment(spark, base_dir, warehouse_path(spark, "checkout_test"))
    log.info("checkout test: %s participants removed", run.removed_users)
    return run.result


def checkout_conversion_by_device_job(spark: SparkSession, base_dir: str) -> DataFrame:
    participants = read_table(spark, base_dir, "test_participants")
    return checkout_conversion_by_device(_shared_horizon(spark, base_dir), participants)


def checkout_power_by_device_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return checkout_power_by_device(checkout_conversion_by_device_job(spark, base_dir))


def removed_participants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return removed_participants(read_table(spark, base_dir, "test_participants"))


def checkout_group_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return checkout_group_balance(read_table(spark, base_dir, "test_participants"))


def checkout_sample_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return checkout_sample_size(read_table(spark, base_dir, "test_participants"))


def purchase_value_per_arm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_value_per_arm_from_horizon(_shared_horizon(spark, base_dir))


# Reference SQL (DuckDB) for the checkout reports.
CHECKOUT_EVENTS_LOAD_SQL = """
SELECT DISTINCT user_id, event_dt, event_name, details,
       CASE WHEN event_name = 'purchase' THEN CAST(TRY_CAST(details AS DECIMAL(38, 10)) AS DOUBLE) END AS amount
FROM test_actions
"""

ACTION_DUPLICATE_PROFILE_SQL = """
SELECT 'all_columns' AS key_set, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, event_dt, event_name, details FROM test_actions)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, event_dt, event_name, details FROM test_actions)) AS surplus
FROM test_actions
UNION ALL
SELECT 'user_time_event', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT user_id, event_dt, event_name FROM test_actions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, event_dt, event_name FROM test_actions))
FROM test_actions
UNION ALL
SELECT 'user_time', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT user_id, event_dt FROM test_actions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, event_dt FROM test_actions))
FROM test_actions
"""

PARTICIPANT_ARM_CONFLICTS_SQL = """
SELECT ab_test, user_id, count(DISTINCT "group") AS groups, count(*) AS listings
FROM test_participants GROUP BY ab_test, user_id HAVING count(DISTINCT "group") > 1
"""

_CLEANUP_SQL = """
WITH f AS (
    SELECT user_id,
           bool_or(ab_test = 'checkout_flow_test' AND "group" = 'A') AS t_a,
           bool_or(ab_test = 'checkout_flow_test' AND "group" = 'B') AS t_b,
           bool_or(ab_test <> 'checkout_flow_test' AND "group" = 'B') AS o_b,
           bool_or(ab_test <> 'checkout_flow_test') AS other
    FROM test_participants GROUP BY user_id
)
SELECT p.user_id, p."group", min(p.device) AS device, f.other AS in_other_test
FROM test_participants p JOIN f ON f.user_id = p.user_id
WHERE p.ab_test = 'checkout_flow_test' AND NOT (f.t_b AND f.o_b) AND NOT (f.t_a AND f.t_b)
GROUP BY ALL
"""

COMPETING_TEST_CLEANUP_SQL = _CLEANUP_SQL

_HORIZON_SQL = f"""
WITH users AS (SELECT DISTINCT user_id, "group" FROM ({_CLEANUP_SQL})),
ev AS (SELECT DISTINCT user_id, event_dt, event_name, details,
              CASE WHEN event_name = 'purchase' THEN CAST(TRY_CAST(details AS DECIMAL(38, 10)) AS DOUBLE) END AS amount
       FROM test_actions),
reg AS (SELECT user_id, min(event_dt) AS reg_dt FROM ev WHERE event_name = 'registration' GROUP BY user_id),
j AS (
    SELECT ev.user_id, u."group", ev.event_dt, ev.event_name, ev.amount, reg.reg_dt,
           CAST(floor((epoch_us(ev.event_dt) - epoch_us(reg.reg_dt)) / 86400000000.0) AS BIGINT) AS days_since_reg
    FROM ev JOIN users u ON u.user_id = ev.user_id JOIN reg ON reg.user_id = ev.user_id
)
SELECT * FROM j WHERE days_since_reg <= 6
"""

EVENTS_WITHIN_HORIZON_SQL = f"SELECT user_id, \"group\", event_dt, event_name, reg_dt, days_since_reg FROM ({_HORIZON_SQL})"

CHECKOUT_FUNNEL_SQL = f"""
WITH h AS ({_HORIZON_SQL}),
v AS (SELECT "group", count(DISTINCT user_id) AS visitors FROM h GROUP BY 1),
s AS (SELECT unnest(['registration', 'login', 'product_page', 'product_cart', 'purchase']) AS step),
n AS (SELECT "group", event_name AS step, count(DISTINCT user_id) AS users FROM h GROUP BY 1, 2)
SELECT v."group", s.step, coalesce(n.users, 0) AS users, coalesce(n.users, 0) / v.visitors AS share_of_visitors
FROM v CROSS JOIN s LEFT JOIN n ON n."group" = v."group" AND n.step = s.step
"""

CHECKOUT_GROUP_BALANCE_SQL = """
SELECT ab_test, count(DISTINCT user_id) FILTER (WHERE "group" = 'A') AS users_a,
       count(DISTINCT user_id) FILTER (WHERE "group" = 'B') AS users_b,
       100.0 * abs(count(DISTINCT user_id) FILTER (WHERE "group" = 'A') - count(DISTINCT user_id) FILTER (WHERE "group" = 'B'))
           / nullif(count(DISTINCT user_id) FILTER (WHERE "group" = 'A'), 0) AS diff_pct
FROM test_participants GROUP BY ab_test
"""

CHECKOUT_SAMPLE_SIZE_SQL = """
SELECT CAST(4671 AS BIGINT) AS required_per_arm, CAST(3759 AS BIGINT) AS textbook_per_arm,
       count(DISTINCT user_id) AS actual_users, count(DISTINCT user_id) >= 4671 AS enough
FROM test_participants WHERE ab_test = 'checkout_flow_test'
"""

CHECKOUT_POWER_BY_DEVICE_SQL = f"""
WITH v AS (
    SELECT p.device, count(DISTINCT h.user_id) FILTER (WHERE h."group" = 'A') AS visitors_a,
           count(DISTINCT h.user_id) AS actual_users,
           count(DISTINCT h.user_id) FILTER (WHERE h."group" = 'A' AND h.event_name = 'purchase') AS buyers_a
    FROM ({_HORIZON_SQL}) h
    JOIN (SELECT DISTINCT user_id, device FROM test_participants WHERE ab_test = 'checkout_flow_test') p USING (user_id)
    GROUP BY p.device
),
r AS (SELECT device, actual_users, CASE WHEN visitors_a > 0 THEN buyers_a / visitors_a END AS p1 FROM v),
n AS (
    SELECT device, p1 AS baseline, actual_users,
           CASE WHEN p1 + 0.03 <= 1 THEN CAST(ceil(
               2 * pow(1.96 * sqrt(p1 * (1 - p1)) + 0.84 * sqrt(p1 * (1 - p1) + (p1 + 0.03) * (1 - p1 - 0.03)), 2) / pow(0.03, 2)
           ) AS BIGINT) END AS required_per_arm
    FROM r
)
SELECT device, baseline, required_per_arm, actual_users, actual_users >= required_per_arm AS enough FROM n
"""

PURCHASE_VALUE_PER_ARM_SQL = f"""
WITH h AS ({_HORIZON_SQL})
SELECT "group", count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       sum(amount) FILTER (WHERE event_name = 'purchase') AS amount_sum,
       sum(amount) FILTER (WHERE event_name = 'purchase')
           / nullif(count(DISTINCT user_id) FILTER (WHERE event_name = 'purchase'), 0) AS amount_per_buyer
FROM h GROUP BY "group"
"""
