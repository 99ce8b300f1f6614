"""Plan checks: Python runs only where it must, and scans read only the columns they need."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.quantiles import join_group_table
from ledgerlens.plans import checkout, feed, tickets, venues
# Reports whose last step runs Python on aggregated rows: p-values and the phi-k solver.
PYTHON_ALLOWED = {
    "checkout.checkout_conversion_by_device_job", "feed.session_experiment_job",
    "feed.feed_good_share_by_region_job", "feed.feed_daily_users_ttest_job", "tickets.device_hypotheses_job",
    "venues.rating_phik_drivers_job",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(tickets.unmatched_event_orders_job(spark, base))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ticket_orders" in line]
    assert scans and all("days_since_prev" not in line and "cinema_circuit" not in line for line in scans)


def test_broadcast_only_below_both_bounds(spark):
    narrow = spark.range(100).selectExpr("id AS k", "'x' AS label")
    wide = spark.range(100).selectExpr("id AS k", "repeat('x', 10000) AS label")
    facts = spark.range(1000).selectExpr("id % 100 AS k")

    hinted = broadcast_if_small(narrow, max_rows=100, max_bytes=1 << 20)
    assert "BroadcastHashJoin" in _plan(facts.join(hinted, "k"))
    # 100 rows fit the row bound, but about 1 MB of text does not fit a 100 kB byte bound
    assert broadcast_if_small(wide, max_rows=100, max_bytes=100_000) is wide
    assert broadcast_if_small(narrow, max_rows=99) is narrow


@pytest.mark.parametrize(
    "job", [checkout.conversion_experiment_job, feed.session_experiment_job, feed.registration_trend_job], ids=lambda j: j.__name__
)
def test_distinct_counts_without_expand(spark, job):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert "Expand" not in _plan(job(spark, base))


def test_group_limits_reach_the_rows_without_a_shuffle_of_the_rows(spark):
    rows = spark.range(1000).selectExpr("id % 2 AS g", "id AS v")
    limits = rows.groupBy("g").agg(F.max("v").alias("most"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        plan = join_group_table(rows, limits, ["g"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
