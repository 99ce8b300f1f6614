import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import tickets
from ledgerlens.sources import read_tables
from tests.oracle import assert_same_rows

CASES = [
    (tickets.prepare_orders_job, tickets.PREPARE_ORDERS_SQL),
    (tickets.convert_order_currency_job, tickets.CONVERT_ORDER_CURRENCY_SQL),
    (tickets.order_duplicate_audit_job, tickets.ORDER_DUPLICATE_AUDIT_SQL),
    (tickets.monthly_order_counts_job, tickets.MONTHLY_ORDER_COUNTS_SQL),
    (tickets.seasonal_mix_job, tickets.SEASONAL_MIX_SQL),
    (tickets.ticket_price_change_job, tickets.TICKET_PRICE_CHANGE_SQL),
    (tickets.daily_kpis_job, tickets.DAILY_KPIS_SQL),
    (tickets.weekday_kpis_job, tickets.WEEKDAY_KPIS_SQL),
    (tickets.region_leaderboard_job, tickets.REGION_LEADERBOARD_SQL),
    (tickets.partner_leaderboard_job, tickets.PARTNER_LEADERBOARD_SQL),
    (tickets.ticket_dashboard_cube_job, tickets.TICKET_DASHBOARD_CUBE_SQL),
    (tickets.unmatched_event_orders_job, tickets.UNMATCHED_EVENT_ORDERS_SQL),
    (tickets.revenue_box_stats_job, tickets.REVENUE_BOX_STATS_SQL),
    (tickets.revenue_histogram_job, tickets.REVENUE_HISTOGRAM_SQL),
    (tickets.repeat_buyer_orders_job, tickets.REPEAT_BUYER_ORDERS_SQL),
    (tickets.busiest_user_orders_job, tickets.BUSIEST_USER_ORDERS_SQL),
    (tickets.order_value_counts_job, tickets.ORDER_VALUE_COUNTS_SQL),
    (tickets.order_numeric_profile_job, tickets.ORDER_NUMERIC_PROFILE_SQL),
    (tickets.event_label_variants_job, tickets.EVENT_LABEL_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def test_sample_orders_per_type_is_reproducible_and_capped(spark, sf_dir):
    a = tickets.sample_orders_per_type_job(spark, sf_dir)
    b = tickets.sample_orders_per_type_job(spark, sf_dir)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    per_type = {r["event_type_main"]: r["count"] for r in a.groupBy("event_type_main").count().collect()}
    assert all(n <= 10 for n in per_type.values())
    assert len({r[1] for r in rows_a}) == len(rows_a)


def _mwu_greater(a, b):
    import math

    values = sorted(set(a) | set(b))
    na, nb = len(a), len(b)
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    u, below_b, ties = 0.0, 0, 0.0
    for v in values:
        u += ca[v] * (below_b + cb[v] / 2)
        below_b += cb[v]
        t = ca[v] + cb[v]
        ties += t**3 - t
    n = na + nb
    var = na * nb / 12 * (n + 1 - ties / (n * (n - 1)))
    z = (u - na * nb / 2 - 0.5) / math.sqrt(var)
    return u, 0.5 * math.erfc(z / math.sqrt(2))


def test_device_hypotheses_match_direct_rank_sums(spark, sf_dir):
    import math

    from tests.oracle import duckdb_rows

    sql = f"""
        WITH c AS (SELECT * FROM ({tickets._CLEAN_SQL}) WHERE season = 'осень'),
        u AS (SELECT user_id, count(*) AS n, count(DISTINCT device_type_canonical) AS d, any_value(device_type_canonical) AS dev
              FROM c GROUP BY user_id HAVING count(*) > 1 AND count(DISTINCT device_type_canonical) = 1)
        SELECT 'orders_per_user', dev, CAST(n AS DOUBLE) FROM u
        UNION ALL
        SELECT 'days_between_orders', c.device_type_canonical, c.days_since_prev FROM c JOIN u ON u.user_id = c.user_id
        WHERE c.days_since_prev IS NOT NULL"""
    _, rows = duckdb_rows(sf_dir, sql)
    got = {r.hypothesis: r for r in tickets.device_hypotheses_job(spark, sf_dir).collect()}
    for hyp in ["orders_per_user", "days_between_orders"]:
        mobile = [r[2] for r in rows if r[0] == hyp and r[1] == "mobile"]
        desktop = [r[2] for r in rows if r[0] == hyp and r[1] == "desktop"]
        u, p = _mwu_greater(mobile, desktop)
        assert (got[hyp].n_mobile, got[hyp].n_desktop) == (len(mobile), len(desktop))
        assert math.isclose(got[hyp].u_stat, u, rel_tol=1e-12)
        assert math.isclose(got[hyp].p_value, p, rel_tol=1e-9, abs_tol=1e-15)


def test_order_cleaning_audit_adds_up(spark, sf_dir):
    rows = {r.step: r for r in tickets.order_cleaning_audit_job(spark, sf_dir).collect()}
    trim, tick, dup = rows["currency and revenue trim"], rows["ticket trim"], rows["duplicate orders"]
    assert trim.rows_after == tick.rows_before and tick.rows_after == dup.rows_before
    assert dup.rows_after == tickets.prepare_orders_job(spark, sf_dir).count()
    assert all(r.removed >= 0 for r in rows.values()) and dup.removed > 0


def test_device_hypotheses_without_orders_are_reported(spark, sf_dir):
    none = tickets.prepare_orders_job(spark, sf_dir).limit(0)
    rows = sorted(map(tuple, tickets.device_hypotheses(none).collect()))
    assert rows == [("days_between_orders", 0, 0, None, None, None), ("orders_per_user", 0, 0, None, None, None)]


def test_leaderboards_do_not_multiply_rows(spark, sf_dir):
    for job in (tickets.region_leaderboard_job, tickets.partner_leaderboard_job):
        assert "Expand" not in job(spark, sf_dir)._jdf.queryExecution().toString()


def test_orders_without_repeats_stay_where_they_are(spark, sf_dir):
    orders, events, rates = read_tables(spark, sf_dir, "ticket_orders", "event_catalog", "currency_rates")
    orders = orders.repartition(5, "order_id")
    before = orders.select("order_id", F.spark_partition_id().alias("before"))
    after = tickets.order_stages(orders, events, rates).deduplicated.select("order_id", F.spark_partition_id().alias("after"))
    kept = after.join(before, "order_id")
    assert kept.where("before = after").count() > 0.9 * kept.count() > 0
