import math

import pytest

from ledgerlens.plans import checkout
from ledgerlens.sources import read_latest
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (checkout.checkout_events_load_job, checkout.CHECKOUT_EVENTS_LOAD_SQL),
    (checkout.action_duplicate_profile_job, checkout.ACTION_DUPLICATE_PROFILE_SQL),
    (checkout.participant_arm_conflicts_job, checkout.PARTICIPANT_ARM_CONFLICTS_SQL),
    (checkout.competing_test_cleanup_job, checkout.COMPETING_TEST_CLEANUP_SQL),
    (checkout.events_within_horizon_job, checkout.EVENTS_WITHIN_HORIZON_SQL),
    (checkout.checkout_funnel_job, checkout.CHECKOUT_FUNNEL_SQL),
    (checkout.checkout_group_balance_job, checkout.CHECKOUT_GROUP_BALANCE_SQL),
    (checkout.checkout_sample_size_job, checkout.CHECKOUT_SAMPLE_SIZE_SQL),
    (checkout.purchase_value_per_arm_job, checkout.PURCHASE_VALUE_PER_ARM_SQL),
    (checkout.checkout_power_by_device_job, checkout.CHECKOUT_POWER_BY_DEVICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def _ztest(ba, va, bb, vb):
    p = (ba + bb) / (va + vb)
    z = (bb / vb - ba / va) / math.sqrt(p * (1 - p) * (1 / va + 1 / vb))
    return z, 0.5 * math.erfc(z / math.sqrt(2))


def test_conversion_experiment_matches_direct_computation(spark, sf_dir):
    sql = f"""
        WITH h AS ({checkout._HORIZON_SQL})
        SELECT count(DISTINCT user_id) FILTER (WHERE "group" = 'A'), count(DISTINCT user_id) FILTER (WHERE "group" = 'B'),
               count(DISTINCT user_id) FILTER (WHERE "group" = 'A' AND event_name = 'purchase'),
               count(DISTINCT user_id) FILTER (WHERE "group" = 'B' AND event_name = 'purchase')
        FROM h"""
    _, [(va, vb, ba, bb)] = duckdb_rows(sf_dir, sql)
    row = checkout.conversion_experiment_job(spark, sf_dir).collect()[0]
    assert (row.visitors_a, row.visitors_b, row.buyers_a, row.buyers_b) == (va, vb, ba, bb)
    z, p = _ztest(ba, va, bb, vb)
    assert math.isclose(row.z, z, rel_tol=1e-9)
    assert math.isclose(row.p_value, p, rel_tol=1e-9)
    assert row.reject == (p < 0.05)


def test_conversion_by_device_matches_direct_computation(spark, sf_dir):
    sql = f"""
        SELECT p.device, count(DISTINCT h.user_id) FILTER (WHERE h."group" = 'A'), count(DISTINCT h.user_id) FILTER (WHERE h."group" = 'B'),
               count(DISTINCT h.user_id) FILTER (WHERE h."group" = 'A' AND h.event_name = 'purchase'),
               count(DISTINCT h.user_id) FILTER (WHERE h."group" = 'B' AND h.event_name = 'purchase')
        FROM ({checkout._HORIZON_SQL}) h
        JOIN (SELECT DISTINCT user_id, device FROM test_participants WHERE ab_test = 'checkout_flow_test') p USING (user_id)
        GROUP BY p.device"""
    _, expected = duckdb_rows(sf_dir, sql)
    rows = {r.device: r for r in checkout.checkout_conversion_by_device_job(spark, sf_dir).collect()}
    assert rows.keys() == {device for device, *_ in expected}
    for device, va, vb, ba, bb in expected:
        r = rows[device]
        assert (r.visitors_a, r.visitors_b, r.buyers_a, r.buyers_b) == (va, vb, ba, bb)
        if va and vb and 0 < ba + bb < va + vb:
            z, p = _ztest(ba, va, bb, vb)
            assert math.isclose(r.z, z, rel_tol=1e-9) and math.isclose(r.p_value, p, rel_tol=1e-9)


def test_power_by_device(spark):
    conversions = spark.createDataFrame(
        [("phone", 0.30, 5000, 10), ("tablet", None, 0, 7), ("watch", 0.98, 50, 50)],
        "device string, conv_a double, visitors_a long, visitors_b long",
    )
    rows = {r.device: tuple(r)[1:] for r in checkout.checkout_power_by_device(conversions).collect()}
    assert rows == {"phone": (0.30, 4671, 5010, True), "tablet": (None, None, 7, None), "watch": (0.98, None, 100, None)}


def test_sample_size_values():
    from ledgerlens.operators.stats import sample_size_absolute

    assert sample_size_absolute(0.30, 0.33) == (4671, 3759)


def test_load_replaces_on_rerun(spark, sf_dir, tmp_path):
    out = str(tmp_path / "events")
    first = checkout.load_checkout_events(spark, sf_dir, out)
    second = checkout.load_checkout_events(spark, sf_dir, out)
    assert first.rows_out == second.rows_out == read_latest(spark, out).count()
    assert first.repeats_removed > 0


def test_removed_participants_complement_cleanup(spark, sf_dir):
    kept = {r.user_id for r in checkout.competing_test_cleanup_job(spark, sf_dir).collect()}
    removed = {r.user_id for r in checkout.removed_participants_job(spark, sf_dir).collect()}
    target = {r.user_id for r in checkout.read_table(spark, sf_dir, "test_participants").where("ab_test = 'checkout_flow_test'").collect()}
    assert kept | removed == target and not kept & removed


def test_a_user_with_two_devices_stays_once(spark):
    rows = [("u", "A", "checkout_flow_test", d) for d in ("PC", "Mac")] + [("v", "B", "checkout_flow_test", "PC")]
    got = checkout.competing_test_cleanup(spark.createDataFrame(rows, "user_id string, `group` string, ab_test string, device string"))
    assert sorted((r["user_id"], r["device"]) for r in got.collect()) == [("u", "Mac"), ("v", "PC")]
