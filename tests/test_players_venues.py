import pytest

from ledgerlens.plans import players, venues
from tests.oracle import assert_same_rows

CASES = [
    (players.payer_share_job, players.PAYER_SHARE_SQL),
    (players.purchase_stats_job, players.PURCHASE_STATS_SQL),
    (players.zero_purchase_share_job, players.ZERO_PURCHASE_SHARE_SQL),
    (players.payer_activity_job, players.PAYER_ACTIVITY_SQL),
    (players.item_popularity_job, players.ITEM_POPULARITY_SQL),
    (players.segment_monetization_job, players.SEGMENT_MONETIZATION_SQL),
    (players.item_companions_job, players.ITEM_COMPANIONS_SQL),
    (venues.venue_dedup_job, venues.VENUE_DEDUP_SQL),
    (venues.venue_category_shares_job, venues.VENUE_CATEGORY_SHARES_SQL),
    (venues.district_category_mix_job, venues.DISTRICT_CATEGORY_MIX_SQL),
    (venues.district_price_mix_job, venues.DISTRICT_PRICE_MIX_SQL),
    (venues.chain_penetration_job, venues.CHAIN_PENETRATION_SQL),
    (venues.top_chains_job, venues.TOP_CHAINS_SQL),
    (venues.typical_seats_job, venues.TYPICAL_SEATS_SQL),
    (venues.seat_outliers_by_category_job, venues.SEAT_OUTLIERS_BY_CATEGORY_SQL),
    (venues.district_bill_median_job, venues.DISTRICT_BILL_MEDIAN_SQL),
    (venues.rating_vs_overall_job, venues.RATING_VS_OVERALL_SQL),
    (venues.round_the_clock_share_job, venues.ROUND_THE_CLOCK_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def test_players_without_purchases_count_as_none_or_one(spark):
    accounts = spark.createDataFrame([("p", 1), ("q", 1)], "id string, payer int")
    purchases = spark.createDataFrame([("p", 5.0), ("p", 5.0), ("p", 5.0)], "id string, amount double")
    mean = lambda **option: players.payer_activity(accounts, purchases, **option).collect()[0]["avg_orders"]
    assert float(mean()) == 1.5 and float(mean(count_empty_as_one=True)) == 2.0
