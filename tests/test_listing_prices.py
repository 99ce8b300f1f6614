import datetime as dt
import math
import random
from statistics import median

from pyspark.sql import functions as F

from ledgerlens.plans.listing_prices import listing_price_estimates, listing_price_estimates_job
from ledgerlens.sources import read_table
from tests.conftest import data_dir

SCHEMA = (
    "id bigint, city_id string, type_id string, total_area double, rooms int, balcony int, ceiling_height double, "
    "floor int, is_apartment int, first_day_exposition date, last_price double"
)


def _error(rows, estimate):
    return median(abs(estimate(r) - r["last_price"]) / r["last_price"] for r in rows if r["last_price"] > 0)


def test_estimates_beat_a_flat_price_per_square_metre(spark):
    flats = read_table(spark, data_dir("sf0.1"), "flat_listings")
    got = listing_price_estimates_job(spark, data_dir("sf0.1"))
    assert got.columns == ["id", "last_price", "estimated_price", "deviation_pct"]
    rows = got.join(flats.select("id", "total_area"), "id").collect()
    assert len(rows) == flats.count()
    assert all(r["estimated_price"] > 0 for r in rows)
    meter_price = median(r["last_price"] / r["total_area"] for r in rows if r["total_area"] > 0)
    assert _error(rows, lambda r: r["estimated_price"]) < 0.85 * _error(rows, lambda r: r["total_area"] * meter_price)


def test_own_price_does_not_move_the_estimate(spark, sf_dir):
    flats = read_table(spark, sf_dir, "flat_listings")
    before = {r["id"]: r["estimated_price"] for r in listing_price_estimates(flats).collect()}
    again = {r["id"]: r["estimated_price"] for r in listing_price_estimates(flats.repartition(7)).collect()}
    assert before == again
    for changed in sorted(before)[:2]:
        price = F.when(F.col("id") == changed, F.lit(1e9)).otherwise(F.col("last_price"))
        after = {r["id"]: r["estimated_price"] for r in listing_price_estimates(flats.withColumn("last_price", price)).collect()}
        assert after[changed] == before[changed]
        assert after != before


def test_characteristics_are_learned(spark):
    """Made-up flats: dearer a square metre with high ceilings, cheaper with size, in two towns."""
    draw = random.Random(1)
    rows = []
    for i in range(3000):
        area, ceiling, town = draw.uniform(25, 150), draw.uniform(2.4, 4), draw.choice("AB")
        meter = (90_000 if town == "A" else 40_000) * math.exp(0.3 * (ceiling - 2.7)) * (area / 55) ** -0.25
        rows.append((i, town, "T", area, 2, None, ceiling, 3, 0, dt.date(2017, 1, 1), meter * area))
    got = listing_price_estimates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert _error(got, lambda r: r["estimated_price"]) < 0.02


def test_incomplete_listings_have_estimates(spark):
    day = dt.date(2018, 5, 1)
    odd = [
        (None, None, None, None, None, None, None, None, None, None, None),
        (1, "A", "T", 0.0, 1, 1, 100.0, 2**31 - 1, 1, day, 5e6),
        (2, "A", "T", float("nan"), 1, 1, float("nan"), -(2**31), 1, day, float("inf")),
        (3, "A", "T", 1e300, 1, 1, 2.7, 1, 1, day, 1e-300),
        (3, "A", "T", 50.0, 1, 1, 2.7, 1, 1, day, -1.0),
        (4, "new town", "T", 50.0, 1, 1, 2.7, 1, 1, day, 0.0),
    ]
    plain = [(i, "A", "T", 50.0, 1, 1, 2.7, 1, 0, day, 5e6) for i in range(100, 200)]
    got = listing_price_estimates(spark.createDataFrame(odd + plain, SCHEMA)).collect()
    assert len(got) == len(odd) + len(plain)
    assert all(r["estimated_price"] > 0 for r in got)
    assert all((r["deviation_pct"] is None) == (r["last_price"] is None) for r in got)
    new_town = next(r for r in got if r["id"] == 4)
    assert math.isclose(new_town["estimated_price"], 5e6, rel_tol=0.05) and new_town["deviation_pct"] == -100
    alone = listing_price_estimates(spark.createDataFrame(plain[:1], SCHEMA)).collect()
    assert [r["estimated_price"] for r in alone] == [50.0]
    assert listing_price_estimates(spark.createDataFrame([], SCHEMA)).collect() == []
