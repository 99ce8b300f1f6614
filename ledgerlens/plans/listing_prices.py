"""Market prices of property listings, to find adverts priced far above or below the market.

A listing's estimate comes from other listings only, so that an absurd price can't
vouch for itself. Listings are dealt into FOLDS groups by id; each group is estimated
by what the others teach:

* a price level per m²: the median of the town, of the settlement type where the town
  has few listings, or of the whole table;
* what area, rooms, ceiling and the like add to that level or take from it: a linear
  regression on the logarithm of the price per m².

The models of all groups come from one pass of sums. Logarithms and characteristics are
held as whole thousandths, so the sums, and with them the estimates, are the same in
every run, whatever order tasks finish in.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quantiles import join_group_table
from ..session import cut_lineage
from ..sources import read_table

FOLDS = 5
UNIT = 1000
#: Listings of other groups that a town or settlement type needs for a price level of its own.
LEAST_LISTINGS = 20
#: A price this far from its level (here by a factor of two) counts as no further away.
FURTHEST = round(UNIT * float(np.log(2)))
#: Holds back slopes that rest on few listings, as if so many more showed none.
PRIOR_LISTINGS = 10
TYPICAL_AREA = 55.0


def _positive(name: str) -> Column:
    """The value where it is a finite number above zero, else NULL."""
    value = F.col(name).cast("double")
    return F.when((value > 0) & (value < float("inf")), value)


def _characteristics() -> dict[str, Column]:
    """Each characteristic as its distance from a typical flat; missing and impossible values count as typical."""

    def distance(value: Column, typical: float, lowest: float, highest: float, per: float = 1.0) -> Column:
        known = F.when(value.between(lowest, highest), (value - typical) / per)
        return F.coalesce(F.round(known * UNIT), F.lit(0)).cast("bigint")

    published = F.datediff("first_day_exposition", F.lit("2017-01-01")) / 365.25
    return {
        "base": F.lit(UNIT).cast("bigint"),
        "size": distance(F.log("area"), float(np.log(TYPICAL_AREA)), 1.5, 7.5),
        "room_count": distance(F.col("rooms"), 2, 0, 20),
        "balconies": distance(F.col("balcony"), 1, 0, 20),
        "ceiling": distance(F.col("ceiling_height"), 2.7, 2, 6),
        "storey": distance(F.col("floor"), 5, -5, 200, per=10),
        "apartment": distance(F.col("is_apartment"), 0, 0, 1),
        "published": distance(published, 0, -20, 20),
    }


def _levels(counts: DataFrame, keys: list[str], name: str, least: int) -> DataFrame:
    """For each key the median price per m² as seen by each group: from the other groups, NULL if they have too few."""

    def seen_by(fold: int) -> Column:
        others = F.when(F.col("fold") != fold, F.col("n")).otherwise(0)
        return F.when(F.sum(others) >= least, F.percentile("meter_price", 0.5, others))

    return counts.groupBy(*keys).agg(F.array(*(seen_by(f) for f in range(FOLDS))).alias(name))


def _slopes(listings: DataFrame, traits: list[str]) -> np.ndarray:
    """For each group what the others teach about the characteristics; one row of sums a group reaches the driver."""
    pairs = [(i, j) for i in range(len(traits)) for j in range(i, len(traits))]
    products = [F.sum(F.col(traits[i]) * F.col(traits[j])).alias(f"p{i}_{j}") for i, j in pairs]
    moments = []
    for fold in range(FOLDS):
        above = F.round(F.col("meter_price") - F.col("levels")[fold]).cast("bigint")
        above = F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), above))
        moments += [F.sum(F.col(t) * above).alias(f"m{fold}_{i}") for i, t in enumerate(traits)]
    rows = listings.where("meter_price is not null").groupBy("fold").agg(*products, *moments).collect()
    slopes = np.zeros((FOLDS, len(traits)))
    for fold in range(FOLDS):
        others = [r for r in rows if r["fold"] != fold]
        square = np.eye(len(traits)) * PRIOR_LISTINGS * UNIT**2
        for i, j in pairs:
            total = sum(r[f"p{i}_{j}"] for r in others)
            square[i, j] += total
            square[j, i] += total if i != j else 0
        slopes[fold] = np.linalg.solve(square, [float(sum(r[f"m{fold}_{i}"] for r in others)) for i in range(len(traits))])
    return slopes


def listing_price_estimates(flats: DataFrame) -> DataFrame:
    """(id, last_price, estimated_price, deviation_pct) for every listing, extreme and incomplete ones included.

    ``estimated_price`` is always positive and does not depend on the listing's own price,
    nor on that of rows with the same id. A missing or impossible area counts as
    TYPICAL_AREA. Without any priced listing in the other groups, as in a table of one row,
    the estimate is the area itself, one unit a m². ``deviation_pct`` is NULL where the
    price is.
    """
    listings = flats.withColumn("area", F.coalesce(_positive("total_area"), F.lit(TYPICAL_AREA)))
    traits = _characteristics()
    priced = _positive("total_area").isNotNull()
    meter_price = F.when(priced, F.round((F.log(_positive("last_price")) - F.log("area")) * UNIT).cast("bigint"))
    listings = listings.select(
        "id",
        F.col("last_price").cast("double").alias("last_price"),
        "area",
        "city_id",
        "type_id",
        F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"),
        meter_price.alias("meter_price"),
        *(value.alias(name) for name, value in traits.items()),
    )
    counts = listings.where("meter_price is not null").groupBy("city_id", "type_id", "fold", "meter_price")
    counts = cut_lineage(counts.agg(F.count(F.lit(1)).alias("n")))
    places = [("town", ["city_id"], LEAST_LISTINGS), ("kind", ["type_id"], LEAST_LISTINGS), ("market", [], 1)]
    for name, keys, least in places:
        listings = join_group_table(listings, _levels(counts, keys, name, least), keys, how="left")
    levels = [F.coalesce(*(F.col(name)[fold] for name in ("town", "kind", "market")), F.lit(0.0)) for fold in range(FOLDS)]
    listings = listings.withColumn("levels", F.array(*levels))

    slopes = _slopes(listings, list(traits))
    own = lambda i: F.array(*(F.lit(float(s)) for s in slopes[:, i]))[F.col("fold")]
    log_price = reduce(add, (F.col(name) * own(i) for i, name in enumerate(traits)), F.col("levels")[F.col("fold")])
    estimated = listings.select("id", "last_price", (F.col("area") * F.exp(log_price / UNIT)).alias("estimated_price"))
    return estimated.withColumn("deviation_pct", 100 * (F.col("last_price") / F.col("estimated_price") - 1))


def listing_price_estimates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_price_estimates(read_table(spark, base_dir, "flat_listings"))
