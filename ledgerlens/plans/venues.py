"""Food venue reports: de-duplication, market shares, mixes, chains, seats, bills and ratings."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import flag_equals
from ..operators.aggregates import crosstab_row_share
from ..operators.association import phik_with_target
from ..operators.cleaning import dedup_normalized, sentinel_to_null
from ..operators.outliers import iqr_limits, outliers_by_group
from ..operators.quantiles import join_on_keys, quantiles
from ..session import shared_stage
from ..sources import publish, read_latest, read_table, table_paths, write_table

log = logging.getLogger(__name__)

# Text the venue table uses for unknown opening hours, and for round-the-clock opening.
HOURS_UNKNOWN = "Нет информации"
HOURS_24_7 = "ежедневно, круглосуточно"
# The highest price band.
TOP_PRICE_BAND = "высокие"

VENUE_COLUMNS = [
    "id", "name", "address", "district", "category", "hours", "rating", "chain", "seats", "price", "avg_bill",
    "middle_avg_bill", "middle_coffee_cup",
]


def venue_dedup(venues: DataFrame) -> DataFrame:
    """Venues listed twice under different ids collapse to the one with the smallest id.

    Two rows are the same venue when name and address match ignoring case and
    white space. Unknown hours become NULL and ``is_24_7`` flags round-the-clock
    venues (false for unknown hours).
    """
    kept = sentinel_to_null(dedup_normalized(venues, ["name", "address"], ["id"]), {"hours": [HOURS_UNKNOWN]})
    return kept.select(*VENUE_COLUMNS, flag_equals("hours", HOURS_24_7).alias("is_24_7"))


@dataclass
class VenueLoadReport:
    rows_in: int
    rows_out: int

    @property
    def duplicates_removed(self) -> int:
        return self.rows_in - self.rows_out

    def __str__(self) -> str:
        return f"{self.duplicates_removed} of {self.rows_in} rows repeat another venue"


def load_venues(spark: SparkSession, base_dir: str, out_path: str) -> VenueLoadReport:
    """De-duplicate the venue table and write it to ``out_path`` (a rerun replaces the output)."""
    raw = read_table(spark, base_dir, "venues")
    write_table(venue_dedup(raw), out_path)
    rows_in = raw.count()
    rows_out = read_latest(spark, out_path).count()
    return VenueLoadReport(rows_in, rows_out)


def venue_category_shares(venues: DataFrame) -> DataFrame:
    """Venue count and percent of all venues per category and per district."""
    long = venues.select(
        F.inline(
            F.array(
                F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
                F.struct(F.lit("district").alias("dimension"), F.col("district").alias("value")),
            )
        )
    )
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("venues"))
    total = venues.agg(F.count(F.lit(1)).alias("__all"))
    return join_on_keys(counts, total, []).select(
        "dimension", "value", "venues", (F.col("venues") * 100.0 / F.col("__all")).alias("percent")
    )


def district_category_mix(venues: DataFrame) -> DataFrame:
    """Category mix of each district as row percentages, zero-filled."""
    return crosstab_row_share(venues, "district", "category", "row_pct", "venues")


def district_price_mix(venues: DataFrame) -> DataFrame:
    """Price-band mix of each district among priced venues, as row percentages, zero-filled."""
    return crosstab_row_share(venues.where(F.col("price").isNotNull()), "district", "price", "row_pct", "venues")


def chain_penetration(venues: DataFrame) -> DataFrame:
    """Per category: all, chain and independent venues, and the chain percentage."""
    return venues.groupBy("category").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("chain") == 1).alias("chain"),
        F.count_if(F.col("chain") == 0).alias("independent"),
        (F.count_if(F.col("chain") == 1) * 100.0 / F.count(F.lit(1))).alias("chain_pct"),
    )


def top_chains(venues: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest chains by outlets per (name, category) as written, with mean rating."""
    agg = venues.where(F.col("chain") == 1).groupBy("name", "category").agg(
        F.count(F.lit(1)).alias("outlets"), F.avg("rating").alias("mean_rating")
    )
    return agg.orderBy(F.col("outlets").desc(), F.col("name"), F.col("category")).limit(k)


def typical_seats(venues: DataFrame) -> DataFrame:
    """Median non-zero seat count per category."""
    seated = venues.where(F.col("seats").isNotNull() & (F.col("seats") != 0))
    q = quantiles(seated, "seats", [0.5], ["category"], "linear", ["median_seats"])
    return q.select("category", F.col("n").alias("venues"), "median_seats")


def seat_outliers_by_category(venues: DataFrame) -> DataFrame:
    """Venues whose seats lie outside their own category's interquartile fences."""
    out = outliers_by_group(venues.select("id", "category", "seats"), "seats", ["category"])
    return out.select("id", "category", "seats", "lower_fence", "upper_fence")


def district_bill_median(venues: DataFrame) -> DataFrame:
    """Median average bill per district after a citywide interquartile trim of bills."""
    lim = iqr_limits(venues, "middle_avg_bill")
    bill = F.col("middle_avg_bill")
    joined = join_on_keys(venues.select("district", "middle_avg_bill"), lim, [])
    kept = joined.where(bill.isNotNull() & (bill >= F.col("lower_fence")) & (bill <= F.col("upper_fence")))
    q = quantiles(kept, "middle_avg_bill", [0.5], ["district"], "linear", ["median_bill"])
    return q.select("district", F.col("n").alias("venues"), "median_bill")


def rating_vs_overall(venues: DataFrame) -> DataFrame:
    """Mean rating per category and per price band beside the mean over all venues."""
    long = venues.select(
        "rating",
        F.inline(
            F.array(
                F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
                F.struct(F.lit("price").alias("dimension"), F.col("price").alias("value")),
            )
        ),
    )
    groups = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating")
    )
    overall = venues.agg(F.avg("rating").alias("overall_rating"))
    out = join_on_keys(groups, overall, [])
    return out.withColumn("diff", F.col("mean_rating") - F.col("overall_rating"))


def round_the_clock_share(venues: DataFrame) -> DataFrame:
    """Share of round-the-clock venues among the top price band."""
    top = venues.where(F.col("price") == TOP_PRICE_BAND)
    return top.agg(F.count(F.lit(1)).alias("venues"), F.avg(F.col("is_24_7").cast("double")).alias("share_24_7"))


# Venue attributes ranked by their association with rating; the numeric ones are binned.
PHIK_COLUMNS = ["category", "district", "chain", "seats", "price", "middle_avg_bill", "middle_coffee_cup", "is_24_7"]
PHIK_INTERVAL_COLUMNS = ["rating", "seats", "middle_avg_bill", "middle_coffee_cup"]


def rating_phik_drivers(venues: DataFrame) -> DataFrame:
    """Venue attributes ranked by their phi-k association with rating."""
    return phik_with_target(venues, "rating", PHIK_COLUMNS, PHIK_INTERVAL_COLUMNS, bins=10)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The de-duplicated venues, written once per application for the reports that read them."""
    return shared_stage(spark, "clean_venues", table_paths(base_dir, "venues"), lambda: venue_dedup(read_table(spark, base_dir, "venues")))


def venue_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the warehouse table ``venues`` without repeated venues and return it."""
    table = publish(_clean(spark, base_dir), "venues")
    log.info("venues: %s", VenueLoadReport(read_table(spark, base_dir, "venues").count(), table.count()))
    return table


def venue_category_shares_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return venue_category_shares(_clean(spark, base_dir))


def district_category_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return district_category_mix(_clean(spark, base_dir))


def district_price_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return district_price_mix(_clean(spark, base_dir))


def chain_penetration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chain_penetration(_clean(spark, base_dir))


def top_chains_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_chains(_clean(spark, base_dir))


def typical_seats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return typical_seats(_clean(spark, base_dir))


def seat_outliers_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seat_outliers_by_category(_clean(spark, base_dir))


def district_bill_median_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return district_bill_median(_clean(spark, base_dir))


def rating_vs_overall_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_vs_overall(_clean(spark, base_dir))


def round_the_clock_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return round_the_clock_share(_clean(spark, base_dir))


def rating_phik_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_phik_drivers(_clean(spark, base_dir))


# Reference SQL (DuckDB) for the venue reports. The de-duplicated venues first:
_DEDUP_SQL = """
SELECT id, name, address, district, category,
       CASE WHEN hours = 'Нет информации' THEN NULL ELSE hours END AS hours,
       rating, chain, seats, price, avg_bill, middle_avg_bill, middle_coffee_cup,
       coalesce(hours = 'ежедневно, круглосуточно', false) AS is_24_7
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY regexp_replace(trim(regexp_replace(lower(name), '\\s+', ' ', 'g')), ' ', '_', 'g'),
                     regexp_replace(trim(regexp_replace(lower(address), '\\s+', ' ', 'g')), ' ', '_', 'g')
        ORDER BY id) AS rn
    FROM venues
) WHERE rn = 1
"""

VENUE_DEDUP_SQL = _DEDUP_SQL

VENUE_CATEGORY_SHARES_SQL = f"""
WITH v AS ({_DEDUP_SQL})
SELECT 'category' AS dimension, category AS value, count(*) AS venues,
       count(*) * 100.0 / (SELECT count(*) FROM v) AS percent FROM v GROUP BY category
UNION ALL
SELECT 'district', district, count(*), count(*) * 100.0 / (SELECT count(*) FROM v) FROM v GROUP BY district
"""

DISTRICT_CATEGORY_MIX_SQL = f"""
WITH v AS ({_DEDUP_SQL}),
grid AS (SELECT d.district, c.category FROM (SELECT DISTINCT district FROM v) d, (SELECT DISTINCT category FROM v) c),
n AS (SELECT district, category, count(*) AS venues FROM v GROUP BY 1, 2),
z AS (SELECT g.district, g.category, coalesce(n.venues, 0) AS venues FROM grid g
      LEFT JOIN n ON n.district = g.district AND n.category = g.category)
SELECT district, category, venues, venues * 100.0 / sum(venues) OVER (PARTITION BY district) AS row_pct FROM z
"""

DISTRICT_PRICE_MIX_SQL = f"""
WITH v AS (SELECT * FROM ({_DEDUP_SQL}) WHERE price IS NOT NULL),
grid AS (SELECT d.district, c.price FROM (SELECT DISTINCT district FROM v) d, (SELECT DISTINCT price FROM v) c),
n AS (SELECT district, price, count(*) AS venues FROM v GROUP BY 1, 2),
z AS (SELECT g.district, g.price, coalesce(n.venues, 0) AS venues FROM grid g
      LEFT JOIN n ON n.district = g.district AND n.price = g.price)
SELECT district, price, venues, venues * 100.0 / sum(venues) OVER (PARTITION BY district) AS row_pct FROM z
"""

CHAIN_PENETRATION_SQL = f"""
WITH v AS ({_DEDUP_SQL})
SELECT category, count(*) AS total, count(*) FILTER (WHERE chain = 1) AS chain,
       count(*) FILTER (WHERE chain = 0) AS independent,
       count(*) FILTER (WHERE chain = 1) * 100.0 / count(*) AS chain_pct
FROM v GROUP BY category
"""

TOP_CHAINS_SQL = f"""
WITH v AS ({_DEDUP_SQL})
SELECT name, category, count(*) AS outlets, avg(rating) AS mean_rating
FROM v WHERE chain = 1 GROUP BY name, category
ORDER BY outlets DESC, name, category LIMIT 15
"""

TYPICAL_SEATS_SQL = f"""
WITH v AS ({_DEDUP_SQL})
SELECT category, count(*) AS venues, quantile_cont(seats, 0.5) AS median_seats
FROM v WHERE seats IS NOT NULL AND seats <> 0 GROUP BY category
"""

SEAT_OUTLIERS_BY_CATEGORY_SQL = f"""
WITH v AS ({_DEDUP_SQL}),
q AS (SELECT category, quantile_cont(seats, 0.25) AS q1, quantile_cont(seats, 0.75) AS q3
      FROM v WHERE seats IS NOT NULL GROUP BY category),
f AS (SELECT category, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT v.id, v.category, v.seats, f.lower_fence, f.upper_fence
FROM v JOIN f ON f.category = v.category
WHERE v.seats < f.lower_fence OR v.seats > f.upper_fence
"""

DISTRICT_BILL_MEDIAN_SQL = f"""
WITH v AS ({_DEDUP_SQL}),
q AS (SELECT quantile_cont(middle_avg_bill, 0.25) AS q1, quantile_cont(middle_avg_bill, 0.75) AS q3 FROM v),
kept AS (SELECT v.* FROM v, q WHERE middle_avg_bill >= q1 - 1.5 * (q3 - q1) AND middle_avg_bill <= q3 + 1.5 * (q3 - q1))
SELECT district, count(*) AS venues, quantile_cont(middle_avg_bill, 0.5) AS median_bill FROM kept GROUP BY district
"""

RATING_VS_OVERALL_SQL = f"""
WITH v AS ({_DEDUP_SQL}),
o AS (SELECT avg(rating) AS overall_rating FROM v),
g AS (
    SELECT 'category' AS dimension, category AS value, count(*) AS venues, avg(rating) AS mean_rating FROM v GROUP BY category
    UNION ALL
    SELECT 'price', price, count(*), avg(rating) FROM v WHERE price IS NOT NULL GROUP BY price
)
SELECT g.*, o.overall_rating, g.mean_rating - o.overall_rating AS diff FROM g, o
"""

ROUND_THE_CLOCK_SHARE_SQL = f"""
WITH v AS ({_DEDUP_SQL})
SELECT count(*) AS venues, avg(CAST(is_24_7 AS DOUBLE)) AS share_24_7 FROM v WHERE price = 'высокие'
"""
