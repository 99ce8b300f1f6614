"""Game store reports: paying players, purchase statistics, item popularity, race monetisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import ratio, round_half_up
from ..operators.quantiles import join_group_table, join_on_keys, median
from ..session import cut_lineage
from ..sources import read_table


def payer_share(accounts: DataFrame) -> DataFrame:
    """Players, paying players and their share, overall ('all') and per character race, in one rollup."""
    rolled = accounts.rollup("race").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("payer") == 1).alias("payers"),
        F.grouping("race").alias("__total"),
    )
    return rolled.select(
        F.when(F.col("__total") == 1, F.lit("all")).otherwise(F.col("race")).alias("race"),
        "players",
        "payers",
        round_half_up(F.col("payers") / F.col("players"), 4).alias("payer_share"),
    )


def purchase_stats(purchases: DataFrame) -> DataFrame:
    """Count, total, range, mean, discrete median and sample deviation of all purchase amounts."""
    figures = purchases.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("std_amount"),
    )
    med = median(purchases, "amount", method="discrete", name="median_amount").drop("n")
    out = join_on_keys(figures, med, [], how="left")
    return out.select(
        "purchases", "total", "min_amount", "max_amount", "mean_amount",
        F.col("median_amount").cast("double").alias("median_amount"), "std_amount",
    )


def zero_purchase_share(purchases: DataFrame) -> DataFrame:
    """Number and fraction of purchases with a zero amount."""
    return purchases.agg(
        F.count_if(F.col("amount") == 0).alias("zero_purchases"),
        (F.count_if(F.col("amount") == 0) / F.count(F.lit(1))).alias("zero_fraction"),
    )


def payer_activity(accounts: DataFrame, purchases: DataFrame, count_empty_as_one: bool = False) -> DataFrame:
    """Mean non-zero purchases and spend per player, paying against non-paying.

    Players without any count as 0 purchases, or as 1 with ``count_empty_as_one``, the
    figure that counting the rows of a left join gives.
    """
    per_player = purchases.where(F.col("amount") > 0).groupBy("id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("spend")
    )
    joined = accounts.select("id", "payer").join(per_player, on="id", how="left").fillna(
        {"orders": int(count_empty_as_one), "spend": 0}
    )
    return joined.groupBy("payer").agg(
        F.count(F.lit(1)).alias("players"),
        round_half_up(F.avg("orders"), 2).alias("avg_orders"),
        round_half_up(F.avg("spend"), 2).alias("avg_spend"),
    )


def item_popularity(purchases: DataFrame) -> DataFrame:
    """Per item, over positive amounts: sales, buyers and their shares of all sales and all buyers.

    Items with the same name and the same counts collapse to one row after the
    shares are taken; items never sold are absent.
    """
    paid = purchases.where(F.col("amount") > 0)
    per_item = paid.groupBy("item_code", "game_items").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("id").alias("buyers")
    )
    totals = paid.agg(F.count(F.lit(1)).alias("__sales"), F.count_distinct("id").alias("__buyers"))
    out = join_on_keys(per_item, totals, [])
    return out.select(
        "game_items",
        "sales",
        "buyers",
        round_half_up(F.col("sales") / F.col("__sales"), 2).alias("sales_share"),
        round_half_up(F.col("buyers") / F.col("__buyers"), 2).alias("buyer_share"),
    ).distinct()


def item_companions(purchases: DataFrame, k: int = 5) -> DataFrame:
    """For each item the ``k`` others that most of its buyers bought too.

    Ties go to the companion with fewer buyers, then by name. Purchases shrink to one row
    for each player and item before players' items meet, so a player adds at most one
    pair for every two items of the catalogue, however much they buy.
    """
    owned = cut_lineage(purchases.where(F.col("amount") > 0).select("id", "game_items").distinct())
    buyers = owned.groupBy("game_items").agg(F.count(F.lit(1)).alias("buyers"))
    other = owned.select("id", F.col("game_items").alias("companion"))
    pairs = owned.join(other, "id").where("game_items <> companion").groupBy("game_items", "companion").agg(F.count(F.lit(1)).alias("common_buyers"))
    pairs = join_group_table(pairs, buyers.toDF("companion", "__others"), ["companion"])
    order = Window.partitionBy("game_items").orderBy(F.desc("common_buyers"), "__others", "companion")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return join_group_table(best, buyers, ["game_items"]).select(
        "game_items", "companion", "rank", "buyers", "common_buyers", (F.col("common_buyers") / F.col("buyers")).alias("buyer_share")
    )


def segment_monetization(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per race: players, purchasers, payer share among buyers, orders and spend per purchaser, mean order.

    Purchases are first reduced to one row per player (a map-side combined
    aggregate), then joined to the accounts and aggregated per race: the
    purchase table is read once.
    """
    per_player = purchases.groupBy("id").agg(
        F.count(F.lit(1)).alias("__any"),
        F.count_if(F.col("amount") > 0).alias("__orders"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("__spend"),
    )
    joined = accounts.select("id", "race", "payer").join(per_player, on="id", how="left")
    per_race = joined.groupBy("race").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("__orders") > 0).alias("purchasers"),
        F.coalesce(F.sum("__orders"), F.lit(0)).alias("orders"),
        F.sum("__spend").alias("spend"),
        F.count_if((F.col("payer") > 0) & (F.col("__any") > 0)).alias("payer_buyers"),
    )
    return per_race.select(
        "race",
        "players",
        "purchasers",
        round_half_up(ratio("purchasers", "players"), 2).alias("purchaser_share"),
        round_half_up(ratio("payer_buyers", "purchasers"), 2).alias("payer_buyer_ratio"),
        round_half_up(ratio("orders", "purchasers"), 2).alias("orders_per_purchaser"),
        round_half_up(ratio("spend", "orders"), 2).alias("mean_order"),
        round_half_up(ratio("spend", "purchasers"), 2).alias("spend_per_purchaser"),
    )


def payer_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payer_share(read_table(spark, base_dir, "player_accounts"))


def purchase_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_stats(read_table(spark, base_dir, "player_purchases"))


def zero_purchase_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return zero_purchase_share(read_table(spark, base_dir, "player_purchases"))


def payer_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payer_activity(read_table(spark, base_dir, "player_accounts"), read_table(spark, base_dir, "player_purchases"))


def item_popularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_popularity(read_table(spark, base_dir, "player_purchases"))


def item_companions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_companions(read_table(spark, base_dir, "player_purchases"))


def segment_monetization_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_monetization(
        read_table(spark, base_dir, "player_accounts"), read_table(spark, base_dir, "player_purchases")
    )


# Reference SQL (DuckDB) for the game store reports.
PAYER_SHARE_SQL = """
SELECT 'all' AS race, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       CAST(round(CAST(count(*) FILTER (WHERE payer = 1) / count(*) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS payer_share
FROM player_accounts
UNION ALL
SELECT race, count(*), count(*) FILTER (WHERE payer = 1), CAST(round(CAST(count(*) FILTER (WHERE payer = 1) / count(*) AS DECIMAL(38, 10)), 4) AS DOUBLE)
FROM player_accounts GROUP BY race
"""

PURCHASE_STATS_SQL = """
SELECT count(*) AS purchases, sum(amount) AS total, min(amount) AS min_amount, max(amount) AS max_amount,
       avg(amount) AS mean_amount, quantile_disc(amount, 0.5) AS median_amount, stddev_samp(amount) AS std_amount
FROM player_purchases
"""

ZERO_PURCHASE_SHARE_SQL = """
SELECT count(*) FILTER (WHERE amount = 0) AS zero_purchases,
       count(*) FILTER (WHERE amount = 0) / count(*) AS zero_fraction
FROM player_purchases
"""

PAYER_ACTIVITY_SQL = """
WITH per_player AS (
    SELECT a.id, a.payer, count(p.transaction_id) AS orders, coalesce(sum(p.amount), 0) AS spend
    FROM player_accounts a LEFT JOIN player_purchases p ON p.id = a.id AND p.amount > 0
    GROUP BY a.id, a.payer
)
SELECT payer, count(*) AS players, CAST(round(CAST(avg(orders) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_orders, CAST(round(CAST(avg(spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_spend
FROM per_player GROUP BY payer
"""

ITEM_POPULARITY_SQL = """
WITH paid AS (SELECT * FROM player_purchases WHERE amount > 0),
per_item AS (SELECT item_code, game_items, count(*) AS sales, count(DISTINCT id) AS buyers FROM paid GROUP BY 1, 2)
SELECT DISTINCT game_items, sales, buyers,
       CAST(round(CAST(sales / (SELECT count(*) FROM paid) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS sales_share,
       CAST(round(CAST(buyers / (SELECT count(DISTINCT id) FROM paid) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS buyer_share
FROM per_item
"""

SEGMENT_MONETIZATION_SQL = """
WITH per_player AS (
    SELECT id, count(*) AS n_any, count(*) FILTER (WHERE amount > 0) AS n_pos,
           sum(amount) FILTER (WHERE amount > 0) AS spend
    FROM player_purchases GROUP BY id
),
per_race AS (
    SELECT a.race, count(*) AS players, count(*) FILTER (WHERE p.n_pos > 0) AS purchasers,
           coalesce(sum(p.n_pos), 0) AS orders, sum(p.spend) AS spend,
           count(*) FILTER (WHERE a.payer > 0 AND p.n_any > 0) AS payer_buyers
    FROM player_accounts a LEFT JOIN per_player p ON p.id = a.id
    GROUP BY a.race
)
SELECT race, players, purchasers,
       CAST(round(CAST(purchasers / nullif(players, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS purchaser_share,
       CAST(round(CAST(payer_buyers / nullif(purchasers, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS payer_buyer_ratio,
       CAST(round(CAST(orders / nullif(purchasers, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS orders_per_purchaser,
       CAST(round(CAST(spend / nullif(orders, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS mean_order,
       CAST(round(CAST(spend / nullif(purchasers, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS spend_per_purchaser
FROM per_race
"""

ITEM_COMPANIONS_SQL = """
WITH owned AS (SELECT DISTINCT id, game_items FROM player_purchases WHERE amount > 0),
sizes AS (SELECT game_items, count(*) AS buyers FROM owned GROUP BY 1),
pairs AS (
    SELECT a.game_items, b.game_items AS companion, count(*) AS common_buyers
    FROM owned a JOIN owned b ON a.id = b.id AND a.game_items <> b.game_items GROUP BY 1, 2
)
SELECT p.game_items, p.companion, s.buyers, p.common_buyers, p.common_buyers / s.buyers AS buyer_share,
       CAST(row_number() OVER (PARTITION BY p.game_items ORDER BY p.common_buyers DESC, o.buyers, p.companion) AS INTEGER) AS rank
FROM pairs p JOIN sizes s ON s.game_items = p.game_items JOIN sizes o ON o.game_items = p.companion
QUALIFY rank <= 5
"""
