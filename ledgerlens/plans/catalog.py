"""Game catalogue, reading-hours and staff-completeness analyses.

* ``catalog_score_report``: a video-game catalogue, cleaned and reported by
  user and critic score bands and top platforms for 2000-2013.
* ``reading_hours_welch``: a one-sided Welch test that readers in one city
  spend more hours than in another.
* ``completeness_by_size``: the mean share of staff without education data
  per company size band.

Each takes DataFrames with the columns named in its docstring; the jobs read the
whole tables ``game_catalogue``, ``reading_hours``, ``people`` and ``education``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import bin_fixed
from ..operators.cleaning import coerce_numeric, dedup_keep_first, snake_case_columns
from ..operators.quantiles import join_on_keys
from ..operators.ranking import impute_group_mean
from ..operators.stats import ttest_welch
from ..sources.tables import scan_table, table_path

# Score bands: user scores 0-3 low, 3-8 medium, 8-10 high; critic scores 0-30, 30-80, 80-100 (left-closed).
USER_BANDS = ([0, 3, 8, 10], ["low", "medium", "high"])
CRITIC_BANDS = ([0, 30, 80, 100], ["low", "medium", "high"])
SALES_COLUMNS = ["na_sales", "eu_sales", "jp_sales", "other_sales"]


def clean_catalog(games: DataFrame, first_year: int = 2000, last_year: int = 2013) -> DataFrame:
    """The catalogue with snake-case names, numbers coerced, sales imputed, text lower-cased and duplicates removed.

    Rows without a name or a year drop. Sales gaps take the mean of the same
    platform and year. 'tbd' and other junk scores become missing, then -1.
    Rows equal in everything but the age rating count once. Years outside
    ``first_year``..``last_year`` drop.
    """
    g = snake_case_columns(games)
    g = g.dropna(subset=["name", "year_of_release"])
    g = coerce_numeric(g, [*SALES_COLUMNS, "critic_score", "user_score", "year_of_release"])
    g = g.withColumn("year_of_release", F.col("year_of_release").cast("int"))
    g = g.withColumns({c: F.lower(F.trim(F.col(c))) for c in ["name", "platform", "genre", "rating"] if c in g.columns})
    g = impute_group_mean(g, SALES_COLUMNS, ["platform", "year_of_release"])
    g = g.fillna(-1, subset=["critic_score", "user_score"])
    keys = [c for c in g.columns if c != "rating"]
    # keep the row with the first rating, a missing rating last
    g = dedup_keep_first(g, keys, [F.col("rating").isNull(), F.col("rating")])
    return g.where(F.col("year_of_release").between(first_year, last_year)).withColumn(
        "total_sales", sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SALES_COLUMNS), F.lit(0.0))
    )


def catalog_score_report(games: DataFrame, top_platforms: int = 7) -> DataFrame:
    """Score bands as percent of all cleaned rows, and the platforms with the most games.

    Long format: (section, key, metric, value). Missing scores (-1) fall in no
    band but stay in the denominator; the top of each scale is outside the
    left-closed bands.
    """
    g = clean_catalog(games)
    user_band = bin_fixed("user_score", *USER_BANDS, right=False)
    critic_band = bin_fixed("critic_score", *CRITIC_BANDS, right=False)
    bands = g.select(
        F.inline(
            F.array(
                F.struct(F.lit("user_score_band").alias("section"), user_band.alias("key")),
                F.struct(F.lit("critic_score_band").alias("section"), critic_band.alias("key")),
            )
        )
    )
    rows = g.agg(F.count(F.lit(1)).alias("__all"))
    band_counts = bands.where(F.col("key").isNotNull()).groupBy("section", "key").agg(F.count(F.lit(1)).alias("__n"))
    band_pct = join_on_keys(band_counts, rows, []).select(
        "section", "key", F.lit("percent_of_rows").alias("metric"), (F.col("__n") * 100.0 / F.col("__all")).alias("value")
    )
    platforms = (
        g.groupBy("platform")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .orderBy(F.col("value").desc(), F.col("platform"))
        .limit(top_platforms)
        .select(F.lit("top_platforms").alias("section"), F.col("platform").alias("key"), F.lit("games").alias("metric"), "value")
    )
    return band_pct.unionByName(platforms)


def reading_hours_welch(hours: DataFrame, city_a: str, city_b: str, alpha: float = 0.05) -> DataFrame:
    """One-sided Welch test that readers of ``city_a`` spend more hours than those of ``city_b``.

    Input columns: city, user_id (the reader), hours. A reader listed twice counts
    once, with their hours summed.
    """
    per_reader = hours.groupBy("city", "user_id").agg(F.sum("hours").alias("hours"))
    return ttest_welch(per_reader, "hours", "city", city_a, city_b, "greater", alpha=alpha)


def completeness_by_size(people: DataFrame, education: DataFrame, grain: str = "people") -> DataFrame:
    """Mean share of staff without education data per company size band (1, 2, 3, 4+).

    Input: people (id, company_id) and education (person_id, ...). A person
    lacks education data when no education row names them. Company size
    counts distinct people; ``grain='rows'`` counts person-education rows
    instead.
    """
    staff = people.where(F.col("company_id").isNotNull()).select(F.col("id").alias("person_id"), "company_id")
    edu = education.groupBy("person_id").agg(F.count(F.lit(1)).alias("__edu_rows"))
    joined = staff.join(edu, on="person_id", how="left")
    size = F.count_distinct("person_id") if grain == "people" else F.sum(F.greatest(F.coalesce("__edu_rows", F.lit(0)), F.lit(1)))
    per_company = joined.groupBy("company_id").agg(
        size.alias("__size"), F.avg(F.col("__edu_rows").isNull().cast("double")).alias("__missing_share")
    )
    band = bin_fixed(F.col("__size").cast("double"), [0.5, 1.5, 2.5, 3.5, float("inf")], ["1", "2", "3", "4+"], right=False)
    return per_company.groupBy(band.alias("size_band")).agg(
        F.count(F.lit(1)).alias("companies"), F.avg("__missing_share").alias("mean_missing_share")
    )


def catalog_score_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_score_report(scan_table(spark, table_path(base_dir, "game_catalogue")))


def reading_hours_welch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether readers in the first of the two main cities read longer than those in the second."""
    return reading_hours_welch(scan_table(spark, table_path(base_dir, "reading_hours")), "Верхоград", "Нижнеполь")


def completeness_by_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    people, education = (scan_table(spark, table_path(base_dir, name)) for name in ("people", "education"))
    return completeness_by_size(people, education)
