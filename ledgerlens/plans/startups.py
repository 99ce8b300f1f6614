"""Start-up funding reports: table split, key overlap, funding outliers, bands, rankings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.chains import chain_ends
from ..operators.outliers import best_percentile_band, iqr_fences, trim_iqr
from ..operators.profiling import join_key_fanout, nullity_distance
from ..operators.quantiles import join_on_keys, mid_rank_pct, quantile_bins
from ..operators.ranking import rank_sum
from ..operators.sets import key_overlap
from ..session import cut_lineage, cut_lineage_counted
from ..sources import (
    COMPANY_COLUMNS,
    ROUND_COLUMNS,
    SCHEMAS,
    publish,
    read_latest,
    read_table,
    read_tables,
    scan_csv,
    warehouse_path,
    write_table,
)

log = logging.getLogger(__name__)

def _filled(rounds: DataFrame) -> DataFrame:
    return rounds.withColumn("company_id", F.coalesce(F.col("company_id"), F.col("round_company_id")))


def company_table(rounds: DataFrame) -> DataFrame:
    """De-duplicated companies with a target flag.

    The company id comes from the round half when the company half lacks it;
    rows without a name are dropped. A target company has funding rounds,
    investment rounds or was acquired.
    """
    companies = _filled(rounds).where(F.col("name").isNotNull()).select(*COMPANY_COLUMNS).distinct()
    target = (
        F.coalesce(F.col("funding_rounds") > 0, F.lit(False))
        | F.coalesce(F.col("investment_rounds") > 0, F.lit(False))
        | F.coalesce(F.col("status") == "acquired", F.lit(False))
    )
    return companies.withColumn("is_target", target)


def round_table(rounds: DataFrame) -> DataFrame:
    """Distinct funding rounds with their columns."""
    return rounds.where(F.col("funding_round_id").isNotNull()).select(*ROUND_COLUMNS).distinct()


@dataclass
class SplitReport:
    companies: int
    rounds: int
    dropped_without_name: int


def split_company_rounds(spark: SparkSession, base_dir: str, out_dir: str) -> SplitReport:
    """Write the company and round tables under ``out_dir`` (a rerun replaces them)."""
    raw = read_table(spark, base_dir, "company_rounds")
    write_table(company_table(raw), f"{out_dir}/companies")
    write_table(round_table(raw), f"{out_dir}/rounds")
    dropped = raw.where(F.col("name").isNull()).count()
    return SplitReport(
        read_latest(spark, f"{out_dir}/companies").count(), read_latest(spark, f"{out_dir}/rounds").count(), dropped
    )


#: Header names of the plain CSV export; two of them differ only by case.
COMPANY_EXPORT_HEADERS = {name: name.replace("_", " ") for name in SCHEMAS["company_rounds"].fieldNames()} | {
    "company_id": "company ID",
    "round_company_id": "company id",
}


def load_company_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the plain CSV export of companies and rounds in ``folder`` into the warehouse table ``company_export``.

    Every row comes over as it is, repeats and rows without any value included; names may hold line breaks.
    """
    rows = scan_csv(spark, folder, SCHEMAS["company_rounds"], headers=COMPANY_EXPORT_HEADERS)
    return publish(rows, "company_export")


def target_companies(rounds: DataFrame) -> DataFrame:
    return company_table(rounds).where("is_target")


def funding_by_year(rounds: DataFrame, min_rounds: int = 50) -> DataFrame:
    """Mean round size and round count per year, after an interquartile trim of round amounts."""
    kept = trim_iqr(rounds.select("raised_amount", "funded_at"), "raised_amount")
    per_year = kept.where(F.col("funded_at").isNotNull()).groupBy(F.year("funded_at").alias("year")).agg(
        F.avg("raised_amount").alias("mean_raised"), F.count(F.lit(1)).alias("rounds")
    )
    return per_year.where(F.col("rounds") > min_rounds)


def typical_funding(rounds: DataFrame, min_share: float = 0.45, max_share: float = 0.70) -> DataFrame:
    """Median positive funding of target companies inside the percentile band of least spread.

    Bands run from percentile 10-49 to at least ten points higher; a band
    qualifies when it holds between ``min_share`` and ``max_share`` of the
    companies. One row: the band, its size and spread, and the median funding
    of the companies inside it.
    """
    funded, n = cut_lineage_counted(target_companies(rounds).where(F.col("funding_total") > 0).select("funding_total"))
    band = best_percentile_band(funded, "funding_total", int(min_share * n), int(max_share * n))
    return band.withColumnRenamed("median", "median_funding")


def token_price_acquisitions(rounds: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Funded target companies sold for 0 or 1: count and mean funding per acquisition year."""
    deals = target_companies(rounds).join(
        acquisitions.withColumnRenamed("acquired_company_id", "company_id"), on="company_id", how="inner"
    )
    token = deals.where((F.col("funding_total") != 0) & F.col("price_amount").isin(0, 1))
    return token.groupBy(F.year("acquired_at").alias("year")).agg(
        F.count(F.lit(1)).alias("acquisitions"), F.avg("funding_total").cast("long").alias("mean_funding")
    )


def category_price_ranking(
    rounds: DataFrame, acquisitions: DataFrame, k: int = 10, pinned: Sequence[str] = ()
) -> DataFrame:
    """Categories ranked on mean and spread of real acquisition prices, after a strict interquartile trim.

    The first ``k`` stay, and the ``pinned`` ones wherever they rank.
    """
    deals = target_companies(rounds).select("company_id", "category_code").join(
        acquisitions.select(F.col("acquired_company_id").alias("company_id"), "price_amount"), on="company_id", how="inner"
    ).where((F.col("price_amount") > 1) & F.col("category_code").isNotNull())
    deals = deals.withColumn("price_amount", F.col("price_amount").cast("double"))
    kept = trim_iqr(deals, "price_amount", lower="q1")
    per_cat = kept.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("deals"), F.avg("price_amount").alias("mean_price"), F.stddev_samp("price_amount").alias("std_price")
    )
    ranked = rank_sum(per_cat, "category_code", ["mean_price", "std_price"], k, ["rank_mean", "rank_std"], pinned=pinned)
    return ranked.select(
        "category_code", "deals", "mean_price", "std_price",
        F.col("rank_mean").cast("int").alias("rank_mean"), F.col("rank_std").cast("int").alias("rank_std"),
        F.col("rank_sum").cast("int").alias("rank_sum"),
    )


def rounds_by_status(rounds: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Mean funding rounds per company status within the top-ranked categories."""
    top = category_price_ranking(rounds, acquisitions).select("category_code")
    firms = target_companies(rounds).join(F.broadcast(top), on="category_code", how="left_semi")
    return firms.groupBy("status").agg(F.count(F.lit(1)).alias("companies"), F.avg("funding_rounds").alias("mean_funding_rounds"))


def company_key_overlap(rounds: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Exclusive Venn regions of company ids, buyer ids and bought-company ids."""
    return key_overlap(
        {
            "companies": rounds.select("company_id"),
            "buyers": acquisitions.select("acquiring_company_id"),
            "bought": acquisitions.select("acquired_company_id"),
        }
    )


def acquisition_join_fanout(rounds: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Rows per company id on each side of the company-acquisition join."""
    return join_key_fanout(rounds, acquisitions, "company_id", "acquired_company_id", "company_id")


def funding_iqr_fences(rounds: DataFrame) -> DataFrame:
    """Fences of positive target funding and the share of companies at or below each."""
    return iqr_fences(target_companies(rounds).where(F.col("funding_total") > 0), "funding_total")


def funding_quantile_bins(rounds: DataFrame) -> DataFrame:
    """Quartile bins of target funding, equal edges merged."""
    out = quantile_bins(target_companies(rounds).where(F.col("funding_total").isNotNull()), "funding_total", 4)
    return out.select(F.col("bin").cast("int").alias("bin"), "lo", "hi", F.col("rows").alias("companies"))


def company_funding_pct_rank(rounds: DataFrame) -> DataFrame:
    """Mid-rank percentile of each target company's funding (NULL funding gives NULL)."""
    firms = target_companies(rounds).select("company_id", "funding_total")
    return mid_rank_pct(firms, "funding_total").select("company_id", "funding_total", "pct_rank")


def shared_username_groups(rounds: DataFrame) -> DataFrame:
    """Social network usernames shared by more than one company."""
    rows = rounds.where(F.col("company_id").isNotNull() & F.col("network_username").isNotNull())
    return rows.groupBy("network_username").agg(
        F.count_distinct("company_id").alias("companies"), F.count(F.lit(1)).alias("rows")
    ).where(F.col("companies") > 1)


def company_nullity_distance(rounds: DataFrame) -> DataFrame:
    return nullity_distance(rounds)


def company_profile(rounds: DataFrame, acquisitions: DataFrame, people: DataFrame) -> DataFrame:
    """One row per company of ``rounds``: funding rounds, sales, purchases and staff.

    Every source becomes rows of (company, what it adds), and one aggregate sums them, so
    no source multiplies another and a company with many rows is combined before the shuffle.
    A round counts once per distinct id, date and amount; of several names the first in
    alphabetical order stays.
    """
    listed = F.lit(True).alias("listed")
    named = rounds.select("company_id", "name", listed)
    own = rounds.select(F.col("round_company_id").alias("company_id"), "funding_round_id", "funded_at", "raised_amount")
    owners = own.select("company_id", listed)
    own = own.where(F.col("funding_round_id").isNotNull()).distinct().withColumn("round", F.lit(1))
    sold = acquisitions.select(F.col("acquired_company_id").alias("company_id"), F.lit(1).alias("sold"))
    bought = acquisitions.select(F.col("acquiring_company_id").alias("company_id"), F.lit(1).alias("bought"))
    staff = people.select("company_id", F.lit(1).alias("person"))
    facts = named
    for part in (owners, own.drop("funding_round_id"), sold, bought, staff):
        facts = facts.unionByName(part, allowMissingColumns=True)
    profile = facts.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.min("name").alias("name"),
        F.count("round").alias("rounds"),
        F.coalesce(F.sum("raised_amount"), F.lit(0.0)).alias("raised_total"),
        F.min("funded_at").alias("first_funded"),
        F.max("funded_at").alias("last_funded"),
        F.count("sold").alias("times_sold"),
        F.count("bought").alias("companies_bought"),
        F.count("person").alias("staff"),
        F.bool_or("listed").alias("listed"),
    )
    return profile.where("listed").drop("listed")


def staff_education_table(people: DataFrame, education: DataFrame) -> DataFrame:
    """Every education record with its person, if listed, and every person without a record.

    ``owner_agrees`` tells whether the degree names the same person as the record. The
    records keep their place on the left of an outer join, where Spark can split a person
    with very many; people without records come from an anti join.
    """
    people = people.select(F.col("id").alias("person_id"), "company_id")
    records = education.select(
        F.col("id").alias("record_id"), F.col("person_id").alias("record_person_id"), "institution", "graduated_at",
        "degree_type", "subject", (F.col("object_id") == F.col("person_id")).alias("owner_agrees"),
    )
    named = F.col("record_person_id") == F.col("person_id")
    without = people.join(records, named, "left_anti")
    joined = records.join(people, named, "left").unionByName(without, allowMissingColumns=True)
    return joined.select(
        "person_id", "company_id", "record_id", "record_person_id", "institution", "graduated_at", "degree_type", "subject",
        "owner_agrees",
    )


def ultimate_owners(acquisitions: DataFrame) -> DataFrame:
    """Who finally owns each bought company, over any number of owners that were bought themselves.

    A company's owner is the buyer of its latest acquisition (an undated one counts as the
    earliest, ties go to the greatest id). Companies that own each other in a ring have no
    final owner; the ring's smallest id stands for it.
    """
    latest = F.max_by("acquiring_company_id", F.struct("acquired_at", "id"))
    owners = cut_lineage(acquisitions.groupBy("acquired_company_id").agg(latest.alias("owner_id")))
    ends = chain_ends(owners.select(F.col("acquired_company_id").alias("node"), F.col("owner_id").alias("next")))
    return owners.join(ends, F.col("acquired_company_id") == F.col("node")).select(
        F.col("acquired_company_id").alias("company_id"), "owner_id", F.col("end").alias("ultimate_owner_id"), F.col("steps").cast("int").alias("steps"), "in_ring"
    )


def _rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "company_rounds")


def _both(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return _rounds(spark, base_dir), read_table(spark, base_dir, "acquisitions")


def company_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the company and round tables to the warehouse folder ``startups`` and return the companies."""
    folder = warehouse_path(spark, "startups")
    log.info("company split: %s", split_company_rounds(spark, base_dir, folder))
    return read_latest(spark, f"{folder}/companies")


def company_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the warehouse table ``company_profile`` and return it."""
    return publish(company_profile(*read_tables(spark, base_dir, "company_rounds", "acquisitions", "people")), "company_profile")


def staff_education_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the warehouse table ``staff_education`` and return it."""
    return publish(staff_education_table(*read_tables(spark, base_dir, "people", "education")), "staff_education")


def funding_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funding_by_year(_rounds(spark, base_dir))


def typical_funding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return typical_funding(_rounds(spark, base_dir))


def token_price_acquisitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_price_acquisitions(*_both(spark, base_dir))


def category_price_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_price_ranking(*_both(spark, base_dir))


def rounds_by_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rounds_by_status(*_both(spark, base_dir))


def ultimate_owners_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ultimate_owners(read_table(spark, base_dir, "acquisitions"))


def company_key_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_key_overlap(*_both(spark, base_dir))


def acquisition_join_fanout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquisition_join_fanout(*_both(spark, base_dir))


def funding_iqr_fences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funding_iqr_fences(_rounds(spark, base_dir))


def funding_quantile_bins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funding_quantile_bins(_rounds(spark, base_dir))


def company_funding_pct_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_funding_pct_rank(_rounds(spark, base_dir))


def shared_username_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shared_username_groups(_rounds(spark, base_dir))


def company_nullity_distance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_nullity_distance(_rounds(spark, base_dir))


# Reference SQL (DuckDB) for the start-up reports. Target companies first:
_COMPANIES_SQL = """
SELECT DISTINCT coalesce(company_id, round_company_id) AS company_id, name, category_code, status, founded_at, closed_at,
       domain, network_username, country_code, investment_rounds, funding_rounds, funding_total, milestones
FROM company_rounds WHERE name IS NOT NULL
"""

COMPANY_SPLIT_SQL = f"""
SELECT *, coalesce(funding_rounds > 0, false) OR coalesce(investment_rounds > 0, false)
          OR coalesce(status = 'acquired', false) AS is_target
FROM ({_COMPANIES_SQL})
"""

COMPANY_PROFILE_SQL = """
WITH ids AS (SELECT company_id FROM company_rounds UNION SELECT round_company_id FROM company_rounds),
r AS (SELECT DISTINCT round_company_id, funding_round_id, funded_at, raised_amount FROM company_rounds
      WHERE funding_round_id IS NOT NULL)
SELECT company_id, (SELECT min(name) FROM company_rounds n WHERE n.company_id = ids.company_id) AS name,
       (SELECT count(*) FROM r WHERE round_company_id = ids.company_id) AS rounds,
       coalesce((SELECT sum(raised_amount) FROM r WHERE round_company_id = ids.company_id), 0) AS raised_total,
       (SELECT min(funded_at) FROM r WHERE round_company_id = ids.company_id) AS first_funded,
       (SELECT max(funded_at) FROM r WHERE round_company_id = ids.company_id) AS last_funded,
       (SELECT count(*) FROM acquisitions WHERE acquired_company_id = ids.company_id) AS times_sold,
       (SELECT count(*) FROM acquisitions WHERE acquiring_company_id = ids.company_id) AS companies_bought,
       (SELECT count(*) FROM people p WHERE p.company_id = ids.company_id) AS staff
FROM ids WHERE company_id IS NOT NULL
"""

STAFF_EDUCATION_TABLE_SQL = """
SELECT p.id AS person_id, p.company_id, e.id AS record_id, e.person_id AS record_person_id, e.institution, e.graduated_at,
       e.degree_type, e.subject, e.object_id = e.person_id AS owner_agrees
FROM people p FULL JOIN education e ON e.person_id = p.id
"""

_TARGET_SQL = f"SELECT * FROM ({COMPANY_SPLIT_SQL}) WHERE is_target"

FUNDING_BY_YEAR_SQL = """
WITH q AS (SELECT quantile_cont(raised_amount, 0.25) AS q1, quantile_cont(raised_amount, 0.75) AS q3 FROM company_rounds)
SELECT CAST(year(funded_at) AS INTEGER) AS year, avg(raised_amount) AS mean_raised, count(*) AS rounds
FROM company_rounds, q
WHERE raised_amount >= q1 - 1.5 * (q3 - q1) AND raised_amount <= q3 + 1.5 * (q3 - q1) AND funded_at IS NOT NULL
GROUP BY 1 HAVING count(*) > 50
"""

TOKEN_PRICE_ACQUISITIONS_SQL = f"""
SELECT CAST(year(a.acquired_at) AS INTEGER) AS year, count(*) AS acquisitions,
       CAST(trunc(avg(c.funding_total)) AS BIGINT) AS mean_funding
FROM ({_TARGET_SQL}) c JOIN acquisitions a ON a.acquired_company_id = c.company_id
WHERE c.funding_total <> 0 AND a.price_amount IN (0, 1)
GROUP BY 1
"""

CATEGORY_PRICE_RANKING_SQL = f"""
WITH d AS (
    SELECT c.category_code, CAST(a.price_amount AS DOUBLE) AS price
    FROM ({_TARGET_SQL}) c JOIN acquisitions a ON a.acquired_company_id = c.company_id
    WHERE a.price_amount > 1 AND c.category_code IS NOT NULL
),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM d),
k AS (SELECT d.* FROM d, q WHERE price > q1 AND price < q3 + 1.5 * (q3 - q1)),
g AS (SELECT category_code, count(*) AS deals, avg(price) AS mean_price, stddev_samp(price) AS std_price FROM k GROUP BY 1),
r AS (
    SELECT *, CAST(row_number() OVER (ORDER BY mean_price DESC NULLS LAST, category_code) AS INTEGER) AS rank_mean,
           CAST(row_number() OVER (ORDER BY std_price DESC NULLS LAST, category_code) AS INTEGER) AS rank_std
    FROM g
)
SELECT *, rank_mean + rank_std AS rank_sum FROM r ORDER BY rank_sum, rank_mean LIMIT 10
"""

ROUNDS_BY_STATUS_SQL = f"""
SELECT status, count(*) AS companies, avg(funding_rounds) AS mean_funding_rounds
FROM ({_TARGET_SQL}) WHERE category_code IN (SELECT category_code FROM ({CATEGORY_PRICE_RANKING_SQL}))
GROUP BY status
"""

COMPANY_KEY_OVERLAP_SQL = """
WITH k AS (
    SELECT company_id AS id, 1 AS bit FROM company_rounds WHERE company_id IS NOT NULL
    UNION ALL SELECT acquiring_company_id, 2 FROM acquisitions WHERE acquiring_company_id IS NOT NULL
    UNION ALL SELECT acquired_company_id, 4 FROM acquisitions WHERE acquired_company_id IS NOT NULL
),
m AS (SELECT id, bit_or(bit) AS mask FROM k GROUP BY id),
c AS (SELECT mask, count(*) AS keys FROM m GROUP BY mask)
SELECT concat_ws('+', CASE WHEN mask & 1 <> 0 THEN 'companies' END, CASE WHEN mask & 2 <> 0 THEN 'buyers' END,
                 CASE WHEN mask & 4 <> 0 THEN 'bought' END) AS region,
       keys, keys * 100.0 / (SELECT sum(keys) FROM c) AS pct
FROM c
"""

ACQUISITION_JOIN_FANOUT_SQL = """
WITH l AS (SELECT company_id, count(*) AS left_rows FROM company_rounds WHERE company_id IS NOT NULL GROUP BY 1),
r AS (SELECT acquired_company_id AS company_id, count(*) AS right_rows FROM acquisitions GROUP BY 1)
SELECT l.company_id, left_rows, right_rows, left_rows * right_rows AS joined_rows FROM l JOIN r ON r.company_id = l.company_id
"""

FUNDING_IQR_FENCES_SQL = f"""
WITH c AS (SELECT funding_total FROM ({_TARGET_SQL}) WHERE funding_total > 0),
q AS (SELECT quantile_cont(funding_total, 0.25) AS q1, quantile_cont(funding_total, 0.75) AS q3 FROM c),
f AS (SELECT 'lower' AS fence, q1 - 1.5 * (q3 - q1) AS value FROM q UNION ALL SELECT 'upper', q3 + 1.5 * (q3 - q1) FROM q)
SELECT fence, value, (SELECT avg(CASE WHEN funding_total <= value THEN 1.0 ELSE 0.0 END) FROM c) AS share_at_or_below FROM f
"""

COMPANY_FUNDING_PCT_RANK_SQL = f"""
WITH c AS (SELECT company_id, funding_total FROM ({_TARGET_SQL})),
n AS (SELECT count(funding_total) AS n FROM c)
SELECT company_id, funding_total,
       CASE WHEN funding_total IS NOT NULL THEN
           ((SELECT count(*) FROM c c2 WHERE c2.funding_total < c.funding_total)
            + ((SELECT count(*) FROM c c3 WHERE c3.funding_total = c.funding_total) + 1) / 2.0) / n.n END AS pct_rank
FROM c, n
"""

SHARED_USERNAME_GROUPS_SQL = """
SELECT network_username, count(DISTINCT company_id) AS companies, count(*) AS rows
FROM company_rounds WHERE company_id IS NOT NULL AND network_username IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT company_id) > 1
"""



def _nullity_sql() -> str:
    cols = [f.name for f in SCHEMAS["company_rounds"].fields]
    parts = [
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"sqrt(count(*) FILTER (WHERE ({a} IS NULL) <> ({b} IS NULL))) AS distance FROM company_rounds"
        for i, a in enumerate(cols)
        for b in cols[i + 1 :]
    ]
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): one SELECT per pair of company_rounds columns.
COMPANY_NULLITY_DISTANCE_SQL = _nullity_sql()

ULTIMATE_OWNERS_SQL = """
WITH RECURSIVE owners AS (
    SELECT acquired_company_id AS company_id, acquiring_company_id AS owner_id FROM acquisitions
    QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, id DESC) = 1
),
walk AS (
    SELECT company_id, [owner_id] AS way FROM owners
    UNION ALL
    SELECT w.company_id, list_append(w.way, o.owner_id) FROM walk w JOIN owners o ON o.company_id = w.way[-1]
    WHERE NOT list_contains(w.way, o.owner_id)
),
whole AS (SELECT company_id, arg_max(way, len(way)) AS way FROM walk GROUP BY company_id)
SELECT w.company_id, w.way[1] AS owner_id, o.owner_id IS NOT NULL AS in_ring,
       CASE WHEN o.owner_id IS NULL THEN w.way[-1] ELSE list_min(w.way[list_position(w.way, o.owner_id):]) END AS ultimate_owner_id,
       CASE WHEN o.owner_id IS NULL THEN CAST(len(w.way) AS INTEGER) END AS steps
FROM whole w LEFT JOIN owners o ON o.company_id = w.way[-1]
"""
