"""Ticket sales: order cleaning and currency conversion, and the reports on cleaned orders.

``prepare_orders`` is the shared first stage. In production it runs once
(``load_orders`` writes the cleaned table) and every report reads that table;
the report functions here take the cleaned orders as a DataFrame so either
works.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import (
    date_season,
    date_weekday,
    date_weekday_name,
    is_weekend,
    ratio,
    str_collapse_spaces,
)
from ..operators.aggregates import boxplot_stats, count_distinct_ids, filter_repeat_entities, histogram, period_change, value_counts
from ..operators.cleaning import dedup_rare_repeats, sample_per_group
from ..operators.joins import broadcast_if_small, convert_currency
from ..operators.outliers import keep_at_most
from ..operators.quantiles import join_on_keys, quantiles
from ..operators.profiling import describe_numeric
from ..operators.ranking import arg_extreme
from ..operators.stats import mann_whitney_u
from ..session import cut_lineage, shared_stage
from ..sources import publish, read_latest, read_table, table_paths, write_table

CUBE_DIMENSIONS = ["month", "region_name", "event_type_main", "device_type_canonical"]
SUMMER, AUTUMN = "лето", "осень"
CURRENCIES = ["rub", "kzt"]
FOREIGN_CURRENCY = "kzt"

ORDER_COLUMNS = [
    "order_id", "user_id", "created_dt_msk", "created_ts_msk", "event_id", "cinema_circuit", "age_limit",
    "currency_code", "device_type_canonical", "revenue", "service_name", "tickets_count", "total", "days_since_prev",
]
EVENT_TEXT_COLUMNS = [
    "event_name", "event_type_description", "event_type_main", "organizers", "region_name", "city_name",
    "venue_name", "venue_address",
]
EVENT_ID_COLUMNS = ["city_id", "venue_id"]
EVENT_COLUMNS = [
    "event_name", "event_type_description", "event_type_main", "organizers", "region_name", "city_name", "city_id",
    "venue_id", "venue_name", "venue_address",
]


@dataclass
class OrderStages:
    """Each stage of order cleaning, kept so a loader can audit what every step removed."""

    raw: DataFrame
    revenue_trimmed: DataFrame
    tickets_trimmed: DataFrame
    deduplicated: DataFrame
    cleaned: DataFrame


def _events_filled(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in EVENT_TEXT_COLUMNS if c not in ("region_name", "city_name")],
        F.lower(F.coalesce(F.col("region_name"), F.lit("unknown"))).alias("region_name"),
        F.lower(F.coalesce(F.col("city_name"), F.lit("unknown"))).alias("city_name"),
        *[F.coalesce(F.col(c), F.lit(-1)).cast("long").alias(c) for c in EVENT_ID_COLUMNS],
    )


def _known_currency(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("currency_code").isin(CURRENCIES))


def order_limits(orders: DataFrame) -> DataFrame:
    """(currency_code, revenue_limit, tickets_limit): the 99th percentiles that ``order_stages`` trims at.

    The ticket limit is the same for all currencies and comes from the orders within the revenue limits.
    """
    base = _known_currency(orders)
    revenue = quantiles(base, "revenue", [0.99], ["currency_code"], "linear", ["revenue_limit"]).drop("n")
    trimmed = keep_at_most(base, "revenue", revenue, ["currency_code"])
    return join_on_keys(revenue, quantiles(trimmed, "tickets_count", [0.99], [], "linear", ["tickets_limit"]).drop("n"), [], "left")


def order_stages(orders: DataFrame, events: DataFrame, rates: DataFrame, limits: DataFrame | None = None) -> OrderStages:
    """The cleaning pipeline, stage by stage; ``limits`` are those of ``order_limits`` if they are known already.

    Event columns depend only on ``event_id`` (the catalog has one row per
    event), so the catalog is joined after the order rows are trimmed and
    de-duplicated: the same result as joining first, with a smaller join and a
    narrower de-duplication key.
    """
    limits = cut_lineage(order_limits(orders)) if limits is None else limits
    base = _known_currency(orders).withColumns({"cinema_circuit": F.lower("cinema_circuit"), "service_name": F.lower("service_name")})
    revenue_trimmed = keep_at_most(base, "revenue", limits.select("currency_code", "revenue_limit"), ["currency_code"])
    tickets_trimmed = keep_at_most(revenue_trimmed, "tickets_count", limits.agg(F.max("tickets_limit").alias("tickets_limit")), [])
    keys = [c for c in ORDER_COLUMNS if c != "order_id"]
    deduplicated = dedup_rare_repeats(tickets_trimmed, keys, ["order_id"])

    catalog = _events_filled(events)
    joined = deduplicated.join(broadcast_if_small(catalog), on="event_id", how="left")
    joined = joined.withColumns(
        {
            **{c: F.coalesce(F.col(c), F.lit("unknown")) for c in EVENT_TEXT_COLUMNS},
            **{c: F.coalesce(F.col(c), F.lit(-1).cast("long")) for c in EVENT_ID_COLUMNS},
        }
    )
    converted = convert_currency(
        joined, rates, amount="revenue", currency="currency_code", date="created_dt_msk", out="revenue_rub",
        rate_currency=FOREIGN_CURRENCY,
    )
    cleaned = converted.withColumns(
        {
            "one_ticket_revenue_rub": F.try_divide(F.col("revenue_rub"), F.col("tickets_count")),
            "month": F.month("created_dt_msk"),
            "season": date_season("created_dt_msk"),
        }
    ).select(*ORDER_COLUMNS, *EVENT_COLUMNS, "revenue_rub", "one_ticket_revenue_rub", "month", "season")
    return OrderStages(orders, revenue_trimmed, tickets_trimmed, deduplicated, cleaned)


def prepare_orders(orders: DataFrame, events: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleaned orders with their events, revenue in roubles, revenue per ticket, month and season.

    Keeps rouble and tenge orders with revenue at most the interpolated 99th
    percentile of their currency, then tickets at most the 99th percentile of
    those rows, then drops repeats of another order in every column but the
    order id (keeping the lowest id).
    """
    return order_stages(orders, events, rates).cleaned


@dataclass
class OrderLoadReport:
    steps: list[tuple[str, int, int]]

    def as_rows(self) -> list[tuple[str, int, float]]:
        """(step, rows removed, percent of the rows before the step)."""
        return [(name, before - after, 100.0 * (before - after) / before if before else 0.0) for name, before, after in self.steps]


def load_orders(spark: SparkSession, base_dir: str, out_path: str) -> OrderLoadReport:
    """Clean the raw orders and write them to ``out_path``; a rerun replaces the output.

    Returns the rows each cleaning step removed.
    """
    stages = order_stages(*_raw(spark, base_dir))
    write_table(stages.cleaned, out_path)
    counts = [
        stages.raw.count(),
        stages.revenue_trimmed.count(),
        stages.tickets_trimmed.count(),
        read_latest(spark, out_path).count(),
    ]
    names = ["currency and revenue trim", "ticket trim", "duplicate orders"]
    return OrderLoadReport([(n, counts[i], counts[i + 1]) for i, n in enumerate(names)])


def order_cleaning_audit(orders: DataFrame, limits: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows removed by each step of ``prepare_orders``, as a count and a percent of the rows before it.

    ``limits`` and ``cleaned`` are what the cleaning wrote, so one pass over the raw orders,
    which flags the steps that each order passes, is all that is left to do.
    """
    flagged = join_on_keys(orders.select("currency_code", "revenue", "tickets_count"), F.broadcast(limits), ["currency_code"], "left")
    revenue_ok = F.col("revenue") <= F.col("revenue_limit")
    tickets_ok = revenue_ok & (F.col("tickets_count") <= F.col("tickets_limit"))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(revenue_ok).alias("revenue_kept"), F.count_if(tickets_ok).alias("tickets_kept")
    )
    counts = join_on_keys(counts, cleaned.agg(F.count(F.lit(1)).alias("unique_kept")), [])
    steps = [
        ("currency and revenue trim", "raw", "revenue_kept"),
        ("ticket trim", "revenue_kept", "tickets_kept"),
        ("duplicate orders", "tickets_kept", "unique_kept"),
    ]
    long = counts.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(name).alias("step"), F.col(b).alias("rows_before"), F.col(a).alias("rows_after")) for name, b, a in steps]
            )
        )
    )
    removed = F.col("rows_before") - F.col("rows_after")
    return long.select(
        "step", "rows_before", "rows_after", removed.alias("removed"),
        F.try_divide(removed * 100.0, F.col("rows_before")).alias("removed_pct"),
    )


def convert_order_currency(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order's revenue in roubles at its own date's rate; ``rate_found`` for tenge orders."""
    out = convert_currency(
        orders.select("order_id", "currency_code", "revenue", "created_dt_msk"), rates, "revenue", "currency_code",
        "created_dt_msk", "revenue_rub", rate_currency=FOREIGN_CURRENCY, found_col="rate_found",
    )
    return out.select("order_id", "currency_code", "revenue", "revenue_rub", "rate_found")


def order_duplicate_audit(orders: DataFrame) -> DataFrame:
    """Groups of orders equal in every column but the order id (NULL equal to NULL)."""
    keys = [c for c in ORDER_COLUMNS if c != "order_id"]
    groups = orders.groupBy(*keys).agg(F.min("order_id").alias("first_order_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "first_order_id", "user_id", "created_ts_msk", "event_id", "revenue", "copies"
    )


def monthly_order_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users"), F.sum("revenue_rub").alias("revenue_rub")
    )


def seasonal_mix(cleaned: DataFrame) -> DataFrame:
    """Summer and autumn share of each event type, device and age limit."""
    seasonal = cleaned.where(F.col("season").isNotNull())
    long = seasonal.select(
        "season",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                    for d in ["event_type_main", "device_type_canonical", "age_limit"]
                ]
            )
        ),
    )
    counts = long.groupBy("dimension", "value").agg(
        F.count_if(F.col("season") == SUMMER).alias("__s"), F.count_if(F.col("season") == AUTUMN).alias("__a")
    )
    totals = seasonal.agg(
        F.count_if(F.col("season") == SUMMER).alias("__ts"), F.count_if(F.col("season") == AUTUMN).alias("__ta")
    )
    out = join_on_keys(counts, totals, [])
    return out.select(
        "dimension",
        "value",
        F.when(F.col("__s") > 0, F.col("__s") / F.col("__ts")).alias("summer_share"),
        F.when(F.col("__a") > 0, F.col("__a") / F.col("__ta")).alias("autumn_share"),
    )


def ticket_price_change(cleaned: DataFrame) -> DataFrame:
    """Percent change of mean revenue per ticket from summer to autumn, per event type."""
    seasonal = cleaned.where(F.col("season").isNotNull())
    change = period_change(seasonal, "event_type_main", "season", "one_ticket_revenue_rub", SUMMER, AUTUMN)
    return change.withColumnsRenamed({"base_mean": "summer_mean", "next_mean": "autumn_mean"})


def _autumn(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("season") == AUTUMN)


def daily_kpis(cleaned: DataFrame) -> DataFrame:
    """Autumn orders, active users, orders per user and revenue per order, per day."""
    out = _autumn(cleaned).groupBy("created_dt_msk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.avg("revenue_rub").alias("revenue_per_order"),
    )
    return out.select("created_dt_msk", "orders", "users", (F.col("orders") / F.col("users")).alias("orders_per_user"), "revenue_per_order")


def weekday_kpis(cleaned: DataFrame) -> DataFrame:
    """Autumn order activity per day of week (Monday 0) with a weekend flag."""
    out = _autumn(cleaned).groupBy(date_weekday("created_dt_msk").alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    day = F.date_add(F.lit("2024-01-01").cast("date"), F.col("weekday"))  # 2024-01-01 was a Monday
    return out.select(
        F.col("weekday").cast("int").alias("weekday"),
        date_weekday_name(day).alias("weekday_name"),
        "orders",
        "users",
        "revenue_rub",
        (F.col("orders") / F.col("users")).alias("orders_per_user"),
        (F.col("revenue_rub") / F.col("users")).alias("revenue_per_user"),
        is_weekend(day).alias("is_weekend"),
    )


def _leader_metrics(autumn: DataFrame, key: str) -> DataFrame:
    """Events, orders, users and revenue per value of ``key``.

    Orders shrink to one row a user before they move, events to bitmaps of their numbers.
    """
    users = autumn.groupBy(key, "user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue_rub").alias("revenue_rub"))
    figures = users.groupBy(key).agg(F.sum("orders").alias("orders"), F.count("user_id").alias("users"), F.sum("revenue_rub").alias("revenue_rub"))
    events = count_distinct_ids(autumn, [key], "event_id", "events")
    return join_on_keys(events, figures, [key]).select(key, "events", "orders", "users", "revenue_rub")


def _leader_totals(autumn: DataFrame) -> DataFrame:
    return autumn.agg(
        F.count_distinct("event_id").alias("__events"),
        F.count(F.lit(1)).alias("__orders"),
        F.sum("revenue_rub").alias("__revenue"),
    )


def region_leaderboard(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` regions by distinct autumn events with their shares, plus one row for all other regions."""
    autumn = _autumn(cleaned)
    top = _leader_metrics(autumn, "region_name").orderBy(F.col("events").desc(), F.col("region_name")).limit(k)
    totals = _leader_totals(autumn)
    sums = top.agg(F.sum("events").alias("__te"), F.sum("orders").alias("__to"), F.sum("revenue_rub").alias("__tr"))
    other = join_on_keys(totals, sums, []).select(
        F.lit("other").alias("region_name"),
        (F.col("__events") - F.coalesce(F.col("__te"), F.lit(0))).alias("events"),
        (F.col("__orders") - F.coalesce(F.col("__to"), F.lit(0))).alias("orders"),
        F.lit(None).cast("long").alias("users"),
        (F.col("__revenue") - F.coalesce(F.col("__tr"), F.lit(0.0))).alias("revenue_rub"),
    )
    rows = top.unionByName(other)
    out = join_on_keys(rows, totals, [])
    return out.select(
        "region_name", "events", "orders", "users", "revenue_rub",
        ratio("events", "__events").alias("events_share"),
        ratio("revenue_rub", "__revenue").alias("revenue_share"),
    )


def partner_leaderboard(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` ticket partners by distinct autumn events, with orders, users, revenue and shares."""
    autumn = _autumn(cleaned)
    top = _leader_metrics(autumn, "service_name").orderBy(F.col("events").desc(), F.col("service_name")).limit(k)
    out = join_on_keys(top, _leader_totals(autumn), [])
    return out.select(
        "service_name", "events", "orders", "users", "revenue_rub",
        ratio("orders", "__orders").alias("orders_share"),
        ratio("revenue_rub", "__revenue").alias("revenue_share"),
    )


def ticket_dashboard_cube(cleaned: DataFrame) -> DataFrame:
    """Orders, users and revenue for every choice of month, region, event type and device, all of them included.

    A dimension that a row does not look at is NULL. Orders shrink to one row for each user
    and finest combination first; only those rows are copied for the 16 choices, and users
    are counted as rows, so no set of users is ever held.
    """
    figures = {"orders": F.sum("orders"), "revenue_rub": F.sum("revenue_rub"), "__priced": F.sum("__priced")}
    added = [column.alias(name) for name, column in figures.items()]
    finest = cleaned.groupBy(*CUBE_DIMENSIONS, "user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue_rub").alias("revenue_rub"), F.count("revenue_rub").alias("__priced")
    )
    choices = [[*chosen, "user_id"] for n in range(len(CUBE_DIMENSIONS) + 1) for chosen in combinations(CUBE_DIMENSIONS, n)]
    users = finest.groupingSets(choices, *CUBE_DIMENSIONS, "user_id").agg(F.grouping_id().alias("__choice"), *added)
    cube = users.groupBy("__choice", *CUBE_DIMENSIONS).agg(*added, F.count("user_id").alias("users"))
    return cube.select(
        *CUBE_DIMENSIONS, "orders", "users", "revenue_rub", F.try_divide("revenue_rub", "__priced").alias("revenue_per_order")
    )


def device_hypotheses(cleaned: DataFrame, clean: bool = True) -> DataFrame:
    """Mann-Whitney tests that mobile users order more often and wait longer between orders.

    Among autumn users with more than one order, users who ordered on both
    devices are removed; then per user order counts, and per order the days
    since the previous order, are compared (one-sided, mobile greater).
    ``clean=False`` keeps the users seen on both devices.
    """
    autumn = _autumn(cleaned).select("user_id", "device_type_canonical", "days_since_prev")
    per_user = autumn.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.min("device_type_canonical") == F.max("device_type_canonical")).alias("__one_device"),
        F.first("device_type_canonical").alias("device"),
    ).where(F.col("orders") > 1)
    if clean:
        per_user = per_user.where("__one_device")
    per_user = cut_lineage(per_user.select("user_id", "device", "orders"))  # read by both tests
    users = per_user.select("user_id", "device", F.col("orders").cast("double").alias("value"))
    gaps = autumn.join(per_user.select("user_id"), on="user_id", how="left_semi").where(
        F.col("days_since_prev").isNotNull()
    ).select("user_id", F.col("device_type_canonical").alias("device"), F.col("days_since_prev").alias("value"))
    tests = (
        users.select(F.lit("orders_per_user").alias("hypothesis"), "device", "value")
        .unionByName(gaps.select(F.lit("days_between_orders").alias("hypothesis"), "device", "value"))
    )
    res = mann_whitney_u(tests, "value", "device", "mobile", "desktop", "greater", by=["hypothesis"])
    # both hypotheses are reported, also without any matching order
    names = F.explode(F.array(F.lit("orders_per_user"), F.lit("days_between_orders"))).alias("hypothesis")
    res = cleaned.sparkSession.range(1).select(names).join(res, "hypothesis", "left")
    size = lambda c: F.coalesce(c, F.lit(0))
    return res.select("hypothesis", size("n_a").alias("n_mobile"), size("n_b").alias("n_desktop"), "u_stat", "p_value", "reject")


def unmatched_event_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders whose event is missing from the catalog."""
    return orders.join(events.select("event_id"), on="event_id", how="left_anti").select(
        "order_id", "event_id", "user_id", "created_dt_msk", "revenue"
    )


def revenue_box_stats(orders: DataFrame) -> DataFrame:
    """Box-plot figures of raw order revenue per currency."""
    out = boxplot_stats(orders.select("currency_code", "revenue"), "revenue", ["currency_code"])
    return out.select("currency_code", "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def revenue_histogram(orders: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of rouble order revenue."""
    return histogram(orders.where(F.col("currency_code") == "rub").select("revenue"), "revenue", bins)


def repeat_buyer_orders(orders: DataFrame) -> DataFrame:
    """Orders of users with at least two orders, with the user's order count."""
    repeated = filter_repeat_entities(orders.select("order_id", "user_id"), "user_id", 2, "user_orders")
    return repeated.select("order_id", "user_id", "user_orders")


def busiest_user_orders(orders: DataFrame) -> DataFrame:
    """All orders of the user with the most orders (smallest user id on ties)."""
    top = arg_extreme(orders, "user_id", F.count(F.lit(1)))
    return orders.join(F.broadcast(top), on="user_id", how="left_semi").select("order_id", "user_id", "created_ts_msk", "revenue")


def sample_orders_per_type(orders: DataFrame, events: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``n`` reproducibly random orders per event type for manual review."""
    joined = orders.select("order_id", "event_id").join(
        broadcast_if_small(events.select("event_id", "event_type_main")), on="event_id", how="left"
    )
    joined = joined.withColumn("event_type_main", F.coalesce(F.col("event_type_main"), F.lit("unknown")))
    return sample_per_group(joined, ["event_type_main"], n, "order_id", seed).select("event_type_main", "order_id")


def order_value_counts(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count and percent of all joined rows for each value of key categorical order columns."""
    joined = orders.join(broadcast_if_small(events.select("event_id", "event_type_main", "region_name")), on="event_id", how="left")
    cols = ["cinema_circuit", "age_limit", "currency_code", "device_type_canonical", "event_type_main", "region_name"]
    return value_counts(joined, cols, denominator="all", digits=2)


def order_numeric_profile(orders: DataFrame) -> DataFrame:
    """Count, mean, std, min, quartiles and max of revenue, tickets and gap days per currency."""
    return describe_numeric(orders, ["revenue", "tickets_count", "days_since_prev"], ["currency_code"])


def event_label_variants(events: DataFrame) -> DataFrame:
    """Region and city names that differ only by case or spacing."""
    long = events.select(
        F.inline(
            F.array(
                F.struct(F.lit("region_name").alias("column_name"), F.col("region_name").alias("raw")),
                F.struct(F.lit("city_name").alias("column_name"), F.col("city_name").alias("raw")),
            )
        )
    ).where(F.col("raw").isNotNull())
    long = long.withColumn("normalized", F.lower(str_collapse_spaces("raw")))
    return long.groupBy("column_name", "normalized").agg(
        F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("events")
    ).where(F.col("spellings") > 1)


def _raw(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "ticket_orders"),
        read_table(spark, base_dir, "event_catalog"),
        read_table(spark, base_dir, "currency_rates"),
    )


def _limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The limits of the order cleaning, written once per application."""
    return shared_stage(spark, "order_limits", table_paths(base_dir, "ticket_orders"), lambda: order_limits(read_table(spark, base_dir, "ticket_orders")))


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned orders, written once per application: every report reads them, several times."""
    return shared_stage(spark, "cleaned_orders", table_paths(base_dir, "ticket_orders", "event_catalog", "currency_rates"), lambda: order_stages(*_raw(spark, base_dir), _limits(spark, base_dir)).cleaned)


def prepare_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the warehouse table ``ticket_orders`` with the cleaned orders and return it."""
    return publish(_cleaned(spark, base_dir), "ticket_orders")


def order_cleaning_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_cleaning_audit(read_table(spark, base_dir, "ticket_orders"), _limits(spark, base_dir), _cleaned(spark, base_dir))


def convert_order_currency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert_order_currency(read_table(spark, base_dir, "ticket_orders"), read_table(spark, base_dir, "currency_rates"))


def order_duplicate_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_duplicate_audit(read_table(spark, base_dir, "ticket_orders"))


def monthly_order_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_order_counts(_cleaned(spark, base_dir))


def seasonal_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_mix(_cleaned(spark, base_dir))


def ticket_price_change_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_price_change(_cleaned(spark, base_dir))


def daily_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_kpis(_cleaned(spark, base_dir))


def weekday_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_kpis(_cleaned(spark, base_dir))


def region_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_leaderboard(_cleaned(spark, base_dir))


def partner_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return partner_leaderboard(_cleaned(spark, base_dir))


def ticket_dashboard_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the warehouse table ``ticket_dashboard`` and return it."""
    return publish(ticket_dashboard_cube(_cleaned(spark, base_dir)), "ticket_dashboard")


def device_hypotheses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return device_hypotheses(_cleaned(spark, base_dir))


def unmatched_event_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_event_orders(read_table(spark, base_dir, "ticket_orders"), read_table(spark, base_dir, "event_catalog"))


def revenue_box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_box_stats(read_table(spark, base_dir, "ticket_orders"))


def revenue_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_histogram(read_table(spark, base_dir, "ticket_orders"))


def repeat_buyer_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_buyer_orders(read_table(spark, base_dir, "ticket_orders"))


def busiest_user_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return busiest_user_orders(read_table(spark, base_dir, "ticket_orders"))


def sample_orders_per_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_orders_per_type(read_table(spark, base_dir, "ticket_orders"), read_table(spark, base_dir, "event_catalog"))


def order_value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_value_counts(read_table(spark, base_dir, "ticket_orders"), read_table(spark, base_dir, "event_catalog"))


def order_numeric_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_numeric_profile(read_table(spark, base_dir, "ticket_orders"))


def event_label_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_label_variants(read_table(spark, base_dir, "event_catalog"))


# Reference SQL (DuckDB) for the ticket reports. The cleaned orders first:
_CLEAN_SQL = """
SELECT * EXCLUDE (rn, curs, nominal, data, cdx),
       revenue_rub / nullif(tickets_count, 0) AS one_ticket_revenue_rub,
       CAST(month(created_dt_msk) AS INTEGER) AS month,
       CASE WHEN month(created_dt_msk) IN (6, 7, 8) THEN 'лето'
            WHEN month(created_dt_msk) IN (9, 10) THEN 'осень' END AS season
FROM (
    SELECT d.*, CASE WHEN d.currency_code = 'kzt' THEN d.revenue * c.curs / c.nominal ELSE d.revenue END AS revenue_rub,
           c.curs, c.nominal, c.data, c.cdx
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit, currency_code,
                         device_type_canonical, revenue, service_name, tickets_count, total, days_since_prev
            ORDER BY order_id) AS rn
        FROM (
            SELECT r.* FROM (
                SELECT j.* FROM (
                    SELECT o.order_id, o.user_id, o.created_dt_msk, o.created_ts_msk, o.event_id,
                           lower(o.cinema_circuit) AS cinema_circuit, o.age_limit, o.currency_code,
                           o.device_type_canonical, o.revenue, lower(o.service_name) AS service_name, o.tickets_count,
                           o.total, o.days_since_prev,
                           coalesce(e.event_name, 'unknown') AS event_name,
                           coalesce(e.event_type_description, 'unknown') AS event_type_description,
                           coalesce(e.event_type_main, 'unknown') AS event_type_main,
                           coalesce(e.organizers, 'unknown') AS organizers,
                           lower(coalesce(e.region_name, 'unknown')) AS region_name,
                           lower(coalesce(e.city_name, 'unknown')) AS city_name,
                           coalesce(e.city_id, -1) AS city_id, coalesce(e.venue_id, -1) AS venue_id,
                           coalesce(e.venue_name, 'unknown') AS venue_name,
                           coalesce(e.venue_address, 'unknown') AS venue_address
                    FROM ticket_orders o LEFT JOIN event_catalog e ON e.event_id = o.event_id
                    WHERE o.currency_code IN ('rub', 'kzt')
                ) j
                JOIN (SELECT currency_code, quantile_cont(revenue, 0.99) AS lim FROM ticket_orders
                      WHERE currency_code IN ('rub', 'kzt') GROUP BY 1) q ON q.currency_code = j.currency_code
                WHERE j.revenue <= q.lim
            ) r,
            (SELECT quantile_cont(o.tickets_count, 0.99) AS lim FROM ticket_orders o
             JOIN (SELECT currency_code, quantile_cont(revenue, 0.99) AS lim FROM ticket_orders
                   WHERE currency_code IN ('rub', 'kzt') GROUP BY 1) q2
             ON q2.currency_code = o.currency_code WHERE o.revenue <= q2.lim) t
            WHERE r.tickets_count <= t.lim
        )
    ) d
    LEFT JOIN currency_rates c ON c.cdx = 'kzt' AND d.currency_code = 'kzt' AND c.data = d.created_dt_msk
    WHERE d.rn = 1
)
"""

PREPARE_ORDERS_SQL = _CLEAN_SQL

CONVERT_ORDER_CURRENCY_SQL = """
SELECT o.order_id, o.currency_code, o.revenue,
       CASE WHEN o.currency_code = 'kzt' THEN o.revenue * c.curs / c.nominal ELSE o.revenue END AS revenue_rub,
       CASE WHEN o.currency_code = 'kzt' THEN c.data IS NOT NULL END AS rate_found
FROM ticket_orders o LEFT JOIN currency_rates c ON c.cdx = 'kzt' AND o.currency_code = 'kzt' AND c.data = o.created_dt_msk
"""

ORDER_DUPLICATE_AUDIT_SQL = """
SELECT min(order_id) AS first_order_id, user_id, created_ts_msk, event_id, revenue, count(*) AS copies
FROM ticket_orders
GROUP BY user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit, currency_code,
         device_type_canonical, revenue, service_name, tickets_count, total, days_since_prev
HAVING count(*) > 1
"""

MONTHLY_ORDER_COUNTS_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT month, count(*) AS orders, count(DISTINCT user_id) AS users, sum(revenue_rub) AS revenue_rub FROM c GROUP BY month
"""

SEASONAL_MIX_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_SQL}) WHERE season IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE season = 'лето') AS ts, count(*) FILTER (WHERE season = 'осень') AS ta FROM c),
l AS (
    SELECT 'event_type_main' AS dimension, event_type_main AS value, season FROM c
    UNION ALL SELECT 'device_type_canonical', device_type_canonical, season FROM c
    UNION ALL SELECT 'age_limit', CAST(age_limit AS VARCHAR), season FROM c
),
n AS (SELECT dimension, value, count(*) FILTER (WHERE season = 'лето') AS s,
             count(*) FILTER (WHERE season = 'осень') AS a FROM l GROUP BY 1, 2)
SELECT dimension, value, CASE WHEN s > 0 THEN s / ts END AS summer_share, CASE WHEN a > 0 THEN a / ta END AS autumn_share
FROM n, t
"""

TICKET_PRICE_CHANGE_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_SQL}) WHERE season IS NOT NULL),
m AS (SELECT event_type_main, avg(one_ticket_revenue_rub) FILTER (WHERE season = 'лето') AS summer_mean,
             avg(one_ticket_revenue_rub) FILTER (WHERE season = 'осень') AS autumn_mean FROM c GROUP BY 1)
SELECT *, (autumn_mean / nullif(summer_mean, 0) - 1) * 100 AS change_pct FROM m
"""

DAILY_KPIS_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_SQL}) WHERE season = 'осень')
SELECT created_dt_msk, count(*) AS orders, count(DISTINCT user_id) AS users,
       count(*) / count(DISTINCT user_id) AS orders_per_user, avg(revenue_rub) AS revenue_per_order
FROM c GROUP BY created_dt_msk
"""

WEEKDAY_KPIS_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_SQL}) WHERE season = 'осень')
SELECT CAST(isodow(created_dt_msk) - 1 AS INTEGER) AS weekday, any_value(dayname(created_dt_msk)) AS weekday_name,
       count(*) AS orders, count(DISTINCT user_id) AS users, sum(revenue_rub) AS revenue_rub,
       count(*) / count(DISTINCT user_id) AS orders_per_user, sum(revenue_rub) / count(DISTINCT user_id) AS revenue_per_user,
       isodow(created_dt_msk) >= 6 AS is_weekend
FROM c GROUP BY isodow(created_dt_msk)
"""

REGION_LEADERBOARD_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_SQL}) WHERE season = 'осень'),
t AS (SELECT count(DISTINCT event_id) AS te, count(*) AS t_orders, sum(revenue_rub) AS tr FROM c),
g AS (SELECT region_name, count(DISTINCT event_id) AS events, count(*) AS orders, count(DISTINCT user_id) AS users,
             sum(revenue_rub) AS revenue_rub FROM c GROUP BY 1 ORDER BY events DESC, region_name LIMIT 5),
rows AS (
    SELECT * FROM g
    UNION ALL
    SELECT 'other', t.te - (SELECT sum(events) FROM g), t.t_orders - (SELECT sum(orders) FROM g), NULL,
           t.tr - (SELECT sum(revenue_rub) FROM g) FROM t
)
SELECT rows.*, events / te AS events_share, revenue_rub / tr AS revenue_share FROM rows, t
"""

PARTNER_LEADERBOARD_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN_SQL}) WHERE season = 'осень'),
t AS (SELECT count(*) AS t_orders, sum(revenue_rub) AS tr FROM c),
g AS (SELECT service_name, count(DISTINCT event_id) AS events, count(*) AS orders, count(DISTINCT user_id) AS users,
             sum(revenue_rub) AS revenue_rub FROM c GROUP BY 1 ORDER BY events DESC, service_name LIMIT 5)
SELECT g.*, orders / t_orders AS orders_share, revenue_rub / tr AS revenue_share FROM g, t
"""

UNMATCHED_EVENT_ORDERS_SQL = """
SELECT order_id, event_id, user_id, created_dt_msk, revenue FROM ticket_orders o
WHERE NOT EXISTS (SELECT 1 FROM event_catalog e WHERE e.event_id = o.event_id)
"""

REVENUE_BOX_STATS_SQL = """
WITH q AS (SELECT currency_code, count(*) AS rows, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
                  quantile_cont(revenue, 0.75) AS q3 FROM ticket_orders GROUP BY 1)
SELECT q.currency_code, q.rows, q.q1, q.median, q.q3,
       min(o.revenue) FILTER (WHERE o.revenue >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(o.revenue) FILTER (WHERE o.revenue <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE o.revenue < q.q1 - 1.5 * (q.q3 - q.q1) OR o.revenue > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM ticket_orders o JOIN q ON q.currency_code = o.currency_code
GROUP BY q.currency_code, q.rows, q.q1, q.median, q.q3
"""

REVENUE_HISTOGRAM_SQL = """
WITH r AS (SELECT revenue FROM ticket_orders WHERE currency_code = 'rub'),
m AS (SELECT min(revenue) AS lo, max(revenue) AS hi FROM r),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((revenue - lo) / ((hi - lo) / 50.0)) AS INTEGER) + 1, 50) END AS bin
      FROM r, m),
n AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, m.lo, m.hi, coalesce(n.rows, 0) AS rows
FROM (SELECT range AS bin FROM range(1, 51)) g CROSS JOIN m LEFT JOIN n ON n.bin = g.bin
"""

REPEAT_BUYER_ORDERS_SQL = """
SELECT order_id, user_id, count(*) OVER (PARTITION BY user_id) AS user_orders FROM ticket_orders
QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
"""

BUSIEST_USER_ORDERS_SQL = """
WITH top AS (SELECT user_id FROM ticket_orders GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT order_id, user_id, created_ts_msk, revenue FROM ticket_orders WHERE user_id IN (SELECT user_id FROM top)
"""

ORDER_VALUE_COUNTS_SQL = """
WITH j AS (SELECT o.*, e.event_type_main, e.region_name FROM ticket_orders o LEFT JOIN event_catalog e ON e.event_id = o.event_id),
l AS (
    SELECT 'cinema_circuit' AS column_name, cinema_circuit AS value FROM j
    UNION ALL SELECT 'age_limit', CAST(age_limit AS VARCHAR) FROM j
    UNION ALL SELECT 'currency_code', currency_code FROM j
    UNION ALL SELECT 'device_type_canonical', device_type_canonical FROM j
    UNION ALL SELECT 'event_type_main', event_type_main FROM j
    UNION ALL SELECT 'region_name', region_name FROM j
)
SELECT column_name, value, count(*) AS rows, round(count(*) * 100.0 / (SELECT count(*) FROM j), 2) AS percent
FROM l WHERE value IS NOT NULL GROUP BY 1, 2
"""

ORDER_NUMERIC_PROFILE_SQL = """
WITH l AS (
    SELECT currency_code, 'revenue' AS column_name, revenue AS value FROM ticket_orders
    UNION ALL SELECT currency_code, 'tickets_count', CAST(tickets_count AS DOUBLE) FROM ticket_orders
    UNION ALL SELECT currency_code, 'days_since_prev', days_since_prev FROM ticket_orders
)
SELECT currency_code, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM l GROUP BY 1, 2
"""

EVENT_LABEL_VARIANTS_SQL = """
WITH l AS (
    SELECT 'region_name' AS column_name, region_name AS raw FROM event_catalog
    UNION ALL SELECT 'city_name', city_name FROM event_catalog
)
SELECT column_name, lower(trim(regexp_replace(raw, '\\s+', ' ', 'g'))) AS normalized, count(DISTINCT raw) AS spellings,
       count(*) AS events
FROM l WHERE raw IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT raw) > 1
"""

TICKET_DASHBOARD_CUBE_SQL = f"""
SELECT month, region_name, event_type_main, device_type_canonical, count(*) AS orders, count(DISTINCT user_id) AS users,
       sum(revenue_rub) AS revenue_rub, avg(revenue_rub) AS revenue_per_order
FROM ({_CLEAN_SQL}) GROUP BY CUBE (month, region_name, event_type_main, device_type_canonical)
"""
