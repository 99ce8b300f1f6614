"""Explicit schemas of the raw input tables.

Jobs read with these schemas instead of inferring, so a file with a drifted type
fails at the scan instead of deep inside a report, and Spark skips the
footer-merging pass. Timestamps are read as ``timestamp``; the files store them
without a zone and the jobs run with a UTC session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DT, _TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKET_ORDERS = _schema(
    ("order_id", _L), ("user_id", _S), ("created_dt_msk", _DT), ("created_ts_msk", _TS), ("event_id", _L),
    ("cinema_circuit", _S), ("age_limit", _I), ("currency_code", _S), ("device_type_canonical", _S),
    ("revenue", _D), ("service_name", _S), ("tickets_count", _I), ("total", _D), ("days_since_prev", _D),
)

EVENT_CATALOG = _schema(
    ("event_id", _L), ("event_name", _S), ("event_type_description", _S), ("event_type_main", _S),
    ("organizers", _S), ("region_name", _S), ("city_name", _S), ("city_id", _L), ("venue_id", _L),
    ("venue_name", _S), ("venue_address", _S),
)

CURRENCY_RATES = _schema(("data", _DT), ("nominal", _I), ("curs", _D), ("cdx", _S))

TEST_PARTICIPANTS = _schema(("user_id", _S), ("group", _S), ("ab_test", _S), ("device", _S))

TEST_ACTIONS = _schema(("user_id", _S), ("event_dt", _TS), ("event_name", _S), ("details", _S))

FEED_SESSIONS = _schema(
    ("user_id", _S), ("session_id", _S), ("session_date", _DT), ("session_start_ts", _TS), ("install_date", _DT),
    ("session_number", _I), ("registration_flag", _I), ("page_counter", _I), ("region", _S), ("device", _S),
    ("test_group", _S),
)

FLAT_LISTINGS = _schema(
    ("id", _L), ("city_id", _S), ("city", _S), ("type_id", _S), ("total_area", _D), ("rooms", _I),
    ("balcony", _I), ("ceiling_height", _D), ("floor", _I), ("is_apartment", _I), ("first_day_exposition", _DT),
    ("days_exposition", _D), ("last_price", _D),
)

PLAYER_ACCOUNTS = _schema(("id", _S), ("payer", _I), ("race_id", _S), ("race", _S))

PLAYER_PURCHASES = _schema(
    ("transaction_id", _S), ("id", _S), ("item_code", _I), ("game_items", _S), ("amount", _D), ("date", _DT),
)

VENUES = _schema(
    ("id", _S), ("name", _S), ("address", _S), ("district", _S), ("category", _S), ("hours", _S),
    ("rating", _D), ("chain", _I), ("seats", _D), ("price", _S), ("avg_bill", _S), ("middle_avg_bill", _D),
    ("middle_coffee_cup", _D),
)

COMPANY_ROUNDS = _schema(
    ("company_id", _L), ("name", _S), ("category_code", _S), ("status", _S), ("founded_at", _DT),
    ("closed_at", _DT), ("domain", _S), ("network_username", _S), ("country_code", _S),
    ("investment_rounds", _I), ("funding_rounds", _I), ("funding_total", _D), ("milestones", _I),
    ("funding_round_id", _L), ("round_company_id", _L), ("funded_at", _DT), ("funding_round_type", _S),
    ("raised_amount", _D), ("pre_money_valuation", _D), ("participants", _I), ("is_first_round", _I),
    ("is_last_round", _I),
)

ACQUISITIONS = _schema(
    ("id", _L), ("acquiring_company_id", _L), ("acquired_company_id", _L), ("term_code", _S),
    ("price_amount", _L), ("acquired_at", _DT),
)

PEOPLE = _schema(("id", _L), ("first_name", _S), ("last_name", _S), ("company_id", _L), ("network_username", _S))

EDUCATION = _schema(
    ("id", _L), ("person_id", _L), ("institution", _S), ("graduated_at", _DT), ("object_id", _L), ("degree_type", _S),
    ("subject", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "ticket_orders": TICKET_ORDERS,
    "event_catalog": EVENT_CATALOG,
    "currency_rates": CURRENCY_RATES,
    "test_participants": TEST_PARTICIPANTS,
    "test_actions": TEST_ACTIONS,
    "feed_sessions": FEED_SESSIONS,
    "flat_listings": FLAT_LISTINGS,
    "player_accounts": PLAYER_ACCOUNTS,
    "player_purchases": PLAYER_PURCHASES,
    "venues": VENUES,
    "company_rounds": COMPANY_ROUNDS,
    "acquisitions": ACQUISITIONS,
    "people": PEOPLE,
    "education": EDUCATION,
}

# Company columns and round columns of the pre-joined company_rounds table.
COMPANY_COLUMNS = [
    "company_id", "name", "category_code", "status", "founded_at", "closed_at", "domain", "network_username",
    "country_code", "investment_rounds", "funding_rounds", "funding_total", "milestones",
]
ROUND_COLUMNS = [
    "funding_round_id", "round_company_id", "funded_at", "funding_round_type", "raised_amount",
    "pre_money_valuation", "participants", "is_first_round", "is_last_round",
]
