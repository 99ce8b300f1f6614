"""Joins: equi, outer, star, semi/anti, scalar attachment, filtered aggregates, currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quantiles import join_group_table, join_on_keys


BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory size of a row: text, binary and nested values by their length, the rest by width."""
    widths = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4, T.DecimalType: 16}
    parts = []
    for field in df.schema.fields:
        col, dtype = F.col(field.name), field.dataType
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(col)), F.lit(0)))
        else:
            parts.append(F.lit(widths.get(type(dtype), 8)))
    return sum((p.cast("long") for p in parts), F.lit(8).cast("long"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast-hint ``df`` only after checking its size: at most ``max_rows`` rows and ``max_bytes`` bytes.

    Beyond either bound the frame is returned as is and the join shuffles (AQE
    may still pick a broadcast from runtime statistics). The check is one
    aggregate over the dimension table, run before the job's plan is submitted; it measures text by its length, so a
    table of few but wide rows is not broadcast either.
    """
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).collect()[0]
    return F.broadcast(df) if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes else df


def join_inner(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    how: str = "inner",
) -> DataFrame:
    """Equi-join with SQL equality (NULL keys never match); clashing non-key columns get suffixes."""
    right_on = list(right_on or left_on)
    right = right.withColumnsRenamed({r: f"__key_{i}" for i, r in enumerate(right_on)})
    clashes = [c for c in right.columns if c in left.columns]
    left = left.withColumnsRenamed({c: f"{c}{suffixes[0]}" for c in clashes if c not in left_on})
    right = right.withColumnsRenamed({c: f"{c}{suffixes[1]}" for c in clashes})
    right = right.withColumnsRenamed({f"__key_{i}": name for i, name in enumerate(left_on)})
    return left.join(right, on=list(left_on), how=how)


def join_left(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str] | None = None) -> DataFrame:
    """Keep unmatched left rows; filter ``right`` before calling to pre-filter the right side."""
    return join_inner(left, right, left_on, right_on, how="left")


def join_full(left: DataFrame, right: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Full outer join on key names, which keeps one coalesced copy of each key, or on a condition, which keeps both sides' keys."""
    return left.join(right, on=on if isinstance(on, Column) else list(on), how="full")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Chain of ``LEFT JOIN ... USING``. Small dimensions become broadcasts through AQE."""
    out = fact
    for dim, keys in dims:
        out = out.join(dim, on=list(keys), how="left")
    return out


def join_semi(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key is in ``right`` (``IN (subquery)``)."""
    return left.join(right.select(*on), on=list(on), how="left_semi")


def join_anti(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key is not in ``right``; unlike SQL ``NOT IN`` a NULL in ``right`` removes nothing."""
    return left.join(right.select(*on), on=list(on), how="left_anti")


def join_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row, by broadcast."""
    return join_on_keys(df, one_row, [])


def join_group_aggregate(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], where: Column | None = None
) -> DataFrame:
    """Attach a (filtered) per-key aggregate to the detail rows, by an aggregate and a join back.

    A table of up to 100,000 groups is broadcast, so the detail rows stay where they
    are, however uneven the groups. Rows with a missing key get NULL, as in SQL.
    """
    src = df.where(where) if where is not None else df
    agg = src.dropna(subset=list(keys)).groupBy(*keys).agg(*aggs)
    return join_group_table(df, agg, keys, how="left")


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    amount: str,
    currency: str,
    date: str,
    out: str,
    rate_currency: str = "kzt",
    rate_date: str = "data",
    rate: str = "curs",
    nominal: str = "nominal",
    fallback: tuple[float, float] | None = None,
    found_col: str | None = None,
) -> DataFrame:
    """Convert foreign amounts with the rate of their own date: ``amount * rate / nominal``.

    Rows in another currency keep their amount. A foreign row without a
    same-date rate gets NULL, or uses ``fallback`` (rate, nominal) when given.
    The rate table holds one row per date, so it grows with calendar days, not
    with the orders; it is broadcast after a size check.
    """
    r = rates.where(F.col("cdx") == F.lit(rate_currency)).select(
        F.col(rate_date).alias("__rate_date"), F.col(rate).alias("__rate"), F.col(nominal).alias("__nominal")
    )
    joined = df.join(
        broadcast_if_small(r),
        on=(F.col(currency) == F.lit(rate_currency)) & (F.col(date) == F.col("__rate_date")),
        how="left",
    )
    rate_c, nom_c = F.col("__rate"), F.col("__nominal")
    if fallback is not None:
        rate_c = F.coalesce(rate_c, F.lit(fallback[0]))
        nom_c = F.coalesce(nom_c, F.lit(fallback[1]))
    is_foreign = F.col(currency) == F.lit(rate_currency)
    converted = F.when(is_foreign, F.col(amount) * rate_c / nom_c).otherwise(F.col(amount))
    joined = joined.withColumn(out, converted)
    if found_col:
        joined = joined.withColumn(found_col, F.when(is_foreign, F.col("__rate_date").isNotNull()))
    return joined.drop("__rate_date", "__rate", "__nominal")
