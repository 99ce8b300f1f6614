"""Projections, type repair, missing values, filters and de-duplication."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import str_normalize_key
from ..session import cut_lineage_counted
from .joins import BROADCAST_MAX_ROWS


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select (and order) ``keep``, drop ``drop``, then rename."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def snake_case_name(name: str) -> str:
    """Lower case with white-space runs as '_'."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Snake-case every column name; a name that clashes gets a ``_2``, ``_3`` ... suffix."""
    names: list[str] = []
    for c in df.columns:
        base = name = snake_case_name(c)
        number = 1
        while name in names:
            number += 1
            name = f"{base}_{number}"
        names.append(name)
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType], safe: bool = True) -> DataFrame:
    """Cast columns; with ``safe`` a value that does not fit becomes NULL instead of failing.

    A float cast to an integer type truncates toward zero.
    """
    return df.withColumns({c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in types.items()})


def coerce_numeric(df: DataFrame, cols: Sequence[str], to: str = "double") -> DataFrame:
    """Text to number; junk ('tbd', '') becomes NULL, and so does NaN."""
    out = {}
    for c in cols:
        v = F.col(c).try_cast(to)
        out[c] = F.when(~F.isnan(v), v) if to in ("double", "float") else v
    return df.withColumns(out)


def parse_datetimes(
    df: DataFrame, cols: Sequence[str] | None = None, suffix: str = "_at", fmt: str | None = None
) -> DataFrame:
    """Parse named columns, or every column ending in ``suffix``, as zone-less timestamps."""
    targets = list(cols) if cols is not None else [c for c in df.columns if c.endswith(suffix)]
    parse = (lambda c: F.try_to_timestamp(F.col(c).cast("string"), F.lit(fmt))) if fmt else (
        lambda c: F.col(c).try_cast("timestamp")
    )
    return df.withColumns({c: parse(c) for c in targets})


_INT_TYPES = {8: "tinyint", 16: "smallint", 32: "int"}


def narrow_type_exprs(df: DataFrame, cols: Sequence[str] | None = None, min_int_bits: int = 8) -> DataFrame:
    """One row per numeric column: observed range and the narrowest type that holds it.

    Integers get the first of tinyint, smallint, int, bigint whose signed range
    holds both ends, but none of fewer than ``min_int_bits`` bits; decimals with
    fraction digits, or beyond bigint, keep their type. Floating columns get 'float' when every value survives a
    round trip through 32-bit float, else 'double'. A single aggregation pass
    computes every column's figures.
    """
    fields = [f for f in df.schema.fields if (cols is None or f.name in cols)]
    fields = [f for f in fields if isinstance(f.dataType, T.NumericType)]
    aggs = []
    for f in fields:
        c = F.col(f.name)
        aggs += [F.min(c).cast("double").alias(f"{f.name}__min"), F.max(c).cast("double").alias(f"{f.name}__max")]
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            lossy = F.when(c.isNotNull() & (c.cast("float").cast("double") != c.cast("double")), 1)
            aggs.append(F.count(lossy).alias(f"{f.name}__lossy"))
    wide = df.agg(*aggs)
    rows = []
    for f in fields:
        lo, hi = F.col(f"{f.name}__min"), F.col(f"{f.name}__max")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            narrow = F.when(F.col(f"{f.name}__lossy") == 0, F.lit("float")).otherwise(F.lit("double"))
        elif isinstance(f.dataType, T.DecimalType) and f.dataType.scale > 0:
            narrow = F.lit(f.dataType.simpleString())
        else:
            narrow = F.lit("bigint")
            if isinstance(f.dataType, T.DecimalType):
                narrow = F.when((lo >= -(2.0**63)) & (hi < 2.0**63), narrow).otherwise(F.lit(f.dataType.simpleString()))
            for bits in sorted((b for b in _INT_TYPES if b >= min_int_bits), reverse=True):
                most = 2 ** (bits - 1)
                narrow = F.when((lo >= -most) & (hi < most), F.lit(_INT_TYPES[bits])).otherwise(narrow)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("original_type"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                narrow.alias("narrow_type"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def downcast_numeric(df: DataFrame, cols: Sequence[str] | None = None, min_int_bits: int = 8) -> DataFrame:
    """Cast numeric columns to the narrowest type that holds their observed values.

    Data decides the schema here, so this runs one aggregate job first.
    """
    plan = {r["column_name"]: r["narrow_type"] for r in narrow_type_exprs(df, cols, min_int_bits).collect()}
    return df.withColumns({c: F.col(c).cast(t) for c, t in plan.items()})


def fill_constant(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values per column with a constant ('unknown', -1, 0 ...)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fill_from_column(df: DataFrame, col: str, other: str) -> DataFrame:
    """Fill missing ``col`` from ``other``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.col(other)))


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Placeholder values ('Нет информации', 'tbd' ...) become NULL."""
    return df.withColumns({c: F.when(~F.col(c).isin(list(v)), F.col(c)) for c, v in sentinels.items()})


def recode_values(df: DataFrame, col: str, mapping: Mapping[Any, Any]) -> DataFrame:
    """Replace whole values, keeping the rest."""
    return df.replace(dict(mapping), subset=[col])


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def filter_predicate(df: DataFrame, cond: Column) -> DataFrame:
    return df.filter(cond)


def filter_in_list(df: DataFrame, col: str, values: Sequence[Any]) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def filter_between(df: DataFrame, col: str, lo: Any, hi: Any) -> DataFrame:
    return df.filter(F.col(col).between(lo, hi))


def sample_per_group(df: DataFrame, by: Sequence[str], n: int, key: str, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, group size)`` rows per group, chosen pseudo-randomly but reproducibly.

    Rows are ordered by a hash of (seed, key) inside each group; the same seed
    gives the same rows. To keep one huge group out of a single sort, every row
    first gets a salt bucket, the top ``n`` are found per (group, salt) and only
    those survivors (at most ``n`` x salts per group) are ranked per group.
    """
    salts = 64
    h = F.xxhash64(F.lit(seed), F.col(key))
    scored = df.withColumn("__h", h).withColumn("__salt", F.pmod(F.col("__h"), F.lit(salts)))
    w1 = Window.partitionBy(*by, "__salt").orderBy("__h", key)
    local = scored.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy(*by).orderBy("__h", key)
    return local.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= n).drop("__h", "__salt", "__r")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows (NULL equal to NULL)."""
    return df.distinct()


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """First row per key by ``order_by`` (plain columns, ascending); missing keys compare equal.

    Implemented as a min-by aggregate on a struct rather than a window, so a key
    held by a third of the table is reduced on the map side instead of being
    sorted in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if len(order_by) == 1 and isinstance(order_by[0], str) and others == [order_by[0]]:
        # The row is its key plus the order column itself: a plain min keeps a
        # fixed-width buffer, so Spark hash-aggregates (map-side combine)
        # instead of sorting every row by all the keys. A missing order value
        # sorts first, as in the general path.
        o = F.col(order_by[0])
        first = F.when(F.count_if(o.isNull()) > 0, F.lit(None)).otherwise(F.min(o))
        return df.groupBy(*keys).agg(first.alias(order_by[0])).select(*df.columns)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = df.select(
        *keys,
        F.struct(*[oc.alias(f"__o{i}") for i, oc in enumerate(order_cols)], *[F.col(c) for c in others]).alias("__row"),
    )
    firsts = packed.groupBy(*keys).agg(F.min("__row").alias("__row"))
    return firsts.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def dedup_rare_repeats(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], max_repeated: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """``dedup_keep_first`` for large tables where few rows repeat: all others stay where they are.

    At first only a hash of each row's key moves. A row whose hash is found once has no
    repeat. The rest are compared by their whole keys, so equal hashes of different keys
    do no harm. If more than ``max_repeated`` hashes are found several times, all rows are compared.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*keys))
    counts = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows"))
    repeated, n = cut_lineage_counted(counts.where(F.col("__rows") > 1).select("__hash"))
    if n > max_repeated:
        return dedup_keep_first(df, keys, order_by)
    single = hashed.join(F.broadcast(repeated), "__hash", "left_anti").select(*df.columns)
    several = hashed.join(F.broadcast(repeated), "__hash", "left_semi").select(*df.columns)
    return single.unionByName(dedup_keep_first(several, keys, order_by))


def dedup_normalized(
    df: DataFrame, cols: Sequence[str], order_by: Sequence[Column | str], key_suffix: str = "_key"
) -> DataFrame:
    """Dedup on case- and spacing-insensitive keys of ``cols``, keeping the first by ``order_by``."""
    keyed = df.withColumns({f"{c}{key_suffix}": str_normalize_key(c) for c in cols})
    keys = [f"{c}{key_suffix}" for c in cols]
    return dedup_keep_first(keyed, keys, order_by).drop(*keys)


def split_entities(df: DataFrame, entities: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Split a pre-joined table into de-duplicated entity tables, one per entry."""
    return {name: df.select(*cols).distinct() for name, cols in entities.items()}
