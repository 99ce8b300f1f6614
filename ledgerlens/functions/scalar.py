"""Column helpers: text keys, dates, bands, ratios and rounding.

All of them build JVM expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# English weekday names, Monday first (weekday number 0 to 6).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Ticket seasons by month: June to August is summer ('лето'), September and October autumn ('осень').
TICKET_SEASONS = {6: "лето", 7: "лето", 8: "лето", 9: "осень", 10: "осень"}

_WS = r"(?U)\s+"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def str_lower(c: ColumnOrName) -> Column:
    """Unicode lower case."""
    return F.lower(_c(c))


def str_collapse_spaces(c: ColumnOrName) -> Column:
    """Trim every kind of white space (tabs, no-break spaces) and collapse runs to one space."""
    return F.trim(F.regexp_replace(_c(c), _WS, " "))


def str_normalize_key(c: ColumnOrName, sep: str = "_") -> Column:
    """Matching key that ignores case and spacing: lower-cased, trimmed, white-space runs as ``sep``."""
    return F.regexp_replace(str_collapse_spaces(F.lower(_c(c))), " ", sep)


def str_tidy_label(c: ColumnOrName, replacements: Mapping[str, str] | None = None) -> Column:
    """Capitalise only the first letter and lower the rest, then abbreviate substrings."""
    col = _c(c)
    out = F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))
    for old, new in (replacements or {}).items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def format_values(c: ColumnOrName, style: str) -> Column:
    """Display text: ``percent`` (1 place + '%'), ``thousands`` (separators) or ``iso_date``."""
    col = _c(c)
    if style == "percent":
        return F.format_string("%.1f%%", col)
    if style == "thousands":
        return F.format_number(col, 0)
    if style == "iso_date":
        return F.date_format(col, "yyyy-MM-dd")
    raise ValueError(f"unknown style {style!r}")


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """Year, month, calendar date and start of year of a date or timestamp."""
    col = _c(c)
    return {
        "year": F.year(col),
        "month": F.month(col),
        "date": F.to_date(col),
        "year_start": F.trunc(F.to_date(col), "year"),
    }


def date_weekday(c: ColumnOrName) -> Column:
    """Weekday number, Monday 0 to Sunday 6."""
    return F.weekday(_c(c))


def date_weekday_name(c: ColumnOrName) -> Column:
    """English weekday name ('Monday' ...)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(_c(c)) + 1)


def is_weekend(c: ColumnOrName) -> Column:
    return F.weekday(_c(c)) >= 5


def date_month_name(c: ColumnOrName, pad: bool = False) -> Column:
    """English month name; ``pad`` pads to nine characters like SQL ``TO_CHAR(d, 'Month')``."""
    name = F.date_format(_c(c), "MMMM")
    return F.rpad(name, 9, " ") if pad else name


def date_season(c: ColumnOrName, mapping: Mapping[int, str] = TICKET_SEASONS) -> Column:
    """Season label of a date's month; months outside ``mapping`` are NULL."""
    pairs: list[Column] = []
    for month, label in sorted(mapping.items()):
        pairs += [F.lit(month), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), F.month(_c(c)))


def date_add_days(c: ColumnOrName, days: ColumnOrName) -> Column:
    """Date or timestamp plus a nullable, possibly fractional number of days."""
    micros = F.round(_c(days).cast("double") * F.lit(86_400_000_000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, _c(c).cast("timestamp_ntz"))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (negative before the start)."""
    micros = F.unix_micros(_c(end).cast("timestamp")) - F.unix_micros(_c(start).cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def case_when(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """First matching label; ``default`` when none matches."""
    out = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    if out is None:
        return F.lit(default)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def flag_equals(c: ColumnOrName, value: Any) -> Column:
    """Equality that is false, not NULL, for missing input."""
    return _c(c).eqNullSafe(F.lit(value))


def bin_fixed(
    c: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    right: bool = True,
    include_last: bool = False,
) -> Column:
    """Fixed bands: ``(a, b]`` when ``right`` else ``[a, b)``; out of range is NULL.

    ``include_last`` closes the outer end of the last (left-closed) or first
    (right-closed) band.
    """
    col = _c(c)
    branches = []
    n = len(edges) - 1
    for i in range(n):
        lo, hi = edges[i], edges[i + 1]
        if right:
            cond = (col > lo) & (col <= hi)
            if include_last and i == 0:
                cond = (col >= lo) & (col <= hi)
        else:
            cond = (col >= lo) & (col < hi)
            if include_last and i == n - 1:
                cond = (col >= lo) & (col <= hi)
        branches.append((cond, labels[i]))
    return case_when(branches, None)


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def pct_difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """100 * |a - b| / a, NULL when a is 0."""
    return F.try_divide(F.abs(_c(a) - _c(b)) * 100.0, _c(a).cast("double"))


def round_half_up(c: ColumnOrName, scale: int = 0) -> Column:
    """SQL rounding: half away from zero; negative scales round to tens, hundreds ...

    Spark rounds a double on its shortest decimal text, so 1.015 gives 1.02.
    """
    return F.round(_c(c).cast("double"), scale)


def round_half_even(c: ColumnOrName, scale: int = 0) -> Column:
    """pandas/NumPy rounding: scale in binary floating point, round half to even."""
    factor = float(10**scale)
    return F.rint(_c(c) * F.lit(factor)) / F.lit(factor)


def round_value(c: ColumnOrName, scale: int = 0, mode: str = "half_up") -> Column:
    if mode == "half_up":
        return round_half_up(c, scale)
    if mode == "half_even":
        return round_half_even(c, scale)
    if mode == "ceil":
        return F.ceil(_c(c)).cast("long")
    raise ValueError(f"unknown rounding mode {mode!r}")


def nan_to_null(c: ColumnOrName) -> Column:
    col = _c(c)
    return F.when(~F.isnan(col), col)
