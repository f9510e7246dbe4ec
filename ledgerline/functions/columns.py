"""Column-level building blocks shared by every job.

Each helper returns a ``Column`` built from ``pyspark.sql.functions`` so that the
expressions stay inside the JVM and whole-stage code generation; none of them is
a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_label(c: str | Column) -> Column:
    """Lower-case and trim a free-text label; null stays null."""
    return F.lower(F.trim(col(c)))


def money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal for a currency amount (casting keeps the stored value)."""
    return col(c).cast(f"decimal({precision},{scale})")


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def ratio(num: str | Column, den: str | Column, scale: int = 4) -> Column:
    """``num / den`` as DOUBLE rounded half away from zero; null when den is 0 or null."""
    d = col(den)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        F.round(as_double(num) / as_double(d), scale)
    )


def ratio_or_zero(num: str | Column, den: str | Column, scale: int = 4) -> Column:
    """Like :func:`ratio` but 0.0 when the denominator is 0 or null (BI "DIVIDE" default)."""
    return F.coalesce(ratio(num, den, scale), F.lit(0.0))


def safe_divide(num: str | Column, den: str | Column, default=0) -> Column:
    """``num / den`` with ``default`` when den is 0 or null; a null numerator stays null."""
    d = col(den)
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(col(num) / d)


def round_double(c: str | Column, scale: int = 4) -> Column:
    return F.round(as_double(c), scale)


def cents_to_dollars(c: str | Column, precision: int = 2) -> Column:
    return F.round(col(c) / F.lit(100.0), precision)


def fiscal_quarter(date_col: str | Column) -> Column:
    """Fiscal quarter label where Q1 runs February to April and Q4 November to January."""
    m = F.month(col(date_col))
    return (
        F.when(m.between(2, 4), "Q1")
        .when(m.between(5, 7), "Q2")
        .when(m.between(8, 10), "Q3")
        .when(m.isNotNull(), "Q4")
    )


def month_start(c: str | Column) -> Column:
    """First day of the month as a DATE (``date_trunc`` would give a TIMESTAMP)."""
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(col(c), "week")


def name_piece(full_name: str | Column, position: int) -> Column:
    """Piece ``position`` (1-based) of a name split at every single space, trimmed.

    The name is not trimmed before splitting, so a leading space yields an empty
    first piece. A missing piece is the empty string; a null name stays null.
    """
    name = col(full_name)
    piece = F.get(F.split(name, " "), position - 1)
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.trim(piece), F.lit(""))
    )


# Canonical acquisition channels, matched in this order on the lower-cased text:
# (substring, canonical value). Anything else, including null and '', is 'unknown'.
CHANNEL_RULES = [
    ("organic", "organic_search"),
    ("paid", "paid_search"),
    ("social", "social_media"),
    ("email", "email"),
    ("referral", "referral"),
]


def canonical_channel(c: str | Column) -> Column:
    text = F.lower(col(c))
    expr = None
    for needle, value in CHANNEL_RULES:
        cond = text.contains(needle)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise("unknown")


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic hashed key over the given columns (nulls get a sentinel)."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def as_of_date(as_of: dt.date | str | None) -> dt.date:
    """Normalise an as-of parameter to a ``datetime.date`` (today when None)."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def utc_midnight(d: dt.date) -> Column:
    """Midnight UTC of a date as a TIMESTAMP literal, independent of the session time zone."""
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))


def flag(cond: Column) -> Column:
    """1/0 integer flag from a predicate; a null predicate counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, 0 on no rows (a BIGINT)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; null when none qualify."""
    return F.sum(F.when(cond, col(value)))
