"""Column helpers: normalisation, guarded ratios, calendar parts and keys."""

from ledgerline.functions.columns import (
    MONEY,
    as_double,
    as_of_date,
    canonical_channel,
    cents_to_dollars,
    count_if,
    date_lit,
    fiscal_quarter,
    flag,
    money,
    month_start,
    name_piece,
    norm_label,
    ratio,
    ratio_or_zero,
    round_double,
    safe_divide,
    sum_if,
    surrogate_key,
    utc_midnight,
    week_start,
)

__all__ = [
    "MONEY",
    "as_double",
    "as_of_date",
    "canonical_channel",
    "cents_to_dollars",
    "count_if",
    "date_lit",
    "fiscal_quarter",
    "flag",
    "money",
    "month_start",
    "name_piece",
    "norm_label",
    "ratio",
    "ratio_or_zero",
    "round_double",
    "safe_divide",
    "sum_if",
    "surrogate_key",
    "utc_midnight",
    "week_start",
]
