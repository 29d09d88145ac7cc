"""Column builders: each returns a Spark `Column` made of built-in expressions."""

from jobmart.functions.keys import surrogate_key, audit_date, ntz, open_end
from jobmart.functions.money import (
    midpoint,
    net_pay,
    reciprocal_rate,
    round_half_away,
    exact_rounded_mean,
)
from jobmart.functions.parse import (
    int_or_null,
    is_int_text,
    decimal_or_null,
    tristate_flag,
    fits_length,
    cut_trailing_spaces,
    strip_ws,
)
from jobmart.functions.text import (
    matches_like,
    simple_upper,
    split_terms,
    terms_to_or_query,
    contains_ci,
)

__all__ = [
    "surrogate_key",
    "audit_date",
    "ntz",
    "open_end",
    "midpoint",
    "net_pay",
    "reciprocal_rate",
    "round_half_away",
    "exact_rounded_mean",
    "int_or_null",
    "is_int_text",
    "decimal_or_null",
    "tristate_flag",
    "fits_length",
    "cut_trailing_spaces",
    "strip_ws",
    "matches_like",
    "simple_upper",
    "split_terms",
    "terms_to_or_query",
    "contains_ci",
]
