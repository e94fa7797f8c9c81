"""Reusable column expressions: lenient typing, rounding and display text."""

from procurelens.functions.numeric import (
    clip,
    exact_mean,
    exact_sum,
    exact_sum_parts,
    ratio,
    round_half_even,
    round_half_up,
    whole_sum,
)
from procurelens.functions.parsing import (
    gstin_is_valid,
    normalize_gstin,
    null_if_missing_token,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    strip_ws,
)

__all__ = [
    "clip", "exact_mean", "exact_sum", "exact_sum_parts", "ratio", "round_half_even", "round_half_up", "whole_sum",
    "gstin_is_valid", "normalize_gstin", "null_if_missing_token", "parse_date", "parse_decimal",
    "parse_double", "parse_int", "strip_ws",
]
