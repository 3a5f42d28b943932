"""Column expressions shared by the operators."""

from tickerlake.functions.parsing import (
    EVENT_TIME_PATTERN,
    normalize_ticker_col,
    parse_event_time,
    title_case,
)
from tickerlake.functions.rounding import (
    exact_decimal,
    grouped_integer_mean_half_up,
    grouped_mean_half_up,
    mean_half_up,
    window_mean_half_up,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "normalize_ticker_col",
    "parse_event_time",
    "title_case",
    "exact_decimal",
    "grouped_integer_mean_half_up",
    "grouped_mean_half_up",
    "mean_half_up",
    "window_mean_half_up",
]
