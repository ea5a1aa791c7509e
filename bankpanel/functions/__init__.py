"""Column expressions shared by the operators."""

from bankpanel.functions.columns import (
    calendar_day,
    clip_upper,
    display_label,
    is_finite,
    nan_to_null,
    normalize_code,
    parse_report_date,
    passes_above,
    passes_at_least,
    ratio,
)

__all__ = [
    "calendar_day",
    "clip_upper",
    "display_label",
    "is_finite",
    "nan_to_null",
    "normalize_code",
    "parse_report_date",
    "passes_above",
    "passes_at_least",
    "ratio",
]
