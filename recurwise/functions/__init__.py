"""Column expressions shared by the jobs: money, dates, exact rounding, text."""

from recurwise.functions.columns import (
    days_between,
    month_start,
    net_amount,
    ntz_literal,
    parse_iso_date,
    pct_half_up,
    ratio_half_up,
    trimmed_lower,
)

__all__ = [
    "days_between",
    "month_start",
    "net_amount",
    "ntz_literal",
    "parse_iso_date",
    "pct_half_up",
    "ratio_half_up",
    "trimmed_lower",
]
