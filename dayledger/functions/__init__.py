"""Column expressions shared by the operators: typing, money and rendering."""

from dayledger.functions.money import exact_total, six_places
from dayledger.functions.temporal import (
    INSTANT_PATTERN,
    DAY_PATTERN,
    as_day,
    as_instant,
    parse_day,
    parse_instant,
    render_day,
    render_instant,
    utc_day,
)

__all__ = [
    "DAY_PATTERN",
    "INSTANT_PATTERN",
    "as_day",
    "as_instant",
    "exact_total",
    "parse_day",
    "parse_instant",
    "render_day",
    "render_instant",
    "six_places",
    "utc_day",
]
