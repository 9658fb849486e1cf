"""Column expressions: lenient typing of raw text and calendar labels."""

from ridelake.functions.casting import (
    blank_to_null,
    normalize_base,
    to_double,
    to_int,
    to_text,
    to_timestamp,
)
from ridelake.functions.calendar import (
    add_calendar,
    month_text,
    peak_label,
    season_label,
    weekday_name,
    year_range,
)

__all__ = [
    "add_calendar",
    "blank_to_null",
    "month_text",
    "normalize_base",
    "peak_label",
    "season_label",
    "to_double",
    "to_int",
    "to_text",
    "to_timestamp",
    "weekday_name",
    "year_range",
]
