"""Column expressions shared by the operators: text cleaning, month keys, units."""

from basinstar.functions.calendar import (
    add_months_key,
    month_index,
    month_index_to_date,
    month_key,
    month_name,
    parse_year_month,
    year_month_text,
)
from basinstar.functions.text import strip_ws, zero_fill
from basinstar.functions.units import boe_from_raw, null_if_nan

__all__ = [
    "add_months_key",
    "boe_from_raw",
    "month_index",
    "month_index_to_date",
    "month_key",
    "month_name",
    "null_if_nan",
    "parse_year_month",
    "strip_ws",
    "year_month_text",
    "zero_fill",
]
