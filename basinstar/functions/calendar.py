"""Month arithmetic on first-of-month dates and integer ``YYYYMM`` keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_year_month(col: Column | str) -> Column:
    """``YYYY-MM`` text to the first day of that month; anything else is null."""
    text = _c(col)
    usual = (F.length(text) == 7) & (F.substring(text, 5, 1) == "-")  # a cast is much faster than a pattern
    return F.when(usual, F.concat(text, F.lit("-01")).try_cast("date")).otherwise(F.try_to_date(text, "yyyy-MM"))


def month_key(col: Column | str) -> Column:
    """Integer month key ``year * 100 + month``."""
    d = _c(col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_index(col: Column | str) -> Column:
    """Months since year 0: consecutive months differ by one."""
    d = _c(col)
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def month_index_to_date(col: Column | str) -> Column:
    """Inverse of :func:`month_index`: the first day of that month."""
    i = _c(col)
    return F.make_date(F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"), F.lit(1))


def key_to_month_index(col: Column | str) -> Column:
    """Month index of an integer ``YYYYMM`` key."""
    k = _c(col)
    return (F.floor(k / 100) * 12 + F.pmod(k, F.lit(100)) - 1).cast("int")


def add_months_key(col: Column | str, months: int) -> Column:
    """Shift an integer ``YYYYMM`` key by a number of months."""
    i = key_to_month_index(col) + F.lit(months)
    return (F.floor(i / 12) * 100 + F.pmod(i, F.lit(12)) + 1).cast("int")


def year_month_text(col: Column | str) -> Column:
    """Date to ``YYYY-MM`` text."""
    return F.date_format(_c(col), "yyyy-MM")


def month_name(col: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_c(col), "MMMM")
