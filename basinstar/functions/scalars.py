"""One-row aggregates used as columns through uncorrelated scalar subqueries.

A grand total or a calendar bound is attached to other rows with a scalar
subquery, which Spark evaluates once and inlines as a value, instead of a
join of one row against every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_columns(one_row: DataFrame) -> list[Column]:
    """The columns of a one-row DataFrame as values, evaluated once in one subquery."""
    packed = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    return [packed[c].alias(c) for c in one_row.columns]


def scalar_value(one_row: DataFrame) -> Column:
    """The single value of a one-row, one-column DataFrame."""
    return one_row.scalar()
