"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included.

    ``trim`` only removes blanks, so a regular expression is used instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def zero_fill(col: Column | str, width: int) -> Column:
    """Left-pad with zeros up to ``width`` characters, never truncating.

    ``lpad`` cuts longer strings, which would merge distinct codes, so it is
    only applied to values shorter than the width.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
