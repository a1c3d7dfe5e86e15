"""Decoding of the well register file.

The register is ISO-8859-1 text, tab separated, without quoting, normally 24
fields per line. Lines with more than 24 fields are skipped; shorter lines are
padded with empty fields; every field is stripped of white space. Splitting a
decoded line with a limit of -1 keeps trailing empty fields, so the field
count is exact (a CSV reader would either drop or keep malformed lines whole).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.text import strip_ws

N_FIELDS = len(C.REGISTER_FIELDS)


def split_register_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` to ``line_no, n_fields`` and the 24 named, stripped fields.

    All lines are returned, over-long ones included, so that profiles can
    count them; use :func:`readable_lines` to keep the usable ones.
    """
    text = F.decode(F.col("line"), "ISO-8859-1")
    parts = F.split(text, "\t", -1)
    padded = F.concat(parts, F.array_repeat(F.lit(""), F.greatest(F.lit(0), F.lit(N_FIELDS) - F.size(parts))))
    stripped = F.transform(padded, lambda x: strip_ws(x))
    return lines.select(
        "line_no",
        F.size(parts).alias("n_fields"),
        *[stripped.getItem(i).alias(name) for i, name in enumerate(C.REGISTER_FIELDS)],
    )


def readable_lines(split: DataFrame) -> DataFrame:
    """Lines with at most 24 fields."""
    return split.where(F.col("n_fields") <= N_FIELDS)
