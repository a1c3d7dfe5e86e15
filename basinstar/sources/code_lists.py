"""Operator and field code lists.

Codes and names are stripped; field codes are zero-filled to four characters.
When a code appears more than once, the row latest in file order wins. The
lists are reference tables (a few thousand rows that do not grow with the
filings), which is what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.text import strip_ws, zero_fill


def code_lookup(codes: DataFrame, code_col: str, name_col: str, width: int | None = None) -> DataFrame:
    """``code, name`` with one row per cleaned code, the last row in file order winning."""
    code = strip_ws(code_col)
    if width:
        code = zero_fill(code, width)
    return (
        codes.select(code.alias("code"), strip_ws(name_col).alias("name"), F.col("row_no"))
        .groupBy("code")
        .agg(F.max_by("name", "row_no").alias("name"))
    )


def operator_lookup(operator_codes: DataFrame) -> DataFrame:
    return code_lookup(operator_codes, "ba_code", "ba_name")


def field_lookup(field_codes: DataFrame) -> DataFrame:
    return code_lookup(field_codes, "field_code", "field_name", C.FIELD_CODE_WIDTH)
