"""Merge of register deliveries into the stored well register.

Each delivery (a range of register lines) is turned into register rows with
the same rules as the full build, then upserted by ``uwi``: a well in the
delivery replaces the stored row with the delivery's latest line for it,
other stored rows stay. Each merge writes a new complete version of the
register, so readers never see a half-merged table, and merging the same
delivery twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinstar.operators.wells import REGISTER_COLUMNS, register_rows, upsert_wells
from basinstar.sources import sinks
from basinstar.sources.register_file import split_register_lines


def merge_delivery(spark: SparkSession, path: str, lines: DataFrame, operators: DataFrame, fields: DataFrame) -> DataFrame:
    """Upsert one delivery of register lines into the register stored at ``path``; return it."""
    rows = register_rows(split_register_lines(lines), operators, fields)
    if sinks.is_complete(spark, path):
        stored = sinks.read_current(spark, path)
    else:
        stored = spark.createDataFrame([], rows.select(*REGISTER_COLUMNS).schema)
    sinks.write_table(upsert_wells(stored, rows), path)
    return sinks.read_current(spark, path)
