"""Exact counts of distinct wells that add up over months and regions.

Wells are numbered without gaps. A small table then holds, per month and region,
one bit for each producing well, cut into blocks of 32,768 wells. Combining the
bits of any months counts every well once, without reading the fact again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinstar.functions.calendar import key_to_month_index, month_index_to_date, month_key
from basinstar.functions.scalars import scalar_value
from basinstar.operators.ranking import ordered_positions


def well_months(lines: DataFrame) -> DataFrame:
    """Production per dated month and well: ``date_key, uwi, volume_boe``."""
    return lines.where("date_key IS NOT NULL").groupBy("date_key", "uwi").agg(F.sum("volume_boe").alias("volume_boe"))


def number_wells(produced: DataFrame) -> DataFrame:
    """``uwi, number`` of every well as filed, from 1 on."""
    numbered = ordered_positions(produced.select("uwi").where("uwi IS NOT NULL").distinct(), [], "uwi")
    return numbered.select("uwi", (F.col("_pos") + 1).alias("number"))


def well_bitmaps(produced: DataFrame, wells: DataFrame, numbers: DataFrame) -> DataFrame:
    """Producing wells and production per month, region and block: ``date_key, region, block, wells, production_boe``.

    ``produced`` has a row per month and well; one with a volume of zero counts too.
    A well unknown to ``wells`` has a null region.
    """
    placed = produced.join(numbers, "uwi").join(wells.select("uwi", "region"), "uwi", "left")
    return placed.groupBy("date_key", "region", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("wells"), F.sum("volume_boe").alias("production_boe")
    )


def producing_wells(bitmaps: DataFrame, months: Iterable[int]) -> DataFrame:
    """Distinct producing wells per region over any set of months."""
    blocks = bitmaps.where(F.col("date_key").isin(*months)).groupBy("region", "block").agg(F.bitmap_or_agg("wells").alias("wells"))
    return blocks.groupBy("region").agg(F.sum(F.bitmap_count("wells")).alias("producing_wells"))


def wells_by_span(bitmaps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct producing wells and production for every span of calendar months, per region and in total.

    For each first month, the bits are combined month after month. What holds at a
    month with rows also holds for the months after it, up to the next one with rows.
    """
    month = key_to_month_index("date_key")
    bounds = calendar.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    first, last = (scalar_value(bounds.select(side)) for side in ("first", "last"))
    dated = bitmaps.withColumns({"month": month, "_first": first, "_last": last}).where(F.col("month").between(F.col("_first"), F.col("_last")))
    begun = dated.select("*", F.explode(F.sequence("_first", "month")).alias("from"))
    block = Window.partitionBy("from", "region", "block").orderBy("month")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = begun.select(
        "from", "region", "month", F.bitmap_count(F.bitmap_or_agg("wells").over(so_far)).alias("wells"), F.sum("production_boe").over(so_far).alias("boe"),
        (F.coalesce(F.lead("month").over(block), F.col("_last") + 1) - 1).alias("until"),
    )
    spans = counted.select("*", F.explode(F.sequence("month", "until")).alias("to"))
    sums = F.sum("wells").alias("producing_wells"), F.sum("boe").alias("production_boe")
    out = spans.groupingSets([["from", "to", "region"], ["from", "to"]], "from", "to", "region").agg(*sums, F.grouping("region").alias("_total"))
    return out.select(
        month_key(month_index_to_date("from")).alias("from_date_key"), month_key(month_index_to_date("to")).alias("to_date_key"), (F.col("_total") == 1).alias("is_total"),
        "region", "producing_wells", "production_boe", F.try_divide("production_boe", F.col("producing_wells").cast("double")).alias("production_per_well"),
    )
