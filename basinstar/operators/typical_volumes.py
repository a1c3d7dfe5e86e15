"""What is usual: typical production curves of new wells, and volumes far from a well's own level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.calendar import key_to_month_index
from basinstar.functions.scalars import scalar_value
from basinstar.operators.explanations import region_by_key
from basinstar.operators.filings import marketed
from basinstar.operators.ranking import exact_percentiles
from basinstar.operators.star import normalised_key
from basinstar.sources.sinks import ensure_checkpoint_dir

CURVE_QUANTILES = {"low_boe": 0.1, "median_boe": 0.5, "high_boe": 0.9}
SUSPECT_FACTOR = 10.0
# Fewer lines don't show what is usual for a well.
LEAST_LINES = 6
# A ratio this close to a bound, relatively, reaches it.
RATIO_TOLERANCE = 1e-9


def type_curves(volumes: DataFrame, wells: DataFrame, grid: DataFrame, first_start: int) -> DataFrame:
    """Production by months since a well's start, per region and product, over wells started from ``first_start`` on.

    A month without sales counts as 0 up to the last month of ``grid``. Old ages rest on fewer wells, the early starters.
    """
    ensure_checkpoint_dir(volumes.sparkSession)
    monthly = volumes.groupBy(normalised_key().alias("key"), "product_type", "date_key").agg(F.sum("volume_boe").alias("boe"))
    start = F.min("date_key").over(Window.partitionBy("key"))
    since = key_to_month_index("date_key") - key_to_month_index("start")
    sold = monthly.withColumn("start", start).where(F.col("start") >= first_start).withColumn("age", since)
    series = sold.groupBy("key", "product_type", "start").agg(F.map_from_entries(F.collect_list(F.struct("age", "boe"))).alias("boe_at"))
    last_age = key_to_month_index(scalar_value(grid.agg(F.max("date_key")))) - key_to_month_index("start")
    ages = region_by_key(series, wells).select("region", "product_type", "boe_at", F.explode(F.sequence(F.lit(0), last_age)).alias("age"))
    ages = ages.select("region", "product_type", "age", F.coalesce(F.try_element_at("boe_at", F.col("age")), F.lit(0.0)).alias("boe")).checkpoint()
    group = ["region", "product_type", "age"]
    curves = ages.groupBy(*group).agg(F.count(F.lit(1)).alias("wells"), F.avg("boe").alias("mean_boe"))
    so_far = Window.partitionBy("region", "product_type").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curves.join(exact_percentiles(ages, group, "boe", CURVE_QUANTILES), group).select(
        *group, "wells", "mean_boe", *CURVE_QUANTILES, F.sum("mean_boe").over(so_far).alias("cumulative_boe")
    )


def usual_volumes(clean: DataFrame) -> DataFrame:
    """``key, product_type, lines, usual_volume``: the median of each well's positive marketed volumes, as filed.

    ``clean`` is read several times, so pass a stored table.
    """
    judged = marketed(clean).where(F.col("volume_brut") > 0).select(normalised_key().alias("key"), "product_type", "volume_brut")
    lines = judged.groupBy("key", "product_type").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= LEAST_LINES)
    return lines.join(exact_percentiles(judged, ["key", "product_type"], "volume_brut", {"usual_volume": 0.5}), ["key", "product_type"])


def judge_volumes(clean: DataFrame, usual: DataFrame) -> DataFrame:
    """``clean`` with ``usual_volume``, ``ratio`` and ``suspect``: a volume ``SUSPECT_FACTOR`` times off the well's usual one.

    Lines that aren't marketed, hold no volume or belong to a well with few lines are never suspect.
    """
    judged = (F.col("activity_type") == C.PRODUCING_ACTIVITY) & (F.col("volume_brut") > 0)
    ratio = F.when(judged, F.col("volume_brut") / F.col("usual_volume"))
    far = (F.col("ratio") >= SUSPECT_FACTOR * (1 - RATIO_TOLERANCE)) | (F.col("ratio") <= (1 + RATIO_TOLERANCE) / SUSPECT_FACTOR)
    known = clean.withColumn("key", normalised_key()).join(usual.select("key", "product_type", "usual_volume"), ["key", "product_type"], "left")
    return known.withColumn("ratio", ratio).select(*clean.columns, "usual_volume", "ratio", F.coalesce(far, F.lit(False)).alias("suspect"))
