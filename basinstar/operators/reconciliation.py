"""Production forecasts for wells, operators and regions that add up.

Each node has a forecast of its own, a least-squares line through its monthly
production. These don't add up, so they are moved as little as possible until they
do: the sum of squared changes, each divided by the node's weight, is smallest.
A node weighs as much as the forecasts of its wells. For such a tree the solution
needs no matrix. Going up, each level takes the mean of its own forecast and of what
its parts add up to; going down, what is left over is shared out by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar.functions.calendar import key_to_month_index, month_index_to_date, month_key
from basinstar.functions.scalars import scalar_value
from basinstar.operators.star import normalised_key

HORIZON = 6
# Forecasts below this are taken as no production.
LEAST_FORECAST = 0.001
LEVELS = {"region": ("region",), "operator": ("region", "operator_name"), "well": ("region", "operator_name", "uwi")}
COLUMNS = ("level", "region", "operator_name", "uwi", "horizon", "date_key", "base", "forecast")


def _join(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Left join in which null keys are equal; the right side's keys are dropped."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(renamed, same, "left").drop(*(f"_{key}" for key in keys))


def own_forecasts(fact: DataFrame, wells: DataFrame, calendar: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each node's least-squares line at the months after the calendar, as ``base``.

    A node's series runs from its first month with rows to the calendar's last one,
    with 0 for months without rows. These need no rows of their own: the sums over the
    months follow from their number.
    """
    last = scalar_value(calendar.agg(key_to_month_index(F.max("date_key"))))
    ago = F.col("_last") - key_to_month_index("date_key")
    by_well = fact.where("date_key IS NOT NULL").groupBy(normalised_key().alias("uwi"), "date_key").agg(F.sum("volume_boe").alias("boe"))
    months = by_well.withColumn("_last", last).withColumn("ago", ago).where("ago >= 0").groupBy("uwi", "_last").agg(
        F.max("ago").alias("age"), F.sum("boe").alias("boe"), F.sum(F.col("ago") * F.col("boe")).alias("moment")
    )
    known = wells.groupBy(normalised_key().alias("uwi")).agg(F.min_by(F.struct("region", "operator_name"), "uwi").alias("of")).select("uwi", "of.*")
    series = months.join(known, "uwi", "left").groupingSets(list(map(list, LEVELS.values())), *LEVELS["well"]).agg(
        F.grouping_id().alias("_id"), F.max("age").alias("age"), F.sum("boe").alias("boe"), F.sum("moment").alias("moment"), F.max("_last").alias("_last")
    )
    n = (F.col("age") + 1).cast("double")
    mean_ago = F.col("age") / 2
    # Months ago fall as time goes on, so the slope changes its sign. Squares around the mean of 0..n-1 add up to n(n^2-1)/12.
    slope = F.coalesce(F.try_divide(mean_ago * F.col("boe") - F.col("moment"), n * (n * n - 1) / 12), F.lit(0.0))
    line = F.col("boe") / n + slope * (mean_ago + F.col("horizon"))
    ahead = series.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    level = F.when(F.col("_id") == 0, "well").when(F.col("_id") == 1, "operator").otherwise("region")
    return ahead.select(
        level.alias("level"), *LEVELS["well"], "horizon", month_key(month_index_to_date(F.col("_last") + F.col("horizon"))).alias("date_key"),
        F.when(line >= LEAST_FORECAST, line).otherwise(F.lit(0.0)).alias("base"),
    )


def reconcile(nodes: DataFrame) -> DataFrame:
    """Add ``forecast`` to the nodes of :func:`own_forecasts`: the values closest to ``base`` that add up.

    A node whose wells are all expected to produce nothing gets 0.
    """
    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    at = {level: nodes.where(F.col("level") == level) for level in LEVELS}
    of_region, of_operator = (*LEVELS["region"], "horizon"), (*LEVELS["operator"], "horizon")
    weights = at["well"].groupBy(*of_operator).agg(F.sum("base").alias("weight"))
    operators = _join(at["operator"], weights, of_operator).withColumn("middle", F.when(F.col("weight") > 0, (F.col("weight") + F.col("base")) / 2))
    sums = operators.groupBy(*of_region).agg(F.sum("weight").alias("region_weight"), F.sum("middle").alias("region_middle"))
    regions = _join(at["region"], sums, of_region).withColumn("forecast", F.coalesce((2 * F.col("region_middle") + F.col("base")) / 3, F.lit(0.0)))
    left_over = (F.col("forecast") - F.col("region_middle")).alias("left_over")
    operators = _join(operators, regions.select(*of_region, "region_weight", left_over), of_region).withColumn(
        "forecast", F.coalesce(F.col("middle") + share(F.col("weight"), F.col("region_weight")) * F.col("left_over"), F.lit(0.0))
    )
    scale = share(F.col("forecast"), F.col("weight")).alias("scale")
    wells = _join(at["well"], operators.select(*of_operator, scale), of_operator).withColumn("forecast", F.col("base") * F.col("scale"))
    return regions.select(*COLUMNS).unionByName(operators.select(*COLUMNS)).unionByName(wells.select(*COLUMNS))
