"""Comparisons of single wells: payout, decline, idleness and the wells around them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinstar.functions.calendar import key_to_month_index
from basinstar.functions.scalars import scalar_value

EARTH_RADIUS_KM = 6371.0
OFFSET_DISTANCE_KM = 5.0
IDLE_MONTHS = 12
MIN_DECLINE_POINTS = 6
# Monthly volumes this close to each other, relatively, count as equal when the peak is chosen.
PEAK_TOLERANCE = 1e-9


def _well_key(col: str) -> Column:
    return F.upper(F.trim(col))


def well_payout(fact: DataFrame, costs: DataFrame) -> DataFrame:
    """When each costed well first repaid its capital cost, and its net cash now.

    Capital cost counts once, in the well's first costed month. The well is paid
    out at the end of the first month, from that one on, in which all revenue less
    operating cost so far covers it. Undated fact rows are ignored.
    """
    capital = costs.groupBy("uwi").agg(F.min("date_key").alias("first_date_key"), F.min_by("capex", "date_key").alias("capex"))
    monthly = fact.where(F.col("date_key").isNotNull()).groupBy("uwi", "date_key").agg(
        F.coalesce(F.sum("revenu_estime_cad"), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum("opex_cad"), F.lit(0.0)).alias("opex")
    )
    # At most one row per month of a well, so the running total stays small.
    so_far = Window.partitionBy("uwi").orderBy("date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.withColumn("earned", F.sum(F.col("revenue") - F.col("opex")).over(so_far))
    repaid = (F.col("date_key") >= F.col("first_date_key")) & (F.col("earned") >= F.col("capex"))
    out = capital.join(running, "uwi", "left").groupBy("uwi", "first_date_key", "capex").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("opex"), F.lit(0.0)).alias("opex"),
        F.min(F.when(repaid, F.col("date_key"))).alias("payout_date_key"),
    )
    return out.select(
        "uwi", "first_date_key", "revenue", "opex", "capex",
        (F.col("revenue") - F.col("opex") - F.col("capex")).alias("net_cash"), "payout_date_key",
    )


def well_decline_rates(volumes: DataFrame) -> DataFrame:
    """Exponential decline of each well and product from its peak month on.

    A least-squares line through the logarithm of the monthly volumes gives the
    monthly rate. Months without a row are no points; series with fewer than
    ``MIN_DECLINE_POINTS`` points from the peak on are left out.
    """
    series = Window.partitionBy("uwi", "product_type")
    top = F.col("volume_boe") >= F.max("volume_boe").over(series) * (1 - PEAK_TOLERANCE)
    since = volumes.withColumn("top", top).withColumn("peak_date_key", F.min(F.when(F.col("top"), F.col("date_key"))).over(series))
    since = since.where(F.col("date_key") >= F.col("peak_date_key"))
    age = (key_to_month_index("date_key") - key_to_month_index("peak_date_key")).cast("double")
    fitted = since.groupBy("uwi", "product_type").agg(
        F.first("peak_date_key").alias("peak_date_key"),
        F.min_by("volume_boe", "date_key").alias("peak_boe"),
        F.count(F.lit(1)).alias("points"),
        (-F.regr_slope(F.ln("volume_boe"), age)).alias("monthly_decline"),
    )
    return fitted.where(F.col("points") >= MIN_DECLINE_POINTS).withColumn("annual_decline", 1 - F.exp(-12 * F.col("monthly_decline")))


def idle_wells(register: DataFrame, volumes: DataFrame, grid: DataFrame) -> DataFrame:
    """Wells registered as active that sold nothing in the last ``IDLE_MONTHS`` months of ``grid``.

    ``last_date_key`` and ``idle_months`` are null for a well that never sold anything.
    """
    last_sale = volumes.groupBy(_well_key("uwi").alias("key")).agg(F.max("date_key").alias("last_date_key"))
    idle = key_to_month_index(scalar_value(grid.agg(F.max("date_key")))) - key_to_month_index("last_date_key")
    return (
        register.where("status = 'ACTIVE'")
        .withColumn("key", _well_key("uwi"))
        .join(last_sale, "key", "left")
        .select("uwi", "operator_name", "region", "last_date_key", idle.alias("idle_months"))
        .where(F.col("idle_months").isNull() | (F.col("idle_months") >= IDLE_MONTHS))
    )


def _near_sites(sites: DataFrame) -> DataFrame:
    """Per site, the wells and production of all other sites within ``OFFSET_DISTANCE_KM``.

    Sites are points in space, dealt into cubes as wide as the distance, so a site's
    neighbours lie in its own cube or one of the 26 around it.
    """
    axes = ("x", "y", "z")
    cube = [F.floor(F.col(axis) / OFFSET_DISTANCE_KM) for axis in axes]
    around = F.array(*[F.struct(*[F.lit(step).alias(axis) for axis, step in zip(axes, (i, j, k))])
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    reach = sites.withColumn("step", F.explode(around)).select(
        "site", *axes, *[(c + F.col(f"step.{axis}")).alias(f"cube_{axis}") for axis, c in zip(axes, cube)]
    )
    others = sites.select(
        F.col("site").alias("other"), "wells", "boe", *[F.col(axis).alias(f"other_{axis}") for axis in axes],
        *[c.alias(f"cube_{axis}") for axis, c in zip(axes, cube)],
    )
    chord = 2 * EARTH_RADIUS_KM * math.sin(OFFSET_DISTANCE_KM / (2 * EARTH_RADIUS_KM))
    square = sum(((F.col(axis) - F.col(f"other_{axis}")) * (F.col(axis) - F.col(f"other_{axis}")) for axis in axes), F.lit(0.0))
    return (
        reach.join(others, [f"cube_{axis}" for axis in axes])
        .where((F.col("site") != F.col("other")) & (square <= chord * chord))
        .groupBy("site")
        .agg(F.sum("wells").alias("near_wells"), F.sum("boe").alias("near_boe"))
    )


def offset_well_benchmark(register: DataFrame, positions: DataFrame, volumes: DataFrame) -> DataFrame:
    """Production of each producing well against the mean of the wells within ``OFFSET_DISTANCE_KM``.

    Positions are centres of land-grid cells, so wells are added up per site first
    and only sites are compared. The grid bounds how many sites lie within reach,
    however many wells share one. A well without a position has no neighbours.
    """
    sold = volumes.groupBy(_well_key("uwi").alias("key")).agg(F.sum("volume_boe").alias("production_boe"))
    latitude, longitude = F.radians("latitude"), F.radians("longitude_corrected")
    site = F.when(F.col("latitude").isNotNull() & F.col("longitude_corrected").isNotNull(), F.struct("latitude", "longitude_corrected"))
    wells = (
        register.select("uwi", "operator_name", _well_key("uwi").alias("key"))
        .join(sold, "key")
        .join(positions.select("uwi", "latitude", "longitude_corrected"), "uwi", "left")
        .select("uwi", "operator_name", "production_boe", site.alias("site"), (F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_KM).alias("x"),
                (F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_KM).alias("y"), (F.sin(latitude) * EARTH_RADIUS_KM).alias("z"))
    )
    sites = wells.where("site IS NOT NULL").groupBy("site").agg(
        F.count(F.lit(1)).alias("wells"), F.sum("production_boe").alias("boe"), *[F.first(axis).alias(axis) for axis in ("x", "y", "z")]
    )
    totals = sites.select("site", "wells", "boe").join(_near_sites(sites), "site", "left")
    # Added apart from the well's own site, so that a lone large well leaves no rounding error in its neighbours' sum.
    others_here = F.when(F.col("wells") > 1, F.col("boe") - F.col("production_boe")).otherwise(F.lit(0.0))
    compared = wells.join(totals, "site", "left").select(
        "uwi", "operator_name", "production_boe",
        (F.coalesce("wells", F.lit(1)) - 1 + F.coalesce("near_wells", F.lit(0))).cast("long").alias("neighbours"),
        (others_here + F.coalesce("near_boe", F.lit(0.0))).alias("others_boe"),
    )
    mean = F.try_divide(F.col("others_boe"), F.col("neighbours").cast("double"))
    return compared.withColumn("neighbour_mean_boe", mean).select(
        "uwi", "operator_name", "production_boe", "neighbours", "neighbour_mean_boe",
        F.try_divide(F.col("production_boe"), F.col("neighbour_mean_boe")).alias("ratio"),
    )
