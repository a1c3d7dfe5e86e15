"""Report measures over the star schema.

Every ratio is a ratio of sums from one fact, never an average of ratios, and
division by zero or null gives null. Measures that look back in time are
anchored on the calendar's latest month, not on the latest month with data.
Month arithmetic runs on aggregated monthly tables: a monthly series is at
most one row per group and month, whatever the size of the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.calendar import add_months_key, key_to_month_index
from basinstar.functions.scalars import scalar_value

WELL_ATTRIBUTES = ("region", "operator_name", "status", "spud_date", "area", "field", "latitude", "longitude")


def star_rows(fact: DataFrame, wells: DataFrame, attributes: Sequence[str] = ("region",)) -> DataFrame:
    """Fact rows with their well's attributes (exact ``uwi``; null when the well is unknown)."""
    return fact.join(wells.select("uwi", *attributes), "uwi", "left")


def well_totals(fact: DataFrame) -> DataFrame:
    """The fact's amounts added up per well: enough for measures over all months, and far fewer rows to join."""
    amounts = ("volume_boe", "revenu_estime_cad", "opex_cad", "co2_tonnes", "co2eq_tonnes")
    return fact.groupBy("uwi").agg(*[F.sum(c).alias(c) for c in amounts])


def anchor(calendar: DataFrame) -> Column:
    """The calendar's latest month, as a value."""
    return scalar_value(calendar.agg(F.max("date_key")))


def _sum(col: str) -> Column:
    return F.sum(col)


def base_measures() -> list[Column]:
    """Additive measures; ratios are derived from them by :func:`ratio_measures`."""
    return [
        _sum("volume_boe").alias("production_boe"),
        F.count_distinct("uwi").alias("producing_wells"),
        _sum("revenu_estime_cad").alias("revenue"),
        _sum("opex_cad").alias("opex"),
        _sum("co2_tonnes").alias("co2_scope1"),
        _sum("co2eq_tonnes").alias("co2e_total"),
    ]


def carbon_intensity() -> Column:
    return F.try_divide(F.col("co2_scope1"), F.col("production_boe"))


def target_gap(intensity: Column) -> Column:
    target = F.lit(C.INTENSITY_TARGET_T_PER_BOE)
    return (intensity - target) / target


def operating_margin() -> Column:
    return F.try_divide(F.col("revenue") - F.coalesce(F.col("opex"), F.lit(0.0)), F.col("revenue"))


def ratio_measures() -> list[Column]:
    ci = carbon_intensity()
    return [
        F.try_divide(F.col("production_boe"), F.col("producing_wells").cast("double")).alias("production_per_well"),
        F.try_divide(F.col("opex"), F.col("production_boe")).alias("opex_per_boe"),
        F.try_divide(F.col("revenue"), F.col("production_boe")).alias("revenue_per_boe"),
        operating_margin().alias("operating_margin"),
        ci.alias("carbon_intensity"),
        target_gap(ci).alias("target_gap"),
    ]


def measures(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """All additive and ratio measures per group (``by`` may be empty for one row)."""
    agg = rows.groupBy(*by).agg(*base_measures())
    return agg.select("*", *ratio_measures())


def measures_by_region(rows: DataFrame) -> DataFrame:
    return measures(rows, ["region"]).select(
        "region", "production_boe", "producing_wells", "production_per_well", "revenue", "opex", "opex_per_boe",
        "revenue_per_boe", "operating_margin", "co2_scope1", "co2e_total", "carbon_intensity", "target_gap",
    )


def monthly_series(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Monthly production per group over months with fact rows: ``by..., date_key, production_boe``."""
    return rows.where(F.col("date_key").isNotNull()).groupBy(*by, "date_key").agg(F.sum("volume_boe").alias("production_boe"))


def last_month_production(rows: DataFrame, calendar: DataFrame, by: Sequence[str]) -> DataFrame:
    """Production in the calendar's latest month per group; null when the group has none then."""
    return rows.withColumn("anchor_date_key", anchor(calendar)).groupBy(*by).agg(
        F.first("anchor_date_key").alias("anchor_date_key"),
        F.sum(F.when(F.col("date_key") == F.col("anchor_date_key"), F.col("volume_boe"))).alias("production_boe"),
    )


def moving_average_3(monthly: DataFrame, calendar: DataFrame, by: Sequence[str]) -> DataFrame:
    """Three-month moving average of a monthly series, skipping empty months.

    Each month with data is sent to itself and the two following months; one
    aggregation then averages what arrived. Only calendar months are kept.
    """
    spread = monthly.select(
        *by, "production_boe", F.explode(F.array(*[
            F.struct(F.lit(k).alias("lag"), add_months_key("date_key", k).alias("m")) for k in (0, 1, 2)
        ])).alias("s")
    ).select(*by, "production_boe", F.col("s.lag").alias("_lag"), F.col("s.m").alias("date_key"))
    out = spread.groupBy(*by, "date_key").agg(
        F.max(F.when(F.col("_lag") == 0, F.col("production_boe"))).alias("production_boe"),
        F.avg("production_boe").alias("ma3"),
    )
    return out.join(calendar.select("date_key"), "date_key", "left_semi").select(*by, "date_key", "production_boe", "ma3")


def trailing_year_trend(rows: DataFrame, calendar: DataFrame, by: Sequence[str]) -> DataFrame:
    """Last twelve months, the twelve before, run rate and year-over-year trend per group."""
    lag = key_to_month_index("anchor_date_key") - key_to_month_index("date_key")
    out = rows.withColumn("anchor_date_key", anchor(calendar)).groupBy(*by).agg(
        F.sum(F.when(lag.between(0, 11), F.col("volume_boe"))).alias("trailing_12m"),
        F.sum(F.when(lag.between(12, 23), F.col("volume_boe"))).alias("prior_12m"),
    )
    yoy = F.try_divide(F.coalesce(F.col("trailing_12m"), F.lit(0.0)) - F.col("prior_12m"), F.col("prior_12m"))
    return out.select(*by, "trailing_12m", "prior_12m", F.col("trailing_12m").alias("annual_run_rate"), yoy.alias("yoy_trend"))


def region_share(rows: DataFrame) -> DataFrame:
    """Each region's share of a month's production."""
    per = rows.groupBy("date_key", "region").agg(F.sum("volume_boe").alias("production_boe"))
    totals = per.groupBy(F.col("date_key").alias("_dk")).agg(F.sum("production_boe").alias("_total"))
    return per.join(totals, F.col("date_key").eqNullSafe(F.col("_dk")), "left").select(
        "date_key", "region", "production_boe", F.try_divide(F.col("production_boe"), F.col("_total")).alias("share")
    )


def production_variability(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean, population standard deviation and coefficient of variation of monthly production."""
    monthly = monthly_series(rows, by)
    return monthly.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("production_boe").alias("monthly_mean"),
        F.stddev_pop("production_boe").alias("monthly_stddev"),
    ).withColumn("cv", F.try_divide(F.col("monthly_stddev"), F.col("monthly_mean")))


def well_revenue_rank(fact: DataFrame, wells: DataFrame) -> DataFrame:
    """Dense descending rank of every well's total revenue; 0 for wells without revenue."""
    from basinstar.operators.ranking import dense_rank_desc

    revenue = fact.groupBy("uwi").agg(F.sum("revenu_estime_cad").alias("revenue"))
    per_well = wells.select("uwi").join(revenue, "uwi", "left")
    ranked = dense_rank_desc(per_well, "revenue")
    return ranked.select("uwi", "revenue", F.coalesce(F.col("rank"), F.lit(0)).cast("long").alias("rank"))


def status_counts(wells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct wells, and distinct ACTIVE and ABANDONED wells, of the well dimension."""
    return wells.groupBy(*by).agg(
        F.count_distinct("uwi").alias("wells"),
        F.count_distinct(F.when(F.col("status") == "ACTIVE", F.col("uwi"))).alias("active_wells"),
        F.count_distinct(F.when(F.col("status") == "ABANDONED", F.col("uwi"))).alias("abandoned_wells"),
    )


def cohort_rolling(cohorts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean of ``cohort_avg`` over the spud months s-3..s that are present, per ``by``."""
    spread = cohorts.select(
        *by, "cohort_avg", "spud_month",
        F.explode(F.array(*[F.add_months("spud_month", k) for k in (0, 1, 2, 3)])).alias("_target"),
    )
    rolled = spread.groupBy(*by, "_target").agg(F.avg("cohort_avg").alias("rolling_avg"))
    return cohorts.join(
        rolled.withColumnRenamed("_target", "spud_month"), [*by, "spud_month"], "left"
    )


def spud_cohorts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean running production per spud month (fact rows whose well has a spud date)."""
    return (
        rows.where(F.col("spud_date").isNotNull())
        .groupBy(*by, F.trunc("spud_date", "month").alias("spud_month"))
        .agg(F.avg("production_cumulative_boe").alias("cohort_avg"))
    )


def spud_cohort_rolling_avg(rows: DataFrame) -> DataFrame:
    return cohort_rolling(spud_cohorts(rows), []).select("spud_month", "cohort_avg", "rolling_avg")


def approx_producing_wells(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month and region: exact row count and an estimate of distinct wells (HyperLogLog++)."""
    return rows.groupBy("date_key", "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("uwi", rsd).alias("producing_wells"),
    )
