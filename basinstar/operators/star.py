"""The star schema: calendars, well and region dimensions, and three facts.

Facts are joined to dimensions on exact keys. Amounts are collapsed to the
join grain before each join so that no join can fan rows out, and the
production fact's allocations are computed on aggregated well-month tables
and joined back, so a well with very many lines never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.calendar import month_key, month_name
from basinstar.operators.filings import marketed
from basinstar.operators.wells import REGISTER_COLUMNS

FACT_PRODUCTION_COLUMNS = (
    "date_key", "uwi", "product_type", "activity_type", "volume_boe", "volume_brut", "wcs_cad", "gaz_cad_gj",
    "revenu_estime_cad", "opex_cad", "co2_tonnes", "co2eq_tonnes", "production_cumulative_boe",
)
KPI_COLUMNS = (
    "date_key", "region", "production_boe", "revenu_estime_cad", "opex_total_cad", "capex_total_cad",
    "co2_tonnes", "opex_par_boe", "intensite_carbone",
)


def dim_date(prices: DataFrame) -> DataFrame:
    """Every month from the first to the last price month, with calendar attributes."""
    bounds = prices.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("date"))
    return months.select(
        month_key("date").alias("date_key"),
        "date",
        F.year("date").alias("annee"),
        F.quarter("date").alias("trimestre"),
        F.month("date").alias("mois"),
        month_name("date").alias("mois_nom"),
        F.month("date").isin(*C.WINTER_MONTHS).alias("is_hiver"),
    )


def day_calendar(dates: DataFrame, date_col: str) -> DataFrame:
    """Every day of the whole years spanned by a date column, with year to day levels."""
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(F.sequence(F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        month_name("date").alias("month_name"),
        F.dayofmonth("date").alias("day"),
    )


def normalised_key(col: str = "uwi"):
    return F.upper(F.trim(F.col(col)))


def residual_wells(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Marketed filed ids unknown to the register under upper-cased, trimmed comparison.

    One row per normalised id, represented by its smallest spelling as filed.
    """
    filed = marketed(clean).where(F.col("uwi").isNotNull()).groupBy(normalised_key().alias("_k")).agg(F.min("uwi").alias("uwi"))
    known = register.select(normalised_key().alias("_k"))
    return (
        filed.join(known, "_k", "left_anti")
        .select(
            "uwi",
            *[F.lit(None).cast("string").alias(c) for c in ("operator_name", "area")],
            F.lit(C.RESIDUAL_REGION).alias("region"),
            *[F.lit(None).cast("string").alias(c) for c in ("field", "well_type", "status")],
            F.lit(None).cast("date").alias("spud_date"),
            F.lit(None).cast("double").alias("latitude"),
            F.lit(None).cast("double").alias("longitude"),
        )
    )


def dim_well(register: DataFrame, clean: DataFrame) -> DataFrame:
    """The register plus marketed producers missing from it, under the residual region."""
    return register.select(*REGISTER_COLUMNS).unionByName(residual_wells(clean, register))


def dim_region(wells: DataFrame, kpis: DataFrame) -> DataFrame:
    """Distinct regions of the well dimension and the monthly KPI table."""
    return wells.select("region").unionByName(kpis.select("region")).distinct()


def fact_production(
    clean: DataFrame, prices: DataFrame, costs: DataFrame, emissions: DataFrame, positive_only: bool = False, opening: DataFrame | None = None
) -> DataFrame:
    """Every marketed filing line with revenue, allocated OPEX, CO2 and CO2e and a running total.

    OPEX is shared within a well-month-product and CO2 within a well-month,
    by each line's share of the group's boe; both are 0 when the amount is
    missing or the group's boe is 0. The running total is the well's boe up
    to and including the line's month, identical for all lines of a month.

    Plan: the line grain is aggregated to well-month-product and well-month
    tables (partial aggregation, so a well with huge line counts is reduced
    map-side); amounts, shares and running totals are attached there; the
    lines then join the result once on (uwi, date_key, product_type).

    Zero-volume lines stay by default; ``positive_only=True`` drops them, so
    the fact covers the same well-months as the cost table. Where ``clean`` starts
    at a later month, ``opening`` gives the boe of each well before it (``uwi, boe``).
    """
    lines = marketed(clean).select(
        "date_key", "uwi", "product_type", "activity_type", "volume_boe", "volume_brut"
    )
    if positive_only:
        lines = lines.where(F.col("volume_boe") > 0)
    wmp = lines.where(F.col("date_key").isNotNull()).groupBy("uwi", "date_key", "product_type").agg(
        F.sum("volume_boe").alias("_wmp_boe")
    )
    wm = wmp.groupBy("uwi", "date_key").agg(F.sum("_wmp_boe").alias("_wm_boe"))
    running = Window.partitionBy("uwi").orderBy("date_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per well-month: the running window holds at most one row per month of a well.
    wm = wm.withColumn("production_cumulative_boe", F.sum("_wm_boe").over(running))
    if opening is not None:
        before = F.coalesce("_before", F.lit(0.0))
        wm = wm.join(opening.select("uwi", F.col("boe").alias("_before")), "uwi", "left")
        wm = wm.withColumn("production_cumulative_boe", F.col("production_cumulative_boe") + before).drop("_before")
    opex = costs.groupBy("uwi", "date_key", "product_type").agg(F.sum("opex_total").alias("_opex"))
    emis = emissions.groupBy("uwi", "date_key").agg(F.sum("co2_tonnes").alias("_co2"), F.sum("co2eq_total").alias("_co2e"))
    wm = wm.join(emis, ["uwi", "date_key"], "left").select(
        "uwi", "date_key", "production_cumulative_boe",
        F.try_divide(F.col("_co2"), F.col("_wm_boe")).alias("_co2_per_boe"),
        F.try_divide(F.col("_co2e"), F.col("_wm_boe")).alias("_co2e_per_boe"),
    )
    shares = wmp.join(opex, ["uwi", "date_key", "product_type"], "left").join(wm, ["uwi", "date_key"], "left").select(
        "uwi", "date_key", "product_type", "production_cumulative_boe", "_co2_per_boe", "_co2e_per_boe",
        F.try_divide(F.col("_opex"), F.col("_wmp_boe")).alias("_opex_per_boe"),
    )
    price = prices.select("date_key", "wcs_cad", "gaz_cad_gj")
    enriched = lines.join(shares, ["uwi", "date_key", "product_type"], "left").join(price, "date_key", "left")
    boe = F.col("volume_boe")
    revenue = (
        F.when(F.col("product_type").isin(*C.LIQUID_PRODUCTS), boe * F.col("wcs_cad"))
        .when(F.col("product_type") == "GAS", boe * F.lit(C.GJ_PER_BOE) * F.col("gaz_cad_gj"))
        .otherwise(F.lit(0.0))
    )
    return enriched.select(
        "date_key", "uwi", "product_type", "activity_type", "volume_boe", "volume_brut", "wcs_cad", "gaz_cad_gj",
        revenue.alias("revenu_estime_cad"),
        F.coalesce(F.col("_opex_per_boe") * boe, F.lit(0.0)).alias("opex_cad"),
        F.coalesce(F.col("_co2_per_boe") * boe, F.lit(0.0)).alias("co2_tonnes"),
        F.coalesce(F.col("_co2e_per_boe") * boe, F.lit(0.0)).alias("co2eq_tonnes"),
        "production_cumulative_boe",
    )


def stage_views(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Fixed projections of the base tables exposed as staging views.

    Costs carry ``opex_total``; the emission-origin columns stay in the stored
    emissions table but not in its view.
    """
    views = dict(staged)
    views["stg_emissions"] = staged["stg_emissions"].select(
        "uwi", "date_key", "co2_tonnes", "ch4_tonnes", "co2eq_total", "scope"
    )
    return views


def region_of(df: DataFrame, wells: DataFrame, residual: bool = True) -> DataFrame:
    """Attach the well dimension's region by exact id; no match gives the residual region (or null)."""
    region = F.coalesce(F.col("_region"), F.lit(C.RESIDUAL_REGION)) if residual else F.col("_region")
    return df.join(wells.select("uwi", F.col("region").alias("_region")), "uwi", "left").withColumn("region", region).drop("_region")


def fact_monthly_kpis(fact: DataFrame, costs: DataFrame, emissions: DataFrame, wells: DataFrame) -> DataFrame:
    """Production, revenue, OPEX, CAPEX and CO2 per month and region, with unit ratios.

    CAPEX counts once per well, in the month of its earliest cost row. CO2 is
    summed from the emissions table by month and region; region-months with
    emissions but no production have no row.
    """
    well_months = fact.groupBy("date_key", "uwi").agg(
        F.sum("volume_boe").alias("boe"), F.sum("revenu_estime_cad").alias("rev")
    )
    opex = costs.groupBy("uwi", "date_key").agg(F.sum("opex_total").alias("opex"))
    first_capex = costs.groupBy("uwi").agg(
        F.min("date_key").alias("date_key"), F.min_by("capex", "date_key").alias("capex")
    )
    per_well = (
        region_of(well_months, wells)
        .join(opex, ["uwi", "date_key"], "left")
        .join(first_capex, ["uwi", "date_key"], "left")
    )
    kpis = per_well.groupBy("date_key", "region").agg(
        F.sum("boe").alias("production_boe"),
        F.sum("rev").alias("revenu_estime_cad"),
        F.sum(F.coalesce("opex", F.lit(0.0))).alias("opex_total_cad"),
        F.sum(F.coalesce("capex", F.lit(0.0))).alias("capex_total_cad"),
    )
    co2 = region_of(emissions.select("uwi", "date_key", "co2_tonnes"), wells).groupBy("date_key", "region").agg(
        F.sum("co2_tonnes").alias("_co2")
    )
    out = kpis.join(co2, ["date_key", "region"], "left").withColumn("co2_tonnes", F.coalesce("_co2", F.lit(0.0)))
    positive = F.col("production_boe") > 0
    return out.select(
        "date_key", "region", "production_boe", "revenu_estime_cad", "opex_total_cad", "capex_total_cad", "co2_tonnes",
        F.when(positive, F.col("opex_total_cad") / F.col("production_boe")).alias("opex_par_boe"),
        F.when(positive, F.col("co2_tonnes") / F.col("production_boe")).alias("intensite_carbone"),
    )


def fact_emissions_scope(emissions: DataFrame, wells: DataFrame) -> DataFrame:
    """Emissions per month, region and scope; facility codes fall in the residual region."""
    return region_of(emissions, wells).groupBy("date_key", "region", "scope").agg(
        F.sum("co2_tonnes").alias("co2_tonnes"),
        F.sum("ch4_tonnes").alias("ch4_tonnes"),
        F.sum("co2eq_total").alias("co2eq_total"),
    )
