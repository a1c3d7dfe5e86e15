"""Monthly prices: oil benchmarks, gas and the USD/CAD rate on a gap-free month grid.

Order-dependent rules ("the last observation of a month") use the payload
position ``seq`` captured at landing, never the physical row order. The grid
has one row per month, so the gap-filling windows run over a table whose
size is a number of months, not a number of observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.calendar import month_index, month_key
from basinstar.functions.scalars import scalar_columns
from basinstar.sources.price_feeds import parse_fx, parse_gas, parse_oil

PRICE_COLUMNS = ("date_key", "date", "wti_usd", "wcs_usd", "taux_usdcad", "wcs_cad", "gaz_cad_gj", "gaz_prix_reporte")


def monthly_oil(items: DataFrame) -> DataFrame:
    """Per month, the last WTI and the last WCS observation in payload order."""
    obs = parse_oil(items).where(F.col("value").isNotNull() & F.col("month").isNotNull())

    def last_of(t: str) -> Column:
        return F.max_by(F.when(F.col("type") == t, F.col("value")), F.when(F.col("type") == t, F.col("seq")))

    return obs.groupBy(F.col("month").alias("date")).agg(last_of("WTI").alias("wti_usd"), last_of("WCS").alias("wcs_usd"))


def monthly_gas(items: DataFrame) -> DataFrame:
    """Per month, the last gas observation in payload order."""
    obs = parse_gas(items).where(F.col("value").isNotNull() & F.col("month").isNotNull())
    return obs.groupBy(F.col("month").alias("date")).agg(F.max_by("value", "seq").alias("gaz_cad_gj"))


def monthly_fx(items: DataFrame) -> DataFrame:
    """Per month, the plain mean of the daily USD/CAD rates."""
    obs = parse_fx(items).where(F.col("value").isNotNull() & F.col("month").isNotNull())
    return obs.groupBy(F.col("month").alias("date")).agg(F.avg("value").alias("taux_usdcad"))


def _ordered(frame_start, frame_end) -> Window:
    # The grid is one row per month: a single ordered partition is small by construction.
    return Window.partitionBy(F.lit(0)).orderBy("_idx").rowsBetween(frame_start, frame_end)


def interpolate_linear(col: str) -> Column:
    """Linear interpolation by month position; the ends take the nearest known value."""
    before = _ordered(Window.unboundedPreceding, Window.currentRow)
    after = _ordered(Window.currentRow, Window.unboundedFollowing)
    known_idx = F.when(F.col(col).isNotNull(), F.col("_idx"))
    pv, pi = F.last(col, True).over(before), F.last(known_idx, True).over(before)
    nv, ni = F.first(col, True).over(after), F.first(known_idx, True).over(after)
    between = pv + (nv - pv) * (F.col("_idx") - pi) / (ni - pi)
    return (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(pv.isNotNull() & nv.isNotNull(), between)
        .otherwise(F.coalesce(pv, nv))
    )


def carry(col: str) -> Column:
    """Fill forward, then backward."""
    before = _ordered(Window.unboundedPreceding, Window.currentRow)
    after = _ordered(Window.currentRow, Window.unboundedFollowing)
    return F.coalesce(F.last(col, True).over(before), F.first(col, True).over(after))


def monthly_prices(items: DataFrame, grid: DataFrame) -> DataFrame:
    """One gap-free price row per grid month.

    Observations outside the grid are discarded before any filling. WTI and
    WCS are interpolated, the exchange rate and gas are carried, and the gas
    flag marks months whose price was missing before filling.
    """
    months = grid.select("date")
    joined = (
        months.join(monthly_oil(items), "date", "left")
        .join(monthly_gas(items), "date", "left")
        .join(monthly_fx(items), "date", "left")
        .withColumn("_idx", month_index("date"))
    )
    filled = joined.select(
        "date",
        interpolate_linear("wti_usd").alias("wti_usd"),
        interpolate_linear("wcs_usd").alias("wcs_usd"),
        carry("taux_usdcad").alias("taux_usdcad"),
        carry("gaz_cad_gj").alias("gaz_cad_gj"),
        F.col("gaz_cad_gj").isNull().alias("gaz_prix_reporte"),
    )
    return filled.select(
        month_key("date").alias("date_key"),
        "date",
        "wti_usd",
        "wcs_usd",
        "taux_usdcad",
        (F.col("wcs_usd") * F.col("taux_usdcad")).alias("wcs_cad"),
        "gaz_cad_gj",
        "gaz_prix_reporte",
    )


def check_price_feed(items: DataFrame) -> DataFrame:
    """Problems that make the payloads unusable: ``feed, problem, seq``; no rows means usable."""
    oil = parse_oil(items).where(F.col("value").isNotNull())
    gas = parse_gas(items).where(F.col("value").isNotNull())
    counts = (
        oil.agg(
            F.count(F.lit(1)).alias("oil_rows"),
            F.count_if(F.col("type") == "WTI").alias("wti_rows"),
            F.count_if(F.col("type") == "WCS").alias("wcs_rows"),
        )
    ).select("*", *scalar_columns(gas.agg(F.count(F.lit(1)).alias("gas_rows"))))

    def flag(cond: Column, feed: str, name: str) -> Column:
        return F.when(cond, F.struct(F.lit(feed).alias("feed"), F.lit(name).alias("problem")))

    feed_level = counts.select(
        F.explode(F.array(
            flag(F.col("oil_rows") == 0, "oil", "no_usable_rows"),
            flag(F.col("wti_rows") == 0, "oil", "missing_series_WTI"),
            flag(F.col("wcs_rows") == 0, "oil", "missing_series_WCS"),
            flag(F.col("gas_rows") == 0, "gas", "no_usable_rows"),
        )).alias("p")
    ).where(F.col("p").isNotNull()).select("p.feed", "p.problem", F.lit(None).cast("int").alias("seq"))
    bad_units = gas.where((F.col("unit") != "") & ~F.col("unit").contains("GJ")).select(
        F.lit("gas").alias("feed"), F.lit("bad_unit").alias("problem"), F.col("seq").cast("int")
    )
    return feed_level.unionByName(bad_units)


def check_price_bands(prices: DataFrame) -> DataFrame:
    """One row per month and failed plausibility rule: ``date_key, rule, value``."""
    spread = F.col("wti_usd") - F.col("wcs_usd")
    s_lo, s_hi = C.WTI_WCS_SPREAD_BAND
    fx_lo, fx_hi = C.FX_BAND
    g_lo, g_hi = C.GAS_PRICE_BAND
    any_null = F.lit(False)
    for c in ("wti_usd", "wcs_usd", "taux_usdcad", "wcs_cad", "gaz_cad_gj"):
        any_null = any_null | F.col(c).isNull()

    def rule(cond: Column, name: str, value: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("rule"), value.cast("double").alias("value")))

    rules = F.array(
        rule(F.col("wcs_usd") <= 0, "wcs_nonpositive", F.col("wcs_usd")),
        rule(~spread.between(s_lo, s_hi), "spread_out_of_band", spread),
        rule(~F.col("taux_usdcad").between(fx_lo, fx_hi), "fx_out_of_band", F.col("taux_usdcad")),
        rule(~F.col("gaz_cad_gj").between(g_lo, g_hi), "gas_out_of_band", F.col("gaz_cad_gj")),
        rule(F.col("gaz_prix_reporte"), "gas_carried", F.col("gaz_cad_gj")),
        rule(any_null, "null_price", F.lit(None)),
    )
    return (
        prices.select("date_key", F.explode(rules).alias("r"))
        .where(F.col("r").isNotNull())
        .select("date_key", "r.rule", "r.value")
    )


def check_gas_price(prices: DataFrame) -> DataFrame:
    """Gas price completeness, band and carried months; a row only when the test fails."""
    g_lo, g_hi = C.GAS_PRICE_BAND
    g = F.col("gaz_cad_gj")
    summary = prices.agg(
        F.count(F.lit(1)).alias("months"),
        F.count(g).alias("filled"),
        F.count_if((g < g_lo) | (g > g_hi)).alias("out_of_band"),
        F.count_if(F.col("gaz_prix_reporte")).alias("carried"),
    )
    return summary.where(
        (F.col("filled") < F.col("months")) | (F.col("out_of_band") > 0) | (F.col("carried") > C.MAX_CARRIED_GAS_MONTHS)
    )
