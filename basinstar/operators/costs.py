"""Rate-card costing of marketed well-month-product volumes.

Operating cost is a rate per boe for drilling and for maintenance, raised in
winter months and on well-month-products with a reported incident (both
uplifts compound). Capital cost is a base amount, raised for wells younger
than three years at the cost month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.calendar import year_month_text
from basinstar.operators.ranking import exact_percentiles
from basinstar.sources.sinks import ensure_checkpoint_dir

COST_COLUMNS = ("uwi", "date_key", "product_type", "opex_forage", "opex_maintenance", "opex_total", "capex", "devise")


def rate_table(spark, card: C.RateCard) -> DataFrame:
    """The rate card as a small table; rates below zero are floored at 0."""
    rows = [(p, max(0.0, float(d)), max(0.0, float(m))) for p, (d, m) in card.rates.items()]
    return spark.createDataFrame(rows, "product_type string, rate_drilling double, rate_maintenance double")


def incident_keys(incidents: DataFrame) -> DataFrame:
    """Distinct well-month-products with a reported incident; a null product matches nothing."""
    return (
        incidents.where(F.col("product_type").isNotNull())
        .select("uwi", F.col("production_month").alias("_month_text"), "product_type")
        .distinct()
        .withColumn("_incident", F.lit(True))
    )


def month_first_day(date_key: Column) -> Column:
    return F.make_date((date_key / 100).cast("int"), F.pmod(date_key, F.lit(100)).cast("int"), F.lit(1))


def well_costs(volumes: DataFrame, register: DataFrame, incidents: DataFrame, card: C.RateCard | None = None) -> DataFrame:
    """One cost row per positive marketed well-month-product of ``volumes``.

    The rate card has one row per product and is broadcast; incidents and the
    register are joined on their keys and left to adaptive execution, which
    broadcasts them only when their measured size allows.
    """
    card = card or C.RateCard()
    spark = volumes.sparkSession
    rates = rate_table(spark, card)
    d0, m0 = (max(0.0, float(r)) for r in card.rates[card.default_product])
    month_first = month_first_day(F.col("date_key"))
    base = (
        volumes.withColumn("_month_text", year_month_text(month_first))
        .join(F.broadcast(rates), "product_type", "left")
        .join(incident_keys(incidents), ["uwi", "_month_text", "product_type"], "left")
        .join(register.select("uwi", "spud_date"), "uwi", "left")
    )
    month = F.pmod(F.col("date_key"), F.lit(100))
    winter = F.when(month.isin(*card.winter_months), F.lit(card.winter_uplift)).otherwise(F.lit(1.0))
    incident = F.when(F.col("_incident"), F.lit(card.incident_uplift)).otherwise(F.lit(1.0))
    drilling = F.coalesce(F.col("rate_drilling"), F.lit(d0)) * F.col("volume_boe") * winter * incident
    maintenance = F.coalesce(F.col("rate_maintenance"), F.lit(m0)) * F.col("volume_boe") * winter * incident
    age_years = F.datediff(month_first, F.col("spud_date")) / F.lit(C.DAYS_PER_YEAR)
    recent = F.coalesce(age_years < F.lit(card.recent_max_age_years), F.lit(False))
    capex = F.lit(card.base_capex) * F.when(recent, F.lit(card.recent_capex_uplift)).otherwise(F.lit(1.0))
    return base.select(
        "uwi",
        "date_key",
        "product_type",
        drilling.alias("opex_forage"),
        maintenance.alias("opex_maintenance"),
        (drilling + maintenance).alias("opex_total"),
        capex.alias("capex"),
        F.lit(card.currency).alias("devise"),
    )


def opex_per_boe_rows(costs: DataFrame, volumes: DataFrame) -> DataFrame:
    """Cost rows with their boe and ``opex_per_boe``."""
    return costs.join(volumes.select("uwi", "date_key", "product_type", "volume_boe"), ["uwi", "date_key", "product_type"]).withColumn(
        "opex_per_boe", F.col("opex_total") / F.col("volume_boe")
    )


def _with_all_group(rows: DataFrame) -> DataFrame:
    return rows.unionByName(rows.withColumn("product_type", F.lit("ALL")))


def profile_costs(costs: DataFrame, volumes: DataFrame) -> DataFrame:
    """Exact 5th, 50th and 95th percentiles, weighted mean and out-of-band rows per product and overall."""
    ensure_checkpoint_dir(costs.sparkSession)
    rows = _with_all_group(opex_per_boe_rows(costs, volumes).select("product_type", "opex_total", "volume_boe", "opex_per_boe").checkpoint())
    lo, hi = C.COST_PROFILE_BAND
    stats = rows.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("opex_total") / F.sum("volume_boe")).alias("weighted"),
        F.count_if((F.col("opex_per_boe") < lo) | (F.col("opex_per_boe") > hi)).alias("outside_2_60"),
    )
    pct = exact_percentiles(rows, ["product_type"], "opex_per_boe", {"p05": 0.05, "p50": 0.50, "p95": 0.95})
    return stats.join(pct, "product_type", "left").select(
        "product_type", "rows", "p05", "p50", "p95", "weighted", "outside_2_60"
    )


def approx_opex_percentiles(costs: DataFrame, volumes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of opex per boe with a rank error of about 1/``accuracy``."""
    rows = _with_all_group(opex_per_boe_rows(costs, volumes))
    q = F.percentile_approx("opex_per_boe", [0.05, 0.50, 0.95], accuracy)
    return rows.groupBy("product_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "product_type", "rows",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )
