"""Data tests of the star schema.

A check returns its violating rows; no rows means it passes. Checks that
scan the same table put all their conditions into one aggregate. Each is
stated at the grain where its rule is defined (a product, a region, a
well-month), because an error can cancel out in an overall total.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.scalars import scalar_columns
from basinstar.operators.prices import check_gas_price

NOT_NULL_COLUMNS = (
    ("stg_production", ("uwi", "date_key", "volume_boe")),
    ("stg_wells", ("uwi", "latitude", "longitude")),
    ("stg_prices", ("date_key", "wcs_cad")),
    ("stg_costs", ("uwi", "date_key")),
    ("stg_emissions", ("uwi", "date_key")),
    ("dim_date", ("date_key", "date")),
    ("dim_puits", ("uwi",)),
    ("fact_production_enriched", ("uwi", "date_key")),
    ("fact_kpis_mensuels", ("date_key",)),
    ("fact_emissions_scope", ("date_key",)),
)
UNIQUE_COLUMNS = (("stg_wells", "uwi"), ("stg_prices", "date_key"), ("dim_date", "date_key"), ("dim_puits", "uwi"))
ACCEPTED_VALUES = (
    ("stg_production", "product_type", C.ACCEPTED_PRODUCTS),
    ("stg_production", "activity_type", C.ACCEPTED_ACTIVITIES),
    ("stg_emissions", "scope", (C.EMISSION_SCOPE,)),
    ("fact_emissions_scope", "scope", (C.EMISSION_SCOPE,)),
)
WARNING_CHECKS = ("check_relationship",)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, null_rows`` for checked columns holding nulls."""
    parts = []
    for table, cols in NOT_NULL_COLUMNS:
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(F.explode(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                for c in cols
            ])).alias("r")).select("r.*")
        )
    return _union(parts).where(F.col("null_rows") > 0)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, value, occurrences`` for repeated non-null key values."""
    parts = [
        tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        for t, c in UNIQUE_COLUMNS
    ]
    return _union(parts)


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, value, rows`` for values outside the accepted lists; nulls pass."""
    parts = [
        tables[t].where(F.col(c).isNotNull() & ~F.col(c).isin(*values))
        .groupBy(F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows")
        for t, c, values in ACCEPTED_VALUES
    ]
    return _union(parts)


def check_relationship(fact: DataFrame, wells: DataFrame) -> DataFrame:
    """Fact well ids with no exact match in the well dimension (a warning)."""
    return (
        fact.where(F.col("uwi").isNotNull())
        .join(wells.select("uwi"), "uwi", "left_anti")
        .groupBy("uwi")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_boe_factor(clean: DataFrame) -> DataFrame:
    """Products whose boe / raw volume strays more than 0.01 from the expected factor."""
    expected = F.create_map(*[F.lit(x) for kv in C.EXPECTED_BOE_FACTOR.items() for x in kv])
    stats = (
        clean.where((F.col("volume_brut") > 0) & F.col("product_type").isin(*C.EXPECTED_BOE_FACTOR))
        .withColumn("_ratio", F.col("volume_boe") / F.col("volume_brut"))
        .groupBy("product_type")
        .agg(F.min("_ratio").alias("min_ratio"), F.max("_ratio").alias("max_ratio"))
        .withColumn("expected", F.element_at(expected, F.col("product_type")))
    )
    tol = C.BOE_FACTOR_TOLERANCE
    return stats.where(
        (F.abs(F.col("min_ratio") - F.col("expected")) > tol) | (F.abs(F.col("max_ratio") - F.col("expected")) > tol)
    )


def _band_check(value: Column, product: Column, bands: dict) -> Column:
    out = F.lit(False)
    for p, (lo, hi) in bands.items():
        out = F.when(product == p, (value < lo) | (value > hi)).otherwise(out)
    return out


def check_opex_band(fact: DataFrame) -> DataFrame:
    """Products whose weighted OPEX per boe is outside its plausible band."""
    per = (
        fact.where(F.col("product_type").isin(*C.OPEX_PER_BOE_BANDS))
        .groupBy("product_type")
        .agg(F.sum("volume_boe").alias("volume_boe"), F.sum("opex_cad").alias("opex_cad"))
        .withColumn("opex_par_boe", F.try_divide(F.col("opex_cad"), F.col("volume_boe")))
    )
    return per.where((F.col("volume_boe") > 0) & _band_check(F.col("opex_par_boe"), F.col("product_type"), C.OPEX_PER_BOE_BANDS))


def check_carbon_intensity(kpis: DataFrame) -> DataFrame:
    """Named regions with implausible carbon intensity, and a residual region holding too much CO2."""
    per = kpis.groupBy("region").agg(F.sum("production_boe").alias("production_boe"), F.sum("co2_tonnes").alias("co2_tonnes"))
    total = per.agg(F.sum("co2_tonnes").alias("_all"))
    lo, hi = C.CARBON_INTENSITY_BAND
    intensity = F.try_divide(F.col("co2_tonnes"), F.col("production_boe"))
    residual = F.col("region") == C.RESIDUAL_REGION
    flagged = per.select("*", *scalar_columns(total)).select(
        "region", "production_boe", "co2_tonnes", intensity.alias("intensite_carbone"),
        F.when(
            ~F.coalesce(residual, F.lit(False)) & (F.col("production_boe") > 0) & ((intensity < lo) | (intensity > hi)),
            F.lit("intensity_out_of_band"),
        ).when(
            residual & (F.col("co2_tonnes") > F.lit(C.RESIDUAL_CO2_MAX_SHARE) * F.col("_all")),
            F.lit("residual_too_heavy"),
        ).alias("anomaly"),
    )
    return flagged.where(F.col("anomaly").isNotNull())


def check_emission_scope(emissions: DataFrame, fact: DataFrame) -> DataFrame:
    """CO2e on well ids without a production row that month, when above 1 % of all CO2e."""
    produced = fact.select("uwi", "date_key").distinct()
    orphan = (
        emissions.where(F.length("uwi") == C.WELL_ID_LENGTH)
        .join(produced, ["uwi", "date_key"], "left_anti")
        .agg(F.sum("co2eq_total").alias("_orphan"))
    )
    total = emissions.agg(F.sum("co2eq_total").alias("co2eq_total"))
    out = orphan.select("*", *scalar_columns(total)).select(
        F.coalesce(F.col("_orphan"), F.lit(0.0)).alias("co2eq_outside_production"),
        "co2eq_total",
    ).withColumn("share", F.try_divide(F.col("co2eq_outside_production"), F.col("co2eq_total")))
    return out.where(F.col("share") > C.ORPHAN_CO2E_MAX_SHARE)


def check_co2e_ratio(fact: DataFrame) -> DataFrame:
    lo, hi = C.CO2E_RATIO_BAND
    out = fact.agg(F.sum("co2_tonnes").alias("co2_tonnes"), F.sum("co2eq_tonnes").alias("co2eq_tonnes")).withColumn(
        "ratio", F.try_divide(F.col("co2eq_tonnes"), F.col("co2_tonnes"))
    )
    return out.where((F.col("co2_tonnes") > 0) & ((F.col("ratio") < lo) | (F.col("ratio") > hi)))


def check_revenue_coverage(fact: DataFrame) -> DataFrame:
    """Products with volume but no positive revenue; an all-null revenue is flagged too."""
    per = fact.groupBy("product_type").agg(
        F.sum("volume_boe").alias("volume_boe"), F.sum("revenu_estime_cad").alias("revenu_estime_cad")
    )
    return per.where(
        (F.col("volume_boe") > 0) & (F.col("revenu_estime_cad").isNull() | (F.col("revenu_estime_cad") <= 0))
    )


def check_shared_universe(costs: DataFrame, fact: DataFrame) -> DataFrame:
    """Well-months present in only one of the cost table and the production fact."""
    c = costs.select("uwi", "date_key").distinct()
    p = fact.select("uwi", "date_key").distinct()
    return (
        c.join(p, ["uwi", "date_key"], "left_anti").withColumn("side", F.lit("costs_only"))
        .unionByName(p.join(c, ["uwi", "date_key"], "left_anti").withColumn("side", F.lit("production_only")))
    )


# Every data test, given the staged base tables and the marts by name; each asks only for the tables it reads.
CHECKS = {
    "check_not_null": check_not_null,
    "check_unique": check_unique,
    "check_accepted_values": check_accepted_values,
    "check_relationship": lambda t: check_relationship(t["fact_production_enriched"], t["dim_puits"]),
    "check_boe_factor": lambda t: check_boe_factor(t["stg_production"]),
    "check_opex_band": lambda t: check_opex_band(t["fact_production_enriched"]),
    "check_carbon_intensity": lambda t: check_carbon_intensity(t["fact_kpis_mensuels"]),
    "check_emission_scope": lambda t: check_emission_scope(t["stg_emissions"], t["fact_production_enriched"]),
    "check_co2e_ratio": lambda t: check_co2e_ratio(t["fact_production_enriched"]),
    "check_gas_price": lambda t: check_gas_price(t["stg_prices"]),
    "check_revenue_coverage": lambda t: check_revenue_coverage(t["fact_production_enriched"]),
    "check_shared_universe": lambda t: check_shared_universe(t["stg_costs"], t["fact_production_enriched"]),
}


def all_checks(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The violations of every data test by name."""
    return {name: check(tables) for name, check in CHECKS.items()}


def summarise(checks: dict[str, DataFrame]) -> DataFrame:
    """``check_name, severity, violations, status`` for every check, in one plan."""
    parts = []
    for name, df in checks.items():
        severity = "warn" if name in WARNING_CHECKS else "error"
        parts.append(df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations"
        ))
    out = _union(parts)
    status = F.when(F.col("violations") == 0, F.lit("pass")).when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail"))
    return out.withColumn("status", status)


def build_status(summary_rows: list) -> str:
    """``fail`` when an error-severity data test has violations, otherwise ``pass``; warnings pass."""
    return "fail" if any(r["status"] == "fail" for r in summary_rows) else "pass"
