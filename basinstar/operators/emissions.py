"""Direct (Scope 1) emissions from declared fuel, vent and flare gas.

Wells declare a little gas themselves; facilities declare nearly all of it.
Facility emissions are spread over the same operator's producing wells in the
month, in proportion to their marketed boe, and never across operators.
Facility emissions of an operator without production that month stay under
the facility's own code. Every branch is an aggregate first, so a large
operator or facility is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.scalars import scalar_columns

EMISSION_COLUMNS = (
    "uwi", "date_key", "co2_tonnes", "ch4_tonnes", "co2eq_total", "scope",
    "co2eq_declare_puits", "co2eq_reparti_installation", "co2eq_hors_puits",
)
ORIGIN_DECLARED = "declared"
ORIGIN_ALLOCATED = "allocated"
ORIGIN_UNALLOCATED = "unallocated"


def _factor(index: int) -> Column:
    expr = None
    for activity, factors in C.EMISSION_FACTORS_KG_PER_M3.items():
        cond = F.col("activity_type") == activity
        expr = F.when(cond, F.lit(factors[index])) if expr is None else expr.when(cond, F.lit(factors[index]))
    return expr


def co2e(co2: Column, ch4: Column) -> Column:
    return co2 + F.lit(C.CH4_GWP) * ch4


def emitting_lines(clean: DataFrame) -> DataFrame:
    """Gas lines burnt or released, with ``volume_m3``, tonnes and an ``is_well`` flag.

    An id of exactly 16 characters is a well; any other id is a facility.
    """
    vol = F.col("volume_brut") * F.lit(C.GAS_M3_PER_FILED_UNIT)
    return (
        clean.where(
            (F.col("product_type") == "GAS")
            & F.col("activity_type").isin(*C.EMITTING_ACTIVITIES)
            & F.col("uwi").isNotNull()
            & F.col("operator_id").isNotNull()
            & F.col("date_key").isNotNull()
        )
        .select("operator_id", "uwi", "date_key", "activity_type", vol.alias("volume_m3"))
        .where(F.col("volume_m3") > 0)
        .select(
            "*",
            (F.col("volume_m3") * _factor(0) / 1000.0).alias("co2_tonnes"),
            (F.col("volume_m3") * _factor(1) / 1000.0).alias("ch4_tonnes"),
            (F.length("uwi") == C.WELL_ID_LENGTH).alias("is_well"),
        )
    )


def direct_well_emissions(lines: DataFrame) -> DataFrame:
    """Emissions declared at wells, per well and month, whether or not the well produced."""
    return (
        lines.where(F.col("is_well"))
        .groupBy("uwi", "date_key")
        .agg(F.sum("co2_tonnes").alias("co2_tonnes"), F.sum("ch4_tonnes").alias("ch4_tonnes"))
    )


def facility_totals(lines: DataFrame) -> DataFrame:
    """Facility tonnes per operator and month."""
    return (
        lines.where(~F.col("is_well"))
        .groupBy("operator_id", "date_key")
        .agg(F.sum("co2_tonnes").alias("fac_co2"), F.sum("ch4_tonnes").alias("fac_ch4"))
    )


def production_weights(weights: DataFrame) -> DataFrame:
    """Each well's share of its operator's marketed boe in the month.

    The operator total is an aggregate joined back, not a window over the
    operator: a large operator would otherwise sit in one task.
    """
    totals = weights.groupBy("operator_id", "date_key").agg(F.sum("volume_boe").alias("_op_boe"))
    return weights.join(totals, ["operator_id", "date_key"]).select(
        "operator_id", "uwi", "date_key", (F.col("volume_boe") / F.col("_op_boe")).alias("weight")
    )


def allocate_facility_emissions(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Facility tonnes spread over the operator's producing wells by boe share."""
    fac = facility_totals(lines)
    return production_weights(weights).join(fac, ["operator_id", "date_key"]).select(
        "operator_id", "uwi", "date_key",
        (F.col("fac_co2") * F.col("weight")).alias("co2_tonnes"),
        (F.col("fac_ch4") * F.col("weight")).alias("ch4_tonnes"),
    )


def unallocated_emissions(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Facility emissions whose operator has no marketed production that month, per facility."""
    producing = weights.select("operator_id", "date_key").distinct()
    tonnes = [F.sum(gas).alias(gas) for gas in ("co2_tonnes", "ch4_tonnes")]
    return (
        lines.where(~F.col("is_well"))
        .groupBy("operator_id", "uwi", "date_key")
        .agg(*tonnes)
        .join(producing, ["operator_id", "date_key"], "left_anti")
        .groupBy(F.col("uwi").alias("facility_id"), "date_key")
        .agg(*tonnes)
        .withColumn("co2eq_total", co2e(F.col("co2_tonnes"), F.col("ch4_tonnes")))
    )


def well_emissions(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Scope 1 emissions per id and month from the three origins, with CO2e per origin."""
    declared = direct_well_emissions(lines).withColumn("origin", F.lit(ORIGIN_DECLARED))
    allocated = (
        allocate_facility_emissions(lines, weights)
        .groupBy("uwi", "date_key")
        .agg(F.sum("co2_tonnes").alias("co2_tonnes"), F.sum("ch4_tonnes").alias("ch4_tonnes"))
        .withColumn("origin", F.lit(ORIGIN_ALLOCATED))
    )
    unallocated = unallocated_emissions(lines, weights).select(
        F.col("facility_id").alias("uwi"), "date_key", "co2_tonnes", "ch4_tonnes", F.lit(ORIGIN_UNALLOCATED).alias("origin")
    )
    rows = declared.unionByName(allocated).unionByName(unallocated)
    branch = co2e(F.col("co2_tonnes"), F.col("ch4_tonnes"))

    def of(origin: str) -> Column:
        return F.sum(F.when(F.col("origin") == origin, branch).otherwise(F.lit(0.0)))

    out = rows.groupBy("uwi", "date_key").agg(
        F.sum("co2_tonnes").alias("co2_tonnes"),
        F.sum("ch4_tonnes").alias("ch4_tonnes"),
        of(ORIGIN_DECLARED).alias("co2eq_declare_puits"),
        of(ORIGIN_ALLOCATED).alias("co2eq_reparti_installation"),
        of(ORIGIN_UNALLOCATED).alias("co2eq_hors_puits"),
    )
    return out.select(
        "uwi", "date_key", "co2_tonnes", "ch4_tonnes",
        co2e(F.col("co2_tonnes"), F.col("ch4_tonnes")).alias("co2eq_total"),
        F.lit(C.EMISSION_SCOPE).alias("scope"),
        "co2eq_declare_puits", "co2eq_reparti_installation", "co2eq_hors_puits",
    )


def facility_share(lines: DataFrame) -> DataFrame:
    """Pathways present, emitting line count and the facilities' share of emitting volume."""
    return lines.agg(
        F.array_sort(F.collect_set("activity_type")).alias("pathways"),
        F.count(F.lit(1)).alias("emitting_lines"),
        F.try_divide(F.sum(F.when(~F.col("is_well"), F.col("volume_m3")).otherwise(F.lit(0.0))), F.sum("volume_m3")).alias("facility_share"),
    )


def reconcile_emissions(lines: DataFrame, emissions: DataFrame, volumes: DataFrame) -> DataFrame:
    """Declared against output CO2e, the unallocated mass and CO2e per marketed boe, as one row.

    Conservation cannot reveal unallocated mass, which stays in the output,
    so that mass is reported on its own.
    """
    declared = lines.agg(F.sum(co2e(F.col("co2_tonnes"), F.col("ch4_tonnes"))).alias("declared_co2e"))
    output = emissions.agg(
        F.sum("co2eq_total").alias("output_co2e"),
        F.sum("co2eq_hors_puits").alias("unallocated_co2e"),
        F.count_distinct("uwi").alias("emitters"),
        F.sum("co2_tonnes").alias("co2_tonnes"),
        F.sum("ch4_tonnes").alias("ch4_tonnes"),
    )
    boe = volumes.agg(F.sum("volume_boe").alias("_boe"))
    conservation = F.try_divide(F.col("output_co2e"), F.col("declared_co2e"))
    return declared.select("*", *scalar_columns(output), *scalar_columns(boe)).select(
        "declared_co2e",
        "output_co2e",
        conservation.alias("conservation"),
        (conservation < C.EMISSION_CONSERVATION_ALERT).alias("alert"),
        "unallocated_co2e",
        F.try_divide(F.col("unallocated_co2e"), F.col("output_co2e")).alias("unallocated_share"),
        "emitters",
        "co2_tonnes",
        "ch4_tonnes",
        F.try_divide(F.col("output_co2e"), F.col("_boe")).alias("co2e_per_boe"),
    )


def _operator_months(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Per filing operator and month: tonnes, CO2e filed at wells and at facilities, and marketed boe.

    An amount is null where the operator has no such line that month.
    """
    line_co2e = co2e(F.col("co2_tonnes"), F.col("ch4_tonnes"))
    emitted = lines.groupBy("operator_id", "date_key").agg(
        F.sum("co2_tonnes").alias("co2_tonnes"),
        F.sum("ch4_tonnes").alias("ch4_tonnes"),
        F.sum(F.when(F.col("is_well"), line_co2e)).alias("well_co2e"),
        F.sum(F.when(~F.col("is_well"), line_co2e)).alias("facility_co2e"),
    )
    boe = weights.groupBy("operator_id", "date_key").agg(F.sum("volume_boe").alias("boe"))
    return emitted.join(boe, ["operator_id", "date_key"], "full")


def emissions_by_operator(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Emissions and marketed boe per filing operator and month, with CO2e by origin.

    Every emitting line counts for the operator that filed it. Facility emissions are
    allocated in months in which the operator has marketed production, and
    unallocated in others. An amount without lines is 0.
    """
    months = _operator_months(lines, weights).fillna(0.0, ["co2_tonnes", "ch4_tonnes", "well_co2e", "facility_co2e"])
    total = co2e(F.col("co2_tonnes"), F.col("ch4_tonnes"))
    return months.select(
        "operator_id", "date_key", "co2_tonnes", "ch4_tonnes",
        total.alias("co2e_total"),
        F.col("well_co2e").alias("co2e_declared"),
        F.when(F.col("boe").isNotNull(), F.col("facility_co2e")).otherwise(F.lit(0.0)).alias("co2e_allocated"),
        F.when(F.col("boe").isNull(), F.col("facility_co2e")).otherwise(F.lit(0.0)).alias("co2e_unallocated"),
        F.coalesce("boe", F.lit(0.0)).alias("production_boe"),
        F.try_divide(total, F.col("boe")).alias("co2e_per_boe"),
    )


def operator_carbon_intensity(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Declared emissions and marketed boe per filing operator over the window, with intensity.

    Every emitting line counts for the operator that filed it, wells and
    facilities alike, so the operator's total does not depend on allocation;
    the part that could not be allocated (facility emissions in months without
    the operator's production) is shown on its own. Operators that only
    produce or only emit appear with the other side null.
    """
    unallocated = F.when(F.col("boe").isNull(), F.coalesce("facility_co2e", F.lit(0.0))).otherwise(F.lit(0.0))
    totals = _operator_months(lines, weights).groupBy("operator_id").agg(
        F.sum("boe").alias("volume_boe"),
        F.sum("co2_tonnes").alias("co2_tonnes"),
        F.sum(co2e(F.col("co2_tonnes"), F.col("ch4_tonnes"))).alias("co2e_tonnes"),
        F.sum(F.when(F.col("co2_tonnes").isNotNull(), unallocated)).alias("unallocated_co2e"),
    )
    return totals.withColumn("carbon_intensity", F.try_divide(F.col("co2_tonnes"), F.col("volume_boe")))
