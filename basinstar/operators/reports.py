"""The tables behind the report's cards, charts and slicers, and role filtering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.calendar import key_to_month_index
from basinstar.functions.scalars import scalar_columns
from basinstar.operators import measures as M


def executive_cards(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return M.measures(rows, by).select(*by, "production_boe", "revenue", "opex_per_boe", "carbon_intensity")


def finance_cards(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return M.measures(rows, by).select(*by, "revenue", "opex", "opex_per_boe", "operating_margin")


def esg_cards(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return M.measures(rows, by).select(
        *by, "co2_scope1", "co2e_total", "carbon_intensity",
        F.lit(C.INTENSITY_TARGET_T_PER_BOE).alias("target"), "target_gap",
    )


def operations_cards(rows: DataFrame, wells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Producing wells of the fact; active and abandoned wells of the dimension (no date or product filter reaches them)."""
    fact_part = rows.groupBy(*by).agg(F.count_distinct("uwi").alias("producing_wells"), F.sum("volume_boe").alias("_boe"))
    dim_part = M.status_counts(wells, by).select(*by, "active_wells", "abandoned_wells")
    both = fact_part.join(dim_part, list(by), "left") if by else fact_part.select("*", *scalar_columns(dim_part))
    return both.select(
        *by,
        "producing_wells",
        F.try_divide(F.col("_boe"), F.col("producing_wells").cast("double")).alias("production_per_well"),
        F.coalesce("active_wells", F.lit(0)).alias("active_wells"),
        F.coalesce("abandoned_wells", F.lit(0)).alias("abandoned_wells"),
    )


def trend_cards(rows: DataFrame, calendar: DataFrame, by: Sequence[str] = (), varying: Column | None = None) -> DataFrame:
    """Last month, twelve-month figures and variability, from one monthly series.

    All but the variability end at the calendar's latest month. The variability
    covers the months for which ``varying`` holds (default: all).
    """
    monthly = rows.groupBy(*by, "date_key").agg(F.sum("volume_boe").alias("volume_boe"))
    varying = F.col("date_key").isNotNull() & (F.lit(True) if varying is None else varying)
    month = F.when(varying, F.col("volume_boe"))
    lag = key_to_month_index("_last") - key_to_month_index("date_key")
    figures = monthly.withColumn("_last", M.anchor(calendar)).groupBy(*by).agg(
        F.sum(F.when(lag == 0, F.col("volume_boe"))).alias("last_month_production"),
        F.sum(F.when(lag.between(0, 11), F.col("volume_boe"))).alias("annual_run_rate"),
        F.sum(F.when(lag.between(12, 23), F.col("volume_boe"))).alias("_prior"),
        F.try_divide(F.stddev_pop(month), F.avg(month)).alias("cv"),
    )
    change = F.coalesce(F.col("annual_run_rate"), F.lit(0.0)) - F.col("_prior")
    return figures.select(*by, "last_month_production", "annual_run_rate", F.try_divide(change, F.col("_prior")).alias("yoy_trend"), "cv")


def production_vs_price(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly production and the row-weighted mean heavy-crude price in CAD."""
    return rows.groupBy(*by, "date_key").agg(F.sum("volume_boe").alias("production_boe"), F.avg("wcs_cad").alias("avg_wcs_cad"))


def production_trend(rows: DataFrame, calendar: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return M.moving_average_3(M.monthly_series(rows, by), calendar, by)


def co2_by_region(scope: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scope.groupBy(*by, "region").agg(F.sum("co2_tonnes").alias("co2_tonnes"))


def operator_league(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Operators by production with a total row (one aggregation with grouping sets)."""
    out = rows.groupingSets([[*by, "operator_name"], [*by]], *by, "operator_name").agg(
        F.sum("volume_boe").alias("production_boe"),
        F.count_distinct("uwi").alias("producing_wells"),
        F.grouping("operator_name").alias("_g"),
    )
    return out.select(
        *by,
        "operator_name",
        (F.col("_g") == 1).alias("is_total"),
        "production_boe",
        "producing_wells",
        F.try_divide(F.col("production_boe"), F.col("producing_wells").cast("double")).alias("production_per_well"),
    ).orderBy(*by, F.col("is_total").asc(), F.desc_nulls_last("production_boe"))


def well_league(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Wells with their operator by production, and a total row (grouping sets)."""
    out = rows.groupingSets(
        [[*by, "uwi", "operator_name"], [*by]], *by, "uwi", "operator_name"
    ).agg(F.sum("volume_boe").alias("production_boe"), F.grouping("uwi").alias("_g"))
    return out.select(
        *by, "uwi", "operator_name", (F.col("_g") == 1).alias("is_total"), "production_boe"
    ).orderBy(*by, F.col("is_total").asc(), F.desc_nulls_last("production_boe"))


def well_map_points(rows: DataFrame, wells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One point per fact well known to the dimension, with attributes and tooltip sums."""
    per_well = rows.groupBy(*by, "uwi").agg(
        F.sum("volume_boe").alias("volume_boe"),
        F.sum("volume_brut").alias("volume_brut"),
        F.sum("wcs_cad").alias("wcs_cad_sum"),
        F.max("production_cumulative_boe").alias("cumulative_boe"),
        F.sum("revenu_estime_cad").alias("revenue"),
        F.avg("wcs_cad").alias("avg_wcs_cad"),
    )
    attrs = wells.select(
        "uwi", "latitude", "longitude", "status", "operator_name", "area", "region", "field",
        F.year("spud_date").alias("spud_year"), F.month("spud_date").alias("spud_month"),
    )
    return per_well.join(attrs, "uwi", "inner").select(
        *by, "uwi", "latitude", "longitude", "status", "operator_name", "area", "region", "field", "spud_year", "spud_month",
        "volume_boe", "volume_brut", "wcs_cad_sum", "cumulative_boe", "revenue", "avg_wcs_cad",
    )


def revenue_vs_cumulative(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue and, within each month, the rolling spud-cohort mean of running production.

    Per month, cohorts are averaged over the latest spud month present in
    that month's rows and the three calendar months before it. A month has at
    most one cohort per spud month, so its window stays small.
    """
    month = [*by, "date_key"]
    cohorts = rows.groupBy(*month, F.trunc("spud_date", "month").alias("spud_month")).agg(
        F.sum("revenu_estime_cad").alias("_revenue"), F.avg("production_cumulative_boe").alias("_mean")
    )
    latest = F.max("spud_month").over(Window.partitionBy(*month))
    return cohorts.withColumn("_latest", latest).groupBy(*month).agg(
        F.sum("_revenue").alias("revenue"),
        F.avg(F.when(F.col("spud_month") >= F.add_months("_latest", -3), F.col("_mean"))).alias("cohort_rolling"),
    )


def opex_waterfall(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """OPEX per region with running start and finish, then a total row.

    The region list is short (the land-grid regions and the residual one), so
    the running sum is a window over one small partition.
    """
    per = rows.groupBy(*by, "region").agg(F.sum("opex_cad").alias("opex"))
    order = [F.desc_nulls_last("opex"), F.asc_nulls_last("region")]
    w = Window.partitionBy(*(by or [F.lit(0)])).orderBy(*order)
    steps = per.select(
        *by,
        F.row_number().over(w).cast("int").alias("position"),
        "region",
        "opex",
        F.coalesce(F.sum("opex").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("start"),
    ).withColumn("finish", F.col("start") + F.col("opex"))
    total = per.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum("opex").alias("opex")).select(
        *by,
        (F.col("_n") + 1).cast("int").alias("position"),
        F.lit("Total").alias("region"),
        "opex",
        F.lit(0.0).alias("start"),
        F.col("opex").alias("finish"),
    )
    return steps.unionByName(total).orderBy(*by, "position")


def slicer_values(fact: DataFrame, wells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct non-null choices of every slicer as text."""
    parts = [
        ("product", fact, "product_type"),
        ("region", wells, "region"),
        ("operator", wells, "operator_name"),
        ("status", wells, "status"),
        ("uwi", wells, "uwi"),
        ("year", calendar, "annee"),
        ("month", calendar, "date_key"),
    ]
    out = None
    for name, df, col in parts:
        part = df.select(F.lit(name).alias("slicer"), F.col(col).cast("string").alias("value")).where(F.col("value").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def restrict_to_role(fact: DataFrame, wells: DataFrame, kpis: DataFrame, scope: DataFrame, role: str) -> tuple:
    """Row filters of a reporting role, applied before any measure.

    A regional role keeps its region's wells, the fact rows of those wells
    (exact id), and its region's KPI and emission rows. Admin keeps all.
    Roles are filters for reporting, not a security boundary.
    """
    if role == C.ADMIN_ROLE:
        return fact, wells, kpis, scope
    own = wells.where(F.col("region") == role)
    return (
        fact.join(own.select("uwi"), "uwi", "left_semi"),
        own,
        kpis.where(F.col("region") == role),
        scope.where(F.col("region") == role),
    )


def visible_to(region, roles: Sequence[str]):
    """Roles that may see a row of ``region``: Admin always, a regional role for its own region."""
    return F.filter(
        F.array(*[F.lit(r) if r == C.ADMIN_ROLE else F.when(region == r, F.lit(r)) for r in roles]),
        lambda x: x.isNotNull(),
    )


def role_kpis(fact: DataFrame, wells: DataFrame, kpis: DataFrame, scope: DataFrame, roles: Sequence[str] = C.REPORT_ROLES) -> DataFrame:
    """Headline figures per reporting role in one pass over each table.

    The fact is added up per well first. Each row is then tagged with the roles that may see it (Admin, plus the role of
    its region), exploded, and aggregated by role; the same rule as
    :func:`restrict_to_role`, without reading the fact once per role.
    """
    tagged_fact = (
        M.star_rows(M.well_totals(fact), wells)
        .select("*", F.explode(visible_to(F.col("region"), roles)).alias("role"))
    )
    figures = M.measures(tagged_fact, ["role"]).select("role", "production_boe", "revenue", "opex_per_boe", "carbon_intensity")
    well_rows = wells.select(F.explode(visible_to(F.col("region"), roles)).alias("role")).groupBy("role").agg(
        F.count(F.lit(1)).alias("wells")
    )
    kpi_co2 = kpis.select("co2_tonnes", F.explode(visible_to(F.col("region"), roles)).alias("role")).groupBy("role").agg(
        F.sum("co2_tonnes").alias("kpi_co2")
    )
    scope_co2 = scope.select("co2_tonnes", F.explode(visible_to(F.col("region"), roles)).alias("role")).groupBy("role").agg(
        F.sum("co2_tonnes").alias("scope_co2")
    )
    all_roles = fact.sparkSession.createDataFrame([(r,) for r in roles], "role string")
    return (
        all_roles.join(figures, "role", "left")
        .join(well_rows, "role", "left")
        .join(kpi_co2, "role", "left")
        .join(scope_co2, "role", "left")
        .select(
            "role", "production_boe", "revenue", "opex_per_boe", "carbon_intensity",
            F.coalesce(F.col("wells"), F.lit(0)).cast("long").alias("wells"), "kpi_co2", "scope_co2",
        )
    )


WELL_SELECTIONS = ("region", "status", "operator_name", "uwi")
SELECTION_COLUMNS = (*WELL_SELECTIONS, "product", "year", "month")


def check_selection(selection: dict) -> None:
    """Refuse a selection on a column that no slicer offers."""
    unknown = sorted(set(selection) - set(SELECTION_COLUMNS))
    if unknown:
        raise ValueError(f"no slicer for {', '.join(unknown)}; there are {', '.join(SELECTION_COLUMNS)}")


def in_months(selection: dict) -> Column:
    """Whether ``date_key`` lies in the selected years and months; true for all rows if none is selected."""
    chosen = F.lit(True)
    if "year" in selection:
        years = (F.col("date_key").between(int(y) * 100, int(y) * 100 + 99) for y in selection["year"])
        chosen = reduce(Column.__or__, years, F.lit(False))
    if "month" in selection:
        chosen &= F.col("date_key").isin(*selection["month"])
    return chosen


def slice_star(fact: DataFrame, wells: DataFrame, selection: dict) -> DataFrame:
    """Fact rows kept by a user selection: values within a column are alternatives, columns combine.

    Well attributes filter the dimension first; fact rows are then kept
    through a semi join on the upper-cased, trimmed well id. ``product``
    filters the fact's product, ``year`` (2026) and ``month`` (202601) its
    month key. Any other column raises an error.
    """
    check_selection(selection)
    kept_wells = wells
    for col in WELL_SELECTIONS:
        if col in selection:
            kept_wells = kept_wells.where(F.col(col).isin(*selection[col]))
    rows = fact
    if "product" in selection:
        rows = rows.where(F.col("product_type").isin(*selection["product"]))
    if {"year", "month"} & set(selection):
        rows = rows.where(in_months(selection))
    if any(col in selection for col in WELL_SELECTIONS):
        keys = kept_wells.select(F.upper(F.trim("uwi")).alias("_k")).distinct()
        rows = rows.withColumn("_k", F.upper(F.trim("uwi"))).join(keys, "_k", "left_semi").drop("_k")
    return rows


def linked_slicer_values(fact: DataFrame, wells: DataFrame, calendar: DataFrame, regions: DataFrame, selection: dict) -> DataFrame:
    """Choices that each slicer still offers under the selections made on the others.

    Selections reach the fact from its dimensions, never the other way: wells don't
    depend on months or products, and the region list is always whole.
    """
    def offered(slicer: str, df: DataFrame, col: str) -> DataFrame:
        return df.select(F.lit(slicer).alias("slicer"), F.col(col).cast("string").alias("value")).where("value IS NOT NULL")

    def under_others(df: DataFrame, own: str, columns: dict[str, str]) -> DataFrame:
        for key, col in columns.items():
            if key in selection and key != own:
                df = df.where(F.col(col).isin(*selection[key]))
        return df

    products = slice_star(fact, wells, {key: values for key, values in selection.items() if key != "product"})
    parts = [offered("region", regions, "region"), offered("product", products, "product_type")]
    of_wells = {col: col for col in WELL_SELECTIONS}
    for slicer, col in (("operator", "operator_name"), ("status", "status"), ("uwi", "uwi")):
        parts.append(offered(slicer, under_others(wells, col, of_wells), col))
    of_months = {"year": "annee", "month": "date_key"}
    for slicer, col in of_months.items():
        parts.append(offered(slicer, under_others(calendar, slicer, of_months), col))
    return reduce(DataFrame.unionByName, parts).distinct()


def sliced_cards(fact: DataFrame, wells: DataFrame, selection: dict) -> DataFrame:
    rows = slice_star(fact, wells, selection)
    return M.measures(rows, []).select("production_boe", "revenue", "opex_per_boe", "carbon_intensity", "producing_wells")
