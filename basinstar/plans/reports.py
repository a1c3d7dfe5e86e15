"""Report queries: measures, cards, charts, slicers, roles and forecasts over the star.

Each takes ``(spark, root)`` and builds the star lazily from the landed
inputs; a fact row's well attributes come from the well dimension by exact
id, and are null when the id is unknown to it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinstar import config as C
from basinstar.operators import explanations
from basinstar.operators import forecast as FC
from basinstar.operators import measures as M
from basinstar.operators import reconciliation as RC
from basinstar.operators import report_pages as RP
from basinstar.operators import reports as R
from basinstar.operators import well_bitmaps as WB
from basinstar.operators.filings import marketed
from basinstar.plans.star import stored_workload
from basinstar.plans.workload import Workload
from basinstar.sources.sinks import new_run_folder, read_current, write_table

# The selection behind the sliced headline cards: values within a column are alternatives.
DEFAULT_SELECTION = {"region": ("Nord", "Central"), "status": ("ACTIVE",), "product": ("GAS",), "year": (2025,)}

# The selections under which the remaining slicer choices are listed.
DEFAULT_LINKED_SELECTION = {"year": (2025,), "month": (202503,), "region": ("Nord", "Central"), "status": ("ACTIVE",), "product": ("GAS",)}


# The half-year of oil and gas from active wells that is exported.
DEFAULT_EXPORT_SELECTION = {"month": tuple(range(202601, 202607)), "product": ("OIL", "GAS"), "status": ("ACTIVE",)}


def _star(spark: SparkSession, root: str, as_of: date, *attributes: str) -> tuple[Workload, DataFrame]:
    w = Workload(spark, root, as_of)
    return w, M.star_rows(w.fact_production, w.dim_well, attributes or ("region",))


def measures_by_region(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return M.measures_by_region(M.star_rows(M.well_totals(w.fact_production), w.dim_well))


def last_month_production(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w, rows = _star(spark, root, as_of)
    return M.last_month_production(rows, w.dim_date, ["region"]).select("region", "anchor_date_key", "production_boe")


def production_ma3(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w, rows = _star(spark, root, as_of)
    return M.moving_average_3(M.monthly_series(rows, ["region"]), w.dim_date, ["region"])


def trailing_year_trend(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w, rows = _star(spark, root, as_of)
    return M.trailing_year_trend(rows, w.dim_date, ["region"])


def region_share(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return M.region_share(_star(spark, root, as_of)[1])


def production_variability(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return M.production_variability(_star(spark, root, as_of)[1], ["region"]).select(
        "region", "months", "monthly_mean", "monthly_stddev", "cv"
    )


def well_revenue_rank(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return M.well_revenue_rank(w.fact_production, w.dim_well)


def well_status_counts(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return M.status_counts(Workload(spark, root, as_of).dim_well, ["region"]).select(
        "region", "wells", "active_wells", "abandoned_wells"
    )


def spud_cohort_rolling_avg(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return M.spud_cohort_rolling_avg(_star(spark, root, as_of, "region", "spud_date")[1])


def approx_producing_wells(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return M.approx_producing_wells(_star(spark, root, as_of)[1])


def producing_wells_by_span(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Distinct producing wells for every span of months, from a stored table of bitmaps by month and region."""
    out = new_run_folder(spark, "producing_wells_by_span")
    w = Workload(spark, root, as_of)
    write_table(WB.well_months(marketed(w.clean_filings)), f"{out}/well_months")  # the production fact has the same lines
    produced = read_current(spark, f"{out}/well_months")
    write_table(WB.well_bitmaps(produced, w.dim_well, WB.number_wells(produced)), f"{out}/well_bitmaps")
    return WB.wells_by_span(read_current(spark, f"{out}/well_bitmaps"), w.dim_date)


def executive_cards(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.executive_cards(Workload(spark, root, as_of).fact_production)


def operations_cards(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return R.operations_cards(w.fact_production, w.dim_well)


def finance_cards(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.finance_cards(Workload(spark, root, as_of).fact_production)


def esg_cards(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.esg_cards(Workload(spark, root, as_of).fact_production)


def trend_cards(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return R.trend_cards(w.fact_production, w.dim_date)


def production_vs_price(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.production_vs_price(Workload(spark, root, as_of).fact_production)


def production_trend(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return R.production_trend(w.fact_production, w.dim_date)


def co2_by_region(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.co2_by_region(Workload(spark, root, as_of).fact_emissions_scope)


def operator_league(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.operator_league(_star(spark, root, as_of, "operator_name")[1])


def well_league(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.well_league(_star(spark, root, as_of, "operator_name")[1])


def well_map_points(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return R.well_map_points(w.fact_production, w.dim_well)


def revenue_vs_cumulative(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.revenue_vs_cumulative(_star(spark, root, as_of, "spud_date")[1])


def opex_waterfall(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return R.opex_waterfall(_star(spark, root, as_of)[1])


def slicer_values(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return R.slicer_values(w.fact_production, w.dim_well, w.dim_date)


def linked_slicer_values(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF, selection: dict | None = None) -> DataFrame:
    """What each slicer offers once the other selections are made."""
    w = Workload(spark, root, as_of)
    return R.linked_slicer_values(w.fact_production, w.dim_well, w.dim_date, w.dim_region, selection or DEFAULT_LINKED_SELECTION)


def role_restricted_kpis(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Headline figures per role. All three facts rest on the base tables, so these are stored first and computed once."""
    w = stored_workload(spark, root, new_run_folder(spark, "role_restricted_kpis"), as_of)
    return R.role_kpis(w.fact_production, w.dim_well, w.fact_monthly_kpis, w.fact_emissions_scope)


def sliced_cards(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF, selection: dict | None = None) -> DataFrame:
    w = Workload(spark, root, as_of)
    return R.sliced_cards(w.fact_production, w.dim_well, selection or DEFAULT_SELECTION)


def export_report_pages(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF, selection: dict | None = None) -> DataFrame:
    """Every card, chart and table of the report for each role under one selection.

    The extract is stored with a folder per role, so that a role's part can be handed out alone.
    """
    selection = selection or DEFAULT_EXPORT_SELECTION
    R.check_selection(selection)
    out = new_run_folder(spark, "export_report_pages")
    w = stored_workload(spark, root, out, as_of)
    write_table(w.dim_well, f"{out}/dim_puits")  # the view reads it once for each of its tables
    w.dim_well = read_current(spark, f"{out}/dim_puits")
    view = RP.report_view(w.fact_production, w.dim_well, w.dim_date, w.fact_emissions_scope, selection)
    write_table(view.history, f"{out}/history", partition_by=["role"])
    view = replace(view, history=read_current(spark, f"{out}/history"))
    write_table(RP.report_cells(view), f"{out}/report_pages", partition_by=["role"])
    return read_current(spark, f"{out}/report_pages").select(*RP.CELLS)


def forecast_production_trend(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w, rows = _star(spark, root, as_of)
    return FC.linear_trend_forecast(rows, w.dim_date, ["region"])


def reconcile_production_forecasts(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Six-month forecasts per well, operator and region that add up."""
    w = Workload(spark, root, as_of)
    nodes = RC.own_forecasts(marketed(w.clean_filings), w.dim_well, w.dim_date)  # the production fact has the same lines
    path = f"{new_run_folder(spark, 'reconcile_production_forecasts')}/own_forecasts"
    write_table(nodes, path)
    return RC.reconcile(read_current(spark, path))


def backtest_production_forecast(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """How the trend forecast would have done over the last six months, per region."""
    w, rows = _star(spark, root, as_of)
    return FC.backtest_trend_forecast(rows, w.dim_date, "region")


def forecast_production_smoothing(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF, by: str = "region") -> DataFrame:
    """Holt forecasts per region by default; ``by`` may also be ``uwi`` or ``operator_name``."""
    w, rows = _star(spark, root, as_of, "region", "operator_name")
    return FC.smoothing_forecast(rows, w.dim_date, by)


def revenue_bridge(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """What moved revenue from one year to the next: prices, volumes, new wells or stopped ones."""
    w = Workload(spark, root, as_of)
    return explanations.revenue_bridge(w.fact_production, w.dim_well, w.dim_date)


def explain_opex_gaps(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Whether a region is dear because of what it produces or because of how it produces."""
    w = Workload(spark, root, as_of)
    return explanations.opex_gaps(w.fact_production, w.dim_well)
