"""Report pages under roles and selections, worked out by hand on a small star. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basinstar.operators import report_pages
from basinstar.operators import reports as R
from basinstar.plans import reports
from basinstar.plans import star as star_plans

FACT = (
    "date_key int, uwi string, product_type string, volume_boe double, volume_brut double, wcs_cad double, revenu_estime_cad double, "
    "opex_cad double, co2_tonnes double, co2eq_tonnes double, production_cumulative_boe double"
)
WELLS = "uwi string, operator_name string, region string, status string, area string, field string, latitude double, longitude double, spud_date date"


@pytest.fixture(scope="module")
def star(spark):
    def line(month, uwi, product, boe, cumulative):
        return month, uwi, product, boe, boe / 2, 50.0, boe * 10, boe * 4, boe / 100, boe / 50, cumulative

    fact = [
        line(202412, "n1", "OIL", 1000.0, 1000.0), line(202511, "n1", "OIL", 30.0, 1030.0), line(202512, "n1", "OIL", 60.0, 1090.0),
        line(202601, "n1", "OIL", 90.0, 1180.0), line(202602, "n1", "OIL", 120.0, 1307.0), line(202602, "n1", "GAS", 7.0, 1307.0),
        line(202602, "n2", "OIL", 500.0, 500.0), line(202601, "s1 ", "OIL", 11.0, 11.0), line(202602, "s1", "OIL", 40.0, 51.0),
        line(None, "n1", "OIL", 5.0, None),
    ]
    wells = [
        ("n1", "A", "Nord", "ACTIVE", "x", "f", 56.0, -115.0, None), ("n2", "A", "Nord", "ABANDONED", "x", "f", 57.0, -115.0, None),
        ("n3", "B", "Nord", "ACTIVE", "x", "f", 57.0, -116.0, None), ("s1", None, "Sud", "ACTIVE", "x", "f", None, None, None),
    ]
    months = [202412, 202511, 202512, 202601, 202602, 202603]
    emissions = [(202601, "Nord", 1.0), (202602, "Nord", 2.0), (202602, "Sud", 4.0), (202602, "Non classé", 8.0), (202512, "Nord", 16.0)]
    return (
        spark.createDataFrame(fact, FACT), spark.createDataFrame(wells, WELLS).withColumn("spud_date", F.lit("2020-01-15").cast("date")),
        spark.createDataFrame([(m,) for m in months], "date_key int"), spark.createDataFrame(emissions, "date_key int, region string, co2_tonnes double"),
    )


def cells(view):
    return {(r.role, r.report, r["item"], r.measure): r.value for r in report_pages.report_cells(view).collect()}


def test_roles_under_a_selection(star):
    got = cells(report_pages.report_view(*star, {"month": (202601, 202602), "product": ("OIL",), "status": ("ACTIVE",)}, ("Nord", "Sud", "Ouest", "Admin")))

    def page(role, report, item=""):
        return {measure: value for (r, p, i, measure), value in got.items() if (r, p, i) == (role, report, item)}

    # n2 is abandoned and the gas isn't selected: 90 and 120 of n1 are left.
    assert page("Nord", "executive_cards") == pytest.approx({"production_boe": 210, "revenue": 2100, "opex_per_boe": 4, "carbon_intensity": 0.01})
    # The counts of active and abandoned wells don't depend on the selection.
    assert page("Nord", "operations_cards") == {"producing_wells": 1, "production_per_well": 210, "active_wells": 2, "abandoned_wells": 1}
    assert page("Sud", "operations_cards") == {"producing_wells": 1, "production_per_well": 40, "active_wells": 1, "abandoned_wells": 0}
    # Twelve months to 202602: 30 + 60 + 90 + 120; the twelve before: 1000. The variability covers 90 and 120 alone.
    assert page("Nord", "trend_cards") == pytest.approx({"last_month_production": 120, "annual_run_rate": 300, "yoy_trend": -0.7, "cv": 15 / 105})
    assert page("Nord", "production_trend", "202601") == {"production_boe": 90, "ma3": 60}
    assert page("Nord", "production_trend", "202602") == {"production_boe": 120, "ma3": 90}
    assert not page("Nord", "production_trend", "202512")
    assert page("Nord", "revenue_vs_cumulative", "202602") == {"revenue": 1200, "cohort_rolling": 1307}
    assert page("Nord", "co2_by_region", "Nord") == {"co2_tonnes": 3} and not page("Nord", "co2_by_region", "Sud")
    # "s1 " matches its well only when trimmed: the selection finds it, the Sud role and the map need the exact id.
    assert page("Admin", "executive_cards")["production_boe"] == 261 and page("Sud", "executive_cards")["production_boe"] == 40
    assert page("Admin", "operator_league", None) == {"production_boe": 51, "producing_wells": 2, "production_per_well": 25.5}
    assert page("Admin", "opex_waterfall", "Nord") == {"opex": 840, "start": 0, "finish": 840}
    assert page("Admin", "opex_waterfall", "Sud") == {"opex": 160, "start": 840, "finish": 1000}
    assert page("Admin", "well_league", "s1 ") == {"production_boe": 11} and not page("Admin", "well_map_points", "s1 ")
    assert page("Sud", "well_map_points", "s1")["latitude"] is None
    # A role without wells still has its cards.
    assert page("Ouest", "executive_cards") == dict.fromkeys(("production_boe", "revenue", "opex_per_boe", "carbon_intensity"))
    assert page("Ouest", "operations_cards") == {"producing_wells": 0, "production_per_well": None, "active_wells": 0, "abandoned_wells": 0}
    assert page("Ouest", "esg_cards")["target"] == 0.04
    assert all(item != "Total" for _, _, item, _ in got)


def test_pages_without_a_selection_are_the_plain_reports(star):
    fact, wells, calendar, emissions = star
    got = cells(report_pages.report_view(*star, {}, ("Admin",)))
    for report, table in (
        ("executive_cards", R.executive_cards(fact)), ("operations_cards", R.operations_cards(fact, wells)), ("trend_cards", R.trend_cards(fact, calendar)),
    ):
        assert {m: v for (_, p, _, m), v in got.items() if p == report} == pytest.approx(table.first().asDict())
    assert got["Admin", "production_vs_price", None, "production_boe"] == 5


def test_a_region_reaches_wells_production_and_emissions(star):
    got = cells(report_pages.report_view(*star, {"region": ("Sud",), "year": (2026,)}, ("Nord", "Admin")))
    assert got["Admin", "executive_cards", "", "production_boe"] == 51 and got["Nord", "executive_cards", "", "production_boe"] is None
    assert got["Admin", "operations_cards", "", "active_wells"] == 1 and got["Nord", "operations_cards", "", "active_wells"] == 0
    assert {i for _, p, i, _ in got if p == "co2_by_region"} == {"Sud"}


def test_unknown_selections_are_refused_before_any_work(star, spark, tiny):
    with pytest.raises(ValueError, match="colour"):
        report_pages.report_view(*star, {"colour": ("red",)})
    with pytest.raises(ValueError, match="colour"):
        reports.export_report_pages(spark, tiny, selection={"colour": ("red",)})


def test_each_role_can_be_read_alone(spark, tiny):
    extract = reports.export_report_pages(spark, tiny)
    assert extract.columns == ["role", "report", "item", "measure", "value"]
    assert extract.count() == extract.select("role", "report", "item", "measure").distinct().count()
    folder = os.path.dirname(os.path.dirname(extract.inputFiles()[0]))
    alone = spark.read.parquet(f"{folder}/role=Nord")
    assert alone.count() == extract.where("role = 'Nord'").count() > 0


def test_the_export_reads_a_stored_well_dimension(spark, tiny):
    pages = reports.export_report_pages(spark, tiny).inputFiles()[0].removeprefix("file://")
    stored = spark.read.parquet(f"{pages.split('/report_pages/')[0]}/dim_puits/parquet")
    assert stored.count() == star_plans.build_dim_well(spark, tiny).count() > 0


def test_role_figures_rest_on_stored_base_tables(spark, tiny):
    files = reports.role_restricted_kpis(spark, tiny).inputFiles()
    assert files and not any("volumetric_filings" in file for file in files)
