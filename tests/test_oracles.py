"""Each query agrees with its reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import importlib
import os

import duckdb
import pytest

from basinstar.sql.oracles import QUERY_FRAGMENTS, statement
from tests.compare import same_rows

LANDED = ("volumetric_filings", "register_lines", "operator_codes", "field_codes", "price_feed_items", "cost_incidents")

# Query name -> module of basinstar.plans holding its function of (spark, root).
MODULES = {
    "ingest_filings": "filings", "filter_funnel": "filings", "profile_filings": "filings", "product_summary": "filings",
    "top_operators": "filings", "monthly_volumes": "filings", "operator_well_volumes": "filings", "reporting_window": "filings",
    "direct_well_emissions": "emissions", "allocate_facility_emissions": "emissions", "unallocated_emissions": "emissions",
    "facility_share": "emissions", "build_well_emissions": "emissions", "operator_carbon_intensity": "emissions",
    "well_positions": "wells", "build_well_register": "wells", "wells_by_region": "wells", "key_coverage": "wells",
    "build_day_calendar": "wells", "build_monthly_prices": "prices", "build_well_costs": "costs",
    "build_dim_date": "star", "build_dim_well": "star", "build_fact_production": "star", "build_fact_monthly_kpis": "star",
    "build_fact_emissions_scope": "star", "build_dim_region": "star",
    "measures_by_region": "reports", "region_share": "reports", "production_variability": "reports",
    "trailing_year_trend": "reports", "last_month_production": "reports", "production_ma3": "reports",
    "production_vs_price": "reports",
    "production_trend": "reports",
    "co2_by_region": "reports",
    "executive_cards": "reports",
    "finance_cards": "reports",
    "esg_cards": "reports",
    "operations_cards": "reports",
    "trend_cards": "reports",
    "operator_league": "reports",
    "well_league": "reports",
    "well_map_points": "reports",
    "well_revenue_rank": "reports",
    "well_status_counts": "reports",
    "spud_cohort_rolling_avg": "reports",
    "revenue_vs_cumulative": "reports",
    "opex_waterfall": "reports",
    "slicer_values": "reports",
    "role_restricted_kpis": "reports",
    "sliced_cards": "reports",
    "check_not_null": "star",
    "check_unique": "star",
    "check_accepted_values": "star",
    "check_relationship": "star",
    "check_boe_factor": "star",
    "check_opex_band": "star",
    "check_carbon_intensity": "star",
    "check_emission_scope": "star",
    "check_co2e_ratio": "star",
    "check_gas_price": "star",
    "check_revenue_coverage": "star",
    "check_shared_universe": "star",
    "profile_costs": "costs",
    "reconcile_emissions": "emissions",
    "check_price_feed": "prices",
    "check_price_bands": "prices",
    "emissions_by_operator": "emissions",
    "filing_restatements": "filings",
    "well_payout": "portfolio",
    "well_decline_rates": "portfolio",
    "idle_wells": "portfolio",
    "offset_well_benchmark": "portfolio",
    "linked_slicer_values": "reports",
    "type_curves": "portfolio",
    "operator_growth": "portfolio",
    "revenue_bridge": "reports",
    "explain_opex_gaps": "reports",
    "quarantine_suspect_volumes": "filings",
}


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in LANDED:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(small, t)}.parquet'")
    return con


@pytest.mark.parametrize("query", sorted(QUERY_FRAGMENTS))
def test_query_matches_reference_sql(spark, small, duck, query):
    fn = getattr(importlib.import_module(f"basinstar.plans.{MODULES[query]}"), query)
    df = fn(spark, small)
    expected_rel = duck.sql(statement(QUERY_FRAGMENTS[query]))
    assert df.columns == list(expected_rel.columns)
    diff = same_rows([tuple(r) for r in df.collect()], expected_rel.fetchall())
    assert diff is None, diff


ODD_CORE = ("ingest_filings", "monthly_volumes", "build_well_register", "build_monthly_prices", "build_well_emissions", "build_fact_production",
            "emissions_by_operator", "filing_restatements", "well_payout", "well_decline_rates", "idle_wells", "offset_well_benchmark", "linked_slicer_values",
            "type_curves", "operator_growth", "revenue_bridge", "explain_opex_gaps", "quarantine_suspect_volumes")


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the scale folders")
    con = duckdb.connect()
    for t in LANDED:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return root, con


@pytest.mark.parametrize("query", ODD_CORE)
def test_core_tables_match_on_odd_rows(spark, odd_duck, query):
    root, con = odd_duck
    fn = getattr(importlib.import_module(f"basinstar.plans.{MODULES[query]}"), query)
    diff = same_rows([tuple(r) for r in fn(spark, root).collect()], con.sql(statement(QUERY_FRAGMENTS[query])).fetchall())
    assert diff is None, diff
