"""Reference SQL, written independently of the DataFrame code, stating what queries return.

Each ``.sql`` file in this folder computes one named table over the landed
tables (registered as views under their own names). A first line
``-- needs: a, b`` names the fragments it reads; :func:`statement` resolves
them into one ``WITH`` statement. The SQL targets DuckDB and is used by the
tests to check the Spark queries on real data.
"""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

from basinstar import config as C
from basinstar.operators.filings import window_months

FOLDER = Path(__file__).parent
_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)

# Query name -> fragment that states its result.
QUERY_FRAGMENTS = {
    "ingest_filings": "ingest_filings",
    "filter_funnel": "filter_funnel",
    "profile_filings": "profile_filings",
    "product_summary": "product_summary",
    "top_operators": "top_operators",
    "monthly_volumes": "monthly_volumes",
    "operator_well_volumes": "operator_well_volumes",
    "reporting_window": "reporting_window",
    "direct_well_emissions": "direct_well_emissions",
    "allocate_facility_emissions": "allocate_facility_emissions",
    "unallocated_emissions": "unallocated_emissions",
    "facility_share": "facility_share",
    "build_well_emissions": "well_emissions",
    "well_positions": "well_positions",
    "build_well_register": "well_register",
    "wells_by_region": "wells_by_region",
    "key_coverage": "key_coverage",
    "build_day_calendar": "build_day_calendar",
    "build_monthly_prices": "monthly_prices",
    "build_well_costs": "well_costs",
    "build_dim_date": "dim_date",
    "build_dim_well": "dim_well",
    "build_fact_production": "fact_production",
    "build_fact_monthly_kpis": "fact_monthly_kpis",
    "build_fact_emissions_scope": "fact_emissions_scope",
    "build_dim_region": "dim_region",
    "measures_by_region": "measures_by_region",
    "region_share": "region_share",
    "production_variability": "production_variability",
    "trailing_year_trend": "trailing_year_trend",
    "last_month_production": "last_month_production",
    "production_ma3": "production_ma3",
    "operator_carbon_intensity": "operator_carbon_intensity",
    "production_vs_price": "production_vs_price",
    "production_trend": "production_trend",
    "co2_by_region": "co2_by_region",
    "executive_cards": "executive_cards",
    "finance_cards": "finance_cards",
    "esg_cards": "esg_cards",
    "operations_cards": "operations_cards",
    "trend_cards": "trend_cards",
    "operator_league": "operator_league",
    "well_league": "well_league",
    "well_map_points": "well_map_points",
    "well_revenue_rank": "well_revenue_rank",
    "well_status_counts": "well_status_counts",
    "spud_cohort_rolling_avg": "spud_cohort_rolling_avg",
    "revenue_vs_cumulative": "revenue_vs_cumulative",
    "opex_waterfall": "opex_waterfall",
    "slicer_values": "slicer_values",
    "role_restricted_kpis": "role_restricted_kpis",
    "sliced_cards": "sliced_cards",
    "check_not_null": "check_not_null",
    "check_unique": "check_unique",
    "check_accepted_values": "check_accepted_values",
    "check_relationship": "check_relationship",
    "check_boe_factor": "check_boe_factor",
    "check_opex_band": "check_opex_band",
    "check_carbon_intensity": "check_carbon_intensity",
    "check_emission_scope": "check_emission_scope",
    "check_co2e_ratio": "check_co2e_ratio",
    "check_gas_price": "check_gas_price",
    "check_revenue_coverage": "check_revenue_coverage",
    "check_shared_universe": "check_shared_universe",
    "profile_costs": "profile_costs",
    "reconcile_emissions": "reconcile_emissions",
    "check_price_feed": "check_price_feed",
    "check_price_bands": "check_price_bands",
    "emissions_by_operator": "emissions_by_operator",
    "filing_restatements": "filing_restatements",
    "well_payout": "well_payout",
    "well_decline_rates": "well_decline_rates",
    "idle_wells": "idle_wells",
    "offset_well_benchmark": "offset_well_benchmark",
    "linked_slicer_values": "linked_slicer_values",
    "type_curves": "type_curves",
    "operator_growth": "operator_growth",
    "revenue_bridge": "revenue_bridge",
    "explain_opex_gaps": "explain_opex_gaps",
    "quarantine_suspect_volumes": "quarantine_suspect_volumes",
}


def _fragment(name: str) -> tuple[list[str], str]:
    text = (FOLDER / f"{name}.sql").read_text()
    m = _NEEDS.search(text)
    needs = [n.strip() for n in m.group(1).split(",")] if m else []
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return needs, body.strip()


def _order(name: str, seen: list[str]) -> None:
    needs, _ = _fragment(name)
    for n in needs:
        if n not in seen:
            _order(n, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str, as_of: date = C.DEFAULT_AS_OF) -> str:
    """One self-contained DuckDB statement computing fragment ``name``."""
    months = window_months(as_of)
    order: list[str] = []
    _order(name, order)
    params = {
        "window": ", ".join(f"'{m}'" for m in months),
        "first_month": f"{months[0]}-01",
        "last_month": f"{months[-1]}-01",
    }

    def body(n: str) -> str:
        text = _fragment(n)[1]
        for key, value in params.items():
            text = text.replace("{" + key + "}", value)
        return text

    parts = [f"{n} AS (\n{body(n)}\n)" for n in order[:-1]]
    final = f"SELECT * FROM (\n{body(order[-1])}\n)"
    return ("WITH " + ",\n".join(parts) + "\n" + final) if parts else final


def all_oracles(as_of: date = C.DEFAULT_AS_OF) -> dict[str, str]:
    return {query: statement(fragment, as_of) for query, fragment in QUERY_FRAGMENTS.items()}
