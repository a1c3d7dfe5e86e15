"""Every business constant of the workload in one place.

The values below are the published rules of the well-production, cost and
emissions model: conversion factors, accepted code lists, emission factors,
default cost rates and the plausibility bands of the data tests.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Reporting window: 24 file months ending two months before the as-of month.
WINDOW_MONTHS = 24
WINDOW_LAG_MONTHS = 2

# Date the scheduled jobs run "as of" unless the caller passes another one.
DEFAULT_AS_OF = date(2026, 8, 15)

# Accepted filing codes, compared exactly as filed.
ACCEPTED_PRODUCTS = ("OIL", "GAS", "WATER", "COND")
ACCEPTED_ACTIVITIES = ("PROD", "SHUTIN", "FUEL", "VENT", "FLARE")
LIQUID_PRODUCTS = ("OIL", "COND")
PRODUCING_ACTIVITY = "PROD"
NON_MARKETED_PRODUCT = "WATER"

# Barrels of oil equivalent per filed unit. Liquids are filed in m3; gas in
# thousands of m3, so 35.31 ft3/m3 / 6000 ft3/boe * 1000 = 5.885 boe per unit.
BOE_PER_M3_LIQUID = 6.29
BOE_PER_GAS_UNIT = 5.885
# Gigajoules of gas per boe, used to value gas at a CAD/GJ price.
GJ_PER_BOE = 6.34

# Emission pathways and factors in kg per m3 of gas: (CO2, CH4).
EMITTING_ACTIVITIES = ("FUEL", "VENT", "FLARE")
EMISSION_FACTORS_KG_PER_M3 = {
    "FUEL": (1.916, 0.000037),
    "VENT": (0.018393, 0.54272),
    "FLARE": (1.87768, 0.0108544),
}
GAS_M3_PER_FILED_UNIT = 1000.0
CH4_GWP = 28.0
EMISSION_SCOPE = "Scope1"
WELL_ID_LENGTH = 16

# Land grid.
WELL_KEY_PATTERN = r"^1[A-Z0-9]{15}$"
WELL_DISPLAY_PATTERN = r"^(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)$"
MERIDIAN_BASE_LONGITUDE = {"W2": -102.0, "W3": -106.0, "W4": -110.0, "W5": -114.0, "W6": -118.0}
AREA_BY_MERIDIAN = {
    "W2": "Est (W2)",
    "W3": "Est (W3)",
    "W4": "Plaines (W4)",
    "W5": "Contreforts (W5)",
    "W6": "Nord-Ouest (W6)",
}
UNKNOWN_AREA = "Inconnu"
MILES_PER_DEGREE_LATITUDE = 69.0857
MILES_PER_DEGREE_LONGITUDE_AT_EQUATOR = 69.172
TOWNSHIP_MILES = 6.0
BASE_LATITUDE = 49.0
LATITUDE_BOUNDS = (48.9, 60.1)
LONGITUDE_BOUNDS = (-120.2, -109.8)

# Regions, first match wins.
REGION_PEACE_RIVER = "Peace River"
REGION_NORD = "Nord"
REGION_CENTRAL = "Central"
REGION_SUD = "Sud"
PEACE_RIVER_W5_MIN_TOWNSHIP = 78
NORD_MIN_TOWNSHIP = 56
CENTRAL_MIN_TOWNSHIP = 31
RESIDUAL_REGION = "Puits hors référentiel AER"

# Register status codes folded into three states.
STATUS_BY_MODE = {
    "FLOW": "ACTIVE",
    "PUMP": "ACTIVE",
    "GASLFT": "ACTIVE",
    "SUSP": "SUSPENDED",
    "ABD": "ABANDONED",
    "ABZONE": "ABANDONED",
    "ABRENT": "ABANDONED",
    "ABDWHP": "ABANDONED",
    "J&A": "ABANDONED",
}
MISSING_TEXT = "N/A"
MIN_SPUD_DATE = date(1900, 1, 1)

# The 24 tab-separated fields of a register line, in file order.
REGISTER_FIELDS = (
    "uwi_display", "uwi_id", "update_flag", "well_name", "field_code", "pool_code",
    "os_area_code", "os_dep_code", "license_no", "licence_status", "license_issue_date",
    "licensee_code", "agent_code", "operator_code", "fin_drl_date", "well_total_depth",
    "well_stat_code", "well_stat_date", "fluid_short_desc", "mode_short_desc",
    "type_short_desc", "structure_short_desc", "scheme_type", "scheme_sub_type",
)
OPERATOR_CODE_LENGTH = 4
FIELD_CODE_WIDTH = 4

# Rate-card costing, CAD per boe: product -> (drilling, maintenance).
DEFAULT_RATE_CARD = {"OIL": (15.0, 5.0), "COND": (15.0, 5.0), "GAS": (4.5, 1.5)}
DEFAULT_RATE_PRODUCT = "OIL"
WINTER_MONTHS = (1, 2, 3)
WINTER_UPLIFT = 1.15
INCIDENT_UPLIFT = 2.0
BASE_CAPEX_CAD = 118184.0
RECENT_WELL_CAPEX_UPLIFT = 2.5
RECENT_WELL_MAX_AGE_YEARS = 3.0
DAYS_PER_YEAR = 365.25
COST_CURRENCY = "CAD"

# Report measures.
INTENSITY_TARGET_T_PER_BOE = 0.040
REPORT_ROLES = ("Nord", "Sud", "Admin")
ADMIN_ROLE = "Admin"

# Data-test bands.
BOE_FACTOR_TOLERANCE = 0.01
EXPECTED_BOE_FACTOR = {"OIL": 6.29, "COND": 6.29, "GAS": 5.885}
OPEX_PER_BOE_BANDS = {"OIL": (15.0, 30.0), "COND": (15.0, 30.0), "GAS": (4.0, 10.0)}
CARBON_INTENSITY_BAND = (0.005, 0.080)
RESIDUAL_CO2_MAX_SHARE = 0.10
ORPHAN_CO2E_MAX_SHARE = 0.01
CO2E_RATIO_BAND = (1.0, 1.5)
GAS_PRICE_BAND = (0.0, 25.0)
MAX_CARRIED_GAS_MONTHS = 3
WTI_WCS_SPREAD_BAND = (0.0, 45.0)
FX_BAND = (1.20, 1.50)
COST_PROFILE_BAND = (2.0, 60.0)
KEY_COVERAGE_WARN_PCT = 70.0
EMISSION_CONSERVATION_ALERT = 0.95


@dataclass(frozen=True)
class RateCard:
    """Drilling and maintenance cost rates per boe, by product."""

    rates: dict = field(default_factory=lambda: dict(DEFAULT_RATE_CARD))
    default_product: str = DEFAULT_RATE_PRODUCT
    winter_months: tuple = WINTER_MONTHS
    winter_uplift: float = WINTER_UPLIFT
    incident_uplift: float = INCIDENT_UPLIFT
    base_capex: float = BASE_CAPEX_CAD
    recent_capex_uplift: float = RECENT_WELL_CAPEX_UPLIFT
    recent_max_age_years: float = RECENT_WELL_MAX_AGE_YEARS
    currency: str = COST_CURRENCY
