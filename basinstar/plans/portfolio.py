"""Well comparison jobs of ``(spark, root)`` for asset and field managers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinstar import config as C
from basinstar.operators import explanations, typical_volumes, wells
from basinstar.operators import portfolio as ops
from basinstar.operators.filings import window_months
from basinstar.plans.workload import Workload
from basinstar.sources.code_lists import operator_lookup

# A well first seen in the window's first months may have produced before the files begin.
UNSURE_START_MONTHS = 3
# Length of the two periods that show how operators grow, a year apart.
GROWTH_MONTHS = 3


def well_payout(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return ops.well_payout(w.fact_production, w.costs)


def well_decline_rates(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return ops.well_decline_rates(Workload(spark, root, as_of).monthly_volumes)


def idle_wells(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Candidates for suspension or abandonment."""
    w = Workload(spark, root, as_of)
    return ops.idle_wells(w.register, w.monthly_volumes, w.price_grid)


def offset_well_benchmark(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return ops.offset_well_benchmark(w.register, wells.well_positions(w.register_split), w.monthly_volumes)


def type_curves(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """What a new well can be expected to produce, for planning and reserves."""
    w = Workload(spark, root, as_of)
    first_start = int(window_months(as_of)[UNSURE_START_MONTHS].replace("-", ""))
    return typical_volumes.type_curves(w.monthly_volumes, w.dim_well, w.price_grid, first_start)


def operator_growth(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Whether operators grew by drilling, by buying or by producing more from the wells they had."""
    w = Workload(spark, root, as_of)
    months = [int(month.replace("-", "")) for month in window_months(as_of)]
    year_ago = months[-12 - GROWTH_MONTHS:-12]
    return explanations.operator_growth(w.operator_well_volumes, operator_lookup(w.operator_codes), year_ago, months[-GROWTH_MONTHS:])
