"""The workload's tables, assembled lazily from a folder of landed inputs.

``Workload(spark, root)`` exposes every base table and mart as a property.
Each property is a lazy DataFrame built from the ones it depends on, so a
query touches only the inputs it needs, and Catalyst sees the whole plan:
filters and column choices reach the Parquet scans.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basinstar import config as C
from basinstar.operators import costs as costs_ops
from basinstar.operators import emissions as emissions_ops
from basinstar.operators import filings as filings_ops
from basinstar.operators import prices as prices_ops
from basinstar.operators import star as star_ops
from basinstar.operators import wells as wells_ops
from basinstar.sources import landed
from basinstar.sources.register_file import split_register_lines


class Workload:
    """Lazy tables of one data root at one as-of date.

    Nothing is cached: every query reads its inputs as they are when it runs.
    ``stored`` holds tables that were written before, by property name; they
    are read instead of being derived again.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF, rate_card: C.RateCard | None = None,
                 stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.rate_card = rate_card or C.RateCard()
        self.__dict__.update(stored or {})

    # Inputs -------------------------------------------------------------
    @cached_property
    def filings(self) -> DataFrame:
        return landed.read_filings(self.spark, self.root)

    @cached_property
    def window(self) -> list[str]:
        return filings_ops.window_months(self.as_of)

    @cached_property
    def typed_window_lines(self) -> DataFrame:
        """Window lines typed but not filtered."""
        return filings_ops.type_filings(filings_ops.window_lines(self.filings, self.window))

    @cached_property
    def register_split(self) -> DataFrame:
        return split_register_lines(landed.read_register_lines(self.spark, self.root))

    @cached_property
    def operator_codes(self) -> DataFrame:
        return landed.read_operator_codes(self.spark, self.root)

    @cached_property
    def field_codes(self) -> DataFrame:
        return landed.read_field_codes(self.spark, self.root)

    @cached_property
    def price_items(self) -> DataFrame:
        return landed.read_price_items(self.spark, self.root)

    @cached_property
    def incidents(self) -> DataFrame:
        return landed.read_cost_incidents(self.spark, self.root)

    # Base tables --------------------------------------------------------
    @cached_property
    def clean_filings(self) -> DataFrame:
        return filings_ops.clean_filings(self.filings, self.as_of)

    @cached_property
    def monthly_volumes(self) -> DataFrame:
        return filings_ops.monthly_volumes(self.clean_filings)

    @cached_property
    def operator_well_volumes(self) -> DataFrame:
        return filings_ops.operator_well_volumes(self.clean_filings)

    @cached_property
    def register_rows(self) -> DataFrame:
        return wells_ops.register_rows(self.register_split, self.operator_codes, self.field_codes)

    @cached_property
    def register(self) -> DataFrame:
        return wells_ops.latest_per_well(self.register_rows)

    @cached_property
    def price_grid(self) -> DataFrame:
        return filings_ops.reporting_grid(self.clean_filings, self.as_of)

    @cached_property
    def prices(self) -> DataFrame:
        return prices_ops.monthly_prices(self.price_items, self.price_grid)

    @cached_property
    def costs(self) -> DataFrame:
        return costs_ops.well_costs(self.monthly_volumes, self.register, self.incidents, self.rate_card)

    @cached_property
    def emitting_lines(self) -> DataFrame:
        return emissions_ops.emitting_lines(self.clean_filings)

    @cached_property
    def emissions(self) -> DataFrame:
        return emissions_ops.well_emissions(self.emitting_lines, self.operator_well_volumes)

    # Marts --------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return star_ops.dim_date(self.prices)

    @cached_property
    def dim_well(self) -> DataFrame:
        return star_ops.dim_well(self.register, self.clean_filings)

    @cached_property
    def fact_production(self) -> DataFrame:
        return star_ops.fact_production(self.clean_filings, self.prices, self.costs, self.emissions)

    @cached_property
    def fact_monthly_kpis(self) -> DataFrame:
        return star_ops.fact_monthly_kpis(self.fact_production, self.costs, self.emissions, self.dim_well)

    @cached_property
    def fact_emissions_scope(self) -> DataFrame:
        return star_ops.fact_emissions_scope(self.emissions, self.dim_well)

    @cached_property
    def dim_region(self) -> DataFrame:
        return star_ops.dim_region(self.dim_well, self.fact_monthly_kpis)

    @classmethod
    def from_refresh(cls, spark: SparkSession, folder: str, as_of: date = C.DEFAULT_AS_OF) -> "Workload":
        """A workload whose base tables and marts are the stored outputs of a full refresh.

        Report queries built on it read the written star instead of
        recomputing it from the landed inputs.
        """
        from basinstar.sources import sinks

        w = cls(spark, root="", as_of=as_of)
        stored = {
            "clean_filings": "filings", "register": "wells", "prices": "prices", "costs": "costs", "emissions": "emissions",
            "dim_date": "star/dim_date", "dim_well": "star/dim_puits", "fact_production": "star/fact_production_enriched",
            "fact_emissions_scope": "star/fact_emissions_scope", "fact_monthly_kpis": "star/fact_kpis_mensuels",
            "dim_region": "star/dim_region",
        }
        for attr, table in stored.items():
            w.__dict__[attr] = sinks.read_current(spark, f"{folder}/{table}")
        return w
