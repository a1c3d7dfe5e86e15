"""Emission jobs: Scope 1 emissions per id and month and their reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinstar import config as C
from basinstar.operators import emissions as ops
from basinstar.plans.workload import Workload
from basinstar.sources import sinks


class NoEmittingLines(RuntimeError):
    """Raised when the filings hold no fuel, vent or flare gas line to build emissions from."""


def run_emissions(
    spark: SparkSession, root: str, out: str, as_of: date = C.DEFAULT_AS_OF, stored: dict[str, DataFrame] | None = None
) -> str:
    """Write the emissions table (Parquet and CSV) and the reconciliation under ``out``."""
    w = Workload(spark, root, as_of, stored=stored)
    if w.emitting_lines.isEmpty():
        raise NoEmittingLines("no emitting line in the clean filings")
    table = f"{out}/emissions"
    sinks.write_table(w.emissions, table, formats=("parquet", "csv"))
    stored = sinks.read_current(spark, table)
    sinks.write_table(ops.reconcile_emissions(w.emitting_lines, stored, w.monthly_volumes), f"{out}/reports/reconcile_emissions")
    return table


def build_well_emissions(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    out = sinks.new_run_folder(spark, "build_well_emissions")
    return sinks.read_current(spark, run_emissions(spark, root, out, as_of))


def direct_well_emissions(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return ops.direct_well_emissions(Workload(spark, root, as_of).emitting_lines)


def allocate_facility_emissions(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return ops.allocate_facility_emissions(w.emitting_lines, w.operator_well_volumes)


def unallocated_emissions(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return ops.unallocated_emissions(w.emitting_lines, w.operator_well_volumes)


def facility_share(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return ops.facility_share(Workload(spark, root, as_of).emitting_lines)


def reconcile_emissions(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return ops.reconcile_emissions(w.emitting_lines, w.emissions, w.monthly_volumes)


def operator_carbon_intensity(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Declared CO2, CO2e and marketed boe per filing operator, with CO2 per boe."""
    w = Workload(spark, root, as_of)
    return ops.operator_carbon_intensity(w.emitting_lines, w.operator_well_volumes)


def emissions_by_operator(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """CO2e and marketed boe per filing operator and month."""
    w = Workload(spark, root, as_of)
    return ops.emissions_by_operator(w.emitting_lines, w.operator_well_volumes)
