"""Register jobs: the well register build, its profile, coverage and region counts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinstar import config as C
from basinstar.operators import wells as ops
from basinstar.operators.star import day_calendar
from basinstar.plans.workload import Workload
from basinstar.sources import sinks

log = logging.getLogger(__name__)


def run_register(spark: SparkSession, root: str, out: str, as_of: date = C.DEFAULT_AS_OF, filings: DataFrame | None = None) -> str:
    """Write the register (Parquet and CSV), its key coverage and profile under ``out``.

    ``filings`` are the clean filings used for coverage; by default they are
    derived from ``root``.
    """
    w = Workload(spark, root, as_of)
    table = f"{out}/wells"
    sinks.write_table(w.register, table, formats=("parquet", "csv"))
    stored = sinks.read_current(spark, table)
    coverage = ops.key_coverage(filings if filings is not None else w.clean_filings, stored)
    sinks.write_table(coverage, f"{out}/reports/key_coverage")
    row = sinks.read_current(spark, f"{out}/reports/key_coverage").first()
    if row is not None and row["warning"]:
        log.warning("register covers %.1f %% of filed ids", row["coverage_pct"])
    sinks.write_table(ops.profile_register(w.register_split, stored), f"{out}/reports/profile_register")
    return table


def build_well_register(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Run the register job into a fresh run folder and return the stored register."""
    out = sinks.new_run_folder(spark, "build_well_register")
    return sinks.read_current(spark, run_register(spark, root, out, as_of))


def well_positions(spark: SparkSession, root: str) -> DataFrame:
    return ops.well_positions(Workload(spark, root).register_split)


def key_coverage(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return ops.key_coverage(w.clean_filings, w.register)


def profile_register(spark: SparkSession, root: str) -> DataFrame:
    w = Workload(spark, root)
    return ops.profile_register(w.register_split, w.register)


def wells_by_region(spark: SparkSession, root: str) -> DataFrame:
    return ops.wells_by_region(Workload(spark, root).register)


def build_day_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Day calendar over the whole years of the register's spud dates."""
    return day_calendar(Workload(spark, root).register, "spud_date")
