"""Cost jobs: rate-card costing of marketed volumes and its profile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinstar import config as C
from basinstar.operators import costs as ops
from basinstar.plans.workload import Workload
from basinstar.sources import sinks


def run_costs(
    spark: SparkSession, root: str, out: str, as_of: date = C.DEFAULT_AS_OF, stored: dict[str, DataFrame] | None = None
) -> str:
    """Write the cost table (Parquet and CSV) and its profile under ``out``."""
    sinks.ensure_checkpoint_dir(spark)
    volumes = Workload(spark, root, as_of, stored=stored).monthly_volumes.checkpoint()  # for the costs and for their profile
    w = Workload(spark, root, as_of, stored={**(stored or {}), "monthly_volumes": volumes})
    table = f"{out}/costs"
    sinks.write_table(w.costs, table, formats=("parquet", "csv"))
    sinks.write_table(ops.profile_costs(sinks.read_current(spark, table), w.monthly_volumes), f"{out}/reports/profile_costs")
    return table


def build_well_costs(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    out = sinks.new_run_folder(spark, "build_well_costs")
    return sinks.read_current(spark, run_costs(spark, root, out, as_of))


def profile_costs(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return ops.profile_costs(w.costs, w.monthly_volumes)


def approx_opex_percentiles(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    w = Workload(spark, root, as_of)
    return ops.approx_opex_percentiles(w.costs, w.monthly_volumes)
