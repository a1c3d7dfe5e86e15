"""Star-schema jobs: the six marts, their publication and the data tests."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinstar import config as C
from basinstar.operators import quality as Q
from basinstar.operators import star as ops
from basinstar.plans.workload import Workload
from basinstar.sources import sinks

log = logging.getLogger(__name__)

MART_PARTITIONS = {"fact_production_enriched": ("date_key",)}
# Staging names and the Workload properties that build them, in dependency order.
STAGED_ATTRIBUTES = {
    "stg_production": "clean_filings", "stg_wells": "register", "stg_prices": "prices", "stg_costs": "costs", "stg_emissions": "emissions",
}
# Published mart names and the Workload properties that build them, in dependency order.
MART_ATTRIBUTES = (
    ("dim_date", "dim_date"),
    ("dim_puits", "dim_well"),
    ("fact_production_enriched", "fact_production"),
    ("fact_emissions_scope", "fact_emissions_scope"),
    ("fact_kpis_mensuels", "fact_monthly_kpis"),
    ("dim_region", "dim_region"),
)


def build_dim_date(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return Workload(spark, root, as_of).dim_date


def build_dim_well(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return Workload(spark, root, as_of).dim_well


def build_dim_region(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return Workload(spark, root, as_of).dim_region


def build_fact_production(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Store the production fact partitioned by month in a fresh run folder and return the stored table."""
    path = f"{sinks.new_run_folder(spark, 'build_fact_production')}/fact_production_enriched"
    w = Workload(spark, root, as_of)
    sinks.write_table(w.fact_production, path, partition_by=MART_PARTITIONS["fact_production_enriched"])
    return sinks.read_current(spark, path).select(*w.fact_production.columns)


def build_fact_monthly_kpis(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return Workload(spark, root, as_of).fact_monthly_kpis


def build_fact_emissions_scope(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return Workload(spark, root, as_of).fact_emissions_scope


def publish_star(spark: SparkSession, staged: dict[str, DataFrame], out: str) -> DataFrame:
    """Build the six marts from the staged base tables, store and test them; return ``table_name, rows, build_status``.

    Staged tables are exposed as temporary views; marts are stored as
    tables under ``out`` (the production fact partitioned by month) and also
    exposed as views. The data-test summary is stored under ``out/data_tests``.
    A failed error-severity test marks the build as failed; its tables are
    still delivered, so they can be inspected.
    """
    w = _StagedWorkload(spark, staged)
    sinks.publish_views(ops.stage_views(staged))
    stored: dict[str, DataFrame] = {}
    for name, attr in MART_ATTRIBUTES:
        path = f"{out}/{name}"
        sinks.write_table(getattr(w, attr), path, partition_by=MART_PARTITIONS.get(name))
        stored[name] = sinks.read_current(spark, path)
        # Later marts read the stored ones, so each is computed once.
        w.use_stored(name, stored[name])
    sinks.publish_views(stored)
    sinks.write_table(Q.summarise(Q.all_checks({**staged, **stored})), f"{out}/data_tests")
    return star_report(spark, out)


def star_report(spark: SparkSession, out: str) -> DataFrame:
    """``table_name, rows, build_status`` of a star stored under ``out``."""
    summary = sinks.read_current(spark, f"{out}/data_tests").collect()
    for r in summary:
        if r["status"] != "pass":
            log.warning("data test %s: %s (%d)", r["check_name"], r["status"], r["violations"])
    status = Q.build_status(summary)
    rows = [(name, sinks.read_current(spark, f"{out}/{name}").count(), status) for name, _ in MART_ATTRIBUTES]
    return spark.createDataFrame(rows, "table_name string, rows bigint, build_status string")


class _StagedWorkload(Workload):
    """A workload whose base tables are given (stored) rather than derived from raw inputs."""

    def __init__(self, spark: SparkSession, staged: dict[str, DataFrame]):
        super().__init__(spark, root="", stored={attr: staged[name] for name, attr in STAGED_ATTRIBUTES.items()})

    def use_stored(self, mart: str, df: DataFrame) -> None:
        self.__dict__[dict(MART_ATTRIBUTES)[mart]] = df


class _TablesOf(dict):
    """A workload's tables under their published names, each planned when it is asked for."""

    def __init__(self, w: Workload):
        super().__init__()
        self.w = w

    def __missing__(self, name: str) -> DataFrame:
        return getattr(self.w, {**STAGED_ATTRIBUTES, **dict(MART_ATTRIBUTES)}[name])


def stored_workload(spark: SparkSession, root: str, out: str, as_of: date = C.DEFAULT_AS_OF) -> Workload:
    """A workload whose five base tables are written under ``out`` in dependency order, so that each is computed once."""
    stored: dict[str, DataFrame] = {}
    for name, attr in STAGED_ATTRIBUTES.items():
        sinks.write_table(getattr(Workload(spark, root, as_of, stored=stored), attr), f"{out}/{name}")
        stored[attr] = sinks.read_current(spark, f"{out}/{name}")
    return Workload(spark, root, as_of, stored=stored)


def _stored_base(spark: SparkSession, root: str, out: str, as_of: date) -> dict[str, DataFrame]:
    w = stored_workload(spark, root, out, as_of)
    return {name: getattr(w, attr) for name, attr in STAGED_ATTRIBUTES.items()}


def build_star_schema(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Build, store and test the star schema from the landed inputs in a fresh run folder."""
    out = sinks.new_run_folder(spark, "build_star_schema")
    return publish_star(spark, _stored_base(spark, root, out, as_of), out)


def run_data_tests(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Stored summary of all data tests: ``check_name, severity, violations, status``.

    A run whose summary holds the status ``fail`` has failed.
    """
    out = sinks.new_run_folder(spark, "run_data_tests")
    publish_star(spark, _stored_base(spark, root, out, as_of), out)
    return sinks.read_current(spark, f"{out}/data_tests")


def _check(name: str):
    def run(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
        w = Workload(spark, root, as_of)
        return Q.CHECKS[name](_TablesOf(w))

    run.__name__ = name
    run.__doc__ = f"Violations of the ``{name}`` data test over the star built from ``root``."
    return run


check_not_null = _check("check_not_null")
check_unique = _check("check_unique")
check_accepted_values = _check("check_accepted_values")
check_relationship = _check("check_relationship")
check_boe_factor = _check("check_boe_factor")
check_opex_band = _check("check_opex_band")
check_carbon_intensity = _check("check_carbon_intensity")
check_emission_scope = _check("check_emission_scope")
check_co2e_ratio = _check("check_co2e_ratio")
check_gas_price = _check("check_gas_price")
check_revenue_coverage = _check("check_revenue_coverage")
check_shared_universe = _check("check_shared_universe")
