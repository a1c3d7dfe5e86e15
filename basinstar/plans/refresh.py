"""Full refresh: every base table and the star schema, resumable after a stop.

Stages run in dependency order and each replaces its table whole (see
:mod:`basinstar.sources.sinks`); later stages read the stored tables of earlier
ones. A run notes each finished stage in the output folder. When it stops, the
next call over the same inputs goes on with the first stage that isn't noted;
after a finished run, or with other inputs, the next call rebuilds everything.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.plans import costs, emissions, filings, prices, star, wells
from basinstar.sources import landed, sinks

log = logging.getLogger(__name__)

BASE_TABLES = ("filings", "wells", "prices", "costs", "emissions")


def _open_run(spark: SparkSession, root: str, out: str, as_of: date) -> str:
    """Folder of the unfinished run over these inputs, or of a new one."""
    inputs = "\n".join([str(as_of), *(landed.content_stamp(spark, root, table) for table in landed.INPUTS)])
    runs, number = f"{out}/runs/{hashlib.md5(inputs.encode()).hexdigest()[:12]}", 1
    while sinks.exists(spark, f"{runs}/{number}/finished"):
        number += 1
    return f"{runs}/{number}"


def run_full_refresh(spark: SparkSession, root: str, out: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild all tables from ``root`` into ``out``; return ``table_name, rows, build_status``."""
    run = _open_run(spark, root, out, as_of)

    def stage(name: str, build) -> None:
        if sinks.exists(spark, f"{run}/{name}"):
            log.info("stage %s already complete, skipped", name)
        else:
            build()
            sinks.write_text(spark, f"{run}/{name}", "done")

    stored: dict[str, DataFrame] = {}
    builders = {
        "filings": lambda: filings.run_ingest(spark, root, out, as_of),
        "wells": lambda: wells.run_register(spark, root, out, as_of, filings=stored["clean_filings"]),
        "prices": lambda: prices.run_prices(spark, root, out, as_of, stored),
        "costs": lambda: costs.run_costs(spark, root, out, as_of, stored),
        "emissions": lambda: emissions.run_emissions(spark, root, out, as_of, stored),
    }
    for (table, build), attr in zip(builders.items(), star.STAGED_ATTRIBUTES.values()):
        stage(table, build)
        stored[attr] = sinks.read_current(spark, f"{out}/{table}")
    staged = {name: stored[attr] for name, attr in star.STAGED_ATTRIBUTES.items()}
    stage("star", lambda: star.publish_star(spark, staged, f"{out}/star"))
    marts = star.star_report(spark, f"{out}/star").collect()
    rows = [(table, sinks.read_current(spark, f"{out}/{table}").count(), marts[0]["build_status"]) for table in BASE_TABLES]
    sinks.write_text(spark, f"{run}/finished", "done")
    return spark.createDataFrame(rows + [tuple(r) for r in marts], "table_name string, rows bigint, build_status string")


def full_refresh(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Run the full refresh of ``root`` in its own folder under the shared work folder, where a stopped run is resumed."""
    return run_full_refresh(spark, root, f"{sinks.work_root(spark)}/full_refresh/{hashlib.md5(root.encode()).hexdigest()[:12]}", as_of)


def run_roll_forward(spark: SparkSession, root: str, out: str, earlier: date, later: date) -> DataFrame:
    """Refresh the tables in ``out`` as of two dates in turn; store and return how the monthly KPIs moved."""
    kpis = {"production": "production_boe", "revenue": "revenu_estime_cad", "opex": "opex_total_cad", "co2": "co2_tonnes"}
    runs = []
    for run, as_of in (("before", earlier), ("after", later)):
        run_full_refresh(spark, root, out, as_of)
        stored = sinks.read_current(spark, f"{out}/star/fact_kpis_mensuels")
        runs.append(stored.select("date_key", "region", *kpis.values(), F.lit(run).alias("run")))
    moved = [F.max(F.when(F.col("run") == run, F.col(col))).alias(f"{name}_{run}") for name, col in kpis.items() for run in ("before", "after")]
    sinks.write_table(runs[0].unionByName(runs[1]).groupBy("date_key", "region").agg(*moved), f"{out}/reports/kpi_changes")
    return sinks.read_current(spark, f"{out}/reports/kpi_changes")


def roll_forward_refresh(spark: SparkSession, root: str, earlier: date = date(2026, 7, 15), later: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Refresh one store for a reporting month and then for the next, and compare their monthly KPIs."""
    return run_roll_forward(spark, root, sinks.new_run_folder(spark, "roll_forward_refresh"), earlier, later)
