"""Price jobs: the monthly price table and the checks that guard it."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinstar import config as C
from basinstar.operators import prices as ops
from basinstar.plans.workload import Workload
from basinstar.sources import sinks

log = logging.getLogger(__name__)


class UnusablePriceFeed(RuntimeError):
    """Raised when a price payload cannot be used (empty, missing series, wrong unit)."""


def run_prices(
    spark: SparkSession, root: str, out: str, as_of: date = C.DEFAULT_AS_OF, stored: dict[str, DataFrame] | None = None
) -> str:
    """Refuse unusable payloads, then write the price table (Parquet and CSV) and its warnings."""
    w = Workload(spark, root, as_of, stored=stored)
    problems = ops.check_price_feed(w.price_items).collect()
    if problems:
        raise UnusablePriceFeed("; ".join(f"{r['feed']} {r['problem']}" + (f" at {r['seq']}" if r["seq"] else "") for r in problems))
    table = f"{out}/prices"
    sinks.write_table(w.prices, table, formats=("parquet", "csv"))
    bands = ops.check_price_bands(sinks.read_current(spark, table))
    sinks.write_table(bands, f"{out}/reports/price_bands")
    n = sinks.read_current(spark, f"{out}/reports/price_bands").count()
    if n:
        log.warning("%d implausible or carried monthly prices", n)
    return table


def build_monthly_prices(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    out = sinks.new_run_folder(spark, "build_monthly_prices")
    return sinks.read_current(spark, run_prices(spark, root, out, as_of))


def check_price_feed(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_price_feed(Workload(spark, root).price_items)


def check_price_bands(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return ops.check_price_bands(Workload(spark, root, as_of).prices)
