"""Filing jobs: ingestion of the window's monthly files and the summaries built on it.

Every function taking ``(spark, root)`` reads the landed inputs under
``root`` and returns a DataFrame; ``as_of`` fixes the reporting window.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.operators import filings as ops
from basinstar.operators import typical_volumes
from basinstar.plans.workload import Workload
from basinstar.sources import archives as archive_files
from basinstar.sources import landed, sinks

log = logging.getLogger(__name__)


def month_status(lines: DataFrame, months: list[str]) -> DataFrame:
    """Lines landed per window month; a month without lines is reported as missing and skipped."""
    counts = lines.groupBy("file_month").agg(F.count(F.lit(1)).alias("lines"))
    expected = lines.sparkSession.createDataFrame([(m,) for m in months], "file_month string")
    return expected.join(counts, "file_month", "left").select(
        "file_month",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.when(F.col("lines").isNull(), F.lit("missing")).otherwise(F.lit("ok")).alias("status"),
    )


def run_ingest(spark: SparkSession, root: str, out: str, as_of: date = C.DEFAULT_AS_OF) -> str:
    """Write the clean filings (Parquet and CSV) and their reports under ``out``; return the table path.

    Reports: the per-month landing status, the filter funnel and the profile,
    each stored as a small table under ``out/reports``.
    """
    w = Workload(spark, root, as_of)
    months = w.window
    window = ops.window_lines(w.filings, months)
    sinks.write_table(month_status(window, months), f"{out}/reports/filing_months")
    status = sinks.read_current(spark, f"{out}/reports/filing_months")
    missing = [r["file_month"] for r in status.where(F.col("status") == "missing").collect()]
    if missing:
        log.warning("filing months without lines, skipped: %s", ", ".join(missing))
    table = f"{out}/filings"
    sinks.write_table(w.clean_filings, table, formats=("parquet", "csv"))
    sinks.write_table(ops.filter_funnel(w.typed_window_lines), f"{out}/reports/filter_funnel")
    sinks.write_table(ops.profile_filings(w.typed_window_lines, sinks.read_current(spark, table)), f"{out}/reports/profile_filings")
    return table


def ingest_filings(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Run the ingestion job into a fresh run folder and return the stored clean filings."""
    out = sinks.new_run_folder(spark, "ingest_filings")
    table = run_ingest(spark, root, out, as_of)
    return sinks.read_current(spark, table)


def run_archive_ingest(archives: DataFrame, out: str, as_of: date = C.DEFAULT_AS_OF) -> str:
    """Write the clean filings of monthly archives (Parquet and CSV) under ``out``; return the table path.

    ``archives`` has ``archive, file_month, content``. Archives outside the window are
    ignored. One that can't be read adds no line; ``out/reports/archives`` says why.
    """
    spark = archives.sparkSession
    rows = archive_files.archive_rows(archives.where(F.col("file_month").isin(ops.window_months(as_of))))
    sinks.write_table(rows, f"{out}/archive_rows")
    lines, status = archive_files.split_archive_rows(sinks.read_current(spark, f"{out}/archive_rows"))
    sinks.write_table(status, f"{out}/reports/archives")
    for row in sinks.read_current(spark, f"{out}/reports/archives").where("error IS NOT NULL").toLocalIterator():
        log.warning("archive %s of %s skipped: %s", row["archive"], row["file_month"], row["error"])
    sinks.write_table(ops.clean_filings(lines, as_of, keep=("file_month",)), f"{out}/filings", formats=("parquet", "csv"))
    return f"{out}/filings"


def ingest_filing_archives(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Build the clean filings from the downloaded archives, in a fresh run folder, and return them."""
    archives = landed.read_table(spark, root, landed.FILING_ARCHIVES).withColumnRenamed("archive_id", "archive")
    return sinks.read_current(spark, run_archive_ingest(archives, sinks.new_run_folder(spark, "ingest_filing_archives"), as_of))


def clean_filings(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """The clean filings as a lazy plan, without writing them."""
    return Workload(spark, root, as_of).clean_filings


def reporting_window(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return Workload(spark, root, as_of).price_grid


def filter_funnel(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return ops.filter_funnel(Workload(spark, root, as_of).typed_window_lines)


def profile_filings(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return ops.profile_filings(Workload(spark, root, as_of).typed_window_lines)


def product_summary(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return ops.product_summary(Workload(spark, root, as_of).clean_filings)


def top_operators(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return ops.top_operators(Workload(spark, root, as_of).clean_filings)


def monthly_volumes(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return Workload(spark, root, as_of).monthly_volumes


def operator_well_volumes(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return Workload(spark, root, as_of).operator_well_volumes


def filing_restatements(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """How far each month's production rests on late, repeated or withdrawn lines."""
    return ops.filing_restatements(landed.read_table(spark, root, landed.FILINGS), as_of)


def run_quarantine(clean: DataFrame, out: str) -> str:
    """Split clean filings into ``out/accepted`` and ``out/quarantine``; return the path of the latter.

    Suspect lines keep their well's usual volume and their ratio to it, so that a reviewer can release or correct them.
    """
    spark = clean.sparkSession
    sinks.write_table(clean, f"{out}/filings")
    stored = sinks.read_current(spark, f"{out}/filings")
    sinks.write_table(typical_volumes.usual_volumes(stored), f"{out}/usual_volumes")
    judged = typical_volumes.judge_volumes(stored, sinks.read_current(spark, f"{out}/usual_volumes"))
    sinks.write_table(judged.where(~F.col("suspect")).select(*clean.columns), f"{out}/accepted")
    sinks.write_table(judged.where("suspect").drop("suspect"), f"{out}/quarantine")
    return f"{out}/quarantine"


def quarantine_suspect_volumes(spark: SparkSession, root: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Hold back volumes that look like unit errors, in a fresh run folder, and return them."""
    out = sinks.new_run_folder(spark, "quarantine_suspect_volumes")
    return sinks.read_current(spark, run_quarantine(Workload(spark, root, as_of).clean_filings, out))
