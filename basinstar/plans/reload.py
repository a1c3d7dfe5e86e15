"""Reload of re-delivered filing months into the stored clean filings.

Every delivery is written to a folder of its own, partitioned by source
``file_month``. A small versioned table lists which folder holds each month, and
readers take only those. A reload writes its months and then replaces the list, so
readers see all old months or all new ones, and a stopped reload changes nothing.
Months outside the reload keep their files.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.operators.filings import clean_filings
from basinstar.sources import sinks

TAGGED_SCHEMA = (
    "operator_id string, uwi string, date date, date_key int, product_type string, activity_type string, "
    "volume_brut double, volume_boe double, file_month string"
)


def tagged_clean_filings(lines: DataFrame, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Clean filings of the window, each row tagged with its source ``file_month``."""
    return clean_filings(lines, as_of, keep=("file_month",))


def _month_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder name of every stored month."""
    if not sinks.is_complete(spark, f"{path}/months"):
        return {}
    return dict(sinks.read_current(spark, f"{path}/months").select("file_month", "folder").collect())


def read_filings_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean filings as of the last finished reload."""
    folders = [f"{path}/{folder}/file_month={month}" for month, folder in sorted(_month_folders(spark, path).items())]
    if not folders:
        return spark.createDataFrame([], TAGGED_SCHEMA)
    stored = spark.read.schema(TAGGED_SCHEMA).option("basePath", path).parquet(*folders)
    return stored.select(*spark.createDataFrame([], TAGGED_SCHEMA).columns)


def replace_months(rows: DataFrame, path: str, months: list[str]) -> DataFrame:
    """Replace the stored rows of ``months`` with those of ``rows``; a month without rows becomes empty."""
    spark, folder = rows.sparkSession, f"delivery={uuid.uuid4().hex}"
    rows.where(F.col("file_month").isin(months)).write.partitionBy("file_month").parquet(f"{path}/{folder}")
    kept = {month: old for month, old in _month_folders(spark, path).items() if month not in months}
    new = {month: folder for month in months if sinks.exists(spark, f"{path}/{folder}/file_month={month}")}
    listed = spark.createDataFrame(sorted({**kept, **new}.items()), "file_month string, folder string")
    sinks.write_table(listed, f"{path}/months")
    return read_filings_by_month(spark, path)


def reload_file_months(path: str, delivery: DataFrame, months: list[str], as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Replace the stored rows of ``months`` with the clean lines of ``delivery``; return the table.

    ``delivery`` holds raw filing lines; only its lines of ``months`` are used.
    """
    return replace_months(tagged_clean_filings(delivery.where(F.col("file_month").isin(months)), as_of), path, months)
