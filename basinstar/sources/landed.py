"""Readers for the landed input tables.

Each landed input is a Parquet table under one root folder. Readers declare
the columns they need so that the scan reads only those columns; filters
placed on the returned DataFrame are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILINGS = "volumetric_filings"
FILING_ARCHIVES = "filing_archives"
REGISTER_LINES = "register_lines"
OPERATOR_CODES = "operator_codes"
FIELD_CODES = "field_codes"
PRICE_FEED_ITEMS = "price_feed_items"
COST_INCIDENTS = "cost_incidents"

# What a refresh is built from.
INPUTS = (FILINGS, REGISTER_LINES, OPERATOR_CODES, FIELD_CODES, PRICE_FEED_ITEMS, COST_INCIDENTS)

FILING_COLUMNS = (
    "file_month", "production_month", "operator_baid", "from_to_id_identifier",
    "activity_id", "product_id", "volume", "received_at",
)


def table_path(root: str, name: str) -> str:
    """Location of a landed table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a landed table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def content_stamp(spark: SparkSession, root: str, name: str) -> str:
    """A text that changes when a table's files are added, removed or replaced. Only names, sizes and times are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(root, name))
    stamp = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{name}:{stamp[0]}:{stamp[1]}"


def read_filings(spark: SparkSession, root: str) -> DataFrame:
    """The monthly filing lines, with only the columns the jobs use."""
    return read_table(spark, root, FILINGS, FILING_COLUMNS)


def read_register_lines(spark: SparkSession, root: str) -> DataFrame:
    """The register's lines, spread over the tasks: a file cut at few places is read by few, and parsing a line is slow."""
    return read_table(spark, root, REGISTER_LINES, ("line_no", "line")).hint("rebalance", F.col("line_no"))


def read_operator_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OPERATOR_CODES, ("row_no", "ba_code", "ba_name"))


def read_field_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FIELD_CODES, ("row_no", "field_code", "field_name"))


def read_price_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRICE_FEED_ITEMS, ("item_id", "feed", "seq", "item_json"))


def read_cost_incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COST_INCIDENTS, ("uwi", "production_month", "product_type"))
