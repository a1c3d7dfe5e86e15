"""Releases of the star schema under lasting names in the session's catalog.

Every mart has one table with the rows of all its releases and one view, under the
mart's name, that shows the newest finished one. Which that is stands in a single
small table. A new row there moves all views to the new release at the same
moment, and only once all marts are stored. Rows of an unfinished release are
never shown. A query keeps the release it was planned on, as old rows stay.

The names last as long as the catalog, so other applications need a shared
metastore. A session that has read the views before sees a new release after
``REFRESH TABLE`` on them.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.operators import quality as Q
from basinstar.plans.star import MART_ATTRIBUTES, MART_PARTITIONS, stored_workload
from basinstar.sources import sinks

RELEASES = "number int, release string, as_of date, build_status string"


def _create_releases(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.releases ({RELEASES}) USING parquet")


def _create_view(spark: SparkSession, database: str, name: str, columns: list[str]) -> None:
    """A view on the newest finished release. It is made once and never changes."""
    newest = f"SELECT max_by(release, number) FROM {database}.releases"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT {', '.join(columns)} FROM {database}.{name}_releases WHERE release = ({newest})")


def release_star(spark: SparkSession, root: str, database: str, as_of: date = C.DEFAULT_AS_OF) -> int:
    """Build the star from ``root`` and publish it in ``database``; return the release's number.

    The results of the data tests are published as ``data_tests``, like a mart. A
    failed test marks the release but doesn't hold it back. Only one release may run at a time.
    """
    _create_releases(spark, database)
    release = uuid.uuid4().hex
    w = stored_workload(spark, root, f"{sinks.new_run_folder(spark, 'release_star')}", as_of)
    tables = {"stg_production": w.clean_filings, "stg_wells": w.register, "stg_prices": w.prices, "stg_costs": w.costs, "stg_emissions": w.emissions}

    def store(name: str, rows: DataFrame) -> DataFrame:
        table = f"{database}.{name}_releases"
        parts = ("release", *MART_PARTITIONS.get(name, ()))
        rows.withColumn("release", F.lit(release)).write.mode("append").format("parquet").partitionBy(*parts).saveAsTable(table)
        _create_view(spark, database, name, rows.columns)
        return spark.table(table).where(F.col("release") == release).select(*rows.columns)

    for name, attribute in MART_ATTRIBUTES:
        tables[name] = store(name, getattr(w, attribute))
        w.__dict__[attribute] = tables[name]  # later marts read the stored ones
    status = Q.build_status(store("data_tests", Q.summarise(Q.all_checks(tables))).collect())
    number = (spark.table(f"{database}.releases").agg(F.max("number")).first()[0] or 0) + 1
    row = spark.createDataFrame([(number, release, as_of, status)], RELEASES)
    row.coalesce(1).write.insertInto(f"{database}.releases")
    return number


def describe_marts(spark: SparkSession, database: str) -> DataFrame:
    """Rows and first and last month of every published mart, read by name."""
    parts = []
    for name, _ in MART_ATTRIBUTES:
        mart = spark.table(f"{database}.{name}")
        month = F.col("date_key") if "date_key" in mart.columns else F.lit(None).cast("int")
        parts.append(mart.agg(F.count(F.lit(1)).alias("rows"), F.min(month).alias("first_date_key"), F.max(month).alias("last_date_key")).select(
            F.lit(name).alias("table_name"), "rows", "first_date_key", "last_date_key"
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_star_schema(
    spark: SparkSession, root: str, dates: tuple[date, ...] = (date(2026, 7, 15), C.DEFAULT_AS_OF), database: str | None = None
) -> DataFrame:
    """Publish a release for each of ``dates`` in turn; return what another session then reads under the same names.

    By default the database is a new one.
    """
    database = database or f"star_{uuid.uuid4().hex[:12]}"
    seen = []
    for as_of in dates:
        number = release_star(spark, root, database, as_of)
        seen += [(number, *row) for row in describe_marts(spark.newSession(), database).collect()]
    return spark.createDataFrame(seen, "release int, table_name string, rows long, first_date_key int, last_date_key int")
