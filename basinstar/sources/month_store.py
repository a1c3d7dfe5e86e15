"""A store of tables cut by month, whose changes become visible all at once.

Every write goes to a folder of its own, with a sub-folder per month. One small
versioned list says which folders make up each table; replacing it moves all
tables to their new state together. Months that a change doesn't touch keep
their files. Readers that opened the store before go on with the files they know.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinstar.sources import sinks

PARTS = "table_name string, month string, folder string, columns string"
# The month of rows without a date, and of tables that aren't cut by month.
UNDATED = "none"


class MonthStore:
    """The tables under ``path`` as of the last finished change, and a change in preparation."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        known = sinks.read_current(spark, f"{path}/parts").collect() if sinks.is_complete(spark, f"{path}/parts") else []
        self.parts = {tuple(row) for row in known}

    def __contains__(self, table: str) -> bool:
        return any(name == table for name, *_ in self.parts)

    def months(self, table: str) -> set[str]:
        return {month for name, month, _, _ in self.parts if name == table}

    def read(self, table: str, months: Iterable[str] | None = None) -> DataFrame:
        """A table, or only its rows of ``months``; nothing else is opened."""
        own = [part for part in self.parts if part[0] == table]
        if not own:
            raise FileNotFoundError(f"no table {table} in {self.path}")
        wanted = self.months(table) if months is None else set(months)
        folders = sorted(folder for _, month, folder, _ in own if month in wanted and folder)
        if not folders:
            return self.spark.createDataFrame([], own[0][3])
        return self.spark.read.schema(own[0][3]).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def write(self, rows: DataFrame, by: Column | None = None) -> dict[str, str]:
        """Store rows without making them visible; return the folder of each month. ``by`` is the month's number."""
        folder = f"data/{uuid.uuid4().hex}"
        if by is None:
            rows = rows.withColumn("month", F.lit(UNDATED))
        else:  # adaptive execution gives small months one file each and splits large ones
            rows = rows.withColumn("month", F.coalesce(by.cast("string"), F.lit(UNDATED))).hint("rebalance", F.col("month"))
        rows.write.partitionBy("month").parquet(f"{self.path}/{folder}")
        written = sinks.subfolders(self.spark, f"{self.path}/{folder}")
        return {name.removeprefix("month="): f"{folder}/{name}" for name in written if name.startswith("month=")}

    def put(self, table: str, rows: DataFrame, folders: dict[str, str], replaced: Iterable[str] = ()) -> None:
        """Make ``folders`` part of the table from the next :meth:`publish` on, in place of its months ``replaced``."""
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        replaced = set(replaced)
        self.parts = {part for part in self.parts if part[0] != table or part[1] not in replaced}
        self.parts |= {(table, month, folder, columns) for month, folder in folders.items()}
        if table not in self:
            self.parts.add((table, UNDATED, "", columns))

    def replace(self, table: str, rows: DataFrame, months: Iterable[str] | None = None, by: Column | None = None) -> None:
        """Write ``rows`` in place of the table's ``months`` (default: of all it has)."""
        self.put(table, rows, self.write(rows, by), self.months(table) if months is None else months)

    def publish(self) -> None:
        """Show the prepared change to readers that open the store from now on."""
        sinks.write_table(self.spark.createDataFrame(sorted(self.parts), PARTS).coalesce(1), f"{self.path}/parts")
