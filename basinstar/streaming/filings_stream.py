"""Continuous ingestion of filing lines as they land.

Filing lines land as Parquet files in a folder, in arrival order. The file
source tracks which files it has read in its checkpoint, and the Parquet
file sink commits each batch in its own log, so after a stop the stream
resumes where it stopped and no line is written twice.

Late lines (prior-period adjustments arriving months after their production
month) are never dropped: the ingestion is stateless per line, and the
operator-month totals keep their state without a watermark. That state is
one row per operator and month, which grows with operators and months, not
with lines.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basinstar import config as C
from basinstar.operators.filings import CLEAN_COLUMNS, clean_filings, marketed
from basinstar.sources.landed import FILING_COLUMNS


def read_filing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the raw filing lines landing under ``landing`` (schema taken from the landed files)."""
    schema = spark.read.parquet(landing).select(*FILING_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_clean_filings_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, as_of: date = C.DEFAULT_AS_OF,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append the clean filings of every landed batch to the Parquet table at ``sink``."""
    lines = read_filing_stream(spark, landing, files_per_batch)
    writer = (
        clean_filings(lines, as_of).select(*CLEAN_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def operator_month_totals(lines: DataFrame, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    """Marketed boe and line count per operator and month of the clean lines."""
    clean = marketed(clean_filings(lines, as_of)).where(F.col("operator_id").isNotNull() & F.col("date_key").isNotNull())
    return clean.groupBy("operator_id", "date_key").agg(
        F.sum("volume_boe").alias("volume_boe"), F.count(F.lit(1)).alias("lines")
    )


def start_operator_month_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, as_of: date = C.DEFAULT_AS_OF,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep operator-month totals current; each batch stores a complete snapshot as a new version.

    The aggregation runs in complete mode, so every snapshot holds all
    totals. Snapshots are numbered by batch and written to a fresh attempt
    folder; a batch replayed after a restart is skipped when one of its
    attempts is already complete.
    """
    totals = operator_month_totals(read_filing_stream(spark, landing, files_per_batch), as_of)

    def store(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sink}/batch={batch_id:09d}"
        if _complete_attempt(spark, folder) is None:
            batch.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _children(spark: SparkSession, folder: str, prefix: str) -> list:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(
        (s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(prefix)),
        key=lambda p: p.getName(),
    ), fs


def _complete_attempt(spark: SparkSession, folder: str) -> str | None:
    found = _children(spark, folder, "attempt=")
    if not found:
        return None
    paths, fs = found
    for p in paths:
        if fs.exists(p.suffix("/_SUCCESS")):
            return p.toString()
    return None


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete snapshot written by :func:`start_operator_month_stream`."""
    found = _children(spark, sink, "batch=")
    batches = found[0] if found else []
    for batch in reversed(batches):
        attempt = _complete_attempt(spark, batch.toString())
        if attempt:
            return spark.read.parquet(attempt)
    raise FileNotFoundError(f"no complete snapshot under {sink}")
