"""Streaming ingestion resumes from its checkpoint without losing or repeating lines. Rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from basinstar.operators.filings import clean_filings
from basinstar.streaming import filings_stream as fs

SCHEMA = (
    "file_month string, production_month string, operator_baid string, from_to_id_identifier string, "
    "activity_id string, product_id string, volume string, received_at timestamp_ntz"
)
AS_OF = dt.date(2025, 5, 15)


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_stream_restart_keeps_every_line_once(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, sink, ck = os.path.join(run, "landing"), os.path.join(run, "sink"), os.path.join(run, "ck")
    t = dt.datetime(2025, 3, 1)
    first = [
        ("2025-01", "2025-01", "A001", "100010100101W400", "PROD", "OIL", "10", t),
        ("2025-01", "2025-01", "A001", "100010100101W400", "PROD", "OIL", "10", t),  # a repeated line stays twice
        ("2025-01", "2025-01", "A001", "0012345", "FUEL", "GAS", "***", t),
    ]
    late = [
        ("2025-03", "2024-11", "A001", "100010100101W400", "PROD", "GAS", "4", t + dt.timedelta(days=120)),
        ("2025-03", "2025-03", "M001", "100012304506W400", "PROD", "COND", "2", t + dt.timedelta(days=121)),
    ]
    _lines(spark, first).coalesce(1).write.parquet(os.path.join(landing, "a"))
    fs.start_clean_filings_stream(spark, os.path.join(landing, "*"), sink, ck, AS_OF, files_per_batch=1).awaitTermination()
    _lines(spark, late).coalesce(1).write.parquet(os.path.join(landing, "b"))
    fs.start_clean_filings_stream(spark, os.path.join(landing, "*"), sink, ck, AS_OF, files_per_batch=1).awaitTermination()
    fs.start_clean_filings_stream(spark, os.path.join(landing, "*"), sink, ck, AS_OF, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(sink)
    want = clean_filings(_lines(spark, first + late), AS_OF)
    assert got.count() == 4
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and want.select(*got.columns).exceptAll(got).count() == 0


def test_operator_month_totals_update_for_late_lines(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, sink, ck = os.path.join(run, "landing"), os.path.join(run, "sink"), os.path.join(run, "ck")
    t = dt.datetime(2025, 2, 1)
    _lines(spark, [("2025-01", "2025-01", "A001", "100010100101W400", "PROD", "OIL", "10", t)]).coalesce(1).write.parquet(
        os.path.join(landing, "a")
    )
    fs.start_operator_month_stream(spark, os.path.join(landing, "*"), sink, ck, AS_OF, files_per_batch=1).awaitTermination()
    _lines(spark, [("2025-03", "2025-01", "A001", "100010100101W400", "PROD", "OIL", "5", t + dt.timedelta(days=90))]).coalesce(
        1
    ).write.parquet(os.path.join(landing, "b"))
    fs.start_operator_month_stream(spark, os.path.join(landing, "*"), sink, ck, AS_OF, files_per_batch=1).awaitTermination()
    rows = fs.latest_snapshot(spark, sink).collect()
    assert [(r["operator_id"], r["date_key"], round(r["volume_boe"], 6), r["lines"]) for r in rows] == [("A001", 202501, 94.35, 2)]
