"""Round trips through the delivery-format readers. The files are made up for the tests."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from basinstar.functions.calendar import parse_year_month
from basinstar.operators import prices
from basinstar.sources import archives, landed
from basinstar.sources.code_lists import operator_lookup
from basinstar.sources.register_file import split_register_lines


def _zip_bytes(name: str, payload: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(name, payload)
    return buf.getvalue()


def test_filing_archives_round_trip_and_bad_month(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    csv = (
        "OperatorBAID,OperatorName,FromToIDIdentifier,ProductionMonth,ProductID,ActivityID,Volume\n"
        'A001,"Société ""A"", Ltd.",100010100101W400,2025-01,OIL,PROD,12.5\n'
        "A001,Société A,0012345,2025-01,GAS,FUEL,\n"
    ).encode("ISO-8859-1")
    with open(os.path.join(folder, "vol_2025-01.zip"), "wb") as f:
        f.write(_zip_bytes("inner.zip", _zip_bytes("vol.csv", csv)))
    whole = _zip_bytes("inner.zip", _zip_bytes("vol.csv", csv))
    broken = {"2025-02": b"not a zip", "2025-03": whole[: len(whole) // 2], "2025-04": _zip_bytes("vol.csv", csv), "2019-01": whole}
    for month, content in broken.items():
        with open(os.path.join(folder, f"vol_{month}.zip"), "wb") as f:
            f.write(content)
    found = archives.find_filing_archives(spark, folder, ["2025-01", "2025-02", "2025-03", "2025-04"])
    lines, status = archives.split_archive_rows(archives.archive_rows(found))
    got = sorted((r["file_month"], r["from_to_id_identifier"], r["volume"]) for r in lines.collect())
    assert got == [("2025-01", "0012345", None), ("2025-01", "100010100101W400", "12.5")]
    st = {r["file_month"]: (r["lines"], r["error"] is None) for r in status.collect()}
    assert st == {"2025-01": (2, True), "2025-02": (0, False), "2025-03": (0, False), "2025-04": (0, False)}


def test_register_archive_keeps_order_and_bytes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = "00/01-01-001-01W4/0\tx\n00/02-01-001-01W4/0\tÉ\r\n".encode("ISO-8859-1")
    path = os.path.join(folder, "register.zip")
    with open(path, "wb") as f:
        f.write(_zip_bytes("register.txt", text))
    rows = archives.read_register_archive(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], bytes(r["line"])) for r in rows] == [
        (0, "00/01-01-001-01W4/0\tx".encode("ISO-8859-1")),
        (1, "00/02-01-001-01W4/0\tÉ".encode("ISO-8859-1")),
    ]


def test_code_list_last_row_wins(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "codes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("BACode,BAName\n A001 ,First name \nB002,Other\nA001,Second name\n")
    codes = archives.read_code_list_csv(spark, path, "BACode", "BAName", "ba_code", "ba_name")
    names = {r["code"]: r["name"] for r in operator_lookup(codes).collect()}
    assert names == {"A001": "Second name", "B002": "Other"}


def test_price_payloads_parse_like_landed_items(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    oil = [
        {"Date": "2025-01-01", "Type ": "WTI", "Value": 70.0},
        {"Date": "2025-01-15", "Type ": "wcs ", "Value": 55.0},
        {"Date": "2025-01-20", "Type": "WTI", "Value": 72.0},
        {"Date": "2025-01-21", "Type ": "WTI", "Value": None},
    ]
    fx = {"observations": [{"d": "2025-01-02", "FXUSDCAD": {"v": "1.40"}}, {"d": "2025-01-03", "FXUSDCAD": {"v": ""}},
                           {"d": "2025-01-06", "FXUSDCAD": {"v": "1.44"}}]}
    with open(os.path.join(folder, "oil.json"), "w") as f:
        json.dump(oil, f)
    with open(os.path.join(folder, "fx.json"), "w") as f:
        json.dump(fx, f)
    items = archives.read_price_payload(spark, os.path.join(folder, "oil.json"), "oil").unionByName(
        archives.read_price_payload(spark, os.path.join(folder, "fx.json"), "fx")
    )
    assert sorted(r["seq"] for r in items.where(F.col("feed") == "oil").collect()) == [1, 2, 3, 4]
    o = prices.monthly_oil(items).first()
    assert (o["wti_usd"], o["wcs_usd"]) == (72.0, 55.0)
    assert abs(prices.monthly_fx(items).first()["taux_usdcad"] - 1.42) < 1e-12
    assert prices.check_price_feed(items.where(F.col("feed") == "oil")).select("feed", "problem").collect() == [("gas", "no_usable_rows")]


def test_only_four_digits_a_dash_and_a_month_are_a_month(spark):
    # Made-up texts, most of them malformed on purpose.
    texts = ["2024-06", "0000-01", "2024-13", "2024-00", "2024-6", " 202-01", "2024-1 ", "2024-1T", "+202-01", "2024-01-01", "10000-01", "", None]
    months = spark.createDataFrame([(text,) for text in texts], "text string")
    pattern = F.try_to_date("text", "yyyy-MM")
    assert months.where(~parse_year_month("text").eqNullSafe(pattern)).collect() == []
    assert months.where(parse_year_month("text") == "2024-06-01").count() == 1


def test_register_in_one_file_is_parsed_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.range(1000).select(F.col("id").alias("line_no"), F.encode(F.lit("\x0b00/01-01-001-01W4/0 \t \r\tx"), "ISO-8859-1").alias("line"))
    lines.coalesce(1).write.parquet(landed.table_path(root, landed.REGISTER_LINES))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # so few lines would be put together again
    spark.conf.set(setting, False)
    try:
        split = split_register_lines(landed.read_register_lines(spark, root))
        rows = split.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(setting)
    assert len(rows) == 1000 and len({r["task"] for r in rows}) > 1
    assert {(r["n_fields"], r["uwi_display"], r["uwi_id"], r["update_flag"], r["well_name"]) for r in rows} == {(3, "00/01-01-001-01W4/0", "", "x", "")}
