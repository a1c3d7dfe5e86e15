"""Month reloads: only the reloaded months change, and readers see all of a reload or nothing. Rows are made up."""

from __future__ import annotations

import tempfile

from basinstar.plans.reload import read_filings_by_month, reload_file_months

LINES = "file_month string, operator_baid string, from_to_id_identifier string, production_month string, product_id string, activity_id string, volume string"


def _delivery(spark, volumes: dict[str, str]):
    return spark.createDataFrame([(m, "A001", "100010100101W400", m, "OIL", "PROD", v) for m, v in volumes.items()], LINES)


def _stored(df) -> dict[str, float]:
    return {row["file_month"]: row["volume_brut"] for row in df.collect()}


def test_reload_replaces_whole_months(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert _stored(read_filings_by_month(spark, path)) == {}
    months = ["2026-01", "2026-02", "2026-03"]
    reload_file_months(path, _delivery(spark, {m: "1" for m in months}), months)
    opened_before = read_filings_by_month(spark, path)
    delivery = _delivery(spark, {"2026-01": "5", "2026-02": "6", "2026-03": "-7"})
    for _ in range(2):
        after = reload_file_months(path, delivery, ["2026-02", "2026-03"])
        assert _stored(after) == {"2026-01": 1.0, "2026-02": 6.0}, "2026-03 has no clean line any more"
    assert _stored(opened_before) == {m: 1.0 for m in months}


def test_unfinished_reload_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reload_file_months(path, _delivery(spark, {"2026-01": "1"}), ["2026-01"])
    _delivery(spark, {"2026-01": "9"}).write.partitionBy("file_month").parquet(f"{path}/delivery=stopped")
    assert _stored(read_filings_by_month(spark, path)) == {"2026-01": 1.0}
