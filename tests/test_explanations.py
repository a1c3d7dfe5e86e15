"""Hand-worked cases of growth, revenue and cost explanations, type curves and suspect volumes. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pytest import approx

from basinstar.operators import explanations, typical_volumes
from basinstar.plans.filings import run_quarantine
from basinstar.sources import sinks
from tests.compare import same_rows

FACT = "uwi string, date_key int, product_type string, volume_boe double, revenu_estime_cad double, opex_cad double"


def _wells(spark, regions: dict[str, str]):
    return spark.createDataFrame(list(regions.items()), "uwi string, region string")


def test_growth_tells_bought_wells_from_new_ones(spark):
    volumes = spark.createDataFrame(
        [("X", "kept", 202504, 10.0), ("X", "kept", 202604, 7.0), ("X", "deal ", 202504, 5.0), ("Y", "DEAL", 202604, 4.0), ("Y", "new", 202605, 3.0),
         ("X", "dry", 202505, 2.0), ("X", "shared", 202504, 1.0), ("Y", "shared", 202504, 1.0), ("Y", "shared", 202604, 6.0), ("Z", "late", 202601, 9.0)],
        "operator_id string, uwi string, date_key int, volume_boe double",
    )
    names = spark.createDataFrame([("X", "X Ltd.")], "code string, name string")
    rows = [tuple(r) for r in explanations.operator_growth(volumes, names, [202504, 202505], [202604, 202605]).collect()]
    assert same_rows(rows, [("X", "X Ltd.", 18.0, 7.0, -3.0, 0.0, 0.0, -6.0, -2.0), ("Y", None, 1.0, 13.0, 5.0, 4.0, 3.0, 0.0, 0.0)]) is None


def test_revenue_bridge_adds_up(spark):
    fact = spark.createDataFrame(
        [("a", 202501, "OIL", 10.0, 100.0, 0.0), ("A ", 202601, "OIL", 8.0, 96.0, 0.0), ("b", 202501, "OIL", 1.0, 20.0, 0.0), ("c", 202601, "OIL", 1.0, 30.0, 0.0),
         ("a", 202401, "OIL", 9.0, 999.0, 0.0), ("a", None, "OIL", 9.0, None, 0.0), ("d", 202601, "GAS", 5.0, None, 0.0)],
        FACT,
    )
    calendar = spark.createDataFrame([(202601,), (202501,)], "date_key int")
    wells = _wells(spark, {"A": "Nord", "B": "Nord", "C": "Nord", "D": "Sud"})
    rows = [tuple(r) for r in explanations.revenue_bridge(fact, wells, calendar).collect()]
    assert same_rows(rows, [("Nord", "OIL", 120.0, 126.0, 30.0, -20.0, -20.0, 16.0), ("Sud", "GAS", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]) is None


def test_opex_gap_is_mix_and_rate(spark):
    fact = spark.createDataFrame(
        [("a", 202501, "OIL", 10.0, 0.0, 200.0), ("a", 202501, "GAS", 10.0, 0.0, 50.0), ("b", None, "GAS", 20.0, 0.0, 190.0), ("c", 202501, "COND", 0.0, 0.0, 0.0)], FACT
    )
    rows = {(r["region"], r["product_type"]): r for r in explanations.opex_gaps(fact, _wells(spark, {"a": "Nord", "b": "Sud", "c": "Est"})).collect()}
    assert set(rows) == {(region, product) for region in ("Nord", "Sud") for product in ("OIL", "GAS")}
    lacking = rows["Sud", "OIL"]
    assert (lacking["share"], lacking["opex_per_boe"], lacking["rate_effect"]) == (0.0, None, 0.0)
    assert lacking["mix_effect"] == approx(-0.25 * (20 - 11))
    for region, gap in (("Nord", 1.5), ("Sud", -1.5)):
        assert rows[region, "OIL"]["region_gap"] == approx(gap)
        assert sum(rows[region, p][effect] for p in ("OIL", "GAS") for effect in ("mix_effect", "rate_effect")) == approx(gap)


def test_type_curves_count_silent_months_and_leave_out_old_wells(spark):
    volumes = spark.createDataFrame(
        [("a", 202411, "OIL", 10.0), ("A", 202501, "OIL", 4.0), ("b", 202412, "OIL", 20.0), ("b", 202501, "GAS", 1.0), ("old", 202409, "GAS", 5.0), ("old", 202412, "OIL", 5.0)],
        "uwi string, date_key int, product_type string, volume_boe double",
    )
    grid = spark.createDataFrame([(202411,), (202501,)], "date_key int")
    out = typical_volumes.type_curves(volumes, _wells(spark, {"A": "Nord", "B": "Nord", "OLD": "Nord"}), grid, 202410)
    expected = [("Nord", "OIL", 0, 2, 15.0, 11.0, 15.0, 19.0, 15.0), ("Nord", "OIL", 1, 2, 0.0, 0.0, 0.0, 0.0, 15.0), ("Nord", "OIL", 2, 1, 4.0, 4.0, 4.0, 4.0, 19.0),
                ("Nord", "GAS", 0, 1, 0.0, 0.0, 0.0, 0.0, 0.0), ("Nord", "GAS", 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0)]
    assert same_rows([tuple(r) for r in out.collect()], expected) is None


def test_suspect_volumes_are_held_back_and_no_line_is_lost(spark):
    lines = [("w", "PROD", "OIL", v) for v in (1.0, 1.0, 1.0, 1.0, 10.0, 10.0, 0.1, 9.9, 0.0)]
    lines += [("w", "FUEL", "OIL", 500.0), ("w", "PROD", "WATER", 500.0), ("few", "PROD", "GAS", 1.0), ("few", "PROD", "GAS", 1.0), ("few", "PROD", "GAS", 90.0)]
    clean = spark.createDataFrame(lines, "uwi string, activity_type string, product_type string, volume_brut double")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "quarantine")
    held = sinks.read_current(spark, run_quarantine(clean, out))
    assert sorted((r["uwi"], r["volume_brut"], r["usual_volume"]) for r in held.collect()) == [("w", 0.1, 1.0), ("w", 10.0, 1.0), ("w", 10.0, 1.0)]
    kept = sinks.read_current(spark, f"{out}/accepted").unionByName(held.select(*clean.columns))
    assert sorted(map(tuple, kept.collect())) == sorted(lines)
