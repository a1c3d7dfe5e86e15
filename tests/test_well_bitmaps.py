"""Distinct wells over spans of months, from bitmaps and by direct count. All rows are made up for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest

from basinstar.operators import well_bitmaps
from basinstar.plans import reports
from basinstar.plans.workload import Workload

MONTHS = [202411, 202412, 202501, 202502, 202503]


@pytest.fixture(scope="module")
def produced(spark):
    # A gap in 202501, an undated row, a month outside the calendar, a well without volume, unknown wells, repeated rows.
    lines = [(202411, "a", 1.0), (202411, "a", 2.0), (202411, "b", 0.0), (202412, "a", 4.0), (202502, "c", 8.0), (202502, "b", 16.0), (202503, "?", 32.0),
             (202412, "!", 64.0), (None, "d", 1.0), (202410, "e", 1.0)]
    return lines, spark.createDataFrame(lines, "date_key int, uwi string, volume_boe double")


def test_every_span_matches_a_direct_count(spark, produced):
    lines, table = produced
    regions = {"a": "Nord", "b": "Nord", "c": "Sud", "e": "Sud"}
    wells = spark.createDataFrame(list(regions.items()), "uwi string, region string")
    by_month = well_bitmaps.well_months(table)
    numbers = well_bitmaps.number_wells(by_month)
    assert sorted(r.number for r in numbers.collect()) == [1, 2, 3, 4, 5, 6]
    # Numbers far apart put wells into several blocks.
    bitmaps = well_bitmaps.well_bitmaps(by_month, wells, numbers.withColumn("number", numbers.number * 20_000)).cache()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in well_bitmaps.wells_by_span(bitmaps, spark.createDataFrame([(m,) for m in MONTHS], "date_key int")).collect()}
    expected = {}
    for start, end in [*combinations(MONTHS, 2), *((m, m) for m in MONTHS)]:
        inside = [(uwi, boe) for month, uwi, boe in lines if month and start <= month <= end]
        for total, region in {(False, regions.get(uwi)) for uwi, _ in inside} | {(True, None)}:
            own = [(uwi, boe) for uwi, boe in inside if total or regions.get(uwi) == region]
            if own:
                n, boe = len({uwi for uwi, _ in own}), sum(boe for _, boe in own)
                expected[start, end, total, region] = (n, boe, boe / n)
    assert got == expected
    apart = {r.region: r.producing_wells for r in well_bitmaps.producing_wells(bitmaps, (202411, 202502)).collect()}
    assert apart == {"Nord": 2, "Sud": 1}


def test_whole_span_of_landed_filings(spark, tiny):
    spans = reports.producing_wells_by_span(spark, tiny)
    assert spans.columns == ["from_date_key", "to_date_key", "is_total", "region", "producing_wells", "production_boe", "production_per_well"]
    calendar = [r.date_key for r in Workload(spark, tiny).dim_date.collect()]
    whole = spans.where(f"is_total AND from_date_key = {min(calendar)} AND to_date_key = {max(calendar)}").first()
    fact = Workload(spark, tiny).fact_production.where("date_key IS NOT NULL")
    assert whole.producing_wells == fact.select("uwi").distinct().count()
