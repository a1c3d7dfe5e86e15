"""Hand-worked cases of the well comparisons and the forecast backtest. All rows are made up for the tests."""

from __future__ import annotations

import math

from basinstar.operators import forecast, portfolio

VOLUMES = "uwi string, date_key int, product_type string, volume_boe double"


def test_payout_counts_capital_once_and_stays(spark):
    fact = spark.createDataFrame(
        [("A", 202501, 60.0, 10.0), ("A", 202502, 70.0, 10.0), ("A", 202503, 0.0, 50.0), ("A", None, 999.0, 0.0), ("B", 202501, 5.0, None)],
        "uwi string, date_key int, revenu_estime_cad double, opex_cad double",
    )
    costs = spark.createDataFrame([("A", 202501, 100.0), ("A", 202502, 300.0), ("B", 202501, 10.0)], "uwi string, date_key int, capex double")
    rows = {r["uwi"]: r for r in portfolio.well_payout(fact, costs).collect()}
    assert (rows["A"]["payout_date_key"], rows["A"]["capex"], rows["A"]["net_cash"]) == (202502, 100.0, -40.0)
    assert (rows["B"]["payout_date_key"], rows["B"]["net_cash"]) == (None, -5.0)


def test_decline_starts_at_the_first_peak(spark):
    falling = [("A", 202411 + i if i < 2 else 202499 + i, "GAS", 800.0 * 0.5**i) for i in range(7)]
    early = [("A", 202401, "GAS", 1.0), ("B", 202401, "OIL", 5.0)]
    (row,) = portfolio.well_decline_rates(spark.createDataFrame(falling + early, VOLUMES)).collect()
    assert (row["uwi"], row["peak_date_key"], row["points"]) == ("A", 202411, 7)
    assert math.isclose(row["monthly_decline"], math.log(2)) and math.isclose(row["annual_decline"], 1 - 2**-12)


def test_idle_wells_need_a_year_without_sales(spark):
    register = spark.createDataFrame(
        [(u, "Op", "Nord", s) for u, s in (("A", "ACTIVE"), ("B", "ACTIVE"), ("C", "ACTIVE"), ("D", "ABANDONED"))],
        "uwi string, operator_name string, region string, status string",
    )
    sold = spark.createDataFrame([(" a", 202506, "OIL", 1.0), ("B", 202507, "OIL", 1.0)], VOLUMES)
    grid = spark.createDataFrame([(202605,), (202606,)], "date_key int")
    rows = {r["uwi"]: (r["last_date_key"], r["idle_months"]) for r in portfolio.idle_wells(register, sold, grid).collect()}
    assert rows == {"A": (202506, 12), "C": (None, None)}


def test_offsets_include_wells_at_the_same_site(spark):
    places = {"A": (55.0, -115.0), "B": (55.0, -115.0), "C": (55.04, -115.0), "D": (55.0, -115.2), "E": (None, None)}
    register = spark.createDataFrame([(u, "Op") for u in places], "uwi string, operator_name string")
    positions = spark.createDataFrame([(u, *p) for u, p in places.items()], "uwi string, latitude double, longitude_corrected double")
    sold = spark.createDataFrame([(u, 202501, "OIL", boe) for u, boe in zip(places, (10.0, 20.0, 40.0, 80.0, 5.0))], VOLUMES)
    rows = {r["uwi"]: (r["neighbours"], r["neighbour_mean_boe"]) for r in portfolio.offset_well_benchmark(register, positions, sold).collect()}
    assert rows == {"A": (2, 30.0), "B": (2, 25.0), "C": (2, 15.0), "D": (0, None), "E": (0, None)}


def test_backtest_ignores_the_tested_months(spark):
    months = [202501 + i for i in range(10)]
    line = [("Nord", m, 10.0 * i if i < 7 else 500.0) for i, m in enumerate(months)]
    rows = spark.createDataFrame(line + [("Sud", 202510, 1.0)], "region string, date_key int, volume_boe double")
    calendar = spark.createDataFrame([(m,) for m in months], "date_key int")
    got = {(r["region"], r["horizon"]): r for r in forecast.backtest_trend_forecast(rows, calendar, "region", 3).collect()}
    assert len(got) == 6 and math.isclose(got["Nord", 2]["forecast"], 80.0) and math.isclose(got["Nord", 2]["error"], -420.0)
    assert got["Nord", 1]["date_key"] == 202508 and got["Nord", 1]["inside"] is False
    assert got["Sud", 3]["actual"] == 1.0 and got["Sud", 3]["forecast"] is None and got["Sud", 3]["inside"] is None
