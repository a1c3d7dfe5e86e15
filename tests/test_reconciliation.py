"""Forecasts that add up, against a matrix solution. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from basinstar.operators import reconciliation
from basinstar.plans import reports

MONTHS = [202510, 202511, 202512, 202601, 202602]
WELLS = [("a1", "Nord", "A"), ("a2", "Nord", "A"), ("b1", "Nord", "B"), ("n1", "Nord", None), ("a3", "Sud", "A"), ("z1", "Sud", "Z"), ("q1", None, None)]


def test_forecasts_are_the_closest_that_add_up(spark):
    random = np.random.default_rng(3)
    lines = [(m, uwi, float(v)) for uwi, _, _ in WELLS[:-2] for m, v in zip(MONTHS, random.integers(50, 200, 5))]
    # A well that stops, a lone month, an undated row, a month after the calendar, ids spelt otherwise.
    lines += [(202510, "z1", 900.0), (202602, " Q1", 7.0), (None, "a1", 1e6), (202603, "a1", 1e6), (202512, "A2 ", 40.0)]
    lines = [row for row in lines if row[:2] != (202511, "b1")]
    fact = spark.createDataFrame(lines, "date_key int, uwi string, volume_boe double")
    wells = spark.createDataFrame(WELLS, "uwi string, region string, operator_name string")
    nodes = reconciliation.own_forecasts(fact, wells, spark.createDataFrame([(m,) for m in MONTHS], "date_key int"))
    got = {(r.level, r.region, r.operator_name, r.uwi, r.horizon): r for r in reconciliation.reconcile(nodes).collect()}
    assert len(got) == 6 * (3 + 6 + 7) and {r.date_key for r in got.values()} == {202603, 202604, 202605, 202606, 202607, 202608}

    members = {("well", region, operator, uwi.upper()): {uwi.upper()} for uwi, region, operator in WELLS}
    for uwi, region, operator in WELLS:
        members.setdefault(("operator", region, operator, None), set()).add(uwi.upper())
        members.setdefault(("region", region, None, None), set()).add(uwi.upper())
    base = {}
    for node, own in members.items():
        series = {}
        for month, uwi, boe in lines:
            if month in MONTHS and uwi.strip().upper() in own:
                series[MONTHS.index(month)] = series.get(MONTHS.index(month), 0) + boe
        x = np.arange(min(series), 5)
        y = np.array([series.get(i, 0) for i in x])
        slope, start = np.polyfit(x, y, 1) if len(x) > 1 else (0, y[0])
        for h in range(1, 7):
            value = start + slope * (4 + h)
            base[*node, h] = value if value >= 0.001 else 0
    assert {key: r.base for key, r in got.items()} == pytest.approx(base)

    for h in range(1, 7):
        alive = [u.upper() for u, r, o in WELLS if base["well", r, o, u.upper(), h] > 0]
        weight = {node: sum(base[*other, h] for other in members if other[0] == "well" and other[3] in own) for node, own in members.items()}
        used = [node for node in members if weight[node] > 0]
        sums = np.array([[uwi in members[node] for uwi in alive] for node in used], float)
        scale = 1 / np.sqrt([weight[node] for node in used])
        solved = np.linalg.lstsq(sums * scale[:, None], np.array([base[*node, h] for node in used]) * scale, rcond=None)[0]
        expected = dict.fromkeys(members, 0.0) | dict(zip(used, sums @ solved))
        assert {node: got[*node, h].forecast for node in members} == pytest.approx(expected)


def test_levels_add_up_on_landed_filings(spark, tiny):
    rows = reports.reconcile_production_forecasts(spark, tiny)
    assert rows.columns == list(reconciliation.COLUMNS)
    totals = {(r.level, r.horizon): r.total for r in rows.groupBy("level", "horizon").agg({"forecast": "sum"}).withColumnRenamed("sum(forecast)", "total").collect()}
    for h in range(1, 7):
        assert totals["well", h] == pytest.approx(totals["operator", h]) == pytest.approx(totals["region", h])
