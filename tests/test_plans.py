"""Physical plans of the main queries: pushed-down scans, no all-pairs joins, no Python on the hot path."""

from __future__ import annotations

import pytest

from basinstar.operators import wells
from basinstar.plans import costs, reports, star

QUERIES = {
    "fact_production": star.build_fact_production,
    "fact_monthly_kpis": star.build_fact_monthly_kpis,
    "measures_by_region": reports.measures_by_region,
    "trailing_year_trend": reports.trailing_year_trend,
    "role_restricted_kpis": reports.role_restricted_kpis,
    "well_revenue_rank": reports.well_revenue_rank,
    "profile_costs": costs.profile_costs,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, tiny, name):
    plan = _plan(QUERIES[name](spark, tiny))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in plan, f"{name} plans {op}"


def test_filings_scan_is_pruned_and_filtered(spark, tiny):
    df = star.build_fact_production(spark, tiny)
    plan = df._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "volumetric_filings" in line and "FileScan" in line]
    if not scans:
        # The clean filings are cached; read the plan of the cached relation.
        from basinstar.plans.workload import Workload

        plan = Workload(spark, tiny).clean_filings._jdf.queryExecution().toString()
        scans = [line for line in plan.splitlines() if "volumetric_filings" in line and "FileScan" in line]
    assert scans
    assert all("In(file_month" in s for s in scans)
    assert all("operator_name" not in s.split("ReadSchema")[1] and "hours" not in s.split("ReadSchema")[1] for s in scans)


def test_key_coverage_compares_ids_without_a_join(spark):
    clean = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "uwi string")  # ids made up for the test
    coverage = wells.key_coverage(clean, spark.createDataFrame([("a",), ("c",), ("d",), ("d",)], "uwi string"))
    assert coverage.first().asDict() == {"filed_ids": 2, "register_ids": 3, "common_ids": 1, "coverage_pct": 50.0, "warning": True}
    assert "Join" not in _plan(coverage) and "Subquery" not in _plan(coverage)
