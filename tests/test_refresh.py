"""The full refresh stores every table, resumes a stopped run, and sees new inputs; its stored star gives the same
reports as the lazy plan."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from basinstar.operators import reports as R
from basinstar.plans import filings, refresh
from basinstar.plans.workload import Workload
from basinstar.sources import landed, sinks
from tests.compare import same_rows


def test_refresh_resumes_repeats_and_matches_lazy_plan(spark, tiny, monkeypatch):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "refresh")
    with monkeypatch.context() as stopping:
        stopping.setattr(refresh.costs, "run_costs", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            refresh.run_full_refresh(spark, tiny, out)
    first_filings = sinks.current_version_path(spark, f"{out}/filings")
    rows = refresh.run_full_refresh(spark, tiny, out).collect()
    assert sinks.current_version_path(spark, f"{out}/filings") == first_filings
    assert {r["table_name"] for r in rows} == {*refresh.BASE_TABLES, "dim_date", "dim_puits", "fact_production_enriched",
                                               "fact_emissions_scope", "fact_kpis_mensuels", "dim_region"}
    assert {r["build_status"] for r in rows} == {"fail"}  # undated lines violate the not-null test
    stored, lazy = Workload.from_refresh(spark, out), Workload(spark, tiny)
    for build in (lambda w: R.executive_cards(w.fact_production), lambda w: w.fact_monthly_kpis):
        assert same_rows([tuple(r) for r in build(stored).collect()], [tuple(r) for r in build(lazy).collect()]) is None
    assert refresh.run_full_refresh(spark, tiny, out).count() == len(rows)
    assert sinks.current_version_path(spark, f"{out}/filings") != first_filings


def test_replaced_inputs_are_noticed(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{tiny}/operator_codes.parquet", folder)
    stamps = [landed.content_stamp(spark, folder, landed.OPERATOR_CODES) for _ in range(2)]
    os.utime(f"{folder}/operator_codes.parquet", (1, 1))
    assert stamps[0] == stamps[1] != landed.content_stamp(spark, folder, landed.OPERATOR_CODES)


def test_queries_see_newly_landed_lines(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/volumetric_filings.parquet")
    lines = {}
    for name in ("first", "second"):
        shutil.copy(f"{tiny}/volumetric_filings.parquet", f"{folder}/volumetric_filings.parquet/{name}.parquet")
        lines[name] = filings.clean_filings(spark, folder).count()
    assert lines["second"] == 2 * lines["first"] > 0
