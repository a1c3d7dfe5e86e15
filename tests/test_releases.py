"""Published marts switch to a new release together and outlive the session that wrote them."""

from __future__ import annotations

import uuid
from datetime import date

import pytest

from basinstar.plans import releases
from basinstar.plans.workload import Workload


def months_shown(session, database):
    """Latest month of each dated mart, read by name in one query."""
    marts = [f"SELECT max(date_key) AS m FROM {database}.{name}" for name in ("dim_date", "fact_production_enriched", "fact_kpis_mensuels")]
    return [r.m for r in session.sql(" UNION ALL ".join(marts)).collect()]


def test_releases_replace_each_other_whole(spark, tiny, monkeypatch):
    database = f"star_{uuid.uuid4().hex}"
    first = releases.publish_star_schema(spark, tiny, (date(2026, 7, 15),), database).collect()
    assert {r.release for r in first} == {1} and len(first) == 6
    early = Workload(spark, tiny, date(2026, 7, 15))
    rows = {r.table_name: r.rows for r in first}
    assert rows["fact_production_enriched"] == early.fact_production.count() and rows["dim_puits"] == early.dim_well.count()
    reader = spark.newSession()
    assert months_shown(reader, database) == [202605] * 3
    planned = reader.table(f"{database}.fact_production_enriched")

    with monkeypatch.context() as stopping:
        stopping.setattr(releases.Q, "summarise", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            releases.release_star(spark, tiny, database)
    assert months_shown(spark.newSession(), database) == [202605] * 3

    assert releases.release_star(spark, tiny, database) == 2
    assert months_shown(spark.newSession(), database) == [202606] * 3
    assert planned.count() == rows["fact_production_enriched"]
    again = {r.table_name: r.rows for r in releases.describe_marts(spark.newSession(), database).collect()}
    assert again["fact_production_enriched"] == Workload(spark, tiny).fact_production.count()
    assert [r.build_status for r in spark.table(f"{database}.releases").collect()] == ["fail", "fail"]
    assert spark.newSession().table(f"{database}.data_tests").count() == 12
