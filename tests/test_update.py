"""Updating the stored star month by month gives what building it at once gives, and leaves other months alone."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from basinstar.plans import update
from basinstar.plans.workload import Workload
from basinstar.sources.landed import read_filings
from basinstar.sources.month_store import MonthStore
from tests.compare import same_rows

TABLES = {
    "filings": "clean_filings", "wells": "register", "prices": "prices", "costs": "costs", "emissions": "emissions", "dim_date": "dim_date",
    "dim_puits": "dim_well", "fact_production_enriched": "fact_production", "fact_emissions_scope": "fact_emissions_scope",
    "fact_kpis_mensuels": "fact_monthly_kpis", "dim_region": "dim_region",
}


def rows(table):
    return [tuple(row) for row in table.collect()]


@pytest.fixture(scope="module")
def updated(spark, tiny):
    """A store filled in two deliveries, its reader from between them, and the months that the second changed."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    update.update_star(spark, tiny, path, landed=read_filings(spark, tiny).where("file_month <= '2026-03'"))
    between = MonthStore(spark, path)
    counted = between.read(update.FACT).count()
    return path, between, counted, update.update_star(spark, tiny, path)


def test_updated_store_equals_a_full_build(spark, tiny, updated):
    store, full = MonthStore(spark, updated[0]), Workload(spark, tiny)
    for table, attribute in TABLES.items():
        expected = getattr(full, attribute)
        assert same_rows(rows(store.read(table).select(*expected.columns)), rows(expected)) is None, table
    assert store.read("data_tests").count() == 12


def test_only_changed_months_are_replaced(spark, updated):
    path, before, counted, changed = updated
    after = MonthStore(spark, path)
    folders = [{month: folder for table, month, folder, _ in store.parts if table == update.FACT} for store in (before, after)]
    kept = {month for month, folder in folders[0].items() if folders[1][month] == folder}
    assert kept == set(folders[0]) - changed and "202408" in kept and {"202604", "202605", "202606"} <= changed
    for month in sorted(changed & set(folders[0])):
        assert same_rows(rows(before.read(update.FACT, [month])), rows(after.read(update.FACT, [month]))) is not None, month
    assert before.read(update.FACT).count() == counted, "readers of the earlier state keep it"


def test_updating_again_changes_nothing(spark, tiny, updated):
    path = updated[0]
    parts = MonthStore(spark, path).parts
    assert update.update_star(spark, tiny, path) == set()
    assert MonthStore(spark, path).parts == parts


def test_a_stopped_update_changes_nothing(spark, tiny, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monkeypatch.setattr(update.quality, "summarise", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        update.update_star(spark, tiny, path, landed=read_filings(spark, tiny).where("file_month = '2026-03'"))
    assert not MonthStore(spark, path).parts


def test_differing_months_count_repeats_and_allow_rounding(spark):
    # Made up for the test: a month that only rounds differently, one with a row less, one with another amount, an undated one.
    before = [(1, "a", 1.0), (2, "a", 5.0), (2, "a", 5.0), (3, "a", None), (None, "a", 1.0), (5, "b", 2.0)]
    after = [(1, "a", 1.0 + 1e-12), (2, "a", 5.0), (3, "a", 0.0), (None, "a", 2.0), (5, "b", 2.0)]
    tables = (spark.createDataFrame(r, "date_key int, uwi string, opex double") for r in (before, after))
    assert update.differing_months(*tables, ("date_key", "uwi")) == {"2", "3", "none"}


def test_months_are_added_replaced_and_published_together(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = MonthStore(spark, path)
    make = lambda *r: spark.createDataFrame(r, "date_key int, v int")
    store.replace("t", make((1, 1), (2, 2), (None, 3)), by=F.col("date_key"))
    assert "t" not in MonthStore(spark, path)
    store.publish()
    more = make((1, 10))
    store.put("t", more, store.write(more, F.col("date_key")))
    store.replace("t", make((2, 20)), ["2", "none"], F.col("date_key"))
    assert rows(MonthStore(spark, path).read("t", ["2"])) == [(2, 2)]
    store.publish()
    assert sorted(rows(MonthStore(spark, path).read("t"))) == [(1, 1), (1, 10), (2, 20)]
    store.replace("t", make())
    assert store.read("t").columns == ["date_key", "v"] and store.read("t").count() == 0
