"""Update of the stored tables and star schema when new filing months arrive.

Only the new files are read from the landing area. New lines also restate
earlier months. Costs and emissions depend on their own month alone, so just the
touched months are computed again. Running totals of the production fact go on
from the months before the first touched one, and a later month is replaced only
if its rows really differ. All tables change together; see :mod:`basinstar.sources.month_store`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.operators import costs, emissions, filings, prices, quality, star
from basinstar.plans.star import STAGED_ATTRIBUTES
from basinstar.plans.workload import Workload
from basinstar.sources.month_store import UNDATED, MonthStore

FACT = "fact_production_enriched"
# What makes a fact row the same row as before; its other columns follow from these and from the other tables.
FACT_ROW = ("date_key", "uwi", "product_type", "activity_type", "volume_boe", "volume_brut")
TOLERANCE = 1e-9


def _month(column: str = "date_key") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(UNDATED))


def differing_months(before: DataFrame, after: DataFrame, row: tuple[str, ...], tolerance: float = TOLERANCE) -> set[str]:
    """Months in which two tables hold different rows, repeated ones counted.

    ``row`` names the columns that tell rows apart. All other columns are numbers
    that follow from them; they may differ by the share ``tolerance``.
    """
    figures = [c for c in after.columns if c not in row]
    sides = before.select("*", F.lit(0).alias("_side")).unionByName(after.select("*", F.lit(1).alias("_side")))
    of = lambda column, side: F.max(F.when(F.col("_side") == side, F.col(column)))
    both = sides.groupBy(*row).agg(
        (F.count_if(F.col("_side") == 0) == F.count_if(F.col("_side") == 1)).alias("_same"),
        *(F.struct(of(c, 0).alias("a"), of(c, 1).alias("b")).alias(c) for c in figures),
    )
    same = F.col("_same")
    for a, b in ((F.col(c)["a"], F.col(c)["b"]) for c in figures):
        same &= a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return {r[0] for r in both.where(~same).select(_month()).distinct().collect()}


def _reference_changes(store: MonthStore, w: Workload) -> tuple[bool, set[str]]:
    """Write the register and incident keys anew; tell whether the register differs, and the months whose incidents do."""
    changes = []
    for table, rows in (("wells", w.register), ("incidents", costs.incident_keys(w.incidents))):
        before = store.read(table) if table in store else None
        folders = store.write(rows)
        store.put(table, rows, folders, store.months(table))
        after = store.read(table)
        changes.append(after if before is None else before.exceptAll(after).union(after.exceptAll(before)))
    months = changes[1].select(F.regexp_replace("_month_text", "-", "")).distinct()
    return not changes[0].isEmpty(), {r[0] for r in months.collect()}


def update_star(spark: SparkSession, root: str, path: str, as_of: date = C.DEFAULT_AS_OF, landed: DataFrame | None = None) -> set[str]:
    """Bring the store at ``path`` up to date with the landed file months; return the months of the fact that changed.

    ``landed`` stands in for the filing lines under ``root``. An empty store is
    filled. A file month that is stored already is not read again: re-delivered
    months, and a reporting window that leaves stored months behind, need a new store.
    Without new file months nothing is written.
    """
    store = MonthStore(spark, path)
    w = Workload(spark, root, as_of, stored={} if landed is None else {"filings": landed})
    known = {r[0] for r in store.read("file_months").collect()} if "file_months" in store else set()
    if known - set(w.window):
        raise ValueError(f"the store holds file months outside the window of {as_of}: {', '.join(sorted(known - set(w.window)))}")
    lines = w.filings.where(F.col("file_month").isin([m for m in w.window if m not in known]))
    new = sorted(r[0] for r in lines.select("file_month").distinct().collect())
    if not new:
        return set()
    store.replace("file_months", spark.createDataFrame([(m,) for m in sorted(known | set(new))], "file_month string"))

    clean = filings.clean_filings(lines, as_of)
    delivered = store.write(clean, F.col("date_key"))
    store.put("filings", clean, delivered)
    new_register, touched = _reference_changes(store, w)
    touched = store.months("filings") if new_register else (touched & store.months("filings")) | set(delivered)
    register = store.read("wells")

    own_lines = store.read("filings", touched)
    costed = costs.well_costs(filings.monthly_volumes(own_lines), register, w.incidents, w.rate_card)
    store.replace("costs", costed, touched, F.col("date_key"))
    emitted = emissions.well_emissions(emissions.emitting_lines(own_lines), filings.operator_well_volumes(own_lines))
    store.replace("emissions", emitted, touched, F.col("date_key"))

    old_prices = store.read("prices") if "prices" in store else None
    store.replace("prices", prices.monthly_prices(w.price_items, filings.reporting_grid(store.read("filings"), as_of)))
    monthly_prices = store.read("prices")
    if old_prices is not None:
        moved = old_prices.exceptAll(monthly_prices).union(monthly_prices.exceptAll(old_prices)).select(_month()).distinct()
        touched |= {r[0] for r in moved.collect()} & store.months("filings")

    first = min(touched)  # "none" comes after all numbers
    later = {month for month in store.months("filings") if month >= first and (month != UNDATED or UNDATED in touched)}
    earlier = store.months(FACT) - later - {UNDATED}
    opening = store.read(FACT, earlier).groupBy("uwi").agg(F.sum("volume_boe").alias("boe")) if earlier else None
    fact = star.fact_production(
        store.read("filings", later), monthly_prices, store.read("costs", later), store.read("emissions", later), opening=opening
    )
    folders = store.write(fact, F.col("date_key"))
    written = MonthStore(spark, path)
    written.put(FACT, fact, folders, written.months(FACT))
    before = store.read(FACT, later) if FACT in store else spark.createDataFrame([], fact.schema)
    changed = differing_months(before, written.read(FACT), FACT_ROW)
    store.put(FACT, fact, {month: folder for month, folder in folders.items() if month in changed}, changed)

    store.replace("dim_date", star.dim_date(monthly_prices))
    store.replace("dim_puits", star.dim_well(register, store.read("filings")))
    wells = store.read("dim_puits")
    kpis = star.fact_monthly_kpis(store.read(FACT, later), store.read("costs"), store.read("emissions", later), wells)
    store.replace("fact_kpis_mensuels", kpis, later, F.col("date_key"))
    scope = star.fact_emissions_scope(store.read("emissions", later), wells)
    store.replace("fact_emissions_scope", scope, later, F.col("date_key"))
    store.replace("dim_region", star.dim_region(wells, store.read("fact_kpis_mensuels")))
    store.replace("data_tests", quality.summarise(quality.all_checks(_tables(store))))
    store.publish()
    return changed


def _tables(store: MonthStore) -> dict[str, DataFrame]:
    """The base tables under their staged names and the marts, as the data tests read them."""
    base = {"clean_filings": "filings", "register": "wells"}
    staged = {name: store.read(base.get(attr, attr)) for name, attr in STAGED_ATTRIBUTES.items()}
    return staged | {name: store.read(name) for name in ("dim_date", "dim_puits", FACT, "fact_emissions_scope", "fact_kpis_mensuels", "dim_region")}


def fact_months(store: MonthStore, changed: set[str]) -> DataFrame:
    """Per month of the production fact: rows, sums and whether the last update changed it."""
    sums = {"volume_boe": "volume_boe", "revenue": "revenu_estime_cad", "opex": "opex_cad", "co2_tonnes": "co2_tonnes",
            "cumulative_boe": "production_cumulative_boe"}
    rows = store.read(FACT).where("date_key IS NOT NULL").groupBy("date_key")
    return rows.agg(F.count(F.lit(1)).alias("rows"), *(F.sum(column).alias(name) for name, column in sums.items())).withColumn(
        "changed", _month().isin(*changed) if changed else F.lit(False)
    )
