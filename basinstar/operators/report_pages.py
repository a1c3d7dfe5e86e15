"""All pages of the report, as roles see them under a user's selection.

A selection reaches each table by rules of its own:

=================  ==========  =========  ===============  ========  ===============
selected column    production  emissions  well counts      calendar  earlier months
=================  ==========  =========  ===============  ========  ===============
year, month        yes         yes        no               yes       stay readable
product            yes         no         no               no        filtered too
region             yes         yes        yes              no        filtered too
operator, well id  yes         no         yes              no        filtered too
status             yes         no         no (they count   no        filtered too
                                          by status)
=================  ==========  =========  ===============  ========  ===============

Moving averages and twelve-month sums end at the selected months and read the
months before them. Stored columns, such as running totals, keep their values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.operators import measures as M
from basinstar.operators import reports as R

ROLE = ("role",)
CELLS = ("role", "report", "item", "measure", "value")


@dataclass(frozen=True)
class ReportView:
    """The star as ``roles`` see it under a selection. All tables but the calendar and ``wells`` have a row per role that may see it."""

    history: DataFrame  # production in all months, with attributes of its well
    selected: Column  # whether a month is selected
    counted_wells: DataFrame
    wells: DataFrame
    calendar: DataFrame
    emissions: DataFrame
    roles: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.history.where(self.selected)

    def with_every_role(self, rows: DataFrame) -> DataFrame:
        """``rows`` and an empty one per role, so that a role that sees nothing gets its cards too."""
        return rows.unionByName(self.roles, allowMissingColumns=True)


def report_view(
    fact: DataFrame, wells: DataFrame, calendar: DataFrame, emissions: DataFrame, selection: dict, roles: Sequence[str] = C.REPORT_ROLES
) -> ReportView:
    """Restrict the star to what each role may see, then to ``selection`` (values by column).

    A regional role sees its region's wells, their production (exact id) and its
    region's emissions; Admin sees everything. A selection on an unknown column raises an error.
    """
    R.check_selection(selection)
    selected = R.in_months(selection)
    lasting = {column: values for column, values in selection.items() if column not in ("year", "month")}
    production = M.star_rows(R.slice_star(fact, wells, lasting), wells, ("region", "operator_name", "spud_date"))
    counted = wells
    for column in {"region", "operator_name", "uwi"} & set(selection):
        counted = counted.where(F.col(column).isin(*selection[column]))
    emissions = emissions.where(selected)
    if "region" in selection:
        emissions = emissions.where(F.col("region").isin(*selection["region"]))
    seen = F.explode(R.visible_to(F.col("region"), roles)).alias("role")
    return ReportView(
        history=production.select("*", seen), selected=selected, counted_wells=counted.select("uwi", "status", seen), wells=wells,
        calendar=calendar.where(selected), emissions=emissions.select("*", seen),
        roles=fact.sparkSession.createDataFrame([(role,) for role in roles], "role string"),
    )


# The column that names a page's rows, and the page's table for a view: the role, then the report's own columns.
PAGES: dict[str, tuple[str | None, Callable[[ReportView], DataFrame]]] = {
    "executive_cards": (None, lambda v: R.executive_cards(v.with_every_role(v.rows), ROLE)),
    "operations_cards": (None, lambda v: R.operations_cards(v.with_every_role(v.rows), v.counted_wells, ROLE)),
    "finance_cards": (None, lambda v: R.finance_cards(v.with_every_role(v.rows), ROLE)),
    "esg_cards": (None, lambda v: R.esg_cards(v.with_every_role(v.rows), ROLE)),
    "trend_cards": (None, lambda v: R.trend_cards(v.with_every_role(v.history), v.calendar, ROLE, v.selected)),
    "production_vs_price": ("date_key", lambda v: R.production_vs_price(v.rows, ROLE)),
    "production_trend": ("date_key", lambda v: R.production_trend(v.history, v.calendar, ROLE)),
    "revenue_vs_cumulative": ("date_key", lambda v: R.revenue_vs_cumulative(v.rows, ROLE)),
    "operator_league": ("operator_name", lambda v: R.operator_league(v.rows, ROLE).where("NOT is_total")),
    "well_league": ("uwi", lambda v: R.well_league(v.rows, ROLE).where("NOT is_total")),
    "well_map_points": ("uwi", lambda v: R.well_map_points(v.rows, v.wells, ROLE)),
    "opex_waterfall": ("region", lambda v: R.opex_waterfall(v.rows, ROLE).where("NOT region <=> 'Total'").drop("position")),
    "co2_by_region": ("region", lambda v: R.co2_by_region(v.emissions, ROLE)),
}


def report_cells(view: ReportView) -> DataFrame:
    """All pages in one table: a row per role, report, report row and number, without total rows."""
    parts = []
    for report, (item, page) in PAGES.items():
        table = page(view)
        numbers = [name for name, kind in table.dtypes if kind in ("int", "bigint", "double") and name != item]
        cells = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in numbers)))
        name = F.lit("") if item is None else F.col(item).cast("string")
        parts.append(table.select("role", F.lit(report).alias("report"), name.alias("item"), cells.alias("cell")).select(*CELLS[:3], "cell.*"))
    return reduce(DataFrame.unionByName, parts)
