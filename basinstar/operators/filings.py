"""Clean filings: typing, filtering and barrel-of-oil-equivalent conversion.

A filing line is kept as filed (codes are not trimmed or re-cased) when its id
is present, its product and activity are in the accepted lists and its volume
parses to a non-negative number. Negative corrections are dropped, not netted,
and repeated lines stay.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.calendar import month_key, parse_year_month, year_month_text
from basinstar.functions.scalars import scalar_columns
from basinstar.functions.units import boe_from_raw, null_if_nan

CLEAN_COLUMNS = (
    "operator_id", "uwi", "date", "date_key", "product_type", "activity_type", "volume_brut", "volume_boe",
)


def window_months(as_of: date, months: int = C.WINDOW_MONTHS, lag: int = C.WINDOW_LAG_MONTHS) -> list[str]:
    """The ``YYYY-MM`` file months of the reporting window, oldest first.

    The window is the ``months`` months ending ``lag`` months before the
    month of ``as_of``. The caller passes ``as_of``; the clock is never read.
    """
    last = as_of.year * 12 + as_of.month - 1 - lag
    return [f"{i // 12:04d}-{i % 12 + 1:02d}" for i in range(last - months + 1, last + 1)]


def window_lines(filings: DataFrame, months: list[str]) -> DataFrame:
    """Lines of the window's monthly files only; the predicate reaches the Parquet scan."""
    return filings.where(F.col("file_month").isin(months))


def type_filings(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type the six used fields; bad dates and volumes become null."""
    volume = null_if_nan(F.col("volume").try_cast("double"))
    date_col = parse_year_month("production_month")
    return lines.select(
        F.col("operator_baid").alias("operator_id"),
        F.col("from_to_id_identifier").alias("uwi"),
        date_col.alias("date"),
        month_key(date_col).alias("date_key"),
        F.col("product_id").alias("product_type"),
        F.col("activity_id").alias("activity_type"),
        volume.alias("volume_brut"),
        *keep,
    )


def rule_uwi_not_null() -> Column:
    return F.col("uwi").isNotNull()


def rule_product_accepted() -> Column:
    return F.col("product_type").isin(*C.ACCEPTED_PRODUCTS)


def rule_activity_accepted() -> Column:
    return F.col("activity_type").isin(*C.ACCEPTED_ACTIVITIES)


def rule_volume_valid() -> Column:
    return F.col("volume_brut").isNotNull() & (F.col("volume_brut") >= 0)


FILTER_RULES = (
    ("uwi_not_null", rule_uwi_not_null),
    ("product_accepted", rule_product_accepted),
    ("activity_accepted", rule_activity_accepted),
    ("volume_valid", rule_volume_valid),
)


def keep_predicate() -> Column:
    """All filter rules together; a null outcome counts as failed."""
    cond = F.lit(True)
    for _, rule in FILTER_RULES:
        cond = cond & F.coalesce(rule(), F.lit(False))
    return cond


def filter_filings(typed: DataFrame) -> DataFrame:
    return typed.where(keep_predicate())


def with_boe(df: DataFrame) -> DataFrame:
    return df.withColumn("volume_boe", boe_from_raw(F.col("product_type"), F.col("volume_brut")))


def clean_filings(filings: DataFrame, as_of: date, keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean filings table of the reporting window (extra ``keep`` columns are carried)."""
    typed = type_filings(window_lines(filings, window_months(as_of)), keep)
    return with_boe(filter_filings(typed)).select(*CLEAN_COLUMNS, *keep)


def marketed(df: DataFrame) -> DataFrame:
    """Marketed production: activity PROD and a product other than water."""
    return df.where((F.col("activity_type") == C.PRODUCING_ACTIVITY) & (F.col("product_type") != C.NON_MARKETED_PRODUCT))


def filter_funnel(typed: DataFrame) -> DataFrame:
    """Rows reaching, passing and removed by each filter rule, in order, in one pass."""
    passed = F.lit(True)
    counts = [F.count(F.lit(1)).alias("n0")]
    for i, (_, rule) in enumerate(FILTER_RULES, start=1):
        passed = passed & F.coalesce(rule(), F.lit(False))
        counts.append(F.count_if(passed).alias(f"n{i}"))
    totals = typed.agg(*counts)
    steps = [(i, name, f"n{i - 1}", f"n{i}") for i, (name, _) in enumerate(FILTER_RULES, start=1)]
    steps.append((len(FILTER_RULES) + 1, "total", "n0", f"n{len(FILTER_RULES)}"))
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(step).alias("step"), F.lit(rule).alias("rule"), F.col(a).alias("rows_in"), F.col(b).alias("rows_out"))
            for step, rule, a, b in steps
        ])
    )
    out = totals.select(rows.alias("r")).select("r.*")
    removed = F.col("rows_in") - F.col("rows_out")
    return out.select(
        F.col("step").cast("int"),
        "rule",
        F.col("rows_in").cast("long"),
        F.col("rows_out").cast("long"),
        removed.cast("long").alias("rows_removed"),
        F.when(F.col("rows_in") > 0, F.lit(100.0) * removed / F.col("rows_in")).alias("pct_removed"),
    )


def profile_filings(typed: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Row counts, months, ids, operators, nulls and negative volumes as ``metric, value`` rows.

    The clean rows are the typed rows that pass :func:`keep_predicate`. Distinct
    values are counted over these alone, since each line is repeated for every
    column whose values are counted; ``clean`` gives them where they are stored.
    """
    kept = keep_predicate()
    distinct = {"months": "date_key", "ids": "uwi", "operators": "operator_id"}
    metrics = {
        "raw_rows": F.count(F.lit(1)),
        "clean_rows": F.count_if(kept),
        "clean_first_month": F.min(F.when(kept, F.col("date_key"))),
        "clean_last_month": F.max(F.when(kept, F.col("date_key"))),
    }
    for col in ("operator_id", "uwi", "date", "product_type", "activity_type", "volume_brut"):
        metrics[f"raw_null_{col}"] = F.count_if(F.col(col).isNull())
    metrics["raw_negative_volumes"] = F.count_if(F.col("volume_brut") < 0)
    counted = (filter_filings(typed) if clean is None else clean).agg(
        *[F.count_distinct(col).cast("double").alias(f"clean_distinct_{name}") for name, col in distinct.items()]
    )
    one = typed.agg(*[expr.cast("double").alias(name) for name, expr in metrics.items()]).select("*", *scalar_columns(counted))
    return one.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in one.columns])).alias("m")
    ).select("m.metric", "m.value")


def product_summary(clean: DataFrame) -> DataFrame:
    """Lines, raw volume and boe per product, sums rounded half-to-even to 1 decimal."""
    return (
        clean.groupBy("product_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.bround(F.sum("volume_brut"), 1).alias("volume_brut"),
            F.bround(F.sum("volume_boe"), 1).alias("volume_boe"),
        )
        .orderBy(F.desc("volume_boe"), F.asc("product_type"))
    )


def top_operators(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` operators with the most production-activity boe, ties by operator id."""
    per_operator = (
        clean.where((F.col("activity_type") == C.PRODUCING_ACTIVITY) & F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(F.sum("volume_boe").alias("volume_boe"))
    )
    top = per_operator.orderBy(F.desc("volume_boe"), F.asc("operator_id")).limit(k)
    # The top-k rows are at most k, so ranking them in one partition is cheap.
    ranked = top.withColumn(
        "rank", F.row_number().over(_single_partition_order(F.desc("volume_boe"), F.asc("operator_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "operator_id", "volume_boe")


def _single_partition_order(*order):
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0)).orderBy(*order)


def monthly_volumes(clean: DataFrame) -> DataFrame:
    """Marketed boe per well, month and product, positive sums only: the cost universe."""
    return (
        marketed(clean)
        .where(F.col("date_key").isNotNull())
        .groupBy("uwi", "date_key", "product_type")
        .agg(F.sum("volume_boe").alias("volume_boe"))
        .where(F.col("volume_boe") > 0)
    )


def operator_well_volumes(clean: DataFrame) -> DataFrame:
    """Marketed boe per operator, well and month, positive sums only: emission weights."""
    return (
        marketed(clean)
        .where(F.col("operator_id").isNotNull() & F.col("date_key").isNotNull())
        .groupBy("operator_id", "uwi", "date_key")
        .agg(F.sum("volume_boe").alias("volume_boe"))
        .where(F.col("volume_boe") > 0)
    )


def reporting_grid(clean: DataFrame, as_of: date) -> DataFrame:
    """Every month from the first to the last dated clean line, flagged when in the file window.

    With no dated line the grid is the window itself. The bounds come from one
    global aggregate; the months are generated from it, so the grid's size is
    the span in months, not the data size.
    """
    months = window_months(as_of)
    first, last = f"{months[0]}-01", f"{months[-1]}-01"
    bounds = clean.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.coalesce("lo", F.to_date(F.lit(first))).alias("lo"),
        F.when(F.col("lo").isNull(), F.to_date(F.lit(last))).otherwise(F.col("hi")).alias("hi"),
    )
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("date"))
    return grid.select(
        "date",
        month_key("date").alias("date_key"),
        F.date_format("date", "yyyy-MM").isin(months).alias("in_file_window"),
    )


def filing_restatements(filings: DataFrame, as_of: date) -> DataFrame:
    """Marketed boe per production month and product that was filed late, repeated or withdrawn.

    ``filings`` holds all columns of the filing table: lines equal in every one of
    them are copies. Copies stay in the on-time and late amounts, as in the clean
    filings. Withdrawn are lines that would be kept but for their negative volume.
    """
    window = window_lines(filings, window_months(as_of))
    copies = window.where(F.col("activity_id") == C.PRODUCING_ACTIVITY).groupBy(*window.columns).agg(F.count(F.lit(1)).alias("copies"))
    lines = marketed(with_boe(type_filings(copies, ("file_month", "copies")))).where(
        rule_uwi_not_null() & rule_product_accepted() & F.col("date").isNotNull() & F.col("volume_brut").isNotNull()
    )
    kept, on_time = rule_volume_valid(), F.col("file_month") <= year_month_text("date")
    boe = F.col("volume_boe") * F.col("copies")

    def total(rows: Column, amount: Column = boe) -> Column:
        return F.sum(F.when(rows, amount).otherwise(F.lit(0.0)))

    amounts = lines.groupBy("date_key", "product_type").agg(
        total(kept & on_time).alias("on_time_boe"),
        total(kept & ~on_time).alias("late_boe"),
        total(kept, F.col("volume_boe") * (F.col("copies") - 1)).alias("repeated_boe"),
        total(~kept).alias("withdrawn_boe"),
    )
    return amounts.select(
        "date_key", "product_type", "on_time_boe", "late_boe",
        F.try_divide(F.col("late_boe"), F.col("on_time_boe") + F.col("late_boe")).alias("late_share"), "repeated_boe", "withdrawn_boe",
    )
