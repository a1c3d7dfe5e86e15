"""Order statistics without gathering a group into one task.

A window ordered over a whole group puts that group in a single task, and a
window with no partition puts the whole table there. Here rows are instead
range-partitioned on (group, value), so a large group is spread over many
tasks in value order. Each task numbers its rows locally; a small table of
per-partition counts turns local numbers into positions within the group.

The locally numbered rows are checkpointed (a reliable checkpoint in the
session's checkpoint folder) before they are counted and joined back: both
branches then read the same stored partitions, so the partition ids agree
whatever adaptive execution does to either branch, and a lost executor does
not change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinstar.sources.sinks import ensure_checkpoint_dir

# The sketch that narrows a search for a percentile errs by at most one rank in this many.
SKETCH_ACCURACY = 10_000
# A table of at most this many groups is handed to every task whole.
FEW_GROUPS = 10_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _running_totals(df: DataFrame, group_cols: Sequence[str], order: Column, amount: Column) -> DataFrame:
    """Add ``_upto``: the sum of ``amount`` over a group's rows up to and including this one, in ``order``."""
    groups = [F.col(g) for g in group_cols]
    ranged = df.repartitionByRange(_partitions(df), *groups, order).withColumn("_pid", F.spark_partition_id())
    so_far = Window.partitionBy("_pid", *group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ensure_checkpoint_dir(df.sparkSession)
    local = ranged.withColumns({"_local": F.sum(amount).over(so_far), "_amount": amount}).checkpoint()
    parts = local.groupBy("_pid", *group_cols).agg(F.sum("_amount").alias("_part"))
    by_group = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *group_cols, F.coalesce(F.sum("_part").over(by_group), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, ["_pid", *group_cols])
        .withColumn("_upto", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_amount", "_offset")
    )


def ordered_positions(df: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row within its group in value order.

    Group columns must not be null. Ties get consecutive positions.
    """
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    return _running_totals(df, group_cols, order, F.lit(1)).withColumn("_pos", F.col("_upto") - 1).drop("_upto")


def with_group_figures(rows: DataFrame, figures: DataFrame, group_col: str) -> DataFrame:
    """``rows`` of the groups in ``figures`` with the columns that ``figures`` has for them.

    A shuffle by group would gather each group in one task. Where there are few groups, rows
    stay in their tasks instead. ``figures`` is read twice, so pass a stored table.
    """
    few = figures.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS
    return rows.join(F.broadcast(figures) if few else figures, group_col)


def _search_ranges(rows: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Per group and quantile, a narrow range of values that holds the order statistics around it.

    A sketch proposes the range. Its ends are then ranked by exact counts, and a range that
    misses a neighbour of the quantile is opened to the whole group, so a poor sketch only costs time.
    """
    near = [min(1.0, max(0.0, q + side * 2 / SKETCH_ACCURACY)) for q in quantiles.values() for side in (-1, 1)]
    sketched = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_value", near, SKETCH_ACCURACY).alias("_ends")).checkpoint()
    ends = [(F.col("_ends")[2 * i], F.col("_ends")[2 * i + 1]) for i in range(len(quantiles))]
    ranked = with_group_figures(rows, sketched, "_group").groupBy("_group", "_n", "_ends").agg(*(
        count.alias(f"_{name}{i}") for i, (low, high) in enumerate(ends)
        for name, count in (("below", F.count_if(F.col("_value") < low)), ("upto", F.count_if(F.col("_value") <= high)))
    ))

    def search(i: int, name: str, q: float) -> Column:
        place, below = F.lit(q) * (F.col("_n") - 1), F.col(f"_below{i}")
        holds = (below <= F.floor(place)) & (F.col(f"_upto{i}") > F.ceil(place))
        return F.struct(F.lit(name).alias("_name"), place.alias("_place"), F.when(holds, below).otherwise(F.lit(0)).alias("_below"),
                        F.when(holds, ends[i][0]).alias("_low"), F.when(holds, ends[i][1]).alias("_high"))

    searches = F.array(*(search(i, name, q) for i, (name, q) in enumerate(quantiles.items())))
    return ranked.select("_group", F.explode(searches).alias("_s")).select("_group", "_s.*").checkpoint()


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact percentiles per group, interpolating between order statistics like NumPy.

    The value at quantile ``q`` sits at position ``q * (n - 1)`` of the sorted
    non-null values; fractional positions interpolate linearly between the
    two neighbours. A group of nulls only has no row.

    Only the values close to each quantile are sorted, about one in 2,500 of a large group, and
    these are spread over tasks in value order. ``df`` is read three times, so pass a stored table.
    """
    # A struct of the group columns also joins groups that are null.
    group = F.struct(F.lit(0).alias("all"), *group_cols)
    rows = df.where(F.col(value_col).isNotNull()).select(group.alias("_group"), F.col(value_col).alias("_value"))
    ensure_checkpoint_dir(df.sparkSession)
    ranges = _search_ranges(rows, quantiles)
    inside = (F.col("_low").isNull() | (F.col("_value") >= F.col("_low"))) & (F.col("_high").isNull() | (F.col("_value") <= F.col("_high")))
    # Counted per value, a value shared by most rows is one row.
    counts = with_group_figures(rows, ranges, "_group").where(inside).groupBy(*ranges.columns[:4], "_value").agg(F.count(F.lit(1)).alias("_count"))
    running = _running_totals(counts, ["_group", "_name"], F.col("_value").asc(), F.col("_count"))

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("_below") + F.col("_upto") > position, F.col("_value")))

    found = running.groupBy("_group", "_name", "_place").agg(at(F.floor("_place")).alias("_low"), at(F.ceil("_place")).alias("_high"))
    low, high, place = F.col("_low"), F.col("_high"), F.col("_place")
    value = F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))
    found = found.groupBy("_group").agg(*(F.max(F.when(F.col("_name") == name, value)).alias(name) for name in quantiles))
    return found.select(*(F.col("_group")[g].alias(g) for g in group_cols), *quantiles)


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Add the dense descending rank of ``value_col`` (1 for the largest); null values get null.

    Distinct values are ranked with :func:`ordered_positions`, then joined
    back on the value, so equal values share a rank. The rows are checkpointed
    first: a sum of doubles computed a second time could differ in its last digit
    and would then find no rank.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    distinct_values = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    ranks = ordered_positions(distinct_values, [], value_col, descending=True).select(
        value_col, (F.col("_pos") + 1).alias(rank_col)
    )
    ranked = df.where(F.col(value_col).isNotNull()).join(ranks, value_col, "left").select(*df.columns, rank_col)
    return ranked.unionByName(df.where(F.col(value_col).isNull()).withColumn(rank_col, F.lit(None).cast("long")))
