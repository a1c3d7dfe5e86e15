"""Why a total moved or differs: amounts per cause that add up to the difference.

Every explanation first adds the lines up per well, then compares two periods, or a
region with the basin. Wells are compared by their upper-cased, trimmed id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.calendar import key_to_month_index
from basinstar.functions.scalars import scalar_value
from basinstar.operators.star import normalised_key
from basinstar.sources.sinks import ensure_checkpoint_dir

# Smaller amounts are rounding errors of sums and count as 0.
LEAST_BOE, LEAST_CAD, LEAST_CAD_PER_BOE = 1e-3, 1e-2, 1e-6


def region_by_key(df: DataFrame, wells: DataFrame) -> DataFrame:
    """Attach ``region`` to rows with a normalised well id ``key``; unknown wells get the residual region."""
    regions = wells.groupBy(normalised_key().alias("key")).agg(F.min("region").alias("region"))
    return df.join(regions, "key", "left").fillna(C.RESIDUAL_REGION, ["region"])


def _total(rows: Column, amount: Column, least: float) -> Column:
    total = F.sum(F.when(rows, amount).otherwise(F.lit(0.0)))
    return F.when(F.abs(total) >= least, total).otherwise(F.lit(0.0))


def operator_growth(volumes: DataFrame, operator_names: DataFrame, before: list[int], after: list[int]) -> DataFrame:
    """Each operator's change in marketed boe between two lists of months, by what became of its wells.

    ``volumes`` has ``operator_id, uwi, date_key, volume_boe`` and ``operator_names`` one ``name`` per ``code``.
    A well that an operator gained was acquired if another one produced from it before, and
    started otherwise; one that it lost was sold if another one produces from it after, and stopped otherwise.
    """
    def within(months: list[int]) -> Column:
        return F.sum(F.when(F.col("date_key").isin(months), F.col("volume_boe")).otherwise(F.lit(0.0)))

    held = volumes.where(F.col("date_key").isin(before + after)).groupBy("operator_id", normalised_key().alias("key"))
    held = held.agg(within(before).alias("b"), within(after).alias("a"))
    # One row per operator of a well. Whoever lacks volume itself sees only the others in the well's maximum.
    well = Window.partitionBy("key")
    held = held.withColumns({"known_before": F.max("b").over(well) > 0, "known_after": F.max("a").over(well) > 0})
    had, has, change = F.col("b") > 0, F.col("a") > 0, F.col("a") - F.col("b")
    moved = held.groupBy("operator_id").agg(
        F.sum("b").alias("boe_before"),
        F.sum("a").alias("boe_after"),
        _total(had & has, change, LEAST_BOE).alias("kept"),
        _total(~had & F.col("known_before"), change, LEAST_BOE).alias("acquired"),
        _total(~had & ~F.col("known_before"), change, LEAST_BOE).alias("started"),
        _total(~has & F.col("known_after"), change, LEAST_BOE).alias("sold"),
        _total(~has & ~F.col("known_after"), change, LEAST_BOE).alias("stopped"),
    )
    names = operator_names.select(F.col("code").alias("operator_id"), F.col("name").alias("operator_name"))
    return moved.join(names, "operator_id", "left").select("operator_id", "operator_name", *moved.columns[1:])


def revenue_bridge(fact: DataFrame, wells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue of the calendar's last twelve months against the twelve before, per region and product.

    The change of a well with volume in both years splits into its volume change at the old
    price and its price change on the new volume. Other wells are new or stopped for the product.
    """
    age = key_to_month_index(scalar_value(calendar.agg(F.max("date_key")))) - key_to_month_index("date_key")
    years = {"before": (12, 23), "after": (0, 11)}
    sums = [
        F.sum(F.when(F.col("age").between(*ages), F.coalesce(amount, F.lit(0.0))).otherwise(F.lit(0.0))).alias(f"{name}_{year}")
        for year, ages in years.items() for name, amount in (("volume", F.col("volume_boe")), ("revenue", F.col("revenu_estime_cad")))
    ]
    sold = fact.withColumn("age", age).where(F.col("age").between(0, 23)).groupBy(normalised_key().alias("key"), "product_type").agg(*sums)
    v0, v1, r0, r1 = (F.col(name) for name in ("volume_before", "volume_after", "revenue_before", "revenue_after"))
    kept, at_old_price = (v0 > 0) & (v1 > 0), F.try_divide(v1 * r0, v0)
    return region_by_key(sold, wells).groupBy("region", "product_type").agg(
        F.sum(r0).alias("revenue_before"),
        F.sum(r1).alias("revenue_after"),
        _total(v0 <= 0, r1, LEAST_CAD).alias("new_wells"),
        _total(v1 <= 0, -r0, LEAST_CAD).alias("stopped_wells"),
        _total(kept, at_old_price - r0, LEAST_CAD).alias("volume_effect"),
        _total(kept, r1 - at_old_price, LEAST_CAD).alias("price_effect"),
    )


def opex_gaps(fact: DataFrame, wells: DataFrame) -> DataFrame:
    """Operating cost per boe of each region against the basin's, split into product mix and cost level.

    One row per region and product of the basin. The mix effect is that of selling more or less of a
    product that is dear or cheap in the basin; the rate effect that of producing it at another cost.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    amounts = [F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in ("opex_cad", "volume_boe")]
    per_well = fact.groupBy(normalised_key().alias("key"), "product_type").agg(*amounts)
    # As many rows as regions times products; stored, because basin and regions both read them.
    totals = region_by_key(per_well, wells).groupBy("region", "product_type").agg(*amounts).checkpoint()
    products = F.collect_list(F.struct("product_type", "opex_cad", "volume_boe"))
    basin = totals.groupBy("product_type").agg(*amounts).where(F.col("volume_boe") > 0).agg(products).scalar()
    regions = totals.groupBy("region").agg(*amounts, products.alias("own")).where(F.col("volume_boe") > 0)
    overall = scalar_value(totals.agg(F.try_divide(F.sum("opex_cad"), F.sum("volume_boe"))))
    rows = regions.select(
        "region", "volume_boe", "own", (F.col("opex_cad") / F.col("volume_boe")).alias("region_rate"), overall.alias("overall"),
        scalar_value(totals.agg(F.sum("volume_boe"))).alias("basin_boe"), F.explode(basin).alias("basin"),
    ).withColumn("own", F.get(F.filter("own", lambda p: (p["product_type"] == F.col("basin.product_type")) & (p["volume_boe"] > 0)), F.lit(0)))
    rates = rows.select(
        "region", "basin.product_type", "region_rate", "overall",
        F.coalesce(F.col("own.volume_boe") / F.col("volume_boe"), F.lit(0.0)).alias("share"),
        (F.col("basin.volume_boe") / F.col("basin_boe")).alias("basin_share"),
        (F.col("own.opex_cad") / F.col("own.volume_boe")).alias("opex_per_boe"),
        (F.col("basin.opex_cad") / F.col("basin.volume_boe")).alias("basin_opex_per_boe"),
    )

    def effect(amount: Column, name: str) -> Column:
        return F.when(F.abs(amount) >= LEAST_CAD_PER_BOE, amount).otherwise(F.lit(0.0)).alias(name)

    return rates.select(
        "region", "product_type", "share", "basin_share", "opex_per_boe", "basin_opex_per_boe",
        effect((F.col("share") - F.col("basin_share")) * (F.col("basin_opex_per_boe") - F.col("overall")), "mix_effect"),
        effect(F.col("share") * (F.col("opex_per_boe") - F.col("basin_opex_per_boe")), "rate_effect"),
        effect(F.col("region_rate") - F.col("overall"), "region_gap"),
    )
