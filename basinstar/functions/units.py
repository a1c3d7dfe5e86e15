"""Unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basinstar import config as C


def null_if_nan(col: Column) -> Column:
    """Turn NaN into null: Spark treats ``NaN >= 0`` as true. ``col`` is evaluated once."""
    return F.nanvl(col, F.lit(None).cast("double"))


def boe_from_raw(product: Column, volume: Column) -> Column:
    """Barrels of oil equivalent of a filed volume.

    Liquids x 6.29; gas, filed in thousands of m3, x 5.885 (the thousand
    factor is applied here and nowhere else); water 0; other products null.
    """
    return (
        F.when(product.isin(*C.LIQUID_PRODUCTS), volume * F.lit(C.BOE_PER_M3_LIQUID))
        .when(product == "GAS", volume * F.lit(C.BOE_PER_GAS_UNIT))
        .when(product == C.NON_MARKETED_PRODUCT, F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )
