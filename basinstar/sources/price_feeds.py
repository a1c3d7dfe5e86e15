"""Parsing of the three landed price payloads.

Each payload element is one JSON object stored as text with its feed name and
1-based position (``seq``). Keys are trimmed (the oil and gas feeds send
``"Type "``); when trimming makes two keys equal, the later one wins, as in a
JSON object read into a dictionary. Values are parsed to double; a null or
unparseable value is dropped by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basinstar.functions.text import strip_ws

_OBJECT = T.MapType(T.StringType(), T.StringType())


def json_entries(text: Column) -> Column:
    """Key/value entries of a JSON object given as text; values stay text."""
    return F.map_entries(F.from_json(text, _OBJECT))


def json_field(entries: Column, key: str) -> Column:
    """Value of ``key`` after trimming keys; the last matching entry wins; null if absent."""
    values = F.transform(F.filter(entries, lambda e: strip_ws(e["key"]) == key), lambda e: e["value"])
    return F.when(F.size(values) > 0, F.element_at(values, -1))


def observation_month(text: Column) -> Column:
    """First day of the month of a date or timestamp text; null if unparseable."""
    return F.trunc(F.try_to_date(text), "month")


def parse_oil(items: DataFrame) -> DataFrame:
    """Oil observations: ``seq, month, type`` (trimmed, upper-cased) and ``value``."""
    e = json_entries(F.col("item_json"))
    return items.where(F.col("feed") == "oil").select(
        "seq",
        observation_month(json_field(e, "Date")).alias("month"),
        F.upper(strip_ws(json_field(e, "Type"))).alias("type"),
        json_field(e, "Value").try_cast("double").alias("value"),
    )


def parse_gas(items: DataFrame) -> DataFrame:
    """Gas observations: ``seq, month, value`` and ``unit`` (trimmed, empty when absent)."""
    e = json_entries(F.col("item_json"))
    return items.where(F.col("feed") == "gas").select(
        "seq",
        observation_month(json_field(e, "Date")).alias("month"),
        json_field(e, "Value").try_cast("double").alias("value"),
        F.coalesce(strip_ws(json_field(e, "Unit")), F.lit("")).alias("unit"),
    )


def parse_fx(items: DataFrame) -> DataFrame:
    """Daily USD/CAD observations: ``seq, month, value`` (null when missing or empty)."""
    e = json_entries(F.col("item_json"))
    rate = json_entries(json_field(e, "FXUSDCAD"))
    return items.where(F.col("feed") == "fx").select(
        "seq",
        observation_month(json_field(e, "d")).alias("month"),
        strip_ws(json_field(rate, "v")).try_cast("double").alias("value"),
    )
