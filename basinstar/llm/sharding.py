"""Shards of near-equal size by histogram sort.

Documents are put in the order of a hexadecimal key and cut into shards where
the running size passes each shard's share. To find the cuts without sorting,
the exact sizes between candidate boundaries are counted: first for every
prefix of four digits, then, for ranges still too heavy to be cut well, at finer
boundaries inside them, until each range is within the tolerance or holds a
single key. Only then are the documents exchanged, once, by their range.

The key starts with a hash of the text and goes on with one of the id: copies
of a text lie side by side, and however many there are, they can be cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinstar.sources.sinks import ensure_checkpoint_dir

FIRST_DIGITS, MORE_DIGITS = 4, 2
# A range may hold this share of a shard before its boundaries are refined.
TOLERANCE = 1 / 256
ROW_BYTES = 8


def document_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and of a row's header; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def text_then_id_key(text: Column, doc_id: Column) -> Column:
    return F.concat(*(F.lpad(F.hex(F.xxhash64(part)), 16, "0") for part in (text, doc_id)))


def _count(keyed: DataFrame, prefix: Column) -> DataFrame:
    return keyed.groupBy(prefix.alias("_range")).agg(
        F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"), F.min("_key").alias("_low"), F.max("_key").alias("_high")
    )


def size_ranges(keyed: DataFrame, shards: int) -> DataFrame:
    """Key ranges (``_range``, a prefix of the keys in it) with their exact ``_bytes`` and ``_rows``.

    ``keyed`` has ``_key`` and ``_size``. There are at most 65,536 ranges and 256 for
    each refined one; a refined range holds over ``TOLERANCE`` of a shard, so their number is bounded too.
    """
    counted = _count(keyed, F.substring("_key", 1, FIRST_DIGITS)).checkpoint()
    total = counted.agg(F.sum("_bytes")).first()[0] or 0
    heavy = (F.col("_bytes") > total / shards * TOLERANCE) & (F.col("_low") != F.col("_high"))
    done = []
    while True:
        done.append(counted.where(~heavy))
        # The keys of a heavy range may share more digits than its prefix; the next boundaries come behind those.
        open_ranges = [(row["_low"], row["_high"]) for row in counted.where(heavy).select("_low", "_high").collect()]
        if not open_ranges:
            return reduce(DataFrame.unionByName, done).select("_range", "_bytes", "_rows")
        by_length: dict[int, list[str]] = {}
        for low, high in open_ranges:
            shared = next(i for i, (a, b) in enumerate(zip(low, high)) if a != b)
            by_length.setdefault(shared, []).append(low[:shared])
        finer = [
            _count(keyed.where(F.substring("_key", 1, n).isin(prefixes)), F.substring("_key", 1, n + MORE_DIGITS))
            for n, prefixes in by_length.items()
        ]
        counted = reduce(DataFrame.unionByName, finer).checkpoint()


def balanced_shards(docs: DataFrame, shards: int, key: Column | None = None) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` is a string of hexadecimal digits, the same length for all rows and never null; by default it orders by text, then id.
    Rows with equal keys stay in one shard. Columns of ``docs`` with the new names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = text_then_id_key(F.col("text"), F.col("doc_id")) if key is None else key
    keyed = docs.withColumns({"_key": key, "_size": document_size(F.col("text"))})
    ranges = size_ranges(keyed.select("_key", "_size").checkpoint(), shards)

    ordered = Window.orderBy("_range")
    middle = 2 * F.sum("_bytes").over(ordered) - F.col("_bytes")
    everything = 2 * F.sum("_bytes").over(Window.partitionBy())
    placed = ranges.withColumn("_shard", F.floor(middle * shards / everything).cast("int"))
    first = F.sum("_rows").over(Window.partitionBy("_shard").orderBy("_range")) - F.col("_rows")
    placed = placed.select("_range", "_shard", first.alias("_first")).checkpoint()

    lengths = [row[0] for row in placed.select(F.length("_range")).distinct().collect()]
    found = {name: [] for name in ("_range", "_shard", "_first")}
    for n in sorted(lengths):
        own = placed.where(F.length("_range") == n).toDF(*(f"{name}{n}" for name in found))
        keyed = keyed.join(F.broadcast(own), F.substring("_key", 1, n) == F.col(f"_range{n}"), "left")
        for name, columns in found.items():
            columns.append(f"{name}{n}")
    if not lengths:
        found = {"_range": [F.lit("")], "_shard": [F.lit(0)], "_first": [F.lit(0)]}
    keyed = keyed.select(*docs.columns, "_key", "_size", *(F.coalesce(*columns).alias(name) for name, columns in found.items()))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_key")) - 1
    return keyed.withColumn("slot", F.col("_first") + place).withColumns({"size": F.col("_size"), "shard": F.col("_shard")}).drop("_key", "_size", *found)
