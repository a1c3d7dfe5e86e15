"""Near-duplicate documents by BagMinHash signatures and exact verification.

Two texts are near duplicates when their bags of five-word shingles have a
weighted Jaccard similarity (sum of the smaller counts over sum of the larger
ones) of at least 0.8. Classes are the connected components of these links.

1. Every text gets a signature whose components agree with a probability equal to
   that similarity. Exact copies are then merged, so a large group of them counts once.
2. Texts that agree in all components of one band share a bucket.
3. The texts of a bucket are compared exactly, in blocks of bounded size, and only
   links that connect them are kept.
4. The links are joined to components by repeated grouping under the smallest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar.sources.sinks import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bands times rows: a pair at the threshold shares no bucket once in 15,000 times.
BANDS, ROWS = 24, 5
# Texts of a bucket that are compared at once, and shingles at once for that.
BLOCK, COLUMNS = 512, 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of the splitmix64 generator: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's distinct shingles, sorted, and how often each occurs.

    Case and kinds of white space don't matter. A text of one to four words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = mix(np.fromiter((crc32(w.encode()) for w in words), np.uint64, len(words)) + _STEP)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total = (total + hashes[i : i + n]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(total, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; two empty ones are equal."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    joined = int(a[1].sum() + b[1].sum()) - common
    return common / joined if joined else 1.0


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures: one row of ``size`` arrival times per bag.

    A shingle that occurs w times owns the weights from 0 to w. They are split into the ranges 0-1,
    1-2, 2-4, 4-8 and so on, each with its own Poisson process of random points, as fast as the range is wide.
    A point has a time, a weight in its range and a component of the signature; it counts if its weight
    lies below w. Every component keeps its earliest point, so bags share it as often as they share weight.
    Processes run in step, and each stops once its time is past the latest component of its signature.
    """
    signatures = np.full((len(bags), size), np.inf)
    owner = np.repeat(np.arange(len(bags)), [len(hashes) for hashes, _ in bags])
    if not len(owner):
        return signatures
    seed, weight = (np.concatenate(column) for column in zip(*bags))
    parts, low, width = [], 0, 1
    while len(owner):
        parts.append((owner, mix(mix(seed) + np.uint64(low)), weight, np.full(len(owner), low), np.full(len(owner), width)))
        low, width = low + width, max(1, low + width)
        more = weight > low
        owner, seed, weight = owner[more], seed[more], weight[more]
    owner, seed, weight, low, width = (np.concatenate(column) for column in zip(*parts))
    time = np.zeros(len(owner))
    flat = signatures.reshape(-1)
    while len(owner):
        seed = seed + _STEP
        first = mix(seed)
        second = mix(first + _STEP)
        time = time - np.log(((first >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
        counts = low + (second >> np.uint64(32)) * 2.0**-32 * width < weight
        place = owner * size + ((second & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(flat, place[counts], time[counts])
        going = time < signatures.max(axis=1)[owner]
        owner, seed, weight, low, width, time = (column[going] for column in (owner, seed, weight, low, width, time))
    return signatures


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket number per band: texts share it if they agree in the band's components."""
    bits = signatures.view(np.uint64).reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * _STEP + bits[:, :, row])
    return keys.view(np.int64)


def buckets_of(text: Column) -> Column:
    """The buckets of each text; a text without words has none."""

    @F.arrow_udf("array<long>")
    def computed(texts: pa.Array) -> pa.Array:
        buckets = []
        for start in range(0, len(texts), 256):
            bags = [shingle_bag(text or "") for text in texts[start : start + 256].to_pylist()]
            buckets += [keys if len(hashes) else [] for keys, (hashes, _) in zip(band_keys(bag_signatures(bags)), bags)]
        return pa.array(buckets, pa.list_(pa.int64()))

    return computed(text)


def similar_within(bags: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Positions of similar pairs that join all bags connected by similar pairs; no more than there are bags.

    A bag's n-th copy of a shingle is an element of its own. Bags then are sets, and the products of
    their membership vectors are the sums of smaller counts, for all pairs at once.
    """
    if len(bags) == 2:
        return [(0, 1)] if similarity(*bags) >= SIMILARITY else []
    owner = np.repeat(np.arange(len(bags)), [int(counts.sum()) for _, counts in bags])
    copies = np.concatenate([counts for _, counts in bags])
    ends = np.cumsum(copies)
    nth = (np.arange(ends[-1]) - np.repeat(ends - copies, copies)).astype(np.uint64)
    elements = np.repeat(np.concatenate([hashes for hashes, _ in bags]), copies) + nth * _STEP
    _, column, shared = np.unique(elements, return_inverse=True, return_counts=True)
    useful = shared[column] > 1
    owner_of, column = owner[useful], column[useful]
    common = np.zeros((len(bags), len(bags)), np.float32)
    order = np.argsort(column, kind="stable")
    owner_of, column = owner_of[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        member = np.zeros((len(bags), COLUMNS), np.float32)
        member[owner_of[part], column[part] - first] = 1
        common += member @ member.T
    sizes = np.bincount(owner, minlength=len(bags))
    similar = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-6
    links, seen = [], np.zeros(len(bags), bool)
    for start in range(len(bags)):
        open_bags = [] if seen[start] else [start]
        seen[start] = True
        while open_bags:
            at = open_bags.pop()
            new = np.flatnonzero(similar[at] & ~seen).tolist()
            seen[new] = True
            links += [(at, other) for other in new]
            open_bags += new
    return links


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each group; a task's rows come group by group."""

    def links(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        found = similar_within([shingle_bag(text) for text in texts]) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[pair[k]] for pair in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    key, ids, texts = None, [], []
    for batch in batches:
        for bucket, low, high, doc_id, text in zip(*(batch[name].to_pylist() for name in ("bucket", "low", "high", "id", "text"))):
            if key != (bucket, low, high):
                yield links(ids, texts)
                key, ids, texts = (bucket, low, high), [], []
            ids.append(doc_id)
            texts.append(text)
    yield links(ids, texts)


def similar_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar members of each bucket.

    ``members`` has ``bucket, id``; ``texts`` has ``id, text``. Buckets with the same members count once. A
    large bucket is dealt into blocks, and every two blocks meet in a group of their own, so no task
    holds more than two blocks and no pair is written that isn't needed to connect its texts.
    """
    marks = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("mark"), F.min("id").alias("least")]
    buckets = members.groupBy("bucket").agg(*marks).where("n > 1")
    buckets = buckets.groupBy("n", "mark", "least").agg(F.min("bucket").alias("bucket")).select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id", "bucket"), F.col("blocks")).cast("int")
    dealt = members.join(buckets, "bucket").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id")
    key = ["bucket", "low", "high"]
    grouped = dealt.join(texts, "id").repartition(*key).sortWithinPartitions(*key)
    return grouped.select(*key, "id", "text").mapInArrow(_link_groups, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, root``: the smallest id of each linked id's connected component; roots themselves are left out.

    Every round hangs the larger neighbours of each id, then the smaller ones, under its smallest neighbour.
    Neighbours are only ever aggregated, never gathered.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id != root").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        smallest = both.groupBy("id").agg(F.least(F.min("root"), F.first("id")).alias("least"))
        hung = both.join(smallest, "id").where(F.col("root") > F.col("id")).select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        smallest = hung.groupBy("id").agg(F.min("root").alias("least"))
        lower = hung.join(smallest, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).where("id != root")
        after = lower.unionByName(smallest.select("id", F.col("least").alias("root"))).distinct().checkpoint()
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after
        edges = after


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every document: its class's smallest ``doc_id``.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``. Equal texts share a class, empty ones too; a
    null text is unknown and stays alone. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    same = F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.col("doc_id").cast("string")))
    signed = docs.select("doc_id", same.alias("same"), buckets_of(F.col("text")).alias("buckets")).checkpoint()
    first = signed.groupBy("same").agg(F.min(F.struct("doc_id", "buckets")).alias("first")).select("same", "first.*")
    members = first.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("id"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = members.join(crowded, "bucket").checkpoint()
    texts = docs.withColumnRenamed("doc_id", "id").join(members.select("id").distinct(), "id")
    roots = components(similar_pairs(members, texts))
    classes = first.select("same", F.col("doc_id").alias("id")).join(roots, "id", "left").select("same", F.coalesce("root", "id").alias("class_id"))
    return signed.select("doc_id", "same").join(classes, "same").select("doc_id", "class_id")
