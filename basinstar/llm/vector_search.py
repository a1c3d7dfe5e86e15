"""Exact search for the vectors with the highest inner product, by M-trees.

The vectors are dealt into shards by a hash of their id; each shard gets its own
M-tree, and every query asks every shard. Inner products are no metric, so each
vector gets one more component that brings all of a shard's vectors to the same
length. The nearest vectors by Euclidean distance are then those with the highest
inner product, and the triangle inequality holds.

A tree page holds entries with their distance to the page's parent. Inner entries
also have a covering radius. The search opens the page that can be nearest first.
An entry whose stored distances already rule it out is passed over without
computing its own. Scores are exact integers; distances only rule entries out, with a margin for rounding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
PAGE = 128
FOUND = "query_id long, vec_id long, score long"


class Page:
    """Entries of one tree node; ``children`` is None in a leaf."""

    def __init__(self, rows: np.ndarray, parent_distances: np.ndarray, radii: np.ndarray | None = None, children: list[Page] | None = None):
        self.rows, self.parent_distances, self.radii, self.children = rows, parent_distances, radii, children


class MetricTree:
    """M-tree over integer vectors for searches by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.square = float(squares.max(initial=0.0))
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.random = np.random.default_rng(3)
        self.root = self._build(np.arange(len(ids)), np.zeros(len(ids)))

    def _distances(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        products = self.points[rows] @ self.points[pivots].T
        return np.sqrt(np.maximum(0, 2 * self.square - 2 * products))

    def _build(self, rows: np.ndarray, parent_distances: np.ndarray) -> Page:
        if len(rows) <= PAGE:
            return Page(rows, parent_distances)
        chosen = self.random.choice(len(rows), min(PAGE, -(-len(rows) // PAGE) * 2), replace=False)
        distances = self._distances(rows, rows[chosen])
        nearest = distances.argmin(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(rows):  # mostly copies of one vector: any even split is as good
            nearest = np.arange(len(rows)) % len(chosen)
        own = distances[np.arange(len(rows)), nearest]
        groups = [(k, np.flatnonzero(nearest == k)) for k in range(len(chosen))]
        groups = [(k, group) for k, group in groups if len(group)]
        pivots = chosen[[k for k, _ in groups]]
        return Page(
            rows[pivots], parent_distances[pivots], np.array([own[group].max() for _, group in groups]),
            [self._build(rows[group], own[group]) for _, group in groups],
        )

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; equal scores go to the smaller id."""
        point = query.astype(np.float64)
        reach = float(point @ point) + self.square
        margin = 1e-6 * (1 + reach**0.5)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        limit, tie = np.inf, 0
        pages = [(0.0, tie, self.root, None)]
        while pages and pages[0][0] <= limit:
            _, _, page, to_parent = heapq.heappop(pages)
            near = slice(None)
            if to_parent is not None and limit < np.inf:
                bound = np.abs(page.parent_distances - to_parent)
                near = np.flatnonzero((bound if page.radii is None else bound - page.radii) <= limit)
            rows = page.rows[near]
            if page.children is None:
                rows = rows[self.ids[rows] != query_id]
                ids = np.concatenate([ids, self.ids[rows]])
                scores = np.concatenate([scores, self.vectors[rows] @ query])
                if len(ids) > k:
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    limit = max(0.0, reach - 2 * float(scores.min())) ** 0.5 + margin
                continue
            distances = np.sqrt(np.maximum(0, reach - 2 * (self.points[rows, :-1] @ point)))
            entries = np.arange(len(page.rows))[near]
            for entry, distance, least in zip(entries.tolist(), distances.tolist(), (distances - page.radii[near]).tolist()):
                if least <= limit:
                    tie += 1
                    heapq.heappush(pages, (max(0.0, least), tie, page.children[entry], distance))
        return ids, scores


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Integer lists as rows of one matrix; shorter ones end in zeros, longer ones are cut to ``width``."""
    lists = [np.asarray(v, np.int64) for v in vectors.to_pylist()]
    width = max(map(len, lists), default=0) if width is None else width
    matrix = np.zeros((len(lists), width), np.int64)
    for row, values in zip(matrix, lists):
        row[: len(values)] = values[:width]
    return matrix


def _search_shards(k: int):
    """A task's rows come shard by shard, each shard's vectors before the queries that ask it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, tree = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.column_stack([table["shard"].to_numpy(), table["is_query"].to_numpy().astype(np.int64)])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, (own, is_query) = table.slice(start, end - start), keys[start].tolist()
                if own != shard:
                    shard, waiting, tree = own, [], None
                if not is_query:
                    waiting.append(part)
                    continue
                if tree is None:
                    if not waiting:
                        continue
                    vectors = pa.concat_tables(waiting)
                    tree, waiting = MetricTree(vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])), []
                queries = part["vec_id"].to_numpy()
                found = [tree.search(i, q, k) for i, q in zip(queries.tolist(), _matrix(part["vector"], tree.vectors.shape[1]))]
                yield pa.RecordBatch.from_arrays(
                    [np.repeat(queries, [len(ids) for ids, _ in found]), *(np.concatenate(column) for column in zip(*found))],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def whole_vector(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null where the vector or a component is null or not finite."""
    values = embedding.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def most_similar(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` (unique) and ``vector`` (array of long, rows with null are left out); a
    missing component counts as zero. A query's own row is no candidate. Returns ``query_id, rank, vec_id, score``.
    """
    vectors = vectors.select("vec_id", "vector").where(F.col("vector").isNotNull())
    shards = max(1, -(-vectors.count() // shard_rows))
    stored = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector")
    asked = queries.where(F.col("vector").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "vec_id", "vector"
    )
    dealt = stored.unionByName(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "is_query", "vec_id")
    found = dealt.mapInArrow(_search_shards(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
