"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

The vectors are dealt into shards by a hash of their id, and every anchor asks
every shard twice: for its positives, then for the negatives of each. A shard
stores each vector's angles to a few reference directions. By the triangle
inequality, the angle between an anchor and a vector lies between the difference
and the sum of their angles to any of these. That gives an interval for the
cosine and, times both norms, for the score, widened by more than rounding can
change. Only vectors whose interval overlaps a wanted window of scores are
scored, in integers, the most promising first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinstar.llm.vector_search import SHARD_ROWS, _matrix

REFERENCES = 12
CHUNK = 2_048
# Score windows an anchor asks for, each set by one of its positives.
WANTED = "array<struct<id:long,score:long,low:long,high:long>>"
FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


class AngleTable:
    """A shard's vectors with their norms and their angles to reference directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms, directions = self._directions(vectors)
        self.references = directions[np.random.default_rng(5).permutation(len(ids))[:REFERENCES]]
        self.angles = self._angles(directions)

    @staticmethod
    def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = vectors.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        return norms, points / np.maximum(norms, 1)[:, None]

    def _angles(self, directions: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(directions @ self.references.T, -1, 1))

    def bounds(self, vector: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and highest possible score of each row with ``vector``."""
        norm, direction = self._directions(vector[None])
        own, angles = self._angles(direction), self.angles[rows]
        nearest = np.abs(angles - own).max(axis=1)
        farthest = np.minimum(angles + own, 2 * np.pi - angles - own).min(axis=1)
        norms = self.norms[rows] * norm
        margin = 1 + 1e-6 * norms
        return norms * np.cos(farthest) - margin, norms * np.cos(nearest) + margin

    def best(self, anchor: int, vector: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, ids and scores of the ``k`` best ``rows`` that score within it; equal scores go to the smaller id."""
        rows = rows[self.ids[rows] != anchor]
        least, most = self.bounds(vector, rows)
        overlaps = np.zeros(len(rows), bool)
        for low, high in windows:
            overlaps |= (most >= low) & (least <= high)
        promising = np.flatnonzero(overlaps)
        promising = promising[np.argsort(-most[promising])]
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        for start in range(0, len(promising), CHUNK):
            if all(len(scores) == k and scores[-1] > most[promising[start]] for _, scores in found):
                break
            chunk = rows[promising[start : start + CHUNK]]
            chunk_scores = self.vectors[chunk] @ vector
            for n, (low, high) in enumerate(windows):
                inside = (chunk_scores >= low) & (chunk_scores <= high)
                ids, scores = np.concatenate([found[n][0], self.ids[chunk[inside]]]), np.concatenate([found[n][1], chunk_scores[inside]])
                order = np.lexsort((ids, -scores))[:k]
                found[n] = ids[order], scores[order]
        return found


def _ask_shards(same_label: bool, k: int):
    """A task's rows come shard by shard, each shard's vectors before the anchors that ask it."""

    def answer(table: AngleTable, anchors: pa.Table) -> Iterator[dict]:
        vectors = _matrix(anchors["vector"], table.vectors.shape[1])
        for anchor, vector in zip(anchors.drop(["vector"]).to_pylist(), vectors):
            rows = np.flatnonzero((table.labels == anchor["label"]) == same_label)
            wanted = anchor["wanted"]
            for window, found in zip(wanted, table.best(anchor["vec_id"], vector, rows, [(w["low"], w["high"]) for w in wanted], k)):
                for vec_id, score in zip(*found):
                    yield {"anchor_id": anchor["vec_id"], "positive_id": window["id"], "positive_score": window["score"], "vec_id": vec_id, "score": score}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, table = None, [], None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            order = 2 * rows["shard"].to_numpy().astype(np.int64) + rows["asks"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(order)) + 1).tolist(), len(order)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, (own, asks) = rows.slice(start, end - start), divmod(int(order[start]), 2)
                if own != shard:
                    shard, waiting, table = own, [], None
                if not asks:
                    waiting.append(part)
                    continue
                if table is None and waiting:
                    stored, waiting = pa.concat_tables(waiting), []
                    table = AngleTable(stored["vec_id"].to_numpy(), stored["label"].to_numpy(), _matrix(stored["vector"]))
                if table is not None:
                    yield pa.RecordBatch.from_pylist(list(answer(table, part)), FOUND)

    return run


def _best_of_all(vectors: DataFrame, anchors: DataFrame, shards: int, same_label: bool, k: int) -> DataFrame:
    """Ask every shard and keep the ``k`` best per anchor and wanted window, with their ``rank``."""
    stored = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "label", "vector",
        F.lit(None).cast(WANTED).alias("wanted"),
    )
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "label", "vector", "wanted")
    dealt = stored.unionByName(asking).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    found = dealt.mapInArrow(_ask_shards(same_label, k), ", ".join(f"{name} long" for name in FOUND.names))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score from ``least`` to ``most`` percent of the positive.

    Both tables have ``vec_id`` (unique), ``label`` and ``vector`` (array of long);
    rows with a null label or vector are left out, and a missing component counts
    as zero. Scores are inner products with the anchor. Positives are other rows
    of the anchor's label, negatives rows of another one; equal scores go to the
    smaller id. A positive that scores below zero has no negatives. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull()
    vectors, anchors = (table.where(usable).select("vec_id", "label", "vector") for table in (vectors, anchors))
    shards = max(1, -(-vectors.count() // shard_rows))
    anything = F.array(F.struct(F.lit(None).alias("id"), F.lit(None).alias("score"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high")))
    best = _best_of_all(vectors, anchors.withColumn("wanted", anything.cast(WANTED)), shards, True, positives).where("score >= 0")
    low, high = F.expr(f"({least} * score + 99) div 100"), F.expr(f"{most} * score div 100")
    wanted = F.collect_list(F.struct(F.col("vec_id").alias("id"), "score", low.alias("low"), high.alias("high"))).alias("wanted")
    asking = anchors.join(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(wanted), "vec_id")
    found = _best_of_all(vectors, asking, shards, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
