"""Mine hard negatives: rows of another label that an anchor resembles nearly as much as its own kind.

Scores are inner products of vectors whose components are scaled and rounded
down to whole numbers, so they are exact (below 2^53) and the same everywhere.
Each task packs its rows into R-trees by sort-tile-recursive order.  A box's
bounds give the least and the largest inner product that an anchor can have
with any vector inside, and a queue opens the most promising box first.  Boxes
outside the wanted scores, or strictly below the worst match kept so far, are
never opened.  The best matches of all tasks are then merged.

Anchors are searched in portions of bounded size, each against all rows.

Rows without an id, a label or a vector, or with a NULL or non-finite
component, take no part.  Shorter vectors count as filled up with zeros.  Equal
scores are ordered by id.  An anchor is never matched with rows of its own id;
of repeated anchors one counts, other repeated rows count each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import run_folder

SCALE = 256
PORTION = 20_000  # anchors searched at once
BLOCK = 16_384  # rows of one tree
LEAF = 512
FANOUT = 8
MATCHES = "anchor_id long, window int, match_id long, score long"


def tiled(vectors: np.ndarray, leaf: int = LEAF, axes: np.ndarray | None = None) -> np.ndarray:
    """Sort-tile-recursive order: cut into slabs along the widest coordinate, then each slab along the next."""
    n = len(vectors)
    if axes is None:
        axes = np.argsort(-np.ptp(vectors, axis=0), kind="stable") if n else np.zeros(0, np.int64)
    if n <= leaf or not len(axes):
        return np.arange(n)
    leaves = -(-n // leaf)
    slabs = max(2, int(np.ceil(leaves ** (1 / len(axes)))))
    order = np.argsort(vectors[:, axes[0]], kind="stable")
    size = leaf * -(-leaves // slabs)
    return np.concatenate([part[tiled(vectors[part], leaf, axes[1:])] for part in (order[k : k + size] for k in range(0, n, size))])


class Best:
    """The ``k`` highest scores between ``low`` and ``high``, equal ones by id."""

    def __init__(self, low: float, high: float, k: int):
        self.low, self.high, self.k = low, high, k
        self.found: list[tuple[float, int]] = []

    def needed(self) -> float:
        """The least score that can still enter."""
        return -self.found[-1][0] if len(self.found) == self.k else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        at = np.flatnonzero((scores >= self.needed()) & (scores <= self.high))
        if len(at):
            at = at[np.lexsort((ids[at], -scores[at]))[: self.k]]
            self.found = sorted(self.found + list(zip((-scores[at]).tolist(), ids[at].tolist())))[: self.k]


class RTree:
    """Vectors packed into leaves, and boxes around each leaf and around each few leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_label = np.argsort(labels, kind="stable")
        runs = np.split(by_label, np.flatnonzero(np.diff(labels[by_label])) + 1)
        order = np.concatenate([run[tiled(vectors[run])] for run in runs])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        cuts = np.arange(0, len(ids), LEAF)
        self.leaves = len(cuts)
        above = np.arange(0, self.leaves, FANOUT)

        def edges(of: np.ufunc, values: np.ndarray) -> np.ndarray:
            leaf = of.reduceat(values, cuts)
            return np.concatenate((leaf, of.reduceat(leaf, above)))

        self.low, self.high = edges(np.minimum, self.vectors), edges(np.maximum, self.vectors)
        self.first_label, self.last_label = edges(np.minimum, self.labels), edges(np.maximum, self.labels)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product of each anchor with the vectors in each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def holding(self, label: int, same: bool) -> np.ndarray:
        """Boxes that can hold rows of this label, or of others."""
        inside = (self.first_label <= label) & (label <= self.last_label)
        return inside if same else (self.first_label != label) | (self.last_label != label)

    def search(self, anchor: int, label: int, vector: np.ndarray, same: bool, least: np.ndarray, most: np.ndarray, windows: list[Best]) -> None:
        """Offer the rows of the anchor's label, or those of others, to all windows, best boxes first."""
        open_ = self.holding(label, same) & (least <= max(w.high for w in windows))
        queue = [(-most[b], b) for b in range(self.leaves, len(most)) if open_[b]]
        heapq.heapify(queue)
        while queue:
            bound, box = heapq.heappop(queue)
            if -bound < min(w.needed() for w in windows):
                return
            if box >= self.leaves:
                first = (box - self.leaves) * FANOUT
                for b in range(first, min(first + FANOUT, self.leaves)):
                    if open_[b]:
                        heapq.heappush(queue, (-most[b], b))
                continue
            rows = slice(box * LEAF, (box + 1) * LEAF)
            wanted = ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)
            scores, ids = (self.vectors[rows] @ vector)[wanted], self.ids[rows][wanted]
            for window in windows:
                if -bound >= window.needed() and least[box] <= window.high:
                    window.offer(scores, ids)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Scaled whole components, one row per vector."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(size) and (size == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = flat
    return out


def _trees(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[RTree]:
    rows: list[tuple] = []
    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK):
            part = batch.slice(k, BLOCK)
            if rows and sum(len(r[0]) for r in rows) + part.num_rows > BLOCK:
                yield RTree(*map(np.concatenate, zip(*rows)))
                rows = []
            rows.append((part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2), width)))
    if rows and sum(len(r[0]) for r in rows):
        yield RTree(*map(np.concatenate, zip(*rows)))


def _matches(rows: DataFrame, width: int, anchors: pa.Table, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each window of each anchor (``vec_id, label, vector, lows, highs``)."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors.combine_chunks())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = sent.value["vec_id"].to_pylist(), sent.value["label"].to_pylist()
        vectors = _matrix(sent.value["vector"].combine_chunks(), width)
        lows, highs = sent.value["lows"].to_pylist(), sent.value["highs"].to_pylist()
        best = [[Best(lo, hi, k) for lo, hi in zip(*limits)] for limits in zip(lows, highs)]
        for tree in _trees(batches, width):
            least, most = tree.bounds(vectors)
            for a, windows in enumerate(best):
                if windows:
                    tree.search(ids[a], labels[a], vectors[a], same, least[a], most[a], windows)
        found = [(ids[a], w, i, int(-s)) for a, windows in enumerate(best) for w, window in enumerate(windows) for s, i in window.found]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                names=["anchor_id", "window", "match_id", "score"],
            )

    place = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "match_id")
    return rows.mapInArrow(search, MATCHES).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, portion: int = PORTION
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label: the best negatives that score no
    higher than the positive, and at least ``least_percent`` of its score.

    ``vectors`` has ``vec_id, label`` (whole numbers) and ``vector``.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("_anchor")
    )
    # Neighbours along the first coordinate share a task; the id splits large groups of equal vectors.
    known.repartitionByRange("label", F.get("vector", F.lit(0)), "vec_id").write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    width, n_anchors = stored.agg(F.max(F.size("vector")), F.count_if("_anchor")).first()
    rows = stored.select("vec_id", "label", "vector")
    portions = 1 + (n_anchors or 0) // portion
    for p in range(portions):
        mine = stored.where(F.col("_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == p))
        mine = mine.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("vec_id", "_row.label", "_row.vector")
        anywhere = mine.select("*", F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs")).toArrow()
        _matches(rows, width or 0, anywhere, True, positives).write.mode("append").parquet(f"{folder}/positives-{p}")
        positive = spark.read.parquet(f"{folder}/positives-{p}")
        # The lowest whole score that is at least the wanted share of the positive's.
        low = F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(3,0)"))
        limits = F.array_sort(F.collect_list(F.struct("rank", low.cast("double").alias("low"), F.col("score").cast("double").alias("high"))))
        windows = positive.groupBy(F.col("anchor_id").alias("vec_id")).agg(limits.alias("_w"))
        wanted = mine.join(windows, "vec_id").select("vec_id", "label", "vector", F.col("_w.low").alias("lows"), F.col("_w.high").alias("highs")).toArrow()
        found = _matches(rows, width or 0, wanted, False, negatives)
        positive = positive.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.join(positive, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(f"{folder}/negatives")
    return spark.read.parquet(f"{folder}/negatives")
