"""Hard negatives by a vertical scan of vectors.

A block of vectors is stored dimension by dimension.  For each anchor the
dimensions are read in the order of its largest components.  What the others
can still add lies between bounds known from the block's smallest and largest
values, so after every few dimensions fewer candidates are left, until the
scores of the last ones are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelab.session import reliable_checkpoint

#: Vectors of each side that meet in one task.
CELL_ANCHORS, CELL_ROWS = 1 << 14, 1 << 15
DIMENSIONS = 8
LONG = np.iinfo(np.int64)


def kth_largest(values: np.ndarray, k: int):
    return np.partition(values, -k)[-k] if values.dtype != object else np.sort(values)[-k]


class Columns:
    """Vectors of one block, dimension by dimension, in the order of their ids."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, peak: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[order], labels[order], vectors[order]
        # doubles hold whole sums up to 2^53; beyond that Python's own integers do
        self.kind = np.float64 if peak * np.abs(vectors).max(initial=0) * vectors.shape[1] < 1 << 53 else object
        self.columns = np.ascontiguousarray(self.whole(vectors).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def whole(self, values: np.ndarray) -> np.ndarray:
        return values if self.kind != object else np.array([*map(int, values.ravel())], object).reshape(values.shape)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, choose) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores of those that ``choose(low, high)`` keeps to the end."""
        anchor = self.whole(anchor)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        rest = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], [[0], [0]], axis=1)  # what all later dimensions add
        scores = np.zeros(len(rows), self.kind)
        for start in range(0, len(order), DIMENSIONS):
            some = order[start:start + DIMENSIONS]
            scores = scores + anchor[some] @ self.columns[np.ix_(some, rows)]
            low, high = (scores + r[min(start + DIMENSIONS, len(order))] for r in rest)
            if self.kind == object:
                low, high = np.clip(low, LONG.min, LONG.max), np.clip(high, LONG.min, LONG.max)
            kept = choose(low, high)
            rows, scores = rows[kept], scores[kept]
        return rows, scores if self.kind != object else np.clip(scores, LONG.min, LONG.max)


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores; of equal ones the first."""
    return np.argsort(-scores, kind="stable")[:k]


def positives_of(block: Columns, anchor_id: int, label, anchor: np.ndarray, k: int) -> list[tuple]:
    def choose(low, high):
        return high >= kth_largest(low, k) if len(low) > k else np.ones(len(low), bool)

    rows, scores = block.scan(anchor, np.flatnonzero((block.labels == label) & (block.ids != anchor_id)), choose)
    return [(anchor_id, int(block.ids[rows[i]]), int(scores[i])) for i in best_of(scores, k)]


def negatives_of(block: Columns, anchor_id: int, label, anchor: np.ndarray, positives: list[dict], k: int, shares: tuple[int, int]) -> list[tuple]:
    least, most = shares
    # the whole scores between both shares of the positive's score
    windows = [(-(-least * p["score"] // 100), most * p["score"] // 100, p) for p in positives]

    def choose(low, high):
        kept = np.zeros(len(low), bool)
        for bottom, top, _ in windows:
            inside = low[(low >= bottom) & (high <= top)]
            if len(inside) > k:
                bottom = kth_largest(inside, k)
            kept |= (high >= bottom) & (low <= top)
        return kept

    rows, scores = block.scan(anchor, np.flatnonzero((block.labels != label) & (block.ids != anchor_id)), choose)
    found = []
    for bottom, top, positive in windows:
        inside = np.flatnonzero((scores >= bottom) & (scores <= top))
        found += [(anchor_id, positive["id"], int(block.ids[rows[i]]), positive["score"], int(scores[i])) for i in inside[best_of(scores[inside], k)]]
    return found


def _numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table["id"].to_numpy(), table["label"].to_numpy(), np.floor(256 * vectors.reshape(len(table), -1))


def _meet(anchors: DataFrame, rows: DataFrame, cells: tuple[int, int], schema: str, search) -> DataFrame:
    """``search(block, id, label, vector, anchor's row)`` for each anchor and block; places depend on ids alone."""
    down, across = cells
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # both sides come from one table
    left = anchors.withColumn("down", F.pmod(F.xxhash64("id"), F.lit(down))).withColumn("across", F.explode(F.expr(f"sequence(0L, {across - 1}L)")))
    right = rows.withColumn("across", F.pmod(F.xxhash64("id"), F.lit(across))).withColumn("down", F.explode(F.expr(f"sequence(0L, {down - 1}L)")))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(others):
            ids, labels, vectors = _numbers(own)
            block = Columns(*_numbers(others), np.abs(vectors).max(initial=0))
            extra = own["positives"].to_pylist() if "positives" in own.column_names else [None] * len(own)
            for row in zip(ids.tolist(), labels, vectors, extra):
                found += search(block, *row)
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(len(names))], names=names)

    keys = ["down", "across", F.size("vector")]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _first(found: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95),
                        vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of another label that score enough less.

    A score is the inner product of ``floor(256 * x)``; higher comes first,
    ties go to smaller ids.  ``is_anchor`` is a condition on the columns of
    ``vectors``.  A negative's score lies between both ``shares``, in percent of the positive's.  Returned are
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows take no part if their id, label or vector is null, or if the vector
    is empty or holds a null or non-finite component; nor do pairs of unequal
    width.  Of rows that share an id, the one of smallest label and vector
    counts.  A score beyond 64 bits counts as the nearest 64-bit integer.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
    chosen = F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    rows = reliable_checkpoint(usable.groupBy(F.col(vec_id).cast("long").alias("id")).agg(chosen.alias("row")).select("id", "row.*"))
    count, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    cells = max(1, -(-asked // CELL_ANCHORS)), max(1, -(-count // CELL_ROWS))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    near = _meet(anchors, rows, cells, "anchor_id long, positive_id long, score long",
                 lambda block, i, own, x, _: positives_of(block, i, own, x, positives))
    known = _first(near, ["anchor_id"], "score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))  # a few for each anchor
    found = _meet(anchors.join(known, "id"), rows, cells, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
                  lambda block, i, own, x, pairs: negatives_of(block, i, own, x, pairs, negatives, shares))
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
