"""Exact top-k by integer inner product with one KD-tree per block of vectors.

Each tree splits its vectors at the median of the widest component and keeps
the tight bounding box of every node.  Many queries go down a tree together; a
query leaves out every box that can't beat its k-th score, which it takes along
from tree to tree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from usagelab.llm.vector_blocks import Bests, at_least, raised, search_blocks

LEAF = 128
LONG = np.iinfo(np.int64)


def whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(256 * vectors)


def peak(vectors: np.ndarray) -> float:
    return float(np.abs(vectors).max(initial=0))


def exactly(values: np.ndarray, kind: type) -> np.ndarray:
    """Whole ``values`` as numbers of ``kind``; for ``object`` those are Python's own."""
    return values.astype(kind) if kind != object else np.array([*map(int, values.ravel())], object).reshape(values.shape)


class Asked:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.peak = ids, vectors, peak(vectors)


class Tree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.peak = ids, vectors, peak(vectors)
        self.low, self.high, self.children, self.rows = [], [], [], []
        todo = [np.arange(len(ids))]
        for rows in todo:  # grows as nodes split; children stand behind their parent
            part = self.vectors[rows]
            low, high = part.min(axis=0), part.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            self.rows.append(rows)
            widest = int(np.argmax(high - low))
            if len(rows) <= LEAF or high[widest] == low[widest]:
                self.children.append(None)
                continue
            order = rows[np.argsort(part[:, widest], kind="stable")]
            self.children.append((len(todo), len(todo) + 1))
            todo += [order[:len(order) // 2], order[len(order) // 2:]]
        self.low, self.high, self.kinds = np.array(self.low), np.array(self.high), {}

    def numbers(self, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lowest and highest corners of all boxes, and the vectors."""
        if kind not in self.kinds:
            self.kinds[kind] = tuple(exactly(x, kind) for x in (self.low, self.high, self.vectors))
        return self.kinds[kind]


def visit_tree(asked: Asked, tree: Tree, bests: Bests) -> None:
    largest = asked.peak * tree.peak * asked.vectors.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else object  # holds all sums exactly
    queries, (low, high, vectors) = exactly(asked.vectors, kind), tree.numbers(kind)
    # the largest inner product that each query could have within each box
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    least = bests.least().astype(kind)
    todo, found = [(0, np.arange(len(queries)))], []
    while todo:
        node, rows = todo.pop()
        rows = rows[bounds[rows, node] >= least[rows]]  # an equal score may still have a smaller id
        if not len(rows):
            continue
        if tree.children[node]:
            todo += [(child, rows) for child in tree.children[node]]
            continue
        inside = tree.rows[node]
        scores, ids = queries[rows] @ vectors[inside].T, tree.ids[inside]
        query, candidate = at_least(scores, raised(least[rows], scores, asked.ids[rows], ids, bests.k))
        other = asked.ids[rows[query]] != ids[candidate]
        query, candidate = query[other], candidate[other]
        found.append((rows[query], ids[candidate], scores[query, candidate]))
    if found:
        rows, ids, scores = map(np.concatenate, zip(*found))
        bests.add(rows, ids, np.clip(scores, LONG.min, LONG.max).astype(np.int64) if kind == object else scores.astype(np.int64))


def largest_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates of largest inner product of ``floor(256 * x)``: ``query_id, rank, vec_id, score``.

    A candidate with the query's own id is left out, ties go to smaller ids,
    and a repeated row counts once.  Vectors that are null or hold a null or
    non-finite component take no part, nor do pairs of unequal width.  A score
    beyond 64 bits is given as the nearest 64-bit integer.
    """
    return search_blocks(queries, candidates, k, T.LongType(), vec_id, vector, whole, Asked, Tree, visit_tree)
