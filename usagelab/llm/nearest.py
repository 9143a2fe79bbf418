"""Nearest neighbours by cosine with a block matrix join.

Unit vectors are rounded to 8-bit steps.  The product of two rounded blocks
gives every cosine up to a known rounding error; only pairs that may still be
among a query's nearest are computed again in double precision.  The result is
therefore exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from usagelab.llm.vector_blocks import Bests, at_least, raised, search_blocks


def without_zeros(vectors: np.ndarray) -> np.ndarray:
    return np.where(vectors.any(axis=1, keepdims=True), vectors, np.nan)


class Quantised:
    """8-bit codes of unit vectors, and how far each code may be from its vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        vectors = vectors.astype(np.float64)
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        small = (self.norms < 1e-100) | ~np.isfinite(self.norms)  # squares under- or overflow: scale first
        if small.any():
            self.vectors = vectors = np.where(small[:, None], vectors / np.abs(vectors).max(axis=1)[:, None], vectors)
            self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / self.norms[:, None]
        self.step = np.abs(unit).max(axis=1) / 127
        codes = np.rint(unit / self.step[:, None])
        self.error = np.sqrt(((unit - codes * self.step[:, None]) ** 2).sum(axis=1)) + 1e-12
        self.rounded = (codes * self.step[:, None]).astype(np.float32)


def visit_tile(asked: Quantised, block: Quantised, bests: Bests) -> None:
    close = asked.rounded @ block.rounded.T
    # from the codes, and from sums in single precision
    most = block.error.max()
    error = asked.error * (1 + most) + most + (asked.rounded.shape[1] + 8) * 2.0 ** -23 * (1 + asked.error) * (1 + most)
    least = bests.least()
    seen = raised(least, close, asked.ids, block.ids, bests.k)
    least = np.where(least == -np.inf, seen - error, least)
    query, candidate = at_least(close, (least - error).astype(np.float32))
    other = asked.ids[query] != block.ids[candidate]
    query, candidate = query[other], candidate[other]
    for at in range(0, len(query), 1 << 16):
        q, c = query[at:at + (1 << 16)], candidate[at:at + (1 << 16)]
        scores = (asked.vectors[q].astype(np.float64) * block.vectors[c]).sum(axis=1) / (asked.norms[q] * block.norms[c])
        bests.add(q, block.ids[c], scores)


def nearest_by_cosine(queries: DataFrame, candidates: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates of largest cosine for each query: ``query_id, rank, vec_id, score``.

    A candidate with the query's own id is left out, ties go to smaller ids,
    and a repeated row counts once.  Vectors that are null, zero, or hold a
    null or non-finite component take no part, nor do pairs of unequal width.
    """
    return search_blocks(queries, candidates, k, T.DoubleType(), vec_id, vector, without_zeros, Quantised, Quantised, visit_tile)
