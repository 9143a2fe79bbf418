"""Blocks of vectors and the grid on which queries meet candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Candidates and queries that are multiplied at once.
ROWS, TILE = 2048, 512
#: Vectors of queries that one task holds, and of candidates that pass by them, in bytes of doubles.
HELD_BYTES, PASSING_BYTES = 1 << 26, 1 << 29
BLOCK = T.StructType([T.StructField("place", T.LongType()), T.StructField("width", T.IntegerType()), T.StructField("ids", T.BinaryType()), T.StructField("vectors", T.BinaryType())])


def usable_rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, ids and vectors of a batch, for each vector width; what can't be compared is left out.

    That is a null id or vector, or a null, infinite or NaN component.
    """
    places, ids, lists = batch.columns
    keep = np.asarray(ids.is_valid()) & np.asarray(lists.is_valid())
    widths = np.where(keep, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), 0)
    values = lists.values.to_numpy(zero_copy_only=False)  # a null component becomes NaN
    starts = lists.offsets.to_numpy()[:-1]
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        vectors = values[starts[rows][:, None] + np.arange(width)].astype(np.float64)
        good = np.isfinite(vectors).all(axis=1)
        yield *(c.to_numpy(zero_copy_only=False)[rows[good]].astype(np.int64) for c in (places, ids)), vectors[good]


def first_of_equal(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows left when each distinct vector keeps its ``keep`` smallest ids.

    No other copy can be among a query's nearest, as ties go to smaller ids.
    """
    _, group = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    group, ids = group[order], ids[order]
    new = np.append(True, (group[1:] != group[:-1]) | (ids[1:] != ids[:-1]))
    order, group = order[new], group[new]
    first = np.append(True, group[1:] != group[:-1])
    place = np.arange(len(group)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return np.sort(order[place < keep])


def pack_blocks(df: DataFrame, places: int, vec_id: str, vector: str, prepare: Callable[[np.ndarray], np.ndarray], copies: int | None = None) -> DataFrame:
    """Blocks of at most ROWS vectors; ``prepare`` maps the vectors of a batch, a NaN row is left out.

    A row's ``place``, below ``places``, follows from the row alone, so a task that runs again after a loss
    may cut other blocks, but sends every vector where it was.  A block is of single precision if that holds it exactly.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, ids, vectors in usable_rows(batch):
                vectors = prepare(vectors) + 0.0  # no negative zeros
                good = ~np.isnan(vectors).any(axis=1)
                place, ids, vectors = place[good], ids[good], vectors[good]
                if copies and len(ids):
                    kept = first_of_equal(ids, vectors, copies)
                    place, ids, vectors = place[kept], ids[kept], vectors[kept]
                width = vectors.shape[1]
                with np.errstate(over="ignore"):
                    single = vectors.astype(np.float32)
                vectors = single if (single == vectors).all() else vectors
                for one in np.unique(place):
                    rows = np.flatnonzero(place == one)
                    for start in range(0, len(rows), ROWS):
                        part = rows[start:start + ROWS]
                        yield pa.RecordBatch.from_arrays([pa.array([one]), pa.array([width], pa.int32()), pa.array([ids[part].tobytes()]), pa.array([vectors[part].tobytes()])],
                                                         names=BLOCK.names)

    placed = df.select(F.pmod(F.xxhash64(vec_id, vector), F.lit(places)).alias("place"), F.col(vec_id).cast("long"), F.col(vector).cast("array<double>"))
    return placed.mapInArrow(run, BLOCK)


class Bests:
    """The k best (score, id) of each of some queries; equal scores prefer the smaller id, and a repeated pair counts once."""

    def __init__(self, count: int, k: int, kind: type):
        self.k, self.held = k, np.zeros(count, np.int64)
        self.scores, self.ids = np.zeros((count, k), kind), np.zeros((count, k), np.int64)

    def least(self) -> np.ndarray:
        """For each query its k-th score so far, below which nothing counts; never rounded up."""
        last = self.scores[:, -1].astype(np.float64)
        last = np.where(np.abs(last) < 1 << 53, last, np.nextafter(last, -np.inf))
        return np.where(self.held == self.k, last, -np.inf)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``ids`` and ``scores`` found for the queries at ``rows``."""
        good = scores >= self.least()[rows]
        rows, ids, scores = rows[good], ids[good], scores[good]
        touched = np.unique(rows)
        old, place = np.nonzero(np.arange(self.k) < self.held[touched][:, None])
        old = touched[old]
        rows, ids, scores = (np.concatenate(pair) for pair in ((rows, old), (ids, self.ids[old, place]), (scores, self.scores[old, place])))
        order = np.lexsort((ids, ~scores if scores.dtype == np.int64 else -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
        rows, ids, scores = rows[new], ids[new], scores[new]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < self.k
        self.ids[rows[kept], place[kept]], self.scores[rows[kept], place[kept]] = ids[kept], scores[kept]
        self.held[touched] = np.minimum(np.bincount(rows, minlength=len(self.held))[touched], self.k)


def raised(least: np.ndarray, scores: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """``least``, and for queries without k bests yet the k-th of ``scores``, apart from their own id's."""
    new = np.flatnonzero(least == -np.inf)
    if not len(new) or len(ids) < k:
        return least
    others = np.where(own[new][:, None] == ids, -np.inf, scores[new])
    least = least.astype(scores.dtype)
    least[new] = (np.sort(others, axis=1) if others.dtype == object else np.partition(others, -k, axis=1))[:, -k]
    return least


def at_least(scores: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``scores`` that reach their row's ``least``; they are few, which a flat search finds fastest."""
    return np.divmod(np.flatnonzero(scores >= least[:, None]), max(1, scores.shape[1]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    for batch in batches:
        *keys, ids, vectors = batch.columns
        for row, key in enumerate(zip(*(c.to_pylist() for c in keys))):
            own = np.frombuffer(ids[row].as_buffer(), np.int64)
            held = vectors[row].as_buffer()
            yield key, own, np.frombuffer(held, np.float32 if held.size == len(own) * key[1] * 4 else np.float64).reshape(len(own), key[1])


def _joined(blocks: Iterator[tuple], least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of ``blocks``, at least ``least`` rows at a time."""
    parts, count = [], 0
    for _, ids, vectors in blocks:
        parts.append((ids, vectors))
        count += len(ids)
        if count >= least:
            yield tuple(map(np.concatenate, zip(*parts)))
            parts, count = [], 0
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))


def grid(queries: int, candidates: int, width: int, cores: int) -> tuple[int, int]:
    """Rows and columns of the grid: as few as memory allows, and about four tasks for each core if there is enough to do."""
    rows = max(1, -(-queries * width * 8 // HELD_BYTES))
    wanted = max(-(-4 * cores // rows), -(-candidates * width * 8 // PASSING_BYTES))
    return rows, max(1, min(wanted, -(-candidates // (4 * ROWS))))


def search_blocks(queries: DataFrame, candidates: DataFrame, k: int, score_type: T.DataType, vec_id: str, vector: str,
                  prepare: Callable[[np.ndarray], np.ndarray], ask: Callable, index: Callable, visit: Callable) -> DataFrame:
    """Best ``k`` candidates of each query: ``query_id, rank, vec_id, score``.

    Queries and candidates are dealt over a grid whose cells are tasks.  A task
    holds its queries, as many as fit into HELD_BYTES, while its candidates
    pass by, so the table is sent once for each row of the grid and each query
    brings k rows back from each column.  ``ask(ids, vectors)`` is made for each TILE of
    queries and ``index(ids, vectors)`` for each block of candidates;
    ``visit(asked, made, bests)`` adds what it finds to the tile's bests.  The
    bests of all cells are ranked in the end.
    """
    (asked, width), (count, other) = (df.agg(F.count("*"), F.coalesce(F.max(F.size(vector)), F.lit(1))).first() for df in (queries, candidates))
    rows, columns = grid(asked, count, max(1, width, other), queries.sparkSession.sparkContext.defaultParallelism)
    sides = [pack_blocks(queries, rows, vec_id, vector, prepare).select(
                 F.explode(F.expr(f"sequence(place * {columns}, place * {columns} + {columns - 1})")).alias("cell"), "width", F.lit(False).alias("passing"), "ids", "vectors"),
             pack_blocks(candidates, columns, vec_id, vector, prepare, k + 1).select(
                 F.explode(F.expr(f"sequence(place, place + {(rows - 1) * columns}, {columns}L)")).alias("cell"), "width", F.lit(True).alias("passing"), "ids", "vectors")]
    cells = sides[0].union(sides[1]).repartitionById(rows * columns, F.col("cell").cast("int")).sortWithinPartitions("cell", "width", "passing")
    kind, score_kind = (np.int64, pa.int64()) if isinstance(score_type, T.LongType) else (np.float64, pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tiles = None, []
        for (*cell, passing), blocks in groupby(_blocks(batches), key=lambda block: block[0]):
            if not passing:
                ids, vectors = next(_joined(blocks, np.inf))
                now, tiles = cell, [(own, ask(own, vectors[start:start + TILE]), Bests(len(own), k, kind))
                                    for start in range(0, len(ids), TILE) for own in [ids[start:start + TILE]]]
            elif cell == now:
                for found in _joined(blocks, ROWS):
                    made = index(*found)
                    for _, tile, bests in tiles:
                        visit(tile, made, bests)
                for own, _, bests in tiles:
                    query, place = np.nonzero(np.arange(k) < bests.held[:, None])
                    yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(bests.ids[query, place]), pa.array(bests.scores[query, place], score_kind)], names=["query_id", "vec_id", "score"])

    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", score_type)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (cells.mapInArrow(run, schema).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
