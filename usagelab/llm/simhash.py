"""Near-duplicate documents by SimHash, with every pair of fingerprints compared.

Fingerprints are dealt into tiles by how many bits they have set.  Two tiles
whose bit counts differ by more than the allowed distance can't hold a pair
and are never compared; the others are compared with exclusive-or and bit
counts on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.llm.batches import add_columns
from usagelab.llm.components import connected_components
from usagelab.llm.order import with_order_key
from usagelab.session import reliable_checkpoint

TILE = 1 << 15
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42


def fingerprint(text: str | None, size: int) -> int:
    """Bits set in more than half of the hashes of the text's shingles of ``size`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.append(0, ends[:-1]), ends - 1
    shingles = max(1, len(words) - size + 1)
    spans = zip(starts[:shingles].tolist(), ends[-shingles:].tolist())
    hashes = np.fromiter((hashed(joined[a:b], SEED) for a, b in spans), "<u8", shingles)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Add ``bits``, the fingerprint as a signed 64-bit integer; all rows and columns stay."""
    def prepare():
        return lambda texts: [pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())]
    return add_columns(docs, [text], [T.StructField("bits", T.LongType())], prepare)


def spanning_links(left: np.ndarray, right: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of two tiles which chains of close pairs join, at most one per fingerprint."""
    nodes = np.concatenate([left, right])
    parent = np.arange(len(nodes))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return int(i)

    links = []
    for start in range(0, len(left), 16):
        near = np.bitwise_count((left[start:start + 16, None] ^ right).view(np.uint64)) <= distance  # of signed integers it would count the absolute value's
        for row in np.flatnonzero(near.any(axis=1)).tolist():
            here, others = start + row, np.flatnonzero(near[row]) + len(left)
            for other in np.unique(parent[others]).tolist():
                a, b = root(here), root(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((int(nodes[here]), int(nodes[other])))
            parent[others] = root(here)
    return [(a, b) for a, b in links if a != b]


def close_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all values of ``bits`` within ``distance`` bits of each other."""
    weighed = distinct.select("bits", F.bit_count("bits").alias("ones"))
    parts = {r["ones"]: -(-r["count"] // TILE) for r in weighed.groupBy("ones").count().collect()}  # at most 65 rows
    if not parts:
        return distinct.select(F.col("bits").alias("a"), F.col("bits").alias("b"))
    count = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
    tiles = (weighed.withColumn("part", F.pmod(F.xxhash64("bits"), count[F.col("ones")]))
             .groupBy("ones", "part").agg(F.collect_list("bits").alias("bits")))  # about TILE values in each
    # each tile goes to all tiles of the same or up to ``distance`` more bits, but not to those before it
    near = tiles.withColumn("to_ones", F.explode(F.sequence("ones", F.col("ones") + distance))).where(count[F.col("to_ones")].isNotNull())
    left = (near.withColumn("to_part", F.explode(F.sequence(F.lit(0).cast("long"), count[F.col("to_ones")].cast("long") - 1)))
            .where("to_ones > ones or to_part >= part").select(F.col("bits").alias("left"), "to_ones", "to_part"))
    right = tiles.select(F.col("ones").alias("o"), F.col("part").alias("p"), F.col("bits").alias("right"))
    pairs = left.join(right, (F.col("to_ones") == F.col("o")) & (F.col("to_part") == F.col("p"))).select("left", "right")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                links = spanning_links(*(c[row].values.to_numpy() for c in batch.columns), distance)
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links lead to.  A null,
    empty or blank text has the fingerprint 0 and is linked like any other.
    Copies share one fingerprint and are compared once.  A null id never names
    a component; if a component has no other, its name is null.
    """
    marked = reliable_checkpoint(add_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "bits"))
    first = reliable_checkpoint(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    member = connected_components(close_links(first.select("bits"), distance)).withColumnRenamed("node", "bits")
    named = first.join(member, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.select("bits", "component").join(smallest, "component"), "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The first row of each group of near copies.

    Rows are ordered by ``doc_id``, those without one first, and by text
    within one id; each is judged by its own text, whatever its id.
    """
    keyed = with_order_key(docs, "__key")
    groups = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"), shingle, distance)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__key"))
    return keyed.join(copies, "__key", "left_anti").select(docs.columns)
