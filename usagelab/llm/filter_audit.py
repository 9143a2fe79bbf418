"""How filters interact: what each would remove at each step of every order.

A document is removed at the first filter it fails, so all that matters is the
set of filters it fails.  Documents are counted by that set.  The orders in
which a set's documents go at a given step, by a given filter, share their
first letters; among all orders sorted by letter they form whole intervals.
So the counts are added where an interval begins and taken away where it ends,
and one running sum over the orders gives every total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.llm.batches import add_columns
from usagelab.session import reliable_checkpoint

#: The filters by letter, in the order of their bits: few words, repeated words, capitals, signs, a text seen before.
FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = b"#$%&*|"
TEXT_BITS = [T.StructField("failed", T.IntegerType()), T.StructField("content", T.BinaryType())]


def failed_by_text(text: bytes, characters: int) -> int:
    """The bits of the filters that a text fails on its own: A, B, C and D."""
    words = text.split()  # at ASCII white space, like every split of bytes
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 3 * characters) << 2
            | (len(text.translate(None, SIGNS)) < len(text)) << 3)


def failed_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, part, failed``: the filters each document fails, as bits in the order of FILTERS.

    ``part`` stays from ``docs``.  A document fails E if one with a smaller id
    has the same text; one without an id is never a later copy.  A null text
    counts as empty.
    """
    def prepare():
        def compute(texts: pa.Array) -> list[pa.Array]:
            texts = texts.fill_null("")
            sizes, values = pc.utf8_length(texts), texts.cast(pa.binary())
            failed = [failed_by_text(v.as_py(), n.as_py()) for v, n in zip(values, sizes)]
            digests = [hashlib.blake2b(v.as_buffer(), digest_size=16).digest() for v in values]
            return [pa.array(failed, pa.int32()), pa.array(digests, pa.binary())]
        return compute

    seen = reliable_checkpoint(add_columns(docs.select(F.col(doc_id).alias("doc_id"), "part", F.col(text).alias("text")), ["text"], TEXT_BITS, prepare).drop("text"))
    first = seen.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # joined by id as well, so that the copies of one text are spread
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return seen.join(first, ["content", "doc_id"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, 1 << 4).otherwise(0)).alias("failed"))


def removal_intervals(filters: str) -> Iterator[tuple[int, str, int, int]]:
    """``step, first letters, begin, end``: which orders begin with these letters, as places among all sorted orders."""
    for step in range(1, len(filters) + 1):
        for letters in permutations(filters, step):
            left, begin = sorted(filters), 0
            for i, letter in enumerate(letters):  # each digit of the place counts the smaller letters still left
                begin += left.index(letter) * factorial(len(filters) - i - 1)
                left.remove(letter)
            yield step, "".join(letters), begin, begin + factorial(len(filters) - step)


def order_totals(failed: np.ndarray, counts: np.ndarray, filters: str) -> np.ndarray:
    """Removed rows by ``step, order, kind of count``, for the count of each set of failed filters."""
    change = np.zeros((len(filters), factorial(len(filters)) + 1, counts.shape[1]), np.int64)
    for step, letters, begin, end in removal_intervals(filters):
        *before, own = (1 << filters.index(letter) for letter in letters)
        gone = counts[(failed & own > 0) & (failed & sum(before) == 0)].sum(axis=0)
        change[step - 1, begin] += gone
        change[step - 1, end] -= gone
    return change.cumsum(axis=1)[:, :-1]


def audit_filters(rows: DataFrame, marks: list[str], filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, by ``part``.

    ``rows`` has one row for each document: ``part``, ``failed`` (bits in the
    order of ``filters``, which is sorted) and a 0/1 column for each of
    ``marks``.  Returned are ``part, filter_order, step`` and the counts of rows
    kept after the step, removed by it, failing its filter but removed earlier
    (``redundant``), failing only its filter (``unique_fails``), removed with
    each mark (``<mark>_lost``), and the rows its filter removes summed over all
    orders (``shapley``).  A null part is the empty string; no rows give no parts.
    """
    totals = [f"{m}_lost" for m in marks]
    counted = rows.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("rows"), *[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("long").alias(t) for m, t in zip(marks, totals)])
    names = ["kept", "removed", "redundant", "unique_fails", *totals, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names)

    def audit(part: pd.DataFrame) -> pd.DataFrame:  # one row for each set of filters
        failed, counts = part["failed"].to_numpy(), part[["rows", *totals]].to_numpy()
        lost = order_totals(failed, counts, filters)
        removed = lost[:, :, 0]
        orders = ["".join(p) for p in permutations(filters)]
        own = np.array([[filters.index(o[step]) for o in orders] for step in range(len(filters))])
        bits = 1 << np.arange(len(filters))
        failing = np.array([counts[failed & b > 0, 0].sum() for b in bits])[own]
        alone = np.array([counts[failed == b, 0].sum() for b in bits])[own]
        share = np.bincount(own.ravel(), removed.ravel(), len(filters)).astype(np.int64)[own]
        values = [counts[:, 0].sum() - removed.cumsum(axis=0), removed, failing - removed, alone, *np.moveaxis(lost[:, :, 1:], 2, 0), share]
        steps = np.repeat(np.arange(1, len(filters) + 1), len(orders))
        return pd.DataFrame({"part": part["part"].iloc[0], "filter_order": orders * len(filters), "step": steps} | {n: v.ravel() for n, v in zip(names, values)})

    return counted.groupBy("part").applyInPandas(audit, schema)
