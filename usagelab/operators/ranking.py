"""Distributed dense rank and row position without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead the distinct values are range-partitioned and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position).
The rows are materialized once with a reliable checkpoint, because range
bounds come from sampling and both branches below must see the same rows.
A tiny table of per-partition counts (partitions x groups rows) gives each
partition its offset; it is collected and broadcast back, which is safe
because its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelab.session import reliable_checkpoint

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _num_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _partition_offsets(s: DataFrame, group_cols: list[str]) -> tuple[DataFrame, dict]:
    """Per (partition, group): rows in earlier partitions and the first row id.

    The counts are collected: one row per partition and group, so their number
    is bounded by the partition count times the group count, never by the
    data.  They come back as a small local table that every later use of the
    result broadcasts without recomputing anything.  Also returns the row
    count of each group.
    """
    rows = (s.groupBy("_pid", *group_cols)
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
            .collect())
    rows.sort(key=lambda r: (tuple((r[g] is None, r[g]) for g in group_cols), r["_pid"]))
    seen: dict[tuple, int] = {}
    cols: dict[str, list] = {c: [] for c in ["_pid", *group_cols, "_off", "_first"]}
    for r in rows:
        g = tuple(r[c] for c in group_cols)
        before = seen.get(g, 0)
        for c, v in zip(cols, (r["_pid"], *g, before, r["_first"])):
            cols[c].append(v)
        seen[g] = before + r["_n"]
    # An Arrow table becomes a local relation: no Python worker and no job.
    table = pa.table({c: pa.array(v, pa.int64()) if c in ("_pid", "_off", "_first")
                      else pa.array(v) for c, v in cols.items()})
    local = s.sparkSession.createDataFrame(table)
    return local.select("_pid", *[F.col(c).cast(s.schema[c].dataType) for c in group_cols],
                        "_off", "_first"), seen


def positions_with_totals(df: DataFrame, order_cols: list[str],
                          group_cols: list[str] | None = None, out_col: str = "position",
                          num_partitions: int | None = None) -> tuple[DataFrame, dict]:
    """:func:`positions` plus the number of rows of each group, keyed by group tuple."""
    group_cols = list(group_cols or [])
    keys = group_cols + list(order_cols)
    n = _num_partitions(df, num_partitions)
    s = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
         .withColumn("_mid", F.monotonically_increasing_id()))
    s = reliable_checkpoint(s).withColumn("_pid", F.shiftright("_mid", _PART_BITS))
    offsets, totals = _partition_offsets(s, group_cols)
    out = s.join(F.broadcast(offsets), ["_pid", *group_cols])
    out = out.withColumn(out_col, F.col("_off") + F.col("_mid") - F.col("_first") + 1) \
        .drop("_pid", "_mid", "_off", "_first")
    return out, totals


def positions(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
              out_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in ``order_cols`` order within ``group_cols``.

    Rows are kept as they are (duplicates get consecutive positions); the
    order among exact ties on ``order_cols`` is arbitrary, so callers order
    by a unique key when positions must be repeatable.  The result reads the
    materialized rows, so using it several times never repeats the sort.
    """
    return positions_with_totals(df, order_cols, group_cols, out_col, num_partitions)[0]


def dense_rank_with_sizes(df: DataFrame, value_cols: list[str],
                          group_cols: list[str] | None = None, out_col: str = "code",
                          num_partitions: int | None = None) -> tuple[DataFrame, dict]:
    """:func:`dense_rank_values` plus the largest code of each group (its distinct count)."""
    group_cols = list(group_cols or [])
    distinct = df.select(*group_cols, *value_cols).distinct()
    return positions_with_totals(distinct, list(value_cols), group_cols, out_col,
                                 num_partitions)


def dense_rank_values(df: DataFrame, value_cols: list[str], group_cols: list[str] | None = None,
                      out_col: str = "code", num_partitions: int | None = None) -> DataFrame:
    """Distinct ``value_cols`` tuples (per ``group_cols``) with their dense rank from 1.

    Ordering is Spark's natural ascending order: numbers by value, text by
    code point.  Callers drop nulls first when nulls must get their own code.
    """
    return dense_rank_with_sizes(df, value_cols, group_cols, out_col, num_partitions)[0]


def running_sums(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value_col`` in ``order_cols`` order over all rows.

    Rows are range-partitioned and materialized once; each partition's sum
    in order comes from a window over that partition only, and a tiny table
    of partition totals supplies the offsets.
    """
    n = _num_partitions(df, num_partitions)
    s = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
         .withColumn("_mid", F.monotonically_increasing_id()))
    s = reliable_checkpoint(s).withColumn("_pid", F.shiftright("_mid", _PART_BITS))
    within = Window.partitionBy("_pid").orderBy("_mid") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = s.groupBy("_pid").agg(F.sum(value_col).alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0)))
    return (s.withColumn("_in", F.sum(value_col).over(within))
            .join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(out_col, F.col("_off") + F.col("_in"))
            .drop("_pid", "_mid", "_in", "_off"))
