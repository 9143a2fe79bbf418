"""Repeatable permutations, hold-out splits, folds and shards.

Order comes from a seeded hash of the key, so membership never depends on
partitioning, file order or ``rand``.  Exact split sizes need positions in
that order; they come from the distributed position operator (range
partitioning plus per-partition offsets), never from a single-task window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelab.functions.columns import seeded_hash
from usagelab.operators.ranking import positions


def hash_positions(df: DataFrame, key: str, seed: int | str, out_col: str = "position") -> DataFrame:
    """Add 1-based positions in seeded-hash order (ties broken by the key)."""
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    return positions(hashed, ["_h", key], out_col=out_col).drop("_h")


def seeded_shuffle(df: DataFrame, key: str, seed: int = 0) -> DataFrame:
    """A permutation fixed by seed and key: every row once with a position 1..n."""
    return hash_positions(df, key, seed)


def holdout_split(df: DataFrame, key: str, seed: int = 0, test_share: float = 0.2,
                  labels=("train", "val")) -> DataFrame:
    """Exactly ``ceil(test_share * n)`` rows go to the second split, chosen by seeded hash."""
    n = df.count()
    n_val = math.ceil(test_share * n)
    ranked = hash_positions(df, key, seed, "_pos")
    return ranked.withColumn("split", F.when(F.col("_pos") <= n_val, F.lit(labels[1]))
                             .otherwise(F.lit(labels[0]))).drop("_pos")


def kfold_assign(df: DataFrame, key: str, k: int = 6, seed: int = 2019) -> DataFrame:
    """Folds 0..k-1 dealt round-robin in seeded-hash order, so sizes differ by at most one."""
    ranked = hash_positions(df, key, seed, "_pos")
    return ranked.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop("_pos")


def split_and_shard(labelled: DataFrame, test: DataFrame | None, key: str = "uId", seed: int = 0,
                    val_share: float = 0.2, shards: int = 8) -> DataFrame:
    """Train / val / test membership plus a shard for train rows.

    Val takes the first ``ceil(val_share * n)`` labelled rows in seeded-hash
    order; the remaining train rows are dealt round-robin over ``shards``, so
    shard sizes are floor or ceil of (train rows / shards).  Val and test rows
    get shard 0.
    """
    n = labelled.count()
    n_val = math.ceil(val_share * n)
    ranked = hash_positions(labelled, key, seed, "_pos")
    is_val = F.col("_pos") <= n_val
    lab = ranked.select(
        "*",
        F.when(is_val, F.lit("val")).otherwise(F.lit("train")).alias("split"),
        F.when(is_val, F.lit(0)).otherwise(F.pmod(F.col("_pos") - n_val - 1, F.lit(shards)))
        .cast("int").alias("shard")).drop("_pos")
    if test is None:
        return lab
    tst = test.withColumn("split", F.lit("test")).withColumn("shard", F.lit(0))
    return lab.unionByName(tst, allowMissingColumns=True)


def shard_folds(assigned: DataFrame) -> DataFrame:
    """Fold 0 is the val file; train shards pair up as folds 1 + shard // 2."""
    return assigned.where(F.col("split").isin("train", "val")).withColumn(
        "fold", F.when(F.col("split") == "val", F.lit(0))
        .otherwise(F.lit(1) + F.floor(F.col("shard") / 2)).cast("int"))
