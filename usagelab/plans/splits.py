"""Jobs that permute, split, fold and shard the labelled users."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.operators import splits as sp
from usagelab.sources.state import fresh_dir, save_manifest
from usagelab.sources.tables import read_table

SHUFFLE_SEED = 0
HOLDOUT_SEED = 0
KFOLD_SEED = 2019
KFOLDS = 6
TRAIN_SHARDS = 8


def _hash_sql(seed) -> str:
    return f"('0x' || substr(md5('{seed}:' || uId::VARCHAR), 1, 8))::BIGINT"


SEEDED_ROW_SHUFFLE_SQL = f"""
SELECT uId, age_group, row_number() OVER (ORDER BY {_hash_sql(SHUFFLE_SEED)}, uId) AS position
FROM age_train
"""


def seeded_row_shuffle(spark: SparkSession, root: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Labelled users with positions of a permutation fixed by the seed."""
    return sp.seeded_shuffle(read_table(spark, root, "age_train"), "uId", seed) \
        .select("uId", "age_group", "position")


HOLDOUT_SPLIT_SQL = f"""
SELECT uId, age_group,
  CASE WHEN row_number() OVER (ORDER BY {_hash_sql(HOLDOUT_SEED)}, uId)
            <= ceil(0.2 * count(*) OVER ()) THEN 'val' ELSE 'train' END AS split
FROM age_train
"""


def holdout_split(spark: SparkSession, root: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """80/20 split of labelled users; exactly ceil(0.2 n) go to 'val'."""
    return sp.holdout_split(read_table(spark, root, "age_train"), "uId", seed) \
        .select("uId", "age_group", "split")


KFOLD_ASSIGN_SQL = f"""
SELECT uId, age_group,
  ((row_number() OVER (ORDER BY {_hash_sql(KFOLD_SEED)}, uId) - 1) % {KFOLDS})::INTEGER AS fold
FROM age_train
"""


def kfold_assign(spark: SparkSession, root: str, k: int = KFOLDS, seed: int = KFOLD_SEED) -> DataFrame:
    """Labelled users dealt into k shuffled folds of near-equal size."""
    return sp.kfold_assign(read_table(spark, root, "age_train"), "uId", k, seed) \
        .select("uId", "age_group", "fold")


SPLIT_ASSIGNMENT_SQL = f"""
WITH r AS (SELECT uId, age_group, row_number() OVER (ORDER BY {_hash_sql(HOLDOUT_SEED)}, uId) AS pos,
                  ceil(0.2 * count(*) OVER ())::BIGINT AS nv FROM age_train)
SELECT uId, CASE WHEN pos <= nv THEN 'val' ELSE 'train' END AS split,
       CASE WHEN pos <= nv THEN 0 ELSE (pos - nv - 1) % {TRAIN_SHARDS} END::INTEGER AS shard,
       age_group
FROM r
UNION ALL SELECT uId, 'test', 0, NULL::INTEGER FROM age_test
"""


def split_assignment(spark: SparkSession, root: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Every labelled and test user with split and shard (before any export)."""
    return sp.split_and_shard(read_table(spark, root, "age_train"),
                              read_table(spark, root, "age_test"), "uId", seed,
                              shards=TRAIN_SHARDS).select("uId", "split", "shard", "age_group")


def write_split_layout(df: DataFrame, out: str, split_col: str = "split",
                       shard_col: str = "shard") -> dict[str, int]:
    """Write ``train/shard=k``, ``val/`` and ``test/`` folders plus per-split row counts.

    Each split is written by its own job from the same (checkpointed) input;
    train is partitioned by shard so one shard is one folder.
    """
    counts = {r[split_col]: int(r["count"]) for r in df.groupBy(split_col).count().collect()}
    for split in ("train", "val", "test"):
        part = df.where(F.col(split_col) == split).drop(split_col)
        target = os.path.join(out, split)
        if split == "train":
            part.write.mode("overwrite").partitionBy(shard_col).parquet(target)
        else:
            part.drop(shard_col).write.mode("overwrite").parquet(target)
    save_manifest(df.sparkSession, {"rows": counts}, os.path.join(out, "_split_counts"))
    return counts


def sharded_split_export(spark: SparkSession, root: str, out: str | None = None,
                         seed: int = HOLDOUT_SEED) -> DataFrame:
    """Assign splits and shards, write the layout, and return the assignment."""
    assigned = split_assignment(spark, root, seed)
    write_split_layout(assigned, out or fresh_dir(spark, "split_layout"))
    return assigned


SHARD_FOLDS_SQL = f"""
SELECT uId, split, shard,
       CASE WHEN split = 'val' THEN 0 ELSE 1 + shard // 2 END::INTEGER AS fold
FROM ({SPLIT_ASSIGNMENT_SQL}) WHERE split IN ('train', 'val')
"""


def shard_folds(spark: SparkSession, root: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Five folds of whole files: the val file, then pairs of train shards."""
    assigned = sp.split_and_shard(read_table(spark, root, "age_train"), None, "uId", seed,
                                  shards=TRAIN_SHARDS)
    return sp.shard_folds(assigned).select("uId", "split", "shard", "fold")
