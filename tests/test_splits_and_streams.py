"""Split properties, stored tables, resumable streams and the idempotent daily merge."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from usagelab.operators import splits as sp
from usagelab.plans import logs
from usagelab.sources.tables import read_table
from usagelab.streaming.daily_upsert import DailyFeatureTable


def _membership(df, col):
    return {r.uId: r[col] for r in df.collect()}


def test_holdout_is_exact_and_independent_of_partitioning(spark, root_tiny):
    labels = read_table(spark, root_tiny, "age_train")
    n = labels.count()
    a = sp.holdout_split(labels, "uId", seed=0)
    b = sp.holdout_split(labels.repartition(5, "age_group"), "uId", seed=0)
    assert _membership(a, "split") == _membership(b, "split")
    assert sum(1 for v in _membership(a, "split").values() if v == "val") == math.ceil(0.2 * n)
    c = sp.holdout_split(labels, "uId", seed=1)
    assert _membership(a, "split") != _membership(c, "split")


def test_folds_and_shards_are_balanced(spark, root_tiny):
    labels = read_table(spark, root_tiny, "age_train")
    folds = sp.kfold_assign(labels, "uId", 6, 2019).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 1
    test = read_table(spark, root_tiny, "age_test")
    assigned = sp.split_and_shard(labels, test, "uId", 0)
    assert assigned.count() == labels.count() + test.count()
    assert assigned.select("uId").distinct().count() == assigned.count()
    shard_sizes = [r["count"] for r in assigned.where("split = 'train'").groupBy("shard").count().collect()]
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) <= 1


def test_stored_summary_is_reused(spark, root_tiny):
    path = os.path.join(tempfile.mkdtemp(prefix="usagelab-store-"), "summary")
    first = logs.usage_summary_checkpoint(spark, root_tiny, reuse=True, path=path)
    rows = sorted(first.collect())
    again = logs.usage_summary_checkpoint(spark, os.path.join(root_tiny, "missing"), reuse=True,
                                          path=path)
    assert sorted(again.collect()) == rows


def _split_log(spark, root, folder):
    usage = read_table(spark, root, "user_app_usage")
    for lo, hi in ((1, 10), (11, 20), (21, 31)):
        part = usage.where((F.dayofmonth("use_date") >= lo) & (F.dayofmonth("use_date") <= hi))
        part.coalesce(1).write.parquet(os.path.join(folder, f"days_{lo:02d}"))


@pytest.mark.parametrize("compact_every", [1, 4, 7])
def test_daily_merge_is_idempotent(spark, root_tiny, compact_every):
    usage = read_table(spark, root_tiny, "user_app_usage")
    table = DailyFeatureTable(spark, tempfile.mkdtemp(prefix="usagelab-days-"), compact_every)
    days = sorted(r.use_date for r in usage.select("use_date").distinct().collect())
    expected = usage.groupBy("uId", "appId").agg(
        F.count_distinct("use_date").alias("days_used"),
        F.sum("duration").cast("long").alias("total_duration"),
        F.sum("times").cast("long").alias("total_times"), F.max("use_date").alias("last_date"))
    merged = [table.merge_day(usage, d) for d in days[::-1] + days[:3]]
    assert merged == [True] * len(days) + [False] * 3
    before_compaction = sorted(table.read().collect())
    table.compact()
    got = table.read()
    assert sorted(got.collect()) == before_compaction
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    assert table.merged_days() == {d.isoformat() for d in days}
