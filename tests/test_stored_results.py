"""Stored summaries and models belong to their input folder; feature lists are whole."""

from __future__ import annotations

import datetime

import pytest

from usagelab.plans import logs, modeling
from usagelab.plans.pipelines import usage_features_from


def test_summary_of_another_folder_is_not_reused(spark, root_tiny, odd_root):
    for root in (root_tiny, odd_root, root_tiny):
        users = spark.read.parquet(f"{root}/user_app_usage.parquet").select("uId").distinct().count()
        assert logs.usage_summary_checkpoint(spark, root).count() == users


def test_fold_models_are_saved_and_beat_a_guess_within_reach(spark, root_small):
    rows = modeling.out_of_fold_predict(spark, root_small)
    accuracy, users = modeling.pooled_accuracy(spark, root_small).first()["accuracy"], rows.count()
    groups = [r["count"] for r in spark.read.parquet(f"{root_small}/age_train.parquet").groupBy("age_group").count().collect()]
    assert users == sum(groups) and accuracy >= max(groups) / users - users ** -0.5
    test_users = spark.read.parquet(f"{root_small}/age_test.parquet").count()
    scored = modeling.fold_ensemble_mean(spark, root_small).collect()
    assert len(scored) == test_users
    assert all(sum(r["probability"]) == pytest.approx(1) for r in scored)


def test_ranked_lists_keep_every_app(spark):
    day = datetime.date(2019, 3, 1)
    usage = spark.createDataFrame([(1, f"a{i:04d}", i, 1, day) for i in range(1, 301)] + [(2, "a0001", 5, 0, day)],
                                  "uId long, appId string, duration int, times int, use_date date")
    rows = {r["uId"]: r for r in usage_features_from(usage).collect()}
    assert rows[1]["usage_appId_duration_list"] == list(range(300, 0, -1))
    assert rows[1]["max_duration_numerical"] == 300
