"""Fitting, resuming, stopping, comparing and scoring models, on users made up here."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import functions as F

from small_tables import write_tables
from usagelab.operators import catalogue as cat
from usagelab.operators.networks import network_bytes, score_with_network
from usagelab.plans import modeling
from usagelab.sources.state import write_file


@pytest.fixture(scope="module")
def forest(spark):
    return RandomForestClassifier(numTrees=5, maxDepth=4, seed=1)


@pytest.fixture(scope="module")
def people(spark):
    """Three groups told apart by the first two of four numbers; every fifth user is kept for validation."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        x = np.append(rng.normal(size=2) * 0.4 + [3 * (i % 3 == 1), 3 * (i % 3 == 2)], rng.normal(size=2))
        rows.append((i, i % 3 + 1, i % 4, "val" if i % 5 == 0 else "train", x[:2].tolist(), x[2:].tolist(), x.tolist()))
    return spark.createDataFrame(rows, "uId long, label int, fold int, split string, telling array<double>, noise array<double>, features array<double>").cache()


def test_scores_are_written_and_repeatable(spark, root_tiny, tmp_path):
    model = str(tmp_path / "model")
    one = modeling.batch_score(spark, root_tiny, model, str(tmp_path / "one")).collect()
    two = modeling.batch_score(spark, root_tiny, model, str(tmp_path / "two")).collect()
    test_users = {r["uId"] for r in spark.read.parquet(f"{root_tiny}/age_test.parquet").collect()}
    assert sorted(one) == sorted(two) == sorted(spark.read.parquet(str(tmp_path / "one")).collect())
    assert {r["uId"] for r in one} == test_users and len(one) == len(test_users)
    assert all(r["label"] == 1 + int(np.argmax(r["probability"])) for r in one)


def test_assembled_features(spark, tmp_path):
    rows = {r["uId"]: r for r in modeling.feature_vectors(spark, write_tables(spark, str(tmp_path))).collect()}
    # user 1: boostTimes 7 where the mean is 17/3; then the usage summary
    deviation = (((7 - 17 / 3) ** 2 * 2 + (3 - 17 / 3) ** 2) / 2) ** 0.5 + 0.0001
    assert rows[1]["features"][0] == pytest.approx((7 - 17 / 3) / deviation)
    assert rows[1]["features"][8:] == [15, 6, 10.5, 3, 2, 2.5, 2] and rows[4]["features"] == [0] * 15 and rows[4]["label"] is None


def test_a_foreign_network_scores_as_computed_directly(spark, people, tmp_path):
    rng = np.random.default_rng(7)
    layers = [(rng.normal(size=(4, 5)), rng.normal(size=5)), (rng.normal(size=(5, 3)), rng.normal(size=3)), (rng.normal(size=(3, 2)), rng.normal(size=2))]
    write_file(spark, network_bytes(layers), str(tmp_path / "net.npz"))
    for row in score_with_network(people, str(tmp_path / "net.npz")).collect():
        x = np.array(row["features"])
        for weights, bias in layers[:-1]:
            x = np.tanh(x @ weights + bias)
        z = np.exp(x @ layers[-1][0] + layers[-1][1])
        assert row["probability"] == pytest.approx((z / z.sum()).tolist())


def test_sparse_vectors_of_a_wide_vocabulary(spark):
    rows = [(u, "#".join(f"a{100 * u + k}" for k in range(5)) + f"#a{100_000 * (u % 2) + 1}") for u in range(1, 41)] + [(90, "\\N"), (91, "a1#a1")]
    apps = spark.createDataFrame(rows, "uId long, appId string")
    vocabulary = spark.range(1, 200_001).select(F.col("id").alias("app_code"), F.col("id").alias("vocab_code"))
    parts = cat.installed_counts(apps, vocabulary)
    found = {r["uId"]: r for r in parts.collect()}
    assert (found[90]["indices"], found[90]["counts"]) == ([], []) and (found[91]["indices"], found[91]["counts"]) == ([1], [2.0])
    assert found[2]["indices"] == [1, 200, 201, 202, 203, 204] and found[2]["vector_size"] == 200_001
    vectors = cat.sparse_vectors(parts)
    assert vectors.where("uId = 91").first()["features"].toArray()[:3].tolist() == [0, 2, 0]
    model = LogisticRegression(maxIter=20).fit(vectors.where("uId < 90").withColumn("label", (F.col("uId") % 2).cast("double")))
    assert model.summary.accuracy == 1 and model.numFeatures == 200_001
