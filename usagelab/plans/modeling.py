"""Feature assembly, training, scoring and prediction jobs for the age group."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.functions.columns import argmax_position
from usagelab.operators import aggregates as agg
from usagelab.operators import training as tr
from usagelab.operators.metrics import ensemble_mean
from usagelab.operators.networks import score_with_network
from usagelab.operators.splits import holdout_split, kfold_assign
from usagelab.plans.profile import labelled_and_test, standardized_behaviour
from usagelab.session import reliable_checkpoint
from usagelab.sources.state import fresh_dir, work_dir
from usagelab.sources.stored import input_mark, is_committed
from usagelab.sources.tables import BEHAVIOUR_COUNTERS, read_table

SUMMARY_FEATURES = ["max_duration", "min_duration", "mean_duration", "max_times", "min_times",
                    "mean_times", "app_count"]
NUM_FEATURES = len(BEHAVIOUR_COUNTERS) + len(SUMMARY_FEATURES)
SPEC = tr.ModelSpec(num_features=NUM_FEATURES, hidden=(16,), max_iter=30)
#: With few users these features carry little signal, so the fold models are simple and penalised.
FOLDS = 6
FOLD_SPEC = tr.ModelSpec(num_features=NUM_FEATURES, max_iter=50, ridge=0.05)


def model_dir(spark: SparkSession, root: str, name: str) -> str:
    """Where models fitted on the tables in ``root`` are kept."""
    return work_dir(spark, f"{name}-{input_mark(root)}")


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled or test user: 8 standardized counters then 7 usage summary values."""
    users = labelled_and_test(spark, root).select("uId", F.col("age_group").alias("label"))
    beh = standardized_behaviour(spark, root)
    summary = agg.entity_summary(agg.pair_means(agg.with_app_code(
        read_table(spark, root, "user_app_usage"))))
    joined = users.join(beh, "uId", "left").join(summary, "uId", "left")
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0))
            for c in BEHAVIOUR_COUNTERS + SUMMARY_FEATURES]
    return joined.select("uId", F.array(*cols).alias("features"), F.col("label").cast("int"))


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature vectors written once, for jobs that read them many times."""
    return reliable_checkpoint(feature_vectors(spark, root))


def feature_vector_assemble(spark: SparkSession, root: str) -> DataFrame:
    return feature_vectors(spark, root)


def _train_val(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    feats = stored_features(spark, root).where(F.col("label").isNotNull())
    split = holdout_split(read_table(spark, root, "age_train"), "uId", 0).select("uId", "split")
    joined = feats.join(split, "uId")
    return joined.where(F.col("split") == "train"), joined.where(F.col("split") == "val")


def age_classifier_train(spark: SparkSession, root: str, model_path: str | None = None,
                         resume: bool = False) -> DataFrame:
    """Fit on the train split, save the model, and return hold-out predictions."""
    train, val = _train_val(spark, root)
    path = model_path or model_dir(spark, root, "age_model")
    initial = PipelineModel.load(path) if resume else None
    model = tr.fit_classifier(train, SPEC, initial=initial)
    model.write().overwrite().save(path)
    scored = tr.score(model, val.withColumnRenamed("label", "age_group"), keep=["age_group"])
    return scored.select("uId", "age_group", "predicted", "probability")


def early_stop_selection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Round history of warm-started training with patience 0; saves the best model."""
    train, val = _train_val(spark, root)
    best, history = tr.early_stopping(train, val, SPEC, rounds=100, iters_per_round=5)
    out = out or fresh_dir(spark, "early_stop")
    best.write().overwrite().save(os.path.join(out, "best_model"))
    hist = spark.createDataFrame(history, "round int, val_accuracy double, is_best boolean")
    hist.write.mode("errorifexists").parquet(os.path.join(out, "history"))
    return spark.read.parquet(os.path.join(out, "history"))


def batch_score(spark: SparkSession, root: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Load the saved model (fitting it first if none is saved), score test users and write the predictions to ``out``."""
    path = model_path or model_dir(spark, root, "age_model")
    if not is_committed(spark, os.path.join(path, "metadata")):
        age_classifier_train(spark, root, path).count()
    model = PipelineModel.load(path)
    feats = feature_vectors(spark, root).where(F.col("label").isNull())
    out = out or fresh_dir(spark, "age_scores")
    tr.score(model, feats).select("uId", "probability", F.col("predicted").alias("label")).write.parquet(out)
    return spark.read.parquet(out)


def own_model_score(spark: SparkSession, root: str, network: str) -> DataFrame:
    """Score every test user with the network stored in the file ``network``; inputs are squashed to -1..1."""
    test = feature_vectors(spark, root).where(F.col("label").isNull()).drop("label")
    squashed = test.withColumn("features", F.transform("features", lambda f: f / (1 + F.abs(f))))
    return score_with_network(squashed, network).withColumn("label", argmax_position("probability")).drop("features")


def _fit_folds(spark: SparkSession, root: str) -> DataFrame:
    """Fit a model for each fold, save the models and the pooled accuracy, and return the pooled predictions."""
    feats = stored_features(spark, root).where(F.col("label").isNotNull())
    folds = kfold_assign(read_table(spark, root, "age_train"), "uId", FOLDS, 2019).select("uId", "fold")
    pooled, models = tr.out_of_fold(reliable_checkpoint(feats.join(folds, "uId")), FOLD_SPEC, FOLDS)
    path = model_dir(spark, root, "fold_models")
    for k, model in enumerate(models):
        model.write().overwrite().save(os.path.join(path, f"fold_{k}"))
    right = pooled.join(feats.select("uId", "label"), "uId").agg(
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"), F.count("*").alias("users"))
    right.write.mode("overwrite").parquet(os.path.join(path, "accuracy"))
    return pooled


def out_of_fold_predict(spark: SparkSession, root: str) -> DataFrame:
    """Six-fold out-of-fold predictions for labelled users; ``pooled_accuracy`` reports how many were right."""
    return _fit_folds(spark, root).select("uId", "fold", "probability", "predicted")


def pooled_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """``accuracy, users``: the share of right predictions when the folds were last fitted."""
    return spark.read.parquet(os.path.join(model_dir(spark, root, "fold_models"), "accuracy"))


def fold_ensemble_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the six saved fold models' test probabilities and the most likely group."""
    path = model_dir(spark, root, "fold_models")
    if not is_committed(spark, os.path.join(path, "accuracy")):  # written after the models
        _fit_folds(spark, root)
    test = stored_features(spark, root).where(F.col("label").isNull())
    scored = None
    for k in range(FOLDS):
        part = tr.score(PipelineModel.load(os.path.join(path, f"fold_{k}")), test).select("uId", "probability")
        scored = part if scored is None else scored.unionByName(part)
    return ensemble_mean(scored, "uId", "probability").select("uId", "probability", "label")
