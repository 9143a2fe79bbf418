"""Composed pipelines: usage features, profile features, the training dataset
and the end-to-end age-group prediction.

Fitting (dictionaries, means, scales, splits) runs a few aggregate jobs and
stores state; the transform is then one lazy plan per output.  All per-user
pieces are keyed by ``uId`` and joined once.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.operators import aggregates as agg
from usagelab.operators import catalogue as cat
from usagelab.operators import encoders as enc
from usagelab.operators import training as tr
from usagelab.operators.feature_set import FeatureSet
from usagelab.operators.roles import CATEGORICAL, NUMERICAL, FeatureRoles
from usagelab.operators.sequences import EVENT_CODE_COLUMNS, event_sequences
from usagelab.operators.splits import holdout_split, split_and_shard
from usagelab.plans.profile import CROSS_PAIRS, apply_crosses, fit_crosses, labelled_and_test
from usagelab.plans.usage import GROUP_STAT_MEASURES
from usagelab.session import reliable_checkpoint
from usagelab.sources.state import fresh_dir, load_manifest, save_manifest, work_dir
from usagelab.sources.stored import bundle_record, input_files, input_mark, latest_version, write_bundle
from usagelab.sources.tables import (BEHAVIOUR_COUNTERS, PROFILE_COLUMNS, read_table, table_path,
                                     write_csv)

USAGE_CODE_SOURCES = ["max_duration", "min_duration", "mean_duration", "max_times", "min_times",
                      "mean_times", "max_duration_app", "min_duration_app", "max_times_app",
                      "min_times_app", "usage_len", "usage_len_full"]
GROUP_STAT_COLUMNS = [f"uId_{m}_{s}" for m in GROUP_STAT_MEASURES
                      for s in ("mean", "std", "skew", "max", "min")]
NUMERIC_COPIES = {f"{s}_{m}_numerical": f"{s}_{src}" for s in ("max", "min", "mean")
                  for m, src in (("duration", "duration"), ("time", "times"))}
USAGE_LISTS = ["usage_appId_list", "usage_duration_list", "usage_times_list",
               "usage_appId_duration_list", "usage_appId_times_list", "usage_appId_mean_dura_list",
               "usage_appId_full_list", "usage_duration_full_list", "usage_time_full_list"]
RANKED_LISTS = {"usage_appId_duration_list": "mean_duration", "usage_appId_times_list": "mean_times",
                "usage_appId_mean_dura_list": "ratio"}
PROFILE_LISTS = ["appId_list_encoded", "all_activedApp_cate_list"]
METADATA_FILE = "_metadata.json"
FEATURE_SET = "feature_set"
NUMERIC_FEATURES = GROUP_STAT_COLUMNS + list(NUMERIC_COPIES)
#: Means are rounded before they are encoded as categories.
FLOAT_DECIMALS, ROUNDED = 6, USAGE_CODE_SOURCES[:6]


# --------------------------------------------------------------------------- usage

def usage_parts(usage: DataFrame, state: FeatureSet) -> tuple[DataFrame, DataFrame]:
    """Per user of the usage log: codes and numbers, and apart from them the long lists.

    Only the small columns are stored and encoded; nothing moves the lists before they are wanted.
    """
    coded_usage = agg.with_app_code(usage)
    # rows go to their user's task first, as for the full lists: they are far smaller than partial results of this many aggregates
    pairs = agg.pair_means(coded_usage.select("uId", "app_code", "duration", "times").repartition("uId"))
    aggs = agg.summary_aggs({"duration": "mean_duration", "times": "mean_times"},
                            count_alias="usage_len")
    finals = []
    for stem, col in GROUP_STAT_MEASURES.items():
        a, f = agg.stats_aggs(f"uId_{stem}", col)
        aggs += a
        finals += f
    aggs += agg.arg_extrema_aggs("app_code", {"duration": "mean_duration", "times": "mean_times"})
    aggs.append(F.sum("rows").alias("usage_len_full"))
    copies = [F.col(source).alias(name) for name, source in NUMERIC_COPIES.items()]
    summary = [F.round(c, FLOAT_DECIMALS).alias(c) if c in ROUNDED else F.col(c) for c in USAGE_CODE_SOURCES]
    numbers = reliable_checkpoint(pairs.groupBy("uId").agg(*aggs).select("uId", *summary, *finals, *copies))
    codes = state.part("usage_codes", lambda: enc.fit_ordinal(numbers, USAGE_CODE_SOURCES))
    coded = enc.apply_ordinal(numbers, codes, USAGE_CODE_SOURCES, suffix="_code").select(
        "uId", *[f"{c}_code" for c in USAGE_CODE_SOURCES], *GROUP_STAT_COLUMNS, *NUMERIC_COPIES)

    ranked = [agg.ranked_list_agg("app_code", col, None).alias(name) for name, col in RANKED_LISTS.items()]
    lists = pairs.groupBy("uId").agg(agg.aligned_lists_agg("app_code", ["mean_duration", "mean_times"]).alias("_al"), *ranked)
    lists = lists.select(
        "uId", F.transform("_al", lambda s: s["app_code"]).alias("usage_appId_list"),
        F.transform("_al", lambda s: s["mean_duration"].cast("long")).alias("usage_duration_list"),
        F.transform("_al", lambda s: s["mean_times"].cast("long")).alias("usage_times_list"), *RANKED_LISTS)
    event_codes = state.part("event_codes", lambda: enc.fit_ordinal(coded_usage, EVENT_CODE_COLUMNS))
    events = event_sequences(enc.apply_ordinal(coded_usage, event_codes, EVENT_CODE_COLUMNS, suffix="_c"))
    return coded, lists.join(events, "uId").select("uId", *USAGE_LISTS)


def usage_features_from(usage: DataFrame, state: FeatureSet | None = None) -> DataFrame:
    """Usage log -> one row per user: 9 lists, 12 codes, 15 statistics, 6 numeric copies."""
    coded, lists = usage_parts(usage, state or FeatureSet())
    return coded.join(lists, "uId").select("uId", *USAGE_LISTS, *coded.columns[1:])


def usage_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per user with usage: lists, encoded summaries and statistics."""
    return usage_features_from(read_table(spark, root, "user_app_usage"))


# --------------------------------------------------------------------------- profile

PROFILE_CODE_COLUMNS = PROFILE_COLUMNS + BEHAVIOUR_COUNTERS
CROSS_NAMES = [n for n, _, _ in CROSS_PAIRS]
LENGTH_COLUMNS = ["appId_list_len", "all_activedApp_cate_list_len"]
FEATURE_TABLES = ["user_basic_info", "user_behavior_info", "user_app_actived", "user_app_usage", "app_info"]


def with_lists(df: DataFrame, lists: DataFrame) -> DataFrame:
    """``df`` with the list columns of ``lists``; a user without one gets ``[0]``."""
    names = [c for c in lists.columns if c != "uId"]
    return df.join(lists, "uId", "left").withColumns({c: F.coalesce(c, F.array(F.lit(0).cast("long"))) for c in names})


def profile_parts(users: DataFrame, tables: dict[str, DataFrame], state: FeatureSet) -> tuple[DataFrame, DataFrame]:
    """Per user of ``users``: codes of profile, counters and crosses, and apart from them the app lists."""
    installed, catalogue = tables["user_app_actived"], tables["app_info"]
    apps = state.part("apps", lambda: reliable_checkpoint(cat.app_vocabulary(installed, catalogue)))
    categories = state.part("app_categories", lambda: reliable_checkpoint(cat.app_category_lists(catalogue)))
    lists = reliable_checkpoint(cat.installed_list_features(installed, apps, categories))
    enriched = users.join(tables["user_basic_info"], "uId", "left").join(tables["user_behavior_info"], "uId", "left")
    crossed = apply_crosses(enriched, state.part("crosses", lambda: fit_crosses(enriched)))
    counted = crossed.join(lists.select("uId", *LENGTH_COLUMNS), "uId", "left").fillna(1, LENGTH_COLUMNS)
    counted = reliable_checkpoint(counted)
    to_code = PROFILE_CODE_COLUMNS + LENGTH_COLUMNS
    codes = state.part("profile_codes", lambda: enc.fit_ordinal(counted, to_code))
    coded = enc.apply_ordinal(counted, codes, to_code, replace=True)
    return coded.select("uId", "data_flag", "age_group", *to_code, *CROSS_NAMES), lists.select("uId", *PROFILE_LISTS)


def feature_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in FEATURE_TABLES}


def profile_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled and test users with encoded profile, counters, crosses and app lists."""
    return with_lists(*profile_parts(labelled_and_test(spark, root), feature_tables(spark, root), FeatureSet()))


# --------------------------------------------------------------------------- dataset

def encoded_users(users: DataFrame, tables: dict[str, DataFrame], state: FeatureSet) -> DataFrame:
    """One filled and scaled feature row per user of ``users`` (``uId, data_flag, age_group``).

    What ``state`` lacks is learned from ``tables``; what it holds is applied as it is.
    """
    profile, installed = profile_parts(users, tables, state)
    usage, lists = usage_parts(tables["user_app_usage"], state)
    joined = profile.join(usage, "uId", "left").fillna(0, [f"{c}_code" for c in USAGE_CODE_SOURCES])
    scales = state.part("scales", lambda: reliable_checkpoint(enc.fit_scaler(joined, NUMERIC_FEATURES)))
    scaled = enc.apply_standardize(joined, scales, NUMERIC_FEATURES).withColumns({
        **{c: F.col(c).cast("float") for c in NUMERIC_FEATURES},
        "label": F.coalesce(F.col("age_group"), F.lit(-1)).cast("float")})
    return with_lists(with_lists(scaled, installed), lists)


def training_dataset_from(spark: SparkSession, root: str, out: str | None = None,
                          seed: int = 0) -> tuple[DataFrame, str]:
    """Profile joined to usage features, filled, scaled, split and exported.

    Returns the exported dataset (read back) and its folder, which also holds
    the fitted feature set and the columns' roles.
    """
    state, out = FeatureSet(), out or fresh_dir(spark, "training_dataset")
    features = encoded_users(labelled_and_test(spark, root), feature_tables(spark, root), state)
    # only ids are ranked and dealt out; the feature rows are written once
    places = split_and_shard(read_table(spark, root, "age_train").select("uId"), read_table(spark, root, "age_test"), "uId", seed)
    features.join(places, "uId").write.partitionBy("split", "shard").parquet(os.path.join(out, "data"))
    state.save(spark, os.path.join(out, FEATURE_SET))
    written = read_training_dataset(spark, out)
    roles = (FeatureRoles().add_all(PROFILE_CODE_COLUMNS + LENGTH_COLUMNS + CROSS_NAMES + [f"{c}_code" for c in USAGE_CODE_SOURCES], CATEGORICAL)
             .add_all(NUMERIC_FEATURES, NUMERICAL))
    saved_roles = {CATEGORICAL: roles.of(CATEGORICAL), NUMERICAL: roles.of(NUMERICAL), "lists": PROFILE_LISTS + USAGE_LISTS}
    counts = {r["split"]: r["count"] for r in places.groupBy("split").count().collect()}
    save_manifest(spark, {"rows": counts, "shapes": shape_facts(written), "seed": seed, "roles": saved_roles},
                  os.path.join(out, METADATA_FILE))
    return written, out


def read_training_dataset(spark: SparkSession, out: str) -> DataFrame:
    """The dataset stored in ``out`` with each user's split and shard."""
    return spark.read.parquet(os.path.join(out, "data"))


def stored_training_dataset(spark: SparkSession, root: str) -> str:
    """The folder of the training dataset of ``root``: the one stored for the very same files, or else a new one."""
    path = work_dir(spark, f"datasets-{input_mark(root)}")
    files = input_files(spark, *[table_path(root, t) for t in ["age_train", "age_test", *FEATURE_TABLES]])
    version = latest_version(spark, path)
    if version:
        known = spark.read.parquet(f"{version}/files")
        if known.subtract(files).isEmpty() and files.subtract(known).isEmpty():
            return bundle_record(spark, version)["folder"]
    folder = training_dataset_from(spark, root)[1]
    write_bundle(spark, {"files": files}, {"folder": folder}, path)
    return folder


def shape_facts(df: DataFrame) -> dict[str, int]:
    """Longest list per list column and id space per code column (one aggregate)."""
    lists = [c for c in df.columns if isinstance(df.schema[c].dataType, T.ArrayType)]
    codes = [c for c in df.columns if c.endswith("_code") or c in PROFILE_CODE_COLUMNS
             + LENGTH_COLUMNS + CROSS_NAMES]
    row = df.agg(*[F.max(F.size(c)).alias(f"len:{c}") for c in lists],
                 *[(F.max(c) + 1).alias(f"ids:{c}") for c in codes]).collect()[0]
    return {k: int(v) for k, v in row.asDict().items() if v is not None}


def training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The exported training dataset, one row per labelled or test user."""
    return training_dataset_from(spark, root)[0]


def encode_users(spark: SparkSession, users: DataFrame, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Feature rows of ``users`` as in the training dataset in ``folder``, encoded with what that one has learned.

    ``tables`` may hold any users.  Only the rows of ``users`` are read on, and nothing is fitted: a value the
    dataset has never seen gets the code of unknown values, and numbers keep the dataset's scale.
    """
    wanted = users.select("uId").distinct()
    own = {n: t.join(wanted, "uId", "left_semi") if "uId" in t.columns else t for n, t in tables.items()}
    rows = wanted.select("uId", F.lit(None).cast("int").alias("data_flag"), F.lit(None).cast("int").alias("age_group"))
    return encoded_users(rows, own, FeatureSet.load(spark, os.path.join(folder, FEATURE_SET))).drop("data_flag", "age_group", "label")


def new_user_features(spark: SparkSession, root: str) -> DataFrame:
    """Users who are neither labelled nor test users, encoded with the stored feature set of the training dataset."""
    tables, known = feature_tables(spark, root), labelled_and_test(spark, root)
    seen = tables["user_basic_info"].select("uId")
    for name in ("user_behavior_info", "user_app_actived", "user_app_usage"):
        seen = seen.union(tables[name].select("uId"))
    return encode_users(spark, seen.join(known, "uId", "left_anti"), tables, stored_training_dataset(spark, root))


def feature_role_select(spark: SparkSession, root: str, excluded: tuple[str, ...] = ("romLeftRation",)) -> DataFrame:
    """The stored training dataset's columns tagged by their saved roles, categoricals first, without ``excluded`` ones."""
    folder = stored_training_dataset(spark, root)
    saved, roles = load_manifest(spark, os.path.join(folder, METADATA_FILE))["roles"], FeatureRoles()
    for role in (CATEGORICAL, NUMERICAL):
        roles.add_all(saved[role], role)
    for column in excluded:
        roles.remove(column)
    return roles.select(read_training_dataset(spark, folder), keep=["uId"])


# --------------------------------------------------------------------------- end to end

PROFILE_NUMERICS = ["fontSize", "gender", "ramCapacity", "ramLeftRation", "romCapacity",
                    "romLeftRation"]
USAGE_NUMERICS = ["max_duration", "min_duration", "mean_duration", "max_times", "min_times",
                  "mean_times", "app_count"]


def prediction_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric model input per labelled or test user: profile numbers, behaviour
    counters, usage summaries and installed-category presence; gaps are imputed."""
    users = labelled_and_test(spark, root)
    basic = read_table(spark, root, "user_basic_info").select("uId", *PROFILE_NUMERICS)
    beh = read_table(spark, root, "user_behavior_info")
    summary = agg.entity_summary(agg.pair_means(agg.with_app_code(
        read_table(spark, root, "user_app_usage"))))
    app_info = read_table(spark, root, "app_info")
    codes = cat.category_codes(app_info)
    k = codes.agg(F.max("category_code")).collect()[0][0] or 0
    presence = cat.installed_category_presence(
        read_table(spark, root, "user_app_actived"), cat.app_category_lists(app_info, codes), k)
    table = reliable_checkpoint(users.join(basic, "uId", "left").join(beh, "uId", "left")
                                .join(summary, "uId", "left").join(presence, "uId", "left"))
    numeric = PROFILE_NUMERICS + BEHAVIOUR_COUNTERS + USAGE_NUMERICS
    imputed = enc.mean_impute(table, numeric)
    zeros = F.array_repeat(F.lit(0.0), k) if k else F.array().cast("array<double>")
    feats = F.concat(F.array(*[F.col(c).cast("double") for c in numeric]),
                     F.coalesce(F.col("presence").cast("array<double>"), zeros))
    return imputed.select("uId", "age_group", F.col("age_group").alias("label"),
                          feats.alias("features"))


def age_group_prediction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn the age group from all tables and write ``id,label`` for every test user."""
    feats = prediction_features(spark, root)
    n_features = len(feats.select("features").first()["features"])
    spec = tr.ModelSpec(num_features=n_features, hidden=(16,), max_iter=60)
    labelled = feats.where(F.col("label").isNotNull())
    split = holdout_split(read_table(spark, root, "age_train"), "uId", 0).select("uId", "split")
    labelled = labelled.join(split, "uId")
    train = labelled.where(F.col("split") == "train")
    hold = labelled.where(F.col("split") == "val")
    model = tr.fit_classifier(train, spec)
    out = out or fresh_dir(spark, "age_prediction")
    model.write().overwrite().save(os.path.join(out, "model"))
    reloaded = PipelineModel.load(os.path.join(out, "model"))
    acc = tr.accuracy_of(tr.score(reloaded, hold, keep=["age_group"]))
    majority = tr.majority_share(train, "age_group")
    save_manifest(spark, {"holdout_accuracy": acc, "train_majority_share": majority},
                  os.path.join(out, "report.json"))
    test_ids = read_table(spark, root, "age_test").select("uId").distinct()
    test = feats.where(F.col("label").isNull()).join(test_ids, "uId", "left_semi")
    preds = tr.score(reloaded, test).select(F.col("uId").alias("id"),
                                            F.col("predicted").alias("label"))
    write_csv(preds, os.path.join(out, "predictions"))
    return spark.read.schema("id bigint, label int").option("header", True) \
        .csv(os.path.join(out, "predictions"))
