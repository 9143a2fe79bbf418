"""Ingest, validation, stored summaries, type narrowing, sketches and joins of
the usage log with labels and the catalogue.  Jobs take ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.functions.columns import parse_prefixed_id
from usagelab.operators.catalogue import app_vocabulary, bounded_broadcast
from usagelab.operators.sequences import installed_lists
from usagelab.session import reliable_checkpoint
from usagelab.sources.state import fresh_dir, work_dir
from usagelab.sources.stored import input_mark, stored_table
from usagelab.sources.tables import SCHEMAS, check_unique_names, read_table, table_path

APP_ID_PATTERN = r"^a[0-9]+\z"


def validate_usage(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid with app number, quarantined as read).

    Valid: trimmed app id is 'a' plus digits, duration and launches present
    and not negative.
    """
    ok = (F.trim("appId").rlike(APP_ID_PATTERN) & F.col("duration").isNotNull()
          & F.col("times").isNotNull() & (F.col("duration") >= 0) & (F.col("times") >= 0))
    ok = F.coalesce(ok, F.lit(False))
    flagged = usage.withColumn("_ok", ok)
    valid = flagged.where("_ok").select(
        "uId", "appId", parse_prefixed_id("appId").alias("app_code"), "duration", "times",
        "use_date")
    bad = flagged.where(~F.col("_ok")).drop("_ok")
    return valid, bad


USAGE_LOG_INGEST_SQL = """
SELECT uId, appId, regexp_replace(trim(appId), '^a', '')::BIGINT AS app_code, duration, times,
       use_date
FROM user_app_usage
WHERE regexp_matches(trim(appId), '^a[0-9]+$') AND duration >= 0 AND times >= 0
"""


def usage_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the raw log with its fixed schema, keep valid rows as a table and
    write the others to a quarantine table; returns the stored valid rows."""
    check_unique_names(spark.read.parquet(table_path(root, "user_app_usage")).schema)  # as found in the files
    raw = read_table(spark, root, "user_app_usage")
    valid, bad = validate_usage(raw)
    out = out or fresh_dir(spark, "usage_ingest")
    bad.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    valid.write.mode("errorifexists").parquet(os.path.join(out, "valid"))
    return spark.read.parquet(os.path.join(out, "valid"))


USAGE_SUMMARY_CHECKPOINT_SQL = """
SELECT uId, count(*) AS event_count, count(DISTINCT appId) AS app_count,
       sum(duration)::BIGINT AS total_duration, sum(times)::BIGINT AS total_times,
       min(use_date) AS first_date, max(use_date) AS last_date
FROM user_app_usage GROUP BY uId
"""


def usage_totals(usage: DataFrame) -> DataFrame:
    return usage.groupBy("uId").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("appId").alias("app_count"),
        F.sum("duration").cast("long").alias("total_duration"),
        F.sum("times").cast("long").alias("total_times"),
        F.min("use_date").alias("first_date"), F.max("use_date").alias("last_date"))


def usage_summary_checkpoint(spark: SparkSession, root: str, reuse: bool = True,
                             path: str | None = None) -> DataFrame:
    """Per-user usage totals computed once and stored; reruns with ``reuse`` read the store."""
    path = path or work_dir(spark, f"usage_summary-{input_mark(root)}")
    return stored_table(spark, path,
                        lambda: usage_totals(read_table(spark, root, "user_app_usage")), reuse)


INTEGER_RANGES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                  ("int", -2147483648, 2147483647)]


def narrowest_integer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: min, max and the narrowest integer type holding both (one aggregate)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("long").alias(f"{c}__lo"), F.max(c).cast("long").alias(f"{c}__hi")]
    wide = df.agg(*aggs)
    rows = []
    for c in columns:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        chosen = F.when(lo.isNull(), F.lit(df.schema[c].dataType.simpleString()))
        for name, a, b in INTEGER_RANGES:
            chosen = chosen.when((lo >= a) & (hi <= b), F.lit(name))
        chosen = chosen.otherwise(F.lit("bigint"))
        rows.append(F.struct(F.lit(c).alias("column_name"), lo.alias("min_value"),
                             hi.alias("max_value"), chosen.alias("chosen_type")))
    return wide.select(F.inline(F.array(*rows)))


def downcast(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Cast each integer column to its narrowest type; returns (cast table, choices)."""
    choices = reliable_checkpoint(narrowest_integer_types(df, columns))
    picked = {r["column_name"]: r["chosen_type"] for r in choices.collect()}
    return df.withColumns({c: F.col(c).cast(picked[c]) for c in columns}), choices


NUMERIC_DOWNCAST_SQL = """
SELECT column_name, lo AS min_value, hi AS max_value,
  CASE WHEN lo IS NULL THEN 'int' WHEN lo >= -128 AND hi <= 127 THEN 'tinyint'
       WHEN lo >= -32768 AND hi <= 32767 THEN 'smallint'
       WHEN lo >= -2147483648 AND hi <= 2147483647 THEN 'int' ELSE 'bigint' END AS chosen_type
FROM (SELECT 'duration' AS column_name, min(duration)::BIGINT AS lo, max(duration)::BIGINT AS hi
      FROM user_app_usage
      UNION ALL SELECT 'times', min(times)::BIGINT, max(times)::BIGINT FROM user_app_usage)
"""


def numeric_downcast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the usage log with duration and launches in their narrowest integer
    types to ``out``; returns the chosen types."""
    cast, choices = downcast(read_table(spark, root, "user_app_usage"), ["duration", "times"])
    cast.write.mode("errorifexists").parquet(out or fresh_dir(spark, "usage_downcast"))
    return choices


# HyperLogLog sketches with 2^14 buckets: about 0.8 % standard error, exact
# while a group holds few distinct values.  The sketch is one binary buffer,
# so partial sketches merge map-side and many columns fit in one aggregate.
SKETCH_LG_K = 14


def _sketch_key(df: DataFrame, c: str):
    """A sketchable value: integers as long, text as is, other values as their text.

    Zero is normalized first so that 0.0 and -0.0 count as one value.
    """
    dtype = df.schema[c].dataType
    x = F.col(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return x.cast("long")
    if isinstance(dtype, T.StringType):
        return x
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        x = F.when(x == 0, F.lit(0.0)).otherwise(x.cast("double"))
    return x.cast("string")


def approx_distinct(df: DataFrame, c: str, lg_k: int = SKETCH_LG_K):
    """Approximate distinct non-null values of ``c`` as an aggregate column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(df, c), lg_k))


def approx_app_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Per app: HyperLogLog estimate of distinct users (mergeable map-side sketches)."""
    usage = read_table(spark, root, "user_app_usage")
    return usage.groupBy("appId").agg(approx_distinct(usage, "uId").alias("users_approx"))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of daily duration (rank error about 1/accuracy of the rows)."""
    usage = read_table(spark, root, "user_app_usage")
    qs = usage.agg(F.percentile_approx("duration", DECILES, accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in DECILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))


def approx_profile_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct non-null values of every profile column in one pass."""
    basic = read_table(spark, root, "user_basic_info")
    cols = basic.columns
    wide = basic.agg(*[approx_distinct(basic, c).alias(c) for c in cols])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("distinct_approx"))
        for c in cols])))


APP_AGE_PROFILE_SQL = """
WITH g AS (SELECT u.appId, t.age_group, count(DISTINCT u.uId) AS users
           FROM user_app_usage u JOIN age_train t USING (uId) GROUP BY 1, 2)
SELECT appId, age_group, users, users / sum(users) OVER (PARTITION BY appId) AS share FROM g
"""


def app_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per app and age group: distinct labelled users and their share of the app's users."""
    usage = read_table(spark, root, "user_app_usage").select("uId", "appId").distinct()
    labels = read_table(spark, root, "age_train")
    counts = usage.join(labels, "uId").groupBy("appId", "age_group").agg(F.count(F.lit(1)).alias("users"))
    return counts.withColumn("share", F.col("users") / F.sum("users").over(
        Window.partitionBy("appId")))


USER_CATEGORY_USAGE_SQL = """
WITH c AS (SELECT DISTINCT appId, category FROM app_info)
SELECT u.uId, c.category, count(*) AS rows, sum(u.duration)::BIGINT AS total_duration
FROM user_app_usage u LEFT JOIN c USING (appId) GROUP BY 1, 2
"""


def user_category_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per user and catalogue category: usage rows and total duration (unknown apps -> null)."""
    usage = read_table(spark, root, "user_app_usage").groupBy("uId", "appId").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("duration").alias("duration"))
    cats = read_table(spark, root, "app_info").select("appId", "category").distinct()
    joined = usage.join(bounded_broadcast(cats), "appId", "left")
    return joined.groupBy("uId", "category").agg(
        F.sum("rows").alias("rows"), F.sum("duration").cast("long").alias("total_duration"))


USAGE_FILL_DEFAULTS_SQL = """
WITH users AS (SELECT uId, 1 AS data_flag, age_group FROM age_train
               UNION ALL SELECT uId, 0, -1 FROM age_test),
u AS (SELECT uId, list(DISTINCT TRY_CAST(regexp_replace(trim(appId), '^a', '') AS BIGINT)
                       ORDER BY TRY_CAST(regexp_replace(trim(appId), '^a', '') AS BIGINT)) AS apps,
             count(*) AS n FROM user_app_usage GROUP BY uId)
SELECT users.uId, data_flag, age_group, coalesce(u.apps, [0::BIGINT]) AS usage_appId_list,
       coalesce(u.n, 0) AS usage_len
FROM users LEFT JOIN u USING (uId)
"""


def usage_fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """All labelled and test users with their app list and row count; no usage -> [0] and 0."""
    train = read_table(spark, root, "age_train").withColumn("data_flag", F.lit(1))
    test = read_table(spark, root, "age_test").withColumn("data_flag", F.lit(0)) \
        .withColumn("age_group", F.lit(-1))
    users = train.unionByName(test).select("uId", F.col("data_flag").cast("int"),
                                           F.col("age_group").cast("int"))
    usage = read_table(spark, root, "user_app_usage").withColumn("app_code",
                                                                 parse_prefixed_id("appId"))
    per_user = usage.groupBy("uId").agg(
        F.array_sort(F.collect_set("app_code")).alias("apps"), F.count(F.lit(1)).alias("n"))
    return users.join(per_user, "uId", "left").select(
        "uId", "data_flag", "age_group",
        F.coalesce("apps", F.array(F.lit(0).cast("long"))).alias("usage_appId_list"),
        F.coalesce("n", F.lit(0).cast("long")).alias("usage_len"))


FEATURE_SHAPE_METADATA_SQL = """
WITH el AS (SELECT uId, CASE WHEN trim(appId) = '\\N' THEN 1 ELSE len(string_split(trim(appId), '#')) END AS n,
                   CASE WHEN trim(appId) = '\\N' THEN []
                        ELSE list_transform(string_split(trim(appId), '#'),
                             lambda x: TRY_CAST(regexp_replace(trim(x), '^a', '') AS BIGINT)) END AS codes
            FROM user_app_actived),
apps AS (SELECT unnest(codes) AS a FROM el
         UNION SELECT TRY_CAST(regexp_replace(trim(appId), '^a', '') AS BIGINT) FROM app_info),
pu AS (SELECT uId, count(*) AS rows, count(DISTINCT appId) AS items FROM user_app_usage GROUP BY uId)
SELECT 'installed_list_max_len' AS name, (SELECT max(n) FROM el)::BIGINT AS value
UNION ALL SELECT 'usage_full_max_len', (SELECT max(rows) FROM pu)::BIGINT
UNION ALL SELECT 'usage_items_max_len', (SELECT max(items) FROM pu)::BIGINT
UNION ALL SELECT 'app_id_space', (SELECT count(DISTINCT a) + 1 FROM apps WHERE a IS NOT NULL)::BIGINT
UNION ALL SELECT 'train_rows', (SELECT count(*) FROM age_train)::BIGINT
UNION ALL SELECT 'test_rows', (SELECT count(*) FROM age_test)::BIGINT
"""


def feature_shape_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Longest lists, app id space and rows per split, as (name, value) rows."""
    act = read_table(spark, root, "user_app_actived")
    usage = read_table(spark, root, "user_app_usage")
    per_user = usage.groupBy("uId").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("appId").alias("items"))
    vocab = app_vocabulary(act, read_table(spark, root, "app_info"))
    facts = [
        ("installed_list_max_len", installed_lists(act).agg(F.max("list_len")).scalar()),
        ("usage_full_max_len", per_user.agg(F.max("rows")).scalar()),
        ("usage_items_max_len", per_user.agg(F.max("items")).scalar()),
        ("app_id_space", vocab.agg(F.max("vocab_code") + 1).scalar()),
        ("train_rows", read_table(spark, root, "age_train").agg(F.count(F.lit(1))).scalar()),
        ("test_rows", read_table(spark, root, "age_test").agg(F.count(F.lit(1))).scalar()),
    ]
    one = spark.range(1)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("name"), v.cast("long").alias("value")) for n, v in facts])))
