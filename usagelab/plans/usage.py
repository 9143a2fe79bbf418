"""Jobs over the daily app-usage log.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
input tables, and returns a lazy DataFrame.  SQL constants beside a job state
the same result in plain SQL over the tables, for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.functions.columns import join_list, parse_number_list, ratio, truncate_to_long
from usagelab.operators import aggregates as agg
from usagelab.operators.sequences import (encode_usage_codes, event_sequences,
                                          first_events_fixed, with_padding_mask)
from usagelab.sources.tables import read_table

RANKED_LIST_LIMIT = 128
EVENT_SEQUENCE_LENGTH = 1000

_APP_CODE_SQL = "TRY_CAST(regexp_replace(trim(appId), '^a', '') AS BIGINT)"

PAIR_MEANS_SQL = f"""
SELECT uId, app_code, mean_duration, mean_times,
       CASE WHEN mean_times = 0 THEN NULL ELSE mean_duration / mean_times END AS ratio
FROM (SELECT uId, {_APP_CODE_SQL} AS app_code,
             avg(duration)::DOUBLE AS mean_duration, avg(times)::DOUBLE AS mean_times
      FROM user_app_usage GROUP BY ALL)
"""


def usage_pairs(spark: SparkSession, root: str) -> DataFrame:
    return agg.pair_means(agg.with_app_code(read_table(spark, root, "user_app_usage")))


def user_app_pair_means(spark: SparkSession, root: str) -> DataFrame:
    """Per user and app: mean daily duration, mean launches and their ratio."""
    return usage_pairs(spark, root).select("uId", "app_code", "mean_duration", "mean_times", "ratio")


USAGE_SUMMARY_SQL = f"""
WITH p AS ({PAIR_MEANS_SQL})
SELECT uId, max(mean_duration) AS max_duration, min(mean_duration) AS min_duration,
       avg(mean_duration) AS mean_duration, max(mean_times) AS max_times,
       min(mean_times) AS min_times, avg(mean_times) AS mean_times,
       count(DISTINCT app_code) AS app_count
FROM p GROUP BY uId
"""


def user_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: max, min and mean of per-app means, and the number of apps used."""
    return agg.entity_summary(usage_pairs(spark, root))


def _stats_sql(prefix: str, col: str) -> str:
    return f"""avg({col}) AS {prefix}_mean, stddev_samp({col}) AS {prefix}_std,
       CASE WHEN count({col}) < 3 THEN NULL WHEN min({col}) = max({col}) THEN 0.0
            ELSE skewness({col}) END AS {prefix}_skew,
       max({col}) AS {prefix}_max, min({col}) AS {prefix}_min"""


GROUP_STATS_SQL = f"""
WITH p AS ({PAIR_MEANS_SQL})
SELECT uId, {_stats_sql('uId_duration', 'mean_duration')},
       {_stats_sql('uId_times', 'mean_times')},
       {_stats_sql('uId_duration_everytimes', 'ratio')}
FROM p GROUP BY uId
"""

GROUP_STAT_MEASURES = {"duration": "mean_duration", "times": "mean_times",
                       "duration_everytimes": "ratio"}


def user_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user: mean, sample std, adjusted skewness, max and min over the user's apps."""
    return agg.group_stats(usage_pairs(spark, root), "uId", GROUP_STAT_MEASURES)


ARG_EXTREMA_SQL = f"""
WITH p AS ({PAIR_MEANS_SQL})
SELECT uId,
  arg_min(app_code, (-mean_duration, app_code)) FILTER (WHERE mean_duration IS NOT NULL) AS max_duration_app,
  arg_min(app_code, (mean_duration, app_code)) FILTER (WHERE mean_duration IS NOT NULL) AS min_duration_app,
  arg_min(app_code, (-mean_times, app_code)) FILTER (WHERE mean_times IS NOT NULL) AS max_times_app,
  arg_min(app_code, (mean_times, app_code)) FILTER (WHERE mean_times IS NOT NULL) AS min_times_app
FROM p GROUP BY uId
"""


def user_usage_arg_extrema(spark: SparkSession, root: str) -> DataFrame:
    """Per user: the app with the largest and smallest mean duration and mean launches."""
    return agg.entity_arg_extrema(usage_pairs(spark, root))


ITEM_ALIGNED_LISTS_SQL = f"""
WITH p AS ({PAIR_MEANS_SQL})
SELECT uId, list(app_code ORDER BY app_code) AS usage_appId_list,
       list(mean_duration ORDER BY app_code) AS usage_duration_list,
       list(mean_times ORDER BY app_code) AS usage_times_list
FROM p GROUP BY uId
"""


def item_aligned_lists(pairs: DataFrame) -> DataFrame:
    lists = agg.aligned_lists_agg("app_code", ["mean_duration", "mean_times"])
    return pairs.groupBy("uId").agg(lists.alias("_l")).select(
        "uId",
        F.transform("_l", lambda s: s["app_code"]).alias("usage_appId_list"),
        F.transform("_l", lambda s: s["mean_duration"]).alias("usage_duration_list"),
        F.transform("_l", lambda s: s["mean_times"]).alias("usage_times_list"))


def user_item_aligned_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per user: distinct app numbers ascending with aligned per-app means."""
    return item_aligned_lists(usage_pairs(spark, root))


RANKED_APP_LISTS_SQL = f"""
WITH p AS ({PAIR_MEANS_SQL})
SELECT uId,
  list(app_code ORDER BY mean_duration IS NULL, mean_duration DESC, app_code)[1:{RANKED_LIST_LIMIT}]
    AS usage_appId_duration_list,
  list(app_code ORDER BY mean_times IS NULL, mean_times DESC, app_code)[1:{RANKED_LIST_LIMIT}]
    AS usage_appId_times_list,
  list(app_code ORDER BY ratio IS NULL, ratio DESC, app_code)[1:{RANKED_LIST_LIMIT}]
    AS usage_appId_mean_dura_list
FROM p GROUP BY uId
"""


def ranked_lists(pairs: DataFrame, limit: int | None = RANKED_LIST_LIMIT) -> DataFrame:
    return pairs.groupBy("uId").agg(
        agg.ranked_list_agg("app_code", "mean_duration", limit).alias("usage_appId_duration_list"),
        agg.ranked_list_agg("app_code", "mean_times", limit).alias("usage_appId_times_list"),
        agg.ranked_list_agg("app_code", "ratio", limit).alias("usage_appId_mean_dura_list"))


def ranked_app_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per user: top apps by mean duration, mean launches and duration per launch."""
    return ranked_lists(usage_pairs(spark, root))


_CODES_SQL = f"""
WITH u AS (SELECT *, {_APP_CODE_SQL} AS app_code FROM user_app_usage),
ca AS (SELECT app_code, dense_rank() OVER (ORDER BY app_code) AS c
       FROM (SELECT DISTINCT app_code FROM u WHERE app_code IS NOT NULL)),
cd AS (SELECT duration, dense_rank() OVER (ORDER BY duration) AS c
       FROM (SELECT DISTINCT duration FROM u WHERE duration IS NOT NULL)),
ct AS (SELECT times, dense_rank() OVER (ORDER BY times) AS c
       FROM (SELECT DISTINCT times FROM u WHERE times IS NOT NULL)),
coded AS (
  SELECT u.uId, u.use_date,
         coalesce(ca.c, (SELECT count(*) FROM ca) + 1) AS a,
         coalesce(cd.c, (SELECT count(*) FROM cd) + 1) AS d,
         coalesce(ct.c, (SELECT count(*) FROM ct) + 1) AS t
  FROM u LEFT JOIN ca USING (app_code) LEFT JOIN cd USING (duration) LEFT JOIN ct USING (times))
"""

EVENT_SEQUENCES_SQL = _CODES_SQL + """
SELECT uId, list(a ORDER BY use_date, a, d, t) AS usage_appId_full_list,
       list(d ORDER BY use_date, a, d, t) AS usage_duration_full_list,
       list(t ORDER BY use_date, a, d, t) AS usage_time_full_list,
       count(*) AS usage_len
FROM coded GROUP BY uId
"""


def user_event_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per user: aligned app, duration and launch codes for every row in date order."""
    return event_sequences(encode_usage_codes(read_table(spark, root, "user_app_usage")))


EVENT_SEQUENCE_FIXED_SQL = _CODES_SQL + f"""
, s AS (SELECT uId, list(a ORDER BY use_date, a, d, t) AS l FROM coded GROUP BY uId)
SELECT uId,
  CASE WHEN len(l) >= {EVENT_SEQUENCE_LENGTH} THEN l[1:{EVENT_SEQUENCE_LENGTH}]
       ELSE list_concat(l, list_transform(range({EVENT_SEQUENCE_LENGTH} - len(l)), lambda x: 0::BIGINT))
  END AS seq_fixed,
  least(len(l), {EVENT_SEQUENCE_LENGTH})::INTEGER AS true_len
FROM s
"""


def event_sequence_fixed_length(spark: SparkSession, root: str) -> DataFrame:
    """Each user's event app-code sequence cut or zero-padded to exactly 1000."""
    coded = encode_usage_codes(read_table(spark, root, "user_app_usage"))
    return first_events_fixed(coded, EVENT_SEQUENCE_LENGTH)


EVENT_PADDING_MASK_SQL = f"""
WITH f AS ({EVENT_SEQUENCE_FIXED_SQL})
SELECT uId, list_transform(seq_fixed, lambda x: CASE WHEN x = 0 THEN 1.0 ELSE 0.0 END::FLOAT) AS mask
FROM f
"""


def event_padding_mask(spark: SparkSession, root: str) -> DataFrame:
    """1.0 at padding positions of the fixed-length event sequences, else 0.0."""
    return with_padding_mask(event_sequence_fixed_length(spark, root))


FIRST_USAGE_ROW_SQL = """
SELECT uId, appId, duration, times, use_date FROM (
  SELECT *, row_number() OVER (PARTITION BY uId ORDER BY use_date, appId NULLS LAST,
                               duration NULLS LAST, times NULLS LAST) AS rn
  FROM user_app_usage) WHERE rn = 1
"""


def first_usage_row_per_user(spark: SparkSession, root: str) -> DataFrame:
    """One usage row per user: the earliest by date, ties by app, duration, launches."""
    usage = read_table(spark, root, "user_app_usage")
    order = [F.col("use_date").isNull(), F.col("use_date"), *agg.nulls_last("appId"),
             *agg.nulls_last("duration"), *agg.nulls_last("times")]
    return agg.first_per_key(usage, "uId", order).select(
        "uId", "appId", "duration", "times", "use_date")


DURATION_PER_USE_SQL = """
SELECT uId, appId, duration, times, use_date,
       CASE WHEN times = 0 THEN NULL ELSE duration::DOUBLE / times END AS duration_everytimes,
       trunc(CASE WHEN times = 0 THEN NULL ELSE duration::DOUBLE / times END)::BIGINT
         AS duration_everytimes_encode
FROM user_app_usage
"""


def duration_per_use(spark: SparkSession, root: str) -> DataFrame:
    """Per usage row: duration per launch and its truncated integer."""
    usage = read_table(spark, root, "user_app_usage")
    r = ratio("duration", "times")
    return usage.withColumn("duration_everytimes", r) \
        .withColumn("duration_everytimes_encode", truncate_to_long("duration_everytimes"))


def list_text_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Render aligned per-app mean lists as '#'-joined text and parse them back."""
    lists = user_item_aligned_lists(spark, root)
    return lists.select(
        "uId",
        join_list("usage_duration_list").alias("usage_duration_text"),
        parse_number_list(join_list("usage_duration_list")).alias("usage_duration_parsed"),
        join_list("usage_times_list").alias("usage_times_text"),
        parse_number_list(join_list("usage_times_list")).alias("usage_times_parsed"))


AGE_GROUP_COUNTS_SQL = """
SELECT age_group, count(*) AS users, count(*) / (SELECT count(*) FROM age_train) AS share
FROM age_train GROUP BY age_group
"""


def age_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Class balance: users and share per age group."""
    return agg.value_counts(read_table(spark, root, "age_train"), "age_group") \
        .select("age_group", "users", "share")


RANKED_BY_DAY_SQL = f"""
SELECT uId, coalesce(list(app_code ORDER BY days DESC, app_code) FILTER (app_code IS NOT NULL), []) AS usage_appId_days_list,
       coalesce(list(days ORDER BY days DESC, app_code) FILTER (app_code IS NOT NULL), []) AS usage_days_list
FROM (SELECT uId, {_APP_CODE_SQL} AS app_code, count(DISTINCT use_date) AS days FROM user_app_usage GROUP BY ALL)
GROUP BY uId
"""


def user_usage_ranked_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per user: all apps by the number of days on which they were used, and those numbers.

    Ids that hold no app number are left out of the lists.
    """
    days = (agg.with_app_code(read_table(spark, root, "user_app_usage")).groupBy("uId", "app_code")
            .agg(F.count_distinct("use_date").alias("days")))
    entry = F.struct((-F.col("days")).alias("order"), "app_code", "days")
    ranked = days.groupBy("uId").agg(
        F.array_sort(F.collect_list(F.when(F.col("app_code").isNotNull(), entry))).alias("apps"))
    return ranked.select("uId", F.col("apps.app_code").alias("usage_appId_days_list"), F.col("apps.days").alias("usage_days_list"))
