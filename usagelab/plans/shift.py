"""How far test users differ from labelled users, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.operators.ranking import running_sums
from usagelab.plans.profile import TRAIN_TEST_UNION_SQL, labelled_and_test
from usagelab.sources.tables import BEHAVIOUR_COUNTERS, PROFILE_COLUMNS, SCHEMAS, read_table

TEXT_COLUMNS = [f.name for f in SCHEMAS["user_basic_info"] if isinstance(f.dataType, T.StringType)]


def _shift_sql(column: str) -> str:
    shift = "sum(abs(d)) / 2" if column in TEXT_COLUMNS else "max(abs(upto))"
    return f"""
SELECT '{column}' AS feature,
       (SELECT avg(({column} IS NULL)::INTEGER) FROM users WHERE data_flag = 1) AS train_null_share,
       (SELECT avg(({column} IS NULL)::INTEGER) FROM users WHERE data_flag = 0) AS test_null_share,
       {shift} AS shift
FROM (SELECT d, sum(d) OVER (ORDER BY v) AS upto
      FROM (SELECT {column} AS v, count(*) FILTER (data_flag = 1) / nullif(any_value(a), 0)
                   - count(*) FILTER (data_flag = 0) / nullif(any_value(b), 0) AS d
            FROM users, (SELECT count({column}) FILTER (data_flag = 1) AS a,
                                count({column}) FILTER (data_flag = 0) AS b FROM users)
            WHERE {column} IS NOT NULL GROUP BY v))"""


TRAIN_TEST_SHIFT_SQL = f"""
WITH users AS (SELECT * FROM ({TRAIN_TEST_UNION_SQL}) LEFT JOIN user_basic_info USING (uId)
               LEFT JOIN user_behavior_info USING (uId))
""" + " UNION ALL ".join(map(_shift_sql, PROFILE_COLUMNS + BEHAVIOUR_COUNTERS))


def distribution_shift(users: DataFrame, numbers: list[str], texts: list[str], flag: str = "data_flag") -> DataFrame:
    """Per column: share of nulls in rows with flag 1 and with flag 0, and the distance of their values.

    The distance is the largest gap of the cumulative shares for numbers and
    half the summed gaps for texts.  Rows are first reduced to counts per
    distinct value.  Gaps are kept as whole numbers scaled by both group
    sizes, so they add up to exactly zero over a column, and one running sum
    serves all columns without gathering any of them in one task.
    """
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
             for c in numbers]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
    counts = (users.select(flag, F.inline(F.array(*cells))).groupBy("feature", "number", "text")
              .agg(F.count_if(F.col(flag) == 1).alias("a"), F.count_if(F.col(flag) == 0).alias("b")))
    known = F.coalesce("number", F.length("text")).isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b"),
        F.sum(F.when(known, F.col("a")).otherwise(0)).alias("known_a"),
        F.sum(F.when(known, F.col("b")).otherwise(0)).alias("known_b"))
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "b", "known_a", "known_b")}
    gaps = counts.where(known).join(totals, "feature").select(
        "feature", "number", "text", (whole["a"] * whole["known_b"] - whole["b"] * whole["known_a"]).alias("gap"))
    summed = running_sums(gaps, ["feature", "number", "text"], "gap", "upto").groupBy("feature").agg(
        F.max(F.abs("upto")).cast("double").alias("largest"), F.sum(F.abs("gap")).cast("double").alias("sum"))
    scale = F.col("known_a").cast("double") * F.col("known_b")
    gap = F.when(F.col("feature").isin(texts), F.col("sum") / 2).otherwise(F.col("largest"))
    return totals.join(summed, "feature", "left").select(
        "feature", F.try_divide(F.col("all_a") - F.col("known_a"), "all_a").alias("train_null_share"),
        F.try_divide(F.col("all_b") - F.col("known_b"), "all_b").alias("test_null_share"),
        F.try_divide(gap, scale).alias("shift"))


def train_test_shift(spark: SparkSession, root: str) -> DataFrame:
    """Null shares and distance between labelled and test users for every profile and counter column."""
    users = (labelled_and_test(spark, root).join(read_table(spark, root, "user_basic_info"), "uId", "left")
             .join(read_table(spark, root, "user_behavior_info"), "uId", "left"))
    numbers = [c for c in PROFILE_COLUMNS + BEHAVIOUR_COUNTERS if c not in TEXT_COLUMNS]
    return distribution_shift(users, numbers, TEXT_COLUMNS)
