"""How common each user's behaviour counters are, learned on labelled users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.sources.state import fresh_dir, load_table, save_table
from usagelab.sources.tables import BEHAVIOUR_COUNTERS, read_table

BIN_WIDTH = 10
OTHER_BIN = -1


def _score_sql(c: str) -> str:
    def bin_of(x: str) -> str:
        b = f"floor((coalesce({x}, -1) - lo) / {BIN_WIDTH})"
        return f"CASE WHEN {b} BETWEEN 0 AND ceil((hi - lo) / {BIN_WIDTH}) - 2 THEN {b} ELSE {OTHER_BIN} END"
    return f"""
f_{c} AS (SELECT min({c}) AS lo, max({c}) AS hi, count(DISTINCT {c}) AS d FROM fit),
s_{c} AS (SELECT {bin_of(c)} AS bin, ln(count(*) + 1 / nullif(any_value(d), 0)) AS s FROM fit, f_{c} GROUP BY 1),
t_{c} AS (SELECT bin, (s - min(s) OVER ()) / nullif(max(s) OVER () - min(s) OVER (), 0) AS score FROM s_{c}),
a_{c} AS (SELECT {c} AS v, any_value(score) AS {c}_cnt FROM (SELECT DISTINCT {c} FROM user_behavior_info), f_{c}
          LEFT JOIN t_{c} ON bin = {bin_of(c)} GROUP BY 1)"""


COUNTER_FREQUENCY_SQL = (
    "WITH fit AS (SELECT * FROM user_behavior_info WHERE uId IN (SELECT uId FROM age_train))," + ",".join(map(_score_sql, BEHAVIOUR_COUNTERS))
    + f" SELECT uId, {', '.join(c + '_cnt' for c in BEHAVIOUR_COUNTERS)} FROM user_behavior_info u "
    + " ".join(f"LEFT JOIN a_{c} ON a_{c}.v IS NOT DISTINCT FROM u.{c}" for c in BEHAVIOUR_COUNTERS)
    + " WHERE uId IN (SELECT uId FROM age_train UNION ALL SELECT uId FROM age_test)")


def _bin(x: Column, lo: Column, hi: Column) -> Column:
    b = F.floor((F.coalesce(x, F.lit(-1.0)) - lo) / BIN_WIDTH)
    return F.when((b >= 0) & (b <= F.ceil((hi - lo) / BIN_WIDTH) - 2), b).otherwise(F.lit(OTHER_BIN)).cast("long")


def fit_counter_scores(fit: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and bin: how common the bin is, from 0 (rarest) to 1, on a log scale.

    Bins have a fixed width from the column's minimum; nulls, the maximum and
    all else outside share one bin.  Returns ``(counter, lo, hi, bin, score)``.
    The score is null if all bins are equally common.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).cast("double").alias("x")) for c in columns])
    values = fit.select(F.inline(cells)).groupBy("counter", "x").agg(F.count(F.lit(1)).alias("n"))
    bounds = values.groupBy("counter").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("d"))
    bins = (values.join(bounds, "counter").groupBy("counter", "lo", "hi", "d", _bin(F.col("x"), F.col("lo"), F.col("hi")).alias("bin"))
            .agg(F.sum("n").alias("n")).withColumn("s", F.log(F.col("n") + F.try_divide(F.lit(1), "d"))))
    ends = bins.groupBy("counter").agg(F.min("s").alias("least"), F.max("s").alias("most"))
    return bins.join(ends, "counter").select(
        "counter", "lo", "hi", "bin", F.try_divide(F.col("s") - F.col("least"), F.col("most") - F.col("least")).alias("score"))


def apply_counter_scores(df: DataFrame, scores: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``{column}_cnt``, the fitted score of each value's bin; null for bins without fitted rows."""
    bounds = {r["counter"]: r for r in scores.select("counter", "lo", "hi").distinct().collect()}  # one row per column
    for c in columns:
        lo, hi = (F.lit(bounds[c][k] if c in bounds else None).cast("double") for k in ("lo", "hi"))
        found = scores.where(F.col("counter") == c).select(F.col("bin").alias("_bin"), F.col("score").alias(f"{c}_cnt"))
        df = df.join(found, _bin(F.col(c), lo, hi) == F.col("_bin"), "left").drop("_bin")
    return df


def counter_frequency_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit scores on labelled users, save them, and apply the saved ones to labelled and test users."""
    counters = read_table(spark, root, "user_behavior_info")
    train, test = (read_table(spark, root, t).select("uId") for t in ("age_train", "age_test"))
    out = out or fresh_dir(spark, "counter_scores")
    save_table(fit_counter_scores(counters.join(train, "uId", "left_semi"), BEHAVIOUR_COUNTERS), out)
    users = counters.join(train.union(test), "uId", "left_semi")
    return apply_counter_scores(users, load_table(spark, out), BEHAVIOUR_COUNTERS).select("uId", *[f"{c}_cnt" for c in BEHAVIOUR_COUNTERS])
