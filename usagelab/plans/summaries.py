"""Describe numeric columns from small summaries that can be merged.

A summary holds the count, mean, squared deviations, extremes and a quantile
sketch of one column.  The usage log gets one for each day; days that are
stored already aren't read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelab.sources.state import work_dir
from usagelab.sources.stored import committed_versions, input_mark, write_version
from usagelab.sources.tables import BEHAVIOUR_COUNTERS, read_table

PROFILE_NUMBERS = ["gender", "ramCapacity", "ramLeftRation", "romCapacity", "romLeftRation", "fontSize"]
LOG_NUMBERS = ["duration", "times"]
#: Items that a sketch keeps: ranks are within about a third of a percent.
SKETCH_SIZE = 1024
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise_columns(df: DataFrame, columns: list[str], by: str | None = None) -> DataFrame:
    """One mergeable summary per column, and per value of ``by`` if given; null and NaN are left out."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns]))
    long = df.select(*([by] if by else []), cells).where(F.col("x").isNotNull() & ~F.isnan("x"))
    return long.groupBy(*([by] if by else []), "column_name").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("squares"),
        F.min("x").alias("min_value"), F.max("x").alias("max_value"), F.kll_sketch_agg_double("x", F.lit(SKETCH_SIZE)).alias("sketch"))


def merge_summaries(parts: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each of ``columns``: count, mean, sample deviation, extremes and approximate quartiles.

    Squared deviations are moved to the common mean before they are added, so
    no digits are lost.  A column without a value has n = 0 and nulls.
    """
    own = Window.partitionBy("column_name")
    shared = parts.withColumn("whole", F.sum(F.col("n") * F.col("mean")).over(own) / F.sum("n").over(own))
    squares = F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("whole"), 2))
    merged = shared.groupBy("column_name").agg(
        F.sum("n").alias("n"), F.first("whole").alias("mean"), squares.alias("squares"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    found = merged.select("column_name", "n", "mean", F.sqrt(F.try_divide("squares", F.col("n") - 1)).alias("std"), "min_value", "max_value",
                          *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUARTILES.items()])
    names = parts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["n"])


def daily_summaries(spark: SparkSession, usage: DataFrame, store: str, again: list[dt.date] = ()) -> DataFrame:
    """The summaries of every day of the log; those not in ``store`` yet are made and added to it.

    Days in ``again``, for instance those with late rows, are made anew; the newest summary of a day counts.
    """
    def stored() -> DataFrame | None:
        versions = committed_versions(spark, store)
        if not versions:
            return None
        newest = Window.partitionBy("use_date")
        parts = spark.read.option("basePath", store).parquet(*versions)
        return parts.withColumn("_last", F.max("v").over(newest)).where("v = _last").drop("v", "_last")

    known = stored()
    days = usage.select("use_date").distinct()
    if known is not None:
        days = days.join(known.select("use_date").distinct().where(~F.col("use_date").isin(list(again))), "use_date", "left_anti")
    new = [r["use_date"] for r in days.collect()]  # dates only
    if new:
        write_version(summarise_columns(usage.where(F.col("use_date").isin(new)), LOG_NUMBERS, "use_date"), store)
    return stored() if new or known is not None else summarise_columns(usage, LOG_NUMBERS, "use_date")


def numeric_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every numeric column of profiles, counters and the usage log."""
    store = work_dir(spark, f"daily_summaries-{input_mark(root)}")
    parts = daily_summaries(spark, read_table(spark, root, "user_app_usage"), store).drop("use_date")
    parts = parts.unionByName(summarise_columns(read_table(spark, root, "user_basic_info"), PROFILE_NUMBERS))
    parts = parts.unionByName(summarise_columns(read_table(spark, root, "user_behavior_info"), BEHAVIOUR_COUNTERS))
    return merge_summaries(parts, PROFILE_NUMBERS + BEHAVIOUR_COUNTERS + LOG_NUMBERS)
