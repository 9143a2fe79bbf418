"""Usage statistics that follow a growing log.

A stored table remembers which files of the log it covers.  When files
arrive, only the users who occur in them are computed again, from all their
rows; everybody else's rows are carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.operators import aggregates as agg
from usagelab.plans.usage import GROUP_STAT_MEASURES
from usagelab.sources.stored import input_files, latest_version, write_bundle
from usagelab.sources.tables import SCHEMAS


def usage_stats(usage: DataFrame) -> DataFrame:
    """Per user: statistics over the user's apps of mean duration, mean launches and their ratio."""
    return agg.group_stats(agg.pair_means(agg.with_app_code(usage)), "uId", GROUP_STAT_MEASURES)


def refresh_usage_stats(spark: SparkSession, log: str, store: str) -> DataFrame:
    """Bring the statistics stored in ``store`` up to date with the files in the folder ``log``.

    ``recomputed`` tells who was computed again.  Without a new file nobody is.
    If a covered file has changed or is gone, its users are unknown and
    everybody is computed again.
    """
    def read(*paths: str) -> DataFrame:
        return spark.read.schema(SCHEMAS["user_app_usage"]).option("basePath", log).parquet(*paths)

    files, current = input_files(spark, log), latest_version(spark, store)
    covered = spark.read.parquet(f"{current}/files") if current else files.limit(0)
    if not covered.subtract(files).isEmpty():
        covered, current = files.limit(0), None
    arrived = [r["path"] for r in files.subtract(covered).select("path").collect()]  # names of new files only
    if current and not arrived:
        return spark.read.parquet(f"{current}/stats").withColumn("recomputed", F.lit(False))
    if current:
        users = read(*arrived).select("uId").distinct()
        stats = usage_stats(read(log).join(users, "uId", "left_semi")).withColumn("recomputed", F.lit(True))
        kept = spark.read.parquet(f"{current}/stats").join(users, "uId", "left_anti").withColumn("recomputed", F.lit(False))
        stats = stats.unionByName(kept)
    else:
        stats = usage_stats(read(log)).withColumn("recomputed", F.lit(True))
    version = write_bundle(spark, {"stats": stats, "files": files}, {"log": log}, store)
    return spark.read.parquet(f"{version}/stats")
