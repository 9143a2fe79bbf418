"""Load the user tables from headerless CSV files and write the joined users as CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.plans.profile import USER_TABLES, attach_user_tables
from usagelab.sources.tables import SCHEMAS, read_csv, write_csv


def load_csv_users(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Join the tables in ``folder`` (one CSV file or folder per table) per user.

    ``out`` receives ``train`` and ``test`` users as CSV with a header, and
    under ``rejected`` the lines of each table that don't fit its schema.
    """
    tables = {}
    for name in ["age_train", "age_test", *USER_TABLES]:
        tables[name], rejected = read_csv(spark, os.path.join(folder, f"{name}.csv"), SCHEMAS[name])
        rejected.write.parquet(os.path.join(out, "rejected", name))
    users = (tables["age_train"].withColumn("data_flag", F.lit(1))
             .unionByName(tables["age_test"].withColumn("data_flag", F.lit(0)), allowMissingColumns=True))
    joined = attach_user_tables(users, *[tables[t] for t in USER_TABLES])
    for flag, name in ((1, "train"), (0, "test")):
        write_csv(joined.where(F.col("data_flag") == flag), os.path.join(out, name), mode="errorifexists")
    return joined
