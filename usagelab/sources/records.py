"""Training records: one typed row per example, stored as Parquet.

Codes are long, numbers and the label float, sequences lists of long.  A
reader names the fields it wants; a field that the files lack, or that is
null, comes back as its default, so older exports stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL = "label"


def default_of(field: T.StructField) -> Column:
    """The value of a missing field: 1 for the label, 0.1 for numbers, 0 for codes, an empty list for sequences."""
    if isinstance(field.dataType, T.ArrayType):
        value = F.array()
    elif field.name == LABEL:
        value = F.lit(1)
    else:
        value = F.lit(0.1 if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else 0)
    return value.cast(field.dataType)


def write_records(df: DataFrame, path: str, schema: T.StructType, folders: list[str]) -> None:
    """Write the fields of ``schema``, one folder per value of the ``folders`` columns."""
    (df.select(*folders, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
     .write.mode("errorifexists").partitionBy(*folders).parquet(path))


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the fields of ``schema``; nulls inside lists stay where they are."""
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*[F.coalesce(f.name, default_of(f)).alias(f.name) for f in schema])
