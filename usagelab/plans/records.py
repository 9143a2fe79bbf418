"""Export the training dataset as training records and scan them back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagelab.plans.pipelines import training_dataset_from
from usagelab.sources.records import read_records, write_records

NOT_EXPORTED = ["split", "shard", "data_flag", "age_group"]


def record_schema(df: DataFrame) -> T.StructType:
    """Exported types: codes as long, numerics and the label as float, lists of long."""
    fields = []
    for f in df.schema.fields:
        if f.name in NOT_EXPORTED:
            continue
        if isinstance(f.dataType, T.ArrayType):
            t = T.ArrayType(T.LongType())
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)) or f.name == "label":
            t = T.FloatType()
        else:
            t = T.LongType()
        fields.append(T.StructField(f.name, t, True))
    return T.StructType(fields)


def export_records(dataset: DataFrame, out: str) -> T.StructType:
    """Write the records of all splits and shards in one pass; returns their schema."""
    schema = record_schema(dataset)
    write_records(dataset, out, schema, ["split", "shard"])
    return schema


def training_record_export(spark: SparkSession, root: str) -> DataFrame:
    """Build the training dataset, export it as records, and return the records read back."""
    dataset, out = training_dataset_from(spark, root)
    schema = export_records(dataset, os.path.join(out, "records"))
    return read_records(spark, os.path.join(out, "records"), schema)


def training_record_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan exported records with a reader schema that also asks for a field no
    record carries; it comes back with its default (an empty list)."""
    dataset, out = training_dataset_from(spark, root)
    schema = export_records(dataset, os.path.join(out, "records"))
    wanted = T.StructType(schema.fields + [T.StructField("usage_use_date_list", T.ArrayType(T.LongType()))])
    return read_records(spark, os.path.join(out, "records"), wanted)
