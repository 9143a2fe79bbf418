"""Saving and loading fitted state: lookup tables as Parquet plus a JSON manifest.

Both go through Spark's writers, so the same code works on local disk,
HDFS or an object store.  Manifests are tiny (one JSON document).
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from usagelab.session import CHECKPOINT_CONF, ensure_checkpoint_dir

WORK_CONF = "usagelab.work.dir"


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for tables a job keeps between runs.

    ``usagelab.work.dir`` names it; otherwise a sub-folder of the shared
    checkpoint folder is used, so the location is on cluster storage.
    """
    base = spark.conf.get(WORK_CONF, None)
    if not base:
        ensure_checkpoint_dir(spark)
        base = os.path.join(spark.conf.get(CHECKPOINT_CONF), "usagelab-work")
    return os.path.join(base, name)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the work folder (for one run's outputs)."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_file(spark: SparkSession, data: bytes, path: str) -> None:
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def save_manifest(spark: SparkSession, meta: dict, path: str) -> None:
    """Write a small JSON document through the Hadoop file system (no Spark job)."""
    write_file(spark, json.dumps(meta, sort_keys=True).encode("utf-8"), path)


def load_manifest(spark: SparkSession, path: str) -> dict:
    fs, p = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def save_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
