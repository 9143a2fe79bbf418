"""Stored tables that are computed once and reused, never half-visible.

A stored table lives under ``path/`` as immutable versions
(``path/v=<time>-<id>/``).  A version is visible only once Spark's job
commit has written its ``_SUCCESS`` marker, so a stopped run leaves an
invisible, incomplete version behind instead of a partial table.  Readers
take the newest committed version.  Nothing is ever deleted or renamed.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.sources.state import load_manifest, save_manifest


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders under ``path``, oldest first."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(status.getPath().toString())
    return sorted(out)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a finished Spark job has written to ``path``."""
    fs, _, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def latest_version(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version and return its folder."""
    target = f"{path.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def write_sequenced_version(df: DataFrame, path: str, seq: int) -> str:
    """Write ``df`` as version number ``seq`` (later numbers win)."""
    target = f"{path.rstrip('/')}/v={seq:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def version_number(folder: str) -> int:
    """Sequence number of a version folder written by ``write_sequenced_version``."""
    return int(folder.rstrip("/").rsplit("/v=", 1)[1].split("-", 1)[0])


def input_mark(root: str) -> str:
    """A short name for an input folder, so that what is stored for one folder is never read for another."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def stored_table(spark: SparkSession, path: str, compute: Callable[[], DataFrame],
                 reuse: bool = True) -> DataFrame:
    """Read the newest committed version when ``reuse`` is on and one exists;
    otherwise compute, write a new version and read it back."""
    if reuse:
        current = latest_version(spark, path)
        if current is not None:
            return spark.read.parquet(current)
    return spark.read.parquet(write_version(compute(), path))


def write_bundle(spark: SparkSession, tables: dict[str, DataFrame], record: dict, path: str) -> str:
    """Write several tables and a small record as one new version and return its folder.

    The record is its commit marker and is written last, so a version is
    either whole or invisible.
    """
    target = f"{path.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{target}/{name}")
    save_manifest(spark, record, f"{target}/_SUCCESS")
    return target


def bundle_record(spark: SparkSession, version: str) -> dict:
    return load_manifest(spark, f"{version}/_SUCCESS")


def input_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``path, length, modified`` of every data file under ``paths``; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return found.select("path", "length", F.col("modificationTime").alias("modified"))
