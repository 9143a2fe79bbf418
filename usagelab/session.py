"""Session construction and lineage cutting.

A reliable checkpoint goes to the shared folder named by
``spark.checkpoint.dir``.  The setting is read from the session; a private
folder is only created when the session runs in local mode and leaves the
setting unset (tests, laptops).  On a cluster an unset setting is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "usagelab") -> SparkSession:
    """Build (or reuse) a session with adaptive execution and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # streaming state (per-key totals, seen (app, day, user) triples) lives
        # in RocksDB on local disk with incremental checkpoints, not in the heap
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
        configured = tempfile.mkdtemp(prefix="usagelab-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _has_null_type(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.NullType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_null_type(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_null_type(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_null_type(dtype.keyType) or _has_null_type(dtype.valueType)
    return False


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two branches of a plan must see exactly the same rows (for
    example range-partitioned ranks, whose bounds come from sampling) or where
    an expensive table is read more than once.  The rows are written once as a
    Parquet table in a new folder under ``spark.checkpoint.dir`` and read
    back, so later readers get column pruning and filter pushdown and a lost
    executor never forces the upstream plan to run again.  Columns of the null
    type, which Parquet cannot hold, fall back to Spark's own checkpoint.
    """
    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark)
    if _has_null_type(df.schema):
        return df.checkpoint(eager=True)
    path = os.path.join(folder, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
