"""Shards of bounded size by extendible hashing, each written to a folder of its own.

A shard is named by the leading bits of its documents' hashes.  A shard that
is too large is split by one more bit, and no other shard changes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.session import reliable_checkpoint
from usagelab.sources.state import fresh_dir

BITS = 62
#: Bits beyond those of the id's hash tell rows apart that share an id.
ID_BITS = 40


def shard_documents(docs: DataFrame, limit: int = 64 << 20, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Write all rows and columns of ``docs`` into shards of at most ``limit`` bytes of text, and tell where each row is.

    Each shard is a folder ``shard=<name>`` of Parquet files in ``path``, by
    default a new folder under the work folder; if ``docs`` has a column ``shard``, the folders are named ``shard_``.  Returned is what stands
    there: ``key, shard, depth, n_bytes, shard_bytes``.

    ``shard`` is the prefix of ``depth`` bits as a string of 0 and 1, empty if
    one shard holds all; Spark's default partition name stands for it then.  A text longer than ``limit`` has a shard of its own.
    Rows that share an id, or have none, are told apart by further bits, so
    they can be split too.  A null text has no bytes; no rows give no shards.
    """
    folder = "shard"
    while folder in map(str.lower, docs.columns):
        folder += "_"
    spark, path = docs.sparkSession, path or fresh_dir(docs.sparkSession, "shards")
    rows, ids = docs.agg(F.count("*"), F.count_distinct(key)).first()
    whole, number = F.struct(*docs.columns).alias("row"), F.col(key)
    if rows != ids:  # numbered once, so that every later reader sees the same numbers
        docs, number = reliable_checkpoint(docs.select(whole, F.monotonically_increasing_id().alias("number"))), F.col("number")
        whole, key_of, text_of = F.col("row"), F.col("row")[key], F.col("row")[text]
    else:
        key_of, text_of = F.col(key), F.col(text)
    hashed = docs.select(whole, F.coalesce(F.octet_length(text_of), F.lit(0)).cast("long").alias("n_bytes"), (
        F.shiftleft(F.shiftrightunsigned(F.xxhash64(key_of), 64 - ID_BITS), BITS - ID_BITS)
        + F.shiftrightunsigned(F.xxhash64(number, F.lit(1)), 64 - BITS + ID_BITS)).alias("hash"))
    placed = _assign(hashed, _directory(reliable_checkpoint(hashed.select("hash", "n_bytes")), limit))
    # a shard's rows come together, and large ones are dealt to several tasks
    placed.select("row.*", F.col("shard").alias(folder)).hint("rebalance", F.col(folder)).write.partitionBy(folder).parquet(path)
    schema = T.StructType([*placed.schema["row"].dataType, T.StructField(folder, T.StringType())])
    written = spark.read.schema(schema).parquet(path).select(
        key, F.coalesce(folder, F.lit("")).alias("shard"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return written.join(F.broadcast(sizes), "shard").select(key, "shard", F.length("shard").alias("depth"), "n_bytes", "shard_bytes")


def _directory(rows: DataFrame, limit: int) -> DataFrame:
    """``prefix, depth`` of every shard, for rows of ``hash, n_bytes``."""
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, int(math.log2(max(1, total / limit))))  # about as many cells as there will be shards
    left, settled = rows, _shallow_shards(rows, depth, limit)
    depth += 1
    left = left.join(settled.where("not fits").select("prefix"), F.shiftright("hash", BITS - depth + 1) == F.col("prefix")).select("hash", "n_bytes")
    settled = settled.where("fits").drop("fits")
    while True:
        prefix = F.shiftright("hash", BITS - depth)
        sizes = left.groupBy(prefix.alias("prefix")).agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("rows"))
        sizes = reliable_checkpoint(sizes.withColumn("depth", F.lit(depth)))
        fits = (F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | F.lit(depth == BITS)
        settled = settled.union(sizes.where(fits).select("prefix", "depth"))
        large = sizes.where(~fits)
        if large.isEmpty():
            break
        left = left.join(large.select("prefix"), prefix == F.col("prefix")).select("hash", "n_bytes")
        depth += 1
    return settled


def _shallow_shards(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """``prefix, depth, fits``: the shards of up to ``depth`` bits, and the cells of ``depth`` bits that are still too large.

    Sums of the cells give the size of every shorter prefix.  A prefix is a
    shard if it fits and the one before its last bit does not.
    """
    cells = rows.groupBy(F.shiftright("hash", BITS - depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("rows"))
    sizes = reliable_checkpoint(cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
                                .groupBy("depth", F.expr(f"shiftright(cell, {depth} - depth)").alias("prefix"))
                                .agg(((F.sum("n_bytes") <= limit) | (F.sum("rows") == 1)).alias("fits")))
    split = sizes.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("before"))
    shards = sizes.where("fits").withColumn("before", F.shiftright("prefix", 1)).join(split, ["depth", "before"], "left_semi")
    return (shards.select("prefix", "depth", "fits").union(sizes.where("fits and depth = 0").select("prefix", "depth", "fits"))
            .union(sizes.where(f"not fits and depth = {depth}").select("prefix", "depth", "fits")))


def _assign(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``row, shard``: each row's shard, looked up once for each depth that occurs."""
    depths = sorted(r[0] for r in directory.select("depth").distinct().collect())
    tried = rows.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in depths]))) if depths else rows.withColumn("depth", F.lit(0))
    tried = tried.withColumn("prefix", F.expr(f"shiftright(hash, {BITS} - depth)"))
    name = F.when(F.col("depth") > 0, F.expr("lpad(bin(prefix), depth, '0')")).otherwise("")
    # one small row for each shard, so the texts need not be shuffled to find theirs
    return tried.join(F.broadcast(directory), ["depth", "prefix"]).select("row", name.alias("shard"))
