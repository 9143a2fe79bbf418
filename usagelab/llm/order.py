"""A key that names and orders documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelab.session import reliable_checkpoint


def with_order_key(docs: DataFrame, key: str = "__key") -> DataFrame:
    """Add a key that is unique and ascends with ``doc_id``.

    That is ``doc_id`` itself where ids are integers, all there and all
    different.  Otherwise rows are numbered by id, those without one first,
    and by text within one id.
    """
    if dict(docs.dtypes)["doc_id"] in ("bigint", "int"):
        rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if rows == ids:
            return docs.withColumn(key, F.col("doc_id").cast("long"))
    # written once, so that every later reader sees the same numbers
    return reliable_checkpoint(docs.orderBy("doc_id", "text").withColumn(key, F.monotonically_increasing_id()))
