"""Shared helpers: add columns to a table by a function over Arrow batches, a bounded part at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: What is worked on at once, in bytes of Arrow data. A batch holds up to 10,000 rows, which are far more with long texts.
PART_BYTES = 1 << 20


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most PART_BYTES, or of one row if that is larger; nothing is copied."""
    for batch in batches:
        todo = [batch]
        while todo:
            part = todo.pop()
            if part.num_rows > 1 and part.nbytes > PART_BYTES:
                half = part.num_rows // 2
                todo += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def add_columns(df: DataFrame, inputs: list[str], fields: list[T.StructField],
                prepare: Callable[[], Callable[..., list[pa.Array]]]) -> DataFrame:
    """Keep every column of ``df`` and add ``fields``, computed part by part.

    ``prepare`` runs once per task and returns the function that turns the
    input columns of some rows into the new columns.  A column of ``df`` whose
    name, ignoring case, is that of a new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + fields)
    names = schema.names
    # an input whose name is about to be replaced still has to reach the function
    source = df.select(*kept, *[df[c].alias(f"__in_{i}") for i, c in enumerate(inputs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for part in in_parts(batches):
            columns = part.columns
            added = compute(*columns[len(kept):])
            yield pa.RecordBatch.from_arrays(columns[:len(kept)] + added, names=names)

    return source.mapInArrow(run, schema)
