"""Pack tokenized documents into fixed-length training sequences.

The documents' tokens are thought of as one long row that is cut every
``length`` tokens.  A first pass tokenizes each partition and notes where each
document starts within it; a prefix sum over the partitions' totals turns that
into global positions, so documents are neither shuffled nor sorted.  Documents of
different kinds, such as languages, can be kept in sequences of their own.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.llm.batches import in_parts
from usagelab.llm.bpe import Vocabulary, cut_at, forget_others, latin_pattern
from usagelab.session import reliable_checkpoint

WORDS_KEPT = 300_000
#: Words of Latin letters, digits and signs, which normalization only puts in lower case; "|" may begin a special token.
PLAIN = re.compile("[!-{}~\u00a1-\u024f]+")


class WordEncoder:
    """Token ids of single words, for a tokenizer that lower-cases and drops white space.

    Plain words are split by the tokenizer's own pattern and merged by rank,
    which takes a fraction of the library's time; the library encodes the rest.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = Vocabulary(tokenizer)  # only what is needed from it stays in memory
        self.merger, self.ids_of = vocabulary.merger
        self.pattern = latin_pattern(vocabulary.data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.line_end = vocabulary.token_bytes.index(b"\n")

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        plain = [w for w in words if PLAIN.fullmatch(w)]
        marked = self.pattern.sub("\\g<0>\0", "\n".join([*plain, ""]).lower())
        ids = dict(zip(plain, cut_at(self.ids_of[self.merger.encode_to_numpy(marked)].astype("<u4"), self.line_end)))
        others = [w for w in words if w not in ids]
        coded = self.library.encode_batch_fast(others, add_special_tokens=False)
        return ids | {w: np.array(c.ids, "<u4").tobytes() for w, c in zip(others, coded)}


def tokenize_partitions(docs: DataFrame, tokenizer: str, end_id: int, by: str | None = None) -> DataFrame:
    """Token ids per document and the document's place within its partition, among those of its ``kind`` (its value of ``by``).

    ``tokenizer`` is the text of a tokenizer file that lower-cases texts and
    takes all white space as one separator, so a text can be encoded word by word; each
    word is encoded once and then looked up.  ``tokens`` holds the ids as
    little-endian unsigned 32-bit integers, ``end_id`` last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        end = np.uint32(end_id).tobytes()
        known: dict[str, bytes] = {}
        part, places = TaskContext.get().partitionId(), Counter()

        def encode(texts: list[str]) -> list[bytes]:
            words = [t.replace("\n", " ").split(" ") for t in texts]
            wanted = set().union(*words)
            new = list(wanted - known.keys())
            if len(known) + len(new) > WORDS_KEPT:
                forget_others(known, wanted)
            for start in range(0, len(new), 10_000):
                known.update(encoder.encode(new[start:start + 10_000]))
            return [b"".join(map(known.__getitem__, w)) + end for w in words]

        for batch in in_parts(batches):
            tokens = encode([t or "" for t in batch.column(1).to_pylist()])
            counts = np.array([len(t) // 4 for t in tokens], np.int64)
            starts = np.empty(len(counts), np.int64)
            kinds = batch.column(2).dictionary_encode("encode")
            of = kinds.indices.to_numpy()
            for k, kind in enumerate(kinds.dictionary.to_pylist()):
                own = np.flatnonzero(of == k)
                starts[own] = places[kind] + np.cumsum(counts[own]) - counts[own]
                places[kind] += int(counts[own].sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.binary()), pa.array(counts), pa.array(starts),
                 pa.array(np.full(len(tokens), part, np.int32)), batch.column(2)], names=["doc_id", "tokens", "doc_tokens", "place", "part", "kind"])

    kind = F.col(by) if by else F.lit(None).cast("string")
    read = docs.select("doc_id", "text", kind.alias("kind"))
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("tokens", T.BinaryType()),
                           T.StructField("doc_tokens", T.LongType()), T.StructField("place", T.LongType()), T.StructField("part", T.IntegerType()),
                           T.StructField("kind", read.schema["kind"].dataType)])
    return read.mapInArrow(run, schema)


def first_places(placed: DataFrame, length: int) -> DataFrame:
    """Where the documents of each ``of_part`` and ``of_kind`` begin; every kind begins with a new sequence."""
    own = Window.partitionBy("kind")
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("kind", "part").agg(F.sum("doc_tokens").alias("total"))  # few rows for each partition
    within = totals.select("kind", "part", F.sum("total").over(before).alias("within"), F.sum("total").over(own).alias("all"))
    room = F.expr(f"(all + {length - 1}) div {length} * {length}")
    so_far = F.sum(F.when(F.col("within").isNull(), room).otherwise(0)).over(Window.orderBy("kind", "part").rowsBetween(Window.unboundedPreceding, 0))
    return within.select(F.col("part").alias("of_part"), F.col("kind").alias("of_kind"), (so_far - room + F.coalesce("within", F.lit(0))).alias("base"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 4096, by: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, tokens, doc_tokens, sequence_id, offset``.

    Every sequence but the last is full, so only the last one needs padding.
    With ``by``, that holds for each value of that column: a sequence has
    documents of one value only, and the column is returned as well.
    ``start`` counts the document's tokens before the piece, ``offset`` those
    of the sequence.  A null or empty text is packed as ``end_id`` alone;
    repeated rows are packed as often as they occur; no rows give no pieces.
    """
    placed = reliable_checkpoint(tokenize_partitions(docs, tokenizer, end_id, by))
    first = F.col("base") + F.col("place")
    same = (F.col("part") == F.col("of_part")) & F.col("kind").eqNullSafe(F.col("of_kind"))
    pieces = (placed.join(F.broadcast(first_places(placed, length)), same).withColumn("first", first)
              .withColumn("sequence_id", F.explode(F.sequence(
                  F.expr(f"first div {length}"), F.expr(f"(first + doc_tokens - 1) div {length}")))))
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    size = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length) - begin
    start = begin - F.col("first")
    return pieces.select("doc_id", start.alias("start"), size.alias("length"),
                         F.substring("tokens", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("tokens"),
                         "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"),
                         *([F.col("kind").alias(by)] if by else []))
