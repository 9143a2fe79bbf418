"""The language-model data operators applied to the stored tables.

Each function takes a session and the folder of the tables and returns the
result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.llm import bpe, filter_audit, inner_product, language, lines, nearest, packing, repeats, sharding, simhash, toxicity, word_matrix


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """A stable split of the documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned on three quarters of the labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(id_remainder(4) != 2))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences, learned on four fifths of the labels."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(id_remainder(5) != 0))
    return toxicity.score_toxicity(docs, model).select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted", "offending")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.Vocabulary(tokenizer_file("byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs, vocabulary, bpe.publish_lexicon(docs, vocabulary))
    coded = bpe.decode_ids(encoded.drop("text"), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_rank_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document by a rank file, decode the ids again, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = word_matrix.encode_by_rank(table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    coded = word_matrix.decode_by_rank(encoded.drop("text"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order, and how many good and toxic documents go."""
    docs = table(spark, sf_dir, "documents").select("doc_id", F.col("lang").alias("part"), "text")
    labels = table(spark, sf_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return filter_audit.audit_filters(filter_audit.failed_filters(docs).join(labels, "doc_id", "left"), ["good", "toxic"])


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut into pieces of sequences of 4096 tokens, with a checksum of each piece."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _vector_queries(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return vectors.where(F.col("vec_id") % 50 == 0), vectors


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors of largest cosine for every fiftieth vector."""
    return nearest.nearest_by_cosine(*_vector_queries(spark, sf_dir))


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors of largest integer inner product for every fiftieth vector."""
    return inner_product.largest_inner_products(*_vector_queries(spark, sf_dir))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MB of text in a shard."""
    return sharding.shard_documents(table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    cut = repeats.remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text of every document without lines that occurred before, and how many those were."""
    return lines.remove_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
