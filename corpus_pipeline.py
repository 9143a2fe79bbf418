"""From raw documents to training sequences: five stages, each a full table.

    python -c "import corpus_pipeline as p; from usagelab.session import get_session; p.run(get_session(), '<folder>')"
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelab.llm import language, lines, packing, repeats, simhash
from usagelab.llm.queries import table, tokenizer_file
from usagelab.session import reliable_checkpoint


#: The columns that stages read; others may have any name.
READ = ("doc_id", "text", "lang")


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with every column that no stage reads under a name that no operator uses, and the names by column."""
    names = {c: c if c in READ else f"__own_{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[F.col(c).alias(name) for c, name in names.items()]), names


def restore(found: DataFrame, names: dict[str, str], **new: Column) -> DataFrame:
    """The columns of the documents, with ``new`` ones in place of theirs."""
    return found.select(*[new.get(c, F.col(name)).alias(c) for c, name in names.items()])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in missing languages from the text, and drop null texts and texts without a letter, which have none.

    If no document has a language to learn from, missing ones stay missing.
    """
    own, names = set_aside(docs)
    found = language.identify_language(own.where(F.col("text").rlike(r"\p{L}")), language.fit_languages(own))
    return restore(found, names, lang=F.coalesce("lang", F.nullif("lang_pred", F.lit(language.UNDETERMINED))))


def with_text(cut: DataFrame, text: str, names: dict[str, str]) -> DataFrame:
    """The documents with their new text and its length; one of which nothing is left goes."""
    left = cut.where((F.col("n_removed") == 0) | F.col(text).rlike(r"\S"))
    return restore(left, names, text=F.col(text), n_chars=F.char_length(text).cast("long"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document, or the same one, already had."""
    own, names = set_aside(docs)
    return with_text(lines.remove_repeated_lines(own), "text", names)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occurred before."""
    own, names = set_aside(docs)
    return with_text(repeats.remove_repeats(own, as_text=True), "kept", names)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 4096, each of one language, so that training can weigh languages."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), by="lang")


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
