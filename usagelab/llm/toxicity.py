"""Toxicity by multiple-instance learning.

Labels exist for documents only.  Each sentence gets a probability from its
words and their beginnings, which inflected and compound words share, and a
document is toxic if at least one sentence is: the sentence probabilities are
combined by noisy-or, and the word weights are learned through that
combination.  The same sentence scores then point at the offending sentences.
Sentences without evidence count for nothing, so length alone makes no text toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.llm.batches import add_columns
from usagelab.session import reliable_checkpoint

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 7)
WORDS_KEPT = 200_000
#: A sentence of lower probability than this adds nothing to its document's.
LEAST_EVIDENCE = 0.2
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def word_features(word: str) -> set[str]:
    """A word and its beginnings, which end in a star."""
    return {word, *(word[:n] + "*" for n in PREFIXES if n < len(word))}


class SentenceReader:
    """Finds the known features of each sentence; remembers those of the words met last."""

    def __init__(self, vocabulary: set[str]):
        self.vocabulary, self.known = vocabulary, {}

    def features(self, sentence: str) -> set[str]:
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        words, known = WORD.findall(sentence.lower()), self.known
        for word in words:
            if word not in known:
                known[word] = tuple(self.vocabulary & word_features(word))
        return {f for word in words for f in known[word]}


def fit_noisy_or(sentences: list[tuple[int, list[int], int]], labels: np.ndarray, words: list[str],
                 steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Maximise the likelihood of document labels under noisy-or of sentence probabilities.

    ``sentences`` holds ``document, places in words, repeats`` of those in which a known word occurs.
    """
    if not sentences:
        return ToxicityModel({}, -20.0)
    doc_of, times = np.array([s[0] for s in sentences]), np.array([s[2] for s in sentences], float)
    word_of = np.concatenate([s[1] for s in sentences]).astype(int)
    row_of = np.repeat(np.arange(len(sentences)), [len(s[1]) for s in sentences])
    params = np.zeros(len(words) + 1)
    params[-1] = -5.0
    mean, square = np.zeros_like(params), np.zeros_like(params)
    toxic = labels[doc_of] == 1
    for step in range(1, steps + 1):
        z = params[-1] + np.bincount(row_of, params[word_of], len(doc_of))
        total = np.maximum(np.bincount(doc_of, times * np.logaddexp(0, z), len(labels)), 1e-12)  # -log P(no toxic sentence)
        slope = times * np.where(toxic, -1 / np.expm1(np.minimum(total, 500))[doc_of], 1.0) / (1 + np.exp(-z))
        grad = np.append(np.bincount(word_of, slope[row_of], len(words)), slope.sum()) / len(labels)
        grad[:-1] += decay * params[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2  # Adam
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel({w: float(v) for w, v in zip(words, params) if abs(v) > 1e-3}, float(params[-1]))


def telling_words(sample: DataFrame, min_docs: int, max_words: int) -> list[str]:
    """Words and beginnings in at least ``min_docs`` texts, those whose presence differs most between the two labels."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                seen[label].update({f for w in set(WORD.findall(text.lower())) for f in word_features(w)})
        words = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([n[w] for w in words], pa.int64()) for n in seen)], names=["word", "calm", "toxic"])

    toxic, rows = sample.agg(F.sum("label"), F.count("*")).first()
    counts = sample.select("text", "label").mapInArrow(count, "word string, calm long, toxic long").groupBy("word").agg(F.sum("calm").alias("calm"), F.sum("toxic").alias("toxic"))
    gap = F.abs(F.col("toxic") / max(1, toxic or 0) - F.col("calm") / max(1, rows - (toxic or 0))) / F.sqrt((F.col("calm") + F.col("toxic") + 1) / max(1, rows))
    return [r["word"] for r in counts.where(F.col("calm") + F.col("toxic") >= min_docs).orderBy(F.desc(gap), "word").limit(max_words).collect()]


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label`` of the documents with the smallest hashes, the same ones however the tables are partitioned."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("draw"))
    share = min(1.0, (max_rows + 8 * math.sqrt(max_rows)) / max(1, usable.count()))  # a few more than needed, so that the cut is by hash alone
    sample = usable.where(F.pmod("draw", F.lit(1 << 30)) <= int(share * (1 << 30)))
    sample = sample.orderBy(F.pmod("draw", F.lit(1 << 30)), "doc_id", "label").limit(max_rows)
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 6000, min_docs: int = 5, max_words: int = 300) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Labels that are null, or whose document is missing or has no text, are left
    out.  Texts stay on the executors: the driver gets the telling words, and
    which of them stand together in a sentence.
    """
    sample = reliable_checkpoint(sample_labelled(docs, labels, label, max_rows))
    words = telling_words(sample, min_docs, max_words)
    number = {w: i for i, w in enumerate(words)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SentenceReader(set(number))
        for batch in batches:
            found = [Counter(tuple(sorted(number[f] for f in reader.features(s))) for s in SENTENCE.findall(t.as_py())) for t in batch.column(0)]
            sets = [[{"words": w, "times": n} for w, n in sorted(c.items()) if w] for c in found]
            kind = pa.list_(pa.struct([("words", pa.list_(pa.int32())), ("times", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sets, kind)], names=["label", "sentences"])

    rows = sample.mapInArrow(read, "label int, sentences array<struct<words: array<int>, times: long>>").collect()
    rows = sorted((r["label"], [(s["words"], s["times"]) for s in r["sentences"]]) for r in rows)
    sentences = [(d, found, times) for d, (_, own) in enumerate(rows) for found, times in own]
    return fit_noisy_or(sentences, np.array([r[0] for r in rows], int), words)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0..1), ``predicted`` (0/1) and ``offending`` sentences; all rows stay.

    ``offending`` lists character spans whose own probability reaches
    ``threshold``.  Sentences below LEAST_EVIDENCE add nothing, so the score does not
    grow with length.  A null or empty text has no sentence and scores 0.
    Columns with the names of the new ones are replaced; others stay.
    """
    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()), T.StructField("offending", SPANS)]

    def prepare():
        reader, weights, bias = SentenceReader(set(model.weights)), model.weights, model.bias

        def score(value: str | None) -> tuple[float, list[dict]]:
            total, found = 0.0, []
            for match in SENTENCE.finditer(value or ""):
                hits = reader.features(match[0])
                if not hits:
                    continue
                z = max(min(bias + math.fsum(weights[w] for w in hits), 500.0), -500.0)
                p = 1 / (1 + math.exp(-z))
                if p >= LEAST_EVIDENCE:
                    total += max(z, 0.0) + math.log1p(math.exp(-abs(z)))  # -log(1 - p)
                if p >= threshold:
                    found.append({"start": match.start(), "end": match.end(), "score": p})
            return -math.expm1(-total), found

        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = [score(t.as_py()) for t in texts]
            values = np.array([r[0] for r in rows], float)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            return [pa.array(values), pa.array((values >= threshold).astype(np.int32)), pa.array([r[1] for r in rows], kind)]
        return compute

    return add_columns(docs, [text], fields, prepare)
