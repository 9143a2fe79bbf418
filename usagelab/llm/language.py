"""Language identification with a string kernel.

Two texts are alike when many character n-grams (one to three characters)
occur in both: the blended-spectrum presence kernel, normalised to 0..1.  A
few labelled texts serve as Nystroem landmarks; one-versus-rest kernel ridge
regression in the landmark space gives one score per language.  Scoring is two
matrix products per block of texts: presence x landmarks, then x weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.llm.batches import add_columns

UNDETERMINED = "und"
BUCKETS = 1 << 13
BLOCK = 256


def has_letter(text: str | None) -> bool:
    return bool(text) and next(filter(str.isalpha, text), None) is not None


def mark_presence(text: str, row: np.ndarray) -> None:
    """Set ``row`` to 1 at the hash bucket of every 1-, 2- and 3-gram of the whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), 1 << 18):  # long texts in steps, so that scratch arrays stay small
        part = codes[start:start + (1 << 18) + 2]
        gram = part * np.uint32(0x9E3779B1)
        for n in range(3):
            row[gram >> np.uint32(32 - 13)] = 1
            if n == 2 or len(gram) < 2:
                break
            gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + part[n + 1:] * np.uint32(0xC2B2AE35)


def unit_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # packed presence bits, one row per landmark
    weights: np.ndarray  # landmark x language

    def scores(self, presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        return (unit_rows(presence) @ landmarks.T) @ self.weights


def _presence_bits(df: DataFrame, text: str) -> DataFrame:
    def prepare():
        def compute(texts: pa.Array) -> list[pa.Array]:
            out = []
            for value in texts:
                row = np.zeros(BUCKETS, np.uint8)
                mark_presence(value.as_py(), row)
                out.append(np.packbits(row).tobytes())
            return [pa.array(out, pa.binary())]
        return compute
    return add_columns(df, [text], [T.StructField("presence", T.BinaryType())], prepare)


def fit_languages(docs: DataFrame, text: str = "text", label: str = "lang", max_rows: int = 4000,
                  landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Fit on a sample of at most ``max_rows`` labelled texts, even over languages.

    The sample is chosen by a hash of the text, copies of which count once, so
    it is the same in every run and on any partitioning.
    Only 1 KB of presence bits per sampled text reaches the driver.  Rows
    without a label or without any letter are left out; with no usable row the
    model knows no language and every text is undetermined.
    """
    usable = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(label).alias("label"), F.col(text).alias("text"),
        F.xxhash64(text).alias("hash"))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, BUCKETS // 8), np.uint8), np.zeros((0, 0), np.float32))
    share = max_rows / len(counts)
    share += 8 * share ** 0.5  # a few more than needed, so that the cut is by hash alone
    bound = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, share / n))])
    draw = F.pmod("hash", F.lit(1 << 30)) / (1 << 30) / bound[F.col("label")]  # 0 to 1 in each language's part of the sample
    sample = usable.withColumn("draw", draw).where("draw < 1").dropDuplicates(["label", "hash"])
    sample = sample.orderBy("draw", "label", "hash").limit(max_rows).select("label", "text")
    rows = sorted((r["label"], bytes(r["presence"])) for r in _presence_bits(sample, "text").drop("text").collect())
    languages = sorted({r[0] for r in rows})
    bits = np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(len(rows), -1)
    of = np.array([languages.index(r[0]) for r in rows])
    rank = np.concatenate([np.arange((of == i).sum()) for i in range(len(languages))])
    chosen = np.argsort(rank, kind="stable")[:landmarks]  # the same number from each language

    def unpacked(some: np.ndarray) -> np.ndarray:
        return unit_rows(np.unpackbits(some, axis=1).astype(np.float32))

    marks = unpacked(bits[chosen])
    kernel = np.concatenate([unpacked(bits[i:i + BLOCK]) @ marks.T for i in range(0, len(bits), BLOCK)]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    good = values > 1e-8 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    mapped = kernel @ whiten
    target = np.where(of[:, None] == np.arange(len(languages)), 1.0, 0.0)
    gram = mapped.T @ mapped + ridge * len(bits) * np.eye(mapped.shape[1])
    weights = whiten @ np.linalg.solve(gram, mapped.T @ target)
    return LanguageModel(languages, bits[chosen], weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0..1) for every whole text; all rows and columns stay.

    A text that is null or has no letter gets ``und`` with score 0.  Equal
    scores go to the language that comes first by name.
    """
    def prepare():
        marks = unit_rows(np.unpackbits(model.landmarks, axis=1).astype(np.float32))

        def compute(texts: pa.Array) -> list[pa.Array]:
            label, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for start in range(0, len(texts), BLOCK):
                block = texts.slice(start, BLOCK).to_pylist()
                known = [i for i, t in enumerate(block) if has_letter(t)] if model.languages else []
                presence = np.zeros((len(known), BUCKETS), np.float32)
                for row, i in enumerate(known):
                    mark_presence(block[i], presence[row])
                if known:
                    values = model.scores(presence, marks)
                    for i, best, value in zip(known, values.argmax(axis=1), values.max(axis=1)):
                        label[start + i], score[start + i] = model.languages[best], min(1.0, max(0.0, float(value)))
            return [pa.array(label, pa.string()), pa.array(score, pa.float64())]
        return compute

    return add_columns(docs, [text], [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], prepare)
