"""Language identification with string kernels.

Two texts are compared by the byte n-grams of one to three bytes that both
contain, whatever their counts.  A Nyström approximation keeps a fixed number
of landmark texts, and one ridge regression per language is fitted on the
kernel values.  Scoring is one matrix product per batch of texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinistral.llm.sampling import labelled_features
from sinistral.llm.tokens import text_bytes
from sinistral.llm.wordhash import text_slices

# Cells that n-grams are hashed into.
CELLS = 1 << 13
# Labelled texts of each language that the classifier is fitted on, about.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 128
RIDGE = 1e-2
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")

# Lower case; ASCII digits, punctuation and white space all read as a space.  The second
# byte of an accented Latin capital lies 32 below that of its small letter.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[0x80:0x9F] += 32


def ngram_presence(texts: pa.Array) -> np.ndarray:
    """Which cells each whole text's n-grams of one to three bytes fall into."""
    found = np.zeros((len(texts), CELLS), bool)
    for first, raw, offsets in text_slices(texts):
        codes = _FOLD[raw].astype(np.uint32)
        row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) + first, np.diff(offsets))
        grams = codes.copy()
        flat = found.reshape(-1)
        for n in range(1, 4):
            if n > 1:
                grams = grams[:-1] * np.uint32(257) + codes[n - 1 :]
            cells = (grams * np.uint32(2_654_435_761) + np.uint32(n)) >> np.uint32(19)
            whole = row[: len(grams)] == row[n - 1 :]
            flat[(row[: len(grams)] * CELLS + cells)[whole]] = True
    return found


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float32), b.astype(np.float32)
    size = np.sqrt(np.maximum(a.sum(1), 1))[:, None] * np.sqrt(np.maximum(b.sum(1), 1))[None, :]
    return (a @ b.T) / size


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts and the weight of each for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One row per text and one column per language, each from 0 to 1 and summing to 1."""
        margins = _kernel(ngram_presence(texts), self.landmarks).astype(np.float64) @ self.weights
        shares = np.exp(4 * (margins - margins.max(1, keepdims=True)))
        return shares / shares.sum(1, keepdims=True)


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """A model from rows ``(id, label, text)``; None without any row.

    It learns from a hash-chosen sample of about ``per_language`` texts of each
    language; that bound keeps the fit small whatever the corpus size.
    """
    labels, present, _ = labelled_features(labelled.select("id", "label"), labelled.select("id", "text"), per_language, CELLS, ngram_presence)
    if not len(labels):
        return None
    languages = sorted(set(labels))
    chosen = np.random.default_rng(7).permutation(len(labels))[: max(landmarks, len(languages))]
    base = present[chosen]
    values, vectors = np.linalg.eigh(_kernel(base, base).astype(np.float64))
    solid = values > 1e-6 * values.max()
    root = vectors[:, solid] / np.sqrt(values[solid])
    features = _kernel(present, base) @ root
    targets = np.where(labels[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    weight = np.array([1 / np.sum(labels == x) for x in labels])[:, None]
    gram = features.T @ (weight * features) + RIDGE * np.eye(features.shape[1]) / len(languages)
    return LanguageModel(languages, base, root @ np.linalg.solve(gram, features.T @ (weight * targets)))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` from the whole ``text`` of every row.

    A null text, a text without a letter, or a missing model gives ``und``
    and a score of 0.
    """
    names = ["doc_id", "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                lettered = [bool(_LETTER.search(t.decode("utf-8", "replace"))) for t in text_bytes(part.column(1))]
                if model is None:
                    best, score = [UNKNOWN] * len(part), np.zeros(len(part))
                else:
                    scores = model.scores(part.column(1))
                    best = [model.languages[i] if ok else UNKNOWN for i, ok in zip(scores.argmax(1), lettered)]
                    score = np.where(lettered, scores.max(1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(best, pa.string()), pa.array(score)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from labelled rows outside the held-out fifth."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = fit(labelled.select(F.col("doc_id").alias("id"), F.col("lang").alias("label"), "text"))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
