"""Score text quality by the labels of the nearest labelled texts in a latent-semantic space.

Texts become TF-IDF rows of character-shape n-grams and of repeated words. A
truncated singular value decomposition of labelled rows gives the latent space.
The labelled vectors, whose number ``per_label`` bounds, go to every task, which
computes the exact cosine of each document with all of them in blocks. The
nearest vote with a weight that falls off with their distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.ngrams import count_ngrams, document_frequencies, inverse_frequencies, shapes, tf_idf
from chainlens.llm.workers import ship_package, texts_of
from chainlens.session import materialize

SLOT_BITS = 12
LONGEST = 4
#: After the n-grams: words equal to the one before, to one of the last 50, and to any before.
SIZE = (1 << SLOT_BITS) + 3


def text_features(text: str) -> np.ndarray:
    """Counts of n-grams over character kinds, and of repeated words."""
    words = text.split()
    last: dict[str, int] = {}
    repeats = [0, 0, 0]
    for i, word in enumerate(words):
        if (before := last.get(word)) is not None and len(word) > 3:
            repeats[0] += before == i - 1
            repeats[1] += before >= i - 50
            repeats[2] += 1
        last[word] = i
    return np.concatenate([count_ngrams(text, shapes(), LONGEST, SLOT_BITS), repeats])


@dataclass
class QualityModel:
    """``axes`` map TF-IDF rows to the latent space, where the labelled ``vectors`` of unit length lie."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    def locate(self, texts: list[str | None]) -> np.ndarray:
        return unit(tf_idf(np.array([text_features(text or "") for text in texts]), self.idf) @ self.axes)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of label 1 among each text's neighbours, weighted by similarity; 0.5 without labelled texts."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = self.locate(texts) @ self.vectors.T
        count = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        weights = 1 / (1.001 - np.minimum(np.take_along_axis(cosines, near, 1), 1))
        return (weights * self.labels[near]).sum(1) / weights.sum(1)


def unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1)


def latent_axes(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors of ``rows``, one a column."""
    if not len(rows):
        return np.zeros((rows.shape[1], 1), np.float32)
    guess = rows.T @ np.random.default_rng(0).standard_normal((len(rows), min(dimensions + 16, len(rows)))).astype(np.float32)
    for _ in range(4):
        guess = np.linalg.qr(rows.T @ (rows @ guess))[0]
    return (guess @ np.linalg.svd(rows @ guess, full_matrices=False)[2].T[:, :dimensions]).astype(np.float32)


def rated(texts: DataFrame) -> DataFrame:
    """``text_id, label`` of ``texts(text, label)``; a null text or label counts for nothing."""
    return texts.where("text IS NOT NULL AND label IN (0, 1)").select(F.xxhash64("text").alias("text_id"), F.col("label").cast("int").alias("label"))


def train(docs: DataFrame, labelled: DataFrame, per_label: int = 1500, dimensions: int = 48) -> QualityModel:
    """Fit a model to texts of ``docs`` that :func:`rated` names with their labels, where label 1 marks good texts.

    Document frequencies come from every row of ``docs(text)``. About
    ``per_label`` distinct texts of either label, chosen by a hash, span the
    latent space and vote, so copies count once. Only these texts are fetched from ``docs``.
    """
    ship_package(docs.sparkSession)
    known = materialize(labelled.distinct(), "rated-texts")
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    idf = inverse_frequencies(*document_frequencies(docs, "text", text_features, SIZE))
    share = F.when(F.col("label") == 1, min(1.0, per_label / counts.get(1, 1))).otherwise(min(1.0, per_label / counts.get(0, 1)))
    draw = F.pmod(F.col("text_id"), F.lit(1_000_003)) / 1_000_003
    names = F.broadcast(known.where(draw < share))  # about 2 * per_label rows of two numbers
    texts = docs.select("text").join(names, F.xxhash64("text") == F.col("text_id")).select("text", "label").distinct()
    chosen = texts.select("label", _features(F.col("text")).alias("row")).collect()
    chosen = sorted(chosen, key=lambda one: (one.label, one.row))
    counts = np.array([np.frombuffer(one.row, np.float32) for one in chosen]).reshape(-1, SIZE)
    rows = tf_idf(counts, idf)
    axes = latent_axes(rows, dimensions)
    return QualityModel(idf, axes, unit(rows @ axes), np.array([one.label for one in chosen], np.float32))


def _features(text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text).astype(np.float32).tobytes() for some in texts_of(texts) for text in some],
                        pa.binary())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """A score from 0 to 1 for whole texts; null counts as the empty text."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(model.scores(some) for some in texts_of(texts))]), pa.float64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)
