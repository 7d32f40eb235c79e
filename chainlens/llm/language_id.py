"""Identify the language of texts with a sparse multinomial logistic regression.

The model reads TF-IDF weights of character n-grams. It is trained by
follow-the-regularised-leader with an elastic net, which leaves most weights at
exactly zero, and its probabilities are calibrated with a temperature on rows
kept back from training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.ngrams import count_ngrams, document_frequencies, inverse_frequencies, letters_only, tf_idf
from chainlens.llm.workers import ship_package, texts_of

SLOT_BITS = 14
LONGEST = 3
UNKNOWN = "und"


def letter_ngrams(text: str) -> np.ndarray:
    return count_ngrams(text, letters_only(), LONGEST, SLOT_BITS)


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram slot and one for the intercept, and a column for each language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return softmax((rows @ self.weights[:-1] + self.weights[-1]) / self.temperature)

    def predict(self, texts: list[str | None]) -> list[dict]:
        rows = tf_idf(np.array([letter_ngrams(text or "") for text in texts]), self.idf)
        return [{"language": self.languages[int(p.argmax())], "score": float(p.max())}
                if text and self.languages and any(map(str.isalpha, text)) else {"language": UNKNOWN, "score": 0.0}
                for text, p in zip(texts, self.probabilities(rows) if self.languages else rows)]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def sparse_row(grams: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and TF-IDF weights of a text's n-grams, which :func:`_sparse` has counted."""
    slots, counts = np.frombuffer(grams, np.uint32).reshape(2, -1)
    return slots, tf_idf(counts, idf[slots])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int, epochs: int = 4,
             rate: float = 0.5, l1: float = 0.02, l2: float = 0.05) -> np.ndarray:
    """Weights of a multinomial model after ``epochs`` passes of follow-the-proximally-regularised-leader.

    ``rows`` are sparse, with slots below ``size``; the intercept's weights come last.
    """
    rows = [(np.append(slots, size), np.append(values, np.float32(1))) for slots, values in rows]
    state, squares = np.zeros((2, size + 1, classes), np.float64)

    def weights(at):
        lead = np.sign(state[at]) * np.maximum(np.abs(state[at]) - l1, 0)
        return -lead / ((1 + np.sqrt(squares[at])) / rate + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, values = rows[i]
            now = weights(at)
            error = softmax(values @ now)
            error[labels[i]] -= 1
            slope = np.outer(values, error)
            step = (np.sqrt(squares[at] + slope ** 2) - np.sqrt(squares[at])) / rate
            state[at] += slope - step * now
            squares[at] += slope ** 2
    return weights(slice(None)).astype(np.float32)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, of 60 between 0.05 and 20, under which the labels are likeliest."""
    choices = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in choices]
    return float(choices[int(np.argmin(losses))])


def train(docs: DataFrame, per_language: int = 600, most_rows: int = 2400) -> LanguageModel:
    """Fit a model to ``text`` and ``lang``; rows with null in either are left out.

    Document frequencies come from all rows. The regression is fitted on about
    ``per_language`` distinct texts of each language, fewer if that makes more than
    ``most_rows`` in all, chosen by a hash; a fifth of them sets the temperature. Without rows the model knows no language.
    """
    ship_package(docs.sparkSession)
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = {row.lang: row.n for row in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(counts)
    per_language = min(per_language, most_rows / max(1, len(languages)))
    idf = inverse_frequencies(*document_frequencies(known, "text", letter_ngrams, 1 << SLOT_BITS))
    if not languages:
        return LanguageModel([], idf, np.zeros((len(idf) + 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])
    draw = F.pmod(F.xxhash64("text", "lang"), F.lit(1_000_003)) / 1_000_003
    chosen = known.where(draw < share[F.col("lang")]).distinct().select("lang", _sparse(F.col("text")).alias("grams")).collect()
    rows = [(languages.index(one.lang), *sparse_row(one.grams, idf)) for one in chosen]
    rows.sort(key=lambda row: (row[0], float(row[2] @ row[1])))  # the same order however Spark returned the rows
    labels, rows = np.array([row[0] for row in rows], np.int64), [row[1:] for row in rows]
    held = np.arange(len(rows)) % 5 == 4
    fitted = [row for row, out in zip(rows, held) if not out]
    model = LanguageModel(languages, idf, fit_ftrl(fitted, labels[~held], len(languages), len(idf)))
    if held.any():
        scores = [values @ model.weights[slots] + model.weights[-1] for (slots, values), out in zip(rows, held) if out]
        model.temperature = calibrate(np.array(scores), labels[held])
    return model


def _sparse(text: Column) -> Column:
    """Slots and counts of a text's n-grams, as the bytes of two rows of integers."""
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for some in texts_of(texts):
            for text in some:
                counts = letter_ngrams(text)
                slots = np.flatnonzero(counts)
                found.append(np.stack([slots, np.minimum(counts[slots], 2 ** 32 - 1)]).astype(np.uint32).tobytes())
        return pa.array(found, pa.binary())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(text)


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct(language, score)`` of whole texts.

    Null, and texts without letters, are ``und`` with score 0, as is every text
    if the model knows no language.
    """
    def run(texts: pa.Array) -> pa.Array:
        found = [row for some in texts_of(texts, 64) for row in model.predict(some)]
        return pa.array(found, pa.struct([("language", pa.string()), ("score", pa.float64())]))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<language:string,score:double>")(text)
