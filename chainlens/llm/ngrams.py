"""Hashed character n-gram counts of texts, as dense rows for linear models."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainlens.llm.workers import slot_rows, slot_totals, texts_of

_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)
CHUNK = 1 << 20


@cache
def letters_only() -> np.ndarray:
    """A table from code point to its lower-case letter, and to a blank for all that isn't a letter."""
    return np.array([ord(low) if (c := chr(i)).isalpha() and len(low := c.lower()) == 1 else i if c.isalpha() else 32
                     for i in range(0x110000)], np.uint32)


@cache
def shapes() -> np.ndarray:
    """A table from code point to its kind: ``A``, ``a``, ``9``, a blank, or the sign itself."""
    kinds = {"Lu": 65, "Lt": 65, "Ll": 97, "Lo": 97, "Lm": 97, "Mn": 97, "Mc": 97, "Nd": 57, "Zs": 32, "Cc": 32}
    return np.array([kinds.get(unicodedata.category(chr(i)), i) for i in range(0x110000)], np.uint32)


def count_ngrams(text: str, table: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """How often n-grams of 1 to ``longest`` mapped characters fall into each of ``2 ** bits`` slots.

    The whole text counts; it is taken in overlapping chunks to bound memory.
    """
    total = np.zeros(1 << bits, np.int64)
    for start in range(0, len(text), CHUNK):
        before = min(start, longest - 1)
        codes = table[np.frombuffer(text[start - before:start + CHUNK].encode("utf-32-le"), np.uint32)]
        grams = np.zeros(len(codes), np.uint32)
        for n in range(1, longest + 1):
            if len(codes) < n:
                break
            grams = (grams[:len(codes) - n + 1] ^ codes[n - 1:]) * _FACTORS[n - 1]
            grams ^= grams >> np.uint32(15)
            fresh = grams[max(0, before - n + 1):]
            total += np.bincount(fresh >> np.uint32(32 - bits), minlength=1 << bits)
    return total


def document_frequencies(docs: DataFrame, text: str, features, size: int) -> tuple[np.ndarray, int]:
    """In how many documents each of ``size`` features occurs, and the number of documents, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1)
        for batch in batches:
            for some in texts_of(batch[0]):
                for one in some:
                    total[:size] += features(one or "") > 0
            total[size] += batch.num_rows
        yield slot_rows(total)

    totals = slot_totals(docs.select(text).mapInArrow(count, "slot int, amount double"), size + 1)
    return totals[:size], int(totals[size])


def inverse_frequencies(found: np.ndarray, documents: int) -> np.ndarray:
    """Smoothed inverse document frequencies; 0 for what no document has."""
    return np.where(found > 0, np.log((1 + documents) / (1 + found)) + 1, 0).astype(np.float32)


def tf_idf(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Rows of unit length with logarithmic term frequencies; a row without features stays zero."""
    rows = np.log1p(counts.astype(np.float32)) * weights
    lengths = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1)
