"""Sets of word n-grams of whole texts, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

_CLEAN = bytes(b | 0x20 if 0x41 <= b <= 0x5A else 0x20 if 9 <= b <= 13 else b for b in range(256))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits; different numbers stay different."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))


def _chunks(data: bytes) -> Iterator[bytes]:
    """Pieces that end between words."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + CHUNK)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word between ASCII white space, with A-Z in lower case."""
    found = [np.empty(0, np.uint64)]
    for piece in _chunks(text.encode().translate(_CLEAN)):
        codes = np.frombuffer(piece, np.uint8)
        inside = np.concatenate([[False], codes != 0x20, [False]])
        borders = np.flatnonzero(inside[1:] != inside[:-1])
        size = max(1 << 12, 1 << len(piece).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[codes] * _powers(_BASE, size)[:len(codes)])])
        starts, ends = borders[::2], borders[1::2]
        found.append(mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts]))
    return np.concatenate(found)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of ``words`` successive words; of the whole text if it has fewer, none if it has none."""
    hashes = word_hashes(text or "")
    words = min(words, len(hashes))
    if not words:
        return hashes
    joined = np.full(len(hashes) - words + 1, words, np.uint64)
    for k in range(words):
        joined = mix(joined * np.uint64(31) + hashes[k:k + len(joined)])
    return np.unique(joined)
