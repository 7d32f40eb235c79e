"""Find passages of benchmark items in documents, and remove them.

The benchmark's windows of ten words are broadcast as a set of hashes, and each
document's word windows are looked up in it; hits are verified word by word. A
benchmark larger than ``block_bytes`` is looked up in several passes, each with
a part of its items, so a worker indexes no more than one part at a time.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.workers import kept, ship_package, texts_of

WINDOW_WORDS = 10
#: Digits, letters and all bytes of non-ASCII characters make words; everything else separates them.
_WORD_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
HITS = "struct<n_words:bigint, ranges:array<struct<first:bigint,last:bigint>>, item_ids:array<bigint>>"


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text; none for null."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowIndex:
    """The distinct word windows of some benchmark items, in arrays sorted by hash."""

    def __init__(self, items: list[tuple[int, str]], size: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        numbered = [np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)], np.uint64)
                    for _, text in items]
        self.words = np.concatenate([np.empty(0, np.uint64), *numbered])
        lengths = np.array([len(ids) for ids in numbered], np.int64)
        firsts = np.cumsum(lengths) - lengths
        self.windows = {}
        for length in {min(size, n) for n in lengths.tolist() if n}:
            chosen = [i for i, n in enumerate(lengths.tolist()) if min(size, n) == length]
            counts = lengths[chosen] - length + 1
            hashes = np.concatenate([self._hash(numbered[i], length) for i in chosen])
            starts = _ranges(firsts[chosen], counts)
            owners = np.repeat(np.array([items[i][0] for i in chosen], np.int64), counts)
            self.windows[length] = self._distinct(hashes, starts, owners, length)

    def _distinct(self, hashes: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Hash and start of each distinct window in order of hashes, the owners of all, and where each window's owners begin."""
        order = np.argsort(hashes, kind="stable")
        hashes, starts, owners = hashes[order], starts[order], owners[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        for k in range(length):
            new[1:] |= self.words[starts[1:] + k] != self.words[starts[:-1] + k]
        window = np.cumsum(new) - 1
        order = np.lexsort((owners, window))
        window, owners = window[order], owners[order]
        first = np.ones(len(owners), bool)
        first[1:] = (window[1:] != window[:-1]) | (owners[1:] != owners[:-1])
        return hashes[new], starts[new], owners[first], np.searchsorted(window[first], np.arange(new.sum() + 1))

    @staticmethod
    def _hash(ids: np.ndarray, length: int) -> np.ndarray:
        """A hash of every run of ``length`` word numbers."""
        total = np.zeros(len(ids) - length + 1, np.uint64)
        for k in range(length):
            total = (total ^ ids[k:k + len(total)]) * _FACTOR
            total ^= total >> np.uint64(29)
        return total

    def hits(self, text: str | None) -> dict:
        """The ranges of words that lie in an occurring window, and the items of those windows."""
        words = words_of(text)
        ids = np.fromiter((self.numbers.get(word, 0) for word in words), np.uint64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        ranges, items = [], set()
        for length, (hashes, at, owners, bounds) in self.windows.items():
            if length > len(ids):
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            own = self._hash(ids, length)[starts]
            low = np.searchsorted(hashes, own)
            counts = np.searchsorted(hashes, own, "right") - low
            starts, found = np.repeat(starts, counts), _ranges(low, counts)
            same = np.ones(len(found), bool)
            for k in range(length):
                same &= self.words[at[found] + k] == ids[starts + k]
            ranges += [(start, start + length - 1) for start in np.unique(starts[same]).tolist()]
            found = np.unique(found[same])
            items.update(owners[_ranges(bounds[found], bounds[found + 1] - bounds[found])].tolist())
        return {"n_words": len(words), "ranges": merge_ranges(ranges), "item_ids": sorted(items)}


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each first number, as many successive numbers as its count says."""
    return np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _index(name: str, items) -> WindowIndex:
    """This worker's index of the broadcast items; only the latest one is kept."""
    return kept("windows", name, lambda: WindowIndex(items.value))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[dict]:
    """Disjoint ranges that cover the same positions, in order."""
    merged: list[dict] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(last, merged[-1]["last"])
        else:
            merged.append({"first": first, "last": last})
    return merged


def benchmark_hits(text: Column, benchmark: DataFrame, block_bytes: int = 32_000_000) -> Column:
    """A struct column: word count, hit word ranges and ids of the benchmark items found in ``text``.

    ``benchmark`` has ``item_id`` and ``text``. Items without words, and those
    with a null id, are never found; equal items are all found. A null or empty
    text has no words and no hits, and an empty benchmark hits nothing.
    """
    ship_package(benchmark.sparkSession)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [tuple(row) for row in part.collect()]
        found = _pass(text, benchmark.sparkSession.sparkContext.broadcast(rows), found)
    return found


def _pass(text: Column, items: Broadcast, earlier: Column | None) -> Column:
    """Look up some items, and add what earlier passes have found."""
    name = uuid.uuid4().hex

    def run(texts: pa.Array, *before: pa.Array) -> pa.Array:
        index = _index(name, items)
        hits = [index.hits(text) for some in texts_of(texts) for text in some]
        for hit, other in zip(hits, before[0].to_pylist() if before else ()):
            hit["ranges"] = merge_ranges([(r["first"], r["last"]) for r in hit["ranges"] + other["ranges"]])
            hit["item_ids"] = sorted({*hit["item_ids"], *other["item_ids"]})
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.array(hits, pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(span)),
                                         ("item_ids", pa.list_(pa.int64()))]))

    if earlier is None:
        def first(texts: pa.Array) -> pa.Array:
            return run(texts)
        return F.arrow_udf(first, HITS)(text)

    def further(texts: pa.Array, before: pa.Array) -> pa.Array:
        return run(texts, before)
    return F.arrow_udf(further, HITS)(text, earlier)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in whose ``text`` no passage of the benchmark occurs, with their columns unchanged."""
    return docs.where(F.size(benchmark_hits(F.col("text"), benchmark)["item_ids"]) == 0)


def remove_passages(text: str | None, ranges: list) -> str | None:
    """A text without the words in the given ranges, and without what stands between those words."""
    if not ranges:
        return text
    data, ends, at = text.encode(), [], 0
    clean = data.translate(_WORD_BYTES)
    for word in clean.split():
        start = clean.index(word, at)
        at = start + len(word)
        ends.append((start, at))
    kept, done = [], 0
    for hit in ranges:
        kept.append(data[done:ends[hit["first"]][0]])
        done = ends[hit["last"]][1]
    return b"".join([*kept, data[done:]]).decode()


def cut_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of ``text``; all rows and other columns stay."""
    def run(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([remove_passages(t, h["ranges"]) for t, h in zip(texts.to_pylist(), hits.to_pylist())],
                        pa.string())

    return docs.withColumn("text", F.arrow_udf(run, "string")(F.col("text"), benchmark_hits(F.col("text"), benchmark)))
