"""Byte-level byte-pair encoding and decoding with the vocabulary of a rank file.

A text is cut by the split pattern, and each piece is encoded by itself. The
encoding of a piece is the one token sequence in which every two neighbours
are *compatible*: merging their joined bytes from scratch gives the same two
tokens back. An Aho-Corasick automaton over the vocabulary (bytes mapped to
Latin-1 characters) finds the longest token at a position. The search walks the
piece from the left, takes the longest token that fits its predecessor, and
backtracks from positions where nothing fits, which it never visits twice. So
the time grows linearly with the piece, however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.workers import kept, ship_package, texts_of

#: Contractions, words, numbers, other signs and white space; a word may start with one blank.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
MEMO_ENTRIES = 200_000
#: So many pieces of up to ``LONGEST_KEPT`` characters are remembered in either of two generations.
KEPT_PIECES = 250_000
LONGEST_KEPT = 40
NEVER = 1 << 40


class _Memo(dict):
    """A dictionary that computes missing values and starts anew when it is full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Pieces(dict):
    """The ids of short pieces, packed; when it is full, those not asked for since the last time go."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or array("i", self.encode(piece)).tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= KEPT_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


@cache
def _splitters():
    """The split pattern for texts of 16-bit characters, with its classes written out, which runs twice as fast, and for all others."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 1 << 16)]))
    letters, numbers, blanks = ("".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(rf"\p{{{name}}}+", characters))
                                for name in ("L", "N", "White_Space"))
    pattern = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{blanks}{letters}{numbers}]+"
               rf"|[{blanks}]+(?![^{blanks}])|[{blanks}]+")
    return re.compile(pattern).findall, regex.compile(SPLIT_PATTERN).findall


def split(text: str) -> list[str]:
    short, whole = _splitters()
    return (short if len(text.encode("utf-16-le")) == 2 * len(text) else whole)(text)


class BytePairCodec:
    """Encodes texts to token ids and back; ``ranks`` maps the bytes of each token to its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        table = [self.bytes_of.get(rank, b"") for rank in range(max(self.bytes_of) + 1)]
        self.table = pa.array(table, pa.large_binary())
        self.halves = _Memo(self._halves)
        self.edges = _Memo(self._edge)
        self.fits = _Memo(self._fits)
        self.shorter = _Memo(self._shorter)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.fits[-1, rank]:
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.pieces = Pieces(self._encode_piece)

    def packed(self, text: str) -> bytes:
        """The ids as 32-bit integers one after another."""
        return b"".join(map(self.pieces.__getitem__, split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes behind each list of ids; null for null."""
        offsets = np.asarray(ids.offsets)
        joined = self.table.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
        ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1, joined.offset * 8)
        return pa.Array.from_buffers(pa.large_binary(), len(ids),
                                     [None, pa.py_buffer(ends[offsets - offsets[0]]), joined.buffers()[2]])

    def _halves(self, rank: int) -> tuple[bytes, bytes] | None:
        """The two parts whose merge forms the token; None for a byte and for a token that merging never forms."""
        token = self.bytes_of[rank]
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [self.ranks.get(a + b, NEVER) for a, b in itertools.pairwise(parts)]
            at = ranked.index(min(ranked))
            if ranked[at] == NEVER:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _edge(self, key: tuple[int, int]) -> list[tuple[bytes, int]]:
        """The parts that stand at one end (0: left, 1: right) of a token while it is merged.

        With each comes the rank of the merge that replaces it, ``NEVER`` for the token itself.
        """
        rank, end = key
        halves = self.halves[rank]
        token = (self.bytes_of[rank], NEVER)
        if halves is None:
            return [token]
        *inner, (half, _) = self.edges[self.ranks[halves[end]], end]
        return [*inner, (half, rank), token]

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether the second token may follow the first; -1 stands for the start of a piece.

        It may not if, at some moment while both are being merged, the parts on
        either side of their border would merge before anything else does to them.
        """
        first, second = pair
        if first < 0:
            return len(self.bytes_of[second]) == 1 or self.halves[second] is not None
        lefts, rights = self.edges[first, 1], self.edges[second, 0]
        i = j = 0
        while True:
            (left, left_next), (right, right_next) = lefts[i], rights[j]
            across = self.ranks.get(left + right, NEVER)
            if across < left_next and across <= right_next and across != NEVER:
                return False
            if left_next == right_next == NEVER:
                return True
            if left_next <= right_next:
                i += 1
            else:
                j += 1

    def _shorter(self, rank: int) -> int | None:
        """The longest token that a token starts with, other than itself."""
        token = self.bytes_of[rank]
        for length in range(len(token) - 1, 0, -1):
            found = self.ranks.get(token[:length])
            if found is not None and self.fits[-1, found]:
                return found
        return None

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8")
        if data in self.ranks:
            return (self.ranks[data],)
        text, longest, fits = data.decode("latin-1"), self.automaton.iter_long, self.fits
        path, dead, at, previous = [], set(), 0, -1
        matches = longest(text)
        while at < len(data):
            last, rank = next(matches)
            end = last + 1
            if end in dead or not fits[previous, rank]:
                while end in dead or not fits[previous, rank]:
                    rank = self.shorter[rank]
                    while rank is None:
                        dead.add(at)
                        rank = path.pop()
                        at -= len(self.bytes_of[rank])
                        previous = path[-1] if path else -1
                        rank = self.shorter[rank]
                    end = at + len(self.bytes_of[rank])
                matches = longest(text, end)
            path.append(rank)
            at, previous = end, rank
        return tuple(path)


def _codec(name: str, ranks) -> BytePairCodec:
    """This worker's codec for the broadcast ranks."""
    return kept("codec", name, lambda: BytePairCodec(ranks.value))


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: a token in Base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairColumns:
    """Column functions that encode and decode with one vocabulary.

    The rank file is read on the driver and broadcast; a vocabulary is of
    fixed size, a few megabytes. Each Python worker builds its codec once.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        """``ranks_path``: by default the multilingual vocabulary in the folder ``TOKENIZER_DIR``."""
        ship_package(spark)
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        with open(path, "rb") as file:
            self.name = hashlib.sha256(file.read()).hexdigest()
        self.ranks = spark.sparkContext.broadcast(read_ranks(path))

    def encode(self, text: Column) -> Column:
        """Token ids of the whole text; an empty array for null and for the empty text."""
        name, ranks = self.name, self.ranks

        def run(texts: pa.Array) -> pa.Array:
            codec, ids, ends = _codec(name, ranks), [], [0]
            for some in texts_of(texts):
                encoded = [codec.packed(text or "") for text in some]
                ids.append(b"".join(encoded))
                ends.extend(len(one) // 4 for one in encoded)
            return pa.ListArray.from_arrays(pa.array(np.cumsum(ends), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

        run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(run, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; empty for an empty array."""
        name, ranks = self.name, self.ranks

        def run(ids: pa.Array) -> pa.Array:
            return _codec(name, ranks).decode(ids).cast(pa.binary())

        run.__annotations__ = {"ids": pa.Array, "return": pa.Array}
        return F.arrow_udf(run, "binary")(ids)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with the column ``token_ids``: the ids of the whole ``text``.

    A column of that name is replaced; all others, whatever their names, stay
    as they are. Null and empty texts get an empty array, repeated rows the
    same ids each, and an empty table stays empty.
    """
    return docs.withColumn("token_ids", BytePairColumns(docs.sparkSession, ranks_path).encode(F.col("text")))
