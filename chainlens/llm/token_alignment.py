"""Align the tokens that a byte-level and a word-piece tokenizer make of the same texts.

Both encode each text; the byte offsets at which tokens of both end cut the text
into groups. Two tokens are linked where their bytes overlap. All of that is
column work on Arrow arrays: token ids are flattened, a running sum of token
lengths within each text gives the offsets at which tokens end, and a hash join
on (text, end) brings the two sides together.

How many texts link a pair of ids is counted over the whole corpus. Tasks send
partial counts and Spark adds them up. Looking the counts up again would shuffle
every link, most of them between a few very common tokens. So the counts of at most
``FREQUENT`` pairs, the commonest, are broadcast, and only links between rarer
tokens are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.workers import ship_package
from chainlens.session import materialize

#: How byte-level vocabularies cut texts: contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space overflow the stack of the fast encoder; the other one takes such texts.
LONG_BLANKS = re.compile(r"\s{1000}")
#: At most so many pairs of ids have their counts broadcast, about 17 bytes each.
FREQUENT = 1 << 20
#: Texts are aligned in chunks of about so many characters, which bounds memory; a longer text is a chunk of its own.
CHUNK = 1 << 20
PARTIAL = 1 << 22


class Aligner:
    """Encodes texts with both tokenizers, given as the bytes of their files, and aligns the tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        vocabulary = json.loads(byte_level)
        special = {token["content"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(map(byte_of, token)): rank for token, rank in vocabulary["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.slow = tokenizers.Tokenizer.from_str(byte_level.decode())
        self.slow.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        bytes_of = {rank: token for token, rank in ranks.items()}
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.tables = [pa.array([bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)], pa.large_binary()),
                       pa.array([bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                                 for i, name in enumerate(names)], pa.large_binary())]

    def encode(self, texts: list[str]) -> list[list[np.ndarray]]:
        """The ids of a blank and each text from the first tokenizer, and of each text from the second, which adds the blank."""
        return [[np.array(self.slow.encode(" " + text, add_special_tokens=False).ids, np.int32)
                 if len(text) > 1000 and LONG_BLANKS.search(text)
                 else self.fast.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32) for text in texts],
                [np.array(ids, np.int32) for ids in self.pieces.encode(texts, num_threads=1)] if texts else []]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Columns with a row for each text: ``n_a, n_b, n_groups, groups, pairs, times``."""
        texts = [text or "" for text in texts]
        sides = self.encode(texts)
        # The first tokenizer knows every byte, so only the second can lose any.
        same = [bool(text) and joined == (" " + text).encode() for text, joined in zip(texts, self._bytes(sides[1], self.tables[1]))]
        flat, ends = [], []
        for name, ids, table in zip("ab", sides, self.tables):
            firsts = np.cumsum([0, *(len(one) * ok for one, ok in zip(ids, same))])
            tokens = pa.array(np.concatenate([np.empty(0, np.int32), *(one for one, ok in zip(ids, same) if ok)]))
            text = pa.LargeListArray.from_arrays(pa.array(firsts), tokens).value_parent_indices().cast(pa.int64())
            totals = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(table).take(tokens)))])
            flat.append((tokens, np.diff(firsts)))
            ends.append(pa.table({"text": text, "end": pa.array(totals[1:] - totals[firsts[:-1]][np.asarray(text)]),
                                  name: pa.array(np.arange(len(tokens)))}))
        return self._linked(len(texts), flat, ends)

    @staticmethod
    def _bytes(ids: list[np.ndarray], table: pa.Array) -> list[bytes]:
        """The joined bytes of each text's tokens."""
        ends = np.cumsum([0, *map(len, ids)])
        joined = table.take(pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        starts = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[ends] if len(joined) else ends
        data = memoryview(joined.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(starts, starts[1:])]

    @staticmethod
    def _linked(count: int, flat: list, ends: list[pa.Table]) -> dict[str, pa.Array]:
        # Each distinct end closes one stretch of bytes, which lies in one token of either side: one link.
        met = ends[0].join(ends[1], ["text", "end"], join_type="full outer", use_threads=False)
        met = met.sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks()
        text = np.asarray(met["text"])
        both = np.asarray(pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"])))
        group = np.cumsum(both) - both  # the running number of the group in which a stretch lies
        told, link = [], []
        for name, (tokens, _) in zip("ab", flat):
            at = met[name].combine_chunks()
            here = np.asarray(pc.is_valid(at))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(group[here], minlength=int(both.sum())))])
            told.append(pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), tokens.cast(pa.string())), ","))
            link.append(np.asarray(tokens.take(pc.fill_null_backward(at))).astype(np.int64))
        groups = np.bincount(text[both], minlength=count)
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(groups)])),
                                                              pc.binary_join_element_wise(*told, "|")), ";")
        found = pa.table({"text": text, "pair": link[0] << 32 | link[1]})
        found = found.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(np.asarray(found["text"]), minlength=count))]).astype(np.int32))
        return {"n_a": pa.array(flat[0][1]), "n_b": pa.array(flat[1][1]), "n_groups": pa.array(groups), "groups": joined,
                "pairs": pa.ListArray.from_arrays(offsets, found["pair"].combine_chunks()),
                "times": pa.ListArray.from_arrays(offsets, found["count_all"].combine_chunks())}


def byte_of(character: str) -> int:
    """The byte that a byte-level vocabulary writes as ``character``: printable ones stand for themselves, others count up from 256."""
    hidden = [*range(33), *range(127, 161), 173]
    return hidden[ord(character) - 256] if ord(character) >= 256 else ord(character)


_aligners: dict[str, Aligner] = {}


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in order, in lists of about ``CHUNK`` characters, each with its first position."""
    start, some, size = 0, [], 0
    for at, text in enumerate(texts):
        some.append(text.as_py())
        size += len(some[-1] or "")
        if size >= CHUNK:
            yield start, some
            start, some, size = at + 1, [], 0
    if some:
        yield start, some


def aligned(docs: DataFrame, row_id: str, text: str, byte_level: str, pieces: str) -> DataFrame:
    """``id, n_a, n_b, n_groups, groups, pairs, times`` of every row, from the text alone.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of ids once, the first
    id in the upper 32 bits, and ``times`` how often it is linked.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast(files)  # a few megabytes, whatever the corpus
    name = hashlib.sha256(b"".join(files)).hexdigest()
    names = ["n_a", "n_b", "n_groups", "groups", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _aligners:
            _aligners.clear()
            _aligners[name] = Aligner(*shared.value)
        for batch in batches:
            for start, some in _chunks(batch[1]):
                columns = _aligners[name].align(some)
                columns["groups"] = columns["groups"].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch[0].slice(start, len(some)), *(columns[one] for one in names)], ["id", *names])

    rows = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, "
                                "groups string, pairs array<bigint>, times array<bigint>")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``pair, n, best``: in how many rows of ``pairs(pairs)`` each pair occurs, and whether no pair of its first id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            found = batch[0].flatten()
            waiting.append(pa.table({"pair": found, "n": np.ones(len(found), np.int64)}))
            size += len(found)
            if size > PARTIAL:
                waiting = [merge(waiting)]
                size = len(waiting[0])
                if size > PARTIAL // 2:
                    yield from waiting.pop().to_batches()
                    size = 0
        if waiting:
            yield from merge(waiting).to_batches()

    def merge(tables: list[pa.Table]) -> pa.Table:
        merged = pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("n", "sum")])
        return merged.select(["pair", "n_sum"]).rename_columns(["pair", "n"]).combine_chunks()

    counts = materialize(pairs.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent_pairs(counts: DataFrame, most: int) -> tuple[pa.Table, int]:
    """The commonest pairs, ``most`` or fewer, sorted, and the smallest count among them.

    Counts fall into steps of a twelfth of a doubling, of which the driver sees the sizes; whole steps are taken.
    """
    step = F.floor(F.log2("n") * 12).cast("int")
    total, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("n")).collect(),
                      reverse=True):
        total += row.size
        if total > most:
            break
        least = row.n
    least = 1 << 62 if least is None else least
    return counts.where(F.col("n") >= least).toArrow().sort_by("pair"), least


def with_counts(rows: DataFrame, counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """``rows(row, pairs, times, ...)`` with ``n_best``, the links whose pair is a best one, and ``count_sum`` over all links."""
    common, least = frequent_pairs(counts, most)
    known = rows.sparkSession.sparkContext.broadcast([np.asarray(common[name]) for name in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            found, times = (np.asarray(batch[name].flatten()) for name in ("pairs", "times"))
            owner = np.asarray(batch["pairs"].value_parent_indices())
            at = np.minimum(np.searchsorted(pair, found), max(0, len(pair) - 1))
            hit = pair[at] == found if len(pair) else np.zeros(len(found), bool)
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            np.add.at(sums[0], owner[hit], (times * hit)[hit] * best[at[hit]])
            np.add.at(sums[1], owner[hit], times[hit] * n[at[hit]])
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner[~hit], minlength=len(batch)))]).astype(np.int32))
            rest = pa.StructArray.from_arrays([pa.array(found[~hit]), pa.array(times[~hit])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), pa.ListArray.from_arrays(offsets, rest)],
                                             ["row", "n_best", "count_sum", "rest"])

    looked = rows.select("row", "pairs", "times").mapInArrow(
        look_up, "row bigint, n_best bigint, count_sum bigint, rest array<struct<pair:bigint,times:bigint>>")
    looked = materialize(looked, "common-links")
    rare = (looked.select("row", F.explode("rest").alias("link")).select("row", "link.pair", "link.times")
            .join(counts.where(F.col("n") < least), "pair")
            .select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    totals = looked.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(totals, "row").drop("row")


def align_tokenizers(docs: DataFrame, row_id: str = "doc_id", text: str = "text", folder: str | None = None,
                     groups: Callable[[Column], Column] = lambda told: told, most: int = FREQUENT) -> DataFrame:
    """``row_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of every row of ``docs``.

    ``folder`` holds the vocabularies ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default it is ``TOKENIZER_DIR``.
    ``groups`` turns the text that lists a row's groups into what is kept of it, such as a digest. Null and empty texts,
    and texts that one of the tokenizers doesn't give back unchanged, have no tokens: all numbers are 0 and the list is
    empty. Repeated rows and ids each get a row and count each time; an empty table stays empty.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = aligned(docs, row_id, text, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    rows = materialize(found.withColumns({"groups": groups(F.col("groups")), "row": F.monotonically_increasing_id()}), "aligned")
    counts = materialize(pair_counts(rows.select("pairs")), "link-counts")
    return with_counts(rows, counts, most).select(
        F.col("id").alias(row_id), "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        "n_best", "count_sum", "groups")
