"""Link texts whose similarity-preserving fingerprints of 64 bits differ in few bits, and group them.

A bit of a fingerprint is set if it is set in more than half of the hashes of
the text's word n-grams, so texts that share most n-grams share most bits.

The index over the fingerprints is a hierarchy of masked bit patterns. In the
order of their ranks in the Gray code, neighbours share many bits. The bits that
all members of a group share are factored out into its node, and each node below
holds only what its parent doesn't. A search adds up the differences on its way
down and leaves out a whole group once they are too many.

The top of the hierarchy spreads over the cluster. The bits are dealt out to
``differ + 1`` parts; two fingerprints that differ in at most ``differ`` bits agree
in one of them. So each fingerprint enters one top node for each part, named by
its bits there. A node with too many members is split again in the same way, by
the bits that its members don't share yet, until each fits a task. Equal
fingerprints enter once, and a node puts out one link for each member at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.workers import ship_package, texts_of
from chainlens.operators.components import connected_components
from chainlens.session import materialize, scratch_scope

BITS = 64
#: A top node with more members is split again.
MOST_MEMBERS = 1 << 13
#: So many nodes, or fingerprints, make one node of the level above.
FANOUT = 16
#: So many fingerprints are searched for at once.
QUERIES = 512
_CLEAN = bytes(b | 0x20 if 0x41 <= b <= 0x5A else 0x20 if 9 <= b <= 13 else b for b in range(256))
#: Bits are counted over so many n-grams at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The fingerprint of a whole text: 0 without words, that of the whole sequence if it has fewer than ``words``."""
    joined = b" ".join(text.encode().translate(_CLEAN).split(b" ")).strip() if text else b""
    joined = b" ".join(filter(None, joined.split(b" ")))
    if not joined:
        return 0
    starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20) + 1])
    ends = np.concatenate([starts[1:] - 1, [len(joined)]])
    words = min(words, len(starts))
    starts, ends = starts[:len(starts) - words + 1], ends[words - 1:]
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes())


def fingerprints(text: Column, words: int) -> Column:
    """The fingerprint of each text as a signed long."""
    def run(texts: pa.Array) -> pa.Array:
        found = [fingerprint(one, words) for some in texts_of(texts) for one in some]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "bigint")(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the sequence of Gray codes, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


def split_bits(free: int, parts: int) -> list[int]:
    """The set bits of ``free`` dealt out to ``parts`` masks in turn."""
    places = [at for at in range(BITS) if free >> at & 1]
    return [sum(1 << at for at in places[part::parts]) for part in range(parts)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


class Hierarchy:
    """Codes in Gray order under nodes of bits that their members share; a node holds only bits that its parent doesn't."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        ones = zeros = self.codes  # bits that are set in all members, and in any
        levels = [(np.full(len(codes), ~np.uint64(0)), self.codes)]
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            levels.append((~(ones ^ zeros), ones))
        above = np.zeros(1, np.uint64)
        self.levels = []
        for shared, pattern in reversed(levels):
            own = shared & ~above[np.arange(len(shared)) // FANOUT]
            self.levels.append((own, pattern & own))
            above = shared

    def near(self, wanted: np.ndarray, differ: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions, in ``wanted`` and in ``codes``, of codes that differ in at most ``differ`` bits."""
        query, node, total = np.arange(len(wanted)), np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        for level, (own, pattern) in enumerate(self.levels):
            if level:
                query, total = np.repeat(query, FANOUT), np.repeat(total, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(own)
                query, node, total = query[inside], node[inside], total[inside]
            total = total + np.bitwise_count((wanted[query] ^ pattern[node]) & own[node])
            close = total <= differ
            query, node, total = query[close], node[close], total[close]
        return query, node


def local_links(codes: np.ndarray, differ: int) -> tuple[np.ndarray, np.ndarray]:
    """Each code that links lead away from, with the first code of its component among these."""
    index = Hierarchy(codes)
    codes, root = index.codes, np.arange(len(codes))
    for start in range(0, len(codes), QUERIES):
        a, b = index.near(codes[start:start + QUERIES], differ)
        a = a + start
        while len(a):
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    moved = np.flatnonzero(root != np.arange(len(root)))
    return codes[moved], codes[root[moved]]


def links(codes: DataFrame, differ: int, most: int = MOST_MEMBERS) -> DataFrame:
    """``a, b``: links between the distinct ``codes(code)`` that connect the same codes as all pairs of at most ``differ`` bits do.

    ``shared`` are the bits in which all members of a node agree.
    """
    members = codes.select("code", F.lit(0).cast("bigint").alias("shared"))
    found, masks = None, [0]
    while masks:
        splits = {mask: split_bits(~mask & (1 << BITS) - 1, differ + 1) for mask in masks}
        further = F.create_map(*[F.lit(x) if i % 2 == 0 else x for mask, parts in splits.items() for i, x in enumerate(
            (signed(mask), F.array(*[F.lit(signed(mask | part)).cast("bigint") for part in parts])))])
        members = members.select("code", F.explode(further[F.col("shared")]).alias("shared"))
        node = [F.col("shared"), F.col("code").bitwiseAND(F.col("shared")).alias("value")]
        members = materialize(members.select("code", *node), "members")
        sizes = materialize(members.groupBy("shared", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "node-sizes")
        small = _search(members.join(sizes.where(F.col("size") <= most), ["shared", "value"], "left_semi"), differ)
        found = small if found is None else found.union(small)
        large = sizes.where(F.col("size") > most)
        masks = [row.shared & (1 << BITS) - 1 for row in large.select("shared").distinct().collect()]
        members = members.join(large, ["shared", "value"], "left_semi").select("code", "shared")
    return found


def _search(members: DataFrame, differ: int) -> DataFrame:
    """The links within each node, whose members fit a task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), np.int64)
        for batch in batches:
            kept = np.concatenate([kept, np.stack([np.asarray(column) for column in batch.columns])], axis=1)
            borders = np.flatnonzero((kept[:2, 1:] != kept[:2, :-1]).any(0)) + 1
            if len(borders):
                yield linked(kept[:, :borders[-1]], borders[:-1])
                kept = kept[:, borders[-1]:]
        yield linked(kept, np.empty(0, np.int64))

    def linked(rows: np.ndarray, borders: np.ndarray) -> pa.RecordBatch:
        pairs = [np.empty((2, 0), np.uint64), *(local_links(codes, differ) for codes in np.split(rows[2].view(np.uint64), borders) if len(codes))]
        return pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in np.concatenate(pairs, axis=1)], ["a", "b"])

    return (members.select("shared", "value", "code").repartition("shared", "value").sortWithinPartitions("shared", "value")
            .mapInArrow(search, "a bigint, b bigint"))


def link_fingerprints(docs: DataFrame, words: int = 5, differ: int = 3, row_id: str = "doc_id", text: str = "text",
                      most: int = MOST_MEMBERS) -> DataFrame:
    """``row_id, fingerprint, component_id`` of every row of ``docs``; the fingerprint in 16 hexadecimal digits.

    Rows are linked if their fingerprints differ in at most ``differ`` bits; the component is the smallest id that
    links lead to, the row's own included. Null, empty and blank texts have the fingerprint 0, which is linked like any
    other. Repeated rows and ids each get a row. A null id is no component: such a row gets that of the rows it is
    linked with, null if there are none. An empty table stays empty.
    """
    ship_package(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        told = materialize(docs.select(F.col(row_id).alias("id"), fingerprints(F.col(text), words).alias("code")), "fingerprints", outlive=True)
        least = materialize(told.groupBy("code").agg(F.min("id").alias("id")), "codes")
        parts = materialize(connected_components(links(least.select("code"), differ, most)), "components")
        of_code = materialize(least.join(parts, F.col("code") == F.col("node"), "left")
                              .select(F.col("code").alias("of_code"), "id", F.coalesce("component", "code").alias("part")), "parts")
        roots = of_code.groupBy("part").agg(F.min("id").alias("component_id"))
        of_code = materialize(of_code.join(roots, "part").select("of_code", "component_id"), "component-ids", outlive=True)
    return told.join(of_code, F.col("code") == F.col("of_code")).select(
        F.col("id").alias(row_id), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
