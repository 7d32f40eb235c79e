"""Find all pairs of texts whose sets of word n-grams have a Jaccard similarity above a limit, and group them.

Every shingle flips one bit of a text's *parity sketch*. So two sketches differ
in no more bits than the two sets differ in shingles, and for a similar pair that
number is bounded by the sizes. A sketch is cut into more segments than that
bound, so a similar pair has equal segments, and texts that share one are
compared: first their short sketches, then the full sets. Texts are joined in
bands of size, each with its neighbour, as the bound depends on size.

Segments of common shingles come last in the order in which a text offers its
segments, and it offers only as many as the bound demands. So a passage that
many texts share doesn't bring them together unless it makes up most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.shingles import mix, shingles
from chainlens.llm.workers import forget_unused, ship_package, texts_of
from chainlens.operators.components import connected_components
from chainlens.session import materialize, scratch_scope

#: The fewest bits of a sketch by which a pair is judged before its sets are read; larger sets have one for each shingle.
SKETCH_BITS = 1024
SHORT_BITS = 512
COMMON_BITS = 22
#: Segments for each one that a pair may differ in: fine ones for rare shingles, coarse ones for common.
RARE_SEGMENTS = 8
BLOCK = 4096
#: So many of its smallest open keys come with each set, by which a pair that shares many keys is put out about once.
FIRST_KEYS = 8


class Similarity:
    """The limit ``percent`` on 100 times the Jaccard similarity, and the bands of set sizes that follow from it."""

    def __init__(self, percent: int, words: int):
        self.percent, self.words = percent, words
        borders = [1]
        while borders[-1] < 1 << 40:
            borders.append(borders[-1] * 100 // percent + 1)
        self.borders = np.array(borders)

    def bands(self, size: int) -> list[tuple[int, int]]:
        """The bands in which a set takes part, with the most shingles by which a similar pair of that band may differ."""
        own = int(np.searchsorted(self.borders, size, "right")) - 1
        return [(band, (100 - self.percent) * (int(self.borders[band + 1]) - 1) // self.percent)
                for band in (own, own - 1) if band >= 0]

    def may_differ(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The most shingles by which similar sets of the given sizes can differ."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared > 0 and 100 * shared >= self.percent * (len(a) + len(b) - shared)


def set_id(found: np.ndarray) -> int:
    """A number that stands for the whole set."""
    with np.errstate(over="ignore"):
        return int((mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) ^ np.uint64(len(found))).astype(np.int64))


def sketch(found: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """The parity of the number of shingles at each of ``bits`` places."""
    return np.packbits(np.bincount(found % np.uint64(bits), minlength=bits).astype(np.uint8) & 1).tobytes()


def full_sketch(found: np.ndarray) -> bytes:
    """A sketch that grows with the set, in powers of two, so that it tells large sets apart as well as small ones."""
    return sketch(found, max(SKETCH_BITS, 1 << len(found).bit_length()))


def sketch_distance(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ; the longer one is first folded to the length of the shorter."""
    left, right = (np.frombuffer(x, np.uint64) for x in (a, b))
    size = min(len(left), len(right))
    left, right = (np.bitwise_xor.reduce(x.reshape(-1, size), axis=0) for x in (left, right))
    return int(np.bitwise_count(left ^ right).sum(dtype=np.int64))


def segment_keys(found: np.ndarray, common: np.ndarray, band: int, differ: int) -> np.ndarray:
    """Hashes of the ``differ + 1`` first segments of a set's sketch in one band.

    The order is: segments with rare shingles, with common ones, empty ones. A
    pair that differs in at most ``differ`` segments shares one of these. A
    segment's hash is the exclusive or of a number for each bit that is set,
    so shingles that flip the same bit cancel out as they do in the sketch.
    """
    coarse = differ + 1
    fine = RARE_SEGMENTS * coarse
    places = mix(found + np.uint64(band + 1))
    is_common = common[(found >> np.uint64(64 - COMMON_BITS)).astype(np.int64)]
    at = np.where(is_common, fine + (places % np.uint64(coarse)).astype(np.int64), (places % np.uint64(fine)).astype(np.int64))
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    used, content = at[order][first], np.bitwise_xor.reduceat(mix(places[order]), first)
    if len(used) <= differ:
        empty = np.setdiff1d(np.arange(fine + coarse), used)[:coarse - len(used)]
        used, content = np.concatenate([used, empty]), np.concatenate([content, np.zeros(len(empty), np.uint64)])
    return mix(content[:coarse] + mix((used[:coarse] + (band << 40)).astype(np.uint64)))


def described(rows: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """``id, text_id, n, set_id, sketch, short`` of each of ``rows(id, text)``, and the common places.

    These are the bits of ``2 ** COMMON_BITS`` hash places that hold shingles which are frequent in some part of the
    texts. They only decide how well texts are kept apart, never which pairs are found. Each task reports places
    far above its own mean, as rows ``part, bit`` of the same table; the driver gets one bit each.
    """
    ids = rows.select("id", F.xxhash64("text").alias("text_id"), "text")
    columns = (f"id {rows.schema['id'].dataType.simpleString()}, text_id bigint, n bigint, set_id bigint, sketch binary, "
               "short binary, part bigint, bit bigint")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_unused()
        total, id_type = np.zeros(1 << COMMON_BITS, np.int32), pa.null()
        for batch in batches:
            told, id_type = [], batch[0].type
            for some in texts_of(batch[2]):
                sets = [shingles(text, words) for text in some]
                np.add.at(total, (np.concatenate(sets) >> np.uint64(64 - COMMON_BITS)).astype(np.int64), 1)
                told += [(len(found), set_id(found), full_sketch(found), sketch(found, SHORT_BITS)) for found in sets]
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield table([batch[0], batch[1], *(pa.array([row[i] for row in told], kind) for i, kind in enumerate(kinds)),
                         *(pa.nulls(len(told), pa.int64()) for _ in "pb")])
        places = np.flatnonzero(total >= 8 + 4 * total.mean())
        if len(places):
            yield table([*(pa.nulls(len(places), kind) for kind in (id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())),
                         pa.array(places >> 6), pa.array(np.int64(1) << (places & 63))])

    def table(arrays: list[pa.Array]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(arrays, names=["id", "text_id", "n", "set_id", "sketch", "short", "part", "bit"])

    found = materialize(ids.mapInArrow(describe, columns), "described", outlive=True)
    parts = np.zeros(1 << COMMON_BITS - 6, np.int64)
    for row in found.where("part IS NOT NULL").groupBy("part").agg(F.bit_or("bit").alias("bits")).collect():
        parts[row.part] = row.bits
    return found.where("part IS NULL").drop("part", "bit"), parts


def _unpacked(parts: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(parts, np.uint8), bitorder="little").astype(bool)


def offered_keys(texts: DataFrame, limit: Similarity, parts: np.ndarray) -> DataFrame:
    """``key, set_id`` of the segments that each text offers; a task offers equal sets once."""
    common_bits = texts.sparkSession.sparkContext.broadcast(parts.tobytes())

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_unused()
        common, seen = _unpacked(common_bits.value), set()
        for batch in batches:
            for some in texts_of(batch[0]):
                keys, ids = [np.empty(0, np.uint64)], []
                for found in (shingles(text, limit.words) for text in some):
                    if len(found) and (own := set_id(found)) not in seen:
                        seen.add(own)
                        offered = [segment_keys(found, common, *band) for band in limit.bands(len(found))]
                        keys += offered
                        ids.append((own, sum(map(len, offered))))
                own, times = np.array(ids, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(own, times))],
                                                 names=["key", "set_id"])

    return texts.mapInArrow(offer, "key bigint, set_id bigint")


def shared_keys(keys: DataFrame) -> DataFrame:
    """``key, set_id, hub`` of the keys that several sets offer; the hub is one of these sets.

    Rows arrive sorted, so a key's rows are read one after another and never gathered.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty((3, 0), np.int64)  # the row whose key may go on in the next batch, with its hub
        shown = False  # whether that row's key is known to be shared
        for batch in batches:
            key, own = (np.concatenate([last[i], np.asarray(batch[i])]) for i in range(2))
            if not len(key):
                continue
            fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (own[1:] != own[:-1])])
            key, own = key[fresh], own[fresh]
            starts = np.concatenate([[True], key[1:] != key[:-1]])
            hub = own[np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))]
            if last.size:
                hub[:np.flatnonzero(starts)[1] if starts.sum() > 1 else None] = last[2, 0]
            shared = ~starts | np.concatenate([~starts[1:], [False]])
            shared[0] |= shown
            last, shown = np.array([[key[-1]], [own[-1]], [hub[-1]]]), bool(shared[-1])
            rows = np.flatnonzero(shared[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[rows]) for x in (key, own, hub)], names=["key", "set_id", "hub"])
        if shown:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in last], names=["key", "set_id", "hub"])

    # Two hubs are possible for a group of sets that share many keys, so one odd set can't keep it apart.
    turn = F.xxhash64("set_id", F.col("key").bitwiseAND(F.lit(1)))
    return (keys.repartition("key").sortWithinPartitions("key", turn, "set_id")
            .mapInArrow(keep, "key bigint, set_id bigint, hub bigint"))


def differing_bits(a: Column, b: Column) -> Column:
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([sketch_distance(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.int64())

    run.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "bigint")(a, b)


def verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, limit: Similarity) -> DataFrame:
    """The ``pairs(a, b)`` of set ids that are similar: by their sketches, then by their whole sets."""
    with scratch_scope(pairs.sparkSession):
        return materialize(_verified(pairs, sketches, texts, limit), "links", outlive=True)


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, limit: Similarity) -> DataFrame:
    most = F.floor((100 - limit.percent) * (F.col("n_a") + F.col("n_b")) / (100 + limit.percent))
    pairs = materialize(pairs.distinct(), "pairs")
    near = pairs
    for side in "ab":
        near = near.join(sketches.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"),
                                         F.col("sketch").alias(f"sketch_{side}")), side)
    near = near.where(100 * F.least("n_a", "n_b") >= limit.percent * F.greatest("n_a", "n_b"))
    near = materialize(near.where(differing_bits(F.col("sketch_a"), F.col("sketch_b")) <= most).select("a", "b"), "near-pairs")
    needed = materialize(near.select(F.col("a").alias("needed")).union(near.select("b")).distinct(), "needed-sets")

    def gather(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(text, limit.words).tobytes() for some in texts_of(texts) for text in some], pa.binary())

    gather.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    needed = materialize(sketches.join(needed, F.col("set_id") == F.col("needed")).select("set_id", "text_id"), "needed-texts")
    wanted = texts.join(needed, F.xxhash64("text") == F.col("text_id")).dropDuplicates(["set_id"])
    sets = materialize(wanted.select("set_id", F.arrow_udf(gather, "binary")("text").alias("shingles")), "sets")

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([limit.linked(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64))
                         for x, y in zip(a, b)], pa.bool_())

    compare.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    for side in "ab":
        near = near.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return near.where(F.arrow_udf(compare, "boolean")("set_a", "set_b")).select("a", "b")


def remaining_pairs(shared: DataFrame, links: DataFrame, sketches: DataFrame, limit: Similarity, block: int = BLOCK) -> DataFrame:
    """Pairs that share a key, whose sketches are near, and that ``links`` don't connect yet.

    A key with more than ``block`` sets is dealt out in blocks, and each two
    blocks meet in a group of their own. Only near pairs are put out, and not
    where a smaller key is known to bring the same two sets together.
    """
    parts = materialize(connected_components(links), "parts")
    member = shared.join(parts, F.col("set_id") == F.col("node"), "left").select(
        "key", "set_id", F.coalesce("component", "set_id").alias("part"))
    member = materialize(member, "members")
    sets = member.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("size"),
                                     F.bit_xor(F.xxhash64("set_id")).alias("sets"))
    # Of keys that the same sets share, one is enough; with two sets, their pair has been compared.
    open_keys = materialize(sets.where("low < high AND size > 2").groupBy("size", "sets").agg(F.min("key").alias("open_key")),
                            "open-keys")
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    rows = materialize(member.join(open_keys, F.col("key") == F.col("open_key"))
                       .select("key", "set_id", "part", own.alias("own"), blocks.alias("blocks")), "open-members")
    firsts = rows.groupBy("set_id").agg(F.slice(F.sort_array(F.collect_list("key")), 1, FIRST_KEYS).alias("first_keys"))
    rows = (rows.join(sketches.join(firsts, "set_id"), "set_id")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set_id", "part", "n", "short",
                    "first_keys"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, found = None, [], set()
        for batch in batches:
            for key, i, j, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if (key, i, j) != group:
                    found |= near_pairs(rows, group, limit)
                    group, rows = (key, i, j), []
                rows.append(row)
            if len(found) > 100_000:
                yield pairs_of(found)
                found = set()
        yield pairs_of(found | near_pairs(rows, group, limit))

    return (rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(search, "a bigint, b bigint"))


def pairs_of(found: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(sorted(found), np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_pairs(rows: list, group: tuple | None, limit: Similarity) -> set[tuple[int, int]]:
    """Pairs of rows ``(block, set_id, part, size, sketch, first_keys)`` of different parts whose sketches allow them to be similar.

    Left out are pairs whose first keys share one smaller than the group's: they are found there.
    """
    if len(rows) < 2:
        return set()
    blocks, ids, parts, sizes = (np.array([row[i] for row in rows]) for i in range(4))
    sketches = np.frombuffer(b"".join(row[4] for row in rows), np.uint64).reshape(len(rows), -1)
    earlier = [{key for key in row[5] if key < group[0]} for row in rows]
    found = set()
    for at in range(len(rows) - 1):
        others = np.flatnonzero((parts[at + 1:] != parts[at]) & ((blocks[at + 1:] != blocks[at]) | (group[1] == group[2]))) + at + 1
        bits = np.bitwise_count(sketches[others] ^ sketches[at]).sum(1, np.int64)
        near = others[bits <= limit.may_differ(sizes[others], sizes[at])]
        found.update((min(int(ids[at]), int(ids[x])), max(int(ids[at]), int(ids[x]))) for x in near
                     if earlier[at].isdisjoint(earlier[x]))
    return found


def link_near_copies(docs: DataFrame, percent: int = 80, words: int = 5, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row_id, n_shingles, component_id`` of every row of ``docs``.

    Two texts are linked if their sets of ``words`` successive words have a
    Jaccard similarity of ``percent`` / 100 or more. The component is the
    smallest id that links lead to, the row's own included. Null, empty and
    blank texts have no shingles and are linked with nothing, so their
    component is their own id. Repeated ids give a row each. A null id is no component.
    """
    ship_package(docs.sparkSession)
    limit = Similarity(percent, words)
    rows = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"))

    with scratch_scope(docs.sparkSession):
        told, common = described(rows, limit.words)
        linked = materialize(_components_of_sets(rows.select("text"), told, common, limit), "component-ids", outlive=True)
    return (told.join(linked, (F.col("n") > 0) & (F.col("set_id") == F.col("of_set")), "left")
            .select(F.col("id").alias(row_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def _components_of_sets(texts: DataFrame, told: DataFrame, common: np.ndarray, limit: Similarity) -> DataFrame:
    """``of_set, component_id``: the smallest row id that links lead to from each set."""
    shared = materialize(shared_keys(offered_keys(texts, limit, common)), "shared-keys")
    sketches = told.join(shared.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]).drop("id")
    sketches = materialize(sketches, "sketches")
    first = shared.where("set_id != hub").select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b"))
    links = verified(first, sketches, texts, limit)
    links = links.union(verified(remaining_pairs(shared, links, sketches, limit), sketches, texts, limit))
    parts = materialize(connected_components(links), "components")
    of_set = told.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    of_set = of_set.join(parts, F.col("set_id") == F.col("node"), "left").select(
        F.col("set_id").alias("of_set"), F.coalesce("component", "set_id").alias("part"), "id")
    of_set = materialize(of_set, "sets-of-components")
    least = materialize(of_set.groupBy("part").agg(F.min("id").alias("component_id")), "least-ids")
    return of_set.join(least, "part").select("of_set", "component_id")
