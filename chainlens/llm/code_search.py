"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code holds the signs of its components. Codes are cut into segments
of 16 bits, each with a table from segment value to codes. If two codes differ
in fewer than ``segments * (r + 1)`` bits, some segment differs in at most ``r``
bits; so after all segments have been searched up to radius ``r``, everything
nearer than that is known. The radius grows until this covers the k-th best
distance found. Index and queries are cut into blocks of bounded size, every
pair of blocks is searched by one task, and the best k of all blocks are kept.
"""

from __future__ import annotations

import itertools
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainlens.llm.workers import ship_package
from chainlens.session import materialize

SEGMENT_BITS = 16
FOUND = "size int, query binary, code binary, distance int"


def sign_code(vector: Column) -> Column:
    """One bit for each component, set if it is positive; padded with zeros to whole segments."""
    def run(vectors: pa.Array) -> pa.Array:
        codes = []
        for vector in vectors.to_pylist():
            if vector is None:
                codes.append(None)
                continue
            bits = np.packbits(np.array(vector, np.float64) > 0).tobytes()
            codes.append(bits + b"\0" * (len(bits) % 2))
        return pa.array(codes, pa.binary())

    run.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(vector)


@cache
def masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << bit for bit in bits) for bits in itertools.combinations(range(SEGMENT_BITS), radius)])


class MultiIndex:
    """The codes of one block, with a table for each segment. ``first_ids`` break ties between equal distances."""

    def __init__(self, codes: list[bytes], first_ids: np.ndarray):
        self.segments = np.frombuffer(b"".join(codes), ">u2").astype(np.uint16).reshape(len(codes), -1)
        self.first_ids = first_ids
        self.orders = [np.argsort(column, kind="stable") for column in self.segments.T]
        self.borders = [np.concatenate([[0], np.cumsum(np.bincount(column, minlength=1 << SEGMENT_BITS))])
                        for column in self.segments.T]

    def nearest(self, code: bytes, k: int) -> list[tuple[int, int]]:
        """``(position, distance)`` of the k nearest codes, by distance and then by first id."""
        query = np.frombuffer(code, ">u2").astype(np.uint16)
        seen = np.zeros(len(self.segments), bool)
        found, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for value, order, borders in zip(query, self.orders, self.borders):
                probes = masks(radius) ^ int(value)
                starts, sizes = borders[probes], borders[probes + 1] - borders[probes]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                near = order[np.repeat(starts, sizes) + within]
                near = near[~seen[near]]
                seen[near] = True
                found = np.concatenate([found, near])
                distances = np.concatenate([distances, np.bitwise_count(self.segments[near] ^ query).sum(1, np.int64)])
            best = np.lexsort((self.first_ids[found], distances))[:k]
            found_all = len(found) == len(self.segments)
            if found_all or len(best) == k and distances[best[-1]] < len(query) * (radius + 1):
                return list(zip(found[best].tolist(), distances[best].tolist()))
        return []


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10, index_block: int = 65_536,
                  query_block: int = 4_096) -> DataFrame:
    """``query_id, rank, vec_id, distance``: the exact k nearest rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Distance
    is the number of differing signs, ties go to the smaller id, and a query
    that is itself in ``vectors`` finds itself. Only vectors of the same length
    are compared, so one of an odd length meets no others. Rows with a null id,
    and those whose vector is null or empty, take no part. Repeated rows count
    as often as they occur among the vectors, and once as queries.
    """
    ship_package(vectors.sparkSession)
    size = F.size("embedding")
    fitting = F.col("vec_id").isNotNull() & (size > 0)
    coded = materialize(vectors.where(fitting).select("vec_id", size.alias("size"), sign_code(F.col("embedding")).alias("code")),
                        "codes")
    asked = materialize(queries.where(fitting).select("vec_id", size.alias("size"), sign_code(F.col("embedding")).alias("query"))
                        .distinct(), "query-codes")
    # The k smallest ids of each distinct code suffice; Spark cuts them before the shuffle.
    first = Window.partitionBy("size", "code").orderBy("vec_id")
    index = materialize(coded.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)
                        .groupBy("size", "code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-codes")
    index_blocks = -(-index.count() // index_block) or 1
    wanted = asked.select("size", "query").distinct()
    query_blocks = -(-wanted.count() // query_block) or 1

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = index.select("size", "code", F.col("ids")[0].alias("first_id"),
                        F.pmod(F.xxhash64("code"), F.lit(index_blocks)).cast("int").alias("i"), blocks(query_blocks).alias("q"))
    right = wanted.select("size", "query", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("q"),
                          blocks(index_blocks).alias("i"))

    def search(codes: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if codes.empty or block.empty:
            return pd.DataFrame({"size": [], "query": [], "code": [], "distance": []})
        index = MultiIndex(list(codes["code"]), codes["first_id"].to_numpy())
        size = codes["size"].iat[0]
        rows = [(size, query, codes["code"].iat[at], distance)
                for query in block["query"] for at, distance in index.nearest(query, k)]
        return pd.DataFrame(rows, columns=["size", "query", "code", "distance"])

    found = left.groupBy("size", "i", "q").cogroup(right.groupBy("size", "i", "q")).applyInPandas(search, FOUND)
    best = Window.partitionBy("size", "query").orderBy("distance", "vec_id")
    answers = (found.join(index, ["size", "code"]).select("size", "query", "distance", F.explode("ids").alias("vec_id"))
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    answers = materialize(answers.groupBy("size", "query")
                          .agg(F.collect_list(F.struct("rank", "vec_id", "distance")).alias("found")), "answers")
    return (asked.withColumnRenamed("vec_id", "query_id").join(answers, ["size", "query"])
            .select("query_id", F.inline("found")))
