"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import materialize_with_path, remove_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of all nodes of ``edges(a, b)``: the smallest node that each one is connected to.

    Every round links the neighbours of a node to the smallest of them, in turn
    the larger and the smaller ones, until each node hangs directly on its
    component's smallest; the number of rounds grows with the logarithm of the
    longest path. Minima are combined before they are shuffled and written out
    before they are joined, so Spark can split the edges of a node with very many.
    """
    spark = edges.sparkSession
    pairs = edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    alone = pairs.where("a = b").select("a").distinct()
    now, path = materialize_with_path(pairs.where("a > b").distinct(), "edges")
    state, before = _state(now), None
    while state != before:
        before, old = state, path
        both = now.union(now.select("b", "a"))
        for sides, chosen in ((both, F.col("a") < F.col("b")), (None, F.lit(True))):  # first only larger neighbours
            linked, least = _link(now if sides is None else sides, chosen)
            now, path = materialize_with_path(linked, "edges")
            remove_tables(spark, [old, least])
            old = path
        state = _state(now)
    roots = now.select("b").distinct()
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
    return found.union(alone.join(found, F.col("a") == F.col("node"), "left_anti").select("a", "a"))


def _link(sides: DataFrame, chosen) -> tuple[DataFrame, str]:
    """Tie each node ``a`` and its ``chosen`` neighbours ``b`` to the smallest of them all; edges point to the smaller.

    Also returns the folder of a table that the result reads.
    """
    least, path = materialize_with_path(sides.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("least")), "least")
    least = least.select("at", F.least("at", "least").alias("least"))
    tied = sides.where(chosen).join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("at").alias("a"), F.col("least").alias("b"))
    return tied.union(own).where("a > b").distinct(), path


def _state(edges: DataFrame) -> tuple:
    """Differs whenever the set of edges does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())
