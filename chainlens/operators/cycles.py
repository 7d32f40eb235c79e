"""Strongly connected groups of a directed graph given as a table of edges.

Two nodes share a group if each can reach the other. Every step is a join of the
edges with the few nodes that changed in the last one, written out before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import materialize, scratch_scope


def cyclic_groups(edges: DataFrame) -> DataFrame:
    """``node, group`` of all nodes of ``edges(a, b)`` that lie on a cycle of several nodes; ``group`` is its smallest node.

    Every node learns the smallest node that reaches it, its colour. Of those with one colour, the ones that in turn reach
    the node that gave it form that node's group. What is left goes through the same steps, without the edges between
    colours, as no cycle has two of them.
    """
    left = _on_paths(edges.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select("a", "b").distinct())
    groups = materialize(left.limit(0).toDF("node", "group"), "groups")
    while not left.isEmpty():
        colours = _colours(left)
        one_colour = left.join(colours.toDF("a", "colour"), "a").join(colours.toDF("b", "colour"), ["b", "colour"]).select("a", "b", "colour")
        one_colour = materialize(one_colour, "one-colour")
        found = _reaching(one_colour, colours.where("node = colour").select("node", F.col("colour").alias("group")))
        groups = groups.union(found)
        left = _on_paths(one_colour.select("a", "b").join(found.select(F.col("node").alias("a")), "a", "left_anti")
                         .join(found.select(F.col("node").alias("b")), "b", "left_anti").select("a", "b"))
    several = groups.groupBy("group").count().where("count > 1").select("group")
    return groups.join(several, "group").select("node", "group")


def _on_paths(edges: DataFrame) -> DataFrame:
    """The edges that are left once nodes without an edge in or without one out are gone, again and again."""
    with scratch_scope(edges.sparkSession):
        now = materialize(edges, "edges", outlive=True)
        count, before = now.count(), None
        while count and count != before:
            inner = now.select("b").distinct().join(now.select(F.col("a").alias("b")).distinct(), "b").select(F.col("b").alias("node"))
            inner = materialize(inner, "inner-nodes")
            now = materialize(now.join(inner.toDF("a"), "a", "left_semi").join(inner.toDF("b"), "b", "left_semi").select("a", "b"), "edges", outlive=True)
            count, before = now.count(), count
    return now


def _colours(edges: DataFrame) -> DataFrame:
    """``node, colour``: the smallest node that reaches each node, or itself."""
    with scratch_scope(edges.sparkSession):
        nodes = edges.select("a").union(edges.select("b")).distinct()
        known = changed = materialize(nodes.select(F.col("a").alias("node"), F.col("a").alias("colour")), "colours", outlive=True)
        while not changed.isEmpty():
            told = edges.join(changed.toDF("a", "colour"), "a").groupBy(F.col("b").alias("node")).agg(F.min("colour").alias("new"))
            told = told.join(known, "node").where("new < colour").select("node", F.col("new").alias("colour"))
            changed = materialize(told, "new-colours")
            known = materialize(known.join(changed, "node", "left_anti").union(changed), "colours", outlive=True)
    return known


def _reaching(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """``node, group`` of the ``roots(node, group)`` and of all nodes that reach one."""
    with scratch_scope(edges.sparkSession):
        known = changed = materialize(roots, "reaching", outlive=True)
        while not changed.isEmpty():
            behind = edges.select("a", "b").join(changed.toDF("b", "group"), "b").select(F.col("a").alias("node"), "group").distinct()
            changed = materialize(behind.join(known.select("node"), "node", "left_anti"), "newly-reaching")
            known = materialize(known.union(changed), "reaching", outlive=True)
    return known
