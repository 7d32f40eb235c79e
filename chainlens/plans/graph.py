"""Transfer-graph algorithms as iterative DataFrame jobs.

Each iteration is a join of the edge list with the current vertex values
plus a grouped aggregate (combined map-side, so a hub address does not
overload one task). Vertex values are written as Parquet tables to the
shared checkpoint folder at regular points, which keeps the logical plan
small and lets a lost executor's work be recomputed from the last table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.constants import MAINNET_USDC, ZERO_ADDRESS
from chainlens.functions.hexcodec import literal_bytes
from chainlens.operators.components import connected_components
from chainlens.plans.common import TRANSFER_ROW_KEY, distinct_rows, token_rows
from chainlens.plans.labels import normalized_owner
from chainlens.session import ensure_checkpoint_dir, materialize, materialize_with_path, remove_tables

def _graph_rows(transfers: DataFrame, token: str | None, chain: str | None) -> DataFrame:
    zero = literal_bytes(ZERO_ADDRESS)
    return token_rows(transfers, token, chain).select(
        F.when(F.col("from_address") != zero, F.col("from_address")).alias("src"),
        F.when(F.col("to_address") != zero, F.col("to_address")).alias("dst"))


def _nodes(rows: DataFrame) -> DataFrame:
    return (rows.select(F.col("src").alias("node")).unionByName(rows.select(F.col("dst").alias("node")))
            .filter(F.col("node").isNotNull()).distinct())


def transfer_graph_components(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum") -> DataFrame:
    """Connected components of the undirected transfer graph (zero address left out).

    A component carries its smallest address. Addresses that only exchange
    with the zero address or themselves are components of one.
    """
    rows = _graph_rows(transfers, token, chain)
    edges = rows.select(F.coalesce("src", "dst").alias("a"), F.coalesce("dst", "src").alias("b"))
    found = materialize(connected_components(edges), "components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select(F.col("node").alias("address"), "component", "component_size")


def address_pagerank(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum",
                     damping: float = 0.85, tolerance: float = 1e-13, steps_per_stage: int = 10) -> DataFrame:
    """PageRank over the directed transfer graph, edges weighted by distinct transfer rows.

    Self-transfers add no edge but keep their node; the rank of nodes without
    out-edges is spread evenly, like the teleport. With that choice PageRank
    is the normalised solution of ``x = (1 - d)/N + d * x P``, so each step is
    one join and one grouped sum, with no global sum per step. Steps are
    chained ``steps_per_stage`` at a time, materialised, and stopped once the
    L1 change over a stage is below ``tolerance``, or no longer shrinks because
    only rounding is left of it; the result sums to 1.
    """
    spark = transfers.sparkSession
    ensure_checkpoint_dir(spark)
    moved = distinct_rows(token_rows(transfers, token, chain), TRANSFER_ROW_KEY, "from_address", "to_address")
    rows = _graph_rows(moved, None, None)
    nodes = materialize(_nodes(rows), "graph-nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "address binary, rank double")
    weights = (rows.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
               .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = materialize(weights.join(out_weight, "src")
                        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), "graph-edges")
    teleport = F.lit((1.0 - damping) / n)
    x, x_path = materialize_with_path(nodes.withColumn("x", F.lit(1.0 / n)), "pagerank")
    delta, last = math.inf, math.inf
    while delta >= tolerance and (delta < last or last == math.inf):
        last = delta
        prev, prev_path = x, x_path
        for _ in range(steps_per_stage):
            contrib = (edges.join(x.select(F.col("node").alias("src"), "x"), "src")
                       .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("x") * F.col("p")).alias("c")))
            x = nodes.join(contrib, "node", "left").select(
                "node", (teleport + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("x"))
        x, x_path = materialize_with_path(x, "pagerank")
        delta = (x.join(prev.select("node", F.col("x").alias("old")), "node")
                 .agg(F.sum(F.abs(F.col("x") - F.col("old")))).first()[0])
        remove_tables(spark, [prev_path])
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("address"), (F.col("x") / F.lit(total)).alias("rank"))


def owner_label_propagation(transfers: DataFrame, owners: DataFrame, chain: str = "ethereum",
                            rounds: int = 3, min_share: float = 0.5, min_weight: int = 3) -> DataFrame:
    """Spread owner labels to unlabelled addresses that transfer heavily with labelled ones.

    Seeds are addresses with exactly one normalised owner on the chain; those
    with several neither spread a label nor take one. Copies of a transfer count once. Each
    round, an unlabelled address scores every owner by the transfers it
    exchanged (either direction, any token on the chain) with that owner's
    addresses; it takes the best owner when that owner's share of its
    labelled-neighbour weight is at least ``min_share`` and the weight at
    least ``min_weight``. Newly labelled addresses seed the next round.
    Returns the inferred labels only: address, owner, round, share, weight.
    """
    ensure_checkpoint_dir(transfers.sparkSession)
    moved = distinct_rows(token_rows(transfers, None, chain), TRANSFER_ROW_KEY, "from_address", "to_address")
    rows = _graph_rows(moved, None, None).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    edges = (rows.unionByName(rows.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")))
    known = owners.filter(F.col("blockchain") == F.lit(chain))
    takers = edges.join(known.select(F.col("address").alias("dst")), "dst", "left_anti")
    edges = materialize(takers, "graph-edges")
    seeds = (known
             .select("address", normalized_owner(F.col("account_owner")).alias("owner"))
             .groupBy("address").agg(F.min("owner").alias("owner"), F.count_distinct("owner").alias("_n"))
             .filter(F.col("_n") == 1).select("address", "owner", F.lit(0).alias("round"),
                                               F.lit(1.0).alias("share"), F.lit(None).cast("long").alias("weight")))
    labelled, labelled_path = materialize_with_path(seeds, "graph-seeds")
    for r in range(1, rounds + 1):
        scores = (edges.join(labelled.select(F.col("address").alias("src"), "owner"), "src")
                  .groupBy(F.col("dst").alias("address"), "owner").agg(F.sum("w").alias("weight"))
                  .join(labelled.select("address"), "address", "left_anti"))
        totals = scores.groupBy("address").agg(F.sum("weight").alias("_total"), F.max("weight").alias("_top"))
        best = (scores.join(totals, "address")
                .filter(F.col("weight") == F.col("_top"))
                .groupBy("address").agg(F.min("owner").alias("owner"), F.first("weight").alias("weight"),
                                        F.first("_total").alias("_total")))
        chosen = (best.withColumn("share", F.col("weight") / F.col("_total"))
                  .filter((F.col("share") >= F.lit(min_share)) & (F.col("weight") >= F.lit(min_weight)))
                  .select("address", "owner", F.lit(r).alias("round"), "share", F.col("weight").cast("long")))
        chosen, chosen_path = materialize_with_path(chosen, "graph-round")
        if chosen.limit(1).count() == 0:
            remove_tables(transfers.sparkSession, [chosen_path])
            break
        grown, grown_path = materialize_with_path(labelled.unionByName(chosen), "graph-labels")
        remove_tables(transfers.sparkSession, [labelled_path, chosen_path])
        labelled, labelled_path = grown, grown_path
    return labelled.filter(F.col("round") > 0)
