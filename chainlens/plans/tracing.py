"""Follow tokens from address to address in the order of their transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.constants import ZERO_ADDRESS
from chainlens.functions.hexcodec import literal_bytes
from chainlens.operators.cycles import cyclic_groups
from chainlens.plans.common import TRANSFER_ROW_KEY, checked_sum, distinct_rows, token_rows
from chainlens.plans.labels import normalized_owner
from chainlens.session import materialize, materialize_with_path, remove_tables

ORDER = ["block_number", "evt_index", "tx_hash"]


def moves(transfers: DataFrame, token: str, chain: str) -> DataFrame:
    """``sender, recipient, at, block_time`` of each distinct transfer of something between two real addresses.

    ``at`` orders the transfers.
    """
    zero = literal_bytes(ZERO_ADDRESS)
    rows = token_rows(transfers, token, chain).where(
        (F.coalesce(F.col("amount_raw") != 0, F.lit(True))) & (F.col("from_address") != zero) & (F.col("to_address") != zero))
    return rows.select(F.col("from_address").alias("sender"), F.col("to_address").alias("recipient"), F.struct(*ORDER).alias("at"),
                       "block_time").distinct()


def busiest_sender(rows: DataFrame) -> bytes | None:
    """The sender of most :func:`moves`, the smallest of several."""
    first = rows.groupBy("sender").count().orderBy(F.desc("count"), "sender").first()
    return first and bytes(first.sender)


def with_roots(parents: DataFrame) -> DataFrame:
    """``node, root, depth`` of a forest ``parents(node, parent)``, in which a root has no parent.

    Each step doubles how far a node looks up, so the number of steps grows with the logarithm of the depth.
    """
    spark = parents.sparkSession
    now, path = materialize_with_path(parents.select("node", F.coalesce("parent", "node").alias("root"),
                                                     F.col("parent").isNotNull().cast("long").alias("depth")), "forest")
    while True:
        above = now.select(F.col("node").alias("at"), F.col("root").alias("next"), F.col("depth").alias("more"))
        further, new_path = materialize_with_path(
            now.join(above, F.col("root") == F.col("at")).select(
                "node", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved")), "forest")
        remove_tables(spark, [path])
        now, path = further.drop("moved"), new_path
        if further.where("moved").isEmpty():
            return now


def trace_funds(transfers: DataFrame, token: str, chain: str = "ethereum", source: bytes | None = None) -> DataFrame:
    """Who could have received money of ``source``, by default the busiest sender: when, through whom, over how many hops.

    An address is reached by the first transfer from someone reached before it. Every round follows the transfers of
    those whose arrival became earlier in the last one, until none does. Only these few rows meet the transfers.
    """
    spark = transfers.sparkSession
    rows = materialize(moves(transfers, token, chain).where("sender != recipient"), "moves")
    source = busiest_sender(rows) if source is None else source
    rows = rows.where(F.col("recipient") != F.lit(source))
    start = F.struct(*[F.lit(None).cast(rows.schema["at"].dataType[name].dataType).alias(name) for name in ORDER])
    origin = spark.range(1).select(F.lit(source).alias("address"), start.alias("at")).where("address IS NOT NULL")
    reached, path = None, None
    changed = origin
    while True:
        onward = rows.join(changed.select(F.col("address").alias("sender"), F.col("at").alias("since")), "sender").where(
            F.col("since.block_number").isNull() | (F.col("at") > F.col("since")))
        first = onward.groupBy(F.col("recipient").alias("address")).agg(F.min(F.struct("at", "sender", "block_time")).alias("by"))
        first = first.select("address", "by.at", F.col("by.sender").alias("via"), "by.block_time")
        if reached is not None:
            known = reached.select(F.col("address").alias("known"), F.col("at").alias("known_at"))
            first = first.join(known, F.col("address") == F.col("known"), "left").where("known IS NULL OR at < known_at").drop("known", "known_at")
        changed, changed_path = materialize_with_path(first, "earlier")
        if changed.isEmpty():
            break
        merged = changed if reached is None else changed.union(reached.join(changed, "address", "left_anti"))
        reached, new_path = materialize_with_path(merged, "reached")
        if path:
            remove_tables(spark, [path])
        path = new_path
    if reached is None:
        reached = changed
    ways = reached.select(F.col("address").alias("node"), F.col("via").alias("parent")).union(origin.select("address", F.lit(None).cast("binary")))
    return reached.join(with_roots(ways), F.col("address") == F.col("node")).select(
        "address", "via", "at.tx_hash", "at.evt_index", "block_time", F.col("depth").alias("hops"))


def funding_trees(transfers: DataFrame, token: str, chain: str = "ethereum") -> DataFrame:
    """Each address with its first funder, and the address at which going from funder to funder ends.

    One that sends before it receives has no funder. Funders are always funded earlier, so this can't go round in circles.
    """
    rows = moves(transfers, token, chain).where("sender != recipient")
    sides = rows.select(F.explode(F.array(
        F.struct(F.col("sender").alias("address"), "at", F.lit(None).cast("binary").alias("funder"), "block_time"),
        F.struct(F.col("recipient").alias("address"), "at", F.col("sender").alias("funder"), "block_time"))).alias("side")).select("side.*")
    firsts = sides.groupBy("address").agg(F.min(F.struct("at", "funder", "block_time")).alias("first"))
    firsts = materialize(firsts.select("address", "first.funder", F.when(F.col("first.funder").isNotNull(), F.col("first.block_time"))
                                       .alias("funded_at")), "funders")
    trees = with_roots(firsts.select(F.col("address").alias("node"), F.col("funder").alias("parent")))
    sizes = trees.groupBy("root").agg(F.count(F.lit(1)).alias("family_size"))
    return (firsts.join(trees, F.col("address") == F.col("node")).join(sizes, "root")
            .select("address", "funder", "funded_at", "root", "depth", "family_size"))


def deposit_addresses(transfers: DataFrame, owners: DataFrame, token: str, chain: str = "ethereum") -> DataFrame:
    """Unlabelled addresses that take a token from others and pass it on to addresses of one exchange only.

    Transfers are summed for each sender and recipient first. An address qualifies for an exchange if as many of its
    recipients belong to it as it has in all.
    """
    labels = owners.where(F.col("blockchain") == chain)
    exchanges = labels.where("category = 'exchange'").select("address", normalized_owner(F.col("account_owner")).alias("exchange")).distinct()
    rows = token_rows(transfers, token, chain).where("amount_raw > 0 AND from_address != to_address").select(
        "tx_hash", "evt_index", "from_address", "to_address", "amount_raw", "block_time", "block_number").distinct()
    pairs = materialize(rows.groupBy("from_address", "to_address").agg(checked_sum(F.col("amount_raw")).alias("amount")), "pairs")
    sent = pairs.where(F.col("from_address") != literal_bytes(ZERO_ADDRESS)).groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("recipients"), F.sum("amount").alias("forwarded_raw"))
    to_exchange = pairs.join(exchanges, F.col("to_address") == F.col("address")).groupBy(F.col("from_address").alias("address"), "exchange").agg(
        F.count(F.lit(1)).alias("owned"))
    chosen = (to_exchange.join(sent, "address").where("owned = recipients")
              .join(labels.select("address"), "address", "left_anti").select("address", "exchange", "forwarded_raw"))
    insiders = exchanges.select(F.col("address").alias("from_address"), "exchange")
    taken = (pairs.join(chosen, F.col("to_address") == F.col("address")).join(insiders, ["from_address", "exchange"], "left_anti")
             .groupBy("address", "exchange", "forwarded_raw").agg(F.count(F.lit(1)).alias("depositors"), checked_sum(F.col("amount")).alias("received_raw")))
    return taken.select("address", "exchange", "depositors", "received_raw", F.col("forwarded_raw").cast("decimal(38,0)").alias("forwarded_raw"))


def circular_groups(transfers: DataFrame) -> DataFrame:
    """Groups of addresses between which each token of each chain went round in circles, with their transfers inside and outside."""
    zero, place = literal_bytes(ZERO_ADDRESS), ["blockchain", "token_address"]
    rows = transfers.where(F.coalesce(F.col("amount_raw") != 0, F.lit(True)) & (F.col("from_address") != F.col("to_address"))
                           & (F.col("from_address") != zero) & (F.col("to_address") != zero))
    rows = distinct_rows(rows, TRANSFER_ROW_KEY, "contract_address", "from_address", "to_address").withColumnRenamed("contract_address", "token_address")
    pairs = materialize(rows.groupBy(*place, "from_address", "to_address").agg(F.count(F.lit(1)).alias("n")), "pairs")

    def node(address: str) -> Column:
        return F.struct(*place, F.col(address).alias("address"))

    groups = materialize(cyclic_groups(pairs.select(node("from_address").alias("a"), node("to_address").alias("b"))), "circles")
    members = groups.select("node.*", F.col("group.address").alias("group_id"))
    sizes = members.groupBy(*place, "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    receivers = members.select(*place, F.col("address").alias("to_address"), F.col("group_id").alias("other_group"))
    sent = (pairs.withColumnRenamed("from_address", "address").join(members, [*place, "address"]).join(receivers, [*place, "to_address"], "left")
            .groupBy(*place, "address", "group_id").agg(
                F.sum(F.when(F.col("group_id") == F.col("other_group"), F.col("n")).otherwise(0)).alias("sent_inside"), F.sum("n").alias("sent")))
    return sent.join(sizes, [*place, "group_id"]).select(
        *place, "address", "group_id", "group_size", "sent_inside", (F.col("sent") - F.col("sent_inside")).alias("sent_outside"))
