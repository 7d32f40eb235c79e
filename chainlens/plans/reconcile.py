"""Reconciliation of indexed events against a second source, key by key.

A full outer join on the log key classifies every key on either side as
``match``, ``mismatch``, ``missing`` (only the warehouse has it) or
``extra`` (only the index has it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.hexcodec import literal_bytes


def _status(both_equal: Column) -> Column:
    return (F.when(F.col("_i").isNull(), F.lit("missing"))
            .when(F.col("_e").isNull(), F.lit("extra"))
            .when(both_equal, F.lit("match"))
            .otherwise(F.lit("mismatch")))


def reconcile_transfers(indexed: DataFrame, expected: DataFrame, token: str, from_block: int | None = None,
                        to_block: int | None = None, chain: str = "ethereum") -> DataFrame:
    """Classify every transfer key of a block range; exact repeated warehouse rows count once."""
    return compared_transfers(indexed, expected, token, from_block, to_block, chain).select("tx_hash", "log_index", "status")


def compared_transfers(indexed: DataFrame, expected: DataFrame, token: str, from_block: int | None = None,
                       to_block: int | None = None, chain: str = "ethereum") -> DataFrame:
    """:func:`reconcile_transfers` with both sides' values as the structs ``indexed`` and ``expected`` (NULL where a side lacks the key)."""
    def in_range(c: Column) -> Column:
        cond = F.lit(True)
        if from_block is not None:
            cond = cond & (c >= F.lit(from_block))
        if to_block is not None:
            cond = cond & (c <= F.lit(to_block))
        return cond

    idx = (indexed.filter((F.col("token_address") == literal_bytes(token)) & in_range(F.col("block_number")))
           .select("tx_hash", "log_index",
                   F.struct("block_number", "from_address", "to_address", "amount_raw", "block_time").alias("_i")))
    # The chain is fixed, so (tx_hash, evt_index) identifies a row; deduplicating on it leaves the
    # rows partitioned the way the full outer join needs them.
    exp = (expected.filter((F.col("blockchain") == F.lit(chain)) & (F.col("contract_address") == literal_bytes(token))
                           & in_range(F.col("block_number")))
           .dropDuplicates(["tx_hash", "evt_index"])
           .select("tx_hash", F.col("evt_index").alias("log_index"),
                   F.struct("block_number", "from_address", "to_address", "amount_raw", "block_time").alias("_e")))
    joined = idx.join(exp, ["tx_hash", "log_index"], "full_outer")
    same = (F.col("_i.block_number") == F.col("_e.block_number")) & (F.col("_i.from_address") == F.col("_e.from_address")) \
        & (F.col("_i.to_address") == F.col("_e.to_address")) & F.col("_i.amount_raw").eqNullSafe(F.col("_e.amount_raw"))
    return joined.select("tx_hash", "log_index", _status(same).alias("status"),
                         F.col("_i").alias("indexed"), F.col("_e").alias("expected"))


def reconcile_swaps_to_trades(swaps: DataFrame, trades: DataFrame, pool: str, chain: str = "ethereum") -> DataFrame:
    """Classify every swap key of a pool against the warehouse's trades of that pool, by block time."""
    idx = (swaps.filter(F.col("pool_address") == literal_bytes(pool))
           .select("tx_hash", "log_index", F.col("block_time").alias("_i")))
    exp = (trades.filter((F.col("blockchain") == F.lit(chain)) & (F.col("project_contract_address") == literal_bytes(pool)))
           .dropDuplicates(["tx_hash", "evt_index"])
           .select("tx_hash", F.col("evt_index").alias("log_index"), F.col("block_time").alias("_e")))
    joined = idx.join(exp, ["tx_hash", "log_index"], "full_outer")
    return joined.select("tx_hash", "log_index", _status(F.col("_i") == F.col("_e")).alias("status"))
