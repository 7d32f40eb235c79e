"""Decoding of ERC-20 Transfer and concentrated-liquidity Swap logs.

Decoding is one ``select`` over validated logs: topics give the indexed
addresses, data words give the amounts. Copies of a log key (redeliveries,
or the same log under an orphaned neighbouring block) collapse to the copy
with the lowest block, using a combinable ``min(struct)`` aggregate so hot
keys are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.constants import APPROVAL_TOPIC, SWAP_TOPIC, TRANSFER_TOPIC
from chainlens.functions.words import signed_decimal, signed_int, unsigned_decimal, word_at, word_bytes
from chainlens.operators.validate import valid_logs

LOG_KEY = ["tx_hash", "log_index"]


def _topic_address(i: int) -> Column:
    """Last 20 bytes of topic ``i``."""
    return F.unhex(F.substring(F.get(F.col("topics_hex"), i), 25, 40))


def _is_event(topic: str, n_topics: int, n_words: int) -> Column:
    return ((F.get(F.col("topics_hex"), 0) == F.lit(topic[2:]))
            & (F.size(F.col("topics_hex")) == n_topics)
            & (F.length(F.col("data_hex")) == 64 * n_words))


def lowest_block_per_key(df: DataFrame, key: list[str], block_col: str = "block_number") -> DataFrame:
    """One row per key: the copy with the lowest block (ties broken by the remaining columns)."""
    rest = [c for c in df.columns if c not in key and c != block_col]
    best = F.min(F.struct(F.col(block_col), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in [block_col, *rest]])


def agreed_per_key(df: DataFrame, key: list[str], block_col: str = "block_number") -> DataFrame:
    """:func:`lowest_block_per_key` without the keys whose copies at that block contradict each other."""
    rest = [c for c in df.columns if c not in key and c != block_col]
    found = df.groupBy(*key).agg(F.min(F.struct(block_col, *rest)).alias("_least"),
                                 F.max(F.struct((-F.col(block_col)).alias(block_col), *rest)).alias("_most"))
    same = [F.col(f"_least.{c}").eqNullSafe(F.col(f"_most.{c}")) for c in rest]
    return found.where(reduce(Column.__and__, same)).select(*key, "_least.*")


def lowest_copies(df: DataFrame, key: list[str], block_col: str = "block_number") -> DataFrame:
    """The copies of each key at its lowest block: one row if they agree, else the two that lie furthest apart.

    So a second row shows that a key is contradictory, however many copies it has.
    """
    rest = [c for c in df.columns if c not in key and c != block_col]
    found = df.groupBy(*key).agg(F.min(F.struct(block_col, *rest)).alias("_least"),
                                 F.max(F.struct((-F.col(block_col)).alias(block_col), *rest)).alias("_most"))
    most = F.struct(F.col(f"_least.{block_col}"), *[F.col(f"_most.{c}") for c in rest])
    return found.select(*key, F.explode(F.array_distinct(F.array("_least", most))).alias("_copy")).select(*key, "_copy.*").select(*df.columns)


def _transfer_fields(valid: DataFrame) -> DataFrame:
    return valid.filter(_is_event(TRANSFER_TOPIC, 3, 1)).select(
        F.col("tx_hash_bin").alias("tx_hash"),
        F.col("log_idx").alias("log_index"),
        F.col("block").alias("block_number"),
        F.unhex(F.col("addr_hex")).alias("token_address"),
        _topic_address(1).alias("from_address"),
        _topic_address(2).alias("to_address"),
        F.col("data_hex").alias("_amount_word"),
    )


def decode_transfers(valid: DataFrame, one_per_key=lowest_block_per_key) -> DataFrame:
    """Typed ERC-20 transfers from validated logs, one row per log key, lowest block kept."""
    deduped = one_per_key(_transfer_fields(valid), LOG_KEY)
    word = F.col("_amount_word")
    return deduped.select(
        "token_address", "tx_hash", "log_index", "block_number", "from_address", "to_address",
        unsigned_decimal(word).alias("amount_raw"),
        word_bytes(word).alias("amount_raw_word"),
    )


def decode_transfer_logs(raw: DataFrame) -> DataFrame:
    """Every well-formed ERC-20 Transfer log of every contract, decoded."""
    return decode_transfers(valid_logs(raw))


def _swap_fields(valid: DataFrame) -> DataFrame:
    return valid.filter(_is_event(SWAP_TOPIC, 3, 5)).select(
        F.col("tx_hash_bin").alias("tx_hash"),
        F.col("log_idx").alias("log_index"),
        F.col("block").alias("block_number"),
        F.unhex(F.col("addr_hex")).alias("pool_address"),
        _topic_address(1).alias("sender"),
        _topic_address(2).alias("recipient"),
        F.col("data_hex").alias("_data"),
    )


def decode_swaps(valid: DataFrame, one_per_key=lowest_block_per_key) -> DataFrame:
    """Typed pool swaps from validated logs, one row per log key, lowest block kept."""
    deduped = one_per_key(_swap_fields(valid), LOG_KEY)
    d = F.col("_data")
    w = [word_at(d, i) for i in range(5)]
    return deduped.select(
        "pool_address", "tx_hash", "log_index", "block_number", "sender", "recipient",
        signed_decimal(w[0]).alias("amount0_raw"), word_bytes(w[0]).alias("amount0_raw_word"),
        signed_decimal(w[1]).alias("amount1_raw"), word_bytes(w[1]).alias("amount1_raw_word"),
        unsigned_decimal(w[2]).alias("sqrt_price_x96"), word_bytes(w[2]).alias("sqrt_price_x96_word"),
        unsigned_decimal(w[3]).alias("liquidity"), word_bytes(w[3]).alias("liquidity_word"),
        signed_int(w[4]).alias("tick"),
    )


def decode_swap_logs(raw: DataFrame) -> DataFrame:
    """Every well-formed Swap log of every pool, decoded with signed amounts."""
    return decode_swaps(valid_logs(raw))


def decode_approvals(valid: DataFrame) -> DataFrame:
    """Typed ERC-20 approvals from validated logs, one row per log key, without contradictory ones."""
    fields = valid.filter(_is_event(APPROVAL_TOPIC, 3, 1)).select(
        F.col("tx_hash_bin").alias("tx_hash"), F.col("log_idx").alias("log_index"), F.col("block").alias("block_number"),
        F.unhex("addr_hex").alias("token_address"), _topic_address(1).alias("owner"), _topic_address(2).alias("spender"),
        F.col("data_hex").alias("_word"))
    return agreed_per_key(fields, LOG_KEY).select(
        "token_address", "owner", "spender", "tx_hash", "log_index", "block_number",
        unsigned_decimal(F.col("_word")).alias("allowance_raw"), word_bytes(F.col("_word")).alias("allowance_word"))


def dedupe_logs(raw: DataFrame) -> DataFrame:
    """One normalised row per log key with its copy count and first arrival."""
    valid = valid_logs(raw)
    agg = valid.groupBy(F.col("tx_hash_bin").alias("tx_hash"), F.col("log_idx").alias("log_index")).agg(
        F.min(F.struct(F.col("block"), F.col("addr_hex"), F.col("topics_hex"), F.col("data_hex"))).alias("_best"),
        F.count(F.lit(1)).alias("copies"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return agg.select(
        "tx_hash", "log_index",
        F.unhex(F.col("_best.addr_hex")).alias("address"),
        F.transform(F.col("_best.topics_hex"), F.unhex).alias("topics"),
        F.unhex(F.col("_best.data_hex")).alias("data"),
        F.col("_best.block").alias("block_number"),
        "copies", "first_fetched_at",
    )


def orphaned_block_logs(raw: DataFrame) -> DataFrame:
    """Log keys seen under two or more block numbers, with the block the loads keep."""
    valid = valid_logs(raw)
    agg = valid.groupBy(F.col("tx_hash_bin").alias("tx_hash"), F.col("log_idx").alias("log_index")).agg(
        F.array_sort(F.collect_set("block")).alias("block_numbers"))
    return agg.filter(F.size("block_numbers") >= 2).withColumn("kept_block", F.get(F.col("block_numbers"), 0))
