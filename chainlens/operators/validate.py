"""Validation of raw JSON-RPC logs.

Every raw log gets the first reason it fails, or NULL when it is well formed.
Well-formed logs also get normalised columns (lower-case hex bodies and
numbers) that the decoders and deduplication build on, so each regular
expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.constants import SWAP_TOPIC, TRANSFER_TOPIC
from chainlens.functions.hexcodec import hex_body, hex_to_long, is_hex_digits, is_hex_number

RAW_COLUMNS = ["address", "topics", "data", "block_number", "tx_hash", "log_index", "fetched_at"]

# Failure reasons, in the order they are checked.
REASONS = ("bad_address", "bad_topic", "bad_data", "bad_tx_hash", "bad_block_number",
           "bad_log_index", "bad_transfer_layout", "bad_swap_layout")


def _topic0_is(topic: str) -> Column:
    first = F.get(F.col("topics"), 0)
    return F.coalesce(hex_body(first) == F.lit(topic[2:]), F.lit(False))


def failure_reason() -> Column:
    """First failed check of a raw log row, NULL if it passes all."""
    topics = F.col("topics")
    data = F.col("data")
    n_topics = F.size(topics)
    words = (F.length(data) - 2) / 64
    topics_ok = topics.isNotNull() & (n_topics <= 4) & F.coalesce(
        F.forall(topics, lambda t: is_hex_digits(t, 64)), F.lit(False))
    data_ok = F.coalesce(data.rlike(r"^0[xX][0-9a-fA-F]*\z") & (F.pmod(F.length(data) - 2, F.lit(64)) == 0),
                         F.lit(False))
    transfer_ok = ((n_topics == 3) & (words == 1)) | ((n_topics == 4) & (words == 0))
    swap_ok = (n_topics == 3) & (words == 5)
    return (F.when(~is_hex_digits(F.col("address"), 40), F.lit("bad_address"))
            .when(~topics_ok, F.lit("bad_topic"))
            .when(~data_ok, F.lit("bad_data"))
            .when(~is_hex_digits(F.col("tx_hash"), 64), F.lit("bad_tx_hash"))
            .when(~is_hex_number(F.col("block_number")), F.lit("bad_block_number"))
            .when(~is_hex_number(F.col("log_index")), F.lit("bad_log_index"))
            .when(_topic0_is(TRANSFER_TOPIC) & ~transfer_ok, F.lit("bad_transfer_layout"))
            .when(_topic0_is(SWAP_TOPIC) & ~swap_ok, F.lit("bad_swap_layout")))


def with_reason(raw: DataFrame) -> DataFrame:
    """Raw logs plus ``reason`` (NULL for valid rows)."""
    return raw.withColumn("reason", failure_reason())


def quarantine_bad_logs(raw: DataFrame) -> DataFrame:
    """Raw logs that fail validation, unchanged, with the first reason they fail."""
    return with_reason(raw).filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def normalized_columns() -> dict[str, Column]:
    """Normalised forms of a raw log's fields (meaningful for valid rows)."""
    return {
        "addr_hex": hex_body(F.col("address")),
        "topics_hex": F.transform(F.col("topics"), hex_body),
        "data_hex": F.lower(F.substring(F.col("data"), 3, 1 << 30)),
        "block": hex_to_long(F.col("block_number")),
        "log_idx": hex_to_long(F.col("log_index")),
        "tx_hash_bin": F.unhex(hex_body(F.col("tx_hash"))),
    }


def valid_logs(raw: DataFrame) -> DataFrame:
    """Well-formed raw logs with their normalised columns added."""
    return with_reason(raw).filter(F.col("reason").isNull()).drop("reason").withColumns(normalized_columns())


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid normalised logs, quarantined raw logs with reason) from one scan plan."""
    checked = with_reason(raw)
    good = checked.filter(F.col("reason").isNull()).drop("reason").withColumns(normalized_columns())
    bad = checked.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    return good, bad


def matches_contract(address: str | None, topic0: str | None) -> Column:
    """Filter for logs of one contract and event, comparing hex ignoring case and prefix."""
    cond = F.lit(True)
    if address is not None:
        cond = cond & (hex_body(F.col("address")) == F.lit(address.lower().removeprefix("0x")))
    if topic0 is not None:
        cond = cond & F.coalesce(hex_body(F.get(F.col("topics"), 0)) == F.lit(topic0.lower().removeprefix("0x")),
                                 F.lit(False))
    return cond
