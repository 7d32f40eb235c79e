"""Correct a warehouse's transfers by those decoded from raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.calendar import month_start, utc_day
from chainlens.plans.common import TRANSFER_ROW_KEY


def indexed_rows(decoded: DataFrame, chain: str = "ethereum") -> DataFrame:
    """Decoded transfers with their ``block_time`` as warehouse rows."""
    return decoded.select(
        F.lit(chain).alias("blockchain"), month_start(utc_day(F.col("block_time"))).alias("block_month"), "block_time", "block_number",
        "tx_hash", F.col("log_index").alias("evt_index"), F.col("token_address").alias("contract_address"), "from_address", "to_address",
        "amount_raw")


def repaired(warehouse: DataFrame, indexed: DataFrame, chain: str = "ethereum") -> DataFrame:
    """All rows of ``warehouse`` once, where those that ``indexed`` has too take its values, and the rest of ``indexed``.

    Both have the same columns. Rows of other chains take no part in the join.
    """
    key, columns = TRANSFER_ROW_KEY[1:], indexed.columns
    rows = warehouse.select(columns).distinct()
    kept = rows.where(F.col("blockchain") == chain).join(indexed.select(key), key, "left_anti").select(columns)
    return rows.where(F.col("blockchain") != chain).union(kept).union(indexed)
