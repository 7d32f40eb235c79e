"""The daily dashboard of a token and a pool, with what the warehouse disagrees on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.calendar import utc_day
from chainlens.functions.hexcodec import literal_bytes
from chainlens.plans.common import checked_sum, negate, strict_amount, zero_decimal
from chainlens.plans.reconcile import compared_transfers


def daily_dashboard(transfers: DataFrame, swaps: DataFrame, warehouse: DataFrame, token: str, pool: str) -> DataFrame:
    """One row per UTC day with transfers, swaps or keys on which stored and warehouse transfers don't match.

    A key that only the warehouse has counts on its day there. Sums over 38 digits fail.
    """
    days = _transfer_days(transfers, warehouse, token).join(_swap_days(swaps, pool), "day", "full_outer")
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("transfers", "active_senders", "new_senders", "swaps", "unmatched")}
    sums = {c: F.coalesce(c, zero_decimal()) for c in ("volume_usdc", "pool_volume_raw")}
    return days.withColumns({**counts, **sums}).select(
        "day", "transfers", "volume_usdc", "active_senders", "new_senders", "swaps", "pool_volume_raw", "unmatched")


def _transfer_days(transfers: DataFrame, warehouse: DataFrame, token: str) -> DataFrame:
    """All measures of transfers come from the rows of the comparison, so the stored ones are shuffled by key once.

    They are summed up per sender and day before a sender's days meet.
    """
    stored = F.col("indexed").isNotNull()
    keys = compared_transfers(transfers, warehouse, token).select(
        utc_day(F.coalesce("indexed.block_time", "expected.block_time")).alias("day"),
        F.col("indexed.from_address").alias("sender"), stored.cast("long").alias("transfer"),
        F.when(stored, strict_amount(F.col("indexed.amount_raw"))).otherwise(zero_decimal()).alias("amount"),
        (F.col("status") != "match").cast("long").alias("unmatched"))
    by_sender = keys.where(F.col("day").isNotNull()).groupBy("sender", "day").agg(
        F.sum("transfer").alias("transfers"), checked_sum(F.col("amount")).alias("amount"), F.sum("unmatched").alias("unmatched"))
    first_day = F.min("day").over(Window.partitionBy("sender"))
    return (by_sender.withColumn("new_sender", F.when(F.col("day") == first_day, F.col("sender")))
            .groupBy("day").agg(F.sum("transfers").alias("transfers"), checked_sum(F.col("amount")).alias("volume_usdc"),
                                F.count("sender").alias("active_senders"), F.count("new_sender").alias("new_senders"),
                                F.sum("unmatched").alias("unmatched")))


def _swap_days(swaps: DataFrame, pool: str) -> DataFrame:
    amount = strict_amount(F.col("amount0_raw"), "amount0_raw")
    size = F.when(amount < 0, negate(amount)).otherwise(amount)
    return (swaps.where(F.col("pool_address") == literal_bytes(pool)).groupBy(utc_day(F.col("block_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("swaps"), checked_sum(size).alias("pool_volume_raw")))
