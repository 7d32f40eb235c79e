"""Pool and token flow analytics from decoded, timed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.calendar import utc_day, utc_hour
from chainlens.functions.hexcodec import literal_bytes
from chainlens.functions.words import recombine_limbs, limb_sum_aggregates
from chainlens.plans.common import checked_sum, negate, strict_amount, zero_decimal


def exact_token_volume(transfers: DataFrame) -> DataFrame:
    """Per token and UTC day: log keys and the exact full-width sum of amounts, as base-10 text."""
    agg = (transfers.groupBy("token_address", utc_day(F.col("block_time")).alias("day"))
           .agg(F.count(F.lit(1)).alias("transfers"), *limb_sum_aggregates(F.col("amount_raw_word"))))
    return agg.select("token_address", "day", "transfers", recombine_limbs().alias("total_raw"))


def _flow_aggregates(amount0: Column, amount1: Column) -> list[Column]:
    a0 = strict_amount(amount0, "amount0_raw")
    a1 = strict_amount(amount1, "amount1_raw")

    def pos(a):
        return checked_sum(F.when(a > 0, a).otherwise(zero_decimal()))

    def neg(a):
        return checked_sum(F.when(a < 0, negate(a)).otherwise(zero_decimal()))

    return [pos(a0).alias("amount0_in"), neg(a0).alias("amount0_out"),
            pos(a1).alias("amount1_in"), neg(a1).alias("amount1_out")]


def pool_flows(swaps: DataFrame, pool: str, bucket: str = "day") -> DataFrame:
    """Swap count, distinct senders and exact token flows of one pool per UTC day or hour."""
    key = utc_day(F.col("block_time")).alias("day") if bucket == "day" else utc_hour(F.col("block_time")).alias("hour")
    return (swaps.filter(F.col("pool_address") == literal_bytes(pool)).groupBy(key)
            .agg(F.count(F.lit(1)).alias("swaps"), F.count_distinct("sender").alias("senders"),
                 *_flow_aggregates(F.col("amount0_raw"), F.col("amount1_raw"))))


def hourly_flows_by_sender(swaps: DataFrame, pool: str) -> DataFrame:
    """Swap count and exact token flows of one pool per UTC hour and sender."""
    return (swaps.filter(F.col("pool_address") == literal_bytes(pool)).groupBy(utc_hour(F.col("block_time")).alias("hour"), "sender")
            .agg(F.count(F.lit(1)).alias("swaps"), *_flow_aggregates(F.col("amount0_raw"), F.col("amount1_raw"))))


def hourly_flows(by_sender: DataFrame) -> DataFrame:
    """:func:`pool_flows` per hour, from the flows of each sender."""
    flows = [checked_sum(F.col(name)).alias(name) for name in ("amount0_in", "amount0_out", "amount1_in", "amount1_out")]
    return by_sender.groupBy("hour").agg(F.sum("swaps").alias("swaps"), F.count("sender").alias("senders"), *flows)


def word_to_double(word_bytes_col: Column) -> Column:
    """A 32-byte unsigned word as a double (limb by limb, so any width works)."""
    h = F.lower(F.hex(word_bytes_col))
    total = F.lit(0.0)
    for i in range(8):
        limb = F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("double")
        total = total + limb * F.lit(float(2 ** (32 * (7 - i))))
    return total


def swap_price(decimals0: int = 6, decimals1: int = 18) -> Column:
    """Price of token1 in units of token0 from the swap's sqrtPriceX96."""
    ratio = word_to_double(F.col("sqrt_price_x96_word")) / F.lit(float(2 ** 96))
    return F.lit(float(10 ** (decimals1 - decimals0))) / (ratio * ratio)


def pool_hourly_ohlc(swaps: DataFrame, pool: str, decimals0: int = 6, decimals1: int = 18) -> DataFrame:
    """Hourly open, high, low and close swap price of one pool (order: block, log index)."""
    priced = (swaps.filter(F.col("pool_address") == literal_bytes(pool))
              .select(utc_hour(F.col("block_time")).alias("hour"), "block_number", "log_index",
                      swap_price(decimals0, decimals1).alias("price")))
    order = F.struct("block_number", "log_index")
    return priced.groupBy("hour").agg(
        F.count(F.lit(1)).alias("swaps"), F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"))
