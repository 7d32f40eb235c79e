"""Balances, holders and supply from a decoded token-transfer table.

Each distinct transfer row is unpivoted into a debit of the sender and a
credit of the recipient; everything else is grouped sums and running sums
over per-day rows, so a window never holds more than one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.constants import ZERO_ADDRESS
from chainlens.functions.calendar import utc_day
from chainlens.functions.hexcodec import literal_bytes
from chainlens.plans.common import TRANSFER_ROW_KEY, checked_sum, distinct_rows, negate, token_rows, zero_decimal


def _movements(transfers: DataFrame, token: str | None = None) -> DataFrame:
    """One credit row per recipient and one debit row per sender of each distinct row with an amount."""
    rows = distinct_rows(token_rows(transfers, token, None).filter(F.col("amount_raw").isNotNull()), TRANSFER_ROW_KEY,
                         "contract_address", "block_time", "from_address", "to_address", "amount_raw")
    sides = F.array(
        F.struct(F.col("to_address").alias("address"), F.col("amount_raw").alias("delta"),
                 F.lit(1).alias("is_in"), F.lit(0).alias("is_out")),
        F.struct(F.col("from_address").alias("address"), negate(F.col("amount_raw")).alias("delta"),
                 F.lit(0).alias("is_in"), F.lit(1).alias("is_out")),
    )
    return rows.select("blockchain", F.col("contract_address").alias("token_address"),
                       utc_day(F.col("block_time")).alias("day"), F.explode(sides).alias("m")).select(
        "blockchain", "token_address", "day", "m.address", "m.delta", "m.is_in", "m.is_out")


def token_balances(transfers: DataFrame) -> DataFrame:
    """Net balance change (received minus sent) of every address in every token."""
    return (_movements(transfers).groupBy("blockchain", "token_address", "address")
            .agg(checked_sum(F.col("delta")).alias("balance_raw"),
                 F.sum("is_in").cast("long").alias("transfers_in"),
                 F.sum("is_out").cast("long").alias("transfers_out")))


def daily_balance_snapshots(transfers: DataFrame, token: str | None = None) -> DataFrame:
    """End-of-day running balance of each address on each day it moved the token."""
    daily = (_movements(transfers, token).groupBy("blockchain", "token_address", "address", "day")
             .agg(checked_sum(F.col("delta")).alias("net_change")))
    w = (Window.partitionBy("blockchain", "token_address", "address").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("balance_end", checked_sum(F.col("net_change"), w))


def holder_counts_daily(transfers: DataFrame) -> DataFrame:
    """Addresses (not the zero address) with a positive running balance at the end of each token day.

    Only days where an address's balance crosses zero change the count, so
    the count is a running sum of crossings over the token's days.
    """
    snaps = daily_balance_snapshots(transfers).filter(F.col("address") != literal_bytes(ZERO_ADDRESS))
    w = Window.partitionBy("blockchain", "token_address", "address").orderBy("day")
    prev = F.lag("balance_end", 1).over(w)
    crossings = snaps.select(
        "blockchain", "token_address", "day",
        (F.when(F.col("balance_end") > 0, 1).otherwise(0)
         - F.when(F.coalesce(prev, zero_decimal()) > 0, 1).otherwise(0)).alias("delta"))
    per_day = crossings.groupBy("blockchain", "token_address", "day").agg(F.sum("delta").alias("delta"))
    # Copies share their day, so the token days need no row deduplication, only a combined distinct.
    token_days = (transfers.where("amount_raw IS NOT NULL")
                  .select("blockchain", F.col("contract_address").alias("token_address"), utc_day(F.col("block_time")).alias("day"))
                  .distinct())
    running = (Window.partitionBy("blockchain", "token_address").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (token_days.join(per_day, ["blockchain", "token_address", "day"], "left")
            .withColumn("holders", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("long"))
            .select("blockchain", "token_address", "day", "holders"))


def token_supply_daily(transfers: DataFrame) -> DataFrame:
    """Daily minted and burned amounts per token and the running net supply change."""
    zero = literal_bytes(ZERO_ADDRESS)
    # Copies agree on every column, so mint and burn rows are picked before the deduplicating shuffle.
    rows = distinct_rows(transfers.filter(
        F.col("amount_raw").isNotNull() & ((F.col("from_address") == zero) | (F.col("to_address") == zero))),
        TRANSFER_ROW_KEY, "contract_address", "block_time", "from_address", "to_address", "amount_raw")
    daily = (rows.groupBy("blockchain", F.col("contract_address").alias("token_address"),
                          utc_day(F.col("block_time")).alias("day"))
             .agg(checked_sum(F.when(F.col("from_address") == zero, F.col("amount_raw"))
                              .otherwise(zero_decimal())).alias("minted"),
                  checked_sum(F.when(F.col("to_address") == zero, F.col("amount_raw"))
                              .otherwise(zero_decimal())).alias("burned")))
    running = (Window.partitionBy("blockchain", "token_address").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.withColumn("net_supply_change", (F.col("minted") - F.col("burned")).cast("decimal(38,0)"))
            .withColumn("cumulative_supply_change", checked_sum(F.col("net_supply_change"), running)))
