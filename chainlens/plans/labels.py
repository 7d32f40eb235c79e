"""Address-label checks and owner-level flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.constants import MAINNET_USDC
from chainlens.functions.calendar import utc_day
from chainlens.plans.common import TRANSFER_ROW_KEY, checked_sum, distinct_rows, token_rows, zero_decimal


def normalized_owner(c: Column) -> Column:
    """Owner name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def label_conflicts(owners: DataFrame) -> DataFrame:
    """Addresses with two or more distinct normalised owners on the same chain."""
    return (owners.groupBy("blockchain", "address")
            .agg(F.array_sort(F.collect_set(normalized_owner(F.col("account_owner")))).alias("owners"),
                 F.count(F.lit(1)).alias("label_rows"))
            .filter(F.size("owners") >= 2))


def owner_daily_netflow(transfers: DataFrame, owners: DataFrame, token: str = MAINNET_USDC,
                        chain: str = "ethereum") -> DataFrame:
    """Daily inflow, outflow and net flow of a token for each labelled owner.

    Transfers are first summed per (day, sender, recipient); each pair is then
    matched to the owners of either side, and flows inside one owner cancel out.
    """
    owner_map = (owners.filter(F.col("blockchain") == F.lit(chain))
                 .select("address", normalized_owner(F.col("account_owner")).alias("owner")).distinct())
    pairs = (distinct_rows(token_rows(transfers, token, chain).filter(F.col("amount_raw").isNotNull()),
                           TRANSFER_ROW_KEY, "block_time", "from_address", "to_address", "amount_raw")
             .groupBy(utc_day(F.col("block_time")).alias("day"), "from_address", "to_address")
             .agg(checked_sum(F.col("amount_raw")).alias("amount")))
    # Each pair is unpivoted into its two ends, so one scan and one join match both sides to owners.
    ends = F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(0).alias("is_in"), F.lit(1).alias("is_out")),
        F.struct(F.col("to_address").alias("address"), F.lit(1).alias("is_in"), F.lit(0).alias("is_out")))
    matched = (pairs.select("day", "from_address", "to_address", "amount", F.explode(ends).alias("end"))
               .select("day", "from_address", "to_address", "amount", "end.address", "end.is_in", "end.is_out")
               .join(owner_map, "address"))
    sides = (matched.groupBy("day", "from_address", "to_address", "owner")
             .agg(F.max("is_in").alias("is_in"), F.max("is_out").alias("is_out"), F.first("amount").alias("amount"))
             .filter(F.col("is_in") != F.col("is_out")))
    flows = (sides.groupBy("day", "owner")
             .agg(checked_sum(F.when(F.col("is_in") == 1, F.col("amount")).otherwise(zero_decimal())).alias("inflow"),
                  checked_sum(F.when(F.col("is_out") == 1, F.col("amount")).otherwise(zero_decimal()))
                  .alias("outflow")))
    return flows.withColumn("netflow", (F.col("inflow") - F.col("outflow")).cast("decimal(38,0)"))
