"""Who may move whose tokens, from approval events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.plans.common import checked_sum


def open_approvals(approvals: DataFrame) -> DataFrame:
    """The latest approval of each token, owner and spender, unless it is 0; ``approvals`` as decoded from logs."""
    key = ["token_address", "owner", "spender"]
    latest = approvals.groupBy(*key).agg(F.max(F.struct("block_number", "log_index", "tx_hash", "allowance_word", "allowance_raw")).alias("last"))
    word = F.col("last.allowance_word")
    return latest.where(word != F.unhex(F.lit("00" * 32))).select(
        *key, "last.allowance_raw", "last.allowance_word", (word == F.unhex(F.lit("ff" * 32))).alias("unlimited"), "last.block_number")


def approval_exposure(approvals: DataFrame, balances: DataFrame, chain: str = "ethereum") -> DataFrame:
    """What each spender could take of each token now: the smaller of allowance and balance, summed over the owners.

    An allowance too wide for 38 digits exceeds any balance.
    """
    held = balances.where((F.col("blockchain") == chain) & (F.col("balance_raw") > 0)).select(
        "token_address", F.col("address").alias("owner"), "balance_raw")
    return (approvals.join(held, ["token_address", "owner"]).groupBy("token_address", "spender")
            .agg(F.count(F.lit(1)).alias("owners"), checked_sum(F.least("allowance_raw", "balance_raw")).alias("at_risk_raw")))
