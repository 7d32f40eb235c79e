"""Dashboard queries over a decoded token-transfer table.

Input columns: ``blockchain, block_month, block_time, block_number, tx_hash,
evt_index, contract_address, from_address, to_address, amount_raw``. Amounts
are raw base units (never scaled by decimals). Days are UTC. Top-k results
break ties on their group keys, so they are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.constants import MAINNET_USDC
from chainlens.functions.calendar import as_date, utc_day, week_start
from chainlens.plans.common import (TRANSFER_ROW_KEY, checked_sum, distinct_rows, since_filter, strict_amount,
                                    token_rows)


def daily_transfer_volume(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum",
                          from_month="2025-10-01", limit: int = 30) -> DataFrame:
    """Raw volume of one token per UTC day, newest ``limit`` days with transfers.

    Repeated rows count every time. A NULL amount or a total beyond 38 digits fails the query.
    """
    rows = token_rows(transfers, token, chain).filter(F.col("block_month") >= F.lit(as_date(from_month)))
    return (rows.groupBy(utc_day(F.col("block_time")).alias("day"))
            .agg(checked_sum(strict_amount(F.col("amount_raw"))).alias("volume_usdc"))
            .orderBy(F.col("day").desc()).limit(limit))


def top_senders(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum",
                since="2025-11-24", limit: int = 20) -> DataFrame:
    """Senders of one token since a date by total sent; ``tx_count`` counts rows, repeats included."""
    rows = token_rows(transfers, token, chain).filter(since_filter(since))
    return (rows.groupBy(F.col("from_address").alias("sender"))
            .agg(F.count(F.lit(1)).alias("tx_count"), checked_sum(strict_amount(F.col("amount_raw"))).alias("total_sent"))
            .orderBy(F.col("total_sent").desc(), F.col("sender").asc()).limit(limit))


def top_recipients(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum",
                   since="2025-11-24", limit: int = 20) -> DataFrame:
    """Recipients of one token since a date by total received."""
    rows = token_rows(transfers, token, chain).filter(since_filter(since))
    return (rows.groupBy(F.col("to_address").alias("recipient"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 checked_sum(strict_amount(F.col("amount_raw"))).alias("total_received"))
            .orderBy(F.col("total_received").desc(), F.col("recipient").asc()).limit(limit))


def top_labelled_senders(transfers: DataFrame, owners: DataFrame, token: str = MAINNET_USDC,
                         chain: str = "ethereum", since="2025-11-25", limit: int = 30) -> DataFrame:
    """Senders that carry an owner label on the chain, by amount sent, per label row.

    Label rows are used as stored: a repeated label row counts the transfers
    twice and a second owner gives a second group. Transfers are summed per
    sender before the join, so a hot sender costs one row there.
    """
    per_sender = (token_rows(transfers, token, chain).filter(since_filter(since))
                  .groupBy(F.col("from_address").alias("sender"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_raw").alias("_sum")))
    labels = owners.filter(F.col("blockchain") == F.lit(chain)).select(
        F.col("address").alias("sender"), "account_owner", "contract_name")
    joined = per_sender.join(labels, "sender", "inner")
    return (joined.groupBy("sender", F.lit(chain).alias("blockchain"), "account_owner", "contract_name")
            .agg(F.sum("_n").alias("tx_count"), F.sum("_sum").cast("decimal(38,0)").alias("total_sent"))
            .orderBy(F.col("total_sent").desc(), F.col("sender").asc(), F.col("account_owner").asc_nulls_first(),
                     F.col("contract_name").asc_nulls_first())
            .limit(limit))


def daily_active_senders(transfers: DataFrame, token: str = MAINNET_USDC, from_month="2025-10-01",
                         limit: int = 30) -> DataFrame:
    """Exact distinct senders of one token per UTC day over every chain, newest ``limit`` days."""
    rows = token_rows(transfers, token, None).filter(F.col("block_month") >= F.lit(as_date(from_month)))
    return (rows.groupBy(utc_day(F.col("block_time")).alias("day"))
            .agg(F.count_distinct("from_address").alias("daily_active_senders"))
            .orderBy(F.col("day").desc()).limit(limit))


def daily_new_senders(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum",
                      since="2025-11-01", limit: int = 30) -> DataFrame:
    """Senders whose first day over the whole history falls on each day since ``since``."""
    first = (token_rows(transfers, token, chain)
             .groupBy("from_address").agg(F.min(utc_day(F.col("block_time"))).alias("first_day")))
    return (first.filter(F.col("first_day") >= F.lit(as_date(since)))
            .groupBy("first_day").agg(F.count(F.lit(1)).alias("new_senders_that_day"))
            .orderBy(F.col("first_day").desc()).limit(limit))


def block_transfers(transfers: DataFrame, block_number: int, token: str = MAINNET_USDC,
                    chain: str = "ethereum") -> DataFrame:
    """Every stored row of one token in one block, repeats as stored."""
    return token_rows(transfers, token, chain).filter(F.col("block_number") == F.lit(block_number))


def latest_block_with_transfers(transfers: DataFrame, token: str, chain: str = "ethereum") -> int | None:
    """Highest block holding a row of the token on the chain (a scalar)."""
    row = token_rows(transfers, token, chain).agg(F.max("block_number").alias("b")).first()
    return row["b"] if row else None


def scan_months(transfers: DataFrame, from_month="2025-11-01") -> DataFrame:
    """Rows from a month onward, unchanged; prunes month partitions of a partitioned table."""
    return transfers.filter(F.col("block_month") >= F.lit(as_date(from_month)))


def counterparty_pairs(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum",
                       since="2025-11-01", limit: int = 50) -> DataFrame:
    """Most frequent ordered sender-recipient pairs since a date, with the amount moved."""
    rows = distinct_rows(token_rows(transfers, token, chain).filter(since_filter(since)), TRANSFER_ROW_KEY,
                         "from_address", "to_address", "amount_raw")
    return (rows.groupBy("from_address", "to_address")
            .agg(F.count(F.lit(1)).alias("transfers"), checked_sum(F.col("amount_raw")).alias("total_raw"))
            .orderBy(F.col("transfers").desc(), F.col("total_raw").desc_nulls_last(),
                     F.col("from_address").asc(), F.col("to_address").asc())
            .limit(limit))


def large_transfers(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum",
                    min_amount: int = 100_000_000_000) -> DataFrame:
    """Distinct rows of one token at or above an amount threshold (NULL amounts never qualify)."""
    rows = token_rows(transfers, token, chain).filter(F.col("amount_raw") >= F.lit(min_amount).cast("decimal(38,0)"))
    return distinct_rows(rows, TRANSFER_ROW_KEY)


def daily_token_volume(transfers: DataFrame) -> DataFrame:
    """Per chain, token and UTC day: distinct rows, distinct senders and raw volume."""
    rows = distinct_rows(transfers, TRANSFER_ROW_KEY, "contract_address", "block_time", "from_address", "amount_raw")
    return (rows.groupBy("blockchain", F.col("contract_address").alias("token_address"),
                         utc_day(F.col("block_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("transfers"), F.count_distinct("from_address").alias("distinct_senders"),
                 checked_sum(F.col("amount_raw")).alias("volume_raw")))


def daily_transfer_tx_counts(transfers: DataFrame, token: str | None = None, chain: str = "ethereum") -> DataFrame:
    """Per token and day: rows, distinct transactions, and transactions with two or more rows."""
    rows = distinct_rows(token_rows(transfers, token, chain), TRANSFER_ROW_KEY, "contract_address", "block_time")
    per_tx = (rows.groupBy(F.col("contract_address").alias("token_address"),
                           utc_day(F.col("block_time")).alias("day"), "tx_hash")
              .agg(F.count(F.lit(1)).alias("_n")))
    return (per_tx.groupBy("token_address", "day")
            .agg(F.sum("_n").alias("transfer_rows"), F.count(F.lit(1)).alias("distinct_transactions"),
                 F.sum(F.when(F.col("_n") >= 2, 1).otherwise(0)).cast("long").alias("multi_transfer_transactions")))


def active_senders_rolling_7d(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum") -> DataFrame:
    """Distinct senders over each trailing seven-day window, for every day from the first to the last.

    Each (sender, day) pair is spread to the seven windows that contain it,
    then counted per window day; days without senders are filled with 0.
    """
    pairs = (token_rows(transfers, token, chain)
             .select("from_address", utc_day(F.col("block_time")).alias("d")).distinct())
    spread = (pairs.select("from_address", F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), 6))).alias("day"))
              .groupBy("day").agg(F.count_distinct("from_address").alias("n")))
    # The spread runs from the first active day to six days past the last, so the small per-day
    # result gives the calendar bounds without a second scan.
    bounds = spread.agg(F.min("day").alias("lo"), F.date_sub(F.max("day"), 6).alias("hi"))
    calendar = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("day"))
    return (calendar.join(spread, "day", "left")
            .select("day", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("active_senders_7d")))


def sender_retention_cohorts(transfers: DataFrame, token: str = MAINNET_USDC, chain: str = "ethereum") -> DataFrame:
    """Weekly (Monday, UTC) retention: cohort members active in each later week."""
    sender_weeks = (token_rows(transfers, token, chain)
                    .select("from_address", week_start(utc_day(F.col("block_time"))).alias("week")).distinct())
    by_sender = Window.partitionBy("from_address")
    tagged = sender_weeks.withColumn("cohort_week", F.min("week").over(by_sender))
    counts = (tagged.groupBy("cohort_week",
                             (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int").alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active_senders")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_senders"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week_offset", size.alias("cohort_size"), "active_senders")


def top_tokens_by_senders(transfers: DataFrame, top: int = 10) -> DataFrame:
    """Per chain and UTC day, the ``top`` tokens by distinct senders (ties by token bytes)."""
    per_token = (transfers.groupBy("blockchain", utc_day(F.col("block_time")).alias("day"),
                                   F.col("contract_address").alias("token_address"))
                 .agg(F.count_distinct("from_address").alias("distinct_senders")))
    w = Window.partitionBy("blockchain", "day").orderBy(F.col("distinct_senders").desc(), F.col("token_address").asc())
    return (per_token.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("blockchain", "day", "rank", "token_address", "distinct_senders"))


def block_time_mismatches(transfers: DataFrame, headers: DataFrame, chain: str = "ethereum") -> DataFrame:
    """(block, warehouse time) pairs that disagree with the header time or have no header."""
    per_block = (transfers.filter(F.col("blockchain") == F.lit(chain))
                 .groupBy("block_number", F.col("block_time").alias("warehouse_time"))
                 .agg(F.count(F.lit(1)).alias("transfer_rows")))
    joined = per_block.join(headers.select("block_number", F.col("block_time").alias("header_time")),
                            "block_number", "left")
    return (joined.filter(F.col("header_time").isNull() | (F.col("header_time") != F.col("warehouse_time")))
            .select("block_number", "warehouse_time", "header_time", "transfer_rows"))
