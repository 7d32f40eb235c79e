"""Dashboard and analytics jobs over the warehouse tables (transfers, trades, labels)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_PAIRS
from chainlens.plans import balances, labels, trades, transfers
from chainlens.sources.tables import Tables

DEPLOYMENT_TOKEN = STABLE_TOKEN
LAST_WEEK_AS_OF = "2025-12-31"


def daily_transfer_volume(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN,
                          chain: str = "ethereum", from_month="2025-10-01", limit: int = 30) -> DataFrame:
    """Raw transfer volume of the token per UTC day, newest 30 days."""
    return transfers.daily_transfer_volume(Tables(spark, tables_dir).token_transfers, token, chain, from_month, limit)


def top_senders(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN, chain: str = "ethereum",
                since="2025-11-24", limit: int = 20) -> DataFrame:
    """Top 20 senders of the token since a date."""
    return transfers.top_senders(Tables(spark, tables_dir).token_transfers, token, chain, since, limit)


def top_recipients(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN, chain: str = "ethereum",
                   since="2025-11-24", limit: int = 20) -> DataFrame:
    """Top 20 recipients of the token since a date."""
    return transfers.top_recipients(Tables(spark, tables_dir).token_transfers, token, chain, since, limit)


def top_labelled_senders(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN,
                         chain: str = "ethereum", since="2025-11-25", limit: int = 30) -> DataFrame:
    """Top 30 labelled senders of the token since a date, per owner label."""
    t = Tables(spark, tables_dir)
    return transfers.top_labelled_senders(t.token_transfers, t.owner_labels, token, chain, since, limit)


def daily_active_senders(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN,
                         from_month="2025-10-01", limit: int = 30) -> DataFrame:
    """Exact distinct senders per UTC day over every chain, newest 30 days."""
    return transfers.daily_active_senders(Tables(spark, tables_dir).token_transfers, token, from_month, limit)


def daily_new_senders(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN, chain: str = "ethereum",
                      since="2025-11-01", limit: int = 30) -> DataFrame:
    """First-time senders per UTC day since a date, newest 30 days."""
    return transfers.daily_new_senders(Tables(spark, tables_dir).token_transfers, token, chain, since, limit)


def block_transfers(spark: SparkSession, tables_dir: str, block_number: int | None = None,
                    token: str = DEPLOYMENT_TOKEN, chain: str = "ethereum") -> DataFrame:
    """Spot check: every stored transfer row of the token in one block (default: its latest block)."""
    table = Tables(spark, tables_dir).token_transfers
    if block_number is None:
        block_number = transfers.latest_block_with_transfers(table, token, chain)
        if block_number is None:
            block_number = -1
    return transfers.block_transfers(table, block_number, token, chain)


def scan_months(spark: SparkSession, tables_dir: str, from_month="2025-11-01") -> DataFrame:
    """Warehouse transfer rows from a month onward, unchanged."""
    return transfers.scan_months(Tables(spark, tables_dir).token_transfers, from_month)


def counterparty_pairs(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN,
                       chain: str = "ethereum", since="2025-11-01", limit: int = 50) -> DataFrame:
    """The 50 most frequent sender-recipient pairs of the token since a date."""
    return transfers.counterparty_pairs(Tables(spark, tables_dir).token_transfers, token, chain, since, limit)


def large_transfers(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN, chain: str = "ethereum",
                    min_amount: int = 100_000_000_000) -> DataFrame:
    """Whale monitor: distinct transfers of the token at or above a raw amount."""
    return transfers.large_transfers(Tables(spark, tables_dir).token_transfers, token, chain, min_amount)


def daily_token_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transfers, distinct senders and raw volume of every token on every chain."""
    return transfers.daily_token_volume(Tables(spark, tables_dir).token_transfers)


def daily_transfer_tx_counts(spark: SparkSession, tables_dir: str, token: str | None = DEPLOYMENT_TOKEN,
                             chain: str = "ethereum") -> DataFrame:
    """Transfer rows versus distinct transactions per token and day."""
    return transfers.daily_transfer_tx_counts(Tables(spark, tables_dir).token_transfers, token, chain)


def active_senders_rolling_7d(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN,
                              chain: str = "ethereum") -> DataFrame:
    """Distinct senders over the trailing seven days, for every day."""
    return transfers.active_senders_rolling_7d(Tables(spark, tables_dir).token_transfers, token, chain)


def sender_retention_cohorts(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN,
                             chain: str = "ethereum") -> DataFrame:
    """Weekly sender retention cohorts of the token."""
    return transfers.sender_retention_cohorts(Tables(spark, tables_dir).token_transfers, token, chain)


def top_tokens_by_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain and day, the ten tokens with the most distinct senders."""
    return transfers.top_tokens_by_senders(Tables(spark, tables_dir).token_transfers)


def token_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net balance change of every address in every token."""
    return balances.token_balances(Tables(spark, tables_dir).token_transfers)


def daily_balance_snapshots(spark: SparkSession, tables_dir: str, token: str | None = DEPLOYMENT_TOKEN) -> DataFrame:
    """End-of-day running balances of the token's addresses."""
    return balances.daily_balance_snapshots(Tables(spark, tables_dir).token_transfers, token)


def holder_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders with a positive balance at the end of each token day."""
    return balances.holder_counts_daily(Tables(spark, tables_dir).token_transfers)


def token_supply_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minted and burned amounts and the running supply change per token."""
    return balances.token_supply_daily(Tables(spark, tables_dir).token_transfers)


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with conflicting owner labels on one chain."""
    return labels.label_conflicts(Tables(spark, tables_dir).owner_labels)


def owner_daily_netflow(spark: SparkSession, tables_dir: str, token: str = DEPLOYMENT_TOKEN,
                        chain: str = "ethereum") -> DataFrame:
    """Daily token flows into and out of each labelled owner."""
    t = Tables(spark, tables_dir)
    return labels.owner_daily_netflow(t.token_transfers, t.owner_labels, token, chain)


def daily_pair_volume(spark: SparkSession, tables_dir: str, as_of=LAST_WEEK_AS_OF, chain: str = "ethereum",
                      project: str = "uniswap", pairs=STABLE_WRAPPED_PAIRS, days: int = 7,
                      limit: int = 30) -> DataFrame:
    """USD volume of the stable/wrapped pair per day over the last week."""
    return trades.daily_pair_volume(Tables(spark, tables_dir).dex_trades, as_of, chain, project, pairs, days, limit)


def top_named_traders(spark: SparkSession, tables_dir: str, as_of=LAST_WEEK_AS_OF, pairs=STABLE_WRAPPED_PAIRS,
                      days: int = 7, limit: int = 20) -> DataFrame:
    """Top 20 named traders of the stable/wrapped pair over the last week."""
    t = Tables(spark, tables_dir)
    return trades.top_named_traders(t.dex_trades, t.ens_labels, as_of, pairs, days, limit)


def daily_named_trader_volume(spark: SparkSession, tables_dir: str, as_of=LAST_WEEK_AS_OF,
                              pairs=STABLE_WRAPPED_PAIRS, days: int = 7, top: int = 20) -> DataFrame:
    """Per day over the last week, the top 20 named traders of the pair."""
    t = Tables(spark, tables_dir)
    return trades.daily_named_trader_volume(t.dex_trades, t.ens_labels, as_of, pairs, days, top)


def pair_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily USD volume and trades per chain, project and merged pair."""
    return trades.pair_daily_volume(Tables(spark, tables_dir).dex_trades)


def pair_daily_traders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct traders per merged pair and day."""
    return trades.pair_daily_traders(Tables(spark, tables_dir).dex_trades)


def project_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's share of its chain's daily USD volume."""
    return trades.project_market_share(Tables(spark, tables_dir).dex_trades)


def trader_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader and day: trades, pairs, chains and USD volume."""
    return trades.trader_daily_activity(Tables(spark, tables_dir).dex_trades)
