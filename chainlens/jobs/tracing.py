"""Jobs that follow money: where it went, what it was worth, who gained and who may still take it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_POOL, WRAPPED_TOKEN
from chainlens.operators import ingest
from chainlens.operators.decode import agreed_per_key, decode_approvals, decode_swaps
from chainlens.operators.validate import valid_logs
from chainlens.plans import approvals, balances, swaps, tracing
from chainlens.session import materialize, scratch_scope
from chainlens.sources.headers import block_times
from chainlens.sources.tables import Tables


def _stored(spark: SparkSession, plan, purpose: str) -> DataFrame:
    """The result of ``plan()``, written out, so that the tables it needed on the way can go."""
    with scratch_scope(spark):
        return materialize(plan(), purpose, outlive=True)


def _pool_swaps(t: Tables, pool: str) -> DataFrame:
    """All swaps of the pool whose copies don't contradict each other."""
    return decode_swaps(ingest.select_logs(ingest.swap_load(pool), t.chain_logs)[0], agreed_per_key)


def trace_token_funds(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN, chain: str = "ethereum",
                      source: bytes | None = None) -> DataFrame:
    """Who could have received a token's money from one address, by default its busiest sender, and how."""
    return _stored(spark, lambda: tracing.trace_funds(Tables(spark, tables_dir).token_transfers, token, chain, source), "traced-funds")


def funding_trees(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN, chain: str = "ethereum") -> DataFrame:
    """Every address with its first funder and the source of its family."""
    return _stored(spark, lambda: tracing.funding_trees(Tables(spark, tables_dir).token_transfers, token, chain), "funding-trees")


def exchange_deposit_addresses(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN, chain: str = "ethereum") -> DataFrame:
    """Unlabelled addresses that pass a token on to one exchange only."""
    t = Tables(spark, tables_dir)
    return _stored(spark, lambda: tracing.deposit_addresses(t.token_transfers, t.owner_labels, token, chain), "deposit-addresses")


def wrapped_transfer_values(spark: SparkSession, tables_dir: str, token: str = WRAPPED_TOKEN, pool: str = STABLE_WRAPPED_POOL,
                            decimals0: int = 6, decimals1: int = 18) -> DataFrame:
    """Every transfer of the wrapped token at the pool price of that moment."""
    t = Tables(spark, tables_dir)
    return _stored(spark, lambda: swaps.transfer_values(_pool_swaps(t, pool), t.token_transfers, token, decimals0=decimals0,
                                                        decimals1=decimals1), "transfer-values")


def match_trade_lots(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL) -> DataFrame:
    """Each trader's sales of the pool's token1 matched to earlier purchases, first in, first out."""
    t = Tables(spark, tables_dir)
    return _stored(spark, lambda: swaps.match_lots(swaps.with_trader(_pool_swaps(t, pool), t.dex_trades)), "trade-lots")


def sandwiched_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swaps of every pool that lie between two opposite swaps of one attacker."""
    return swaps.sandwiched(decode_swaps(valid_logs(Tables(spark, tables_dir).chain_logs), agreed_per_key))


def open_approvals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who may still move whose tokens."""
    return approvals.open_approvals(decode_approvals(valid_logs(Tables(spark, tables_dir).chain_logs)))


def approval_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each token every approved spender could take now."""
    return approvals.approval_exposure(open_approvals(spark, tables_dir), balances.token_balances(Tables(spark, tables_dir).token_transfers))


def circular_transfer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses that pass a token round in circles, for every token and chain."""
    return _stored(spark, lambda: tracing.circular_groups(Tables(spark, tables_dir).token_transfers), "circular-groups")


def trader_markouts(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL, horizon_seconds: int = 300) -> DataFrame:
    """What each trader of a pool paid and received, at the pool price shortly after each swap."""
    t = Tables(spark, tables_dir)
    return _stored(spark, lambda: swaps.markouts(ingest.with_block_time(_pool_swaps(t, pool), block_times(t.header_batches)), t.dex_trades,
                                                 horizon_seconds), "markouts")
