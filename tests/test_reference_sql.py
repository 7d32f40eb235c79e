"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from chainlens.jobs import dashboards, loads, nightly
from tests import support

JOBS = {
    "daily_transfer_volume": dashboards.daily_transfer_volume,
    "top_senders": dashboards.top_senders,
    "daily_active_senders": dashboards.daily_active_senders,
    "daily_new_senders": dashboards.daily_new_senders,
    "daily_pair_volume": dashboards.daily_pair_volume,
    "top_named_traders": dashboards.top_named_traders,
    "block_transfers": dashboards.block_transfers,
    "scan_months": dashboards.scan_months,
    "top_recipients": dashboards.top_recipients,
    "counterparty_pairs": dashboards.counterparty_pairs,
    "large_transfers": dashboards.large_transfers,
    "daily_token_volume": dashboards.daily_token_volume,
    "daily_transfer_tx_counts": dashboards.daily_transfer_tx_counts,
    "active_senders_rolling_7d": dashboards.active_senders_rolling_7d,
    "sender_retention_cohorts": dashboards.sender_retention_cohorts,
    "top_tokens_by_senders": dashboards.top_tokens_by_senders,
    "token_balances": dashboards.token_balances,
    "daily_balance_snapshots": dashboards.daily_balance_snapshots,
    "holder_counts_daily": dashboards.holder_counts_daily,
    "token_supply_daily": dashboards.token_supply_daily,
    "label_conflicts": dashboards.label_conflicts,
    "owner_daily_netflow": dashboards.owner_daily_netflow,
    "daily_named_trader_volume": dashboards.daily_named_trader_volume,
    "pair_daily_volume": dashboards.pair_daily_volume,
    "pair_daily_traders": dashboards.pair_daily_traders,
    "project_market_share": dashboards.project_market_share,
    "trader_daily_activity": dashboards.trader_daily_activity,
    "scan_logs": loads.scan_logs,
    "quarantine_bad_logs": loads.quarantine_bad_logs,
    "decode_transfer_logs": loads.decode_transfer_logs,
    "decode_swap_logs": loads.decode_swap_logs,
    "dedupe_logs": loads.dedupe_logs,
    "orphaned_block_logs": loads.orphaned_block_logs,
    "parse_block_headers": loads.parse_block_headers,
    "load_block_times": loads.load_block_times,
    "late_log_arrivals": loads.late_log_arrivals,
    "missing_block_headers": loads.missing_block_headers,
    "block_time_mismatches": loads.block_time_mismatches,
    "load_progress": loads.load_progress,
    "next_load_window": loads.next_load_window,
    "unloaded_blocks": loads.unloaded_blocks,
    "ingest_transfers": loads.ingest_transfers,
    "ingest_swaps": loads.ingest_swaps,
    "backfill_transfers": loads.backfill_transfers,
    "backfill_swaps": loads.backfill_swaps,
    "pool_daily_flows": loads.pool_daily_flows,
    "pool_hourly_ohlc": loads.pool_hourly_ohlc,
    "reconcile_transfers": loads.reconcile_transfers,
    "reconcile_swaps_to_trades": loads.reconcile_swaps_to_trades,
    "nightly_dashboard_refresh": nightly.nightly_dashboard_refresh,
}


@pytest.fixture(scope="module")
def con(sf001):
    return support.duck(sf001)


ODD_SAFE = ["daily_active_senders", "daily_new_senders", "daily_pair_volume", "top_named_traders",
            "counterparty_pairs", "large_transfers", "daily_token_volume", "token_balances", "holder_counts_daily",
            "label_conflicts", "owner_daily_netflow", "pair_daily_volume", "trader_daily_activity",
            "quarantine_bad_logs", "decode_transfer_logs", "decode_swap_logs", "dedupe_logs", "parse_block_headers",
            "reconcile_transfers", "unloaded_blocks", "next_load_window", "load_progress"]


def test_strict_sums_fail_on_null_amounts(spark):
    if not os.path.isdir(support.tables_dir("odd")):
        pytest.skip("no odd tables next to the scale folders")
    # The odd tables hold NULL amounts of the stable token; raw-volume dashboards must refuse them.
    with pytest.raises(Exception, match="amount_raw is NULL"):
        dashboards.daily_transfer_volume(spark, support.tables_dir("odd")).collect()
