"""Load, backfill, monitoring and reconciliation jobs over raw logs and header responses.

Jobs that write create a fresh store under the session's shared checkpoint
folder (``spark.checkpoint.dir``) unless a store root is given, and return
the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_POOL, TRANSFER_TOPIC, TRANSFERS_LOAD
from chainlens.functions.hexcodec import hex_to_long
from chainlens.operators import decode as decode_ops
from chainlens.operators import ingest, sinks, validate
from chainlens.operators.sinks import Store
from chainlens.plans import loads, pools, reconcile
from chainlens.session import materialize, new_run_dir, scratch_scope
from chainlens.sources import headers as header_src
from chainlens.sources.tables import Tables


def _store(spark: SparkSession, purpose: str, store_root: str | None) -> Store:
    return Store(spark, store_root or new_run_dir(spark, purpose))


def _headers(t: Tables) -> DataFrame:
    return header_src.block_times(t.header_batches)


def _log_span(logs: DataFrame) -> tuple[int | None, int | None]:
    row = logs.agg(F.min(hex_to_long(F.col("block_number"))), F.max(hex_to_long(F.col("block_number")))).first()
    return row[0], row[1]


# ---------------------------------------------------------------------------
# Raw-log inspection


def scan_logs(spark: SparkSession, tables_dir: str, address: str = STABLE_TOKEN, topic0: str = TRANSFER_TOPIC,
              from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    """Raw logs of one contract and event in an inclusive block range (default: the whole span)."""
    logs = Tables(spark, tables_dir).chain_logs
    return ingest.pending_logs(logs.filter(validate.matches_contract(address, topic0)), from_block, to_block)


def quarantine_bad_logs(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write every malformed raw log with its first failure reason to a quarantine table."""
    store = _store(spark, "quarantine", store_root)
    bad = materialize(validate.quarantine_bad_logs(Tables(spark, tables_dir).chain_logs), "quarantine-report")
    sinks.insert_if_absent(store, sinks.QUARANTINE, bad.dropDuplicates(list(sinks.QUARANTINE.key)))
    # The report lists every failing row, repeats included; the table keeps each distinct row once.
    return bad


def decode_transfer_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ERC-20 Transfer log decoded, one row per log key."""
    return decode_ops.decode_transfer_logs(Tables(spark, tables_dir).chain_logs)


def decode_swap_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Swap log decoded with signed amounts, one row per log key."""
    return decode_ops.decode_swap_logs(Tables(spark, tables_dir).chain_logs)


def dedupe_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalised row per log key with copy count and first arrival."""
    return decode_ops.dedupe_logs(Tables(spark, tables_dir).chain_logs)


def orphaned_block_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log keys seen under several block numbers."""
    return decode_ops.orphaned_block_logs(Tables(spark, tables_dir).chain_logs)


def parse_block_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per valid header item of the batch responses."""
    return header_src.parse_block_headers(Tables(spark, tables_dir).header_batches)


def late_log_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per block day: rows, rows arriving over an hour late, and the largest lag."""
    t = Tables(spark, tables_dir)
    return loads.late_log_arrivals(t.chain_logs, _headers(t), threshold_seconds)


def missing_block_headers(spark: SparkSession, tables_dir: str, address: str | None = STABLE_TOKEN,
                          topic0: str | None = TRANSFER_TOPIC) -> DataFrame:
    """Blocks with valid matching logs but no valid header."""
    t = Tables(spark, tables_dir)
    return loads.missing_block_headers(t.chain_logs, _headers(t), address, topic0)


def block_time_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse ethereum block times that disagree with headers or have none."""
    from chainlens.plans.transfers import block_time_mismatches as plan
    t = Tables(spark, tables_dir)
    return plan(t.token_transfers, _headers(t))


def linked_block_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the fetched headers form an unbroken chain, and the blocks whose headers contradict each other."""
    with scratch_scope(spark):
        return materialize(loads.linked_block_spans(header_src.parse_block_headers(Tables(spark, tables_dir).header_batches)), "spans", outlive=True)


# ---------------------------------------------------------------------------
# Ledger


def load_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: cursor, first block and blocks recorded."""
    return loads.load_progress(Tables(spark, tables_dir).load_ledger)


def next_load_window(spark: SparkSession, tables_dir: str, load_table: str = TRANSFERS_LOAD,
                     address: str = STABLE_TOKEN, topic0: str = TRANSFER_TOPIC, head: int | None = None,
                     max_lookback: int | None = 100) -> DataFrame:
    """The next incremental window of a load and the logs pending in it."""
    t = Tables(spark, tables_dir)
    return loads.next_load_window(t.load_ledger, t.chain_logs, load_table, address, topic0, head, max_lookback)


def unloaded_blocks(spark: SparkSession, tables_dir: str, load_table: str = TRANSFERS_LOAD,
                    address: str = STABLE_TOKEN, topic0: str = TRANSFER_TOPIC) -> DataFrame:
    """Blocks at or below the cursor holding matching logs but missing from the ledger."""
    t = Tables(spark, tables_dir)
    return loads.unloaded_blocks(t.load_ledger, t.chain_logs, load_table, address, topic0)


# ---------------------------------------------------------------------------
# Loads


def load_block_times(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Turn header batch responses into ``block_cache`` (insert-if-absent); returns the table."""
    store = _store(spark, "block_times", store_root)
    with scratch_scope(spark):
        sinks.insert_if_absent(store, sinks.BLOCK_CACHE, _headers(Tables(spark, tables_dir)))
    return store.read(sinks.BLOCK_CACHE)


def ingest_transfers(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN, head: int | None = None,
                     max_lookback: int | None = None, store_root: str | None = None) -> DataFrame:
    """Incremental load of the token's transfers, resuming from the recorded ledger."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ingest_transfers", store_root)
    with scratch_scope(spark):
        store.seed_ledger(t.load_ledger)
        ingest.ingest_transfers(store, t.chain_logs, _headers(t), token, head=head, max_lookback=max_lookback)
    return store.read(sinks.TRANSFERS)


def ingest_swaps(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL, head: int | None = None,
                 max_lookback: int | None = None, store_root: str | None = None) -> DataFrame:
    """Incremental load of the pool's swaps, resuming from the recorded ledger."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ingest_swaps", store_root)
    with scratch_scope(spark):
        store.seed_ledger(t.load_ledger)
        ingest.ingest_swaps(store, t.chain_logs, _headers(t), pool, head=head, max_lookback=max_lookback)
    return store.read(sinks.SWAPS)


def backfill_transfers(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN,
                       from_block: int | None = None, to_block: int | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Load the token's transfers of an explicit range (default: the whole span of the logs)."""
    t = Tables(spark, tables_dir)
    logs = t.chain_logs
    if from_block is None or to_block is None:
        lo, hi = _log_span(logs)
        from_block = lo if from_block is None else from_block
        to_block = hi if to_block is None else to_block
    store = _store(spark, "backfill_transfers", store_root)
    with scratch_scope(spark):
        ingest.backfill(store, ingest.transfer_load(token), logs, _headers(t), from_block, to_block)
    return store.read(sinks.TRANSFERS)


def backfill_swaps(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL,
                   from_block: int | None = None, to_block: int | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Load the pool's swaps of an explicit range (default: the whole span of the logs)."""
    t = Tables(spark, tables_dir)
    logs = t.chain_logs
    if from_block is None or to_block is None:
        lo, hi = _log_span(logs)
        from_block = lo if from_block is None else from_block
        to_block = hi if to_block is None else to_block
    store = _store(spark, "backfill_swaps", store_root)
    with scratch_scope(spark):
        ingest.backfill(store, ingest.swap_load(pool), logs, _headers(t), from_block, to_block)
    return store.read(sinks.SWAPS)


# ---------------------------------------------------------------------------
# Analytics over decoded logs


def exact_token_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact full-width daily transfer volume per token from raw logs."""
    t = Tables(spark, tables_dir)
    decoded = decode_ops.decode_transfer_logs(t.chain_logs)
    timed = decoded.join(_headers(t), "block_number", "inner")
    return pools.exact_token_volume(timed)


def _pool_swaps(t: Tables, pool: str) -> DataFrame:
    return ingest.store_rows(ingest.swap_load(pool), t.chain_logs, _headers(t))


def pool_daily_flows(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL) -> DataFrame:
    """Daily swaps, senders and exact flows of the pool."""
    return pools.pool_flows(_pool_swaps(Tables(spark, tables_dir), pool), pool, "day")


def pool_hourly_ohlc(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL, decimals0: int = 6,
                     decimals1: int = 18) -> DataFrame:
    """Hourly OHLC price of the pool."""
    return pools.pool_hourly_ohlc(_pool_swaps(Tables(spark, tables_dir), pool), pool, decimals0, decimals1)


def reconcile_transfers(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN,
                        from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    """Indexed transfers versus the warehouse's, per key, over a block range (default: all)."""
    t = Tables(spark, tables_dir)
    # The lowest block of each key is chosen over all logs; only then does the range apply.
    indexed = ingest.store_rows(ingest.transfer_load(token), t.chain_logs, _headers(t))
    return reconcile.reconcile_transfers(indexed, t.token_transfers, token, from_block, to_block)


def reconcile_swaps_to_trades(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL) -> DataFrame:
    """Indexed pool swaps versus the warehouse's trades of that pool, per key."""
    t = Tables(spark, tables_dir)
    return reconcile.reconcile_swaps_to_trades(_pool_swaps(t, pool), t.dex_trades, pool)


# ---------------------------------------------------------------------------
# Relational export


def export_transfers_jdbc(spark: SparkSession, tables_dir: str, url: str, table: str = "erc20_transfers",
                          token: str = STABLE_TOKEN, properties: dict[str, str] | None = None) -> DataFrame:
    """Offer the token's transfers (as a load with no cursor would store them) to a relational table."""
    t = Tables(spark, tables_dir)
    rows = ingest.store_rows(ingest.transfer_load(token), t.chain_logs, _headers(t)).drop("block_month")
    return sinks.append_jdbc(rows, url, table, properties=properties)


def export_swaps_jdbc(spark: SparkSession, tables_dir: str, url: str, table: str = "uniswap_v3_swaps",
                      pool: str = STABLE_WRAPPED_POOL, properties: dict[str, str] | None = None) -> DataFrame:
    """Offer the pool's swaps (as a load with no cursor would store them) to a relational table."""
    t = Tables(spark, tables_dir)
    rows = ingest.store_rows(ingest.swap_load(pool), t.chain_logs, _headers(t)).drop("block_month")
    return sinks.append_jdbc(rows, url, table, properties=properties)
