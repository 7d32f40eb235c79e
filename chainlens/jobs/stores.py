"""Jobs that build and repair whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.constants import STABLE_TOKEN
from chainlens.functions.hexcodec import literal_bytes
from chainlens.operators import ingest, log_store
from chainlens.operators.decode import agreed_per_key, decode_transfers
from chainlens.operators.sinks import LEDGER, TRANSFERS, Store
from chainlens.operators.validate import valid_logs
from chainlens.operators.versions import VersionedTable
from chainlens.plans import repair
from chainlens.session import materialize, new_run_dir, scratch_scope
from chainlens.sources.headers import block_times
from chainlens.sources.tables import Tables


def repair_warehouse_transfers(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the warehouse's transfers anew, corrected by those in the raw logs; returns the repaired table.

    Where ``table_root`` holds an earlier repair, that one is repaired further. A block without a header stops the run
    before anything of the table is written.
    """
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, table_root or new_run_dir(spark, "repaired-transfers"))
    with scratch_scope(spark):
        decoded = decode_transfers(valid_logs(t.chain_logs), agreed_per_key)
        indexed = materialize(repair.indexed_rows(ingest.with_block_time(decoded, block_times(t.header_batches))), "indexed")
        before = table.read()
        rows = repair.repaired(t.token_transfers if before is None else before, indexed)
        # Files follow the months; a large month is split over several tasks.
        return table.replace(rows.hint("rebalance", "block_month"), "block_month").select(indexed.columns)


def build_log_store(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Add all raw logs to a table of clean logs that is split by block range; returns the table."""
    store = Store(spark, store_root or new_run_dir(spark, "logs"))
    log_store.add_logs(store, Tables(spark, tables_dir).chain_logs)
    return log_store.read_logs(store)


def load_stored_transfers(spark: SparkSession, tables_dir: str, store_root: str, token: str = STABLE_TOKEN, head: int | None = None,
                          max_lookback: int | None = 100) -> DataFrame:
    """The incremental load of a token's transfers from the log store in ``store_root``, into the same folder.

    It opens only the block ranges of its window, which ends at ``head`` or the last stored block, and parses the header
    responses only if the store lacks the time of one of its blocks.
    """
    store, load = Store(spark, store_root), ingest.transfer_load(token)
    head = log_store.last_block(store) if head is None else head
    if head is not None:
        start, end = ingest.load_window(ingest.load_cursor(store.read(LEDGER), load.load_table), head, max_lookback)
        with scratch_scope(spark):
            own = log_store.read_logs(store, start, end).where(F.col("address") == literal_bytes(token))
            own = materialize(own, "stored-logs")
            times = ingest.times_of(store, ingest.distinct_blocks(own), block_times(Tables(spark, tables_dir).header_batches))
            ingest.run_load(store, load, log_store.as_raw(own), times, from_block=start, to_block=end, use_cursor=False)
    return store.read(TRANSFERS)
