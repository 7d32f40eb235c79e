"""Incremental, idempotent loads of decoded events into a store.

One pipeline serves both event layouts. A run picks its block window from
the ledger cursor (or takes an explicit range), selects the contract's logs,
quarantines malformed ones, decodes the rest (lowest block per log key),
attaches block times (failing before any write if a block has no header),
and then writes, in this order: events, block times, ledger. A crash after
any write heals on rerun because every write is insert-if-absent and the
ledger, written last, only moves the cursor once the events are stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.constants import SWAP_TOPIC, SWAPS_LOAD, TRANSFER_TOPIC, TRANSFERS_LOAD
from chainlens.functions.calendar import month_start, utc_day
from chainlens.functions.hexcodec import hex_to_long
from chainlens.operators import sinks
from chainlens.operators.decode import decode_swaps, decode_transfers
from chainlens.operators.sinks import BLOCK_CACHE, LEDGER, QUARANTINE, SUPERSEDED, Store, StoreTable
from chainlens.operators.validate import matches_contract, normalized_columns, split_valid, with_reason
from chainlens.session import ensure_checkpoint_dir, materialize


def transfer_rows(decoded: DataFrame, decimals: int = 6, chain: str = "ethereum") -> DataFrame:
    """Shape decoded transfers (with ``block_time``) as ``erc20_transfers`` rows; amounts stay raw."""
    return decoded.select(
        F.lit(chain).alias("blockchain"), "token_address", "tx_hash", "log_index", "block_number", "block_time",
        "from_address", "to_address", "amount_raw", "amount_raw_word",
        F.lit(decimals).cast("int").alias("amount_decimals"),
        month_start(utc_day(F.col("block_time"))).alias("block_month"))


def swap_rows(decoded: DataFrame) -> DataFrame:
    """Shape decoded swaps (with ``block_time``) as ``uniswap_v3_swaps`` rows; signs kept."""
    return decoded.select(
        *[c for c in sinks.SWAP_STORE_SCHEMA.fieldNames() if c != "block_month"],
        month_start(utc_day(F.col("block_time"))).alias("block_month"))


@dataclass(frozen=True)
class EventLoad:
    """What differs between the two loads: contract, event, layout, target and ledger name.

    ``other_layout`` is the reason to set a well-formed log aside because its event isn't the load's
    (a token transfer with four topics names one item, not an amount); null for the load's own events.
    """
    address: str
    topic0: str
    decode: Callable[[DataFrame], DataFrame]
    shape: Callable[[DataFrame], DataFrame]
    table: StoreTable
    load_table: str
    other_layout: Column


def transfer_load(token: str, decimals: int = 6, chain: str = "ethereum", load_table: str = TRANSFERS_LOAD):
    return EventLoad(token, TRANSFER_TOPIC, decode_transfers, lambda d: transfer_rows(d, decimals, chain),
                     sinks.TRANSFERS, load_table, F.when(F.size("topics") != 3, "bad_transfer_layout"))


def swap_load(pool: str, load_table: str = SWAPS_LOAD):
    return EventLoad(pool, SWAP_TOPIC, decode_swaps, swap_rows, sinks.SWAPS, load_table,
                     F.lit(None).cast("string"))


# ---------------------------------------------------------------------------
# Ledger and window


def load_cursor(ledger: DataFrame, load_table: str) -> int | None:
    """Highest loaded block of a load; None if it has no ledger rows."""
    return ledger.filter(F.col("load_table") == F.lit(load_table)).agg(F.max("block_number")).first()[0]


def chain_head(logs: DataFrame) -> int | None:
    """Highest readable block number among raw logs."""
    return logs.agg(F.max(hex_to_long(F.col("block_number")))).first()[0]


def load_window(cursor: int | None, head: int, max_lookback: int | None) -> tuple[int | None, int]:
    """Inclusive (start, end): start is max(cursor, head - max_lookback); a missing bound is dropped.

    The cursor block itself is read again, which is harmless because writes are insert-if-absent.
    """
    bounds = [b for b in (cursor, None if max_lookback is None else head - max_lookback) if b is not None]
    return (max(bounds) if bounds else None), head


def block_ranges(spark, start: int, head: int, size: int = 10, stride: int | None = None) -> DataFrame:
    """Inclusive request ranges covering [start, head]; disjoint unless ``stride < size``.

    Ranges never pass the head; the table is empty when ``start > head``.
    """
    stride = stride or size
    if start > head:
        return spark.createDataFrame([], "from_block long, to_block long")
    starts = spark.range(start, head + 1, stride).withColumnRenamed("id", "from_block")
    return starts.select("from_block", F.least(F.col("from_block") + F.lit(size - 1), F.lit(head)).alias("to_block"))


def in_block_range(block: Column, start: int | None, end: int | None) -> Column:
    cond = block.isNotNull()
    if start is not None:
        cond = cond & (block >= F.lit(start))
    if end is not None:
        cond = cond & (block <= F.lit(end))
    return cond


def pending_logs(logs: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Raw logs whose readable block number lies in [start, end]."""
    return logs.filter(in_block_range(hex_to_long(F.col("block_number")), start, end))


def distinct_blocks(events: DataFrame) -> DataFrame:
    """Blocks holding at least one event."""
    return events.select("block_number").distinct()


# ---------------------------------------------------------------------------
# Block times


def with_block_time(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach each event's block time; an event whose block has no header fails the query.

    Only the headers of the events' blocks are looked up.
    """
    needed = headers.select("block_number", "block_time").join(distinct_blocks(events), "block_number", "left_semi")
    joined = events.join(needed, "block_number", "left")
    missing = F.raise_error(F.concat(F.lit("no valid block header for block "), F.col("block_number").cast("string")))
    return joined.withColumn("block_time", F.coalesce(F.col("block_time"), missing))


def times_of(store: Store, blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """The times of ``blocks(block_number)`` that the store or, only if it lacks some, ``headers`` know."""
    known = store.read(BLOCK_CACHE).join(blocks, "block_number", "left_semi")
    missing = blocks.join(known, "block_number", "left_anti")
    return known if missing.isEmpty() else known.union(headers.select(*known.columns).join(missing, "block_number", "left_semi"))


# ---------------------------------------------------------------------------
# The load


@dataclass
class LoadResult:
    events_added: DataFrame
    blocks_added: DataFrame
    ledger_added: DataFrame
    quarantined: DataFrame
    window: tuple[int | None, int | None]


def select_logs(load: EventLoad, logs: DataFrame, start: int | None = None, end: int | None = None):
    """(valid normalised, quarantined) logs of the load's contract and event in [start, end]."""
    selected = pending_logs(logs.filter(matches_contract(load.address, load.topic0)), start, end)
    return split_valid(selected)


def store_rows(load: EventLoad, logs: DataFrame, headers: DataFrame, start: int | None = None,
               end: int | None = None) -> DataFrame:
    """The rows a load would store for [start, end] from empty, as a lazy plan (nothing written)."""
    good, _ = select_logs(load, logs, start, end)
    return load.shape(with_block_time(load.decode(good), headers))


def prepare_batch(load: EventLoad, logs: DataFrame, headers: DataFrame | Callable[[DataFrame], DataFrame], start: int | None,
                  end: int | None):
    """Decoded, timed and shaped store rows and the quarantined selected logs (both materialised).

    The raw logs are scanned once: the selected logs, with their validation
    reason, are written to a table that both the decoder and the quarantine read.
    """
    ensure_checkpoint_dir(logs.sparkSession)
    selected = logs.filter(matches_contract(load.address, load.topic0))
    if start is not None or end is not None:  # else logs with an unreadable block number are set aside too
        selected = pending_logs(selected, start, end)
    checked = with_reason(selected).withColumn("reason", F.coalesce("reason", load.other_layout))
    checked = materialize(checked, "selected-logs")
    good = checked.filter(F.col("reason").isNull()).drop("reason").withColumns(normalized_columns())
    bad = checked.filter(F.col("reason").isNotNull())
    decoded = load.decode(good)
    if callable(headers):
        decoded = materialize(decoded, "decoded-logs")
        headers = headers(distinct_blocks(decoded))
    rows = materialize(load.shape(with_block_time(decoded, headers)), "batch")
    return rows, bad


#: Called with the rows that a write adds and the stored ones that they replace (None if there can be none), before it.
BeforeWrite = Callable[[DataFrame, DataFrame | None], None]


def write_batch(store: Store, load: EventLoad, rows: DataFrame, bad: DataFrame, replace_higher_blocks: bool = False,
                before_events: BeforeWrite | None = None,
                merge: Callable[[Store, StoreTable, DataFrame], DataFrame] | None = None) -> LoadResult:
    """Quarantine, then events, then block times, then the ledger (last).

    ``before_events`` is only called with ``replace_higher_blocks``. ``merge`` adds the events in its own way and returns those added.
    """
    quarantined = sinks.insert_if_absent(store, QUARANTINE, bad.dropDuplicates(list(QUARANTINE.key)))
    n = rows.count()
    if merge is not None:
        events = merge(store, load.table, rows)
    elif replace_higher_blocks:
        events = _insert_or_lower_block(store, load.table, rows, n, before_events)
    else:
        events = sinks.insert_if_absent(store, load.table, rows, n)
    blocks = sinks.insert_if_absent(store, BLOCK_CACHE, rows.select("block_number", "block_time").distinct())
    ledger = sinks.insert_if_absent(store, LEDGER, distinct_blocks(rows).withColumn("load_table", F.lit(load.load_table)))
    return LoadResult(events, blocks, ledger, quarantined, (None, None))


def _insert_or_lower_block(store: Store, table: StoreTable, rows: DataFrame, n: int,
                           before: BeforeWrite | None = None) -> DataFrame:
    """Add rows whose key is unseen or stored only from higher blocks, then mark those higher copies superseded.

    So the current rows keep the lowest block, as a batch load does. Both writes
    go by what is stored: a run that stopped between them is completed by the next
    one with the same rows, which finds the lower copy stored and marks the others.
    """
    if n == 0 or not store.exists(table):
        if before is not None:
            before(rows, None)
        return sinks.insert_if_absent(store, table, rows, n)
    key = list(table.key)
    stored = store.read_raw(table).select(*key, "block_number", "block_month").join(rows.select(*key), key, "left_semi")
    stored = materialize(stored, "stored-keys")
    lowest = stored.groupBy(*key).agg(F.min("block_number").alias("_lowest"))
    lower = (F.col("_lowest").isNull() | (F.col("block_number") < F.col("_lowest")))
    added = materialize(rows.join(lowest, key, "left").where(lower).select(*table.schema.fieldNames()), "added-rows")
    if before is not None:
        before(added, _current_copies(store, table, stored, added))
    writer = added.write.mode("append")
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    writer.parquet(store.path(table))
    kept = rows.select(*key, F.col("block_number").alias("_offered")).join(lowest, key)
    higher = stored.join(kept, key).where(F.col("block_number") > F.least("_offered", "_lowest"))
    sinks.insert_if_absent(store, SUPERSEDED, higher.select(*key, "block_number").distinct())
    return added


def _current_copies(store: Store, table: StoreTable, stored: DataFrame, added: DataFrame) -> DataFrame | None:
    """The stored rows that ``added`` replaces; only the months that hold them are opened."""
    key = list(table.key)
    replaced = (stored.join(added.select(*key), key, "left_semi").groupBy(*key)
                .agg(F.min_by(F.struct("block_number", "block_month"), "block_number").alias("lowest")).select(*key, "lowest.*"))
    months = [row.block_month for row in replaced.select("block_month").distinct().collect()]
    if not months:
        return None
    return (store.read_raw(table).where(F.col("block_month").isin(months))
            .join(replaced.drop("block_month"), [*key, "block_number"], "left_semi"))


def run_load(store: Store, load: EventLoad, logs: DataFrame, headers: DataFrame, head: int | None = None,
             max_lookback: int | None = None, from_block: int | None = None, to_block: int | None = None,
             use_cursor: bool = True) -> LoadResult:
    """One incremental (cursor-driven) or explicit-range run of a load."""
    if from_block is not None or to_block is not None or not use_cursor:
        start, end = from_block, to_block
    else:
        cursor = load_cursor(store.read(LEDGER), load.load_table)
        head = head if head is not None else chain_head(logs)
        if head is None:
            empty = logs.sparkSession.createDataFrame([], load.table.schema)
            return LoadResult(empty, empty, empty, empty, (None, None))
        start, end = load_window(cursor, head, max_lookback)
    if start is not None and end is not None and start > end:
        spark = logs.sparkSession
        return LoadResult(spark.createDataFrame([], load.table.schema), spark.createDataFrame([], BLOCK_CACHE.schema),
                          spark.createDataFrame([], LEDGER.schema), spark.createDataFrame([], QUARANTINE.schema),
                          (start, end))
    rows, bad = prepare_batch(load, logs, headers, start, end)
    result = write_batch(store, load, rows, bad)
    result.window = (start, end)
    return result


def ingest_transfers(store: Store, logs: DataFrame, headers: DataFrame, token: str, decimals: int = 6,
                     head: int | None = None, max_lookback: int | None = None) -> LoadResult:
    """Cursor-driven load of one token's Transfer logs."""
    return run_load(store, transfer_load(token, decimals), logs, headers, head, max_lookback)


def ingest_swaps(store: Store, logs: DataFrame, headers: DataFrame, pool: str, head: int | None = None,
                 max_lookback: int | None = None) -> LoadResult:
    """Cursor-driven load of one pool's Swap logs."""
    return run_load(store, swap_load(pool), logs, headers, head, max_lookback)


def backfill(store: Store, load: EventLoad, logs: DataFrame, headers: DataFrame, from_block: int,
             to_block: int) -> LoadResult:
    """Load exactly [from_block, to_block], ignoring the cursor and any lookback."""
    return run_load(store, load, logs, headers, from_block=from_block, to_block=to_block, use_cursor=False)
