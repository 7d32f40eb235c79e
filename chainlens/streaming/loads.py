"""Restartable streaming loads.

Each micro-batch runs the batch load's steps (quarantine, events, block
times, ledger last) through ``foreachBatch``. The stream checkpoint replaces
the ledger cursor, and no watermark is used, so late and redelivered logs
are all considered. Idempotence comes from the store, not from streaming
state: a replayed micro-batch finds its keys stored and adds nothing. When
a log key arrives again from a lower block than the stored copy, that copy
is added and the stored one marked superseded, so the store always equals
a batch load over everything consumed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens.functions.calendar import utc_day
from chainlens.operators import sinks
from chainlens.operators.ingest import EventLoad, prepare_batch, times_of, write_batch
from chainlens.operators.sinks import BLOCK_CACHE, Store
from chainlens.plans.common import checked_sum, strict_amount
from chainlens.plans.pools import hourly_flows_by_sender
from chainlens.session import scratch_scope
from chainlens.sources.headers import block_times
from chainlens.streaming.totals import RunningTotals


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_load(log_stream: DataFrame, headers, store: Store, load: EventLoad, checkpoint: str,
                available_now: bool = True, totals: RunningTotals | None = None) -> StreamingQuery:
    """Run a load over a stream of raw logs, and keep ``totals`` of its events current.

    ``headers`` is a block-time DataFrame, or a function returning one that is
    called per micro-batch so newly landed header files are seen. It is read only
    for blocks whose time the store lacks. Totals begin with what the store holds;
    from then on this stream must be the only writer of its events.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        def count_in(added: DataFrame, replaced: DataFrame | None) -> None:
            if not totals.started() and store.exists(load.table):
                added = added.unionByName(store.read(load.table))
            totals.add(batch_id, added, replaced)

        with scratch_scope(batch.sparkSession):
            rows, bad = prepare_batch(load, batch, lambda blocks: times_of(store, blocks, headers() if callable(headers) else headers),
                                      None, None)
            write_batch(store, load, rows, bad, replace_higher_blocks=True, before_events=totals and count_in)

    return _start(log_stream, process, checkpoint, available_now, f"load-{load.load_table}")


def stream_block_times(header_stream: DataFrame, store: Store, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain ``block_cache`` from header responses arriving as a stream (insert-if-absent)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            sinks.insert_if_absent(store, BLOCK_CACHE, block_times(batch))

    return _start(header_stream, process, checkpoint, available_now, "block-times")


# ---------------------------------------------------------------------------
# Totals kept current


def daily_transfer_totals(store: Store, root: str) -> RunningTotals:
    """Transfers and raw volume per UTC day (an amount of 10^38 or more fails)."""

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
            F.count(F.lit(1)).alias("transfers"), checked_sum(strict_amount(F.col("amount_raw"))).alias("volume_raw"))

    return RunningTotals(store.spark, root, aggregate, ("day",), "transfers")


def hourly_pool_totals(store: Store, root: str, pool: str) -> RunningTotals:
    """A pool's swaps and exact flows per UTC hour and sender; :func:`~chainlens.plans.pools.hourly_flows` sums them up."""
    return RunningTotals(store.spark, root, lambda rows: hourly_flows_by_sender(rows, pool), ("hour", "sender"), "swaps")
