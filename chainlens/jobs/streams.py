"""Streaming jobs over the raw log and header tables.

Each job reads its table as a stream, runs until everything available is
consumed (``availableNow``), and returns the resulting table. Restarting a
job with the same store root resumes from its stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_POOL
from chainlens.operators import sinks
from chainlens.operators.ingest import swap_load, transfer_load
from chainlens.operators.sinks import Store
from chainlens.plans.pools import hourly_flows
from chainlens.session import new_run_dir
from chainlens.sources.headers import block_times
from chainlens.sources.tables import Tables
from chainlens.streaming import loads as stream_loads
from chainlens.streaming.sources import header_stream, log_stream


def _store(spark: SparkSession, purpose: str, store_root: str | None) -> Store:
    return Store(spark, store_root or new_run_dir(spark, purpose))


def _headers_fn(spark: SparkSession, tables_dir: str):
    return lambda: block_times(Tables(spark, tables_dir).header_batches)


def stream_ingest_transfers(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN,
                            store_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous transfer load; returns the transfers store once the stream is caught up."""
    store = _store(spark, "stream_transfers", store_root)
    q = stream_loads.stream_load(log_stream(spark, tables_dir, max_files_per_trigger), _headers_fn(spark, tables_dir),
                                 store, transfer_load(token), f"{store.root}/_checkpoints/transfers")
    q.awaitTermination()
    return store.read(sinks.TRANSFERS)


def stream_ingest_swaps(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL,
                        store_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous swap load; returns the swaps store once the stream is caught up."""
    store = _store(spark, "stream_swaps", store_root)
    q = stream_loads.stream_load(log_stream(spark, tables_dir, max_files_per_trigger), _headers_fn(spark, tables_dir),
                                 store, swap_load(pool), f"{store.root}/_checkpoints/swaps")
    q.awaitTermination()
    return store.read(sinks.SWAPS)


def stream_load_block_times(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Block cache maintained from header responses read as a stream."""
    store = _store(spark, "stream_block_times", store_root)
    q = stream_loads.stream_block_times(header_stream(spark, tables_dir, max_files_per_trigger), store,
                                        f"{store.root}/_checkpoints/block_times")
    q.awaitTermination()
    return store.read(sinks.BLOCK_CACHE)


def stream_daily_transfer_volume(spark: SparkSession, tables_dir: str, token: str = STABLE_TOKEN,
                                 store_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The token's daily transfer count and raw volume, kept current from the log stream."""
    store = _store(spark, "stream_daily_volume", store_root)
    totals = stream_loads.daily_transfer_totals(store, f"{store.root}/daily_transfer_totals")
    q = stream_loads.stream_load(log_stream(spark, tables_dir, max_files_per_trigger), _headers_fn(spark, tables_dir), store,
                                 transfer_load(token), f"{store.root}/_checkpoints/daily_volume", totals=totals)
    q.awaitTermination()
    current = totals.read()
    return spark.createDataFrame([], "day date, transfers long, volume_raw decimal(38,0)") if current is None else current


def stream_pool_hourly_flows(spark: SparkSession, tables_dir: str, pool: str = STABLE_WRAPPED_POOL,
                             store_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The pool's hourly swaps and exact flows, kept current from the log stream."""
    store = _store(spark, "stream_pool_hourly", store_root)
    totals = stream_loads.hourly_pool_totals(store, f"{store.root}/pool_hourly_totals", pool)
    q = stream_loads.stream_load(log_stream(spark, tables_dir, max_files_per_trigger), _headers_fn(spark, tables_dir), store,
                                 swap_load(pool), f"{store.root}/_checkpoints/pool_hourly", totals=totals)
    q.awaitTermination()
    current = totals.read()
    if current is None:
        return spark.createDataFrame([], "hour timestamp, swaps long, senders long, amount0_in decimal(38,0), "
                                         "amount0_out decimal(38,0), amount1_in decimal(38,0), amount1_out decimal(38,0)")
    return hourly_flows(current)
